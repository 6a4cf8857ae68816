"""Column-level helpers: classifiers, keys, calendar buckets and guarded ratios."""
