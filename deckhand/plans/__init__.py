"""The analyses: each job takes source tables and parameters and returns a DataFrame."""
