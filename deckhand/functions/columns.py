"""Column expressions shared by the jobs.

Each helper returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and no row ever enters a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


# Product type groups: substrings tested case-insensitively in this order, then the
# exact singles aliases, else Other.
TYPE_GROUP_SUBSTRINGS = [("singles", "Singles"), ("sealed", "Sealed"), ("supplies", "Supplies")]
SINGLES_ALIASES = ["Cards", "Card"]


def product_type_group(product_type: ColumnOrName = "product_type") -> Column:
    """Singles, Sealed, Supplies or Other; first match wins, NULL is Other."""
    pt = _c(product_type)
    low = F.lower(pt)
    expr = None
    for needle, label in TYPE_GROUP_SUBSTRINGS:
        cond = low.contains(needle)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(pt.isin(SINGLES_ALIASES), "Singles").otherwise("Other")


def product_key(line: ColumnOrName = "product_line", name: ColumnOrName = "product_name") -> Column:
    """``lower(trim(line)) | lower(trim(name))``; NULL when either part is NULL."""
    return F.concat(F.lower(F.trim(_c(line))), F.lit("|"), F.lower(F.trim(_c(name))))


def week_start(ts: ColumnOrName) -> Column:
    """Monday of the week holding ``ts``, as a date."""
    return F.trunc(F.to_date(_c(ts)), "week")


def quarter_start(ts: ColumnOrName) -> Column:
    return F.trunc(F.to_date(_c(ts)), "quarter")


def month_start(ts: ColumnOrName) -> Column:
    return F.trunc(F.to_date(_c(ts)), "month")


def quarter_end(quarter_first_day: ColumnOrName) -> Column:
    return F.last_day(F.add_months(_c(quarter_first_day), 2))


def period_index(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    """Dense quarter number, so calendar distances between quarters are differences."""
    return _c(year) * 4 + _c(quarter)


# Game buckets of a product line: lower-case substring tests, which may overlap.
GAME_BUCKETS = {
    "magic": ["magic", "mtg"],
    "pokemon": ["pokemon"],
    "yugioh": ["yu-gi-oh", "yugioh", "ygo"],
    "lorcana": ["lorcana"],
    "one_piece": ["one piece"],
    "flesh_and_blood": ["flesh"],
}


def game_match(line: ColumnOrName, bucket: str) -> Column:
    low = F.lower(_c(line))
    cond = None
    for needle in GAME_BUCKETS[bucket]:
        c = low.contains(needle)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def game_other(line: ColumnOrName) -> Column:
    """True when a non-NULL line falls in none of the buckets."""
    any_bucket = None
    for bucket in GAME_BUCKETS:
        m = game_match(line, bucket)
        any_bucket = m if any_bucket is None else (any_bucket | m)
    return _c(line).isNotNull() & ~any_bucket


def viewer_id(user_id: ColumnOrName = "user_id", anonymous_id: ColumnOrName = "anonymous_id") -> Column:
    """The non-empty user id, else the anonymous id."""
    return F.coalesce(F.nullif(_c(user_id), F.lit("")), _c(anonymous_id))


def device_class(user_agent: ColumnOrName = "user_agent") -> Column:
    """mobile, tablet, desktop or unknown, tested in that order on the lower-case agent."""
    ua = F.lower(_c(user_agent))
    return (
        F.when(ua.contains("iphone") | ua.contains("android") | ua.contains("mobile"), "mobile")
        .when(ua.contains("ipad") | ua.contains("tablet"), "tablet")
        .when(F.coalesce(F.length(ua), F.lit(0)) > 0, "desktop")
        .otherwise("unknown")
    )


def flag(c: ColumnOrName) -> Column:
    """A nullable boolean as 0/1, NULL read as 0."""
    return F.coalesce(_c(c).cast("int"), F.lit(0))


def is_true(c: ColumnOrName) -> Column:
    """True only for a non-NULL true value."""
    return F.coalesce(_c(c), F.lit(False))


def as_decimal(c: ColumnOrName) -> Column:
    return _c(c).cast("decimal(38,6)")


def ratio_half_up(num: ColumnOrName, den: ColumnOrName, scale: int) -> Column:
    """``num / den`` rounded half-up to ``scale`` decimals, as a double; NULL when den is 0.

    For non-negative amounts with at most two decimals (money, counts).  The quotient
    is formed once, in integer hundredths, as ``(2 * n * 10^scale + d) div (2 * d)``,
    so it is rounded exactly once; a decimal division would first round to its own
    result scale and could then round a second time.
    """
    n = (_c(num).cast("decimal(30,2)") * 100).cast("decimal(38,0)")
    d = (_c(den).cast("decimal(30,2)") * 100).cast("decimal(38,0)")
    step = 10 ** scale
    units = n * F.lit(2 * step).cast("decimal(20,0)") + d
    twice = d * 2
    whole = (units - units % twice) / twice
    return F.when(d != 0, whole.cast("double") / step)


def div_positive(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, NULL unless ``den > 0``."""
    d = _c(den)
    return F.when(d > 0, _c(num).cast("double") / d.cast("double"))


def div_or_zero(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, 0 unless ``den > 0``."""
    d = _c(den)
    return F.when(d > 0, _c(num).cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def div_nonzero(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    d = _c(den)
    return F.when(d != 0, _c(num).cast("double") / d.cast("double"))


def parse_loose_date(text: ColumnOrName) -> Column:
    """Spreadsheet date text as a date: ``YYYY-MM-DD`` or ``M/D/YYYY``, else NULL."""
    t = F.trim(_c(text))
    return F.coalesce(
        F.try_to_date(t, "yyyy-MM-dd"),
        F.try_to_date(t, "M/d/yyyy"),
    )


def normalise_key(key: ColumnOrName) -> Column:
    """Seller key as stored in ``sellers.key``: trimmed, lower case, 8 characters zero-padded."""
    return F.lower(F.lpad(F.trim(_c(key)), 8, "0"))
