"""Column expressions shared by the cleaning and model operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
No function here raises on bad data: division by zero, ``acos`` outside [-1, 1],
``ln(0)`` and non-finite powers give NULL (or the documented 0), never NaN or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the original pandas CSV loader treats as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A")

# A decimal number: optional sign, digits with optional fraction (or a bare fraction),
# optional exponent. Accepts '2021', '2021.0', '-1.5', '1.234560E+05'; rejects 'n.a.'.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

HEADER_YEAR = "RefYear"  # the year column's header text, seen again when files are concatenated
WORLD_PARTNER = "World"  # partner name of all-partner total rows
HS6_LENGTH = 6
EARTH_RADIUS_KM = 6371.0

_INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div0(a: str | Column, b: str | Column) -> Column:
    """``a / b``, but 0 when ``b`` is 0 or NULL; a NULL ``a`` over a usable ``b`` stays NULL."""
    a, b = col(a), col(b)
    return F.when(b.isNull() | (b == 0), F.lit(0.0)).otherwise(F.try_divide(a, b))


def ratio_or_numerator(a: str | Column, b: str | Column) -> Column:
    """``a / b``, replaced by ``a`` when ``b`` is NULL or 0."""
    a, b = col(a), col(b)
    return F.coalesce(F.try_divide(a, b), a)


def capped(a: str | Column, b: str | Column) -> Column:
    """``IF(a < b, a, b)``: gives ``b`` when either side is NULL (unlike ``least``)."""
    a, b = col(a), col(b)
    return F.when(a < b, a).otherwise(b)


def finite(x: str | Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    x = col(x)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(_INF)), F.lit(None).cast("double")).otherwise(x)


def growth_ratio(base: str | Column, target: str | Column) -> Column:
    """Growth factor ``target / base`` with the ``div0`` convention."""
    return div0(target, base)


def percent_change(previous: str | Column, current: str | Column) -> Column:
    return F.lit(100.0) * div0(col(current) - col(previous), previous)


def elastic_response(ratio: str | Column, elasticity: str | Column) -> Column:
    """Constant-elasticity power ``ratio ^ elasticity``; non-finite results are NULL."""
    return finite(F.pow(col(ratio), col(elasticity)))


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    """Spherical law of cosines on degrees; the cosine is clamped to [-1, 1] without
    turning NULL into a bound, and identical points are exactly 0 km."""
    lat1, lon1, lat2, lon2 = (col(c) for c in (lat1, lon1, lat2, lon2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    c = F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon2) - F.radians(lon1)) + F.sin(p1) * F.sin(p2)
    clamped = F.when(c > 1.0, F.lit(1.0)).when(c < -1.0, F.lit(-1.0)).otherwise(c)
    same_point = (lat1 == lat2) & (lon1 == lon2)
    return F.when(same_point, F.lit(0.0)).otherwise(F.lit(EARTH_RADIUS_KM) * F.acos(clamped))


def log_distance(km: str | Column) -> Column:
    """Natural logarithm of a distance; NULL at zero, below zero or NULL."""
    km = col(km)
    return F.when(km > 0, F.ln(km))


def exp_decay(a: str | Column, b: str | Column) -> Column:
    return F.exp(-F.abs(col(a) - col(b)))


def canonical_flow(flow: str | Column) -> Column:
    """One spelling per flow label: 'IMPORT' -> 'Import', 're-export' -> 'Re-export'."""
    return F.initcap(col(flow))


def is_missing(text: str | Column) -> Column:
    """NULL or exactly one of the missing-value tokens (no trimming, case-sensitive)."""
    text = col(text)
    return text.isNull() | text.isin(*MISSING_TOKENS)


# A column expression is evaluated anew wherever it is mentioned, so the checks and the casts below
# stay apart: nested into each other they would match the pattern many times for every line.
def is_number(text: str | Column) -> Column:
    """Whether the text is a plain or exponent number that is finite."""
    text = col(text)
    return F.coalesce(text.rlike(NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < _INF), F.lit(False))


def is_year(text: str | Column) -> Column:
    """Whether the text is an integral decimal number in the range of an int."""
    text = col(text)
    number = text.try_cast("double")
    return F.coalesce(text.rlike(NUMBER_PATTERN) & (F.abs(number) < 2.0**31) & (number == F.floor(number)), F.lit(False))


def parse_number(text: str | Column) -> Column:
    """Decimal text to double; NULL when the text is not a plain or exponent number or
    the number is not finite."""
    return F.when(is_number(text), col(text).try_cast("double"))


def parse_year(text: str | Column) -> Column:
    """Integral decimal text to int ('2021' and '2021.0' give 2021; '2021.5' gives NULL)."""
    return F.when(is_year(text), col(text).try_cast("double").cast("int"))


def is_hs6(code: str | Column) -> Column:
    """Exactly six characters; only the length is tested."""
    return F.length(col(code)) == HS6_LENGTH
