"""Column expressions used across the jobs.

Every helper returns a `Column` built from Spark's built-in functions so that
it stays inside whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..params import DEFAULT, Thresholds

# A decimal or exponent number with '.' as the separator, optionally signed.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Monitors report a missing reading as NaN; downstream SQL wants NULL."""
    return F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 otherwise, including when it is NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def hour_of_stay(hours: str | Column) -> Column:
    """Nearest whole hour with halves to even (0.5 -> 0, 1.5 -> 2, 2.5 -> 2)."""
    return F.bround(col(hours), 0).cast("int")


def safe_pct(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def risk_category(rate: str | Column, t: Thresholds = DEFAULT) -> Column:
    """Low (-1, 10], Moderate (10, 30], High (30, 100]; anything else NULL."""
    r = col(rate)
    lo, low_hi, mod_hi, high_hi = t.risk_cuts
    return (
        F.when((r > lo) & (r <= low_hi), F.lit("Low"))
        .when((r > low_hi) & (r <= mod_hi), F.lit("Moderate"))
        .when((r > mod_hi) & (r <= high_hi), F.lit("High"))
    )


def shift_of_hour(h: str | Column, t: Thresholds = DEFAULT) -> Column:
    hod = F.pmod(col(h), F.lit(24))
    return F.when((hod >= t.day_shift_start) & (hod < t.day_shift_end), F.lit("Day")).otherwise(F.lit("Night"))


def period_of_hour(h: str | Column) -> Column:
    x = col(h)
    return F.when(x < 24, F.lit("First 24h")).when(x < 48, F.lit("24-48h")).otherwise(F.lit("48-72h"))


def strip_blanks(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def parse_number(c: str | Column) -> Column:
    """Text -> double when it is a plain decimal or exponent number, else NULL (never NaN or infinite)."""
    s = strip_blanks(c)
    x = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    # A value too large for a double (e.g. 1e400) is not a reading: NULL, not infinity.
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def parse_integer(c: str | Column) -> Column:
    """Text -> bigint when it is a plain signed integer, else NULL."""
    s = strip_blanks(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint"))


def parse_flag(c: str | Column) -> Column:
    """Text -> 0/1 int; any other value (including '1.0') becomes NULL."""
    n = parse_number(c)
    return F.when(n.isin(0.0, 1.0), n.cast("int"))


def is_nan_text(c: str | Column) -> Column:
    return strip_blanks(c).isin("NaN", "nan")


def round_half_even(c: str | Column, places: int) -> Column:
    return F.bround(col(c), places)


def quality_key_of_flag(flag_col: str | Column) -> Column:
    """Valid 1, Out_of_range 2, Suspicious 3 compared exactly; anything else 1."""
    f = col(flag_col)
    return (
        F.when(f == F.lit("Out_of_range"), F.lit(2))
        .when(f == F.lit("Suspicious"), F.lit(3))
        .otherwise(F.lit(1))
        .cast("int")
    )


def spo2_out_of_range(spo2: str | Column, t: Thresholds = DEFAULT) -> Column:
    s = col(spo2)
    return (s < t.spo2_valid_low) | (s > t.spo2_valid_high)


def normalise_label(c: str | Column) -> Column:
    """Trim and upper-case a free-text label; blank becomes NULL."""
    s = F.upper(strip_blanks(c))
    return F.when(s != F.lit(""), s)
