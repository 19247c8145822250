"""Column expressions shared by the operators. All are built-in Spark functions (codegen, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000

# Holidays used by the near-holiday flag, as (month, day).
HOLIDAYS = [(1, 1), (1, 20), (2, 17), (5, 27), (7, 4), (9, 1), (10, 14), (11, 11), (11, 28), (12, 25)]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nz(c: str | Column) -> Column:
    """The division guard of the feature formulas: 0 becomes 1, anything else (null too) stays."""
    c = col(c)
    return F.when(c == 0, F.lit(1.0)).otherwise(c)


def guarded_ratio(a: str | Column, b: str | Column) -> Column:
    """a / nz(b) in double arithmetic; null when either side is null."""
    return col(a).cast("double") / nz(col(b).cast("double"))


def safe_share(a: str | Column, b: str | Column) -> Column:
    """a / b, or 0 when b is 0 or null (metric convention)."""
    b = col(b).cast("double")
    return F.when(b.isNull() | (b == 0), F.lit(0.0)).otherwise(col(a).cast("double") / b)


def null_share(a: str | Column, b: str | Column) -> Column:
    """a / b, or null when b is 0 or null."""
    b = col(b).cast("double")
    return F.when(b.isNull() | (b == 0), F.lit(None).cast("double")).otherwise(col(a).cast("double") / b)


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is unknown."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0))


def floor_std(c: str | Column) -> Column:
    """max(std, 1e-6) with an undefined std read as 0, the z-score divisor."""
    return F.greatest(F.coalesce(col(c), F.lit(0.0)), F.lit(1e-6))


def ts_micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp without zone (session zone must be UTC)."""
    return F.unix_micros(col(c).cast("timestamp"))


def portable_hash(key: str | Column, salt: str) -> Column:
    """A deterministic 32-bit hash in [0, 2^32) of ``key|salt``, stable across engines and runs."""
    text = F.concat(col(key).cast("string"), F.lit("|" + salt))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def uniform(key: str | Column, salt: str) -> Column:
    """A deterministic draw in [0, 1) from a key, independent of partitioning."""
    return portable_hash(key, salt) / F.lit(4294967296.0)


def risk_band(p: str | Column) -> Column:
    """low [0, 0.2], medium (0.2, 0.5], high (0.5, 0.8], critical (0.8, 1]; null outside [0, 1]."""
    p = col(p)
    return (F.when((p >= 0) & (p <= 0.2), "low")
            .when((p > 0.2) & (p <= 0.5), "medium")
            .when((p > 0.5) & (p <= 0.8), "high")
            .when((p > 0.8) & (p <= 1), "critical"))


def near_holiday(date: str | Column) -> Column:
    """1 when the date is in the month of a listed holiday and within 2 days of it."""
    d = col(date)
    m, day = F.month(d), F.dayofmonth(d)
    cond = None
    for hm, hd in HOLIDAYS:
        c = (m == hm) & (F.abs(day - hd) <= 2)
        cond = c if cond is None else (cond | c)
    return flag(cond)
