"""Reusable column expressions.

Everything here composes built-in Spark functions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: str | Column, b: str | Column) -> Column:
    """Exact integer floor division of longs (``b`` positive)."""
    a, b = col_(a).cast("long"), col_(b).cast("long")
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_half_up(n: str | Column, d: str | Column, places: int = 0) -> Column:
    """``n / d`` rounded half up to ``places`` decimals, for integer n >= 0, d > 0.

    Uses the integer form ``(2 * n * 10^p + d) div (2 * d)`` so that the result
    never depends on how a double happens to represent a half.  NULL when d is
    0 or NULL.
    """
    n, d = col_(n).cast("long"), col_(d).cast("long")
    scale = 10 ** places
    q = floor_div(n * (2 * scale) + d, d * 2)
    out = q.cast("double") / F.lit(float(scale)) if places else q
    return F.when(d > 0, out)


def pct_half_up(n: str | Column, d: str | Column, places: int = 0) -> Column:
    """``100 * n / d`` rounded half up to ``places`` decimals."""
    return ratio_half_up(col_(n).cast("long") * 100, d, places)


def _two_to(n: Column) -> Column:
    """2^n as a long; powers of two are exact in a double."""
    return F.pow(F.lit(2.0), n).cast("long")


def pow2_ceil(x: str | Column) -> Column:
    """Smallest power of two not below the integer ``x`` (1 for x <= 1).

    Bit length of ``x - 1`` is exact, unlike rounding ``log2``.
    """
    x = col_(x).cast("long")
    return F.when(x <= 1, F.lit(1).cast("long")).otherwise(_two_to(F.length(F.bin(x - 1))))


def pow2_floor(x: str | Column) -> Column:
    """Largest power of two not above ``x``; NULL when x < 1."""
    x = col_(x).cast("long")
    return F.when(x >= 1, _two_to(F.length(F.bin(x)) - 1))


def event_label(event: str = "event", state: str = "session_state") -> Column:
    """The wait event, or the session state (``ON CPU``) when not waiting."""
    return F.coalesce(F.col(event), F.col(state))


def cpu_label(event: str = "event") -> Column:
    """The wait event, or ``'ON CPU'`` when there is none."""
    return F.coalesce(F.col(event), F.lit("ON CPU"))


def seconds_between(a: str | Column, b: str | Column) -> Column:
    """Seconds from ``a`` to ``b`` as a double, microseconds as the fraction."""
    return F.timestamp_diff("MICROSECOND", col_(a), col_(b)).cast("double") / 1e6


def ts_lit(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (wall time; the session time zone plays no part)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_dt(value: str | _dt.datetime) -> _dt.datetime:
    return _dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def ts_text(c: str | Column) -> Column:
    """Timestamp as text: seconds always, ``.ffffff`` only when non-zero."""
    c = col_(c)
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    return F.when(c.isNull(), None).when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def safe_div(a: str | Column, b: str | Column) -> Column:
    """Division that gives NULL for a zero or NULL divisor."""
    return F.try_divide(col_(a).cast("double"), col_(b).cast("double"))
