"""Time arithmetic on epoch-millisecond columns.

All times in the library are ``long`` epoch milliseconds. Window bounds follow
one rule everywhere: windows are half-open ``[start, start + L)`` with ``start``
a multiple of the slide ``S``, so a time ``t`` lies in the windows starting at
every multiple of ``S`` from ``floor((t - L) / S) * S + S`` to ``floor(t / S) * S``.
``L`` and ``S`` may be literals or columns (per-run settings).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def floor_div(a, b) -> Column:
    """Integer floor division for a positive divisor, exact for any long ``a``."""
    a, b = _col(a), _col(b)
    return ((a - F.pmod(a, b)) / b).cast("long")


def floor_to(a, b) -> Column:
    """Round ``a`` down to a multiple of the positive ``b``."""
    a, b = _col(a), _col(b)
    return a - F.pmod(a, b)


def first_window_start(t, length_ms, slide_ms) -> Column:
    """Start of the earliest window ``[k*S, k*S + L)`` that covers ``t``."""
    t, length_ms, slide_ms = _col(t), _col(length_ms), _col(slide_ms)
    return floor_to(t - length_ms, slide_ms) + slide_ms


def window_starts(t, length_ms, slide_ms) -> Column:
    """Array of the starts of every sliding window covering ``t``.

    The array has ``ceil(L / S)`` or ``floor(L / S)`` elements; ``explode`` it to
    put a row in each window. Works with per-row ``L`` and ``S``.
    """
    t, length_ms, slide_ms = _col(t), _col(length_ms), _col(slide_ms)
    first = first_window_start(t, length_ms, slide_ms)
    last = floor_to(t, slide_ms)
    return F.sequence(first, last, slide_ms)


def ms_to_timestamp(ms) -> Column:
    return F.timestamp_millis(_col(ms))


def timestamp_to_ms(ts) -> Column:
    return F.unix_millis(_col(ts))


def newest_order_key(ts_ms, ingest_ms) -> Column:
    """One decimal ordering ``(ts_ms, ingest_ms)`` lexicographically.

    ``max_by(x, key)`` over it keeps a hash aggregate, where ``max(struct(...))``
    would force a sort aggregate. Valid for ingest times in ``[0, 10**15)`` ms,
    i.e. any epoch-millisecond clock reading before the year 33000.
    """
    scale = F.lit(10**15).cast("decimal(38,0)")
    return (_col(ts_ms).cast("decimal(38,0)") * scale + _col(ingest_ms)).cast("decimal(38,0)")


def gcd(a: str, b: str) -> Column:
    """Greatest common divisor of two positive long columns, JVM-side.

    Euclid's algorithm as a bounded ``aggregate``: 93 steps cover any pair of
    64-bit values (Fibonacci worst case).
    """
    return F.expr(
        f"aggregate(sequence(1, 93), named_struct('a', cast({a} as long), 'b', cast({b} as long)), "
        "(acc, i) -> if(acc.b = 0, acc, named_struct('a', acc.b, 'b', pmod(acc.a, acc.b))), "
        "acc -> acc.a)"
    )
