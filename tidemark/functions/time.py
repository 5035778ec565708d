"""Event-time arithmetic on epoch-millisecond columns.

Times stay ``bigint`` milliseconds inside the operators: integer arithmetic is
exact, independent of the session time zone, and fully code-generated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts_ms, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window ``[start, start + size)`` holding ``ts_ms``.

    Windows are aligned to ``offset_ms`` from the epoch; negative times fall
    into the window below them (floor, not truncation).
    """
    ts = _col(ts_ms)
    return ts - F.pmod(ts - F.lit(offset_ms), F.lit(size_ms))


def sliding_starts(ts_ms, size_ms: int, slide_ms: int) -> Column:
    """Starts of every sliding window ``[s, s + size)`` with ``s`` a multiple
    of ``slide_ms`` that holds ``ts_ms``, newest last."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    last = window_start(ts_ms, slide_ms)
    n = size_ms // slide_ms
    return F.array(*[last - F.lit((n - 1 - i) * slide_ms) for i in range(n)])


def to_timestamp_ms(ts_ms) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(ts_ms))


def epoch_ms(ts) -> Column:
    """Timestamp to epoch milliseconds, sub-millisecond digits dropped."""
    return F.unix_millis(_col(ts))
