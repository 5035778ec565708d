"""Parsers for socket lines and queue messages, as column expressions.

Each parser returns columns that are null when the input is malformed, plus an
``accepted`` flag, so the same expression feeds a clean output and a rejects
output from one pass over the input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import split_whitespace, trim_ascii

# An optionally signed decimal integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal number: digits with an optional fraction, no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# Largest magnitude of epoch seconds whose value in milliseconds fits 64 bits.
MAX_EPOCH_SECONDS = 9_223_372_036_854_775

READING_PREFIX = "SensorReading("


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(text) -> Column:
    """An optionally signed decimal integer that fits 64 bits, else null."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text) -> Column:
    """A finite plain decimal number (no exponent, NaN or Infinity), else null."""
    text = _col(text)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def event_line_fields(line="line") -> dict[str, Column]:
    """Parse ``'<key> <epoch seconds>'`` lines.

    Fields are split at single white-space characters with trailing empty
    fields dropped; the first is the key (case kept, possibly empty) and the
    second must be an integer number of seconds whose value in milliseconds
    fits 64 bits. Later fields are ignored.
    """
    fields = split_whitespace(line)
    seconds = parse_integer(F.get(fields, 1))
    ok = (F.size(fields) >= 2) & seconds.isNotNull() & seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    accepted = F.coalesce(ok, F.lit(False))
    return {
        "key": F.when(accepted, F.get(fields, 0)),
        "event_ms": F.when(accepted, seconds * F.lit(1000)),
        "accepted": accepted,
    }


def parse_event_lines(df, line: str = "line", keep: list[str] | None = None):
    """Add ``key``, ``event_ms`` and ``accepted`` parsed from ``line``."""
    parsed = event_line_fields(line)
    cols = [F.col(c) for c in (keep or df.columns)]
    return df.select(*cols, *[v.alias(k) for k, v in parsed.items()])


def accepted_events(df, line: str = "line", keep: list[str] | None = None):
    """Only the lines that parse, with ``key`` and ``event_ms``."""
    return (parse_event_lines(df, line, keep).where("accepted").drop("accepted"))


def sensor_message_fields(value="value") -> dict[str, Column]:
    """Parse a queue message ``sensor_id,epoch_ms,temperature``.

    White space around the message and around each field is ignored and the
    printed form ``SensorReading(id,ms,temp)`` is accepted too. Exactly three
    comma-separated fields are required: a non-empty id (case kept), an
    integer of epoch milliseconds and a finite plain decimal temperature.
    """
    text = trim_ascii(value)
    wrapped = text.startswith(READING_PREFIX) & text.endswith(")")
    inner = text.substr(F.lit(len(READING_PREFIX) + 1), F.length(text) - F.lit(len(READING_PREFIX) + 1))
    body = F.when(wrapped, inner).otherwise(text)
    parts = F.split(body, ",", -1)
    three = F.size(parts) == 3
    sensor = trim_ascii(F.get(parts, 0))
    ts = parse_integer(trim_ascii(F.get(parts, 1)))
    temp = parse_decimal(trim_ascii(F.get(parts, 2)))
    ok = F.coalesce(three & (sensor != "") & ts.isNotNull() & temp.isNotNull(), F.lit(False))
    return {
        "sensor_id": F.when(ok, sensor),
        "ts_ms": F.when(ok, ts),
        "temperature": F.when(ok, temp),
        "accepted": ok,
    }
