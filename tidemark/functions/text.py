"""Text column expressions: word splitting and printed record forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate words in socket lines:
# space, tab, line feed, vertical tab, form feed, carriage return. Other
# Unicode spaces (no-break space and friends) are part of words.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
ASCII_WHITESPACE = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_whitespace(line) -> Column:
    """Split at every single white-space character.

    Leading and inner empty tokens stay, trailing empty tokens are removed,
    an empty line gives one empty token and a line of only white space gives
    none.
    """
    line = _col(line)
    stripped = F.rtrim(line, F.lit(ASCII_WHITESPACE))
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, WHITESPACE_CLASS, -1)))


def trim_ascii(c) -> Column:
    """Trim ASCII white space from both ends."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def number_text(c) -> Column:
    """A number as decimal text, ``'null'`` when missing.

    Doubles print in their shortest round-trip form with a fraction part
    (``30.0``, ``45.13``, ``-999.0``), integers as plain digits.
    """
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def nullable_text(c) -> Column:
    """A string, or ``'null'`` when missing."""
    return F.coalesce(_col(c), F.lit("null"))


def sensor_reading_text(sensor_id="sensor_id", ts_ms="ts_ms", temperature="temperature") -> Column:
    """The printed form of a reading: ``SensorReading(id,ms,temp)``."""
    return F.concat(
        F.lit("SensorReading("), nullable_text(sensor_id), F.lit(","),
        number_text(ts_ms), F.lit(","), number_text(temperature), F.lit(")"))


def json_object(*cols) -> Column:
    """A JSON object of the given columns that keeps null fields as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
