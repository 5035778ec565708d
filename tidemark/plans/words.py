"""Word-count jobs over free-text lines received on a socket.

Lines split into words at single white-space characters, exactly as the
word-count jobs always did: leading and inner empty tokens stay, trailing
ones go, case and accents are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import split_whitespace
from tidemark.functions.time import epoch_ms, window_start
from tidemark.operators.running import running_count
from tidemark.sources import tables


def tokens(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence with its 0-based ``position`` in the line."""
    keep = keep or ["line_id"]
    return lines.select(*keep, F.posexplode(split_whitespace("line")).alias("position", "word"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence of every line, with line id and position."""
    return tokens(tables.word_lines(spark, data_dir))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word occurrence, in (line, position) order, how many times the
    word has occurred so far, this occurrence included.

    A frequent word is not a hot spot: the occurrences are cut into buckets
    of line ids and each bucket only adds the counts carried in from earlier
    buckets (see :mod:`tidemark.operators.scan`)."""
    occurrences = tokens(tables.word_lines(spark, data_dir))
    counted = running_count(occurrences, ["word"], ["line_id", "position"],
                            sample=tables.word_lines(spark, data_dir))
    return counted.select("line_id", "position", "word", "count")


def windowed_word_count(spark: SparkSession, data_dir: str, size_ms: int = 5000) -> DataFrame:
    """Occurrences of each word per 5 s tumbling window of arrival time."""
    occurrences = tokens(tables.word_lines(spark, data_dir), keep=["line_id", "received_ts"])
    start = window_start(epoch_ms("received_ts"), size_ms)
    return (occurrences.groupBy("word", start.alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("word", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"), "count"))


def trending_words(spark: SparkSession, data_dir: str, most: int = 10, hour_ms: int = 3_600_000) -> DataFrame:
    """The ``most`` words of each hour whose use rose most since the hour before.

    A word has one row per hour once it is counted, and Spark keeps the best of each task before it brings an hour's
    words together, so neither a frequent word nor an hour fills a task."""
    start = window_start(epoch_ms("received_ts"), hour_ms).alias("hour_start_ms")
    counts = tokens(tables.word_lines(spark, data_dir), keep=["received_ts"]).groupBy("word", start).agg(
        F.count(F.lit(1)).alias("count"))
    earlier = Window.partitionBy("word").orderBy("hour_start_ms").rangeBetween(-hour_ms, -hour_ms)
    rising = counts.withColumn("count_before", F.coalesce(F.max("count").over(earlier), F.lit(0))).where(
        "count > count_before")
    order = [(F.col("count") - F.col("count_before")).desc(), F.col("count").desc(), F.col("word")]
    ranked = rising.withColumn("rank", F.row_number().over(Window.partitionBy("hour_start_ms").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).select("hour_start_ms", "rank", "word", "count", "count_before")


def windowed_word_count_from_folder(spark: SparkSession, folder: str, size_ms: int = 5000) -> DataFrame:
    """The same count over plain text files, using each line's file
    modification time as its arrival time."""
    lines = (spark.read.text(folder).withColumn("received_ts", F.col("_metadata.file_modification_time"))
             .withColumnRenamed("value", "line"))
    occurrences = tokens(lines, keep=["received_ts"])
    start = window_start(epoch_ms("received_ts"), size_ms)
    return (occurrences.groupBy("word", start.alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select("word", "window_start_ms",
                    (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"), "count"))


# DuckDB statements of the results (the tests compare the jobs with them).
_WS_CLASS = r"[ \t\n\x0B\f\r]"

TOKENIZE_LINES_SQL = f"""
WITH l AS (
  SELECT line_id, received_ts,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '{_WS_CLASS}+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '{_WS_CLASS}+$', ''), '{_WS_CLASS}')
         END AS words
  FROM word_lines)
SELECT line_id, CAST(unnest(range(len(words))) AS INTEGER) AS position, unnest(words) AS word FROM l"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, position, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, position ROWS UNBOUNDED PRECEDING) AS count
FROM ({TOKENIZE_LINES_SQL})"""

WINDOWED_WORD_COUNT_SQL = f"""
WITH t AS (
  SELECT w.word, epoch_us(l.received_ts) // 1000 AS ms
  FROM ({TOKENIZE_LINES_SQL}) w JOIN word_lines l USING (line_id))
SELECT word, ms - ((ms % 5000) + 5000) % 5000 AS window_start_ms,
       ms - ((ms % 5000) + 5000) % 5000 + 5000 AS window_end_ms, count(*) AS count
FROM t GROUP BY ALL"""

TRENDING_WORDS_SQL = f"""
WITH c AS (SELECT word, window_start_ms - window_start_ms % 3600000 AS hour_start_ms, sum(count)::BIGINT AS count
           FROM ({WINDOWED_WORD_COUNT_SQL}) GROUP BY ALL),
r AS (SELECT c.*, coalesce(b.count, 0) AS count_before
      FROM c LEFT JOIN c b ON b.word = c.word AND b.hour_start_ms = c.hour_start_ms - 3600000)
SELECT hour_start_ms, row_number() OVER (PARTITION BY hour_start_ms ORDER BY count - count_before DESC, count DESC, word)::INT AS rank,
       word, count, count_before
FROM r WHERE count > count_before QUALIFY rank <= 10"""
