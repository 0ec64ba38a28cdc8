"""Word-count queries over ``text_lines`` (path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import words
from tallyline.session import work_dir
from tallyline.sources import tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.text_lines(spark, folder)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of tokens split on single spaces, empty tokens included."""
    return words.word_count(_lines(spark, folder))


def word_count_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of tokens that are whole ASCII words."""
    return words.word_count_filtered(_lines(spark, folder))


def word_count_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Plain word counts with their place by frequency."""
    return words.by_frequency(words.word_count(_lines(spark, folder)))


def word_count_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sorted filtered counts as ``(word,count)`` text lines and
    return ``line, position``."""
    ranked = words.by_frequency(words.word_count_filtered(_lines(spark, folder)))
    words.write_export(ranked, work_dir(spark, "word-count-export"))
    return words.export_lines(ranked)


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole word-count job: count, filter, sort, write text.

    Returns ``word, count, position`` of what was written.
    """
    ranked = words.by_frequency(words.word_count_filtered(_lines(spark, folder)))
    words.write_export(ranked, work_dir(spark, "word-count-job"))
    return ranked.select("word", "count", "position")


# ------------------------------------------------------------ reference SQL

_TOKENS_CTE = """tokens AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines
)"""

WORD_COUNT_SQL = f"""WITH {_TOKENS_CTE}
SELECT word, count(*) AS count FROM tokens GROUP BY word"""

WORD_COUNT_FILTERED_SQL = f"""WITH {_TOKENS_CTE}
SELECT word, count(*) AS count FROM tokens
WHERE regexp_full_match(word, '[A-Za-z0-9_]+') GROUP BY word"""

WORD_COUNT_SORTED_SQL = f"""SELECT word, count,
  row_number() OVER (ORDER BY count DESC, word) AS position
FROM ({WORD_COUNT_SQL})"""

WORD_COUNT_JOB_SQL = f"""SELECT word, count,
  row_number() OVER (ORDER BY count DESC, word) AS position
FROM ({WORD_COUNT_FILTERED_SQL})"""

WORD_COUNT_EXPORT_SQL = f"""SELECT '(' || word || ',' || CAST(count AS VARCHAR) || ')' AS line,
  position FROM ({WORD_COUNT_JOB_SQL})"""
