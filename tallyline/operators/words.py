"""Word counts over lines of text.

Tokens come from splitting on the single space character after trailing
spaces are removed, case-sensitive, punctuation attached. Counting explodes
tokens inside the scan stage and aggregates partially before the shuffle,
so frequent words and very long lines never gather raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.fields import space_tokens
from tallyline.operators.ordering import with_position

# A token kept by the filtered count: ASCII letters, digits and underscore.
ASCII_WORD = r"\A[A-Za-z0-9_]+\z"


def tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per token: ``word``."""
    return lines.select(F.explode(space_tokens(line_col)).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, count`` for every distinct token, empty tokens included."""
    return (tokens(lines, line_col).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def word_count_filtered(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, count`` for tokens that are whole ASCII words."""
    return (tokens(lines, line_col).where(F.col("word").rlike(ASCII_WORD))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def by_frequency(counts: DataFrame) -> DataFrame:
    """Counts with ``position``: by count descending, then word (code points)."""
    return with_position(counts, [F.desc("count"), F.asc("word")])


def export_lines(ranked: DataFrame) -> DataFrame:
    """``line, position`` with lines formatted as ``(word,count)``."""
    return ranked.select(
        F.format_string("(%s,%d)", "word", "count").alias("line"), "position")


def write_export(ranked: DataFrame, path: str) -> None:
    """Write the ``(word,count)`` lines in position order as a text folder.

    Fails if ``path`` exists. Rows are range-partitioned on position and
    sorted, so part files hold consecutive positions in name order.
    """
    (export_lines(ranked).repartitionByRange("position")
     .sortWithinPartitions("position").select("line")
     .write.mode("errorifexists").option("lineSep", "\n").text(path))
