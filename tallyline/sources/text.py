"""Text files read as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``value`` (the line, verbatim) and ``path`` for every line under
    ``folder``. Only ``\\n`` ends a line, so carriage returns and other
    whitespace stay part of the value."""
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True)
            .text(folder)
            .select("value", F.col("_metadata.file_path").alias("path")))
