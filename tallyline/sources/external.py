"""External delimited tables: a schema declared over files, read on query.

The files stay where they are; dropping the table leaves them. The raw
table is declared over the folder with the text source (one row per line,
empty lines skipped) and a view applies the schema: fields are split on the
separator with no quoting or escaping, field i fills column i, missing
fields are NULL, extra fields are ignored, the literal ``\\N`` is NULL and
empty strings stay empty strings. A decimal column holds a number only
when the field, trimmed of spaces, is a plain signed decimal; thousands
separators and other text give NULL. (Spark's CSV reader cannot keep empty
fields apart from NULL once another null marker is chosen, and its locale
decimal parser accepts thousands separators, hence the text source.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.sinks import sql_identifier

# Columns of a payment statement line, in file order.
STATEMENT_COLUMNS = (
    ("kind", "string"), ("category", "string"), ("trade_no", "string"),
    ("merchant_no", "string"), ("account", "string"), ("counterparty", "string"),
    ("money_in", "decimal(38,18)"), ("money_out", "decimal(38,18)"),
    ("balance", "decimal(38,18)"), ("item", "string"), ("trade_time", "string"),
)

# A decimal field after trimming spaces: optional sign, digits, optional
# point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+([.][0-9]+)?$"


def declare_external_table(spark: SparkSession, name: str, location: str,
                           columns=STATEMENT_COLUMNS, sep: str = "\t") -> DataFrame:
    """Declare ``name`` over the files in ``location`` and return it.

    Creates ``<name>_raw`` (one text column, the line) and the typed view
    ``name`` over it.
    """
    raw = sql_identifier(name + "_raw")
    view = sql_identifier(name)
    spark.sql(f"DROP VIEW IF EXISTS {view}")
    spark.sql(f"DROP TABLE IF EXISTS {raw}")
    spark.sql(f"""
        CREATE TABLE {raw} (value STRING) USING text
        OPTIONS (lineSep '\\n', recursiveFileLookup 'true')
        LOCATION '{location}'""")
    sep_regex = "\\\\t" if sep == "\t" else "\\\\" + sep
    typed = []
    for i, (c, t) in enumerate(columns):
        col = sql_identifier(c)
        raw_field = f"nullif(get(f, {i}), '\\\\N')"
        if t.startswith("decimal"):
            typed.append(f"CASE WHEN trim({raw_field}) RLIKE '{PLAIN_DECIMAL}' "
                         f"THEN try_cast(trim({raw_field}) AS {t}) END AS {col}")
        else:
            typed.append(f"{raw_field} AS {col}")
    spark.sql(f"""
        CREATE VIEW {view} AS SELECT {', '.join(typed)}
        FROM (SELECT split(value, '{sep_regex}', -1) AS f FROM {raw}
              WHERE value <> '')""")
    return spark.table(name)


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop the view and the raw table; the files are kept."""
    spark.sql(f"DROP VIEW IF EXISTS {sql_identifier(name)}")
    spark.sql(f"DROP TABLE IF EXISTS {sql_identifier(name + '_raw')}")
