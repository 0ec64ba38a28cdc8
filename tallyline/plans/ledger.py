"""Batch queries and the ledger job over payment statement lines.

Input tables: ``statement_lines`` (lines of landed statement files) and
``shop_accounts`` (the merchant account table of the relational source).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.statement import AMOUNT_SHAPE
from tallyline.operators import baskets, ledger
from tallyline.session import materialize, work_dir
from tallyline.sources import tables
from tallyline.sources.sinks import (append_table, ensure_database,
                                     save_orc_table, sql_identifier)

DEFAULT_DATABASE = "ledger"

# Quantile levels and accuracy of the approximate trade price quantiles.
PRICE_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 2000

# Monthly trade totals as SQL over a stored finance table.
TRADE_AMOUNT_SQL_TEXT = """
SELECT account_id, order_month, CAST(sum(price) AS DECIMAL(38,18)) AS price
FROM IDENTIFIER(:finance_table)
WHERE category = :category
GROUP BY account_id, order_month
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.statement_lines(spark, folder)


def _finance(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.finance(_lines(spark, folder))


def warehouse_location(spark: SparkSession, database: str) -> str:
    """A new folder for ``database``; used only when the catalog does not
    know the database yet, so tables never land on another session's files."""
    return f"{work_dir(spark, 'warehouse')}/{database}.db"


# ------------------------------------------------------------------ the job

def run_ledger_job(spark: SparkSession, lines: DataFrame,
                   database: str = DEFAULT_DATABASE,
                   trade_category: str = ledger.TRADE_CATEGORY,
                   reuse_parse: bool = True,
                   on_error: str = "quarantine") -> dict[str, str]:
    """Parse statement lines into ``finance``, then ``trade_amount_monthly``.

    Both ORC tables are replaced; unusable lines are replaced in the
    quarantine table ``statement_rejects``. The database is created if
    missing. The monthly totals are computed from the stored finance table.
    With ``reuse_parse`` the parsed lines are kept (memory, spilling to
    disk) for the two writes; without it they are parsed twice, which
    trades CPU for executor disk on very large inputs.

    ``on_error`` says what a line with a bad time or amount does: it goes to the
    quarantine, fails the job (``fail``), or has its whole file refused
    (``refuse``). In the last case ``finance`` also holds each row's file and
    line, and the table ``refused_files`` the first bad line of each refused
    file. Returns the table names.
    """
    if on_error not in ledger.ON_ERROR:
        raise ValueError(f"on_error must be one of {ledger.ON_ERROR}, not {on_error!r}")
    ensure_database(spark, database, warehouse_location(spark, database))
    classified, names = ledger.classify_lines(lines), {}
    if on_error == "fail":
        classified = ledger.fail_on_bad_values(classified)
    if on_error == "refuse":
        # Written once: the refusals must be known before any row is loaded.
        classified = materialize(classified.drop("_fields"), "classified-lines")
        names["refused_files"] = save_orc_table(
            ledger.refused_files(classified), database, "refused_files")
        classified = classified.join(
            spark.table(names["refused_files"]).select("file_name"), "file_name", "left_anti")
    elif reuse_parse:
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        extra = ledger.LINE_KEY if on_error == "refuse" else ()
        finance_name = save_orc_table(ledger.finance_from_classified(classified, extra),
                                      database, "finance")
        rejects = classified.where(F.col("reason").isNotNull()).select(
            *ledger.LINE_KEY, "value", "reason")
        rejects_name = save_orc_table(rejects, database, "statement_rejects")
    finally:
        classified.unpersist()
    monthly = ledger.trade_amount_monthly(spark.table(finance_name),
                                          trade_category)
    monthly_name = save_orc_table(monthly, database, "trade_amount_monthly")
    return {"finance": finance_name, "trade_amount_monthly": monthly_name,
            "statement_rejects": rejects_name, **names}


def run_ledger_job_on_folder(spark: SparkSession, input_folder: str,
                             database: str = DEFAULT_DATABASE,
                             trade_category: str = ledger.TRADE_CATEGORY,
                             on_error: str = "quarantine") -> dict[str, str]:
    """The ledger job over a folder of landed statement text files."""
    from tallyline.sources.landing import read_statement_folder
    return run_ledger_job(spark, read_statement_folder(spark, input_folder),
                          database, trade_category, on_error=on_error)


def ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole ledger job and return the stored monthly trade totals."""
    names = run_ledger_job(spark, _lines(spark, folder), "ledger_job")
    return spark.table(names["trade_amount_monthly"])


def ledger_strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the statement files that hold no bad time or amount; any other
    file is refused whole."""
    names = run_ledger_job(spark, _lines(spark, folder), "ledger_strict", on_error="refuse")
    return spark.table(names["finance"]).select(*ledger.LINE_KEY, *ledger.FINANCE_COLUMNS)


def buyer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop account, the buyers first won in each month and what they buy
    in that month and later ones."""
    return ledger.buyer_cohorts(_lines(spark, folder))


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Which items the same buyers buy from a shop account, to recommend items."""
    return baskets.items_bought_together(baskets.bought_items(_lines(spark, folder)))


def statement_balance_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Statements whose balance doesn't follow from the previous one, which shows
    missing or wrong statements."""
    return ledger.balance_gaps(_lines(spark, folder))


def shop_daily_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Trade payments by shop account and day, beside the same weekday a week before."""
    return ledger.daily_trade(_finance(spark, folder), tables.shop_accounts(spark, folder))


# ----------------------------------------------------------- stage queries

def ledger_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Statement lines with exactly eleven fields, as field arrays."""
    return ledger.valid_rows(_lines(spark, folder))


def ledger_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Statement time of each eleven-field line with its calendar keys."""
    return ledger.date_keys(_lines(spark, folder))


def ledger_finance(spark: SparkSession, folder: str) -> DataFrame:
    """The typed finance table: one row per usable statement line."""
    return _finance(spark, folder)


def ledger_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable lines with their reason, written to a quarantine table."""
    path = work_dir(spark, "statement-rejects")
    append_table(ledger.rejects(_lines(spark, folder)), path)
    return spark.read.parquet(path)


def ledger_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Finance rows of the trade payment category."""
    return ledger.trades(_finance(spark, folder))


def trade_amount_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact trade payment totals per account and month."""
    return ledger.trade_amount_monthly(_finance(spark, folder))


def trade_amount_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trade totals as a SQL query over the saved finance table."""
    names = run_ledger_job(spark, _lines(spark, folder), "ledger_sql")
    return spark.sql(TRADE_AMOUNT_SQL_TEXT,
                     args={"finance_table": names["finance"],
                           "category": ledger.TRADE_CATEGORY})


def ledger_orc_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save finance as an ORC catalog table (overwrite) and read it back."""
    database = "ledger_roundtrip"
    ensure_database(spark, database, warehouse_location(spark, database))
    name = save_orc_table(_finance(spark, folder), database, "finance")
    return spark.table(name)


def catalog_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Create the job tables, list them, drop them and list again.

    Returns ``step, database, table_name`` rows from each listing.
    """
    database = "ledger_lifecycle"
    names = run_ledger_job(spark, _lines(spark, folder), database)
    db = sql_identifier(database)

    def listing(step: str) -> DataFrame:
        shown = spark.sql(f"SHOW TABLES IN {db}").where(~F.col("isTemporary"))
        # SHOW TABLES runs eagerly; the DataFrame holds the listing itself.
        return shown.select(F.lit(step).alias("step"),
                            F.col("namespace").alias("database"),
                            F.col("tableName").alias("table_name"))

    created = listing("created")
    for name in names.values():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    dropped = listing("dropped")
    return created.unionByName(dropped)


def category_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Finance rows and money-in totals per category and month."""
    return ledger.category_monthly_totals(_finance(spark, folder))


def refund_ratio_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds against trade payments per account and month."""
    return ledger.refund_ratio(_finance(spark, folder))


def account_monthly_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Closing balance per statement account and month."""
    return ledger.monthly_closing_balance(_lines(spark, folder))


def top_accounts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts with the largest trade totals in each month."""
    return ledger.top_accounts_by_month(trade_amount_monthly(spark, folder))


def unmatched_statement_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Statement accounts with no shop account of that login."""
    return ledger.unmatched_accounts(_finance(spark, folder),
                                     tables.shop_accounts(spark, folder))


def statement_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: lines, usable lines and rejects per reason."""
    return ledger.file_report(_lines(spark, folder))


def ledger_dedup_statements(spark: SparkSession, folder: str) -> DataFrame:
    """One finance row per transaction number across re-exports."""
    return ledger.dedup_statements(_lines(spark, folder))


def trade_amount_by_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trade totals with the matching shop account."""
    return ledger.trade_amount_by_shop(trade_amount_monthly(spark, folder),
                                       tables.shop_accounts(spark, folder))


def approx_trade_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90 and p99 trade price per month.

    ``percentile_approx`` keeps a small mergeable quantile summary per month
    and task; its rank error is about ``n / accuracy``.
    """
    trades = ledger.trades(_finance(spark, folder))
    q = F.percentile_approx(F.col("price").cast("double"),
                            list(PRICE_QUANTILES), QUANTILE_ACCURACY)
    out = trades.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("trades"), q.alias("_q"))
    return out.select("order_month", "trades",
                      *[F.col("_q")[i].alias(name)
                        for i, name in enumerate(("p50", "p90", "p99"))])


# ------------------------------------------------------------ reference SQL

_LINES_CTE = f"""
split_lines AS (
  SELECT file_name, line_no, value, landed_at,
         string_split(rtrim(value, chr(9)), chr(9)) AS f
  FROM statement_lines
),
timed AS (
  SELECT *, f[11] AS raw_time,
    CASE WHEN len(f) = 11 AND regexp_full_match(f[11],
           '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
          AND CAST(string_split(regexp_replace(f[11], '[- :]', '|', 'g'), '|')[4] AS INT) <= 23
          AND CAST(string_split(regexp_replace(f[11], '[- :]', '|', 'g'), '|')[5] AS INT) <= 59
          AND CAST(string_split(regexp_replace(f[11], '[- :]', '|', 'g'), '|')[6] AS INT) <= 59
        THEN TRY_CAST(printf('%04d-%02d-%02d',
               CAST(string_split(regexp_replace(f[11], '[- :]', '|', 'g'), '|')[1] AS INT),
               CAST(string_split(regexp_replace(f[11], '[- :]', '|', 'g'), '|')[2] AS INT),
               CAST(string_split(regexp_replace(f[11], '[- :]', '|', 'g'), '|')[3] AS INT)) AS DATE)
    END AS order_time,
    CASE WHEN len(f) = 11 AND regexp_full_match(trim(f[7]), '{AMOUNT_SHAPE[2:-2]}')
         THEN TRY_CAST(trim(f[7]) AS DECIMAL(38,18)) END AS price
  FROM split_lines
),
classified AS (
  SELECT *,
    CASE WHEN len(f) <> 11 THEN 'field_count'
         WHEN order_time IS NULL THEN 'bad_time'
         WHEN price IS NULL THEN 'bad_amount' END AS reason
  FROM timed
),
finance AS (
  SELECT f[2] AS category, f[3] AS order_num, f[5] AS account_id, price,
    f[10] AS item,
    CAST(year(order_time) AS INT) AS order_year,
    CAST(year(order_time) * 100 + month(order_time) AS INT) AS order_month,
    CAST(year(order_time) * 10000 + month(order_time) * 100 + day(order_time) AS INT) AS order_date,
    order_time, file_name, line_no, landed_at
  FROM classified WHERE reason IS NULL
)"""

_FINANCE_COLS = ("category, order_num, account_id, price, item, order_year, "
                 "order_month, order_date, order_time")

LEDGER_VALID_ROWS_SQL = f"""WITH {_LINES_CTE}
SELECT file_name, line_no, f AS fields FROM split_lines WHERE len(f) = 11"""

LEDGER_DATE_KEYS_SQL = f"""WITH {_LINES_CTE}
SELECT file_name, line_no, raw_time,
  CAST(year(order_time) AS INT) AS order_year,
  CAST(year(order_time) * 100 + month(order_time) AS INT) AS order_month,
  CAST(year(order_time) * 10000 + month(order_time) * 100 + day(order_time) AS INT) AS order_date,
  order_time
FROM timed WHERE len(f) = 11"""

LEDGER_FINANCE_SQL = f"WITH {_LINES_CTE}\nSELECT {_FINANCE_COLS} FROM finance"

LEDGER_REJECTS_SQL = f"""WITH {_LINES_CTE}
SELECT file_name, line_no, value, reason FROM classified WHERE reason IS NOT NULL"""

LEDGER_TRADES_SQL = (f"WITH {_LINES_CTE}\nSELECT {_FINANCE_COLS} FROM finance "
                     f"WHERE category = '{ledger.TRADE_CATEGORY}'")

TRADE_AMOUNT_MONTHLY_SQL = f"""WITH {_LINES_CTE}
SELECT account_id, order_month, CAST(sum(price) AS DECIMAL(38,18)) AS price
FROM finance WHERE category = '{ledger.TRADE_CATEGORY}'
GROUP BY account_id, order_month"""

CATEGORY_MONTHLY_TOTALS_SQL = f"""WITH {_LINES_CTE}
SELECT category, order_month, count(*) AS rows,
  CAST(sum(price) AS DECIMAL(38,18)) AS price
FROM finance GROUP BY category, order_month"""

TOP_ACCOUNTS_BY_MONTH_SQL = f"""WITH {_LINES_CTE},
monthly AS (
  SELECT account_id, order_month, CAST(sum(price) AS DECIMAL(38,18)) AS price
  FROM finance WHERE category = '{ledger.TRADE_CATEGORY}'
  GROUP BY account_id, order_month
)
SELECT order_month, CAST(rank AS INT) AS rank, account_id, price FROM (
  SELECT *, row_number() OVER (PARTITION BY order_month
    ORDER BY price DESC, account_id ASC) AS rank FROM monthly)
WHERE rank <= 10"""

UNMATCHED_STATEMENT_ACCOUNTS_SQL = f"""WITH {_LINES_CTE}
SELECT account_id, count(*) AS rows FROM finance
WHERE account_id NOT IN (SELECT login FROM shop_accounts WHERE login IS NOT NULL)
GROUP BY account_id"""

REFUND_RATIO_BY_ACCOUNT_SQL = f"""WITH {_LINES_CTE},
sums AS (
  SELECT account_id, order_month,
    CAST(coalesce(sum(price) FILTER (WHERE category = '{ledger.TRADE_CATEGORY}'), 0)
         AS DECIMAL(38,18)) AS trade_price,
    CAST(coalesce(sum(price) FILTER (WHERE category = '{ledger.REFUND_CATEGORY}'), 0)
         AS DECIMAL(38,18)) AS refund_price,
    count(*) FILTER (WHERE category = '{ledger.REFUND_CATEGORY}') AS refunds
  FROM finance
  WHERE category IN ('{ledger.TRADE_CATEGORY}', '{ledger.REFUND_CATEGORY}')
  GROUP BY account_id, order_month
)
SELECT account_id, order_month, trade_price, refund_price, refunds,
  CASE WHEN trade_price <> 0
       THEN round(CAST(refund_price AS DOUBLE) / CAST(trade_price AS DOUBLE), 6) END
    AS refund_ratio
FROM sums"""

ACCOUNT_MONTHLY_BALANCE_SQL = f"""WITH {_LINES_CTE},
usable AS (
  SELECT f[5] AS account_id,
    CAST(year(order_time) * 100 + month(order_time) AS INT) AS order_month,
    CASE WHEN regexp_full_match(trim(f[9]), '{AMOUNT_SHAPE[2:-2]}')
         THEN TRY_CAST(trim(f[9]) AS DECIMAL(38,18)) END AS balance,
    order_time,
    CAST(string_split(string_split(f[11], ' ')[-1], ':')[1] AS INT) AS h,
    CAST(string_split(string_split(f[11], ' ')[-1], ':')[2] AS INT) AS m,
    CAST(string_split(string_split(f[11], ' ')[-1], ':')[3] AS INT) AS s,
    landed_at, file_name, line_no
  FROM classified WHERE reason IS NULL
)
SELECT account_id, order_month,
  CAST(arg_max(balance, (order_time, h, m, s, landed_at, file_name, line_no)) AS DECIMAL(38,18))
    AS closing_balance,
  count(*) AS lines
FROM usable WHERE balance IS NOT NULL
GROUP BY account_id, order_month"""

STATEMENT_FILE_REPORT_SQL = f"""WITH {_LINES_CTE}
SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines,
  count(*) FILTER (WHERE reason IS NULL) AS usable,
  count(*) FILTER (WHERE reason = 'field_count') AS field_count,
  count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
  count(*) FILTER (WHERE reason = 'bad_amount') AS bad_amount
FROM classified GROUP BY file_name"""

LEDGER_DEDUP_STATEMENTS_SQL = f"""WITH {_LINES_CTE}
SELECT order_num, category, account_id, price, item, order_year, order_month,
  order_date, order_time, file_name FROM (
  SELECT *, row_number() OVER (PARTITION BY order_num
    ORDER BY landed_at, file_name, line_no) AS rn FROM finance)
WHERE rn = 1"""

LEDGER_STRICT_LOAD_SQL = f"""WITH {_LINES_CTE}
SELECT file_name, line_no, {_FINANCE_COLS} FROM finance WHERE file_name NOT IN (
  SELECT file_name FROM classified WHERE reason IN ('bad_time', 'bad_amount'))"""

BUYER_COHORTS_SQL = f"""WITH {_LINES_CTE},
firsts AS (
  SELECT f[5] AS account_id, f[6] AS buyer, price, f[2] AS category,
    CAST(year(order_time) * 100 + month(order_time) AS INT) AS order_month
  FROM (SELECT *, row_number() OVER (PARTITION BY f[3]
    ORDER BY landed_at, file_name, line_no) AS rn FROM classified WHERE reason IS NULL)
  WHERE rn = 1),
bought AS (
  SELECT *, min(order_month) OVER (PARTITION BY account_id, buyer) AS cohort_month FROM firsts
  WHERE category = '{ledger.TRADE_CATEGORY}' AND buyer NOT IN ('', '{ledger.NO_BUYER}'))
SELECT account_id, cohort_month, order_month, count(DISTINCT buyer) AS buyers,
  CAST(sum(price) AS DECIMAL(38,18)) AS price
FROM bought GROUP BY account_id, cohort_month, order_month"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""WITH {_LINES_CTE},
bought AS (
  SELECT DISTINCT f[5] AS account_id, f[6] AS buyer, trim(f[10], ' ') AS item
  FROM (SELECT *, row_number() OVER (PARTITION BY f[3]
    ORDER BY landed_at, file_name, line_no) AS rn FROM classified WHERE reason IS NULL)
  WHERE rn = 1 AND f[2] = '{ledger.TRADE_CATEGORY}' AND f[6] NOT IN ('', '{ledger.NO_BUYER}')
    AND trim(f[10], ' ') <> ''),
items AS (SELECT account_id, item, count(*) AS n FROM bought GROUP BY ALL),
accounts AS (SELECT account_id, count(DISTINCT buyer) AS n FROM bought GROUP BY ALL),
pairs AS (
  SELECT a.account_id, a.item AS item_a, b.item AS item_b, count(*) AS buyers
  FROM bought a JOIN bought b
    ON a.account_id = b.account_id AND a.buyer = b.buyer AND a.item < b.item
  GROUP BY ALL)
SELECT p.*, a.n AS buyers_a, b.n AS buyers_b, p.buyers * c.n / (a.n * b.n) AS lift
FROM pairs p
JOIN items a ON a.account_id = p.account_id AND a.item = p.item_a
JOIN items b ON b.account_id = p.account_id AND b.item = p.item_b
JOIN accounts c ON c.account_id = p.account_id"""

def _amount_sql(field: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({field}), '{AMOUNT_SHAPE[2:-2]}')
    THEN TRY_CAST(trim({field}) AS DECIMAL(38,18)) END"""


STATEMENT_BALANCE_GAPS_SQL = f"""WITH {_LINES_CTE},
once AS (
  SELECT f[3] AS order_num, f[5] AS account_id, price, {_amount_sql('f[8]')} AS money_out,
    {_amount_sql('f[9]')} AS balance, landed_at, file_name, line_no,
    list_transform(regexp_extract_all(raw_time, '[0-9]+'), lambda n: CAST(n AS INT)) AS moment
  FROM (SELECT *, row_number() OVER (PARTITION BY f[3]
    ORDER BY landed_at, file_name, line_no) AS rn FROM classified WHERE reason IS NULL)
  WHERE rn = 1),
follows AS (
  SELECT *, lag(order_num) OVER w AS previous_order_num,
    CAST(lag(balance) OVER w + price - money_out AS DECIMAL(38,18)) AS expected
  FROM once WHERE money_out IS NOT NULL AND balance IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY moment, landed_at, file_name, line_no))
SELECT order_num, account_id, previous_order_num, expected, balance,
  CAST(balance - expected AS DECIMAL(38,18)) AS difference
FROM follows WHERE balance <> expected"""

SHOP_DAILY_TRADE_SQL = f"""WITH {_LINES_CTE},
daily AS (SELECT account_id, order_time AS day, sum(price) AS price FROM finance
  WHERE category = '{ledger.TRADE_CATEGORY}' GROUP BY account_id, order_time),
days AS (SELECT account_id, day FROM daily UNION SELECT account_id, CAST(day + 7 AS DATE) FROM daily),
shops AS (SELECT login, min(account_id) AS shop_account_id, arg_min(shop_name, account_id) AS shop_name
  FROM (SELECT login, account_id, coalesce(shop_name, chr(0)) AS shop_name FROM shop_accounts) GROUP BY login)
SELECT d.account_id, d.day, shop_account_id, nullif(shop_name, chr(0)) AS shop_name,
  CAST(coalesce(t.price, 0) AS DECIMAL(38,18)) AS price,
  CAST(coalesce(b.price, 0) AS DECIMAL(38,18)) AS price_week_before,
  CAST(coalesce(t.price, 0) - coalesce(b.price, 0) AS DECIMAL(38,18)) AS change
FROM days d LEFT JOIN daily t ON d.account_id = t.account_id AND d.day = t.day
LEFT JOIN daily b ON d.account_id = b.account_id AND d.day = b.day + 7
LEFT JOIN shops ON d.account_id = login
WHERE d.day <= (SELECT max(day) FROM daily)"""

TRADE_AMOUNT_BY_SHOP_SQL = f"""WITH {_LINES_CTE},
monthly AS (
  SELECT account_id, order_month, CAST(sum(price) AS DECIMAL(38,18)) AS price
  FROM finance WHERE category = '{ledger.TRADE_CATEGORY}'
  GROUP BY account_id, order_month
),
shops AS (
  SELECT login, account_id AS shop_account_id, shop_name FROM (
    SELECT *, row_number() OVER (PARTITION BY login ORDER BY account_id) AS rn
    FROM shop_accounts) WHERE rn = 1
)
SELECT m.account_id, m.order_month, m.price, s.shop_account_id, s.shop_name
FROM monthly m LEFT JOIN shops s ON m.account_id = s.login"""


# ------------------------------------------------------ graph and increments

# Counterparty value that stands for "no counterparty".
NO_COUNTERPARTY = "dummy"


def transfer_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the own-account / counterparty graph."""
    from tallyline.functions.fields import field
    from tallyline.operators.graph import (connected_components,
                                           with_component_size)
    rows = ledger.valid_rows(_lines(spark, folder))
    pairs = rows.select(field("fields", 4).alias("a"), field("fields", 5).alias("b"))

    def is_node(c):
        return F.col(c).isNotNull() & (F.col(c) != "") & (F.col(c) != NO_COUNTERPARTY)

    nodes = (pairs.where(is_node("a")).select(F.col("a").alias("node"))
             .unionByName(pairs.where(is_node("b")).select(F.col("b").alias("node"))))
    edges = pairs.where(is_node("a") & is_node("b"))
    return with_component_size(connected_components(nodes, edges))


def trade_amount_monthly_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Process landed files one UTC landing date at a time, oldest first,
    updating only the account-months each batch touches; a second pass over
    all dates (as after a restart) adds nothing."""
    from tallyline.operators.incremental import IncrementalTradeTotals
    lines = _lines(spark, folder)
    path = work_dir(spark, "trade-totals")
    # The UTC landing dates drive the batches; there is one per day.
    utc_day = F.floor(F.unix_seconds("landed_at") / 86400).cast("bigint")
    days = [r[0] for r in lines.select(utc_day.alias("d")).distinct()
            .orderBy("d").collect()]

    def landed_on(day):
        # A plain range of times, which the scan uses to skip row groups.
        start, end = (F.timestamp_seconds(F.lit((day + k) * 86400)) for k in (0, 1))
        return lines.where((F.col("landed_at") >= start) & (F.col("landed_at") < end))

    totals = IncrementalTradeTotals(spark, path)
    for day in days:
        totals.process(landed_on(day))
    if days:
        # A restarted job that is handed the last batch again adds nothing.
        IncrementalTradeTotals(spark, path).process(landed_on(days[-1]))
    current = totals.current()
    if current is None:
        return spark.createDataFrame([], "account_id string, order_month int, "
                                         "price decimal(38,18)")
    return current


TRADE_AMOUNT_MONTHLY_INCREMENTAL_SQL = TRADE_AMOUNT_MONTHLY_SQL
