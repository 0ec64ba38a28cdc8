"""Payment statement lines into the typed finance table and its summaries.

A statement line holds eleven tab-separated fields once trailing tabs are
dropped. Five are kept (category, transaction number, own account, money
in, item) plus the calendar keys of the statement time. A line is usable
when it has eleven fields, a valid time and a valid money-in amount; other
lines go to a quarantine with the first failing reason. Re-exported lines
are kept as they are unless the caller deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.fields import field, split_fields
from tallyline.functions.statement import (PRICE_TYPE, calendar_keys,
                                           parse_amount, statement_date)
from tallyline.operators.ordering import with_neighbours
from tallyline.session import materialize

# Category of trade payments, the only category in the monthly trade totals.
TRADE_CATEGORY = "交易付款"

FIELD_COUNT = 11

FINANCE_COLUMNS = ("category", "order_num", "account_id", "price", "item",
                   "order_year", "order_month", "order_date", "order_time")

LINE_KEY = ("file_name", "line_no")

# What a job does with lines that have a bad time or amount: set them aside,
# fail, or refuse their whole files.
ON_ERROR = ("quarantine", "fail", "refuse")

REASON_FIELDS = "field_count"
REASON_TIME = "bad_time"
REASON_AMOUNT = "bad_amount"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_fields``, the typed finance columns and ``reason``.

    ``reason`` is NULL for usable lines, else the first of ``field_count``,
    ``bad_time`` and ``bad_amount`` that applies.

    The time and amount are parsed inside a one-element ``inline``: a filter
    on generated columns cannot be pushed below the generator, so the
    parse runs once per line instead of once in the filter and again in
    the projection.
    """
    fields = split_fields("value", "\t")
    staged = lines.select("*", fields.alias("_fields"))
    f = F.col("_fields")
    typed = staged.select("*", F.inline(F.array(F.struct(
        statement_date(field(f, 10)).alias("order_time"),
        parse_amount(field(f, 6)).alias("price")))))
    ok_width = F.coalesce(F.size(f) == FIELD_COUNT, F.lit(False))
    reason = (F.when(~ok_width, F.lit(REASON_FIELDS))
              .when(F.col("order_time").isNull(), F.lit(REASON_TIME))
              .when(F.col("price").isNull(), F.lit(REASON_AMOUNT)))
    return typed.select(
        "*",
        field(f, 1).alias("category"), field(f, 2).alias("order_num"),
        field(f, 4).alias("account_id"), field(f, 9).alias("item"),
        reason.alias("reason"))


def fail_on_bad_values(classified: DataFrame) -> DataFrame:
    """``classified`` lines, failing on the first with a bad time or amount."""
    place = F.concat_ws(":", "file_name", F.col("line_no").cast("string"))
    return classified.withColumn("reason", F.when(
        F.col("reason").isin(REASON_TIME, REASON_AMOUNT),
        F.raise_error(F.concat_ws(" ", "reason", F.lit("in"), place)).cast("string"))
        .otherwise(F.col("reason")))


def refused_files(classified: DataFrame) -> DataFrame:
    """``file_name, line_no, reason``: files that hold a bad time or amount, each
    with the first such line. One partial aggregate, so a large file's lines
    never gather in one task."""
    bad = classified.where(F.col("reason").isin(REASON_TIME, REASON_AMOUNT))
    return bad.groupBy("file_name").agg(F.min(F.struct("line_no", "reason")).alias("_first")).select(
        "file_name", "_first.line_no", "_first.reason")


def valid_rows(lines: DataFrame) -> DataFrame:
    """Lines with exactly eleven fields: ``file_name, line_no, fields``."""
    fields = split_fields("value", "\t")
    return (lines.where(F.size(fields) == FIELD_COUNT)
            .select(*LINE_KEY, fields.alias("fields")))


def date_keys(lines: DataFrame) -> DataFrame:
    """Calendar keys of each eleven-field line; all NULL for a bad time."""
    rows = valid_rows(lines)
    raw = field("fields", 10)
    date = statement_date(raw)
    return rows.select(*LINE_KEY, raw.alias("raw_time"),
                       *calendar_keys(date), date.alias("order_time"))


def finance_from_classified(classified: DataFrame,
                            extra: tuple[str, ...] = ()) -> DataFrame:
    """Finance rows of classified lines (plus ``extra`` line columns)."""
    return classified.where(F.col("reason").isNull()).select(
        "category", "order_num", "account_id",
        F.col("price").cast(PRICE_TYPE).alias("price"), "item",
        *calendar_keys("order_time"), "order_time", *extra)


def finance(lines: DataFrame) -> DataFrame:
    """The typed finance table: one row per usable line."""
    return finance_from_classified(classify_lines(lines))


def rejects(lines: DataFrame) -> DataFrame:
    """Unusable lines with ``reason``: ``file_name, line_no, value, reason``."""
    return (classify_lines(lines).where(F.col("reason").isNotNull())
            .select(*LINE_KEY, "value", "reason"))


def trades(finance_rows: DataFrame, category: str = TRADE_CATEGORY) -> DataFrame:
    """Finance rows whose category equals ``category`` exactly."""
    return finance_rows.where(F.col("category") == F.lit(category))


def trade_amount_monthly(finance_rows: DataFrame,
                         category: str = TRADE_CATEGORY) -> DataFrame:
    """Exact sum of trade prices per (account_id, order_month)."""
    return (trades(finance_rows, category)
            .groupBy("account_id", "order_month")
            .agg(F.sum("price").cast(PRICE_TYPE).alias("price")))


# Category of refunds.
REFUND_CATEGORY = "退款"


def refund_ratio(finance_rows: DataFrame, trade_category: str = TRADE_CATEGORY,
                 refund_category: str = REFUND_CATEGORY) -> DataFrame:
    """Trade and refund amounts per (account_id, order_month) and their ratio.

    One row per account-month with a trade or a refund; ``refund_ratio`` is
    refunds / trades rounded to six places, NULL when there were no trades
    (or they sum to zero).
    One partial aggregation with conditional sums; no join.
    """
    cat = F.col("category")
    rows = finance_rows.where(cat.isin(trade_category, refund_category))
    zero = F.lit(0).cast(PRICE_TYPE)
    sums = rows.groupBy("account_id", "order_month").agg(
        F.coalesce(F.sum(F.when(cat == trade_category, F.col("price"))), zero)
        .cast(PRICE_TYPE).alias("trade_price"),
        F.coalesce(F.sum(F.when(cat == refund_category, F.col("price"))), zero)
        .cast(PRICE_TYPE).alias("refund_price"),
        F.count(F.when(cat == refund_category, 1)).alias("refunds"))
    ratio = F.when(F.col("trade_price") != 0, F.round(
        F.col("refund_price").cast("double") / F.col("trade_price").cast("double"), 6))
    return sums.select("account_id", "order_month", "trade_price", "refund_price",
                       "refunds", ratio.alias("refund_ratio"))


def monthly_closing_balance(lines: DataFrame) -> DataFrame:
    """Balance after each account's last usable statement line of a month.

    The last line is the one with the latest statement time, then the
    latest landing, file name and line number. Lines whose balance field is
    not a valid amount are skipped. ``max_by`` over a struct ordering key is
    a partial aggregate, so a busy account is reduced on the map side.
    """
    c = classify_lines(lines)
    raw_time = field("_fields", 10)
    clock = F.split(F.substring_index(raw_time, " ", -1), ":", -1)
    order = F.struct(F.col("order_time"),
                     *[F.get(clock, i).try_cast("int") for i in range(3)],
                     F.col("landed_at"), F.col("file_name"), F.col("line_no"))
    usable = c.where(F.col("reason").isNull()).select(
        "account_id", *calendar_keys("order_time")[1:2],
        parse_amount(field("_fields", 8)).alias("balance"), order.alias("_at"))
    usable = usable.where(F.col("balance").isNotNull())
    return (usable.groupBy("account_id", "order_month")
            .agg(F.max_by("balance", "_at").cast(PRICE_TYPE).alias("closing_balance"),
                 F.count(F.lit(1)).alias("lines")))


def category_monthly_totals(finance_rows: DataFrame) -> DataFrame:
    """Row count and money-in sum per (category, order_month)."""
    return (finance_rows.groupBy("category", "order_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("price").cast(PRICE_TYPE).alias("price")))


def top_accounts_by_month(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest amount in each month.

    Ties in price are broken by account_id. Spark plans the filtered
    ``row_number`` as a partial per-task top-k before the shuffle, so a
    month's many accounts never reach one task in full.
    """
    order = Window.partitionBy("order_month").orderBy(
        F.desc("price"), F.asc("account_id"))
    return (monthly.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("order_month", F.col("rank").cast("int").alias("rank"),
                    "account_id", "price"))


def dedup_statements(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One finance row per transaction number across re-exported files, with
    ``extra`` columns of the classified lines.

    The kept line comes from the file landed first, then the smallest
    file name, then the smallest line number. ``min`` over a struct
    aggregates partially, so heavily repeated numbers stay cheap. Each task
    sorts its rows for that, so they are first dealt into parts of bounded size.
    """
    usable = finance_from_classified(
        classify_lines(lines).withColumn("buyer", field("_fields", 5)),
        extra=("landed_at", "file_name", "line_no", *extra)).hint("rebalance")
    payload = [*(c for c in FINANCE_COLUMNS if c != "order_num"), *extra]
    best = usable.groupBy("order_num").agg(F.min(F.struct(
        "landed_at", "file_name", "line_no", *payload)).alias("_b"))
    return best.select("order_num", *[F.col("_b." + c).alias(c) for c in payload],
                       F.col("_b.file_name").alias("file_name"))


# Counterparty of payments whose buyer isn't known.
NO_BUYER = "dummy"


def buyer_cohorts(lines: DataFrame, category: str = TRADE_CATEGORY) -> DataFrame:
    """How buyers first won in ``cohort_month`` go on buying from an account:
    ``account_id, cohort_month, order_month, buyers, price``.

    Trades are first summed by account, buyer and month, which splits a busy
    account over all its buyers. A buyer's months are few, so they are gathered
    to find the first, and no row is joined or sorted.
    """
    trades_ = trades(dedup_statements(lines, extra=("buyer",)), category).where(
        F.col("buyer").isNotNull() & ~F.col("buyer").isin("", NO_BUYER))
    months = trades_.groupBy("account_id", "buyer", "order_month").agg(F.sum("price").alias("price"))
    buyers = months.groupBy("account_id", "buyer").agg(
        F.min("order_month").alias("cohort_month"),
        F.collect_list(F.struct("order_month", "price")).alias("months"))
    return (buyers.select("account_id", "cohort_month", F.inline("months"))
            .groupBy("account_id", "cohort_month", "order_month")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("price").cast(PRICE_TYPE).alias("price")))


def balance_gaps(lines: DataFrame) -> DataFrame:
    """Statements whose balance doesn't follow from the account's previous one:
    ``order_num, account_id, previous_order_num, expected, balance, difference``.

    Each transaction counts once, and lines without a valid balance or money out
    are left out. Each line needs the one before it only, so a busy account's
    lines are spread over many tasks.
    """
    # Three digits less than prices, so that sums keep all decimals.
    exact = lambda c: c.try_cast("decimal(36,18)")
    clock = F.split(F.substring_index(field("_fields", 10), " ", -1), ":", -1)
    once = dedup_statements(lines.withColumns({"landed": F.col("landed_at"), "line": F.col("line_no")}),
                            extra=("_fields", "landed", "line")).select(
        "order_num", "account_id", "order_time",
        sum(F.get(clock, k).cast("int") * 60 ** (2 - k) for k in range(3)).alias("second"),
        "landed", "file_name", "line", exact(F.col("price")).alias("money_in"),
        exact(parse_amount(field("_fields", 7))).alias("money_out"),
        exact(parse_amount(field("_fields", 8))).alias("balance"))
    once = once.where(F.col("money_out").isNotNull() & F.col("balance").isNotNull())
    near = with_neighbours(once, ["account_id", "order_time", "second", "landed", "file_name", "line"],
                           ["account_id", "order_num", "balance"])
    expected = F.col("previous.balance") + F.col("money_in") - F.col("money_out")
    return (near.where(F.col("previous.account_id") == F.col("account_id"))
            .withColumn("expected", expected).where("balance != expected")
            .select("order_num", "account_id", F.col("previous.order_num").alias("previous_order_num"),
                    F.col("expected").cast(PRICE_TYPE).alias("expected"),
                    F.col("balance").cast(PRICE_TYPE).alias("balance"),
                    (F.col("balance") - F.col("expected").cast("decimal(37,18)")).cast(PRICE_TYPE)
                    .alias("difference")))


def daily_trade(finance_rows: DataFrame, accounts: DataFrame, days_before: int = 7,
                category: str = TRADE_CATEGORY) -> DataFrame:
    """Trade amounts by account and day beside those of ``days_before`` earlier:
    ``account_id, day, shop_account_id, shop_name, price, price_week_before, change``.

    A day is listed if the account trades on it or did so then, but none after
    the last day of all trades. Daily sums are counted once more as what came
    before, which needs no join of days.
    """
    daily = materialize(trades(finance_rows, category).groupBy("account_id", F.col("order_time").alias("day"))
                        .agg(F.sum("price").cast(PRICE_TYPE).alias("price")), "daily-trades")
    last = daily.agg(F.max("day")).first()[0]
    none = F.lit(0).cast(PRICE_TYPE)
    both = daily.withColumn("before", none).unionByName(daily.select(
        "account_id", F.date_add("day", days_before).alias("day"), none.alias("price"),
        F.col("price").alias("before"))).where(F.col("day") <= F.lit(last))
    both = both.groupBy("account_id", "day").agg(
        F.sum("price").cast(PRICE_TYPE).alias("price"), F.sum("before").cast(PRICE_TYPE).alias("price_week_before"))
    shops = first_account_by_login(accounts)
    return both.join(shops, both["account_id"] == shops["login"], "left").select(
        "account_id", "day", "shop_account_id", "shop_name", "price", "price_week_before",
        (F.col("price").cast("decimal(37,18)") - F.col("price_week_before").cast("decimal(37,18)")).alias("change"))


def file_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, usable lines and rejected lines per reason."""
    c = classify_lines(lines)

    def n_reason(reason: str):
        return F.count(F.when(F.col("reason") == reason, 1))

    return (c.groupBy("file_name")
            .agg(F.min("landed_at").alias("landed_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("reason").isNull(), 1)).alias("usable"),
                 n_reason(REASON_FIELDS).alias("field_count"),
                 n_reason(REASON_TIME).alias("bad_time"),
                 n_reason(REASON_AMOUNT).alias("bad_amount")))


def first_account_by_login(accounts: DataFrame) -> DataFrame:
    """One account per login: the smallest account_id and its shop name."""
    return accounts.groupBy("login").agg(
        F.min(F.struct("account_id", "shop_name")).alias("_a")).select(
        "login", F.col("_a.account_id").alias("shop_account_id"),
        F.col("_a.shop_name").alias("shop_name"))


def trade_amount_by_shop(monthly: DataFrame, accounts: DataFrame) -> DataFrame:
    """Monthly trade totals with the matching shop account, if any."""
    shops = first_account_by_login(accounts)
    joined = monthly.join(shops, monthly["account_id"] == shops["login"], "left")
    return joined.select("account_id", "order_month", "price",
                         "shop_account_id", "shop_name")


def unmatched_accounts(finance_rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Statement accounts with no shop account of exactly that login.

    Rows are counted per account before the anti-join, so only one row per
    account crosses the shuffle.
    """
    per_account = finance_rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"))
    logins = accounts.select(F.col("login").alias("_login")).distinct()
    return per_account.join(logins, per_account["account_id"] == logins["_login"],
                            "left_anti")
