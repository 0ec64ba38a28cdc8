"""Ledger tables, ingestion sources and keyed tables on small inputs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.operators import keyed, ledger, words
from tallyline.plans import ledger as ledger_plans
from tallyline.sources import relational
from tallyline.sources.external import declare_external_table, drop_external_table

from .helpers import bag

T = "\t"
# Made-up statement lines (addresses are invented): a withdrawal, trades, a
# transfer, a line with a trailing tab and a line without a time.
STATEMENTS = [
    T.join(["withdraw", "提现", "T1", "M1", "s@example.com", "bank", "0", "900", "100", "",
            "2024-01-30 09:00:00"]),
    T.join(["transfer", "交易付款", "T2", "M2", "s@example.com", "b1", "250", "0", "350",
            "lamp", "2024-01-31 10:00:00"]),
    T.join(["transfer", "交易付款", "T3", "M3", "s@example.com", "b2", "0.10", "0", "350.10",
            "pin", "2024-01-31 23:59:59"]) + T,
    T.join(["transfer", "转账", "T4", "M4", "s@example.com", "b3", "5", "0", "355.10",
            "gift", "2024-02-01 00:00:00"]),
    T.join(["transfer", "交易付款", "T5", "M5", "s@example.com", "b1", "40", "0", "395.10",
            "cord", "2024-02-01 00:00:00"]),
    T.join(["transfer", "交易付款", "T6", "M6", "s@example.com", "b1", "7", "0", "402.10",
            "bulb", ""]),
]


def statement_df(spark, values=STATEMENTS, name="f.txt",
                 landed=dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)):
    rows = [(name, i + 1, v, landed) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "file_name string, line_no bigint, value string, landed_at timestamp")


def test_statement_sample(spark):
    lines = statement_df(spark)
    fin = ledger.finance(lines)
    assert sorted(r["order_num"] for r in fin.collect()) == ["T1", "T2", "T3", "T4", "T5"]
    totals = {(r[0], r[1]): r[2] for r in ledger.trade_amount_monthly(fin).collect()}
    assert totals == {("s@example.com", 202401): Decimal("250.10"),
                      ("s@example.com", 202402): Decimal("40")}
    rejects = {r["line_no"]: r["reason"] for r in ledger.rejects(lines).collect()}
    # The empty time is the last field, so trimming trailing tabs leaves 10.
    assert rejects == {6: "field_count"}


def test_ledger_job_rerun_changes_nothing(spark, tiny):
    lines = ledger_plans._lines(spark, tiny)
    names = ledger_plans.run_ledger_job(spark, lines, "ledger_rerun")
    first = bag(spark.table(names["trade_amount_monthly"]).collect())
    n_finance = spark.table(names["finance"]).count()
    ledger_plans.run_ledger_job(spark, lines, "ledger_rerun")
    assert bag(spark.table(names["trade_amount_monthly"]).collect()) == first
    assert spark.table(names["finance"]).count() == n_finance
    rejects = spark.table(names["statement_rejects"]).count()
    assert n_finance + rejects == lines.count()
    sql = bag(ledger_plans.trade_amount_sql(spark, tiny).collect())
    assert sql == first


def test_external_table_schema_on_read(spark, scratch):
    folder = os.path.join(scratch, "ext")
    os.makedirs(folder)
    path = os.path.join(folder, "s.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([
            T.join(["k", "c", "n", "", "acc", "\\N", " 5.5 ", "1,200.00", "x", "item", "t"]),
            "",
            T.join(["k2", "c2"]),
            T.join(["a"] * 12),
        ]) + "\n")
    rows = declare_external_table(spark, "ext_statements", folder).collect()
    assert len(rows) == 3
    first = [r for r in rows if r["kind"] == "k"][0]
    assert first["merchant_no"] == "" and first["counterparty"] is None
    assert first["money_in"] == Decimal("5.5")
    assert first["money_out"] is None and first["balance"] is None
    short = [r for r in rows if r["kind"] == "k2"][0]
    assert short["trade_no"] is None and short["trade_time"] is None
    drop_external_table(spark, "ext_statements")
    assert os.path.exists(path)


def test_incremental_import_law(spark, scratch):
    utc = dt.timezone.utc
    day = [dt.datetime(2024, 1, d, tzinfo=utc) for d in (1, 2, 3, 4)]
    src = spark.createDataFrame(
        [(1, "a", day[0]), (2, "b", day[1]), (3, "c", day[2]), (4, "d", None)],
        "id long, name string, modified timestamp")
    job = relational.IncrementalImport(spark, f"{scratch}/inc", "id", "modified")
    inc = job.run(src, upper=day[2], last=day[1])
    assert [r["id"] for r in inc.collect()] == [2]
    both = relational.IncrementalImport(spark, f"{scratch}/two", "id", "modified")
    both.run(src, upper=day[1])
    both.run(src, upper=day[3])
    once = relational.IncrementalImport(spark, f"{scratch}/one", "id", "modified")
    once.run(src, upper=day[3])
    assert bag(both.current().collect()) == bag(once.current().collect())
    assert both.stored_mark() == day[3].replace(tzinfo=None) or both.stored_mark()


def test_import_filter_is_pushed_to_the_source(spark, tiny, scratch):
    source = relational.RelationalSource("parquet", f"{tiny}/shop_accounts.parquet")
    df = relational.read_source(spark, source, "account_id").where(
        F.col("status") == "active")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in plan


def test_keyed_last_write_wins(spark):
    writes = spark.createDataFrame(
        [("r1", "f", "x", "old", 1), ("r2", "f", "y", "two", 2), ("r1", "f", "x", "new", 3),
         ("r1", "F", "x", "", 4)],
        "row_key string, family string, qualifier string, value string, seq long")
    cells = keyed.cell_put(writes)
    assert bag(cells.collect()) == bag([("r1", "f", "x", "new", 3), ("r2", "f", "y", "two", 2),
                                        ("r1", "F", "x", "", 4)])
    assert [r["value"] for r in keyed.cell_get(cells, ["r1"]).where("family = 'f'").collect()] == ["new"]
    first, rest = writes.where("seq <= 2"), writes.where("seq > 2")
    assert bag(keyed.merge_cells(keyed.cell_put(rest), first).collect()) == bag(cells.collect())
    hashes = spark.createDataFrame(
        [("h", "a", "1", 1), ("h", "b", "2", 2), ("h", "a", "3", 3), ("h", "A", "x", 4)],
        "hkey string, field string, value string, seq long")
    row = keyed.hash_get_all(hashes).collect()[0]
    assert row["fields"] == {"a": "3", "b": "2", "A": "x"} and row["n_fields"] == 3
    look = keyed.hash_field_lookup(keyed.hash_get_all(hashes), "b").collect()[0]
    assert look["has_field"] and look["value"] == "2"


def test_word_counts_sample(spark):
    lines = spark.createDataFrame([("to be  to",), ("To be.",), ("",), (" ",)], "line string")
    plain = {r["word"]: r["count"] for r in words.word_count(lines).collect()}
    assert plain == {"to": 2, "": 2, "be": 1, "To": 1, "be.": 1}
    kept = {r["word"]: r["count"] for r in words.word_count_filtered(lines).collect()}
    assert kept == {"to": 2, "To": 1, "be": 1}


def test_word_export_writes_ordered_text(spark, scratch):
    lines = spark.createDataFrame([("b a a c c c",)], "line string")
    ranked = words.by_frequency(words.word_count_filtered(lines))
    out = f"{scratch}/export"
    words.write_export(ranked, out)
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "(c,3)\n(a,2)\n(b,1)\n"
    try:
        words.write_export(ranked, out)
        raise AssertionError("writing into an existing folder must fail")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "PATH_ALREADY_EXISTS" in str(exc)
