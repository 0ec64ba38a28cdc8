"""The command-line jobs, run in the test session on files the test writes."""

from __future__ import annotations

import os

from tallyline.__main__ import main


def test_wordcount_command(spark, scratch):
    src = os.path.join(scratch, "text")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("b a a\nc c c end.\n")
    out = os.path.join(scratch, "counts")
    main(["wordcount", "--input", src, "--output", out])
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(out)) if f.startswith("part-"))
    assert text == "(c,3)\n(a,2)\n(b,1)\n"


def test_ledger_command(spark, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    t = "\t"
    # Made-up statement lines: one trade and one transfer.
    rows = [t.join(["transfer", "交易付款", "T1", "M1", "s@example.com", "b", "12.5", "0",
                    "0", "x", "2024-05-01 10:00:00"]),
            t.join(["transfer", "转账", "T2", "M2", "s@example.com", "b", "3", "0",
                    "0", "y", "2024-05-02 10:00:00"])]
    with open(os.path.join(src, "s.txt"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(rows) + "\n")
    main(["ledger", "--input", src, "--database", "ledger_cli"])
    got = spark.table("ledger_cli.trade_amount_monthly").collect()
    assert [(r["account_id"], r["order_month"], float(r["price"])) for r in got] == [
        ("s@example.com", 202405, 12.5)]
    assert spark.table("ledger_cli.finance").count() == 2


def test_visits_command_once(spark, tiny, scratch, capsys):
    from tallyline.plans.visits import visit_log, visit_statistics
    from tallyline.sources.day_log import DayLog
    from tallyline.sources.sinks import KeyedStore

    from .helpers import bag
    topic = os.path.join(scratch, "topic")
    spark.read.parquet(f"{tiny}/visit_messages.parquet").write.parquet(topic)
    out = os.path.join(scratch, "out")
    main(["visits", "--bounds", f"{tiny}/ip_bounds.parquet", "--output", out,
          "--checkpoint", os.path.join(scratch, "ck"), "--topic-folder", topic,
          "--once"])
    counters = KeyedStore(spark, f"{out}/counters", ["category", "clue", "date"]).read()
    assert bag(counters.collect()) == bag(visit_statistics(spark, tiny).collect())

    main(["compact-log", "--output", out])
    assert capsys.readouterr().out.splitlines() == [f"{out}/log/batch_id=0"]
    log = DayLog(spark, f"{out}/log", f"{out}/log_by_day").read()
    assert bag(log.drop("day").collect()) == bag(visit_log(spark, tiny).collect())
