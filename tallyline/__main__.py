"""Command-line entry points for the jobs.

    python -m tallyline ledger --input FOLDER [--database ledger]
        [--trade-category 交易付款] [--on-error quarantine|fail|refuse]
    python -m tallyline wordcount --input FOLDER --output FOLDER
    python -m tallyline visits --bounds IP_BOUNDS --output FOLDER
        --checkpoint FOLDER (--kafka-servers HOSTS --kafka-topic TOPIC |
        --topic-folder FOLDER) [--trigger "10 seconds"] [--once]
    python -m tallyline compact-log --output FOLDER

``ledger`` parses every landed statement file under ``--input`` into the
``finance`` and ``trade_amount_monthly`` ORC tables (both replaced) and the
``statement_rejects`` quarantine; with ``--on-error`` a line with a bad time or
amount fails the job, or its whole file is refused. ``wordcount`` counts whole ASCII words in
the text files under ``--input`` and writes ``(word,count)`` lines by
frequency to a new folder. ``visits`` runs the visit application: counters,
visit log and rejects under ``--output``, restart-safe through
``--checkpoint``; the IP database table is reread every micro-batch.
``compact-log`` rewrites the visit log of that ``--output`` as few files per day,
also while the application runs, and names the folders no longer needed.
"""

from __future__ import annotations

import argparse
import sys

from tallyline.operators.ledger import ON_ERROR, TRADE_CATEGORY


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tallyline")
    parser.add_argument("--master", default=None, help="Spark master URL")
    sub = parser.add_subparsers(dest="job", required=True)

    ledger = sub.add_parser("ledger", help="parse landed statements into tables")
    ledger.add_argument("--input", required=True)
    ledger.add_argument("--database", default="ledger")
    ledger.add_argument("--trade-category", default=TRADE_CATEGORY)
    ledger.add_argument("--on-error", default="quarantine", choices=ON_ERROR,
                        help="lines with a bad time or amount: set them aside, "
                             "fail the job, or refuse their whole files")

    words = sub.add_parser("wordcount", help="count words and write them as text")
    words.add_argument("--input", required=True)
    words.add_argument("--output", required=True)

    visits = sub.add_parser("visits", help="run the visit application")
    visits.add_argument("--bounds", required=True,
                        help="Parquet IP bounds table (release_id, end_ip, "
                             "location, published_at)")
    visits.add_argument("--output", required=True)
    visits.add_argument("--checkpoint", required=True)
    visits.add_argument("--kafka-servers")
    visits.add_argument("--kafka-topic")
    visits.add_argument("--topic-folder")
    visits.add_argument("--trigger", default="10 seconds")
    visits.add_argument("--once", action="store_true",
                        help="process what is available, then stop")

    compact = sub.add_parser("compact-log", help="rewrite the visit log as few files per day")
    compact.add_argument("--output", required=True, help="output folder of the visit application")
    return parser


def run_ledger(spark, args) -> None:
    from tallyline.plans.ledger import run_ledger_job_on_folder
    names = run_ledger_job_on_folder(spark, args.input, args.database,
                                     args.trade_category, args.on_error)
    for name in names.values():
        print(name)


def run_wordcount(spark, args) -> None:
    from tallyline.operators import words
    from tallyline.sources.text import read_text_lines
    lines = read_text_lines(spark, args.input).withColumnRenamed("value", "line")
    words.write_export(words.by_frequency(words.word_count_filtered(lines)),
                       args.output)


def run_visits(spark, args) -> None:
    from tallyline.sources.sinks import KeyedStore
    from tallyline.streaming import visits as jobs
    from tallyline.streaming.source import file_topic, kafka_topic
    if args.kafka_servers and args.kafka_topic:
        source = kafka_topic(args.kafka_servers, args.kafka_topic)
    elif args.topic_folder:
        source = file_topic(args.topic_folder)
    else:
        raise SystemExit("give --kafka-servers and --kafka-topic, or --topic-folder")
    out = args.output.rstrip("/")
    store = KeyedStore(spark, f"{out}/counters", ["category", "clue", "date"])
    process = jobs.visit_application_batch(
        lambda: spark.read.parquet(args.bounds), store,
        log_path=f"{out}/log", rejects_path=f"{out}/rejects")
    trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
    query = jobs.start_foreach_batch(spark, source, process, args.checkpoint, trigger)
    query.awaitTermination()


def run_compact_log(spark, args) -> None:
    from tallyline.sources.day_log import DayLog
    out = args.output.rstrip("/")
    log = DayLog(spark, f"{out}/log", f"{out}/log_by_day")
    log.compact()
    for folder in log.replaced_folders():
        print(folder)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    from tallyline.session import build_session
    spark = build_session(args.master, app_name=f"tallyline-{args.job}")
    {"ledger": run_ledger, "wordcount": run_wordcount,
     "visits": run_visits, "compact-log": run_compact_log}[args.job](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
