"""Command line: ``python -m coursepulse <command> ...`` (or this file under ``spark-submit``).

Commands:

* ``run QUERY TABLES_DIR OUT``: run one query over a folder of tables and write its result
  as Parquet to a new folder ``OUT``.
* ``land JOB TABLES_DIR OUT``: run a landing job (clean tables next to their quarantines).
* ``clickstream --brokers B --topics T --group G --out O --checkpoint C``: start the live
  clickstream job and keep running.
* ``live JOB --option value ...``: start one of the other live jobs (word counts from sockets, folders, topics and
  agents, the database sink, the blocklist filter, the cell merge, sentiment scores, visits) and keep running; the
  options are the arguments of the function of that name in ``coursepulse.streaming.apps``.
* ``fit-sentiment TABLES_DIR MODEL``: fit the sentiment model on the stored reviews and save it to a new folder.
* ``compact --out O --table NAME``: roll a counter table of the clickstream job into a new
  snapshot generation.
* ``list``: print the query names.
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from coursepulse.plans import clickstream, landing, models, streams, text
from coursepulse.ml.sentiment import fit_sentiment
from coursepulse.session import read_table
from coursepulse.streaming import apps
from coursepulse.streaming import clickstream as live


def query_functions() -> dict:
    """Every query: public functions of the plan modules that take ``(spark, tables_dir)``."""
    found = {}
    for module in (clickstream, text, streams, models):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def landing_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(landing, inspect.isfunction)
            if name.startswith("land_") and fn.__module__ == landing.__name__}


def live_jobs() -> dict:
    """The live jobs by name: public functions of the applications module that start a streaming query."""
    return {name: fn for name, fn in inspect.getmembers(apps, inspect.isfunction)
            if fn.__module__ == apps.__name__ and not name.startswith("_")}


def _job_options(job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def start_live_job(spark: SparkSession, name: str, given: argparse.Namespace):
    """Start a live job with options from the command line: tables are given as Parquet paths, mappings as JSON."""
    read = {"int": int, "bool": lambda text: text == "true", "dict": json.loads, "DataFrame": spark.read.parquet}
    job, values = live_jobs()[name], {}
    for option in _job_options(job):
        text = getattr(given, option.name)
        if text is not None:
            values[option.name] = read.get(str(option.annotation), str)(text)
    return job(spark, **values)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="coursepulse")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("tables_dir")
    run.add_argument("out")
    land = sub.add_parser("land")
    land.add_argument("job", choices=sorted(landing_jobs()))
    land.add_argument("tables_dir")
    land.add_argument("out")
    live_cmd = sub.add_parser("clickstream")
    for flag in ("--brokers", "--topics", "--group", "--out", "--checkpoint"):
        live_cmd.add_argument(flag, required=True)
    live_cmd.add_argument("--interval", default="60 seconds")
    live_cmd.add_argument("--max-offsets-per-trigger", type=int, default=None)
    jobs = sub.add_parser("live").add_subparsers(dest="job", required=True)
    for name, job in live_jobs().items():
        options = jobs.add_parser(name, help=(job.__doc__ or "").splitlines()[0])
        for option in _job_options(job):
            options.add_argument("--" + option.name.replace("_", "-"), required=option.default is option.empty)
    fit = sub.add_parser("fit-sentiment")
    fit.add_argument("tables_dir")
    fit.add_argument("model")
    compact = sub.add_parser("compact")
    compact.add_argument("--out", required=True)
    compact.add_argument("--table", required=True, choices=sorted(live.KEYS))
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(query_functions())))
        return
    spark = SparkSession.builder.appName(f"coursepulse-{args.command}").getOrCreate()
    if args.command == "run":
        query_functions()[args.query](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out)
    elif args.command == "land":
        landing_jobs()[args.job](spark, args.tables_dir, args.out)
    elif args.command == "clickstream":
        query = live.clickstream_from_topics(spark, args.brokers, args.topics, args.group, args.out,
                                             args.checkpoint, args.interval, args.max_offsets_per_trigger)
        query.awaitTermination()
    elif args.command == "live":
        start_live_job(spark, args.job, args).awaitTermination()
    elif args.command == "fit-sentiment":
        fit_sentiment(read_table(spark, args.tables_dir, "review_texts")).save(args.model)
    elif args.command == "compact":
        print(live.compact_counters(spark, args.out, args.table))


if __name__ == "__main__":
    main()
