"""The command line: ``python -m scoremill <command>``, or the same under ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from scoremill import reports
from scoremill.config import QUALITY_RULES
from scoremill.marts.comparison import publish_reports
from scoremill.models.scoring import SAVED_MODELS, score_applicants
from scoremill.plans.backfill import backfill
from scoremill.plans.daily import DailyJob
from scoremill.plans.late_drops import StagingChange
from scoremill.plans.rollback import roll_back_batches
from scoremill.quality.rules import load_rules
from scoremill.schemas import FACT, Layout
from scoremill.session import build_session
from scoremill.sources.drops import DropFolder, read_drops
from scoremill.sources.exports import LOSSLESS_CSV_OPTIONS
from scoremill.sources.files import temporary_steps
from scoremill.sources.inputs import StagingTables, read_lookup_sources
from scoremill.streaming.watch import STREAM_SPECS
from scoremill.warehouse.activity import History
from scoremill.warehouse.fact import rebuild_fact
from scoremill.warehouse.ledger import RunLedger
from scoremill.warehouse.lookups import load_lookups
from scoremill.warehouse.outcomes import applicants
from scoremill.warehouse.store import Warehouse

_REPORT_OPTIONS = {
    "out_dir": str,
    "rule_file": str,
    "metric_file": str,
    "run_date": date.fromisoformat,
    "version": str,
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoremill").setLevel(logging.INFO)
    arguments = _parser().parse_args(argv)
    with nullcontext() if arguments.run is _list else temporary_steps(build_session()):
        arguments.run(arguments)


def _daily(arguments: argparse.Namespace) -> None:
    """Check, stage and clean one drop, then rebuild its fact and scorecard report."""
    rules = load_rules(arguments.rule_file)
    spark = build_session()
    job = DailyJob(
        Warehouse(spark, arguments.warehouse),
        rules,
        lookups=(
            _lookup_sources(spark, arguments.lookups) if arguments.lookups else None
        ),
        history=arguments.history,
        stop_on_failed_checks=arguments.stop_on_failed_checks,
    )
    folder = _resolve_drop_folder(arguments)
    if not arguments.resume:
        result = job.run_folder(folder, arguments.multiline)
    elif arguments.batch_id:
        result = job.resume(read_drops(spark, [folder], arguments.multiline))
    else:
        raise SystemExit("--resume needs the --batch-id of the run to finish")
    print("quality checks", "passed" if result.quality_passed else "failed")
    print(*result.report_paths, sep="\n")


def _refresh(arguments: argparse.Namespace) -> None:
    """Load one drop and update every stored application it affects, earlier days' too."""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    folder = _resolve_drop_folder(arguments)
    with RunLedger(warehouse).recording(
        [folder.id], "merged into the clean layer and the fact"
    ):
        drops = read_drops(warehouse.spark, [folder], arguments.multiline)
        late = StagingChange.stage(warehouse, drops)
        changes = late.merge_clean_layer()
        dates = late.refresh_fact()
        if arguments.restate_reports:
            print(*publish_reports(warehouse, dates), sep="\n")
    changes.show(truncate=False)


def _backfill(arguments: argparse.Namespace) -> None:
    """Recreate past daily reports from what had been delivered by their own day."""
    spark = build_session()
    staged = StagingTables(spark, arguments.data or arguments.warehouse)
    built = backfill(
        Warehouse(spark, arguments.warehouse), staged, arguments.first, arguments.last
    )
    print(f"built {len(built)} run dates")


def _rollback(arguments: argparse.Namespace) -> None:
    """Take some batches out of staging, and repair the clean layer and the fact."""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    dates = roll_back_batches(warehouse, arguments.batch_ids)
    if arguments.restate_reports:
        print(*publish_reports(warehouse, dates), sep="\n")


def _fact(arguments: argparse.Namespace) -> None:
    """Build one run date's fact from the clean layer, and save it under a chosen name."""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    saved = rebuild_fact(warehouse, [arguments.run_date], name=arguments.table)
    print(f"saved {saved.record_count} rows with columns", *saved.columns)


def _stream(arguments: argparse.Namespace) -> None:
    """Feed newly arrived Parquet files to a streaming job, carrying on from its saved progress."""
    warehouse = Warehouse(build_session(), arguments.warehouse)
    watch = STREAM_SPECS[arguments.name]
    watch.start(warehouse, arguments.inbox, arguments.every).awaitTermination()
    _save_or_show(watch.build(warehouse).result(), arguments)


def _score(arguments: argparse.Namespace) -> None:
    """Score the applications of a data folder or warehouse with a saved model."""
    spark = build_session()
    rows = applicants(StagingTables(spark, arguments.data))
    _save_or_show(
        score_applicants(rows, Warehouse(spark, arguments.models), arguments.model),
        arguments,
    )


def _report(arguments: argparse.Namespace) -> None:
    """Run one of the ready-made jobs on a data folder or warehouse."""
    job = getattr(reports, arguments.name)
    options = {
        name: value for name in _REPORT_OPTIONS if (value := getattr(arguments, name))
    }
    if unused := sorted(set(options) - set(inspect.signature(job).parameters)):
        raise SystemExit(f"{arguments.name} does not take {', '.join(unused)}")
    _save_or_show(job(build_session(), arguments.data, **options), arguments)


def _list(_arguments: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name in reports.__all__:
        print(f"{name:30}{inspect.getdoc(getattr(reports, name)).splitlines()[0]}")


def _save_or_show(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.order_by:
        rows = rows.orderBy(*arguments.order_by)
    if arguments.save:
        rows.write.options(**LOSSLESS_CSV_OPTIONS).save(
            arguments.save, arguments.format
        )
    else:
        rows.show(truncate=False)


def _lookup_sources(spark: SparkSession, source: str) -> dict[Layout, DataFrame]:
    read = load_lookups if source.endswith((".yaml", ".yml")) else read_lookup_sources
    return read(spark, source)


def _resolve_drop_folder(arguments: argparse.Namespace) -> DropFolder:
    path = arguments.drop.rstrip("/")
    try:
        run_date = arguments.run_date or date.fromisoformat(path.rpartition("/")[2])
    except ValueError:
        raise SystemExit(f"{path} is not named after a date; give --run-date") from None
    return DropFolder(path, run_date, arguments.batch_id or str(uuid4()))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scoremill")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        return own

    daily = command(_daily)
    refresh = command(_refresh)
    for own in (daily, refresh):
        own.add_argument("drop", help="folder with the day's CSV files")
        own.add_argument("--warehouse", required=True)
        own.add_argument(
            "--run-date", type=date.fromisoformat, help="default: the folder's name"
        )
        own.add_argument("--batch-id", help="default: a new UUID")
        own.add_argument(
            "--multiline", action="store_true", help="fields may hold line breaks"
        )
    daily.add_argument("--rule-file", default=QUALITY_RULES)
    daily.add_argument(
        "--lookups", help="YAML file or data folder to reload the lookups from"
    )
    daily.add_argument(
        "--history", type=History, choices=list(History), default=History.ALL
    )
    daily.add_argument("--stop-on-failed-checks", action="store_true")
    daily.add_argument(
        "--resume", action="store_true", help="finish the run with --batch-id"
    )

    rollback = command(_rollback)
    rollback.add_argument("batch_ids", nargs="+", metavar="batch-id")
    rollback.add_argument("--warehouse", required=True)
    for own in (refresh, rollback):
        own.add_argument(
            "--restate-reports",
            action="store_true",
            help="export the affected days' reports again",
        )

    own = command(_fact)
    own.add_argument("run_date", type=date.fromisoformat, metavar="run-date")
    own.add_argument("--warehouse", required=True)
    own.add_argument("--table", default=FACT.name)

    own = command(_backfill)
    own.add_argument("--warehouse", required=True)
    own.add_argument(
        "--data", help="folder of the staging tables; default: the warehouse"
    )
    own.add_argument("--first", type=date.fromisoformat, default=date.min)
    own.add_argument("--last", type=date.fromisoformat, default=date.max)

    report = command(_report)
    report.add_argument(
        "name", choices=reports.__all__, metavar="name", help="see: scoremill list"
    )
    report.add_argument("--data", required=True)
    for option, kind in _REPORT_OPTIONS.items():
        report.add_argument("--" + option.replace("_", "-"), type=kind)

    stream = command(_stream)
    stream.add_argument("name", choices=list(STREAM_SPECS))
    stream.add_argument(
        "--inbox", required=True, help="has a folder for each input table"
    )
    stream.add_argument("--warehouse", required=True)
    stream.add_argument(
        "--every", help="such as '1 minute'; default: stop when caught up"
    )

    score = command(_score)
    score.add_argument("model", choices=SAVED_MODELS)
    score.add_argument("--data", required=True)
    score.add_argument(
        "--models", required=True, help="the --out-dir of the job that fitted it"
    )

    for own in (report, stream, score):
        own.add_argument(
            "--save", help="new folder for the whole result; default: show its top"
        )
        own.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        own.add_argument(
            "--order-by", nargs="+", metavar="COLUMN", help="ascending, nulls first"
        )

    command(_list)
    return parser
