"""Command-line interface. Exits with status 1 if a check or job fails, and 2 if the arguments are invalid."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from downbeat.functions import presets
from downbeat.jobs.backfill import run_backfill
from downbeat.jobs.mirror import DatasetMirror
from downbeat.jobs.publish import PublicDataset
from downbeat.jobs.refresh import run_refresh
from downbeat.jobs.sync import REJECTED_TABLE, ServingDatabase, ServingStore, SyncReport
from downbeat.jobs.warehouse import DEVELOPMENT_PACKAGES, PRODUCTION, Warehouse
from downbeat.operators import charts, search
from downbeat.operators.runs import SYNC_ENTITIES
from downbeat.plans import (
    delivery,
    estimates,
    operations,
    relations,
    site,
    streams,
    trends,
    warehouse,
)
from downbeat.plans.snapshot import WAREHOUSE_SETTING, Snapshot
from downbeat.session import build_session, scoped_settings
from downbeat.sources.database import DATABASE_SETTING, Database
from downbeat.sources.filesystem import Location
from downbeat.streaming.downloads import (
    MilestonesStream,
    OnTimeWeeksStream,
    RollingDownloadsStream,
    WeeklyDownloadsStream,
    WeeklyMetricsStream,
)
from downbeat.streaming.ingest import DownloadLogStream
from downbeat.streaming.monitoring import SourceGapsStream
from downbeat.streaming.site import UsageCountsStream, VisitsStream
from downbeat.streaming.uploads import PackageDimensionStream, ReleaseDownloadsStream
from downbeat.weeks import ALL_WEEKS, WeekRange, parse_date

# Stream and named query results can be as large as the logs, so only a preview is shown without --out.
PREVIEW_ROWS = 200

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        warehouse,
        delivery,
        operations,
        site,
        trends,
        relations,
        estimates,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

STREAMS = {
    "ingest": DownloadLogStream,
    "weekly-downloads": WeeklyDownloadsStream,
    "on-time-weeks": OnTimeWeeksStream,
    "weekly-metrics": WeeklyMetricsStream,
    "rolling-downloads": RollingDownloadsStream,
    "milestones": MilestonesStream,
    "packages": PackageDimensionStream,
    "release-downloads": ReleaseDownloadsStream,
    "source-gaps": SourceGapsStream,
    "usage-counts": UsageCountsStream,
    "visits": VisitsStream,
}

ARGUMENTS = {
    "--data": {"required": True, "help": "folder of the raw tables"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--from-warehouse": {
        "help": "take weekly counts and packages from this warehouse instead of the raw logs"
    },
    "--target": {
        "default": PRODUCTION,
        "help": "any target but prod has its own tables and counts few packages",
    },
    "--allow": {
        "nargs": "+",
        "default": DEVELOPMENT_PACKAGES,
        "help": "packages counted outside production",
    },
    "--serving": {"required": True, "help": "folder of the serving tables"},
    "--store": {"required": True, "help": "folder or bucket of the public dataset"},
    "--public-base": {"required": True, "help": "URL under which the store is served"},
    "--url": {
        "help": f"JDBC URL; one with a password belongs in the setting {DATABASE_SETTING}"
    },
    "--copy": {"required": True, "help": "folder of your copy of the public dataset"},
    "--start": {"help": "first day, as YYYY-MM-DD"},
    "--end": {"help": "last day, as YYYY-MM-DD"},
    "--limit": {"type": int, "help": "rows to sync in a trial run"},
    "--time-range": {"choices": presets.PRESETS, "default": presets.DEFAULT_PRESET},
    "--every": {"help": "keep running and poll at this interval, such as '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "help": "work through a backlog in batches of at most this many files",
    },
    "--root": {
        "required": True,
        "help": "folder of the stream's tables and checkpoint",
    },
    "--out": {
        "help": "write the whole result as Parquet to this new folder instead of showing it"
    },
    "entity": {"choices": SYNC_ENTITIES},
    "names": {"nargs": "+", "help": "package names"},
    "term": {"help": "start of a package name; _ and %% are wildcards"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name from the list command",
    },
    "job": {"choices": STREAMS},
}

_WAREHOUSE = ("--warehouse", "--target", "--allow")
_DATES = ("--start", "--end")
COMMAND_ARGUMENTS = {
    "build": ("--data", *_WAREHOUSE, *_DATES),
    "test": _WAREHOUSE,
    "freshness": ("--data", *_WAREHOUSE),
    "sync": ("entity", *_WAREHOUSE, "--serving", *_DATES, "--limit"),
    "repair": (*_WAREHOUSE, "--serving"),
    "export": (*_WAREHOUSE, "--url", *_DATES),
    "upsert": (*_WAREHOUSE, "--url", "--limit"),
    "publish": (*_WAREHOUSE, "--store", "--public-base", *_DATES),
    "refresh": (
        "--data",
        *_WAREHOUSE,
        "--serving",
        "--store",
        "--public-base",
        *_DATES,
        "--out",
    ),
    "backfill": (
        "--data",
        *_WAREHOUSE,
        "--serving",
        "--store",
        "--public-base",
        *_DATES,
    ),
    "mirror": ("--store", "--public-base", "--copy"),
    "unused": (*_WAREHOUSE, "--serving"),
    "compare": ("names", "--serving", "--time-range", "--out"),
    "search": ("term", "--serving", "--out"),
    "stream": ("job", "--data", "--root", "--every", "--files-per-batch", "--out"),
    "query": ("query", "--data", "--from-warehouse", "--out"),
    "list": (),
}


class Commands:
    """CLI handlers, one method per command. A handler returns True if a check failed."""

    def __init__(self, args: argparse.Namespace) -> None:
        self.args = args
        self.now = args.now or datetime.now(UTC)

    def build(self) -> None:
        """Load last week, or backfill a range, into the weekly table, and rebuild the package table."""
        self._warehouse.load(
            self._data.downloads, self.now, self.args.start, self.args.end
        )
        self._warehouse.rebuild_packages(self._data.uploads)

    def test(self) -> bool:
        """Run the data tests on the warehouse and store the results."""
        return _show_check_results(
            self._warehouse.checks.run_data_tests(self._warehouse.models(), self.now)
        )

    def freshness(self) -> bool:
        """Check the freshness of both source logs and store the results."""
        return _show_check_results(
            self._warehouse.checks.check_freshness(
                self._data.downloads, self._data.uploads, self.now
            )
        )

    def sync(self) -> None:
        """Sync new packages, a range of weekly metrics, or both into the serving tables."""
        args, models = self.args, self._warehouse.models()
        packages = models["packages"]
        metrics = models["weekly_metrics"]
        _show_load_reports(
            self._serving.sync(
                args.entity,
                packages,
                metrics,
                self.now,
                args.start,
                args.end,
                args.limit,
            )
        )

    def repair(self) -> None:
        """Sync packages missed by earlier syncs, such as those with late-arriving uploads."""
        _show_load_reports(
            [self._serving.repair_packages(self._warehouse.packages(), self.now)]
        )

    def export(self) -> None:
        """Load the packages and all weekly metrics, or a range of them, into a relational database."""
        args = self.args
        weeks = (
            WeekRange.covering(args.start, args.end)
            if args.start or args.end
            else ALL_WEEKS
        )
        database = self._database
        models = self._warehouse.models()
        _show_load_reports(
            database.export(
                models["packages"], models["weekly_metrics"], self.now, weeks
            )
        )

    def upsert(self) -> None:
        """Incrementally upsert packages into a relational database, using its latest upload as the high-water mark."""
        _show_load_reports(
            [
                self._database.sync_packages(
                    self._warehouse.packages(), self.now, self.args.limit
                )
            ]
        )

    def publish(self) -> None:
        """Publish a range of weekly metrics as public Parquet files and rebuild the manifest."""
        self._public.publish(
            self._warehouse.metrics(), self.now, self.args.start, self.args.end
        )

    def refresh(self) -> None:
        """Build, test, sync and publish last week, or a range, and reconcile the outputs."""
        stores = (self._warehouse, self._serving, self._public)
        dates = (self.args.start, self.args.end)
        self._deliver(
            run_refresh(
                self._data.downloads, self._data.uploads, *stores, self.now, *dates
            )
        )

    def backfill(self) -> None:
        """Recompute a range after a log correction, then sync and publish every affected week."""
        stores = (self._warehouse, self._serving, self._public)
        dates = (self.args.start, self.args.end)
        print(
            f"Delivered {run_backfill(self._data.downloads, *stores, self.now, *dates) or 'nothing'}"
        )

    def mirror(self) -> None:
        """Import new files listed in the manifest into a mirror of the public dataset."""
        public = self._public
        mirror = DatasetMirror(self._spark, self.args.copy)
        print(
            f"Imported {mirror.import_new_files(public.manifest(), public.public_base, public.store)} files"
        )

    def unused(self) -> None:
        """List unreferenced directories of the package and serving tables that can be expired."""
        serving = self._serving
        for table in (
            self._warehouse.package_table,
            serving.packages,
            serving.metrics,
            serving.rejected,
        ):
            for folder in table.unused_folders():
                print(folder)

    def compare(self) -> None:
        """Compare packages week by week from the serving tables."""
        chart = charts.compare_packages(
            self._synced.metrics.read(), self.args.names, self.now, self.args.time_range
        )
        self._deliver(chart.orderBy("week", "package"))

    def search(self) -> None:
        """Find the first ten packages in the serving table that match a name prefix."""
        self._deliver(
            search.search_packages(self._synced.packages.read(), self.args.term)
        )

    def stream(self) -> None:
        """Run or resume a streaming job, either until all available data is processed or indefinitely."""
        job_type = STREAMS[self.args.job]
        arg_factories = {
            WeeklyMetricsStream: lambda: [self._data.packages],
            OnTimeWeeksStream: lambda: [self.args.now],
        }
        job = job_type(
            self._spark, self.args.root, *arg_factories.get(job_type, tuple)()
        )
        job.start(
            self.args.data, self.args.every, self.args.files_per_batch
        ).awaitTermination()
        self._deliver(job.read(), PREVIEW_ROWS)
        if job_type is OnTimeWeeksStream:
            for week, downloads in sorted(job.missed_weeks().collect()):
                print(f"The week of {week} needs a backfill for {downloads} downloads")

    def query(self) -> None:
        """Run a named query on the raw tables. Date-dependent reports use --now, which defaults to the current time."""
        query = QUERIES[self.args.query]
        date_kwargs = (
            {"today": parse_date(self.now)}
            if "today" in inspect.signature(query).parameters
            else {}
        )
        conf_overrides = (
            {WAREHOUSE_SETTING: self.args.from_warehouse}
            if self.args.from_warehouse
            else {}
        )
        with scoped_settings(self._spark, conf_overrides):
            self._deliver(
                query(self._spark, self.args.data, **date_kwargs), PREVIEW_ROWS
            )

    def list(self) -> None:
        """List the named queries."""
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")

    @cached_property
    def _spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def _data(self) -> Snapshot:
        return Snapshot(self._spark, self.args.data)

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(
            self._spark, self.args.warehouse, self.args.target, self.args.allow
        )

    @cached_property
    def _serving(self) -> ServingStore:
        return ServingStore(self._spark, self.args.serving)

    @cached_property
    def _synced(self) -> ServingStore:
        if not Location(self._spark, self.args.serving).exists():
            raise ValueError(f"nothing has been synced to {self.args.serving}")
        return self._serving

    @cached_property
    def _public(self) -> PublicDataset:
        return PublicDataset(self._spark, self.args.store, self.args.public_base)

    @cached_property
    def _database(self) -> ServingDatabase:
        url = self.args.url or self._spark.conf.get(DATABASE_SETTING, None)
        if not url:
            raise ValueError(f"give --url or set {DATABASE_SETTING}")
        return ServingDatabase(Database(self._spark, url))

    def _deliver(self, result: DataFrame, preview_rows: int | None = None) -> None:
        if self.args.out:
            result.write.parquet(self.args.out)
        else:
            result.show(
                preview_rows or result.count(), truncate=60 if preview_rows else False
            )


def _show_check_results(results: DataFrame) -> bool:
    results.show(truncate=False)
    return not results.filter("status != 'pass'").isEmpty()


def _show_load_reports(reports: Sequence[SyncReport]) -> None:
    for report in reports:
        print(
            f"{report.table}: {report.written_rows} rows written, {report.rejected_rows} rejected"
        )
        if report.rejected_rows:
            print(f"All rejected rows are in the table {REJECTED_TABLE}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="downbeat", description="Package download analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, arguments in COMMAND_ARGUMENTS.items():
        summary = inspect.getdoc(getattr(Commands, name))
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            help="the clock, in UTC unless it has an offset",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("downbeat").setLevel(logging.INFO)
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        return 1 if getattr(Commands(args), args.command)() else 0
    except ValueError as error:
        parser.error(str(error))
