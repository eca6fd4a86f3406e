"""The command line for the order source: ingest, report, profile and audit."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidegate import settings
from tidegate.contract import Contract
from tidegate.errors import TidegateError
from tidegate.logs import RunLog, logger
from tidegate.operators import audits
from tidegate.orders import ORDER_TABLE, build_order_contract, strict_reject_rules
from tidegate.plans import cycle, ingest, publish
from tidegate.plans.backfill import backfill
from tidegate.plans.loader import LoadSummary
from tidegate.session import build_session
from tidegate.sources import landing
from tidegate.sources.database import Database
from tidegate.sources.database_source import DatabaseSource
from tidegate.sources.database_store import DatabaseStore
from tidegate.sources.store import Store
from tidegate.sources.warehouse import Warehouse
from tidegate.streaming.ingest import ingest_stream
from tidegate.streaming.runtime import run_available_now


class Invocation:
    """The commands, and what they need made from the parsed arguments."""

    def __init__(self, spark: SparkSession, arguments: argparse.Namespace) -> None:
        self.spark = spark
        self.arguments = arguments
        self.source_name = arguments.source_name

    def run_batch(self) -> None:
        """ingest the next batch of the source, or a given window of it"""
        summary = ingest.ingest_source(
            self.store(),
            self.source(),
            self.contract,
            self.source_name,
            self.settings(),
            window=self.arguments.window,
            reject_rules=strict_reject_rules() if self.arguments.strict else (),
            listing=self.listing(),
        )
        _print_summary(summary)

    def run_sources(self) -> None:
        """ingest the next batch of every connection in the source"""
        runs = ingest.ingest_sources(
            self.store(), self.rows(), self.contract, self.settings()
        )
        _print_table(runs.groupBy("status", "error_summary").count())

    def repair(self) -> None:
        """ingest what each connection has missed behind its watermark"""
        store = self.store()
        rows = self.rows()
        contract = self.contract
        missed = audits.find_backfill_windows(
            rows, store.runs(), store.raw(), store.staging(), contract
        )
        runs = ingest.ingest_windows(store, rows, contract, self.settings(), missed)
        _print_summary(LoadSummary.of(runs))

    def run_cycle(self) -> None:
        """ingest the next batch with retries, then show recent health"""
        health = cycle.run_cycle(
            self.store(),
            self.source,
            self.contract,
            self.source_name,
            self.settings(),
            listing=self.listing(),
            days=self.arguments.days,
        )
        _print_table(health)

    def backfill(self) -> None:
        """replay the source's history as daily batches"""
        _print_summary(
            backfill(self.store(), self.rows(), self.contract, self.source_name)
        )

    def load_files(self) -> None:
        """ingest the files that are new in a landing folder of deliveries"""
        deliveries = landing.stream_deliveries(self.spark, self.arguments.landing)
        store = self.store(as_text=True)
        run_available_now(
            ingest_stream(deliveries, store, self.contract, self.source_name)
        )
        _print_summary(LoadSummary.of(store.runs()))

    def show_health(self) -> None:
        """show the source's recent daily health"""
        days = self.arguments.days
        as_of = self.arguments.as_of
        _print_table(
            cycle.get_health_report(self.store(), self.source_name, days, as_of)
        )

    def profile(self) -> None:
        """profile the source and keep the result in the store's folder"""
        warehouse = Warehouse(self.spark, self.arguments.store)
        stored = publish.publish_source_profile(
            warehouse, self.rows(), settings.utc_now()
        )
        _print_table(stored.orderBy("section", "subject", "metric"))

    def audit(self) -> None:
        """check the constraints, keys and lineage of the store"""
        tables = self.store().tables()
        _print_table(audits.check_ledger_invariants(tables["ingest_runs"]))
        for audit in (audits.row_constraints, audits.unique_keys, audits.orphan_rows):
            _print_table(audit(tables))

    @cached_property
    def contract(self) -> Contract:
        return build_order_contract(self.spark.read.parquet(self.arguments.contract))

    def store(self, as_text: bool = False) -> Store:
        root = self.arguments.store
        record_type = self.contract.record_type(as_text)
        if self.arguments.in_database:
            return DatabaseStore(
                self.spark, _get_database("destination"), root, record_type
            )
        return Store(self.spark, root, record_type)

    def settings(self) -> settings.IngestSettings:
        given = self.arguments
        return settings.IngestSettings(
            given.initial_start,
            given.overlap_minutes,
            given.freshness_threshold_minutes,
            quarantine_malformed_sync=not given.window_only,
        )

    def source(self) -> DataFrame | DatabaseSource:
        if self.arguments.source_table is None:
            return self.spark.read.parquet(self.arguments.source)
        table = self.arguments.source_table
        return DatabaseSource(self.spark, _get_database("source"), table, self.contract)

    def rows(self) -> DataFrame:
        source = self.source()
        return source if isinstance(source, DataFrame) else source.rows()

    def listing(self) -> DataFrame | None:
        if self.arguments.source_table is None:
            return None
        schema, _, table = self.arguments.source_table.rpartition(".")
        return _get_database("source").read_listing(
            self.spark, schema, table, self.source_name
        )


def build_parser() -> argparse.ArgumentParser:
    """The parser; it leaves the method to call in ``command``."""
    common, source, window, days = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument("--store", required=True, help="root folder of the store")
    common.add_argument(
        "--in-database",
        action="store_true",
        help="the store's tables are in the database TIDEGATE_DESTINATION_URL",
    )
    common.add_argument(
        "--contract", required=True, help="Parquet listing of the columns"
    )
    common.add_argument(
        "--source-name", default=ORDER_TABLE, help="the source's ledger name"
    )
    common.add_argument(
        "--traceback",
        action="store_true",
        help="show errors in full; they may quote source values",
    )

    origin = source.add_mutually_exclusive_group(required=True)
    origin.add_argument("--source", help="Parquet table to read")
    origin.add_argument(
        "--source-table", help="SCHEMA.TABLE in the database TIDEGATE_SOURCE_URL"
    )

    window.add_argument(
        "--initial-start",
        required=True,
        type=datetime.fromisoformat,
        help="start of the first window, in ISO 8601 with an offset",
    )
    window.add_argument("--overlap-minutes", type=int, default=settings.OVERLAP_MINUTES)
    window.add_argument(
        "--freshness-threshold-minutes",
        type=int,
        default=settings.FRESHNESS_THRESHOLD_MINUTES,
    )
    window.add_argument(
        "--window-only",
        action="store_true",
        help="do not search the whole source for rows with malformed sync text",
    )
    days.add_argument("--days", type=int, default=settings.REPORT_DAYS)

    parser = argparse.ArgumentParser(prog="tidegate", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, parents=[common, *parents]
        )
        subparser.set_defaults(command=command)
        return subparser

    batch = add(Invocation.run_batch, source, window)
    batch.add_argument(
        "--window", nargs=2, type=datetime.fromisoformat, metavar=("START", "END")
    )
    batch.add_argument(
        "--strict", action="store_true", help="also quarantine incomplete lines"
    )
    add(Invocation.run_sources, source, window)
    add(Invocation.repair, source, window)
    add(Invocation.run_cycle, source, window, days)
    add(Invocation.backfill, source)
    add(Invocation.load_files).add_argument(
        "--landing", required=True, help="JSON-lines folder"
    )
    add(Invocation.show_health, days).add_argument("--as-of", type=date.fromisoformat)
    add(Invocation.profile, source)
    add(Invocation.audit)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code. Results go to stdout, JSON log lines to stderr."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    try:
        arguments.command(Invocation(spark or build_session(), arguments))
    except Exception as error:
        RunLog().error("command_failed", error_type=type(error).__name__)
        if arguments.traceback:
            raise
        # Spark's and the database's messages may quote source values or credentials.
        detail = (
            f": {error}"
            if type(error) is ValueError or isinstance(error, TidegateError)
            else ""
        )
        print(f"error={type(error).__name__}{detail}", file=sys.stderr)
        return 1
    return 0


def _get_database(role: str) -> Database:
    database = Database.from_environment(role)
    if database is None:
        raise ValueError(f"set the environment variable TIDEGATE_{role.upper()}_URL")
    return database


def _print_summary(summary: LoadSummary) -> None:
    for name, value in asdict(summary).items():
        if value is not None:
            print(f"{name}={value}")


def _print_table(report: DataFrame) -> None:
    """Tab-separated, with a dash for null. Every report printed here is a short list of totals."""
    print(*report.columns, sep="\t")
    texts = report.select(
        *(col(name).cast("string") for name in report.columns)
    ).fillna("-")
    for row in texts.collect():
        print(*row, sep="\t")
