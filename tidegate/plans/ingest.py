"""Source table ingestion, either incremental from the committed watermark or by explicit window."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    max_by,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from tidegate import errors
from tidegate.contract import Contract
from tidegate.functions import times
from tidegate.logs import RunLog
from tidegate.operators import ledger, lineage, schemas, windows
from tidegate.operators.frames import create_single_row_df
from tidegate.operators.ledger import STARTED_AT, WINDOW_END, WINDOW_START
from tidegate.operators.records import RejectRule, validate_records, validate_rows
from tidegate.plans.loader import Loader, LoadSummary
from tidegate.session import materialize, repartition_if_small, write_scratch
from tidegate.settings import RUN_LIMIT_MINUTES, Clock, IngestSettings, utc_now
from tidegate.sources.claims import Claim
from tidegate.sources.store import RUNS_TABLE, Store
from tidegate.sources.tables import FrameSource, Source

SCHEMA_DRIFT = "schema_drift"
ACTIVE_RUN = "active_run"
# Maps precondition failure reasons, as recorded in the ledger, to their exception types.
PRECONDITION_ERRORS = {
    SCHEMA_DRIFT: errors.SchemaDriftError,
    windows.EMPTY_SOURCE: errors.EmptySourceError,
    windows.REVERSED_WINDOW: errors.ReversedWindowError,
}


def ingest_source(
    store: Store,
    data: DataFrame | Source,
    contract: Contract,
    source_name: str,
    settings: IngestSettings,
    *,
    window: tuple[datetime, datetime] | None = None,
    reject_rules: Sequence[RejectRule] = (),
    listing: DataFrame | None = None,
    batch_id: str | None = None,
    clock: Clock = utc_now,
) -> LoadSummary:
    """Ingest the next batch of a single-source table, or exactly the given inclusive ``window``.

    The source's watermark is the maximum window end, so backfilling an earlier window does not
    change it. The table's schema must match the contract. If a column ``listing`` from the source's
    catalog is provided, lengths and nullability must match too. Rerunning a ``batch_id`` that has
    already succeeded is a no-op and returns its stored summary. Every error below except
    ActiveRunError is recorded as a failed run, and none advances the watermark.

    Raises:
        ActiveRunError: Another run of the source is in progress; no rows were read.
        SchemaDriftError: The schema does not match the contract; no rows were read.
        EmptySourceError: No window was given and no row has a sync time.
        ReversedWindowError: The window ends before it starts.
        QualityGateError: An error-severity quality rule failed.
    """
    if not source_name.strip():
        raise ValueError("source_name cannot be blank")
    if any(bound.utcoffset() is None for bound in window or ()):
        raise ValueError("the bounds of a window need a time zone")
    source = FrameSource(data, contract) if isinstance(data, DataFrame) else data
    batch_id = batch_id or str(uuid.uuid4())
    started_at = clock()
    log = RunLog(batch_id=batch_id, source_name=source_name)

    with Claim(store.folder, source_name).held() as lock:
        loader = Loader(
            store, lock, contract, log, clock, settings.freshness_threshold_minutes
        )
        existing_summary, watermark = check_ledger(
            store, source_name, batch_id, started_at, settings.run_limit_minutes
        )
        if existing_summary:
            return existing_summary

        schema = source.layout()
        definition, has_drifted = _observe_schema(schema, contract, listing)
        run_df = _build_planned_run(
            store, batch_id, source_name, started_at, definition
        )
        if has_drifted:
            raise _record_precondition_failure(loader, run_df, SCHEMA_DRIFT)
        log.info("schema_validated", schema_column_count=len(schema))

        start, end = window or _plan_next_window(source, watermark, settings)
        run_df = run_df.withColumns(
            {
                WINDOW_START: times.timestamp_literal(start),
                WINDOW_END: times.timestamp_literal(end),
            }
        )
        if end is None or end < start:
            raise _record_precondition_failure(
                loader, run_df, windows.REVERSED_WINDOW if end else windows.EMPTY_SOURCE
            )

        with loader.open(run_df) as running_df:
            log.info("run_started", window_start=start, window_end=end)
            extract_df = source.window(
                start, end, settings.quarantine_malformed_sync and not window
            )
            validated_df = validate_rows(
                repartition_if_small(extract_df), contract, reject_rules=reject_rules
            )
            batch_df = validated_df.withColumns(lineage.stamp(batch_id, started_at))
            summary = loader.load(
                running_df, batch_df, lineage.get_lineage_sort_keys(contract)
            )
    return summary.unless_withheld()


def ingest_extract(
    store: Store,
    extract_df: DataFrame,
    contract: Contract,
    source_name: str,
    *,
    reject_rules: Sequence[RejectRule] = (),
    batch_id: str | None = None,
    clock: Clock = utc_now,
) -> LoadSummary:
    """Ingest all rows of an existing extract as a single batch.

    An otherwise valid row is quarantined, with its hash, under the first of ``reject_rules`` that
    it violates. The rules do not affect row numbering. The batch is published only if every row
    is stored.
    """
    schemas.validate_schema(extract_df.schema, contract)
    validated_df = validate_rows(
        repartition_if_small(extract_df), contract, reject_rules=reject_rules
    )
    sort_keys = lineage.get_lineage_sort_keys(contract)
    return ingest_validated(
        store,
        validated_df,
        sort_keys,
        contract,
        source_name,
        batch_id=batch_id,
        clock=clock,
    )


def ingest_validated(
    store: Store,
    validated_df: DataFrame,
    sort_keys: list[Column],
    contract: Contract,
    source_name: str,
    *,
    batch_id: str | None = None,
    clock: Clock = utc_now,
) -> LoadSummary:
    """Load validated rows, numbered by ``sort_keys``, using their sync time range as the window."""
    batch_id = batch_id or str(uuid.uuid4())
    started_at = clock()
    log = RunLog(batch_id=batch_id, source_name=source_name)
    run_df = _build_planned_run(
        store,
        batch_id,
        source_name,
        started_at,
        schemas.contract_to_definition(contract),
    )
    with Claim(store.folder, source_name).held() as lock:
        existing_summary, _ = check_ledger(store, source_name, batch_id, started_at)
        if existing_summary:
            return existing_summary
        loader = Loader(store, lock, contract, log, clock)
        with loader.open(run_df) as running_df:
            log.info("run_started")
            batch_df = validated_df.withColumns(lineage.stamp(batch_id, started_at))
            summary = loader.load(running_df, batch_df, sort_keys)
    return summary.unless_withheld()


def ingest_sources(
    store: Store,
    source_df: DataFrame,
    contract: Contract,
    settings: IngestSettings,
    *,
    listings: DataFrame | None = None,
    clock: Clock = utc_now,
) -> DataFrame:
    """Ingest the next batch of every source in a shared table, each from its own watermark.

    All sources are loaded in one pass, and one that fails a precondition or the quality gate does
    not block the others. If a source already has an active run, its new run fails with
    ``active_run``. If column ``listings`` from the source catalogs are provided, only the listed
    sources are ingested, and each one's latest listing is checked against the contract.

    Returns:
        The ledger row of each source's new run, with its ``drifted_position_count``.
    """

    def build_plan() -> DataFrame:
        sync_times_df = windows.sync_times(
            source_df, col(contract.source_column), contract.sync_column
        )
        plan_df = windows.plan_windows(sync_times_df, store.runs(), settings)
        if listings is None:
            return plan_df
        return schemas.get_latest_definitions(listings).join(
            plan_df, "source_name", "left"
        )

    return _ingest_planned(store, source_df, contract, settings, build_plan, clock)


def ingest_windows(
    store: Store,
    source_df: DataFrame,
    contract: Contract,
    settings: IngestSettings,
    windows_df: DataFrame,
    *,
    clock: Clock = utc_now,
) -> DataFrame:
    """Like ``ingest_sources``, but only for the sources and inclusive windows in ``windows_df``.

    ``windows_df`` has ``source_name``, ``window_start`` and ``window_end``. Multiple windows for a
    source are merged into one that spans them all. Watermarks never move backward.
    """
    start = F.min("window_start")
    end = F.max("window_end")
    bounds_valid = bool_and((col("window_start") <= col("window_end")).eqNullSafe(True))
    window_status = when(bounds_valid, windows.INCREMENTAL).otherwise(
        windows.REVERSED_WINDOW
    )
    plan_df = windows_df.groupBy("source_name").agg(
        start.alias("window_start"),
        end.alias("window_end"),
        window_status.alias("verdict"),
    )
    window_settings = replace(settings, quarantine_malformed_sync=False)
    return _ingest_planned(
        store, source_df, contract, window_settings, lambda: plan_df, clock
    )


def check_ledger(
    store: Store,
    source_name: str,
    batch_id: str | None,
    now: datetime,
    run_limit_minutes: int = RUN_LIMIT_MINUTES,
) -> tuple[LoadSummary | None, datetime | None]:
    """Return the batch's summary (None unless it already succeeded) and the source's watermark.

    Raises ActiveRunError if the batch has not succeeded and another run of the source is still
    marked as running within ``run_limit_minutes``.
    """
    if not store.loads(RUNS_TABLE):
        return None, None
    runs_df = store.runs()
    is_same_batch = col("batch_id").eqNullSafe(batch_id)
    is_same_source = col("source_name") == source_name
    is_active = ledger.is_active(times.timestamp_literal(now), run_limit_minutes)
    already_succeeded, has_active_run, watermark = runs_df.agg(
        bool_or(is_same_batch & ledger.has_succeeded()),
        bool_or(is_same_source & ~is_same_batch & is_active),
        unix_micros(
            F.max(
                when(
                    is_same_source & ledger.has_succeeded(), col("committed_watermark")
                )
            )
        ),
    ).first()
    if has_active_run and not already_succeeded:
        raise errors.ActiveRunError(f"a run of {source_name} is still active")
    return (
        LoadSummary.of(runs_df.filter(is_same_batch)) if already_succeeded else None
    ), times.from_micros(watermark)


def _build_planned_run(
    store: Store,
    batch_id: str,
    source_name: str,
    started_at: datetime,
    definition: Column,
) -> DataFrame:
    """Build a single-row DataFrame for a planned run, without window bounds."""
    return create_single_row_df(
        store.spark,
        batch_id=lit(batch_id),
        source_name=lit(source_name),
        extraction_started_at=times.timestamp_literal(started_at),
        schema_definition=definition,
        error_summary=lit(None).cast("string"),
    )


def _observe_schema(
    schema: StructType, contract: Contract, listing: DataFrame | None
) -> tuple[Column, bool]:
    """Return the source's schema definition and whether it has drifted from the contract."""
    has_mismatches = bool(schemas.find_schema_mismatches(schema, contract))
    if listing is None or has_mismatches:
        return schemas.file_schema_to_definition(schema, contract), has_mismatches
    latest_definition = coalesce(max_by("schema_definition", "captured_at"), array())
    definition_df = materialize(
        schemas.snapshots(listing).agg(latest_definition.alias("schema_definition"))
    )
    return (
        definition_df.scalar(),
        definition_df.select(schemas.count_drifted_positions(contract)).first()[0] > 0,
    )


def _plan_next_window(
    source: Source, watermark: datetime | None, settings: IngestSettings
) -> tuple[datetime, datetime | None]:
    """Return the bounds of the next incremental window.

    The end is the latest sync time since the start. Older rows are checked only if there is none.
    """
    start = settings.initial_start
    if watermark is not None:
        max_overlap = watermark - datetime.min.replace(tzinfo=UTC)
        start = watermark - min(
            timedelta(minutes=settings.overlap_minutes), max_overlap
        )
    return start, source.newest(start) or source.newest(None)


def _ingest_planned(
    store: Store,
    source_df: DataFrame,
    contract: Contract,
    settings: IngestSettings,
    build_plan: Callable[[], DataFrame],
    clock: Clock,
) -> DataFrame:
    """Ingest each planned source, calling ``build_plan`` only after acquiring the source lock."""
    contract.require_roles("source_column", "sync_column")
    log = RunLog()
    schemas.validate_schema(source_df.schema, contract)
    log.info("schema_validated", schema_column_count=len(source_df.columns))

    with Claim(store.folder, None).held() as lock:
        loader = Loader(
            store, lock, contract, log, clock, settings.freshness_threshold_minutes
        )
        planned_runs_df = write_scratch(
            _build_runs_from_plan(build_plan(), loader, settings.run_limit_minutes)
        )
        drifted_df = planned_runs_df.filter(col("error_summary") == SCHEMA_DRIFT)
        with loader.open(planned_runs_df, drifted_df) as running_df:
            log.info("run_started")
            extract_df = windows.scan_source_windows(
                source_df, running_df, contract, settings.quarantine_malformed_sync
            )
            validated_df = validate_records(repartition_if_small(extract_df), contract)
            loader.load(
                running_df, validated_df, lineage.get_lineage_sort_keys(contract)
            )
    return store.runs().join(
        planned_runs_df.select("batch_id", "drifted_position_count"), "batch_id"
    )


def _build_runs_from_plan(
    plan_df: DataFrame, loader: Loader, run_limit_minutes: int
) -> DataFrame:
    """Build one run per source, with any precondition failure reason in ``error_summary``."""
    if "schema_definition" not in plan_df.columns:
        plan_df = plan_df.withColumn(
            "schema_definition", schemas.contract_to_definition(loader.contract)
        )
    started_at = times.timestamp_literal(loader.clock())
    active_runs_df = loader.store.runs().filter(
        ledger.is_active(started_at, run_limit_minutes)
    )
    has_active_run = isnotnull("count") | loader.claim.is_held_by_other(
        col("source_name")
    )
    window_status = coalesce("verdict", lit(windows.EMPTY_SOURCE))
    drift_count = schemas.count_drifted_positions(loader.contract)
    failure_reason = (
        when(has_active_run, ACTIVE_RUN)
        .when(drift_count > 0, SCHEMA_DRIFT)
        .when(window_status.isin(*PRECONDITION_ERRORS), window_status)
    )
    return plan_df.join(
        active_runs_df.groupBy("source_name").count(), "source_name", "left"
    ).select(
        concat(lit(f"{uuid.uuid4()}:"), "source_name").alias("batch_id"),
        "source_name",
        started_at.alias(STARTED_AT),
        col("window_start").alias(WINDOW_START),
        col("window_end").alias(WINDOW_END),
        "schema_definition",
        drift_count.alias("drifted_position_count"),
        failure_reason.alias("error_summary"),
    )


def _record_precondition_failure(
    loader: Loader, run_df: DataFrame, reason: str
) -> errors.TidegateError:
    """Record a run that failed a precondition and return the exception to raise."""
    failed_run_df = run_df.withColumn("error_summary", lit(reason))
    loader.record(
        failed_run_df, drifted=failed_run_df if reason == SCHEMA_DRIFT else None
    )
    loader.log.error("run_failed", error_type=PRECONDITION_ERRORS[reason].__name__)
    return PRECONDITION_ERRORS[reason](
        f"{loader.contract.table} was not ingested: {reason}"
    )
