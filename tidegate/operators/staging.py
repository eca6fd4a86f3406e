"""Staging: records deduplicated by content hash, with their first-seen and last-seen batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tidegate.contract import Contract
from tidegate.functions import times
from tidegate.operators.frames import union_all
from tidegate.operators.joins import disable_broadcast, with_group_aggregates
from tidegate.operators.ledger import RUN_ORDER, STARTED_AT
from tidegate.operators.records import RECORD, with_fingerprint

HASH = "source_row_hash"
STAGED_RECORD = "standardized_record"
SYNC_DAY = "sync_day"
FIRST_SEEN_COLUMNS = ["first_seen_batch_id", "first_seen_at"]
LAST_SEEN_COLUMNS = ["last_seen_batch_id", "last_seen_at"]

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Maximum number of 64-bit words in a ``build_duplicate_bitmap`` result, regardless of row count.
MARK_WORDS = 2**19


def get_observations(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the raw rows of the given runs, each with its run's start time."""
    return raw.join(runs.select(*RUN_ORDER), "batch_id")


def sequence(*extra_columns: str) -> Column:
    """Return the sort key that determines the order in which observations are applied."""
    return struct(
        *RUN_ORDER, "source_row_number", "ingestion_id", *extra_columns
    ).alias("sequence")


def sync_day() -> Column:
    """Return a row's partition date, defaulting to 1970-01-01 if its sync time is null."""
    synced_at = coalesce("synced_at", times.timestamp_literal(times.EPOCH))
    return times.utc_date(synced_at).alias(SYNC_DAY)


def merge(
    raw: DataFrame, runs: DataFrame, staged: DataFrame | None = None
) -> DataFrame:
    """Upsert the raw rows of the given runs into staging, or rebuild it if ``staged`` is None."""
    upserts = plan_upserts(get_observations(raw, runs), staged)
    upserted_rows = with_records(upserts, raw)
    return (
        upserted_rows
        if staged is None
        else upserted_rows.unionByName(get_retained_rows(staged, upserts))
    )


def plan_upserts(
    observations: DataFrame, staged: DataFrame | None, by_time: bool = False
) -> DataFrame:
    """Plan an insert or update for each observed hash without shuffling record payloads.

    First-seen lineage comes from a hash's first observation. The other fields come from its last,
    the raw row identified by ``ingestion_id``. ``action`` is inserted or updated. Staged rows count
    as the earliest observations unless ``by_time`` is set, in which case a backdated run does not
    overwrite a later observation and the planned ``ingestion_id`` is null.
    """
    first_and_last = observations.groupBy(HASH).agg(
        F.min(struct(*RUN_ORDER)).alias("first"),
        F.max(sequence("synced_at")).alias("last"),
    )
    incoming = first_and_last.select(
        HASH,
        col("first.batch_id").alias("first_seen_batch_id"),
        col("first")[STARTED_AT].alias("first_seen_at"),
        col("last.batch_id").alias("last_seen_batch_id"),
        col("last")[STARTED_AT].alias("last_seen_at"),
        "last.synced_at",
        "last.ingestion_id",
        lit(INSERTED).alias("action"),
    )
    if staged is None:
        return incoming
    old = col("old")
    is_earlier = lit(by_time) & (col("first_seen_at") < old["first_seen_at"])
    is_outdated = lit(by_time) & (col("last_seen_at") < old["last_seen_at"])
    keep_first_seen = old.isNotNull() & ~is_earlier
    existing = staged.select(
        HASH, struct(*FIRST_SEEN_COLUMNS, "last_seen_at").alias("old")
    )
    return (
        incoming.join(disable_broadcast(existing), HASH, "left")
        .withColumns(
            {
                name: when(keep_first_seen, old[name]).otherwise(col(name))
                for name in FIRST_SEEN_COLUMNS
            }
            | {
                "ingestion_id": when(is_outdated, None).otherwise(col("ingestion_id")),
                "action": when(old.isNull(), INSERTED).otherwise(UPDATED),
            }
        )
        .drop("old")
    )


def build_duplicate_bitmap(observations: DataFrame, staged: DataFrame) -> DataFrame:
    """Build a bitmap, one row per word, of hashes that occur more than once in the combined inputs.

    The bitmap is kept small enough to broadcast, so it may have false positives.
    """
    hash_codes = union_all(
        df.select(xxhash64(HASH).alias("code")) for df in (observations, staged)
    )
    duplicates = hash_codes.groupBy("code").count().filter(col("count") > 1)
    word_index, bit_index = _bitmap_position(col("code"))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    return duplicates.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))


def split_by_duplicate_bitmap(
    observations: DataFrame, bitmap: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split observations into unique rows, in the staging schema, and possible duplicates.

    A row whose bit is unset is the only occurrence of its hash, so it is staged without a shuffle.
    """
    word_index, bit_index = _bitmap_position(xxhash64(HASH))
    is_possible_duplicate = (word_index == col("word")) & (
        bit_get("bits", bit_index) == 1
    )
    lineage_columns = [col("batch_id"), col(STARTED_AT)]
    unique_rows = observations.join(
        broadcast(bitmap), is_possible_duplicate, "left_anti"
    ).select(HASH, *lineage_columns, *lineage_columns, "synced_at", RECORD, sync_day())
    return (
        unique_rows.toDF(
            HASH,
            *FIRST_SEEN_COLUMNS,
            *LAST_SEEN_COLUMNS,
            "synced_at",
            STAGED_RECORD,
            SYNC_DAY,
        ),
        observations.join(broadcast(bitmap), is_possible_duplicate, "left_semi"),
    )


def with_records(
    decided: DataFrame,
    raw: DataFrame,
    day_parts: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Build the staging rows to write by attaching raw records to a ``plan_upserts`` result.

    The inputs are matched within the single shuffle already needed to write records by day; a join
    would break that partitioning. ``day_parts`` sets how many tasks each ``sync_day`` is spread
    across. ``tasks`` is the number of shuffle partitions and defaults to the session setting.
    """
    lineage = struct(HASH, *FIRST_SEEN_COLUMNS, *LAST_SEEN_COLUMNS).alias("lineage")
    combined = union_all(
        [
            decided.dropna(subset="ingestion_id").select(
                "ingestion_id", "synced_at", lineage
            ),
            raw.select("ingestion_id", "synced_at", RECORD, lit(True).alias("is_raw")),
        ]
    )
    id_hash = xxhash64("ingestion_id")
    partition_keys = {
        SYNC_DAY: sync_day(),
        "part": id_hash if day_parts is None else pmod(id_hash, day_parts),
    }
    ingestion_window = Window.partitionBy(*partition_keys, "ingestion_id").orderBy(
        "is_raw"
    )
    return (
        combined.withColumns(partition_keys)
        .repartition(*([tasks, *partition_keys] if tasks else partition_keys))
        .withColumn("lineage", lag("lineage").over(ingestion_window))
        .dropna(subset="lineage")
        .select("lineage.*", "synced_at", col(RECORD).alias(STAGED_RECORD), SYNC_DAY)
    )


def get_retained_rows(staged: DataFrame, decided: DataFrame) -> DataFrame:
    """Return staged rows whose record no upsert replaces, applying any first-seen updates."""
    change = col("change")
    updates = decided.filter(col("action") == UPDATED).select(
        HASH, struct(*FIRST_SEEN_COLUMNS, "ingestion_id").alias("change")
    )
    return (
        staged.join(updates, HASH, "left")
        .filter(change["ingestion_id"].isNull())
        .withColumns(
            {name: coalesce(change[name], col(name)) for name in FIRST_SEEN_COLUMNS}
        )
        .select(
            HASH,
            *FIRST_SEEN_COLUMNS,
            *LAST_SEEN_COLUMNS,
            "synced_at",
            STAGED_RECORD,
            sync_day(),
        )
    )


def find_mispartitioned_rows(staged: DataFrame, contract: Contract) -> DataFrame:
    """Return edited or undated staged rows, whose hash may match a record of another sync day."""
    record_day = times.parse_date(col(STAGED_RECORD)[contract.sync_column])
    is_consistent = (col("fingerprint") == col(HASH)) & (record_day == col(SYNC_DAY))
    return with_fingerprint(staged, contract, STAGED_RECORD).filter(
        ~is_consistent.eqNullSafe(True)
    )


def count_observations(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the raw rows and distinct batches for each hash in the given runs."""
    return (
        raw.join(runs, "batch_id", "left_semi")
        .groupBy(HASH)
        .agg(
            count("*").alias("observation_count"),
            count_distinct("batch_id").alias("batch_count"),
        )
    )


def count_changes_by_batch(staged: DataFrame) -> DataFrame:
    """Count the staged rows each batch inserted and the existing rows it was the last to update."""
    first_batch = col("first_seen_batch_id")
    last_batch = col("last_seen_batch_id")
    batch_ids = array(first_batch, when(last_batch != first_batch, last_batch))
    return (
        staged.select(posexplode(batch_ids).alias("later", "batch_id"))
        .filter(col("batch_id").isNotNull())
        .groupBy("batch_id")
        .agg(
            count_if(col("later") == 0).alias("inserted_count"),
            count_if(col("later") == 1).alias("updated_count"),
        )
    )


def count_new_contents_by_batch(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Count each batch's distinct new and existing hashes against an earlier staging snapshot."""
    staged_hashes = staged.select(HASH, lit(True).alias("known"))
    return (
        raw.select("batch_id", HASH)
        .distinct()
        .join(disable_broadcast(staged_hashes), HASH, "left")
        .groupBy("batch_id")
        .agg(
            count_if(isnull("known")).alias("inserted_count"),
            count("known").alias("updated_count"),
        )
    )


def rehash(staged: DataFrame, contract: Contract) -> DataFrame:
    """Map each stored hash to its record's hash under another contract, or null if invalid."""
    return with_fingerprint(staged, contract, STAGED_RECORD).select(
        HASH,
        col("fingerprint").alias("new_hash"),
        lit(contract.version).cast("smallint").alias("hash_contract_version"),
    )


def with_same_content_count(hash_mapping: DataFrame) -> DataFrame:
    """Add the number of staged rows sharing each new hash to a ``rehash`` mapping."""
    hash_indicator = when(isnotnull("new_hash"), 1)
    return with_group_aggregates(
        hash_mapping, ["new_hash"], [HASH], same_content_count=(F.sum, hash_indicator)
    )


def stratified_sample(
    staged: DataFrame, strata: list[str], sample_size: int
) -> DataFrame:
    """Take a deterministic uniform sample: the ``sample_size`` smallest hashes per stratum."""
    stratum = struct(*(col(STAGED_RECORD)[name].alias(name) for name in strata))
    stratified = staged.select(HASH, stratum.alias("stratum"))
    # Spark also applies the rank limit before the shuffle, so no task receives a whole large stratum.
    rank = row_number().over(Window.partitionBy("stratum").orderBy(HASH))
    sample = stratified.withColumn("sample_rank", rank).filter(
        col("sample_rank") <= sample_size
    )
    stratum_sizes = stratified.groupBy("stratum").agg(count("*").alias("stratum_size"))
    return sample.join(stratum_sizes, "stratum").select(
        HASH, "stratum.*", "sample_rank", "stratum_size"
    )


def _bitmap_position(hash_code: Column) -> tuple[Column, Column]:
    return pmod(shiftright(hash_code, 6), MARK_WORDS), pmod(hash_code, 64).cast("int")
