"""Distinguish exact duplicates, re-ingested records and masked identifier collisions.

Masking maps different records to the same identifier, so identifiers can be heavily skewed. These
operators never gather all of an identifier's rows in one task or return its value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from tidegate.contract import Contract
from tidegate.functions.text import nfc
from tidegate.operators.frames import typed_lit, for_each_name, union_all
from tidegate.operators.joins import salted_join
from tidegate.operators.ledger import RUN_ORDER
from tidegate.operators.records import RECORD, filter_valid_rows
from tidegate.operators.staging import HASH, STAGED_RECORD, get_observations, sequence
from tidegate.session import materialize, write_scratch

IDENTIFIER = "identifier"


def count_collisions(
    runs_df: DataFrame, raw_df: DataFrame, staged_df: DataFrame, identifier_col: str
) -> DataFrame:
    """Count each run's identifiers that map to multiple distinct records after the run is merged.

    The staging state as of a run is ``staged_df`` plus the raw rows of all runs up to it, so the
    full history is evaluated at once. Runs without collisions are omitted.
    """
    collisions_df = find_colliding_identifiers(
        get_observations(raw_df, runs_df), staged_df, identifier_col
    )
    return collisions_df.groupBy("batch_id").agg(count("*").alias("collision_count"))


def find_colliding_identifiers(
    observations_df: DataFrame, staged_df: DataFrame, identifier_col: str
) -> DataFrame:
    """Return a ``batch_id`` row per run and colliding identifier in ``get_observations`` output.

    An identifier collides once its minimum and maximum hashes differ. This needs only one row per
    identifier and run, regardless of how many records share the identifier.
    """
    hash_bounds = [F.min(HASH).alias("least"), F.max(HASH).alias("greatest")]
    hashes_df = observations_df.select(
        *RUN_ORDER, HASH, _extract_identifier(identifier_col, RECORD)
    )
    run_bounds_df = (
        hashes_df.dropna(subset=IDENTIFIER)
        .groupBy(IDENTIFIER, *RUN_ORDER)
        .agg(*hash_bounds)
    )
    # Spark pushes this join below the aggregation when the batches are small enough to broadcast.
    staged_bounds_df = (
        staged_df.groupBy(_extract_identifier(identifier_col, STAGED_RECORD))
        .agg(*hash_bounds)
        .join(hashes_df.select(IDENTIFIER).distinct(), IDENTIFIER, "left_semi")
    )
    # Staged rows have null run columns, so they sort before every run.
    cumulative_window = Window.partitionBy(IDENTIFIER).orderBy(*RUN_ORDER)
    return (
        union_all([run_bounds_df, staged_bounds_df])
        .withColumn(
            "collides",
            F.min("least").over(cumulative_window)
            != F.max("greatest").over(cumulative_window),
        )
        .filter(col("collides") & isnotnull("batch_id"))
        .select("batch_id")
    )


def classify_duplicates(
    raw_df: DataFrame, runs_df: DataFrame, staged_df: DataFrame, identifier_col: str
) -> DataFrame:
    """Label each raw row of the given runs as new, reingested or an exact duplicate.

    ``is_collision`` independently flags rows that share an identifier with a different observed or
    staged record.
    """
    observations_df = get_observations(raw_df, runs_df).select(
        "ingestion_id",
        "batch_id",
        HASH,
        sequence(),
        _extract_identifier(identifier_col, RECORD),
    )
    staged_hashes_df = staged_df.select(
        HASH, _extract_identifier(identifier_col, STAGED_RECORD)
    )
    combined_df = union_all([observations_df, staged_hashes_df])

    def flag_first_occurrences(
        df: DataFrame, group_keys: list[str], flag_col: str
    ) -> DataFrame:
        first_id = F.min(struct("sequence"))["sequence"]["ingestion_id"].alias(
            "ingestion_id"
        )
        first_ids_df = (
            df.groupBy(*group_keys).agg(first_id).dropna(subset="ingestion_id")
        )
        return first_ids_df.select("ingestion_id", lit(True).alias(flag_col))

    collisions_df = (
        combined_df.dropna(subset=IDENTIFIER)
        .select(IDENTIFIER, HASH)
        .distinct()
        .groupBy(IDENTIFIER)
        .agg((count("*") > 1).alias("collides"))
        .filter("collides")
    )
    flagged_df = (
        salted_join(
            observations_df.drop(HASH, "sequence"),
            collisions_df,
            [IDENTIFIER],
            "left",
            ["ingestion_id"],
        )
        .join(
            flag_first_occurrences(combined_df, [HASH], "first_ever"),
            "ingestion_id",
            "left",
        )
        .join(
            flag_first_occurrences(
                observations_df, [HASH, "batch_id"], "first_in_batch"
            ),
            "ingestion_id",
            "left",
        )
    )
    return flagged_df.select(
        "ingestion_id",
        "batch_id",
        when(col("first_ever"), "new")
        .when(col("first_in_batch"), "reingested")
        .otherwise("exact_duplicate")
        .alias("duplicate_class"),
        col("collides").isNotNull().alias("is_collision"),
    )


def count_field_differences(df: DataFrame, contract: Contract) -> DataFrame:
    """Count the identifiers whose valid records differ in each column, and in that column only.

    A group differs in a column if and only if some record differs there from the group's reference
    record, so each record is compared once. Text is normalized only where the stored values differ.
    """
    compared_cols = [
        name for name in contract.names() if name != contract.identifier_column
    ]
    identifier = col(contract.identifier_column).alias(IDENTIFIER)
    duplicate_ids_df = (
        df.groupBy(identifier).count().filter(col("count") > 1).select(IDENTIFIER)
    )
    string_values = expr(
        f"array({', '.join(f'string(`{name}`)' for name in compared_cols)})"
    )
    valid_df = filter_valid_rows(df, contract).select(
        identifier, string_values.alias("own")
    )
    # Join against plain table scans so Spark can split a hot identifier's skewed partition.
    records_df = materialize(valid_df.join(write_scratch(duplicate_ids_df), IDENTIFIER))
    reference_df = write_scratch(
        records_df.groupBy(IDENTIFIER).agg(F.min("own").alias("chosen"))
    )

    value = col("pair.own")
    reference_value = col("pair.chosen")
    differences_df = materialize(
        records_df.join(reference_df, IDENTIFIER)
        .filter(col("own") != col("chosen"))
        .select(
            IDENTIFIER, posexplode(arrays_zip("own", "chosen")).alias("place", "pair")
        )
        .filter(~value.eqNullSafe(reference_value))
        .filter(~nfc(value).eqNullSafe(nfc(reference_value)))
        .groupBy(IDENTIFIER)
        .agg(collect_set("place").alias("places"))
    )
    counts_df = (
        differences_df.withColumn("place", explode("places"))
        .groupBy(
            typed_lit(compared_cols, "array<string>")[col("place")].alias("column_name")
        )
        .agg(
            count("*").alias("differing_count"),
            count_if(size("places") == 1).alias("only_difference_count"),
        )
    )
    colliding_count = differences_df.agg(count("*")).scalar()
    return for_each_name(counts_df, "column_name", compared_cols).withColumn(
        "colliding_count", colliding_count
    )


def _extract_identifier(field_name: str, record_col: str) -> Column:
    return col(record_col)[field_name].alias(IDENTIFIER)
