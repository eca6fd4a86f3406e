"""Append-only table migrations. Existing data is never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidegate.contract import Contract
from tidegate.operators import ledger, staging
from tidegate.session import repartition_if_small
from tidegate.sources.store import RUNS_TABLE
from tidegate.sources.warehouse import Table, Warehouse

HASH_MAPPINGS = Table(
    "hash_mappings",
    "source_row_hash string, new_hash string, hash_contract_version smallint",
)


def backfill_contract_version(warehouse: Warehouse, runs_df: DataFrame) -> DataFrame:
    """Backfill the ledger's hash contract versions, committing only if all of them are positive.

    Returns:
        One row per run with its version and the ``was_filled``, ``is_valid`` and ``can_commit``
        flags. ``can_commit`` is true only if every version is valid.
    """
    version = col("hash_contract_version")
    txn = warehouse.begin(exclusive=[RUNS_TABLE])
    txn.write(RUNS_TABLE, ledger.fill_contract_version(runs_df))
    can_commit = txn.read(RUNS_TABLE).filter(version <= 0).isEmpty()
    if can_commit:
        txn.publish()
    flagged_df = RUNS_TABLE.conform(runs_df).withColumn("was_filled", version.isNull())
    return ledger.fill_contract_version(flagged_df).select(
        "batch_id",
        version,
        "was_filled",
        (version > 0).alias("is_valid"),
        lit(can_commit).alias("can_commit"),
    )


def map_hashes(
    warehouse: Warehouse, staging_df: DataFrame, contract: Contract
) -> DataFrame:
    """Rehash staging rows under a new contract, then store and return the old-to-new mapping."""
    return warehouse.add(
        HASH_MAPPINGS, staging.rehash(repartition_if_small(staging_df), contract)
    )
