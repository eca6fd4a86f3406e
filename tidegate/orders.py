"""Metadata and rules for the marketplace order source that supplement its column catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, try_divide, unix_seconds

from tidegate.contract import Contract
from tidegate.functions import times
from tidegate.operators.records import RejectRule

ORDER_TABLE = "market_orders"
SYNC_COLUMN = "synced_at"
SOURCE_COLUMN = "connection_id"
IDENTIFIER_COLUMN = "pkid"
LINEAGE_ORDER = ("synced_at", "pkid", "order_sn", "item_id", "model_id")
DATETIME_COLUMNS = (
    "create_time",
    "pay_time",
    "shipped_time",
    "completed_time",
    "synced_at",
    "cancel_time",
    "ship_by_date",
    "update_time",
)

# Monitored amount columns. They repeat on every line of an order and are never summed.
AMOUNT_COLUMNS = (
    "original_price",
    "buyer_total_amount",
    "commission_fee",
    "escrow_amount",
)


def build_order_contract(column_catalog: DataFrame) -> Contract:
    """Build version 1 of the order contract from its column catalog."""
    return Contract.from_catalog(
        column_catalog,
        ORDER_TABLE,
        sync_column=SYNC_COLUMN,
        source_column=SOURCE_COLUMN,
        identifier_column=IDENTIFIER_COLUMN,
        lineage_order=LINEAGE_ORDER,
    )


def strict_reject_rules() -> list[RejectRule]:
    """Return opt-in rules that reject missing required values and non-positive quantities."""
    required_columns = (
        "pkid",
        "order_sn",
        "order_status",
        "create_time",
        "quantity",
        "item_sku",
    )
    is_incomplete = greatest(*map(isnull, required_columns))
    return [
        RejectRule(
            is_incomplete, "required_value_missing", "A required value is missing"
        ),
        RejectRule(
            col("quantity") <= 0, "nonpositive_quantity", "Quantity is not positive"
        ),
    ]


def outlier_features() -> dict[str, Column]:
    """Return outlier detection features: amounts, quantity, commission rate and lifecycle durations."""

    def hours_between(start_column: str, end_column: str) -> Column:
        start_seconds, end_seconds = (
            unix_seconds(times.parse_utc(col(name)))
            for name in (start_column, end_column)
        )
        return (end_seconds - start_seconds) / 3600

    return {name: col(name) for name in ("quantity", *AMOUNT_COLUMNS)} | {
        "commission_percent": 100 * try_divide("commission_fee", "total_order_value"),
        "hours_to_pay": hours_between("create_time", "pay_time"),
        "hours_to_ship": hours_between("pay_time", "shipped_time"),
        "hours_to_complete": hours_between("shipped_time", "completed_time"),
        "hours_to_sync": hours_between("create_time", SYNC_COLUMN),
    }
