"""Incrementally aggregate daily sales per channel, handling late and duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import count, literal, matching, total
from tillhouse.loading.target import MAX_LOADS, TargetTable
from tillhouse.model import CHANNELS, Table
from tillhouse.operators import extend, stack, summarize
from tillhouse.sources import Folder, Mart
from tillhouse.sources.mart import normalize_fact_columns
from tillhouse.storage import Location, output_folder
from tillhouse.streaming.exactly_once import (
    FILES_PER_BATCH,
    get_seen_keys,
    start_loading,
    get_new_records,
)

COUNTED_SALES = Table(
    "counted_sales",
    {
        "channel": "string",
        "item_sk": "bigint",
        "order_number": "bigint",
        "date_sk": "bigint",
        "quantity": "int",
        "ext_sales_price": "decimal(7,2)",
        "net_profit": "decimal(7,2)",
        "block": "bigint",
    },
    primary_key=("channel", "item_sk", "order_number"),
)
DAILY_TOTALS = Table(
    "daily_totals",
    {
        "channel": "string",
        "d_date": "date",
        "line_count": "bigint",
        "quantity": "bigint",
        "revenue": "decimal(38,2)",
        "net_profit": "decimal(38,2)",
    },
)

# Block ID for data skipping. Each block covers 4096 consecutive order numbers in one channel.
_BLOCK = (
    f"shiftleft(array_position(array({', '.join(map(literal, CHANNELS))}), channel), 52)"
    " + shiftright(order_number, 12)"
)
_DAY = ("channel", "d_date")
_MEASURES = {
    "line_count": count(),
    "quantity": total("quantity"),
    "revenue": total("ext_sales_price"),
    "net_profit": total("net_profit"),
}


def stream_daily_channel_sales(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Update the daily totals in `target` with new sales from `source` and return them.

    If the trigger interval `every` is set, keep updating until the query is stopped.
    """
    target_path = output_folder(spark, target, "daily-sales")
    start_daily_totals(spark, source, target_path, every=every).awaitTermination()
    return current_daily_totals(spark, target_path)


def start_daily_totals(
    spark: SparkSession,
    source: Location,
    target: Location,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    max_loads: int = MAX_LOADS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that adds each new sales line to the totals for its channel and date.

    Undated lines are grouped under a null date. Each batch's lines and the updated totals are
    committed atomically. If the trigger interval `every` is set (e.g. "1 minute"), the query keeps
    running; otherwise it stops after processing all available data.
    """
    counted_sales = _counted_sales_table(spark, target)

    def load_batch(batch_df: DataFrame) -> None:
        counted_sales.compact(max_loads, order=["block"], outdated=[DAILY_TOTALS])
        with counted_sales.loading() as pending_load:
            seen_keys_df = get_seen_keys(
                counted_sales.rows(),
                batch_df,
                list(COUNTED_SALES.primary_key),
                ["block"],
            )
            new_df = get_new_records(batch_df, seen_keys_df).sortWithinPartitions(
                "block"
            )
            date_dim = Mart(spark, source).calendar("d_date").optional()
            batch_totals_df = summarize(
                pending_load.write_rows(new_df, keep_order=True),
                date_dim,
                by=_DAY,
                **_MEASURES,
            )
            combined_df = stack([current_daily_totals(spark, target), batch_totals_df])
            totals_df = summarize(
                combined_df, by=_DAY, **{name: total(name) for name in _MEASURES}
            )
            pending_load.record(DAILY_TOTALS, totals_df)

    source_folder = Folder(spark, source)
    sales_df = stack(
        normalize_fact_columns(
            source_folder.stream(f"{channel}_sales", files_per_batch), channel
        )
        for channel in CHANNELS
    )
    sales_with_block_df = extend(sales_df, block=_BLOCK).select(*COUNTED_SALES.columns)
    return start_loading(sales_with_block_df, counted_sales, load_batch, every)


def current_daily_totals(spark: SparkSession, target: Location) -> DataFrame:
    """Return the daily totals as of the last committed batch."""
    counted_sales = _counted_sales_table(spark, target)
    is_latest_load = matching(load_id=counted_sales.loads()[-1:])
    return counted_sales.records(DAILY_TOTALS).where(is_latest_load).drop("load_id")


def _counted_sales_table(spark: SparkSession, target: Location) -> TargetTable:
    return TargetTable(spark, target, COUNTED_SALES, provenance={})
