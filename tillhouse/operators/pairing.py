"""Join sales to their returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.operators.broadcasting import (
    get_broadcast_threshold,
    fits_broadcast,
    prevent_broadcast,
    prefilter,
    scanned_bytes,
)
from tillhouse.operators.frames import extend, project, stack
from tillhouse.operators.sifting import build_bloom_filter, sift
from tillhouse.storage import checkpoint

LINE_KEY = ("item_sk", "order_number")
CHANNEL_LINE_KEY = (*LINE_KEY, "channel")

_ORDER_BLOCK = "xxhash64(channel, shiftright(order_number, 15))"


def near_orders(fact_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Prefilter facts to the order-number blocks in `other_df`, since no other facts can match.

    Order numbers are sequential, so a period's orders span few blocks. The block list can be
    broadcast even when the orders are far too large, and keeps other periods out of the join.
    """
    if not 0 < get_broadcast_threshold(fact_df.sparkSession) < scanned_bytes(fact_df):
        return fact_df
    blocks_df = checkpoint(project(other_df, _block=_ORDER_BLOCK).distinct())
    return prefilter(extend(fact_df, _block=_ORDER_BLOCK), blocks_df, ["_block"]).drop(
        "_block"
    )


def pair_with_returns(
    sales_df: DataFrame,
    returns_df: DataFrame,
    *,
    sold: Sequence[str] = (),
    returned: Sequence[str] = (),
    on: Sequence[str] = LINE_KEY,
    keep_unreturned: bool = False,
    few_sales: bool = False,
) -> DataFrame:
    """Join sales to returns without the fan-out caused by duplicate rows.

    The result is a weighted equivalent of a plain join: the m * n rows from m identical sales and
    n identical returns are counted in the weight column `pairs`. It also has the `on` keys, the
    sale's `sold` columns and the return's `returned` columns; rows that differ in any of these
    stay separate. With `keep_unreturned`, unmatched sales are kept with `was_returned` false.

    If the returns are too large to broadcast, a Bloom filter limits the shuffle to sales that may
    match. Set `few_sales` when the sales are heavily filtered, to also Bloom-filter the returns.
    """
    sales_df = sales_df.selectExpr(*on, *sold)
    returns_df = returns_df.selectExpr(*on, *returned)
    join_type = "left" if keep_unreturned else "inner"
    if fits_broadcast(returns_df):
        return_counts_df = broadcast(_count_duplicates(returns_df, "return_copies"))
        joined_df = extend(sales_df, sale_copies="1").join(
            return_counts_df, list(on), join_type
        )
    else:
        might_match = build_bloom_filter(sales_df, returns_df, on)
        candidates_df = sales_df if might_match is None else sales_df.where(might_match)
        if few_sales:
            candidates_df = checkpoint(candidates_df)
            returns_df = sift(returns_df, candidates_df, on)
        return_counts_df = prevent_broadcast(
            _count_duplicates(returns_df, "return_copies")
        )
        joined_df = _count_duplicates(candidates_df, "sale_copies").join(
            return_counts_df, list(on), join_type
        )
        if keep_unreturned and might_match is not None:
            joined_df = stack(
                [joined_df, extend(sales_df.where(~might_match), sale_copies="1L")]
            )
    return joined_df.selectExpr(
        *on,
        *sold,
        *returned,
        "sale_copies * coalesce(return_copies, 1) AS pairs",
        "return_copies IS NOT NULL AS was_returned",
    )


def _count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(*df.columns).agg(expr(f"count(*) AS {count_col}"))
