"""DataFrame operators that keep partitions balanced when keys are skewed."""

from tillhouse.operators.aggregation import roll_up, subtotal, summarize, weighted
from tillhouse.operators.broadcasting import (
    broadcast_if_small,
    fits_broadcast,
    measured_bytes,
    prefilter,
    scanned_bytes,
)
from tillhouse.operators.dimensions import MONTH, Dimension, Period, lookup, narrow
from tillhouse.operators.frames import extend, literal_rows, project, stack, top
from tillhouse.operators.groups import (
    against_group_mean,
    in_groups_of,
    match_within_groups,
    with_group_totals,
    with_overall,
)
from tillhouse.operators.numbering import (
    number_slices,
    rank_rows,
    sorted_slices,
    top_ranked,
)
from tillhouse.operators.pairing import (
    CHANNEL_LINE_KEY,
    LINE_KEY,
    near_orders,
    pair_with_returns,
)
from tillhouse.operators.sifting import sift, thin

__all__ = [
    "CHANNEL_LINE_KEY",
    "LINE_KEY",
    "MONTH",
    "Dimension",
    "Period",
    "against_group_mean",
    "broadcast_if_small",
    "extend",
    "fits_broadcast",
    "in_groups_of",
    "literal_rows",
    "lookup",
    "match_within_groups",
    "measured_bytes",
    "narrow",
    "near_orders",
    "number_slices",
    "pair_with_returns",
    "prefilter",
    "project",
    "rank_rows",
    "roll_up",
    "scanned_bytes",
    "sift",
    "sorted_slices",
    "stack",
    "subtotal",
    "summarize",
    "thin",
    "top",
    "top_ranked",
    "weighted",
    "with_group_totals",
    "with_overall",
]
