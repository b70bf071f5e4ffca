"""Build Spark SQL expression strings for `where`, `selectExpr` and `expr`.

An expression string takes a single JVM call, whereas a `Column` tree takes several per operator.
Caller-supplied values are only interpolated into expressions through `literal`.
"""

from tillhouse.functions.arithmetic import (
    as_money,
    compare,
    grew_faster,
    line_amount,
    quotient_key,
    ratio,
    rounded_ratio,
)
from tillhouse.functions.hashing import row_hash
from tillhouse.functions.measures import (
    Measure,
    average,
    count,
    delay_buckets,
    highest,
    lowest,
    mean,
    mean_key,
    moments,
    money,
    occurs,
    presence,
    stddev,
    total,
    variation,
    variation_exceeds,
    worth,
)
from tillhouse.functions.periods import (
    as_date,
    calendar_months,
    days_around,
    days_before,
    days_from,
    minutes_from,
    months_from,
    same_week_as,
)
from tillhouse.functions.predicates import (
    Between,
    all_of,
    any_of,
    filled,
    literal,
    matching,
    satisfies,
)

__all__ = [
    "Between",
    "Measure",
    "all_of",
    "any_of",
    "as_date",
    "as_money",
    "average",
    "calendar_months",
    "compare",
    "count",
    "days_around",
    "days_before",
    "days_from",
    "delay_buckets",
    "filled",
    "grew_faster",
    "highest",
    "line_amount",
    "literal",
    "lowest",
    "matching",
    "mean",
    "mean_key",
    "minutes_from",
    "moments",
    "money",
    "months_from",
    "occurs",
    "presence",
    "quotient_key",
    "ratio",
    "rounded_ratio",
    "row_hash",
    "same_week_as",
    "satisfies",
    "stddev",
    "total",
    "variation",
    "variation_exceeds",
    "worth",
]
