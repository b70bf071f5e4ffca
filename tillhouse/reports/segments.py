"""Reports on market segments defined by buyer demographics, price, region and profit."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import (
    Between,
    Measure,
    all_of,
    any_of,
    matching,
    mean,
    money,
    total,
)
from tillhouse.model import STORE, WEB
from tillhouse.operators import Dimension, lookup, narrow, pair_with_returns, summarize
from tillhouse.sources import Mart, Source


class BuyerBand(NamedTuple):
    """Segment criteria combining buyer demographics with a unit price range."""

    marital_status: str
    education: str
    prices: tuple[float, float]
    dependents: int | None = None

    def profile(self) -> str:
        return matching(
            cd_marital_status=self.marital_status, cd_education_status=self.education
        )

    def condition(self) -> str:
        hdemo_filter = (
            {} if self.dependents is None else {"hd_dep_count": self.dependents}
        )
        return all_of(
            self.profile(), matching(sales_price=Between(*self.prices), **hdemo_filter)
        )


class RegionBand(NamedTuple):
    """Segment criteria combining states with a net profit range per line item."""

    states: Sequence[str]
    profits: tuple[float, float]

    def condition(self) -> str:
        return matching(ca_state=self.states, net_profit=Between(*self.profits))


# Default segment definitions for the reports.
FAMILY_BUYERS = (
    BuyerBand("D", "2 yr Degree", (100, 150), dependents=3),
    BuyerBand("S", "Secondary", (50, 100), dependents=1),
    BuyerBand("W", "Advanced Degree", (150, 200), dependents=1),
)
BUYERS = (
    BuyerBand("M", "4 yr Degree", (100, 150)),
    BuyerBand("D", "Primary", (50, 100)),
    BuyerBand("U", "Advanced Degree", (150, 200)),
)
FAMILY_REGIONS = (
    RegionBand(("CO", "IL", "MN"), (100, 200)),
    RegionBand(("OH", "MT", "NM"), (150, 300)),
    RegionBand(("TX", "MO", "MI"), (50, 250)),
)
STORE_REGIONS = (
    RegionBand(("KY", "GA", "NM"), (0, 2000)),
    RegionBand(("MT", "OR", "IN"), (150, 3000)),
    RegionBand(("WI", "MO", "WV"), (50, 25000)),
)
WEB_REGIONS = (
    RegionBand(("KY", "GA", "NM"), (100, 200)),
    RegionBand(("MT", "OR", "IN"), (150, 300)),
    RegionBand(("WI", "MO", "WV"), (50, 250)),
)
COUNTRY = "United States"

_DEMOGRAPHIC_COLUMNS = ("cd_marital_status", "cd_education_status")


def banded_store_means(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2001,
    buyers: Sequence[BuyerBand] = FAMILY_BUYERS,
    regions: Sequence[RegionBand] = FAMILY_REGIONS,
) -> DataFrame:
    """Compute store line item averages and the total wholesale cost for a segment."""
    mart = Mart(spark, source)
    lines = lookup(mart.sales(STORE), mart.days(d_year=year), mart.stores())
    return _summarize_regions(
        mart,
        _filter_by_buyer_bands(mart, lines, buyers),
        regions,
        avg_quantity=mean("quantity"),
        avg_ext_sales_price=mean("ext_sales_price"),
        avg_ext_wholesale_cost=mean("ext_wholesale_cost"),
        sum_ext_wholesale_cost=money("ext_wholesale_cost"),
    )


def banded_store_quantity(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 1998,
    buyers: Sequence[BuyerBand] = BUYERS,
    regions: Sequence[RegionBand] = STORE_REGIONS,
) -> DataFrame:
    """Sum the quantity that stores sold to a segment in a year."""
    mart = Mart(spark, source)
    lines = lookup(mart.sales(STORE), mart.days(d_year=year), mart.stores())
    buyer_sales = _filter_by_buyer_bands(mart, lines, buyers)
    return _summarize_regions(mart, buyer_sales, regions, quantity=total("quantity"))


def web_return_reasons(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 1998,
    buyers: Sequence[BuyerBand] = BUYERS,
    regions: Sequence[RegionBand] = WEB_REGIONS,
) -> DataFrame:
    """Compute the mean quantity, refund and fee per reason for a segment's web returns.

    Segment membership is based on the refunded customer. The returning customer must have the
    same marital status and education.
    """
    mart = Mart(spark, source)
    refunded_keys = ("cdemo_sk", "hdemo_sk", "addr_sk")
    returns = mart.returns(WEB).selectExpr(
        f"* EXCEPT ({', '.join(refunded_keys)})",
        "cdemo_sk AS returner_sk",
        *(f"refunded_{key} AS {key}" for key in refunded_keys),
    )
    price_filters = (
        matching(sales_price=Between(*BuyerBand(*band).prices)) for band in buyers
    )
    profit_filters = (
        matching(net_profit=Between(*RegionBand(*band).profits)) for band in regions
    )
    candidate_sales = mart.sales(WEB).where(
        all_of(any_of(*price_filters), any_of(*profit_filters))
    )
    joined = pair_with_returns(
        lookup(candidate_sales, mart.days(d_year=year), mart.web_pages()),
        narrow(returns, _buyer_demographics(mart, buyers)),
        sold=["quantity", "sales_price", "net_profit"],
        returned=[*refunded_keys, "returner_sk", "reason_sk", "refunded_cash", "fee"],
        few_sales=True,
    )
    returners = mart.demographics(
        *(f"{col} AS returner_{col}" for col in _DEMOGRAPHIC_COLUMNS)
    )
    matched_returns = lookup(
        _filter_by_buyer_bands(mart, joined, buyers),
        returners.via("returner_sk"),
        mart.reasons("r_reason_desc"),
    ).where(all_of(*(f"{col} = returner_{col}" for col in _DEMOGRAPHIC_COLUMNS)))
    means = {
        f"avg_{column}": mean(column).weighted("pairs")
        for column in ("quantity", "refunded_cash", "fee")
    }
    reasons = _summarize_regions(
        mart, matched_returns, regions, by=["r_reason_desc"], **means
    )
    return reasons.selectExpr(
        "r_reason_desc", "left(r_reason_desc, 20) AS reason_prefix", *means
    )


def _buyer_demographics(mart: Mart, buyers: Sequence[BuyerBand]) -> Dimension:
    profile_filters = (BuyerBand(*band).profile() for band in buyers)
    return mart.demographics(*_DEMOGRAPHIC_COLUMNS, where=any_of(*profile_filters))


def _filter_by_buyer_bands(
    mart: Mart, lines: DataFrame, buyers: Sequence[BuyerBand]
) -> DataFrame:
    bands = [BuyerBand(*band) for band in buyers]
    lines = lookup(lines, _buyer_demographics(mart, bands))
    if any(band.dependents is not None for band in bands):
        lines = lookup(lines, mart.households("hd_dep_count").optional())
    return lines.where(any_of(*(band.condition() for band in bands)))


def _summarize_regions(
    mart: Mart,
    lines: DataFrame,
    regions: Sequence[RegionBand],
    by: Sequence[str] = (),
    **measures: Measure,
) -> DataFrame:
    bands = [RegionBand(*band) for band in regions]
    states = [state for band in bands for state in band.states]
    return summarize(
        lines,
        mart.addresses("ca_state", ca_country=COUNTRY, ca_state=states),
        by=by,
        where=any_of(*(band.condition() for band in bands)),
        carry=["net_profit"],
        **measures,
    )
