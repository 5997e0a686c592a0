"""Dashboard filters and grand total aggregation for headline measures."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Slicers:
    """Dashboard filter selections. Unset slicers match all rows; active slicers exclude nulls."""

    first_date: date | None = None
    last_date: date | None = None
    channels: Collection[str] | None = None
    countries: Collection[str] | None = None
    reason_codes: Collection[str] | None = None
    risk_tiers: Collection[str] | None = None

    def apply(self, view: DataFrame, merchants: DataFrame | None = None) -> DataFrame:
        """Filter a view by the active slicers.

        If ``merchants`` is given, the risk tier slicer also filters through that dimension: a semi
        join keeps the rows whose tier appears in it, without duplicating them.
        """
        if self.first_date:
            view = view.filter(col("transaction_date") >= self.first_date)
        if self.last_date:
            view = view.filter(col("transaction_date") <= self.last_date)
        column_filters = {
            "channel": self.channels,
            "country_code": self.countries,
            "reason_code": self.reason_codes,
            "risk_tier": self.risk_tiers,
        }
        for column, selected_values in column_filters.items():
            if selected_values is not None:
                view = view.filter(col(column).isin(list(selected_values)))
        if merchants is not None and self.risk_tiers is not None:
            view = view.join(
                merchants.select("risk_tier").distinct(), "risk_tier", "left_semi"
            )
        return view


NO_SLICERS = Slicers()


def aggregate_with_grand_total(
    view: DataFrame, grain: str, column: str, measures: Sequence[Column]
) -> DataFrame:
    """Aggregate by ``column`` and add a grand total row (grain "all"), even for an empty view."""
    grand_total = view.agg(
        lit("all").alias("grain"), lit(None).alias(column), *measures
    )
    return (
        view.groupBy(lit(grain).alias("grain"), column)
        .agg(*measures)
        .unionByName(grand_total)
    )
