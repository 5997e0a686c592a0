"""Input data access and default parameter values for the named queries.

A data directory holds the tables in ``sources.schemas.INPUTS``. Every ``queries`` module exposes
functions that take a session and such a directory; those that write tables use a fresh workspace.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.lake import cleaning
from tillwatch.scoring.profiles import latest_profiles
from tillwatch.sources import schemas
from tillwatch.sources.readers import read_files, stream_files
from tillwatch.warehouse.dimensions import card_bins
from tillwatch.warehouse.facts import (
    deduplicate_chargebacks,
    get_alerts_with_latest_review,
)

# The defaults describe one export: the warehouse was last loaded on WAREHOUSE_DATE, and bronze
# has data through PROCESSING_DATE, whose nightly run starts at RUN_TIME.
WAREHOUSE_DATE = date(2024, 8, 1)
PROCESSING_DATE = date(2024, 9, 30)
RUN_TIME = datetime(2024, 10, 1, 2, tzinfo=UTC)


@dataclass(frozen=True)
class Dataset:
    """The input tables in a data directory, and the cleaned versions shared by many queries."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table with its registered schema."""
        return read_files(self.spark, self.path(name), schemas.INPUTS[name])

    def stream(self, name: str = "stream_records") -> DataFrame:
        """Read the named table as a stream with its registered schema."""
        return stream_files(self.spark, self.path(name), schemas.INPUTS[name])

    @property
    def bronze(self) -> DataFrame:
        """Raw payments as ingested."""
        return self.read("bronze_transactions")

    @property
    def payments(self) -> DataFrame:
        """The warehouse's payment fact table."""
        return self.read("fct_transactions")

    @property
    def merchants(self) -> DataFrame:
        """The merchant dimension, including all historical versions."""
        return self.read("dim_merchants")

    @property
    def silver(self) -> DataFrame:
        """Cleaned bronze payments in the silver schema."""
        return cleaning.clean(self.bronze, RUN_TIME).select(schemas.SILVER.names)

    def sifted_silver(self) -> DataFrame:
        """Return the same rows as ``silver``, pre-scanning bronze IDs so most skip the shuffle."""
        return cleaning.clean(self.bronze, RUN_TIME, few_repeats=True).select(
            schemas.SILVER.names
        )

    @property
    def profiles(self) -> DataFrame:
        """The latest synced profile for each merchant."""
        return latest_profiles(self.read("merchant_feed"))

    @property
    def chargebacks(self) -> DataFrame:
        """Deduplicated chargebacks, keeping the first delivery of each."""
        return deduplicate_chargebacks(self.read("chargeback_feed"))

    @property
    def alerts(self) -> DataFrame:
        """Each alert with its latest review."""
        return get_alerts_with_latest_review(self.read("alert_feed"))

    @property
    def card_bins(self) -> DataFrame:
        """Each well-formed card BIN with its issuer."""
        return card_bins(self.read("card_bin_feed"))
