"""The nightly pipeline from bronze to refreshed views, with data quality gates.

Every task is idempotent, so a run can be retried, resumed or restarted. Scheduling is left to an
external orchestrator.
"""

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwatch.lake import enrichment, gold, silver
from tillwatch.lake.bronze import count_arrivals
from tillwatch.lake.layout import LakePaths
from tillwatch.policy import NIGHTLY_RUN_HOUR
from tillwatch.quality import suites
from tillwatch.reports.finance import monthly_forecast
from tillwatch.scoring.profiles import profile_table, seed_profiles
from tillwatch.sources.files import Folder
from tillwatch.sources.schemas import BIGINT, INT, SILVER, STRING, schema_of
from tillwatch.sources.table import Table
from tillwatch.warehouse import dimensions, facts, merchants, views
from tillwatch.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

RETRIES = 2
FIRST_RETRY_DELAY = timedelta(minutes=5)

TASK_OUTCOME_SCHEMA = schema_of(step=INT, task=STRING, status=STRING, row_count=BIGINT)


class NoBronzeDataError(RuntimeError):
    """No bronze rows landed on the processing date."""


class RunFailedError(RuntimeError):
    """A task failed and its downstream tasks were skipped."""


class Outcome(NamedTuple):
    """The result of a task, with status "success", "failed" or "skipped"."""

    step: int
    task: str
    status: str
    row_count: int | None


class DimensionFeeds(NamedTuple):
    """The merchant sync feed, the card BIN feed and the path to the scoring profiles."""

    merchants: DataFrame
    card_bins: DataFrame
    profiles_path: str


def require_success(outcomes: Sequence[Outcome]) -> None:
    """Raise unless every task succeeded, so that a scheduler sees the failure."""
    for outcome in outcomes:
        if outcome.status == "failed":
            raise RunFailedError(f"step {outcome.step}, {outcome.task}, failed")


@dataclass(frozen=True)
class NightlyRun:
    """A pipeline run for one processing date. Each task is a method that returns its row count.

    Given ``dimension_feeds``, it also refreshes the dimensions, the enriched payments, the matched
    chargebacks, the remaining gold tables and the chargeback forecast.
    """

    processing_date: date
    bronze_path: str
    chargeback_feed: DataFrame
    alert_feed: DataFrame
    lake: LakePaths
    warehouse: Warehouse
    retry_delay: timedelta = FIRST_RETRY_DELAY
    dimension_feeds: DimensionFeeds | None = None

    def execute(self, run_id: str | None = None) -> list[Outcome]:
        """Run the tasks in order, skipping those downstream of a failure.

        Pass the ``run_id`` of an earlier attempt to resume it without rerunning successful tasks.
        """
        run_id = run_id or uuid.uuid4().hex
        log.info("Run %s for %s", run_id, self.processing_date)
        marker_dir = Folder(
            self.warehouse.spark, f"{self.lake.runs}/{self.processing_date}/{run_id}"
        )
        tasks = [
            self.check_bronze,
            self.bronze_to_silver,
            self.silver_quality_suite,
            self.silver_to_gold,
            self.gold_quality_suite,
            self.warehouse_load,
            self.fraud_alerts_load,
            *([self.dimensions_load] if self.dimension_feeds else []),
            self.warehouse_refresh_views,
        ]
        if self.dimension_feeds:
            tasks += [
                self.enrich_transactions,
                self.chargebacks_matched,
                self.fraud_scores_daily,
                self.merchant_risk_30d,
                self.chargeback_forecast,
            ]
        outcomes, status = [], "success"
        for step, task in enumerate(tasks, start=1):
            success_marker = f"{task.__name__}.json"
            if status != "success":
                status, row_count = "skipped", None
            elif marker_dir.has(success_marker):
                row_count = marker_dir.read_json(success_marker)
            else:
                status, row_count = self._attempt(task)
                if status == "success":
                    marker_dir.create_json(success_marker, row_count)
            outcomes.append(Outcome(step, task.__name__, status, row_count))
            log.info("%s", outcomes[-1])
        return outcomes

    def check_bronze(self) -> int:
        """Count the rows that landed on the processing date, raising if there are none."""
        if row_count := count_arrivals(
            self.warehouse.spark, self.bronze_path, self.processing_date
        ):
            return row_count
        raise NoBronzeDataError(f"no bronze rows landed on {self.processing_date}")

    def bronze_to_silver(self) -> int:
        """Clean bronze into silver, using the scheduled run time so reruns are deterministic."""
        paths = self.bronze_path, self.lake.silver, self.lake.quarantine
        return silver.bronze_to_silver(
            self.warehouse.spark, *paths, self._run_time()
        ).silver

    def silver_quality_suite(self) -> int:
        """Validate silver and return the number of failed checks."""
        return self._gate({"silver": suites.silver_suite(self._silver())})

    def silver_to_gold(self) -> int:
        """Rebuild the core gold tables."""
        row_counts = gold.silver_to_gold(
            self.warehouse.spark, self.lake.silver, self.lake.gold
        )
        return sum(row_counts.values())

    def gold_quality_suite(self) -> int:
        """Validate gold and return the number of failed checks."""
        kpis_df, profiles_df = (
            gold.read_gold(self.warehouse.spark, self.lake.gold, name)
            for name in ("kpi_daily", "merchant_risk_profiles")
        )
        return self._gate({"gold": suites.gold_suite(kpis_df, profiles_df)})

    def warehouse_load(self) -> int:
        """Load chargebacks and payments, and count the payment facts."""
        facts.load_chargebacks(self.warehouse, self.chargeback_feed)
        facts.load_payments(self.warehouse, self._silver(), self.chargeback_feed)
        return self.warehouse.read("fct_transactions").count()

    def fraud_alerts_load(self) -> int:
        """Load alerts and reviews, and count the alerts."""
        facts.load_alerts(self.warehouse, self.alert_feed)
        return self.warehouse.read("fct_fraud_alerts").count()

    def warehouse_refresh_views(self) -> int:
        """Refresh the dashboard views as of the day after the processing date."""
        return sum(
            views.refresh_views(self.warehouse, self._run_time().date()).values()
        )

    def dimensions_load(self) -> int:
        """Update the scoring profiles and the three dimensions, and count the dimension rows."""
        syncs_df, card_bins_df, profiles_path = self.dimension_feeds
        seed_profiles(syncs_df, profile_table(self.warehouse.spark, profiles_path))
        version_count = merchants.merge_syncs(self.warehouse, syncs_df)
        bin_count = dimensions.reload_card_bins(self.warehouse, card_bins_df).loaded
        return (
            version_count + bin_count + dimensions.seed_date_dimension(self.warehouse)
        )

    def enrich_transactions(self) -> int:
        """Enrich silver with profiles, chargebacks and velocity, and count the enriched rows."""
        spark = self.warehouse.spark
        enriched_table = enrichment.write_enriched(
            silver.read_silver(spark, self.lake.silver),
            profile_table(spark, self.dimension_feeds.profiles_path).read(),
            self.warehouse.read("fct_chargebacks"),
            self.lake.enriched,
            self._enrich_since(),
        )
        return enriched_table.read().count()

    def chargebacks_matched(self) -> int:
        """Match the loaded chargebacks to their payments, and count them."""
        fact_dfs = map(self.warehouse.read, ["fct_chargebacks", "fct_transactions"])
        silver_df = silver.read_silver(self.warehouse.spark, self.lake.silver)
        path = self.lake.chargebacks_matched
        return (
            enrichment.write_matched_chargebacks(*fact_dfs, silver_df, path)
            .read()
            .count()
        )

    def merchant_risk_30d(self) -> int:
        """Rebuild the rolling merchant risk table, and count its rows."""
        paths = (self.lake.silver, self.lake.gold)
        name = "merchant_risk_30d"
        return gold.silver_to_gold(self.warehouse.spark, *paths, [name])[name]

    def fraud_scores_daily(self) -> int:
        """Rebuild the fraud scores per day, merchant, card BIN and channel."""
        scores_df = gold.fraud_scores_daily(self._silver())
        return gold.write_gold(scores_df, self.lake.gold, "fraud_scores_daily")

    def chargeback_forecast(self) -> int:
        """Write the monthly chargeback forecast, computed from the refreshed views."""
        forecast_df = monthly_forecast(self.warehouse.read("mv_chargeback_trends"))
        return gold.write_gold(forecast_df, self.lake.gold, "chargeback_forecasts")

    def _attempt(self, task: Callable[[], int]) -> tuple[str, int | None]:
        """Run a task, retrying with exponential backoff to allow time for a manual fix."""
        for attempt in range(RETRIES + 1):
            if attempt:
                time.sleep(self.retry_delay.total_seconds() * 2 ** (attempt - 1))
            try:
                return "success", task()
            except suites.QualityGateError as error:
                log.error("%s: %s", task.__name__, error)
                row_count = len(error.failed)
            except NoBronzeDataError as error:
                log.error("%s: %s", task.__name__, error)
                row_count = 0
            except Exception:
                log.exception("%s failed in attempt %d", task.__name__, attempt + 1)
                row_count = None
        return "failed", row_count

    def _gate(self, results: dict[str, DataFrame]) -> int:
        report = suites.store_report(
            results, self.lake.quality_reports, self.processing_date
        )
        return len(suites.enforce(report))

    def _silver(self) -> DataFrame:
        return silver.read_silver(self.warehouse.spark, self.lake.silver)

    def _enrich_since(self) -> date | None:
        return None

    def _run_time(self) -> datetime:
        run_date = self.processing_date + timedelta(days=1)
        return datetime(
            run_date.year, run_date.month, run_date.day, NIGHTLY_RUN_HOUR, tzinfo=UTC
        )


@dataclass(frozen=True, kw_only=True)
class IncrementalRun(NightlyRun):
    """A nightly run that processes new files incrementally instead of the full history.

    It validates, aggregates and loads the silver partitions changed since the last successful run
    for an earlier date. Intraday runs on the same lake must use the same ``checkpoint``.
    """

    checkpoint: str

    def execute(self, run_id: str | None = None) -> list[Outcome]:
        """Run the tasks and, if all succeed, checkpoint the silver state that this run processed."""
        outcomes = super().execute(run_id)
        state_file = f"{self.processing_date}.json"
        if outcomes[-1].status == "success" and not self._nights().has(state_file):
            self._nights().create_json(state_file, self._silver_table().stamps())
        return outcomes

    def bronze_to_silver(self) -> int:
        """Merge the new bronze files, and count the rows in the changed silver partitions."""
        paths = (
            self.bronze_path,
            self.lake.silver,
            self.lake.quarantine,
            f"{self.checkpoint}/files",
        )
        silver.process_new_files(
            self.warehouse.spark, *paths, run_time=self._run_time()
        )
        return self._silver().count()

    def silver_quality_suite(self) -> int:
        """Validate the changed partitions and silver's total size, and count the failed checks."""
        silver_df = silver.read_silver(self.warehouse.spark, self.lake.silver)
        return self._gate(
            {"silver": suites.silver_suite(silver_df, changed=self._silver())}
        )

    def silver_to_gold(self) -> int:
        """Recompute the daily tables for changed dates and the profiles from the full history."""
        spark = self.warehouse.spark
        gold_path = self.lake.gold
        gold.refresh_dates(self._silver(), self._changed_dates(), gold_path)
        gold.silver_to_gold(
            spark, self.lake.silver, gold_path, ["merchant_risk_profiles"]
        )
        return sum(
            gold.read_gold(spark, gold_path, name).count() for name in gold.CORE_TABLES
        )

    def fraud_scores_daily(self) -> int:
        """Count the daily fraud scores, which ``silver_to_gold`` has already refreshed."""
        return gold.read_gold(
            self.warehouse.spark, self.lake.gold, "fraud_scores_daily"
        ).count()

    def _enrich_since(self) -> date | None:
        """Return the earliest date that has changed or is still within the dispute window."""
        if not Table(self.warehouse.spark, self.lake.enriched).is_written():
            return None
        changed_dates = (
            max(name.partition("=")[2], str(date.min)) for name in self._changed_dates()
        )
        dispute_start = enrichment.dispute_window_start(self.processing_date)
        return min([dispute_start, *map(date.fromisoformat, changed_dates)])

    def _silver(self) -> DataFrame:
        return self._silver_table().read(self._changed_dates()).select(SILVER.names)

    def _changed_dates(self) -> set[str]:
        state_dir = self._nights()
        earlier_files = [
            name
            for name in state_dir.glob("*.json")
            if name < f"{self.processing_date}.json"
        ]
        previous_state = (
            state_dir.read_json(max(earlier_files)) if earlier_files else {}
        )
        return self._silver_table().changed_partitions(since=previous_state)

    def _silver_table(self) -> Table:
        return silver.silver_table(self.warehouse.spark, self.lake.silver)

    def _nights(self) -> Folder:
        return Folder(self.warehouse.spark, f"{self.checkpoint}/nights")
