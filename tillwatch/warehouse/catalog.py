"""Catalog of warehouse tables with their schemas and physical layouts."""

import threading

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources import schemas
from tillwatch.sources.table import Table

REJECT_SCHEMA = schemas.schema_of(
    schemas.SILVER,
    column_name=schemas.STRING,
    reason=schemas.STRING,
    byte_length=schemas.INT,
)

# Snapshot of the alert fields from the review's source row. It is stored with the review as a
# tiebreaker against late-arriving reviews that have the same review timestamp.
REVIEW_SNAPSHOT_SCHEMA = schemas.schema_of(
    transaction_id=schemas.STRING,
    alert_ts=schemas.TIMESTAMP,
    fraud_score=schemas.SCORE,
    alert_threshold=schemas.SCORE,
)
STORED_ALERT_SCHEMA = schemas.schema_of(
    schemas.ALERT, reviewed_as=REVIEW_SNAPSHOT_SCHEMA, alert_month=schemas.DATE
)

_TABLE_LAYOUTS = {
    # Date filters prune partitions, and merchant filters skip files and row groups. Including the
    # transaction ID in the sort key lets a skewed merchant's rows span adjacent files.
    "fct_transactions": {
        "schema": schemas.PAYMENT_FACT,
        "partition_by": ["transaction_date"],
        "sort_by": ["merchant_id", "transaction_id"],
    },
    "fct_transactions_staging": {"schema": schemas.PAYMENT_FACT},
    "fct_transactions_rejects": {"schema": REJECT_SCHEMA},
    "fct_chargebacks": {"schema": schemas.CHARGEBACK},
    "fct_fraud_alerts": {
        "schema": STORED_ALERT_SCHEMA,
        "partition_by": ["alert_month"],
    },
    "fct_fraud_alerts_rejects": {"schema": schemas.ALERT},
    "dim_merchants": {"schema": schemas.MERCHANT_VERSION},
    "dim_card_bins": {"schema": schemas.CARD_BIN},
    "dim_date": {},
    "mv_fraud_overview": {},
    "mv_chargeback_trends": {},
    "mv_daily_kpis": {},
}

# Replacing a catalog entry takes two steps, so another thread must not create it in between.
_REGISTRATION_LOCK = threading.Lock()


class Warehouse:
    """The star schema stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> Table:
        """Return the named fact table, dimension or materialized view."""
        return Table(self.spark, f"{self.root}/{name}", **_TABLE_LAYOUTS[name])

    def read(self, name: str) -> DataFrame:
        """Read the current rows of the named table."""
        return self.table(name).read()

    def import_rows(self, name: str, df: DataFrame) -> int:
        """Overwrite a table with rows exported from another warehouse, using the table's layout."""
        return self.table(name).overwrite(df)

    def register(self, *names: str) -> None:
        """Register the named tables (default: all that exist) in the catalog for every session.

        Each entry is a view over the table's path, so later writes are visible without a refresh.
        """
        for name in names or _TABLE_LAYOUTS:
            table = self.table(name)
            if table.exists():
                with _REGISTRATION_LOCK:
                    self.spark.sql(
                        f"CREATE OR REPLACE VIEW {name} AS {_build_select_sql(table)}"
                    )


def _build_select_sql(table: Table) -> str:
    """Build a table's SELECT, using LIMIT 0 if it has no files, as Spark cannot query such a path."""
    is_written = table.is_written()
    columns = (
        f"CAST({field.name if is_written else 'NULL'} AS {field.dataType.simpleString()}) {field.name}"
        for field in table.schema()
    )
    source_clause = (
        f"FROM parquet.`{table.path.replace('`', '``')}`" if is_written else "LIMIT 0"
    )
    return f"SELECT {', '.join(columns)} {source_clause}"
