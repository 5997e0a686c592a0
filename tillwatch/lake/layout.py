"""Table paths under the data lake root."""


class LakePaths:
    """The standard directory layout of a data lake."""

    def __init__(self, root: str):
        self.bronze = f"{root}/bronze"
        self.conformed = f"{root}/bronze/transactions_conformed"
        self.versioned = f"{root}/bronze/transactions_versioned"
        self.streamed = f"{root}/bronze/transactions_streamed"
        self.failed_transactions = f"{root}/bronze/transactions_failed"
        self.silver = f"{root}/silver/transactions_clean"
        self.quarantine = f"{root}/silver/quarantine"
        self.enriched = f"{root}/silver/transactions_enriched"
        self.chargebacks_matched = f"{root}/silver/chargebacks_matched"
        self.gold = f"{root}/gold"
        self.bronze_schema = f"{root}/metadata/schemas/bronze_transactions"
        self.schema_versions = f"{root}/metadata/schemas/payment_versions"
        self.points = f"{root}/metadata/monitoring_points"
        self.alarms = f"{root}/metadata/alarms"
        self.quality_reports = f"{root}/metadata/quality_reports"
        self.runs = f"{root}/metadata/runs"
