"""Business thresholds, targets and allowed values shared across jobs.

The suffix ``_FROM`` marks an inclusive bound and ``_ABOVE`` an exclusive one.
"""

import math
from decimal import Decimal

# Allowed values of the categorical payment columns.
CHANNELS = ("online", "pos", "mobile", "phone")
DECISIONS = ("approved", "held", "declined")
TRANSACTION_TYPES = ("purchase", "auth_only", "refund")

# Fraud score thresholds.
HOLD_THRESHOLD = Decimal("0.45")
DECLINE_THRESHOLD = Decimal("0.75")
FLAG_THRESHOLD = Decimal("0.45")
HIGH_RISK_THRESHOLD = Decimal("0.7")
ALERT_THRESHOLD = Decimal("0.75")

# Minimum fraud rate for each merchant risk tier; anything less is "low".
TIER_RATE_THRESHOLDS = {"critical": 0.06, "high": 0.04, "medium": 0.02}

# Platform targets.
DETECTION_TARGET = 0.85
FALSE_POSITIVE_TARGET = 0.05
CHARGEBACK_TARGET = 0.008
LATENCY_TARGET_MS = 3000
DETECTION_TARGET_SECONDS = 10
LANDING_TARGET_MINUTES = 15

# The UTC hour at which the nightly run processes the previous day.
NIGHTLY_RUN_HOUR = 2

# The dead-letter queue is drained at every multiple of this many minutes.
DRAIN_MINUTES = 15

# Payment dispute window and decision retention period, in days.
CHARGEBACK_WINDOW_DAYS = 45
DECISION_TTL_DAYS = 90

# Card velocity features and their lookback windows in hours.
VELOCITY_HOURS = {"txn_count_1h": 1, "txn_count_24h": 24, "txn_count_7d": 168}
VELOCITY_DAYS = math.ceil(max(VELOCITY_HOURS.values()) / 24)
