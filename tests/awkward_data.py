"""Small synthetic input tables covering boundary values, ties, nulls and malformed text.

IDs are drawn from small pools, so keys collide often and one hot key of each kind accounts for a
third of the rows. All card numbers, names and addresses are fictitious.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tests.support import make_raw_record, write_parquet
from tillwatch.sources import schemas

MERCHANT_IDS = ["MRC00001"] * 4 + [
    "MRC00002",
    "MRC00003",
    "MRC00004",
    "mrc00001",
    " MRC00001",
    "",
]
CARD_TOKENS = ["tok_012345_aaaaaaaaaaaa"] * 20 + [
    f"tok_65432{n % 3}_{n:012x}" for n in range(40)
]
CARD_TOKENS += [
    "TOK_012345_a",
    "tok_01234567_a",
    "",
    "9000 1111-2222 3334",
    "9000111122223334\n",
]
CHANNELS = ["online"] * 2 + [
    "phone",
    "pos",
    "mobile",
    " POS ",
    "pos\t",
    "TÉL",
    "other",
    "",
    None,
]
COUNTRIES = ["US", "US", "DE", "NA", "us", "*", "", None]
RISK_TIERS = ["low", "medium", "high", "critical", "High", None]
CATEGORIES = ["Travel", 'Books, maps & "more"', "旅行", "a/b=c%" * 60, "", None]
DECISIONS = ["approved", "held", "declined", "Held", None]
RESOLUTIONS = ["confirmed_fraud", "false_positive", "inconclusive", None]
BOOLEAN_VALUES = [True, False, False, None]

AMOUNTS = [
    0.0,
    1.005,
    2.675,
    19.99,
    200.0,
    200.01,
    500.0,
    2000.0,
    2000.001,
    99999.99,
    -5.0,
]
EDGE_CASE_AMOUNTS = [
    9999999999.994,
    9999999999.995,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
SCORES = [
    0.0,
    0.12345,
    0.45,
    0.4501,
    0.7,
    0.7001,
    1.0,
    -1.0,
    9.99994,
    9.99995,
    math.nan,
    None,
]
RATES = [
    0.0,
    0.0000005,
    0.01665,
    0.0333335,
    0.04,
    0.0666665,
    -2.0,
    999.9999995,
    math.nan,
    None,
]
DECIMAL_AMOUNTS = [
    Decimal(n)
    for n in ("0", "0.01", "200", "200.01", "500.01", "2000.01", "7500", "-20")
]
DECIMAL_SCORES = [
    Decimal(n) for n in ("0", "0.45", "0.4501", "0.7", "0.7001", "1", "1.5", "-1")
]

# Offsets at and around the boundaries of the velocity windows and the landing SLAs.
TIME_OFFSETS = [
    timedelta(hours=hours, microseconds=delta_us)
    for hours in (0, 0.25, 1, 24, 26, 168)
    for delta_us in (-1, 0, 0, 1)
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-09-02",
    "2024-09-31T10:00:00",
    "2024-09-02T24:00:00",
    "2024-09-02T10:00:60",
    " 2024-09-02T10:00:00",
    "2024-09-02T10:00:00\n",
    "2024-09-02T10:00:00.",
    "2024-09-02T10:00:00+0200",
    "2024-09-02t10:00:00z",
]
MISTYPED_VALUES = [
    None,
    True,
    7,
    2**31,
    1.0,
    "12.50",
    "-3",
    "1e3",
    " 4",
    "true",
    [1],
    {"channel": 1},
]
CORRUPT_PAYLOADS = [
    "",
    " ",
    "null",
    "[{}]",
    '"{}"',
    '{"a": 1',
    '{"a": 1} x',
    "{}{}",
    b"{\xff}",
]


def write_edge_case_tables(output_dir, seed):
    generator = _EdgeCaseGenerator(seed)
    for name, schema in schemas.INPUTS.items():
        write_parquet(
            output_dir / f"{name}.parquet", list(getattr(generator, name)()), schema
        )


class _EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.payments = []

    def rarely(self, rare_values, common_values, probability=0.05):
        return self.pick(
            rare_values if self.random.random() < probability else common_values
        )

    def moment(self, days):
        day = self.pick(days)
        return datetime(day.year, day.month, day.day, tzinfo=UTC) + self.pick(
            TIME_OFFSETS
        )

    def time_text(self, ts):
        naive_ts = ts.replace(tzinfo=None)
        iso_variants = [
            naive_ts.isoformat(),
            naive_ts.isoformat(" "),
            naive_ts.isoformat(timespec="microseconds") + "999Z",
            (naive_ts + timedelta(hours=23, minutes=30)).isoformat() + "+23:30",
            (naive_ts - timedelta(minutes=45)).isoformat() + "-00:45",
        ]
        return self.rarely(INVALID_TIMESTAMPS, iso_variants)

    def payment(self, transaction_id, event_ts):
        return {
            "transaction_id": transaction_id,
            "transaction_ts": self.time_text(event_ts),
            "merchant_id": self.rarely([None, "é" * 11, "M" * 20], MERCHANT_IDS, 0.02),
            "card_token": self.rarely([None, "x" * 65], CARD_TOKENS, 0.02),
            "amount_usd": self.rarely(EDGE_CASE_AMOUNTS, AMOUNTS),
            "currency_code": self.rarely(["EURO", "€€"], ["USD", "EUR", "€", None]),
            "transaction_type": self.pick(["purchase", "refund", "Refund", "", None]),
            "channel": self.pick(CHANNELS),
            "country_code": self.rarely(["USA"], COUNTRIES),
            "fraud_score": self.rarely([math.inf], SCORES, 0.01),
            "fraud_decision": self.pick(DECISIONS),
            "is_fraudulent": self.pick(BOOLEAN_VALUES),
            "processing_latency_ms": self.pick(
                [-1, 0, 250, 2999, 3000, 2**31 - 1, None]
            ),
        }

    def some_payment(self):
        return self.rarely(self.payments[-1:], self.payments[-700:], 0.33)

    def bronze_transactions(self):
        days = [
            date(2024, *day) for day in [(8, 20), (8, 26), (9, 2), (9, 10), (9, 30)]
        ]
        for i in range(1400):
            event_ts = self.moment(days)
            transaction_id = self.rarely([None, "", "f1", "i" * 37], [f"b{i}"], 0.02)
            row = self.payment(transaction_id, event_ts)
            row["arrival_ts"] = event_ts + self.pick(TIME_OFFSETS)
            self.payments.append((f"b{i}", event_ts))
            yield row
            for _ in range(self.pick([0, 0, 0, 1, 3])):
                variant = self.payment(row["transaction_id"], self.moment(days))
                variant["arrival_ts"] = self.moment(days)
                changed_columns = self.random.sample(
                    sorted(variant), self.pick([0, 1, 2, 6])
                )
                yield row | {name: variant[name] for name in changed_columns}
            yield row | {"transaction_id": "hot"}

    def fct_transactions(self):
        ages = [-1, 0, 1, 20, 44, 45, 46, 61, 62, 90, 91, 180, 181]
        days = [date(2024, 8, 1) - timedelta(days=age) for age in ages]
        for i in range(500):
            event_ts = self.moment(days)
            self.payments.append((f"f{i}", event_ts))
            yield self.payment(f"f{i}", event_ts) | {
                "transaction_ts": event_ts,
                "transaction_date": event_ts.date(),
                "merchant_id": self.pick([*MERCHANT_IDS, "MRC99999"]),
                "card_token": self.pick(CARD_TOKENS),
                "amount_usd": self.pick(DECIMAL_AMOUNTS),
                "currency_code": "USD",
                "fraud_score": self.pick([*DECIMAL_SCORES, None]),
                "chargeback_flag": self.pick(BOOLEAN_VALUES),
                "ingestion_ts": self.pick([event_ts, None]),
            }

    def stream_records(self):
        days = [date(2024, 9, 24), date(2024, 10, 1), date(2024, 10, 2)]
        arrival_times = sorted(self.moment(days[1:]) for _ in range(900))
        for i, arrival_ts in enumerate(arrival_times):
            ids = [
                "hot",
                f"s{self.random.randrange(600)}",
                f"s{self.random.randrange(600)}",
            ]
            fields = self.payment(
                self.rarely(["", "unknown", "f1"], ids), self.moment(days)
            )
            fields |= {
                "amount_usd": self.pick(AMOUNTS),
                "fraud_score": self.pick(SCORES[:8]),
            }
            fields[self.pick([*fields, "Channel", "a.b", "é", "", "memo"])] = self.pick(
                MISTYPED_VALUES
            )
            del fields["currency_code"], fields[self.pick(sorted(fields))]
            if arrival_ts.day > 2:
                fields.pop("is_fraudulent", None)
            text = json.dumps(
                fields,
                indent=self.pick([None, 1]),
                ensure_ascii=self.pick(BOOLEAN_VALUES),
            )
            json_variants = [text, f" {text}\r\n", '{"channel": "first", ' + text[1:]]
            payload = self.rarely([*CORRUPT_PAYLOADS, "{}"], json_variants, 0.1)
            row = make_raw_record(
                i * 7 - 100, payload, self.pick(MERCHANT_IDS), arrival_ts
            )
            malformed_b64 = ["e30", "e30==", "e3 0=", "e30=\n", "{}{}", "e30=e30="]
            yield row | {
                "payload_b64": self.rarely(malformed_b64, [row["payload_b64"]], 0.03)
            }
        for i in range(101):
            yield make_raw_record(
                10_000 + i, "", arrival=datetime(2024, 10, 12, tzinfo=UTC)
            )

    def chargeback_feed(self):
        unknown_payment = ("lost", self.payments[0][1])
        for _ in range(700):
            transaction_id, event_ts = self.rarely(
                [unknown_payment], [self.some_payment()]
            )
            yield {
                "chargeback_id": self.rarely(
                    ["hot"], [f"c{self.random.randrange(600)}"], 0.33
                ),
                "transaction_id": transaction_id,
                "chargeback_date": event_ts.date()
                + timedelta(self.pick([-1, 0, 1, 20, 44, 45, 46])),
                "reason_code": self.pick(["10.4", "10.4 ", "4837", None]),
                "amount_usd": self.pick([*DECIMAL_AMOUNTS, None, None]),
                "status": self.pick(["open", "won", None]),
                "resolution_date": self.pick([event_ts.date(), None]),
                "days_to_file": self.pick(
                    [-6, -5, -2, 0, 4, 5, 45, -(2**31), None, None]
                ),
                "ingestion_ts": self.moment([date(2024, 9, 9), date(2024, 9, 16)]),
            }

    def alert_feed(self):
        delays = [timedelta(seconds=n) for n in (-5, 0, 0.25, 9.999999, 10, 3600)]
        for _ in range(900):
            transaction_id, event_ts = self.some_payment()
            review_times = [
                None,
                event_ts + self.pick(TIME_OFFSETS),
                datetime(2024, 7, 1, tzinfo=UTC),
            ]
            yield {
                "alert_id": self.rarely(
                    ["hot"], [f"a{self.random.randrange(500)}"], 0.33
                ),
                "transaction_id": transaction_id,
                "alert_ts": event_ts + self.pick(delays),
                "fraud_score": self.pick([Decimal("0.8"), None]),
                "alert_threshold": self.pick([Decimal("0.75"), None]),
                "analyst_action": self.pick(["block_card", "release", None]),
                "review_ts": self.pick(review_times),
                "resolution": self.pick(RESOLUTIONS),
                "ingestion_ts": datetime(2024, 9, self.pick([1, 2]), tzinfo=UTC),
            }

    def fraud_decisions(self):
        ttl_cutoff = int(datetime(2024, 10, 1, tzinfo=UTC).timestamp())
        for transaction_id in [
            "",
            "unknown",
            *(f"{k}{n}" for k in "bfsx" for n in range(30)),
        ]:
            yield {
                "transaction_id": transaction_id,
                "fraud_score": self.pick(DECIMAL_SCORES),
                "decision": self.pick(DECISIONS[:-1]),
                "merchant_id": self.pick([*MERCHANT_IDS, None]),
                "amount_usd": self.pick([*AMOUNTS, math.nan]),
                "channel": self.pick(CHANNELS),
                "scored_at": self.moment([date(2024, 7, 3), date(2025, 1, 1)]),
                "expires_at": self.pick(
                    [
                        -1,
                        ttl_cutoff - 1,
                        ttl_cutoff,
                        ttl_cutoff + 1,
                        ttl_cutoff + 10**7,
                        2**62,
                    ]
                ),
            }

    def gateway_payments(self):
        card_numbers = [
            "9000111122223334",
            "9000-1111 2222-3334 ",
            "9000********3334",
            "٩" * 16,
        ]
        card_numbers += ["", None, *("0" * length for length in (12, 13, 19, 20))]
        for i in range(80):
            yield self.payment(self.pick([f"g{i}", "g", None]), self.payments[0][1]) | {
                "received_ts": self.payments[i][1],
                "card_number": self.pick(card_numbers),
                "cardholder_name": self.pick(["Zoë Example", "zoë example", "", None]),
            }

    def platform_metrics(self):
        thresholds = {
            "errors": 5,
            "duration_ms": 1000,
            "iterator_age_ms": 300_000,
            "Errors": 5,
        }
        thresholds |= {
            "write_throttles": 2,
            "read_throttles": 2,
            "dead_letter_depth": 100,
        }
        thresholds |= {"failed_tasks": 0}
        start = datetime(2024, 10, 1, 22, tzinfo=UTC)
        for _ in range(3000):
            name = self.pick(sorted(thresholds))
            metric_ts = (
                start
                + timedelta(minutes=5 * self.random.randrange(60))
                + self.pick(TIME_OFFSETS[:4])
            )
            values = [
                0.0,
                -1.0,
                thresholds[name],
                thresholds[name] + self.random.randrange(1, 99) / 8,
            ]
            yield {
                "deployment": self.pick(["blue", "blue", ""]),
                "metric_name": name,
                "metric_ts": metric_ts,
                "metric_value": self.rarely(
                    [None, math.nan, math.inf, -math.inf], values
                ),
                "arrival_ts": metric_ts + self.pick(TIME_OFFSETS),
            }

    def merchant(self):
        return {
            "merchant_name": self.rarely([None, "Shop "], ["Shop"]),
            "category_code": self.rarely([None], ["4722"]),
            "category_name": self.rarely(CATEGORIES, CATEGORIES[:1], 0.5),
            "risk_tier": self.rarely(RISK_TIERS, ["high"], 0.6),
        }

    def dim_merchants(self):
        days = [
            date(2024, *day)
            for day in [(2, 3), (5, 3), (6, 1), (6, 17), (7, 31), (8, 11)]
        ]
        for surrogate_key in self.random.sample(range(-5, 500), 60):
            yield self.merchant() | {
                "merchant_sk": surrogate_key,
                "merchant_id": self.pick(
                    [*MERCHANT_IDS, *(f"MRC1000{n}" for n in range(9))]
                ),
                "onboarding_date": self.pick([days[0], None]),
                "country_code": self.rarely([None], ["US"]),
                "city": self.pick(["Exampleton", None]),
                "is_current": self.pick([True, *BOOLEAN_VALUES]),
                "effective_from": self.pick(days),
                "effective_to": self.pick([*days, date(9999, 12, 31), None]),
            }

    def merchant_feed(self):
        for feed_seq in self.random.sample(range(1000), 150):
            yield self.merchant() | {
                "feed_seq": feed_seq,
                "sync_date": date(2024, 8, self.pick([4, 11, 18, 25])),
                "merchant_id": self.pick(
                    [*MERCHANT_IDS, None, *(f"MRC1000{n}" for n in range(14))]
                ),
                "country": self.rarely([None], ["US"]),
                "base_fraud_rate": self.pick(RATES),
            }

    def card_bin_feed(self):
        prefixes = [
            "012345",
            " 012345 ",
            "01234567",
            "654320",
            "654321",
            "12345",
            "654322\t",
            "",
        ]
        for _ in range(30):
            yield {
                "bin_prefix": self.pick(prefixes),
                "issuer_name": self.pick(["Zed Bank", "alpha bank", "Émetteur", None]),
                "card_brand": self.pick(["one", None]),
                "card_type": self.pick(["credit", "debit", None]),
                "issuing_country": self.pick(COUNTRIES),
            }

    def report_users(self):
        roles = ["fraud_analyst", "finance", "Finance", None, *["regional_manager"] * 5]
        for _ in range(40):
            yield {
                "user_email": self.pick(
                    [None, *(f"user{n}@example.com" for n in range(15))]
                ),
                "user_role": self.pick(roles),
                "country_code": self.pick([*COUNTRIES, "FR"]),
            }
