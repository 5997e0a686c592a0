"""Test the nightly pipeline with its quality gates and retries, the intraday path and backfill."""

import json
from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    NOON,
    assert_same_rows,
    query_expected_rows,
    frame,
    read_input_rows,
    make_raw_record,
    values,
    write_parquet,
)
from tillwatch.dataset import Dataset
from tillwatch.plans import backfill, nightly, queries
from tillwatch.sources import schemas
from tillwatch.sources.table import Table

TODAY = NOON.date()
FIRST_OF_AUGUST = "2024-08-01T08:00:00"


def endings(outcomes):
    return [(outcome.status, outcome.row_count) for outcome in outcomes]


@pytest.fixture
def streamed(spark, awkward, tmp_path):
    """Return a dataset with the edge-case bronze rows encoded as stream records."""

    def to_stream_record(sequence_number, row):
        # JSON has no NaN or infinity; cleaning treats both as null anyway.
        payload = json.loads(
            json.dumps(row, default=str), parse_constant=lambda constant: None
        )
        return make_raw_record(
            sequence_number, json.dumps(payload), arrival=row["arrival_ts"]
        )

    rows = read_input_rows(awkward.folder, "bronze_transactions")
    dataset = Dataset(spark, str(tmp_path))
    records = [
        to_stream_record(sequence_number, row)
        for sequence_number, row in enumerate(rows)
    ]
    write_parquet(dataset.path("stream_records"), records, schemas.STREAM_RECORD)
    return dataset


def test_stream_to_silver_matches_bronze_to_silver(spark, awkward, streamed):
    silver_df = queries.stream_to_silver(spark, streamed.folder)
    assert_same_rows(
        silver_df.toArrow(), query_expected_rows(awkward.folder, "bronze_to_silver")
    )
