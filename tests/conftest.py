import os

import pytest

from tests.awkward_data import write_edge_case_tables
from tests.support import (
    NOON,
    make_bronze_series,
    frame,
    create_local_session,
    write_parquet,
)
from tillwatch.dataset import Dataset
from tillwatch.lake import cleaning
from tillwatch.lake.layout import LakePaths
from tillwatch.sources import schemas
from tillwatch.sources.scratch import materialize
from tillwatch.warehouse.catalog import Warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="sf0.01,awkward",
        help="data sets on which queries are compared with their SQL: awkward, awkward-<seed>, "
        "empty, or folders under TEST_DATA_DIR, separated by commas",
    )


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def data_folder(tmp_path_factory):
    """Resolve dataset names to directories, generating synthetic datasets on first use."""
    generated_dirs = {}

    def resolve_path(name):
        kind, _, seed = name.partition("-")
        if kind not in ("awkward", "empty"):
            if "TEST_DATA_DIR" not in os.environ:
                pytest.fail(
                    "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
                )
            return f"{os.environ['TEST_DATA_DIR']}/{name}"
        if name not in generated_dirs:
            generated_dirs[name] = tmp_path_factory.mktemp(kind)
            if kind == "awkward":
                write_edge_case_tables(generated_dirs[name], int(seed or 0))
            else:
                for table, schema in schemas.INPUTS.items():
                    write_parquet(generated_dirs[name] / f"{table}.parquet", [], schema)
        return str(generated_dirs[name])

    return resolve_path


@pytest.fixture(scope="session")
def awkward(spark, data_folder):
    return Dataset(spark, data_folder("awkward"))


@pytest.fixture(scope="session")
def hourly_silver(spark):
    """Materialized silver rows: hourly synthetic payments for 30 days, round-robin over 24 cards."""
    bronze_df = frame(spark, make_bronze_series(720, days=30, cards=24), schemas.BRONZE)
    return materialize(
        cleaning.clean(bronze_df, NOON).select(schemas.SILVER.names).coalesce(1)
    )


@pytest.fixture
def lake(tmp_path):
    return LakePaths(f"{tmp_path}/lake")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")
