"""Scratch space on shared cluster storage, so that intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import is_local
from tillwatch.sources.files import resolve_hadoop_path

Materializer = Callable[[DataFrame], DataFrame]


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{shared_root(spark)}/tillwatch/{label}-{uuid.uuid4().hex}"


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a ``new_workspace`` path and delete it on exit."""
    scratch_dir = new_workspace(spark, label)
    try:
        yield scratch_dir
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and return a copy with truncated lineage and a known size.

    Use this for data that a returned DataFrame depends on. The files are deleted on application exit.
    """
    path = new_workspace(rows.sparkSession, "rows")
    materialized_df = _materialize_to_parquet(rows.sparkSession, rows, path)
    file_system, hadoop_path = resolve_hadoop_path(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def working_copies(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose files are deleted when the context exits."""
    with workspace(spark, "work") as scratch_dir:
        yield lambda rows: _materialize_to_parquet(
            spark, rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of ``rows`` in the given session and delete it on exit."""
    with working_copies(spark) as materializer:
        yield materializer(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _materialize_to_parquet(
    spark: SparkSession, rows: DataFrame, path: str
) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
