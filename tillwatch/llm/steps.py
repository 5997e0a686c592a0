"""Checkpointing for long jobs, so that losing an executor recomputes at most the current step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillwatch.session import scoped_settings
from tillwatch.sources.scratch import Materializer, working_copies

# A materialized step no longer needs its shuffle files. By default they would stay on the
# executors until garbage collection happens to trigger their cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in shared storage until the context exits."""
    with scoped_settings(spark, _SHUFFLE_CLEANUP_CONF), working_copies(
        spark
    ) as checkpoint:
        yield checkpoint
