"""Tables stored as plain Parquet directories that any tool can read by path.

Existing rows are only replaced through Spark's native overwrite. Two kinds of writes are not safe
to retry after a failure, so they are staged in the sibling directory ``_<table>.drafts``:

- Rewrites derived from the rows they replace. Output is fully staged before the table is modified.
  Reads then use the staged rows, and if the job is interrupted the next one commits them.
- Streaming micro-batches. Files are written once and then moved into place, so replay is idempotent.
"""

import copy
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    input_file_name,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillwatch.sources.files import Folder
from tillwatch.sources.readers import create_literal_df
from tillwatch.sources.schemas import BIGINT, BINARY, STRING, TIMESTAMP, schema_of

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# IDs and tokens make up most of the data, and Snappy compresses them poorly.
COMPRESSION = "zstd"

# Below this row count ``gather`` always shuffles, which is cheap and minimizes the file count.
MIN_UNSHUFFLED_ROWS = 250_000

# File budget within which ``gather`` skips the shuffle: a base per partition, plus extra by row count.
FILES_PER_PARTITION = 8
ROWS_PER_EXTRA_FILE = 10_000

# Stores the schema and partitioning, which cannot be inferred from the files of an empty table.
_METADATA_FILE = "_table.json"

# Schema of Spark's binaryFile source, which only opens a file if ``content`` is selected.
_FILE_LISTING_SCHEMA = schema_of(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BINARY
)

Transform = Callable[[DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another job modified the same partitions first. No data was replaced; retry the write."""


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch by its stream and batch number."""

    source: str
    position: int


class _StagedWrite(NamedTuple):
    """A staged write that replaces the given partitions, or the whole table if ``None``."""

    name: str
    partitions: list[str] | None
    layout: dict


class Table:
    """A Parquet table. Open an existing one by path, or pass ``schema`` to read one not yet created.

    Each partition supports only one writer at a time. A directory that contains anything other
    than such a table is never written to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        parent, separator, name = self.path.rpartition("/")
        self._drafts = Folder(spark, f"{parent}{separator}_{name}.drafts")
        self._declared_schema = schema
        self._compression: str | None = COMPRESSION
        layout = self._layout() or {"partition_by": partition_by, "sort_by": sort_by}
        self.partition_by = list(layout["partition_by"])
        self.sort_by = list(layout["sort_by"])
        if partition_by and list(partition_by) != self.partition_by:
            raise ValueError(f"{self.path} is partitioned by {self.partition_by}")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._layout() is not None

    def is_written(self) -> bool:
        """Return whether any write has produced data files, even empty ones."""
        return self._folder.holds_data() or self._pending() is not None

    def schema(self) -> StructType:
        """Return the last written schema, or the declared schema before the first write."""
        if layout := self._layout():
            return StructType.fromJson(layout["schema"])
        if self._declared_schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        return self._declared_schema

    def partitions(self) -> set[str]:
        """Return the partition directory names. An unpartitioned table has one partition named ""."""
        if not self.partition_by:
            return {""} if self._folder.has() else set()
        return set(
            self._folder.glob("/".join(f"{name}=*" for name in self.partition_by))
        )

    def stamps(self, partitions: Collection[str] | None = None) -> dict[str, str]:
        """Return a file listing digest per partition (all by default), for change detection."""
        return {
            name: self._folder.listing_digest(name) for name in self._stored(partitions)
        }

    def changed_partitions(self, since: Mapping[str, str]) -> set[str]:
        """Return the partitions with files added or removed since the given ``stamps`` snapshot."""
        return {name for name, _ in self.stamps().items() ^ since.items()}

    def partition_name(self) -> Column:
        """Return each row's partition directory name. Supports date and numeric partition columns."""
        segments = [
            concat(
                lit(f"{name}="), coalesce(col(name).cast(STRING), lit(NULL_PARTITION))
            )
            for name in self.partition_by
        ]
        return concat_ws("/", *segments)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition names in ``df``. Date partitioning keeps the result small."""
        values_df = df.select(self.partition_by).distinct()
        return {name for (name,) in values_df.select(self.partition_name()).collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Call again after overwriting any of them."""
        schema = self.schema()
        staged_write = self._pending()
        if staged_write is None:
            return self._scan(partitions, schema, "parquet")
        staged_df = self._draft_rows(staged_write)
        if partitions is not None:
            staged_df = staged_df.filter(self.partition_name().isin(list(partitions)))
        unchanged_partitions = self._stored(partitions) - self._stored(
            staged_write.partitions
        )
        unchanged_df = self._scan(unchanged_partitions, schema, "parquet")
        return unchanged_df.filter(
            ~input_file_name().contains(staged_write.name)
        ).union(staged_df)

    def files(self) -> DataFrame:
        """List each data file's partition, ``length`` and ``modificationTime`` without opening it."""
        partition_schema = StructType(
            [field for field in self.schema() if field.name in self.partition_by]
        )
        files_df = self._scan(
            None, schema_of(_FILE_LISTING_SCHEMA, partition_schema), "binaryFile"
        )
        return files_df.select(*self.partition_by, "length", "modificationTime")

    def create(self) -> Self:
        """Create an empty table if none exists, so that readers can open it before the first write."""
        self._prepare(self.schema())
        return self

    def compressed_like(self, partitions: Collection[str]) -> Self:
        """Return a copy that uses the session codec if these partitions have no ``COMPRESSION`` files."""
        table_copy = copy.copy(self)
        if not any(
            self._folder.glob(f"{name}/*.{COMPRESSION}.parquet") for name in partitions
        ):
            table_copy._compression = None
        return table_copy

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` for writing, unless it is large and already within the file budget.

        Time-ordered data or data from a partitioned table rarely needs a shuffle. The check scans
        the partition columns, so ``df`` should be materialized or cheap to compute.
        """
        if not self.partition_by:
            return self._distribute(df)
        partition_key = struct(*self.partition_by)
        tasks_df = df.select(*self.partition_by, spark_partition_id().alias("_task"))
        counts_df = tasks_df.groupBy(tasks_df.columns).count()
        agg_exprs = (
            zeroifnull(F.sum("count")),
            count("*"),
            count_distinct(partition_key),
        )
        row_count, file_count, partition_count = counts_df.agg(*agg_exprs).first()
        max_files = (
            FILES_PER_PARTITION * partition_count + row_count // ROWS_PER_EXTRA_FILE
        )
        return (
            df
            if row_count >= MIN_UNSHUFFLED_ROWS and file_count <= max_files
            else self._distribute(df)
        )

    def append(
        self,
        df: DataFrame,
        batch_id: MicroBatchId | None = None,
        distribute: Transform | None = None,
    ) -> int:
        """Append ``df`` and return the row count. Passing ``batch_id`` makes the write idempotent."""
        # A staged write for other partitions may belong to a job that is still running.
        pending = self._pending()
        if pending and (
            not pending.partitions or self.partitions_of(df) & {*pending.partitions}
        ):
            self.finish_pending()
        self._prepare(df.schema)
        distribute = distribute or self._distribute
        if batch_id is None:
            return self._write(distribute(df), self.path, "append")
        staging_name = f"{batch_id.source}-{batch_id.position}"
        if not self._drafts.has(staging_name):
            # Spark only replays a stream's latest batch, so earlier staged batches can be deleted.
            self._drafts.remove_own()
        return self._append_once(df, staging_name, distribute)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written."""
        return (
            self.rewrite(None, lambda existing_df: df)
            if self.is_written()
            else self.append(df)
        )

    def clear(self) -> None:
        """Truncate the table."""
        self.overwrite(create_literal_df(self.spark, [], self.schema()))

    def overwrite_partitions(
        self,
        df: DataFrame,
        including: Collection[str] = (),
        distribute: Transform | None = None,
    ) -> int:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``including``.

        ``df`` must be recomputable on a rerun and must not be derived from this table.
        """
        self.finish_pending()
        self._prepare(df.schema)
        return self._replace((distribute or self._distribute)(df), including)

    def rewrite(
        self,
        partitions: Collection[str] | None,
        transform: Transform,
        validate: Callable[[DataFrame], None] | None = None,
        distribute: Transform | None = None,
    ) -> int:
        """Atomically rewrite the given partitions (``None`` for all) by applying ``transform``.

        Output rows for other partitions are appended to them. ``validate`` may raise to reject the
        staged data, and ``distribute`` may repartition it for the final write.
        """
        self.finish_pending()
        digests = self.stamps(partitions)
        df = transform(self.read(partitions))
        self._prepare(self.schema())
        target_partitions = None if partitions is None else sorted(partitions)
        staged_write = _StagedWrite(
            uuid.uuid4().hex, target_partitions, self._layout_of(df.schema)
        )
        path = f"{self._drafts.make(staged_write.name)}/rows"
        try:
            row_count = self._write(df, path, laid_out=False)
            if validate:
                validate(self._draft_rows(staged_write))
            if self.stamps(partitions) != digests:
                raise ConcurrentWriteError(f"{self.path} changed since it was read")
            self._drafts.create_json(f"{staged_write.name}/pending.json", staged_write)
            may_skip_shuffle = (
                partitions is not None and row_count >= MIN_UNSHUFFLED_ROWS
            )
            self._apply(
                staged_write,
                distribute or (self.gather if may_skip_shuffle else self._distribute),
            )
        finally:
            if self._pending() is None:
                self._drafts.remove_own()
        return row_count

    def finish_pending(self) -> None:
        """Commit the staged write left by an interrupted rewrite, if any."""
        if staged_write := self._pending():
            self._apply(staged_write, self._distribute)

    def _layout(self) -> dict | None:
        if staged_write := self._pending():
            return staged_write.layout
        return (
            self._folder.read_json(_METADATA_FILE)
            if self._folder.has(_METADATA_FILE)
            else None
        )

    def _layout_of(self, schema: StructType) -> dict:
        schema_json = schema_of(schema).jsonValue()
        return {
            "schema": schema_json,
            "partition_by": self.partition_by,
            "sort_by": self.sort_by,
        }

    def _prepare(self, schema: StructType) -> None:
        layout = self._layout()
        if layout is None and self._folder.holds_data():
            raise FileExistsError(f"{self.path} holds something other than a table")
        if layout != self._layout_of(schema):
            self._folder.write_json(_METADATA_FILE, self._layout_of(schema))

    def _stored(self, partitions: Collection[str] | None) -> set[str]:
        if partitions is None:
            return self.partitions()
        return set(filter(self._folder.has, partitions))

    def _scan(
        self, partitions: Collection[str] | None, schema: StructType, file_format: str
    ) -> DataFrame:
        partition_dirs = self._stored([""] if partitions is None else partitions)
        if not partition_dirs or not self._folder.holds_data():
            return create_literal_df(self.spark, [], schema)
        paths = [
            f"{self.path}/{partition_dir}" for partition_dir in sorted(partition_dirs)
        ]
        df = self.spark.read.load(paths, file_format, schema, basePath=self.path)
        return df.select(schema.names)

    def _pending(self) -> _StagedWrite | None:
        marker_files = self._drafts.glob("*/pending.json")
        return (
            _StagedWrite(*self._drafts.read_json(marker_files[0]))
            if marker_files
            else None
        )

    def _draft_rows(self, staged_write: _StagedWrite) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(staged_write.layout["schema"])
        )
        return reader.parquet(f"{self._drafts.path}/{staged_write.name}/rows")

    def _apply(self, staged_write: _StagedWrite, distribute: Transform) -> None:
        """Commit a staged write to the table. Every step is idempotent."""
        df = self._draft_rows(staged_write)
        if staged_write.partitions in (None, [""]):
            self._write(distribute(df), self.path, "overwrite")
        else:
            is_replaced = self.partition_name().isin(staged_write.partitions)
            if staged_write.partitions:
                self._replace(
                    distribute(df.filter(is_replaced)), staged_write.partitions
                )
            self._append_once(df.filter(~is_replaced), staged_write.name, distribute)
        self._folder.write_json(_METADATA_FILE, staged_write.layout)
        self._drafts.move(
            f"{staged_write.name}/pending.json",
            self._drafts,
            f"{staged_write.name}/applied.json",
        )

    def _replace(self, df: DataFrame, including: Collection[str]) -> int:
        previous_digests = self.stamps(including)
        row_count = self._write(df, self.path, "overwrite", dynamic=True)
        empty_df = create_literal_df(self.spark, [], df.drop(*self.partition_by).schema)
        for stale_partition, _ in (
            previous_digests.items() & self.stamps(including).items()
        ):
            self._write(
                empty_df, f"{self.path}/{stale_partition}", "overwrite", laid_out=False
            )
        return row_count

    def _append_once(
        self, df: DataFrame, staging_name: str, distribute: Transform
    ) -> int:
        marker_file = f"{staging_name}/written.json"
        if self._drafts.has(marker_file):
            # Stateful streaming operators only commit their state if the batch is evaluated.
            df.write.format("noop").mode("append").save()
        else:
            path = f"{self._drafts.make(staging_name)}/added"
            row_count = self._write(distribute(df), path, "overwrite")
            self._drafts.create_json(marker_file, row_count)
        partition_globs = [f"{name}=*" for name in self.partition_by]
        for staged_file in self._drafts.glob(
            "/".join([staging_name, "added", *partition_globs, "part-*"])
        ):
            _, _, *partition_dirs, name = staged_file.split("/")
            self._drafts.move(
                staged_file,
                self._folder,
                "/".join([*partition_dirs, f"{staging_name}-{name}"]),
            )
        return self._drafts.read_json(marker_file)

    def _write(
        self,
        df: DataFrame,
        path: str,
        mode: str = "error",
        laid_out: bool = True,
        dynamic: bool = False,
    ) -> int:
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"))
        if laid_out and self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = df.write.option(
            "partitionOverwriteMode", "dynamic" if dynamic else "static"
        )
        writer.parquet(
            path, mode, self.partition_by if laid_out else None, self._compression
        )
        return observation.get["rows"]

    def _distribute(self, df: DataFrame) -> DataFrame:
        """Repartition so that small partitions get one file each and large ones span many tasks."""
        if self.sort_by:
            return df.repartitionByRange(*self.partition_by, *self.sort_by)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df
