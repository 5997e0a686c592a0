"""Directory listings and small JSON records on any Hadoop-compatible file system."""

import hashlib
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A directory accessed through Spark's Hadoop client, using the cluster's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        self._fs, _ = resolve_hadoop_path(spark, self.path)
        self._made: list[str] = []

    def _at(self, name: str):
        return self._path_of(f"{self.path}/{name}")

    def has(self, name: str = "") -> bool:
        """Return whether ``name`` exists in the directory. By default, check the directory itself."""
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a directory."""
        return self._fs.isFile(self._at(""))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to the directory."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._at(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def holds_data(self) -> bool:
        """Return whether the directory has any entries that Spark does not treat as hidden."""
        return len(self._fs.globStatus(self._at("[^_.]*")) or []) > 0

    def listing_digest(self, name: str) -> str:
        """Return a SHA-256 digest of the data file paths in a subdirectory."""
        paths = self._paths_of(self._fs.globStatus(self._at(f"{name}/[^_.]*")))
        return hashlib.sha256(self._as_text(paths).encode()).hexdigest()

    def make(self, name: str) -> str:
        """Create a subdirectory if it does not exist and return its path."""
        if not self.has(name):
            self._fs.mkdirs(self._at(name))
            self._made.append(name)
        return f"{self.path}/{name}"

    def remove_own(self) -> None:
        """Delete only the subdirectories that this instance created with ``make``."""
        while self._made:
            self._fs.delete(self._at(self._made.pop()), True)

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move a file within the same file system. The destination must not already exist."""
        destination = target._at(new_name)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(name), destination):
            raise OSError(f"could not move {self.path}/{name}")

    def read_json(self, name: str) -> Any:
        """Read and parse the JSON file ``name``."""
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, record: Any) -> None:
        """Write a record as JSON, overwriting any existing file."""
        stream = self._fs.create(self._at(name), True)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()

    def create_json(self, name: str, record: Any) -> None:
        """Atomically write a record to a new JSON file, failing if the file already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_json(temp_name, record)
        if self.has(name) or not self._fs.rename(self._at(temp_name), self._at(name)):
            error_type = FileExistsError if self.has(name) else OSError
            raise error_type(f"could not create {self.path}/{name}")


class Journal:
    """An append-only log of JSON records numbered from 1. The highest-numbered record is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_seen = 0

    def last_number(self) -> int:
        """Return the latest sequence number (0 if empty), using exponential search to avoid listing."""
        latest, step = self._last_seen, 1
        while step:
            if self._folder.has(f"{latest + step}.json"):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._last_seen = latest
        return latest

    def read(self, number: int) -> Any:
        """Read the record with the given sequence number."""
        return self._folder.read_json(f"{number}.json")

    def write(self, number: int, record: Any) -> None:
        """Append the next record, failing if another job has already used its sequence number."""
        self._folder.create_json(f"{number}.json", record)
