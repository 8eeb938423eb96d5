"""A warehouse folder of Parquet tables whose changes take effect together.

Nothing is ever overwritten. A write goes to a folder of its own, and only the store that wrote it reads it from there.
``commit`` then puts one small marker file beside the tables, which names the folders in force; it appears whole or not at all.
Every other store, and every later run, sees the tables as of the last marker. A load that stops half-way therefore leaves
all tables as they were and is simply run again, and readers never meet a half-finished load.

Folders that the last marker doesn't name are no longer needed once no running job reads them; removing them is left to the
owner of the warehouse.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKERS = "_markers"


class ConcurrentLoadError(RuntimeError):
    """Another store has committed in the meantime."""


class WarehouseStore:
    """Parquet tables below ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh`` marks a folder created for this store, which holds no tables yet."""
        self.spark = spark
        self.root = root.rstrip("/")
        # By table: its schema, partition columns, and by partition (a path, or "") the folders that hold its rows.
        self._tables: dict[str, dict] = {}
        self.commits = 0
        if not fresh:
            self._open()

    def _file(self, path: str):
        """Hadoop's file system and path object of a location."""
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def _names(self, path: str) -> list[str]:
        files, place = self._file(path)
        return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []

    def _open(self) -> None:
        markers = [name for name in self._names(f"{self.root}/{MARKERS}") if name.endswith(".json")]
        if markers:
            self.commits = int(markers[-1].split(".")[0])
            self._tables = json.loads(self.spark.read.text(f"{self.root}/{MARKERS}/{markers[-1]}", wholetext=True).first()[0])

    def commit(self) -> None:
        """Puts all changes since the last commit into force at once."""
        files, place = self._file(f"{self.root}/{MARKERS}/{self.commits + 1:09d}.json")
        _, draft = self._file(f"{self.root}/{MARKERS}/{uuid.uuid4().hex}.draft")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(self._tables).encode()))
        out.close()
        if files.exists(place) or not files.rename(draft, place):
            raise ConcurrentLoadError(f"{self.root} has changed since it was opened")
        self.commits += 1

    def exists(self, name: str) -> bool:
        return name in self._tables

    def partitions(self, name: str) -> list[str]:
        """The partitions of a table that hold rows, as ``column=value``."""
        return sorted(self._tables[name]["folders"])

    def read(self, name: str, partitions: list[str] | None = None) -> DataFrame:
        """The table, or only those of its partitions that are named (as ``column=value``)."""
        table = self._tables[name]
        schema = T.StructType.fromJson(table["schema"])
        base = f"{self.root}/{name}"
        paths = [f"{base}/version={version}/{part}" for part, versions in table["folders"].items()
                 if partitions is None or part in partitions for version in versions]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if table["by"]:
            reader = reader.option("basePath", base)
        return reader.parquet(*paths).select(*schema.names)

    def read_or(self, name: str, default: DataFrame) -> DataFrame:
        return self.read(name) if self.exists(name) else default

    def _write(self, name: str, df: DataFrame, by: list[str]) -> dict[str, list[str]]:
        """Writes rows to a new folder; returns where each partition's rows are."""
        version = f"v{uuid.uuid4().hex[:16]}"
        path = f"{self.root}/{name}/version={version}"
        out = df.write.option("compression", "zstd")  # about a fifth smaller than Spark's default
        (out.partitionBy(*by) if by else out).parquet(path)
        parts = [part for part in self._names(path) if "=" in part] if by else [""]
        return {part: [version] for part in parts}

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replaces the whole table by ``df``, which may be computed from the table itself.

        Partitioned tables have one partition column.
        """
        by = partition_by or []
        self._tables[name] = {"folders": self._write(name, df, by), "by": by, "schema": json.loads(df.schema.json())}
        return self.read(name)

    def publish_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> DataFrame:
        """Replaces only the partitions present in ``df``; the others stay as they are."""
        if not self.exists(name):
            return self.replace(name, df, partition_by)
        self._tables[name]["folders"].update(self._write(name, df, partition_by))
        self._tables[name]["schema"] = json.loads(df.schema.json())  # columns that are new are null elsewhere
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: list[str]) -> DataFrame:
        """Adds rows to a table, beside what its partitions hold."""
        if not self.exists(name):
            return self.replace(name, df, partition_by)
        folders = self._tables[name]["folders"]
        for part, versions in self._write(name, df, partition_by).items():
            folders[part] = folders.get(part, []) + versions
        return self.read(name)
