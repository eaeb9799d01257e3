"""Output tables in the shared folder: versioned replacement and appends.

A table is a folder of Parquet versions. ``replace`` writes a new version and
readers take the newest complete one, so a rerun replaces a table without
deleting anything an earlier run wrote. ``append`` adds files to the table's
append folder, the way a link table grows run by run.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.session import output_root

_VERSION_PREFIX = "v="
_APPEND_DIR = "appended"


class TableStore:
    """Named tables under one root folder of the shared file system."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or output_root(spark)).rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The store of tables derived from one input folder.

        Outputs of different input folders never mix: each folder gets its own
        sub-folder, named by a digest of its path.
        """
        digest = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, f"{output_root(spark)}/src-{digest}")

    # -- file system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _children(self, path: str) -> list[str]:
        p, fs = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def _complete(self, path: str) -> bool:
        p, fs = self._fs_path(path + "/_SUCCESS")
        return bool(fs.exists(p))

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- versioned tables ------------------------------------------------------
    def latest_version(self, name: str) -> str | None:
        versions = [c for c in self._children(self.location(name)) if c.startswith(_VERSION_PREFIX)]
        for version in reversed(versions):
            path = f"{self.location(name)}/{version}"
            if self._complete(path):
                return path
        return None

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's newest version and return it read back."""
        version = f"{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.latest_version(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    # -- tables kept up by changes ----------------------------------------------------
    def change(self, name: str, key: str, keys: DataFrame, rows: DataFrame) -> DataFrame:
        """Replace the rows of some keys and return the whole table.

        Only the keys and their new rows are written; rows of other keys stay in the
        stored version. ``changed`` lays both together. A later call replaces the
        changes of an earlier one, and a new version of the table voids them.
        """
        base = self._changes(name)
        self.replace(f"{base}/keys", keys.select(key).distinct())
        self.replace(f"{base}/rows", rows)
        return self.changed(name, key)

    def changed(self, name: str, key: str) -> DataFrame:
        """The table's newest version with its changes."""
        base, table = self._changes(name), self.read(name)
        if not self.exists(f"{base}/rows"):
            return table
        kept = table.join(self.read(f"{base}/keys"), key, "left_anti").select(*table.columns)
        return kept.unionByName(self.read(f"{base}/rows", table.schema))

    def _changes(self, name: str) -> str:
        version = self.latest_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        return f"changes/{name}/{version.rsplit('/', 1)[1].removeprefix(_VERSION_PREFIX)}"

    def files_mark(self, paths: list[str]) -> str:
        """A digest of the names, sizes and times of the files that some tables consist of."""
        found = []
        for path in paths:
            place, files = self._fs_path(path)
            found += [(str(s.getPath()), s.getLen(), s.getModificationTime()) for s in files.listStatus(place)]
        return hashlib.md5(repr(sorted(found)).encode("utf-8")).hexdigest()

    # -- append-only tables ------------------------------------------------------
    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(f"{self.location(name)}/{_APPEND_DIR}")

    def insert_if_absent(self, name: str, df: DataFrame, key: str, schema: T.StructType) -> int:
        """Append the rows whose key the table does not hold yet; returns their count.

        The new rows are written to a fresh checkpoint first, so the count and
        the append see the same rows, and a rerun adds nothing.
        """
        existing = self.read_appended(name, schema).select(key).where(F.col(key).isNotNull()).distinct()
        fresh = df.join(existing, key, "left_anti").select(*schema.fieldNames()).checkpoint()
        n = fresh.count()
        if n:
            self.append(name, fresh)
        return n

    def read_appended(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.location(name)}/{_APPEND_DIR}"
        p, fs = self._fs_path(path)
        if not fs.exists(p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)


def append_widening(spark: SparkSession, path: str, batch: DataFrame, indicators: list[str]) -> DataFrame:
    """Append ``batch`` to the Parquet table at ``path``, adding missing indicator columns.

    Indicator columns the stored files lack are written as TINYINT by the new
    files only; reading with schema merging gives older rows NULL there, so
    no stored file is rewritten.
    """
    typed = batch.select(*[c if c not in indicators else F.col(c).cast("tinyint").alias(c) for c in batch.columns])
    typed.write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)
