"""Tables that are changed by key while others read them.

The rows lie in Parquet folders, one per hash bucket of the key. A change rewrites only the
buckets it touches, into a new folder, and then lists the folders of the new version in
one small file. The file appears under its final name in one step, so that readers see all of a
change or nothing of it. A change that is stopped before leaves an unused folder behind, and
a rerun starts from the version that readers still see. Earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


class KeyedTable:
    """The table at ``path`` with the columns of ``schema`` and at most one row for each value of ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = 64) -> None:
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self.hadoop = spark._jvm.org.apache.hadoop.fs
        self.files = self.hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        place = self.hadoop.Path(folder)
        return [entry.getPath().getName() for entry in self.files.listStatus(place)] if self.files.exists(place) else []

    def version(self) -> int:
        """The number of the latest complete version; -1 before the first."""
        return max((int(name) for name in self.names(f"{self.path}/versions") if name.isdigit()), default=-1)

    def folders(self, version: int) -> dict[str, str]:
        """The folder of each bucket that has rows."""
        if version < 0:
            return {}
        lines = self.spark.read.text(f"{self.path}/versions/{version}").collect()
        return {folder.rsplit("=", 1)[1]: folder for (folder,) in lines if folder}

    def rows(self, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/{folder}" for folder in folders.values()))

    def read(self) -> DataFrame:
        return self.rows(self.folders(self.version()))

    def write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows into a new folder and return the folder of each of their buckets."""
        name = f"rows-{uuid.uuid4().hex}"
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        rows.withColumn(BUCKET, bucket).repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/{name}")
        return {entry.rsplit("=", 1)[1]: f"{name}/{entry}" for entry in self.names(f"{self.path}/{name}") if entry.startswith(BUCKET)}

    def publish(self, version: int, folders: dict[str, str]) -> None:
        """Make a version visible; fails if another writer was faster."""
        draft = self.hadoop.Path(f"{self.path}/drafts/{uuid.uuid4().hex}")
        stream = self.files.create(draft)
        stream.write("\n".join(folders.values()).encode())
        stream.close()
        self.files.mkdirs(self.hadoop.Path(f"{self.path}/versions"))
        final = self.hadoop.Path(f"{self.path}/versions/{version}")
        if self.files.exists(final) or not self.files.rename(draft, final):
            raise RuntimeError(f"{self.path}: version {version} was written by another job")

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        version = self.version() + 1
        self.publish(version, self.write(rows))

    def merge(self, changes: DataFrame, fold: Callable[[DataFrame, DataFrame], DataFrame], version: int | None = None) -> None:
        """Replace the buckets that ``changes`` touch by ``fold(their rows, changes)``.

        With a ``version``, such as the number of a micro-batch, a change that the table already has is skipped.
        """
        latest = self.version()
        version = latest + 1 if version is None else version
        if version <= latest:
            return
        current, changed = self.folders(latest), self.write(changes)
        touched = {bucket: folder for bucket, folder in current.items() if bucket in changed}
        schema = changes.schema
        arrived = (self.spark.read.schema(schema).parquet(*(f"{self.path}/{folder}" for folder in changed.values()))
                   if changed else self.spark.createDataFrame([], schema))
        self.publish(version, current | self.write(fold(self.rows(touched), arrived)))
