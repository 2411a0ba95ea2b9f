"""Folder access on any Hadoop-compatible file system configured for Spark."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waymark.session import in_parallel


@dataclass(frozen=True)
class Folder:
    """A folder that holds Parquet tables, marker files and subfolders."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        file_system, path = (self / name).hadoop()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file, which appears atomically on any file system."""
        file_system, path = (self / name).hadoop()
        file_system.create(path).close()

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the named Parquet table with the given schema."""
        return self.spark.read.schema(schema).parquet((self / name).path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write or overwrite the named Parquet table and return a DataFrame that reads it back."""
        df.write.mode("overwrite").parquet((self / name).path)
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write or overwrite several tables concurrently and return the written tables by name."""
        write_actions = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, in_parallel(self.spark, write_actions)))
