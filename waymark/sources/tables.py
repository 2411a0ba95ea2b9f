"""Read the raw tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from waymark.sources.schemas import RAW_TABLE_SCHEMAS

# Limit the micro-batch size so that a backlog is processed and committed incrementally.
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class Tables:
    """The visits fact table and its eight dimension tables."""

    visits: DataFrame
    users: DataFrame
    attractions: DataFrame
    attraction_types: DataFrame
    visit_modes: DataFrame
    cities: DataFrame
    countries: DataFrame
    regions: DataFrame
    continents: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return all nine tables keyed by name."""
        return {name: getattr(self, name) for name in TABLE_NAMES}


TABLE_NAMES = tuple(field.name for field in fields(Tables))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the nine source tables used to build the master table."""
    return Tables(**{name: read_table(spark, data_dir, name) for name in TABLE_NAMES})


def build_file_stream_options(files_per_batch: int = FILES_PER_BATCH) -> dict[str, str]:
    """Build file source options, overriding the 7-day ``maxFileAge`` that would skip old files."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a raw table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(RAW_TABLE_SCHEMAS[name]).options(
        **build_file_stream_options(files_per_batch)
    )
    # The file source treats a plain path as a directory; a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
