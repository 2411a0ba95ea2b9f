"""Queries over the inbox of delivered workbooks, stored in the ``workbook_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from waymark.jobs import deliveries
from waymark.jobs.preparation import rebuild_master
from waymark.sources import inbox, workbooks
from waymark.sources.master import has_master
from waymark.sources.scratch import materialize, open_workspace
from waymark.sources.tables import read_table, read_tables


def _read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbook_files")


def _upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None, table_name: str
) -> DataFrame:
    base_table = read_table(spark, data_dir, table_name)
    workspace = open_workspace(spark, output_dir)
    return deliveries.upsert_deliveries(
        table_name, base_table, _read_workbook_files(spark, data_dir), workspace
    )


def scan_dataset_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recursively list the workbooks for the nine source tables and report unreadable archives."""
    files = inbox.scan_dataset_files(_read_workbook_files(spark, data_dir))
    listing = materialize(
        files.select("file_path", "member_path", "table_name", "byte_count")
    )
    reports_folder = open_workspace(spark, output_dir) / deliveries.REPORTS
    reports_folder.write("unreadable_archives", listing.filter(isnull("table_name")))
    return listing.filter(isnotnull("table_name"))


def read_visit_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all visit workbooks as typed rows with source metadata and report unreadable files."""
    workspace = open_workspace(spark, output_dir)
    sheets = deliveries.parse_deliveries(
        _read_workbook_files(spark, data_dir), ["visits"], workspace
    )
    return workbooks.read_workbooks(sheets, "visits").drop("modified_at")


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivered file for corruption, missing columns and invalid cells."""
    files = inbox.scan_dataset_files(_read_workbook_files(spark, data_dir))
    return workbooks.validate_workbooks(workbooks.parse_workbooks(files))


def prepare_master_from_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the master table, loading all nine source tables from the inbox only."""
    workspace = open_workspace(spark, output_dir)
    return deliveries.prepare_master_from_workbooks(
        _read_workbook_files(spark, data_dir), workspace
    ).rows


def upsert_visit_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late-arriving and corrected visits and return the updated table."""
    return _upsert(spark, data_dir, output_dir, "visits")


def upsert_attraction_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed attractions and return the updated table."""
    return _upsert(spark, data_dir, output_dir, "attractions")


def upsert_user_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new users and user location changes and return the updated table."""
    return _upsert(spark, data_dir, output_dir, "users")


def refresh_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the deliveries to the saved master table, building it first if it doesn't exist."""
    tables = read_tables(spark, data_dir)
    workspace = open_workspace(spark, output_dir)
    if not has_master(workspace):
        rebuild_master(tables, workspace)
    return deliveries.refresh_master(
        tables, _read_workbook_files(spark, data_dir), workspace
    ).rows
