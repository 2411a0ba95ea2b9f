"""Parse workbooks into typed tables and run data quality checks on them.

Python tasks only extract raw cells. Reading and validation share the same Spark expressions for
type conversion, so their results are always consistent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, islice
from typing import BinaryIO
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    rint,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType

from waymark.session import task_count
from waymark.sources.inbox import (
    WORKBOOK_LAYOUTS,
    SOURCE_METADATA_SCHEMA,
    open_delivered_file,
)
from waymark.sources.schemas import INT, RAW_TABLE_SCHEMAS, TEXT, schema
from waymark.sources.xlsx import (
    CORRUPT_FILE_ERRORS,
    EMPTY,
    ERROR,
    NUMBER,
    STRING,
    Cell,
    iter_first_sheet_rows,
)

# ``kinds`` holds a one-character type code per table column, and ``texts`` the raw values. Each
# file also has a summary row with a null ``sheet_row``, whose ``missing_columns`` is null if the
# file is unreadable.
PARSED_SHEETS = schema(
    SOURCE_METADATA_SCHEMA,
    missing_columns=INT,
    sheet_row=INT,
    kinds=TEXT,
    texts=ArrayType(TEXT),
)

ROWS_PER_BATCH = 20_000

INTEGER_PATTERN = r"\A *-?[0-9]+ *\z"


def _iter_sheet_records(file: BinaryIO, headers: Sequence[str]) -> Iterator[dict]:
    """Yield a record for each row with data in an expected column, then a file summary record."""
    empty_cell, columns = Cell(EMPTY, None), [None] * len(headers)
    for row_number, cells in iter_first_sheet_rows(file):
        if row_number == 1:
            first_column_by_header = {
                cells[column].text: column for column in sorted(cells, reverse=True)
            }
            columns = [first_column_by_header.get(header) for header in headers]
        elif any(column in cells for column in columns):
            kinds, texts = zip(*(cells.get(column, empty_cell) for column in columns))
            yield {"sheet_row": row_number, "kinds": "".join(kinds), "texts": texts}
    yield {"missing_columns": columns.count(None)}


def _read_or_mark_unreadable(
    read_records: Callable[[], Iterator[dict]],
) -> Iterable[dict]:
    """Return a file's records, or a single empty record that marks it as unreadable.

    Sheets too large to buffer are read twice: once to check for corruption, then to emit records.
    """
    try:
        records = read_records()
        buffered_records = list(islice(records, ROWS_PER_BATCH))
        remaining_count = sum(1 for _ in records)
    except CORRUPT_FILE_ERRORS:
        return [{}]
    return read_records() if remaining_count else buffered_records


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse the output of ``scan_dataset_files`` into raw cells with schema ``PARSED_SHEETS``.

    Workbooks are repartitioned first so that members of a large archive are parsed in parallel.
    Corrupt files are marked as unreadable and never produce partial results.
    """
    headers_by_table = dict(WORKBOOK_LAYOUTS.values())
    arrow_schema = to_arrow_schema(PARSED_SHEETS)

    def parse_file(
        content: bytes | None, is_packed: bool, **metadata
    ) -> Iterator[dict]:
        def read_records() -> Iterator[dict]:
            workbook_file = (
                ZipFile(file).open(metadata["member_path"]) if is_packed else file
            )
            return _iter_sheet_records(
                workbook_file, headers_by_table.get(metadata["table_name"], ())
            )

        with open_delivered_file(metadata["file_path"], content) as file:
            yield from (
                metadata | record for record in _read_or_mark_unreadable(read_records)
            )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for rows in batched(
            (row for file in files for row in parse_file(**file)), ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    repartitioned_df = workbooks.repartition(
        task_count(workbooks.sparkSession), "file_path", "member_path"
    )
    return repartitioned_df.select(
        *SOURCE_METADATA_SCHEMA.names, "content", "is_packed"
    ).mapInArrow(parse_partition, PARSED_SHEETS)


def _cell_kind(index: int) -> Column:
    return substring("kinds", index + 1, 1)


def _cell_value(index: int, data_type: DataType) -> Column:
    """Cast a cell to string or integer. Empty cells, errors and invalid integers become null."""
    kind = _cell_kind(index)
    text = get("texts", index)
    if data_type == TEXT:
        return when(kind != ERROR, text)
    # Decimal preserves 64-bit IDs exactly; double detects fractions below the decimal's scale.
    as_decimal = text.try_cast("decimal(38,18)")
    as_double = text.try_cast("double")
    is_integral = (as_decimal == floor(as_decimal)) & (as_double == rint(as_double))
    return (
        when(~kind.isin(NUMBER, STRING), None)
        .when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
        .when((kind == NUMBER) & is_integral, as_decimal.try_cast(data_type))
    )


def read_workbooks(sheets: DataFrame, table: str) -> DataFrame:
    """Return one table's typed rows from the parsed sheets, with source metadata columns."""
    table_df = sheets.where(
        (col("table_name") == WORKBOOK_LAYOUTS[table].name) & isnotnull("sheet_row")
    )
    typed_columns = [
        _cell_value(index, field.dataType).alias(field.name)
        for index, field in enumerate(RAW_TABLE_SCHEMAS[table])
    ]
    return table_df.select(
        "modified_at", "file_path", "member_path", "sheet_row", *typed_columns
    )


def unreadable_files(sheets: DataFrame) -> DataFrame:
    """Return source metadata for the workbooks and archives that could not be read."""
    return sheets.where(isnull("sheet_row") & isnull("missing_columns")).select(
        SOURCE_METADATA_SCHEMA.names
    )


def _count_invalid_cells(table: str) -> Column:
    """Count a row's non-empty cells that convert to null. Return null for other tables' rows."""
    invalid_flags = [
        (
            (_cell_kind(index) != EMPTY) & _cell_value(index, field.dataType).isNull()
        ).cast("int")
        for index, field in enumerate(RAW_TABLE_SCHEMAS[table])
    ]
    return when(col("table_name") == WORKBOOK_LAYOUTS[table].name, sum(invalid_flags))


def validate_workbooks(sheets: DataFrame) -> DataFrame:
    """Return each file's status and its counts of rows, missing columns and invalid cells."""
    file_keys = ["file_path", "member_path", "table_name"]
    counts = sheets.groupBy(*file_keys).agg(
        count("sheet_row").alias("data_rows"),
        F.max("missing_columns").alias("missing_columns"),
        F.sum(coalesce(*map(_count_invalid_cells, WORKBOOK_LAYOUTS), lit(0))).alias(
            "bad_cells"
        ),
    )
    is_readable = isnotnull("missing_columns")
    status = (
        when(~is_readable, "unreadable")
        .when(col("missing_columns") > 0, "missing_columns")
        .when(col("data_rows") == 0, "empty")
        .when(col("bad_cells") > 0, "bad_cells")
        .otherwise("ok")
    )
    metrics = ("data_rows", "missing_columns", "bad_cells")
    return counts.select(
        *file_keys,
        status.alias("status"),
        *(when(is_readable, col(metric)).alias(metric) for metric in metrics),
    )
