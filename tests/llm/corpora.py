"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Null and empty text, whitespace variants, non-ASCII text, control characters and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  leading and trailing \n",
    "no\u00a0break\u2003em\u3000wide\x1cfile\x85next",
    "ÉCOLE école İstanbul straße 😀😀 \x00 \\ \ufeff",
    "漢字かな交じり文には空白がない" * 3,
    "x" * 30_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words that contain only letters."""
    digit_to_letter = str.maketrans("0123456789", "aeioulmnrt")
    return [
        str(rng.randrange(vocab_size) + 100).translate(digit_to_letter)
        for _ in range(count)
    ]


def create_documents_df(spark: SparkSession, texts, ids=None) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        [pa.array(ids, pa.int64()), pa.array(texts, pa.string())], schema=DOCUMENTS
    )
    return spark.createDataFrame(table).repartition(3)


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(id_col).to_pylist()


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
