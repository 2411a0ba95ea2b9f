"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the raw table directory. All
stages except the last preserve their input columns. Null text is treated as empty and stays null,
rows that share an id are kept or dropped together during near-duplicate removal, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from waymark.llm import near_duplicates, packing, passages, secret_scan, toxicity
from waymark.llm.staging import store
from waymark.llm.tables import read_corpus_table, read_training_labels
from waymark.session import build_session


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the modified text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and keep documents that score below 0.5."""
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir))
    return docs.filter(model.score("text") < toxicity.THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents that lose all their words."""
    passthrough = struct("*").withField("text", lit("")).alias("others")
    cleaned_df = passages.remove_repeated_passages(
        docs.select("doc_id", "text", passthrough)
    )
    filtered_df = cleaned_df.filter("n_removed = 0 or n_removed < n_words")
    nested_df = filtered_df.select(
        col("others").withField("text", col("text")).alias("row")
    )
    return _update_char_count(nested_df.select("row.*"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder."""
    return _update_char_count(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document piece and its position in a training sequence."""
    return packing.pack_pieces(
        packing.with_checksums(packing.tokenise_into_pieces(docs))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", strip_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline, and write its training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.input)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
