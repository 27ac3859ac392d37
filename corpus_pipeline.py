"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, data_dir)``, and all but the last preserve the input columns. Each
result is checkpointed to Parquet, so losing an executor recomputes at most one stage. Only the
final result is retained. Every stage accepts text of any length and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shipgauge.llm import near_duplicates, pii, queries, repeats, tasks, toxicity
from shipgauge.session import build_session
from shipgauge.sources.files import ScratchDir, scratch_space


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled data in ``data_dir``.

    Rows with null or empty text are kept. Classification uses only the text, so duplicates get the
    same result regardless of id. Other columns pass through regardless of name.
    """
    with queries.toxicity_model(spark, data_dir) as model:
        return toxicity.drop_toxic_documents(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate each cluster of near-duplicates, keeping one row with the lowest id.

    Rows with no words or a null id are not clustered and are kept. Among rows that share an id, one
    with the longest text is kept. Other columns pass through regardless of name.
    """
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each long passage, dropping documents this empties.

    Rows with null or empty text, or a null id, are unchanged. ``n_chars`` is recomputed, and other
    columns pass through regardless of name.
    """
    return _refresh_char_counts(repeats.deduplicate_substrings(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace addresses, card numbers and phone numbers with placeholders. No rows are dropped.

    Each row is redacted independently, including duplicates, and null text stays null. ``n_chars``
    is recomputed, and other columns pass through regardless of name.
    """
    return _refresh_char_counts(pii.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in the packed sequences.

    Null or empty text yields only the end token id. Rows with a null or duplicate id are packed
    like any other. Other columns are ignored.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def _run_stages(spark: SparkSession, data_dir: str, scratch: ScratchDir) -> DataFrame:
    docs = queries.read(spark, data_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = tasks.stored(stage(spark, docs, data_dir), scratch)
    return final_stage(spark, docs, data_dir)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``data_dir``."""
    with scratch_space(spark) as scratch:
        return tasks.stored(_run_stages(spark, data_dir, scratch))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with scratch_space(spark := build_session()) as scratch:
        _run_stages(spark, args.data_dir, scratch).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
