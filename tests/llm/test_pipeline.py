"""End-to-end pipeline tests on edge cases. All texts, toxic words and addresses are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from shipgauge.llm import queries, tasks
from shipgauge.sources import files
from tests.comparing import list_data_files, values
from tests.llm.corpus import documents, apply_random_edits, prose, create_df

CONFLICTING_COLUMNS = ("score", "component_id", "edges", "spans", "start", "ids")


def write_corpus(spark, data_dir, rows, labels) -> str:
    docs_df = documents(spark, rows).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )
    docs_df = docs_df.withColumn("n_chars", lit(None).cast("long"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = create_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    rng = random.Random(1)
    clean = [*enumerate(prose(rng, 80) for _ in range(60)), (60, prose(rng, 100_000))]
    toxic = [
        (100 + n, " zonk ".join(prose(rng, 9) for _ in range(5))) for n in range(10)
    ]
    unique_text = prose(rng, 99).upper()
    edge_cases = [
        (201, None),
        (202, ""),
        (203, f"{unique_text}\n{clean[1][1]}"),
        (None, "Mail a@b.de"),
    ]
    rows = [
        *clean,
        *toxic,
        clean[0],
        (200, apply_random_edits(clean[0][1], rng, 1)),
        *edge_cases,
    ]
    labels = [(n, int(n >= 100)) for n, _ in clean[:60] + toxic] + [
        (None, 1),
        (201, None),
    ]
    data_dir = write_corpus(spark, tmp_path, rows, labels)

    docs_df = input_df = queries.read(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = tasks.stored(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
    expected = [
        *clean,
        (201, None),
        (202, ""),
        (203, f"{unique_text}\n"),
        (None, "Mail [EMAIL]"),
    ]
    assert values(docs_df) == [
        (n, text, *CONFLICTING_COLUMNS, None if text is None else len(text))
        for n, text in expected
    ]

    first_chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).filter(
        "start = 0"
    )
    assert Counter(values(first_chunks_df, "doc_id")) == Counter(n for n, _ in expected)


def test_empty_corpus_returns_no_rows_and_leaves_no_intermediate_text(spark, tmp_path):
    shared_dir = files.get_shared_dir(spark).removeprefix("file:")
    before = list_data_files(shared_dir)
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
    columns = {
        name
        for file in list_data_files(shared_dir) - before
        for name in pq.read_schema(file).names
    }
    assert "sequence_id" in columns and "text" not in columns
