"""Tests that each pipeline stage removes exactly the expected content from the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from procedure_costs.distributed.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import assert_same_rows


def write_inputs(spark, data_dir, rows, labels):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema=schema),
        data_dir / "labels.parquet",
    )
    return spark.read.parquet(str(data_dir / "documents.parquet"))


def test_each_stage_removes_expected_content(spark, tmp_path):
    passage = generate_text("passage", 55)
    clean = [(100 + n, generate_text(100 + n, 80)) for n in range(120)]
    # The abusive text is synthetic test data.
    toxic = [
        (300 + n, f"{generate_text(300 + n, 60)} you stupid idiot, worthless trash")
        for n in range(20)
    ]
    exact_duplicate = (400, clean[0][1])
    near_duplicate = (401, clean[1][1] + " indeed")
    with_passage = [
        (410, f"{generate_text(410, 80)} <{passage}>"),
        (411, f"[{passage}] {generate_text(411, 80)}"),
    ]
    labels = {doc_id: int(doc_id >= 300) for doc_id, _ in clean + toxic}
    docs = write_inputs(
        spark,
        tmp_path,
        EDGE_CASE_DOCS
        + clean
        + toxic
        + [exact_duplicate, near_duplicate]
        + with_passage,
        labels,
    )

    non_toxic = (
        EDGE_CASE_DOCS + clean + [exact_duplicate, near_duplicate] + with_passage
    )
    exact_deduped = set(non_toxic) - {
        EDGE_CASE_DOCS[0],
        (None, None),
        (4, None),
        clean[0],
    }
    near_deduped = exact_deduped - {near_duplicate, (6, " \t\r\n ")}
    without_passage = {
        (410, f"{generate_text(410, 80)} <>"),
        (411, f"[] {generate_text(411, 80)}"),
    }
    final = near_deduped - {*with_passage, (9, "a" * 3_000)} | without_passage
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES, [non_toxic, exact_deduped, near_deduped, final]
    ):
        input_docs = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        assert_same_rows(docs.select("doc_id", "text"), expected)
    assert docs.filter("n_chars != length(text)").isEmpty()

    sequences = corpus_pipeline.packed(spark, docs, str(tmp_path))
    assert sequences.agg(F.sum("length")).first()[0] == sum(
        len(reference_token_ids(text)) + 1 for _, text in final
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_inputs(spark, tmp_path, [], {})
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
