"""End-to-end pipeline tests on a corpus with a test case for each stage. The insults and password are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr, length

import corpus_pipeline
from crescendo.llm.frames import materialize_to_parquet
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    table,
    load_tokenizer,
)
from tests.llm.test_toxicity import example

BENCHMARK_ITEM = generate_text(7001, 30)


def write_input_tables(spark, input_dir, doc_rows, label_rows, benchmark_rows) -> str:
    # Deliberately append invalid UTF-8 to one document.
    docs_df = documents(spark, doc_rows).withColumn(
        "text", expr("IF(doc_id = 3, text || string(X'C2'), text)")
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(spark, benchmark_rows, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_handles_its_case_and_preserves_clean_documents(spark, tmp_path):
    doc_ids = [doc_id for doc_id in range(400) if doc_id % 8]
    rows = [(doc_id, example(doc_id)) for doc_id in doc_ids] + make_edge_case_rows()
    rows += [
        (501, example(1)),
        (502, replace_words(example(2), [20])),
        (503, f"{generate_text(7002, 50)} {BENCHMARK_ITEM}"),
    ]
    rows += [(504, "my password: hunter22 is safe")]
    input_dir = write_input_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in doc_ids],
        [(1, BENCHMARK_ITEM)],
    )

    docs_df, dropped_ids = spark.read.parquet(f"{input_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_to_parquet(stage(spark, docs_df, input_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name] = sorted(
            row[0]
            for row in docs_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        docs_df = output_df
    assert dropped_ids == {
        "toxicity": [doc_id for doc_id in doc_ids if doc_id % 4 == 0],
        "near_duplicates": [501, 502, 9001, 9002, 9010],
        "decontamination": [503],
        "secrets": [],
    }
    assert tuple(docs_df.where("doc_id = 504").select("text", "n_chars").first()) == (
        "my [REDACTED] is safe",
        21,
    )
    piece = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
        .where("doc_id = 504")
        .first()
    )
    assert (
        load_tokenizer().decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        == "my [REDACTED] is safe"
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    )
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
