"""Integration tests for the pipeline stages. The injected duplicates, benchmark leaks and insults are synthetic."""

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from gradestar.llm.__main__ import main
from gradestar.llm.queries import build_toxicity_model
from gradestar.scratch import stage
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_table,
    substitute_words,
)


def test_each_stage_removes_only_its_target_documents(spark, medium_dir):
    clean_ids = {
        row["doc_id"]
        for row in read_sample_table(medium_dir, "labels")
        if row["quality"] and not row["toxic"]
    }
    passages = [item["text"] for item in read_sample_table(medium_dir, "benchmark")]
    clean_texts = [
        doc["text"]
        for doc in read_sample_table(medium_dir, "documents")
        if doc["doc_id"] in clean_ids
        and len(doc["text"]) > 2_000
        and not any(p in doc["text"] for p in passages)
    ]
    insults = " ".join(build_toxicity_model(spark, medium_dir).terms[:3])
    rows = [
        *enumerate(clean_texts[:5]),
        (10, "!! ".join(clean_texts[5].upper().split()[:30] * 5)),
        (11, f"{clean_texts[6]} {insults}"),
        (12, clean_texts[0]),
        (13, " ".join(substitute_words(clean_texts[1].split(" "), [40, 90]))),
        (
            14,
            f"{clean_texts[7]} {' '.join(substitute_words(passages[0].split(), range(3, 60, 7)))}",
        ),
    ]
    docs_df, remaining_ids = make_documents_df(spark, rows), {
        doc_id for doc_id, _ in rows
    }
    for (_, apply_stage), removed_ids in zip(
        STAGES, [{10}, {11}, {12, 13}, {14}, set()], strict=True
    ):
        docs_df, remaining_ids = (
            stage(apply_stage(spark, docs_df, medium_dir)),
            remaining_ids - removed_ids,
        )
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids


@pytest.mark.parametrize("name, apply_stage", STAGES)
def test_each_stage_handles_edge_case_rows(spark, small_dir, name, apply_stage):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    result_df = stage(apply_stage(spark, docs_df, small_dir))
    if name == "packing":
        assert result_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert result_df.dtypes == docs_df.dtypes and set(result_df.collect()) <= set(
            docs_df.collect()
        )


def test_empty_tables_produce_no_sequences(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{small_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert run(spark, str(tmp_path)).isEmpty()


def test_query_runs_from_cli(spark, small_dir, output_dir):
    main(
        [
            "document_shards",
            "--data-dir",
            small_dir,
            "--shards",
            "3",
            "--result-dir",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).select("shard").distinct().count() == 3
