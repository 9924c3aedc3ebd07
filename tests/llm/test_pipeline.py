"""End-to-end pipeline tests and empty-input tests for every job. The documents and the credential are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from emberwatch.llm.__main__ import discover_corpus_jobs, main
from emberwatch.sources.store import Table
from emberwatch.workspace import stage
from tests.llm.support import (
    CONVERSATIONS_SCHEMA,
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    assert_columns_preserved,
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import make_arrow_table, values

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": EMBEDDINGS_SCHEMA,
    "conversations": CONVERSATIONS_SCHEMA,
}


def write_corpus(directory, **tables) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng, secret = Random(14), "9f" * 16
    clean_rows = [(n, generate_prose(rng, 200)) for n in range(100)]
    benchmark_text = generate_prose(rng, 30)
    low_quality_rows = [
        (100 + n, generate_prose(rng, 200).replace(" ", "### ")) for n in range(20)
    ]
    injected_rows = [
        (200, clean_rows[5][1].replace(" ", "  ")),
        (201, f"{generate_prose(rng, 50)} {benchmark_text}"),
    ]
    rows = [
        *clean_rows,
        *low_quality_rows,
        *injected_rows,
        (202, f"{generate_prose(rng, 90)} token = {secret}"),
        *make_edge_case_rows(),
    ]
    labels = [
        *((n, 1, 0) for n in range(0, 100, 2)),
        (100, 0, 0),
        (None, 1, None),
        (3, None, None),
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_text)]
    )

    docs, dropped_ids = documents(spark, rows), {}
    for name, apply_stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(apply_stage(spark, docs, data_dir))
        assert_columns_preserved(output_df, docs)
        dropped_ids[name], docs = (
            values(
                docs.select("doc_id").exceptAll(output_df.select("doc_id")), "doc_id"
            ),
            output_df,
        )
    assert dropped_ids == {
        "quality_rules": [
            None,
            -(2**63),
            *range(100, 120),
            9001,
            9002,
            9003,
            9004,
            9005,
        ],
        "simhash_near_dedup": [200, 9007],
        "benchmark_decontamination": [201],
        "secret_scans": [],
    }
    assert values(docs.filter("contains(text, 'token =')"), "right(text, 18)") == [
        "token = [REDACTED]"
    ]

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert to_sorted_tuples(
        packed_df.filter("piece = 0").select("doc_id")
    ) == to_sorted_tuples(docs.select("doc_id"))
    assert to_sorted_tuples(packed_df) == to_sorted_tuples(
        corpus_pipeline.pack(spark, docs, data_dir)
    )


def test_run_deletes_intermediate_files_and_keeps_input_and_result(
    spark, tmp_path, monkeypatch
):
    rows, files_read = [(1, "one"), (2, "two")], []

    def record_input_files(_spark, docs, _data_dir):
        files_read.append([Path(urlparse(uri).path) for uri in docs.inputFiles()])
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("keep_all", record_input_files)] * 3
    )
    assert (
        to_sorted_tuples(
            corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
        )
        == rows
    )
    assert [{path.exists() for path in paths} for paths in files_read] == [
        {True},
        {False},
        {False},
    ]


@pytest.mark.parametrize(
    "job",
    [*discover_corpus_jobs().values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_job_returns_no_rows_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name", ["warc_round_trip", "cross_entropy_scores", "length_bucket_batches"]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark_without_broadcasts, sample_data, name
):
    result_df = discover_corpus_jobs()[name](spark_without_broadcasts, sample_data)
    expected = to_sorted_tuples(result_df)
    # Simulate executor loss by unregistering its map outputs, as the scheduler does.
    spark_env = spark_without_broadcasts.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert expected and to_sorted_tuples(result_df) == expected


def test_cli_writes_result_table_alongside_job_output_files(spark, tmp_path):
    data_dir = write_corpus(tmp_path, pages=[(1, "http://a.test/", "<p>")])
    main(["warc_round_trip", "--data", data_dir, "--output", f"{tmp_path}/out"])
    assert values(
        Table(spark, f"{tmp_path}/out/result").read(), "page_id", "payload_bytes"
    ) == [(1, 3)]
    assert len(list(tmp_path.glob("out/*/*.warc.gz"))) == 1
