"""Test marking the trusted documents of a corpus."""

from __future__ import annotations

import pytest

from emberwatch.llm.corpus import mark_trusted
from emberwatch.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.support import to_sorted_tuples, documents
from tests.support import make_df


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_marks_only_trusted_ids_across_bigint_range(request, session):
    spark = request.getfixturevalue(session)
    ids = [*range(-130, 130), -(2**63), 2**63 - 2, 2**63 - 1, None, 63]
    trusted_ids = {-(2**63), -65, -1, 0, 63, 2**63 - 1}
    trusted_df = make_df(
        spark,
        "doc_id BIGINT",
        [(doc_id,) for doc_id in [None, 500, *trusted_ids, *trusted_ids]],
    )
    marked = mark_trusted(
        documents(spark, [(doc_id, str(doc_id)) for doc_id in ids]), trusted_df
    )
    assert to_sorted_tuples(marked) == to_sorted_tuples(
        (str(doc_id), doc_id in trusted_ids) for doc_id in ids
    )


def test_dense_ids_avoid_shuffle_when_rows_exceed_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "100000")
    docs = session.range(100_000).selectExpr("id AS doc_id", "'text' AS text")
    marked = mark_trusted(docs, docs.filter("doc_id % 2 = 0"))
    assert (
        "hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
    )
    assert marked.filter("is_trusted").count() == 50_000
