"""Tests that multi-stage exact deduplication produces the same groups as full-text comparison."""

import duckdb
import pytest
from pyspark.sql import functions as F

from legwork.llm.exact_dedup import drop_exact_duplicates, flag_exact_duplicates
from legwork.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from tests.llm.support import (
    create_documents_df,
    documents_table,
    sample_and_edge_case_rows,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows

pytestmark = pytest.mark.side_by_side


def test_sample_and_edge_case_rows_match_reference_sql(spark, small_tables, tmp_path):
    rows = sample_and_edge_case_rows(small_tables)
    with duckdb.connect() as connection:
        expected = (
            connection.register("documents", documents_table(rows))
            .sql(EXACT_DUPLICATES_SQL)
            .fetchall()
        )
    assert collect_sorted_rows(
        exact_copies(spark, write_corpus(tmp_path, rows))
    ) == sort_rows(expected)


def test_each_refinement_stage_separates_distinct_texts(spark):
    texts = [
        "abcdef",
        "ABCdef",
        "abcdeg",
        "xbcdef",
        "abcdef ",
        "Äbcde",
        "äbcde",
        None,
        "",
    ]
    assert collect_sorted_rows(
        flag_exact_duplicates(
            create_documents_df(spark, enumerate(texts)), prefix_chars=3
        )
    ) == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        *[(doc_id, doc_id, 1, True) for doc_id in range(2, 7)],
        (7, 8, 2, False),
        (8, 8, 2, True),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (None, "b"),
        (3, None),
        (3, None),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, "c"),
        (2, "A"),
        (2, "b"),
        (3, None),
    ]
    assert collect_sorted_rows(drop_exact_duplicates(docs_df.limit(0))) == []


def test_handles_skewed_duplicate_group(spark):
    docs_df = spark.range(90_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'the same', string(id)) AS text"
    )
    stats_df = (
        flag_exact_duplicates(docs_df)
        .groupBy("group_size")
        .agg(F.count("*"), F.count_if("kept"), F.max("keep_id"))
    )
    assert collect_sorted_rows(stats_df) == [
        (1, 60_000, 60_000, 89_999),
        (30_000, 30_000, 1, 89_997),
    ]
