"""Test that each pipeline stage applies its changes, retains clean documents, and handles edge-case tables."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from legwork.llm.__main__ import main
from legwork.llm.queries import TOKENIZER_FILE, read_documents
from legwork.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    random_prose,
    read_stored_rows,
    write_corpus,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.side_by_side


def test_each_stage_drops_or_redacts_expected_document(spark, medium_tables, tmp_path):
    # Synthetic cases built from two high-quality texts: low quality, exact duplicate, near duplicate and email address.
    labels = read_stored_rows(medium_tables, "labels", "doc_id", "quality")
    texts = dict(read_stored_rows(medium_tables, "documents", "doc_id", "text"))
    high_quality_texts = [texts[doc_id] for doc_id, quality in labels if quality == 1]
    text = "\n".join(high_quality_texts[:8])
    other_text = "\n".join(high_quality_texts[8:12])
    synthetic_docs = {
        -5: text.replace(" ", "### "),
        -4: text.replace("T", "t", 1),
        -3: text,
        -2: f"{text} End.",
    }
    synthetic_docs[-1] = f"{other_text} Write to someone@example.org."
    labelled_rows = [(doc_id, texts[doc_id]) for doc_id, _ in labels]
    data_dir = write_corpus(
        tmp_path, [*synthetic_docs.items(), *labelled_rows], labels=labels
    )

    docs_df, ids_by_stage = (
        read_documents(spark, data_dir).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs_df.filter("doc_id < 0").select("doc_id")
                )
            ]
        )
    assert ids_by_stage == [[-4, -3, -2, -1], [-3, -2, -1], [-3, -1], [-3, -1]]
    assert docs_df.filter("doc_id = -1").first().text.endswith("Write to [EMAIL].")
    assert docs_df.filter("n_chars != length(text)").isEmpty()


def test_handles_edge_case_rows_without_labels(spark, tmp_path):
    chunks_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [*EDGE_CASE_ROWS, (10, random_prose(10, 80))])
    )
    packed_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            chunks_df.filter("start = 0").select("doc_id")
        )
    ]
    assert packed_ids == [None, 2, 4, 5, 6, 7, 8, 9, 9, 10, 2**63 - 1]


def test_handles_empty_table(spark, tmp_path):
    assert collect_sorted_rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []


def test_cli_writes_cleaned_texts_and_token_ids(spark, tokenizer_dir, tmp_path):
    # The email address is synthetic.
    rows = [
        (1, "Write to someone@example.org today."),
        (2, "the same text."),
        (3, "The same text."),
    ]
    corpus_pipeline.main([write_corpus(tmp_path / "in", rows), str(tmp_path / "out")])
    expected = [(1, "Write to [EMAIL] today."), (3, "The same text.")]
    assert (
        collect_sorted_rows(
            read_documents(spark, str(tmp_path / "out")).select("doc_id", "text")
        )
        == expected
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    first_tokens, second_tokens = (
        [*tokenizer.encode(text).ids, 1] for _, text in expected
    )
    (sequence,) = spark.read.parquet(
        str(tmp_path / "out" / "sequences.parquet")
    ).collect()
    assert np.frombuffer(
        sequence.ids, "<u4"
    ).tolist() == first_tokens + second_tokens + [0] * (2048 - sequence.n_tokens)
    assert (sequence.doc_ids, sequence.offsets) == ([1, 3], [0, len(first_tokens)])


def test_cli_runs_single_job(spark, tmp_path):
    data_dir = write_corpus(tmp_path / "in", pages=[(1, "u", "<p>Text.")])
    main(["page_texts", data_dir, "--save", str(tmp_path / "out")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        (1, "u", "Text.", 5)
    ]
