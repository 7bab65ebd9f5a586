"""Test the additive model on nonlinear effects and interactions, and the classifier on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from legwork.llm.additive_model import BoostingParams, fit_additive_model
from legwork.llm.quality_classifier import (
    UNTRAINED_SCORE,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from legwork.llm.queries import quality_scores, read_documents
from legwork.llm.text_features import FEATURE_NAMES, extract_text_features
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_stored_rows,
    write_corpus,
)
from tests.support import create_df, collect_sorted_rows

pytestmark = pytest.mark.side_by_side


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy(spark, medium_tables):
    labels_by_doc = dict(read_stored_rows(medium_tables, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, medium_tables).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and labels_by_doc.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_ignores_held_out_and_invalid_labels_and_scores_edge_case_rows(
    spark, small_tables, tmp_path
):
    documents = read_stored_rows(small_tables, "documents", "doc_id", "text")
    labels = read_stored_rows(small_tables, "labels", "doc_id", "quality")
    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels
    ]
    invalid_labels = [
        (None, 0),
        (documents[0][0], None),
        (10**9, 0),
        (documents[1][0], 7),
    ]
    edge_case_documents = [(None, text) for _, text in EDGE_CASE_ROWS]
    data_dir = write_corpus(
        tmp_path,
        documents[::-1] + edge_case_documents,
        labels=flipped_labels * 2 + invalid_labels,
    )
    scores = collect_sorted_rows(quality_scores(spark, data_dir))
    assert scores[len(EDGE_CASE_ROWS) :] == collect_sorted_rows(
        quality_scores(spark, small_tables)
    )
    assert all(
        held_out is False and 0 <= score <= 1
        for _, held_out, score, _ in scores[: len(EDGE_CASE_ROWS)]
    )


def test_training_sample_respects_max_training_rows(spark, small_tables):
    docs_df = read_documents(spark, small_tables)
    model = fit_quality_model(
        docs_df, docs_df.selectExpr("doc_id", "1 AS quality"), max_training_rows=10
    )
    assert model.intercept == pytest.approx(np.log(10.5 / 0.5))


def test_keeps_all_documents_when_no_labels_exist(spark):
    docs_df = create_documents_df(spark, [(1, None), (1, None), (2, "Text.")])
    model = fit_quality_model(
        docs_df, create_df(spark, "doc_id bigint, quality int", [])
    )
    assert [
        score for _, score in collect_sorted_rows(score_quality(docs_df, model))
    ] == pytest.approx([UNTRAINED_SCORE] * 3)
    assert collect_sorted_rows(drop_low_quality(docs_df, model)) == collect_sorted_rows(
        docs_df
    )
    assert collect_sorted_rows(score_quality(docs_df.limit(0), model)) == []


def test_main_effect_learns_nonlinear_relationship():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (abs(features[:, 1]) < 0.7).astype(float)
    model = fit_additive_model(
        features[:2000], labels[:2000], BoostingParams(n_pairs=0)
    )
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    main_effects_model, pairwise_model = (
        fit_additive_model(features[:2000], labels[:2000], BoostingParams(n_pairs=n))
        for n in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        np.mean(
            (main_effects_model.probabilities(features[2000:]) > 0.5) == labels[2000:]
        )
        < 0.6
    )
    assert (
        np.mean((pairwise_model.probabilities(features[2000:]) > 0.5) == labels[2000:])
        > 0.95
    )


def test_features_match_expected_values_regardless_of_batching():
    text = "Go on.\nGo on.\n\n12 ##"
    features = extract_text_features(pa.array([text]))[0]
    assert dict(zip(FEATURE_NAMES, features)) == pytest.approx(
        {
            "log_words": np.log(7),
            "log_words_per_line": np.log(3),
            "log_word_length": np.log(1 + 14 / 6),
            "letter_share": 8 / 14,
            "capital_share": 2 / 14,
            "digit_share": 2 / 14,
            "symbol_share": 2 / 14,
            "letterless_word_share": 2 / 6,
            "sentence_end_share": 2 / 6,
            "clause_end_share": 0,
            "mark_run_share": 1 / 6,
            "short_word_share": 4 / 6,
            "link_share": 0,
            "repeated_1_gram_share": 2 / 6,
            "repeated_2_gram_share": 1 / 6,
            "repeated_3_gram_share": 0,
            "repeated_5_gram_share": 0,
            "top_word_share": 1 / 6,
            "repeated_line_share": 1 / 3,
        }
    )
    batch_features = extract_text_features(
        pa.array(["sliced off", text, " ", text])[1:]
    )
    assert batch_features.tolist() == [
        features.tolist(),
        [0] * len(features),
        features.tolist(),
    ]
    assert not extract_text_features(pa.array([""])).any()
