"""A quality classifier: an additive model over figures of the text, learned from labelled documents.

The model is fitted on a bounded sample and is some kilobytes of lookup tables. Scoring is one pass over
the whole texts where they lie. Nothing but the text enters a score.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.additive_model import AdditiveModel, BoostingParams, fit_additive_model
from legwork.llm.blocks import BLOCK_BYTES, rebatch_by_size, map_blocks
from legwork.llm.corpus import select_id_and_text, text_key, text_or_empty
from legwork.llm.text_features import FEATURE_NAMES, extract_text_features
from legwork.operators.joins import skew_join

MAX_TRAINING_ROWS = 50_000
MIN_SCORE = 0.7
# What every text scores when there is no label to learn from: nothing speaks against it.
UNTRAINED_SCORE = 0.75


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Learn from the documents that ``labels`` (doc_id, quality) marks 0 or 1.

    At most ``max_training_rows`` of them are used, chosen by the hash of their id. That bounds what is
    broadcast and collected. Labels with a null id, another value or no document are ignored, and
    several labels of one id count as their mean. Repeated rows of ``docs`` count once.
    """
    texts = select_id_and_text(docs)
    marked = labels.filter(F.col("quality").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    known = skew_join(
        marked.agg(F.avg("quality").alias("label")),
        texts.select("doc_id").distinct(),
        "doc_id",
    )
    by_lot = [F.xxhash64("doc_id"), "doc_id"]
    drawn = texts.join(
        F.broadcast(known.orderBy(*by_lot).limit(max_training_rows)), "doc_id"
    )

    def describe(block: pa.RecordBatch) -> list:
        return [
            block["doc_id"],
            block["text_key"],
            block["label"],
            *extract_text_features(block["text"]).T,
        ]

    schema = ", ".join(
        [
            "doc_id long",
            "text_key long",
            *(f"{name} double" for name in ("label", *FEATURE_NAMES)),
        ]
    )
    described = map_blocks(
        drawn.withColumn("text_key", text_key()), describe, schema
    ).distinct()
    sample = described.orderBy(*by_lot, "text_key").limit(max_training_rows).toArrow()
    if not sample.num_rows:
        return AdditiveModel(float(np.log(UNTRAINED_SCORE / (1 - UNTRAINED_SCORE))), ())
    values = np.array([sample[name].to_numpy() for name in FEATURE_NAMES]).T
    return fit_additive_model(values, sample["label"].to_numpy(), boosting)


def quality_score(model: AdditiveModel) -> Column:
    """The model's probability that the row's ``text`` is of good quality. Null scores as the empty text."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in rebatch_by_size(
                [pa.record_batch({"text": texts})], BLOCK_BYTES
            ):
                yield pa.array(
                    model.probabilities(extract_text_features(block["text"]))
                )

    # Marked like this, it isn't computed once more for a filter on its result.
    return score.asNondeterministic()(text_or_empty())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``, with null ids and repeated rows. Other columns are ignored."""
    return select_id_and_text(docs).select(
        "doc_id", quality_score(model).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """The rows of ``docs`` that score at least ``min_score``, with all their columns."""
    return docs.filter(quality_score(model) >= min_score)
