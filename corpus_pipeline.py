"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

    python corpus_pipeline.py <data_dir> <output_dir>

Writes the cleaned texts to ``documents.parquet`` and their padded token ids to ``sequences.parquet``.

Each stage takes the session, the previous stage's output and the data directory. Its output is
materialized as Parquet, so losing an executor never requires recomputing more than one stage.
All stages except the last preserve their input columns, regardless of name. Null text is treated
as empty, null ids are preserved, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.llm.exact_dedup import drop_exact_duplicates
from legwork.llm.pii import redact_pii
from legwork.llm.quality_classifier import drop_low_quality
from legwork.llm.queries import (
    build_packing_report,
    train_quality_model,
    read_documents,
    build_training_sequences,
)
from legwork.llm.simhash import drop_near_duplicates
from legwork.scratch import materialize, temporary_steps
from legwork.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``. Without labels, all rows are kept."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest doc_id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster (3-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, and recompute ``n_chars`` if the column exists."""
    redacted = redact_pii(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per document segment."""
    return build_packing_report(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final materialized output."""
    return run_stages(spark, sf_dir, STAGES)


def run_stages(spark: SparkSession, sf_dir: str, stages: Sequence[tuple]) -> DataFrame:
    """Like ``run``, but for a subset of ``STAGES``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Clean and pack the documents, write the texts and token ids, and delete intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="new folder for the cleaned documents and the packed sequences",
    )
    options = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    output_dir = options.output_dir
    with temporary_steps():
        run_stages(spark, options.data_dir, STAGES[:-1]).write.parquet(
            f"{output_dir}/documents.parquet"
        )
    with temporary_steps():
        build_training_sequences(read_documents(spark, output_dir)).write.parquet(
            f"{output_dir}/sequences.parquet"
        )


if __name__ == "__main__":
    main()
