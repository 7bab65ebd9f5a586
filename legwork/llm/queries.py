"""Jobs that run each operator on the ``documents``, ``pages`` and ``labels`` tables in a data directory.

The jobs return compact reports, with digests in place of token ids, texts and files. For the full
outputs, call the underlying operators directly.
"""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.llm import bpe, pii, simhash, warc
from legwork.llm.additive_model import AdditiveModel
from legwork.llm.corpus import lowercase_ascii, text_or_empty
from legwork.llm.exact_dedup import flag_exact_duplicates
from legwork.llm.html_text import extract_main_text
from legwork.llm.line_rules import clean_lines
from legwork.llm.packing import PackingConfig, pack_documents, pack_and_pad
from legwork.llm.passages import PassageConfig, find_duplicate_passages
from legwork.llm.quality_classifier import MIN_SCORE, fit_quality_model, score_quality
from legwork.scratch import new_scratch_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
N_FOLDS, HELD_OUT_FOLD = 4, 2
EXACT_DUPLICATES_SQL = (files("legwork.llm") / "sql" / "exact_copies.sql").read_text(
    encoding="utf-8"
)


def fuzzy_passages(
    spark: SparkSession, data_dir: str, min_words: int = PassageConfig.min_words
) -> DataFrame:
    """Find passages that are exact or near duplicates of text in an earlier document."""
    passages = find_duplicate_passages(
        read_documents(spark, data_dir), PassageConfig(min_words=min_words)
    )
    return passages.drop("variant", "source_variant")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and report the position of each document chunk."""
    return build_packing_report(read_documents(spark, data_dir), tokenizer_dir)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in each document.

    The counts and ``base_sha256`` cover the four high-confidence PII types; ``spans`` also includes
    the lower-confidence ones.
    """
    spans = F.col("spans")

    def format_spans(span_array: Column) -> Column:
        return F.array_join(
            F.transform(
                span_array,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            count_spans(recognizer.kind)
            for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
        ],
        F.sha2(
            format_spans(
                F.filter(
                    spans, lambda span: span.rank < len(pii.HIGH_CONFIDENCE_RECOGNIZERS)
                )
            ),
            256,
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and identify the one to keep in each group."""
    text_sha256 = F.sha2(lowercase_ascii(text_or_empty()), 256)
    return flag_exact_duplicates(
        read_documents(spark, data_dir), carry={"text_sha256": text_sha256}
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate (menus, ads, notices and comments)."""
    return extract_main_text(read_pages(spark, data_dir)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Train a quality classifier on three quarters of the labels and score every document."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(docs, train_quality_model(docs, data_dir))
    predicted = (F.col("score") >= min_score).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_copies(
    spark: SparkSession, data_dir: str, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints."""
    clusters = simhash.flag_near_duplicates(
        read_documents(spark, data_dir), max_distance=max_distance
    )
    return clusters.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read back and list the records."""
    archive_dir = output_dir or new_scratch_path(spark, "archive")
    warc.write_archive(read_pages(spark, data_dir), archive_dir)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and report digests of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.from_rank_file(
        _tokenizer_path(tokenizer_dir, RANK_FILE)
    )
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        (F.length("ids") / bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality by its length, repetition and how much text the line rules remove."""
    return clean_lines(read_documents(spark, data_dir)).drop("cleaned_text")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, which must have doc_id and text columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table, which must have page_id, url and html columns."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def is_held_out() -> Column:
    """Return whether the row's doc_id is in the held-out evaluation fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(HELD_OUT_FOLD)


def train_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train a quality model on ``docs`` and the labels in ``data_dir``, excluding the held-out fold."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return fit_quality_model(docs, labels.filter(~is_held_out()))


def build_packing_report(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the chunks produced by ``pack_documents``, replacing each chunk's token ids with their checksum."""
    chunks = pack_documents(
        docs, _tokenizer_path(tokenizer_dir, TOKENIZER_FILE), PackingConfig()
    )
    ids_crc32 = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the padded token ids of the sequences described by ``build_packing_report``."""
    return pack_and_pad(
        docs, _tokenizer_path(tokenizer_dir, TOKENIZER_FILE), PackingConfig()
    )


def _tokenizer_path(tokenizer_dir: str | None, file_name: str) -> Path:
    if not (directory := tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"pass tokenizer_dir or set {TOKENIZER_DIR_ENV_VAR} to the folder with {file_name}"
        )
    return Path(directory, file_name)
