"""Exact deduplication by progressive refinement: length, then prefix hash, then full-text hash.

The first two steps run on a narrow table. Only texts that share their length and prefix with another
row are case-folded and hashed in full. This happens during the scan, so text is never shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.corpus import (
    filter_by_keep_flags,
    lowercase_ascii,
    text_key,
    text_or_empty,
)
from legwork.operators.joins import skew_join
from legwork.scratch import materialize

PREFIX_CHARS = 128
# Candidate groups are broadcast to the scan as a bitmap of at most this many 64-bit words. A false
# positive only costs an unnecessary full-text hash and does not affect the result.
MAX_BITMAP_WORDS = 1 << 21


def flag_exact_duplicates(
    docs: DataFrame,
    carry: Mapping[str, Column] | None = None,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept) for each row of ``docs``, plus the named expressions in ``carry``.

    Texts are duplicates if they are identical after lowercasing A-Z; null text is treated as empty.
    Exactly one row per group is kept: the one with the largest doc_id, where null sorts lowest and
    repeated rows count separately. Other columns are ignored, and empty input returns no rows.
    """
    text = text_or_empty()
    blocking_cols = [
        F.octet_length(text).alias("length"),
        F.xxhash64(lowercase_ascii(text[1:prefix_chars])).alias("prefix"),
    ]
    passthrough_cols = [
        column.alias(f"carried_{i}") for i, column in enumerate((carry or {}).values())
    ]
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        *blocking_cols,
        *passthrough_cols,
    )

    candidate_groups = _find_candidate_groups(
        materialize(keyed_docs.select("length", "prefix"))
    )
    digest = F.when(
        F.col("survives"), F.unhex(F.sha2(lowercase_ascii(F.col("text")), 256))
    )
    hashed = _flag_candidates(keyed_docs, candidate_groups).withColumns(
        {"digest": digest, "row_no": F.monotonically_increasing_id()}
    )
    # Materialize so that row numbers stay stable across task retries.
    hashed = materialize(hashed.drop("text", "length", "prefix", "survives"))

    row_key = F.struct("doc_id", "row_no")
    candidates = hashed.filter(F.col("digest").isNotNull())
    digest_groups = candidates.groupBy("digest").agg(
        F.max(row_key).alias("keeper"), F.count("*").alias("group_size")
    )
    singletons = hashed.filter(F.col("digest").isNull()).withColumns(
        {"keeper": row_key, "group_size": F.lit(1)}
    )
    return (
        skew_join(candidates, digest_groups, "digest")
        .unionByName(singletons)
        .select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("keeper.row_no") == F.col("row_no")).alias("kept"),
            *[F.col(f"carried_{i}").alias(name) for i, name in enumerate(carry or {})],
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_exact_duplicates`` marks as kept, preserving all columns."""
    return filter_by_keep_flags(
        docs, flag_exact_duplicates(docs, {"text_key": text_key()})
    )


def _find_candidate_groups(blocking_keys: DataFrame) -> DataFrame:
    """Return the (length, prefix) keys shared by multiple rows. Prefixes are compared only for duplicate lengths."""
    duplicate_lengths = _find_duplicate_keys(blocking_keys, "length")
    return materialize(
        _find_duplicate_keys(
            skew_join(blocking_keys, duplicate_lengths, "length", "left_semi"),
            "length",
            "prefix",
        )
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)


def _flag_candidates(df: DataFrame, candidate_groups: DataFrame) -> DataFrame:
    """Add a ``survives`` column that is true for all rows in ``candidate_groups``, plus a few false positives."""
    n_words = min(candidate_groups.count() + 1, MAX_BITMAP_WORDS)
    group_hash = F.xxhash64("length", "prefix")
    word_index = F.pmod(F.shiftright(group_hash, 6), F.lit(n_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), group_hash.bitwiseAND(63).cast("int")
    )
    bitmap = candidate_groups.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col("word"), "left")
    return joined.withColumn("survives", F.col("bits").bitwiseAND(bit_mask) != 0).drop(
        "word", "bits"
    )
