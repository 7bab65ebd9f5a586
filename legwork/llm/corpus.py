"""Column expressions and transformations shared by the document operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legwork.operators.joins import broadcast_if_small
from legwork.scratch import materialize


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text), treating null text as empty. Other columns are dropped to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def lowercase_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row rather than once per element inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_key() -> Column:
    """Hash the text column. The hash only needs to distinguish texts that share a doc_id."""
    return F.xxhash64(text_or_empty())


def filter_by_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``keep_flags``, preserving all columns.

    ``keep_flags`` has one (doc_id, text_key, kept) row per row of ``docs``. Rows with the same id and
    text are deduplicated to one if any of them is kept. Only keys with a dropped row are joined to
    ``docs``, using a broadcast join if there are few enough.
    """
    flags_by_key = keep_flags.groupBy("doc_id", "text_key").agg(
        F.max("kept").alias("some"), F.min("kept").alias("all")
    )
    drop_keys = materialize(
        flags_by_key.filter(~F.col("all")).select(
            F.struct("doc_id", "text_key").alias("key"), "some"
        )
    )
    n_drop_keys, n_duplicate_keys = drop_keys.agg(
        F.count("*"), F.count_if("some")
    ).first()

    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key")
    )
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    result = keyed_docs.join(
        broadcast_if_small(drop_keys, n_drop_keys), "key", "left_anti"
    )
    if n_duplicate_keys:
        duplicates = keyed_docs.join(
            broadcast_if_small(drop_keys.filter("some"), n_duplicate_keys),
            "key",
            "left_semi",
        )
        # Spark also applies the row number limit before the shuffle, so each task sends only one row per key.
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(F.xxhash64(F.to_json("row")))
        )
        result = result.union(
            duplicates.withColumn("place", row_number)
            .filter(F.col("place") == 1)
            .drop("place")
        )
    return result.select("row.*")
