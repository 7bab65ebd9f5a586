"""Tests that blocks and shards have bounded byte sizes and depend only on the input rows."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from legwork.llm.blocks import ROW_BYTES, rebatch_by_size
from legwork.llm.shards import sort_into_shards


@pytest.mark.parametrize("batch_rows", [1, 2, 100])
def test_block_ends_at_row_that_reaches_size_limit(batch_rows):
    texts = ["a" * 10, None, "b" * 1000, "c" * 1000, "", "d"]
    blocks = rebatch_by_size(
        pa.table({"text": texts}).to_batches(batch_rows), 3 * ROW_BYTES
    )
    assert [block["text"].to_pylist() for block in blocks] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_shard_sizes_are_balanced_with_skewed_key(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, string(id)) AS host", "id", "id DIV 10 AS n_bytes"
    )
    sharded_df = sort_into_shards(df, df, ["host", "id"], shard_bytes=5_000_000)
    result = sharded_df.withColumn("partition", F.spark_partition_id()).toPandas()
    keys = list(zip(result["host"].fillna(""), result["id"]))
    assert len(keys) == 30_000 and keys == sorted(keys)
    assert (result["shard"] == result["partition"]).all()
    assert result.groupby("shard")["n_bytes"].sum().between(2_000_000, 8_000_000).all()


@pytest.mark.parametrize(
    "copied", ["NULL", "15000", "99999"], ids=["first", "in the middle", "last"]
)
def test_duplicate_rows_are_split_across_shards_with_offsets(spark, copied):
    df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {copied}, id) AS id", "100 AS n_bytes"
    )
    result = (
        sort_into_shards(df, df, ["id"], shard_bytes=2000 * (100 + ROW_BYTES))
        .toPandas()
        .fillna(-1)
    )
    assert list(result["id"]) == sorted(df.toPandas().fillna(-1)["id"])
    assert (
        result["shard"].is_monotonic_increasing
        and result["shard"].value_counts().max() <= 3000
    )

    offsets = result[result["id"] == result["id"].mode()[0]].groupby("shard")[
        "copies_before"
    ]
    assert (
        list(offsets.min())
        == list(offsets.max())
        == list(offsets.size().cumsum() - offsets.size())
    )
