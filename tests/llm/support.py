"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names deliberately collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "count",
    "kept",
    "key",
    "row",
    "score",
    "spans",
    "start",
    "length",
    "shard",
    "words",
    "ids",
    "a.b",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: object, n_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("aeioubcdfglmnprst", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def random_prose(seed: object, n_words: int) -> str:
    """Generate random text with nine words per sentence and four sentences per line."""
    words = random_words(seed, n_words)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "two  WORDS\n"),
    (
        6,
        "Ünïcödé İ ß\u00a0nbsp\u2028sep\x85next \U0001f600 中文。\ufeff\x00\x1c e\u0301 it's  \u00a0x\n \u3000y",
    ),
    (7, "x" * 30_000),
    (8, random_prose("long", 30_000)),
    (9, "A row that comes twice."),
    (9, "A row that comes twice."),
    (9, "Another text under the same id."),
    (None, "A row without an id."),
    (None, None),
    (-(2**63), "The least id."),
    (2**63 - 1, "the least ID."),
]


def documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of (doc_id, text) plus the ``CONFLICTING_COLUMNS``."""
    return _build_table({"doc_id": pa.int64(), "text": pa.string()}, rows)


def pages_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of (page_id, url, html) plus the ``CONFLICTING_COLUMNS``."""
    return _build_table(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}, rows
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 2
) -> DataFrame:
    return spark.createDataFrame(documents_table(rows)).repartition(n_partitions)


def create_pages_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 2
) -> DataFrame:
    return spark.createDataFrame(pages_table(rows)).repartition(n_partitions)


def write_corpus(
    data_dir: Path,
    documents: Iterable = (),
    pages: Iterable = (),
    labels: Iterable = (),
) -> str:
    """Write the documents, pages and labels tables to ``data_dir`` as Parquet and return its path."""
    data_dir.mkdir(exist_ok=True)
    pq.write_table(documents_table(documents), data_dir / "documents.parquet")
    pq.write_table(pages_table(pages), data_dir / "pages.parquet")
    pq.write_table(
        _build_table({"doc_id": pa.int64(), "quality": pa.int32()}, labels),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def sample_and_edge_case_rows(data_dir: str) -> list[tuple]:
    return [
        (doc_id + 100, text)
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    ] + EDGE_CASE_ROWS


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_native_without_shuffle(df: DataFrame) -> bool:
    return not re.search("Python|Pandas|Arrow|Exchange", plan_text(df))


def _build_table(schema: dict[str, pa.DataType], rows: Iterable[tuple]) -> pa.Table:
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], schema[name])
        for i, name in enumerate(schema)
    }
    return pa.table(
        columns
        | {
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        }
    )
