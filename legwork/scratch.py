"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from legwork.folders import HadoopDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCAL_MASTER_PATTERN = re.compile(r"local(-cluster)?(\[.*\])?")
_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)
_blocks_lock = threading.Lock()
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder of its own,
    which is removed when the process ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="legwork-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in shared storage and read it back.

    Downstream queries benefit from column pruning, and Spark picks join strategies from the table's actual
    size. ``reader`` is the session to read with and defaults to that of ``rows``. The table is deleted when
    the enclosing ``temporary_steps`` block exits, or at application shutdown if there is no such block.
    """
    spark = reader or rows.sparkSession
    scratch_dir = _ScratchFolder(spark)
    scratch_dir.write(rows)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


def materialize_and_clean_up(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with temporary_steps():
        return outer_context.run(materialize, build_df())


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage.

    This is faster than ``materialize`` but retains the plan's size estimate. Estimates multiply
    with every join, so prefer ``materialize`` for the state of iterative algorithms.
    """
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created in this block. Write out all results before then."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, delete shuffle files as each query finishes instead of waiting for garbage collection.

    Peak shuffle disk usage across ``materialize`` calls is then that of the largest shuffle, not the sum of all.
    """
    # Blocks may overlap across threads, so each entry holds the original value saved by the first block.
    with _blocks_lock:
        saved_values = _saved_settings.setdefault(spark, [])
        saved_values.append(
            saved_values[0]
            if saved_values
            else spark.conf.get(_SHUFFLE_CLEANUP_SETTING, "false")
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _blocks_lock:
            original_value = saved_values.pop()
            if not saved_values:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


class _ScratchFolder(HadoopDirectory):
    """A directory for one intermediate table. It generates its own path, so cleanup cannot delete other data."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "step"))

    def write(self, rows: DataFrame) -> None:
        if (cleanup_stack := _cleanup.get()) is not None:
            cleanup_stack.callback(self._files.delete, self._location, True)
        rows.write.parquet(self.path)
        if cleanup_stack is None:
            self._files.deleteOnExit(self._location)
