"""SparkSession setup, default Spark configuration for the jobs, and the library's tuning thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Adaptive query execution splits skewed join partitions; see ``operators.joins``.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The streams accept arbitrarily late data, so their state is unbounded and belongs on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative and streaming jobs rerun the same plans; a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing Python call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class Threshold:
    """A size threshold at which an operator switches between exact algorithms. It never affects results."""

    setting: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = Threshold("spark.legwork.broadcastRows", 500_000)
# Row count above which a key's history is split into segments; see ``operators.histories``.
HOT_KEY_ROWS = Threshold("spark.legwork.hotKeyRows", 100_000)
# Target rows per task when sorting or grouping by key; see ``operators.joins``.
TASK_ROWS = Threshold("spark.legwork.taskRows", 500_000)
# Target rows per slice when partitioning members. Each task holds two slices; see ``operators.neighbours``.
SLICE_ROWS = Threshold("spark.legwork.sliceRows", 8_000_000)
# Members whose group count exceeds HAND_SIZE times the pair threshold use the probe strategy. Groups with more
# than LARGE_GROUP_SIZE rows are treated as large groups; see ``operators.cooccurrence``.
HAND_SIZE = Threshold("spark.legwork.handSize", 256)
LARGE_GROUP_SIZE = Threshold("spark.legwork.crowdSize", 1024)
# Leg count above which a stream keeps daily summaries for a passenger; see ``streaming.histories``.
LONG_HISTORY = Threshold("spark.legwork.longHistory", 1000)
# Name count above which an ID's flights are not replicated per name; see ``plans.profiles``.
NAMES_PER_ID = Threshold("spark.legwork.namesPerId", 8)


def build_session(
    app_name: str = "legwork", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Config precedence is ``settings``, then ``spark-submit``, then the defaults."""
    overrides = list((settings or {}).items())
    # SparkConf only picks up spark-submit settings once it is connected to the JVM.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
