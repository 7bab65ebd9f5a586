"""Change data capture (CDC) feeds of upserts and deletes, and the tables they are merged into."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators.ranking import last_per_key
from legwork.scratch import materialize
from legwork.sources.stored import KeyedTable
from legwork.sources.tables import LEG_COLUMNS, PASSENGER_COLUMNS, to_schema_ddl

PUT = "put"


@dataclass(frozen=True)
class Feed:
    """A CDC feed whose updates have an ``update_id``, a ``time`` column, a ``change_kind`` and all row ``columns``."""

    columns: Mapping[str, str]
    key: Sequence[str]
    time: str
    removal_kind: str

    @property
    def order(self) -> list[str]:
        """The columns that order updates from oldest to newest."""
        return [self.time, "update_id"]

    def is_removal(self) -> Column:
        """Return a non-null boolean column that is true for deletes."""
        return F.col("change_kind").eqNullSafe(self.removal_kind)

    def usable(self, updates: DataFrame) -> DataFrame:
        """Return the updates with no null key columns and a recognized ``change_kind``."""
        recognized_updates = updates.filter(
            F.col("change_kind").isin(PUT, self.removal_kind)
        )
        return recognized_updates.dropna(subset=list(self.key)).select(
            *self.columns, "change_kind", *self.order
        )

    def deciding(self, updates: DataFrame) -> DataFrame:
        """Return the latest valid update per key, regardless of duplicates and arrival order."""
        return last_per_key(self.usable(updates), self.key, self.order)


LEG_FEED = Feed(
    LEG_COLUMNS,
    key=["passenger_id", "flight_id"],
    time="received_at",
    removal_kind="cancel",
)
PASSENGER_FEED = Feed(
    PASSENGER_COLUMNS, key=["passenger_id"], time="changed_at", removal_kind="erase"
)


class FeedTable:
    """A stored table that applies feed updates idempotently and in any order.

    It retains the latest update per key, including tombstones for deletes, so duplicate and
    stale updates have no effect.
    """

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self.feed = feed
        columns = {
            **feed.columns,
            "change_kind": "string",
            feed.time: "timestamp_ntz",
            "update_id": "bigint",
        }
        self.table = KeyedTable(spark, path, to_schema_ddl(columns), feed.key)

    def version(self) -> int:
        """Return the latest version number, or -1 before the first write."""
        return self.table.version()

    def start_with(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless it already exists. Duplicates and null keys are preserved."""
        self.table.replace(
            df.unionByName(self.table.read(as_of=-1), allowMissingColumns=True),
            version=0,
        )

    def apply(self, updates: DataFrame) -> None:
        """Atomically merge the updates that are newer than the last one applied to their key."""
        sequence_key = F.struct(*self.feed.order)
        latest_updates = materialize(self.feed.deciding(updates))
        applied_updates = self.table.lookup(latest_updates).filter(
            F.isnotnull("update_id")
        )
        joined = latest_updates.join(
            applied_updates.select(*self.feed.key, sequence_key.alias("applied")),
            list(self.feed.key),
            "left",
        )
        self.table.merge(
            joined.filter(F.isnull("applied") | (sequence_key > F.col("applied")))
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return the active rows, each with the ``update_id`` that last wrote it (null for the initial load)."""
        return self._present(self.table.read(as_of))

    def changed_keys(self, old_version: int, new_version: int) -> DataFrame:
        """Return the distinct keys updated between two versions."""
        return self.table.changes(old_version, new_version).select(*self.feed.key)

    def difference(
        self, old_version: int, new_version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the (removed, added) rows between two versions. An updated row appears in both."""
        changes = self.table.changes(old_version, new_version)
        return self._present(self.table.lookup(changes, old_version)), self._present(
            changes
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.feed.is_removal()).select(
            *self.feed.columns, "update_id"
        )
