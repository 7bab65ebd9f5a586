"""Versioned Parquet tables that support overwrite, append, merge and dynamic partition overwrite."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from legwork.folders import HadoopDirectory
from legwork.operators.joins import skew_join
from legwork.sources.sorted_files import near_keys, sorted_writer
from legwork.sources.versions import CHANGE, FULL, Version, VersionedFolder

DELETED_COLUMN = "is_deleted"
_VERSION_COLUMN = "table_version"


class StoredTable:
    """A table in which every write is committed atomically as a numbered version.

    A write is skipped if the table has already reached its ``version``. Streams pass their batch ID
    as the version, so replaying a batch after a restart is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def version(self) -> int:
        """Return the latest version number, or -1 before the first write."""
        return self.folder.latest_number()

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df.select(*self.schema.names), FULL, version)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df.select(*self.schema.names), CHANGE, version)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, or at the latest version by default."""
        return self._scan(self._live_versions(as_of), self.schema)

    def added_by(self, version: int) -> DataFrame:
        """Return the rows appended in ``version``."""
        return self._scan(
            [
                v
                for v in self.folder.versions()
                if (v.number, v.kind) == (version, CHANGE)
            ],
            self.schema,
        )

    def superseded_folders(self) -> list[str]:
        """List the directories that only older versions need. The table's owner is responsible for deleting them."""
        live_versions = self._live_versions(None)
        return [
            version.path
            for version in self.folder.versions()
            if version not in live_versions
        ]

    def _write(self, df: DataFrame, kind: str, version: int | None) -> None:
        if version is None or version > self.version():
            self.folder.commit(self._writer(df, kind).parquet, kind, version)

    def _writer(self, df: DataFrame, kind: str) -> DataFrameWriter:
        return df.write

    def _live_versions(self, as_of: int | None) -> list[Version]:
        versions = [
            v for v in self.folder.versions() if as_of is None or v.number <= as_of
        ]
        last_snapshot_index = max(
            (index for index, v in enumerate(versions) if v.kind == FULL), default=0
        )
        return versions[last_snapshot_index:]

    def _scan(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        if not versions:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[version.path for version in versions]
        )


class KeyedTable(StoredTable):
    """A merge-on-read table that supports upserts and deletes by key.

    A merge writes only its changes, so its cost is independent of table size. Readers apply the
    changes to the latest full snapshot, which is sorted by key. After ``compact_after`` merges, the
    changes are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_after: int = 16,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.compact_after = compact_after

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes``, replacing all stored rows for each key.

        Keys in ``changes`` must be unique and non-null. If the optional ``is_deleted`` is true, the key is deleted.
        """
        version = self.version() + 1 if version is None else version
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else F.lit(False)
        )
        metadata_cols = [
            is_deleted.alias(DELETED_COLUMN),
            F.lit(version).cast("bigint").alias(_VERSION_COLUMN),
        ]
        self._write(changes.select(*self.schema.names, *metadata_cols), CHANGE, version)
        if len(self._live_versions(None)) > self.compact_after:
            self.compact()

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Insert rows with new keys. Equivalent to ``merge``."""
        self.merge(df, version)

    def compact(self) -> None:
        """Write the current version as a full snapshot so that readers can skip earlier changes."""
        versions = self.folder.versions()
        if versions and versions[-1].kind == CHANGE:
            self.folder.commit(
                self._writer(self.read(), FULL).parquet, FULL, versions[-1].number
            )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at version ``as_of``, or at the latest version by default."""
        live_versions = self._live_versions(as_of)
        snapshot = self._scan(
            [version for version in live_versions if version.kind == FULL], self.schema
        )
        change_versions = [
            version for version in live_versions if version.kind == CHANGE
        ]
        if not change_versions:
            return snapshot
        changes = self._net_changes(change_versions)
        unchanged_rows = skew_join(
            snapshot, changes.select(*self.key), self.key, "left_anti"
        )
        return (
            changes.filter(~F.col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
            .unionByName(unchanged_rows)
        )

    def lookup(self, keys: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the rows matching the distinct ``keys``. Most data is skipped if ``keys`` is a small stored table."""
        keys = keys.select(*self.key)
        candidates = self.read(as_of).filter(near_keys(keys))
        return skew_join(candidates, keys, self.key, "left_semi").select(
            *self.schema.names
        )

    def changes(self, old_version: int, new_version: int) -> DataFrame:
        """Return the latest change per key, with ``is_deleted``, merged in (``old_version``, ``new_version``]."""
        change_versions = [
            v
            for v in self.folder.versions()
            if v.kind == CHANGE and old_version < v.number <= new_version
        ]
        return self._net_changes(change_versions)

    def _writer(self, df: DataFrame, kind: str) -> DataFrameWriter:
        return sorted_writer(df, self.key) if kind == FULL else df.write

    def _net_changes(self, change_versions: Sequence[Version]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(DELETED_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "long")
        )
        changes = self._scan(change_versions, schema)
        if len(change_versions) <= 1:
            return changes.drop(_VERSION_COLUMN)
        latest_change = F.max_by(
            F.struct(*self.schema.names, DELETED_COLUMN), _VERSION_COLUMN
        )
        return (
            changes.groupBy(*self.key)
            .agg(latest_change.alias("newest"))
            .select("newest.*")
        )


class PartitionedTable:
    """A table with one directory per partition and dynamic partition overwrite semantics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
    ):
        self.spark = spark
        self.partition_by = list(partition_by)
        self._writes = StoredTable(spark, path, schema)

    def is_stored(self) -> bool:
        """Return whether at least one write has been committed."""
        return self._writes.version() >= 0

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        # Rebalancing colocates each partition's rows but splits large partitions across tasks.
        writer = df.hint("rebalance", *self.partition_by).write.partitionBy(
            *self.partition_by
        )
        self._writes.folder.commit(writer.parquet, CHANGE)

    def read(self) -> DataFrame:
        """Read the latest version of each partition. Supports partition pruning."""
        partition_glob = "/".join(f"{name}=*" for name in self.partition_by)
        schema = self._writes.schema
        dfs = [self._writes.read(as_of=-1)]
        seen_partitions = set()
        for version in reversed(self._writes.folder.versions()):
            partitions = [
                name
                for name in HadoopDirectory(self.spark, version.path).names(
                    partition_glob
                )
                if name not in seen_partitions
            ]
            seen_partitions.update(partitions)
            if partitions:
                reader = self.spark.read.schema(schema).option("basePath", version.path)
                dfs.append(
                    reader.parquet(*[f"{version.path}/{name}" for name in partitions])
                )
        return reduce(DataFrame.unionByName, dfs)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )
