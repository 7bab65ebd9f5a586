"""Streaming jobs on the leg update feed, which contains duplicate and out-of-order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.functions.dates import hour_start, parse_day
from legwork.operators.joins import skew_join
from legwork.plans.legs import ID_COLUMNS, filter_dated_legs
from legwork.sources.feeds import LEG_FEED, PUT
from legwork.sources.logs import SortedLog
from legwork.sources.stored import DELETED_COLUMN, KeyedTable, StoredTable
from legwork.sources.tables import LEG_COLUMNS, read_table, to_schema_ddl
from legwork.streaming.job import N_DELIVERIES, StreamJob, replay, sightings

LATE_AFTER_DAYS = 3
ABOARD, WATCHED = 0, 1


class CurrentLegs(StreamJob):
    """Maintains a table of the legs whose latest update is a put (upsert).

    The streaming state stores each leg's latest update, including cancellations, so an older put that
    arrives out of order doesn't reinsert a cancelled leg.
    """

    has_state = True

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = (
            f"{to_schema_ddl(LEG_COLUMNS)}, update_id bigint, received_at timestamp_ntz"
        )
        self.legs = KeyedTable(spark, f"{self.folder}/legs", schema, ID_COLUMNS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return LEG_FEED.deciding(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.legs.merge(
            batch_df.withColumn(DELETED_COLUMN, LEG_FEED.is_removal()), batch_id
        )

    def result(self) -> DataFrame:
        return self.legs.read()


class FeedMonitor(StreamJob):
    """Counts updates, cancellations and late-arriving puts (relative to the flight date) by the hour received."""

    has_state = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        late_after_days: int = LATE_AFTER_DAYS,
    ):
        super().__init__(spark, folder)
        self.late_after_days = late_after_days
        schema = "hour_start timestamp_ntz, n_updates bigint, n_cancels bigint, n_late bigint, max_delay_days int"
        self.hours = StoredTable(spark, f"{self.folder}/hours", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay_days = F.datediff(
            F.to_date("received_at"), parse_day(F.col("flight_date"))
        )
        events_df = stream_df.select(
            "update_id",
            hour_start("received_at").alias("hour_start"),
            LEG_FEED.is_removal().alias("is_cancel"),
            F.when(F.col("change_kind") == PUT, delay_days).alias("delay"),
        )
        return sightings(events_df, events_df.columns).filter("is_new")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_metrics_df = batch_df.groupBy("hour_start").agg(
            F.count("*"),
            F.count_if("is_cancel"),
            F.count_if(F.col("delay") > self.late_after_days),
            F.max("delay"),
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ["n_updates", "n_cancels", "n_late"]
        ]
        by_hour = (
            self.hours.read(as_of=batch_id - 1)
            .union(batch_metrics_df)
            .groupBy("hour_start")
        )
        self.hours.replace(
            by_hour.agg(*sum_exprs, F.max("max_delay_days").alias("max_delay_days")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.hours.read()


class WatchAlerts(StreamJob):
    """Appends an alert for each passenger who shares a flight with a watched passenger, regardless of event order.

    Per flight, a passenger is assigned the ``ABOARD`` role once and the ``WATCHED`` role at most once.
    Each alert is emitted exactly once, when the later of its two role records arrives. For each new
    role record, a batch looks up only the opposite role on the same flight.
    """

    def __init__(
        self, spark: SparkSession, watchlist_df: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.watch_starts = (
            watchlist_df.dropna()
            .groupBy("passenger_id")
            .agg(F.min("watch_date").alias("watched_from"))
        )
        roles_schema = "role int, flight_id bigint, passenger_id bigint"
        self.roles = SortedLog(
            spark,
            f"{self.folder}/roles",
            roles_schema,
            ["role", "flight_id", "passenger_id"],
        )
        alerts_schema = "flight_id bigint, watched_id bigint, contact_id bigint"
        self.alerts = StoredTable(spark, f"{self.folder}/alerts", alerts_schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_dated_legs(stream_df.filter(F.col("change_kind") == PUT)).select(
            *ID_COLUMNS, "flight_day"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_watched = F.col("flight_day") >= F.col("watched_from")
        role = F.explode(
            F.array_compact(F.array(F.lit(ABOARD), F.when(is_watched, WATCHED)))
        )
        roles_df = skew_join(
            batch_df, self.watch_starts, "passenger_id", "left"
        ).withColumn("role", role)
        new_df = self.roles.append_new(roles_df, batch_id)

        def lookup_prior(role: int) -> DataFrame:
            lookup_keys_df = new_df.filter(F.col("role") != role).select(
                F.lit(role).alias("role"), "flight_id"
            )
            return self.roles.lookup(lookup_keys_df, as_of=batch_id - 1)

        alerts_df = self._alerts(new_df, lookup_prior(ABOARD).union(new_df)).union(
            self._alerts(lookup_prior(WATCHED), new_df)
        )
        self.alerts.append(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    @staticmethod
    def _alerts(watched_source_df: DataFrame, aboard_source_df: DataFrame) -> DataFrame:
        watched_df = (
            watched_source_df.filter(F.col("role") == WATCHED)
            .select(*ID_COLUMNS)
            .toDF("watched_id", "flight_id")
        )
        aboard_df = (
            aboard_source_df.filter(F.col("role") == ABOARD)
            .select(*ID_COLUMNS)
            .toDF("contact_id", "flight_id")
        )
        return skew_join(aboard_df, watched_df, "flight_id").filter(
            F.col("watched_id") != F.col("contact_id")
        )


def stream_current_legs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Maintain a table of current legs from a stream of upserts and cancellations."""
    return replay(
        read_table(spark, data_dir, "leg_updates"),
        CurrentLegs(spark, output_dir),
        n_deliveries,
    )


def stream_late_legs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = N_DELIVERIES,
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Compute hourly metrics for cancellations and late-arriving legs in the update feed."""
    job = FeedMonitor(spark, output_dir, late_after_days)
    return replay(read_table(spark, data_dir, "leg_updates"), job, n_deliveries)


def stream_watch_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_deliveries: int = N_DELIVERIES,
) -> DataFrame:
    """Emit an alert for every passenger who shares a flight with a watched passenger."""
    job = WatchAlerts(
        spark, read_table(spark, data_dir, "watched_passengers"), output_dir
    )
    return replay(read_table(spark, data_dir, "leg_updates"), job, n_deliveries)
