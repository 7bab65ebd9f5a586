"""Groups too large to self-join, and equivalence classes of members with the same set of large groups.

A few placeholder ids can put most members into the same groups. Members of a class are interchangeable
with respect to those groups, so each class is processed once, through its representative (``leader``).
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.operators.cooccurrence import PAIR_COLUMNS, count_shared_groups
from legwork.operators.joins import broadcast_if_small, skew_join
from legwork.scratch import materialize
from legwork.session import LARGE_GROUP_SIZE

FINGERPRINT_COLUMNS = ["n_groups", "print1", "print2"]


def compute_set_fingerprints(memberships: DataFrame) -> DataFrame:
    """Return (member, *FINGERPRINT_COLUMNS) for distinct (member, group) rows. XORing hashes avoids collecting sets."""
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(name), "group")).alias(name)
        for name in FINGERPRINT_COLUMNS[1:]
    ]
    return memberships.groupBy("member").agg(F.count("*").alias("n_groups"), *hashes)


def filter_by_members(memberships: DataFrame, selected_members: DataFrame) -> DataFrame:
    """Return the materialized (member, group) rows whose ``member`` is in ``selected_members``, usually a small set."""
    members = materialize(selected_members.select("member").distinct())
    filtered = skew_join(
        memberships, broadcast_if_small(members, members.count()), "member", "left_semi"
    )
    return materialize(filtered.select("member", "group"))


class GroupSizeSplit:
    """Materialized, distinct (member, group) rows, split by group size into ``ordinary`` and ``crowded`` (large).

    A group is large if it has more than ``crowd_size`` rows, which defaults to the session setting.
    ``sizes`` holds the large groups and their row counts as (group, crowd); ``exist`` is true if there are any.
    """

    def __init__(self, memberships: DataFrame, crowd_size: int | None = None):
        self.crowd_size = (
            LARGE_GROUP_SIZE.value(memberships.sparkSession)
            if crowd_size is None
            else crowd_size
        )
        memberships = memberships.toDF("member", "group")
        sizes = memberships.groupBy("group").agg(F.count("*").alias("crowd"))
        sizes = materialize(sizes.filter(F.col("crowd") > self.crowd_size))
        n_large_groups = sizes.count()
        self.exist = n_large_groups > 0
        self.sizes = broadcast_if_small(sizes, n_large_groups)
        self.ordinary = memberships
        self.crowded = memberships.limit(0)
        if self.exist:
            self.ordinary, self.crowded = (
                materialize(
                    skew_join(memberships, self.sizes, "group", how).select(
                        "member", "group"
                    )
                )
                for how in ("left_anti", "left_semi")
            )

    @cached_property
    def classes(self) -> DataFrame:
        """(member, leader, n_members) for the members of any large group. ``leader`` is the class's smallest member."""
        fingerprints = compute_set_fingerprints(self.crowded)
        leaders = fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
            F.min("member").alias("leader"), F.count("*").alias("n_members")
        )
        return materialize(
            skew_join(fingerprints, leaders, FINGERPRINT_COLUMNS).drop(
                *FINGERPRINT_COLUMNS
            )
        )

    @cached_property
    def of_leaders(self) -> DataFrame:
        """The rows of ``crowded`` whose member is a class representative."""
        leaders = self.classes.filter(F.col("member") == F.col("leader"))
        return materialize(skew_join(self.crowded, leaders, "member", "left_semi"))

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_crowds``, the number of shared large groups, to materialized, distinct ``pairs`` (member1, member2, ...)."""
        if not self.exist:
            return pairs.withColumn("n_crowds", F.lit(0))
        joined = pairs
        for side in "12":
            leaders = self.classes.select("member", "leader").toDF(
                f"member{side}", f"leader{side}"
            )
            joined = skew_join(joined, leaders, f"member{side}", "left")
        joined = materialize(joined)
        leaders = ["leader1", "leader2"]
        leader_counts = count_shared_groups(
            joined.select(*leaders).dropna().distinct().toDF(*PAIR_COLUMNS),
            self.of_leaders,
        )
        pair_counts = skew_join(
            joined,
            leader_counts.select(*PAIR_COLUMNS, "n_together").toDF(
                *leaders, "n_crowds"
            ),
            leaders,
            "left",
        )
        return pair_counts.select(*pairs.columns, "n_crowds").fillna(0, ["n_crowds"])
