"""Entity resolution: find the passenger ids that belong to the same person.

Ids with similar names are linked by the match signals they share. The weight of each evidence type
is learned without labels, using the method of Fellegi and Sunter ("A Theory for Record Linkage", 1969):
random pairs estimate the agreement rate for non-matches (u-probability), and expectation maximisation
estimates it for matches (m-probability).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.operators import graphs
from legwork.operators.cooccurrence import PAIR_COLUMNS, with_probe_side
from legwork.operators.joins import skew_join
from legwork.plans.itineraries import with_lagged_legs
from legwork.plans.legs import filter_legs_by_passengers, read_legs
from legwork.plans.network import build_companion_edges
from legwork.plans.profiles import find_similar_spellings, build_profile_name_keys
from legwork.scratch import materialize
from legwork.session import NAMES_PER_ID
from legwork.sources.tables import read_table

# Maps each evidence type to (signal kind, minimum number of signals that two ids must share).
EVIDENCE_TYPES = {
    "same_flight": ("flight", 1),
    "common_companion": ("companion", 1),
    "same_start": ("start", 1),
    "continued_itinerary": ("handover", 1),
    "continued_often": ("handover", 2),
}
# Time bucket size. An id continues another's itinerary if it departs from the arrival country in the same or next bucket.
HANDOVER_DAYS = 14
# Long histories overlap by chance, so shared flights and handovers need one hit per this many signals for full weight.
SIGNALS_PER_HIT = 24
_SIGNAL_KEY_COLUMNS = ["kind", "trace"]


@dataclass(frozen=True)
class MatchModel:
    """Match log-odds for two similarly named ids with no competing candidates: ``base`` plus weighted evidence."""

    base: float
    weights: np.ndarray

    def probability(self) -> Column:
        """Return a ``with_evidence`` row's match probability, dividing the odds by ``n_rivals * n_name_pairs``."""
        log_odds = self.base + sum(
            float(weight) * F.col(kind)
            for kind, weight in zip(EVIDENCE_TYPES, self.weights)
        )
        return 1 / (1 + F.col("n_rivals") * F.col("n_name_pairs") * F.exp(-log_odds))

    def most_sharers(self, min_probability: float) -> int:
        """Return the ``n_sharers`` limit: a pair whose shared signals all exceed it can't reach ``min_probability``.

        A signal shared with n other ids implies at least n competing candidates, and its strength is divided by sqrt(n).
        """
        min_log_odds = np.log(min_probability / (1 - min_probability))
        return next(
            n
            for n in count(1)
            if self.base + self.weights.sum() / np.sqrt(n + 1) - np.log(n + 1)
            < min_log_odds
        )


def extract_match_signals(legs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each id's match signals as (passenger_id, kind, trace, rarity, is_left, is_sought).

    An id emits a signal (``is_left``), looks it up in other ids (``is_sought``), or usually both. For a
    continued itinerary, one id emits an arrival and the other looks it up for a departure that doesn't
    connect to its own previous leg. ``rarity`` is 1, except for companion signals, where it falls
    towards 0 as a larger share of all linked passengers have the same companion.
    """
    has_origin = F.isnotnull("from_country")
    default_rarity = F.lit(1.0)

    def build_signal(
        kind: str,
        *key_parts: Column | str,
        rarity: Column = default_rarity,
        emit: bool = True,
        lookup: bool = True,
    ) -> Column:
        fields = {
            "kind": kind,
            "trace": F.xxhash64(*key_parts),
            "rarity": rarity,
            "is_left": emit,
            "is_sought": lookup,
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    time_bucket = F.floor(F.unix_date("flight_day") / HANDOVER_DAYS)
    is_disconnected = has_origin & ~F.col("previous.to_country").eqNullSafe(
        F.col("from_country")
    )
    signal_array = F.array(
        build_signal("flight", "flight_id"),
        F.when(
            has_origin & F.isnull("previous"), build_signal("start", "from_country")
        ),
        F.when(
            F.isnotnull("to_country"),
            build_signal("handover", "to_country", time_bucket, lookup=False),
        ),
        F.when(
            is_disconnected,
            build_signal("handover", "from_country", time_bucket, emit=False),
        ),
        F.when(
            is_disconnected,
            build_signal("handover", "from_country", time_bucket - 1, emit=False),
        ),
    )
    lagged_legs = with_lagged_legs(
        filter_legs_by_passengers(legs, ids), "previous"
    ).rows
    leg_signals = lagged_legs.select("passenger_id", F.inline(signal_array)).filter(
        F.isnotnull("kind")
    )

    # A person's flights are split between their ids, so the threshold for a companion is lower here.
    edges = build_companion_edges(legs, more_than=2)
    degrees = materialize(graphs.compute_degrees(edges))
    rarity = 1 - F.log(F.greatest(F.col("degree") - 1, F.lit(1))) / float(
        np.log(max(degrees.count(), 2))
    )
    companions = skew_join(
        edges.withColumnRenamed("neighbour", "passenger_id"),
        ids,
        "passenger_id",
        "left_semi",
    )
    companions = skew_join(companions, degrees, "node")
    companion_signals = companions.select(
        "passenger_id",
        F.inline(F.array(build_signal("companion", "node", rarity=rarity))),
    )
    by_signal = leg_signals.union(companion_signals).groupBy(
        "passenger_id", *_SIGNAL_KEY_COLUMNS, "rarity"
    )
    return materialize(
        by_signal.agg(
            F.max("is_left").alias("is_left"), F.max("is_sought").alias("is_sought")
        )
    )


class MatchCandidates:
    """Ids whose name is identical or similar to another id's, with their match signals.

    ``ids`` holds each id's ``n_names`` and ``n_rivals``, the number of other ids with its most common
    name. ``traces`` holds the signals with ``n_sharers``, the number of those ids that also emit the
    signal. Both ``n_rivals`` and ``n_sharers`` are at least 1.
    """

    def __init__(self, legs: DataFrame, passengers: DataFrame):
        name_key = F.concat_ws("\t", "first_key", "last_key")
        names = build_profile_name_keys(passengers).select(
            "passenger_id", name_key.alias("name")
        )
        self.spellings = find_similar_spellings(names, "name").select("name", "variant")
        names = skew_join(
            names,
            names.groupBy("passenger_id").agg(F.count("*").alias("n_names")),
            "passenger_id",
        )
        names = skew_join(names, self.spellings, "name", "left_semi")
        names = materialize(skew_join(names, names.groupBy("name").count(), "name"))
        n_other_ids = F.greatest(F.max("count") - 1, F.lit(1))
        self.ids = materialize(
            names.groupBy("passenger_id", "n_names").agg(n_other_ids.alias("n_rivals"))
        )
        self.names = materialize(
            skew_join(names.drop("count", "n_names"), self.ids, "passenger_id")
        )

        signals = extract_match_signals(legs, self.ids.select("passenger_id"))
        most_common_names = names.groupBy("passenger_id").agg(
            F.max(F.struct("count", "name"))["name"].alias("name")
        )
        signals = skew_join(signals, most_common_names, "passenger_id")
        n_sharers = F.greatest(F.count_if("is_left") - 1, F.lit(1))
        signal_counts = signals.groupBy("name", *_SIGNAL_KEY_COLUMNS).agg(
            n_sharers.alias("n_sharers")
        )
        self.traces = materialize(
            skew_join(signals, signal_counts, ["name", *_SIGNAL_KEY_COLUMNS]).drop(
                "name"
            )
        )

    def without_rivals(self) -> DataFrame:
        """Return pairs of similarly named ids that each have a single name and no competing candidates."""
        unambiguous = self.names.filter(
            (F.col("n_rivals") == 1) & (F.col("n_names") == 1)
        )
        return self._like_named(unambiguous, unambiguous)

    def strangers(self) -> DataFrame:
        """Sample random pairs by hashing ids into buckets of about two and pairing each bucket's min and max id."""
        buckets = self.ids.groupBy(
            F.pmod(F.xxhash64("passenger_id"), self.ids.count() // 2 + 1)
        )
        pairs = buckets.agg(
            F.min("passenger_id").alias("member1"),
            F.max("passenger_id").alias("member2"),
        )
        return pairs.select(*PAIR_COLUMNS).filter(F.col("member1") < F.col("member2"))

    def candidates(self, most_sharers: int) -> DataFrame:
        """Return a superset of the similarly named pairs that share a signal with ``n_sharers <= most_sharers``.

        Ids with many names are blocked on name alone, to avoid duplicating their signals for every name.
        """
        has_many_names = F.col("n_names") > NAMES_PER_ID.value(self.ids.sparkSession)
        named_signals = skew_join(
            self.traces, self.names.filter(~has_many_names), "passenger_id"
        )
        selective_signals = named_signals.filter(
            F.col("is_left") & (F.col("n_sharers") <= most_sharers)
        )
        signal_pairs = self._like_named(
            named_signals.filter("is_sought"),
            selective_signals,
            also_on=_SIGNAL_KEY_COLUMNS,
        )
        return signal_pairs.union(
            self._like_named(self.names.filter(has_many_names), self.names)
        )

    def with_evidence(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate ``pairs`` and add a 0-1 score for each of ``EVIDENCE_TYPES``, plus ``n_rivals`` and ``n_name_pairs``.

        The id with fewer signals is the probe side: each of its signals is looked up in the other id. Each
        evidence type uses its strongest shared signal, where strength is ``rarity / sqrt(n_sharers)``.
        """
        strength = F.when(F.col("is_left"), F.col("rarity") / F.sqrt("n_sharers"))
        signals = self.traces.select(
            "passenger_id", *_SIGNAL_KEY_COLUMNS, strength, "is_sought"
        )
        probe_pairs = with_probe_side(pairs, signals.groupBy("passenger_id").count())
        probe_signals = skew_join(
            signals.toDF("member", *_SIGNAL_KEY_COLUMNS, "left", "seeks"),
            probe_pairs,
            "member",
        )
        partner_signals = signals.toDF(
            "partner", *_SIGNAL_KEY_COLUMNS, "partner_left", "partner_seeks"
        )
        shared_signals = skew_join(
            probe_signals, partner_signals, ["partner", *_SIGNAL_KEY_COLUMNS]
        )

        directional_strengths = [
            F.when(F.col("seeks"), F.col("partner_left")),
            F.when(F.col("partner_seeks"), F.col("left")),
        ]
        n_signals = F.sqrt(F.col("n_groups1")) * F.sqrt(F.col("n_groups2"))
        target_hits = F.when(
            F.col("kind").isin("flight", "handover"), n_signals / SIGNALS_PER_HIT
        )
        hit_strength = F.explode(F.array_compact(F.array(*directional_strengths)))
        hits = shared_signals.select(
            *pairs.columns,
            "kind",
            target_hits.alias("hits_wanted"),
            hit_strength.alias("strength"),
        )
        evidence = []
        for name, (kind, min_hits) in EVIDENCE_TYPES.items():
            kind_strength = F.when(F.col("kind") == kind, F.col("strength"))
            full_weight_hits = min_hits * F.max(
                F.when(F.col("kind") == kind, F.col("hits_wanted"))
            )
            score = F.max(kind_strength) * F.least(
                F.count(kind_strength) / full_weight_hits, F.lit(1)
            )
            evidence.append(
                F.when(F.count(kind_strength) >= min_hits, score)
                .otherwise(0.0)
                .alias(name)
            )
        hits = hits.unionByName(
            probe_pairs.select(*pairs.columns), allowMissingColumns=True
        )
        links = hits.groupBy(*pairs.columns).agg(*evidence)
        for side in "12":
            member_stats = self.ids.toDF(
                f"member{side}", f"n_names{side}", f"n_rivals{side}"
            )
            links = skew_join(links, member_stats, f"member{side}")
        odds_divisors = {
            "n_rivals": F.greatest("n_rivals1", "n_rivals2"),
            "n_name_pairs": F.col("n_names1") * F.col("n_names2"),
        }
        return links.withColumns(odds_divisors).select(
            *pairs.columns, *EVIDENCE_TYPES, *odds_divisors
        )

    def _like_named(
        self, left: DataFrame, right: DataFrame, also_on: Sequence[str] = ()
    ) -> DataFrame:
        variants = skew_join(
            left.select("passenger_id", "name", *also_on), self.spellings, "name"
        )
        right_names = right.select("passenger_id", "name", *also_on).toDF(
            "holder_id", "variant", *also_on
        )
        id_columns = ["passenger_id", "holder_id"]
        matches = skew_join(variants, right_names, ["variant", *also_on])
        pairs = matches.select(F.least(*id_columns), F.greatest(*id_columns)).toDF(
            *PAIR_COLUMNS
        )
        return pairs.filter(F.col("member1") < F.col("member2")).distinct()


def fit_match_model(
    match_candidates: MatchCandidates, n_iterations: int = 200
) -> MatchModel:
    """Fit the weight of each evidence type by expectation maximisation.

    Pairs with no competing candidates are a mixture of true matches and different people with similar
    names, who are assumed to agree as often as random pairs. Spark counts the evidence patterns, rounded
    to one decimal place, and the mixture is fitted to those counts.
    """
    random_pairs = match_candidates.strangers().withColumn("by_chance", F.lit(1))
    examples = random_pairs.union(
        match_candidates.without_rivals().withColumn("by_chance", F.lit(0))
    )
    patterns = (
        match_candidates.with_evidence(examples)
        .groupBy("by_chance", *[F.round(kind, 1) for kind in EVIDENCE_TYPES])
        .count()
    )
    pattern_counts = np.array(sorted(patterns.collect()), dtype=float).reshape(
        -1, len(EVIDENCE_TYPES) + 2
    )
    random_patterns = pattern_counts[pattern_counts[:, 0] == 1, 1:]
    link_patterns = pattern_counts[pattern_counts[:, 0] == 0, 1:]
    non_match_rates = (random_patterns[:, -1] @ random_patterns[:, :-1] + 1) / (
        random_patterns[:, -1].sum() + 2
    )
    evidence = link_patterns[:, :-1]
    counts = link_patterns[:, -1]
    match_probs = evidence.mean(axis=1)
    for _ in range(n_iterations):
        matches = counts * match_probs
        # Floor at the non-match rate so that evidence weights can be zero but never negative.
        match_rates = np.maximum(
            (matches @ evidence + 1) / (matches.sum() + 2), non_match_rates
        )
        disagreement_weights = np.log((1 - match_rates) / (1 - non_match_rates))
        weights = np.log(match_rates / non_match_rates) - disagreement_weights
        base = (
            np.log((matches.sum() + 1) / (counts.sum() - matches.sum() + 1))
            + disagreement_weights.sum()
        )
        match_probs = 1 / (1 + np.exp(-(base + evidence @ weights)))
    return MatchModel(float(base), weights)


def resolve_identities(
    legs: DataFrame, passengers: DataFrame, min_probability: float
) -> DataFrame:
    """Return one row per matched id with its person_id (the smallest id in its cluster), n_ids and best link."""
    if not 0 < min_probability < 1:
        raise ValueError("min_probability must be between 0 and 1")
    match_candidates = MatchCandidates(legs, passengers)
    model = fit_match_model(match_candidates)
    links = match_candidates.with_evidence(
        match_candidates.candidates(model.most_sharers(min_probability))
    )

    evidence = F.concat_ws(
        ",", *[F.when(F.col(kind) > 0, kind) for kind in EVIDENCE_TYPES]
    )
    scored = links.select(
        *PAIR_COLUMNS,
        model.probability().alias("probability"),
        evidence.alias("evidence"),
    )
    accepted = materialize(
        scored.filter(
            (F.col("probability") >= min_probability) & (F.col("evidence") != "")
        )
    )
    components = graphs.connected_components(
        graphs.symmetrize_edges(accepted.drop("evidence"))
    )
    directed_links = accepted.select(
        F.stack(F.lit(2), *PAIR_COLUMNS, *reversed(PAIR_COLUMNS)).alias(
            "passenger_id", "matched_id"
        ),
        "*",
    )
    best_links = directed_links.groupBy("passenger_id").agg(
        F.max(F.struct("probability", "matched_id", "evidence")).alias("link")
    )
    resolved = components.toDF("passenger_id", "person_id", "n_ids").join(
        best_links, "passenger_id"
    )
    return resolved.select(
        "passenger_id",
        "person_id",
        "n_ids",
        "link.matched_id",
        "link.probability",
        "link.evidence",
    )


def same_person_resolution(
    spark: SparkSession, data_dir: str, min_probability: float = 0.8
) -> DataFrame:
    """Find ids that belong to the same person using similar names, shared companions and continued itineraries."""
    return resolve_identities(
        read_legs(spark, data_dir),
        read_table(spark, data_dir, "passengers"),
        min_probability,
    )
