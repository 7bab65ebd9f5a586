"""Check that neighbour counts are exact regardless of how members are partitioned into slices."""

import random
from collections import defaultdict

import pytest

from legwork.operators.neighbours import count_neighbours
from legwork.session import SLICE_ROWS, TASK_ROWS
from tests.support import collect_sorted_rows, create_session

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize(
    "settings",
    [{}, {SLICE_ROWS.setting: 2500, TASK_ROWS.setting: 3000}],
    ids=["few", "many"],
)
def test_counts_match_brute_force_for_any_slice_count(spark, settings):
    rng = random.Random(0)
    members = [rng.randrange(-(2**63), 2**63) for _ in range(3000)]
    groups = [rng.sample(members, size) for size in [1, 2, 3, 20] * 100 + [1000] * 12]
    groups += [[0], *([1, member] for member in members[:500])]
    neighbourhoods = defaultdict(set)
    for group in groups:
        for member in group:
            neighbourhoods[member].update(group)
    rows = [
        (member, (group_index - 5) << 40)
        for group_index, group in enumerate(groups)
        for member in group
    ]
    memberships = create_session(spark, settings).createDataFrame(
        rows, "member long, group long"
    )
    assert collect_sorted_rows(count_neighbours(memberships)) == sorted(
        (member, len(neighbourhood) - 1)
        for member, neighbourhood in neighbourhoods.items()
    )


def test_empty_memberships_return_no_rows(spark):
    assert (
        collect_sorted_rows(
            count_neighbours(spark.createDataFrame([], "member long, group long"))
        )
        == []
    )
