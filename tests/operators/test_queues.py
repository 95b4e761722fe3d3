import random

import pytest

from ledgerwind.operators.queues import assign_fifo_turns
from ledgerwind.values import create_dataframe
from tests.support import final_plan, collect_rows

SCHEMA = "queue int, member int, first_turn int, last_turn int"


def random_members(seed, arrival_gaps, patience):
    rng = random.Random(seed)
    next_turn = dict.fromkeys(range(6), 1)
    for member_id in range(500):
        queue_id = rng.choice([0, 1, 2, 3, 3, 3, 3, 3, 3, 4, 5, 5, 5])
        next_turn[queue_id] += rng.choice(arrival_gaps)
        last_turn = next_turn[queue_id] - 1 + rng.randrange(patience)
        yield queue_id, member_id, next_turn[queue_id], rng.choice(
            [None, last_turn, last_turn]
        )


QUEUES = {
    "crowded": list(random_members(1, [0, 0, 0, 1], patience=40)),
    "balanced": list(random_members(2, [0, 0, 1, 2], patience=4)),
    "mostly idle": list(random_members(3, [0, 3, 5], patience=3)),
    "each depends on the one before": [
        (1, member_id, 1, member_id // 2 + 1) for member_id in range(400)
    ],
    "all leave at once": [(1, member_id, 1, 130) for member_id in range(400)],
    "only some have exits": [
        (*m[:3], m[3] if m[0] > 3 else None) for m in random_members(4, [0, 0, 1, 3], 9)
    ],
    "nobody": [],
}


def simulate_queues(members):
    sorted_members, assignments = sorted(members), []
    for queue_id in sorted({member[0] for member in members}):
        pending = [member for member in sorted_members if member[0] == queue_id]
        for turn in range(1, pending[-1][2] + len(pending)):
            next_member = next(
                (m for m in pending if m[2] <= turn and (m[3] is None or turn <= m[3])),
                None,
            )
            if next_member:
                pending.remove(next_member)
                assignments.append((queue_id, next_member[1], turn))
    return sorted(assignments)


@pytest.mark.parametrize("name", QUEUES)
def test_partitioned_queues_match_sequential_simulation(spark, as_if_large, name):
    members_df = create_dataframe(spark, QUEUES[name], SCHEMA)
    assert collect_rows(assign_fifo_turns(members_df)) == simulate_queues(QUEUES[name])


def test_single_queue_with_random_deadlines_across_many_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "24"})
    members = [member for member in QUEUES["crowded"] if member[0] == 3]
    assert collect_rows(
        assign_fifo_turns(create_dataframe(spark, members, SCHEMA))
    ) == simulate_queues(members)


def test_queues_without_deadlines_avoid_arrow_udfs(spark, as_if_large):
    members = [
        (*member[:3], None) for member in random_members(5, [0, 0, 1, 3], patience=1)
    ]
    assignments_df = assign_fifo_turns(create_dataframe(spark, members, SCHEMA))
    assert collect_rows(assignments_df) == simulate_queues(members)
    assert "Arrow" not in final_plan(assignments_df)
