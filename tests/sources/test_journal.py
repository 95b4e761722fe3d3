"""Tests for the journaled table, exercised through the employee table. All employee data is synthetic."""

import math
import random

from ledgerwind.plans.staff import store
from ledgerwind.sources.journal import MIN_COMPACTION_LAYERS, find_layer_to_compact
from tests.support import employee, collect_rows, make_source_df, write_source


def random_batch(rng, staff):
    """Generate random changes and apply them sequentially to ``staff``. Only ten IDs are used, to force ID reuse."""
    unused_ids = [employee_id for employee_id in range(10) if employee_id not in staff]
    hires = [
        {**employee(employee_id), "first_name": str(rng.random())}
        for employee_id in unused_ids
        if rng.random() < 0.4
    ]
    codes = [
        {
            column: rng.choice([None, 2, 3, 4])
            for column in ("role_code", "department_code")
        }
        for _ in range(8)
    ]
    updates = [{"employee_id": rng.randrange(10), **values} for values in codes]
    deletes = [{"employee_id": rng.randrange(10)} for _ in range(2)]

    staff.update({hire["employee_id"]: dict(hire) for hire in hires})
    for update in updates:
        staff.get(update["employee_id"], {}).update(
            {column: code for column, code in update.items() if code}
        )
    for delete in deletes:
        staff.pop(delete["employee_id"], None)

    changes_by_type = {"delete": deletes, "update": updates, "create": hires}
    changes = [
        {**change, "change_type": change_type}
        for change_type, group in changes_by_type.items()
        for change in group
    ]
    return [
        {**change, "change_id": change_id} for change_id, change in enumerate(changes)
    ]


def apply_batches(spark, tmp_path, employees, batches):
    """Apply random batches, check the table against a reference dict, and return its layer folder history."""
    rng = random.Random(employees)
    target = str(tmp_path / "target")
    staff = {employee_id: employee(employee_id) for employee_id in range(employees)}
    store.import_employees(
        spark,
        write_source(spark, "staff", list(staff.values()), tmp_path / "staff"),
        target,
    )
    layer_history = [store.employee_table(spark, target).layers.folders()]
    for batch_id in range(1, batches + 1):
        batch_df = make_source_df(spark, "staff_changes", random_batch(rng, staff))
        store.merge_changes(batch_df, target, f"batch-{batch_id}")
        layer_history.append(store.employee_table(spark, target).layers.folders())
        if batch_id % 4 == 0:
            assert collect_rows(store.read_employees(spark, target)) == sorted(
                tuple(row.values()) for row in staff.values()
            )
    return layer_history


def test_small_batches_do_not_rewrite_large_snapshot(spark, tmp_path):
    layer_history = apply_batches(spark, tmp_path, employees=5000, batches=20)
    assert {layers["0"] for layers in layer_history} == {layer_history[0]["0"]}
    assert max(map(len, layer_history)) <= MIN_COMPACTION_LAYERS + 2
    assert all(
        len({*after.values()} - {*before.values()}) <= 2
        for before, after in zip(layer_history, layer_history[1:])
    )


def test_changes_larger_than_snapshot_are_compacted_into_it(spark, tmp_path):
    layer_history = apply_batches(spark, tmp_path, employees=0, batches=12)
    assert len({layers.get("0") for layers in layer_history}) == 3


def test_layer_count_and_write_amplification_grow_logarithmically():
    layer_sizes = [0]
    num_batches = 10_000
    rewritten_size = 0
    for _ in range(num_batches):
        if (start := find_layer_to_compact(layer_sizes)) is not None:
            layer_sizes[start:] = [sum(layer_sizes[start:])]
            rewritten_size += layer_sizes[start]
        layer_sizes.append(1)
        assert len(layer_sizes) <= MIN_COMPACTION_LAYERS + math.log2(num_batches)
    assert rewritten_size <= num_batches * math.log2(num_batches)
