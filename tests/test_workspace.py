from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerwind import workspace


def session_without_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=sc, conf={})


def test_intermediate_data_is_written_to_configured_directory(spark):
    shared_dir = Path(spark.conf.get(workspace.SHARED_FOLDER_SETTING))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = workspace.materialize(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - checkpoints_before
    assert checkpointed_df.count() == 3
    assert Path(workspace.new_folder(spark, "job")).parent == shared_dir


def test_temp_directory_fallback_requires_local_mode():
    assert Path(
        workspace.shared_folder(session_without_checkpoint_dir("local[2]"))
    ).is_dir()
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.shared_folder(session_without_checkpoint_dir("yarn"))


def test_run_concurrently_propagates_error_after_other_steps_finish(spark):
    results = []
    assert workspace.run_concurrently(
        spark, spark.range(2).count, spark.range(3).count
    ) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(4).count())
        )
    assert results == [4]
