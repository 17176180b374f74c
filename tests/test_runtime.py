"""Test scratch directories and concurrent actions."""

import time

import pytest

from orderhouse.runtime import materialize, run_concurrently, new_scratch_path


@pytest.fixture
def no_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_checkpoint_dir_is_required_outside_local_mode(
    spark, no_shared_folder, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(spark.sparkContext, "master", "yarn")
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_path(spark, "anything")
    assert new_scratch_path(spark, "anything").startswith("file:")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed == ["slow"]
