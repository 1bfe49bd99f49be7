"""Test concurrent step execution and shared scratch storage."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from clinicstar.concurrency import run_once, run_concurrently
from clinicstar.sources.folders import Location, OwnedFolder
from clinicstar.sources.scratch import (
    CHECKPOINT_SETTING,
    scratch_folder,
    scratch_scope,
    stage,
)


def test_shared_step_runs_once_for_concurrent_callers(spark):
    calls = []

    def slow_step() -> int:
        calls.append("started")
        time.sleep(0.2)
        return len(calls)

    assert run_concurrently(spark, [run_once(slow_step)] * 4) == [1] * 4


def test_run_concurrently_waits_for_other_steps_before_raising(spark):
    completed = []

    def slow_step() -> None:
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_step])
    assert completed == ["slow"]


def test_scratch_scope_cleans_up_only_its_own_directories(spark, tmp_path: Path):
    unscoped_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = [
            scratch_folder(spark),
            *run_concurrently(spark, [lambda: scratch_folder(spark)]),
        ]
    assert Location(spark, unscoped_dir).exists()
    assert not any(Location(spark, path).exists() for path in scoped_dirs)
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_stage_writes_to_shared_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        Location(spark, checkpoint_dir).encoded_path() in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
