"""Scratch space lives below the session's checkpoint folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from plantilla.workspace import checkpoint_root, run_dir, work_dir


def test_work_dirs_sit_below_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    root = checkpoint_root(spark)
    assert root.removeprefix("file:").startswith(configured.rstrip("/"))
    assert work_dir(spark, "tables", "t").startswith(root)
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and a.startswith(root)


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, getConf=dict)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context))
