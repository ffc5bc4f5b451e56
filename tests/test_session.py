"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from layerhouse.session import new_work_dir, shared_dir


def test_shared_dir_is_the_checkpoint_dir(spark):
    d = shared_dir(spark)
    configured = spark.sparkContext.getCheckpointDir()
    assert configured is not None
    assert configured.rstrip("/").endswith(d.replace("file:", "").rstrip("/").split("/")[-1]) or d in configured
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(d)
