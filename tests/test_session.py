"""Working folders come from the session's checkpoint setting."""

from __future__ import annotations

from ordermill.session import CLUSTER_CONF, DEFAULT_CONF, fresh_dir, work_root


def test_work_root_follows_the_checkpoint_folder(spark):
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if named:
        assert work_root(spark) == named.rstrip("/")
    else:
        checkpoint = spark.sparkContext.getCheckpointDir()
        assert work_root(spark) == checkpoint.rstrip("/").rsplit("/", 1)[0]


def test_fresh_dirs_are_unique_and_under_the_root(spark):
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(work_root(spark) + "/job-") and b.startswith(work_root(spark) + "/job-")


def test_defaults_keep_the_ui_off_and_time_in_utc():
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"
    assert int(CLUSTER_CONF["spark.sql.shuffle.partitions"]) > 1000
