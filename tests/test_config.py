"""Where jobs put their tables and checkpoints."""

from __future__ import annotations

from activitylake import config


def test_roots_follow_session_settings(spark, scratch):
    assert config.workspace_root(spark).endswith("/workspace")
    assert config.checkpoint_root(spark).endswith("/checkpoints")
    assert scratch in spark.sparkContext.getCheckpointDir()


def test_workspace_falls_back_to_the_warehouse(spark):
    saved = spark.conf.get(config.ROOT_SETTING)
    spark.conf.unset(config.ROOT_SETTING)
    try:
        root = config.workspace_root(spark)
        assert root == spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/activitylake"
    finally:
        spark.conf.set(config.ROOT_SETTING, saved)


def test_tags_and_versions():
    assert config.source_tag("/a", "b") == config.source_tag("/a", "b")
    assert config.source_tag("/a", "b") != config.source_tag("/a", "c")
    first, second = config.new_version(), config.new_version()
    assert first != second and len(first) == len(second)
    assert config.table_path("/data/", "t") == "/data/t.parquet"
