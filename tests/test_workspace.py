"""Tests for intermediate result storage and restoration of the caller's Spark settings."""

from types import SimpleNamespace

import pytest

from orderline.session import scoped_settings
from orderline.workspace import SHARED_FOLDER_SETTING, materialize, get_shared_dir


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_shared_dir_does_not_fall_back_to_temp_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scoped_settings_are_reverted_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    with pytest.raises(ConnectionError), scoped_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
        raise ConnectionError
    assert {key: spark.conf.get(key) for key in settings} == original_settings
