"""Shared-folder resolution and stored tables."""

from unittest import mock

from daywatch import runtime


def test_shared_dir_reads_the_session_setting(spark):
    assert runtime.shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_local_session_without_setting_gets_one_stable_folder(spark):
    real_get = spark.conf.get

    def get(self, key, default=None):
        return None if key == "spark.checkpoint.dir" else real_get(key, default)

    with mock.patch.object(type(spark.conf), "get", get):
        first = runtime.shared_dir(spark)
        assert runtime.shared_dir(spark) == first
        assert runtime.job_dir(spark, "job", "/data/a") != runtime.job_dir(spark, "job", "/data/b")
        assert runtime.job_dir(spark, "job", "/data/a/") == runtime.job_dir(spark, "job", "/data/a")


def test_spark_broadcasts_stored_tables_by_their_size(spark):
    small = runtime.stored(spark.range(10))
    large = spark.range(10_000_000)
    assert sorted(r["id"] for r in small.collect()) == list(range(10))
    assert "BroadcastHashJoin" in large.join(small, "id")._jdf.queryExecution().executedPlan().toString()
