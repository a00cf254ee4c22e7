"""The command-line runner."""

import os

from pyspark.sql import functions as F

from daywatch import cli
from daywatch.operators.scoring import Thresholds
from daywatch.plans import jobs
from daywatch.sources.tables import read_table


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in cli.JOBS)


def test_runs_a_job_and_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "anomalies")
    data_dir = os.path.join(data_root, "sf0.001")
    assert cli.main(["anomalies", data_dir, "--out", out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["orderservice", "transaction_date"]
    assert written.count() == cli.JOBS["anomalies"](spark, data_dir).count()


def test_dashboard_on_a_table_with_settings(spark, data_root, tmp_path):
    raw = read_table(spark, f"{data_root}/sf0.001", "service_txns")
    raw.createOrReplaceTempView("cli_feed")
    orders = [r[0] for r in raw.groupBy("orderservice").count().where("orderservice is not null").orderBy(F.desc("count")).limit(5).collect()]
    chosen = [part for order in orders for part in ("--order", order)]
    settings = ["--start", "2025-03-01", "--end", "2025-05-31", "--z", "1.5", "--min-days", "3"]
    out = str(tmp_path / "ranking")
    assert cli.main(["dashboard-report", "--table", "no_such_table", "--table", "cli_feed", *settings, *chosen, "--out", out], spark) == 0
    want = jobs.build_dashboard(raw, t=Thresholds(z=1.5, min_days=3), start="2025-03-01", end="2025-05-31", entities=orders).ranking
    rows = want.orderBy("rank").collect()
    assert rows
    assert spark.read.parquet(out).orderBy("rank").collect() == rows
