import os

from tests.conftest import data_dir
from tradeflow import cli
from tradeflow.plans.catalog import jobs


def test_catalog_has_every_job():
    names = set(jobs())
    assert {"client_product_totals", "counts_changelog", "merge_total_updates", "reconcile_totals"} <= names
    assert "topic_feed" not in names and "records" not in names
    assert len(names) >= 60


def test_cli_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "totals")
    assert cli.main(["client_product_totals", data_dir("sf0.001"), out], spark=spark) == 0
    written = spark.read.parquet(out)
    assert sorted(written.collect()) == sorted(
        jobs()["client_product_totals"](spark, data_dir("sf0.001")).collect()
    )


def test_cli_lists_and_rejects_unknown_jobs(capsys, spark):
    assert cli.main(["--list"], spark=spark) == 0
    assert "client_product_totals" in capsys.readouterr().out
    assert cli.main(["no_such_job", "x", "y"], spark=spark) == 2


def test_snapshot_json_lines(spark, tmp_path):
    from tradeflow.sinks.files import write_snapshot_json

    path = str(tmp_path / "json")
    write_snapshot_json(spark.createDataFrame([("1_FU", 1.0)], "key string, total double"), path)
    assert any(name.endswith(".json") for name in os.listdir(path))
    assert spark.read.json(path).collect()[0].key == "1_FU"


def test_serve_once_runs_the_stream(spark, tmp_path):
    from tradeflow.streaming.jobs import totals_view

    topic, out = str(tmp_path / "topic"), str(tmp_path / "stream")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "feed_messages.parquet")).write.parquet(topic)
    assert cli.main(["serve", topic, out, "--once"], spark=spark) == 0
    assert sorted(totals_view(spark, f"{out}/total_updates").collect()) == sorted(
        jobs()["client_product_totals"](spark, data_dir("sf0.001")).collect()
    )


def test_running_stream_reports_its_totals(spark, tmp_path):
    from tests.conftest import edit
    from tradeflow.sinks.files import read_csv_report

    topic, out, view, report = (str(tmp_path / name) for name in ("topic", "stream", "json", "report"))
    # Made-up trades of one client: 5 - 2 in FU, and in a later delivery 4 more.
    trades = [("0000000005", "0000000002"), ("0000000004", "0000000000")]
    for offset, (long, short) in enumerate(trades):
        line = edit(client_number="0042", product_group_code="FU", quantity_long=long, quantity_short=short)
        messages = spark.sql(
            "select 0 partition, cast(:offset as bigint) offset, timestamp'2026-03-01 09:00:00' timestamp,"
            " cast(null as binary) key, cast(:line as binary) value, 'trades' topic",
            {"offset": offset, "line": line},
        )
        messages.write.mode("append").parquet(topic)
        assert cli.main(["serve", topic, out, "--once"], spark=spark) == 0
        assert cli.main(["stream_totals_json", out, view, "--mode", "overwrite"], spark=spark) == 0
        assert cli.main(["stream_totals_csv", out, report], spark=spark) == 0
        total = ["3.0", "7.0"][offset]
        assert [r.value for r in spark.read.text(view).collect()] == [f'{{"42_FU":{total}}}']
        assert [r.line for r in read_csv_report(spark, report).collect()] == [f"42_FU,{total}"]
