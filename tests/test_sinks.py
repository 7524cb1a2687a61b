"""Report bytes, JSON objects and Avro files."""

import glob
import json
import os

from tradeflow.operators import reports
from tradeflow.sinks import files as sinks


def totals(spark, rows):
    return spark.createDataFrame(rows, "key string, total double")


def test_csv_report_bytes_and_overwrite(spark, tmp_path):
    path = str(tmp_path / "report")
    # Made-up totals for the test, with keys that need quoting.
    sinks.write_csv_report(reports.report_lines(totals(spark, [("1_X", 1.0)])), path, single_file=True)
    rows = [("1234_FU", 18.0), ("5208_FU", -27.0), ("9_A,B", 1e7), ('7_"Q', -1294967296.0), ("0_", 0.0)]
    sinks.write_csv_report(reports.report_lines(totals(spark, rows)), path, single_file=True)
    parts = glob.glob(os.path.join(path, "version=1", "part-*"))
    data = b"".join(open(p, "rb").read() for p in parts)
    lines = data.split(b"\r\n")
    assert lines[-1] == b""
    assert b"\n" not in b"".join(lines)
    assert sorted(lines[:-1]) == sorted(
        [b"1234_FU,18.0", b"5208_FU,-27.0", b'"9_A,B",1.0E7', b'"7_""Q",-1.294967296E9', b"0_,0.0"]
    )
    back = {r.key: r.line for r in sinks.read_csv_report(spark, path).collect()}
    assert back["9_A,B"] == '"9_A,B",1.0E7'
    assert back['7_"Q'] == '"7_""Q",-1.294967296E9'


def test_empty_snapshot_gives_empty_report_and_object(spark, tmp_path):
    empty = totals(spark, [])
    path = str(tmp_path / "report")
    sinks.write_csv_report(reports.report_lines(empty), path)
    assert sinks.read_csv_report(spark, path).count() == 0
    assert reports.totals_json(empty).collect()[0].json == "{}"


def test_totals_json_object(spark):
    rows = [("1234_FU", 18.0), ("5208_FU", -27.0), ('7_"Q', 1e7)]
    text = reports.totals_json(totals(spark, rows)).collect()[0].json
    assert json.loads(text) == {"1234_FU": 18.0, "5208_FU": -27.0, '7_"Q': 1e7}


def test_avro_records_append(spark, tmp_path):
    from tests.conftest import SAMPLE_LINE, feed_of
    from tradeflow.operators import parse

    path = str(tmp_path / "records")
    keyed = parse.key_by_external_number(parse.parse_transactions(feed_of(spark, [SAMPLE_LINE])))
    sinks.write_records_avro(keyed, path)
    sinks.write_records_avro(keyed, path)
    back = sinks.read_records_avro(spark, path).collect()
    assert len(back) == 2
    assert back[0].key == "731946" and back[0].clientInformation.clientNumber == 5208
    schema = json.loads(sinks.RECORD_AVRO_SCHEMA)
    assert [f["name"] for f in schema["fields"]] == list(sinks.AVRO_RECORD_COLUMNS)


def test_topic_messages_carry_key_and_json_row(spark):
    rows = totals(spark, [("5208_FU", -27.0)])
    message = sinks.topic_messages(rows, "key").collect()[0]
    assert message.key == "5208_FU"
    assert json.loads(message.value) == {"key": "5208_FU", "total": -27.0}


def test_failed_report_leaves_the_one_before_and_line_breaks_survive(spark, tmp_path):
    path = str(tmp_path / "report")
    # Made-up keys with every character that needs quoting.
    keys = ["a\nb", "c\r\nd", "e\rf", 'g"h', "i,j", ""]
    sinks.write_csv_report(reports.report_lines(totals(spark, [(k, 1.0) for k in keys])), path)
    os.makedirs(os.path.join(path, "version=1"))  # a run that stopped while writing
    assert sorted(r.key for r in sinks.read_csv_report(spark, path).collect()) == sorted(keys)
    sinks.write_csv_report(reports.report_lines(totals(spark, [("z", 2.0)])), path)
    assert [(r.key, r.line) for r in sinks.read_csv_report(spark, path).collect()] == [("z", "z,2.0")]
