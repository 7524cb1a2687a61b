"""Records as topic messages, and the trade stream over a Kafka topic."""

from tests.conftest import data_dir, edit, feed_of
from tradeflow import cli
from tradeflow.operators.parse import parse_transactions
from tradeflow.plans import feed
from tradeflow.sinks.record_topic import read_record_messages, record_messages
from tradeflow.sources import topic


def test_a_record_has_the_bytes_worked_out_by_hand(spark):
    line = edit(external_number="12é456", client_number="0064", account_number="0001", subaccount_number="-063",
                quantity_long="0000000001", quantity_short="0000000003", symbol="", expiration_date="20100910")
    message = record_messages(parse_transactions(feed_of(spark, [line])), schema_number=258).first()
    assert message.key == "12é456".encode()
    assert message.value == (
        b"\x00\x00\x00\x01\x02" + b"\x0e12\xc3\xa9456" + b"\x00\x00\x00\x00\x00\x00\x00\xc0"  # -2.0
        + b"\x04CL" + b"\x80\x01" + b"\x02" + b"\x7d"  # 64, 1, -63
        + b"\x080001" + b"\x04FU" + b"\x00" + b"\x38Sun Jan 10 00:09:00 UTC 2010"
    )


def test_messages_read_back_are_the_records(spark):
    records = feed.records(spark, data_dir("sf0.001"))
    messages = feed.publish_record_messages(spark, data_dir("sf0.001"))
    back = read_record_messages(messages)
    assert back.schema.simpleString() == records.select(*back.columns).schema.simpleString()
    assert sorted(back.collect(), key=str) == sorted(records.select(*back.columns).collect(), key=str)
    assert read_record_messages(messages.limit(0)).count() == 0


def test_serve_reads_the_named_kafka_topic(spark, tmp_path, monkeypatch):
    asked, read = [], topic.read_topic_stream
    folder = str(tmp_path / "topic")
    spark.read.parquet(f"{data_dir('sf0.001')}/feed_messages.parquet").write.parquet(folder)
    monkeypatch.setattr(topic, "read_topic_stream", lambda s, name, **kind: asked.append((name, kind)) or read(s, folder))
    assert cli.main(["serve", "trades", str(tmp_path / "out"), "--once", "--kafka", "broker:9092"], spark=spark) == 0
    assert asked == [("trades", {"fmt": "kafka", "options": {"kafka.bootstrap.servers": "broker:9092", "subscribe": "trades"}})]
