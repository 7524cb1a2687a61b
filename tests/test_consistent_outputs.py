"""Reports over outputs that lag behind each other, and totals that start from saved ones."""

from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradeflow.operators import aggregates, lateness, parse
from tradeflow.sources.topic import read_topic_stream
from tradeflow.streaming import consistent, jobs, tables


def report(spark, out):
    return {r.client_number: (r.net_quantity, r.trades) for r in consistent.client_report(spark, out).collect()}


def expected(messages):
    records = parse.parse_transactions(parse.feed_from_messages(messages)).cache()
    nets, trades = Counter(), Counter()
    for row in records.select("clientInformation.clientNumber", "transactionAmount").collect():
        nets[row.clientNumber] += row.transactionAmount
    for row in lateness.flag_late(records).where("NOT late").select("clientInformation.clientNumber").collect():
        trades[row.clientNumber] += 1
    return {client: (net, trades[client]) for client, net in nets.items()}


def test_a_report_covers_what_the_slower_output_has_reached(spark, tmp_path):
    out, topic = str(tmp_path / "out"), str(tmp_path / "topic")
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/feed_messages.parquet").cache()
    assert report(spark, out) == {}
    for low, high in ((0, 300), (300, 600), (600, 10**9)):
        messages.where((F.col("offset") >= low) & (F.col("offset") < high)).write.mode("append").parquet(topic)
        jobs.run(consistent.start_record_batches(read_topic_stream(spark, topic), out, f"{out}/checkpoint"))
        if high == 300:
            assert consistent.follow_trades(spark, out) == 0 and report(spark, out) == {}
        consistent.follow_net_quantity(spark, out)
    assert report(spark, out) == expected(messages.where("offset < 300"))
    tables.remove_folder(spark, f"{out}/{consistent.NET}/batch_id=2/_SUCCESS")  # as if its write had stopped
    assert consistent.follow_trades(spark, out) == 2
    assert report(spark, out) == expected(messages.where("offset < 600"))
    assert consistent.follow_net_quantity(spark, out) == 2
    assert report(spark, out) == expected(messages)


def test_totals_go_on_from_saved_ones_with_more_partitions(spark, tmp_path):
    topic, old, new, saved = (str(tmp_path / name) for name in ("topic", "old", "new", "saved"))
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/feed_messages.parquet").cache()
    covered = {row.partition: 250 for row in messages.select("partition").distinct().collect()}
    messages.where("offset <= 250").write.parquet(topic)

    def run(name, stream, **options):
        records = parse.parse_transactions(parse.feed_from_messages(stream))
        jobs.run(jobs.start_totals(records, f"{tmp_path}/{name}_updates", str(tmp_path / name), **options))

    def totals(name):
        return sorted(map(tuple, jobs.totals_in_state(spark, str(tmp_path / name)).collect()))

    run("old", read_topic_stream(spark, topic))
    jobs.save_totals(spark, old, saved)
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", int(width) + 3)
    try:
        for low, high in ((250, 500), (500, 10**9), (0, 0)):  # with a stop in between, and a run without news
            messages.where((F.col("offset") > low) & (F.col("offset") <= high)).write.mode("append").parquet(topic)
            stream = jobs.after_offsets(read_topic_stream(spark, topic), covered)
            run("new", stream, carried_over=jobs.saved_totals_stream(spark, saved))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    whole = parse.parse_transactions(parse.feed_from_messages(messages))
    assert totals("new") == sorted(map(tuple, aggregates.client_product_totals(whole).collect()))
    assert totals("old") != totals("new")
    parts = [spark.read.format("state-metadata").load(path).first().numPartitions for path in (old, new)]
    assert parts[1] == parts[0] + 3
