"""Block-wise running aggregates equal a plain window over the whole group."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradeflow.operators.scan import running_aggregate


@pytest.fixture(scope="module")
def events(spark):
    # Made-up rows for the test: three partitions, one very hot key, gaps in offsets.
    rng = random.Random(7)
    rows = []
    for partition in range(3):
        offset = 0
        for _ in range(400):
            offset += rng.choice([1, 1, 1, 2, 5])
            key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(20)}"
            value = None if rng.random() < 0.05 else float(rng.randrange(-50, 50))
            rows.append((partition, offset, key, value))
    return spark.createDataFrame(rows, "partition int, offset bigint, key string, value double")


@pytest.mark.parametrize("how", ["sum", "count", "max"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("group", [["key"], ["partition"]])
def test_matches_plain_window(spark, events, how, inclusive, group):
    got = running_aggregate(events, group, "value", how, "out", inclusive=inclusive, block_rows=16)
    end = Window.currentRow if inclusive else -1
    window = Window.partitionBy(*group).orderBy("partition", "offset").rowsBetween(Window.unboundedPreceding, end)
    agg = {"sum": F.sum, "count": F.count, "max": F.max}[how]("value").over(window)
    if how == "sum":
        agg = F.coalesce(agg, F.lit(0.0))
    want = events.withColumn("out", agg)
    key = ["partition", "offset"]
    assert sorted(got.select(*key, "out").collect()) == sorted(want.select(*key, "out").collect())


def test_one_block_per_task_bound(spark, events):
    got = running_aggregate(events, ["key"], F.lit(1), "count", "n", block_rows=1 << 20)
    hot = got.where(F.col("key") == "hot").agg(F.max("n")).collect()[0][0]
    assert hot == events.where(F.col("key") == "hot").count()
