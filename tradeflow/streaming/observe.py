"""Metrics of each batch of total updates, observed without changing the updates."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from tradeflow.streaming import tables

METRICS = "updates bigint, min_total double, max_total double"


def observe_updates(updates: DataFrame, observation: Observation | str = "total_updates") -> DataFrame:
    """Pass ``updates`` on unchanged while recording their count and smallest and largest total.

    With an ``Observation`` the metrics are read from it after an action; with
    a name on a streaming DataFrame they appear in each batch's progress
    (``StreamingQueryProgress.observedMetrics``).
    """
    return updates.observe(
        observation,
        F.count(F.lit(1)).alias("updates"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )


class MetricsKeeper(StreamingQueryListener):
    """Stores the observed metrics of every batch, one small file each, as ``folder/batch_id=<n>/metrics.json``.

    Add it to a session's streams before the query starts:
    ``spark.streams.addListener(MetricsKeeper(spark, folder))``.  Give each
    query its own ``folder``; a batch that runs again replaces its file.
    Spark reports a batch shortly after it finished, so the last one may be
    missing when the driver is lost; ``update_metrics`` of ``jobs`` adds those.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str = "total_updates"):
        self._spark, self._folder, self._name = spark, folder.rstrip("/"), name

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics.get(self._name)
        if metrics is not None:
            tables.write_text(self._spark, f"{self._folder}/batch_id={event.progress.batchId}/metrics.json", json.dumps(metrics.asDict()))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """What a ``MetricsKeeper`` stored: ``batch_id, updates, min_total, max_total`` of batches with updates."""
    if not tables.has_folders(spark, folder, "batch_id"):
        return spark.createDataFrame([], f"batch_id bigint, {METRICS}")
    stored = spark.read.schema(f"{METRICS}, batch_id bigint").json(folder)
    return stored.where("updates > 0").select("batch_id", "updates", "min_total", "max_total")
