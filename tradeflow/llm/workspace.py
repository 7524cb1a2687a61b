"""Intermediate tables of one run, kept in the folder that the whole cluster shares."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tradeflow.session import run_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows that Python code gets at a time; texts are long, and a batch is held whole.
BATCH_ROWS = 1000


class Workspace:
    """Writes intermediate results once and reads them back.

    A written table cuts the lineage: work that a lost executor did is redone
    from the table, not from the first input.  Tables lie under
    ``spark.checkpoint.dir`` in a folder that is new for each workspace.
    ``drop`` removes a table that no later step reads; those a returned
    DataFrame still reads stay, for the caller to expire with the folder.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = run_dir(spark, name)
        self._written: set[str] = set()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as table ``name`` and return it read back."""
        path, batch = f"{self.path}/{name}", self.spark.conf.get(BATCH_SETTING)
        self.spark.conf.set(BATCH_SETTING, min(int(batch), BATCH_ROWS) if int(batch) > 0 else BATCH_ROWS)
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(BATCH_SETTING, batch)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this workspace wrote."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name in self._written:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self._written.remove(name)


def in_turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches of a Python task; memory of those already handled goes back to the system.

    Workers live on from stage to stage, and would otherwise keep what their largest batches took.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()
