"""Named jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The data folder holds the tables as ``<name>.parquet``: ``feed_messages``
(the raw trade topic), ``feed_lines`` (lines of trade text files),
``trade_records`` (published records), ``total_updates`` and
``count_updates`` (the two changelog topics).  Jobs that write outputs put
them in a new folder under ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""
