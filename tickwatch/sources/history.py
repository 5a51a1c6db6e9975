"""A lasting table of trades that grows as files land.

The table holds each trade once, in folders by UTC trade day. An update reads
the files that no earlier one took in and rewrites the days they touch. It can
break off at any moment: the new days are first written beside the table,
then put in place, and the list of files comes last. The next update puts
waiting days in place again before it looks for files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions.time import epoch_seconds, event_time
from tickwatch.operators.decode import classify_frames
from tickwatch.operators.repair import TICK_IDENTITY
from tickwatch.sources.files import file_names, make_folder, move, path_exists

COLUMNS = ["day", *TICK_IDENTITY, "payload", "landed_file", "line_no"]
SCHEMA = ("code string, trade_price double, trade_volume double, raw_timestamp bigint, payload string, "
          "landed_file string, line_no int, day date")


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The trades taken in so far."""
    if not path_exists(spark, f"{table}/trades"):
        return spark.createDataFrame([], SCHEMA).select(*COLUMNS)
    return spark.read.schema(SCHEMA).parquet(f"{table}/trades").select(*COLUMNS)


def _taken(spark: SparkSession, table: str) -> DataFrame:
    """The landed files that earlier updates took in."""
    if not file_names(spark, f"{table}/taken/*"):
        return spark.createDataFrame([], "landed_file string")
    return spark.read.schema("landed_file string").parquet(f"{table}/taken/*")


def _first_of_each(trades: DataFrame) -> DataFrame:
    """Each trade once, with the payload of the line that comes first by file and line number."""
    first = F.min(F.struct("landed_file", "line_no", "payload")).alias("_first")
    return trades.groupBy("day", *TICK_IDENTITY).agg(first).select("day", *TICK_IDENTITY, "_first.*").select(*COLUMNS)


def _put_in_place(spark: SparkSession, table: str) -> None:
    """Finish updates whose days are written but not all in the table."""
    for update in file_names(spark, f"{table}/waiting/*"):
        waiting = f"{table}/waiting/{update}"
        # The list of files is the last thing an update writes before its days may replace others.
        if path_exists(spark, f"{waiting}/files/_SUCCESS"):
            (spark.read.schema(SCHEMA).parquet(f"{waiting}/days").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{table}/trades"))
            make_folder(spark, f"{table}/taken")
            move(spark, f"{waiting}/files", f"{table}/taken/{update}")


def update_history(frames: DataFrame, table: str) -> None:
    """Take the landed lines ``frames`` (landed_file, line_no, payload) into the history at ``table``.

    Files that an earlier update took in are skipped. The table is the same
    however files are divided among updates. Only one update may run at a time.
    """
    spark = frames.sparkSession
    _put_in_place(spark, table)
    new = frames.join(_taken(spark, table), "landed_file", "left_anti")
    files = new.select("landed_file").distinct()
    if files.isEmpty():
        return
    day = event_time(epoch_seconds(F.col("raw_timestamp"))).cast("date")
    trades = classify_frames(new).filter("reason is null").withColumn("day", day).select(*COLUMNS)
    days = F.broadcast(trades.select(F.col("day").alias("_day")).distinct())
    kept = read_history(spark, table).join(days, F.col("day").eqNullSafe(F.col("_day")), "left_semi")
    waiting = f"{table}/waiting/{uuid.uuid4().hex}"
    _first_of_each(kept.unionByName(trades)).write.partitionBy("day").parquet(f"{waiting}/days")
    files.write.parquet(f"{waiting}/files")
    _put_in_place(spark, table)
