"""The raw-frame archive: UTF-8 JSON-lines files grouped by a stamp.

Each record's value is one line. JSON objects keep their field order, nested
values and number text; other texts are written as JSON strings, so a value
with line breaks is still one line. Files sit in ``stamp=<stamp>/code=<key>/``
folders, because a line cannot carry the record's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions.text import archived_lines, archived_value
from tickwatch.session import fresh_path, ship_library
from tickwatch.sources.files import file_names, make_folder, move

# Spark names the folder of null keys so, and that of empty ones as well.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
MARK = "="


def folder_name(key: Column) -> Column:
    """A key as a folder name; keys that would read back as another one get a mark in front."""
    return F.when((key == "") | (key == NULL_FOLDER) | key.startswith(MARK), F.concat(F.lit(MARK), key)).otherwise(key)


def folder_key(name: Column) -> Column:
    """The key that :func:`folder_name` was given."""
    return F.when(name.startswith(MARK), F.substr(name, F.lit(2))).otherwise(name)


def archive_lines(records: DataFrame) -> DataFrame:
    """(stamp, code, line) from records with key, value and a stamp column."""
    ship_library(records.sparkSession)
    return records.select("stamp", folder_name(F.col("key").cast("string")).alias("code"),
                          archived_lines(F.col("value").cast("string")).alias("line"))


def write_archive(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append records (key, value, stamp, partition, offset) to the archive.

    Range partitioning on (stamp, code, partition, offset) spreads a busy
    market's day over several tasks, each writing a contiguous run of lines.
    """
    ordered = records.repartitionByRange("stamp", F.col("key").cast("string"), "partition", "offset")
    lines = archive_lines(ordered)
    (lines.write.mode(mode).partitionBy("stamp", "code")
     .option("compression", "none").text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived values (``line``) with their stamp and market, both as text."""
    return (spark.read.schema("value string, stamp string, code string")
            .option("basePath", path).text(path)
            .select("stamp", folder_key(F.col("code")).alias("code"), archived_value(F.col("value")).alias("line")))


def write_json_files(records: DataFrame, path: str) -> None:
    """Archive the values of ``records`` as lines of ``.json`` files in the folder ``path``, without their keys.

    Spark's text writer names its files ``.txt``. They are written next to
    ``path`` and moved into it one by one under their new names, so a reader
    never sees half a file.
    """
    spark = records.sparkSession
    ship_library(spark)
    written = fresh_path(spark, "archive-lines")
    lines = records.filter(F.col("value").isNotNull()).select(archived_lines(F.col("value").cast("string")))
    lines.write.text(written)
    make_folder(spark, path)
    for name in file_names(spark, f"{written}/part-*"):
        move(spark, f"{written}/{name}", f"{path}/{name.removesuffix('.txt')}.json")


def read_json_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The values that :func:`write_json_files` archived, as ``payload``, in a stream over files as they come."""
    reader = spark.readStream.option("pathGlobFilter", "*.json").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(archived_value(F.col("value")).alias("payload"))
