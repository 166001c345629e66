"""Readers for raw text files: separated fields, documents and ordered lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.session import use_utc

#: How names with separators, quotes, backslashes, spaces or line breaks keep their place in a line.
FIELD_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "header": "false",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: Bytes of small documents that one task reads.
TASK_BYTES = 32 << 20


def read_delimited(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Headerless ``;``-separated files with a fixed schema.

    A quoted field may hold a line break, so one task reads a file from start
    to end; a large delivery comes as several files.
    """
    use_utc(spark)
    return spark.read.options(**FIELD_OPTIONS).option("multiLine", "true").schema(schema).csv(folder)


def _number_in_path(key: str, path: str = "_metadata.file_path"):
    return F.regexp_extract(path, rf"/{key}=(-?[0-9]+)[/.]", 1).cast("long").alias(key)


def read_documents(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """One row per text file below ``folder``: its whole ``text``, and the
    number that its path gives as ``<key>=<number>``, a folder or a file's name.

    A file of zero bytes is an empty document.  DataFrame readers pass over such
    files, so these are read as Hadoop input, many small files to a task.  For
    many files on a local disk give a pattern that matches the files themselves,
    such as ``folder/*``: below a folder, Hadoop starts a process to look up each
    file's permissions.
    """
    files = spark.sparkContext.newAPIHadoopFile(
        folder, "org.apache.spark.input.WholeTextFileInputFormat", "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text",
        conf={"mapreduce.input.fileinputformat.input.dir.recursive": "true",
              "mapreduce.input.fileinputformat.split.maxsize": str(TASK_BYTES)})
    return spark.createDataFrame(files, "path string, text string").select(_number_in_path(key, "path"), "text")


def read_lists(spark: SparkSession, folder: str, key: str, item: str, kind: str = "int") -> DataFrame:
    """One row per line of the files below ``folder``, each file an ordered list.

    ``place`` orders the lines of a file.  Large files are read in several
    blocks: lines are ordered by block, then as they were read.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    return lines.select(_number_in_path(key), place.alias("place"), F.col("value").try_cast(kind).alias(item)).where(
        F.col(item).isNotNull())
