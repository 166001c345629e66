"""Drop lines that stand in many documents, such as menus and licence notes.

Each text is exploded into lines and each line hashed by its normalised form.
Only hashes, ids and positions are shuffled.  Spark counts a hash's documents
with partial sums, so a line found everywhere costs one row per task, and the
join that brings the verdict back to the lines can be split by Spark where one
hash holds many of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.sources.tables import table

WHITE_SPACE = " \t\n\u000b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at both ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        least_documents: int = 3, least_characters: int = 20) -> DataFrame:
    """Drop every line whose key has ``least_characters`` code points or more
    and stands in ``least_documents`` documents or more, except in the document
    with the largest id that holds it.

    Returns ``doc``, ``n_lines`` (before dropping), ``n_dropped`` and
    ``kept_text``.  Null and empty texts are one empty line.  Rows that share
    an id count as one document; rows with a null id count by their text and
    rank before all others.  Repeated rows are all returned.
    """
    rows = docs.select(F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("digest"),
                       F.coalesce(text_column, F.lit("")).alias("text"))
    lines = rows.select("doc", "digest", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    keyed = lines.select("doc", "digest", "place", line_key(F.col("line")).alias("key")).where(
        F.char_length("key") >= least_characters)
    # Two hashes with different seeds make 96 bits: no two keys of a corpus share them.
    document = F.struct("doc", F.when(F.col("doc").isNull(), F.col("digest")).alias("unnamed"))
    hashed = keyed.select("doc", "digest", "place", F.xxhash64("key").alias("h1"), F.hash(F.lit(17), "key").alias("h2"))
    common = hashed.withColumn("document", document).groupBy("h1", "h2").agg(
        F.count_distinct("document").alias("n"), F.max("document").alias("keeper")).where(F.col("n") >= least_documents)
    dropped = hashed.join(common.select("h1", "h2", "keeper"), ["h1", "h2"]).where(~document.eqNullSafe(F.col("keeper")))
    dropped = dropped.groupBy(F.col("doc").alias("drop_doc"), F.col("digest").alias("drop_digest")).agg(
        F.collect_set("place").alias("places"))
    marked = rows.join(dropped, (F.col("digest") == F.col("drop_digest")) & F.col("doc").eqNullSafe(F.col("drop_doc")), "left")
    split = marked.select("doc", "text", "places", F.split("text", "\n", -1).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "places")
    kept = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    return split.select(
        "doc", F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("long").alias("n_dropped"),
        F.when(F.col("places").isNull(), F.col("text")).otherwise(kept).alias("kept_text"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table without lines of 20 characters or more that
    three or more documents hold."""
    return drop_repeated_lines(table(spark, folder, "documents")).select(
        F.col("doc").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
