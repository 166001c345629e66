"""Infer column types of headerless text feeds, and read the feeds by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.sources.bike import reading_time

KINDS = ("empty", "whole", "decimal", "time", "text")


def _clean(lines: DataFrame, *kept: str) -> DataFrame:
    """Lines without their carriage return; empty ones are left out."""
    return lines.select(*kept, F.regexp_replace("line", r"\r\z", "").alias("line")).where("line <> ''")


def _kind(value: Column) -> Column:
    return (F.when(value == "", "empty")
            .when(value.rlike(r"^[+-]?[0-9]+\z"), "whole")
            .when(value.rlike(r"^[+-]?[0-9]+\.[0-9]+\z"), "decimal")
            .when(value.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
                  & reading_time(value).isNotNull(), "time")
            .otherwise("text"))


def file_schemas(lines: DataFrame) -> DataFrame:
    """How each field of each file looks, and the narrowest type that holds it.

    ``lines`` has ``file_name`` and ``line``; fields end at ``;``.  Files that
    depart from the rest show up by their types or by a field too many.
    """
    fields = _clean(lines, "file_name").select(
        "file_name", F.posexplode(F.split("line", ";", -1)).alias("at", "value")).withColumn("value", F.trim("value"))
    kind = _kind(F.col("value"))
    counts = fields.withColumn("kind", kind).groupBy("file_name", (F.col("at") + 1).alias("position")).agg(
        F.count("*").alias("n"), *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS))
    filled = F.col("n") - F.col("n_empty")
    inferred = (F.when(filled == 0, "string")
                .when(F.col("n_whole") == filled, "bigint")
                .when(F.col("n_whole") + F.col("n_decimal") == filled, "double")
                .when(F.col("n_time") == filled, "timestamp")
                .otherwise("string"))
    return counts.select("file_name", "position", inferred.alias("type"), *(f"n_{k}" for k in KINDS))


def load_typed(lines: DataFrame, folder: str, width: int = 7) -> list[str]:
    """Load files of undeclared column types into one typed table.

    One pass over all files finds the narrowest type that holds every value of
    a column, so files that differ meet in the wider type.  A second one parses
    the values.  Writes ``folder``/table, with a column ``c1``, ``c2``, ... for
    each position, and ``folder``/quarantine, the lines with another number of
    fields.  ``n/a`` counts as empty.  Returns the columns' types.
    """
    split = _clean(lines, "file_name", "line_no").withColumn("fields", F.split("line", ";", -1))
    fits = F.size("fields") == width
    rows = split.where(fits)
    values = [F.when(F.trim(F.col("fields")[i]) == "n/a", "").otherwise(F.trim(F.col("fields")[i])) for i in range(width)]
    seen = []
    for i, value in enumerate(values):
        kind = _kind(value)
        seen.append(F.struct(F.count_if(kind != "empty").alias("filled"),
                             F.count_if((kind == "whole") & value.try_cast("bigint").isNotNull()).alias("bigint"),
                             F.count_if(kind.isin("whole", "decimal")).alias("double"),
                             F.count_if(kind == "time").alias("timestamp")).alias(f"c{i + 1}"))
    types = [next((t for t in ("bigint", "double", "timestamp") if column.filled and column[t] == column.filled), "string")
             for column in rows.agg(*seen).first()]
    parse = {"bigint": lambda v, _: v.try_cast("bigint"), "double": lambda v, _: v.try_cast("double"),
             "timestamp": lambda v, _: reading_time(v), "string": lambda v, written: F.when(v != "", written)}
    columns = [parse[t](v, F.col("fields")[i]).alias(f"c{i + 1}") for i, (t, v) in enumerate(zip(types, values))]
    rows.select("file_name", "line_no", *columns).write.mode("overwrite").parquet(f"{folder}/table")
    split.where(~fits).select("file_name", "line_no", "line").write.mode("overwrite").parquet(f"{folder}/quarantine")
    return types


def typed_values(table: DataFrame, types: list[str]) -> DataFrame:
    """One row per line and position, the value in the field for its type."""
    names = {"bigint": "whole", "double": "number", "timestamp": "moment", "string": "text"}
    cells = [F.struct(F.lit(i + 1).alias("position"), F.lit(own).alias("type"),
                      *((F.col(f"c{i + 1}") if t == own else F.lit(None).cast(t)).alias(name) for t, name in names.items()))
             for i, own in enumerate(types)]
    return table.select("file_name", "line_no", F.inline(F.array(*cells)))


FILE_SCHEMAS_SQL = r"""
WITH l AS (SELECT file_name, regexp_replace(line, '\r\z', '') AS line FROM reading_lines),
s AS (SELECT file_name, string_split(line, ';') AS f FROM l WHERE line <> ''),
v AS (SELECT file_name, unnest(range(1, len(f) + 1)) AS position, trim(unnest(f), ' ') AS v FROM s),
k AS (SELECT file_name, position, CASE WHEN v = '' THEN 'e' WHEN regexp_full_match(v, '[+-]?[0-9]+') THEN 'w'
        WHEN regexp_full_match(v, '[+-]?[0-9]+\.[0-9]+') THEN 'd'
        WHEN regexp_full_match(v, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d')
             AND try_strptime(v, '%d-%m-%Y %H:%M:%S') IS NOT NULL THEN 't' ELSE 's' END AS k FROM v),
c AS (SELECT file_name, position, count(*) FILTER (k = 'e') AS n_empty, count(*) FILTER (k = 'w') AS n_whole,
        count(*) FILTER (k = 'd') AS n_decimal, count(*) FILTER (k = 't') AS n_time,
        count(*) FILTER (k = 's') AS n_text FROM k GROUP BY ALL)
SELECT file_name, CAST(position AS INTEGER) AS position,
       CASE WHEN n_whole + n_decimal + n_time + n_text = 0 THEN 'string'
            WHEN n_decimal + n_time + n_text = 0 THEN 'bigint' WHEN n_time + n_text = 0 THEN 'double'
            WHEN n_whole + n_decimal + n_text = 0 THEN 'timestamp' ELSE 'string' END AS type,
       n_empty, n_whole, n_decimal, n_time, n_text FROM c
"""


TYPED_VALUES_SQL = r"""
WITH l AS (SELECT file_name, line_no, string_split(regexp_replace(line, '\r\z', ''), ';') AS f FROM reading_lines),
c AS (SELECT file_name, line_no, unnest(range(1, 8)) AS position, unnest(f) AS written FROM l WHERE len(f) = 7),
v AS (SELECT *, CASE WHEN trim(written, ' ') = 'n/a' THEN '' ELSE trim(written, ' ') END AS v FROM c),
t AS (SELECT position, CASE
        WHEN count(*) FILTER (v <> '') = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL) FILTER (v <> '') THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) FILTER (v <> '') THEN 'double'
        WHEN bool_and(regexp_full_match(v, '\d\d-\d\d-\d{4} \d\d:\d\d:\d\d')
                      AND try_strptime(v, '%d-%m-%Y %H:%M:%S') IS NOT NULL) FILTER (v <> '') THEN 'timestamp'
        ELSE 'string' END AS type FROM v GROUP BY position)
SELECT file_name, line_no, CAST(position AS INTEGER) AS position, type,
       CASE WHEN type = 'bigint' THEN try_cast(v AS BIGINT) END AS whole,
       CASE WHEN type = 'double' THEN try_cast(v AS DOUBLE) END AS number,
       CASE WHEN type = 'timestamp' THEN try_strptime(v, '%d-%m-%Y %H:%M:%S') END AS moment,
       CASE WHEN type = 'string' AND v <> '' THEN written END AS text
FROM v JOIN t USING (position)
"""
