"""Session settings the library relies on.

All feed timestamps are wall-clock times read as UTC, so every job runs with
the session time zone set to UTC.  Lineage cuts go to the shared folder named
by ``spark.checkpoint.dir``; the library never invents a machine-local one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Make the session read and write timestamps as UTC wall clock."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` when the cluster
    names one, otherwise a folder under the session's warehouse folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get(CHECKPOINT_KEY, None) or _join(output_root(spark), "checkpoints")
    spark.sparkContext.setCheckpointDir(value)
    return spark.sparkContext.getCheckpointDir()


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def cut_lineage(df):
    """Write ``df`` as a Parquet table under the shared checkpoint folder and
    read it back.

    Iterative jobs call this each round: the plan stays one round deep, a
    lost executor recomputes from the last written round rather than from
    the first, and the optimizer sizes the next round from the written files
    instead of compounding estimates across rounds.
    """
    import uuid

    spark = df.sparkSession
    path = _join(checkpoint_dir(spark), f"cityflow-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes: the checkpoint folder when the
    cluster names one, otherwise the session's warehouse folder."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def output_path(spark: SparkSession, job: str, source_dir: str) -> str:
    """A stable folder for ``job``'s output over the tables in ``source_dir``.

    The folder name carries a digest of the source folder so that runs over
    different inputs never merge into one table.
    """
    import hashlib
    import os

    digest = hashlib.md5(source_dir.encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), "cityflow", f"{job}-{digest}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors before a Python-side task
    (pandas UDF, grouped map) runs: zip its modules once per application and
    hand the archive to ``SparkContext.addPyFile``, which distributes it."""
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cityflow-pyfiles-"), "cityflow.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, files in os.walk(package_root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    rel = os.path.relpath(full, os.path.dirname(package_root))
                    z.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
