"""Writers for result tables.

Results are small compared with their inputs, but they are still written by
the executors as Parquet part files; nothing passes through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, compressed as the session says unless told otherwise."""
    df.write.mode(mode).parquet(path, compression=compression)


def shared_dir(spark: SparkSession) -> str:
    """Cluster-shared folder for checkpoints and intermediate tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Every executor must be able to read it,
    so a machine-local default is never invented here.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call "
            "spark.sparkContext.setCheckpointDir() with a path every executor can reach"
        )
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the SparkContext the session's checkpoint folder if it lacks one.

    ``DataFrame.checkpoint`` uses the SparkContext's folder; a folder named
    only in the session's ``spark.checkpoint.dir`` setting is adopted here.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Remove a folder that this application makes when the application ends."""
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = made.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(made)
    files.deleteOnExit(made)


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` at ``path`` and return the table that was written."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tables_folder(spark: SparkSession, tables_dir: str | None = None) -> str:
    """Folder for the tables that a job writes beside its result.

    Without ``tables_dir`` it is a new one under the shared folder, which is
    removed when the application ends.
    """
    if tables_dir:
        return tables_dir.rstrip("/")
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    remove_at_exit(spark, path)
    return path


def stage_table(df: DataFrame, name: str, schema=None) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    The returned DataFrame reads the written table, so later plans start
    from it instead of recomputing its lineage, and a lost executor costs a
    re-read rather than a recomputation. The folder is removed when the
    application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"
    remove_at_exit(spark, path)
    write_table(df, path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
