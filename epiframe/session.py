"""Where jobs keep their outputs, checkpoints and small lookup tables."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "epiframe.output.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, else one in the warehouse."""
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/epiframe-checkpoints"
    return d.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for published tables: ``epiframe.output.dir``, else under the checkpoint folder."""
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    return d.rstrip("/") if d else f"{checkpoint_root(spark)}/epiframe-tables"


def run_token() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one publication of table ``name``.

    Each run writes a new snapshot next to the earlier ones instead of deleting
    them, so a reader of an older snapshot is never broken mid-read and the
    library never removes data it did not write in this run.
    """
    return f"{output_root(spark)}/{name}/{run_token()}"


def current_table_path(spark: SparkSession, name: str) -> str:
    """Folder of the newest complete publication of table ``name``, which replaces all earlier ones for readers."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = fs_path(f"{output_root(spark)}/{name}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [s.getPath() for s in (fs.listStatus(folder) if fs.exists(folder) else [])]
    done = [p.toString() for p in runs if fs.exists(fs_path(p, "_SUCCESS"))]
    if not done:
        raise FileNotFoundError(f"table {name} was never published under {output_root(spark)}")
    return max(done)


def lookup_table(df: DataFrame, name: str) -> DataFrame:
    """Write a table with few rows per file or key once and return it as read back.

    Spark then knows its size in bytes, and decides by it whether a join
    broadcasts the table or shuffles it.  The folder goes when the application
    ends.
    """
    path = f"{output_root(df.sparkSession)}/_lookup/{name}/{run_token()}"
    df.write.parquet(path)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, name: str, reader: SparkSession | None = None, file_rows: int = 100_000) -> Iterator[DataFrame]:
    """Write ``df`` once to a fresh staging folder and yield the staged rows.

    For a job that reads one intermediate result in several branches or
    sorts it globally (a sort samples its input before it shuffles): the
    branches and the sampling pass scan the staged columns instead of
    re-running everything upstream, and an executor lost later recomputes
    from the staged files rather than from the raw input.  The folder, made
    here in this run, is deleted when the block ends, so the block must
    finish every read of the staged rows (write its result) before leaving.

    Columns can compress to a few bytes a row, so a task that reads them by size
    would get tens of millions of rows.  Files of at most ``file_rows`` rows keep
    that number small, since Spark counts some MB for opening each.  ``reader``
    is the session that reads the rows, if not the one of ``df``.
    """
    spark = df.sparkSession
    path = f"{output_root(spark)}/_staging/{name}/{run_token()}"
    try:
        df.write.mode("errorifexists").option("maxRecordsPerFile", file_rows).parquet(path)
        yield (reader or spark).read.parquet(path)
    finally:
        delete_own_folder(spark, path)


def published(rows: DataFrame, name: str, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Publish ``build(rows)`` as table ``name`` and return it.

    For a job whose steps read ``rows`` more than once: they are computed once
    and staged until the result is written.
    """
    path = new_table_path(rows.sparkSession, name)
    with staged(rows, name) as once:
        build(once).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run when the application ends."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
