"""Stored tables: reads by path, appends, snapshots and samples."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of a table addressed by path."""
    return spark.read.format(fmt).load(path)


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` from a folder of Parquet tables."""
    return read_table(spark, table_path(root, name))


def read_if_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A table that may not exist yet: None where its folder is missing or empty. Other errors propagate."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_evolving(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a folder whose files gained columns over time as one table.

    Columns missing from older files read as null.
    """
    return spark.read.format(fmt).option("mergeSchema", True).load(path)


def partitioned_append(
    df: DataFrame, path: str, cols: tuple[str, ...] = ("ingest_date", "source"), fmt: str = "parquet"
) -> None:
    """Append rows, laid out in folders by the partition columns."""
    df.write.mode("append").partitionBy(*cols).format(fmt).save(path)


def append_once(
    rows: Callable[[], DataFrame], spark: SparkSession, path: str, run: str, cols: tuple[str, ...] = ()
) -> None:
    """Append the result of ``rows()`` to a Parquet table, once however often this is called for one ``run``.

    The rows are first written to a folder inside the table that readers ignore;
    their files are then moved to the table. A call that follows a stopped one
    finds the rows written already and moves only what is left.
    """
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    attempts = to_path(f"{path}/_ingest/{run}")
    tries = [s.getPath() for s in fs.listStatus(attempts)] if fs.exists(attempts) else []
    complete = [t for t in tries if fs.exists(to_path(t, "_SUCCESS"))]
    if complete:
        staged = complete[0]
    else:
        staged = to_path(attempts, uuid.uuid4().hex)
        rows().write.partitionBy(*cols).parquet(staged.toString())

    def move(source, target) -> None:
        for item in fs.listStatus(source):
            name = item.getPath().getName()
            if item.isDirectory():
                fs.mkdirs(to_path(target, name))
                move(item.getPath(), to_path(target, name))
            elif name != "_SUCCESS" and not fs.rename(item.getPath(), to_path(target, name)):
                raise OSError(f"could not move {item.getPath()} to {target}")

    move(staged, to_path(path))


def snapshot_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``. The plan must not read ``path`` itself."""
    df.write.mode("overwrite").format(fmt).save(path)


def replace_table(df: DataFrame, path: str, cols: tuple[str, ...] = ()) -> str:
    """Put the rows of ``df`` in the place of the Parquet table at ``path``, which ``df`` may read.

    They are written beside the table first, so readers never meet a half-written
    one. The old table is kept: the folder it moved to is returned. Nothing else may
    write to the table meanwhile, and a stream must go on in another folder.
    """
    spark, mark = df.sparkSession, uuid.uuid4().hex[:12]
    path = path.rstrip("/")
    new, old = f"{path}-new-{mark}", f"{path}-before-{mark}"
    df.write.partitionBy(*cols).parquet(new)
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = to_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for source, target in ((path, old), (new, path)):
        if not fs.rename(to_path(source), to_path(target)):
            raise OSError(f"could not move {source} to {target}")
    spark.catalog.refreshByPath(path)
    return old


def history_append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Add rows to a history table, keeping every earlier row."""
    df.write.mode("append").format(fmt).save(path)


def save_sample(
    df: DataFrame,
    path: str,
    n: int = 100,
    fmt: str = "json",
    mode: str = "overwrite",
    order_by: list[str] | None = None,
) -> DataFrame:
    """Save up to ``n`` rows for a quick look; any rows, not a random sample.

    With ``order_by`` the rows are the first ``n`` in that order, so repeated
    runs save the same rows. Returns the rows that were saved.
    """
    rows = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    writer = rows.write.mode(mode).format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", False)
    writer.save(path)
    return rows

