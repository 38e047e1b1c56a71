"""Intermediate tables and output files in the cluster's shared folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vidpulse.session import run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str, group_bytes: int | None = None) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    Readers hold some thousand rows at once, but none beyond a row group: where
    rows are large, ``group_bytes`` limits the size of the groups.
    """
    path = run_dir(df.sparkSession, name)
    writer = df.write.option("parquet.block.size", group_bytes) if group_bytes else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample(df: DataFrame, rows: int) -> list[Row]:
    """About ``rows`` distinct rows of a table, or all if it has no more, in a fixed order.

    Each task keeps the rows whose hash is below a bound that the table's size
    sets, so what reaches the driver does not grow with the table.
    """
    share = min(1.0, rows / max(df.count(), 1))
    chosen = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 40)) < int(share * (1 << 40))
    return df.where(chosen).distinct().orderBy(*df.columns).collect()


def write_file(uri: str, chunks) -> int:
    """Write byte chunks to a file of any store that pyarrow reaches; return its size.

    The bytes go to a name of their own first and are moved into place when
    complete, so a task that dies or runs twice leaves no half-written file.
    """
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    part, size = f"{path}.{uuid.uuid4().hex}", 0
    with store.open_output_stream(part, compression=None) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    store.move(part, path)
    return size


def open_file(uri: str):
    """Open a file written by ``write_file`` for seeking reads."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
