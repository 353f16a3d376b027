"""Shared steps of the corpus operators: narrow inputs, written intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiframe.session import checkpoint_root, delete_at_exit, run_token

NO_ID = -(1 << 63)
#: Bits for each wanted key in the bitmap that picks rows, bits of one page of it, and pages at most (16 MB).
KEY_BITS, PAGE_BITS, MOST_PAGES = 32, 32_768, 4096


def id_key(name: str) -> Column:
    """The integer id as a key that is never null: rows without an id share the smallest long."""
    return F.coalesce(F.col(f"`{name}`").cast("long"), F.lit(NO_ID))


def from_key(key: str) -> Column:
    """Back from ``id_key`` to the id."""
    return F.when(F.col(key) != NO_ID, F.col(key))


def likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` may be among those of ``wanted``, found without moving any row.

    Rows are checked against a bitmap of hashed keys, which grows with
    ``wanted`` up to a fixed size and is broadcast.  A few rows that only share
    a bit with a wanted key pass as well, so this goes before a join on ``key``.
    ``wanted`` is read twice.
    """
    pages = min(MOST_PAGES, wanted.count() * KEY_BITS // PAGE_BITS + 1)
    place = F.pmod(F.xxhash64(key), F.lit(pages * PAGE_BITS))
    page, bit = F.floor(place / PAGE_BITS), (place % PAGE_BITS)
    # Keys are dealt out before they are set, since each task would send every page otherwise.
    bitmap = (wanted.select(page.alias("page"), bit.alias("bit")).repartition("page")
              .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumns({"page": page, "bit": bit}).join(F.broadcast(bitmap), "page")
            .where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(*rows.columns))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and return its rows.

    This cuts the lineage: a lost executor costs a reread of the files, not a
    recomputation.  The folder is new in every run and goes when the application
    ends, since reads of the result need it until then.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus-tables/{name}/{run_token()}"
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
