"""Find texts that are equal but for the case of A-Z, by progressive refinement.

Texts are grouped by length, those that share a length by a hash of their
first characters, and only those that still have company are read in full.
Between the steps a set of at most 2**20 bucket numbers says which texts go
on.  Its size does not depend on the corpus, so it is broadcast and no text is
shuffled; an unlucky text that shares a bucket is merely read in full as well.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.tables import id_key

BUCKETS = 1 << 20
HEAD_CHARS = 64


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null is empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _company(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with a column ``company``: whether other rows with company so far may share the ``keys``."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))
    shared = (rows.where("company").groupBy(*keys).count().where("count > 1")
              .select(bucket.alias("bucket"), F.lit(True).alias("shared")).distinct())
    return (rows.withColumn("bucket", bucket).join(F.broadcast(shared), "bucket", "left")
            .withColumn("company", F.col("company") & F.col("shared").isNotNull()).drop("bucket", "shared"))


def refined(rows: DataFrame) -> DataFrame:
    """Add ``digest`` to rows with a ``text``: the SHA-256 of the normalised text, or null if no other row can have it.

    Only texts that share their length and the hash of their beginning with
    another one are read to the end.
    """
    sized = rows.withColumn("length", F.coalesce(F.octet_length("text"), F.lit(0))).withColumn("company", F.lit(True))
    head = F.when(F.col("company"), F.xxhash64(normalised(F.substring("text", 1, HEAD_CHARS))))
    headed = _company(_company(sized, "length").withColumn("head", head), "length", "head")
    return (headed.withColumn("digest", F.when(F.col("company"), F.sha2(normalised(F.col("text")), 256)))
            .drop("length", "head", "company"))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text that several rows share: ``digest, keep, group_size``.

    ``digest`` is the SHA-256 of the normalised text and ``keep`` the largest
    id among its rows (see ``tables.id_key``).  Null texts equal empty ones.
    """
    texts = docs.select(id_key(id_col).alias("doc"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return (refined(texts).where("digest is not null")
            .groupBy("digest").agg(F.max("doc").alias("keep"), F.count("*").alias("group_size"))
            .where("group_size > 1"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, digest, keep, group_size`` for every row; a text without copies keeps itself."""
    rows = docs.select(id_key(id_col).alias("doc"), F.sha2(normalised(F.col(f"`{text_col}`")), 256).alias("digest"))
    return (rows.join(copy_groups(docs, id_col, text_col), "digest", "left")
            .select("doc", "digest", F.coalesce("keep", "doc").alias("keep"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each different text, the one with the largest id.

    All columns stay as they are, whatever their names.  A row that repeats
    both id and text of another is dropped too.
    """
    groups = copy_groups(docs, id_col, text_col)
    rows = refined(docs.select(F.struct("*").alias("row"), id_key(id_col).alias("doc"),
                               F.col(f"`{text_col}`").cast("string").alias("text"))).drop("text")
    # Texts without company get keys of their own, which match nothing and spread evenly.
    rows = rows.withColumn("digest", F.coalesce("digest", F.concat(F.lit("-"), F.col("doc").cast("string"))))
    joined = (rows.join(groups, "digest", "left").where("keep is null or keep = doc"))
    alone = joined.where("keep is null").select("row.*")
    # Only rows that repeat their own id can share a group here, so no window holds a large group of copies.
    kept = (joined.where("keep is not null")
            .withColumn("nth", F.row_number().over(Window.partitionBy("digest").orderBy("doc")))
            .where("nth = 1").select("row.*"))
    return alone.unionByName(kept) if len(set(docs.columns)) == len(docs.columns) else alone.union(kept)
