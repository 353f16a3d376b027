"""Pairs of texts within a small edit distance, without comparing every two of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pieces(text: Column, count: int) -> Column:
    """``text`` cut into ``count`` pieces of nearly equal length: structs of ``piece`` number, ``start`` and ``part``."""
    n = F.length(text)

    def cut(i: Column) -> Column:
        return F.floor(n * i / count).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda i: F.struct(
        i.alias("piece"), cut(i).alias("start"), F.substring(text, cut(i) + 1, cut(i + 1) - cut(i)).alias("part")))


def possible_pieces(texts: DataFrame, most: int) -> DataFrame:
    """Each text under all its parts that could be a whole piece of a text as long or up to ``most`` characters longer.

    If a text is cut into ``most + 1`` pieces and has at most ``most`` edits,
    some piece stays whole with exactly as many edits before it as there are
    pieces before it.  These edits bound how far the piece moves, and so do the
    edits left for what follows it.
    """
    n, length, piece = F.length("text"), F.col("length"), F.col("piece")
    start, end = F.floor(length * piece / (most + 1)).cast("int"), F.floor(length * (piece + 1) / (most + 1)).cast("int")
    moved = F.sequence(F.greatest(-piece, n - length - most + piece), F.least(piece, n - length + most - piece))
    shifted = F.transform(moved, lambda by: F.substring(F.col("text"), start + by + 1, end - start))
    return (texts.withColumn("length", F.explode(F.sequence(n, n + most)))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(most))))
            .withColumn("part", F.explode(F.array_distinct(shifted))).where(F.length("part") == end - start))


def similar_pairs(rows: DataFrame, group: list[str], label: str, text: str, most: int = 2) -> DataFrame:
    """``group, a, b, distance`` for labels of one group whose texts differ by at most ``most`` edits.

    An edit inserts, deletes or replaces a character.  ``a`` is less than ``b``,
    each pair comes once, and null is a group like any other.

    Each text is entered under its pieces, looked up under its parts that could
    be such a piece of another text, and compared only where both meet.
    """
    texts = rows.select(*group, F.col(label).alias("label"), F.col(text).alias("text")).distinct()
    key = [F.struct(*group).alias("group"), F.col("label"), F.col("text")]
    entered = (texts.select(*key, F.explode(_pieces(F.col("text"), most + 1)).alias("p"))
               .select("group", F.length("text").alias("length"), "p.piece", "p.part", F.col("label").alias("a"), F.col("text").alias("text_a")))
    looked_up = possible_pieces(texts.select(*key), most).withColumnsRenamed({"label": "b", "text": "text_b"})
    distance = F.levenshtein("text_a", "text_b", most)
    return (entered.join(looked_up, ["group", "length", "piece", "part"]).where("a != b").select("group", "a", "text_a", "b", "text_b")
            .select("group", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), distance.alias("distance"))
            .where("distance >= 0").distinct().select("group.*", "a", "b", "distance"))
