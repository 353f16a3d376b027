"""Mix sources to target weights: temperature, repetition limit, budgeted blocks.

A source's weight is its share of all tokens to the power ``exponent``: 1 keeps
the natural shares, 0 makes all sources equal.  The exponent is found by
bisection.  Each source is then read as repeated passes over one random
permutation of its documents, up to its part of the token budget, and spread
evenly over blocks, so that every block of the mixture has the target weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.tables import from_key, id_key, written

BLOCK_TOKENS = 1 << 20
#: Levels of the bisection that one pass over the sources decides.
LEVELS = 5


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"\S+")).cast("long")


def _bisect(sources: DataFrame, budget: float | None, max_repeats: float, entropy: float | None) -> tuple[float, float]:
    """The smallest exponent within the limit, or the one of the given entropy; and the budget."""
    total, largest, smallest = sources.where("have > 0").agg(F.sum("have"), F.max("have"), F.min("have")).first()
    if not total:
        return 1.0, 0.0

    def measures(exponents: list[float]) -> list[tuple[float, float]]:
        """Entropy, and repeats of the source that is repeated most, for each exponent."""
        scaled = [F.pow(F.col("have") / F.lit(float(largest)), F.lit(a)) for a in exponents]
        sums = sources.where("have > 0").agg(
            *[F.sum(s) for s in scaled], *[F.sum(s * F.log(s)) for s in scaled]).first()
        out = []
        for i, a in enumerate(exponents):
            z, weighted = sums[i], sums[i + len(exponents)]
            # The largest source is repeated least; without a budget it is read once.
            spent = budget if budget is not None else largest * z
            out.append((math.log(z) - weighted / z, spent * (smallest / largest) ** a / z / smallest))
        return out

    low, high = 0.0, 1.0
    for _ in range(6):
        cuts = 1 << LEVELS
        grid = [low + (high - low) * i / cuts for i in range(1, cuts)]
        found = measures(grid)
        a, b = 0, cuts
        while b - a > 1:
            mid = (a + b) // 2
            mixed_enough, repeats = found[mid - 1]
            flat = mixed_enough > entropy if entropy is not None else repeats > max_repeats
            a, b = (mid, b) if flat else (a, mid)
        low, high = low + (high - low) * a / cuts, low + (high - low) * b / cuts
    (_, repeats), = measures([high])
    if entropy is None and repeats > max_repeats * (1 + 1e-6):
        raise ValueError(f"the budget repeats a source {repeats:.2f} times even at its natural share")
    z = sources.where("have > 0").agg(F.sum(F.pow(F.col("have") / F.lit(float(largest)), F.lit(high)))).first()[0]
    return high, float(budget if budget is not None else largest * z)


def draw(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
         budget_tokens: float | None = None, max_repeats: float = 2.0, target_entropy: float | None = None,
         block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """Draw documents so that sources take their tempered weights of the token budget.

    The exponent is the smallest at which no source is repeated more than
    ``max_repeats`` times, or, if ``target_entropy`` (in nats) is given, the one
    at which the weights have that entropy.  Without ``budget_tokens`` the
    budget is the smallest that uses every document at least once.

    Returns one row per drawn copy: ``id_col, source_col, n_tokens, epoch,
    block, place``.  Tokens are counted as words.  Read the blocks in order,
    and by ``place`` inside a block.  A source exceeds its part by less than
    one document.  A null source is a source of its own; a source without
    tokens is read once; rows that repeat an id count as one document.
    """
    rows = docs.select(id_key(id_col).alias("doc"), F.col(f"`{source_col}`").cast("string").alias("source"),
                       word_count(F.col(f"`{text_col}`")).alias("tokens"))
    rows = (rows.groupBy("doc").agg(F.max_by("source", F.struct("tokens", "source")).alias("source"),
                                    F.max("tokens").alias("tokens"))
            .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
            .withColumn("shuffled", F.xxhash64(F.lit(seed), "doc")))
    rows = written(rows, "mixing-documents")
    sources = written(rows.groupBy("key").agg(F.sum("tokens").alias("have")), "mixing-sources")
    exponent, budget = _bisect(sources, budget_tokens, max_repeats, target_entropy)
    z = sources.where("have > 0").agg(F.sum(F.pow(F.col("have").cast("double"), F.lit(exponent)))).first()[0] or 1.0
    quota = F.when(F.col("have") > 0, budget * F.pow(F.col("have").cast("double"), F.lit(exponent)) / z)
    sources = (sources.withColumn("quota", F.coalesce(quota, F.lit(0.0)))
               .withColumn("parts", F.ceil((F.col("have") + 1) / F.lit(block_tokens))))
    # A source's permutation is cut into parts of bounded size; only their sums are added up across it.
    placed = (rows.join(sources, "key").withColumn("part", F.pmod("shuffled", "parts")))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("key", "part").agg(F.sum("tokens").alias("size"))
             .select("key", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset")))
    inside = (Window.partitionBy("key", "part").orderBy("shuffled", "doc")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (placed.withColumn("skipped", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
              .join(parts, ["key", "part"])
              .withColumn("at", F.col("offset") + F.col("skipped")))
    # Rounding must not cost the last document of a pass that the quota just completes.
    copies = F.when(F.col("have") > 0, F.ceil((F.col("quota") - F.col("at")) / F.col("have") - 1e-9)).otherwise(1)
    if budget_tokens is None:
        # Documents without words may stand where the quota ends.
        copies = F.greatest(copies, F.lit(1))
    blocks = max(1, math.ceil(budget / block_tokens))
    return (placed.withColumn("copies", copies.cast("int")).where("copies > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
            .withColumn("reached", F.when(F.col("quota") > 0, (F.col("epoch") * F.col("have") + F.col("at")) / F.col("quota"))
                        .otherwise(F.pmod("shuffled", F.lit(1000)) / 1000))
            .select(from_key("doc").alias(id_col), F.col("source").alias(source_col),
                    F.col("tokens").alias("n_tokens"), "epoch",
                    F.least(F.floor(F.col("reached") * blocks), F.lit(blocks - 1)).cast("long").alias("block"),
                    F.xxhash64(F.lit(seed + 1), "doc", "epoch").alias("place")))


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        **options) -> DataFrame:
    """``docs`` with each row as often as ``draw`` takes its document; columns stay as they are."""
    copies = (draw(docs, id_col, source_col, text_col, **options)
              .groupBy(id_key(id_col).alias("drawn")).agg(F.count("*").cast("int").alias("copies")))
    return (docs.select(F.struct("*").alias("row"), id_key(id_col).alias("doc"))
            .join(copies.hint("shuffle_hash"), F.col("doc") == F.col("drawn"))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
