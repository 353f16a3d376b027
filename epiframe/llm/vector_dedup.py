"""Link vectors of one label whose cosine reaches a bound, by rotated binary codes.

Vectors are rotated at random and reduced to the signs of their components.
Groups of signs choose which vectors meet; there, the code of one vector and
the rotated other one give an unbiased estimate of their cosine, corrected by
the stored product of the vector and its own code.  Where the estimate's
confidence bound reaches the threshold, the cosine is computed in full.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.components import components
from epiframe.llm.tables import id_key, written

#: Vectors that meet at most in one comparison of two blocks.
BLOCK = 2048
#: Half width of the confidence interval in standard errors.
CONFIDENCE = 5.5
#: Chance that a pair just at the threshold meets nowhere.
MISS = 1e-6


def rotation(dims: int, number: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    return np.linalg.qr(np.random.default_rng((dims, number)).normal(size=(dims, dims)))[0]


def table_plan(rows_per_label: float, least: float) -> tuple[int, int]:
    """Signs per group, and groups needed to miss a pair at the threshold with a chance of ``MISS``."""
    bits = min(24, max(2, round(math.log2(max(rows_per_label, 1) / 128)))) if rows_per_label > 256 else 1
    agree = (1 - math.acos(least) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log(1 - agree))


def _groups(bits: int, tables: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(1)
            sizes = vectors.value_lengths().to_numpy()
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                x = vectors.take(pa.array(rows)).flatten().to_numpy().astype(float).reshape(len(rows), dims)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                need = bits * tables
                signs = np.concatenate([x @ rotation(dims, k + 1) > 0 for k in range(-(-need // dims))], axis=1)[:, :need]
                codes = signs.reshape(len(rows), tables, bits) @ (1 << np.arange(bits))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)),
                    pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), codes.ravel().astype(np.int32)),
                ], names=["content", "codes"])
    return run


def close_pairs(x: np.ndarray, y: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs with a cosine of at least ``least``; with ``same``, each pair once."""
    dims = x.shape[1]
    turn = rotation(dims, 0)
    unit_x, unit_y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    turned = (unit_x @ turn).astype(np.float32)
    code = np.where(turned > 0, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(dims))
    own = np.einsum("ij,ij->i", code, turned)
    estimate = (code / own[:, None]) @ (unit_y @ turn).astype(np.float32).T
    error = np.sqrt(np.maximum(1 - own ** 2, 0)) / own / math.sqrt(max(dims - 1, 1))
    i, j = np.nonzero(estimate >= (least - 1e-3 - CONFIDENCE * error)[:, None])
    if same:
        i, j = i[i < j], j[i < j]
    good = np.zeros(len(i), dtype=bool)
    for at in range(0, len(i), 100_000):
        a, b = i[at:at + 100_000], j[at:at + 100_000]
        good[at:at + 100_000] = np.einsum("ij,ij->i", unit_x[a], unit_y[b]) >= least
    return i[good], j[good]


def _linked(least: float) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        number, part, other = (key[k].as_py() for k in (1, 3, 4))
        vec, copies, half = (table[c].to_numpy() for c in ("vec", "copies", "half"))
        n = len(vec)
        codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(n, -1)
        x = table["embedding"].combine_chunks().flatten().to_numpy().astype(float).reshape(n, -1)
        left = np.flatnonzero(half == part)
        right = left if part == other else np.flatnonzero(half == other)
        i, j = close_pairs(x[left], x[right], least, part == other)
        i, j = left[i], right[j]
        # A pair counts in the first group of signs it shares.
        fresh = ~(codes[i, :number] == codes[j, :number]).any(axis=1)
        i, j = i[fresh], j[fresh]
        links = np.bincount(i, copies[j], minlength=n) + np.bincount(j, copies[i], minlength=n)
        # One link to the smallest vector reached is enough to connect what is connected here.
        least_vec = np.arange(n)[np.argsort(np.argsort(vec))]
        while len(i):
            low = np.minimum(least_vec[i], least_vec[j])
            before = least_vec.copy()
            np.minimum.at(least_vec, i, low)
            np.minimum.at(least_vec, j, low)
            if (before == least_vec).all():
                break
        hit = np.flatnonzero(links)
        return pa.table({"vec": vec[hit], "other": np.sort(vec)[least_vec[hit]], "links": links[hit].astype(np.int64)})
    return run


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   least: float = 0.93) -> DataFrame:
    """``vec, n_links, component`` for every row of ``vectors``.

    Two vectors are linked if their labels are equal and their cosine, in
    double precision, is at least ``least``.  ``n_links`` counts a vector's
    links and ``component`` is the smallest id it reaches through links, itself
    included.  Nothing links with a null label, with vectors of another length,
    or with vectors that are null, empty, zero or hold null or non-finite
    components.  Equal vectors are compared with others once.  Rows that
    repeat an id count as vectors of their own but share one result.  An empty
    table gives no rows, and other columns are not read.
    """
    rows = vectors.select(id_key(id_col).alias("vec"), F.col(f"`{label_col}`").alias("label"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & (F.size("embedding") > 0) & F.coalesce(finite, F.lit(False))
                        & F.exists("embedding", lambda v: v != 0))
    distinct = written(usable.groupBy("label", "embedding").agg(F.min("vec").alias("vec"), F.count("*").alias("copies"))
                       # Equal ids in different vectors: the pair of id and vector stays distinct through its hash.
                       .withColumn("content", F.xxhash64("label", "embedding")), "vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = table_plan(largest, least)
    coded = distinct.select("content", "embedding").mapInArrow(_groups(bits, tables), "content long, codes array<int>")
    met = (distinct.join(coded.dropDuplicates(["content"]), "content")
           .select("*", F.size("embedding").alias("dims"), F.posexplode("codes").alias("number", "code")))
    group = ["label", "number", "code", "dims"]
    crowded = (met.groupBy(*group).count().where(F.col("count") > BLOCK)
               .select(*group, F.ceil(F.col("count") / BLOCK).cast("int").alias("halves")))
    # A crowded group is dealt to blocks, and each pair of blocks is compared by itself.
    halves = F.coalesce("halves", F.lit(1))
    dealt = (met.join(crowded, group, "left").withColumn("half", F.pmod(F.hash("vec"), halves))
             .withColumn("with", F.explode(F.sequence(F.lit(0), halves - 1)))
             .select(F.concat_ws(":", "label", "dims").alias("kind"), "number", "code", F.least("half", "with").alias("part"),
                     F.greatest("half", "with").alias("other"), "half", "vec", "copies", "codes", "embedding"))
    found = written(dealt.groupBy("kind", "number", "code", "part", "other")
                    .applyInArrow(_linked(least), "vec long, other long, links long"), "vector-links")
    counts = found.groupBy("vec").agg(F.sum("links").alias("links"))
    grouped = components(found.select(F.col("vec").alias("a"), F.col("other").alias("b")))
    known = (distinct.join(counts, "vec", "left").join(grouped.withColumnRenamed("node", "vec"), "vec", "left")
             .select("content", F.col("vec").alias("first"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     "component"))
    return (rows.withColumn("content", F.when(F.col("label").isNotNull() & F.col("embedding").isNotNull(),
                                              F.xxhash64("label", "embedding")))
            .join(known, "content", "left")
            .select("vec", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "first", "vec").alias("component")))
