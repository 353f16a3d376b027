"""Nearest neighbours by inner product, found through randomly rotated one-bit codes.

Every vector is rotated at random and stored as the signs of its components,
packed into bits, with two correction scalars: its length, and the product of
the unit vector and its own code.  The signs and a rotated query give an
unbiased estimate of the inner product with a known error.  Only vectors whose
estimate may still reach the query's current list are scored in full.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.tables import id_key, written

#: Half width of the confidence interval in standard errors.
CONFIDENCE = 3.0
#: Least number of signs in a code; more of them make the estimates of short vectors closer.
BITS = 256
#: Vectors and queries that one task compares; larger tables get larger tiles up to the second figure.
TILE = (8192, 131_072)
QUERY_TILE = (4096, 32_768)
#: Codes and queries compared in one array operation.
STRIP, QUERY_STRIP = 2048, 256


def rotation(dims: int) -> np.ndarray:
    """A random orthogonal matrix of ``dims`` rows, the same in every task."""
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]


def rotated(x: np.ndarray) -> np.ndarray:
    """``x`` in a random basis, after filling it up with zeros to the length of its code."""
    bits = max(BITS, -(-x.shape[1] // 8) * 8)
    return x @ rotation(bits)[:x.shape[1]]


def encoded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(packed signs, length, product of unit vector and code)`` of the rows of ``x``."""
    turned = rotated(x)
    length = np.linalg.norm(x, axis=1)
    own = np.abs(turned).sum(axis=1) / length / math.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), length, own


def estimates(signs: np.ndarray, length: np.ndarray, own: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of rotated ``queries`` with vectors of unpacked ``signs``, and their standard errors."""
    bits = signs.shape[1]
    guess = queries.astype(np.float32) @ signs.T
    guess *= (length / own / math.sqrt(bits)).astype(np.float32)
    spread = length * np.sqrt(np.maximum(1 - own ** 2, 0)) / own / math.sqrt(max(bits - 1, 1))
    return guess, np.multiply.outer(np.linalg.norm(queries, axis=1).astype(np.float32), spread.astype(np.float32))


def nearest(codes: np.ndarray, length: np.ndarray, own: np.ndarray, x: np.ndarray, ids: np.ndarray,
            queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query row, vector row, score)`` of the ``k`` best vectors found for each query, itself left out."""
    turned = rotated(queries)
    who, what, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    least = np.full(len(queries), -np.inf)
    for at in range(0, len(x), STRIP):
        strip = slice(at, at + STRIP)
        signs = np.unpackbits(codes[strip], axis=1).astype(np.float32) * 2 - 1
        picked = []
        for q in range(0, len(queries), QUERY_STRIP):
            part = slice(q, q + QUERY_STRIP)
            guess, error = estimates(signs, length[strip], own[strip], turned[part])
            if at == 0 and guess.shape[1] > k + 1:
                # The best estimates, scored in full, give each query a first bound; one of them may be the query itself.
                top = np.argpartition(-guess, k, axis=1)[:, :k + 1]
                full = np.einsum("qd,qkd->qk", queries[part], x[top])
                least[part] = np.sort(np.where(ids[top] == query_ids[part, None], -np.inf, full), axis=1)[:, 1]
            guess += CONFIDENCE * error
            rows, columns = np.divmod(np.flatnonzero(guess >= least[part, None].astype(np.float32)), guess.shape[1])
            picked.append((rows + q, columns + at))
        rows, columns = (np.concatenate(c) for c in zip(*picked, strict=True))
        other = ids[columns] != query_ids[rows]
        rows, columns = rows[other], columns[other]
        full = np.empty(len(rows))
        for cut in range(0, len(rows), 100_000):
            cut = slice(cut, cut + 100_000)
            full[cut] = np.einsum("ij,ij->i", queries[rows[cut]], x[columns[cut]])
        may = full >= least[rows]
        who, what, score = (np.concatenate(c) for c in ((who, rows[may]), (what, columns[may]), (score, full[may])))
        order = np.lexsort((ids[what], -score, who))
        who, what, score = who[order], what[order], score[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        last = place == k - 1
        least[who[last]] = score[last]
        kept = place < k
        who, what, score = who[kept], what[kept], score[kept]
    return who, what, score


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(1)
        sizes = vectors.value_lengths().to_numpy()
        for dims in np.unique(sizes):
            rows = pa.array(np.flatnonzero(sizes == dims))
            own_rows = vectors.take(rows)
            code, length, own = encoded(own_rows.flatten().to_numpy().astype(float).reshape(len(rows), dims))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), own_rows, pa.array([c.tobytes() for c in code], pa.binary()), pa.array(length), pa.array(own)],
                names=["vec", "embedding", "code", "length", "own"])


def _matrix(table: pa.Table) -> np.ndarray:
    return table["embedding"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(table), -1)


def _searched(k: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        queries, vectors = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        if not len(queries) or not len(vectors):
            return pa.table({"query": pa.array([], pa.int64()), "vec": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        codes = np.frombuffer(b"".join(vectors["code"].to_pylist()), np.uint8).reshape(len(vectors), -1)
        ids, query_ids = vectors["vec"].to_numpy(), queries["vec"].to_numpy()
        who, what, score = nearest(codes, vectors["length"].to_numpy(), vectors["own"].to_numpy(), _matrix(vectors), ids,
                                   _matrix(queries), query_ids, k)
        return pa.table({"query": query_ids[who], "vec": ids[what], "score": score})
    return run


def _tile(rows: int, bounds: tuple[int, int], spread: int) -> int:
    return min(max(rows // spread, bounds[0]), bounds[1])


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query, rank, vec, score``: the ``k`` rows with the largest inner product for every query row.

    ``is_query`` is an SQL condition on the id, named ``vec``.  All rows are
    candidates but those with the query's own id; a query with fewer candidates
    gets all of them.  Scores are computed from the vectors themselves in
    double precision, and equal scores go to the smaller id.  Vectors that are
    null, empty, zero or hold null or non-finite components take no part, and
    vectors of different lengths do not meet.  Repeated rows count each; an
    empty table gives no rows; other columns are not read.

    Queries and vectors are dealt to tiles, and each pair of tiles is searched
    by itself, so a task holds at most one tile of each.  A neighbour is missed
    only if its estimate lies more than ``CONFIDENCE`` standard errors too low.
    """
    vector = F.col("embedding")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = (vectors.select(id_key(id_col).alias("vec"), F.col(f"`{vector_col}`").alias("embedding"))
              .where((F.size(vector) > 0) & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda v: v != 0)))
    item = usable.schema["embedding"].dataType.simpleString()
    coded = written(usable.mapInArrow(_coded, f"vec long, embedding {item}, code binary, length double, own double")
                    .withColumn("dims", F.size("embedding")), "vector-codes")
    n, n_queries = coded.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    tiles = max(1, math.ceil(n / _tile(n, TILE, 32)))
    query_tiles = max(1, math.ceil(n_queries / _tile(n_queries, QUERY_TILE, 8)))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int, asks: bool) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec", "length"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).withColumn("asks", F.lit(asks)))

    asked = dealt(coded.where(is_query).withColumn("code", F.lit(None).cast("binary")), "query_tile", query_tiles, "tile", tiles, True)
    met = dealt(coded, "tile", tiles, "query_tile", query_tiles, False).unionByName(asked)
    found = (met.groupBy("dims", "tile", "query_tile").applyInArrow(_searched(k), "query long, vec long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "rank", "vec", "score")
