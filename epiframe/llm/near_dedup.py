"""Group near-duplicate documents by the probability Jaccard similarity of their shingles.

The similarity of two documents with shingle weights ``x`` and ``y`` is the sum
over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.  A
signature component keeps the shingle whose first arrival in a Poisson process
with the shingle's weight as rate comes earliest, so two components agree with
exactly that probability.  Documents that agree on a band of components are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.components import components
from epiframe.llm.hashing import U64, RangeHash, byte_hash, mix, text_slices, word_ranges
from epiframe.llm.tables import id_key, likely_among, written

WORDS = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 shares no band with a probability of 3 in a million.
BANDS, ROWS = 24, 4
#: Standard errors by which a pair's share of equal components may fall short of the threshold.
CONFIDENCE = 4.5
#: Documents on each side of one comparison of signatures, and partners tried for each in one pass.
BLOCK, NEAREST = 2048, 2
#: Documents and bytes of text on each side of one comparison of texts.
TEXT_BLOCK, TEXT_BYTES = 512, 8 << 20


def shingles(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, ...]:
    """Distinct shingles of each document: document, hash, count; and two hashes of its word sequence.

    A document with fewer words than a shingle has one shingle of all its words.
    """
    starts, ends, first = word_ranges(data, offsets)
    hashed = byte_hash(data)(starts, ends)
    lengths = np.diff(first)
    doc = np.repeat(np.arange(len(lengths)), np.maximum(lengths - words + 1, np.minimum(lengths, 1)))
    edges = np.searchsorted(doc, np.arange(len(lengths)))
    at = first[doc] + np.arange(len(doc)) - edges[doc]
    found = RangeHash(hashed)(at, np.minimum(at + words, first[doc + 1]))
    order = np.lexsort((found, doc))
    doc, found = doc[order], found[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (found[1:] != found[:-1])
    i = np.flatnonzero(new)
    whole = [RangeHash(hashed, seed)(first[:-1], first[1:]) for seed in (0, 1)]
    return doc[i], found[i], np.diff(np.append(i, len(doc))), *whole


def signatures(n_docs: int, doc: np.ndarray, found: np.ndarray, weight: np.ndarray, size: int) -> np.ndarray:
    """For each document and component the shingle that arrives first.

    Every shingle sends arrivals to random components at exponential
    distances and stops as soon as it is later than all components of its
    document have already been reached.
    """
    best = np.full(n_docs * size, np.inf)
    who = np.zeros(n_docs * size, dtype=U64)
    time = np.zeros(len(doc))
    arrival = 0
    while len(doc):
        arrival += 1
        random = mix(found + U64(arrival * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        time -= np.log(((random >> U64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / weight
        slot = doc * size + (mix(random) % U64(size)).astype(np.int64)
        np.minimum.at(best, slot, time)
        won = time == best[slot]
        who[slot[won]] = found[won]
        going = time < best.reshape(n_docs, size).max(axis=1)[doc]
        doc, found, weight, time = doc[going], found[going], weight[going], time[going]
    return who.reshape(n_docs, size)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two documents, each given as sorted shingles and counts."""
    _, ia, ib = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(ia):
        return 0.0
    x, y = a[1][ia].astype(float), b[1][ib].astype(float)
    # Of the sum over j, shingles with a larger x_j / y_j than x_i / y_i count by x, the others by y.
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    from_x = a[1].sum() - np.cumsum(x)
    from_y = b[1].sum() - y.sum() + np.cumsum(y)
    return float((1 / (from_x / x + from_y / y)).sum())


def _signed(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                doc, found, count, one, two = shingles(data, offsets, words)
                n = end - row
                signature = signatures(n, doc, found, count.astype(float), BANDS * ROWS).reshape(n, BANDS, ROWS)
                keys = np.zeros((n, BANDS), dtype=U64)
                for k in range(ROWS):
                    keys = mix(keys * U64(3) + signature[:, :, k])
                some = np.bincount(doc, minlength=n) > 0
                size = np.diff(offsets)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, n), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(some), pa.array(size),
                    pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel()),
                    # One byte of each component is enough to estimate how many agree.
                    pa.array([x.tobytes() for x in (signature.reshape(n, -1) >> U64(56)).astype(np.uint8)], pa.binary()),
                ], names=["doc", "one", "two", "some", "size", "keys", "code"])
    return run


def _each(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted shingles and counts of each text."""
    for row, end, data, offsets in text_slices(texts):
        doc, found, count, *_ = shingles(data, offsets, words)
        edges = np.searchsorted(doc, np.arange(end - row + 1))
        for a, b in zip(edges, edges[1:], strict=False):
            yield found[a:b], count[a:b]


def _verified(words: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [similarity(a, b) >= least - 1e-9
                    for a, b in zip(_each(batch.column(2), words), _each(batch.column(3), words), strict=True)]
            yield pa.RecordBatch.from_arrays(list(batch.columns[:2]), names=["a", "b"]).filter(pa.array(good, pa.bool_()))
    return run


def _enough(least: float) -> float:
    """Equal components from which on a pair may reach ``least``."""
    size = BANDS * ROWS
    return size * least - CONFIDENCE * (size * least * (1 - least)) ** 0.5


def _alike(least: float):
    """For each document of a bucket its likeliest partners in other groups, if they may reach ``least``.

    Pairs that agree on an earlier band were likely partners in that one's
    bucket and are left out.
    """
    size, enough = BANDS * ROWS, _enough(least)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        band, part, other = key[0].as_py(), key[2].as_py(), key[3].as_py()
        doc, group, half = (table[c].to_numpy() for c in ("doc", "group", "half"))
        code = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(-1, size)
        left = np.flatnonzero(half == part)
        right = left if part == other else np.flatnonzero(half == other)
        found = [np.zeros((2, 0), np.int64)]
        for at in range(0, len(left), 128):
            rows = left[at:at + 128]
            equal = (code[rows, None] == code[None, right]).sum(axis=2, dtype=np.int16)
            equal[(group[rows, None] == group[None, right]) | (equal < enough)] = 0
            best = np.argsort(-equal, axis=1, kind="stable")[:, :NEAREST]
            i, k = np.nonzero(np.take_along_axis(equal, best, axis=1))
            a, b = rows[i], right[best[i, k]]
            before = (code[a, :band * ROWS] == code[b, :band * ROWS]).reshape(len(a), band, ROWS).all(axis=2).any(axis=1)
            found.append(np.stack([doc[a[~before]], doc[b[~before]]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    return run


def _open(key: tuple, table: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all pairs of a block that may still join two groups, likeliest first.

    A pair has its turn in the first bucket that it shares, and the ends of a
    bucket have been compared with all of it.
    """
    band, part, other = key[0].as_py(), key[2].as_py(), key[3].as_py()
    group, half, end = (table[c].to_numpy() for c in ("group", "half", "end"))
    code = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
    keys = pc.list_flatten(table["keys"]).to_numpy().reshape(-1, BANDS)
    left, right = (np.flatnonzero((half == h) & ~end) for h in (part, other))
    found = [np.zeros((3, 0), np.int64)]
    for at in range(0, len(left), 128):
        rows = left[at:at + 128]
        equal = (code[rows, None] == code[None, right]).sum(axis=2, dtype=np.int16)
        still = (equal >= _enough(least)) & (group[rows, None] != group[None, right])
        if part == other:
            still &= rows[:, None] < right[None]
        for b in range(band):
            still &= keys[rows, None, b] != keys[None, right, b]
        i, k = np.nonzero(still)
        found.append(np.stack([rows[i], right[k], equal[i, k]]))
    a, b, equal = np.concatenate(found, axis=1)
    order = np.argsort(-equal, kind="stable")
    return a[order], b[order]


def _with_open_pairs(least: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        return table.take(pa.array(np.unique(np.concatenate(_open(key, table, least)))))
    return run


def _joining(words: int, least: float):
    """Links that join all groups of a block that any of its pairs joins."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        doc = table["doc"].to_numpy()
        group = np.unique(table["group"].to_numpy(), return_inverse=True)[1]
        texts = [x for chunk in table["text"].chunks for x in _each(chunk, words)]
        links = []
        a, b = _open(key, table, least)
        for at in range(0, len(a), 4096):
            i, k = a[at:at + 4096], b[at:at + 4096]
            apart = group[i] != group[k]
            for x, y in zip(i[apart].tolist(), k[apart].tolist(), strict=True):
                if group[x] != group[y] and similarity(texts[x], texts[y]) >= least - 1e-9:
                    links.append((x, y))
                    group[group == group[y]] = group[x]
        x, y = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": doc[x], "b": doc[y]})
    return run


def _bucket_rows(crowded: DataFrame, grouped: DataFrame) -> DataFrame:
    # Groups are joined to documents before these are dealt to their buckets.
    return crowded.join(grouped, "doc").select("doc", "one", "two", "size", "group", "moved", F.inline("buckets"))


def _blocks(rows: DataFrame, mixed: DataFrame, codes: DataFrame, *more: str) -> DataFrame:
    """The documents of the ``mixed`` buckets, each bucket cut into ``halves`` and every two of these put together."""
    return (rows.join(mixed, ["band", "key"]).join(codes, ["one", "two"])
            .withColumn("half", F.pmod(F.hash("doc"), "halves"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("halves") - 1)))
            .select("band", "key", F.least("half", "with").alias("part"), F.greatest("half", "with").alias("other"),
                    "half", "doc", "group", "code", *more))


def _apart(crowded: DataFrame, codes: DataFrame, grouped: DataFrame, least: float) -> DataFrame:
    """The likeliest pairs ``a, b`` that share a bucket but no group yet."""
    rows = _bucket_rows(crowded, grouped)
    # A bucket whose groups are as before has had its likeliest pairs compared already.
    mixed = (rows.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"),
                                             F.max("moved").alias("moved"))
             .where("low < high and moved").select("band", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("halves")))
    return (_blocks(rows, mixed, codes.drop("keys"))
            .groupBy("band", "key", "part", "other").applyInArrow(_alike(least), "a long, b long").distinct())


def _rest(crowded: DataFrame, codes: DataFrame, grouped: DataFrame, texts: DataFrame, words: int, least: float) -> DataFrame:
    """Links ``a, b`` after which no pair that shares a bucket and may reach ``least`` joins two groups.

    The pairs are compared where their texts lie together, so that none of
    them becomes a row, and only if no link of the same block joins them.
    """
    rows = _bucket_rows(crowded, grouped)
    halves = F.ceil(F.greatest(F.count("*") / TEXT_BLOCK, F.sum("size") / TEXT_BYTES)).cast("int")
    mixed = (rows.groupBy("band", "key").agg(halves.alias("halves"), F.min("group").alias("low"), F.max("group").alias("high"),
                                             F.min("doc").alias("first"), F.max("doc").alias("last"))
             .where("low < high").select("band", "key", "halves", "first", "last"))
    dealt = _blocks(rows, mixed, codes, "keys", F.expr("doc in (first, last)").alias("end"))
    # Only documents with a pair to compare take their texts along.
    still = written(dealt.groupBy("band", "key", "part", "other").applyInArrow(_with_open_pairs(least), dealt.schema), "near-open")
    return (still.join(likely_among(texts, still, "doc").hint("merge"), "doc")
            .groupBy("band", "key", "part", "other").applyInArrow(_joining(words, least), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    least: float = SIMILARITY) -> DataFrame:
    """``doc, class_doc`` for every different id: the smallest id of its group of near duplicates.

    Groups are connected by pairs of documents with a similarity of at least
    ``least`` on shingles of ``words`` words.  Documents with equal words are
    grouped first and compared with others once.  Ids are keys (see
    ``tables.id_key``).  Texts without words, null ones included, are alone.

    Each document of a bucket is first compared with the bucket's two ends,
    which connects most groups at the cost of two pairs per document.  Where a
    bucket still holds several groups, signatures find each document's likeliest
    partners in the other ones, pass after pass until none joins two groups.
    Most groups are whole by then, so few pairs are left between them.  Those
    whose signatures do not rule them out are all compared at last.
    """
    texts = docs.select(id_key(id_col).alias("doc"), F.col(f"`{text_col}`").cast("string").alias("text"))
    signed = written(texts.mapInArrow(_signed(words), "doc long, one long, two long, some boolean, size long, keys array<long>, code binary"),
                     "near-signatures")
    # One document stands for all with the same words.
    different = written(signed.where("some").groupBy("one", "two").agg(F.min_by(F.struct("doc", "size", "keys", "code"), "doc").alias("row"))
                        .select("one", "two", "row.*"), "near-different")
    copies = (signed.where("some").select(F.col("doc").alias("a"), "one", "two")
              .join(different.select("one", "two", F.col("doc").alias("b")), ["one", "two"]).select("a", "b"))
    banded = different.select("doc", "one", "two", "size", F.posexplode("keys").alias("band", "key"))
    ends = (banded.groupBy("band", "key").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("n"))
            .where("n > 1"))
    shared = written(banded.join(ends, ["band", "key"]), "near-buckets")
    pairs = written(shared.select("doc", F.explode(F.array("low", "high")).alias("end")).where("doc != end")
                    .select(F.least("doc", "end").alias("a"), F.greatest("doc", "end").alias("b")).distinct(), "near-pairs")
    # In a bucket of up to three documents, every pair has met an end.
    crowded = written(shared.where("n > 3").groupBy("doc", "one", "two", "size")
                      .agg(F.collect_list(F.struct("band", "key")).alias("buckets")), "near-crowded")

    def linked(pairs: DataFrame) -> DataFrame:
        # An id that is repeated with another text is compared by each of its texts.  Only texts of the
        # pairs are dealt out, and merge joins let Spark split a document with very many partners.
        needed = likely_among(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc")), "doc")

        def of(end: str) -> DataFrame:
            return needed.select(F.col("doc").alias(end), F.col("text").alias(f"text_{end}")).hint("merge")

        return (pairs.join(of("b"), "b").join(of("a"), "a")
                .select("a", "b", "text_a", "text_b").mapInArrow(_verified(words, least), "a long, b long"))

    found = components(linked(pairs).unionByName(copies))
    grouped = written(signed.select("doc").distinct().join(found.withColumnRenamed("node", "doc"), "doc", "left")
                      .select("doc", F.coalesce("component", "doc").alias("group"), F.lit(True).alias("moved")), "near-groups")
    codes = different.select("one", "two", "keys", "code")

    def joined_by(links: DataFrame) -> DataFrame:
        # Only whole groups are joined from here on, so the graph is as small as the number of new links.
        group_of = grouped.select("doc", "group")
        joined = components(links.join(group_of.toDF("a", "group_a"), "a").join(group_of.toDF("b", "group_b"), "b")
                            .select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
        return written(group_of.join(joined.withColumnRenamed("node", "group"), "group", "left")
                       .select("doc", F.coalesce("component", "group").alias("group"),
                               F.coalesce(F.col("component") != F.col("group"), F.lit(False)).alias("moved")), "near-groups")

    while True:
        more = written(_apart(crowded, codes, grouped, least).join(pairs, ["a", "b"], "left_anti"), "near-pairs")
        links = written(linked(more), "near-links")
        if links.isEmpty():
            break
        grouped = joined_by(links)
        pairs = pairs.unionByName(more)
    links = written(_rest(crowded, codes, grouped, texts, words, least), "near-links")
    if not links.isEmpty():
        grouped = joined_by(links)
    return grouped.select("doc", F.col("group").alias("class_doc"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they are.

    A document is an id with its text, so rows without an id and different
    texts under one id are documents of their own; of a fully repeated one, one
    row stays.  Which document of a group stays is fixed by a hash of both.
    """
    doc = F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    classes = near_duplicates(docs.select(doc.alias("doc"), F.col(f"`{text_col}`").alias("text")), "doc", "text", **options)
    stays = classes.where("doc = class_doc").select("doc")
    nth = F.row_number().over(Window.partitionBy("doc").orderBy(F.lit(0)))
    return (docs.select(F.struct("*").alias("row"), doc.alias("doc")).join(stays.hint("shuffle_hash"), "doc", "left_semi")
            .withColumn("nth", nth).where("nth = 1").select("row.*"))
