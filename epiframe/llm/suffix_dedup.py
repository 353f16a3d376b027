"""Remove long byte strings that stand in several places, by induced suffix sorting.

Each window of bytes is represented by an anchor inside it (``contexts``).
Where contexts of one anchor differ, their suffixes are sorted: Spark's
external sort, which merges runs on disk, orders the suffixes that begin at
the anchors, and every longer suffix gets its place and its common prefix with
its neighbour from the suffix one byte shorter.  A window repeats where that
common prefix covers it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm import contexts
from epiframe.llm.hashing import U64, byte_hash, text_slices
from epiframe.llm.tables import from_key, id_key, written

#: Bytes of an anchor, as a share of the window.
ANCHOR_SHARE = 6
#: Contexts that are sorted together.  Anchors with more of them are compared window by window.
SORTED = 20_000
SLICE_BYTES = 1 << 20


def anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor position of every window, and the hashes of all possible anchors.

    A window's anchor is the substring of ``window // ANCHOR_SHARE`` bytes with
    the smallest hash in it, the first of equals.
    """
    length = max(1, window // ANCHOR_SHARE)
    hashes = byte_hash(data).every(length)
    bits = max(24, len(data).bit_length())
    low = (mix_high(hashes, bits)) | np.arange(len(hashes), dtype=U64)
    width, full = 1, window - length + 1
    while 2 * width <= full:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < full:
        low = np.minimum(low[:width - full], low[full - width:])
    return (low & U64((1 << bits) - 1)).astype(np.int64), hashes


def mix_high(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes >> U64(bits) << U64(bits)


def _contexts(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for row, end_row, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                if len(data) < window:
                    continue
                anchor, hashes = anchors(data, window)
                inside = np.ones(len(data) + 1, dtype=bool)
                for low, high in zip(offsets, offsets[1:], strict=False):
                    inside[max(low, high - window + 1):high] = False
                at = np.flatnonzero(inside[:len(anchor)])
                if not len(at):
                    continue
                i, j = contexts.runs(at, anchor[at])
                first, last = at[i], at[j]
                doc = np.searchsorted(offsets, first, "right") - 1
                parts.append((hashes[anchor[first]], byte_hash(data, 1)(first, last + window), docs[row:end_row][doc],
                              first - offsets[doc], last - first + 1))
                held += len(i)
                if held >= contexts.BLOCK:
                    yield contexts.settle(parts, False)
                    parts, held = [], 0
        if parts:
            yield contexts.settle(parts, False)
    return run


def _suffixes(window: int):
    """For each open context the bytes before its anchor, backwards, and those from the anchor on."""
    length = max(1, window // ANCHOR_SHARE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, marks = batch.column(0).to_numpy(), batch.column(2)
            edges = marks.offsets.to_numpy()
            key, start, n = (marks.values.field(k).to_numpy() for k in range(3))
            for row, end_row, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                if len(data) < window:
                    continue
                hashes = byte_hash(data).every(length).view(np.int64)
                out = []
                for r in range(row, end_row):
                    for k in range(edges[r], edges[r + 1]):
                        low = offsets[r - row] + start[k]
                        high = low + n[k] - 1 + window
                        if high > offsets[r - row + 1]:
                            continue
                        # The anchor lies in all windows of the context.
                        found = np.flatnonzero(hashes[low + n[k] - 1:low + window - length + 1] == key[k])
                        if len(found):
                            at = low + n[k] - 1 + found[0]
                            out.append((key[k], data[at:high].tobytes(), data[low:at][::-1].tobytes(), docs[r], start[k], n[k]))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                            pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int32()), strict=True)],
                        names=["key", "suffix", "before", "doc", "start", "n"])
    return run


def _padded(values: list[bytes], width: int) -> np.ndarray:
    """Byte strings as rows of 16-bit numbers; -1 follows the end."""
    out = np.full((len(values), width), -1, dtype=np.int16)
    for row, value in zip(out, values, strict=True):
        row[:len(value)] = np.frombuffer(value, np.uint8)
    return out


def _range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Smallest of ``values[low:high]`` for each pair of bounds, ``low < high``."""
    tables = [values]
    while 2 ** len(tables) <= len(values):
        step = 2 ** (len(tables) - 1)
        tables.append(np.minimum(tables[-1][:-step], tables[-1][step:]))
    level = np.frexp(high - low)[1] - 1
    out = np.empty(len(low), dtype=values.dtype)
    for k in np.unique(level):
        rows = level == k
        out[rows] = np.minimum(tables[k][low[rows]], tables[k][high[rows] - 2 ** int(k)])
    return out


def repeated_windows(key: np.ndarray, suffix: list[bytes], before: list[bytes], window: int) -> np.ndarray:
    """Whether the window that begins ``t`` bytes before each anchor repeats; one column per ``t``.

    The rows come sorted by key and suffix.  ``order`` lists the suffixes that
    begin ``t`` bytes before the anchors in sorted order, and ``common[i]`` is
    the common prefix of the ``i``-th with the one before it.
    """
    left = np.array([len(b) for b in before])
    back = _padded(before, int(left.max(initial=0)) + 1)
    text = _padded(suffix, max(map(len, suffix)) + 1)
    group = np.append(0, np.cumsum(key[1:] != key[:-1]))
    order = np.arange(len(key))
    common = np.zeros(len(key), dtype=np.int32)
    for at in range(1, len(key), 4096):
        rows = slice(at, min(at + 4096, len(key)))
        unlike = (text[rows] != text[at - 1:rows.stop - 1]) | (text[rows] < 0)
        common[rows] = np.where(group[rows] == group[at - 1:rows.stop - 1], unlike.argmax(axis=1), 0)
    repeated = np.zeros((len(key), back.shape[1]), dtype=bool)
    for t in range(back.shape[1]):
        if t:
            # Induce the order of the longer suffixes: by their first byte, then as before.
            going = np.flatnonzero(left[order] >= t)
            if len(going) < 2:
                break
            rank = group[order[going]] * 256 + back[order[going], t - 1]
            sort = np.argsort(rank, kind="stable")
            going, rank = going[sort], rank[sort]
            longer = np.zeros(len(going), dtype=np.int32)
            same = np.flatnonzero(rank[1:] == rank[:-1]) + 1
            longer[same] = 1 + _range_minimum(common, going[same - 1] + 1, going[same] + 1)
            order, common = order[going], longer
        whole = common >= window
        repeated[order[whole], t] = True
        repeated[order[np.flatnonzero(whole) - 1], t] = True
    return repeated


def _sorted(window: int):
    def found(rows: pa.Table) -> pa.RecordBatch:
        key, doc, start = (rows[c].to_numpy() for c in ("key", "doc", "start"))
        # Rows that repeat an id and its text give the same suffixes, which then stand side by side.
        new = np.ones(len(key), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])
        rows, key, doc, start = rows.filter(pa.array(new)), key[new], doc[new], start[new]
        before = rows["before"].to_pylist()
        repeated = repeated_windows(key, rows["suffix"].to_pylist(), before, window)
        edge = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, high) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        # The window t bytes before the anchor starts at len(before) - t of the context.
        first = start[row] + np.array([len(b) for b in before])[row] - high + 1
        return pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(first.astype(np.int32)),
                                           pa.array((high - low).astype(np.int32))], names=["doc", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < SORTED:
                continue
            rows = pa.Table.from_batches(held)
            keys = rows["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield found(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
        if held:
            yield found(pa.Table.from_batches(held))
    return run


def _single_windows(window: int):
    """Each window of the marked contexts as a context of its own, keyed by two hashes of its bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            docs, marks = batch.column(0).to_numpy(), batch.column(2)
            edges = marks.offsets.to_numpy()
            start, n = (marks.values.field(k).to_numpy().astype(np.int64) for k in (1, 2))
            for row, end_row, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                hashes = [byte_hash(data, seed) for seed in (0, 1)]
                for r in range(row, end_row):
                    mine = slice(edges[r], edges[r + 1])
                    at = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, a + k) for a, k in zip(start[mine], n[mine], strict=True))])
                    at = at[at + window <= offsets[r - row + 1] - offsets[r - row]]
                    low = offsets[r - row] + at
                    parts.append((*(h(low, low + window) for h in hashes), np.full(len(at), docs[r]), at, np.ones(len(at), np.int64)))
                    held += len(at)
                    if held >= contexts.BLOCK:
                        yield contexts.settle(parts, False)
                        parts, held = [], 0
        if held:
            yield contexts.settle(parts, False)
    return run


def _without_bytes(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, runs, kept = [], [], [], []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data = text.as_py() or b""
                cuts = []
                if spans.is_valid and len(spans):
                    low, n = (spans.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                    order = np.argsort(low, kind="stable")
                    low, high = low[order], np.maximum.accumulate(np.minimum(low + n - 1 + window, len(data))[order])
                    new = np.flatnonzero(np.append(True, low[1:] > high[:-1]))
                    cuts = [(int(low[a]), int(high[b - 1])) for a, b in zip(new, np.append(new[1:], len(low)), strict=True)]
                total.append(len(data))
                removed.append(sum(b - a for a, b in cuts))
                runs.append(len(cuts))
                kept.append(b"".join(data[a:b] for a, b in zip([0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(data)],
                                                              strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (total, removed, runs)), pa.array(kept, pa.binary())],
                names=["doc", "n_bytes", "n_removed", "n_spans", "kept_bytes"])
    return run


def remove_repeated_bytes(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every byte covered by a string of ``window`` bytes that also starts anywhere else.

    All occurrences go, the first included; they may overlap but never cross
    documents, and are judged on the input.  Texts are read as UTF-8, null
    being empty, and what is left may break characters.

    Returns ``id_col, n_bytes, n_removed, n_spans, kept_bytes``, one row per
    input row; ``n_spans`` counts the removed runs.  Rows that repeat an id and
    its text count as one document and get the same result.  Other columns of
    ``docs`` are not read.
    """
    texts = docs.select(id_key(id_col).alias("doc"), F.col(f"`{text_col}`").cast("string").cast("binary").alias("text"))
    found = written(contexts.marked(texts.mapInArrow(_contexts(window), contexts.CONTEXT_SCHEMA), False), "repeated-bytes")
    common = found.where("open").groupBy("key").count().where(F.col("count") > SORTED).select("key", F.lit(True).alias("common"))
    marks = found.where("open").join(common, "key", "left")

    def marked_texts(rows: DataFrame) -> DataFrame:
        opened = rows.groupBy("doc").agg(F.collect_list(F.struct("key", "start", "n")).alias("marks"))
        return texts.join(opened.hint("shuffle_hash"), "doc").select("doc", "text", "marks")

    partly = (marked_texts(marks.where("common is null"))
              .mapInArrow(_suffixes(window), "key long, suffix binary, before binary, doc long, start int, n int")
              .repartition("key").sortWithinPartitions("key", "suffix", "doc", "start")
              .mapInArrow(_sorted(window), "doc long, start int, n int"))
    if not common.isEmpty():
        # Windows spread by their content, so an anchor in very many different contexts is no burden to one task.
        windows = marked_texts(marks.where("common")).mapInArrow(_single_windows(window), contexts.CONTEXT_SCHEMA)
        partly = partly.unionByName(contexts.marked(windows, False).where("repeated").select("doc", "start", "n"))
    spans = (found.where("repeated").select("doc", "start", "n").unionByName(partly)
             .groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("spans")))
    return (texts.join(spans.hint("shuffle_hash"), "doc", "left").select("doc", "text", "spans")
            .mapInArrow(_without_bytes(window), "doc long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
            .select(from_key("doc").alias(id_col), "n_bytes", "n_removed", "n_spans", "kept_bytes"))
