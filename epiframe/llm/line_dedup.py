"""Remove blocks of lines that already stand earlier in the corpus.

A block has at least two lines that hold text, and empty lines may stand around
and between them.  Every such block is made up of its smallest blocks, with two
lines that hold text each, so these are all that has to be compared.  The ones
that other places share by hash are compared byte by byte, and all but the
first occurrence are removed.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm import contexts
from epiframe.llm.hashing import byte_hash, text_slices
from epiframe.llm.tables import from_key, id_key, written


class Blocks:
    """The smallest blocks of some documents, in order: one from every line on, and one up to every empty line.

    ``doc``, ``line`` and ``n`` are each block's document, first line and
    number of lines; ``edges`` has the first block of every document.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        breaks = np.flatnonzero(data == 0x0A)
        self._data = data
        self._starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        self._ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
        first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        at = np.arange(len(doc))
        filled = np.flatnonzero(self._ends > self._starts)
        upper = np.searchsorted(filled, at)
        onward = np.flatnonzero(upper + 1 < len(filled))
        empty = np.flatnonzero((self._ends == self._starts) & (upper > 1))
        begin = np.concatenate([onward, filled[upper[empty] - 2]])
        end = np.concatenate([filled[upper[onward] + 1], empty])
        one = np.concatenate([filled[upper[onward]], filled[upper[empty] - 2]])
        two = np.concatenate([filled[upper[onward] + 1], filled[upper[empty] - 1]])
        order = np.lexsort((end, begin))
        order = order[doc[begin[order]] == doc[end[order]]]
        self._begin, self._end, self._one, self._two = (x[order] for x in (begin, end, one, two))
        self.doc = doc[self._begin]
        self.line = self._begin - first[self.doc]
        self.n = self._end - self._begin + 1
        self.edges = np.searchsorted(self.doc, np.arange(len(offsets)))

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        low, high = self._starts[self._begin], self._ends[self._end]
        return byte_hash(self._data)(low, high), byte_hash(self._data, 1)(low, high)

    def content(self, k: int) -> bytes:
        """The block's two lines of text after the numbers of empty lines before, between and behind them."""
        one, two = self._one[k], self._two[k]
        return (struct.pack("<3q", one - self._begin[k], two - one, self._end[k] - two)
                + self._data[self._starts[one]:self._ends[one]].tobytes() + b"\n"
                + self._data[self._starts[two]:self._ends[two]].tobytes())


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0
    for batch in batches:
        docs = batch.column(0).to_numpy()
        for row, end, data, offsets in text_slices(batch.column(1)):
            found = Blocks(data, offsets)
            # A block's place is its number in the document.
            nth = np.arange(len(found.doc)) - found.edges[found.doc]
            parts.append((*found.hashes(), docs[row:end][found.doc], nth, np.ones_like(nth)))
            held += len(nth)
        if held >= contexts.BLOCK:
            yield contexts.settle(parts, False)
            parts, held = [], 0
    if parts:
        yield contexts.settle(parts, False)


def _covered(spans: list[dict] | None, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the spans ``start, n``."""
    change = np.zeros(n + 1, dtype=np.int64)
    for s in spans or ():
        change[min(s["start"], n)] += 1
        change[min(s["start"] + s["n"], n)] -= 1
    return np.cumsum(change)[:n] > 0


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The marked blocks of each document, with their content.

    Equal blocks of one batch are compared here, and only the first one
    carries its content on; the others are settled.
    """
    for batch in batches:
        docs, marks = batch.column(0).to_numpy(), batch.column(2)
        best: dict[bytes, tuple[int, int, int]] = {}
        settled = []
        for row, end, data, offsets in text_slices(batch.column(1)):
            found = Blocks(data, offsets)
            for i in range(end - row):
                first, last = found.edges[i:i + 2]
                for k in first + np.flatnonzero(_covered(marks[row + i].as_py(), last - first)):
                    content = found.content(k)
                    here = (int(docs[row + i]), int(found.line[k]), int(found.n[k]))
                    held = best.setdefault(content, here)
                    if here != held:
                        best[content] = min(here, held)
                        settled.append(max(here, held))
        out = [(t, *p) for t, p in best.items()] + [(None, *p) for p in settled]
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.binary(), pa.int64(), pa.int32(), pa.int32()),
                                                strict=True)], names=["block", "doc", "start", "n"])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            lines = (text or "").split("\n")
            drop = _covered(spans, len(lines))
            total.append(len(lines))
            removed.append(int(drop.sum()))
            kept.append("\n".join(x for x, gone in zip(lines, drop, strict=True) if not gone))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.string())], names=["doc", "n_lines", "n_removed", "kept_text"])


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every block of lines that also stands earlier, if two or more of its lines hold text.

    Earlier means in a document with a smaller id, or before it in the same
    document.

    Returns ``id_col, n_lines, n_removed, kept_text``, one row per input row.
    Lines end at line feeds, and a null text is one empty line.  Rows that
    repeat an id and its text count as one document.  Other columns are not
    read.
    """
    texts = docs.select(id_key(id_col).alias("doc"), F.col(f"`{text_col}`").cast("string").alias("text"))
    shared = written(contexts.marked(texts.mapInArrow(_hashed, contexts.CONTEXT_SCHEMA), False)
                     .where("repeated").groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("marks")),
                     "repeated-lines")
    candidates = (texts.join(shared.hint("shuffle_hash"), "doc").select("doc", "text", "marks")
                  .mapInArrow(_candidates, "block binary, doc long, start int, n int")
                  # Settled blocks have no content; a key of their own spreads them evenly.
                  .withColumn("spread", F.when(F.col("block").isNull(), F.xxhash64("doc", "start")))
                  .withColumn("nth", F.dense_rank().over(Window.partitionBy("block", "spread").orderBy("doc", "start"))))
    spans = (candidates.where("block is null or nth > 1").groupBy("doc")
             .agg(F.collect_list(F.struct("start", "n")).alias("spans")))
    return (texts.join(spans.hint("shuffle_hash"), "doc", "left").select("doc", "text", "spans")
            .mapInArrow(_without_lines, "doc long, n_lines long, n_removed long, kept_text string")
            .select(from_key("doc").alias(id_col), "n_lines", "n_removed", "kept_text"))
