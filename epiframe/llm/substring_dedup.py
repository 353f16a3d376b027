"""Remove passages of words that already stand earlier in the corpus.

The words of each document are recompressed into locally consistent symbols
(``recompression``).  A repeated passage has the same symbols inside wherever
it stands, so a symbol with one content around it everywhere is settled
at once; passages around the others are verified window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm import contexts, recompression
from epiframe.llm.hashing import RangeHash, byte_hash, text_slices, word_ranges
from epiframe.llm.tables import from_key, id_key, written


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_ranges(data, offsets)
    return byte_hash(data)(starts, ends), first


def _contexts(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for row, end_row, data, offsets in text_slices(batch.column(1)):
                words, first = _word_hashes(data, offsets)
                names, lo, hi = recompression.symbols(words, first)
                anchor = recompression.anchors(names, lo, hi, len(words), window)
                lengths = np.diff(first)
                at = np.flatnonzero(np.arange(len(words)) + window <= np.repeat(first[1:], lengths))
                if not len(at):
                    continue
                own = anchor[at]
                i, j = contexts.runs(at, own)
                fp = RangeHash(words, 1)(at[i], at[j] + window)
                key = np.where(own[i] >= 0, names[own[i]], fp)
                doc = np.searchsorted(first, at[i], "right") - 1
                parts.append((key, fp, docs[row:end_row][doc], at[i] - first[doc], j - i + 1))
                held += len(i)
                if held >= contexts.BLOCK:
                    yield contexts.settle(parts, True)
                    parts, held = [], 0
        if parts:
            yield contexts.settle(parts, True)
    return run


def _open_windows(window: int):
    """Each window of the open contexts as a context of its own, keyed by two hashes of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            docs, spans = batch.column(0).to_numpy(), batch.column(2)
            edges = spans.offsets.to_numpy()
            lows, counts = (spans.values.field(k).to_numpy() for k in (0, 1))
            for row, end_row, data, offsets in text_slices(batch.column(1)):
                words, first = _word_hashes(data, offsets)
                here = slice(edges[row], edges[end_row])
                count = counts[here].astype(np.int64)
                doc = np.repeat(np.repeat(np.arange(end_row - row), np.diff(edges[row:end_row + 1])), count)
                start = np.repeat(lows[here] - (np.cumsum(count) - count), count) + np.arange(count.sum())
                # An id that is repeated with another text may lack some positions.
                fits = start + window <= np.diff(first)[doc]
                doc, start = doc[fits], start[fits]
                at = first[doc] + start
                hashes = [RangeHash(words, seed)(at, at + window) for seed in (0, 1)]
                parts.append((*hashes, docs[row:end_row][doc], start, np.ones(len(at), np.int64)))
                held += len(at)
                if held >= contexts.BLOCK:
                    yield contexts.settle(parts, True)
                    parts, held = [], 0
        if parts:
            yield contexts.settle(parts, True)
    return run


def _without_spans(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(1), batch.column(2)
            n_words, n_removed, kept = [], [], []
            for text, found in zip(texts, spans, strict=True):
                words = (text.as_py() or "").encode().split()
                total = len(words)
                if found.is_valid and len(found):
                    low, n = (found.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                    change = np.bincount(np.minimum(low, total), minlength=total + 1).astype(np.int64)
                    change -= np.bincount(np.minimum(low + n - 1 + window, total), minlength=total + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:total]) == 0)]
                n_words.append(total)
                n_removed.append(total - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Drop every word covered by a ``window``-word passage that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document.  Words are runs of characters other than ASCII white space;
    passages are judged on the input, not on what is left of it.

    Returns ``id_col, n_words, n_removed, kept_text``, one row per input row;
    the kept words are joined by one space.  A null text has no words.  Rows
    that repeat an id and its text count as one document and get the same
    result; where the texts differ, passages found in one also leave the
    others.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(id_key(id_col).alias("doc"), F.col(f"`{text_col}`").cast("string").alias("text"))
    found = written(contexts.marked(texts.mapInArrow(_contexts(window), contexts.CONTEXT_SCHEMA), True),
                    "repeated-passages")
    opened = (found.where("open").groupBy("doc")
              .agg(F.collect_list(F.struct("start", "n")).alias("spans")))
    windows = (texts.join(opened.hint("shuffle_hash"), "doc")
               .select("doc", "text", "spans")
               .mapInArrow(_open_windows(window), contexts.CONTEXT_SCHEMA))
    spans = (found.where("repeated").select("doc", "start", "n")
             .unionByName(contexts.marked(windows, True).where("repeated").select("doc", "start", "n"))
             .groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("spans")))
    return (texts.join(spans.hint("shuffle_hash"), "doc", "left")
            .select("doc", "text", "spans")
            .mapInArrow(_without_spans(window), "doc long, n_words long, n_removed long, kept_text string")
            .select(from_key("doc").alias(id_col), "n_words", "n_removed", "kept_text"))
