"""Find stretches of words that repeat with a period, such as loops in generated text, and collapse them.

A run of period ``q`` and at least three periods holds words ``q`` apart that
are equal over a guaranteed length.  So k-grams of that length are indexed
within each document, and each occurrence is paired with the next one.  The
distance of a pair is its diagonal: neighbouring pairs on one diagonal belong
to one run, which the first of them opens and the last one ends.

Lags are searched in ranges, shorter ones first.  Each range has its own
length of k-grams, between the longest lag and the overlap that a run with
the shortest lag still has.  With k-grams that long the next occurrence inside
a run is always one period away, so no pairs but neighbouring ones are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.hashing import text_slices

#: Fewest words, and fewest periods, that make a run.
LEAST_WORDS, LEAST_PERIODS = 24, 3
ALONE = -1


def lag_ranges(longest: int) -> Iterator[tuple[int, int, int]]:
    """``(shortest lag, longest lag, k)`` for runs in texts of up to ``longest`` words."""
    low = 1
    while low * LEAST_PERIODS <= longest:
        # The overlap of a run with itself, shifted by its period, is least at one of these lags.
        turn = LEAST_WORDS // LEAST_PERIODS
        k = min(max(LEAST_WORDS - q, (LEAST_PERIODS - 1) * q) for q in {low, max(low, turn), max(low, turn + 1)})
        yield low, k, k
        low = k + 1


def joined_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One name for each different pair of names; pairs that stand once are ``ALONE``."""
    names = np.full(len(left), ALONE)
    held = np.flatnonzero((left != ALONE) & (right != ALONE))
    _, name, count = np.unique(left[held] * (int(right.max(initial=0)) + 1) + right[held], return_inverse=True, return_counts=True)
    names[held] = np.where(count[name] > 1, name, ALONE)
    return names


def gram_names(words: np.ndarray) -> Callable[[int], np.ndarray]:
    """A function of ``k``, to be called in rising order, that names all k-grams by content.

    Names are built by doubling: two names of shorter grams that overlap make
    up a longer one.  Equal grams get equal names without any hashing.
    """
    state = {"size": 1, "names": joined_names(words, np.zeros_like(words))}

    def named(k: int) -> np.ndarray:
        while state["size"] * 2 <= k:
            size, names = state["size"], state["names"]
            state.update(size=size * 2, names=joined_names(names[:-size], names[size:]) if len(names) > size else names[:0])
        rest, names = k - state["size"], state["names"]
        if rest == 0:
            return names
        return joined_names(names[:-rest], names[rest:]) if len(names) > rest else names[:0]
    return named


def runs_of(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of all runs among ``words``, numbers that name each document's words apart.

    ``longest`` is the number of words in the longest document.
    """
    named, found = gram_names(words), []
    for low, high, k in lag_ranges(longest):
        names = named(k)
        at = np.flatnonzero(names != ALONE)
        if not len(at):
            break
        at = at[np.argsort(names[at], kind="stable")]
        lag = np.where(names[at[1:]] == names[at[:-1]], at[1:] - at[:-1], 0)
        seed = np.flatnonzero((lag >= low) & (lag <= high))
        at, lag = at[seed], lag[seed]
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        # A seed right behind another one on its diagonal is covered by that one's extension.
        opens = np.flatnonzero(np.append(True, (at[1:] != at[:-1] + 1) | (lag[1:] != lag[:-1]))[:len(at)])
        ends = np.append(opens[1:], len(at))[:len(opens)] - 1
        start, period = at[opens], lag[opens]
        length = at[ends] - start + period + k
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append((start[long], length[long], period[long]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(first.astype(np.int32), pa.array(values))


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).fill_null("")
        for row, end, _, _ in text_slices(texts):
            split = pc.ascii_split_whitespace(texts.slice(row, end - row))
            document, text = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
            full = pc.not_equal(text, "")
            document, text = document[full.to_numpy(zero_copy_only=False)], text.filter(full)
            first = np.searchsorted(document, np.arange(end - row + 1))
            code = text.dictionary_encode()
            # Words of two documents never have the same number.
            words = code.indices.to_numpy().astype(np.int64) * (end - row) + document
            start, length, period = runs_of(words, int(np.diff(first).max(initial=0)))
            dropped = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(dropped, start + period, 1)
            np.add.at(dropped, start + length, -1)
            kept = np.cumsum(dropped)[:-1] == 0
            kept_first = np.append(0, np.cumsum(kept))[first]
            lines = pc.binary_join(pa.ListArray.from_arrays(kept_first.astype(np.int32), text.filter(pa.array(kept))), " ")
            of_run = document[start]
            bounds = np.searchsorted(of_run, np.arange(end - row + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row), pa.array(np.diff(first)), _lists(start - first[of_run], bounds),
                 _lists(length, bounds), _lists(period, bounds), lines],
                names=["doc", "n_words", "starts", "lengths", "periods", "kept_text"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, runs, kept_text``: the periodic runs of every document, and its words without their repeats.

    Words are the stretches of a text without white space.  A run is a stretch
    of words that repeats with a smallest ``period``, is at least three periods
    and 24 words long, and cannot be extended.  ``runs`` lists them as structs
    of ``start`` (a word's number from 0), ``length`` and ``period``, by start
    and then period.  ``kept_text`` joins by one space all words but those that
    some run repeats, so the first period of each run stays.

    Null and empty texts have no words, no runs and an empty ``kept_text``.
    Rows that repeat an id are treated each; an empty table gives no rows;
    other columns are not read.  No text is shuffled.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = "doc long, n_words long, starts array<long>, lengths array<long>, periods array<long>, kept_text string"
    runs = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    return rows.mapInArrow(_collapsed, schema).select(F.col("doc").alias(id_col), "n_words", runs.alias("runs"), "kept_text")
