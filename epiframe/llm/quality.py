"""Grade documents with an ordinal regression on hashed text.

The model gives a document one score, the mean effect of its hashed words and
word beginnings, and ordered thresholds cut the scale into grades:
``P(grade <= k) = sigmoid(threshold[k] - score)``.  All grades share the
weights, so every rating teaches the same scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.hashing import U64, byte_hash, mix, text_slices, word_ranges
from epiframe.llm.tables import from_key, id_key

FEATURE_BITS = 18
#: Besides whole words, their first so many bytes; inflected forms then share a weight.
BEGINNINGS = (4, 6)
#: Labelled documents to learn from, at most.
MAX_SAMPLE = 20_000
#: Features of fewer sampled documents get no weight.
MIN_DOCUMENTS = 8
#: One sampled document in so many is left out of a first model, to calibrate the chances of the final one.
HELD_OUT = 6
CALIBRATION_GROUPS = 20
EPOCHS, BATCH, RATE, DECAY = 16, 256, 0.05, 1e-5


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hashed feature of every word and word beginning."""
    starts, ends, first = word_ranges(data, offsets)
    hashed = byte_hash(data)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    docs, found = [doc], [hashed(starts, ends)]
    for length in BEGINNINGS:
        longer = ends - starts > length
        docs.append(doc[longer])
        found.append(mix(hashed(starts[longer], starts[longer] + length) + U64(length)))
    return np.concatenate(docs), (np.concatenate(found) & U64((1 << FEATURE_BITS) - 1)).astype(np.int64)


def _scale(counts: np.ndarray) -> np.ndarray:
    return np.maximum(counts, 1) ** -0.5


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    """Feature weights and the ascending thresholds between the grades 0, 1, …

    ``curves`` turn the chances of each threshold into the shares that were
    found behind them.
    """

    weights: np.ndarray
    thresholds: np.ndarray
    curves: list[tuple[np.ndarray, np.ndarray]] | None = None

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        doc, found = features(data, offsets)
        n = len(offsets) - 1
        return np.bincount(doc, self.weights[found], minlength=n) * _scale(np.bincount(doc, minlength=n))

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade > k)`` for each document and threshold ``k``."""
        chances = 1 - _sigmoid(self.thresholds[None, :] - scores[:, None])
        if self.curves is None:
            return chances
        found = np.column_stack([np.interp(chance, *curve) for chance, curve in zip(chances.T, self.curves, strict=True)])
        return np.minimum.accumulate(found, axis=1)


def learn(grades: np.ndarray, doc: np.ndarray, found: np.ndarray, times: np.ndarray, seed: int = 0) -> OrdinalModel:
    """Fit the model to documents ``0, 1, …`` with their grades; entries are sorted by document."""
    n, size = len(grades), 1 << FEATURE_BITS
    levels = int(grades.max()) if n else 1
    thresholds = np.linspace(-1, 1, max(levels, 1)) if levels > 1 else np.zeros(1)
    weights = np.zeros(size)
    scale = _scale(np.bincount(doc, times, minlength=n))
    usable = (np.bincount(found, minlength=size) >= MIN_DOCUMENTS)[found]
    doc, found, times = doc[usable], found[usable], times[usable]
    edges = np.searchsorted(doc, np.arange(n + 1))
    share = np.bincount(grades, minlength=levels + 1) / max(n, 1)
    care = np.where(share > 0, 1 / np.sqrt(np.maximum(share, 1e-9) * (levels + 1)), 0)[grades]
    rng = np.random.default_rng(seed)
    moments = [np.zeros(size), np.zeros(size), np.zeros(len(thresholds)), np.zeros(len(thresholds))]
    step = 0
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        order = rng.permutation(n)
        for at in range(0, n, BATCH):
            step += 1
            rows = order[at:at + BATCH]
            length = edges[rows + 1] - edges[rows]
            entry = np.repeat(edges[rows] - np.cumsum(length) + length, length) + np.arange(length.sum())
            local = np.repeat(np.arange(len(rows)), length)
            value = times[entry] * scale[rows][local]
            score = np.bincount(local, weights[found[entry]] * value, minlength=len(rows))
            below = np.column_stack([np.zeros(len(rows)), _sigmoid(thresholds - score[:, None]), np.ones(len(rows))])
            slope = below * (1 - below)
            pick = np.arange(len(rows)), grades[rows]
            upper = np.arange(len(rows)), grades[rows] + 1
            weight = care[rows] / np.maximum(below[upper] - below[pick], 1e-9) / len(rows)
            pull = (slope[pick] - slope[upper]) * weight
            edge = np.zeros_like(below)
            edge[upper] += slope[upper] * weight
            edge[pick] -= slope[pick] * weight
            gradients = (np.bincount(found[entry], pull[local] * value, minlength=size) - DECAY * weights,
                         edge[:, 1:-1].sum(0))
            for k, (target, gradient) in enumerate(zip((weights, thresholds), gradients, strict=True)):
                mean, spread = moments[2 * k], moments[2 * k + 1]
                mean += 0.1 * (gradient - mean)
                spread += 0.01 * (gradient ** 2 - spread)
                target += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-5)
            thresholds.sort()
    return OrdinalModel(weights.astype(np.float32), thresholds)


def rising(shares: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The closest shares that never fall, by pooling neighbours that do."""
    pools: list[list[float]] = []
    for share, size in zip(shares, sizes, strict=True):
        pools.append([share, size, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (one, n, i), (two, m, j) = pools[-2:]
            pools[-2:] = [[(one * n + two * m) / (n + m), n + m, i + j]]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def calibration(tails: np.ndarray, grades: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each threshold, chances of the model and the true shares behind them, among documents it did not learn from."""
    curves = []
    for k, chance in enumerate(tails.T):
        groups = np.array_split(np.argsort(chance), min(CALIBRATION_GROUPS, max(len(chance) // 20, 1)))
        groups = [g for g in groups if len(g)]
        said = np.array([chance[g].mean() for g in groups])
        true = rising(np.array([(grades[g] > k).mean() for g in groups]), np.array([len(g) for g in groups]))
        curves.append((np.concatenate([[0], said, [1]]), np.concatenate([[0], true, [1]])) if groups else (np.array([0, 1]),) * 2)
    return curves


def fit(rated: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade",
        max_sample: int = MAX_SAMPLE) -> OrdinalModel:
    """Learn from texts with a whole-number grade, 0 the worst.

    At most ``max_sample`` rated documents are used, chosen by a hash of their
    ids; select the columns before rating if texts are long.  Only the model,
    whose size is fixed, comes to the driver.  Rows without a grade are left
    out.  Without any ratings, the model finds all documents equally good.
    """
    rows = rated.where(F.col(f"`{grade_col}`").isNotNull()).select(
        F.col(f"`{grade_col}`").cast("int").alias("grade"), F.col(f"`{text_col}`").cast("string").alias("text"),
        F.xxhash64(F.col(f"`{id_col}`")).alias("drawn"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grades, drawn = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for row, end, data, offsets in text_slices(batch.column(1)):
                doc, found = features(data, offsets)
                entry, times = np.unique(doc << FEATURE_BITS | found, return_counts=True)
                edges = np.searchsorted(entry >> FEATURE_BITS, np.arange(end - row + 1))
                found = (entry & ((1 << FEATURE_BITS) - 1)).astype("<i4")
                times = times.astype("<i4")
                parts = [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grades[row:end]), pa.array(drawn[row:end]),
                     pa.array([found[p].tobytes() for p in parts], pa.binary()),
                     pa.array([times[p].tobytes() for p in parts], pa.binary())],
                    names=["grade", "drawn", "found", "times"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades, found, times = [], [], []
        for batch in batches:
            grades += batch.column(0).to_pylist()
            found += [np.frombuffer(x, "<i4") for x in batch.column(1).to_pylist()]
            times += [np.frombuffer(x, "<i4") for x in batch.column(2).to_pylist()]
        if grades:
            grades = np.array(grades)
            doc = np.repeat(np.arange(len(grades)), [len(x) for x in found])
            found, times = np.concatenate(found), np.concatenate(times).astype(float)
            # Rows come in the order of their hashes, so the last ones are a random part.
            learned = len(grades) - len(grades) // HELD_OUT
            own = doc < learned
            model = learn(grades[:learned], doc[own], found[own], times[own])
            scores = np.bincount(doc, model.weights[found] * times, minlength=len(grades)) * _scale(np.bincount(doc, times, minlength=len(grades)))
            curves = calibration(model.tails(scores[learned:]), grades[learned:])
            model = learn(grades, doc, found, times)
            yield pa.RecordBatch.from_pydict({
                "weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tobytes()],
                "curves": pa.array([[{"said": said.tolist(), "true": true.tolist()} for said, true in curves]],
                                   pa.list_(pa.struct([("said", pa.list_(pa.float64())), ("true", pa.list_(pa.float64()))])))})

    model = (rows.mapInArrow(hashed, "grade int, drawn long, found binary, times binary")
             .orderBy("drawn").limit(max_sample).select("grade", "found", "times").repartition(1)
             .mapInArrow(train, "weights binary, thresholds binary, curves array<struct<said:array<double>,true:array<double>>>").collect())
    if not model:
        return OrdinalModel(np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(1))
    return OrdinalModel(np.frombuffer(model[0].weights, np.float32), np.frombuffer(model[0].thresholds),
                        [(np.array(c.said), np.array(c.true)) for c in model[0].curves])


def grade(docs: DataFrame, model: OrdinalModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, expected_grade, p_top`` for every row.

    ``expected_grade`` is the mean grade under the model and ``p_top`` the
    probability of the best one.  A null text is graded like an empty one.  An
    empty table gives no rows, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                tails = shared.value.tails(shared.value.scores(data, offsets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(tails.sum(1)), pa.array(tails[:, -1])],
                    names=["doc", "expected_grade", "p_top"])

    return (docs.select(id_key(id_col).alias("doc"), F.col(f"`{text_col}`").cast("string").alias("text"))
            .mapInArrow(run, "doc long, expected_grade double, p_top double")
            .select(from_key("doc").alias(id_col), "expected_grade", "p_top"))


def accepted(docs: DataFrame, model: OrdinalModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose probability of the best grade is at least ``least``, with all columns as they are.

    An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = [c.lower() for c in docs.columns].index(text_col.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(at)):
                tails = shared.value.tails(shared.value.scores(data, offsets))
                yield batch.slice(row, end - row).filter(pa.array(tails[:, -1] >= least))

    return docs.mapInArrow(run, docs.schema)
