"""Find repeated windows of a corpus through the anchors they contain.

Every window of a document is represented by an *anchor* inside it, chosen by
content alone, so that equal windows have equal anchors at equal offsets.
Neighbouring windows with the same anchor form a *context*, one narrow row:

``key``   hash of the anchor        ``fp``     hash of the context's content
``doc``   document key              ``start``  position of its first window
``n``     number of windows         ``known``  a task has already settled it

Equal contexts prove all their windows repeated.  Only contexts that share an
anchor but not their whole content are left *open*, for a closer comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.hashing import U64, mix

CONTEXT_SCHEMA = "key long, fp long, doc long, start int, n int, known boolean"
#: Contexts that a task holds before it settles and sends them.
BLOCK = 2_000_000


def runs(at: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring windows ``at`` with one anchor; -1 is no anchor."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (anchor[1:] < 0) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(at))[:len(first)] - 1


def settle(parts: list[tuple[np.ndarray, ...]], keep_first: bool) -> pa.RecordBatch:
    """Settle what one task can tell alone from ``(key, fp, doc, start, n)`` arrays.

    Of equal contexts one goes on, so a content with many copies sends one row
    per task to its key's partition.  The others are known to be repeated and
    travel under a key of their own, neighbours joined into one row.
    """
    key, fp, doc, start, n = (np.concatenate(c) for c in zip(*parts, strict=True))
    order = np.lexsort((start, doc, fp, key))
    key, fp, doc, start, n = key[order], fp[order], doc[order], start[order], n[order]
    same = np.zeros(len(key), dtype=bool)
    same[1:] = (key[1:] == key[:-1]) & (fp[1:] == fp[:-1])
    # A repeated row of the input has the very same positions and counts once.
    twice = np.zeros(len(key), dtype=bool)
    twice[1:] = same[1:] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1])
    key, fp, doc, start, n, same = (x[~twice] for x in (key, fp, doc, start, n, same))
    known = same.copy()
    if not keep_first:
        known[:-1] |= same[1:]
    go = np.flatnonzero(~same)
    rest = np.flatnonzero(same)
    rest = rest[np.lexsort((start[rest], doc[rest]))]
    new = np.ones(len(rest), dtype=bool)
    new[1:] = (doc[rest[1:]] != doc[rest[:-1]]) | (start[rest[1:]] > start[rest[:-1]] + n[rest[:-1]])
    i = np.flatnonzero(new)
    j = np.append(i[1:], len(rest))[:len(i)] - 1
    joined = start[rest[j]] + n[rest[j]] - start[rest[i]]
    own = mix(doc[rest[i]].astype(U64) ^ mix(start[rest[i]].astype(U64) + U64(1 << 40)))
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([key[go], own]).view(np.int64)),
        pa.array(np.concatenate([fp[go], np.zeros(len(i), U64)]).view(np.int64)),
        pa.array(np.concatenate([doc[go], doc[rest[i]]])),
        pa.array(np.concatenate([start[go], start[rest[i]]]).astype(np.int32)),
        pa.array(np.concatenate([n[go], joined]).astype(np.int32)),
        pa.array(np.concatenate([known[go], np.ones(len(i), bool)])),
    ], names=["key", "fp", "doc", "start", "n", "known"])


def marked(contexts: DataFrame, keep_first: bool) -> DataFrame:
    """``doc, start, n, key, repeated, open`` for the contexts that are not unique.

    ``repeated``: all windows of the context repeat elsewhere; with
    ``keep_first``, they start earlier elsewhere.  ``open``: the anchor also
    stands in other content, so single windows may repeat there; of equal
    contexts only the first is open.
    """
    same = Window.partitionBy("key", "fp").orderBy("doc", "start")
    anchor = Window.partitionBy("key")
    # A repeated row of the input has the very same places, which count once.
    rows = (contexts.repartition("key")
            .withColumn("nth", F.dense_rank().over(same)))
    if keep_first:
        rows = rows.withColumn("repeated", F.col("known") | (F.col("nth") > 1))
    else:
        last = F.max("nth").over(Window.partitionBy("key", "fp"))
        rows = rows.withColumn("repeated", F.col("known") | (last > 1))
    opened = (F.col("nth") == 1) & (F.min("fp").over(anchor) != F.max("fp").over(anchor))
    if not keep_first:
        # Where all contexts of an anchor repeat, no window is left to find.
        opened &= ~F.min("repeated").over(anchor)
    return (rows.withColumn("open", opened)
            .where("repeated or open")
            .select("doc", "start", "n", "key", "repeated", "open"))
