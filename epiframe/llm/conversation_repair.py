"""Repair the turns of conversations: who speaks when, and blank, repeated or truncated turns.

A whole conversation is an optional system turn and then pairs of a user and
an assistant turn.  The turns are aligned to each feasible length of that
alternating pattern with a Wagner-Fischer table.  The cheapest repair found so
far bounds the band of cells that can still improve on it, and of equally
cheap repairs the one with the least audit is chosen.

Long conversations are aligned in blocks.  A block is solved for every speaker
that may stand before it, and the cheapest chain of blocks gives the repair of
the whole.  So no task holds the texts of a conversation, however long it is.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiframe.llm.tables import id_key, written

#: Costs of the edits of a turn: give it another role, delete it, insert one before it, keep it though it is truncated.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns that are aligned together.
BLOCK = 64
#: Speakers that may follow one another; the empty name is the start of a conversation.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: A turn's code that says it must be deleted.
WORTHLESS = "-"


def patterns(before: str, length: int) -> Iterator[str]:
    """All speaker sequences of ``length`` turns that may follow ``before``."""
    for first in FOLLOWS[before] if length else ("",):
        pattern = first
        while len(pattern) < length:
            pattern += FOLLOWS[pattern[-1]]
        yield pattern


def _fit(code: str, speaker: str) -> float:
    """Cost of letting a turn stand as one of ``speaker``."""
    if code == WORTHLESS or code.lower() != speaker and speaker == "s":
        return math.inf
    return REROLE * (code.lower() != speaker) + TRUNCATED * code.isupper()


def _off(surplus: int) -> int:
    """Least cost of writing ``surplus`` turns more than there are."""
    return INSERT * surplus if surplus > 0 else -DELETE * surplus


def align(codes: str, pattern: str, limit: float) -> tuple[float, str] | None:
    """Cost and least audit of turning ``codes`` into ``pattern``, or nothing if it costs more than ``limit``."""
    n, m = len(codes), len(pattern)
    band = [d for d in range(-n, m + 1) if _off(d) + _off(m - n - d) <= limit]
    if not band:
        return None
    left: dict[tuple[int, int], float] = {(n, m): 0}
    for i in range(n, -1, -1):
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            if (i, j) == (n, m):
                continue
            ways = [DELETE + left.get((i + 1, j), math.inf)]
            if j < m:
                if pattern[j] != "s":
                    ways.append(INSERT + left.get((i, j + 1), math.inf))
                if i < n:
                    ways.append(_fit(codes[i], pattern[j]) + left.get((i + 1, j + 1), math.inf))
            left[i, j] = min(ways)
    cost = left.get((0, 0), math.inf)
    if cost > limit or cost == math.inf:
        return None
    audit, i, j = "", 0, 0
    while (i, j) != (n, m):
        rest = left[i, j]
        if i < n and DELETE + left.get((i + 1, j), math.inf) == rest:
            audit, i = audit + "D", i + 1
        elif j < m and pattern[j] != "s" and INSERT + left.get((i, j + 1), math.inf) == rest:
            audit, j = audit + "I", j + 1
        else:
            audit, i, j = audit + ("K" if codes[i].lower() == pattern[j] else "R"), i + 1, j + 1
    return cost, audit


@functools.lru_cache(maxsize=100_000)
def block_repairs(codes: str, first: bool) -> tuple[tuple[str, str, int, str], ...]:
    """``(speaker before, last speaker, cost, audit)`` of the best repair of a block for each pair of speakers.

    Nobody speaks before the ``first`` block of a conversation.
    """
    best: dict[tuple[str, str], tuple[float, str]] = {}
    n = len(codes)
    # Deleting every turn and inserting up to two reaches any last speaker.
    most = n + (DELETE * n + 2 * INSERT) // INSERT
    for before in FOLLOWS if not first else ("",):
        for length in sorted(range(most + 1), key=lambda m: _off(m - n)):
            for pattern in patterns(before, length):
                ends = before, pattern[-1:] or before
                found = align(codes, pattern, best.get(ends, (math.inf,))[0])
                if found:
                    best[ends] = min(best.get(ends, found), found)
    return tuple((*ends, int(cost), audit) for ends, (cost, audit) in sorted(best.items()))


def chained(blocks: Iterable) -> tuple[int, list[tuple[int, str, str, str]]]:
    """Cost of the best repair of a whole conversation, and ``(block, speaker before, last speaker, audit)`` of its blocks.

    ``blocks`` lists ``(block, repairs)`` in order.  A conversation ends after
    an assistant's turn, or is empty.
    """
    reached = {"": (0, "", None)}
    for block, repairs in blocks:
        new: dict[str, tuple] = {}
        for before, last, cost, audit in repairs:
            if before in reached:
                cost_before, audit_before, path = reached[before]
                way = cost_before + cost, audit_before + audit, (path, block, before, last, audit)
                if last not in new or way[:2] < new[last][:2]:
                    new[last] = way
        reached = new
    cost, _, path = min((reached[last] for last in ("", "a") if last in reached), key=lambda way: way[:2])
    steps = []
    while path:
        path, *step = path
        steps.append(tuple(step))
    return cost, steps[::-1]


def new_turns(before: str, last: str, audit: str) -> list[tuple[int | None, str | None]]:
    """``(number of the old turn, new role)`` of each turn that a block's audit writes.

    An inserted turn has no number, and a kept turn no new role.
    """
    edits = audit.replace("D", "")
    pattern = next(p for p in patterns(before, len(edits)) if (p[-1:] or before) == last)
    old = [i for i, edit in enumerate(audit.replace("I", "")) if edit != "D"][::-1]
    return [(None if edit == "I" else old.pop(), None if edit == "K" else ROLES[speaker])
            for edit, speaker in zip(edits, pattern, strict=True)]


REPAIRS = "array<struct<before:string,last:string,cost:long,audit:string>>"
CHAIN = "struct<cost:long,steps:array<struct<at:long,before:string,last:string,audit:string>>>"
NEW_TURNS = "array<struct<turn:long,role:string>>"


def _block_repairs(codes: pd.Series, first: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("before", "last", "cost", "audit"), r, strict=True)) for r in block_repairs(c, bool(f))]
                      for c, f in zip(codes, first, strict=True)])


def _chained(blocks: pd.Series) -> pd.DataFrame:
    out = []
    for conversation in blocks:
        cost, steps = chained((b["at"], [(r["before"], r["last"], r["cost"], r["audit"]) for r in b["repairs"]]) for b in conversation)
        out.append((cost, [dict(zip(("at", "before", "last", "audit"), step, strict=True)) for step in steps]))
    return pd.DataFrame(out, columns=["cost", "steps"])


def _new_turns(before: pd.Series, last: pd.Series, audit: pd.Series) -> pd.Series:
    return pd.Series([[{"turn": turn, "role": role} for turn, role in new_turns(*step)] for step in zip(before, last, audit, strict=True)])


class Repair(NamedTuple):
    """``report`` has one row per conversation and ``turns`` the turns of the repaired ones."""

    report: DataFrame
    turns: DataFrame


def _coded(turns: DataFrame) -> DataFrame:
    """The fault, the speaker and the code of every turn."""
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    narrow = turns.select("conv", "seq", (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut"),
                          F.when(F.left("role", F.lit(1)).isin(*ROLES), F.left("role", F.lit(1))).otherwise("o").alias("speaker"))
    # Groups of equal turns are reduced before the shuffle, and the joined rows are unique: no turn is too common.
    firsts = (turns.groupBy("conv", "role", F.sha2("text", 256).alias("content")).agg(F.min("seq").alias("seq"))
              .select("seq", F.lit(True).alias("new")))
    fault = (F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("cut"), "truncated"))
    coded = narrow.join(firsts, "seq", "left").withColumn("fault", fault)
    code = (F.when(F.col("fault").isin("blank", "duplicate"), WORTHLESS)
            .when(F.col("fault") == "truncated", F.upper("speaker")).otherwise(F.col("speaker")))
    return coded.select("conv", "seq", "speaker", "fault", code.alias("code"))


def repair_conversations(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> Repair:
    """Make every conversation an optional system turn and pairs of user and assistant turns, with the cheapest edits.

    ``report``: ``conv`` (see ``tables.id_key``), ``gaps`` (numbers missing
    between the least and the greatest turn), ``blank``, ``duplicate`` and
    ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose
    roles may not follow one another), ``cost`` and ``audit`` of the repair.
    The audit has a letter for each edit: K keeps a turn, R gives it the role of
    user or assistant, D deletes it, I inserts an empty turn.

    ``turns``: ``conv, at, place, role, text``, in order of ``at`` and ``place``.

    Turns are taken by number, those without a number first, equal numbers by
    role and text.  A blank turn has no text or only white space; a duplicate
    repeats role and text of an earlier turn; both are deleted.  A truncated
    turn does not end in a full stop, exclamation or question mark.  A role is
    known by its first letter; a turn without a known role gets one or goes.  An
    empty table gives no rows; other columns are not read.
    """
    rows = conversations.select(id_key(id_col).alias("conv"), F.col(f"`{turn_col}`").cast("long").alias("turn"),
                                F.col(f"`{role_col}`").cast("string").alias("role"), F.col(f"`{text_col}`").cast("string").alias("text"))
    # Sorted by ranges, the turns of one long conversation lie in several partitions.
    turns = written(rows.repartitionByRange("conv", "turn", "role", F.left("text", F.lit(50)))
                    .sortWithinPartitions("conv", "turn", "role", "text").withColumn("seq", F.monotonically_increasing_id()), "turns")
    codes = F.array_sort(F.collect_list(F.struct("seq", "code", "speaker")))
    blocks = (_coded(turns).groupBy("conv", F.floor(F.col("seq") / BLOCK).alias("block"))
              .agg(F.min("seq").alias("at"), codes.alias("codes"),
                   *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
              .withColumn("speakers", F.array_join("codes.speaker", "")).withColumn("codes", F.array_join("codes.code", "")))
    before = F.lag(F.right("speakers", F.lit(1))).over(Window.partitionBy("conv").orderBy("at"))
    pairs = F.concat(F.coalesce("before", F.lit("")), "speakers")
    legal = [a + b for a in ROLES for b in FOLLOWS[a]]
    illegal = F.when(F.length(pairs) > 1, F.size(F.filter(F.sequence(F.lit(1), F.length(pairs) - 1),
                                                          lambda i: ~F.substring(pairs, i, F.lit(2)).isin(legal)))).otherwise(0)
    solved = (blocks.withColumn("before", before).withColumn("illegal", illegal)
              .withColumn("repairs", F.pandas_udf(_block_repairs, REPAIRS)("codes", F.col("before").isNull())))
    whole = (solved.groupBy("conv")
             .agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
                  F.array_sort(F.collect_list(F.struct("at", "repairs"))).alias("blocks"))
             .withColumn("chain", F.pandas_udf(_chained, CHAIN)("blocks")).drop("blocks"))
    numbers = turns.groupBy("conv").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    found = written(whole.join(numbers, "conv"), "conversation-repairs")
    report = found.select("conv", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "chain.cost",
                          F.array_join("chain.steps.audit", "").alias("audit"))
    steps = found.select("conv", F.inline("chain.steps"))
    edits = (steps.select("conv", "at", F.posexplode(F.pandas_udf(_new_turns, NEW_TURNS)("before", "last", "audit")).alias("place", "new"))
             .select("conv", "at", "place", (F.col("at") + F.col("new.turn")).alias("seq"), F.col("new.role").alias("new_role")))
    old = (edits.where("seq is not null").join(turns.select("seq", "role", "text"), "seq")
           .select("conv", "at", "place", F.coalesce("new_role", "role").alias("role"), "text"))
    inserted = edits.where("seq is null").select("conv", "at", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return Repair(report, old.unionByName(inserted))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for new, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if new != conv:
                if conv is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = new, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_buffer())
        yield pa.RecordBatch.from_pydict({"conv": pa.array([c for c, _ in done], pa.int64()), "sha256": pa.array([d for _, d in done], pa.string())})
    if conv is not None:
        yield pa.RecordBatch.from_pydict({"conv": [conv], "sha256": [digest.hexdigest()]})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv, sha256`` of the lines ``role:text`` of each repaired conversation, joined by line feeds.

    The lines stream through a hash, so a conversation of any length takes no memory.
    """
    lines = (turns.repartition("conv").sortWithinPartitions("conv", "at", "place")
             .select("conv", F.encode(F.concat("role", F.lit(":"), "text"), "UTF-8").alias("line")))
    return lines.mapInArrow(_digested, "conv long, sha256 string")
