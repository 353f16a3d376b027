"""Conversation repair, periodic runs and nearest neighbours, on small rows made up for these tests."""

from __future__ import annotations

import functools
import random

import numpy as np
import pytest

from epiframe.llm import conversation_repair as repair
from epiframe.llm import neighbours, periodic_runs
from epiframe.llm.tables import NO_ID


def cheapest(codes: str) -> tuple[int, str]:
    """Cost and least audit of repairing a whole conversation, by trying all edits of each turn."""

    @functools.lru_cache(None)
    def best(i, last, inserted):
        ways = [(0, "")] if i == len(codes) and last in ("", "a") else []
        if i < len(codes):
            ways.append((2 + best(i + 1, last, 0)[0], "D" + best(i + 1, last, 0)[1]))
        for speaker in repair.FOLLOWS[last]:
            if i < len(codes) and codes[i] != "-" and (codes[i].lower() == speaker or speaker != "s"):
                cost, audit = best(i + 1, speaker, 0)
                ways.append((cost + (codes[i].lower() != speaker) + 5 * codes[i].isupper(), ("K" if codes[i].lower() == speaker else "R") + audit))
            if speaker != "s" and inserted < 3:
                cost, audit = best(i, speaker, inserted + 1)
                ways.append((5 + cost, "I" + audit))
        return min(ways, default=(10 ** 9, ""))
    return best(0, "", 0)


def test_blocks_chain_to_the_cheapest_repair():
    rng = random.Random(3)
    for _ in range(400):
        codes = "".join(rng.choice("ssuuuuaaaaoUAS-") for _ in range(rng.randint(0, 14)))
        size = rng.choice([3, 5, 64])
        blocks = [(at, repair.block_repairs(codes[at:at + size], at == 0)) for at in range(0, len(codes), size)]
        cost, steps = repair.chained(blocks)
        assert (cost, "".join(s[-1] for s in steps)) == cheapest(codes), codes


def test_long_and_odd_conversations(spark):
    long = [(1, i, "user" if i % 2 == 0 else "assistant", f"made-up turn {i}.") for i in range(1000)]
    del long[501]
    odd = [(2, None, None, None), (3, 1, "system", "Made-up rule."), (4, 5, None, "No role."), (4, 7, "assistant", "Yes."), (5, 0, "user", "cut off"),
           (5, 1, "assistant", "Fine.\n"), (5, 2, "assistant", "Fine.\n"), (None, 0, "user", "Hi."), (None, 1, "assistant", "Ho.")]
    rows = spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string").withColumnRenamed("turn", "Turn")
    report, turns = repair.repair_conversations(rows.selectExpr("*", "1 as seq", "2 as conv"), turn_col="Turn")
    got = {r.conv: r for r in report.collect()}
    assert (got[1].gaps, got[1].cost, got[1].audit) == (1, 2, "K" * 500 + "D" + "K" * 498)
    assert (got[2].blank, got[2].audit, got[3].audit) == (1, "D", "D")
    assert (got[4].gaps, got[4].illegal, got[4].audit) == (1, 1, "RK")
    assert (got[5].truncated, got[5].duplicate, got[5].cost, got[5].audit) == (1, 1, 6, "DDD")
    assert got[NO_ID].audit == "KK"
    kept = [(r.role, r.text) for r in turns.where("conv = 1").orderBy("at", "place").collect()]
    assert kept == [(role, text) for _, i, role, text in long if i != 500]
    assert [tuple(r)[3:] for r in turns.where("conv = 4").orderBy("at", "place").collect()] == [("user", "No role."), ("assistant", "Yes.")]
    assert {r.conv for r in repair.conversation_digests(turns).collect()} == {1, 4, NO_ID}
    empty = repair.repair_conversations(rows.where("false"), turn_col="Turn")
    assert empty.report.count() == empty.turns.count() == repair.conversation_digests(empty.turns).count() == 0


def test_periodic_runs(spark):
    loop = "so it goes on and on again".split()
    texts = {1: " ".join(["Start."] + loop * 4 + ["so", "it", "end."]), 2: "\t".join(["ha"] * 30), 3: None, 4: " \n ", 5: "ha " * 23,
             6: "x" * 50_000 + " a b " * 24, 7: " ".join(str(i % 5000) for i in range(15_000))}
    docs = spark.createDataFrame([*texts.items(), (2, texts[2])], "doc_id long, text string").selectExpr("*", "0 as doc", "'' as runs")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert [tuple(x) for x in got[1].runs] == [(1, 30, 7)] and got[1].kept_text == "Start. so it goes on and on again end."
    assert [tuple(x) for x in got[2].runs] == [(0, 30, 1)] and got[2].kept_text == "ha"
    assert [(got[i].n_words, got[i].runs, got[i].kept_text) for i in (3, 4)] == [(0, [], "")] * 2
    assert got[5].runs == [] and got[5].n_words == 23
    assert [tuple(x) for x in got[6].runs] == [(1, 24, 1)]
    assert [tuple(x) for x in got[7].runs] == [(0, 15_000, 5000)]
    assert periodic_runs.collapse_runs(docs).count() == 8 and periodic_runs.collapse_runs(docs.where("false")).count() == 0


@pytest.mark.parametrize("dims", [3, 64, 300])
def test_nearest_neighbours(spark, monkeypatch, dims):
    monkeypatch.setattr(neighbours, "TILE", (700, 700))
    monkeypatch.setattr(neighbours, "QUERY_TILE", (60, 60))
    rng = np.random.default_rng(dims)
    x = rng.normal(size=(3000, dims)) * rng.uniform(0.5, 2, size=(3000, 1))
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(4000, None), (4020, []), (4040, [0.0] * dims), (4060, [float("nan")] * dims), (4080, [None] * dims), (4100, [1.0] * (dims + 1))]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as vec", "2 as length")
    got = neighbours.nearest_neighbours(vectors.repartition(3), "vec % 20 = 0", k=20).collect()
    queries = np.arange(0, 3000, 20)
    score = x[queries] @ x.T
    score[np.arange(len(queries)), queries] = -np.inf
    best = {(int(q), r + 1): (int(v), s[v]) for q, s in zip(queries, score, strict=True)
            for r, v in enumerate(np.lexsort((np.arange(3000), -s.round(9)))[:20])}
    assert len(got) == len(best)
    assert all(abs(best[r.query, r.rank][1] - r.score) < 0.5 for r in got)
    assert sum(best[r.query, r.rank][0] == r.vec for r in got) >= 0.98 * len(best)


def test_few_neighbours_and_none(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (20, [1.0, 1.0]), (3, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, "vec % 20 = 0").orderBy("query", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 20, 1.0), (0, 2, 3, -1.0), (20, 1, 0, 1.0), (20, 2, 3, -1.0)]
    assert neighbours.nearest_neighbours(vectors.where("false"), "vec % 20 = 0").count() == 0
