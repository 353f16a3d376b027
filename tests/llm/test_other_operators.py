"""Vectors, archives, grading and mixing, on small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from epiframe.llm import mixing, quality, vector_dedup, warc
from epiframe.session import checkpoint_root, run_token


def test_close_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))
    x = np.concatenate([centres[rng.integers(0, 40, 700)] + rng.normal(size=(700, 24)) * 0.25, rng.normal(size=(200, 24))])
    rows = [(int(i), v.tolist(), ["a", "b", "b"][i % 3]) for i, v in enumerate(x)]
    rows += [(2000 + i, rows[0][1], "a") for i in range(5)]
    odd = [(3000, None, "a"), (3001, [0.0] * 24, "a"), (3002, [float("nan")] * 24, "a"), (3003, [None] + [1.0] * 23, "a"),
           (3004, rows[0][1], None), (3005, [float("inf")] + [1.0] * 23, "a"), (3006, [], "a"), (3007, [1.0, 2.0], "a")]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None])
    np.fill_diagonal(linked, False)
    group = np.array([r[0] for r in rows])
    while True:
        new = np.minimum(group, np.where(linked, group[None], 1 << 30).min(axis=1))
        if (new == group).all():
            break
        group = new
    expected = {r[0]: (int(n), int(g)) for r, n, g in zip(rows, linked.sum(1), group, strict=True)}
    assert sum(n for n, _ in expected.values()) > 1000
    expected |= {r[0]: (0, r[0]) for r in odd}
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string").repartition(4)
    out = vector_dedup.linked_vectors(vectors).collect()
    assert {r.vec: (r.n_links, r.component) for r in out} == expected


def test_vectors_without_ids_keep_their_links(spark):
    x = np.random.default_rng(1).normal(size=(600, 24))
    rows = [(None, v.tolist(), "a") for v in x] + [(i, (v + 0.01).tolist(), "a") for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    assert Counter(r.n_links for r in vector_dedup.linked_vectors(vectors).collect() if r.vec >= 0) == {1: 600}


@pytest.mark.parametrize("least_bytes", [0, 10])
def test_archives_round_trip(spark, least_bytes):
    long = "".join(random.Random(5).choice("aé\r\n<0") for _ in range(200_000))
    pages = [(1, "u:1", "<p>x</p> with more"), (2, "u:2", "<p>x</p> with more"), (3, None, None), (4, "u:4", ""), (5, "u\r\n:5", long),
             (6, "u:6", long), (7, "u:7", "WARC/1.1\r\n\r\n"), (8, "u:8", "0\r\n\r\n")]
    path = f"{checkpoint_root(spark)}/archive-test/{run_token()}"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path,
                        least_bytes=least_bytes, segment_bytes=5000)
    out = {int(r.record_id.split(":")[2]): r for r in warc.read_archives(spark, path).collect()}
    assert len(out) == len(pages)
    first = {}
    for i, _, html in pages:
        data = (html or "").encode()
        response = first.setdefault(data, i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert out[i].payload_digest == f"sha1:{digest}"
        if response == i or len(data) < least_bytes:
            assert out[i].record_type == "response" and bytes(out[i].payload) == data and out[i].refers_to is None
        else:
            assert out[i].record_type == "revisit" and out[i].refers_to == out[response].record_id


def test_repeated_pages_come_back_as_often(spark):
    pages = [(1, "u:1", "short"), (2, "u:2", "long " * 5000), (3, "u:3", "long " * 5000)] * 2
    path = f"{checkpoint_root(spark)}/archive-test/{run_token()}"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path, segment_bytes=5000)
    out = warc.read_archives(spark, path).collect()
    assert len({r.record_id for r in out}) == 6
    assert Counter((r.record_id.split(":")[2], r.record_type, len(r.payload)) for r in out) == {
        ("1", "response", 5): 2, ("2", "response", 25_000): 2, ("3", "revisit", 0): 2}


def graded(rng, n):
    """Texts whose grade shows in the share of three made-up vocabularies."""
    out = []
    for i in range(n):
        grade = rng.randrange(3)
        out.append((i, " ".join(f"{'bad mid top'.split()[grade if rng.random() < 0.4 else rng.randrange(3)]}{rng.randrange(40)}"
                                for _ in range(rng.randint(20, 80))), grade))
    return out


def test_grades_of_held_out_documents(spark):
    rng = random.Random(6)
    model = quality.fit(spark.createDataFrame(graded(rng, 1500), "doc_id long, text string, grade int"))
    assert list(model.thresholds) == sorted(model.thresholds)
    held = graded(rng, 500)
    rows = spark.createDataFrame([*held, (900, None, None), (901, "", None)], "doc_id long, text string, grade int")
    out = {r.doc_id: r for r in quality.grade(rows, model).collect()}
    assert len(out) == 502 and out[900].p_top == out[901].p_top
    right = sum(round(out[i].expected_grade) == g for i, _, g in held)
    assert right >= 400
    kept = quality.accepted(rows, model, 0.5)
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in out.items() if r.p_top >= 0.5}


def test_chances_are_true_shares(spark):
    rng = random.Random(9)
    model = quality.fit(spark.createDataFrame(graded(rng, 4000), "doc_id long, text string, grade int"))
    held = graded(rng, 2000)
    out = {r.doc_id: r.p_top for r in quality.grade(spark.createDataFrame(held, "doc_id long, text string, grade int"), model).collect()}
    chance, top = np.array([out[i] for i, *_ in held]), np.array([g == 2 for *_, g in held])
    for group in np.array_split(np.argsort(chance), 5):
        assert chance[group].mean() == pytest.approx(top[group].mean(), abs=0.05)
    assert quality.rising(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1, 1, 3, 1])).tolist() == pytest.approx([0.1, 0.35, 0.35, 0.9])


def test_mixture_uses_all_documents_within_the_limit(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["web"] * 16 + ["news"] * 3 + ["law", None]), "w " * rng.randint(0, 50)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    drawn = mixing.draw(docs, max_repeats=2.0, block_tokens=5000).collect()
    times = Counter(r.doc_id for r in drawn)
    assert set(times) == {i for i, _, _ in rows} and max(times.values()) == 2
    have, got = defaultdict(int), defaultdict(int)
    for _, source, text in rows:
        have[source] += len(text.split())
    for r in drawn:
        got[r.source] += r.n_tokens
    repeats = {s: got[s] / have[s] for s in have}
    assert repeats["web"] == pytest.approx(1, abs=0.01) and max(repeats.values()) == pytest.approx(2, abs=0.05)
    # Weights are the natural shares to one common power.
    power = {s: np.log(got[s] / got["web"]) / np.log(have[s] / have["web"]) for s in have if s != "web"}
    assert max(power.values()) - min(power.values()) < 0.02
    mixed = mixing.mix(docs, max_repeats=2.0, block_tokens=5000)
    assert mixed.columns == docs.columns and Counter(r.doc_id for r in mixed.collect()) == times
    assert mixing.draw(docs.where("false")).count() == 0


def test_mixture_keeps_documents_without_words(spark):
    docs = spark.createDataFrame([(i, "web", "" if i % 10 else "a b c") for i in range(200)], "doc_id long, source string, text string")
    for seed in range(3):
        assert Counter(r.doc_id for r in mixing.draw(docs, seed=seed).collect()) == dict.fromkeys(range(200), 1)


def test_mixture_of_given_entropy(spark):
    docs = spark.createDataFrame([(i, "abcd"[min(i % 10, 3)], "w " * 20) for i in range(3000)], "doc_id long, source string, text string")
    got = Counter()
    for r in mixing.draw(docs, target_entropy=1.2, max_repeats=9).collect():
        got[r.source] += r.n_tokens
    share = np.array([*got.values()]) / sum(got.values())
    assert -(share * np.log(share)).sum() == pytest.approx(1.2, abs=0.01)
