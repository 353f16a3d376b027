"""The corpus jobs with their production parameters, against brute force over the test tables, and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from epiframe.llm import queries, tokens


@pytest.fixture(scope="module", params=["tiny_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(folder, name, *columns):
    return list(zip(*pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=list(columns)).to_pydict().values(), strict=True))


def results(job, spark, folder):
    return {r[0]: tuple(r)[1:] for r in job(spark, folder).collect()}


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_repeated_passages(spark, folder):
    seen, expected = set(), {}
    for i, text in sorted(rows(folder, "documents", "doc_id", "text")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 19):
            passage = tuple(words[at:at + 20])
            if passage in seen:
                gone.update(range(at, at + 20))
            seen.add(passage)
        expected[i] = len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))
    assert results(queries.repeated_passages, spark, folder) == expected


def test_repeated_bytes(spark, folder):
    texts = {i: (text or "").encode() for i, text in rows(folder, "documents", "doc_id", "text")}
    times = Counter(hash(t[at:at + 400]) for t in texts.values() for at in range(len(t) - 399))
    expected = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for at in range(len(t) - 399):
            if times[hash(t[at:at + 400])] > 1:
                gone[at:at + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        expected[i] = len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(kept)
    assert any(n for _, n, *_ in expected.values())
    assert results(queries.repeated_bytes, spark, folder) == expected


def test_equal_texts(spark, folder):
    plain = {i: re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for i, text in rows(folder, "documents", "doc_id", "text")}
    groups = defaultdict(list)
    for i, text in plain.items():
        groups[text].append(i)
    assert results(queries.equal_texts, spark, folder) == {
        i: (max(groups[t]), len(groups[t]), i == max(groups[t]), sha(t)) for i, t in plain.items()}


def test_token_ids(spark, folder):
    whole = tokens._encoding(tokens.rank_path(), tokens.SPLIT_PATTERN)
    expected = {}
    for i, text in rows(folder, "documents", "doc_id", "text"):
        ids = whole.encode_ordinary(text or "")
        expected[i] = len(ids), sha(np.array(ids, "<u4").tobytes()), sha(text or "")
    assert results(queries.token_ids, spark, folder) == expected


def test_archived_pages(spark, folder):
    pages = sorted((i, (html or "").encode()) for i, html in rows(folder, "pages", "page_id", "html"))
    first = {}
    expected = {}
    for i, payload in pages:
        response = first.setdefault(payload, i)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[i] = len(payload), digest, "response" if response == i else "revisit", None if response == i else response
    assert results(queries.archived_pages, spark, folder) == expected


def usable(folder):
    found = [(i, np.array(v, float), label) for i, v, label in rows(folder, "embeddings", "vec_id", "embedding", "label") if v and None not in v]
    return [(i, v, label) for i, v, label in found if np.isfinite(v).all() and v.any()]


def test_close_vectors(spark, folder):
    every = [i for i, in rows(folder, "embeddings", "vec_id")]
    held = [(i, v / np.linalg.norm(v), label) for i, v, label in usable(folder) if label is not None]
    x, labels = np.array([v for _, v, _ in held]), np.array([label for *_, label in held])
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.array([i for i, *_ in held])
    for _ in range(len(group)):
        new = np.minimum(group, np.where(linked, group, 1 << 60).min(axis=1))
        if (new == group).all():
            break
        group = new
    expected = {i: (0, i, True) for i in every} | {
        i: (int(n), int(g), i == g) for (i, *_), n, g in zip(held, linked.sum(axis=1), group, strict=True)}
    assert results(queries.close_vectors, spark, folder) == expected


def test_nearest_vectors(spark, folder):
    held = usable(folder)
    ids, x = np.array([i for i, *_ in held]), np.array([v for _, v, _ in held])
    got = queries.nearest_vectors(spark, folder).collect()
    found, total = 0, 0
    for q in np.flatnonzero(ids % 20 == 0):
        score = x @ x[q]
        score[q] = -np.inf
        best = np.lexsort((ids, -score))[:20]
        mine = sorted((r for r in got if r.query_id == ids[q]), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert [r.score for r in mine] == pytest.approx([score[np.flatnonzero(ids == r.vec_id)[0]] for r in mine])
        found += len({r.vec_id for r in mine} & set(ids[best].tolist()))
        total += 20
    assert len(got) == total and found >= 0.98 * total


def test_pipeline(spark, tmp_path):
    rng = random.Random(12)

    def text(kind, n=60):
        return " ".join(f"{kind if rng.random() < 0.7 else 'any'}{rng.randrange(3000)}" for _ in range(n))

    # Made-up documents: good and bad ones, copies in another case, near copies with one word changed, and a null text.
    docs = [(i, text("bad" if i % 4 == 3 else "good"), "en", ["web", "web", "books"][i % 3], 0) for i in range(1200)]
    good = [d for d in docs[:400] if d[0] % 4 != 3]
    docs += [(2000 + d[0], d[1].upper(), *d[2:]) for d in good[:50]]
    docs += [(3000 + d[0], d[1] + " changed", *d[2:]) for d in good[50:100]]
    docs.append((4000, None, None, None, None))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 != 3), 0) for i in range(0, 1200, 1)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    out = tokens.decode(encoded, tokens.rank_path()).select("doc_id", "decoded").collect()
    texts, times = {i: t for i, t, *_ in docs}, Counter(r.doc_id for r in out)
    assert all(bytes(r.decoded).decode() == (texts[r.doc_id] or "") for r in out)
    assert max(times.values()) <= 2
    kept = set(times) - {4000}
    assert sum(i < 1200 and i % 4 == 3 for i in kept) < 10
    for d in good[:50]:
        assert len(kept & {d[0], 2000 + d[0]}) <= 1
    for d in good[50:100]:
        assert len(kept & {d[0], 3000 + d[0]}) <= 1
    # Clean documents stay, by themselves or by a copy.
    assert len({i % 1000 if i >= 2000 else i for i in kept if i % 4 != 3 or i >= 2000}) > 0.98 * 900
