"""Corpus text operators against brute force, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import struct
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiframe.llm import exact_dedup, line_dedup, near_dedup, substring_dedup, suffix_dedup, tokens
from epiframe.llm.tables import likely_among

SCHEMA = "doc_id long, text string, key string, n int, row string, doc string"


def frame(spark, rows):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "k", 1, "r", "d") for i, t in rows], SCHEMA).repartition(5)


def passages(rng, n, words, pieces=12):
    """Texts that share pieces, some of them one word repeated."""
    shared = [[rng.choice(words) for _ in range(rng.randint(3, 60))] for _ in range(pieces)] + [["la"] * 40]
    return [" ".join(itertools.chain(*(rng.choice(shared)[rng.randint(0, 2):] if rng.random() < 0.6 else
                                       [str(rng.random()) for _ in range(rng.randint(1, 9))] for _ in range(rng.randint(0, 6)))))
            for _ in range(n)]


ODD = [(900, None), (901, ""), (902, " \t\n "), (903, "één ünï code x " * 30), (None, "no id " * 30), (905, "x" * 300_000),
       (906, "a b c d e f g " * 4000)]


@pytest.mark.parametrize("window", [4, 20])
def test_repeated_passages(spark, window):
    rng = random.Random(window)
    rows = [*enumerate(passages(rng, 150, [f"w{i}" for i in range(30)])), *ODD]
    seen, expected = set(), {}
    for i, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        drop = set()
        for at in range(len(words) - window + 1):
            w = tuple(words[at:at + window])
            if w in seen:
                drop.update(range(at, at + window))
            seen.add(w)
        expected[i] = (len(words), len(drop), " ".join(w for k, w in enumerate(words) if k not in drop))
    out = substring_dedup.remove_repeated_passages(frame(spark, rows + rows[3:5]), window).collect()
    assert len(out) == len(rows) + 2
    assert {r.doc_id: tuple(r)[1:] for r in out} == expected


@pytest.mark.parametrize(("window", "sorted_together"), [(12, 20_000), (60, 20_000), (60, 3)])
def test_repeated_bytes(spark, monkeypatch, window, sorted_together):
    monkeypatch.setattr(suffix_dedup, "SORTED", sorted_together)
    rng = random.Random(window)
    rows = [*enumerate(passages(rng, 60, ["ab", "abc", "é", "ba"], 5)), *[r for r in ODD if r[0] != 906]]
    places = defaultdict(set)
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - window + 1):
            places[data[at:at + window]].add((i, at))
    gone = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                gone[i].add(at)
    expected = {}
    for i, text in rows:
        data, drop = (text or "").encode(), bytearray(len((text or "").encode()))
        for at in gone[i]:
            drop[at:at + window] = b"\1" * window
        runs = len(re.findall(rb"\x01+", bytes(drop)))
        expected[i] = (len(data), sum(drop), runs, bytes(b for b, d in zip(data, drop, strict=True) if not d))
    out = suffix_dedup.remove_repeated_bytes(frame(spark, rows + rows[3:5]), window).collect()
    assert {r.doc_id: (*tuple(r)[1:4], bytes(r.kept_bytes)) for r in out} == expected


def test_token_ids_match_whole_text_encoding(spark):
    rng = random.Random(1)
    rows = [*ODD, (7, "It's 12,000 <|endoftext|>  \n\n  naïve 日本語 🙂" * 9000),
            (8, "".join(rng.choice("ab1 \n,é'st") for _ in range(350_000)))]
    ranks = tokens.rank_path()
    out = tokens.decode(tokens.encode(frame(spark, rows), ranks), ranks).collect()
    whole = tokens._encoding(ranks, tokens.SPLIT_PATTERN)
    assert len(out) == len(rows)
    texts = dict(rows)
    for r in out:
        ids = whole.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert bytes(r.token_ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


@pytest.mark.parametrize("space", [" ", "\n", " \t\u2003"])
def test_very_long_white_space_is_encoded(spark, monkeypatch, space):
    ranks = tokens.rank_path()
    run = space * (2_000_000 // len(space))
    rows = [(1, run), (2, run + "word"), (3, "word" + run), (4, "a b" + run + ", c" + run + "12")]
    out = {r.doc_id: bytes(r.decoded) for r in tokens.decode(tokens.encode(frame(spark, rows), ranks), ranks).collect()}
    assert out == {i: text.encode() for i, text in rows}
    # Where the tokenizer can still do it, the ids are those of the whole text.
    monkeypatch.setattr(tokens, "_LONG_SPACE", tokens.regex.compile(tokens._SPACE + "{10,}"))
    whole = tokens._encoding(ranks, tokens.SPLIT_PATTERN)
    for _, text in rows:
        text = text.replace(run, run[:9001])
        assert list(itertools.chain(*tokens.token_numbers(text, ranks))) == whole.encode_ordinary(text)


def test_words_made_to_collide_modulo_a_power_of_two(spark):
    one = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    two = one.translate(str.maketrans("ab", "ba"))
    filler = [f"w{i}" for i in range(19)]
    rows = [(i, " ".join([*filler, word])) for i, word in enumerate((one, two, two))]
    out = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeated_passages(frame(spark, rows), 20).collect()}
    assert out == {0: 0, 1: 0, 2: 20}
    rows = [(0, " ".join(one)), (1, " ".join(two)), (2, " ".join(two))]
    offsets = np.cumsum([0, *(len(t) for _, t in rows)])
    *_, first, second = near_dedup.shingles(np.frombuffer("".join(t for _, t in rows).encode(), np.uint8), offsets)
    assert first[0] != first[1] == first[2] and second[0] != second[1] == second[2]


def test_equal_texts(spark):
    texts = ["Same Text", "same text", "SAME TEXT", "É", "é", "", None, "a" * 70 + "B", "a" * 70 + "b", "a" * 70 + "c", "K", "K"]
    rows = [*enumerate(texts), (None, "lonely"), (3, "É")]
    plain = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for _, t in rows]
    low = -(1 << 63)
    expected = sorted((i if i is not None else low, max(j if j is not None else low for (j, _), q in zip(rows, plain, strict=True) if p == q),
                       plain.count(p), hashlib.sha256(p.encode()).hexdigest()) for (i, _), p in zip(rows, plain, strict=True))
    out = exact_dedup.mark_copies(frame(spark, rows))
    assert sorted((r.doc, r.keep, r.group_size, r.digest) for r in out.collect()) == expected
    kept = exact_dedup.drop_copies(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "key", "n", "row", "doc"]
    assert Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "") for r in kept.collect()) == Counter(set(plain))


def similarity(a, b):
    def shingled(text):
        words = text.split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter()
    x, y = shingled(a), shingled(b)
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x | y) for i in x & y)


def near_copy_rows(rng):
    """Copies with two changed words each: all like their original, hardly any like another copy."""
    rows = []
    for family in range(3):
        words = [f"f{family}w{rng.randrange(10 ** 6)}" for _ in range(100)]
        for copy in range(25):
            changed = words.copy()
            if copy != 12:
                for at in rng.sample(range(5, 95), 2):
                    changed[at] = f"c{rng.randrange(10 ** 9)}"
            rows.append((family * 100 + copy, " ".join(changed)))
    return rows + [(500 + i, " ".join(f"u{rng.randrange(10 ** 9)}" for _ in range(60))) for i in range(30)]


def test_near_duplicates(spark):
    rows = [*near_copy_rows(random.Random(3)), (700, "two words"), (701, "two  words"), (702, None), (703, "")]
    group = {i: i for i, _ in rows}
    for (i, a), (j, b) in itertools.combinations(rows, 2):
        if a and b and similarity(a, b) >= 0.8:
            low, high = sorted((group[i], group[j]))
            group = {k: low if v == high else v for k, v in group.items()}
    assert len(set(group.values())) < 45
    found = near_dedup.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc: r.class_doc for r in found} == group
    kept = near_dedup.one_of_each(frame(spark, [*rows, rows[0], (None, "alone one"), (None, "another text")]))
    assert kept.columns == ["doc_id", "text", "key", "n", "row", "doc"]
    ids = [r.doc_id for r in kept.collect()]
    assert Counter(group[i] for i in ids if i is not None) == Counter(set(group.values()))
    assert ids.count(None) == 2


def test_near_duplicates_leave_texts_without_partners_in_place(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(f"{rng.getrandbits(48):x}" for _ in range(2000))) for i in range(250)]
    rows.append((250, rows[7][1] + " more"))
    folders = [Path(x) for x in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]
    shuffled = lambda: {x: x.stat().st_size for folder in folders for x in folder.rglob("shuffle_*.data")}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with more pairs than can be broadcast
    try:
        before = shuffled()
        found = {r.doc: r.class_doc for r in near_dedup.near_duplicates(docs).collect()}
        moved = sum(size for x, size in shuffled().items() if x not in before)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {i: 7 if i == 250 else i for i, _ in rows}
    assert moved < sum(len(t) for _, t in rows) / 4


def test_rows_likely_among_wanted_keys(spark):
    rows = spark.range(100_000).select(F.col("id").alias("doc"))
    for wanted in (spark.range(0), spark.range(0, 100_000, 9), spark.range(5, 6)):
        keys = {r.id for r in wanted.collect()}
        picked = [r.doc for r in likely_among(rows, wanted.select(F.col("id").alias("doc")), "doc").collect()]
        assert keys <= set(picked) and len(picked) == len(set(picked))
        assert len(picked) - len(keys) < 5000


def test_near_duplicates_among_many_similar_documents(spark):
    """Versions of one text are 0.76 alike, or a little more, and 0.81 if they share one of their four changes."""
    rng = random.Random(9)
    base = [f"b{i}" for i in range(300)]
    versions: list[dict[int, str]] = []
    while len(versions) < 160:
        version = {5 * at + 2: f"c{rng.randrange(10 ** 12)}" for at in rng.sample(range(1, 59), 4)}
        if len(versions) % 2:
            at = min(versions[-1])
            version = {at: versions[-1][at]} | dict([x for x in version.items() if x[0] not in versions[-1]][:3])
        if len(version) == 4 and all(len(version.keys() & v.keys()) < 2 for v in versions):
            versions.append(version)
    rows = [(i, " ".join(v.get(k, w) for k, w in enumerate(base))) for i, v in enumerate(versions)]
    sets = [{tuple(t.split()[k:k + 5]) for k in range(296)} for _, t in rows]
    alike = [(i, k) for i, k in itertools.combinations(range(len(rows)), 2) if len(sets[i] & sets[k]) >= 0.8 * len(sets[i] | sets[k])]
    assert alike == [(i, i + 1) for i in range(0, len(rows), 2)]
    found = near_dedup.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc: r.class_doc for r in found} == {i: i - i % 2 for i, _ in rows}


def test_repeated_line_blocks(spark):
    rng = random.Random(4)
    block = [f"shared line {i}" for i in range(40)]
    own = lambda: [f"own {rng.random()}" for _ in range(10)]
    texts = ["\n".join(own() + (block if i % 2 else []) + own()) for i in range(40)]
    rows = [*enumerate(texts), *ODD]
    out = {r.doc_id: r for r in line_dedup.remove_repeated_lines(frame(spark, rows)).collect()}
    assert len(out) == len(rows)
    earlier = set()
    for i, text in rows:
        lines, kept = (text or "").split("\n"), out[i].kept_text.split("\n")
        assert out[i].n_lines == len(lines)
        left = Counter(lines) - Counter(kept) if out[i].n_removed else Counter()
        # Only lines that stand earlier go, and of a long shared block most do.
        assert set(left) <= earlier
        if i is not None and 1 < i < 40 and i % 2:
            assert out[i].n_removed >= 25
        earlier |= set(lines)
    assert out[1].n_removed == 0


def test_every_repeated_block_of_lines_goes(spark):
    rng = random.Random(8)
    shared = [[rng.choice(["", "a", "b", f"line {rng.random()}"]) for _ in range(n)] for n in (2, 2, 3, 3, 4, 5, 6) for _ in range(4)]
    texts = ["\n".join(itertools.chain(*(rng.choice(shared) if rng.random() < 0.5 else [f"own {rng.random()}"] * rng.randint(0, 2)
                                         for _ in range(rng.randint(0, 12))))) for _ in range(150)]
    rows = [*enumerate(texts), *ODD, (907, "\n" * 20_000 + "left\nright"), (908, "x" + "\n" * 20_000 + "left\nright\n\n")]
    seen, expected = set(), {}
    for i, text in sorted(rows[:-2], key=lambda r: -1 if r[0] is None else r[0]):
        lines, drop = (text or "").split("\n"), set()
        for start, end in itertools.combinations(range(len(lines) + 1), 2):
            block = tuple(lines[start:end])
            if sum(map(bool, block)) >= 2:
                if block in seen:
                    drop.update(range(start, end))
                seen.add(block)
        expected[i] = (len(lines), len(drop), "\n".join(x for k, x in enumerate(lines) if k not in drop))
    assert sum(n for _, n, _ in expected.values()) > 300
    out = {r.doc_id: tuple(r)[1:] for r in line_dedup.remove_repeated_lines(frame(spark, rows + rows[3:5])).collect()}
    # The empty lines before the two words stand earlier with them, those behind do not.
    assert out.pop(907)[1] == 0 and out.pop(908) == (20_004, 20_001, "x\n\n")
    assert out == expected


def test_no_rows(spark):
    none = frame(spark, [(1, "x")]).where("false")
    for run in (substring_dedup.remove_repeated_passages, suffix_dedup.remove_repeated_bytes, near_dedup.near_duplicates,
                near_dedup.one_of_each, exact_dedup.mark_copies, exact_dedup.drop_copies, line_dedup.remove_repeated_lines,
                lambda d: tokens.encode(d, tokens.rank_path())):
        assert run(none).count() == 0
