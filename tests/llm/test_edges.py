"""Empty tables, clashing column names and very long texts, on rows made up for these tests."""

from __future__ import annotations

import pytest

from epiframe.llm import mixing, near_dedup, neighbours, quality, vector_dedup, warc
from epiframe.session import checkpoint_root, run_token

#: Columns named like those that the operators make inside.
CLASHING = ["*", *(f"'x' as {name}" for name in ("doc", "vec", "page", "digest", "size", "codes", "row", "tokens", "key", "drawn", "copies"))]


def test_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.1], "a"), (2, [1.0, 0.2], "a"), (3, [0.0, 1.0], "a")],
                                    "vec_id long, embedding array<double>, label string").selectExpr(*CLASHING)
    got = {r.vec: (r.n_links, r.component) for r in vector_dedup.linked_vectors(vectors).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3)}
    assert vector_dedup.linked_vectors(vectors.where("false")).count() == 0
    assert neighbours.nearest_neighbours(vectors, "vec = 3", k=1).first().vec == 2


def test_archives(spark):
    pages = spark.createDataFrame([(1, "u:1", "a page"), (2, "u:2", "a page")], "page_id long, url string, html string")
    for rows, types in ((pages.selectExpr(*CLASHING), ["response", "revisit"]), (pages.where("false"), [])):
        path = f"{checkpoint_root(spark)}/archive-test/{run_token()}"
        warc.write_archives(rows, path)
        assert sorted(r.record_type for r in warc.read_archives(spark, path).collect()) == types


@pytest.fixture(scope="module")
def long_documents(spark):
    """Two texts of three million characters that differ in one word, and short ones."""
    words = [f"w{i}" for i in range(450_000)]
    rows = [(1, "web", " ".join(words)), (2, "web", " ".join(["other", *words[1:]])), (3, "books", "short text of a few words"), (4, None, None)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr(*CLASHING)


def test_near_duplicates_of_very_long_texts(long_documents):
    got = {r.doc: r.class_doc for r in near_dedup.near_duplicates(long_documents).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4}
    assert near_dedup.near_duplicates(long_documents.where("false")).count() == 0


def test_grades_of_very_long_texts(spark, long_documents):
    rated = spark.createDataFrame([(i, f"good{i % 9} fine" if i % 2 else f"bad{i % 9} poor", i % 2) for i in range(200)], "doc_id long, text string, grade int")
    model = quality.fit(rated)
    got = quality.grade(long_documents, model).collect()
    assert len(got) == 4 and all(0 <= r.p_top <= 1 for r in got)
    assert quality.accepted(long_documents, model, 0.0).columns == long_documents.columns
    assert quality.accepted(long_documents, model, 0.0).count() == 4
    assert quality.grade(long_documents.where("false"), model).count() == 0
    unrated = quality.fit(rated.where("false"))
    assert {r.p_top for r in quality.grade(long_documents, unrated).collect()} == {0.5}


def test_mixture_of_very_long_texts(long_documents):
    drawn = {r.doc_id: r.n_tokens for r in mixing.draw(long_documents, max_repeats=1.0).collect()}
    assert drawn == {1: 450_000, 2: 450_000, 3: 6, 4: 0}
    assert mixing.mix(long_documents, max_repeats=1.0).columns == long_documents.columns
