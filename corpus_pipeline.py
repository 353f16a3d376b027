"""Prepare a text corpus for training: grade, deduplicate, mix and encode the documents.

Each stage takes all rows that the stage before kept, and its result is written
before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epiframe.llm import exact_dedup, mixing, near_dedup, quality, tokens
from epiframe.llm.queries import LEAST_P_TOP, rated_documents
from epiframe.llm.tables import written
from epiframe.sources.tables import read_table


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likely to be good, judged by a model of the labelled ones."""
    return quality.accepted(docs, quality.fit(rated_documents(spark, sf_dir, docs)), LEAST_P_TOP)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document for each text, the case of A-Z aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, to even out the sources' shares; none is left out."""
    return mixing.mix(docs, max_repeats=2.0)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mixture, as packed unsigned 32-bit integers."""
    return tokens.encode(docs, tokens.rank_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", reject_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir`` and return the encoded corpus.

    Texts may be null, empty or repeated; such a text passes through every
    stage like any other.  Without documents every stage gives an empty table,
    and without labels no document is rejected.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
