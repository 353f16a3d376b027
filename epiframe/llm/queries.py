"""Corpus jobs over the tables of a data folder, each with the production parameters.

The operators return texts, ids and files; these jobs reduce them to one
narrow row per document, with digests in place of contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm import (
    exact_dedup, line_dedup, mixing, near_dedup, neighbours, quality, substring_dedup, suffix_dedup, tokens, vector_dedup, warc,
)
from epiframe.llm.tables import from_key, written
from epiframe.session import checkpoint_root, run_token
from epiframe.sources.tables import read_table

#: Documents with a smaller chance of the best grade are rejected.
LEAST_P_TOP = 0.4


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that belong to a 20-word passage standing earlier, and what is left."""
    cleaned = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"), window=20)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids and their decoded bytes, as digests."""
    ranks = tokens.rank_path()
    encoded = tokens.encode(read_table(spark, data_dir, "documents"), ranks)
    return tokens.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def equal_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text, case of A-Z aside, and how many rows share it."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents")).select(
        from_key("doc").alias("doc_id"), from_key("keep").alias("keep_id"), "group_size",
        (F.col("doc") == F.col("keep")).alias("kept"), F.col("digest").alias("text_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for a mixture of sources in which none is repeated more than twice."""
    return mixing.draw(read_table(spark, data_dir, "documents"), max_repeats=2.0)


def rated_documents(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """``doc_id, text, grade`` of labelled documents: 0 toxic, 1 of low quality, 2 good."""
    labels = (read_table(spark, data_dir, "labels").where("quality is not null or toxic is not null")
              .select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.coalesce("quality", F.lit(0)) + 1).alias("grade"))
              .orderBy(F.xxhash64("doc_id")).limit(quality.MAX_SAMPLE))
    # Two numbers for each of at most MAX_SAMPLE documents.
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade and chance of the best grade for every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit(rated_documents(spark, data_dir, docs))
    return quality.grade(docs, model).withColumn("accepted", F.col("p_top") >= LEAST_P_TOP)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each page's record and full payload."""
    path = f"{checkpoint_root(spark)}/corpus-archives/{run_token()}"
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = written(warc.read_archives(spark, path).select(
        "record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest")), "archive-records")
    page = F.expr("try_cast(split(record_id, ':')[2] as long)")
    responses = records.where("record_type = 'response'")
    found = responses.select(F.col("record_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = (records.where("record_type = 'revisit'").select("record_id", "record_type", "refers_to")
                .join(found, "refers_to"))
    return responses.unionByName(revisits).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.expr("try_cast(split(refers_to, ':')[2] as long)").alias("refers_to"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, named by its smallest id."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents")).select(
        from_key("doc").alias("doc_id"), from_key("class_doc").alias("class_id"), (F.col("doc") == F.col("class_doc")).alias("kept"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document in blocks that stand earlier, and what is left of the text."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def close_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links of cosine 0.93 or more within its label, and the group they form."""
    return vector_dedup.linked_vectors(read_table(spark, data_dir, "embeddings"), least=0.93).select(
        from_key("vec").alias("vec_id"), "n_links", from_key("component").alias("component_id"),
        (F.col("vec") == F.col("component")).alias("kept"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that belong to a 400-byte string standing elsewhere too, and what is left."""
    cleaned = suffix_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"), window=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every vector whose id is divisible by 20."""
    found = neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec % 20 = 0", k=20)
    return found.select(from_key("query").alias("query_id"), "rank", from_key("vec").alias("vec_id"), "score")
