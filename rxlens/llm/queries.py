"""Each corpus operator over the whole of its table: functions of ``(spark, data_folder)``.

Results carry ids, counts and digests; the operators themselves return texts,
spans, token ids and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm.chat_samples import render_chats
from rxlens.llm.language_id import identify_languages, learn_profiles
from rxlens.llm.near_duplicates import near_duplicate_components
from rxlens.llm.nearest_neighbours import nearest_neighbours
from rxlens.llm.repeated_passages import without_repeated_passages
from rxlens.llm.sequence_packing import pack, token_pieces
from rxlens.llm.source_divergence import source_divergence
from rxlens.llm.source_mixing import plan_mix, rotating_schedule
from rxlens.llm.tokens import read_tokenizer
from rxlens.llm.top_k_search import top_k_search
from rxlens.llm.vector_blocks import usable
from rxlens.llm.vector_clusters import cluster_vectors
from rxlens.llm.web_archives import payload_digest, read_archives, resolve_revisits, write_archives
from rxlens.plans.broadcast import settle
from rxlens.session import scratch_location


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the rest joined by single spaces."""
    kept = without_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every 20th embedding, over components in whole 64ths."""
    rows = usable(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    rows = rows.select("id", F.transform("vector", lambda x: F.floor(x * 64.0)).alias("vector"))
    return top_k_search(rows, rows.where("id % 20 = 0"), k=20)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings found for every 100th one."""
    rows = usable(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest_neighbours(rows, rows.where("id % 100 = 0"), k=10)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document's token ids stands among packed sequences of 1024."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = token_pieces(_table(spark, folder, "documents"), tokenizer, end_id=2)
    return pack(settle(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources, weighted 5, 2, 1 in turn, takes of every document, in training order."""
    documents = _table(spark, folder, "documents")
    plan = plan_mix(documents, rotating_schedule(documents))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "position")


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labels of two thirds of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    profiles = learn_profiles(documents.where(~held_out))
    predicted = identify_languages(documents.select("doc_id", "text"), profiles)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations that begin no longer one, as training text."""
    return render_chats(_table(spark, folder, "conversations"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, over components in whole 1024ths, with inertias and a digest of its centroid."""
    rows = usable(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    rows = rows.select("id", F.transform("vector", lambda x: F.floor(x * 1024.0)).alias("vector"))
    assigned, clusters = cluster_vectors(rows, k=8, rounds=10, seed=3)
    total = clusters.agg(F.sum("inertia").alias("inertia"))
    clusters = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    )
    found = assigned.join(F.broadcast(clusters.join(total)), "cluster")
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of all pages hold for each: its payload's size and digest, and the page that it revisits."""
    location = scratch_location(spark, "archives")
    write_archives(_table(spark, folder, "pages"), location, least_bytes=0)
    about = {"payload_bytes": F.octet_length("payload").cast("bigint"), "payload_digest": payload_digest(F.col("payload"))}
    records = settle(read_archives(spark, location).withColumns(about).drop("payload"))
    return resolve_revisits(records, list(about)).select("page_id", *about, "record_type", "refers_to")


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ, and the ten terms that mark each of them most."""
    return source_divergence(_table(spark, folder, "documents"))
