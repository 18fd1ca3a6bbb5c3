"""Each operation of this package applied to a folder of tables.

Every function takes (spark, tables_dir), reads whole tables and returns what
the operation decides about each row. Digests stand for long outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table
from . import boilerplate, language_model, neighbours, packing, placement, repetition, simhash, tokens, warc

VOCABULARY = "byte_bpe_50k.json"
SHARDS = 64


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text, decode the ids again, and give a digest of both."""
    path = tokens.vocabulary_path(VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", tokens.round_trip_column("text", path).alias("_both"))
    return docs.select("doc_id", "_both.*").select(
        "doc_id",
        tokens.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every text and whether the quality rules keep it."""
    return repetition.judge(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur all over its source."""
    docs = boilerplate.drop_site_boilerplate(read_table(spark, tables_dir, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences, with a digest of its ids."""
    return packing.pack(_pieces(read_table(spark, tables_dir, "documents")).drop("ids"))


def _pieces(docs: DataFrame) -> DataFrame:
    ids = docs.select("doc_id", packing.token_ids("text", tokens.vocabulary_path(VOCABULARY)).alias("ids"))
    return packing.cut(ids).withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Every piece with its token ids and its place; a sequence is its pieces in the order of ``offset``."""
    return packing.pack_with_ids(_pieces(docs))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth id."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, repeated payloads as revisits, and digest the payloads read back."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    name = lambda page_id: F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))
    marked = warc.mark_revisits(pages, "page_id", "payload")
    records = marked.select(
        name(F.col("page_id")).alias("record_id"),
        "record_type",
        F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        name(F.col("refers_to")).alias("refers_to"),
        "payload_digest",
        "payload",
    )
    path = scratch_path(spark, "archives")
    warc.write_archives(records, path)
    page_of = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return warc.read_digests(spark, path).select(
        page_of("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page_of("refers_to")).alias("refers_to"),
    )


def placed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id")
    return placement.place(docs, ["doc_id"], [f"shard-{i:03d}" for i in range(SHARDS)])


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by a model of nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return language_model.score(docs, ~F.col("held_out"))
