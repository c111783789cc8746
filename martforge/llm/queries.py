"""The training-data operators applied to whole tables, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import decontamination, dialogues, near_duplicates, neighbours, packing, quality, secret_scan, token_alignment, token_counts, token_files, web_archive
from martforge.llm.tokenizer import tokenizer_file
from martforge.sources.tables import new_run_folder

SEQUENCE_TOKENS = 2048
GOOD_QUALITY = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one training sequence."""
    docs = _table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count("text", tokenizer_file("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and which items it holds parts of."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in as few training sequences as possible."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), 0, SEQUENCE_TOKENS)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token shards, and report position and checksum of every document read back."""
    folder = new_run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and a digest and list of their places."""
    found = secret_scan.scan(_table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_scan.PATTERNS), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def rotated_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view."""
    return dialogues.perspectives(_table(spark, tables_dir, "conversations"))


def is_held_out(doc_id: str) -> Column:
    """A quarter of all ids, whose labels are kept for measuring the classifier."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    return quality.fit(docs, labels.where(~is_held_out("doc_id")).select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_model(docs, _table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), quality.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and the one of each group to keep."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, and list the captures read back by URL and time.

    Pages are numbered in the order of their capture; one second is taken to pass between two.
    """
    pages = _table(spark, tables_dir, "pages").withColumn("captured_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.col("page_id")))
    folder = new_run_folder(spark, "web-archives")
    web_archive.write_archives(pages, folder)
    history = web_archive.capture_histories(web_archive.index_archives(spark, folder))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def aligned_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual each match is in the corpus.

    Every token covers at least one byte, so two tokens are linked at the end of each group.
    """
    docs = _table(spark, tables_dir, "documents")
    found = token_alignment.align_vocabularies(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
