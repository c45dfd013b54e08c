"""Jobs over the tables of a folder, each taking ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netstats.llm import (chat, chunk_encoding, exact_dedup, length_histogram, licences, merkle,
                          packing, phrases, simhash, topk_search, toxicity, url_trust, warc)
from netstats.operators.iterate import materialize, scratch_path

ALLOWED_URLS = ["example.net/en/", "org/fr/"]
BLOCKED_URLS = ["net/", "example.com/de/"]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page, by rules and by trust along host links."""
    return url_trust.judge_pages(_table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, white space aside, and which one stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences and licence notices in every document."""
    return licences.scan_licences(_table(spark, folder, "documents"), licences.known_licences(spark))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, exactly."""
    vectors = materialize(topk_search.integer_vectors(_table(spark, folder, "embeddings"), scale=256))
    return topk_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def context_limit_table(spark: SparkSession, folder: str) -> DataFrame:
    """Documents by encoded length, with what every context limit would cut."""
    lengths = length_histogram.encoded_lengths(_table(spark, folder, "documents"))
    return length_histogram.context_limits(length_histogram.length_histogram(lengths))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), capacity=1024)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    encoded = chunk_encoding.encode_documents(_table(spark, folder, "documents"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_index(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ExampleIndex:
    """Learn from the labels of ``folder``, leaving out a fifth of the ids for evaluation."""
    labels = _table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    return toxicity.build_index(docs, labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, with the labelled documents that say so."""
    docs = _table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_index(spark, folder, docs))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the learned text, read back from formatted conversations."""
    done = chat.format_conversations(turns)
    read = done.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                       chat.learned_text(F.col("segments")).alias("learned"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that belong together most in each language."""
    return phrases.collocations(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, then list what the archives hold, page by page."""
    archives = warc.write_archives(_table(spark, folder, "pages"), scratch_path(spark))
    return warc.read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document, tried on a fifth of them with their capitals changed."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return merkle.manifest(_table(spark, folder, "documents"), claimed=F.when(
        changed, F.translate("text", upper, upper.lower())).otherwise(F.col("text")))
