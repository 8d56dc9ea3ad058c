"""The corpus operators over a folder of tables, each with a compact result.

Every job reads ``{data_dir}/{table}.parquet`` whole and returns one row per document, page or
hit. Long outputs (token ids, decoded texts) come as SHA-256 digests, in lower-case hex, so
that runs can be compared; the operators themselves return them in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift import session
from airsift.llm import (alignment, credentials, exact_duplicates, mixing, near_duplicates, page_text,
                         personal_data, quality, sharding, tokens, toxicity, vector_search)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """A third of the documents, by a checksum of the id, whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of e-mail and IP addresses, card and phone numbers per document, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    return personal_data.personal_data_digest(found)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of the token ids and of the decoded text per document."""
    path = tokenizer or tokens.tokenizer_file()
    found = tokens.decode(tokens.encode(_table(spark, data_dir, "documents"), path), path)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page without the matter around it."""
    return page_text.main_text(_table(spark, data_dir, "pages")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def scan_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets per document. A lasting ``ledger`` path makes later scans skip known contents;
    by default each run starts a new one."""
    path = f"{ledger or session.work_dir(spark, 'secret-ledger')}"
    found = credentials.scan_versions(_table(spark, data_dir, "documents"), path, ["doc_id"])
    return credentials.credential_digest(found)


def grade_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and grade of every document."""
    return toxicity.toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), held_out())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return vector_search.top_k(_table(spark, data_dir, "embeddings"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document and whether it is the one to keep."""
    return exact_duplicates.exact_duplicates(_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score between 0 and 1 for every document."""
    return quality.quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), held_out())


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, its number there, and its shard once there is one more."""
    return sharding.shards(_table(spark, data_dir, "documents"))


def align_tokenizers(spark: SparkSession, data_dir: str, byte_level: str | None = None,
                     pieces: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer match in every document."""
    return alignment.align_tokenizers(_table(spark, data_dir, "documents"),
                                      byte_level or tokens.tokenizer_file("byte_bpe_50k.json"),
                                      pieces or tokens.tokenizer_file("piece_bpe_32k.model"))
