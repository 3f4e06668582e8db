"""The document operators applied to a folder of tables, each ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcrumbs.llm import (bpe, exact_dedup, mixing, near_dedup, quality_rules, repeats, sharding, token_counts, toxicity,
                             vector_dedup)
from fleetcrumbs.sources.tables import read_table

# Sources in code-point order weigh 5, 2, 1, 5, 2, 1, ...
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TRAINING_VOCABULARY = "word_bpe_49k.json"
MAX_TOKENS = 512


def source_weight(position: int) -> int:
    return SOURCE_WEIGHTS[position % len(SOURCE_WEIGHTS)]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    mixed = mixing.mixture(read_table(spark, tables_dir, "documents"), source_weight)
    return mixed.select("row.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.size("shards")).alias("taken"))


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bytes and tokens of every document, and whether it exceeds a training window."""
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                          token_counts.token_count(docs["text"], COUNTING_VOCABULARY).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as a token count and hashes of both results."""
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode(docs["text"], TRAINING_VOCABULARY).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(F.col("ids"), TRAINING_VOCABULARY))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def copied_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier document has too, as counts and a hash."""
    cut = repeats.without_copied_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "n_spans")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that occur again anywhere, as counts and a hash."""
    cut = repeats.without_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts of every document and whether it is kept."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents")).drop("cleaned")


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with shards of near-equal bytes."""
    placed = sharding.balanced_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def toxicity_model(docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel | float:
    """A model of the ``toxic`` labels, without those of held-out documents."""
    labels = read_table(docs.sparkSession, tables_dir, "labels")
    return toxicity.fit(docs, labels.where(~toxicity.held_out(labels["doc_id"])))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, and which documents' labels were not learned from."""
    docs = read_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", toxicity.held_out(docs["doc_id"]).alias("held_out"),
                         toxicity.toxicity(docs["text"], toxicity_model(docs, tables_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to: 85 % of the three-word shingles in common."""
    docs = read_table(spark, tables_dir, "documents")
    return near_dedup.near_duplicates(docs, width=3, percent=85).drop("text_hash")


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with the group of near duplicates it belongs to: a cosine of 0.95 or more links two."""
    return vector_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"))
