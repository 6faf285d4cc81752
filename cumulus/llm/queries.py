"""Ready-to-run jobs on a folder that holds the corpus tables as Parquet.

Tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
Every job reads its whole tables.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import archives, clusters, decontaminate, jaccard, manifest, mixing, ordinal, passages, pieces, rules, shards, toxicity
from cumulus.llm.labelled import labelled_sample
from cumulus.session import fresh_dir

SHARDS = 24
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
MIX_SHARE = 1.5
MOST_EPOCHS = 2
KEEP_CHANCE = 0.5
TOKENIZER_FILE = "piece_bpe_32k.model"
TOXIC_CHANCE = 0.3
CLUSTERS = 40
CLUSTER_ROUNDS = 5
VECTOR_WIDTH = 64


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, from hostile (0) over junk (1) to good (2), and which to keep."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 1, 0).otherwise(1 + F.col("quality"))
    model = ordinal.fit_grades(labelled_sample(docs, labels, grade))
    return ordinal.grade_documents(docs, model).withColumn("kept", F.col("top_chance") >= KEEP_CHANCE)


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among ``SHARDS``, and the shard it would have with one more."""
    tree = shards.shard_tree(SHARDS)
    text = F.coalesce("text", F.lit(""))
    # What is asked of the text is computed first, so that texts themselves are never shuffled.
    facts = [(F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")]
    placed = shards.place_in_shards(_table(spark, folder, "documents").select("doc_id", *facts), tree)
    more = shards.shard_of(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), shards.grown(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", more.alias("grown_shard"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether base rules and the trees fitted to quality labels keep it."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return rules.judge_documents(docs, rules.fit_rules(labelled_sample(docs, labels, F.col("quality"))))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document loses because an earlier place has the same passage, and a digest of the rest."""
    kept = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document, read with the pieces of a sentencepiece model as a unigram vocabulary."""
    vocabulary = pieces.Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.count_tokens(_table(spark, folder, "documents"), vocabulary)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document under links of nine tenths similarity on three-word shingles."""
    return jaccard.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark passage."""
    return decontaminate.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of every document."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_EPOCHS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with an index, look each one up again, and describe its record."""
    out = fresh_dir(spark, "archives")
    places = archives.write_archives(_table(spark, folder, "pages"), out)
    records = archives.read_records(places, archives.write_index(places, out), out)
    read = F.col("payload").isNotNull()
    return records.select(
        F.col("id").alias("page_id"),
        F.when(read, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(read, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle proof for every document, and whether it still holds after some texts were tampered with.

    Documents whose id has a checksum that 3 divides get their text lower-cased, as a careless clean-up
    would. Their changed digests are checked against the siblings and the root of the original dataset.
    """
    docs = _table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0) & (changed != F.col("text"))
    leaf = manifest.digest_of(*fields, "text")
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, manifest.digest_of(*fields, changed)).alias("tampered"))
    proved = manifest.merkle_manifest(leaves, tree="lang", order="doc_id")
    folded = manifest.folded(F.coalesce("tampered", "leaf"), "path")
    checked = proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest("path").alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from three quarters of the labels; the others test it."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out), F.col("toxic"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_CHANCE).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding after a few rounds of exact k-means."""
    return clusters.cluster_vectors(_table(spark, folder, "embeddings"), CLUSTERS, CLUSTER_ROUNDS, VECTOR_WIDTH, seed="2:")
