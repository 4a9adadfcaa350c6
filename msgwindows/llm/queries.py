"""The text operators applied to whole tables, as functions of ``(spark, base_dir)``.

``base_dir`` holds ``documents.parquet``, ``labels.parquet``, ``embeddings.parquet`` and
``pages.parquet``. Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import workspace
from ..sources.tables import read_table
from . import byte_bpe, near_vectors, packing, passages, quality, shuffling, simhash, surrogates, token_rollup, toxicity, url_filter
from .shared import share_file

#: (verdict, host, path): organisations are allowed but for two parts of one site, and one language of the .com hosts each way.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after committing all documents to a new rollup."""
    docs = read_table(spark, base_dir, "documents").withColumn("sign", F.lit(1))
    rollup = token_rollup.TokenRollup(spark, workspace.run_dir(spark, "token_totals"))
    rollup.commit("documents", token_rollup.token_changes(docs, _vocabulary("word_bpe_49k.json"), "word_bpe_49k"))
    return rollup.totals()


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, and whether base rules and the robust outlier test keep it."""
    found = quality.judged(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every embedding by cosine similarity of at least 0.95."""
    return near_vectors.near_vectors(read_table(spark, base_dir, "embeddings"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training windows, with a checksum of its token ids."""
    pieces = packing.packed_windows(read_table(spark, base_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    found = simhash.near_copies(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    ranks = share_file(spark, _vocabulary("byte_bpe_multi_50k.tiktoken"))
    both = read_table(spark, base_dir, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("both"))
    return both.select("doc_id", "both.*").select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("bytes", 256).alias("decoded_sha256"))


def documents_with_surrogates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced; the key comes from SURROGATE_KEY, or is new for the run."""
    key = os.environ.get("SURROGATE_KEY") or os.urandom(32).hex()
    return surrogates.with_surrogates(read_table(spark, base_dir, "documents"), key)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.judged_urls(read_table(spark, base_dir, "pages"), URL_RULES)


def toxicity_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities of low quality and toxicity of every document, and whether it is kept."""
    found = toxic_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return found.select("doc_id", "p_low_quality", "p_toxic", "kept")


def toxic_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` judged by the chain low quality, then toxic: the categories that ``labels`` state."""
    labels = labels.withColumn("low_quality", 1 - F.col("quality"))
    return toxicity.judged_toxicity(docs, labels, ["low_quality", "toxic"], reject="toxic")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document holds as well."""
    return passages.repeated_passages(read_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where a uniform shuffle of all documents into eight shards puts each one, with its size and checksum."""
    found = shuffling.shuffled(read_table(spark, base_dir, "documents"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return found.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
