"""Jobs over the corpus tables; each takes (spark, sf_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.benchmark_overlap import with_benchmark_overlap
from wordloom.llm.byte_pairs import byte_pair_round_trip
from wordloom.llm.chat_format import conversations_from_turns, format_chats, read_masked, read_turns
from wordloom.llm.fill_in_middle import restored, with_middles_last
from wordloom.llm.fingerprint_groups import document_groups
from wordloom.llm.line_spread import without_boilerplate
from wordloom.llm.passage_dedup import without_repeated_passages
from wordloom.llm.quality_rules import judge, statistics
from wordloom.llm.set_join import similarity_classes
from wordloom.llm.substring_dedup import without_repeated_bytes
from wordloom.llm.token_counts import with_token_counts
from wordloom.llm.url_rules import Rule, judge_urls
from wordloom.session import checkpoint_root

#: Longest context, in tokens, that a text may fill.
CONTEXT_TOKENS = 2048
#: How byte-level BPE vocabularies cut texts into words: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
URL_RULES = [
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_file("word_bpe_49k.json"), CONTEXT_TOKENS).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_byte_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests that show both are exact."""
    docs = table(spark, sf_dir, "documents")
    coded = docs.select("doc_id", byte_pair_round_trip(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), SPLIT_PATTERN).alias("c"))
    n_tokens = (F.octet_length("c.tokens") / 4).cast("long")
    return coded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("c.tokens", 256).alias("ids_sha256"), F.sha2("c.decoded", 256).alias("decoded_sha256"))


def document_fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by fingerprints of three-word shingles that differ in at most three bits."""
    groups = document_groups(table(spark, sf_dir, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", "fingerprint", "component_id")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations, given one row per turn, formatted for training and read back from the formatted text."""
    chats = format_chats(conversations_from_turns(turns)).withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = chats.withColumn("loss", read_masked(F.col("formatted"), F.col("loss_spans")))
    return learned.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that also stand in benchmark items, and which documents these contaminate."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = with_benchmark_overlap(docs, table(spark, sf_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics of every document, and whether it is kept."""
    checkpoint_root(spark)
    docs = table(spark, sf_dir, "documents").select("doc_id", "lang", "source", statistics(F.col("text")).alias("s"))
    described = docs.select("doc_id", "lang", "source", "s.*").checkpoint()
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(described).select("doc_id", *counts, "base_failed", "kept", "distance")


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that stand on many sites."""
    return without_boilerplate(table(spark, sf_dir, "documents").select("doc_id", "text", "source")).drop("source")


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 13-word windows that an earlier document holds."""
    out = without_repeated_passages(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that the corpus holds more than once."""
    out = without_repeated_bytes(table(spark, sf_dir, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return out.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_middles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document cut for fill-in-the-middle training, with digests of the output and of the text restored from it."""
    cut = with_middles_last(table(spark, sf_dir, "documents").select("doc_id", "text"))
    back = F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256")
    output = F.sha2("output", 256).alias("output_sha256")
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", output, back)


def document_similarity_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of every document among those that share four fifths of their five-word shingles."""
    return similarity_classes(table(spark, sf_dir, "documents")).select("doc_id", "n_shingles", "component_id")
