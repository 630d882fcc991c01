"""Prepares a document corpus for training, stage by stage.

Every stage works on all documents that the one before kept.  Between stages
the documents are written as Parquet to the shared checkpoint folder, so a
lost executor repeats part of one stage at most.

All stages but the last return the columns they were given, unchanged except
for the text and its length, whatever the columns are called.  Null texts
count as empty, equal rows are treated alike, and empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.benchmark_overlap import with_benchmark_overlap
from wordloom.llm.byte_pairs import byte_pair_round_trip
from wordloom.llm.fingerprint_groups import with_groups
from wordloom.llm.line_spread import without_boilerplate
from wordloom.llm.quality_rules import keep_good
from wordloom.llm.queries import SPLIT_PATTERN, table, tokenizer_file
from wordloom.session import new_work_dir


def apart(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage uses, and all others in ``rest``, where no working column can replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others, F.lit(None).alias("")).alias("rest"))


def together(done: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns again, in their order."""
    rest = done.schema["rest"].dataType.fieldNames()
    return done.select(*(F.col("rest").getField(c).alias(c) if c in rest else F.col(c) for c in columns))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    Null languages and sources form groups of their own.
    """
    return keep_good(docs)


def without_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that stand on many sites, but for their first occurrence.

    The first is that of least doc_id and position; null texts stay null.
    """
    cleaned = together(without_boilerplate(apart(docs, "doc_id", "text", "source")), docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of least id of each group of near duplicates; of rows that share this id, one.

    Texts without words are near duplicates of each other.
    """
    grouped = with_groups(apart(docs, "doc_id", "text"), shingle=3, distance=3)
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return together(first.dropDuplicates(["group"]), docs.columns)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that benchmark items contaminate; documents without words never are."""
    found = with_benchmark_overlap(apart(docs, "text"), table(spark, sf_dir, "benchmark"))
    return together(found.where("NOT contaminated"), docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them restores its text; a null text has none."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = docs.select("doc_id", "lang", "source", "text", byte_pair_round_trip(F.col("text"), ranks, SPLIT_PATTERN).alias("c"))
    exact = F.col("c.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = (F.octet_length("c.tokens") / 4).cast("long")
    return coded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), F.col("c.tokens").alias("tokens"), exact.alias("exact"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_boilerplate_lines),
    ("near duplicates", one_of_each_group),
    ("decontamination", without_benchmark_texts),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = new_work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
