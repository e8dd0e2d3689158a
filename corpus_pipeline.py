"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is
written and read again before the next stage, so a lost executor or a stopped
run never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstar.llm.jobs import tokenizer_file
from flockstar.llm.packing import pack_documents
from flockstar.llm.quality_rules import judge
from flockstar.llm.repeated_passages import remove_repeated_passages
from flockstar.llm.secret_scan import find_secrets, masked
from flockstar.llm.simhash import near_duplicates
from flockstar.llm.staging import stage


_READ = ("doc_id", "text", "lang")


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage reads in one struct, so that none can clash with what a stage adds."""
    others = [docs[c] for c in docs.columns if c not in _READ]
    return docs.select(*[c for c in docs.columns if c in _READ], F.struct(*others, F.lit(None).alias("_")).alias("others"))


def _restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The inverse: ``columns`` as they were, but for ``n_chars``, which follows the text."""
    size = F.length("text").cast("long")
    return docs.select(*[size.alias(c) if c == "n_chars" else F.col(c) if c in _READ else F.col("others")[c].alias(c) for c in columns])


def drop_poor_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _restored(judge(_set_aside(docs)).where("kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: of least doc_id, then of least hash; rows without doc_id come last.

    Rows are found again by a hash of doc_id and text.  Rows that share it by chance
    are told apart by doc_id and a digest, so that none is lost; at worst one of them is kept too many.
    """
    rows = _set_aside(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), shingle=4, distance=4).select(
        F.col("doc_id").alias("row"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = groups.join(rows.select("row", "doc_id").distinct(), "row").groupBy("component_id").agg(F.min(place)["row"].alias("row"))
    kept = rows.join(first, "row", "left_semi").withColumn("digest", F.md5("text")).dropDuplicates(["row", "doc_id", "digest"])
    return _restored(kept, docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the passages that occur earlier; untouched texts keep their layout."""
    return _restored(remove_repeated_passages(_set_aside(docs), keep_layout=True), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    found = find_secrets(_set_aside(docs))
    return _restored(found.withColumn("text", masked(F.col("text"), F.col("secrets"))), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, source_dir), "corpus-" + name.replace(" ", "-"))
    return docs
