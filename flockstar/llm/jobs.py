"""One ready-made job per operator, over the ``documents`` table of a folder.

Each takes ``(spark, source_dir)`` and returns one row per document (or piece),
with digests in place of texts and token ids so that results stay small.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockstar.llm.byte_pairs import decode_documents, encode_documents
from flockstar.llm.packing import pack_documents
from flockstar.llm.prefix_hashes import compare_with_edits
from flockstar.llm.quality_rules import judge
from flockstar.llm.repeated_passages import remove_repeated_passages
from flockstar.llm.secret_scan import BASE_RULES, as_text, find_secrets
from flockstar.llm.simhash import near_duplicates
from flockstar.llm.staging import id_and_text, stage
from flockstar.llm.token_alignment import align_tokens, score_links
from flockstar.llm.token_counts import record_changes, token_totals
from flockstar.llm.token_files import read_token_files, write_token_files
from flockstar.llm.toxicity import toxicity
from flockstar.session import scratch_dir
from flockstar.sources.warehouse import Warehouse


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return id_and_text(spark.read.parquet(f"{source_dir}/documents.parquet"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and the least doc_id of its group of near-duplicates."""
    return near_duplicates(documents(spark, source_dir), shingle=4, distance=4)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of what is kept."""
    return remove_repeated_passages(documents(spark, source_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(documents(spark, source_dir), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return pack_documents(documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"), capacity=2048, end_id=0)


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids to compressed files, and describe each document as read back from them."""
    path = scratch_dir(spark, "token-files")
    write_token_files(documents(spark, source_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path, with_ids=False)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint, and how alike it is to those of an edited copy and of the next document."""
    return compare_with_edits(documents(spark, source_dir))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    texts = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge(texts, with_text=False).drop("lang")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds secrets, with the number of each basic kind."""
    found = find_secrets(documents(spark, source_dir))
    kinds = [r.kind for r in BASE_RULES]

    def of_kind(*names: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*names))

    return found.select("doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in kinds],
                        F.sha2(as_text(of_kind(*kinds)), 256).alias("base_sha256"), as_text(F.col("secrets")).alias("spans"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's toxicity; a quarter of the labels, chosen by doc_id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    texts = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    return toxicity(texts, labels).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_count_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals of all documents, of which an eighth came in as a draft, half as long, and was revised since."""
    ledger, file = Warehouse(spark, scratch_dir(spark, "token-counts")), tokenizer_file("byte_bpe_50k.json")
    table = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    revised = F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0
    draft = F.substring("text", F.lit(1), F.floor(F.length("text") / 2).cast("int"))
    record_changes(ledger, "all documents", file, "byte_bpe_50k", added=table.withColumn("text", F.when(revised, draft).otherwise(F.col("text"))))
    for _ in range(2):  # a batch that is sent again changes nothing
        record_changes(ledger, "revised texts", file, "byte_bpe_50k", added=table.where(revised), removed=table.where(revised).withColumn("text", draft))
    return token_totals(ledger)


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How two tokenizers' tokens cover each document, with a digest of the groups, and how common its links are."""
    aligned = align_tokens(documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return score_links(stage(aligned.select("*", digest).drop("groups"), "token-alignment"))
