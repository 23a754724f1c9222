"""Corpus jobs: each applies one operator to whole stored tables, ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.llm import exact_dedup, main_text, mixing, near_dedup, packing, quality_rules, quality_vote, repeats
from pennant.llm import secrets, token_files, toxicity
from pennant.llm.common import bucket_of, labelled_sample, table
from pennant.session import work_path

#: Scores from here on count as label 1.
DECISION = 0.3
#: The most labelled documents that a model learns from.
TOXICITY_SAMPLE, QUALITY_SAMPLE = 10_000, 4_096


def byte_bpe_ranks(folder: str | None = None) -> bytes:
    """The rank file of the byte-level BPE vocabulary in ``folder``, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), byte_bpe_ranks())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return main_text.main_text(table(spark, folder, "pages"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with an equal text stays."""
    return exact_dedup.mark_duplicates(table(spark, folder, "documents")) \
        .select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, named by its smallest document id."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, by a model that never saw the held-out rows' labels."""
    docs, split = table(spark, folder, "documents"), bucket_of("doc_id", 4)
    sample = labelled_sample(docs, table(spark, folder, "labels"), "toxic", split != 2, TOXICITY_SAMPLE)
    return toxicity.score(docs, toxicity.fit(sample)) \
        .select("doc_id", (split == 2).alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind, and where they are."""
    return secrets.summarised(secrets.find_secrets(table(spark, folder, "documents")))


def quality_model(spark: SparkSession, folder: str) -> quality_vote.Neighbours:
    """The labelled neighbours of the table's documents, without the held-out rows."""
    return quality_vote.fit(labelled_sample(table(spark, folder, "documents"), table(spark, folder, "labels"),
                                            "quality", bucket_of("doc_id", 5) != 0, QUALITY_SAMPLE))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document by its labelled neighbours, which never include held-out rows."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return quality_vote.with_score(docs, quality_model(spark, folder)) \
        .select("doc_id", (bucket_of("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
                (F.col("quality_score") >= DECISION).cast("int").alias("predicted"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 400 bytes or more that occur anywhere else.

    Where a cut splits a character, ``text`` has a replacement character; the hash is of the bytes themselves.
    """
    found = repeats.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, thinned and repeated so that small sources weigh more, in random order."""
    docs = table(spark, folder, "documents")
    return mixing.mix(docs, mixing.repetition_rates(docs))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, and whether fixed limits and its language and source's usual range let it stay."""
    return quality_rules.apply_rules(table(spark, folder, "documents"))


def byte_bpe_json(folder: str | None = None) -> str:
    """The tokenizer description of the byte-level BPE in ``folder``, by default ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def stored_tokens(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files below ``target``, and list what the files hold."""
    target = target or work_path(spark, "token_files")
    token_files.write_tokens(table(spark, folder, "documents"), byte_bpe_json(), target)
    return token_files.read_documents(spark, target).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
