"""Corpus queries: each runs one operator over the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.llm import (class_model, exact_dedup, fingerprints, importance, language, mixing,
                           near_dedup, packing, sharding, suffix_dedup, token_alignment, warc)
from dockwatch.llm.common import read_corpus
from dockwatch.session import new_work_dir


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.decisions(read_corpus(spark, tables_dir, "documents")) \
        .withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mixing.mix(read_corpus(spark, tables_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken", "source")


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
                     ) -> DataFrame:
    """Every piece of every document in its training sequence."""
    return packing.pack(read_corpus(spark, tables_dir, "documents"), read_tokenizer(tokenizer_dir))


def balanced_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document in one of ``shards`` shards of nearly equal bytes."""
    placed = sharding.assign(read_corpus(spark, tables_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
                         "map_version")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, compared with the next document."""
    return fingerprints.compare_with_next(read_corpus(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared work folder and read them back."""
    path = new_work_dir(spark, "warc") + "/archives"
    warc.write_archives(read_corpus(spark, tables_dir, "pages"), path)
    return warc.page_report(warc.read_pages(spark, path))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document (``doc_id``) and every web page (``page_id``)."""
    docs = read_corpus(spark, tables_dir, "documents")
    texts = language.from_documents(docs).unionByName(
        language.from_pages(read_corpus(spark, tables_dir, "pages")))
    return language.identify(texts, language.fit(docs))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates it belongs to."""
    return near_dedup.classes(read_corpus(spark, tables_dir, "documents")).drop("text_key")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with what is left of it without passages that occur earlier."""
    return suffix_dedup.repeated_passages(read_corpus(spark, tables_dir, "documents")).drop("removed")


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return token_alignment.report(read_corpus(spark, tables_dir, "documents"),
                                  read_tokenizer(folder, "byte_bpe_50k.json"), pieces)


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles the benchmark's texts, and which tenth is drawn."""
    return importance.resample(read_corpus(spark, tables_dir, "documents"),
                               read_corpus(spark, tables_dir, "benchmark"))


def text_likelihoods(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """The log10 probability of every document; one of ``folds`` parts is kept out of training."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text",
                                                              (fold == 1).alias("held_out"))
    model = class_model.fit(docs.filter("NOT held_out"))
    return class_model.score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
