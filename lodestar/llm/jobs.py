"""One function per job, taking ``(spark, folder)`` and returning a DataFrame.

Each job applies one operator to a whole table of the folder and returns one
row per document, or one per finding, with the document's id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import (alignment, decontamination, hard_negatives, jaccard_join, language_id, language_model, licences, mixing, personal_data,
                          quality, repeats, sharding, word_tokens)
from lodestar.llm.tables import id_remainder, read_documents
from lodestar.sources.tables import table_path


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items: one row per document and item."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    items = spark.read.parquet(table_path(folder, "benchmark"))
    found = decontamination.find_items(documents, "text", items, "item_id", "text")
    return documents.select("doc_id", F.xxhash64("text").alias("key")).join(found, "key").select("doc_id", "item_id", "start", "similarity")


def jaccard_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and its group of near copies."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    return jaccard_join.link_similar(documents, "doc_id", "text", ["doc_id"]).select("row.doc_id", "n_shingles", "component_id")


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by compression; a fifth of the documents is held out from learning."""
    documents = read_documents(spark, folder).select("doc_id", "text", "lang")
    held_out = id_remainder("doc_id", 5) == 0
    samples = language_id.sample_texts(documents.where(~held_out), "text", "lang")
    dictionaries = {lang: language_id.dictionary_text(texts) for lang, texts in samples.items()}
    found = language_id.identify_language(documents.select("doc_id", held_out.alias("held_out"), "text"), "text", dictionaries)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "accepted")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text figures and whether the learned quality rules keep it."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    judged = quality.judge_quality(documents, "text")
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality",
    )


def language_model_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability by token counts and by the trained model; a seventh is held out from learning."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    held_out = id_remainder("doc_id", 7) == 2
    model = language_model.fit_language_model(documents.where(~held_out), "text")
    scored = language_model.score_texts(documents.select("doc_id", held_out.alias("held_out"), "text"), "text", model)
    return scored.select(
        "row.doc_id", "row.held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score",
    )


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement in the documents, with its family."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    model = licences.train_licence_model(licences.sample_paragraphs(documents, "text"))
    return licences.find_licences(documents, "text", model).select(
        "row.doc_id", "paragraph", "family", "probability", "template_share")


def source_mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed by source: small sources are read up to twice, and the largest once."""
    words = F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+"))
    documents = read_documents(spark, folder).select("doc_id", "source", words.alias("n_tokens"))
    return mixing.mix_sources(documents, "source", "n_tokens").select(
        "row.doc_id", "row.source", "row.n_tokens", "pass", "block", "turn")


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts by kind, a digest of the plain finds, and all spans."""
    found = personal_data.find_personal_data(read_documents(spark, folder).select("doc_id", "text"), "text")
    counts = [
        F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select("row.doc_id", *counts, F.sha2("plain", 256).alias("base_sha256"), "spans")


def repeat_removal_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left once 400-byte strings that recur are removed."""
    cut = repeats.remove_repeats(read_documents(spark, folder).select("doc_id", "text"), "text", 400)
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sharding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 8 shards that depend on its id alone."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.with_shards(documents, "doc_id", 8).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard",
    )


def _tokenizer_file(name: str, folder: str | None) -> bytes:
    """A file of the tokenizer folder, which the environment variable TOKENIZER_DIR names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_alignment_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut each document, and how common its token pairs are."""
    aligned = alignment.align_texts(
        read_documents(spark, folder).select("doc_id", "text"), "text",
        _tokenizer_file("byte_bpe_50k.json", tokenizers).decode(), _tokenizer_file("piece_bpe_32k.model", tokenizers))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    columns = aligned.select("row.doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), digest.alias("groups_sha256"), "links")
    return alignment.with_link_counts(columns, "links").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def word_tokens_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's tokens in a vocabulary of lower-case words, and of the text decoded from them."""
    tokenizer = _tokenizer_file("word_bpe_49k.json", tokenizers).decode()
    encoded = word_tokens.encode_texts(read_documents(spark, folder).select("doc_id", "text"), "text", tokenizer)
    decoded = word_tokens.decode_ids(encoded.select("row.doc_id", "ids"), "ids", tokenizer)
    return decoded.select(
        "row.doc_id", F.size("row.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("row.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def hard_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding.

    The labels of every seventh row are moved on by one, so that close rows of
    different labels exist.
    """
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_negatives(
        vectors.withColumn("label", moved), "vec_id", "embedding", "label", F.col("vec_id") % 50 == 0)
