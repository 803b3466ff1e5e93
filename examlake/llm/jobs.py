"""The text operators applied to the stored tables of a data folder.

Each job reads its whole tables, runs one operator and reduces the operator's
texts, spans and token ids to counts and digests, which are small to keep and
enough to compare two runs.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.llm import (
    byte_pairs,
    chat_trees,
    decontamination,
    licenses,
    line_dedup,
    main_text,
    packing,
    personal_data,
    quality_rules,
    similarity_join,
    substring_dedup,
    token_alignment,
    whitening,
)
from examlake.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: The token that ends a document in a packed sequence.
END_TOKEN = 1


def read_vocabulary(folder: str | None = None, name: str = BYTE_VOCABULARY) -> str:
    """The JSON text of a vocabulary in ``folder``, by default $TOKENIZER_DIR."""
    return _read_file(folder, name).decode()


def _read_file(folder: str | None, name: str) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def substring_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words stand in passages of 20 words that start earlier, and what is left."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "found.n_words", "found.n_removed", F.sha2("found.text", 256).alias("kept_sha256"))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its text without repeated and nearly repeated lines."""
    kept = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "found.n_lines", "found.n_removed", "found.text")


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span.kind == kind


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, undisguised personal data by kind and the spans of all that was found."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    found = found.select("row.doc_id", "found.spans")
    plain = F.filter("spans", lambda s: ~s.disguised)
    counts = [
        F.size(F.filter("plain", _of_kind(kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.withColumn("plain", plain).select(
        "doc_id",
        *counts,
        F.sha2(_span_list(F.col("plain")), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size("plain")).cast("long").alias("n_disguised"),
    )


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with weights fitted on the pages that name their article."""
    pages = read_table(spark, data_dir, "pages")
    found = main_text.extract_main_text(pages, main_text.fit_weights(pages), keep=["page_id", "url"])
    return found.select("row.*", "found.text", F.char_length("found.text").cast("long").alias("n_chars"))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its counts and whether it is kept, with the line model fitted on labelled documents."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality_rules.fit_line_model(docs, labels)
    return quality_rules.judge_quality(docs, model, keep=["doc_id"]).select("row.doc_id", "found.*")


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document and benchmark item that it holds, with the score and where it begins."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return decontamination.find_benchmark_items(docs, benchmark)


def similarity_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its class of near copies and its number of links."""
    classes = similarity_join.similarity_classes(read_table(spark, data_dir, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id", "n_links", "n_linked_texts")


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and document lines that are known licences or licence notices."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def byte_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, digests of its token ids and of the text decoded from them."""
    vocabulary = read_vocabulary()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = byte_pairs.encode_texts(docs, vocabulary, keep=["doc_id"]).select("row.doc_id", "found.ids")
    decoded = byte_pairs.decode_texts(ids, vocabulary)
    return decoded.select(
        "row.doc_id",
        (F.octet_length("row.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("row.ids", 256).alias("ids_sha256"),
        F.sha2("found.text", 256).alias("decoded_sha256"),
    )


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.cut_into_pieces(docs, read_vocabulary(name=WORD_VOCABULARY), END_TOKEN)
    packed = packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 strongest directions of all embeddings, each scaled to variance one."""
    whitened = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return whitened.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").cast("long"))


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how the tokens of the byte-level and the piece vocabulary meet."""
    docs = read_table(spark, data_dir, "documents")
    pieces = _read_file(None, PIECE_VOCABULARY)
    found = token_alignment.align_tokens(docs, read_vocabulary(), pieces, keep=["doc_id"])
    digest = F.when(F.col("found.groups") == "", "").otherwise(F.sha2("found.groups", 256))
    numbers = [f"found.{name}" for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return found.select("row.doc_id", *numbers, digest.alias("groups_sha256"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format stored conversations (conv_id, turn, role, text), each turn a reply to the one before.

    Returns what reading the formatted text gives back: turns, the text under
    the loss mask, their digests, and the length of the whole.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    name = F.coalesce(F.col("conv_id").cast("string"), F.lit("none"))
    numbered = conversations.select(name.alias("name"), "role", "text", F.row_number().over(order).alias("n"))
    messages = numbered.select(
        F.concat_ws(":", "name", "n").alias("id"),
        F.when(F.col("n") > 1, F.concat_ws(":", "name", F.col("n") - 1)).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
    trees = chat_trees.format_trees(messages)
    read = trees.select(
        F.when(~F.col("root").startswith("none"), F.split("root", ":")[0]).cast("long").alias("conv_id"),
        chat_trees.read_turns(F.col("formatted")).alias("turns"),
        chat_trees.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        "formatted",
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
