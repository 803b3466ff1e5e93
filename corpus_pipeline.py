"""Prepare a training corpus in stages, each written before the next one reads it.

The stages drop documents that are mostly boilerplate, cut repeated lines, keep
one document of each group of near copies, drop documents that hold benchmark
items, and encode what is left as tokens.

A NULL text counts as empty, and documents without a word are dropped with the
repeated lines. Rows repeated whole count as near copies of each other. Columns other than ``doc_id``, ``text`` and
``n_chars`` pass through unchanged, whatever their names; the last stage returns token ids instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm import byte_pairs, decontamination, line_dedup, quality_rules, similarity_join
from examlake.llm.jobs import read_vocabulary
from examlake.plans.refresh import Journal
from examlake.sources.lake import Lake, shared_dir
from examlake.sources.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality_rules.fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.judge_quality(docs, model).where("found.kept").select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat earlier ones; ``n_chars`` follows the new text. Documents left without a word go."""
    cut = line_dedup.remove_repeated_lines(docs)
    columns = {
        "text": F.col("found.text"),
        "n_chars": F.char_length("found.text").cast("long"),
    }
    cut = cut.where(F.col("found.text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.select(*[columns.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    first = similarity_join.similarity_classes(docs).where("first").select("id", "twin", "n_same")
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    kept = rows.join(first, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("twin")))
    once = kept.where("n_same = 1").select("row.*")
    repeated = kept.where("n_same > 1").select("row.*").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.drop_benchmark_copies(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as unsigned 32-bit integers."""
    found = byte_pairs.encode_texts(docs, read_vocabulary(), keep=["doc_id", "lang", "source"])
    return found.select("row.*", (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"), "found.ids")


STAGES = [
    ("quality rules", keep_prose),
    ("line dedup", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_copies),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is stored in the shared folder.

    With ``folder``, results go there, and a run that stopped goes on after its last finished stage.
    """
    folder = folder or f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    journal = Journal(spark, Lake.under(folder))
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        if not journal.done(str(number)):
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
            journal.record(str(number))
        docs = spark.read.parquet(path)
    return docs
