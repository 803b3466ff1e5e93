"""Chat trees; all messages are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from examlake.llm.chat_trees import format_trees, read_loss_text, read_turns

SCHEMA = "id string, parent string, role string, text string, score double"


def test_best_branches_read_back_as_written(spark):
    marks = "hi <turn x> \\ </turn> <\\turn> <\\\\/turn"
    messages = [
        ("a", None, "user", marks, None),
        ("b", "a", "assistant", "worse", 1.0),
        ("c", "a", "assistant", marks, 2.0),
        ("d", "c", "us er>", None, 0.0),
        ("e", "d", "assistant", "é\nq", 0.0),
        ("f", "lost", "assistant", "alone", 0.0),
        ("g", "h", "user", "in a circle", 0.0),
        ("h", "g", "user", "in a circle", 0.0),
    ]
    trees = format_trees(spark.createDataFrame(messages, SCHEMA)).select(
        "leaf",
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    found = {r.leaf: ([tuple(t) for t in r.turns], r.loss) for r in trees.collect()}
    best = [("user", marks), ("assistant", marks), ("us er>", ""), ("assistant", "é\nq")]
    assert found == {"e": (best, marks + "é\nq"), "f": ([("assistant", "alone")], "alone")}


def test_no_messages(spark):
    assert format_trees(spark.createDataFrame([], SCHEMA)).count() == 0
