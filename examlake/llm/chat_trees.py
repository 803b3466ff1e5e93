"""Format trees of chat messages as training conversations.

A message names the message it replies to. Self-joins that double their reach
list the messages on the way from each leaf to its root; branches are ranked by
the sum of their messages' scores, and the best ones of each tree are formatted.

The template puts each message between ``<turn ROLE>`` and ``</turn>``, one
message after the other on new lines. Where a text holds such a mark itself, a
backslash is put into it; texts that already look escaped get one more, so that
``read_turns`` gives back every text as it was.

NULL roles and texts count as empty and NULL scores as 0. A message whose parent
is missing starts a tree. Messages that repeat an id are dropped but for the
smallest; messages that reply to each other in a circle belong to no tree. Ties
between branches go to the smallest leaf id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.llm.storage import stored

TRAINED_ROLES = ("assistant",)
_TURN = r"(?s)<turn ([^>]*)>(.*?)</turn>"


def escape(text: Column) -> Column:
    """Put one backslash after the ``<`` of every turn mark, escaped or not."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def branches(messages: DataFrame) -> DataFrame:
    """Rows (leaf, id, distance) for every message on the way from a leaf to its root.

    ``messages`` has unique ``id`` and ``parent``, NULL at a root. Each round
    doubles the distance covered, so a tree of depth d takes log2(d) rounds.
    """
    jumps = messages.where("parent is not null").select("id", F.col("parent").alias("up")).transform(stored)
    replied = jumps.select(F.col("up").alias("id")).distinct()
    leaves = messages.select("id").join(replied, "id", "left_anti")
    paths = leaves.select(F.col("id").alias("leaf"), "id", F.lit(0).alias("distance"))
    reach, n_messages = 1, messages.count()
    while reach <= n_messages and not jumps.isEmpty():
        further = paths.join(jumps, "id").select(
            "leaf", F.col("up").alias("id"), (F.col("distance") + reach).alias("distance")
        )
        paths = paths.unionByName(further).transform(stored)
        next_jumps = jumps.select(F.col("id").alias("from"), F.col("up").alias("id"))
        jumps = next_jumps.join(jumps, "id").select(F.col("from").alias("id"), "up").transform(stored)
        reach *= 2
    return paths


def format_trees(messages: DataFrame, per_tree: int = 1, trained_roles: tuple[str, ...] = TRAINED_ROLES) -> DataFrame:
    """Format the ``per_tree`` best branches of every tree.

    ``messages`` has the columns id, parent, role, text and score. Returns
    (root, leaf, score, formatted, loss_spans); ``loss_spans`` lists where the
    texts to train on stand in ``formatted``, as start (from 0) and length in
    characters.
    """
    messages = messages.groupBy("id").agg(
        F.min(
            F.struct(
                "parent",
                F.coalesce("role", F.lit("")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text"),
                F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
            )
        ).alias("m")
    ).select("id", "m.*").where("id is not null")
    # Roots have no parent to look up; joined on NULL they would all meet in one task.
    roots = messages.where("parent is null").select("id", "parent", "score")
    ids = messages.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    links = messages.where("parent is not null").select("id", "parent", "score").join(ids, "parent", "left")
    links = links.select("id", F.when(F.col("known"), F.col("parent")).alias("parent"), "score")
    links = links.unionByName(roots).transform(stored)

    on_path = branches(links.select("id", "parent"))
    summed = (
        on_path.join(links, "id")
        .groupBy("leaf")
        .agg(F.sum("score").alias("score"), F.min(F.when(F.col("parent").isNull(), F.col("id"))).alias("root"))
        .where("root is not null")
    )
    best = Window.partitionBy("root").orderBy(F.desc("score"), "leaf")
    chosen = summed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_tree).drop("rank")

    head = F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">"))
    body = escape(F.col("text"))
    turns = (
        on_path.join(chosen, "leaf")
        .join(messages.select("id", "role", "text"), "id")
        .select("leaf", "root", "score", "distance", "role", head.alias("head"), body.alias("body"))
        .withColumn("turn", F.concat("head", "body", F.lit("</turn>")))
    )
    before = Window.partitionBy("leaf").orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn") + 1).over(before), F.lit(0)) + F.length("head")
    span = F.when(
        F.col("role").isin(*trained_roles), F.struct(start.alias("start"), F.length("body").alias("length"))
    )
    turns = turns.withColumn("span", span)
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("at"), "turn", "span")))
    return (
        turns.groupBy("leaf", "root", "score")
        .agg(ordered.alias("turns"))
        .select(
            "root",
            "leaf",
            "score",
            F.array_join("turns.turn", "\n").alias("formatted"),
            F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted conversation as an array of (role, text)."""
    roles = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2))
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text")),
    )


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, joined without anything between."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))), ""
    )
