"""Group documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

Documents with equal shingles are one text. Texts are split on three sampled
shingles: each time a text follows one of its own, drawn by a shared random
order, so similar texts tend to take the same path. Texts that end in one bucket are compared by small sketches; runs with new samples are repeated
until a pair at the threshold shares a bucket with the target probability.

Within a bucket every text is compared with the leaders only, texts so unlike
each other that none stands for another; as Jaccard distance is a metric, no
similar pair gets lost. A large bucket is cut in parts, and the leaders of all
parts meet in pairs of blocks of bounded size. Only links that join what was
apart leave a task, at most one a text. The loose groups that result are then settled exactly:
all texts of a group are compared by their whole shingle sets, in blocks of
bounded size, and only counts and a spanning set of links leave a task.

A NULL text, or one without words, is like no other. A text of fewer than five
words is one shingle. Ids may repeat: rows are told apart by id and text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.batches import map_column
from examlake.llm.components import connected_components
from examlake.llm.words import RangeHasher, mix, text_slices
from examlake.llm.storage import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
LEVELS = 3
TARGET_RECALL = 0.999
SKETCH = 128
BINS = 256
LEADER_SIMILARITY = 0.9
LOOSE_SIMILARITY = 0.55
BUCKET_ROWS = 4096
BLOCK_TEXTS = 256
OUTPUT_ROWS = 10_000

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_TRACES = "content binary, paths array<long>, sketch binary"


def n_runs(similarity: float = MIN_SIMILARITY, recall: float = TARGET_RECALL) -> int:
    """Runs after which a pair of this similarity has shared a bucket with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**LEVELS))


def shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for texts in text_slices(column):
        words, count = texts.word_hashes(), np.diff(texts.first)
        starts = np.union1d(texts.windows(SHINGLE_WORDS), texts.first[:-1][count > 0]).astype(np.int64)
        ends = np.minimum(starts + SHINGLE_WORDS, np.repeat(texts.first[1:], count)[starts])
        hashes = RangeHasher(words).hash(starts, ends)
        cuts = np.searchsorted(starts, texts.first)
        for a, b in zip(cuts, cuts[1:]):
            yield np.unique(hashes[a:b])


def _lowest_in_bins(own: np.ndarray) -> np.ndarray:
    """The lowest hash of a set in each bin; an empty bin borrows from others in a fixed random order."""
    hashes = mix(own)
    bins = np.full(BINS, _EMPTY)
    np.minimum.at(bins, (hashes >> np.uint64(56)).astype(np.int64), hashes << np.uint64(8))
    empty, attempt = np.flatnonzero(bins == _EMPTY), 0
    full = bins.copy()
    while len(empty):
        attempt += 1
        lender = (mix(empty + BINS * attempt) % np.uint64(BINS)).astype(np.int64)
        bins[empty] = np.where(full[lender] == _EMPTY, _EMPTY, mix(full[lender] + lender.astype(np.uint64)))
        empty = empty[bins[empty] == _EMPTY]
    return bins


def trace(column: pa.Array, runs: int) -> list[list]:
    """Identity, one path per run and sketch of each text; NULLs for texts without words."""
    contents, paths, sketches = [], [], []
    for own in shingles(column):
        if not len(own):
            contents.append(None), paths.append(None), sketches.append(None)
            continue
        whole = [np.bitwise_xor.reduce(mix(own + np.uint64(seed))) for seed in (1, 2)]
        contents.append(np.array(whole).tobytes())
        bins = _lowest_in_bins(own)
        steps = bins[: runs * LEVELS].reshape(runs, LEVELS)
        path = np.arange(runs, dtype=np.uint64)
        for level in range(LEVELS):
            path = mix(path ^ steps[:, level])
        paths.append(path.view(np.int64))
        sketches.append((bins[-SKETCH:] >> np.uint64(40)).astype(np.uint8).tobytes())
    return [contents, paths, sketches]


def by_group(batches: Iterator[pa.RecordBatch], handle: Callable[[pa.Table], Iterator[dict]], schema: pa.Schema):
    """Apply ``handle`` to each run of rows with an equal first column ``key``."""
    rest: pa.Table | None = None
    for batch in chain(batches, [None]):
        if batch is not None:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
        if rest is None or not len(rest):
            continue
        keys = rest.column("key").combine_chunks().to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        last = len(cuts) - (1 if batch is None else 2)
        groups = (rest.slice(a, b - a) for a, b in zip(cuts[:last], cuts[1 : last + 1]) if b - a > 1)
        for rows in batched(chain.from_iterable(map(handle, groups)), OUTPUT_ROWS):
            yield pa.RecordBatch.from_pylist(list(rows), schema=schema)
        rest = rest.slice(cuts[last])


def _sketches(bucket: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(bucket.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, SKETCH)


def _join(root: np.ndarray, i: int, near: np.ndarray) -> list[int]:
    """Unite text ``i`` with the texts ``near`` it; returns one of them for each set that was apart."""
    apart = dict(zip(root[near].tolist(), near.tolist()))
    apart.pop(int(root[i]), None)
    for other in apart:
        root[root == other] = root[i]
    return list(apart.values())


def _link_bucket(bucket: pa.Table) -> Iterator[dict]:
    """A spanning set of the loose links of a bucket, and its leaders as links to themselves."""
    key, contents, sketches = bucket["key"][0].as_py(), bucket.column("content").to_pylist(), _sketches(bucket)
    leaders, root = np.zeros(0, dtype=np.int64), np.arange(len(contents))
    for i in range(len(contents)):
        same = (sketches[leaders] == sketches[i]).mean(axis=1)
        for j in _join(root, i, leaders[same >= LOOSE_SIMILARITY]):
            yield {"key": key, "a": contents[i], "b": contents[j]}
        if not (same >= LEADER_SIMILARITY).any():
            leaders = np.append(leaders, i)
            yield {"key": key, "a": contents[i], "b": contents[i]}


def _link_blocks(pair: pa.Table) -> Iterator[dict]:
    """A spanning set of the loose links between the two sides of a block pair."""
    key, contents, sketches = pair["key"][0].as_py(), pair.column("content").to_pylist(), _sketches(pair)
    left, right = (pair.column(side).to_numpy() for side in ("left", "right"))
    root = np.arange(len(contents))
    for i in np.flatnonzero(left).tolist():
        others = np.flatnonzero(right & (root != root[i]))
        same = (sketches[others] == sketches[i]).mean(axis=1)
        for j in _join(root, i, others[same >= LOOSE_SIMILARITY]):
            yield {"key": key, "a": contents[i], "b": contents[j]}


def _links(rows: DataFrame, link: Callable[[pa.Table], Iterator[dict]]) -> DataFrame:
    """(key, a, b) links that ``link`` finds within groups of rows with one ``key``."""
    schema = pa.schema([("key", pa.int64()), ("a", pa.binary()), ("b", pa.binary())])
    return (
        rows.repartition("key")
        .sortWithinPartitions("key", "content")
        .mapInArrow(lambda batches: by_group(batches, link, schema), "key long, a binary, b binary")
    )


def _block_pairs(rows: DataFrame, group: str, block_rows: int, columns: list[str]) -> DataFrame:
    """(key, columns, left, right): each group cut in blocks, with one key for every pair of them.

    Each text meets every block of its group once, as the left side or as the right one.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    rows = rows.join(sizes, group).withColumn("block", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return rows.select(
        F.xxhash64(group, low, high).alias("key"),
        *columns,
        (F.col("block") == low).alias("left"),
        (F.col("block") == high).alias("right"),
    )


def _loose_groups(texts: DataFrame) -> DataFrame:
    """(node, component) of texts (content, paths, sketch) that may be similar."""
    steps = texts.select("content", F.explode("paths").alias("path"))
    sizes = steps.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
    rows = steps.join(sizes, "path").join(texts.select("content", "sketch"), "content")
    # A large bucket is first thinned in parts; the leaders of its parts then meet in pairs of blocks.
    part = F.pmod(F.xxhash64("content"), F.ceil(F.col("n") / BUCKET_ROWS))
    rows = rows.select(
        F.when(F.col("n") > BUCKET_ROWS, F.xxhash64("path", part)).otherwise(F.col("path")).alias("key"),
        "content",
        "sketch",
        F.when(F.col("n") > BUCKET_ROWS, F.col("path")).alias("whole"),
    ).transform(stored)
    links = _links(rows.select("key", "content", "sketch"), _link_bucket).transform(stored)
    leaders = links.where("a = b").select("key", F.col("a").alias("content"))
    leaders = rows.where("whole is not null").join(leaders, ["key", "content"], "left_semi")
    across = _links(_block_pairs(leaders, "whole", BUCKET_ROWS, ["content", "sketch"]), _link_blocks)
    return connected_components(links.unionByName(across).select("a", "b"))


def _compare_block(block: pa.Table) -> Iterator[dict]:
    """Exact links between the two sides of a block pair: counts per text and a spanning set."""
    contents, copies = block.column("content").to_pylist(), block.column("copies").to_numpy()
    left, right = block.column("left").to_numpy(zero_copy_only=False), block.column("right").to_numpy(zero_copy_only=False)
    sets = [np.frombuffer(x, dtype=np.uint64) for x in block.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    n_links, n_texts = np.zeros(len(sets), dtype=np.int64), np.zeros(len(sets), dtype=np.int64)
    root = np.arange(len(sets))
    links = []
    mine = np.zeros(len(tokens), dtype=np.int64)
    same_side = bool((left & right).any())
    for i in np.flatnonzero(left):
        own = flat[starts[i] : starts[i] + sizes[i]]
        mine[own] = 1
        shared = np.add.reduceat(mine[flat], starts)
        mine[own] = 0
        similar = right & (shared >= MIN_SIMILARITY * (sizes[i] + sizes - shared) - 1e-9)
        similar[: i + 1 if same_side else 0] = False
        found = np.flatnonzero(similar)
        if len(found):
            n_links[i] += copies[found].sum()
            n_links[found] += copies[i]
            n_texts[i] += len(found)
            n_texts[found] += 1
            for j in found[root[found] != root[i]].tolist():
                if root[j] != root[i]:
                    links.append((i, j))
                    root[root == root[j]] = root[i]
    for i in np.flatnonzero(n_texts).tolist():
        yield {"a": contents[i], "b": contents[i], "n_links": int(n_links[i]), "n_texts": int(n_texts[i])}
    for i, j in links:
        yield {"a": contents[i], "b": contents[j], "n_links": 0, "n_texts": 0}


def _settle(groups: DataFrame) -> DataFrame:
    """Exact links within loose groups of (component, content, copies, shingles)."""
    rows = _block_pairs(groups, "component", BLOCK_TEXTS, ["content", "copies", "shingles"])
    schema = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("n_links", pa.int64()), ("n_texts", pa.int64())])
    return (
        rows.repartition("key")
        .sortWithinPartitions("key", "content")
        .mapInArrow(
            lambda batches: by_group(batches, _compare_block, schema), "a binary, b binary, n_links long, n_texts long"
        )
    )


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (id, twin, class_id, n_links, n_linked_texts, n_same, first).

    ``twin`` hashes the text. ``class_id`` is the smallest id among documents
    linked directly or through others, ``n_links`` the number of other documents
    at or above the similarity, copies included, and ``n_linked_texts`` that of
    different texts among them. ``first`` marks the document that stands for its
    class; ``n_same`` counts the rows with this id and text.
    """
    runs = n_runs()
    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    keyed = source.withColumn("twin", F.xxhash64("text"))
    traced = map_column(keyed, "text", lambda column: trace(column, runs), _TRACES, ["id", "twin"])
    traced = traced.select("row.*", "found.*").transform(stored)
    texts = (
        traced.where("content is not null")
        .groupBy("content")
        .agg(
            F.min(F.struct("id", "twin")).alias("first"),
            F.count("*").alias("copies"),
            F.first("paths").alias("paths"),
            F.first("sketch").alias("sketch"),
        )
        .transform(stored)
    )
    groups = _loose_groups(texts).transform(stored)

    chosen = groups.join(texts, F.col("node") == F.col("content")).select("component", "content", "copies", "first.*")
    chosen = chosen.withColumnsRenamed({"id": "first_id", "twin": "first_twin"})
    rows = keyed.join(
        chosen, F.col("id").eqNullSafe(F.col("first_id")) & (F.col("twin") == F.col("first_twin"))
    ).select("component", "content", "copies", "text")
    sets = map_column(
        rows,
        "text",
        lambda column: [[own.tobytes() for own in shingles(column)]],
        "shingles binary",
        ["component", "content", "copies"],
    )
    links = _settle(sets.select("row.*", "found.*").dropDuplicates(["content"])).transform(stored)

    counts = links.where("a = b").groupBy(F.col("a").alias("content")).agg(
        F.sum("n_links").alias("n_links"), F.sum("n_texts").alias("n_texts")
    )
    classes = connected_components(links.select("a", "b")).select(F.col("node").alias("content"), "component")
    texts = (
        texts.select("content", "first", "copies")
        .join(classes, "content", "left")
        .join(counts, "content", "left")
        .withColumn("component", F.coalesce("component", "content"))
    )
    heads = texts.groupBy("component").agg(F.min("first").alias("head"))
    texts = texts.join(heads, "component").select("content", "copies", "head", "n_links", "n_texts")
    same = traced.groupBy("id", "twin", "content").agg(F.count("*").alias("n_same"))
    joined = same.join(texts, "content", "left")
    one = F.col("content").isNull()
    result = joined.select(
        "id",
        "twin",
        F.when(one, F.col("id")).otherwise(F.col("head.id")).alias("class_id"),
        F.when(one, 0).otherwise(F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("n_texts", F.lit(0)).cast("long").alias("n_linked_texts"),
        "n_same",
        (one | F.struct("id", "twin").eqNullSafe(F.col("head"))).alias("first"),
    )
    return result
