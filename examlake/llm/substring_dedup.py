"""Remove passages of 20 or more words that also start earlier in the corpus.

Each window of 20 words has an anchor, the eight-word run in it with the lowest
hash; equal windows have equal anchors. Neighbouring windows with one anchor
make a segment. Only segments whose anchor occurs elsewhere can repeat. Of equal
segments the earliest is looked at further, and the later ones are repeats as a
whole. Segments that share an anchor but differ go to one shard, where a
compressed full-text index of the shard is searched backwards for each of their
windows; the window is a repeat if its matches include an earlier place.

Places are ordered by document id, then position. All windows are judged on the
input as given. A NULL or empty text has no words. Rows repeated whole count as
one document; different texts under one id are ordered by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.batches import map_column
from examlake.llm.fm_index import FmIndex
from examlake.llm.words import RangeHasher, covered, text_slices
from examlake.llm.storage import stored_table

WINDOW = 20
ANCHOR = 8
SHARD_WORDS = 500_000
SEARCHED_AT_ONCE = 100_000

_SEGMENTS = "segments array<struct<anchor: long, content: long, start: int, n: int>>"
_SEGMENT_TYPE = pa.struct([("anchor", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("n", pa.int32())])


def segments(column: pa.Array) -> list[pa.Array]:
    """The segments of each text: anchor, hash of its words, first word, number of windows."""
    parts = [pa.array([], pa.list_(_SEGMENT_TYPE))]
    for texts in text_slices(column):
        hasher = RangeHasher(texts.word_hashes())
        runs = np.arange(max(len(texts.start) - ANCHOR + 1, 0))
        runs = hasher.hash(runs, runs + ANCHOR)
        window = texts.windows(WINDOW)
        lowest, anchor = runs[window] if len(window) else np.zeros(0, np.uint64), window.copy()
        for shift in range(1, WINDOW - ANCHOR + 1):
            other = runs[window + shift]
            lower = other < lowest
            lowest = np.where(lower, other, lowest)
            anchor[lower] = window[lower] + shift
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(window) else np.zeros(0, np.int64)
        size = np.diff(np.append(first, len(window)))
        start = window[first]
        content = hasher.hash(start, start + size + WINDOW - 1)
        text = np.searchsorted(texts.first[1:], start, side="right")
        values = pa.StructArray.from_arrays(
            [
                pa.array(lowest[first].view(np.int64)),
                pa.array(content.view(np.int64)),
                pa.array((start - texts.first[text]).astype(np.int32)),
                pa.array(size.astype(np.int32)),
            ],
            fields=list(_SEGMENT_TYPE),
        )
        offsets = np.searchsorted(text, np.arange(texts.n_texts + 1)).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(offsets), values))
    return [pa.concat_arrays(parts)]


def _segment_words(column: pa.Array) -> list[list[list[dict]]]:
    """The word hashes of the wanted segments of each text."""
    wanted, result = column.field("wanted").to_pylist(), []
    for texts in text_slices(column.field("text")):
        words = texts.word_hashes()
        for i, first in enumerate(texts.first[:-1].tolist()):
            result.append(
                [
                    s | {"words": words[first + s["start"] : first + s["start"] + s["n"] + WINDOW - 1].tobytes()}
                    for s in wanted[texts.rows.start + i]
                ]
            )
    return [result]


def repeated_windows(words: list[np.ndarray], places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Which windows of each segment have an earlier equal among all segments.

    ``places`` orders the first words of the segments: document number times
    2**32 plus position. Yields the segment number and the offsets of its windows.
    """
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes + 1) - sizes - 1
    _, symbols = np.unique(np.concatenate(words), return_inverse=True)
    text = np.zeros(int(sizes.sum()) + len(sizes), dtype=np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(symbols)) + owner
    text[at] = symbols + 1
    place = np.full(len(text) + 1, np.iinfo(np.int64).max)
    place[at] = places[owner] + at - starts[owner]
    index = FmIndex(text)
    in_order = np.append(place[index.order], np.iinfo(np.int64).max)
    window = at[at - starts[owner] <= sizes[owner] - WINDOW]
    repeats = []
    for part in np.array_split(window, -(-len(window) // SEARCHED_AT_ONCE)):
        low, high = index.search(text[part[:, None] + np.arange(WINDOW)])
        low, group = np.unique(low, return_inverse=True)
        ends = np.zeros(len(low), dtype=np.int64)
        ends[group] = high
        earliest = np.minimum.reduceat(in_order, np.column_stack([low, ends]).ravel())[::2]
        repeats.append(part[earliest[group] < place[part]])
    repeats = np.concatenate(repeats)
    segment = np.searchsorted(starts, repeats, side="right") - 1
    cuts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1])) if len(segment) else []
    for a, b in zip(cuts, np.append(cuts[1:], len(segment)) if len(segment) else []):
        yield int(segment[a]), repeats[a:b] - starts[segment[a]]


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of one shard, whose segments come ordered by place."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    shard = pa.Table.from_batches(batches)
    ids, twins, starts = (shard.column(name).to_pylist() for name in ("id", "twin", "start"))
    document, places = 0, []
    for i, start in enumerate(starts):
        document += i > 0 and (ids[i], twins[i]) != (ids[i - 1], twins[i - 1])
        places.append((document << 32) + start)
    words = [np.frombuffer(w, dtype=np.uint64) for w in shard.column("words").to_pylist()]
    found = [
        (i, starts[i] + offset) for i, offsets in repeated_windows(words, np.array(places)) for offset in offsets.tolist()
    ]
    rows = pa.array([i for i, _ in found], pa.int64())
    yield pa.RecordBatch.from_arrays(
        [
            shard.column("id").take(rows).combine_chunks(),
            shard.column("twin").take(rows).combine_chunks(),
            pa.array([start for _, start in found], pa.int32()),
            pa.array([1] * len(found), pa.int32()),
        ],
        names=["id", "twin", "start", "n"],
    )


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, twin, start, n): runs of n windows, from word ``start``, that also start earlier."""
    text = F.col(f"`{text_col}`").alias("text")
    keyed = docs.select(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("twin"), text)
    cut = map_column(keyed, "text", segments, _SEGMENTS, ["id", "twin"])
    found = cut.select("row.*", F.inline("found.segments"))
    shared = found.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    place = F.struct("id", "twin", "start")
    found = found.join(shared, "anchor").transform(stored_table)

    firsts = (
        found.groupBy("anchor", "content")
        .agg(F.min(place).alias("first"), F.count("*").alias("times"), F.first("n").alias("n"))
        .transform(stored_table)
    )
    later = (
        found.join(firsts.where("times > 1").select("anchor", "content", "first"), ["anchor", "content"])
        .where(place > F.col("first"))
        .select("id", "twin", "start", "n")
    )

    several = firsts.groupBy("anchor").agg(F.count("*").alias("k")).where("k > 1").select("anchor")
    open_segments = firsts.join(several, "anchor").select("first.*", "n", "anchor").transform(stored_table)
    total = open_segments.agg(F.sum(F.col("n") + WINDOW - 1)).first()[0] or 0
    wanted = open_segments.groupBy("id", "twin").agg(
        F.collect_list(F.struct("start", "n", "anchor")).alias("wanted")
    )
    texts = keyed.alias("t").join(
        wanted.alias("w"), F.col("t.id").eqNullSafe(F.col("w.id")) & (F.col("t.twin") == F.col("w.twin"))
    )
    texts = texts.select("t.id", "t.twin", F.struct("t.text", "w.wanted").alias("work"))
    words = map_column(
        texts,
        "work",
        _segment_words,
        "segments array<struct<start: int, n: int, anchor: long, words: binary>>",
        ["id", "twin"],
    )
    shards = (
        words.select("row.*", F.inline("found.segments"))
        .repartition(max(1, -(-total // SHARD_WORDS)), "anchor")
        .sortWithinPartitions("id", "twin", "start")
    )
    matched = shards.select("id", "twin", "start", "words").mapInArrow(_search_shard, later.schema)
    return later.unionByName(matched).transform(stored_table)


def _without(column: pa.Array) -> list[list]:
    n_words, n_removed, kept = [], [], []
    for text, runs in zip(column.field("text"), column.field("runs").to_pylist()):
        words = (text.as_py() or "").encode().split()
        n_words.append(len(words))
        if runs:
            starts = np.concatenate([np.arange(r["start"], r["start"] + r["n"]) for r in runs])
            stay = ~covered(np.unique(starts), WINDOW, len(words))
            words = [word for word, stays in zip(words, stay.tolist()) if stays]
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return [n_words, n_removed, kept]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut repeated passages: struct ``row`` as given, struct ``found`` with n_words, n_removed and text.

    The words that stay are joined by single spaces.
    """
    runs = (
        repeated_passages(docs, id_col, text_col)
        .groupBy("id", "twin")
        .agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    text = F.col(f"row.`{text_col}`")
    joined = rows.join(
        runs, F.col(f"row.`{id_col}`").eqNullSafe(F.col("id")) & (F.xxhash64(text) == F.col("twin")), "left"
    ).select("row", F.struct(text.alias("text"), "runs").alias("work"))
    cut = map_column(joined, "work", _without, "n_words long, n_removed long, text string", ["row"])
    return cut.select("row.row", "found")
