"""Find texts that hold items of a benchmark.

Benchmark items are indexed by their words with BM25 weights. Each text is cut
into overlapping passages long enough to hold any item whole, and every passage
queries the index for all items that score above a share of the item's own best
score. Most passages are dismissed by bounds alone: items lie in blocks with the
highest weight of each word per block, and a block is opened only if the rare
words that a passage shares with it, plus all its common words, could reach the
threshold. Items found are then checked word by word: enough five-word runs of
the question and enough words of the answer must stand in the passage.

The question of an item is its text up to its last sentence, the answer the
last sentence. NULL and empty texts match nothing, nor do items without words.
Repeated rows are searched one by one, and a text may match several items.
Texts are searched whole: a very long one only has more passages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.batches import map_column
from examlake.llm.storage import stored_table
from examlake.llm.words import PLAIN_WORDS, TextSlice, text_slices

K1, B = 1.2, 0.75
THRESHOLD = 0.6
MIN_OVERLAP = 0.5
RUN = 5
BLOCK_ITEMS = 4
COMMON_SHARE = 0.4
INDEX_ITEMS = 10_000

MATCHES = (
    "matches array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double,"
    " first_word: long>>"
)
_ANSWER = re.compile(r"(?<=[.!?:\n])\s+(?=\S[^.!?:\n]*[.!?:\n]*\s*\Z)")


def _runs(words: list[int], size: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[i:] for i in range(size))))


@dataclass
class Item:
    id: int
    words: list[int]
    question: set[tuple[int, ...]]
    question_run: int
    answer: set[int]


def read_items(rows: list[tuple[int, str]]) -> list[Item]:
    """Items with their words as hashes."""
    parts = [(i, *(_ANSWER.split(text, maxsplit=1) + [""])[:2]) for i, text in rows]
    slices = text_slices(pa.array([x for _, *both in parts for x in both], pa.string()), table=PLAIN_WORDS)
    words = [
        hashes[a:b].tolist()
        for texts in slices
        for hashes in [texts.word_hashes()]
        for a, b in zip(texts.first, texts.first[1:])
    ]
    return [
        Item(i, question + answer, _runs(question, run), run, set(answer))
        for (i, *_), question, answer in zip(parts, words[::2], words[1::2])
        for run in [max(1, min(RUN, len(question)))]
        if question or answer
    ]


@dataclass
class WordStatistics:
    """What BM25 needs to know of all items, however they are split: their number and length, and how many hold a word."""

    n_items: int
    mean_words: float
    most_words: int
    frequency: dict[int, int]


def count_words(items: list[Item]) -> WordStatistics:
    """The statistics of a list that holds all items."""
    lengths = [len(item.words) for item in items]
    frequency = Counter(word for item in items for word in set(item.words))
    return WordStatistics(len(items), sum(lengths) / len(items), max(lengths), frequency)


class Bm25Index:
    """BM25 weights of a bounded set of items, by word and in blocks."""

    def __init__(self, items: list[Item], all_items: WordStatistics) -> None:
        self.items = items
        self.passage_words = all_items.most_words
        n_items, mean, frequency = all_items.n_items, all_items.mean_words, all_items.frequency
        self.weights: list[dict[int, float]] = []
        self.needed: list[float] = []
        bounds: dict[tuple[int, int], float] = defaultdict(float)
        n_blocks = -(-len(items) // BLOCK_ITEMS)
        self.block_needs = np.full(n_blocks, np.inf)
        for number, item in enumerate(items):
            norm = K1 * (1 - B + B * len(item.words) / mean)
            weights = {
                word: math.log(1 + (n_items - frequency[word] + 0.5) / (frequency[word] + 0.5))
                * count * (K1 + 1) / (count + norm)
                for word, count in Counter(item.words).items()
            }
            need = THRESHOLD * sum(weights.values())
            self.weights.append(weights)
            self.needed.append(need)
            # The most common words count as present; only the others are looked up.
            block, common = number // BLOCK_ITEMS, 0.0
            for word, weight in sorted(weights.items(), key=lambda pair: (pair[1], pair[0])):
                if common + weight < COMMON_SHARE * need:
                    common += weight
                else:
                    bounds[word, block] = max(bounds[word, block], weight)
            self.block_needs[block] = min(self.block_needs[block], need - common)
        entries = sorted((word, block, weight) for (word, block), weight in bounds.items())
        words = np.array([word for word, _, _ in entries], dtype=np.uint64)
        self.words, self.starts = np.unique(words, return_index=True)
        self.starts = np.append(self.starts, len(words))
        self.blocks = np.array([block for _, block, _ in entries], dtype=np.int64)
        self.bounds = np.array([weight for _, _, weight in entries])

    def open_blocks(self, texts: TextSlice, hashes: np.ndarray) -> np.ndarray:
        """(text, passage, block) rows whose bound reaches the lowest threshold in the block."""
        slot = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hit = np.flatnonzero(self.words[slot] == hashes)
        text = np.searchsorted(texts.first[1:], hit, side="right")
        steps = -(-np.diff(texts.first) // self.passage_words)
        first = np.cumsum(steps) - steps  # number of each text's first passage
        step = (hit - texts.first[text]) // self.passage_words
        # A passage is two steps long: a word lies in the one that starts at its step and in the one before.
        passage = np.concatenate([first[text] + step, (first[text] + step - 1)[step > 0]])
        slot = np.concatenate([slot[hit], slot[hit][step > 0]])
        keys = np.unique(passage * len(self.words) + slot)
        passage, slot = np.divmod(keys, len(self.words))
        counts = self.starts[slot + 1] - self.starts[slot]
        entry = np.arange(counts.sum()) + np.repeat(self.starts[slot] - np.cumsum(counts) + counts, counts)
        spots = np.repeat(passage, counts) * len(self.block_needs) + self.blocks[entry]
        spots, group = np.unique(spots, return_inverse=True)
        total = np.bincount(group, weights=self.bounds[entry], minlength=len(spots))
        passage, block = np.divmod(spots, len(self.block_needs))
        reached = total >= self.block_needs[block] - 1e-9
        passage, block = passage[reached], block[reached]
        text = np.searchsorted(first + steps, passage, side="right")
        return np.column_stack([text, passage - first[text], block])

    def search(self, column: pa.Array) -> list[list[dict]]:
        """Matches of each text of a batch: per item its best passage, by item id."""
        found: list[dict[int, dict]] = [{} for _ in range(len(column))]
        for texts in text_slices(column, table=PLAIN_WORDS):
            hashes, last = texts.word_hashes(), None
            for text, passage, block in self.open_blocks(texts, hashes).tolist():
                if (text, passage) != last:
                    last, start = (text, passage), passage * self.passage_words
                    begin = texts.first[text] + start
                    end = min(begin + 2 * self.passage_words, texts.first[text + 1])
                    words = hashes[begin:end].tolist()
                    distinct, runs = set(words), {}
                for number in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.items))):
                    weights = self.weights[number]
                    score = sum(weights[word] for word in weights.keys() & distinct)
                    if score < self.needed[number]:
                        continue
                    item, own = self.items[number], found[texts.rows.start + text]
                    if item.question_run not in runs:
                        runs[item.question_run] = _runs(words, item.question_run)
                    shared = item.question & runs[item.question_run]
                    question = len(shared) / len(item.question) if item.question else 1.0
                    answer = len(item.answer & distinct) / len(item.answer) if item.answer else 1.0
                    if min(question, answer) < MIN_OVERLAP:
                        continue
                    match = dict(
                        item_id=item.id, score=score, question_overlap=question, answer_overlap=answer, first_word=start
                    )
                    if item.id not in own or own[item.id]["score"] < score:
                        own[item.id] = match
        return [[own[i] for i in sorted(own)] for own in found]


def _bounded_indexes(benchmark: DataFrame, item_col: str, item_text_col: str) -> Iterator[Bm25Index]:
    """Indexes of about INDEX_ITEMS items each, so that what is sent to the executors has a fixed size bound.

    Word statistics always cover all items: an item has the same weights,
    threshold and passages however many others there are. With more than one
    index Spark counts the words, and only those of one index's own items are
    fetched with it.
    """
    items = (
        benchmark.select(F.col(f"`{item_col}`").cast("long").alias("id"), F.col(f"`{item_text_col}`").alias("text"))
        .dropna()
        .distinct()
    )
    n_parts = -(-items.count() // INDEX_ITEMS)
    if n_parts <= 1:
        known = read_items(sorted(map(tuple, items.collect())))
        if known:
            yield Bm25Index(known, count_words(known))
        return

    def read_words(column: pa.Array) -> list[list]:
        read = [read_items([(0, text)]) for text in column.to_pylist()]
        words = [item[0].words if item else [] for item in read]
        return [[np.unique(np.array(own, np.uint64)).view(np.int64) for own in words], [len(own) for own in words]]

    part = F.pmod(F.xxhash64("id", "text"), F.lit(n_parts)).alias("part")
    read = map_column(items.select("*", part), "text", read_words, "words array<long>, n_words long")
    read = stored_table(read.where("found.n_words > 0").select("row.*", "found.*"))
    total = read.agg(F.count("*").alias("n"), F.avg("n_words").alias("mean"), F.max("n_words").alias("most")).first()
    by_part = read.select("part", F.explode("words").alias("word")).groupBy("part", "word").agg(F.count("*").alias("n"))
    frequency = by_part.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list("part").alias("parts"))
    frequency = stored_table(frequency.select(F.explode("parts").alias("part"), "word", "n"))
    for number in range(n_parts):
        known = read_items(sorted(map(tuple, read.where(F.col("part") == number).select("id", "text").collect())))
        own = frequency.where(F.col("part") == number).select("word", "n").collect()
        counts = {word % 2**64: n for word, n in own}
        if known:
            yield Bm25Index(known, WordStatistics(total.n, total.mean, total.most, counts))


def _search(docs: DataFrame, index: Bm25Index, text_col: str, keep: list[str] | None) -> DataFrame:
    return map_column(docs, text_col, lambda column: [index.search(column)], MATCHES, keep)


def drop_benchmark_copies(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The documents that hold no item of the benchmark, unchanged.

    Documents left by one index are stored before the next is built, so only one is held at a time.
    """
    clean = None
    for index in _bounded_indexes(benchmark, item_col, item_text_col):
        left = docs if clean is None else stored_table(clean)
        clean = _search(left, index, text_col, None).where(F.size("found.matches") == 0).select("row.*")
    return docs if clean is None else clean


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(id, item_id, score, question_overlap, answer_overlap, first_word) of every item in every document.

    With more than one index, the matches of each are stored before the next is built.
    """
    found: list[DataFrame] = []
    for index in _bounded_indexes(benchmark, item_col, item_text_col):
        if found:
            found[-1] = stored_table(found[-1])
        found.append(_search(docs, index, text_col, [id_col]).select(f"row.`{id_col}`", F.inline("found.matches")))
    if not found:
        nothing = F.from_json(F.lit("[]"), MATCHES.removeprefix("matches "))
        return docs.select(F.col(f"`{id_col}`"), F.inline(nothing))
    return reduce(DataFrame.unionByName, found)
