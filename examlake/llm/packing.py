"""Packing of tokenised documents into training sequences, by cutting-stock column generation.

Documents are cut into pieces of at most one sequence. Which pieces share a
sequence follows from the histogram of their lengths alone, so the planning
costs the same for any corpus: a linear program chooses how often to use each
pattern (a set of lengths that fills a sequence), and a knapsack over the
program's prices finds the patterns worth adding. Rounded down, the patterns take
nearly all pieces; a greedy rule packs the few that are left. Pieces are then
numbered within their length, and the number says which sequence takes them.

NULL and empty texts have one token, the end token. Very long texts give many
pieces, each a row. Repeated rows and repeated ids are packed each on their own.
Only the named columns are read, so other columns may have any name. An empty
table gives an empty result.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, count, islice
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlake.llm.batches import no_collection, text_groups
from examlake.llm.storage import stored

SEQUENCE_TOKENS = 2048
#: Lengths are planned in steps of so many tokens, rounded up.
STEP = 8
#: A worker that knows more words than this starts anew with the next texts.
CACHED_WORDS = 600_000
_JOINED_WORDS = 20
#: Pieces of one length are numbered in groups of about this many rows.
GROUP_ROWS = 200_000
LEAST_GROUPS = 64


class WordTokenizer:
    """Encodes texts with a vocabulary that drops white space, one distinct word at a time.

    Tokens never reach over white space in such a vocabulary, so a text's tokens are those
    of its words. Words are numbered when first seen, and one array holds the tokens of all of them;
    a text is put together from it by its words' numbers. Sent to a worker as a
    broadcast value, the tokenizer keeps its words from task to task.
    """

    def __init__(self, vocabulary: str, end_token: int) -> None:
        self._vocabulary, self._end, self._encode = vocabulary, end_token, None
        self._forget()

    def __reduce__(self) -> tuple:
        return WordTokenizer, (self._vocabulary, self._end)

    def _forget(self) -> None:
        # The end of a text is word 0, written None.
        self._numbers: dict[str | None, int] = defaultdict(count(1).__next__, {None: 0})
        self._ids = np.array([self._end], dtype="<u4")
        self._start, self._size = np.array([0]), np.array([1])

    def _load(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = tokenizer.encode_batch_fast
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts and the last one ends."""
        found = [e.ids for e in self._encode(texts, add_special_tokens=False)]
        bounds = np.cumsum([0, *map(len, found)])
        return np.fromiter(chain.from_iterable(found), dtype="<u4", count=int(bounds[-1])), bounds

    def _learn(self, words: list[str]) -> None:
        """Add the tokens of new words, given in the order of their numbers."""
        if self._encode is None:
            self._load()
        # To the vocabulary, letters are one word and signs behind them another; each ends with a token that says so.
        cores = [word.rstrip(punctuation) for word in words]
        parts = np.array([core.isalpha() and 1 + (core != word) for core, word in zip(cores, words)], dtype=int)
        start, size = np.zeros(len(words), dtype=int), np.full(len(words), -1)

        # Such words are encoded joined. A text of them with just as many ends can be cut at these.
        plain = np.flatnonzero(parts)
        first = np.arange(0, len(plain), _JOINED_WORDS)
        names = [words[i] for i in plain.tolist()]
        ids, bounds = self._tokens([" ".join(names[i : i + _JOINED_WORDS]) for i in first.tolist()])
        ends = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        wanted = np.cumsum(parts[plain])
        before = np.append(0, wanted)[np.append(first, len(plain))]
        seen = np.searchsorted(ends, bounds, side="right") - 1
        good = (np.diff(seen) == np.diff(before)) & (ends[seen[:-1]] == bounds[:-1]) & (ends[seen[1:]] == bounds[1:])
        text = np.arange(len(plain)) // _JOINED_WORDS
        rows = np.flatnonzero(good[text])
        last = wanted[rows] + (seen[:-1] - before[:-1])[text[rows]]
        start[plain[rows]] = ends[last - parts[plain[rows]]]
        size[plain[rows]] = ends[last] - ends[last - parts[plain[rows]]]

        alone = np.flatnonzero(size < 0)
        own_ids, bounds = self._tokens([words[i] for i in alone.tolist()])
        start[alone], size[alone] = len(ids) + bounds[:-1], np.diff(bounds)
        self._start = np.concatenate([self._start, len(self._ids) + start])
        self._size = np.concatenate([self._size, size])
        self._ids = np.concatenate([self._ids, ids, own_ids])

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Packed little-endian 32-bit token ids of each text, the end token last."""
        if len(self._numbers) > CACHED_WORDS:
            self._forget()
        words = [[*text.replace("\n", " ").split(" "), None] for text in texts]
        text_end = np.cumsum([len(own) for own in words], dtype=int)
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(words)), dtype=int)
        if len(self._numbers) > len(self._start):
            self._learn(list(islice(self._numbers, len(self._start), None)))
        size = self._size[numbers]
        end = np.cumsum(size)
        place = np.repeat(self._start[numbers] - end + size, size) + np.arange(size.sum())
        packed, cuts = self._ids[place].tobytes(), (4 * end[text_end - 1]).tolist()
        return [packed[a:b] for a, b in zip([0, *cuts], cuts)]


def cut_into_pieces(
    docs: DataFrame,
    vocabulary: str,
    end_token: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise every text and cut it into pieces of ``size`` tokens, the last one shorter.

    Returns ``id``, ``start`` (tokens before the piece), ``length``,
    ``doc_tokens`` and ``ids``, the packed token ids of the piece.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(WordTokenizer(vocabulary, end_token))
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            *[T.StructField(name, T.LongType()) for name in ("start", "length", "doc_tokens")],
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def cut(batches):
        for batch in batches:
            row = 0
            for texts in text_groups(x.as_py() or "" for x in batch.column(1)):
                with no_collection():
                    encoded = tokenizer.value.encode(texts)
                tokens = np.array([len(ids) // 4 for ids in encoded])
                pieces = -(-tokens // size)
                owner = np.repeat(np.arange(len(texts)), pieces)
                start = size * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
                length = np.minimum(tokens[owner] - start, size)
                cuts = [encoded[i][4 * s : 4 * (s + size)] for i, s in zip(owner.tolist(), start.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row + owner)),
                        *map(pa.array, (start, length, tokens[owner])),
                        pa.array(cuts, pa.binary()),
                    ],
                    schema.names,
                )
                row += len(texts)

    return docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).mapInArrow(cut, schema)


def _dearest_filling(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The multiset of lengths 1, 2, ... (in steps) worth most that fits into ``room``: its worth and its counts."""
    worth, last = np.zeros(room + 1), np.zeros(room + 1, dtype=int)
    for space in range(1, room + 1):
        offers = prices[:space] + worth[space - 1 :: -1][: len(prices)]
        best = int(np.argmax(offers))
        if offers[best] > worth[space - 1]:
            worth[space], last[space] = offers[best], best + 1
        else:
            worth[space] = worth[space - 1]
    counts, space = np.zeros(len(prices), dtype=int), room
    while space > 0:
        if last[space]:
            counts[last[space] - 1] += 1
            space -= last[space]
        else:
            space -= 1
    return float(worth[room]), counts


def solve_patterns(demand: np.ndarray, tolerance: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Choose patterns for ``demand[i]`` pieces of length i + 1 and sequences as long as ``demand``.

    Revised simplex over patterns: the knapsack prices a new pattern in each step
    until none saves more than ``tolerance`` of a sequence. Returns the patterns
    (one row each, counts per length) and how often each is used, not rounded.
    """
    room, lengths = len(demand), np.flatnonzero(demand)
    if not len(lengths):
        return np.zeros((0, room), dtype=int), np.zeros(0)
    fits = room // (lengths + 1)
    basis = np.diag(fits).astype(float)
    inverse, used = np.diag(1 / fits), demand[lengths] / fits
    prices = np.full(room, -1.0)
    while True:
        prices[lengths] = inverse.sum(axis=0)
        worth, counts = _dearest_filling(prices, room)
        if worth <= 1 + tolerance:
            break
        column = counts[lengths].astype(float)
        step = inverse @ column
        grows = step > 1e-9
        ratios = np.where(grows, used / np.where(grows, step, 1), np.inf)
        leaves = int(np.argmin(ratios))
        used = np.maximum(used - ratios[leaves] * step, 0)
        used[leaves] = ratios[leaves]
        basis[:, leaves] = column
        pivot = inverse[leaves] / step[leaves]
        inverse -= np.outer(step, pivot)
        inverse[leaves] = pivot
    patterns = np.zeros((len(lengths), room), dtype=int)
    patterns[:, lengths] = np.rint(basis.T)
    return patterns, used


@dataclass
class PackingPlan:
    """Which sequence takes the n-th piece of each length.

    The pieces of length class c (in steps, rounded up) numbered from ``first[c][k]`` on
    go into the sequences from ``sequence[c][k]`` on, ``each[c][k]`` into every one.
    """

    first: list[np.ndarray]
    sequence: list[np.ndarray]
    each: list[np.ndarray]

    @classmethod
    def of(cls, demand: np.ndarray) -> "PackingPlan":
        """Plan ``demand[i]`` pieces of i + 1 steps in sequences of ``len(demand)`` steps."""
        patterns, used = solve_patterns(demand)
        times = np.floor(used + 1e-6).astype(np.int64)
        left = demand.astype(np.int64) - times @ patterns
        while len(over := np.flatnonzero(left < 0)):  # a use too many after rounding errors
            k = int(np.flatnonzero((patterns[:, over[0]] > 0) & (times > 0))[0])
            times[k] -= 1
            left += patterns[k]
        chosen = [(p, int(n)) for p, n in zip(patterns, times, strict=True) if n]
        while left.any():
            pattern, room = np.zeros(len(left), dtype=np.int64), len(left)
            for i in np.flatnonzero(left)[::-1]:
                pattern[i] = min(left[i], room // (i + 1))
                room -= pattern[i] * (i + 1)
            repeats = int((left[pattern > 0] // pattern[pattern > 0]).min())
            chosen.append((pattern, repeats))
            left -= repeats * pattern
        starts = np.cumsum([0, *[n for _, n in chosen]])
        plan = cls([], [], [])
        for i in range(len(demand)):
            uses = [(int(p[i]), n, int(s)) for (p, n), s in zip(chosen, starts) if p[i]]
            plan.first.append(np.cumsum([0, *[each * n for each, n, _ in uses]])[:-1])
            plan.each.append(np.array([each for each, _, _ in uses], dtype=np.int64))
            plan.sequence.append(np.array([s for _, _, s in uses], dtype=np.int64))
        return plan

    def sequences(self, length_class: np.ndarray, number: np.ndarray) -> np.ndarray:
        """The sequence of each piece, from its length in steps and its number there."""
        found = np.empty(len(number), dtype=np.int64)
        for c in np.unique(length_class):
            rows = np.flatnonzero(length_class == c)
            k = np.searchsorted(self.first[c - 1], number[rows], side="right") - 1
            found[rows] = self.sequence[c - 1][k] + (number[rows] - self.first[c - 1][k]) // self.each[c - 1][k]
        return found


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, step: int = STEP) -> DataFrame:
    """Give every piece a sequence and a place in it.

    ``pieces`` has ``id``, ``start`` and ``length`` (1 to ``size``); its other
    columns are kept. Adds ``sequence_id`` and ``offset``, without gaps from 0.
    """
    names = pieces.columns
    pieces = stored(pieces.select(F.struct(*names).alias("row"), F.ceil(F.col("length") / step).alias("steps")))
    histogram = {r.steps: r["count"] for r in pieces.groupBy("steps").count().collect()}
    plan = PackingPlan.of(np.array([histogram.get(i + 1, 0) for i in range(size // step)]))
    groups = max(LEAST_GROUPS, sum(histogram.values()) // GROUP_ROWS)

    # Number the pieces of each length: within hashed groups first, so that a common length fills no task.
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("row.id", "row.start"), F.lit(groups)))
    before = Window.partitionBy("steps").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("steps", "part").count().select(
        "steps", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    within = Window.partitionBy("steps", "part").orderBy("row.id", "row.start")
    numbered = dealt.withColumn("n", F.row_number().over(within) - 1).join(earlier, ["steps", "part"])
    numbered = numbered.select("row", "steps", (F.col("n") + F.col("earlier")).alias("n"))

    schema = T.StructType([numbered.schema["row"], T.StructField("sequence_id", T.LongType())])

    def place(batches):
        for batch in batches:
            found = plan.sequences(batch.column(1).to_numpy(), batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], schema.names)

    placed = numbered.mapInArrow(place, schema)
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("row.length"), "row.id", "row.start")
    length_before = F.sum("row.length").over(ahead.rowsBetween(Window.unboundedPreceding, -1))
    return placed.select("row.*", "sequence_id", F.coalesce(length_before, F.lit(0)).alias("offset"))


def join_sequences(packed: DataFrame, pad_token: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``length`` and ``ids``, packed token ids.

    ``packed`` is what :func:`pack_pieces` returns for pieces that hold their
    ``ids``. Sequences are padded to ``size`` tokens, except those whose length is a power of two.
    """
    pad = F.lit(int(pad_token).to_bytes(4, "little").hex())
    hexed = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: F.hex(p.ids))
    joined = packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), F.array_join(hexed, "").alias("text"))
    whole = F.col("length").bitwiseAND(F.col("length") - 1) == 0
    missing = F.when(whole, 0).otherwise(F.lit(size) - F.col("length")).cast("int")
    return joined.select("sequence_id", "length", F.unhex(F.concat("text", F.repeat(pad, missing))).alias("ids"))
