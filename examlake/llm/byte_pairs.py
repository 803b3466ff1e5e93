"""Byte-pair encoding of texts, by speculating and verifying.

A text is cut into special tokens and pieces by the vocabulary's split
pattern. Each new piece first gets a guess, the longest token at each position.
A guess is the exact encoding if each pair of neighbouring tokens is compatible,
that is, if no merge across their border would have come before the merges that
made them; all pairs of all guesses are tested together over arrays. Only the
pieces that fail are merged pair by pair. Words seen before come from a cache
that a worker process keeps from task to task.

Token ids are stored as little-endian unsigned 32-bit integers, the form that
training loaders map from disk. A NULL text counts as empty and has no tokens;
every row is encoded whole and on its own, so repeated rows get equal tokens.
"""

from __future__ import annotations

import heapq
import json
import re
import struct
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from examlake.llm.batches import map_column, no_collection

#: The split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CACHED_WORDS = 150_000
SHORT_PIECE = 64
_NONE = 1 << 32
_WIDE_SPACE = re.compile(r"\s |\s\Z| \s|\A\s").search
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)").split
GROUP_CHARS = 1 << 18


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Token bytes by id, merges in order, and special tokens by text."""

    tokens: list[bytes]
    merges: list[tuple[int, int]]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Vocabulary":
        """Read the JSON form of a byte-level vocabulary whose ids follow its merges."""
        model, letters = json.loads(text), _byte_letters()
        special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        ids = model["model"]["vocab"]
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in ids.items():
            tokens[i] = token.encode() if token in special else bytes(letters[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        merges = [(ids[a], ids[b]) for a, b in pairs]
        ids_by_bytes = {tokens[i]: i for i in ids.values()}
        made = [ids_by_bytes[tokens[a] + tokens[b]] for a, b in merges]
        if made != sorted(made):
            raise ValueError("token ids must follow the order of the merges")
        return cls(tokens, merges, special)


class PieceEncoder:
    """Encodes pieces of text with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        tokens = vocabulary.tokens
        special = set(vocabulary.special.values())
        by_bytes = {t: i for i, t in enumerate(tokens) if i not in special}
        self._made = {pair: by_bytes[tokens[pair[0]] + tokens[pair[1]]] for pair in vocabulary.merges}
        self._bytes = [by_bytes[bytes([b])] for b in range(256)]
        self._left = np.arange(len(tokens))
        self._right = np.arange(len(tokens))
        for (a, b), made in self._made.items():
            self._left[made], self._right[made] = a, b
        keys = np.array([a << 32 | b for a, b in self._made], dtype=np.int64)
        order = np.argsort(keys)
        self._pair_keys = keys[order]
        self._pair_made = np.array(list(self._made.values()), dtype=np.int64)[order]
        # A token that its own bytes do not merge into can never appear.
        self._guesses = {t: i for t, i in by_bytes.items() if len(t) == 1 or self.merge(t) == [i]}
        # The longest token for each start of four bytes; other starts have three bytes at most.
        self._reach: dict[bytes, int] = {}
        for token in self._guesses:
            if len(token) > 3:
                self._reach[token[:4]] = max(len(token), self._reach.get(token[:4], 0))

    def merge(self, piece: bytes) -> list[int]:
        """The exact encoding: apply the earliest merge, leftmost first, until none is left."""
        ids, made = [self._bytes[b] for b in piece], self._made
        if len(ids) > SHORT_PIECE:
            return self._merge_long(ids)
        tokens = [made.get(pair, _NONE) for pair in zip(ids, ids[1:])]
        while tokens and (token := min(tokens)) < _NONE:
            i = tokens.index(token)
            ids[i : i + 2] = [token]
            del tokens[i]
            if i:
                tokens[i - 1] = made.get((ids[i - 1], token), _NONE)
            if i < len(tokens):
                tokens[i] = made.get((token, ids[i + 1]), _NONE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of possible merges, for pieces without a usual length."""
        after, before, made = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1)), self._made
        heap = [
            (token, i, *pair)
            for i, pair in enumerate(zip(ids, ids[1:]))
            if (token := made.get(pair)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            token, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j], after[i] = token, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (m := made.get((ids[x], ids[y]))) is not None:
                    heapq.heappush(heap, (m, x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]

    def guess(self, piece: bytes) -> list[int]:
        """The longest token at each position."""
        found, at, guesses, reach = [], 0, self._guesses, self._reach
        size = len(piece)
        while at < size:
            end = at + reach.get(piece[at : at + 4], 3)
            if end > size:
                end = size
            while (token := guesses.get(piece[at:end])) is None:
                end -= 1
            found.append(token)
            at = end
        return found

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each two tokens, merged from their joined bytes, come out as they are.

        Both tokens are taken apart from the latest merge back. The pair fails
        if the parts that meet at the border could merge earlier than that.
        """
        good = np.ones(len(left), dtype=bool)
        at = np.arange(len(left))
        a, b = left.astype(np.int64), right.astype(np.int64)
        limit = np.full(len(a), np.iinfo(np.int64).max)
        while len(at):
            key = a << 32 | b
            slot = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
            fails = (self._pair_keys[slot] == key) & (self._pair_made[slot] < limit)
            good[at[fails]] = False
            # Undo the later merge of the two; an equal one on the right came after the left one.
            undo_left = a > b
            new_limit = np.where(undo_left, a, b + 1)
            new_a = np.where(undo_left, self._right[a], a)
            new_b = np.where(undo_left, b, self._left[b])
            whole = np.where(undo_left, new_a == a, new_b == b)
            # A single byte cannot be taken apart: undo the other side instead.
            other_a = np.where(whole & ~undo_left, self._right[a], new_a)
            other_b = np.where(whole & undo_left, self._left[b], new_b)
            new_limit = np.where(whole, np.where(undo_left, b + 1, a), new_limit)
            done = whole & np.where(undo_left, other_b == b, other_a == a)
            go = ~fails & ~done
            at, a, b, limit = at[go], other_a[go], other_b[go], new_limit[go]
        return good

    def encode(self, pieces: Sequence[bytes]) -> list[np.ndarray]:
        """The exact encoding of each piece."""
        guesses = [self.guess(piece) for piece in pieces]
        ends = np.cumsum([len(g) for g in guesses], dtype=np.int64)
        flat = np.fromiter((t for g in guesses for t in g), dtype=np.int64, count=int(ends[-1]) if len(ends) else 0)
        inner = np.ones(max(len(flat) - 1, 0), dtype=bool)
        inner[ends[(ends > 0) & (ends < len(flat))] - 1] = False
        first = np.flatnonzero(inner)
        pairs, group = np.unique(flat[first] << 32 | flat[first + 1], return_inverse=True)
        bad = first[~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[group]]
        for i in np.unique(np.searchsorted(ends, bad, side="right")):
            guesses[i] = self.merge(pieces[i])
        return guesses


class TextEncoder:
    """Encodes and decodes whole texts; keeps the words it has seen.

    No piece reaches over a lone space between two other characters, except
    that the piece after it begins with that space. A text is therefore cut
    there first, and the tokens of each word with its space are looked up whole.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = BYTE_LEVEL_PATTERN) -> None:
        self._pieces = PieceEncoder(vocabulary)
        self._tokens = vocabulary.tokens
        self._special = {
            name: np.array([i], dtype="<u4").tobytes() for name, i in vocabulary.special.items()
        }
        names = sorted(self._special, key=len, reverse=True)
        self._cut = re.compile(f"({'|'.join(map(re.escape, names))})").split
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Packed token ids of each text."""
        parts = [self._parts(text) for text in texts]
        runs = [run for own in parts for run in own if isinstance(run, list)]
        starts = {run[0] for run in runs}
        words = set().union(*(run[1:] for run in runs))
        if len(self._known) > CACHED_WORDS:  # keep the words in use
            self._known = {word: self._known[word] for word in words & self._known.keys()}
        self._learn(list(words - self._known.keys()))
        first = dict(zip(starts, self._encode_words(list(starts)), strict=True))
        known = self._known
        return [
            b"".join(
                first[run[0]] + b"".join([known[word] for word in run[1:]])
                if isinstance(run, list)
                else run
                for run in own
            )
            for own in parts
        ]

    def _parts(self, text: str) -> list[list[str] | bytes]:
        """Runs of words between special tokens, and the ids of those."""
        if not any(name in text for name in self._special):
            return [self._words(text)]
        return [self._special.get(part) or self._words(part) for part in self._cut(text)]

    @staticmethod
    def _words(text: str) -> list[str]:
        if _WIDE_SPACE(text):
            return _LONE_SPACE(text)
        return text.split(" ")

    def _learn(self, words: list[str]) -> None:
        self._known.update(zip(words, self._encode_words([" " + word for word in words]), strict=True))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        lists = [self._split(word) for word in words]
        pieces = list(set().union(*lists))
        ids = self._pieces.encode([piece.encode() for piece in pieces])
        packed = {p: struct.pack(f"<{len(i)}I", *i) for p, i in zip(pieces, ids, strict=True)}
        return [b"".join([packed[piece] for piece in own]) for own in lists]

    def decode(self, ids: bytes) -> str:
        return decode_ids(self._tokens, ids)


def decode_ids(tokens: list[bytes], ids: bytes) -> str:
    """The text of packed token ids."""
    joined = b"".join([tokens[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])
    return joined.decode("utf-8", errors="replace")


class WorkerEncoder:
    """A text encoder to broadcast: each worker process builds it once and keeps it with its words."""

    def __init__(self, vocabulary: str) -> None:
        self._vocabulary, self._encoder = vocabulary, None

    def __getstate__(self) -> dict:
        return {"_vocabulary": self._vocabulary, "_encoder": None}

    def get(self) -> TextEncoder:
        if self._encoder is None:
            self._encoder = TextEncoder(Vocabulary.from_json(self._vocabulary))
        return self._encoder


def _groups(texts: Iterable[str]) -> Iterable[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_CHARS:
            yield group
            group, size = [], 0
    yield group


def encode_texts(
    docs: DataFrame, vocabulary: str, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Encode every text: struct ``row`` as given, ``found.ids`` the packed token ids.

    ``vocabulary`` is the JSON text of a byte-level vocabulary file.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(WorkerEncoder(vocabulary))

    def encode(column: pa.Array) -> list[list[bytes]]:
        texts = (x.as_py() or "" for x in column)
        with no_collection():
            return [[ids for group in _groups(texts) for ids in encoder.value.get().encode(group)]]

    return map_column(docs, text_col, encode, "ids binary", keep)


def decode_texts(df: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """Turn packed token ids back into text: struct ``row`` as given, ``found.text``."""
    tokens = df.sparkSession.sparkContext.broadcast(Vocabulary.from_json(vocabulary).tokens)

    def decode(column: pa.Array) -> list[list[str]]:
        return [[decode_ids(tokens.value, x.as_py() or b"") for x in column]]

    return map_column(df, ids_col, decode, "text string")
