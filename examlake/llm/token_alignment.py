"""Alignment of two tokenizers over the same texts.

The first vocabulary is byte-level, the second one is made of pieces with byte
fallback and puts a space before each text; the first is given that space too, so
that both cover the same bytes. The tokenizers say where their tokens end, the
first in characters, the second in bytes. These cuts are coarse where a
character is split between tokens; there the decoded bytes of the tokens give the
place. Cuts that both share divide the tokens into groups, and every stretch
between neighbouring cuts of either links the two tokens that cover it.

No token of either reaches over a lone space or line end between two other characters, or
from a letter to a sign that no piece has behind a letter. Texts are split there, and each
distinct word is aligned once and looked up after that.

A text that is NULL or empty, or that the pieces do not spell (they write a space as
U+2581, so a text that holds this character comes back changed), has no tokens: its
counts are 0 and its groups empty. Very long texts and repeated rows need
nothing special. Only the named columns are read, so others may have any name. An
empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlake.llm.batches import no_collection, text_groups
from examlake.llm.byte_pairs import Vocabulary
from examlake.llm.storage import stored

CACHED_WORDS = 400_000
#: Words are aligned in blocks of about this many characters.
BLOCK_CHARS = 1 << 16
#: The vocabularies read the words of a block in texts of a few words: long texts take them longer by the word.
_JOINED_WORDS = 20
#: The most id pairs that a worker holds at once; more are counted in further passes over the texts.
PAIRS_AT_ONCE = 8_000_000
#: Texts are split into words in parts of about this size: large ones to count words, small ones to write out groups.
COUNTED_BYTES = 1 << 23
READ_BYTES = 1 << 21
_WHITE, _LETTER = (np.array([i < 128 and test(chr(i)) for i in range(256)]) for test in (str.isspace, str.isalpha))
_SEPARATOR = np.isin(np.arange(256), [ord(" "), ord("\n")])
_SPACE_AND_NOTHING = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
_WIDE_SPACES = re.compile("|".join(c for c in map(chr, range(128, 1 << 16)) if c.isspace()).encode()).finditer
_ID_BITS = 32


class WordAligner:
    """Tokens of both vocabularies over single words, and how they meet.

    Sent to a worker as a broadcast value, it keeps the words it has seen from task to task.
    """

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self._files = byte_level, pieces
        self._loaded = False

    def __getstate__(self) -> dict:
        return {"_files": self._files, "_loaded": False}

    def load(self) -> "WordAligner":
        if self._loaded:
            return self
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_str(self._files[0])
        self._first.encode_special_tokens = True
        self._first.no_truncation()
        self._first.no_padding()
        self._second = SentencePieceProcessor(model_proto=self._files[1])
        self._first_bytes = Vocabulary.from_json(self._files[0]).tokens
        ids = range(self._second.get_piece_size())
        self._is_byte = np.array([self._second.is_byte(i) for i in ids])
        self._second_bytes = [
            bytes([int(piece[3:5], 16)]) if self._is_byte[i] else piece.replace("\u2581", " ").encode()
            for i, piece in enumerate(map(self._second.id_to_piece, ids))
        ]
        self._first_size, self._second_size = (
            np.array([len(b) for b in token_bytes]) for token_bytes in (self._first_bytes, self._second_bytes)
        )
        self._names = [str(i) for i in range(max(len(self._first_bytes), len(ids)))]
        self._loaded = True
        return self

    def align(self, words: list[str], behind: str = "") -> Iterator["AlignedWords"]:
        """Align words without U+2581, in blocks. All have a space before them, or else the word ``behind``."""
        return (self._align(block, behind) for block in text_groups(words, BLOCK_CHARS))

    def align_split(self, words: list[str]) -> Iterator["AlignedWords"]:
        """Align words as a ``WordSplitter`` returns them, in blocks and another order."""
        for found in self.align([word[1:] for word in words if word[0] == " "]):
            found.texts = [" " + word for word in found.texts]
            yield found
        yield from self.align([word for word in words if word[0] != " "], behind="a")

    def _align(self, words: list[str], behind: str) -> "AlignedWords":
        texts = list(_joined([behind + word for word in words] if behind else words))
        data = "".join([" " + text for text in texts]).encode()
        first = self._first.encode_batch([" " + text for text in texts], add_special_tokens=False)
        second = [x.pieces for x in self._second.encode(texts, return_type="proto", num_threads=1)]
        a = np.array([i for x in first for i in x.ids])
        b = np.array([p.id for x in second for p in x])
        for ids, token_bytes in ((a, self._first_bytes), (b, self._second_bytes)):
            if data != b"".join([token_bytes[i] for i in ids.tolist()]):
                raise ValueError("a vocabulary changes texts; both must spell every character")

        # The first one's cuts count characters: look up the first byte of each.
        char_start = np.append(np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80), len(data))
        text_start = np.cumsum([0, *[len(text) + 1 for text in texts]])[:-1]
        a_end = np.array([end for x in first for _, end in x.offsets])
        a_end += np.repeat(text_start, [len(x.ids) for x in first])
        in_character = np.append(a_end[:-1] == a_end[1:], False)  # the next token ends in the same one
        a_cut = _refine(char_start[a_end], ~in_character, a, self._first_size)
        b_end = np.array([p.end for x in second for p in x]) + 1
        b_end += np.repeat(char_start[text_start], [len(x) for x in second])
        b_cut = _refine(b_end, ~self._is_byte[b], b, self._second_size)
        size = np.array([len(word.encode()) + 1 for word in words])
        ends = np.cumsum(size + len(behind.encode()))
        starts = ends - size + (1 if behind else 0)
        return AlignedWords(words, starts, ends, a, a_cut, b, b_cut, self._names)


def _joined(words: list[str]) -> Iterator[str]:
    """Words joined by lone spaces, a few to a text. One with white space at an end stays alone: it would not keep to itself."""
    text: list[str] = []
    for word in words:
        alone = word[0].isspace() or word[-1].isspace()
        if text and (alone or len(text) == _JOINED_WORDS):
            yield " ".join(text)
            text = []
        if alone:
            yield word
        else:
            text.append(word)
    if text:
        yield " ".join(text)


def _refine(cuts: np.ndarray, exact: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Replace the cuts that are not ``exact`` by the last exact one plus the bytes decoded since."""
    if exact.all():
        return cuts
    read = np.cumsum(sizes[ids])
    last = np.maximum.accumulate(np.where(exact, np.arange(len(ids)), -1))
    start = np.where(last >= 0, cuts[last] - read[last], 0)
    return np.where(exact, cuts, start + read)


class AlignedWords:
    """Words with the tokens of both vocabularies, cut places and links."""

    def __init__(self, texts, starts, ends, a, a_cut, b, b_cut, names) -> None:
        self.texts, self._names = texts, names
        self._a, self._b = a, b
        in_b = np.zeros(ends[-1] + 1, dtype=bool)
        in_b[b_cut] = True
        in_any = in_b.copy()
        in_any[a_cut] = True
        cuts = np.flatnonzero(in_any)
        left, right = np.searchsorted(a_cut, cuts), np.searchsorted(b_cut, cuts)
        #: Linked ids, the second one in the high bits, and where the links of each word start and end.
        self.links = b[right] << _ID_BITS | a[left]
        self.bounds = np.searchsorted(cuts, [starts, ends], side="right")
        self._shared = a_cut[in_b[a_cut]]
        self._a_to = np.searchsorted(a_cut, self._shared, side="right")
        self._b_to = np.searchsorted(b_cut, self._shared, side="right")
        self._words = np.searchsorted(self._shared, [starts, ends], side="right")

    def groups(self) -> list[str]:
        """Per word, ids of both sides by group: ``a1,a2|b1;a3|b2``."""
        names = self._names
        a, b = [names[i] for i in self._a], [names[i] for i in self._b]
        a_to, b_to = self._a_to.tolist(), self._b_to.tolist()
        parts = [
            f"{a[i]}|{b[k]}" if j == i + 1 and m == k + 1 else f"{','.join(a[i:j])}|{','.join(b[k:m])}"
            for i, j, k, m in zip([0, *a_to], a_to, [0, *b_to], b_to)
        ]
        return [";".join(parts[i:j]) for i, j in zip(*self._words.tolist())]

    def counts(self) -> np.ndarray:
        """Per word: tokens of both sides, groups and links."""
        a, b = np.append(0, self._a_to)[self._words], np.append(0, self._b_to)[self._words]
        return np.stack([end - start for start, end in (a, b, self._words, self.bounds)], axis=1)


def _parts(batch: pa.RecordBatch, column: int, part_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts in ``column`` take about ``part_bytes``; a longer text is not cut."""
    size = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=int)
    cuts = (np.flatnonzero(np.diff(size // part_bytes)) + 1).tolist()
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


class WordSplitter:
    """Splits texts where no token of either vocabulary reaches over."""

    def __init__(self, pieces: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=pieces)
        unwritten = model.is_byte, model.is_control, model.is_unknown
        written = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(test(i) for test in unwritten)]
        joined = {sign for piece in written for sign in re.findall("(?<=[A-Za-z])[^A-Za-z]", piece)}
        signs = [i < 128 and not (chr(i).isalpha() or chr(i).isspace() or chr(i) in joined) for i in range(256)]
        self._is_sign = np.array(signs)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, with the space before them if any, and the n + 1 offsets of each text's words."""
        texts, space, nothing = texts.cast(pa.large_string()).fill_null(""), *_SPACE_AND_NOTHING
        has_tokens = pc.and_not(pc.not_equal(texts, ""), pc.match_substring(texts, "\u2581"))
        spaced = pc.if_else(has_tokens, pc.binary_join_element_wise(space, texts, nothing), nothing)
        _, offsets, data = spaced.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[spaced.offset :][: len(spaced) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]

        white = _WHITE[data]
        for found in _WIDE_SPACES(data):
            white[found.start() : found.end()] = True
        starts = np.zeros(len(data), dtype=bool)
        starts[1:-1] = _SEPARATOR[data[1:-1]] & ~white[:-2] & ~white[2:]
        starts[1:] |= _LETTER[data[:-1]] & self._is_sign[data[1:]]
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        bounds = np.append(np.flatnonzero(starts), len(data))
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
        return words, np.searchsorted(bounds, offsets)


def count_words(docs: DataFrame, splitter: WordSplitter, text_col: str = "text") -> DataFrame:
    """How often each word stands in all texts: ``word``, as split, and ``n``."""

    def count(batches):
        for batch in batches:
            for part in _parts(batch, 0, COUNTED_BYTES):
                words, times = splitter.split(part.column(0))[0].value_counts().flatten()
                yield pa.RecordBatch.from_arrays([words.cast(pa.string()), times], ["word", "n"])

    counted = docs.select(F.col(f"`{text_col}`")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def count_links(docs: DataFrame, byte_level: str, pieces: bytes, text_col: str = "text") -> DataFrame:
    """How often each two ids are linked in all texts: ``pair`` (second id << 32 | first id) and ``n``.

    Words are counted first, so each is aligned once however many texts hold it.
    """
    aligner = docs.sparkSession.sparkContext.broadcast(WordAligner(byte_level, pieces))

    def count(batches):
        for batch in batches:
            times = dict(zip(*(column.to_pylist() for column in batch.columns)))
            links, linked = [np.zeros(0, dtype=int)], [np.zeros(0, dtype=int)]
            with no_collection():
                for found in aligner.value.load().align_split(list(times)):
                    first, last = found.bounds
                    word = np.repeat(np.arange(len(first)), last - first)
                    links.append(found.links[np.arange(len(word)) + (last - np.cumsum(last - first))[word]])
                    linked.append(np.array([times[text] for text in found.texts])[word])
            pairs, place = np.unique(np.concatenate(links), return_inverse=True)
            sums = np.zeros(len(pairs), dtype=int)
            np.add.at(sums, place, np.concatenate(linked))
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(sums)], ["pair", "n"])

    counted = count_words(docs, WordSplitter(pieces), text_col).mapInArrow(count, "pair long, n long")
    return counted.groupBy("pair").agg(F.sum("n").alias("n"))


class LinkScores:
    """Aligned words with the corpus-wide counts of their links.

    Sent to a worker as a broadcast value, it keeps the words it has seen from task to task.
    """

    def __init__(self, aligner: WordAligner, splitter: WordSplitter, pairs: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(pairs)
        self._aligner, self._splitter = aligner, splitter
        self._pairs, self._counts = pairs[order], counts[order]
        self._best = np.zeros(int(pairs.max() >> _ID_BITS) + 1 if len(pairs) else 1, dtype=int)
        np.maximum.at(self._best, self._pairs >> _ID_BITS, self._counts)
        # Of known words: their places, groups and numbers, and the places of those that came again.
        self._place: dict[str, int] = {}
        self._groups: list[str] = []
        self._numbers = np.zeros((0, 6), dtype=int)
        self._again: set[int] = set()

    def _keep(self, places: list[int]) -> None:
        """Forget all words but those at ``places``."""
        words = list(self._place)
        self._place = {words[place]: i for i, place in enumerate(places)}
        self._groups = [self._groups[place] for place in places]
        self._numbers, self._again = self._numbers[places], set()

    def _learn(self, words: list[str]) -> None:
        numbers = [self._numbers]
        for found in self._aligner.load().align_split(words):
            self._place.update(zip(found.texts, range(len(self._groups), len(self._groups) + len(found.texts))))
            self._groups += found.groups()
            count = np.zeros(len(found.links), dtype=int)
            if len(self._pairs):
                place = np.minimum(np.searchsorted(self._pairs, found.links), len(self._pairs) - 1)
                count = np.where(self._pairs[place] == found.links, self._counts[place], 0)
            best = (count > 0) & (count == self._best[np.minimum(found.links >> _ID_BITS, len(self._best) - 1)])
            first, last = found.bounds
            sums = [x[last] - x[first] for x in (np.append(0, np.cumsum(x)) for x in (best, count))]
            numbers.append(np.column_stack([found.counts(), *sums]))
        self._numbers = np.concatenate(numbers)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Per text: its six numbers, and its groups."""
        if len(self._groups) > CACHED_WORDS:
            # Words that came again are likely to do so once more.
            self._keep(sorted(self._again) if len(self._again) < CACHED_WORDS // 2 else [])
        words, bounds = self._splitter.split(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        places = [self._place.get(word, -1) for word in distinct]
        self._again.update(places)
        self._again.discard(-1)
        if new := [word for word, place in zip(distinct, places) if place < 0]:
            self._learn(new)
            places = [self._place[word] if place < 0 else place for word, place in zip(distinct, places)]
        sums = np.zeros((len(words) + 1, 6), dtype=int)
        np.cumsum(self._numbers[places][coded.indices.to_numpy()], axis=0, out=sums[1:])
        groups = pa.array([self._groups[place] for place in places], pa.large_string()).take(coded.indices)
        joined = pc.binary_join(pa.LargeListArray.from_arrays(bounds, groups), pa.scalar(";", pa.large_string()))
        return np.diff(sums[bounds], axis=0), joined


def align_tokens(
    docs: DataFrame,
    byte_level: str,
    pieces: bytes,
    text_col: str = "text",
    keep: list[str] | None = None,
    pairs_at_once: int = PAIRS_AT_ONCE,
) -> DataFrame:
    """Align the tokens of both vocabularies over every text.

    ``byte_level`` is the JSON text of the first vocabulary, ``pieces`` the model
    file of the second. Returns struct ``row`` with the columns ``keep`` (all by
    default) and struct ``found``: ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links to the first id that the second one is linked with most
    often), ``count_sum`` (the corpus-wide counts of all links) and ``groups``, written ``a1,a2|b1;a3|b2``.
    """
    keep = docs.columns if keep is None else keep
    context, splitter = docs.sparkSession.sparkContext, WordSplitter(pieces)
    counts = stored(count_links(docs, byte_level, pieces, text_col))
    parts = max(1, -(-counts.count() // pairs_at_once))
    row = F.struct(*[F.col(f"`{name}`") for name in keep]).alias("row")
    text = F.col(f"`{text_col}`").alias("text")
    found = docs.select(row, text, F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("sum"))
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    done = T._parse_datatype_string(", ".join(f"{name} long" for name in numbers) + ", groups string")

    for part in range(parts):
        own = counts.where(F.pmod(F.shiftright("pair", _ID_BITS), F.lit(parts)) == part).toArrow()
        scores = context.broadcast(
            LinkScores(WordAligner(byte_level, pieces), splitter, own["pair"].to_numpy(), own["n"].to_numpy())
        )
        found = _add_scores(found, scores, done if part == parts - 1 else None)
    return found


def _add_scores(docs: DataFrame, scores, done: T.StructType | None) -> DataFrame:
    """Add the counts of some pairs to ``best`` and ``sum``; with ``done``, return all results."""
    schema = T.StructType([docs.schema["row"], T.StructField("found", done)]) if done else docs.schema

    def add(batches):
        for batch in batches:
            for part in _parts(batch, 1, READ_BYTES):
                with no_collection():
                    numbers, groups = scores.value.read(part.column(1))
                numbers[:, 4] += part.column(2).to_numpy()
                numbers[:, 5] += part.column(3).to_numpy()
                columns = [pa.array(numbers[:, i]) for i in range(6)]
                if done:
                    found = pa.StructArray.from_arrays([*columns, groups.cast(pa.string())], done.fieldNames())
                    yield pa.RecordBatch.from_arrays([part.column(0), found], schema.names)
                else:
                    yield pa.RecordBatch.from_arrays([*part.columns[:2], *columns[4:]], schema.names)

    return docs.mapInArrow(add, schema)
