"""Keep texts that are mostly prose: counted rules, then line labels.

Counted rules reject texts with few words or with many words in repeated
eight-word windows. For the others a linear-chain conditional random field
labels each line as content or boilerplate from its looks (symbols, capitals,
digits, repeated words, punctuation) and its neighbours' labels; a text is kept
when enough of its words stand in content lines.

The field is fitted on a bounded sample of labelled texts, whose lines all get
their text's label; everything else covers every whole text. A NULL or empty
text has no words and is rejected. Without labelled texts of both kinds there
is no model and every line counts as content. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm import line_labels
from examlake.llm.batches import map_column
from examlake.llm.words import _BYTE_VALUES, RangeHasher, TextSlice, covered, mix, per_text, text_slices

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5

FEATURES = (
    "always 1",
    "symbols per word",
    "share of capitals",
    "share of digits",
    "exclamation and question marks per word",
    "share of words repeated in the line",
    "share of words in repeated windows",
    "length of words",
    "number of words",
    "same as an earlier line",
    "ends a sentence",
)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, content_share double, kept boolean"
)


def _bytes(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


_SYMBOLS = _bytes(b"#*$%&|<>")
_CAPITALS = _bytes(bytes(range(65, 91)))
_DIGITS = _bytes(b"0123456789")
_MARKS = _bytes(b"!?")
_STOPS = _bytes(b".!?:;\"')")
_LETTER_STARTS = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _seen_before(keys: np.ndarray) -> np.ndarray:
    """True where the same key stands at a smaller index."""
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return again


def _repeated_words(texts: TextSlice, words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Words in a window of REPEAT_WINDOW words that its text holds twice or more."""
    starts = texts.windows(REPEAT_WINDOW)
    keys = RangeHasher(words).hash(starts, starts + REPEAT_WINDOW) ^ mix(owner[starts])
    _, group, count = np.unique(keys, return_inverse=True, return_counts=True)
    return covered(starts[count[group] > 1], REPEAT_WINDOW, len(words))


def _measure(texts: TextSlice) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts per text; features, words and text of each line that holds a word."""
    data, bounds = texts.data, texts.bounds
    words, owner = texts.word_hashes(), texts.word_text()
    repeated = _repeated_words(texts, words, owner)

    is_break = data == 10
    line_start = np.sort(np.concatenate([bounds[:-1], np.flatnonzero(is_break) + 1]))
    line_text = np.searchsorted(bounds[1:], line_start, side="right")
    line_end = np.append(line_start[1:], len(data))
    line_end -= (line_end > line_start) & np.append(False, is_break)[line_end]
    first_word = np.searchsorted(texts.start, line_start)
    last_word = np.searchsorted(texts.start, line_end)
    full = last_word > first_word
    line_start, line_end, line_text = line_start[full], line_end[full], line_text[full]
    line_words = np.append(first_word[full], len(words))
    n_words = np.diff(line_words)
    line_key = RangeHasher(_BYTE_VALUES[data]).hash(line_start, line_end) ^ mix(line_text)
    copied = _seen_before(line_key)

    def over_lines(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return sums[line_end] - sums[line_start]

    inside = np.concatenate([[0], np.cumsum(_LETTER_STARTS[data], dtype=np.int64)])
    word_chars = inside[texts.end] - inside[texts.start]
    chars = np.maximum(per_text(word_chars, line_words), 1)
    in_line = np.repeat(np.arange(len(n_words)), n_words)
    again = per_text(_seen_before(words ^ mix(in_line)), line_words)
    features = np.column_stack(
        [
            np.ones(len(n_words)),
            np.minimum(over_lines(_SYMBOLS) / np.maximum(n_words, 1), 3),
            over_lines(_CAPITALS) / chars,
            over_lines(_DIGITS) / chars,
            np.minimum(over_lines(_MARKS) / np.maximum(n_words, 1), 3),
            again / np.maximum(n_words, 1) * np.minimum(n_words / 50, 1),
            per_text(repeated, line_words) / np.maximum(n_words, 1),
            np.minimum(chars / np.maximum(n_words, 1) / 10, 2),
            np.minimum(np.log1p(n_words) / 5, 2),
            copied,
            _STOPS[data[texts.end[line_words[1:] - 1] - 1]] if len(n_words) else np.zeros(0),
        ]
    )
    counts = [
        np.diff(texts.first),
        per_text(word_chars, texts.first),
        per_text(_SYMBOLS[data], bounds),
        np.bincount(line_text[copied], minlength=texts.n_texts),
        per_text(repeated, texts.first),
    ]
    return counts, features, n_words, line_text


def judge_texts(column: pa.Array, model: line_labels.ChainModel | None) -> list[np.ndarray]:
    """The columns of MEASURES for one batch of texts."""
    parts = []
    for texts in text_slices(column):
        counts, features, line_words, line_text = _measure(texts)
        n_words, repeats = counts[0], counts[4]
        failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n_words)
        labels = np.ones(len(line_words), dtype=np.int64)
        if model is not None:
            scores = (features @ model.weights).tolist()
            cuts = np.searchsorted(line_text, np.arange(texts.n_texts + 1)).tolist()
            labels = np.array(
                [x for a, b in zip(cuts, cuts[1:]) for x in model.decode(scores[a:b])], dtype=np.int64
            )
        content = np.bincount(line_text, weights=labels * line_words, minlength=texts.n_texts)
        share = content / np.maximum(n_words, 1)
        parts.append([*counts, failed, share, ~failed & (share >= MIN_CONTENT_SHARE)])
    return [np.concatenate(p) for p in zip(*parts)] if parts else [[]] * 8


def labelled_lines(column: pa.Array, max_lines: int) -> Iterator[list[list[float]]]:
    """Feature rows of the first ``max_lines`` lines of each text, for fitting only."""
    for texts in text_slices(column):
        _, features, _, line_text = _measure(texts)
        cuts = np.searchsorted(line_text, np.arange(texts.n_texts + 1))
        for a, b in zip(cuts, cuts[1:]):
            yield features[a : min(b, a + max_lines)].tolist()


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_label: int = 1000,
    max_lines: int = 50,
) -> line_labels.ChainModel | None:
    """Fit the line model on at most ``per_label`` labelled texts of each label.

    The sample is the texts with the smallest hashed ids, the same in every
    run; each gives at most ``max_lines`` lines. None if a label has no text.
    """
    ids = F.col(f"`{id_col}`").alias("id")
    known = labels.select(ids, F.col(f"`{label_col}`").cast("int").alias("label")).dropna()
    order = F.xxhash64("id")
    chosen = [
        known.where(F.col("label") == label).orderBy(order, "id").limit(per_label) for label in (0, 1)
    ]
    texts = docs.select(ids, F.col(f"`{text_col}`").alias("text"))
    sample = texts.join(F.broadcast(chosen[0].unionByName(chosen[1]).distinct()), "id")
    rows = map_column(
        sample,
        "text",
        lambda column: [list(labelled_lines(column, max_lines))],
        "lines array<array<double>>",
        keep=["id", "label"],
    ).select("row.id", "row.label", "found.lines")
    found = sorted(
        (r for r in rows.collect() if r.lines), key=lambda r: (r.id, r.label, r.lines)
    )
    if len({r.label for r in found}) < 2:
        return None
    sequences = [np.array(r.lines) for r in found]
    return line_labels.fit(sequences, [np.full(len(s), r.label) for s, r in zip(sequences, found)])


def judge_quality(
    docs: DataFrame,
    model: line_labels.ChainModel | None,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Judge every whole text: struct ``row`` as given, struct ``found`` with MEASURES."""
    return map_column(docs, text_col, lambda column: judge_texts(column, model), MEASURES, keep)
