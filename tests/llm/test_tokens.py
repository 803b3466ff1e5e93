"""Packing and token alignment against the tokenizer libraries themselves, on whole texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from examlake.llm import packing, token_alignment
from examlake.llm.byte_pairs import Vocabulary
from examlake.llm.jobs import PIECE_VOCABULARY, WORD_VOCABULARY, read_vocabulary

# Invented texts: joined marks, rare letters, control strings, odd white space, words in several scripts.
TEXTS = [
    "The cat's hat is 1234 metres tall, isn't it?",
    "The cat's hat is 1234 metres tall, isn't it?",
    "",
    None,
    " leading and  double spaces \n\n\ttabs and　wide ones ",
    "café café İstanbul ΣΣ ﬁn ​zero",
    "日本語の文章。 \U0001f600\U0001f469‍\U0001f680 สวัสดี",
    "ends <|endoftext|> and </s> <0x0A> inside",
    "a block ▁ sign",
    "\x00\x1c\x85 control",
    "long " * 3000 + "end",
    "x" * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "a", 1, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, length int, row int")


def test_pieces_hold_the_tokens_of_the_library(docs):
    library = Tokenizer.from_str(read_vocabulary(name=WORD_VOCABULARY))
    pieces = packing.cut_into_pieces(docs, read_vocabulary(name=WORD_VOCABULARY), 1, size=512).collect()
    found = defaultdict(list)
    for piece in sorted(pieces, key=lambda p: (p.id, p.start)):
        assert piece.start == len(found[piece.id]) and len(piece.ids) == 4 * piece.length <= 2048
        found[piece.id] += np.frombuffer(piece.ids, dtype="<u4").tolist()
    for i, text in enumerate(TEXTS):
        assert found[i] == [*library.encode(text or "", add_special_tokens=False).ids, 1], i
        assert {p.doc_tokens for p in pieces if p.id == i} == {len(found[i])}


def test_words_with_signs_behind_them_are_encoded_joined():
    library = Tokenizer.from_str(read_vocabulary(name=WORD_VOCABULARY))
    tokenizer, given = packing.WordTokenizer(read_vocabulary(name=WORD_VOCABULARY), 1), []
    tokenizer._load()
    encode = tokenizer._encode
    tokenizer._encode = lambda texts, **options: given.extend(texts) or encode(texts, **options)
    # Made-up words, one of which falls apart when put in lower case.
    words = [f"{a}o{b}{sign}" for a in "bcdfg" for b in "lmnpr" for sign in ("", ",", "***", "&&")]
    text = " ".join([*words, "doİt,", "it's", *words])
    assert np.frombuffer(tokenizer.encode([text])[0], dtype="<u4").tolist() == [
        *library.encode(text, add_special_tokens=False).ids, 1
    ]
    assert len(given) < len(words) / 2


def test_packed_sequences_are_gapless_and_hold_every_piece(spark):
    lengths = [1 + i * 37 % 512 for i in range(900)] + [512] * 600
    ids = [np.full(n, i, dtype="<u4").tobytes() for i, n in enumerate(lengths)]
    rows = [(i, 0, n, bytearray(b)) for i, (n, b) in enumerate(zip(lengths, ids, strict=True))]
    pieces = spark.createDataFrame([*rows, rows[0]], "id long, start long, length long, ids binary")
    packed = packing.pack_pieces(pieces, size=512).cache()
    assert sorted((r.id, bytes(r.ids)) for r in packed.collect()) == sorted([*enumerate(ids), (0, ids[0])])
    sequences = packing.join_sequences(packed, pad_token=9999, size=512).collect()
    by_place = {(r.sequence_id, r.offset): r for r in packed.collect()}
    for sequence in sequences:
        tokens, at = np.frombuffer(sequence.ids, dtype="<u4"), 0
        while (sequence.sequence_id, at) in by_place:
            piece = by_place[sequence.sequence_id, at]
            assert (tokens[at : at + piece.length] == piece.id).all()
            at += piece.length
        assert at == sequence.length <= 512 and (tokens[at:] == 9999).all()
        assert len(tokens) == 512 or len(tokens) == at and at & (at - 1) == 0
    assert sum(lengths) + 1 >= 0.98 * 512 * len(sequences)


def test_plan_places_each_piece_once_and_fills_no_sequence_over():
    rng = np.random.default_rng(3)
    for demand in (rng.integers(0, 50, 64), np.eye(64, dtype=int)[63] * 7, np.eye(64, dtype=int)[2], np.zeros(64, int)):
        plan, filled = packing.PackingPlan.of(demand), Counter()
        for i, n in enumerate(demand):
            for sequence in plan.sequences(np.full(n, i + 1), np.arange(n)):
                filled[int(sequence)] += i + 1
        assert max(filled.values(), default=0) <= 64
        assert len(filled) <= -(-(demand * np.arange(1, 65)).sum() // 64) * 1.05 + 2


def test_patterns_reach_the_best_mix():
    # Lengths 6 and 4 fill a sequence of 10 together, 5 and 5 do so alone.
    demand = np.array([0, 0, 0, 8, 6, 8, 0, 0, 0, 0])
    _, used = packing.solve_patterns(demand)
    assert used.sum() == pytest.approx(11)


def test_packing_an_empty_table(spark, docs):
    pieces = packing.cut_into_pieces(docs.limit(0), read_vocabulary(name=WORD_VOCABULARY), 1)
    assert packing.pack_pieces(pieces).collect() == []


def _expected_alignment(first: Tokenizer, second: SentencePieceProcessor, tokens: list[bytes], text: str | None):
    """Groups and links of one text from its whole encodings and decoded bytes, pair by pair."""
    if not text or "▁" in text:
        return [], []

    def spelled(i: int) -> bytes:
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    a = [(i, len(tokens[i])) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, len(spelled(i))) for i in second.encode(text)]
    groups, links, own, at_a, at_b = [], [], ([], []), 0, 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if at_a <= at_b:
            token, size = a.pop()
            own[0].append(token)
            start_a, at_a = at_a, at_a + size
        else:
            token, size = b.pop()
            own[1].append(token)
            start_b, at_b = at_b, at_b + size
        if own[0] and own[1] and max(start_a, start_b) < min(at_a, at_b):
            links.append((own[0][-1], own[1][-1]))
        if at_a == at_b:
            groups.append(",".join(map(str, own[0])) + "|" + ",".join(map(str, own[1])))
            own = ([], [])
    return groups, links


def test_words_with_white_space_at_an_end_share_a_block():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY), "rb") as file:
        aligner = token_alignment.WordAligner(read_vocabulary(), file.read()).load()
    words = [" one", "two", "three\n", "four"]
    (block,) = aligner.align(words)
    alone = [aligned for word in words for aligned in aligner.align([word])]
    assert block.texts == words and block.groups() == [group for one in alone for group in one.groups()]


def test_texts_share_words_whatever_signs_stand_behind(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY), "rb") as file:
        splitter = token_alignment.WordSplitter(file.read())
    texts = ["one, two.\nOne* two  one's", None, "one"]
    words, bounds = splitter.split(pa.array(texts))
    expected = [" one", ",", " two", ".", "\nOne", "*", " two  one", "'s", " one"]
    assert words.to_pylist() == expected and bounds.tolist() == [0, 8, 8, 9]
    table = spark.createDataFrame([(text,) for text in texts], "text string").repartition(3)
    counted = token_alignment.count_words(table, splitter).collect()
    assert sorted((r.word, r.n) for r in counted) == sorted(Counter(expected).items())


def test_forgotten_words_are_read_again(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY), "rb") as file:
        pieces = file.read()
    aligner, splitter = token_alignment.WordAligner(read_vocabulary(), pieces), token_alignment.WordSplitter(pieces)
    pairs = np.zeros(0, dtype=int)
    texts = [pa.array([f"one two, {word} {word}*"]) for word in ("three", "four", "five", "three", "six", "two")]
    scores = token_alignment.LinkScores(aligner, splitter, pairs, pairs)
    expected = [scores.read(text) for text in texts]
    for limit in (0, 4, 9):
        monkeypatch.setattr(token_alignment, "CACHED_WORDS", limit)
        scores = token_alignment.LinkScores(aligner, splitter, pairs, pairs)
        for text, (numbers, groups) in zip(texts, expected, strict=True):
            found = scores.read(text)
            assert (found[0] == numbers).all() and found[1] == groups


def test_alignment_equals_a_walk_over_whole_encodings(docs):
    byte_level = read_vocabulary()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY), "rb") as file:
        pieces = file.read()
    first, second = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
    first.encode_special_tokens = True
    tokens = Vocabulary.from_json(byte_level).tokens
    expected = [_expected_alignment(first, second, tokens, text) for text in TEXTS]
    counts = Counter(link for _, links in expected for link in links)
    best: dict[int, int] = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    whole = token_alignment.align_tokens(docs, byte_level, pieces)
    in_parts = token_alignment.align_tokens(docs, byte_level, pieces, pairs_at_once=100)
    for table in (whole, in_parts):
        found = {r.row.doc_id: r.found for r in table.collect()}
        assert len(found) == len(TEXTS)
        for i, (groups, links) in enumerate(expected):
            assert found[i].groups == ";".join(groups), i
            assert (found[i].n_groups, found[i].n_links) == (len(groups), len(links))
            assert found[i].n_a == sum(g.split("|")[0].count(",") + 1 for g in groups)
            assert found[i].n_b == sum(g.split("|")[1].count(",") + 1 for g in groups)
            assert found[i].count_sum == sum(counts[link] for link in links)
            assert found[i].n_best == sum(counts[link] == best[link[1]] for link in links)
    assert token_alignment.align_tokens(docs.limit(0), byte_level, pieces).collect() == []
