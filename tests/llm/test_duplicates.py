"""Duplicate removal against brute force over small made-up texts."""

from __future__ import annotations

import random
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from examlake.llm import similarity_join
from examlake.llm.components import connected_components
from examlake.llm.line_dedup import remove_repeated_lines
from examlake.llm.similarity_join import shingles, similarity_classes
from examlake.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, found int, row string"


def frame(spark, rows):
    """Documents with two more columns, named as the operators name their results."""
    return spark.createDataFrame([(i, text, 1, "x") for i, text in rows], SCHEMA)


def within_one_word(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_lines_match_brute_force(spark):
    rng = random.Random(5)
    lines = lambda: [" ".join(rng.choices("ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 5))]
    rows = [(i, None if i % 9 == 0 else "\n".join(lines())) for i in range(60)]
    seen, expected = [], {}
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            words = line.split()
            near = [other for other in seen if min(len(words), len(other)) >= 5 and within_one_word(words, other)]
            if not words or not (near or words in seen):
                kept.append(line)
            seen.append(words)
        expected[i] = None if text is None else "\n".join(kept)
    found = remove_repeated_lines(frame(spark, rows)).select("row.doc_id", "found.text").collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert any(text != expected[i] for i, text in rows)


def test_short_lines_go_only_if_repeated_exactly(spark):
    rows = [(1, "All rights reserved.\n\nRead more"), (2, "All  rights reserved.\n\nRead on\nEnd"), (3, "End\n \nRead more")]
    found = remove_repeated_lines(frame(spark, rows)).select("row.doc_id", "found.text")
    expected = [(1, rows[0][1]), (2, "\nRead on\nEnd"), (3, " ")]
    assert sorted(map(tuple, found.collect())) == expected


def test_rows_repeated_whole_keep_their_lines(spark):
    text = "one two three four five six"
    found = remove_repeated_lines(frame(spark, [(1, text), (1, text), (2, text)])).select("row.doc_id", "found.text")
    assert sorted(map(tuple, found.collect())) == [(1, text), (1, text), (2, "")]


def test_passages_match_brute_force(spark):
    rng = random.Random(3)
    base = rng.choices("abc", k=300)
    rows = [(998, "x " * 100), (999, None), (1000, "")]
    for i in range(80):
        words = []
        for _ in range(rng.randint(0, 5)):
            start = rng.randint(0, 280)
            words += base[start : start + rng.randint(1, 60)] + rng.choices("abcdefgh", k=rng.randint(0, 5))
        rows.append((i, " \n".join(words)))
    seen, expected = set(), {}
    for i, text in sorted(rows, key=lambda row: row[0]):
        words, gone = (text or "").split(), set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = remove_repeated_passages(frame(spark, rows)).select("row.doc_id", "found.*").collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 1000



def test_similarity_classes_match_brute_force(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(900, None), (901, ""), (902, "a b"), (903, "a b")]
    for group in range(12):
        words = ["".join(rng.choices(letters, k=4)) for _ in range(120)]
        for copy in range(6):
            near = list(words)
            for _ in range(rng.choice((0, 1, 2, 8))):
                near[rng.randrange(120)] = "changed"
            rows.append((group * 10 + copy, " ".join(near)))
    sets = dict(zip([i for i, _ in rows], map(set, (s.tolist() for s in shingles(pa.array([t for _, t in rows]))))))
    links = {
        i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets
    }
    found = {r.id: r for r in similarity_classes(frame(spark, rows)).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(near) for i, near in links.items()}
    for i, near in links.items():
        assert all(found[i].class_id == found[j].class_id for j in near)
        assert found[i].class_id <= i
    assert sum(r.first for r in found.values()) == len({r.class_id for r in found.values()})


def near_copies(n):
    """Texts of 100 words, each with another word changed."""
    words = [f"w{k}" for k in range(100)]
    return [" ".join([*words[: 5 + i % 90], f"changed{i}", *words[6 + i % 90 :]]) for i in range(n)]


def test_a_bucket_of_near_copies_gives_few_links():
    contents, _, sketches = similarity_join.trace(pa.array(near_copies(300)), similarity_join.n_runs())
    links = list(similarity_join._link_bucket(pa.table({"key": [1] * 300, "content": contents, "sketch": sketches})))
    assert len([link for link in links if link["a"] != link["b"]]) == 299


def test_near_copies_in_many_parts_are_one_class(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BUCKET_ROWS", 8)
    texts = near_copies(60)
    sets = [set(own.tolist()) for own in shingles(pa.array(texts))]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    found = similarity_classes(frame(spark, list(enumerate(texts)))).orderBy("id").collect()
    assert [(r.class_id, r.n_links) for r in found] == [(0, n) for n in links]


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    edges = edges.unionByName(spark.createDataFrame([(500, 501)], "a long, b long"))
    found = connected_components(edges).groupBy("component").count()
    assert sorted(map(tuple, found.collect())) == [(0, 201), (500, 2)]


@pytest.mark.parametrize("remove", [remove_repeated_lines, remove_repeated_passages, similarity_classes])
def test_empty_tables_give_empty_results(spark, remove):
    assert remove(frame(spark, [])).count() == 0
