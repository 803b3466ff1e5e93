"""Operators that judge, search, cut or encode single texts."""

from __future__ import annotations

import html
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from examlake.llm import byte_pairs, decontamination, licenses, line_labels, main_text, quality_rules
from examlake.llm.jobs import read_vocabulary
from examlake.llm.personal_data import find_personal_data, find_plain, find_spans


def test_quality_counts_match_brute_force():
    rng = random.Random(1)
    texts = [None, "", " \n", "a  b\n\na  b\nc"]
    texts += ["".join(rng.choices("ab#é \n", weights=(5, 3, 1, 1, 8, 1), k=rng.randint(0, 300))) for _ in range(200)]
    found = quality_rules.judge_texts(pa.array(texts), None)
    for text, *counts in zip(texts, *(column.tolist() for column in found[:5])):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.strip()]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert counts == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]


def test_quality_model_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(2)) == 0
    model = quality_rules.fit_line_model(docs, labels.where(~held_out))
    found = quality_rules.judge_quality(docs, model).select("row.doc_id", "found.*").join(labels.where(held_out), "doc_id")
    judged = found.where("not base_failed").select("quality", F.col("kept").cast("int")).collect()
    assert len(judged) > 50
    assert sum(r.quality == r.kept for r in judged) / len(judged) > 0.95


def test_best_labels_match_all_labellings():
    rng = np.random.default_rng(2)
    for _ in range(30):
        model = line_labels.ChainModel(np.zeros(1), rng.normal(size=(2, 2)))
        scores = rng.normal(size=5)

        def total(labels):
            steps = sum(model.moves[a, b] for a, b in zip(labels, labels[1:]))
            return steps + sum(s for s, label in zip(scores, labels) if label)

        every = [[n >> k & 1 for k in range(5)] for n in range(32)]
        assert model.decode(scores.tolist()) == max(every, key=total)


def test_plain_personal_data_matches_the_patterns():
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choices(rng.choice(("a@.b-x", "01.2@+ -(", "12 .", "+1 23-()a", "0123456789 -.")), k=rng.randint(0, 40)))
        expected = []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (
                    kind == 0
                    or (kind == 1 and all(int(part) <= 255 for part in m[0].split(".")))
                    or (kind == 2 and 12 <= len(digits) <= 19 and luhn(digits))
                    or (kind == 3 and 9 <= len(digits) <= 15)
                ):
                    expected.append((m.start(), kind, m.end()))
        assert find_plain(text) == sorted(expected)


# All addresses and numbers below are made up for the test.
@pytest.mark.parametrize(
    "text, kind, source",
    [
        ("write to jane dot doe at example dot com today", "email", "jane dot doe at example dot com"),
        ("x (at) y [dot] org", "email", "x (at) y [dot] org"),
        ("jоhn@exаmple.com", "email", "jоhn@exаmple.com"),
        ("call plus one two three four five six seven eight nine zero", "phone", "plus one two three four five six seven eight nine zero"),
        ("no ４１１１ １１１１ １１１１ １１１１.", "card", "４１１１ １１１１ １１１１ １１１１"),
        ("at one two seven dot zero dot zero dot one!", "ip", "one two seven dot zero dot zero dot one"),
        ("at 192.168.one.one now", "ip", "192.168.one.one"),
        ("at 192 dot 168 dot one dot one.", "ip", "192 dot 168 dot one dot one"),
        ("call +49 151 five five 5 12 34 56 today", "phone", "+49 151 five five 5 12 34 56"),
        ("no ４１１１ １１１１ １１１１ １１１１ one of", "card", "４１１１ １１１１ １１１１ １１１１"),
        ("to john [ at ] example [ dot ] com", "email", "john [ at ] example [ dot ] com"),
        ("to john (  @ ) example ( . ) com", "email", "john (  @ ) example ( . ) com"),
    ],
)
def test_disguised_data_maps_back_to_its_source(text, kind, source):
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in find_spans(text)] == [(kind, source)]


def test_letters_that_grow_in_lower_case_do_not_shift_spans():
    # Made-up address after a letter whose lower-case form is two characters long.
    text = "İİİ ANN  AT  example DOT com"
    assert [text[s["start"] : s["end"]] for s in find_spans(text)] == ["ANN  AT  example DOT com"]


def test_personal_data_of_null_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, "a@b.c")], "found long, text string")
    found = find_personal_data(docs).select("row.found", F.size("found.spans")).collect()
    assert sorted(map(tuple, found)) == [(1, 0), (2, 1)]


def test_main_text_leaves_out_side_matter():
    page = (
        "<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a href=x>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies on this site</div><div><h1>Title</h1><p>One <b>tw</b>o &amp; three"
        "<br>four.<aside>Buy now</aside><p>Five\n six.</div><div id=comments><p>Nice post, I like it a lot</div>"
        "<footer>Imprint</footer>"
    )
    assert main_text.main_text(page, {"text": 1.0}) == "Title One two & three four. Five six."
    assert main_text.main_text("", {}) == main_text.main_text("<p></p>", {}) == ""


def test_long_link_boxes_do_not_cut_an_article():
    box = "<div class='related'><ul>" + "<li><a href=x>More</a></li>" * 100 + "</ul></div>"
    weights = {"text": 4.0, "li": -4.0, "a": -4.0}
    for page in (f"<p>A short start.</p>{box}<p>{'word ' * 50}</p>", f"<p>{'word ' * 50}</p>{box}<p>A short end.</p>"):
        found = main_text.main_text(page, weights)
        assert "A short" in found and found.count("word") == 50 and "More" not in found


def test_main_text_finds_marked_articles(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    weights = main_text.fit_weights(pages)
    for r in main_text.extract_main_text(pages, weights).select("row.html", "found.text").collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.DOTALL)[1]
        assert r.text == " ".join(html.unescape(re.sub(r"<[^>]*>", " ", re.sub("</?b>", "", article))).split())


def test_token_ids_match_the_library_and_decode():
    rng = random.Random(6)
    signs = " abcdehinorst" * 3 + "ABCÉß中文\n\t\r\x0b\x1c\x85\xa0​'\"!?.,12٣½😀<|>"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["", "a" * 300 + " " * 200, "x<|endoftext|> y", "don't we've"]
    encoder = byte_pairs.TextEncoder(byte_pairs.Vocabulary.from_json(read_vocabulary()))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = encoder.encode(texts)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in packed] == expected
    assert [encoder.decode(ids) for ids in packed] == texts


def test_benchmark_items_are_found_where_they_stand(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "benchmark"))
    texts, known = docs.select("doc_id", "text").collect(), items.collect()
    verbatim = {(d.doc_id, i.item_id) for d in texts for i in known if i.text in d.text}
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert verbatim and verbatim <= found
    assert len(found - verbatim) <= 0.05 * len(verbatim)
    assert decontamination.find_benchmark_items(docs, items.limit(0)).count() == 0


def test_licence_copies_agree_in_canonical_form(spark):
    text = licenses.TEXTS[0][1]
    docs = spark.createDataFrame(
        [
            (1, "Copyright (c) 2020 Made Up\n" + text.upper().replace("LICENSE", "LICENCE")),
            (2, "Some prose.\nReleased under the MIT licence!\nMore."),
            (3, "MIT"),
            (4, None),
            (5, "..."),
        ],
        "doc_id long, text string",
    )
    found = licenses.find_licenses(docs, licenses.known_licenses(spark)).select("doc_id", "line", "license_id")
    assert sorted(map(tuple, found.collect())) == [(1, 0, "MIT"), (2, 2, "MIT")]


def test_full_licence_texts_are_found(spark):
    texts = dict(reversed(licenses.full_texts()))
    bsd = "Copyright (c) 2020, Made Up\nAll rights reserved.\n\n"
    docs = [
        ("Apache-2.0", texts["Apache-2.0"].replace("\n", "\r\n")),
        ("BSD-2-Clause", "BSD 2-Clause License\n\n" + bsd + texts["BSD-2-Clause"]),
        ("BSD-3-Clause", bsd + texts["BSD-3-Clause"]),
        ("ISC", "The ISC License\n\nCopyright (c) 2020, Made Up\n\n" + texts["ISC"]),
    ]
    docs += [(name, texts[name]) for name in ("GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only")]
    docs += [(name, texts[name]) for name in ("MPL-2.0", "CC0-1.0", "Unlicense")]
    found = licenses.find_licenses(spark.createDataFrame(docs, "doc_id string, text string"), licenses.known_licenses(spark))
    assert sorted(r.license_id for r in found.where("line = 0 and license_id = doc_id").collect()) == sorted(dict(docs))


def _quiz(n: int) -> list[tuple[int, str]]:
    """Made-up questions over few words, so that items share most of them."""
    words, rng = [f"w{i}" for i in range(120)], random.Random(5)
    return [(i, f"{' '.join(rng.choices(words, k=rng.randint(3, 25)))}? Answer {rng.choice(words)} x{i}.") for i in range(n)]


def test_pruned_benchmark_search_equals_exhaustive_search():
    rng, quiz = random.Random(6), _quiz(150)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(120)], k=400)) for _ in range(20)]
    texts += [f"{texts[i % 20][:300]} {' '.join(text.split()[i % 3:])} {texts[i % 7][:200]}" for i, text in quiz]
    texts += ["", None, "w1"]
    items = decontamination.read_items(quiz)
    index = decontamination.Bm25Index(items, decontamination.count_words(items))
    pruned = index.search(pa.array(texts))
    index.block_needs[:] = -1  # opens every block that shares a looked-up word
    assert pruned == index.search(pa.array(texts))

    # Every item against every passage, with BM25 written out.
    held = [set(item.words) for item in items]
    mean = np.mean([len(item.words) for item in items])
    size = max(len(item.words) for item in items)

    def weight(item, word):
        n, count = sum(word in other for other in held), item.words.count(word)
        norm = decontamination.K1 * (1 - decontamination.B + decontamination.B * len(item.words) / mean)
        return np.log(1 + (len(items) - n + 0.5) / (n + 0.5)) * count * (decontamination.K1 + 1) / (count + norm)

    weights = [{word: weight(item, word) for word in set(item.words)} for item in items]
    for text, found in list(zip(texts, pruned))[10:60]:
        words = [word for item in decontamination.read_items([(0, text)]) for word in item.words]
        expected = set()
        for start in range(0, len(words), size):
            passage = words[start : start + 2 * size]
            for item, own in zip(items, weights):
                score = sum(w for word, w in own.items() if word in passage)
                runs = set(zip(*(passage[i:] for i in range(item.question_run))))
                if (
                    score >= decontamination.THRESHOLD * sum(own.values())
                    and len(item.question & runs) >= decontamination.MIN_OVERLAP * len(item.question)
                    and len(item.answer & set(passage)) >= decontamination.MIN_OVERLAP * len(item.answer)
                ):
                    expected.add(item.id)
        assert {match["item_id"] for match in found} == expected
    assert sum(map(len, pruned)) > 100


def test_splitting_the_benchmark_changes_no_match(spark, monkeypatch):
    quiz = _quiz(60)
    benchmark = spark.createDataFrame([*quiz, quiz[0], (7, None), (8, "")], "item_id long, text string")
    texts = [(i, f"before it {' '.join(text.split()[i % 4:])} and after") for i, text in quiz] + [(None, None), (99, "")]
    docs = spark.createDataFrame([(i, text, 1) for i, text in texts], "doc_id long, text string, matches int")
    whole = sorted(map(tuple, decontamination.find_benchmark_items(docs, benchmark).collect()))
    clean = sorted(decontamination.drop_benchmark_copies(docs, benchmark).collect(), key=str)
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 25)
    split = sorted(map(tuple, decontamination.find_benchmark_items(docs, benchmark).collect()))
    assert len(whole) >= 40 and [row[:2] + row[3:] for row in split] == [row[:2] + row[3:] for row in whole]
    assert np.allclose([row[2] for row in split], [row[2] for row in whole])
    assert sorted(decontamination.drop_benchmark_copies(docs, benchmark).collect(), key=str) == clean
    assert clean and clean[0].asDict().keys() == {"doc_id", "text", "matches"}


def test_made_up_elements_share_one_fitted_weight(spark):
    page = "<body><x-menu{0}>Home</x-menu{0}><article><p>{1}</p></article></body>"
    pages = spark.createDataFrame([(page.format(i, "plain words " * 20),) for i in range(30)], "html string")
    weights = main_text.fit_weights(pages)
    assert weights["other"] < 0 < weights["p"] and not [name for name in weights if name.startswith("x-")]
