"""Exact duplicates, near duplicates and repeated passages against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest

from wardbook.llm.exact_dedup import exact_duplicates
from wardbook.llm.jaccard_join import near_duplicates, outline
from wardbook.llm.substring_dedup import repeated_passages

SPACE = r"[\x20\x09-\x0D]+"


def corpus(seed=5):
    """Made-up texts: random words, copies, edited copies, shared passages, and odd rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 180))) for _ in range(30)]
    passage = " ".join(draw.choices(words, k=70))
    for text in texts[:12]:
        edited = text.split()
        edited[draw.randrange(len(edited))] = "edited"
        texts += [text, text.replace(" ", "\n\t"), " ".join(edited), text[:40] + " " + passage]
    return [*texts, None, "", " ", "one", "ONE", "x" * 40_000, "y " * 9_000]


def edited_copies(seed=6):
    """Made-up copies of one text, each with its own edits: many are near the text, few near each other."""
    draw = random.Random(seed)
    original = [f"v{i}" for i in range(150)]
    return [
        " ".join(f"edit{copy}" if i in edits else word for i, word in enumerate(original[: 150 - copy % 4]))
        for copy in range(60)
        for edits in [draw.sample(range(150), copy % 7)]
    ]


def test_exact_duplicates_match_grouping_by_text(table):
    texts = [re.sub(SPACE, " ", text or "") for text in corpus()]
    for block in (7, 16384):
        found = {row.doc_id: row for row in exact_duplicates(table(corpus()), block_bytes=block if block > 7 else 2048).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            same = [j for j, other in enumerate(texts) if other == text]
            expected = (same[0], len(same), i == same[0], hashlib.sha256(text.encode()).hexdigest())
            assert (found[i].keep_id, found[i].group_size, found[i].kept, found[i].text_sha256) == expected


def test_texts_that_differ_in_one_block_or_only_in_length(table):
    texts = ["a" * 48, "a" * 64, "a" * 47 + "b", "a" * 48, "a" * 16, "a" * 32, "a" * 64, "b" + "a" * 63]
    rows = exact_duplicates(table(texts), block_bytes=16).collect()
    assert {row.doc_id: row.keep_id for row in rows} == {0: 0, 1: 1, 2: 2, 3: 0, 4: 4, 5: 5, 6: 1, 7: 7}
    assert exact_duplicates(table(texts).where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("make", [corpus, edited_copies])
def test_near_duplicates_match_all_pairs(table, make):
    texts, sets = make(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, one in enumerate(sets):
            for j, two in enumerate(sets[:i]):
                if one and two and 100 * len(one & two) >= 80 * len(one | two):
                    component[i] = component[j] = min(component[i], component[j])
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates(table(texts)).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_near_duplicates_are_found_behind_an_unlike_text_with_the_same_rare_shingles(table):
    # Made-up triples: the last two are similar, the first is unlike both but often has the same prefix.
    triples = []
    for n in range(240):
        words = [f"t{n}w{i}" for i in range(20 + n % 21)]
        edits = 2 + len(words) // 10
        triples.append([" ".join(text) for text in (words[:-edits] + ["cut"] * edits, words, ["new", *words[1:]])])
    expected = {}
    for n, triple in enumerate(triples):
        sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, triple)]
        alike = [100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) for i, j in ((0, 1), (0, 2), (1, 2))]
        assert alike == [False, False, True]
        expected |= {3 * n: 3 * n, 3 * n + 1: 3 * n + 1, 3 * n + 2: 3 * n + 1}
    docs = table([text for triple in triples for text in triple]).repartition(7)
    assert {row.doc_id: row.component_id for row in near_duplicates(docs).collect()} == expected


def test_repeated_passages_match_window_by_window(table):
    texts, first = corpus(), {}
    found = {row.doc_id: row for row in repeated_passages(table(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        keep = [True] * len(words)
        for start in range(len(words) - 49):
            if first.setdefault(tuple(words[start : start + 50]), i) < i:
                keep[start : start + 50] = [False] * 50
        kept = " ".join(word for word, stays in zip(words, keep, strict=True) if stays)
        row = found[i]
        assert (row.n_words, row.n_removed) == (len(words), keep.count(False))
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert sum(end - start for start, end in row.removed) == row.n_removed


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, repeated_passages])
def test_an_empty_table_gives_no_rows(table, operator):
    assert operator(table(["gone"]).where("false")).count() == 0


def test_outlines_never_rule_out_more_than_differs():
    draw = np.random.default_rng(4)
    for n in (0, 1, 5, 300, 4000):
        one, two = (np.unique(draw.integers(0, max(2 * n, 1), n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in range(2))
        apart = sum(int(x).bit_count() for x in (outline(one) ^ outline(two)).view(np.uint64))
        assert apart <= len(np.setxor1d(one, two))
        assert not (outline(one) ^ outline(one.copy())).any()
