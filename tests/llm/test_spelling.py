"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import random
from collections import Counter

from custlens.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variant(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word) + 1), rng.choice("abé")
    return rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]])


def test_near_words_equal_brute_force(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(150)}
    words |= {"a" * n for n in (7, 8, 9, 10, 40, 41, 300, 301)} | {"ab" * 20, "ab" * 20 + "a", "ab" * 19 + "bb", "ba" * 20}
    long = ["".join(rng.choices("abcdefgh", k=rng.randint(10, 60))) for _ in range(40)]
    words |= {w for base in long for w in (base, variant(rng, base), variant(rng, base), variant(rng, variant(rng, base)))}
    got = sorted(tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect())
    assert got == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_words_are_counted_over_whole_texts(spark):
    rows = [(1, "Ärztliche Ärztliche, STRASSEN; Straßen naïveté×x"), (2, "strassen " * 3000 + "shorty"), (3, None), (4, "")]
    rows += [(2, "strassen")] * 2
    got = dict(word_counts(spark.createDataFrame(rows, "word long, text string")).collect())
    assert got == {"Ärztliche": 2, "strassen": 3003, "straßen": 1, "naïveté×x": 1}


def test_forms_roots_and_ties(spark):
    counts = {
        "elephants": 400, "elephant": 40, "elephnt": 3, "elepants": 2, "elephnts": 30, "abcdefgz": 20, "abcdefgy": 20, "abcdefgx": 2,
        "lonesome": 5, "rareword": 1,
    }
    text = " ".join(w for w, n in counts.items() for _ in range(n))
    got = {r["word"]: r.asDict() for r in spelling_variants(spark.createDataFrame([(1, text)], "n long, text string")).collect()}
    words = {w: n for w, n in Counter(text.split()).items() if n > 1}
    assert {w: r["n"] for w, r in got.items()} == words
    assert {w: r["n_near"] for w, r in got.items()} == {w: sum(one_edit(w, v) for v in words) for w in words}
    assert {w: (r["form"], r["form_n"], r["root"]) for w, r in got.items() if r["form"]} == {
        "elephant": ("elephants", 400, "elephants"), "elephnt": ("elephant", 40, "elephants"), "elepants": ("elephants", 400, "elephants"),
        "elephnts": ("elephants", 400, "elephants"), "abcdefgx": ("abcdefgy", 20, "abcdefgy"),
    }
    assert got["lonesome"]["root"] == "lonesome"


def test_no_words_give_no_variants(spark):
    for rows in ([], [(None,), ("",), ("short words only",), ("singleton",)]):
        assert spelling_variants(spark.createDataFrame(rows, "text string")).count() == 0
