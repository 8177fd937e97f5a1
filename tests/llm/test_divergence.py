"""Source divergence against plain Python over every term and pair."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from custlens.llm import divergence
from custlens.llm.divergence import frequencies, source_divergence


def expected(rows, least, top):
    counts, docs, groups = Counter(), Counter(), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        counts.update((lang, source, w) for w in words)
        docs.update((lang, w) for w in set(words))
    out = set()
    for lang in {g[0] for g in groups}:
        terms = sorted(w for (la, w), n in docs.items() if la == lang and n >= least)
        sources = sorted(s for la, s in groups if la == lang)
        tally = {s: [counts[lang, s, w] for w in terms] for s in sources}
        tally[None] = [sum(column) for column in zip(*(tally[s] for s in sources))]
        p = {s: [1 + 10**9 * (n + 5) // (sum(t) + 5 * len(terms)) for n in t] for s, t in tally.items()}
        for s in sources:
            pairs = [(-sum(abs(a - b) for a, b in zip(p[s], p[o])), o) for o in sources if o != s]
            over = [(q - a, w) for a, q, w, n in zip(p[s], p[None], terms, tally[s]) if n and a > q]
            out |= {(lang, s, "pair", o, -v, k) for k, (v, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", w, -v, k) for k, (v, w) in enumerate(sorted(over)[:top], 1)}
    return out


def test_divergence_equals_brute_force(spark, monkeypatch):
    # Small chunks and blocks, so that several of each meet.
    monkeypatch.setattr(divergence, "CHUNK_TERMS", 16)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 4)
    rng = random.Random(2)
    vocabulary = ["Été", "été", "straße", "日本", "x"] + ["".join(rng.choices("abcde", k=4)) for _ in range(90)]
    rows = []
    for k in range(400):
        source = f"s{rng.randrange(9)}"
        words = rng.choices(vocabulary, k=rng.randrange(1, 30)) + [source.replace("s", "own") + "word"] * 3
        rows.append((rng.choice(["en", "de", None]), source, rng.choice([" ", "1", "_"]).join(words)))
    rows += [("en", "silent", None), ("en", None, ""), ("en", "", "12 34"), ("fr", "a", "rare words"), ("fr", "b", "rare"), ("it", "only", "x")]
    rows += rows[:5] * 3
    got = source_divergence(spark.createDataFrame(rows, "lang string, source string, text string"), 12, 7)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected(rows, 12, 7))


def test_pairs_do_not_depend_on_the_order_of_a_chunks_sources():
    columns = {"lang": ["en"] * 4, "source": list("dbca"), "total": [90, 70, 80, 60], "chunk_terms": [5] * 4, "block": [0] * 4}
    columns |= {"terms": [["x", "y"], ["z"], [], ["y", "z"]], "ns": [[3, 1], [4], [], [1, 9]], "low": [0] * 4, "high": [0] * 4}
    table = pa.table(columns, schema=pa.schema({"terms": pa.list_(pa.string()), "ns": pa.list_(pa.int64())} | {
        c: pa.string() if c in ("lang", "source") else pa.int64() for c in columns if c not in ("terms", "ns")
    }))
    results = [divergence._compare_chunk(table.take(order)).sort_by([("a", "ascending"), ("b", "ascending")]) for order in ([0, 1, 2, 3], [3, 1, 0, 2])]
    assert results[0] == results[1] and all(a < b for a, b in zip(results[0]["a"].to_pylist(), results[0]["b"].to_pylist()))


def test_frequencies_stay_exact_for_huge_counts():
    n, total = np.array([0, 7, 10**13, 3 * 10**14]), np.array([5 * 10**14, 11, 10**13 + 5, 9 * 10**15])
    assert frequencies(n, total).tolist() == [1 + 10**9 * (a + 5) // b for a, b in zip(n.tolist(), total.tolist())]


def test_no_documents_and_no_text(spark):
    empty = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence(empty).count() == 0
    long = spark.createDataFrame([("en", "a", "word " * 300_000), ("en", "b", None)], "lang string, source string, text string")
    assert sorted(tuple(r) for r in source_divergence(long).collect()) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
