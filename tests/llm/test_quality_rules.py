"""Statistics of the voting rules against plain Python, and their verdicts against labels."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from custlens.llm.quality_rules import estimate_trust, judge_by_rules, junk_chances, text_statistics


def expected(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}),
        "n_distinct_words": len(set(words)),
        "n_lines": len(lines),
    }


def test_statistics_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a a a", "a a a a", "x\ny\nx\n\nx \nX", "été # naïve x <b> 日本 $|", "a b c d a b c\r\na b\x0ba b c"]
    texts += [" ".join(rng.choices("abcd", k=n)) + rng.choice(["\n", " "]) * 3 for n in range(3, 60)]
    texts += [" ".join(rng.choices(["one", "two", "Two", "three"], k=400_000)), "word" * 500_000]
    rows = [(k, t, 0) for k, t in enumerate(texts)] + [(5, texts[5], 0)] * 2
    got = text_statistics(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    for r in got:
        want = expected(texts[r["doc_id"]])
        assert {c: r[c] for c in want} == want, r["doc_id"]


def test_trust_is_recovered_from_agreement_alone():
    rng = np.random.default_rng(1)
    # Three rules of a kind are the fewest whose accuracies follow from their agreement.
    kinds = np.array([0, 0, 0, 1, 1, 1])
    hit, false_alarm, speaks = [0.9, 0.7, 0.5, 0.95, 0.6, 0.8], [0.02, 0.05, 0.01, 0.001, 0.1, 0.02], [1, 0.6, 0.8, 0.9, 1, 0.7]
    truth = rng.choice([-1, 0, 1], size=100_000, p=[0.8, 0.12, 0.08])
    alarm = rng.random((len(truth), 6)) < np.where(truth[:, None] == kinds, hit, false_alarm)
    votes = np.where(alarm, -1, 1) * (rng.random(alarm.shape) < speaks)
    patterns, times = np.unique(votes, axis=0, return_counts=True)
    trust = estimate_trust(patterns, times.astype(float), kinds)
    assert np.abs(trust.junk - [0.12, 0.08]).max() < 0.01
    assert np.abs(trust.hit - hit).max() < 0.05 and np.abs(trust.false_alarm - false_alarm).max() < 0.01
    assert ((junk_chances(votes, kinds, trust).sum(axis=1) > 0.5) == (truth >= 0)).mean() > 0.95


def test_good_documents_stay_and_junk_goes(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    judged = judge_by_rules(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id").where("n_words >= 50")
    kept = dict(judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[1] >= 0.99 and kept[0] <= 0.1


def test_tables_without_judgeable_documents(spark):
    for rows in ([], [(1, None), (2, ""), (None, "few words")]):
        got = judge_by_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert len(got) == len(rows) and not any(r["kept"] for r in got)
