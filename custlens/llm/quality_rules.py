"""Quality rules that vote: agreement between rules decides, not the strictest of them.

Each rule calls a document good or bad, or abstains, and looks for one kind of
junk. How often a rule is right about its kind, and how often it gives a false
alarm on anything else, is estimated from all documents without any label, by
expectation maximisation on how the rules of a kind agree. A document is kept
if it is probably of no kind of junk given all votes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.context import saved_rows, table_path
from custlens.llm.tokens import EXACT_WORDS, hashed_words, mix, text_bytes

MIN_WORDS = 50
#: Per cent of words in repeated windows above which a text fails outright.
MAX_REPEAT_PERCENT = 50
WINDOW = 3
#: Expectations before any document was seen: the share of each kind of junk,
#: and how often a rule votes bad on its own kind and on other documents.
JUNK, HIT, FALSE_ALARM = 0.03, 0.6, 0.01
#: What these expectations weigh, as a share of the documents.
PRIOR_WEIGHT = 0.002
ROUNDS = 200


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else abstains. Both are SQL conditions on the statistics."""

    name: str
    kind: str
    bad: str
    good: str


# Western letters carry the rules on capitals and word length; other scripts abstain.
RULES = (
    Rule("symbols", "markup", "n_symbols > 0.1 * n_words", "n_symbols <= 0.03 * n_words"),
    Rule("punctuation", "markup", "n_marks > 0.25 * word_chars", "n_marks <= 0.1 * word_chars"),
    Rule("shouting", "shouting", "n_letters > 0.5 * word_chars and n_capitals > 0.4 * n_letters", "n_letters > 0.5 * word_chars and n_capitals <= 0.25 * n_letters"),
    Rule("exclamations", "shouting", "n_exclamations > 0.2 * n_words", "n_exclamations <= 0.05 * n_words"),
    Rule("word length", "markup", "n_letters > 0.5 * word_chars and word_chars not between 2.5 * n_words and 12 * n_words", "word_chars between 3 * n_words and 9 * n_words"),
    Rule("repeated lines", "repetition", "n_dup_lines > 0.4 * n_lines", "n_dup_lines <= 0.2 * n_lines"),
    Rule("repeated words", "repetition", "n_repeat_words > 0.4 * n_words", "n_repeat_words <= 0.2 * n_words"),
    Rule("variety", "repetition", "n_words < 2000 and n_distinct_words < 0.25 * n_words", "n_distinct_words >= 0.4 * n_words"),
)

_COUNTED = ("n_words", "word_chars", "n_symbols", "n_exclamations", "n_marks", "n_letters", "n_capitals", "n_repeat_words", "n_distinct_words")


def _byte_kinds() -> np.ndarray:
    """For each byte, whether it starts a character of a word, and is a symbol, an exclamation mark, any ASCII punctuation, a letter A-Z or a-z, a capital."""
    kinds = np.zeros((6, 256), bool)
    kinds[0] = (EXACT_WORDS.classes > 0) & (np.arange(256) & 0xC0 != 0x80)
    kinds[1, list(b"#*$%&|<>")] = True
    kinds[2, ord("!")] = True
    kinds[3, list(string.punctuation.encode())] = True
    kinds[4, list(string.ascii_letters.encode())] = True
    kinds[5, list(string.ascii_uppercase.encode())] = True
    return kinds


def _repeats(words: np.ndarray) -> tuple[int, int]:
    """Words inside windows that occur more than once, and distinct words."""
    distinct = len(np.unique(words))
    if len(words) <= WINDOW:
        return 0, distinct
    size = len(words) - WINDOW + 1
    windows = mix(sum(words[k : k + size] * np.uint64(2 * k + 3) for k in range(WINDOW)))
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k : k + size] |= times[which] > 1
    return int(covered.sum()), distinct


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by its statistics."""
    kinds = _byte_kinds()
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        data, offsets = text_bytes(texts)
        counts = np.zeros((len(_COUNTED), len(texts)), np.int64)
        for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            counts[1:7, row] = kinds @ np.bincount(data[a:b], minlength=256)
        for first, words, bounds in hashed_words(texts, EXACT_WORDS):
            counts[0, first : first + len(bounds) - 1] = np.diff(bounds)
            for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()), first):
                counts[7:, row] = _repeats(words[a:b])
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, counts)], [*batch.schema.names[:-1], *_COUNTED])


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of counts per row of ``docs``, repeated rows included: ``doc_id`` and what the rules look at.

    Words are runs of anything but ASCII white space and compared exactly.
    ``n_repeat_words`` counts the words inside windows of three words that
    occur more than once, ``n_dup_lines`` the lines with a word that equal an
    earlier one. Null and empty texts have zeros.
    """
    lines = F.filter(F.split(text_column, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(F.col(id_column).cast("long").alias("doc_id"), lines.alias("lines"), F.col(text_column).alias("text")).select(
        "doc_id",
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)).cast("long").alias("n_dup_lines"),
        "text",
    )
    return counted.mapInArrow(_count_words, "doc_id long, n_lines long, n_dup_lines long, " + ", ".join(f"{c} long" for c in _COUNTED))


def vote(rule: Rule) -> Column:
    return F.when(F.expr(rule.bad), -1).when(F.expr(rule.good), 1).otherwise(0)


@dataclass(frozen=True)
class Trust:
    """The share of each kind of junk, and how often each rule votes bad on its kind and on other documents."""

    junk: np.ndarray
    hit: np.ndarray
    false_alarm: np.ndarray

    def evidence(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds for a kind of junk against a good document: at the start, by a vote for bad, by a vote for good."""
        return (
            np.log(self.junk / (1 - self.junk.sum())),
            np.log(self.hit / self.false_alarm),
            np.log((1 - self.hit) / (1 - self.false_alarm)),
        )


def junk_chances(votes: np.ndarray, kinds: np.ndarray, trust: Trust) -> np.ndarray:
    """The probability of each kind of junk, for rows of votes; ``kinds`` is the number of each rule's kind."""
    start, bad, good = trust.evidence()
    own = kinds[:, None] == np.arange(len(start))
    odds = np.exp(start + ((votes < 0) * bad + (votes > 0) * good) @ own)
    return odds / (1 + odds.sum(axis=1, keepdims=True))


def estimate_trust(votes: np.ndarray, times: np.ndarray, kinds: np.ndarray) -> Trust:
    """Expectation maximisation over the distinct vote patterns and how often each occurs.

    Alternates between how probably each pattern belongs to each kind of junk
    and how often each rule is then right. Abstentions say nothing. Without
    documents the expectations stay as they are.
    """
    weight = PRIOR_WEIGHT * times.sum() + 1
    trust = Trust(np.full(kinds.max() + 1, JUNK), np.full(len(kinds), HIT), np.full(len(kinds), FALSE_ALARM))
    for _ in range(ROUNDS):
        chances = junk_chances(votes, kinds, trust) * times[:, None]
        own = chances[:, kinds]
        other = times[:, None] - own
        new = Trust(
            (chances.sum(axis=0) + weight * JUNK) / (times.sum() + weight),
            ((own * (votes < 0)).sum(axis=0) + weight * HIT) / ((own * (votes != 0)).sum(axis=0) + weight),
            ((other * (votes < 0)).sum(axis=0) + weight * FALSE_ALARM) / ((other * (votes != 0)).sum(axis=0) + weight),
        )
        change = max(np.abs(getattr(new, f) - getattr(trust, f)).max() for f in ("junk", "hit", "false_alarm"))
        trust = new
        if change < 1e-9:
            break
    return trust


def judge_by_rules(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES, least: float = 0.5
) -> DataFrame:
    """The statistics of every document, the probability that it is good, and whether to keep it.

    Texts of fewer than ``MIN_WORDS`` words and those that mostly repeat
    themselves fail outright (``base_failed``); null and empty texts are among
    them. All others are kept if ``probability`` is at least ``least``. The trust
    in the rules comes from all texts of enough words. Only the distinct patterns of votes reach the driver, at
    most three to the power of the number of rules.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = saved_rows(
        text_statistics(docs, id_column, text_column).select("*", failed.alias("base_failed"), F.array(*map(vote, rules)).alias("votes")),
        "text_statistics",
    )
    patterns = judged.where(F.col("n_words") >= MIN_WORDS).groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()
    names = sorted({rule.kind for rule in rules})
    kinds = np.array([names.index(rule.kind) for rule in rules])
    votes = np.array([p["votes"] for p in patterns], int).reshape(len(patterns), len(rules))
    start, bad, good = estimate_trust(votes, np.array([p["n"] for p in patterns], float), kinds).evidence()
    junk_odds = F.lit(0.0)
    for kind in range(len(names)):
        odds = F.lit(float(start[kind]))
        for k in np.flatnonzero(kinds == kind).tolist():
            said = F.col("votes")[k]
            odds = odds + F.when(said < 0, float(bad[k])).when(said > 0, float(good[k])).otherwise(0.0)
        junk_odds = junk_odds + F.exp(odds)
    probability = 1 / (1 + junk_odds)
    return judged.select("*", probability.alias("probability")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= least)
    )


def rule_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all ``documents`` by the voting rules."""
    return judge_by_rules(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )
