"""Secret scans: candidate strings, and a random forest that removes false findings.

Any long unbroken string may be a credential; most are words, addresses or
paths. A forest trained on labelled findings tells them apart by the length
of a candidate, how its characters change, how much of it is made of words,
whether it is part of a path, and the words around it. Keys that their own
characters give away are secrets wherever they stand, named or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.context import cut_lineage, table_path

#: Candidates: unbroken strings from this length on, and shorter values that are quoted and assigned to a name,
#: or assigned to the name of a credential.
LEAST_LENGTH = 16
#: Random keys change between small letters, capitals and digits at least this often, words and numbers at most that often.
RANDOM_MIXING = 0.25
PLAIN_MIXING = 0.1
#: Learn from about this many labelled findings of each kind.
SAMPLE_FINDINGS = 5_000
TREES = 20
DEPTH = 6
MASK = "[secret]"

_NAMES = r"(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|credentials?|auth(?:orization)?|bearer)"
_RUN = "A-Za-z0-9+/_.@-"
#: A quoted value, a bare value after ``=`` or ``:`` (without its name), or a long run with its padding.
_CANDIDATE = re.compile(
    r"(?:(?<=[=:]\s[\"'])|(?<=[=:][\"']))[^\s\"']{8,}(?=[\"'])"
    rf"|(?:(?<=[=:])|(?<=[=:]\s))(?!//|[\w.:-]*(?i:{_NAMES})[=:])[^\s\"'&;,<>]{{8,}}"
    rf"|(?<![{_RUN}])(?:[a-z]+://)?[{_RUN}]{{{LEAST_LENGTH},}}(?:={{1,2}}(?![^\s.,;:)]))?"
)
_CREDENTIAL_NAME = re.compile(rf"{_NAMES}\W*$", re.I)
#: Keys that services mark by how they begin.
_KNOWN_KEY = re.compile(
    r"(?:AKIA|ASIA)[A-Z0-9]{16}$|(?:gh[oprsu]|hf|npm|[prs]k_(?:live|test))_[A-Za-z0-9]{20}|github_pat_\w{20}|glpat-[\w-]{20}"
    r"|xox[abeoprs]-[\w-]{10}|AIza[\w-]{35}|eyJ[\w-]+\.eyJ"
)
#: Changes of kind between neighbours, but not where the next word of a name like ``firstItem`` begins.
_MIXING = re.compile(r"[a-z](?=[0-9]|[A-Z](?![a-z][a-z]))|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
_ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
_WORDS = re.compile(r"[a-z\xdf-\xff]{2,}")
_CLASSES = str.maketrans(
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "a" * 26 + "A" * 26 + "0" * 10
)

FEATURES = [
    "length",
    "digit_share",
    "class_changes",
    "distinct_share",
    "vowel_share",
    "word_coverage",
    "path_marks",
    "has_at_sign",
    "assigned",
    "quoted",
    "named_credential",
    "mixing",
]
_FINDING = "doc_id long, at long, length long, secret string, " + ", ".join(f"f_{name} double" for name in FEATURES)


def _word_coverage(candidate: str, words: set[str]) -> float:
    """Share of the characters that words of the same text spell, the longest first."""
    low, at, covered = candidate.lower(), 0, 0
    while at < len(low):
        size = next((k for k in range(min(12, len(low) - at), 2, -1) if low[at : at + k] in words), 0)
        covered += size
        at += size or 1
    return covered / len(low)


def _describe(text: str, start: int, end: int, words: set[str]) -> tuple[float, ...]:
    found, before = text[start:end], text[max(0, start - 40) : start]
    kinds = found.translate(_CLASSES)
    size = len(found)
    return (
        float(size),
        kinds.count("0") / size,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
        len(set(found)) / min(size, 64),
        sum(c in "aeiouAEIOU" for c in found) / size,
        _word_coverage(found, words),
        (found.count("/") + found.count(".") + found.count(":")) / size,
        float("@" in found),
        float(bool(_ASSIGNED.search(before))),
        float(before[-1:] in ("'", '"') and text[end : end + 1] == before[-1:]),
        float(bool(_CREDENTIAL_NAME.search(before))),
        1.0 if _KNOWN_KEY.match(found) else len(_MIXING.findall(found)) / size,
    )


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All candidates of the whole texts with their features: ``doc_id``, ``at``, ``length``, ``secret``, ``f_*``.

    ``at`` counts characters from 0. Strings of letters in one case are
    words, not credentials, and are passed over unless they begin like a known
    kind of key. Null and empty texts have no candidates.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = None
                for match in _CANDIDATE.finditer(text or ""):
                    start, end = match.span()
                    quoted = text[end : end + 1] in ("'", '"') and end < len(text)
                    if not quoted:
                        # Punctuation at the end belongs to the sentence.
                        end = start + len(match[0].rstrip(".:)]}"))
                    found = text[start:end]
                    if len(found) < 8 or found.isalpha() and (found[1:].islower() or found.isupper()) and not _KNOWN_KEY.match(found):
                        continue
                    if len(found) < LEAST_LENGTH and not quoted and not _CREDENTIAL_NAME.search(text[max(0, start - 40) : start]):
                        continue
                    if words is None:
                        words = set(_WORDS.findall(text.lower()))
                    rows.append((doc_id, start, end - start, found, *_describe(text, start, end, words)))
            yield pd.DataFrame(rows, columns=["doc_id", "at", "length", "secret", *(f"f_{f}" for f in FEATURES)])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where(
        "text is not null"
    ).mapInPandas(scan, _FINDING)


def _certain_label() -> Column:
    named = (F.col("f_named_credential") == 1) & (F.col("f_digit_share") > 0)
    bare = (F.col("f_quoted") == 0) & (F.col("f_assigned") == 0) & (F.col("f_named_credential") == 0)
    random = (F.col("f_mixing") >= RANDOM_MIXING) & (F.col("f_digit_share") > 0)
    path = F.col("f_path_marks") > 0.1
    return (
        F.when(named | (F.col("f_mixing") == 1), 1.0)
        .when((F.col("f_has_at_sign") == 1) | F.col("secret").contains("://"), 0.0)
        .when(random, F.when(~path, 1.0))
        .when(path | (bare & (F.col("f_mixing") <= PLAIN_MIXING)), 0.0)
    )


def label_certain_findings(findings: DataFrame) -> DataFrame:
    """Labels for the findings that their surroundings or characters settle; the others are left out.

    A value with digits that is assigned to the name of a credential is one
    (1), and so is a known kind of key or a string of randomly mixed letters
    and digits, wherever it stands. An address, a path, or a string of plain
    words or numbers that is neither quoted nor assigned is none (0).
    """
    return findings.withColumn("label", _certain_label()).where("label is not null")


def _assembled(findings: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=[f"f_{f}" for f in FEATURES], outputCol="features").transform(findings)


def train_secret_filter(labelled: DataFrame, limit: int = SAMPLE_FINDINGS) -> RandomForestClassificationModel | None:
    """Fit the forest on findings with a ``label`` of 0 or 1, about ``limit`` of each.

    Returns None if the findings are not of both kinds, as nothing can be
    learnt from them then.
    """
    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if set(counts) != {0.0, 1.0}:
        return None
    draw = F.pmod(F.xxhash64("doc_id", "at"), F.lit(1_000_000)) / 1_000_000
    size = F.when(F.col("label") == 1, counts[1.0]).otherwise(counts[0.0])
    sample = _assembled(labelled.where(draw * size < limit))
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5, featureSubsetStrategy="onethird").fit(sample)


def keep_secrets(findings: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """The secrets among the findings: ``doc_id``, ``at``, ``length``, ``secret``, ``score``.

    These are the findings that the forest takes for secrets, with its
    probability as the score, and those that are certain without it, with
    score 1: a kind of key that is rare in the texts could not teach the forest.
    """
    columns = ["doc_id", "at", "length", "secret"]
    certain = F.coalesce(_certain_label() == 1, F.lit(False))
    if model is None:
        return findings.where(certain).select(*columns, F.lit(1.0).alias("score"))
    scored = model.transform(_assembled(findings)).where((F.col("prediction") == 1) | certain)
    score = F.when(F.col("prediction") == 1, vector_to_array("probability")[1]).otherwise(1.0)
    return scored.select(*columns, score.alias("score"))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Find the secrets in all texts, with a forest trained on the findings that are certain."""
    findings = cut_lineage(find_candidates(docs, id_column))
    return keep_secrets(findings, train_secret_filter(label_certain_findings(findings)))


def mask_secrets(docs: DataFrame, secrets: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Replace every secret found in a document by a fixed mark; other documents stay as they are.

    Rows that share an id are masked alike; rows without one match no secrets
    and need another ``id_column``, here and in the scan. ``n_chars`` follows the text if
    there is such a column.
    """
    found = secrets.groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_set("secret").alias("found_secrets"))
    # Longer ones first, since one secret may be part of another.
    longest_first = F.array_sort("found_secrets", lambda a, b: F.char_length(b) - F.char_length(a))
    masked = F.aggregate(longest_first, F.col("text"), lambda text, secret: F.replace(text, secret, F.lit(MASK)))
    text = F.when(F.col("found_secrets").isNotNull(), masked).otherwise(F.col("text"))
    result = docs.join(found, F.col(id_column) == F.col("found_in"), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = F.col("found_secrets").isNotNull()
        result = result.withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast("long"))
    return result.select(*docs.columns)


def secrets_job(spark, data_dir: str) -> DataFrame:
    """The secrets in all ``documents``, with their places and scores."""
    return scan_secrets(spark.read.parquet(table_path(data_dir, "documents")))
