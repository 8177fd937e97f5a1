"""Spelling variants: groups rare words with the common word that is one letter away.

All words stand in a trie, kept as a table of edges. States (word, letters
read, node, edits) are joined with the edges level by level; a state may
disagree with an edge once, and one that reaches the end of another word after
its only edit has found a neighbour.

One edit leaves the first or the last half of a word untouched. So every word
is searched twice, forwards and backwards, each time from the node of its first
half on. No state ever stands at the root, which all words share, and deep
nodes have few edges. Near the end of long words an edge holds several letters,
so the number of levels grows with the logarithm of the longest word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.context import cut_lineage, one_row, saved_rows

MIN_LETTERS = 7
MIN_COUNT = 2
#: A form is at least this many times as frequent as its variants.
DOMINANCE = 10
#: Words that a task counts before it passes them on.
HELD_WORDS = 500_000
#: Ends every word in the trie; no letter.
END = "\n"


def word_counts(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """How often each word of at least ``min_letters`` letters occurs in all texts: ``word``, ``n``.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are
    lower-cased. Null and empty texts have no words; repeated rows count each time.
    """
    letters = re.compile("[a-zÀ-ÿ]{%d,}" % min_letters)

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                # The lower() of bytes changes A-Z alone.
                counts.update(letters.findall(text.as_py().encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    texts = docs.select(F.col(text_column).alias("text")).where("text is not null")
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _depths(longest: int) -> list[int]:
    """Depths of the trie's nodes, in letters with the mark of the direction: dense first, then ever wider apart."""
    depths = [2]
    while depths[-1] < longest + 2:
        depths.append(depths[-1] + max(1, depths[-1] // 5))
    return depths


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of distinct words that one inserted, deleted or replaced letter turns into each other.

    ``words`` has one row per ``word``, without line breaks. Returns ``word``
    and ``near``, every pair once in each order.
    """
    longest = one_row(words.agg(F.max(F.length("word")).alias("n")))["n"] or 0
    both_ways = F.array(F.concat(F.lit(">"), "word", F.lit(END)), F.concat(F.lit("<"), F.reverse("word"), F.lit(END)))
    texts = saved_rows(words.select(F.explode(both_ways).alias("text")), "trie_texts")
    # Letters of the first half, with the mark of the direction.
    half = F.floor(F.length("text") / 2)
    levels: list[DataFrame] = []
    for depth, below in pairwise(_depths(longest)):
        here = texts.where((F.length("text") > depth) & (half <= below)).select(
            "text", F.substring("text", 1, depth).alias("node"), half.alias("half")
        )
        # A neighbour is at most one letter longer, so later halves have no say yet.
        edges = here.groupBy("node", F.substring("text", depth + 1, below - depth).alias("piece")).agg(
            F.bit_or(_letter_bit(F.substring("text", below + 1, 1))).alias("after")
        )
        states = here.where(F.col("half") < below).select("text", F.lit(depth).alias("at"), "node", F.lit(0).alias("edits"))
        if levels:
            states = states.unionByName(levels[-1].where(~F.col("done")).drop("done"))
        levels.append(saved_rows(_descend(states, edges), "trie_level"))
    if not levels:
        return words.select("word", F.col("word").alias("near")).limit(0)

    def word_of(text: str) -> F.Column:
        letters = F.regexp_replace(text, "^[<>]|\n$", "")
        return F.when(F.startswith(F.col(text), F.lit("<")), F.reverse(letters)).otherwise(letters)

    ended = reduce(DataFrame.unionByName, [level.where("done").select("text", "node") for level in levels])
    found = ended.select(word_of("text").alias("word"), word_of("node").alias("near"))
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def _letter_bit(letter: F.Column) -> F.Column:
    """One of 64 bits for a letter or for nothing; letters may share a bit."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)


def _descend(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Move every state along the edges of its node that it can take with one edit at most.

    States without an edit that agree with an edge are not carried on: they
    are the word's own path, and the next level sets out from it again. Of two
    neighbours only the shorter one, or of equal lengths the smaller one, has
    to find the other.
    """
    size = F.length("piece")
    same = F.substring("text", F.col("at") + 1, size)
    shorter = F.substring("text", F.col("at") + 1, size - 1)

    def one_edit(part: F.Column) -> F.Column:
        # An edit never touches the end mark.
        ends = F.endswith(part, F.lit(END)) == F.endswith(F.col("piece"), F.lit(END))
        return ends & (F.levenshtein(part, F.col("piece"), 1) == 1)

    def reads(fits: F.Column, letters: F.Column) -> F.Column:
        """Where the state gets to, if the edge fits and has an edge behind it that goes on with the next letter."""
        at = F.col("at") + letters
        goes_on = F.col("after").bitwiseAND(_letter_bit(F.substring("text", at + 1, F.lit(1)))) != 0
        return F.when(fits & goes_on, at)

    fresh = (F.col("edits") == 0) & (same != F.col("piece"))
    followed = (F.col("edits") == 1) & (same == F.col("piece"))
    moved = states.join(edges, "node").select(
        "text",
        "node",
        "piece",
        reads(followed | (fresh & (same < F.col("piece")) & one_edit(same)), size).alias("level"),
        reads(fresh & one_edit(shorter), size - 1).alias("behind"),
    )
    return moved.where("level is not null or behind is not null").select(
        "text",
        F.explode(F.array("level", "behind")).alias("at"),
        F.concat("node", "piece").alias("node"),
        F.lit(1).alias("edits"),
        F.endswith(F.col("piece"), F.lit(END)).alias("done"),
    ).where("at is not null")


def spelling_variants(
    docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """Every word of the texts with the form it is probably a misspelling of.

    Words (see ``word_counts``) need ``min_count`` occurrences. Two words are
    near if one inserted, deleted or replaced letter turns one into the other.
    A word's ``form`` is its most frequent near word (of equals the first in
    code-point order), if that is ``dominance`` times as frequent; else null.
    ``root`` follows the forms to the last one. Also returns the occurrences
    ``n`` and ``form_n`` and the number of near words, ``n_near``. A table
    without such words gives no rows.
    """
    words = saved_rows(word_counts(docs, text_column, min_letters).where(F.col("n") >= min_count), "word_counts")
    best = (
        near_words(words.select("word"))
        .join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    )
    fits = -F.col("best.order") >= F.lit(dominance) * F.col("n")
    judged = cut_lineage(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(fits, F.col("best.near")).alias("form"),
            F.when(fits, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = last_forms(judged.where("form is not null").select("word", "form"), dominance)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def last_forms(forms: DataFrame, dominance: int) -> DataFrame:
    """Follow ``word`` to ``form`` until a form has none of its own: ``word``, ``root``.

    Every step doubles the distance, and every form is ``dominance`` times as
    frequent as its variant, so a 64-bit count bounds the number of steps.
    """
    reach, roots = 1, forms.withColumnRenamed("form", "root")
    while dominance**reach < 1 << 63:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        reach *= 2
    return roots
