"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

The encoder keeps an agenda of adjacent symbol pairs and always merges the
pair whose piece has the best score, the leftmost first among equals. No piece
joins Latin letters with other characters or runs over a word's start, so texts
are cut there and each part is encoded once and remembered. The sentencepiece
library encodes every new part too, and a difference stops the job.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.context import table_path

SPACE = "▁"
#: Parts of up to ``LONGEST_KEPT`` characters are remembered, about ``MOST_KEPT`` at a time (200 MB).
LONGEST_KEPT = 40
MOST_KEPT = 1_000_000
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
_PARTS = re.compile(f" *[{_LATIN}]+| *[^ {_LATIN}]+| +").findall
#: Takes the place of merged symbols; no piece contains it.
_GONE = "\uffff\uffff"


class PieceEncoder:
    """Encodes and decodes with the pieces and scores of one model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=model_file)
        ids = range(library.get_piece_size())
        pieces = [library.id_to_piece(i) for i in ids]
        special = {i for i in ids if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        if any(len(_PARTS(p.replace(SPACE, " "))) > 1 for i, p in enumerate(pieces) if i not in special):
            raise ValueError(f"{model_file}: pieces run over the parts that texts are cut into")
        if library.normalize("A Ａ") != f"{SPACE}A{SPACE}Ａ" or any(map(library.is_unused, ids)):
            raise ValueError(f"{model_file}: only plain models that leave texts unchanged are supported")
        self.end_id = library.eos_id()
        self._unknown = library.unk_id()
        self._ids = {p: i for i, p in enumerate(pieces) if i not in special}
        self._best_first = sorted(self._ids, key=lambda p: -library.get_score(self._ids[p]))
        # Pieces of the same score share a place, so that the leftmost pair wins.
        self._place, place, score = {}, 0, None
        for k, p in enumerate(self._best_first):
            if library.get_score(self._ids[p]) != score:
                place, score = k + 1, library.get_score(self._ids[p])
            self._place[p] = place << 32
        self._bytes = {int(pieces[i][3:5], 16): i for i in ids if library.is_byte(i)}
        self._text = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in special:
            self._text[i] = b"" if library.is_control(i) else " ⁇ ".encode()
        for byte, i in self._bytes.items():
            self._text[i] = bytes([byte])
        self._known: dict[str, bytes] = {}

    def merge(self, part: str) -> list[int]:
        """Ids of one part of a text, in which ``SPACE`` stands for blanks."""
        place = self._place.get
        # The last symbol also stands before the first; it joins with nothing.
        symbols = [*part, _GONE]
        before, after = list(range(-1, len(part))), list(range(1, len(part) + 2))
        # An entry orders pairs by score, then from the left; the pair's text tells whether it still stands.
        agenda = [(first + k, pair) for k, pair in enumerate(map(add, part, part[1:])) if (first := place(pair))]
        heapify(agenda)
        while agenda:
            entry, piece = heappop(agenda)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if symbols[left] + symbols[right] != piece:
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = piece, _GONE
            after[left] = follower = after[right]
            before[follower] = left
            pair = piece + symbols[follower]
            if first := place(pair):
                heappush(agenda, (first + left, pair))
            leader = before[left]
            pair = symbols[leader] + piece
            if first := place(pair):
                heappush(agenda, (first + leader, pair))
        symbols = [s for s in symbols if s is not _GONE]
        try:
            return [self._ids[s] for s in symbols]
        except KeyError:
            return self._with_unknown(symbols)

    def _with_unknown(self, symbols: list[str]) -> list[int]:
        """Characters without a piece become bytes, or one unknown id for a run of them."""
        ids: list[int] = []
        for symbol in symbols:
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif self._bytes:
                ids.extend(self._bytes[b] for b in symbol.encode())
            elif ids[-1:] != [self._unknown]:
                ids.append(self._unknown)
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text and the end id, as the library gives them."""
        split = [_PARTS(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        if len(self._known) > MOST_KEPT:
            self._known.clear()
        known = self._known
        new = list(set(chain.from_iterable(split)).difference(known))
        merged = [self.merge(p.replace(" ", SPACE)) for p in new]
        self._compare(new, merged)
        known.update(zip(new, [array("i", ids).tobytes() for ids in merged]))
        end = array("i", [self.end_id]).tobytes()
        encoded = [np.frombuffer(b"".join(map(known.__getitem__, parts)) + end, np.int32) for parts in split]
        for part in new:
            if len(part) > LONGEST_KEPT:
                del known[part]
        return encoded

    def _compare(self, parts: list[str], merged: list[list[int]]) -> None:
        """Raise an error unless the library encodes the parts alike."""
        # The library puts a blank before each text by itself, so parts without one are merged with it.
        words = [k for k, p in enumerate(parts) if p[0] == " " and len(p) > 1]
        other = [p for p in parts if p[0] != " "]
        ours = [merged[k] for k in words] + [self.merge(SPACE + p) for p in other]
        texts = [parts[k][1:] for k in words] + other
        theirs = self.library.encode(texts, num_threads=1)
        if ours != theirs:
            text, a, b = next(x for x in zip(texts, ours, theirs) if x[1] != x[2])
            raise ValueError(f"{text!r}: merged to {a}, but the library gives {b}")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the blank that encoding puts first."""
        text = b"".join(map(self._text.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=2)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_pieces(
    docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode whole texts, with an end id, and decode them again.

    Returns ``doc_id``, ``ids`` (array of int) and ``decoded``. A null text
    counts as empty: the end id alone, decoded to an empty text. The model
    file is shipped to the executors, so only the driver needs to reach it.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                bounds = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))),
                        pa.array([encoder.decode(x) for x in ids], pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string"
    )


def piece_digests_job(spark, data_dir: str) -> DataFrame:
    """Token counts of ``documents``, and digests of their ids and of the decoded texts."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(table_path(data_dir, "documents")), model_file)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
