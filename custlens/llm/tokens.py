"""Word hashes and shingle sets of Arrow text columns, computed on the raw UTF-8 bytes.

Texts are never turned into Python word lists: a prefix sum of a polynomial
hash gives the hash of every word at once, so a task costs a few numpy passes
over its bytes. Slices keep memory bounded however many texts a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
PIECE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = [0x20, *range(0x09, 0x0E)]


@dataclass(frozen=True, eq=False)
class Alphabet:
    """How bytes form words: class 0 separates, other classes end at a change of class.

    With ``single``, each character from U+3000 to U+9FFF is a word: Chinese and
    Japanese have no gaps between words.
    """

    classes: np.ndarray
    values: np.ndarray
    single: bool = False


def _alphabet(punctuation: int, fold_case: bool, single: bool = False) -> Alphabet:
    """``punctuation``: the class of ASCII bytes that are neither white space, letters nor digits."""
    classes = np.ones(256, np.uint8)
    for byte in range(128):
        if not chr(byte).isalnum():
            classes[byte] = punctuation
    classes[_WHITE] = 0
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return Alphabet(classes, values, single)


#: Runs of anything but white space, with A-Z lower-cased.
WORDS = _alphabet(punctuation=1, fold_case=True)
#: Runs of anything but white space, as they are.
EXACT_WORDS = _alphabet(punctuation=1, fold_case=False)
#: Runs of letters and digits, with A-Z lower-cased, and single Chinese and Japanese characters; punctuation only separates.
PLAIN_WORDS = _alphabet(punctuation=0, fold_case=True, single=True)
#: Runs of letters and digits, and runs of punctuation as words of their own.
WORDS_AND_SYMBOLS = _alphabet(punctuation=2, fold_case=False)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _hash_piece(data: np.ndarray, breaks: np.ndarray, alphabet: Alphabet) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of the words in ``data``; a word never crosses a break."""
    classes = alphabet.classes[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = classes[1:] != classes[:-1]
    edge[breaks] = True
    if alphabet.single:
        # The first bytes of these characters, which take three each.
        first = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
        edge[first] = edge[np.minimum(first + 3, len(data))] = True
    inside = classes > 0
    starts = np.flatnonzero(edge[:-1] & inside)
    ends = np.flatnonzero(edge[1:] & inside) + 1
    # Power-of-two table sizes keep the cache of tables small.
    up, down = _powers(max(PIECE_BYTES, 1 << (len(data) - 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(alphabet.values[data] * up[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def _pieces(data: np.ndarray, alphabet: Alphabet) -> Iterator[tuple[int, int]]:
    """Cut a long run of bytes at separators, so that no word is split."""
    at = 0
    while at < len(data):
        end = min(len(data), at + PIECE_BYTES)
        while end < len(data):
            gaps = np.flatnonzero(alphabet.classes[data[end : end + PIECE_BYTES]] == 0)
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(len(data), end + PIECE_BYTES)
        yield at, end
        at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``limit`` bytes; a longer text makes a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, last
        first = last


def hashed_words(column: pa.Array, alphabet: Alphabet) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ranges of rows: the first row, the hashes of all words in order, each row's bounds in them."""
    data, offsets = text_bytes(column)
    for first, last in row_slices(offsets):
        low, rows = int(offsets[first]), offsets[first : last + 1] - offsets[first]
        own = data[low : low + int(rows[-1])]
        starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for a, b in _pieces(own, alphabet) if len(own) > 2 * SLICE_BYTES else [(0, len(own))] if len(own) else []:
            s, h = _hash_piece(own[a:b], rows[(rows >= a) & (rows <= b)] - a, alphabet)
            starts.append(s + a)
            hashes.append(h)
        yield first, np.concatenate(hashes), np.searchsorted(np.concatenate(starts), rows)


def shingle_sets(column: pa.Array, words: int, alphabet: Alphabet) -> Iterator[np.ndarray]:
    """Each row's distinct shingles of ``words`` words, as sorted 64-bit hashes.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, hashes, bounds in hashed_words(column, alphabet):
        full = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            full += hashes[k : k + len(full)] * weights[k]
        full = mix(full)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                own = np.sort(full[a : b - words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                yield mix((hashes[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield hashes[:0]
