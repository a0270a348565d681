"""Words and word shingles, as column expressions and as numpy arrays over Arrow text.

A word is a run of bytes other than space and the controls TAB to CR; A-Z count as a-z and every
other character stands for itself. A text's shingles are its runs of five words; a text of one to
four words has one shingle, the whole sequence; a text without words, or NULL, has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SHINGLE_WORDS = 5
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

CHUNK_BYTES = 1 << 20
_SEED = 0x9E3779B97F4A7C15


# ---- column expressions -------------------------------------------------------------------------

def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """Array of the lower-cased words of ``text``; empty for NULL."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), GAP)
    return F.filter(parts, lambda w: w != "")


def shingle_hashes(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """Array of 64-bit hashes of the shingles of ``text`` in order, repeats kept.

    Explode it with ``explode_outer``: Spark checks the input of ``explode`` for emptiness first,
    which would compute the hashes twice."""
    return bound(words(text), lambda w: F.slice(F.transform(w, lambda _, i: F.xxhash64(F.slice(w, i + 1, n))),
                                                F.lit(1), F.greatest(F.size(w) - (n - 1), F.lit(1))))


# ---- numpy --------------------------------------------------------------------------------------

def mix(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit numbers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each byte: whether it belongs to a word, and its random 64-bit value (A-Z as a-z)."""
    inside = np.ones(256, bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    value = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_SEED))
    value[65:91] = value[97:123]
    return inside, value


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 and their inverses."""
    base = 0xD6E8FEB86659FD93
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow text column into runs of whole texts of about ``chunk_bytes`` (one longer text is
    a run of its own): first row, row past the last, UTF-8 bytes, and the rows' byte offsets."""
    column = texts.fill_null("").cast(pa.large_binary())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of consecutive texts, and each text's offsets into them.

    ``data`` and ``offsets`` are as given by :func:`text_chunks`. With ``first_bytes`` only the
    beginnings of the words are hashed, so words that begin alike get the same hash."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside, value = _byte_tables()
    word = inside[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins = word.copy()
    begins[1:] &= ~word[:-1] | cut[1:-1]
    begin = np.flatnonzero(begins)
    ends = word.copy()
    ends[:-1] &= ~word[1:] | cut[1:-1]
    end = np.flatnonzero(ends)
    if first_bytes is not None:
        end = np.minimum(end, begin + (first_bytes - 1))
    size = max(CHUNK_BYTES * 2, 1 << int(len(data)).bit_length())
    up, down = _powers(size)
    total = value[data]
    total *= up[: len(data)]
    before = total[begin]
    np.cumsum(total, out=total)
    hashes = (total[end] - total[begin] + before) * down[begin]
    hashes += (end - begin).astype(np.uint64)
    return mix(hashes), np.searchsorted(begin, offsets)


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words of each text; 0 for NULL."""
    sizes = [np.diff(word_hashes(data, offsets)[1]) for _, _, data, offsets in text_chunks(texts)]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))


def shingles_of(hashes: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct shingle hashes, ascending, of one text given its word hashes."""
    if not len(hashes):
        return hashes
    width = min(n, len(hashes))
    return np.unique(_runs(hashes, width))


def _runs(hashes: np.ndarray, width: int) -> np.ndarray:
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(0xA24BAED4963EE407) + hashes[k: len(hashes) - width + 1 + k]
    return mix(total)
