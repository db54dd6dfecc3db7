"""Hashes of the words and word shingles of whole Arrow batches of texts.

Words are the runs of characters other than the ASCII white space 0x20 and
0x09-0x0D, with A-Z lower-cased.  All work is done on the UTF-8 bytes of a whole batch
at once, so a very long text costs no more per byte than a short one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


#: A hash of every byte, the same for a letter A-Z and its lower case.
_LETTERS = np.arange(1, 257, dtype=np.uint64)
_LETTERS[65:91] += np.uint64(32)
_LETTERS = mix(_LETTERS)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts (one more entry: the end).

    Null texts count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, starts - starts[0]


def in_slices(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts have about `size` bytes.

    That bounds memory, and arrays this small are reused instead of mapped anew, which is
    several times faster.  A text is never cut: a longer one makes a slice of its own.
    """
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
        run = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
        del batch
        give_back_memory()


def give_back_memory() -> None:
    """Return unused memory to the system, since Python workers live on and serve later steps of a job."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries keep it back
    if trim:
        trim(0)


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where every word of the texts begins and ends, and the place of each text's first word among them."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    # A word begins at a visible byte that follows white space or opens its text; likewise for ends.
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[:-1]
    edge[starts] = True
    begin = np.flatnonzero(edge[:-1] & ~space)
    edge[:-1] = space
    edge[starts] = True
    end = np.flatnonzero(edge[1:] & ~space) + 1
    return begin, end, np.searchsorted(begin, starts)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in order, and the place of each text's first word."""
    data, starts = text_bytes(texts)
    begin, end, first = word_bounds(data, starts)
    if not len(begin):
        return np.empty(0, np.uint64), first
    sizes = end - begin
    at = np.cumsum(sizes) - sizes  # where each word starts once all words stand end to end
    place = np.arange(int(sizes.sum())) - np.repeat(at, sizes)
    letters = _LETTERS[data[place + np.repeat(begin, sizes)]]
    powers = np.cumprod(np.full(int(sizes.max()), _BASE, np.uint64))
    return mix(np.add.reduceat(letters * powers[place], at)), first


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, ascending within a text, and where each text's set starts.

    A text with fewer than `width` words has its whole sequence as its only shingle; a text
    without words has none.
    """
    words, first = word_hashes(texts)
    counts = np.diff(first)
    shingles = np.zeros(len(words), np.uint64)
    for k in range(width):
        # Places past the end of a text hold other texts' words; those shingles are left out below.
        shingles = mix(shingles + _BASE)
        shingles[: len(words) - k] += words[k:]
    sets, sizes = [np.empty(0, np.uint64)], np.zeros(len(counts) + 1, np.int64)
    for row, (start, count) in enumerate(zip(first.tolist(), counts.tolist())):
        if count >= width:
            own = np.sort(shingles[start : start + count - width + 1])
            if (own[1:] == own[:-1]).any():
                own = np.unique(own)
        elif count:
            whole = np.array([count], np.uint64)
            for word in words[start : start + count]:
                whole = mix((whole + _BASE) ^ word)
            own = whole
        else:
            continue
        sets.append(own)
        sizes[row + 1] = len(own)
    return np.concatenate(sets), np.cumsum(sizes)
