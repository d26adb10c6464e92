"""Arrow text batches as words: each distinct word is worked on once, then added up per document."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one step works on; bounds the memory of a task, whatever the batch size.
SLICE_BYTES = 8 << 20

_PRIME = np.uint64(0x100000001B3)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """`index[starts[d]:starts[d + 1]]` are the words of document d, as positions in `distinct`."""

    distinct: pa.Array
    index: np.ndarray
    starts: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of rows with at most SLICE_BYTES of text (or one row); NULL text is empty."""
    for batch in batches:
        texts = batch.column(column).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space; an empty or blank text has none."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if blank >= 0:
        real = index != blank
        owner = np.repeat(np.arange(len(sizes)), sizes)
        index, sizes = index[real], np.bincount(owner[real], minlength=len(sizes))
    return Words(coded.dictionary, index, np.concatenate([[0], np.cumsum(sizes)]))


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of `values[starts[i]:starts[i + 1]]`; 0 for an empty segment."""
    sums = np.zeros((len(starts) - 1, *values.shape[1:]))
    filled = starts[1:] > starts[:-1]
    if filled.any():
        sums[filled] = np.add.reduceat(values, starts[:-1][filled], axis=0)
    return sums


def gather_segments(values: np.ndarray, starts: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The segments named by `index`, one after another, and the length of each."""
    sizes = (starts[1:] - starts[:-1])[index]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts[:-1][index] - ends + sizes, sizes) + np.arange(total)], sizes


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words with a space before each and after the last, and each one's word.

    A space counts to the word after it. Words must not hold a space."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    return codes, np.cumsum(codes == 32) - 1


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not len(words):
        return np.zeros(0, np.uint64)
    codes, owner = _codes(words.to_pylist())
    begins = np.flatnonzero(codes == 32)
    place = np.arange(len(codes)) - begins[owner]
    powers = np.cumprod(np.full(int(place.max()) + 1, _PRIME, np.uint64))
    hashed = np.add.reduceat((codes + np.uint64(1)) * powers[place], begins[:-1])
    return (hashed ^ (hashed >> np.uint64(29))) * _SPREAD


def character_ngrams(words: pa.Array, sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of each word, with a boundary mark at both ends.

    Returns the word of each n-gram and its bucket, below 2^bits."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes, owner = _codes(words.to_pylist())
    inner = codes != 32
    owners, buckets = [], []
    for size in sizes:
        count = len(codes) - size + 1
        if count <= 0:
            continue
        hashed = np.full(count, size, np.uint64)
        whole = np.ones(count, bool)
        for step in range(size):
            hashed = (hashed * _PRIME) ^ codes[step : step + count]
            if 0 < step < size - 1 or size == 1:
                whole &= inner[step : step + count]
        whole &= owner[:count] < len(words)
        owners.append(owner[:count][whole])
        buckets.append(((hashed[whole] * _SPREAD) >> np.uint64(64 - bits)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)
