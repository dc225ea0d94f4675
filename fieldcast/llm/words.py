"""Fast hashing of the words of many texts at once, in NumPy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased. Its 64-bit hash is
the same in every process."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on together. A longer text is worked on alone.
SLICE_BYTES = 2 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE[_SPACE] = 0
_POWER = np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled, so that any of its bits can be used."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def group_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each run of values that begins at one of ``starts``; order matters."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    return mixed(np.add.reduceat(values[starts[0]:] * _POWER[place & 0xFFFF], starts - starts[0]))


@dataclass
class Words:
    """Words of texts that lie one behind the other in ``data``; text i begins at ``texts[i]``."""

    data: np.ndarray
    texts: np.ndarray
    text: np.ndarray
    first: np.ndarray
    after: np.ndarray
    hash: np.ndarray


def hash_words(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """The words of a binary array without nulls, slice by slice, each with the number of its
    first text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
        yield at, _hash_slice(data[offsets[at]:offsets[stop]], offsets[at:stop + 1] - offsets[at])
        at = stop


def _hash_slice(data: np.ndarray, offsets: np.ndarray) -> Words:
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, none, none.astype(np.uint64))
    inside = ~_SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] |= inside[edges]
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] |= inside[edges - 1]
    first, after = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    text = np.searchsorted(offsets, first, side="right") - 1
    return Words(data, offsets, text, first, after, group_hashes(_BYTE[data], first))
