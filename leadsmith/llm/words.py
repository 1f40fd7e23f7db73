"""Words of whole texts as numpy arrays: byte positions, 64-bit hashes and hashes of word runs.

Tasks get texts as Arrow batches.  ``pieces`` cuts a batch into slices of a few megabytes, so that the
arrays stay small whatever the texts' lengths; a text is never cut.  A word is a run of bytes other than
space and the control characters 9 to 13; all of these are single bytes in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

GAP = np.zeros(256, bool)
GAP[[32, 9, 10, 11, 12, 13]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

BASE = 0x9E3779B97F4A7C15 | 1
BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    data: np.ndarray     # the texts' bytes, each text followed by one line feed
    offsets: np.ndarray  # where each text begins in data, and the end
    starts: np.ndarray   # first byte of each word
    ends: np.ndarray     # byte after each word
    first: np.ndarray    # number of each text's first word, and the number of all words


def pieces(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts have about ``limit`` bytes at most, or one text beyond it."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total = np.cumsum(sizes + 1)
    begin = 0
    while begin < len(sizes):
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (null: none), each followed by a line feed, and where each one begins."""
    end, feed = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    texts = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), end), end, feed)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
    return data, offsets - offsets[0]


def split_words(column: pa.Array, fold_case: bool = False, gap: np.ndarray = GAP) -> Words:
    """The words of every text; ``fold_case`` lower-cases A to Z, ``gap`` marks the bytes between words."""
    data, offsets = text_bytes(column)
    if fold_case:
        data = FOLD[data]
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(gap[data], out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(name: str, base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept under ``name`` for the next call."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + (1 << 16)), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps)
        if n <= SLICE_BYTES + (1 << 16):
            _powers[name] = have
    return have[:n]


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of ``data``; ``span_hash`` reads the hash of any stretch from it."""
    run = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers("up", BASE, len(data)), out=run[1:])
    return run


def span_hash(run: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes from each start to each end, the same wherever they stand."""
    down = powers("down", pow(BASE, -1, 2**64), len(run))
    return mix((run[ends] - run[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(words: Words) -> np.ndarray:
    return span_hash(prefix_hash(words.data), words.starts, words.ends)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive word hashes (in order); empty when there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(BASE)
        out += hashes[k: k + n]
    return mix(out)
