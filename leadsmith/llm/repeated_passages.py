"""Passages that stand earlier in the corpus, found with compressed full-text indexes.

A window is a fixed number of consecutive words.  Every word that lies in a window whose words also start
earlier (in a document with a smaller doc_id, or earlier in the same one) is removed.

1. Each window has an anchor, the smallest hash among its shorter word runs; neighbouring windows mostly share
   theirs and form a segment.  Equal windows have equal anchors, so only anchors that occur twice matter.
2. Segments with such anchors are dealt into shards by anchor, equal segments once with their first place.
   Windows of very common anchors are dealt singly, by their own words, so that no shard grows with them.
3. Each shard builds an FM-index of its segments: suffix order, Burrows-Wheeler transform and a wavelet matrix
   with rank directories.  Streaming the shard's windows through backward search gives each one's interval of
   equal windows, and the first of them in the corpus.
4. Documents drop the words of all segment windows that are not such a first one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm.words import Words, pieces, run_hashes, split_words, word_hashes
from leadsmith.session import WorkTables

WINDOW, ANCHOR = 20, 6
COMMON = 2_000           # segments that make an anchor very common
SHARD_SEGMENTS = 10_000
PLACE_BITS = 28


def segments(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``(row, start, windows, anchor)`` of every run of windows with one anchor; starts count from the text's."""
    runs = run_hashes(hashes, min(ANCHOR, window))
    span = window - min(ANCHOR, window) + 1
    # The lower bits hold the place: of equal hashes the first counts, and a text that repeats itself has many anchors.
    places = np.uint64((1 << PLACE_BITS) - 1)
    least, have = runs & ~places | np.arange(len(runs), dtype=np.uint64), 1
    while have < span:  # minimum over twice as many neighbours each time
        step = min(have, span - have)
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
        have += step
    sizes = np.maximum(np.diff(words.first) - window + 1, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    anchor = least[words.first[row] + at] if len(row) else least[:0]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])
    begins = np.flatnonzero(new)
    return row[begins], at[begins], np.diff(np.append(begins, len(row))), runs[(anchor[begins] & places).astype(np.int64)]


def _segments(window: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                words = split_words(batch["text"])
                row, start, count, anchor = segments(words, word_hashes(words), window)
                for k in range(0, len(row), 50_000):
                    s = slice(k, k + 50_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[s].view(np.int64)), batch["doc_id"].take(pa.array(row[s])),
                         pa.array(start[s].astype(np.int32)), pa.array(count[s].astype(np.int32))],
                        ["anchor", "doc_id", "start", "windows"])
    return read


def _passages(window: int):
    """The words of a document's segments; those of very common anchors window by window."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                words = split_words(batch["text"])
                own = run_hashes(word_hashes(words), window)
                text, keys, docs, starts, passages = words.data.tobytes(), [], [], [], []
                for row, (doc_id, found) in enumerate(zip(batch["doc_id"].to_pylist(), batch["found"].to_pylist(), strict=True)):
                    first = int(words.first[row])
                    for f in found:
                        a, n = first + f["start"], f["windows"]
                        for begin, size in [(a + k, 1) for k in range(n)] if f["common"] else [(a, n)]:
                            keys.append(int(own[begin].view(np.int64)) if f["common"] else f["anchor"])
                            docs.append(doc_id)
                            starts.append(begin - first)
                            passages.append(b" ".join(text[words.starts[begin]: words.ends[begin + size + window - 2]].split()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.int32()), pa.array(passages, pa.binary())],
                    ["key", "doc_id", "start", "passage"])
    return read


class WaveletMatrix:
    """Symbols in one bit row per binary digit, each with a rank directory over 64-bit blocks."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for digit in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = symbols >> digit & 1
            packed = np.packbits(np.pad(bits.astype(bool), (0, 64 - len(bits) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((digit, packed, before, len(bits) - int(before[-1])))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.begins = self._down(np.arange(size), np.zeros(size, np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, packed, before, zeros in self.levels:
            block = at >> 6
            low = packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[block] + np.bitwise_count(low)
            at = np.where(symbols >> digit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its position."""
        return self._down(symbols, at) - self.begins[symbols]


class FMIndex:
    """Full-text index of passages of integer symbols from 1; symbol 0 ends each passage."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        ends = np.flatnonzero(text == 0)
        order = text + len(ends)
        order[ends] = np.arange(len(ends))  # passage ends differ, so that no two suffixes are equal
        step = 1
        while True:  # rank suffixes by twice as many symbols each time
            ahead = np.concatenate([order[step:], np.full(min(step, n), -1)])[:n] + 1
            _, order = np.unique(order * (max(n, int(order.max())) + 2) + ahead, return_inverse=True)
            if n == 0 or order.max() == n - 1:
                break
            step *= 2
        suffixes = np.empty(n, np.int64)
        suffixes[order] = np.arange(n)
        size = int(text.max(initial=0)) + 1
        self.matrix = WaveletMatrix(text[suffixes - 1], size)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.length = n

    def intervals(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffix interval of each stretch of ``text`` of that length, by backward search.

        A stretch that has become unique is not followed further: its interval is that of its last symbols.
        """
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.length)
        open_ = np.arange(len(starts))
        for k in reversed(range(length)):
            symbols = text[starts[open_] + k]
            both = self.matrix.rank(np.tile(symbols, 2), np.concatenate([low[open_], high[open_]])).reshape(2, -1)
            low[open_], high[open_] = both + self.smaller[symbols]
            open_ = open_[high[open_] - low[open_] > 1]
        return low, high


def _firsts(window: int):
    """The windows of a shard that no earlier window equals, as ranges of starts for each document."""
    def search(shard: pa.Table) -> pa.Table:
        words = split_words(shard["passage"].combine_chunks().cast(pa.large_binary()).cast(pa.large_string(), safe=False))
        _, symbols = np.unique(word_hashes(words), return_inverse=True)
        sizes = np.diff(words.first)
        text = np.insert(symbols + 1, words.first[1:], 0).astype(np.int64)
        begins = words.first[:-1] + np.arange(len(sizes))
        counts = sizes - window + 1
        passage = np.repeat(np.arange(len(sizes)), counts)
        offset = np.arange(len(passage)) - np.repeat(np.cumsum(counts) - counts, counts)
        low, high = FMIndex(text).intervals(text, begins[passage] + offset, window)
        low = np.where(high - low > 1, low, -1 - np.arange(len(low)))
        doc, at = shard["doc_id"].to_numpy()[passage], shard["start"].to_numpy()[passage] + offset
        order = np.lexsort((at, doc, low))
        new = np.ones(len(order), bool)
        new[1:] = low[order][1:] != low[order][:-1]
        first = order[new]
        first = first[np.lexsort((at[first], doc[first]))]
        doc, at = doc[first], at[first]
        breaks = np.ones(len(doc), bool)
        breaks[1:] = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)
        start = np.flatnonzero(breaks)
        return pa.table({"doc_id": doc[start], "start": at[start].astype(np.int32),
                         "windows": np.diff(np.append(start, len(doc))).astype(np.int32)})
    return search


def _remove(window: int):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                words = split_words(batch["text"])
                text, sizes, removed, sums, kept_texts = words.data.tobytes(), np.diff(words.first), [], [], []
                for row, (found, firsts) in enumerate(zip(batch["found"].to_pylist(), batch["firsts"].to_pylist(), strict=True)):
                    a, n = int(words.first[row]), int(sizes[row])
                    repeated = np.zeros(n + 1, np.int64)
                    for ranges, value in ((found or (), 1), (firsts or (), 0)):
                        for r in ranges:
                            repeated[r["start"]: r["start"] + r["windows"]] = value
                    at = np.flatnonzero(repeated)
                    change = np.zeros(n + 1, np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, np.minimum(at + window, n), -1)
                    keep = np.flatnonzero(np.cumsum(change)[:n] == 0)
                    if len(keep) == n:
                        kept = b" ".join(text[words.offsets[row]: words.offsets[row + 1]].translate(SPACES).split())
                    else:
                        kept = b" ".join([text[b:e] for b, e in zip(
                            words.starts[a + keep].tolist(), words.ends[a + keep].tolist(), strict=True)])
                    removed.append(n - len(keep))
                    sums.append(hashlib.sha256(kept).hexdigest())
                    kept_texts.append(kept)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(sums),
                     pa.array(kept_texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])
    return clean


SPACES = bytes(32 if k in (9, 10, 11, 12, 13) else k for k in range(256))


def remove_repeated(docs: DataFrame, work: WorkTables, window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256, kept)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``kept`` holds the words that stay, joined by one space.  Windows are judged on the given texts, not on
    what is left of them.  Null and empty texts have no words, texts shorter than a window lose none, and so
    do rows without doc_id.  Rows that share a doc_id count as one text that stands in both.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    kind = "anchor long, doc_id long, start int, windows int"
    found = docs.filter("doc_id is not null and text is not null").mapInArrow(_segments(window), kind)
    repeated = work.write(found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"), "anchors")
    found = work.write(found.join(repeated.hint("merge"), "anchor").groupBy("doc_id").agg(F.collect_list(F.struct(
        "start", "windows", "anchor", (F.col("n") > COMMON).alias("common"))).alias("found")), "found")

    passages = docs.join(found.hint("merge"), "doc_id").select("doc_id", "text", "found").mapInArrow(
        _passages(window), "key long, doc_id long, start int, passage binary")
    passages = work.write(passages.groupBy("key", "passage").agg(F.min(F.struct("doc_id", "start")).alias("p")).select(
        "key", "p.doc_id", "p.start", "passage"), "passages")
    shards = 1 + passages.count() // SHARD_SEGMENTS
    firsts = passages.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards))).groupBy("shard").applyInArrow(
        _firsts(window), "doc_id long, start int, windows int")
    firsts = work.write(firsts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("firsts")), "firsts")

    marks = found.select("doc_id", F.transform("found", lambda f: F.struct(f.start.alias("start"), f.windows.alias("windows"))).alias(
        "found")).join(firsts, "doc_id", "left")
    return docs.join(marks.hint("merge"), "doc_id", "left").select("doc_id", "text", "found", "firsts").mapInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words that stay once passages of 20 words that stand earlier are removed."""
    return remove_repeated(spark.read.parquet(f"{root}/documents.parquet"), WorkTables(spark, "repeats")).drop("kept")
