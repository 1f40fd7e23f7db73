"""Benchmark items that stand in documents, also with other numbers, names or units.

Words become a template: numbers, names and units after a number are typed placeholders, other words are
lower-cased.  Windows of template words are looked up among those of all benchmark items; a window that is
mostly placeholders would match by chance, so its real words are looked up instead.  Matches of one
item on one alignment are checked for slot consistency: equal values in the item must be equal in the
document.  A document leaks an item if such matches cover at least half of the item's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm.words import FOLD, Words, mix, pieces, prefix_hash, run_hashes, span_hash, split_words

WINDOW = 8
LEAST_COVERED = 0.5
ITEMS_AT_ONCE = 20_000   # larger benchmarks are searched in so many passes
FILTER_BITS = 22
NUMBER, NAME, UNIT = (np.uint64(k) for k in (11, 13, 17))
# Units that count as such right after a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l s sec min h hr hrs ms day days week weeks month months "
         "year years second seconds minute minutes hour hours meter meters metre metres kilometer kilometers mile miles "
         "gram grams kilogram kilograms pound pounds liter liters litre litres dollar dollars euro euros cent cents "
         "percent degree degrees kmh mph w kw v a hz khz mhz ghz b kb mb gb tb").split()

MARKS = np.ones(256, bool)
MARKS[48:58] = MARKS[65:91] = MARKS[97:123] = MARKS[128:] = False
DIGIT = np.zeros(256, np.int64)
DIGIT[48:58] = 1
STOP = np.zeros(256, np.int64)
STOP[list(b".!?:\n")] = 1


class Items(NamedTuple):
    """Benchmark items with their template windows, sorted by hash."""
    ids: list
    sizes: np.ndarray            # words of each item
    values: list[np.ndarray]     # hashes of each item's words
    slots: list[np.ndarray]      # which of them are placeholders
    windows: dict[tuple[int, bool], tuple[np.ndarray, np.ndarray, np.ndarray]]  # by length and whether of real words: hash, item, first word


def templates(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The texts' words with the hash of each word and its template code."""
    words = split_words(texts, gap=MARKS)
    data, starts, ends = words.data, words.starts, words.ends
    if not len(starts):
        return words, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    folded = FOLD[data]
    wide = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    folded[wide] += 32  # the capitals from U+00C0 to U+00DE
    values = span_hash(prefix_hash(folded), starts, ends)
    capital = folded != data
    head = np.where(data[starts] >= 128, np.minimum(starts + 1, len(data) - 1), starts)
    numbers = np.add.reduceat(np.append(DIGIT[data], 0), np.stack([starts, ends], 1).ravel())[::2] > 0
    stops = np.concatenate([[0], np.cumsum(STOP[data])])
    opens = np.ones(len(starts), bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    shouted = capital[np.minimum(head + 1, len(data) - 1)] | capital[np.minimum(head + 2, len(data) - 1)]
    named = capital[head] & ~opens & ~shouted & (ends - head > 1)
    after = np.concatenate([[False], numbers[:-1]]) & ~opens
    codes = np.where(named, NAME, values)
    codes = np.where(after & np.isin(values, _unit_hashes()), UNIT, codes)
    return words, values, np.where(numbers, NUMBER, codes)


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    ends = np.cumsum([len(u) + 1 for u in UNITS]) - 1
    return span_hash(prefix_hash(data), ends - [len(u) for u in UNITS], ends)


def index_items(ids: list, texts: list[str | None]) -> Items:
    """Items without words are left out of the windows; an item shorter than a window is one window."""
    words, values, codes = templates(pa.array(texts, pa.string()))
    slots = np.isin(codes, [NUMBER, NAME, UNIT])
    spans = list(zip(words.first[:-1], words.first[1:], strict=True))
    found: dict[tuple[int, bool], list] = {}
    for item, (a, b) in enumerate(spans):
        size = min(WINDOW, b - a)
        if size:
            plain = np.convolve(~slots[a:b], np.ones(size), "valid") * 2 >= size  # mostly words, not placeholders
            for real, at in ((False, np.flatnonzero(plain)), (True, np.flatnonzero(~plain))):
                if len(at):
                    hashes = run_hashes((values if real else codes)[a:b], size)
                    found.setdefault((int(size), real), []).append((hashes[at], np.full(len(at), item), at))
    windows = {}
    for kind, parts in found.items():
        hashes, item, at = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(hashes, kind="stable")
        windows[kind] = (hashes[order], item[order], at[order])
    return Items(ids, np.diff(words.first), [values[a:b] for a, b in spans], [slots[a:b] for a, b in spans], windows)


def find_leaks(texts: pa.Array, items: Items) -> list[tuple[int, int, int, bool]]:
    """``(row, item, covered words, same values)`` of every text and item that it leaks."""
    words, values, codes = templates(texts)
    hits = []
    for (size, real), (hashes, item, at) in items.windows.items():
        if not len(hashes) or len(codes) < size:
            continue
        mine = run_hashes(values if real else codes, size)
        may = np.zeros(1 << FILTER_BITS, bool)
        may[hashes & np.uint64(len(may) - 1)] = True
        where = np.flatnonzero(may[mine & np.uint64(len(may) - 1)])
        low, high = (np.searchsorted(hashes, mine[where], side) for side in ("left", "right"))
        where, low, n = where[high > low], low[high > low], (high - low)[high > low]
        place = np.repeat(where, n)
        entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        row = np.searchsorted(words.first, place, "right") - 1
        inside = place + size <= words.first[row + 1]
        hits.append(np.stack([row, item[entry], place - at[entry], at[entry], np.full(len(row), size)])[:, inside])
    if not hits or not sum(h.shape[1] for h in hits):
        return []
    table = np.concatenate(hits, axis=1)
    table = table[:, np.lexsort(table[::-1])]
    cuts = np.flatnonzero((np.diff(table[:2]) != 0).any(axis=0)) + 1
    leaks = []
    for group in np.split(table, cuts, axis=1):
        row, item = int(group[0, 0]), int(group[1, 0])
        covered, same = np.zeros(items.sizes[item], bool), True
        for begin in np.unique(group[2]):
            mine = np.zeros_like(covered)
            for at, size in group[3:, group[2] == begin].T:
                mine[at: at + size] = True
            at = np.flatnonzero(mine & items.slots[item])
            pairs = set(zip(items.values[item][at].tolist(), values[begin + at].tolist(), strict=True))
            if len(pairs) == len({a for a, _ in pairs}):  # equal values there are equal here
                covered |= mine
                same &= all(a == b for a, b in pairs)
        if covered.sum() >= LEAST_COVERED * len(covered):
            leaks.append((row, item, int(covered.sum()), same))
    return leaks


def _passes(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items, so many at once that a task can hold them."""
    items = benchmark.select("item_id", "text").filter("text is not null")
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toPandas()
        yield index_items(part["item_id"].tolist(), part["text"].tolist())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, item_words, covered_words, same_values)`` of every document and item it leaks.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; null and empty texts leak
    nothing.  ``same_values`` is false where numbers, names or units were changed.  Repeated rows each count.
    """
    def search(items: Items):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in pieces(whole, "text"):
                    found = find_leaks(batch["text"], items)
                    yield pa.RecordBatch.from_arrays([
                        batch["doc_id"].take(pa.array([f[0] for f in found], pa.int64())),
                        pa.array([items.ids[f[1]] for f in found], pa.int64()),
                        pa.array([int(items.sizes[f[1]]) for f in found], pa.int64()),
                        pa.array([f[2] for f in found], pa.int64()), pa.array([f[3] for f in found], pa.bool_()),
                    ], ["doc_id", "item_id", "item_words", "covered_words", "same_values"])
        return find

    out = None
    for items in _passes(benchmark):
        found = docs.select("doc_id", "text").mapInArrow(
            search(items), "doc_id long, item_id long, item_words long, covered_words long, same_values boolean")
        out = found if out is None else out.union(found)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, with all their columns."""
    def search(items: Items):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in pieces(whole, "text"):
                    clean = np.ones(batch.num_rows, bool)
                    clean[[f[0] for f in find_leaks(batch["text"], items)]] = False
                    yield batch.filter(pa.array(clean))
        return keep

    for items in _passes(benchmark):
        docs = docs.mapInArrow(search(items), docs.schema)
    return docs


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item."""
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
