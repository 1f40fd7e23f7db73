"""Mixture-controlled packing of documents into fixed token windows.

Every source is a queue of its documents' tokens.  The queues take turns: each time a queue may send a
quantum of tokens, its share of a window, and it falls due again when the others have sent theirs.  A quantum's due time
follows from its place in its queue and the queue's share alone, so what a window lacks of a source is
carried into the next windows, across all partitions, without a sequential pass.  The quanta in order of
their due times are one stream that windows cut without gaps; only the last window can need padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadsmith.llm.positions import running_start
from leadsmith.llm.words import Words, pieces, split_words, word_hashes
from leadsmith.session import WorkTables

WINDOW, LEAST_TURN, END_ID = 4096, 128, 2
BLOCKS, PERIODS = 1024, 16384
KNOWN_WORDS, WORDS_AT_ONCE = 1_000_000, 16384
MARK = np.zeros(256, bool)
MARK[list(b".,;:!?")] = True

_known: dict[str, tuple[Tokenizer, KnownWords]] = {}


def _spellings(texts: pa.Array) -> Words:
    """The texts' words for a tokenizer that ignores case; a mark that ends a word is a word of its own.

    Both make for far fewer distinct words.  Tokenizers know their special tokens by case, so texts that may
    hold some keep theirs.
    """
    words = split_words(texts, fold_case=not pc.any(pc.match_substring(texts, "<|")).as_py())
    data, starts, ends = words.data, words.starts, words.ends
    before = data[np.maximum(ends - 2, 0)]
    letter = (before >= 97) & (before <= 122) | (before >= 128) & (data[np.maximum(ends - 3, 0)] == 0xC3)
    marked = MARK[data[ends - 1]] & (ends - starts > 1) & letter & (before != 0x97) & (before != 0xB7)
    last = ends[marked]
    starts, ends = np.sort(np.concatenate([starts, last - 1])), np.sort(np.concatenate([ends - marked, last]))
    return Words(data, words.offsets, starts, ends, np.searchsorted(starts, words.offsets))


def _encoded(tokenizer: Tokenizer, spelled: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' token ids in a row and how many each word has; all words are encoded as one text."""
    found = tokenizer.encode(" ".join(spelled), add_special_tokens=False)
    ends = np.cumsum(np.fromiter(map(len, spelled), np.int64, len(spelled)) + 1) - 1
    begins = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found))
    return np.array(found.ids, np.uint32), np.bincount(np.searchsorted(ends, begins, "right"), minlength=len(spelled))


class KnownWords(NamedTuple):
    """Words encoded so far: their hashes in order, where each one's ids begin in ``ids``, and how many it has."""

    hashes: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray

    def lacks(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, hashes)
        return np.append(self.hashes, np.uint64(0))[at] != hashes if len(self.hashes) else np.ones(len(hashes), bool)

    def extended(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> KnownWords:
        both = np.concatenate([self.hashes, hashes])
        order = np.argsort(both, kind="stable")
        begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(sizes) - sizes])
        return KnownWords(both[order], begins[order], np.concatenate([self.sizes, sizes])[order],
                          np.concatenate([self.ids, ids]))


NO_WORDS = KnownWords(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32))


def token_ids(texts: pa.Array, tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts' token ids in a row, and how many each text has.

    The tokenizer must treat words between white space alone, as those that drop white space do: each
    distinct word is encoded once and its ids are used wherever it stands.
    """
    if tokenizer_path not in _known:
        _known[tokenizer_path] = (Tokenizer.from_file(tokenizer_path), NO_WORDS)
    tokenizer, known = _known[tokenizer_path]
    words = _spellings(texts)
    hashes, where, back = np.unique(word_hashes(words), return_index=True, return_inverse=True)
    if len(known.hashes) + len(hashes) > KNOWN_WORDS:
        known = NO_WORDS
    new = np.flatnonzero(known.lacks(hashes))
    data = words.data.tobytes()
    for some in np.split(new, range(WORDS_AT_ONCE, len(new), WORDS_AT_ONCE)):
        spelled = [data[a:b].decode("utf-8", "replace") for a, b in zip(
            words.starts[where[some]].tolist(), words.ends[where[some]].tolist(), strict=True)]
        known = known.extended(hashes[some], *_encoded(tokenizer, spelled))
    _known[tokenizer_path] = (tokenizer, known)
    at = np.searchsorted(known.hashes, hashes)[back]
    counts = known.sizes[at]
    ends = np.concatenate([[0], np.cumsum(counts)])
    ids = known.ids[np.repeat(known.begins[at] - ends[:-1], counts) + np.arange(ends[-1])]
    return ids, np.diff(ends[words.first])


def _tokenized(tokenizer_path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text", 2 << 20):
                ids, counts = token_ids(batch["text"], tokenizer_path)
                kind = np.uint16 if ids.max(initial=0) < 2**16 else np.uint32
                cuts = np.split(ids.astype(kind), np.cumsum(counts)[:-1])
                held = [c.tobytes() + kind(END_ID).tobytes() for c in cuts]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"], batch["doc_id"], batch["queue"], pa.array(counts + 1),
                     pa.array([kind().itemsize] * len(held), pa.int32()), pa.array(held, pa.binary())],
                    ["row", "doc_id", "queue", "doc_tokens", "width", "ids"])
    return encode


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    for batch in batches:
        out = []
        for doc_id, tokens, width, ids, parts in zip(*(batch[c].to_pylist() for c in (
                "doc_id", "doc_tokens", "width", "ids", "parts")), strict=True):
            ids = np.frombuffer(ids, f"<u{width}").astype("<u4")
            out += [(doc_id, p["start"], p["length"], zlib.crc32(ids[p["start"]: p["start"] + p["length"]]), tokens,
                     p["sequence_id"], p["offset"]) for p in parts]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)] if out else [
            pa.array([], pa.int64()) for _ in names], names)


def pack(docs: DataFrame, work: WorkTables, tokenizer_path: str, mixture: dict[str, float] | None = None,
         window: int = WINDOW, least_turn: int = LEAST_TURN) -> DataFrame:
    """Pieces ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)`` of all documents.

    A document (``doc_id``, ``text``, ``source``) is its text's token ids and an end id; null and empty texts
    have the end id alone.  ``start`` counts its ids before the piece, ``offset`` those before it in its
    window.  ``mixture`` gives the sources' target shares of each window; by default every source has its
    share of all tokens.  A source not named there shares what the named ones leave, and a null source counts
    as an empty name.  Once a queue is empty the others fill the windows.  No turn
    is shorter than ``least_turn`` unless its document ends.  Rows that repeat a doc_id are
    packed each.
    """
    rows = docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("queue")).withColumn(
        "row", F.monotonically_increasing_id())
    tokens = work.write(rows.mapInArrow(
        _tokenized(tokenizer_path), "row long, doc_id long, queue string, doc_tokens long, width int, ids binary"), "tokens")
    lengths = tokens.select("row", "queue", "doc_tokens")
    queues = lengths.groupBy("queue").agg(F.sum("doc_tokens").alias("queued"))
    if mixture:
        named = F.create_map(*[F.lit(x) for pair in mixture.items() for x in pair])[F.col("queue")]
        rest = max(1 - sum(mixture.values()), 1e-6)
        others = queues.filter(named.isNull()).agg(F.sum("queued")).first()[0] or 1
        queues = queues.withColumn("share", F.coalesce(named, F.col("queued") / others * rest).cast("double"))
    else:
        queues = queues.withColumn("share", F.col("queued").cast("double"))
    longest, shares = queues.agg(F.max(F.col("queued") / F.col("share")), F.sum("share")).first()
    longest, shares = longest or 1.0, shares or 1.0
    queues = queues.select("queue", "share", F.least(F.lit(window), F.greatest(
        F.lit(least_turn), F.round(F.col("share") / shares * window))).cast("long").alias("quantum"))

    placed = running_start(lengths, ["queue"], F.pmod(F.xxhash64("row"), F.lit(BLOCKS)), ["row"], F.col("doc_tokens"), "ahead")
    turns = (placed.join(queues, "queue")
             .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.col("quantum"))))
             .select("row", "start", F.least("quantum", F.col("doc_tokens") - F.col("start")).alias("length"),
                     ((F.col("ahead") + F.col("start")) / F.col("share") / longest).alias("due")))
    turns = work.write(turns, "turns")
    period = F.least(F.floor(F.col("due") * PERIODS), F.lit(PERIODS - 1))
    stream = running_start(turns, [], period, ["due", "row", "start"], F.col("length"), "at")

    room = window - F.col("at") % window
    first = F.struct("start", F.least("length", room).alias("length"), F.floor(F.col("at") / window).alias("sequence_id"),
                     (F.col("at") % window).alias("offset"))
    second = F.struct((F.col("start") + room).alias("start"), (F.col("length") - room).alias("length"),
                      (F.floor(F.col("at") / window) + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    parts = stream.select("row", F.when(F.col("length") > room, F.array(first, second)).otherwise(F.array(first)).alias("p"))
    parts = parts.groupBy("row").agg(F.flatten(F.collect_list("p")).alias("parts"))
    return tokens.join(parts, "row").select("doc_id", "doc_tokens", "width", "ids", "parts").mapInArrow(
        _checksums, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 4,096 tokens."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), WorkTables(spark, "packing"), default_tokenizer())
