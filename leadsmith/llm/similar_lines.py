"""Lines that repeat across documents, exactly or within a few edits.

Equal lines are one class member each.  Different lines are similar within one edit for each 20 characters of
the shorter one, up to a maximum.  The segment-partition join finds all such pairs: a line is cut into one
segment more than it may have edits, and whichever edits were made, one segment stands unchanged in the other
line, at most as many places away as there are segments before it.  Lines of one length class are cut alike.
A segment is filed under its substring with the smallest hash, so that the shifted stretches in which another
line may hold it need few keys; a banded bit-parallel edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from leadsmith.llm.components import components, find, join
from leadsmith.llm.words import BASE, mix, pieces, powers
from leadsmith.session import WorkTables

LEAST_CHARS = 20          # shorter lines are alike by chance; only equal ones count
EDIT_CHARS = 20           # one edit is allowed for so many characters
MOST_EDITS = 6            # and no more than these
LEAST_KEY_CHARS = 12
FEW = 24                  # so many lines are compared without sorting out pairs first
REMEMBERED = 1 << 18      # lines whose keys a task knows to be written
BLOCK = 512               # lines under one key that are compared at once, on either side
MASK = (1 << 64) - 1
COMMON_IN = 10            # documents that make a line boilerplate
COPY_SHARE = 0.9          # documents with so much of their text in the same such lines are copies of each other


def lines_of(text: str | None) -> list[str]:
    return [line.strip() for line in (text or "").split("\n")]


def line_id(line: str) -> int:
    return _signed(xxh3_64_intdigest(line.encode("utf-8", "replace")))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def edits_for(chars: int, most: int) -> int:
    """How many edits make a line similar to one of ``chars`` characters that is not longer."""
    return min(most, chars // EDIT_CHARS)


def length_classes(most: int) -> np.ndarray:
    """The smallest length of each class; lines of a class allow the same number of edits."""
    bounds = [EDIT_CHARS * k for k in range(1, most + 1)]
    while bounds[-1] < 1 << 31:
        bounds.append(bounds[-1] * 9 // 8)
    return np.array(bounds)


def _code_points(lines: list[str], most: int) -> tuple[np.ndarray, np.ndarray]:
    """The lines' characters, each line followed by ``most + 1`` zeros, and where each line starts."""
    gap = "\0" * (most + 1)
    data = np.frombuffer("".join([line + gap for line in lines]).encode("utf-32-le", "surrogatepass"), np.uint32)
    return data, np.cumsum([0, *(len(line) + most + 1 for line in lines)])[:-1]


def _least_ahead(rows: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours in each row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        rows = np.minimum(rows[:, :-step], rows[:, step:])
        have += step
    return rows


def segment_keys(lines: list[str], most: int) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """``(line number, key)`` of the keys that lines are filed under, and of further ones to look under.

    Of two similar lines, the longer one has a key (of either kind) under which the other one is filed.
    """
    data, starts = _code_points(lines, most)
    lengths, bounds = np.array([len(line) for line in lines], np.int64), length_classes(most)
    run = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * powers("up", BASE, len(data)), out=run[1:])
    down = powers("down", pow(BASE, -1, 2**64), len(run))
    own = np.searchsorted(bounds, lengths, "right") - 1
    filed, asked = [], []
    for c in np.union1d(own, own - 1):
        if c < 0:
            continue
        edits = edits_for(int(bounds[c]), most)
        at = np.flatnonzero((own == c) | ((own == c + 1) & (lengths < bounds[c + 1] + edits)))
        mine = own[at] == c
        for i in range(edits + 1):
            begin, end = (int(bounds[c]) * k // (edits + 1) for k in (i, i + 1))
            size = max(min(end - begin, LEAST_KEY_CHARS), (end - begin) // 2)
            back = min(i, edits - i)  # the segment stands up to ``back`` places earlier and ``i`` places later
            first = starts[at][:, None] + begin - back + np.arange(back + i + end - begin - size + 1)
            found = _least_ahead((run[first + size] - run[first]) * down[first], end - begin - size + 1)
            keys = mix(found + np.uint64((int(bounds[c]) << 5) + i))
            new = np.ones(keys.shape, bool)
            new[:, 1:] = keys[:, 1:] != keys[:, :-1]
            new &= ~mine[:, None] | (keys != keys[:, back: back + 1])
            row, column = np.nonzero(new)
            filed.append((at[mine], keys[mine, back]))
            asked.append((at[row], keys[row, column]))
    none = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return tuple(tuple(np.concatenate(x) for x in zip(none, *found, strict=True)) for found in (filed, asked))


def letter_parity(lines: list[str], most: int) -> np.ndarray:
    """64 bits for each line: whether the characters that share a bit occur an odd number of times.

    An edit changes two bits at most, so lines that differ in more need no closer look.
    """
    data, starts = _code_points(lines, most)
    return np.bitwise_xor.reduceat(np.uint64(1) << (mix(data.astype(np.uint64)) & np.uint64(63)), starts).view(np.int64)


def _lists(rows: np.ndarray, keys: np.ndarray, count: int) -> pa.Array:
    """The keys of each of ``count`` lines."""
    order = np.argsort(rows, kind="stable")
    ends = np.searchsorted(rows[order], np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order].view(np.int64)))


def code_points(line: str) -> int:
    """The line as one number of 32 bits a character, the first character lowest."""
    return int.from_bytes(line.encode("utf-32-le", "surrogatepass"), "little")


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and substitutions turn ``a`` into ``b``.

    Only the diagonals near the main one are walked, each as far as so many errors reach, and only where the
    errors that are left lead back to the last one.  Where the lines
    differ along a diagonal is a pattern of bits, so a stretch of equal characters is passed in one step.
    """
    size, other = len(a), len(b)
    last = other - size
    if abs(last) > edits:
        return False
    x, y = code_points(a), code_points(b)
    differ: dict[int, int] = {}
    reach = {0: 0}
    for errors in range(edits + 1):
        if errors:
            left = edits - errors
            reach = {d: max(reach.get(d, -2) + 1, reach.get(d - 1, -1), reach.get(d + 1, -2) + 1)
                     for d in range(max(-errors, last - left), min(errors, last + left) + 1)}
        for d, at in reach.items():
            end = min(size, other - d)
            if 0 <= at < end:
                if d not in differ:
                    differ[d] = x ^ (y >> 32 * d if d >= 0 else y << -32 * d)
                ahead = differ[d] >> 32 * at
                reach[d] = min(end, at + ((ahead & -ahead).bit_length() - 1) // 32) if ahead else end
        if reach.get(last, -1) >= size:
            return True
    return False


def _lines(edits: int):
    """Where the different lines of each text stand, with their keys; a task leaves out keys that it gave lately."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for whole in batches:
            for batch in pieces(whole, "text"):
                out = [(line, doc_id, no) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)
                       for line, no in _different(text).items()]
                if not out:
                    continue
                lines, doc_ids, numbers = (list(c) for c in zip(*out, strict=True))
                ids = [line_id(x) for x in lines]
                new = []
                for n, line in enumerate(ids):
                    if line not in seen:
                        seen.add(line)
                        new.append(n)
                rows, keys = (np.concatenate(c) for c in zip(*segment_keys([lines[n] for n in new], edits), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in (ids, doc_ids, numbers, [len(x) for x in lines])),
                     _lists(np.array(new, np.int64)[rows], keys, len(lines))], ["line", "doc_id", "line_no", "chars", "keys"])
                if len(seen) > REMEMBERED:
                    seen.clear()
    return read


def _different(text: str | None) -> dict[str, int]:
    """The different lines of a text that are not empty, with the number of each one's first place."""
    found: dict[str, int] = {}
    for no, line in enumerate(lines_of(text)):
        if line:
            found.setdefault(line, no)
    return found


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Of several rows with one doc_id, another one may have the line, so a line number may be missing here.
        found = [(line_id(line), line) for text, numbers in zip(batch["text"].to_pylist(), batch["numbers"].to_pylist(), strict=True)
                 for lines in [lines_of(text)] for line in (lines[n] for n in numbers if n < len(lines))]
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())],
                                         ["line", "words"])


class Line(NamedTuple):
    """A line as a block of lines under one key compares it."""

    line: int
    part: int
    keys: frozenset[int]
    bits: int
    words: str


def _blocks(batches: Iterator[pa.RecordBatch], edits: int) -> Iterator[tuple[tuple[int, int, int], list[Line]]]:
    """``(key, i, j)`` and the lines of each block; rows are sorted by these three."""
    held, of = [], None
    for batch in batches:
        ids = np.stack([batch[c].to_numpy() for c in ("key", "i", "j")])
        words = batch["words"].to_pylist()
        keys, ends = batch["keys"].flatten().to_numpy().tolist(), np.cumsum(pc.list_value_length(batch["keys"]).to_numpy()).tolist()
        rows = [Line(*r) for r in zip(batch["line"].to_numpy().tolist(), batch["part"].to_numpy().tolist(),
                                      (frozenset(keys[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)),
                                      letter_parity(words, edits).tolist(), words, strict=True)] if words else []
        starts = [0, *(np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1).tolist(), len(rows)]
        for begin, end in zip(starts, starts[1:], strict=False):
            if begin < end:
                this = tuple(ids[:, begin].tolist())
                if held and this != of:
                    yield of, held
                    held = []
                of = this
                held += rows[begin:end]
    if held:
        yield of, held


def _likely(key: int, lines: list[Line], edits: int) -> np.ndarray:
    """Which pairs of a block's lines need a look: their letters fit, and they share no smaller key."""
    parity, allowed = np.array([x.bits for x in lines], np.int64), np.array([edits_for(len(x.words), edits) for x in lines])
    likely = np.bitwise_count((parity[:, None] ^ parity).view(np.uint64)) <= 2 * np.minimum(allowed[:, None], allowed)
    of, smaller = np.array([(n, k) for n, x in enumerate(lines) for k in x.keys if k < key], np.int64).reshape(-1, 2).T
    _, column, count = np.unique(smaller, return_inverse=True, return_counts=True)
    met = np.zeros((len(lines), len(count)), np.float32)
    met[of, column] = 1
    met = met[:, count > 1]
    return likely & (met @ met.T == 0)


def _links(edits: int):
    """For each line of a block with links there: their number, and the smallest line it is connected with."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, i, j), lines in _blocks(batches, edits):
            likely = _likely(key, lines, edits) if len(lines) > FEW else None
            links: dict[int, int] = {}
            root: dict[int, int] = {}
            for n, x in enumerate(lines):
                for y in lines[n + 1:] if likely is None else [lines[m] for m in (np.flatnonzero(likely[n, n + 1:]) + n + 1).tolist()]:
                    if ((x.bits ^ y.bits) & MASK).bit_count() > 2 * edits or i != j and x.part == y.part:
                        continue
                    # Lines that share several keys are compared under the smallest one.
                    if min(x.keys & y.keys) == key and within_edits(x.words, y.words, edits_for(min(len(x.words), len(y.words)), edits)):
                        links[x.line], links[y.line] = links.get(x.line, 0) + 1, links.get(y.line, 0) + 1
                        join(root, x.line, y.line)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (
                    list(links), [find(root, x) for x in links], list(links.values()))], ["line", "root", "links"])
    return compare


def similar_lines(docs: DataFrame, work: WorkTables, edits: int = MOST_EDITS) -> tuple[DataFrame, DataFrame]:
    """The different lines of ``docs`` (``doc_id``, ``text``) with their classes, and where each line stands.

    The first table has a row for every different line that is not empty, white space at its ends aside:
    ``line`` (a 64-bit hash), ``doc_id`` and ``line_no`` (from 0) of its first place, ``chars``,
    ``documents``, ``links`` (other lines within one edit for each 20
    characters of the shorter line, and within ``edits``) and ``class_id`` (the smallest ``line`` it is
    connected with).  The second has ``line``, ``doc_id``, ``line_no`` and ``chars`` once for each line and
    document.  Null and empty texts have no lines; rows without doc_id are left out.

    Lines that share a key are compared in blocks of bounded size, which give counts and connections and no
    pairs.  The comparisons under a key grow with the square of the different lines that share it.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null")
    keyed = work.write(docs.mapInArrow(_lines(edits), "line long, doc_id long, line_no long, chars long, keys array<long>"), "keyed")
    places = work.write(keyed.drop("keys"), "places")
    first = places.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("documents"),
                                       F.max("chars").alias("chars"))
    lines = work.write(first, "lines")

    # Most keys have a single row; only the others are looked at again, now by different lines.
    entries = keyed.select("line", F.explode("keys").alias("key"))
    repeated = entries.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    shared = work.write(entries.join(repeated, "key").distinct(), "shared")
    work.drop(keyed)
    sizes = shared.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    members = work.write(shared.join(sizes, "key"), "members")
    work.drop(shared)
    own = members.groupBy("line").agg(F.collect_list("key").alias("keys"))

    wanted = work.write(own.join(lines, "line").groupBy("first.doc_id").agg(F.collect_set("first.line_no").alias("numbers")), "wanted")
    texts = work.write(docs.join(wanted.hint("merge"), "doc_id").select("text", "numbers").mapInArrow(
        _texts, "line long, words string").dropDuplicates(["line"]).join(own, "line"), "texts")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    blocks = members.withColumn("part", F.pmod(F.xxhash64("line"), parts).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "line")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small rows, much work: not to be merged
    links = work.write(blocks.join(texts, "line").repartition(tasks, "key", "i", "j").sortWithinPartitions("key", "i", "j")
                       .mapInArrow(_links(edits), "line long, root long, links long"), "links")
    work.drop(members, wanted, texts)
    degree = links.groupBy("line").agg(F.sum("links").alias("links"))
    classes = components(links.select(F.col("line").alias("a"), F.col("root").alias("b")), work).toDF("line", "class_id")
    out = (lines.join(degree, "line", "left").join(classes, "line", "left")
           .select("line", "first.doc_id", "first.line_no", "chars", "documents", F.coalesce("links", F.lit(0)).alias("links"),
                   F.coalesce("class_id", "line").alias("class_id")))
    return out, places.select("line", "doc_id", "line_no", "chars")


def drop_boilerplate(docs: DataFrame, work: WorkTables, common_in: int = COMMON_IN, copy_share: float = COPY_SHARE) -> DataFrame:
    """``docs`` without boilerplate lines; all columns stay, and ``n_chars``, if there, follows the text.

    Boilerplate is a class of similar lines that stands in at least ``common_in`` documents; the document of
    its first place keeps it.  Within a document, a later equal line of at least 20 characters goes as well.  Only copies of whole
    documents keep these lines, so that a search for near-duplicate documents sees them whole: documents with
    the same boilerplate lines in the same order, which make up at least ``copy_share`` of each one's characters.
    Documents in which nothing was found are unchanged, and no row is dropped.
    """
    compared = WorkTables(work.spark, "similar-lines")
    lines, places = similar_lines(docs, compared)
    lines = compared.write(lines, "classes")
    common = (lines.groupBy("class_id").agg(F.sum("documents").alias("n"), F.min("doc_id").alias("keeper"))
              .filter(F.col("n") >= common_in))
    common = lines.select("line", "class_id").join(common, "class_id").select("line", "class_id", "keeper")
    # Similar lines of one document count once.
    spread = places.join(common, "line").select("class_id", "doc_id").distinct().groupBy("class_id").count()
    common = common.join(spread.filter(F.col("count") >= common_in), "class_id").select("line", "keeper")
    shared = F.col("keeper").isNotNull()
    found = work.write(places.join(common, "line", "left").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("doc_id") != F.col("keeper"), F.col("line"))).alias("common"),
        F.xxhash64(F.sort_array(F.collect_list(F.when(shared, F.struct("line_no", "line")))).getField("line")).alias("shared"),
        (F.sum(F.when(shared, F.col("chars")).otherwise(0)) >= copy_share * F.sum("chars")).alias("whole")), "found")
    compared.remove()
    copies = found.filter("whole").groupBy("shared").count().filter("count > 1").select("shared", F.lit(True).alias("copied"))
    found = found.filter(F.size("common") > 0).join(copies, "shared", "left").select(
        "doc_id", F.when(F.col("whole") & F.col("copied"), F.array().cast("array<long>")).otherwise(F.col("common")).alias("_common"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                texts = [_without(t, set(c or ())) for t, c in zip(
                    batch["text"].to_pylist(), batch["_common"].to_pylist(), strict=True)]
                columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"text": pa.array(texts, pa.string())}
                if "n_chars" in columns:
                    columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], batch["n_chars"].type)
                del columns["_common"]
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.join(found, "doc_id", "left").select(*docs.columns, "_common").mapInArrow(clean, docs.schema)


def _without(text: str | None, common: set[int]) -> str | None:
    if text is None:
        return None
    kept, seen = [], set()
    for line in text.split("\n"):
        bare = line.strip()
        if len(bare) >= LEAST_CHARS and bare in seen or bare and common and line_id(bare) in common:
            continue
        seen.add(bare)
        kept.append(line)
    return "\n".join(kept)


def line_places(docs: DataFrame, work: WorkTables) -> DataFrame:
    """Every line of every document once, with its class of similar lines.

    ``line``, ``doc_id``, ``line_no`` and ``chars`` say where it stands; ``documents``, ``links`` and ``class_id``
    are those of ``similar_lines``; ``is_first`` marks the first place of each different line.
    """
    lines, places = similar_lines(docs, work)
    first = (F.col("doc_id") == F.col("first_doc")) & (F.col("line_no") == F.col("first_no"))
    lines = lines.select("line", F.col("doc_id").alias("first_doc"), F.col("line_no").alias("first_no"), "documents", "links", "class_id")
    return places.join(lines, "line").select(
        "line", "doc_id", "line_no", "chars", "documents", "links", "class_id", first.alias("is_first"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Where every line of all documents stands, with its class of similar lines."""
    return line_places(spark.read.parquet(f"{root}/documents.parquet"), WorkTables(spark, "similar-lines"))
