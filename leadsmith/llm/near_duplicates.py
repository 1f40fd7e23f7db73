"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and union-find.

A document is the set of its distinct five-word shingles (A to Z lower-cased); a shorter one is a single
shingle of all its words.  Two documents are linked if their sets' Jaccard similarity reaches a threshold.

1. One pass computes each document's set size, a 128-bit key of the whole set and a SuperMinHash
   signature: every shingle has its own pseudo-random permutation of the slots and offers rank plus noise
   to each, one rank at a time; a document stops as soon as no later rank can change its signature.
2. Documents with equal sets become one class, so thousands of copies cost one signature.
3. Classes that agree in all slots of a band share a bucket.  In a bucket of up to ``SMALL`` classes all are
   compared, in a larger one each with its first class only; signatures sort out pairs, full sets decide.
4. Union-find over the confirmed links gives the components.
5. Where classes of a large bucket are still in different components, they are compared in blocks that count
   common shingles by matrix products.  So no link is missed, and no task or table holds a bucket's pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm.components import components
from leadsmith.llm.words import mix, pieces, run_hashes, split_words, word_hashes
from leadsmith.session import WorkTables

SHINGLE = 5
BANDS, ROWS = 16, 4
SLOTS = BANDS * ROWS
SMALL, BLOCK = 16, 256
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted 64-bit hashes of every text's distinct shingles (null or blank text: none)."""
    words = split_words(texts, fold_case=True)
    hashes = word_hashes(words)
    runs = run_hashes(hashes, size)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a: b - size + 1]))
        else:
            sets.append(run_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return sets


def super_minhash(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` 64-bit values per set; an empty set keeps the maximum."""
    top = np.uint64(2**64 - 1)
    sizes = np.array([len(s) for s in sets], np.int64)
    out = np.full(len(sets) * slots, top, np.uint64)
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = None
    for rank in range(slots):
        drawn = mix(items + np.uint64(rank * int(STEP) % 2**64))
        pick = rank + ((drawn >> np.uint64(32)) % np.uint64(slots - rank)).astype(np.int64)
        value = (np.uint64(rank) << np.uint64(32)) | (mix(drawn) >> np.uint64(32))
        slot = pick if order is None else order[np.arange(len(items)), pick]
        np.minimum.at(out, owner * slots + slot, value)
        waiting = out.reshape(-1, slots).max(axis=1) >= np.uint64(rank + 1) << np.uint64(32)
        stay = waiting[owner]
        if rank == slots - 1 or not stay.any():
            break
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8), (int(stay.sum()), 1))
            slot = slot[stay]
        else:
            order, slot = order[stay], slot[stay]
        items, owner, pick = items[stay], owner[stay], pick[stay]
        at = np.arange(len(items))
        order[at, pick] = order[at, rank]
        order[at, rank] = slot
    return out.reshape(-1, slots)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "text"):
            sets = shingle_sets(batch["text"])
            signatures = super_minhash(sets)
            bands = np.zeros((len(sets), BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands * STEP + signatures[:, row::ROWS])
            bands = mix(bands + np.arange(1, BANDS + 1, dtype=np.uint64) * STEP)
            keys = [(int(s.sum()), int(mix(s).sum())) if len(s) else (0, 0) for s in sets]
            sketch = mix(signatures).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([a.to_bytes(8) + b.to_bytes(8) for a, b in keys], pa.binary()),
                pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(
                    pa.list_(pa.int64())),
                pa.array([s.tobytes() for s in sketch], pa.binary()),
            ], ["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()),
                 pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())], ["id", "shingles"])


def _alike(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches agree in at least so many slots."""
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, SLOTS) for c in ("xa", "xb"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= least))


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs with ``100 * intersection >= percent * union`` on full sets."""
    for batch in batches:
        keep = []
        for x, y in zip(batch["xa"], batch["xb"], strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            small, large = (x, y) if len(x) < len(y) else (y, x)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int((large[at] == small).sum())
            keep.append(100 * common >= percent * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sides(block: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """The two sides of a block, and which pairs of them lie in different components."""
    left, right = (block.filter(pc.equal(block["side"], k)) for k in (0, 1))
    return left, right, left["component"].to_numpy()[:, None] != right["component"].to_numpy()[None, :]


def _rivals(block: pa.Table, least: int) -> pa.Table:
    """A block's rows that have a partner in another component with an alike sketch."""
    left, right, apart = _sides(block)
    a, b = (np.frombuffer(b"".join(t["x"].to_pylist()), np.uint8).reshape(-1, SLOTS) for t in (left, right))
    agree = np.zeros(apart.shape, np.uint8)
    for slot in range(SLOTS):
        agree += a[:, slot, None] == b[None, :, slot]
    apart &= agree >= least
    return pa.concat_tables([left.filter(pa.array(apart.any(axis=1))), right.filter(pa.array(apart.any(axis=0)))]
                            ).drop_columns("x")


def _block_links(block: pa.Table, percent: int) -> pa.Table:
    """Links between a block's sides; for every row and other component the first one found is enough."""
    left, right, apart = _sides(block)
    a, b = ([np.frombuffer(v.as_buffer(), np.uint64) for v in t["x"].combine_chunks()] for t in (left, right))
    if not a or not b:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    na, nb = np.array([len(v) for v in a]), np.array([len(v) for v in b])
    known = np.intersect1d(np.concatenate(a), np.concatenate(b))
    common = np.zeros(apart.shape, np.float32)
    for k in range(0, len(known), 4096):  # so many columns at a time bound the matrices
        part = known[k: k + 4096]
        common += _incidence(a, part) @ _incidence(b, part).T
    linked = apart & (100 * common >= percent * (na[:, None] + nb[None, :] - common))
    i, j = np.nonzero(linked)
    x, y, other = left["id"].to_numpy()[i], right["id"].to_numpy()[j], right["component"].to_numpy()[j]
    _, first = np.unique(np.stack([x, other]), axis=1, return_index=True)
    return pa.table({"a": np.minimum(x, y)[first], "b": np.maximum(x, y)[first]})


def _incidence(sets: list[np.ndarray], part: np.ndarray) -> np.ndarray:
    out = np.zeros((len(sets), len(part)), np.float32)
    for row, items in zip(out, sets, strict=True):
        items = items[np.searchsorted(items, part[0]): np.searchsorted(items, part[-1], "right")]
        at = np.searchsorted(part, items)
        row[at[part[at] == items]] = 1
    return out


def _in_blocks(state: DataFrame) -> DataFrame:
    """Deal every bucket's rows into blocks of about ``BLOCK`` rows a side.

    Each row outside the bucket's first component meets every row of the bucket in one block.
    """
    size = state.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.count("*").alias("n")).filter("low <> high")
    rest = state.join(size, "bucket").filter("component <> low").groupBy("bucket").agg(F.count("*").alias("left"))
    rows = (state.join(size, "bucket").join(rest, "bucket")
            .withColumn("i", F.ceil(F.col("left") / BLOCK).cast("int")).withColumn("j", F.ceil(F.col("n") / BLOCK).cast("int")))
    own = F.xxhash64("id")
    left = rows.filter("component <> low").select(
        "bucket", "id", "component", F.lit(0).alias("side"), F.pmod(own, "i").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("j") - 1)).alias("j"))
    right = rows.select(
        "bucket", "id", "component", F.lit(1).alias("side"), F.explode(F.sequence(F.lit(0), F.col("i") - 1)).alias("i"),
        F.pmod(own, "j").cast("int").alias("j"))
    return left.union(right)


def _with(pairs: DataFrame, values: DataFrame, end: str) -> DataFrame:
    """Add the value of each pair's ``a`` or ``b`` as ``xa`` or ``xb``."""
    return pairs.join(values.toDF(end, f"x{end}"), end)


def near_duplicates(docs: DataFrame, work: WorkTables, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest doc_id reachable over links of ``percent`` or more; ``kept`` marks that
    document.  Null, empty and blank texts have no shingles and are linked with nothing.  Other columns are
    ignored.  Rows that repeat a doc_id each come back, in the component of that id.  Two documents exactly
    at 85 percent miss each other in all sixteen bands once in about 100,000 such pairs; closer ones less.
    """
    docs = docs.select("doc_id", "text")
    profiles = work.write(docs.mapInArrow(
        _profiles, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"), "profiles")
    filled = profiles.filter("n_shingles > 0")
    classes = work.write(filled.groupBy("set_key", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes")

    entries = classes.select("id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("first")).filter("n > 1")
    members = work.write(entries.join(shared, "bucket"), "buckets")
    grouped = members.select("id").distinct().hint("merge")  # one plan at every size
    sets = work.write(docs.join(grouped, F.col("doc_id") == F.col("id"), "left_semi").mapInArrow(
        _sets, "id long, shingles binary").dropDuplicates(["id"]), "sets")
    sketches = classes.select("id", "sketch")

    def tested(pairs: DataFrame) -> DataFrame:
        likely = _with(_with(pairs, sketches, "a"), sketches, "b").mapInArrow(
            partial(_alike, least=_agreement(percent)), "a long, b long")
        return _with(_with(likely, sets, "a"), sets, "b").mapInArrow(
            partial(_confirmed, percent=percent), "a long, b long")

    pairs = (members.filter(f"n <= {SMALL}").select("bucket", F.col("id").alias("a"))
             .join(members.select("bucket", F.col("id").alias("b")), "bucket").filter("a < b").select("a", "b")
             .union(members.filter(f"n > {SMALL} and first < id").select("first", "id")).distinct())
    links = work.write(tested(pairs), "links")
    labels = components(links, work)

    large = members.filter(f"n > {SMALL}").select("bucket", "id").join(labels, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    rivals = work.write(_in_blocks(large).join(sketches.toDF("id", "x"), "id").groupBy("bucket", "i", "j").applyInArrow(
        lambda block: _rivals(block, _agreement(percent)), "id long, bucket long, component long, side int, i int, j int"), "rivals")
    if not rivals.isEmpty():
        late = rivals.join(sets.toDF("id", "x"), "id").groupBy("bucket", "i", "j").applyInArrow(
            lambda block: _block_links(block, percent), "a long, b long")
        labels = components(links.union(late), work)
    work.drop(sets, members, links, rivals)

    named = filled.join(classes.select("set_key", "n_shingles", "id"), ["set_key", "n_shingles"]).join(
        labels, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    empty = profiles.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.union(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def _agreement(percent: int) -> int:
    """Slots in which linked sets agree but for a few pairs in a million."""
    share = percent / 100
    return max(0, int(SLOTS * share - 4.5 * (SLOTS * share * (1 - share)) ** 0.5))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), WorkTables(spark, "near-duplicates"))
