"""Spelling variants: frequent words, and for each the far more frequent word that is one letter away.

The words form two tries, one of their beginnings and one of their ends.  A place in a word is a pair of nodes:
the one reached before it and, from the end, the one reached after it.  Leaving out a letter gives the pair
around that letter, and a place between two letters gives the pair that meets there.  Two words of which one
letter differs share the pair around it; if one word has a letter more, its pair around that letter is the other
word's pair at the place where the letter is missing.  So grouping the pairs finds exactly the neighbours, and a
group holds at most one word for each letter of the alphabet and one that lacks it.

A node's number is a 64-bit hash of the letters that lead to it, so tasks number the tries alike without
exchanging them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.llm.words import pieces, prefix_hash, span_hash, text_bytes
from leadsmith.session import WorkTables

LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")  # a to z and the code points C0 to FF, in UTF-8
LEAST_CHARS = 7
LEAST_COUNT = 2
FORM_RATIO = 10     # a form occurs so many times more often than its variant
GAP, LATER, FIRST = 0, 1, 2  # a place between letters; a letter like the one before it; any other letter


def count_words(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(word, n)``: how often each word of ``least_chars`` letters or more stands in the texts of ``docs``.

    Words are the longest runs of Latin letters, with A to Z in lower case.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text", 4 << 20):
                found = Counter(LETTERS.findall(text_bytes(batch["text"])[0].tobytes().lower()))
                found = {word: n for word, n in found.items() if len(word) - word.count(b"\xc3") >= least_chars}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(word number, node before, node after, kind)`` for every letter of the words and every place between."""
    data = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    lengths = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(lengths)
    run = prefix_hash(data)
    letter, owner = np.arange(len(data)), np.repeat(np.arange(len(words)), lengths)
    begin = (ends - lengths)[owner]
    repeated = (letter > begin) & (data == np.roll(data, 1))
    gap_owner = np.repeat(np.arange(len(words)), lengths + 1)
    gap = np.arange(len(gap_owner)) - gap_owner
    before = span_hash(run, np.concatenate([begin, (ends - lengths)[gap_owner]]), np.concatenate([letter, gap]))
    after = span_hash(run, np.concatenate([letter + 1, gap]), np.concatenate([ends[owner], ends[gap_owner]]))
    kind = np.concatenate([np.where(repeated, LATER, FIRST), np.full(len(gap), GAP)])
    return np.concatenate([owner, gap_owner]), before.view(np.int64), after.view(np.int64), kind


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "word", 1 << 16):
            owner, before, after, kind = node_pairs(batch["word"].to_pylist())
            columns = [pa.array(before), pa.array(after), *(batch[c].take(pa.array(owner)) for c in ("id", "n")), pa.array(kind, pa.int8())]
            yield pa.RecordBatch.from_arrays(columns, ["before", "after", "id", "n", "kind"])


def neighbours(words: DataFrame) -> DataFrame:
    """``(id, n_near, best)`` for each word ``(id, word, n)`` with neighbours: their number and the most frequent one.

    Neighbours differ by exactly one inserted, deleted or replaced letter.  ``best`` holds ``n`` and the
    negated ``id``: of equally frequent neighbours it is the one with the smallest id.
    """
    places = words.mapInArrow(_pairs, "before long, after long, id long, n long, kind byte")
    # Most pairs stand alone: counting over sorted rows drops them before any list is built.
    shared = places.withColumn("rows", F.count("*").over(Window.partitionBy("before", "after"))).filter("rows > 1")
    groups = shared.groupBy("before", "after").agg(F.collect_list(F.struct("id", "n", "kind")).alias("g"))

    # Of a letter that stands several times in a row, only the first one counts as the letter too many.
    def near(x):
        others = F.filter("g", lambda y: (y["id"] != x["id"]) & F.when(x["kind"] == GAP, y["kind"] == FIRST).otherwise(
            (y["kind"] != GAP) | (x["kind"] == FIRST)))
        return F.struct(x["id"].alias("id"), F.size(others).alias("near"),
                        F.array_max(F.transform(others, lambda y: F.struct(y["n"].alias("n"), (-y["id"]).alias("minus_id")))).alias("best"))

    found = groups.select(F.explode(F.transform("g", near)).alias("f")).select("f.*").filter("near > 0")
    return found.groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def _last_forms(forms: DataFrame, work: WorkTables) -> DataFrame:
    """``(id, root)``: where following ``(id, form)`` from each id ends.

    Each round doubles the steps.  A form is many times more frequent than its variant, so chains are short.
    """
    reached = forms.toDF("id", "root")
    while True:
        ahead = reached.toDF("at", "further")
        longer = work.write(reached.join(ahead, F.col("root") == F.col("at"), "left").select(
            "id", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        reached = longer.select("id", "root")
        if longer.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, work: WorkTables, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each word that stands ``least_count`` times in ``docs``.

    ``form`` is the most frequent neighbour (of equal ones the first by code point) if it occurs at least
    ``ratio`` times as often, else null; ``root`` is where following the forms ends, the word itself if it has
    none.  ``n_near`` counts the neighbours and ``form_n`` the form's occurrences.  Only the column ``text`` is
    read; null and empty texts have no words.
    """
    counted = work.write(count_words(docs, least_chars).filter(F.col("n") >= least_count), "counts")
    words = work.write(counted.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")  # ids in order of words
    found = work.write(words.select("id", F.col("n").alias("own")).join(neighbours(words), "id").select(
        "id", "n_near", F.when(F.col("best.n") >= ratio * F.col("own"), F.struct(
            (-F.col("best.minus_id")).alias("id"), "best.n")).alias("form")), "neighbours")
    forms = found.filter("form is not null").select("id", F.col("form.id").alias("form"))
    names = words.select(F.col("id").alias("_id"), F.col("word").alias("_word"))
    named = (forms.join(_last_forms(forms, work), "id")
             .join(names, F.col("form") == F.col("_id")).select("id", "root", F.col("_word").alias("form"))
             .join(names, F.col("root") == F.col("_id")).select("id", "form", F.col("_word").alias("root")))
    return (words.join(found.select("id", "n_near", F.col("form.n").alias("form_n")), "id", "left").join(named, "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
