"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  A run of three letters is the product of their
vectors, rotated by their places; a text is the sum over its runs, and a language the sum over its texts.
A text gets the language whose vector has the largest cosine with its own.  All of this is linear in the
runs, so tasks count runs, and a table of each run's product with each language replaces the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm.words import pieces

DIMENSIONS = 2048
SYMBOLS = 96        # 0: no letter; a to z; U+00DF to U+00FF; other letters share the rest
LANGUAGES_HELD = 32  # a task sends its sums on when it holds so many languages
SHARPNESS = 4.0

_symbols: list[np.ndarray] = []


def symbol_table() -> np.ndarray:
    """The symbol of every code point."""
    if not _symbols:
        table = np.zeros(0x110000, np.uint8)
        letters = np.array([c for c in range(0x30000) if chr(c).isalpha()])
        table[letters] = 60 + letters % (SYMBOLS - 60)
        table[0xDF:0x100] = np.where(table[0xDF:0x100], np.arange(27, 60), 0)
        table[97:123] = np.arange(1, 27)
        _symbols.append(table)
    return _symbols[0]


def letter_vectors() -> list[np.ndarray]:
    """The letters' vectors at the first, second and third place."""
    base = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    return [np.roll(base, 2 - place, axis=1) for place in range(3)]


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(run, row, lettered)``: every run of three symbols with its text's number, and texts with a letter."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = symbol_table()[codes].astype(np.int32)
    ends = np.cumsum([len(t) + 1 for t in lowered]) if lowered else np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(lowered)), np.diff(ends, prepend=0))
    lettered = np.bincount(row, symbols > 0, len(lowered)) > 0
    before = np.concatenate([[0, 0], symbols])
    runs = (before[:-2] * SYMBOLS + before[1:-1]) * SYMBOLS + symbols
    keep = (before[1:-1] > 0)  # a letter in the middle
    return runs[keep], row[keep], lettered


def bundle(counts: np.ndarray) -> np.ndarray:
    """The sum of all runs' vectors, each taken as often as counted."""
    first, second, third = letter_vectors()
    inner = counts.reshape(-1, SYMBOLS).astype(np.float32) @ third
    inner = inner.reshape(SYMBOLS, SYMBOLS, DIMENSIONS) * second[None]
    return (inner.sum(axis=1) * first).sum(axis=0)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, np.ndarray] = {}

    def out() -> pa.RecordBatch:
        vectors = [bundle(v).tolist() for v in held.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(vectors, pa.list_(pa.float64()))],
                                          ["lang", "vector"])

    for whole in batches:
        for batch in pieces(whole, "text"):
            runs, row, _ = letter_runs(batch["text"])
            lengths = np.bincount(row, minlength=batch.num_rows)
            langs = batch["lang"].to_pylist()
            for lang in set(langs):
                mine = np.array([x == lang for x in langs])[row]
                total = held.setdefault(lang, np.zeros(SYMBOLS**3, np.float32))
                total += np.bincount(runs[mine], 1 / lengths[row[mine]], SYMBOLS**3).astype(np.float32)
            if len(held) >= LANGUAGES_HELD:
                yield out()
                held.clear()
    if held:
        yield out()


def learn_profiles(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (``text``, ``lang``) and, for every letter run, its product with each one.

    All texts with a language take part, each with the same weight.  The driver gets one vector a language.
    What all languages have in common is taken out, so that cosines tell them apart.
    """
    parts = docs.filter("lang is not null and text is not null").select("text", "lang").mapInArrow(
        _profiles, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    table = sums.toPandas().pivot(index="lang", columns="at", values="x").sort_index()
    if table.empty:
        return [], np.zeros((SYMBOLS**3, 0), np.float32)
    vectors = table.to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)
    if len(vectors) > 1:
        vectors = vectors - vectors.mean(axis=0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)
    first, second, third = letter_vectors()
    pairs = (first[:, None] * second[None]).reshape(-1, DIMENSIONS)
    products = [(pairs * v.astype(np.float32)) @ third.T for v in vectors]
    return list(table.index), np.stack([p.ravel() for p in products], axis=1) / np.float32(DIMENSIONS**0.5)


def identify(docs: DataFrame, langs: list[str], products: np.ndarray) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs`` (``text`` is read and dropped).

    ``lang_pred`` is the language with the largest cosine, ``score`` its share between 0 and 1.  Texts that
    are null or have no letter get ``und`` and 0, as all texts do when no language was learned.  Earlier columns
    of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = pa.array([*langs, "und"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                runs, row, lettered = letter_runs(batch["text"])
                n = batch.num_rows
                best, share = np.full(n, len(langs)), np.zeros(n)
                if langs:
                    cosines = np.stack([np.bincount(row, products[runs, k], n) for k in range(len(langs))], axis=1)
                    cosines /= np.sqrt(np.bincount(row, minlength=n).clip(1))[:, None]
                    odds = np.exp(SHARPNESS * (cosines - cosines.max(axis=1, keepdims=True)))
                    best = np.where(lettered, cosines.argmax(axis=1), len(langs))
                    share = np.where(lettered, 1 / odds.sum(axis=1), 0)
                rest = batch.drop_columns("text")
                yield pa.RecordBatch.from_arrays([*rest.columns, names.take(pa.array(best)), pa.array(share)],
                                                 [*rest.schema.names, "lang_pred", "score"])

    kept = ", ".join(f"`{n}` {t}" for n, t in docs.drop("text").dtypes)
    return docs.mapInArrow(predict, f"{kept}, lang_pred string, score double")


def held_out() -> F.Column:
    """Rows that take no part in learning: a quarter, by the checksum of their doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    langs, products = learn_profiles(docs.filter(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), langs, products)
