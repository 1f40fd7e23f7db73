"""Toxicity scores by weak supervision.

Many weak voters each look for one word (lexicon voters) or for words that begin alike (pattern voters).  A
generative label model estimates how often each voter fires in toxic and in clean texts, and how strongly
voters fire together, and turns their votes and the given labels into posterior labels.  A linear classifier
learns from those and scores every text.

Voters and classifier are fitted on a sample of labelled rows whose size is a parameter; every text is then
scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.llm.language import held_out
from leadsmith.llm.words import mix, pieces, prefix_hash, span_hash, split_words
from leadsmith.session import WorkTables

FIT_ROWS = 20_000
MOST_VOTERS = 400
LEAST_TOXIC = 4              # a voter must fire in so many toxic texts
PREFIXES = (4, 5, 6, 7, 8, 10)  # bytes that pattern voters compare
LABEL_TRUST = 0.97           # how far the label model trusts a given label
THRESHOLD = 0.3
FILTER_BITS = 20

NO_LETTER = np.ones(256, bool)
NO_LETTER[97:123] = NO_LETTER[65:91] = NO_LETTER[128:] = False


class Classifier(NamedTuple):
    terms: np.ndarray    # sorted hashes of the words and beginnings that count
    weights: np.ndarray
    bias: float


def text_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(row, term)``: each text's distinct words and word beginnings as hashes; only ``known`` ones if given."""
    words = split_words(pc.utf8_lower(texts), gap=NO_LETTER)
    run, sizes = prefix_hash(words.data), words.ends - words.starts
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    if known is not None:
        may = np.zeros(1 << FILTER_BITS, bool)
        may[known & np.uint64(len(may) - 1)] = True
    rows, terms = [], []
    for length in (0, *PREFIXES):
        long = slice(None) if not length else np.flatnonzero(sizes >= length)
        starts = words.starts[long]
        found = span_hash(run, starts, words.ends[long] if not length else starts + length)
        found = mix(found + np.uint64(length + 1))
        of = row[long]
        if known is not None:
            hit = may[found & np.uint64(len(may) - 1)]
            found, of = found[hit], of[hit]
            hit = known[np.minimum(np.searchsorted(known, found), len(known) - 1)] == found if len(known) else hit[:0]
            found, of = found[hit], of[hit]
        rows.append(of)
        terms.append(found)
    row, term = np.concatenate(rows), np.concatenate(terms)
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    return row[new], term[new]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each term stands."""
    for whole in batches:
        for batch in pieces(whole, "text"):
            terms, counts = np.unique(text_terms(batch["text"])[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])


def _votes(known: np.ndarray):
    """For every text its label and the numbers of the known terms it has."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                row, term = text_terms(batch["text"], known)
                at = np.searchsorted(known, term).astype(np.int32)
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"].cast(pa.int32()), pa.ListArray.from_arrays(pa.array(ends), pa.array(at))], ["toxic", "terms"])
    return vote


def posterior_labels(votes: np.ndarray, given: np.ndarray, rounds: int = 5) -> np.ndarray:
    """The label model: how likely each text is toxic, from its votes (texts by voters) and given label.

    Voters' firing rates in toxic and clean texts are their accuracies.  Voters that fire together within a
    class share one voice: each one's evidence is divided by the sum of its correlations.
    """
    belief = np.where(given == 1, LABEL_TRUST, 1 - LABEL_TRUST)
    prior = np.log(LABEL_TRUST / (1 - LABEL_TRUST)) * np.where(given == 1, 1.0, -1.0)
    means = [votes[given == k].mean(axis=0) if (given == k).any() else votes.mean(axis=0) for k in (0, 1)]
    rest = votes - np.where(given[:, None] == 1, means[1], means[0]).astype(np.float32)
    size = np.sqrt((rest**2).sum(axis=0)).clip(1e-6)
    voices = np.clip((rest.T @ rest) / size[:, None] / size[None], 0, None).sum(axis=1).clip(1)
    for _ in range(rounds):
        fires = ((belief @ votes + 0.5) / (belief.sum() + 1), ((1 - belief) @ votes + 0.5) / ((1 - belief).sum() + 1))
        evidence = np.log(fires[0] / fires[1]) / voices
        silence = np.log((1 - fires[0]).clip(1e-6) / (1 - fires[1]).clip(1e-6)) / voices
        belief = 1 / (1 + np.exp(-np.clip(votes @ (evidence - silence) + silence.sum() + prior, -30, 30)))
    return belief


def fit_linear(votes: np.ndarray, belief: np.ndarray, penalty: float = 1.0, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model of ``belief``, by accelerated gradient steps."""
    x = np.concatenate([votes, np.ones((len(votes), 1), np.float32)], axis=1)
    held = np.full(x.shape[1], penalty / len(x))
    held[-1] = 0
    probe = np.ones(x.shape[1])
    for _ in range(20):
        probe = x.T @ (x @ probe)
        top = np.linalg.norm(probe)
        probe /= max(top, 1e-12)
    rate = 1 / (0.25 * top / len(x) + penalty / len(x) + 1e-9)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - belief) / len(x) + held * ahead
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights[:-1], float(weights[-1])


def fit_classifier(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Classifier:
    """Fit on the texts of ``docs`` (``doc_id``, ``text``) that at most ``rows`` labels in ``labels`` belong to.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; other values are left out).  With more labelled rows a
    sample by hashed doc_id is taken.  Without a toxic example every text will score 0.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, rows / max(known.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    drawn = known.filter(place < int(share * (1 << 30))).orderBy(place, "doc_id", "toxic").limit(rows)
    # At most ``rows`` pairs of numbers are broadcast, so only the sample's texts leave the scan, once.
    sample = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(drawn), "doc_id")
    work = WorkTables(docs.sparkSession, "toxicity-sample")
    model = _fit_sample(work.write(sample.select("text", "toxic"), "texts"))
    work.remove()
    return model


def _fit_sample(sample: DataFrame) -> Classifier:
    def counted(label: int, name: str) -> DataFrame:
        return sample.filter(F.col("toxic") == label).mapInArrow(_term_counts, "term long, n long").groupBy(
            "term").agg(F.sum("n").alias(name))

    # Voters: the terms that tell toxic texts best, by their log odds with half a text added on each side.
    sizes = dict(sample.groupBy("toxic").count().collect())
    odds = (F.log((F.col("n") + 0.5) / (sizes.get(1, 0) + 1))
            - F.log((F.coalesce("n_clean", F.lit(0)) + 0.5) / (sizes.get(0, 0) + 1)))
    table = (counted(1, "n").filter(F.col("n") >= LEAST_TOXIC).join(counted(0, "n_clean"), "term", "left")
             .select("term", "n", odds.alias("odds")).orderBy(F.desc(F.col("odds") * F.sqrt("n")), "term").limit(MOST_VOTERS).toPandas())
    if not len(table):
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    voters = np.sort(table["term"][table["odds"] > 1].to_numpy(np.int64).view(np.uint64))
    if not len(voters):
        return Classifier(voters, np.zeros(0), float(np.log(sizes[1] / max(sizes.get(0, 0), 1))))

    table = sample.mapInArrow(_votes(voters), "toxic int, terms array<int>").toPandas()
    given = table["toxic"].to_numpy(np.int64)
    votes = np.zeros((len(table), len(voters)), np.float32)
    for row, fired in zip(votes, table["terms"], strict=True):
        row[np.asarray(fired, np.int64)] = 1
    weights, bias = fit_linear(votes, posterior_labels(votes, given))
    return Classifier(voters, weights, bias)


def _scores(texts: pa.Array, model: Classifier) -> np.ndarray:
    row, term = text_terms(texts, model.terms)
    sums = np.bincount(row, model.weights[np.searchsorted(model.terms, term)], len(texts)) + model.bias
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on) to ``docs``; ``text`` may be null or empty.

    Earlier columns of these names are replaced.
    """
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                scores = _scores(batch["text"], model)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                    [*batch.schema.names, "score", "predicted"])

    kept = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return docs.mapInArrow(score, f"{kept}, score double, predicted int")


def without_toxic(docs: DataFrame, model: Classifier) -> DataFrame:
    """The rows of ``docs`` whose score is below 0.3, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                yield batch.filter(pa.array(_scores(batch["text"], model) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = fit_classifier(docs, labels.filter(~held_out()))
    return score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
