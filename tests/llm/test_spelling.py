"""Spelling variants against comparing all pairs of words, in texts made up here."""

import random
import re
from collections import Counter

import pytest

from leadsmith.llm import spelling


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(texts, least_chars, least_count, ratio):
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: k for w, k in Counter(runs).items() if len(w) >= least_chars and k >= least_count}
    near = {w: sorted((x for x in n if one_apart(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= ratio * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n)


@pytest.mark.parametrize("ratio", [2, 10])
def test_variants_equal_all_pairs(spark, work, ratio):
    rng = random.Random(ratio)
    words = ["".join(rng.choices("abÀéÿ", k=rng.randint(3, 6))) for _ in range(300)] + ["aaaa", "aaaaa", "aaaaaa", "baaaa"]
    texts = [" ".join(w for w in rng.choices(words, weights=[3 ** (i % 9) for i in range(len(words))], k=200)) for _ in range(90)]
    texts += [None, "", "1 2", "Aaaa,aaaA;AAAAA_aaaaa ÉÉÉÉ ÉÉÉÉ éééé", "x" * 50_000, "x" * 50_000, "x" * 49_999 + "y " + "x" * 49_999 + "y"]
    texts += [" ".join(["ÿÿÿÿÿ"] * 4000 + ["ÿÿÿÿÿÿ"] * 300 + ["ÿÿÿÿÿÿÿ"] * 20)]  # a form that has a form itself
    docs = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = spelling.spelling_variants(docs.repartition(5), work, least_chars=4, ratio=ratio).collect()
    wanted = plain(texts, 4, 2, ratio)
    assert sorted(map(tuple, got), key=lambda r: r[0]) == wanted
    assert sum(w[1] is not None for w in wanted) > 10 and any(w[2] != w[1] for w in wanted if w[1])


def test_no_words(spark, work):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string"), work).isEmpty()
    assert spelling.spelling_variants(spark.createDataFrame([("a b",), (None,)], "text string"), work).isEmpty()
