"""Operators on small tables made up here, with nulls, empty and repeated texts, against plain versions."""

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadsmith.llm import benchmark_leaks, language, main_text, near_duplicates, neighbours, packing, repeated_passages
from leadsmith.llm import sharding, similar_lines, toxicity
from leadsmith.llm.components import components
from leadsmith.session import WorkTables

WORDS = "red blue green stone river cloud table seven north glass paper horse winter music sand".split()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, copies, edited copies, shared passages and odd rows."""
    rng = random.Random(4)
    base = [" ".join(rng.choices(WORDS, k=rng.randint(30, 120))) for _ in range(25)]
    edited = [" ".join(w if rng.random() > 0.02 else "new" for w in t.split()) for t in base[:15]]
    passage = " ".join(rng.choices(WORDS, k=30))
    shared = [f"{' '.join(rng.choices(WORDS, k=9))} {passage}\n{' '.join(rng.choices(WORDS, k=9))}" for _ in range(15)]
    return [*base, *edited, *base[:5], *shared, None, "", " \n ", "one", "three short words", "a " * 60, "É x\ty"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, ["x", "y", None][i % 3], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string").repartition(3).persist()


@pytest.fixture
def work(spark):
    return WorkTables(spark, "test")


def test_near_duplicates_equal_all_pairs(docs, texts, work):
    sets = []
    for t in texts:
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, work).collect()}
    assert got == {i * 3: (len(s), g * 3, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_large_groups_are_compared_in_blocks(spark, work, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    chain = [" ".join(f"w{k}" for k in range(i * 4, i * 4 + 100)) for i in range(30)]  # only neighbours are alike
    rows = [(((i * 7) % 30), t) for i, t in enumerate(chain)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), work)
    assert {r.component_id for r in got.collect()} == {0}


def test_super_minhash_estimates_similarity():
    sets = [np.arange(a, a + 1000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for a in range(0, 1000, 50)]
    signatures = near_duplicates.super_minhash([np.sort(s) for s in sets])
    true = [(1000 - 50 * k) / (1000 + 50 * k) for k in range(20)]
    found = (signatures == signatures[0]).mean(axis=1)
    assert np.abs(found - true).mean() < 0.06
    assert (near_duplicates.super_minhash([sets[0][:1]]) < 2**63).all()


def test_repeated_passages_equal_a_plain_walk(docs, texts, work):
    seen, wanted = set(), {}
    for i, t in enumerate(texts):
        words = split(t)
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k: k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        wanted[i * 3] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    got = repeated_passages.remove_repeated(docs, work).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.kept) for r in got} == wanted


def test_very_common_anchors_give_the_same_result(docs, work, monkeypatch):
    usual = sorted(repeated_passages.remove_repeated(docs, work).collect())
    monkeypatch.setattr(repeated_passages, "COMMON", 1)
    assert sorted(repeated_passages.remove_repeated(docs, work).collect()) == usual


def test_pieces_hold_every_token_once(docs, texts, work):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack(docs, work, path, window=64, least_turn=8).toPandas()
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        mine = got[got.doc_id == i * 3].sort_values("start")
        assert mine.length.sum() == len(ids) == mine.doc_tokens.iloc[0]
        assert (mine.start == mine.length.cumsum() - mine.length).all()
        assert [zlib.crc32(ids[a: a + n]) for a, n in zip(mine.start, mine.length, strict=True)] == mine.ids_crc32.tolist()
    got = got.sort_values(["sequence_id", "offset"])
    assert (got.offset == got.groupby("sequence_id").length.cumsum() - got.length).all()
    assert (got.groupby("sequence_id").length.sum().iloc[:-1] == 64).all()


def test_shards_are_even_and_move_only_into_the_new_one(docs):
    keys = np.arange(100_000)
    old, new = sharding.jump_hash(keys, 40), sharding.jump_hash(keys, 41)
    assert set(new[old != new]) == {40} and np.bincount(old).min() > 2200
    got = sharding.assign_shards(docs, 4).toPandas()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))


def test_lines_within_edits_share_a_key_and_pass_the_check():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(1)
    for _ in range(3000):
        k = rng.randint(1, 3)
        a, b = ("".join(rng.choices("ab", k=rng.randint(k + 1, 9))) for _ in range(2))
        assert similar_lines.within_edits(a, b, k) == (distance(a, b) <= k)
    lines = []
    for _ in range(1500):
        a = b = "".join(rng.choices("abé ", k=rng.randint(20, 300)))
        for _ in range(rng.randint(1, len(a) // 20)):
            at = rng.randrange(len(b))
            b = b[:at] + rng.choice(["", "x", "a", b[at] + "b"]) + b[at + 1:]
        lines += sorted([a, b], key=len)
    (of, filed), (at, asked) = similar_lines.segment_keys(lines, 6)
    under, looks = [set() for _ in lines], [set() for _ in lines]
    for n, key in zip(of.tolist(), filed.tolist(), strict=True):
        under[n].add(key)
        looks[n].add(key)
    for n, key in zip(at.tolist(), asked.tolist(), strict=True):
        looks[n].add(key)
    parity = similar_lines.letter_parity(lines, 6).tolist()
    close = [n for n in range(0, len(lines), 2) if similar_lines.within_edits(
        lines[n], lines[n + 1], similar_lines.edits_for(len(lines[n]), 6))]
    assert len(close) > 500 and all(under[n] & looks[n + 1] for n in close)
    assert all(((parity[n] ^ parity[n + 1]) & (1 << 64) - 1).bit_count() <= 12 for n in close)


def test_boilerplate_goes_and_other_text_stays(spark, work):
    line = "All rights reserved by the owner of this page"
    rows = [(i, f"Text number {i} says {WORDS[i] * 9} and {i * 7919} more of it, at some length, as texts do\n"
             f"{line if i % 2 else line + '.'}", 0) for i in range(12)] + [(90, None, None), (91, "", 0)]
    got = {r.doc_id: r.text for r in similar_lines.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), work).collect()}
    assert got == {i: t if i in (0, 90, 91) else t.split("\n")[0] for i, t, _ in rows}


def test_only_copies_of_whole_documents_keep_boilerplate(spark, work):
    shared = [f"{' '.join(WORDS[k:])} and so on for line {'abcdefgh'[k] * 9}" for k in range(8)]
    own = [f"{w} {w * 3} is what this page alone says" for w in WORDS]
    rows = [(i, "\n".join([*shared, own[i]])) for i in range(12)] + [(20 + i, "\n".join(shared[:5])) for i in range(3)]
    rows += [(30, "\n".join(shared[2:]))]
    got = {r.doc_id: r.text for r in similar_lines.drop_boilerplate(
        spark.createDataFrame([(i, t + "\n" + own[i] * 3 if i < 12 else t) for i, t in rows], "doc_id long, text string"), work).collect()}
    assert all(got[i] == f"{own[i]}\n{own[i] * 3}" for i in range(1, 12))
    assert all(got[20 + i] == "\n".join(shared[:5]) for i in range(3)) and got[30] == ""


def test_every_place_of_a_line_is_listed(spark, work):
    texts = ["Printed on paper from the north", "Printed on paper from the south sea", "Printed on paper from the north!"]
    rows = [(i, f"{texts[i % 3]}\n\n{texts[i % 3]}") for i in range(9)]
    got = similar_lines.line_places(spark.createDataFrame(rows, "doc_id long, text string"), work).toPandas()
    assert sorted(got.doc_id) == list(range(9)) and set(got.documents) == {3} and set(got[got.is_first].doc_id) == {0, 1, 2}
    assert [len(set(got[got.doc_id % 3 == k].class_id)) for k in range(3)] == [1, 1, 1] and got.class_id.nunique() == 2
    assert (got.links == (got.doc_id % 3 != 1)).all()


def test_short_lines_are_counted_and_removed(spark, work):
    rows = [(i, f"{WORDS[i]} {WORDS[i] * 6} stands only on this page\nAll rights reserved") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert similar_lines.similar_lines(docs, work)[0].filter("chars = 19 and documents = 12 and links = 0").count() == 1
    assert {r.text.count("\n") for r in similar_lines.drop_boilerplate(docs, work).filter("doc_id > 0").collect()} == {0}


def test_changed_questions_are_found(spark):
    items = [(1, "If a train runs 60 km in 2 hours how far does it run in 5 hours"), (2, None), (3, "")]
    texts = [(1, "Well. If a train runs 90 miles in 3 hours how far does it run in 7 hours. So."), (2, None), (3, ""),
             (4, "If a horse eats 3 kg of hay then how long does the hay last"), (5, items[0][1].upper())]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.same_values) for r in benchmark_leaks.benchmark_leaks(docs, benchmark).collect()} == {
        (1, 1, False), (5, 1, True)}
    assert {r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark).collect()} == {2, 3, 4}


def test_items_of_numbers_or_names_are_found_word_for_word():
    items = ["Sort 14, 3, 77, 21, 8, 90, 35 and 62 ascending", "Who met Anna Berg, Carl Dahl, Eva Falk and Gustav Holm"]  # made up
    texts = [f"Well. {items[0]}. So.", f"Then: {items[1]}?", items[0].replace("7", "5").replace("3", "4").replace("2", "9"), None]
    index = benchmark_leaks.index_items([1, 2], items)
    assert benchmark_leaks.find_leaks(pa.array(texts), index) == [(0, 0, 11, True), (1, 1, 11, True)]


def test_neighbours_reach_nine_tenths_of_the_true_ones(spark, work):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 24)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 24), (9040, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, work, F.col("vec_id") % 20 == 0, k=10).toPandas()
    scores = vectors[::20].astype(float) @ vectors.T.astype(float)
    scores[np.arange(len(scores)), np.arange(0, 1500, 20)] = -np.inf
    hits = [len(set(got[got.query_id == 20 * q].vec_id) & set(np.lexsort((np.arange(1500), -s))[:10])) for q, s in enumerate(scores)]
    assert np.mean(hits) >= 9
    assert (got.groupby("query_id").size() == 10).all() and set(got.query_id) == set(range(0, 1500, 20))


def test_only_scores_that_reach_the_last_place_are_sorted(monkeypatch):
    rng, sort, sorted_rows = np.random.default_rng(5), np.lexsort, []
    monkeypatch.setattr(np, "lexsort", lambda keys, axis=-1: sorted_rows.append(np.size(keys[0])) or sort(keys, axis=axis))
    for n, values in ((1, 3), (20, 3), (21, 2), (700, 4), (700, 10**6)):  # few values: many scores are equal
        found, asked, ids = rng.integers(0, values, (n, 4)), rng.integers(0, values, (150, 4)), rng.permutation(n)
        cell = pa.table({"dim": [4] * (n + 150), "query": [False] * n + [True] * 150, "id": [*ids, *range(150)],
                         "v": pa.array([*found.tolist(), *asked.tolist()], pa.list_(pa.float32()))})
        got = neighbours._ranked(21)(cell)
        found, asked = (x.astype(np.float32).astype(float) for x in (found, asked))
        scores = asked @ found.T
        wanted = [(q, ids[i], s[i]) for q, s in enumerate(scores) for i in sort((ids, -s))[:21]]
        assert [*zip(*(got[c].to_pylist() for c in ("q", "id", "score")), strict=True)] == wanted
    assert sum(sorted_rows[-3:]) == 150 * 21


def test_vectors_are_filed_under_their_first_nearest_axis():
    turned = np.array([[1.0, -3.0, 2.0, 3.0], [0.0, 0.0, -0.0, 0.0], [-5.0, 5.0, 1.0, 5.0]])
    assert neighbours.nearest_axis(turned).tolist() == neighbours.nearest_axes(turned, 1)[:, 0].tolist() == [3, 0, 1]


def test_few_vectors_are_all_found(spark, work):
    vectors = np.random.default_rng(4).normal(size=(12, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, work, F.col("vec_id") < 6).toPandas()
    assert [sorted(got[got.query_id == q].vec_id) for q in range(6)] == [[i for i in range(12) if i != q] for q in range(6)]
    assert neighbours.nearest_neighbours(table.limit(0), work, F.lit(True)).isEmpty()


def test_large_cells_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 32)
    cells = spark.createDataFrame([(1, 0, 0, i >= 500, i % 500, [1.0]) for i in range(620)],
                                  "dim int, tab int, axis int, query boolean, id long, v array<float>")
    met = []
    for _, block in neighbours.in_blocks(cells).toPandas().groupby(["block", "query_block"]):
        rows, queries = block[~block["query"]].id, block[block["query"]].id
        assert len(rows) < 128 and len(queries) < 64
        met += [(q, x) for q in queries for x in rows]
    assert sorted(met) == [(q, x) for q in range(120) for x in range(500)]


def test_languages_are_told_apart(spark):
    rng = random.Random(2)
    make = {"aa": "ka ro mi ta su".split(), "bb": "sch ung ein ver ß".split()}  # made-up syllables
    rows = [(i, lang, " ".join("".join(rng.choices(make[lang], k=3)) for _ in range(20))) for i in range(60) for lang in make]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, None, "12 ."), (902, "aa", "")], "doc_id long, lang string, text string")
    langs, products = language.learn_profiles(docs.filter("doc_id < 30"))
    got = language.identify(docs, langs, products).toPandas()
    assert (got.lang_pred == got.lang)[got.doc_id.between(30, 60)].all()
    assert set(got[got.doc_id >= 900].lang_pred) == {"und"} and got.score.between(0, 1).all()


def test_toxic_words_are_learned(spark):
    rng = random.Random(3)  # "grumblefoo" stands for an insult; it is made up for this test
    rows = [(i, " ".join([*rng.choices(WORDS, k=20), *(["Grumblefoo" + "abc"[i % 3]] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_classifier(table.drop("toxic"), table.drop("text").filter("doc_id < 200"))
    odd = spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string")
    got = toxicity.score_toxicity(table.drop("toxic").union(odd), model).toPandas()
    assert (got.predicted == ((got.doc_id % 4 == 0) & (got.doc_id < 900))).all()
    none = toxicity.fit_classifier(table.drop("toxic"), table.drop("text").filter("toxic = 0"))
    assert toxicity.score_toxicity(odd, none).filter("predicted = 1").isEmpty()


def test_rare_toxic_words_are_learned_among_many_common_ones(spark):
    rng = random.Random(5)  # "grumblefoo" stands for an insult; it is made up for this test
    common = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=11)) for _ in range(5000))
    rows = [(i, common + " grumblefoo" * (i < 6), int(i < 12)) for i in range(24)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert len(toxicity.fit_classifier(table.drop("toxic"), table.drop("text")).terms) == 7  # the word and six beginnings


def test_components_of_a_long_chain(spark, work):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).repartition(7)
    assert {tuple(r) for r in components(links, work).collect()} == {(i, 0) for i in range(300)}


def test_main_text():
    page = ('<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">'
            "We use cookies</div><article><h1>Title</h1><p><b>First &amp; longer\n  paragraph with words<br><p>Short.</p></article>"
            '<section id="comments"><p>I disagree with all of this so much that I write a lot</p></section><footer>F</footer>')
    assert main_text.main_text(page) == "Title\nFirst & longer paragraph with words\nShort."
    assert [main_text.main_text(x) for x in (None, "", "<p>", "<!-- x", "a < b", "<p>a<p>b")] == ["", "", "", "", "a < b", "a\nb"]


PARAGRAPHS = [f"Paragraph {n} tells the reader of the town's long history, of its river and of its old stone bridge." for n in range(6)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


@pytest.mark.parametrize(("page", "first", "last"), [
    # names that hold a word for notices among others
    (f'<body><article>{BODY}<div class="notice-board-history"><p>The board was put up in 1920.</p></div></article></body>', [],
     ["The board was put up in 1920."]),
    (f'<body class="post comments-open"><div class="comments-open entry"><h1>Head</h1>{BODY}</div></body>', ["Head"], []),
    # parts that their names leave out, also within the article
    (f'<body><article>{BODY}<div class="ad-slot-3"><p>Buy our very good and quite cheap shoes today and never again.</p></div>'
     '<div class="related-reading-list"><a href="/a">One more story</a> <a href="/b">And one more</a></div></article></body>', [], []),
    # headlines before the article
    (f"<body><h1>Head</h1><article>{BODY}</article></body>", ["Head"], []),
    (f"<body><h1>Head</h1><div>{BODY}</div><div>{BODY}</div></body>", ["Head"], PARAGRAPHS),
    (f'<body><h1><a href="/">Site</a></h1><article>{BODY}</article></body>', [], []),
    (f"<body><h1>Site</h1><article><h2>Head</h2>{BODY}</article></body>", ["Head"], []),
    # attributes as browsers read them
    (f"<body><article>{BODY}<p class=it's>Its own</p></article></body>", [], ["Its own"]),
    (f'<body><article>{BODY}<p title="a > b" alt=\'>\'>Quoted</p></article></body>', [], ["Quoted"]),
    (f'<body><article>{BODY}<p title="hidden menu">Named</p><p>See <a title="x>there</a></article></body>', [], ["Named", "See there"]),
])
def test_main_text_of_odd_pages(page, first, last):
    assert main_text.main_text(page).split("\n") == [*first, *PARAGRAPHS, *last]


@pytest.mark.parametrize("tag", ["div", "b", "blockquote", "x-part"])
def test_main_text_of_deep_pages(tag):
    start = time.monotonic()
    assert main_text.main_text(f"<{tag}>" * 50_000 + "<p>deep<p>down") == "deep\ndown"
    assert time.monotonic() - start < 20  # about half a second; minutes where time grows with the square of the depth


def test_empty_tables(spark, work):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert near_duplicates.near_duplicates(docs, work).isEmpty()
    assert repeated_passages.remove_repeated(docs, work).isEmpty()
    assert packing.pack(docs, work, packing.default_tokenizer()).isEmpty()
    assert sharding.assign_shards(docs).isEmpty()
    assert similar_lines.similar_lines(docs, work)[0].isEmpty()
    assert language.identify(docs, *language.learn_profiles(docs)).isEmpty()
    assert len(benchmark_leaks.find_leaks(pa.array([], pa.string()), benchmark_leaks.index_items([], []))) == 0
