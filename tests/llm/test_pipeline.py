"""The corpus pipeline's stages in a row, on documents made up here, odd rows among them."""

import random

import pytest

import corpus_pipeline

LETTERS = "bcdfghklmnprst"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rng = random.Random(9)
    words = ["".join(rng.choice(LETTERS) + rng.choice("aeiou") for _ in range(3)) for _ in range(900)]

    def text(lines=4):
        return "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(lines))

    question = "If a ferry carries 60 cars in 2 trips how many cars does the ferry carry in 5 trips"
    notice = "Printed with the kind permission of the harbour office"
    rows = [(i, text()) for i in range(40)]
    rows += [(100 + i, f"{text()}\n{notice}") for i in range(15)]                    # a line that many share
    rows += [(200 + i, f"{text()} grumblefoo {text()}") for i in range(40)]          # stands for an insult
    rows += [(300, rows[0][1]), (301, rows[1][1] + " more")]                         # an exact and a near copy
    rows += [(400, f"{text()}\n{question.replace('60', '75').replace('5', '9')}\n{text()}")]
    rows += [(500, None), (501, ""), (502, " \n "), rows[2], (3, text(6))]           # odd rows, and repeated ids
    folder = str(tmp_path_factory.mktemp("corpus"))
    table = [(i, t, "aa", ["x", "y", None][i % 3], len(t or ""), 0.5, "p") for i, t in rows]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, score double, predicted string"
                          ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(200 <= i < 300)) for i, _ in rows[:90]], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, root).persist()
        assert docs.columns == columns
        left[name] = sorted(r.doc_id for r in before.select("doc_id").exceptAll(docs.select("doc_id")).collect())
    assert left == {"toxicity": list(range(200, 240)), "line_dedup": [], "near_dedup": [2, 300, 301], "decontamination": [400]}
    assert docs.filter("text like '%harbour office%'").count() == 1
    packed = corpus_pipeline.run(spark, root).toPandas()
    assert sorted(packed.doc_id.unique()) == sorted({r.doc_id for r in docs.select("doc_id").collect()})


def test_no_documents(spark, root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
