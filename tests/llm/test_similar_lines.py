"""Similar lines against comparing all pairs, in texts made up here."""

import random
from itertools import combinations

from leadsmith.llm import similar_lines


def test_lines_of_one_template_equal_all_pairs(spark, work, monkeypatch):
    monkeypatch.setattr(similar_lines, "BLOCK", 700)
    rng = random.Random(2)
    numbers = [f"{n:06}" for n in rng.sample(range(20_000), 5000)]
    # Two edits are allowed.  Numbers of one length are that near if they agree but for two digits, or once each lacks one.
    near = {n: set() for n in numbers}
    places = {}
    for n in numbers:
        for a, b in combinations(range(6), 2):
            places.setdefault((a, b, n[:a] + n[a + 1: b] + n[b + 1:]), []).append(n)
        for short in {n[:a] + n[a + 1:] for a in range(6)}:
            places.setdefault(short, []).append(n)
    for found in places.values():
        for n in found:
            near[n].update(found)
    root = {}
    for n in numbers:
        for m in near[n]:
            similar_lines.join(root, m, n)
    docs = spark.createDataFrame([(i, f"Order {n} was sent to the customer by us") for i, n in enumerate(numbers)], "doc_id long, text string")
    got = similar_lines.similar_lines(docs.repartition(8), work)[0].toPandas().sort_values("doc_id")
    assert got.links.tolist() == [len(near[n]) - 1 for n in numbers]
    assert got.class_id.nunique() == len({similar_lines.find(root, n) for n in numbers})


def test_all_similar_lines_are_linked(spark, work):
    rng = random.Random(3)
    lines = ["".join(rng.choices("abcdé ", k=rng.randint(15, 190))).strip() + "." for _ in range(60)]
    for line in lines[:40]:
        for _ in range(3):
            for _ in range(rng.randint(1, 7)):
                at = rng.randrange(len(line))
                line = line[:at] + rng.choice(["", "x", line[at] + "b"]) + line[at + 1:]
            lines.append(line.strip())
    lines = sorted(set(lines) - {""})
    links = {similar_lines.line_id(x): 0 for x in lines}
    for a, b in combinations(lines, 2):
        if similar_lines.within_edits(a, b, similar_lines.edits_for(min(len(a), len(b)), 6)) and min(len(a), len(b)) >= 20:
            links[similar_lines.line_id(a)] += 1
            links[similar_lines.line_id(b)] += 1
    docs = spark.createDataFrame([(i // 4, "\n".join([lines[i], "", lines[i]])) for i in range(len(lines))], "doc_id long, text string")
    got = similar_lines.similar_lines(docs, work)[0]
    assert {r.line: r.links for r in got.collect()} == links and sum(links.values()) > 100
