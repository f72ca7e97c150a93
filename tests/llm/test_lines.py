"""The parser of boilerplate lines against a plain one, and columns named like the operator's own."""

import random

import numpy as np
from pyspark.sql import functions as F

from linegrain.llm import lines


def plain_lines(text):
    """``(number, words)`` of each line that is not blank; None is a word with digits."""
    for at, line in enumerate(text.split("\n")):
        words = line.split()
        if words:
            yield at, tuple(None if any(c in "0123456789" for c in w) else w for w in words)


def made_up(seed, n):
    rng = random.Random(seed)
    word = lambda: rng.choice(["ka", "lo", "é", "x1", "x2", "7", "Ka", "tu,"])
    line = lambda: rng.choice([" ", "\t "]).join(word() for _ in range(rng.choice([0, 1, 2, 3, 5, 9])))
    return ["\n".join(line() for _ in range(rng.randint(0, 40))) for _ in range(n)] + ["", "\n\n", " "]


def test_equal_templates_have_equal_hashes(monkeypatch):
    monkeypatch.setattr(lines, "CHUNK", 300)  # so that long texts are parsed in several parts
    texts, found, expected = made_up(1, 200), {}, {}
    for chunk, places in lines.chunks(t.encode() for t in texts):
        for part, at, leaf, template in zip(chunk.part, chunk.at, chunk.leaf, chunk.template):
            doc, first = places[part]
            found[doc, first + int(at)] = int(leaf), int(template)
    for doc, text in enumerate(texts):
        expected |= {(doc, at): ((len(words), words[:3]), words) for at, words in plain_lines(text)}
    assert found.keys() == expected.keys()
    for level in (0, 1):  # hashes and values correspond one to one
        pairs = {(found[k][level], expected[k][level]) for k in found}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) > 20


def test_few_bits_differ_between_copies_only():
    rng = random.Random(2)
    words = [[f"w{rng.randrange(5000)}" for _ in range(300)] for _ in range(60)]
    edited = [[*w[:150], "edited", *w[151:]] for w in words]
    chunk = lines.Chunk([" ".join(w).encode() for w in words + edited])
    bits = 2 * chunk.ones > chunk.shingles[:, None]
    apart = (bits[:, None] != bits[None]).sum(2)
    assert all(apart[i, 60 + i] <= lines.COPY_BITS for i in range(60))
    assert (apart[:60, :60] + 64 * np.eye(60) > lines.COPY_BITS).all()


def test_witnesses_are_merged_across_tasks(spark):
    """A template in very many copies of two documents has two witnesses; one in three documents has three."""
    far = [0, (1 << 20) - 1, (1 << 40) - (1 << 20)]
    rows = [([5], far[i % 2] ^ 1 << i % 5) for i in range(400)] + [([6, 5], far[0]), ([6], far[1]), ([6], far[2])]
    table = spark.createDataFrame(rows, "template array<long>, fp long").repartition(9)
    found = lines._witnesses(table.select("template", F.col("template").alias("leaf"), F.array("fp").alias("fps")), "template", 3)
    recurs = {r.template: r.recurs for r in found.select("template", lines._recurs(F.col("fps"), 3).alias("recurs")).collect()}
    assert recurs == {5: False, 6: True}


def test_columns_named_like_the_operators_own(spark):
    rows = [(i, f"{chr(97 + i) * 5} own words of {chr(97 + i) * 4}\nAll rights reserved.", "kept", i) for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string, n_removed int")
    found = lines.drop_boilerplate(docs)
    assert found.columns == docs.columns
    assert {(r.text.count("\n"), r.removed, r.n_removed) for r in found.collect()} == {(0, "kept", 1)}
    plain = lines.drop_boilerplate(docs, count_as=None)
    assert {(r.doc_id, r.n_removed) for r in plain.collect()} == {(i, i) for i in range(9)}
