"""The word models against plain Kneser-Ney models, and scores in scripts without ASCII letters. All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from linegrain.llm import toxicity


def plain_ratio(word, counts):
    """The log ratio of a word under two models that share their continuation counts."""
    spell = lambda w: w[: toxicity.LETTERS] + "\x01"
    begun = [Counter(), Counter()]
    for own, found in zip(begun, counts):
        for w, n in found.items():
            own.update({spell(w)[:i]: n for i in range(1, len(spell(w)) + 1)})
    grams = set(begun[0]) | set(begun[1])
    tail = lambda g: ("\0\0" + g)[-3:]
    three = Counter(map(tail, grams))
    letters, d, ratio = Counter(t[-1] for t in three), toxicity.DISCOUNT, 0.0

    def shared(g):
        same = {t: n for t, n in three.items() if t[:2] == tail(g)[:2]}
        lowest = (letters[g[-1]] + 0.5) / (len(three) + 0.5 * len(letters) + 1)
        return (max(three[tail(g)] - d, 0) + d * len(same) * lowest) / sum(same.values())

    for i in range(1, len(spell(word)) + 1):
        g = spell(word)[:i]
        after = [{x: n for x, n in own.items() if len(x) == i and x[:-1] == g[:-1]} for own in begun]
        if not any(after):
            break
        free = [d * len(a) / sum(a.values()) if a else 1.0 for a in after]
        if g not in grams:  # the shared part is the same for both classes
            ratio += math.log(free[1] / free[0])
            continue
        p = [max(a.get(g, 0) - d, 0) / max(1, sum(a.values())) + f * shared(g) for a, f in zip(after, free)]
        ratio += math.log(p[1] / p[0])
    return ratio


def test_word_ratios_equal_plain_ones():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abдо") for _ in range(rng.choice([1, 2, 3, 5, 14])))
    counts = [Counter(word() for _ in range(300)), Counter(word() for _ in range(60))]
    known = sorted(set(counts[0]) | set(counts[1]))
    ratios = toxicity.WordRatios(known, np.array([[c[w] for w in known] for c in counts], float))
    asked = rng.sample(known, 40) + [word() for _ in range(40)] + ["zz"]
    assert np.allclose(ratios(asked), [plain_ratio(w, counts) for w in asked], atol=1e-4)


@pytest.mark.parametrize("letters, gap", [("абвгдежзик", " "), ("مابتجدرسل", " "), ("天地人山水火木金土日月星", "")])
def test_insults_are_found_in_every_script(spark, letters, gap):
    rng, rows, labels = random.Random(6), [], []
    insult = letters[0] * 2 + letters[1]
    for i in range(600):
        text = ["".join(rng.choice(letters[2:]) for _ in range(3)) for _ in range(rng.randint(20, 40))]
        if i % 4 == 0:
            for _ in range(2):
                text[rng.randrange(len(text))] = insult + (rng.choice(letters[2:]) if gap else "")
        rows.append((i, gap.join(text)))
        labels.append((i, int(i % 4 == 0)))
    truth = spark.createDataFrame(labels, "doc_id long, toxic int")
    held = toxicity.toxicity(spark.createDataFrame(rows, "doc_id long, text string"), truth).filter("held_out").collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
