"""Toxicity scores from two Kneser-Ney models of words, one for each class.

Both models spell words letter by letter: one learns from texts marked as toxic, the other
from ordinary texts. A letter's context is the whole beginning of its word, for which each
class has counts of its own. Rare beginnings fall back on continuation counts that both
classes share, so a word that neither class has seen the like of says nothing, while an
inflected or glued form of an insult still begins like forms seen before. Letters are whole
code points, so every script keeps its letters apart.

A text is judged by length-normalised differences of the two log-likelihoods: over all of
its letters, and over the words that speak clearly for the toxic model. A logistic curve,
fitted on labelled texts that the models did not count, turns both into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegrain.llm.rows import crc_bucket

#: Labelled texts that the models learn from, for each class. With more labels, the ones
#: whose ids have the smallest hashes are taken.
TEXTS_PER_CLASS = 4_000
DISCOUNT = 0.75
#: A word speaks clearly for the toxic model beyond this log-likelihood ratio, and at most this far beyond.
CLEAR, MOST = 3.0, 3.0
#: Letters of a word that are looked at, and words whose ratios a worker keeps.
LETTERS, KNOWN_WORDS = 10, 400_000

#: Runs of letters of any script: no ASCII or Latin-1 signs and digits, general or CJK punctuation.
_WORD = re.compile("[^\x00-\x40\x5b-\x60\x7b-\xa9\xab-\xb4\xb6-\xb9\xbb-\xbf\u2000-\u206f\u3000-\u303f\uff00-\uff20]+")
#: Thai to Burmese, Khmer, and Chinese and Japanese characters, which are written without spaces.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")


def words(text: str) -> list[str]:
    """The words of a text in lower case; three letters from each place on where a script has no spaces."""
    found = _WORD.findall(text.lower())
    if _UNSPACED.search(text):
        found = [p for w in found for p in ([w[i : i + 3] for i in range(len(w))] if _UNSPACED.search(w) else [w])]
    return found


def _spelled(found: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each word with an end mark, zeros after it, and a hash of each beginning, the empty one first."""
    rows = "".join([(w[:LETTERS] + "\x01").ljust(LETTERS + 1, "\0") for w in found])
    codes = np.frombuffer(rows.encode("utf-32-le"), "<u4").reshape(-1, LETTERS + 1).astype(np.uint64)
    keys = np.zeros((len(codes), LETTERS + 2), np.uint64)
    for i in range(LETTERS + 1):
        keys[:, i + 1] = _chained(keys[:, i], codes[:, i])
    return codes, keys


def _chained(key: np.ndarray, code: np.ndarray) -> np.ndarray:
    mixed = (key ^ code + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(29)


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, and the place of each row among them; values are added up by place."""
    distinct, place = np.unique(keys, return_inverse=True)
    return np.bincount(place, values, minlength=len(distinct)), place


class WordRatios:
    """``log p(word | toxic) - log p(word | ordinary)``, from each class's counts of words."""

    def __init__(self, found: list[str], counts: np.ndarray):
        """``counts`` has a row for the ordinary and one for the toxic class."""
        codes, keys = _spelled(found)
        used = codes > 0
        self.keys, first, place = np.unique(keys[:, 1:][used], return_index=True, return_inverse=True)
        times = used.sum(1)
        n = [np.bincount(place, np.repeat(c, times), minlength=len(self.keys)) for c in counts]
        word, at = (x[first] for x in np.nonzero(used))
        context, letter = keys[word, at], codes[word, at]
        two = (np.where(at >= i, codes[word, at - i], 0) for i in (2, 1))  # the two letters before
        short = reduce(_chained, two, np.zeros(len(letter), np.uint64))
        del codes, keys, used, place, first, word, at  # these are the largest tables here
        # Continuation counts: the distinct beginnings that end in the same three letters, whatever the class.
        three = _chained(short, letter)
        by_three, at = _sums(three, np.ones(len(three)))
        once = np.unique(three, return_index=True)[1]
        total, at_short = _sums(short, np.ones(len(short)))
        kinds = np.bincount(at_short[once], minlength=len(total))
        by_letter, at_letter = _sums(letter, np.isin(np.arange(len(letter)), once).astype(float))
        lowest = (by_letter + 0.5)[at_letter] / (len(once) + 0.5 * len(by_letter) + 1)
        shared = (np.maximum(by_three[at] - DISCOUNT, 0) + DISCOUNT * kinds[at_short] * lowest) / total[at_short]
        contexts, at = np.unique(context, return_inverse=True)
        ratio, free_ratio = np.zeros(len(self.keys)), np.zeros(len(contexts))
        for own, sign in zip(n, (-1, 1)):
            seen = np.bincount(at, own, minlength=len(contexts))
            free = np.where(seen > 0, DISCOUNT * np.bincount(at, own > 0, minlength=len(seen)) / np.maximum(seen, 1), 1.0)
            ratio += sign * np.log(np.maximum(own - DISCOUNT, 0) / np.maximum(seen[at], 1) + free[at] * shared)
            free_ratio += sign * np.log(free)
        # For each beginning its ratio, and that of a new letter after it. The empty beginning has key 0.
        self.values = np.zeros((len(self.keys), 2), np.float32)
        self.values[:, 0] = ratio
        longer = contexts > 0
        self.values[np.searchsorted(self.keys, contexts[longer]), 1] = free_ratio[longer]
        self.first = float(free_ratio[~longer].sum())
        self.known: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def learn(self, found: Iterable[str]) -> None:
        """Look up the ratios of words that are not known yet."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list(set(found).difference(self.known))
        if new and len(self.keys):
            codes, keys = _spelled(new)
            used = codes > 0
            wanted = keys[:, 1:][used]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            seen = self.keys[at] == wanted
            value = np.where(seen[:, None], self.values[at], 0)
            ratio, free = np.zeros(codes.shape), np.zeros(codes.shape)
            ratio[used], free[used] = value[:, 0], value[:, 1]
            lost = used.copy()  # the letters that are new after what comes before them
            lost[used] = ~seen
            free = np.column_stack([np.full(len(new), self.first), free[:, :-1]])
            self.known.update(zip(new, np.where(lost, free, ratio).sum(1).tolist()))
        else:
            self.known.update(dict.fromkeys(new, 0.0))

    def __call__(self, found: list[str]) -> np.ndarray:
        """The ratio of each word."""
        try:
            return np.fromiter(map(self.known.__getitem__, found), float, len(found))
        except KeyError:
            self.learn(found)
            return np.fromiter(map(self.known.__getitem__, found), float, len(found))

    def evidence(self, text: str) -> tuple[float, float]:
        """The mean ratio of a letter, and the sum of the clear words' ratios by the square root of all words."""
        found = words(text)
        if not found:
            return 0.0, 0.0
        ratios = self(found)
        clear = np.clip(ratios - CLEAR, 0, MOST).sum()
        return float(ratios.sum() / sum(map(len, found))), float(clear / np.sqrt(len(found)))


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


class ToxicityModel:
    """Word ratios and the curve that turns evidence into a score."""

    def __init__(self, ratios: WordRatios, weights: np.ndarray):
        self.ratios, self.weights = ratios, weights

    def score(self, text: str) -> float:
        x = np.array([*self.ratios.evidence(text), 1.0]) @ self.weights
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))

    def column(self, text: Column) -> Column:
        """The score of a text column, 0 to 1; a null text reads as empty."""
        model = self

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                yield pd.Series([model.score(t) for t in batch], dtype="float64")

        return score(F.coalesce(text, F.lit("")))


def train(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Fit the model on documents with a ``toxic`` label of 0 or 1 in ``labels``.

    Needs ``doc_id, text`` and ``doc_id, toxic``. Rows without an id or a label are left
    out. Without labelled texts of both classes every text scores below 0.5. The driver holds
    the distinct words of the texts that the model learns from.
    """
    known = labels.select(F.col("doc_id").alias("_lg_id"), F.col("toxic").cast("int").alias("_lg_toxic"))
    known = known.filter(F.col("_lg_id").isNotNull() & F.col("_lg_toxic").isin(0, 1)).dropDuplicates(["_lg_id"])
    chosen = [known.filter(F.col("_lg_toxic") == c).orderBy(F.xxhash64("_lg_id"), "_lg_id").limit(texts_per_class) for c in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # at most 2 * texts_per_class ids and labels
    learn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, F.col("doc_id") == F.col("_lg_id"))
    learn = learn.select("text", "_lg_toxic", (F.pmod(F.xxhash64("_lg_id"), F.lit(5)) == 0).alias("_lg_fit"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["_lg_toxic"]):
                counts[toxic].update({w[:LETTERS] for w in words(text)})  # a text that repeats itself counts once
            rows = [(w, int(toxic), n) for toxic in (0, 1) for w, n in counts[toxic].items()]
            yield pd.DataFrame(rows, columns=["word", "toxic", "n"])

    counted = learn.filter("not _lg_fit").mapInPandas(count, "word string, toxic int, n long")
    share = [F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(name) for c, name in enumerate(("ordinary", "toxic_n"))]
    table = counted.groupBy("word").agg(*share).toPandas()
    counts = table[["ordinary", "toxic_n"]].to_numpy(float).T
    ratios = WordRatios(table.pop("word").tolist(), counts)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([ratios.evidence(t) for t in batch["text"]]).reshape(-1, 2)
            yield pd.DataFrame({"toxic": batch["_lg_toxic"], "all": found[:, 0], "clear": found[:, 1]})

    fit = learn.filter("_lg_fit").mapInPandas(judge, "toxic int, all double, clear double").toPandas()
    if not counts.any(1).all() or fit["toxic"].nunique() < 2:
        return ToxicityModel(WordRatios([], np.zeros((2, 0))), np.array([0.0, 0.0, -10.0]))
    weights = _fit_logistic(fit[["all", "clear"]].to_numpy(), fit["toxic"].to_numpy())
    # Where labels exceed the bound, the chosen texts have other shares of both classes than all labelled ones.
    labelled = {r["_lg_toxic"]: r["count"] for r in known.groupBy("_lg_toxic").count().collect()}
    odds = [labelled[c] / min(labelled[c], texts_per_class) for c in (0, 1)]
    weights[-1] += np.log(odds[1] / odds[0])
    return ToxicityModel(ratios, weights)


def toxicity(docs: DataFrame, labels: DataFrame, held_out_share: int = 5) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    Documents whose crc32 of the id is divisible by ``held_out_share`` are held out: their
    labels are not used. ``predicted`` is 1 from a score of 0.5 on.
    """
    held_out = crc_bucket("doc_id", held_out_share) == 0
    model = train(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
