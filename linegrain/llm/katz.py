"""Score texts with a Katz backoff bigram model that is trained on the corpus itself.

The n-gram tables are as large as the corpus, so they stay partitioned by key. Documents
are gathered into chunks of word numbers, and a chunk asks the tables about each of its
distinct n-grams once. A question carries the chunk's own counts, which is how the tables
fill: the task that holds a range of keys adds up all chunks' counts and answers each of
them. So a word of every document costs a table no more than one number for each chunk.

Probabilities follow Katz. Counts up to five are discounted by Good-Turing. A pair seen in
training takes its discounted share after its first word; any other pair backs off to the
second word's own probability, times a weight that makes the probabilities after each word
add up to one exactly. All words that training lacks form
one unknown word, which has the mass that discounting sets free.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegrain.llm.rows import crc_bucket, pack, saved, stored, unpack
from linegrain.session import new_run_dir

#: Tokens in a chunk, and n-grams in a range of a table: both bound what a task holds.
TOKENS_PER_CHUNK = 2_000_000
KEYS_PER_RANGE = 4_000_000
#: Counts above this are reliable and not discounted by Good-Turing.
RELIABLE = 5

_END = b"\n"  # no word contains white space
_CHUNK = "chunk string, ids array<long>, sizes array<int>, held_out array<boolean>, n_tokens long, n_words long, words binary, tokens binary"
_QUESTION = "chunk string, kind int, part int, n int, keys binary, data binary"
_ANSWER = "chunk string, kind int, part int, n int, data binary"


def _chunks(docs: DataFrame, held_out: Column) -> DataFrame:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh64_intdigest

        name = f"{TaskContext.get().partitionId()}-"
        ids, held, parts = [], [], []
        number: dict[bytes, int] = defaultdict(count().__next__)

        def flush(n: int) -> pd.DataFrame:
            hashes = np.fromiter((xxh64_intdigest(w) for w in number), np.uint64, len(number))
            words, place = np.unique(hashes, return_inverse=True)
            tokens = place[np.concatenate(parts)].astype(np.uint32)
            row = [f"{name}{n}", ids, [len(p) for p in parts], held, len(tokens), len(words), pack(np.diff(words, prepend=np.uint64(0))), pack(tokens)]
            return pd.DataFrame([row], columns=[c.split()[0] for c in _CHUNK.split(", ")])

        made = size = 0
        for batch in batches:
            for doc, out, text in zip(batch["id"], batch["held_out"], batch["text"]):
                found = text.encode().lower().split()
                found.append(_END)
                ids.append(None if pd.isna(doc) else int(doc))
                held.append(bool(out))
                parts.append(np.fromiter(map(number.__getitem__, found), np.int64, len(found)))
                size += len(found)
                if size >= TOKENS_PER_CHUNK:
                    yield flush(made)
                    made, size = made + 1, 0
                    ids, held, parts = [], [], []
                    number = defaultdict(count().__next__)
        if parts:
            yield flush(made)

    rows = docs.select(F.col("doc_id").cast("long").alias("id"), held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(encode, _CHUNK)


class _Chunk:
    """A chunk's tokens, their pairs, and the distinct keys that it asks about."""

    def __init__(self, row):
        self.sizes = np.asarray(row.sizes)
        self.held = np.repeat(np.asarray(row.held_out, bool), self.sizes)
        self.words = np.cumsum(unpack(row.words, "u8", row.n_words), dtype=np.uint64)
        self.tokens = unpack(row.tokens, "u4", row.n_tokens).astype(np.int64)
        ends = np.cumsum(self.sizes)
        self.starts = ends - self.sizes
        self.end = int(self.tokens[-1])  # the number of the end token, which also comes before a text
        self.before = np.roll(self.tokens, 1)
        self.before[self.starts] = self.end
        mixed = (self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.words[self.tokens]) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        self.pairs, self.first, self.pair = np.unique(mixed * np.uint64(0xD6E8FEB86659FD93), return_index=True, return_inverse=True)

    def questions(self, kind: int, keys: np.ndarray, data: np.ndarray, ranges: int, chunk: str) -> Iterator[tuple]:
        """``data`` of each of the sorted ``keys``, cut where ranges of keys end."""
        shift = np.uint64(64 - max(1, ranges.bit_length() - 1))
        part = (keys >> shift).astype(np.int64) if ranges > 1 else np.zeros(len(keys), np.int64)
        for cut in np.split(np.arange(len(keys)), np.nonzero(np.diff(part))[0] + 1):
            if len(cut):
                own = keys[cut]
                yield chunk, kind, int(part[cut[0]]), len(cut), pack(np.diff(own, prepend=np.uint64(0))), pack(data[cut])


def _table(values: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(values, columns=[c.split()[0] for c in schema.split(", ")])


def _ask(questions: DataFrame, dtype: str, answer: Callable[[np.ndarray, np.ndarray], np.ndarray], stats: bool = False) -> DataFrame:
    """Answers to all chunks' questions: one task for each range of keys and kind.

    ``answer`` gets the row of each question in the table of distinct keys, and the data;
    it returns one number for each question. With ``stats`` a row without a chunk adds
    the numbers of keys by count.
    """

    def reply(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.cumsum(unpack(k, "u8", n), dtype=np.uint64) for k, n in zip(rows["keys"], rows["n"])])
        data = np.concatenate([unpack(d, dtype, n) for d, n in zip(rows["data"], rows["n"])])
        distinct, place = np.unique(keys, return_inverse=True)
        found = answer(place, data)
        ends = np.cumsum(rows["n"].to_numpy())
        out = [(c, *key, int(b - a), pack(found[a:b])) for c, a, b in zip(rows["chunk"], ends - rows["n"].to_numpy(), ends)]
        if stats:
            total = np.bincount(place, data, minlength=len(distinct)).astype(np.int64)
            by_count = np.bincount(np.minimum(total, RELIABLE + 2), minlength=RELIABLE + 3)
            by_count[0] = total.sum()
            out.append((None, *key, len(by_count), pack(by_count)))
        return _table(out, _ANSWER)

    return questions.groupBy("kind", "part").applyInPandas(reply, _ANSWER)


def _totals(place: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Twice the key's total count, plus one for the first chunk that asks."""
    total = np.bincount(place, data).astype(np.int64)
    first = np.zeros(len(place), np.int64)
    first[np.unique(place, return_index=True)[1]] = 1
    return 2 * total[place] + first


def _weights(place: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The backoff weight after a word, from the sums over the pairs it starts."""
    kept = np.bincount(place, data["kept"])
    known = np.bincount(place, data["known"])
    return np.where(known > 0, (1 - kept) / np.maximum(1 - known, 1e-300), 1.0)[place]


_SUMS = np.dtype([("kept", "f8"), ("known", "f8")])


class GoodTuring:
    """Discounts for counts 1 to 5, from the numbers of n-grams with each count.

    Larger counts lose ``reliable_loss``.
    """

    def __init__(self, by_count: np.ndarray, reliable_loss: float = 0.0):
        self.reliable_loss = reliable_loss
        n = by_count.astype(float)
        self.discount = np.ones(RELIABLE + 1)
        rest = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
        for r in range(1, RELIABLE + 1):
            turing = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
            d = (turing - rest) / (1 - rest) if rest < 1 else 0.0
            # Counts of small corpora are too uneven for the formula.
            self.discount[r] = d if 0 < d < 1 else (r - 0.5) / r
        self.free = float(sum(n[r] * r * (1 - self.discount[r]) for r in range(1, RELIABLE + 1)))

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return np.where(counts > RELIABLE, counts - self.reliable_loss, counts * self.discount[np.minimum(counts, RELIABLE)])


class KatzModel:
    """What does not depend on a single n-gram: discounts, and numbers of tokens and words."""

    def __init__(self, words: np.ndarray, pairs: np.ndarray):
        self.n_tokens, self.n_words = int(words[0]), int(words[1:].sum())
        # A word whose pairs are all frequent must leave some mass for other words after it.
        self.words, self.pairs = GoodTuring(words), GoodTuring(pairs, reliable_loss=0.5)

    def word(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts; a count of zero is the unknown word."""
        if not self.n_tokens:
            return np.ones(len(counts))
        free = self.words.free or 0.5  # no rare word to learn from: the unknown one gets half a count
        return np.where(counts > 0, self.words(counts), free) / (self.n_tokens + free - self.words.free)

    def kept(self, pairs: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Discounted share of a pair after its first word; zero for pairs that training lacks."""
        return np.where(pairs > 0, self.pairs(pairs) / np.maximum(before, 1), 0.0)


def _answers(found, kind: int, dtype: str) -> np.ndarray:
    parts = sorted((x["part"], x["n"], x["data"]) for x in found if x["kind"] == kind)
    return np.concatenate([unpack(d, dtype, n) for _, n, d in parts]) if parts else np.zeros(0, dtype)


def _map_chunks(chunks: DataFrame, function: Callable[[object], pd.DataFrame], schema: str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield function(row)

    return chunks.mapInPandas(run, schema)


@contextmanager
def _bucketed(chunks: DataFrame, buckets: int) -> Iterator[DataFrame]:
    """``chunks`` as a table bucketed by chunk: joins with answers then move the answers alone."""
    spark = chunks.sparkSession
    path = new_run_dir(spark, "chunks")
    name = f"linegrain_chunks_{path.rpartition('/')[2]}"
    chunks.write.option("path", path).bucketBy(buckets, "chunk").saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"drop table {name}")
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def score_texts(docs: DataFrame, held_out: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from documents that are not ``held_out`` (by default those whose crc32
    of the id leaves 2 when divided by 7). Tokens are words at ASCII white space with ASCII
    letters lower-cased, then one end of text. ``score`` is the model's log10 probability
    of the text, ``base_score`` that of add-one smoothed single words; ``n_known`` counts
    tokens seen in training. Null texts are empty. If no document is left to learn from,
    every word is unknown with probability one.
    """
    held_out = crc_bucket("doc_id", 7) == 2 if held_out is None else held_out
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with _bucketed(_chunks(docs, held_out), buckets) as chunks:
        tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
        ranges = 1 << max(0, int(tokens // KEYS_PER_RANGE).bit_length())

        def count_all(row) -> pd.DataFrame:
            c = _Chunk(row)
            learn = ~c.held
            words = np.bincount(c.tokens[learn], minlength=len(c.words)).astype("<i4")
            pairs = np.bincount(c.pair[learn], minlength=len(c.pairs)).astype("<i4")
            asked = [*c.questions(1, c.words, words, ranges, row.chunk), *c.questions(2, c.pairs, pairs, ranges, row.chunk)]
            return _table(asked, _QUESTION)

        with stored(_ask(_map_chunks(chunks, count_all, _QUESTION), "<i4", _totals, stats=True)) as counts:
            sums = np.zeros((3, RELIABLE + 3), np.int64)
            for row in counts.filter("chunk is null").toLocalIterator():
                sums[row.kind] += unpack(row.data, "i8", row.n)
            model = KatzModel(sums[1], sums[2])

            def with_answers(*answers: DataFrame) -> DataFrame:
                known = counts.filter("chunk is not null")
                for more in answers:
                    known = known.union(more)
                lists = known.groupBy("chunk").agg(F.collect_list(F.struct("kind", "part", "n", "data")).alias("found"))
                return chunks.join(lists, "chunk")

            def sum_pairs(row) -> pd.DataFrame:
                c = _Chunk(row)
                words, pairs = _answers(row.found, 1, "i8") >> 1, _answers(row.found, 2, "i8")
                before = c.before[c.first]
                mine = (pairs & 1 == 1) & (pairs > 1)
                data = np.zeros(len(c.words), _SUMS)
                kept = model.kept(pairs[mine] >> 1, words[before[mine]])
                data["kept"] = np.bincount(before[mine], kept, minlength=len(data))
                data["known"] = np.bincount(before[mine], model.word(words[c.tokens[c.first[mine]]]), minlength=len(data))
                ask = words > 0
                return _table([*c.questions(3, c.words[ask], data[ask], ranges, row.chunk)], _QUESTION)

            weights = _ask(_map_chunks(with_answers(), sum_pairs, _QUESTION), _SUMS, _weights)

            def score(row) -> pd.DataFrame:
                c = _Chunk(row)
                words, pairs = _answers(row.found, 1, "i8") >> 1, _answers(row.found, 2, "i8") >> 1
                weight = np.ones(len(words))
                weight[words > 0] = _answers(row.found, 3, "f8")
                seen, pair = words[c.tokens], pairs[c.pair]
                kept = model.kept(pair, words[c.before])
                backoff = weight[c.before] * model.word(words)[c.tokens]
                total = lambda x: np.add.reduceat(x, c.starts)
                return pd.DataFrame(
                    {
                        "doc_id": pd.array([None if i is None or pd.isna(i) else int(i) for i in row.ids], "Int64"),
                        "held_out": np.asarray(row.held_out, bool),
                        "n_tokens": c.sizes,
                        "n_known": total((seen > 0).astype(np.int64)),
                        "train_tokens": model.n_tokens,
                        "base_score": total(np.log10((seen + 1) / (model.n_tokens + model.n_words + 1))),
                        "score": total(np.log10(np.where(pair > 0, kept, backoff))),
                    }
                )

            schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
            return saved(_map_chunks(with_answers(weights), score, schema))
