"""Remove boilerplate lines: templates that recur across documents.

Lines are parsed with a log-template tree of fixed depth. Words with digits are variable
fields. The first level of the tree is a line's number of words, the next ones its first
words. Lines in a leaf that are equal so far have one template; lines that agree on most of
their words have one too, and the places where they differ are variable fields as well.

Copies of a document repeat all of its lines, but that does not make them boilerplate. So
each template keeps a few witnesses: fingerprints of documents that have it, no two of them
near copies of each other. Tasks collect witnesses for their own lines and merge them, so a
line that a third of all documents share is a few numbers from each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegrain.llm.rows import KEY, may_hold, member_filter, saved, with_key

#: Documents that are no near copies of each other and make a template boilerplate.
MIN_CONTEXTS = 3
#: Near copies' fingerprints differ in at most this many of 64 bits.
COPY_BITS = 8
#: First words of a line that lead to its leaf.
LEADING_WORDS = 3
#: Share of its words in which a line must agree with its template.
SIMILARITY = 0.8
#: Bytes of text that are parsed at once, and lines whose witnesses a task merges at once.
CHUNK, LINES = 1 << 18, 1 << 20

_BASE = 0x9E3779B97F4A7C15
_VARIABLE = np.uint64(0xD6E8FEB86659FD93)
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of ``x``."""
    x = (x ^ x >> np.uint64(32)) * _FACTORS[0]
    x = (x ^ x >> np.uint64(29)) * _FACTORS[1]
    return x ^ x >> np.uint64(32)


def _combined(*parts: np.ndarray) -> np.ndarray:
    return _mixed(sum((p * f for p, f in zip(parts, _FACTORS)), np.uint64(0)))


@lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base of word hashes and of its inverse."""
    return tuple(np.cumprod(np.full(1 << bits, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


class Chunk:
    """The lines of some text parts, each with its words as hashes.

    A part is a document or, if that is long, a run of its lines. ``part``, ``at``, ``leaf`` and
    ``template`` have a value for each line that is not blank: its part, its number there, and
    hashes of its place in the tree and of its words. ``first`` is its first word in ``words``,
    ``count`` the number of its words.
    """

    def __init__(self, parts: list[bytes]):
        text = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
        power, inverse = _powers(len(text).bit_length())
        ink = np.concatenate([[False], text > 32, [False]])
        edges = np.flatnonzero(ink[1:] != ink[:-1])
        start, end = edges[::2], edges[1::2]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * power[: len(text)])])
        digits = np.concatenate([[0], np.cumsum((text >= 48) & (text <= 57), dtype=np.int32)])
        plain = _mixed((total[end] - total[start]) * inverse[start])
        self.words = np.where(digits[end] > digits[start], _VARIABLE, plain)
        newline = np.flatnonzero(text == 10)
        line = np.searchsorted(newline, start)
        self.first = np.flatnonzero(np.diff(line, prepend=-1))
        self.count = np.diff(self.first, append=len(line))
        begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
        word_part = np.searchsorted(begins, start, "right") - 1
        self.part = word_part[self.first]
        self.at = line[self.first] - np.searchsorted(newline, begins)[self.part]
        self.leaf = np.zeros(0, np.uint64)
        self.template = np.zeros(0, np.uint64)
        if len(line):
            leading = [np.where(self.count > i, self.words[np.minimum(self.first + i, len(line) - 1)], 0) for i in range(LEADING_WORDS)]
            self.leaf = _combined(self.count.astype(np.uint64), *leading)
            place = (np.arange(len(line)) - np.repeat(self.first, self.count)).astype(np.uint64)
            self.template = _combined(np.add.reduceat(_combined(self.words, place), self.first), self.leaf)
        self.ones, self.shingles = self._bits(plain, word_part, len(parts))

    def _bits(self, words: np.ndarray, part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """For each part, how often each of 64 bits is set in the hashes of its three-word shingles, and their number."""
        ones, n = np.zeros((parts, 64), np.int64), np.zeros(parts, np.int64)
        whole = part[2:] == part[:-2]
        hashes, owner = _combined(words[:-2], words[1:-1], words[2:])[whole], part[2:][whole]
        short = np.bincount(part, minlength=parts) < 3  # one or two words stand for themselves
        alone = short[part]
        hashes, owner = np.concatenate([hashes, words[alone]]), np.concatenate([owner, part[alone]])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
        if len(owner):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            n[owner[first]] = np.diff(first, append=len(owner))
            for a, b in zip(first.tolist(), [*first[1:].tolist(), len(owner)]):
                bits = np.unpackbits(hashes[a:b].view(np.uint8).reshape(-1, 8), axis=1)
                ones[owner[a]] = np.add.reduce(bits, axis=0, dtype=np.uint32)
        return ones, n

    def line_words(self, i: int) -> np.ndarray:
        return self.words[self.first[i] : self.first[i] + self.count[i]]


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text in runs of whole lines; joined by newlines they are the text."""
    at = 0
    while len(text) - at > CHUNK and (cut := text.find(b"\n", at + CHUNK)) >= 0:
        yield text[at:cut]
        at = cut + 1
    yield text[at:]


def chunks(texts: Iterator[bytes]) -> Iterator[tuple[Chunk, list[tuple[int, int]]]]:
    """The texts parsed in chunks of a bounded size, each with the text and the first line number of its parts."""
    held, places, size = [], [], 0
    for doc, text in enumerate(texts):
        line = 0
        for part in _parts(text):
            held.append(part)
            places.append((doc, line))
            line += part.count(b"\n") + 1
            size += len(part)
            if size >= CHUNK:
                yield Chunk(held), places
                held, places, size = [], [], 0
    if held:
        yield Chunk(held), places


def _encoded(column: pa.Array) -> Iterator[bytes]:
    return (text.as_py().encode() for text in column)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _parsed(docs: DataFrame) -> DataFrame:
    """``(key), fp, lines`` of each document: its fingerprint, and number, leaf and template of its lines."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            ones, shingles, found = np.zeros((n, 64), np.int64), np.zeros(n, np.int64), []
            for chunk, places in chunks(_encoded(batch.column("text"))):
                doc, line = np.array(places).T
                np.add.at(ones, doc, chunk.ones)
                np.add.at(shingles, doc, chunk.shingles)
                found.append((doc[chunk.part], line[chunk.part] + chunk.at, chunk.leaf, chunk.template))
            doc, at, leaf, template = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
            fp = np.packbits(2 * ones > shingles[:, None], axis=1).view(np.int64).ravel()
            offsets = pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (at.astype(np.int32), _signed(leaf), _signed(template))]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in KEY), pa.array(fp), *lists], names=[*KEY, "fp", "at", "leaf", "template"])

    schema = f"{KEY[0]} long, {KEY[1]} int, fp long, at array<int>, leaf array<long>, template array<long>"
    return docs.select(*KEY, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(parse, schema)


def _merged(fps: np.ndarray, most: int) -> list[int]:
    """At most ``most`` of the fingerprints, no two of them of near copies."""
    found: list[int] = []
    for fp in np.unique(fps).tolist():
        if all(((fp ^ other) & (1 << 64) - 1).bit_count() > COPY_BITS for other in found):
            found.append(fp)
            if len(found) == most:
                break
    return found


def _witnesses(rows: DataFrame, by: str, min_contexts: int) -> DataFrame:
    """``by, leaf, fps``: for each value of ``by`` its witnesses, ``min_contexts`` if it has as many.

    ``rows`` have lists of the same length in ``by`` and ``leaf``, and the fingerprints ``fps`` of
    what has those values.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def summary() -> pa.RecordBatch:
            value, leaf, fp = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(value, kind="stable")
            value, leaf, fp = value[order], leaf[order], fp[order]
            first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
            count = np.diff(first, append=len(value))
            lists = fp[first].reshape(-1, 1).tolist()
            for i in np.flatnonzero(count > 1).tolist():
                lists[i] = _merged(fp[first[i] : first[i] + count[i]], min_contexts)
            arrays = [pa.array(value[first]), pa.array(leaf[first]), pa.array(lists, pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(arrays, names=[by, "leaf", "fps"])

        for batch in batches:
            values, leaves, fps = (batch.column(c) for c in (by, "leaf", "fps"))
            n, m = values.value_lengths().to_numpy(), fps.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(n)), n)  # each value meets each of its row's fingerprints
            each = m[row]
            start = np.cumsum(m) - m
            at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(start[row], each)
            held.append((np.repeat(values.flatten().to_numpy(), each), np.repeat(leaves.flatten().to_numpy(), each), fps.flatten().to_numpy()[at]))
            size += len(at)
            if size >= LINES:
                yield summary()
                held, size = [], 0
        if size:
            yield summary()

    partial = rows.select(by, "leaf", "fps").mapInArrow(merge, f"{by} long, leaf long, fps array<long>")
    return partial.groupBy(by).agg(F.min("leaf").alias("leaf"), F.flatten(F.collect_list("fps")).alias("fps"))


def _recurs(fps: Column, min_contexts: int) -> Column:
    """Whether enough of the fingerprints are of documents that are no near copies of each other."""
    far = lambda found, fp: F.forall(found, lambda other: F.bit_count(fp.bitwiseXOR(other)) > COPY_BITS)
    add = lambda found, fp: F.when((F.size(found) < min_contexts) & far(found, fp), F.array_append(found, fp)).otherwise(found)
    enough = F.size(F.aggregate(F.array_sort(fps), F.array().cast("array<long>"), add)) >= min_contexts
    return F.when(F.size(fps) >= min_contexts, enough).otherwise(False)


def _words_of(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``template, words, blocks`` of the given templates that have room for further variable fields.

    Blocks are hashes of the parts of a line after its leading words. There is one part more
    than words in which a line may differ from its template, so each line of a template has
    a part in common with it.
    """
    known = member_filter(templates, "template")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            found: dict[int, tuple[list, list]] = {}
            for chunk, _ in chunks(_encoded(batch.column("text"))):
                template = _signed(chunk.template)
                count = (chunk.count * (1 - SIMILARITY) + 1e-9).astype(np.int64) + 1
                for i in np.flatnonzero(may_hold(known, template) & (count > 1)).tolist():
                    if int(template[i]) in found:
                        continue
                    words = chunk.line_words(i)
                    rest = words[LEADING_WORDS:]
                    cuts = [len(rest) * j // int(count[i]) for j in range(int(count[i]) + 1)]
                    parts = [xxh64_intdigest(rest[a:b].tobytes(), int(chunk.leaf[i]) + j & (1 << 64) - 1) for j, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                    found[int(template[i])] = _signed(words).tolist(), _signed(np.array(parts, np.uint64)).tolist()
            lists = pa.list_(pa.int64())
            columns = [pa.array(found, pa.int64()), *(pa.array([v[j] for v in found.values()], lists) for j in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["template", "words", "blocks"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(find, "template long, words array<long>, blocks array<long>").dropDuplicates(["template"])


def _general(docs: DataFrame, templates: DataFrame, min_contexts: int) -> DataFrame:
    """The templates that recur once they are allowed further variable fields.

    ``templates`` (``template, leaf, fps``) do not recur by themselves.
    """
    size = F.size("fps")
    busy = templates.groupBy("leaf").agg(F.sum(size).alias("n"), F.count("*").alias("m")).filter((F.col("n") >= min_contexts) & (F.col("m") > 1))
    wanted = saved(templates.join(busy.select("leaf"), "leaf"))
    lines = saved(_words_of(docs, wanted).join(wanted, "template"))
    near = lines.select("template", size.alias("n"), F.explode("blocks").alias("block"))
    shared = near.groupBy("block").agg(F.min("template").alias("first"), F.sum("n").alias("n"), F.count("*").alias("m"))
    shared = shared.filter((F.col("n") >= min_contexts) & (F.col("m") > 1)).select("block", "first")
    pairs = near.join(shared, "block").select("template", "first").distinct()
    pairs = pairs.join(lines.select("template", "words", "fps"), "template")
    pairs = pairs.join(lines.select(F.col("template").alias("first"), F.col("words").alias("general")), "first")
    agree = F.size(F.filter(F.zip_with("words", "general", lambda a, b: a == b), lambda same: same))
    alike = saved(pairs.filter(agree >= F.size("general") * F.lit(SIMILARITY)).select("template", "first", "fps"))
    one = alike.select(F.array("first").alias("first"), F.array("first").alias("leaf"), "fps")
    recurring = _witnesses(one, "first", min_contexts).filter(_recurs(F.col("fps"), min_contexts))
    return alike.join(recurring.select("first"), "first").select("template")


def boilerplate_lines(docs: DataFrame, min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """``(key), removed``: the 0-based numbers of the boilerplate lines of each document with such lines."""
    parsed = saved(_parsed(docs))
    found = _witnesses(parsed.withColumn("fps", F.array("fp")), "template", min_contexts)
    found = saved(found.withColumn("recurs", _recurs(F.col("fps"), min_contexts)))
    general = _general(docs, found.filter("not recurs").drop("recurs"), min_contexts)
    gone = saved(found.filter("recurs").select("template").union(general).distinct())
    known = member_filter(gone, "template")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            template = batch.column("template")
            row = np.repeat(np.arange(batch.num_rows), template.value_lengths().to_numpy())
            template, at = template.flatten().to_numpy(), batch.column("at").flatten()
            keep = np.flatnonzero(may_hold(known, template))
            keys = [batch.column(k).take(pa.array(row[keep])) for k in KEY]
            yield pa.RecordBatch.from_arrays([*keys, at.take(pa.array(keep)), pa.array(template[keep])], names=[*KEY, "at", "template"])

    lines = parsed.select(*KEY, "at", "template").mapInArrow(select, f"{KEY[0]} long, {KEY[1]} int, at int, template long")
    return lines.join(gone, "template").groupBy(*KEY).agg(F.collect_set("at").alias("removed"))


def drop_boilerplate(docs: DataFrame, min_contexts: int = MIN_CONTEXTS, count_as: str | None = "n_removed") -> DataFrame:
    """``docs`` without boilerplate lines, and the number of lines removed from each document.

    All rows and other columns stay, and a null text stays null. The number is in the column
    ``count_as``, which replaces a column of that name; None leaves it out. Rows that repeat
    both id and text are treated alike. An empty table stays empty.
    """
    keyed = with_key(docs)
    removed = boilerplate_lines(keyed, min_contexts).withColumnRenamed("removed", "_lg_removed")
    found = keyed.join(removed, KEY, "left")
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lg_removed"))
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    found = found.withColumn("text", F.when(F.col("_lg_removed").isNull(), F.col("text")).otherwise(text))
    if count_as is None:
        return found.select(docs.columns)
    count = F.when(F.col("_lg_removed").isNull(), 0).otherwise(F.size("_lg_removed"))
    return found.select(*(c for c in docs.columns if c != count_as), count.alias(count_as))
