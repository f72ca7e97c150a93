"""Corpus operators against plain versions of the same rules, on small made-up tables."""

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linegrain.llm import contamination, html, katz, lines, packing, passages, pseudonyms, simhash, tokens, topk, toxicity
from linegrain.llm.rows import may_hold, member_filter, pack, unpack
from linegrain.operators.components import connected_components

DOCS = "doc_id long, text string"


def corpus(seed, n=60, copies=25, words=400):
    """Random texts, some of which repeat parts of others with small changes."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "é"]) for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rng.randint(0, words))) for _ in range(n)]
    for _ in range(copies):
        source = rng.choice(texts).split(" ")
        a = rng.randrange(len(source))
        part = source[a : a + rng.randint(1, 300)]
        if rng.random() < 0.5:
            part[rng.randrange(len(part))] = word()
        texts.append(" ".join([word() for _ in range(rng.randint(0, 30))] + part))
    return list(enumerate(texts))


# Repeated passages


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_passages_equal_a_scan_of_all_substrings(spark, keep_first):
    docs, size = corpus(1), 120
    data = {i: t.encode() for i, t in docs}
    uses = Counter(t[j : j + size] for t in data.values() for j in range(len(t) - size + 1))
    found = passages.drop_repeated_passages(spark.createDataFrame(docs, DOCS).repartition(5), size, keep_first)
    kept, seen, removed = {r.doc_id: bytes(r.kept) for r in found.collect()}, set(), 0
    for i, t in data.items():
        gone = np.zeros(len(t), bool)
        for j in range(len(t) - size + 1):
            own = t[j : j + size]
            gone[j : j + size] |= own in seen if keep_first else uses[own] > 1
            seen.add(own)
        removed += gone.sum()
        assert kept[i] == bytes(np.frombuffer(t, np.uint8)[~gone])
    assert removed > 1000


def test_segments_cover_every_window_once(monkeypatch):
    text = dict(corpus(2, 1, 0, 2000))[0] * 2
    whole = sum(int(p[1].sum()) for p in passages.anchors(text, 100))
    monkeypatch.setattr(passages, "SEGMENT", 333)
    assert sum(int(p[1].sum()) for p in passages.anchors(text, 100)) == whole == len(text.encode()) - 99


# Top-k search


def test_top_k_with_ties_nulls_and_repeated_ids(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.choice([-0.5, 0.25, 0.5]) for _ in range(4)]) for i in range(300)]
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (None, [1.0] * 4)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    found = {}
    for r in topk.top_k(df, F.col("vec_id") % 50 == 0, k=7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors}
    for q in range(0, 300, 50):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:7]
        assert sorted(found[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    few = df.filter("vec_id < 3")
    assert topk.top_k(few, F.col("vec_id") == 0).count() == 2
    assert topk.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0


# Toxicity


def test_toxicity_learns_words_and_their_forms(spark, odd_docs, no_docs):
    rng, rows, labels = random.Random(4), [], []
    for i in range(1500):
        text = [rng.choice(["ka", "lo", "mi", "ren"]) + rng.choice(["tu", "sa", "no"]) for _ in range(rng.randint(20, 60))]
        if toxic := i % 5 == 0:  # a made-up insult with endings that training may never have seen
            text[rng.randrange(len(text))] = "zwurg" + rng.choice("aeiou") + rng.choice("klmnprst")
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    truth = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.toxicity(spark.createDataFrame(rows, DOCS), truth).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    held = [r for r in scored if r.held_out]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held) >= 0.97 * len(held)
    for docs in (odd_docs, no_docs):
        found = toxicity.toxicity(docs, truth).collect()
        assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)


# Pseudonyms


@pytest.mark.parametrize("size", [1, 2, 10, 97, 4096])
def test_permutation_is_one_to_one(size):
    new = [pseudonyms.permute(v, size, b"key", "test") for v in range(size)]
    assert sorted(new) == list(range(size))
    assert [pseudonyms.permute(v, size, b"key", "test", undo=True) for v in new] == list(range(size))


# All of these are made up for the test.
PERSONAL = {
    "jane.doe7@mail.example.com": True,
    "+1 (212) 555-0147": True,
    "4111 1111 1111 1111": True,
    "4111 1111 1111 1112": False,
    "8.8.4.4": True,
    "999.1.1.1": False,
    "2024-02-29": True,
    "2023-02-29": False,
    "31.12.1999": True,
    "DE89 3704 0044 0532 0130 00": True,
    "078-05-1120": True,
    "+49 30 1234567": True,
    "version 3.14 of 2024": False,
}


def test_pseudonyms_keep_their_format_and_can_be_undone(spark, odd_docs, no_docs):
    rows = [(i, f"see {v}, again {v}.") for i, v in enumerate(PERSONAL)]
    changed = pseudonyms.pseudonymize(spark.createDataFrame(rows, DOCS), "secret")
    for r in changed.collect():
        before, valid = rows[r.doc_id][1], list(PERSONAL.values())[r.doc_id]
        assert r.n_replaced == (2 if valid else 0) and (r.text != before) == valid
        shape = lambda t: re.sub(r"[A-Za-z]", "a", re.sub(r"\d+", "0", t))
        assert shape(r.text) == shape(before)
        first, second = r.text.removeprefix("see ").removesuffix(".").split(", again ")
        assert first == second
    back = pseudonyms.pseudonymize(changed.drop("n_replaced"), "secret", undo=True)
    assert {(r.doc_id, r.text) for r in back.collect()} == set(rows)
    assert pseudonyms.pseudonymize(odd_docs, "secret").drop("n_replaced").exceptAll(odd_docs).count() == 0
    assert pseudonyms.pseudonymize(no_docs, "secret").count() == 0


# All of these are made up for the test: a text and the values in it.
BESIDE_OTHER_NUMBERS = [
    ("4111 1111 1111 1111 12/25", ["4111 1111 1111 1111"]),
    ("212-555-0147 2024", ["212-555-0147"]),
    ("25/12/1990", ["25/12/1990"]),
    ("+1 (055) 155-0147", ["(055) 155-0147"]),
    ("order 1234 4111 1111 1111 1111", ["4111 1111 1111 1111"]),
]


@pytest.mark.parametrize("text, values", BESIDE_OTHER_NUMBERS)
def test_values_beside_other_numbers_are_replaced(text, values):
    for i in range(30):
        key = b"key %d" % i
        new, count = pseudonyms.replace(text, key)
        assert count == len(values) and not any(v in new for v in values)
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", text)
        if not text.startswith("order"):
            assert pseudonyms.replace(new, key, undo=True) == (text, count)


# Language model


def test_backoff_model_equals_a_plain_one_and_is_normalised(spark, odd_docs, no_docs):
    docs = corpus(5)
    tokens = {i: [*t.encode().lower().split(), b"\n"] for i, t in docs}
    train = [w for i, w in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    one, two = Counter(w for t in train for w in t), Counter(p for t in train for p in zip([b"\n", *t], t))
    by_count = lambda c: np.array([sum(c.values()), *(sum(v == n for v in c.values()) for n in range(1, 7)), sum(v > 6 for v in c.values())])
    model = katz.KatzModel(by_count(one), by_count(two))
    word = {w: float(model.word(np.array([n]))[0]) for w, n in one.items()}
    unknown = float(model.word(np.array([0]))[0])
    assert math.isclose(sum(word.values()) + unknown, 1)
    kept = {p: float(model.kept(np.array([n]), np.array([one[p[0]]]))[0]) for p, n in two.items()}
    weight = {}
    for h in {h for h, _ in kept}:
        after = [w for x, w in kept if x == h]
        weight[h] = (1 - sum(kept[h, w] for w in after)) / (1 - sum(word[w] for w in after))
        assert math.isclose(sum(kept.get((h, w), weight[h] * p) for w, p in word.items()) + weight[h] * unknown, 1)
    total, types = sum(one.values()), len(one)
    found = katz.score_texts(spark.createDataFrame(docs, DOCS).repartition(3)).collect()
    assert len(found) == len(docs)
    for r in found:
        t = tokens[r.doc_id]
        score = sum(math.log10(kept.get(p) or weight.get(p[0], 1) * word.get(p[1], unknown)) for p in zip([b"\n", *t], t))
        assert math.isclose(r.score, score) and math.isclose(r.base_score, sum(math.log10((one[w] + 1) / (total + types + 1)) for w in t))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in one for w in t), total)
    assert all(math.isfinite(r.score) for r in katz.score_texts(odd_docs).collect())
    assert katz.score_texts(no_docs).count() == 0
    assert all(r.score == 0 for r in katz.score_texts(odd_docs, held_out=F.lit(True)).collect())


# Web pages


def test_main_text_of_pages(spark):
    page = lambda body: f"<html><head><title>T</title></head><body><nav>menu</nav>{body}<footer>end</footer></body></html>"
    box = "<div><span>Read our rules</span> <a href='/r'>here</a></div>"
    rows = [(i, f"http://one.example/{i}", page(f"{box}<div><p>Text {i} &lt;b&gt;<p>more&nbsp;\n  text<br>of it {i}</div>")) for i in range(12)]
    rows += [(50 + i, f"http://two.example/{i}", page(f"{box}<p>Same text</p>")) for i in range(12)]  # copies of one page
    rows += [(70 + i, f"http://three.example/{i}", page(f"<article>{box}<p>Shared words.</p><p>Own {i}</p></article>")) for i in range(12)]
    rows += [(90, None, None), (91, "", ""), (92, "no url", "<p>a <b>b</b>c<!-- x --><script>d</script>"), (93, "http://one.example", "a < b > <")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    found = {r.page_id: r.text for r in html.main_text(df).collect()}
    assert found[3] == "Text 3 <b> more text of it 3"
    assert found[53] == "Read our rules here Same text"
    assert found[73] == "Shared words. Own 3"
    assert (found[90], found[91], found[92]) == ("", "", "a bc") and len(found) == len(rows)


def test_layout_names_do_not_delete_the_main_text():
    side = "<div class='sidebar'>Links</div>"
    for name in ("content-sidebar-wrap", "site has-sidebar"):
        assert html.extract(f"<body><div class='{name}'><article><p>Own words.</p></article>{side}</div></body>") == "Own words."
        assert html.extract(f"<body><div class='{name}'><p>Own words of the page.</p>{side}</div></body>") == "Own words of the page."
    comment = "<div class='comments'><article class='comment'>I agree.</article></div>"
    assert html.extract(f"<article>A longer text.</article>{comment}") == "A longer text."
    assert html.extract("<p class='category-social'>On social life.</p><div class='comments-wrap'>I agree.</div>") == "On social life."


@pytest.mark.parametrize("name", ["comments", "sidebar", "commentList", "sidebar-container", "related posts", "cookie-notice"])
@pytest.mark.parametrize("tag", ["div", "article"])
def test_boxes_go_whatever_their_size(name, tag):
    box = f"<section id='{name}'>{'<p>Many words of others.</p>' * 500}</section>"
    assert html.extract(f"<body><{tag} class='post'><p>A short post.</p>{box}</{tag}></body>") == "A short post."
    assert html.extract(f"<body><{tag} class='post'><p>A short post.</p></{tag}>{box}</body>") == "A short post."


@pytest.mark.parametrize(
    "piece",
    ["<a href='x", '<a "', "</b>", "<b>", "<b></i>", "<p><b>", "<b><hr>", "<!-", "<!--", "<", "<a b='>' c=\"", "<li><i></p>", "x=", "<div a"],
)
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    assert html.extract("<p>First words.</p>" + piece * 100_000).startswith("First words.")
    assert html.extract(f"<p {piece * 100_000}>").count("First") == 0
    assert time.process_time() - start < 10  # seconds for 200,000 pieces; a search for each of them takes minutes


def test_templates_equal_a_plain_count_per_host(spark):
    """Pages without any mark: what recurs on a host goes, numbers aside, and nothing else."""
    draw = random.Random(5)
    shared = [f"Our shared line {chr(97 + i)} with" for i in range(12)]
    rows, lines = [], {}
    for page in range(90):
        host = draw.choice(["a", "b", "b", "b", "c"]) if page > 3 else "d"
        lines[page] = (host, [(draw.choice(shared), f" {draw.randrange(99)} replies") for _ in range(2)] + [(f"Own words {chr(200 + page)}{page}", "")])
        body = "".join(f"<div>{a}{b}</div>" for a, b in lines[page][1])
        rows.append((page, f"https://{host}.example/{page}", f"<html><body>{body}</body></html>"))
    hosts = Counter(host for host, _ in lines.values())
    uses = Counter((host, a) for host, found in lines.values() for a in {a for a, _ in found})
    enough = {host: min(10, max(3, -(-n // 2))) for host, n in hosts.items()}
    found = html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        page: " ".join(a + b for a, b in parts if uses[host, a] < enough[host]) for page, (host, parts) in lines.items()
    }
    assert 0 < sum(n < enough[host] for (host, a), n in uses.items() if a in shared) < len(shared) * 4


# Near duplicates


def test_components(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(500, 560)] + [(7, 7), (None, 3)]
    parent = {}
    find = lambda x: x if parent.setdefault(x, x) == x else find(parent[x])
    for a, b in edges:
        if a is not None and a != b:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {x: find(x) for x in parent}


@pytest.mark.parametrize("crowded", [2, 32])
@pytest.mark.parametrize("max_bits", [1, 2])
def test_fingerprint_links_equal_all_pairs(spark, monkeypatch, crowded, max_bits):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(7)
    centres = rng.integers(-(2**63), 2**63, 40)
    flips = lambda: int(np.bitwise_xor.reduce(np.left_shift(np.uint64(1), rng.integers(0, 64, rng.integers(0, 4)).astype(np.uint64))).astype(np.int64))
    values = sorted({int(c) ^ flips() for c in centres for _ in range(8)} | {0, -1})
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits)
    found = dict(map(tuple, connected_components(links).collect()))
    group = {v: v for v in values}
    for _ in values:
        new = {v: min(group[w] for w in values if ((v ^ w) & (2**64 - 1)).bit_count() <= max_bits) for v in values}
        if new == group:
            break
        group = new
    assert {v: found.get(v, v) for v in values} == group


def test_near_duplicates_of_odd_rows(spark, odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {2}
    kept = simhash.keep_first(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 6  # two groups start at id 1, one has no id
    assert simhash.near_duplicates(no_docs).count() == simhash.keep_first(no_docs).count() == 0


# Boilerplate lines


def test_boilerplate_goes_and_copies_stay(spark, odd_docs, no_docs):
    own = [" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}" for k in range(9)) for i in range(200)]
    plain = [(i, f"{own[i]}\nPrinted on page {i} of the book by {chr(97 + i % 26) * 3}\nAll rights reserved.\n{own[i + 60]}") for i in range(60)]
    copies = [(100 + i, "\n".join(own[130:140])) for i in range(40)]
    found = lines.drop_boilerplate(spark.createDataFrame(plain + copies, DOCS)).collect()
    for r in found:
        if r.doc_id < 100:
            assert (r.text, r.n_removed) == (f"{own[r.doc_id]}\n{own[r.doc_id + 60]}", 2)
        else:
            assert r.text == copies[0][1]
    assert lines.drop_boilerplate(odd_docs).drop("n_removed").exceptAll(odd_docs).count() == 0
    assert lines.drop_boilerplate(no_docs).count() == 0


def test_boilerplate_goes_from_short_documents_and_leaves_with_two_templates(spark):
    rng = random.Random(13)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(7))
    say = lambda n: " ".join(word() for _ in range(n))
    passage, header = say(12), say(4)
    first, second = (f"sent to you {say(6)} {{}} {say(2)}" for _ in range(2))  # same length and first words
    rows = []
    for i in range(8):
        own = [say(9) for _ in range(3)]
        rows.append((i, "\n".join([header, *own, passage]), "\n".join(own)))
        own = say(5)
        rows.append((20 + i, f"{own}\n{passage}", own))
        own = [say(20), say(20)]
        rows.append((40 + i, "\n".join([own[0], (first, second)[i % 2].format(word()), own[1]]), "\n".join(own)))
    found = lines.drop_boilerplate(spark.createDataFrame([r[:2] for r in rows], DOCS)).collect()
    assert {r.doc_id: r.text for r in found} == {i: left for i, _, left in rows}


# Benchmark leaks


def test_search_finds_every_item_above_the_threshold():
    rng = random.Random(8)
    vocabulary = [f"w{int(rng.paretovariate(0.6))}" for _ in range(5000)]
    index = contamination.ItemIndex((i, " ".join(rng.choices(vocabulary, k=12)), "the answer") for i in range(500))
    for _ in range(60):
        passage = set(contamination.words(" ".join(rng.choices(vocabulary, k=60))))
        scores = Counter()
        for w in passage & index.postings.keys():
            scores.update(dict(zip(index.postings[w].items, index.postings[w].weights)))
        for threshold in (0.1, 0.3, 0.6):
            expected = {i: s for i, s in scores.items() if s >= threshold}
            assert dict(index.search(passage, threshold)) == pytest.approx(expected)


def test_leaks_need_question_and_answer(spark, odd_docs, no_docs):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [(i, f"{' '.join(word() for _ in range(15))}? {' '.join(word() for _ in range(6))}.") for i in range(50)]
    benchmark = spark.createDataFrame(items + [(None, "no id"), (99, None)], "item_id long, text string")
    fill = lambda: " ".join(word() for _ in range(rng.randint(0, 200)))
    docs = [(i, f"{fill()} {text.upper()} {fill()}") for i, text in items] + [(100 + i, f"{fill()} {t.split('?')[0]} {fill()}") for i, t in items]
    found = contamination.with_leaks(spark.createDataFrame(docs, DOCS), contamination.split_items(benchmark))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {i: [i] if i < 100 else [] for i, _ in docs}
    table = spark.createDataFrame(docs + docs[:3] + [(None, None)], DOCS)
    several = contamination.with_leaks(table, contamination.split_items(benchmark), per_index=5)
    assert several.columns == ["doc_id", "text", "leaks"] and several.count() == len(docs) + 4
    assert {(r.doc_id, *(x.item_id for x in r.leaks)) for r in several.collect()} == {(i, i) if i < 100 else (i,) for i, _ in docs} | {(None,)}
    assert contamination.with_leaks(odd_docs, contamination.split_items(benchmark)).filter("size(leaks) > 0").count() == 0
    assert contamination.with_leaks(no_docs, contamination.split_items(benchmark.limit(0))).count() == 0


# Packing


def test_packed_pieces_fill_sequences_without_gaps(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", "a  b", " lead and trail ", "don't 'll <|endoftext|> x", "tab\tline\n\nend", "é ü \x1c y", "12ab_c-d 3.5 ²3"]
    encoder = tokens.ByteLevelIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain = lambda t: np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes()
    for text in [*texts, *(t for _, t in corpus(10))]:
        assert encoder.encode(text) == plain(text)
    docs = spark.createDataFrame(corpus(11) + list(enumerate(texts, 1000)), DOCS)
    found = packing.pack_documents(docs, capacity=512).collect()
    sequences, pieces = {}, {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for own in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(own)]).tolist()]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 512
    for doc, text in docs.collect():
        ids, own = plain(text) + b"\0" * 4, sorted(pieces[doc], key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own]).tolist()[:-1]]
        assert all(r.length == 512 for r in own[1:]) and sum(r.length for r in own) * 4 == len(ids)
        assert b"".join(bytes(r.ids) for r in own) == ids and all(len(r.ids) == 4 * r.length for r in own)
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / 512 + 1
    assert {r.doc_id for r in packing.pack_documents(odd_docs).collect()} == {None, *range(1, 8)}
    assert packing.pack_documents(no_docs).count() == 0


# Helpers, and odd rows for the operators above


def test_arrays_and_filters_round_trip(spark):
    rng = np.random.default_rng(12)
    for values in (rng.integers(0, 9, 1000).astype("<u8"), np.zeros(0, "<i4"), rng.random(7)):
        assert np.array_equal(unpack(pack(values), values.dtype.str, len(values)), values)
    keys = rng.integers(-(2**63), 2**63, 500)
    bits = member_filter(spark.createDataFrame([(int(k),) for k in keys], "k long"), "k")
    assert may_hold(bits, keys).all() and may_hold(bits, rng.integers(-(2**63), 2**63, 1000)).mean() < 0.05


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    found = passages.drop_repeated_passages(odd_docs, 400).collect()
    assert len(found) == odd_docs.count()
    size = {r.doc_id: len(r.kept) for r in found if r.doc_id in (5, 6)}
    assert size[6] < 500 < size[5] and passages.drop_repeated_passages(no_docs).count() == 0
