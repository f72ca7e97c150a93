"""Balanced windows: what differencing gives, and that packed windows hold every token once."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linegrain.llm import windows

DOCS = "doc_id long, text string"


def test_differencing_balances_better_than_filling_the_emptiest_window():
    rng = random.Random(3)
    lengths = [rng.randint(1, 2000) for _ in range(400)]
    window = windows.differencing(lengths, 100)
    loads = np.bincount(window, lengths, 100)
    greedy = np.zeros(100)
    for n in sorted(lengths, reverse=True):
        greedy[greedy.argmin()] += n
    assert loads.sum() == sum(lengths) and np.ptp(loads) < np.ptp(greedy)
    assert sorted(windows.differencing([8, 7, 6, 5, 4], 2)) == [0, 0, 0, 1, 1]
    assert sorted(np.bincount(windows.differencing([8, 7, 6, 5, 4], 2), [8, 7, 6, 5, 4])) == [14, 16]
    assert windows.differencing([5], 3).tolist() == [0] and windows.differencing([], 3).tolist() == []


@pytest.mark.parametrize("cut", [True, False])
def test_packed_windows_hold_every_token_once(spark, cut):
    rng = random.Random(4)
    word = lambda: rng.choice(["ka", "lore", "müd", "<|endoftext|>", "x1", "\n"])
    docs = [(i, " ".join(word() for _ in range(int(rng.lognormvariate(3.5, 1.3))))) for i in range(400)] + [(900, ""), (901, None)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = windows.pack_windows(spark.createDataFrame(docs, DOCS).repartition(2), capacity=256, cut=cut).collect()
    own, packed = defaultdict(list), defaultdict(list)
    for r in found:
        assert len(r.ids) == 4 * r.length > 0
        own[r.doc_id].append(r)
        packed[r.sequence_id].append(r)
    for doc, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(own[doc], key=lambda r: r.start)
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces]).tolist()[:-1]]
        assert b"".join(r.ids for r in pieces) == np.array(ids, "<u4").tobytes() and {r.doc_tokens for r in pieces} == {len(ids)}
        assert cut or len(pieces) == -(-len(ids) // 256)
    loads = []
    for run in packed.values():
        run.sort(key=lambda r: r.offset)
        assert [r.offset for r in run] == [0, *np.cumsum([r.length for r in run]).tolist()[:-1]]
        loads.append(sum(r.length for r in run))
    if cut:  # no window needs padding
        assert set(loads) <= {1 << i for i in range(9)} and sum(n < 256 for n in loads) <= 2 * 8
    else:
        assert max(loads) <= 256 and len(loads) <= 1.1 * sum(loads) / 256 + 2


def test_windows_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    found = windows.pack_windows(odd_docs).collect()
    assert {r.doc_id for r in found} == {None, *range(1, 8)}
    assert sum(r.start == 0 for r in found) == odd_docs.count()
    assert windows.pack_windows(no_docs).count() == 0
