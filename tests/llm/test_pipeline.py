"""The pipeline's stages on small tables: what each one removes, and what it leaves alone."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from linegrain.llm import packing, queries
from linegrain.sources.lines import read_table


def test_stages_keep_the_columns_and_run_packs_what_is_left(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.columns == docs.columns, name
        assert docs.count() * 0.6 < left.count() <= docs.count(), name
    packed = corpus_pipeline.run(spark, sf0001)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first = packed.filter("piece = 0 and length < 2048").orderBy("doc_id").first()
    text = tokenizer.decode(np.frombuffer(first.ids, "<u4")[:-1].tolist())
    original = docs.filter(docs.doc_id == first.doc_id).first().text
    assert text and set(text.split("\n")) <= set(original.split("\n"))


def test_query_checks_the_tokens_it_places(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    found = {(r.doc_id, r.piece): r.ids_crc32 for r in queries.packed_sequences(spark, sf0001).collect()}
    assert found == {(r.doc_id, r.piece): zlib.crc32(r.ids) for r in packing.pack_documents(docs).collect()}


def test_stages_take_odd_and_empty_documents(spark, sf0001, odd_docs, no_docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_docs, sf0001).count() > 0, name
        assert stage(spark, no_docs, sf0001).count() == 0, name
