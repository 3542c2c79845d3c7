"""Packing against direct tokenizing of whole texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from farebox.llm import packing
from farebox.llm.packing import pack_documents, plan_slots
from tests.llm.samples import DOC_SCHEMA, documents, odd_rows, words

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, rng.randint(0, 90)))) for i in range(200)] + odd_rows(1000)
    rows += [(2000, "Don't STOP. <|endoftext|> <|ENDOFTEXT|> Été! é, 12.5% İx")]
    got = pack_documents(documents(spark, rows), VOCABULARY, capacity=128).collect()
    tokenizer, expected = Tokenizer.from_file(VOCABULARY), []
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected += [(doc_id, n, at, ids[at:at + 128].tobytes()) for n, at in enumerate(range(0, len(ids), 128))]
    assert sorted(((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in got), key=repr) == sorted(expected, key=repr)
    sequences = defaultdict(list)
    for r in got:
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids)) and r.length == len(r.ids) // 4
        sequences[r.sequence_id].append((r.offset, r.length))
    for slots in sequences.values():
        at = 0
        for offset, length in sorted(slots):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= sum(r.length for r in got) / 128 * 1.02 + 1


def test_word_memory_stays_small_and_keeps_common_words(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)
    tokenizer, encoded = packing.WordTokenizer(VOCABULARY), []
    encode = tokenizer._encode
    tokenizer._encode = lambda some, **options: encoded.extend(some) or encode(some, **options)
    plain = Tokenizer.from_file(VOCABULARY)
    for n in range(40):
        text = "common words " + " ".join(f"rare{n}x{i}" for i in range(20))
        ids, _ = tokenizer.ids(pa.array([text]))
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(tokenizer._known) + len(tokenizer._older) <= 2 * (50 + 22)
    assert encoded.count("common") == 1


def test_empty_table_and_plan_without_documents(spark):
    assert pack_documents(spark.createDataFrame([], DOC_SCHEMA), VOCABULARY).collect() == []
    assert len(plan_slots({}, 10)) == 0
