"""Packing against plain tokenisation of whole texts."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillhouse.llm.packing import pack_documents

SCHEMA = "doc_id long, text string, ids string, start long"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_rows():
    odd = [None, "", "  ", "Don't\x1cstop now", "a<|endoftext|>b", "é ́x É", "x" * 5000, "日本語 텍스트", "word"]
    odd += ["(Élan!! ÇA,*** ÿ| ß. x_y a1b2 H\u0331 ²x ΑΣ ΑΣ. <|x|> <|endoftext|>. O'Brien's 'LL I'LL"]
    texts = odd + ["Many words, again " * n for n in (1, 7, 90, 400, 1365, 3000)] + ["short text %d" % i for i in range(300)]
    return [(i, text, "other", i) for i, text in enumerate(texts)] + [(8, "word", "repeated", 0)]


def test_every_token_once_and_no_gaps(spark, vocabulary):
    rows = made_up_rows()
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text, *_ in rows}
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), vocabulary, 2).collect()

    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert ids == expected[p.doc_id][p.start : p.start + p.length] and len(ids) == p.length > 0
        assert p.doc_tokens == len(expected[p.doc_id])
        documents[p.doc_id].append((p.start, p.length))
        sequences[p.sequence_id].append((p.offset, p.length, p.context_size))
    for doc_id, ids in expected.items():
        covered = sorted(i for start, length in documents[doc_id] for i in range(start, start + length))
        assert covered == sorted(list(range(len(ids))) * (2 if doc_id == 8 else 1))
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length, size in sorted(parts):
            assert offset == at
            at += length
        assert at <= size <= 4096
        padding += size - at
    assert padding < 3 * 256


def test_empty_table(spark, vocabulary):
    assert pack_documents(spark.createDataFrame([], SCHEMA), vocabulary, 2).collect() == []
