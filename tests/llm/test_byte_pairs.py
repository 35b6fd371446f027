"""Encoding is compared with the library that owns the vocabulary format; decoding must round-trip."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm.byte_pairs import BytePairCodec, count_tokens, encode_documents, load_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [
    "", " ", "\n\n  x", "I'll we've 'tis don't", "naïve Straße ñandú 你好 🙂🙂", "a b c\x1cd\x85e", "x" * 3000,
    "ab" * 700 + " end", "<|endoftext|>", "one<|endoftext|> two <|endoftext|>", "<|endoftext", "tab\tand  two  spaces ",
    "1234567 ½ ²", "!!!???", "é combining", "\x00\x01 control", "_under_score_ --",
]


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    with open(PATH, encoding="utf-8") as file:
        return BytePairCodec(file.read())


def test_ids_equal_the_library_and_decode_to_the_text(codec):
    rng = random.Random(4)
    alphabet = "abcdeés tinrothñß ' \n\t.,!12你🙂"
    texts = ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randint(1, 300))) for _ in range(400)]
    library = Tokenizer.from_file(PATH)
    for text, packed in zip(texts, codec.encode(texts)):
        ids = np.frombuffer(packed, "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text[:80])
        assert codec.decode(packed) == library.decode(ids, skip_special_tokens=False) == text


def test_documents_with_nulls_extra_columns_and_no_rows(spark):
    rows = [(1, "Hello there", "x"), (2, None, "y"), (3, "", None), (4, "Hello there", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    vocabulary = load_vocabulary(spark, PATH)
    found = {row.doc_id: row for row in encode_documents(documents, vocabulary).collect()}
    assert bytes(found[1].token_ids) == bytes(found[4].token_ids) != b""
    assert found[1].decoded == "Hello there" and bytes(found[2].token_ids) == bytes(found[3].token_ids) == b""
    assert {row.doc_id: row.n_tokens for row in count_tokens(documents, vocabulary).collect()} == {1: 2, 2: 0, 3: 0, 4: 2}
    assert encode_documents(documents.limit(0), vocabulary).count() == 0
