"""Byte-level encoding against the tokenizer library, on texts made up for the tests."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken

from distinctstar.llm.byte_bpe import SPLIT_PATTERN, encode_documents

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("library", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_the_library_and_decodes_to_the_text(spark, library):
    rng = random.Random(11)
    letters = ["ab", "aab ", "'s tre'll", "0123 ٣a", "\n\t 　x", "é中文字ไทย ", "՘֋\U000323b0 a", "👩‍🚀!? "]
    texts = ["".join(rng.choice(rng.choice(letters)) for _ in range(rng.randrange(80))) for _ in range(500)]
    texts += ["".join(map(chr, rng.choices([*range(0xD800), *range(0xE000, 0x110000)], k=40))) for _ in range(500)]
    texts += [None, "", " ", "<|endoftext|>", "x" * 100_000, "".join(rng.choices("abcdefgh", k=100_000)), texts[0], texts[0]]
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in encode_documents(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        assert np.frombuffer(found[k]["ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(found[k]["decoded"]) == (text or "").encode()


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], SCHEMA)).collect() == []
