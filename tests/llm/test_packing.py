"""Token ids of unusual texts, which are made up for the tests."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from circlegraph.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.default_tokenizer())


def packed_ids(spark, text):
    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), length=1 << 20).collect()
    return np.concatenate([np.frombuffer(p["ids"], "<u4") for p in sorted(pieces, key=lambda p: p["start"])]).tolist()


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_very_long_runs_of_blanks_are_packed(spark, tokenizer, blank):
    text = f"before{blank * 2_000_000}after"
    assert packed_ids(spark, text) == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_added_tokens_keep_their_own_ids(spark, tokenizer):
    text = "a<|endoftext|>b  <|endoftext|> c"
    ids = packed_ids(spark, text)
    assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert ids.count(tokenizer.token_to_id("<|endoftext|>")) == 2
