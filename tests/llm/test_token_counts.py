"""Token counts against encoding each whole text at once."""

from __future__ import annotations

import os

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm import token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def whole_text_lengths(name, texts):
    path = os.path.join(FOLDER, name)
    if name.endswith(".model"):
        return [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)]
    coder = tokenizers.Tokenizer.from_file(path)
    return [len(coder.encode(text, add_special_tokens=False).ids) for text in texts]


@pytest.mark.parametrize("name", FILES)
def test_counts_equal_whole_texts(spark, documents, odd_texts, name):
    texts = odd_texts + ["a<|endoftext|>b <|endoftext|> c", "it's  5 o'clock  now 　x", "日本語の文 です。 next", "a ́b", "x" * 5000]
    rows = documents([*enumerate(texts), (None, "no id"), (4, texts[4])])
    found = token_counts.count_tokens(rows, os.path.join(FOLDER, name))
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    plain = [text or "" for text in texts]
    want = [(i, len(t.encode()), n, n > 512) for i, (t, n) in enumerate(zip(plain, whole_text_lengths(name, plain)))]
    got = [tuple(r) for r in found.collect()]
    assert sorted(r for r in got if r[0] is not None) == sorted([*want, want[4]])
    assert [r[1] for r in got if r[0] is None] == [5]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aB1'. \n\t ́　é<|>\x1csé中")), min_size=1, max_size=4))
def test_boundaries_are_safe(texts):
    for name in FILES:
        counter = token_counts.TokenCounter.load(os.path.join(FOLDER, name))
        assert counter.count(texts) == counter.lengths(texts)


def test_no_rows(spark, documents):
    none = documents([(1, "a")]).limit(0)
    assert token_counts.count_tokens(none, os.path.join(FOLDER, FILES[0])).collect() == []


def test_batches_are_balanced():
    assert list(token_counts.balanced_batches(["aa", "b", "cccccc", "d"], 3)) == [["aa", "b"], ["cccccc"], ["d"]]
