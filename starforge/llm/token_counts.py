"""Number of tokens of every text under a tokenizer file.

Texts reach Python as Arrow arrays and only one length per text goes back. Each text is split at safe
boundaries: a single space between two other characters, which always begins a token of its own. So the
parts' lengths add up to the whole text's, a very long text needs no more memory than its parts, and
each distinct part is encoded once. New parts are encoded in batches of about equal bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.catalog import read_table

BATCH_BYTES = 1 << 20
CACHED_PARTS = 400_000
TOKEN_LIMIT = 512
_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")


def balanced_batches(texts: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """``texts`` in order, in batches that end once they hold ``limit`` characters."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class TokenCounter:
    """Token counts under one file: ``.json`` for tokenizers, ``.model`` for sentencepiece.

    No special tokens are added; one that a text spells out counts as the library has it by default.
    """

    _loaded: dict[str, TokenCounter] = {}

    def __init__(self, path: str):
        self.known: dict[str, int] = {}
        self.splits = True
        if path.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.lengths = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
            self.lead = ""  # the model itself puts a space before every text
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
            coder = tokenizers.Tokenizer.from_file(path)
            coder.no_truncation()
            coder.no_padding()
            self.lengths = lambda texts: [len(e) for e in coder.encode_batch_fast(texts, add_special_tokens=False)]
            self.lead = " "
            # A special token that holds or swallows spaces could lie across a boundary.
            self.splits = not any(" " in t.content or t.lstrip or t.rstrip for t in coder.get_added_tokens_decoder().values())

    @classmethod
    def load(cls, path: str) -> TokenCounter:
        """The counter of a file, read once per Python process."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        firsts, rests = [], []
        for text in texts:
            first, *rest = _BOUNDARY.split(text) if self.splits else [text]
            firsts.append(first)
            rests.append(rest)
        if len(self.known) > CACHED_PARTS:
            self.known.clear()
        new = list(set().union(*rests).difference(self.known))
        for batch in balanced_batches(new):
            self.known.update(zip(batch, self.lengths([self.lead + part for part in batch])))
        begun = [n for batch in balanced_batches(firsts) for n in self.lengths(batch)]
        return [n + sum(map(self.known.__getitem__, rest)) for n, rest in zip(begun, rests)]


def token_count(text: str | Column, tokenizer: str) -> Column:
    """Tokens of a text column under the tokenizer file ``tokenizer``; a null text has none."""

    @F.arrow_udf("long")
    def count(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter.load(tokenizer)
        for array in arrays:
            texts = (text or "" for text in array.to_pylist())
            yield pa.array([n for batch in balanced_batches(texts) for n in counter.count(batch)], pa.int64())

    return count(text)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of ``documents``.

    A null text counts as empty. Repeated rows and rows without an id have their own results; other
    columns are ignored, whatever their names.
    """
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table, by default under a byte-level BPE of 50,257 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, source_dir, "documents"), tokenizer)
