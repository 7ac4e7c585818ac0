"""Pack documents into training sequences beside lexically similar ones.

Texts are cut into full windows of tokens; what is left of each is its tail. Tails are dealt to
shards of bounded size by a min-hash of their tokens, so that similar ones meet and a large
group of copies spreads over as many shards as it fills. Each shard holds a BM25 inverted index of
its tails, weighted by document frequencies of the whole corpus. A window starts with one tail and
takes its best unused neighbours until it is full; what the last one has left starts the next
window. Only the last window of a shard has room left.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import new_work_dir
from starforge.sources.catalog import read_table

WINDOW = 1024
SHARD_TAILS = 4096
COMMON = 32  # terms in more than one of so many tails are scored for all tails at once
K1, B = 1.2, 0.75
END_OF_DOCUMENT = 0
END_OF_TEXT = "<|endoftext|>"  # one token where a text spells it out, after those of the rank file
CACHED_WORDS = 400_000

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WIDE_SPACE = re.compile(r" \s|\s ")

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Vocabulary(dict):
    """Token ids of texts under a byte-level BPE rank file, each word encoded once.

    Maps a word to the ids (32-bit, as bytes) that it has after a space. No token spans a single space
    from the left, so a text without wider gaps is the sum of its words. The words kept are bounded.
    """

    _loaded: dict[str, Vocabulary] = {}

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.size = len(ranks) + 1
        special = {END_OF_TEXT: len(ranks)}
        self._coder = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def _encode(self, text: str) -> bytes:
        special = END_OF_TEXT in text
        ids = self._coder.encode(text, allowed_special="all") if special else self._coder.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()

    @classmethod
    def load(cls, rank_file: str) -> Vocabulary:
        """The vocabulary of a file, read once per Python process."""
        if rank_file not in cls._loaded:
            cls._loaded[rank_file] = cls(rank_file)
        return cls._loaded[rank_file]

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self._encode(" " + word)
        return found

    def encode(self, text: str) -> bytes:
        if _WIDE_SPACE.search(text):
            return self._encode(text)
        if len(self) > CACHED_WORDS:
            self.clear()
        first, *words = text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, words))


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def cut_windows(docs: DataFrame, rank_file: str) -> DataFrame:
    """Full windows as finished pieces, and the tail of every document with its ``ids`` and ``similar`` key."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Vocabulary.load(rank_file)
        order = np.random.default_rng(0).permutation(words.size).astype(np.int64)
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total - WINDOW + 1, WINDOW):
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + WINDOW)])
                    rows.append((doc_id, start, WINDOW, crc, total, 2 * next_id, 0, None, None))
                    next_id += 1
                if left := total % WINDOW:
                    tail = np.frombuffer(ids, "<u4")[total - left :]
                    lowest = np.partition(order[tail], min(1, left - 1))[:2]
                    similar = int(lowest[0]) << 32 | int(lowest[-1])
                    rows.append((doc_id, total - left, left, None, total, None, None, similar, tail.astype(kind).tobytes()))
            if rows:
                yield pd.DataFrame(rows, columns=names).astype({c: "Int64" for c in names[:-1]})

    names = [f.split()[0] for f in PIECES.split(", ")] + ["similar", "ids"]
    kind = "<u4"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        of_batches, PIECES + ", similar long, ids binary"
    )


def term_frequencies(tails: DataFrame, size: int) -> tuple[int, float, np.ndarray]:
    """Number and mean length of all tails, and for each token the number of tails that have it.

    The result has one figure per token of the vocabulary, whatever the size of the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                seen[np.unique(np.frombuffer(ids, "<u4"))] += 1
        terms = np.flatnonzero(seen)
        yield pd.DataFrame({"term": terms, "n": seen[terms]})

    frequencies = np.zeros(size)
    for term, n in tails.select("ids").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        frequencies[term] = n
    rows, mean = tails.agg(F.count("*"), F.avg("length")).first()
    return rows, mean or 1.0, frequencies


class Bm25Index:
    """Inverted index of one shard: for each term the documents that have it and their weights.

    What common terms add to the scores is worked out for all pairs of documents at once, by one matrix
    product, so the space grows with the square of the shard.
    """

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray, mean_length: float):
        lengths = np.array([len(t) for t in texts])
        keys = np.concatenate(texts).astype(np.int64) * len(texts) + np.repeat(np.arange(len(texts)), lengths)
        keys, counts = np.unique(keys, return_counts=True)
        terms, self.docs = np.divmod(keys, len(texts))
        damp = K1 * (1 - B + B * lengths[self.docs] / mean_length)
        self.weights = idf[terms] * counts * (K1 + 1) / (counts + damp)
        self.starts = np.searchsorted(terms, np.arange(len(idf) + 1))
        self.texts = texts
        self.common = np.diff(self.starts) * COMMON > len(texts)
        held = self.common[terms]
        places = self.docs[held], (np.cumsum(self.common) - 1)[terms[held]]
        has, weights = np.zeros((2, len(texts), np.count_nonzero(self.common)), dtype=np.float32)
        has[places] = 1
        weights[places] = self.weights[held]
        self.shared = has @ weights.T

    def scores(self, doc: int) -> np.ndarray:
        """BM25 scores of all documents for all distinct terms of document ``doc``."""
        terms = np.unique(self.texts[doc])
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in terms[~self.common[terms]]]
        if not spans:
            return self.shared[doc]
        docs = np.concatenate([self.docs[s] for s in spans])
        return self.shared[doc] + np.bincount(docs, np.concatenate([self.weights[s] for s in spans]), len(self.texts))


def fill_windows(texts: list[np.ndarray], index: Bm25Index) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, window, offset) that hold every token of ``texts`` once."""
    free = np.ones(len(texts), dtype=bool)
    window, first = 0, 0
    at, start = 0, 0  # the document whose rest is placed next, and where the rest begins
    free[0] = False
    room, scores = WINDOW, None
    while True:
        taken = min(room, len(texts[at]) - start)
        yield at, start, taken, window, WINDOW - room
        room -= taken
        start += taken
        if scores is None and room:
            scores = index.scores(at)
        if not room:
            window, room, scores = window + 1, WINDOW, None
        if start < len(texts[at]):
            continue
        start = 0
        best = int(np.argmax(np.where(free, scores, -1.0))) if scores is not None else first
        if scores is None or not free[best]:
            while first < len(texts) and not free[first]:
                first += 1
            if first == len(texts):
                return
            best = first
        at = best
        free[at] = False


def pack_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Pieces of documents with their places in sequences of at most ``WINDOW`` tokens.

    Columns: ``doc_id``; ``start`` and ``length`` of the piece within the document's tokens;
    ``ids_crc32`` of its ids (unsigned 32-bit, little-endian); ``doc_tokens``; ``sequence_id`` and
    ``offset``. Every token lies in exactly one piece. A document ends with token 0, so a null or
    empty text is that token alone. Repeated rows are packed as often as they occur. An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    rank_file = rank_file or default_rank_file()
    saved = new_work_dir(spark, "windows")
    cut_windows(docs, rank_file).write.parquet(saved)
    pieces = spark.read.parquet(saved)
    tails = pieces.where("ids is not null").select("doc_id", "start", "length", "doc_tokens", "similar", "ids")
    count, mean, frequencies = term_frequencies(tails, Vocabulary.load(rank_file).size)
    idf = np.log1p((count - frequencies + 0.5) / (frequencies + 0.5)).astype(np.float32)
    names = [f.split()[0] for f in PIECES.split(", ")]

    def pack_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = pd.concat([pd.DataFrame(columns=["doc_id"]), *batches])
        if shard.empty:
            return
        shard = shard.sort_values(["similar", "doc_id"], kind="stable")
        texts = [np.frombuffer(ids, "<u4") for ids in shard["ids"]]
        ids, starts, totals = (shard[c].to_numpy(dtype=np.int64) for c in ("doc_id", "start", "doc_tokens"))
        base = TaskContext.get().partitionId() << 32
        for first in range(0, len(texts), 2 * SHARD_TAILS):  # equal keys can make a shard larger than meant
            part = texts[first : first + 2 * SHARD_TAILS]
            rows = [
                (ids[first + d], starts[first + d] + start, length, zlib.crc32(part[d][start : start + length].tobytes()),
                 totals[first + d], 2 * (base + window) + 1, offset)
                for d, start, length, window, offset in fill_windows(part, Bm25Index(part, idf, mean))
            ]
            base = rows[-1][5] // 2 + 1
            yield pd.DataFrame(rows, columns=names)

    shards = max(1, -(-count // SHARD_TAILS))
    packed = tails.repartitionByRange(shards, "similar", "doc_id").mapInPandas(pack_shard, PIECES)
    return pieces.where("ids is null").select(*names).union(packed)


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences."""
    return pack_documents(read_table(spark, source_dir, "documents"))
