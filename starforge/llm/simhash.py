"""Near-duplicate documents by 64-bit SimHash and deletion-variant signatures.

A document's fingerprint is the bitwise majority of the hashes of its word shingles. Two
fingerprints that differ by at most k bits, cut into k // 2 + 1 segments, agree on some segment
but for one bit at most. So each fingerprint is indexed under every segment with every single
bit blanked out; fingerprints that share such a variant are compared in full.

Copies with equal fingerprints are collapsed before the search. Of the fingerprints under one
variant only a spanning forest of links is kept, never all pairs. A variant with very many
fingerprints is split into blocks, and every pair of blocks is compared as a group of its own, so
no task holds more than two blocks and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.session import new_work_dir
from starforge.sources.catalog import read_table

HASH_SEED = 42
BLOCK = 4096  # fingerprints of one variant that are compared as one block

# for a byte, its eight bits spread over the eight bytes of a 64-bit word
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text, unsigned; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255 * 64):  # a byte counts up to 255 hashes
        lanes = _SPREAD[hashes[at : at + 255 * 64].view(np.uint8)].reshape(-1, 8)
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        counts += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every document.

    A-Z are lower-cased and words are separated by ASCII white space. Texts with fewer words than
    a shingle are one shingle; null texts and texts without words have fingerprint zero.
    """

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        of_batches, "doc_id long, fingerprint long"
    )


def _variants(max_bits: int):
    """An array of keys: each segment of ``fingerprint`` with one of its bits blanked out."""
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        mask = (1 << high) - (1 << low)
        for bit in range(low, high):
            rest = mask & ~(1 << bit)
            signed = rest - (1 << 64) if rest >> 63 else rest
            kept = F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long"))
            keys.append(F.struct(F.lit(bit).cast("int").alias("bit"), kept.alias("bits")))
    return F.array(*keys)


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links (positions) that join all fingerprints reachable through ``max_bits`` differing bits."""
    rest = np.arange(len(prints))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
            if near.any():
                found = rest[near]
                yield from ((at, x) for x in found)
                reached.extend(found)
                rest = rest[~near]


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that differ by at most ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint``. Every two fingerprints that near are
    joined by a path of returned links, each of which is that near as well.
    """
    keyed = prints.select("fingerprint", F.explode(_variants(max_bits)).alias("k")).select("k.*", "fingerprint")
    crowded = keyed.groupBy("bit", "bits").count().where(F.col("count") > BLOCK)
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (
        keyed.join(crowded, ["bit", "bits"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bit", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fingerprint")
    )
    group = ["bit", "bits", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the rows of a group that may go on in the next batch
        for batch in _then_none(batches):
            rows = None if batch is None else np.stack([np.asarray(batch.column(c)).astype(np.int64) for c in (*group, "fingerprint")])
            if held is not None:
                rows = held if rows is None else np.concatenate([held, rows], axis=1)
            if rows is None or not rows.shape[1]:
                continue
            starts = np.flatnonzero(np.r_[True, (rows[:4, 1:] != rows[:4, :-1]).any(axis=0)])
            ends = np.r_[starts[1:], rows.shape[1]]
            if batch is not None:
                held, starts, ends = rows[:, starts[-1] :], starts[:-1], ends[:-1]
            found = []
            for low, high in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                own = rows[4, low:high]
                found += [(own[a], own[b]) for a, b in spanning_links(own.view(np.uint64), max_bits)]
            if found:
                a, b = np.array(found, dtype=np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return (
        dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a long, b long").distinct()
    )


def _then_none(batches):
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id that can be reached over links between fingerprints
    that differ by at most ``max_bits`` bits; a document without a near duplicate has its own.
    Texts without words share fingerprint zero and so form one group. An empty table gives an
    empty result; further columns are ignored.
    """
    spark = docs.sparkSession
    saved = new_work_dir(spark, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(saved)
    marked = spark.read.parquet(saved)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    smallest = (
        groups.join(distinct.withColumnRenamed("fingerprint", "node"), "node")
        .groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    )
    linked = groups.join(smallest, "component").select(F.col("node").alias("fingerprint"), "smallest_id")
    of_print = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest_id", "first_id").alias("component_id")
    )
    return marked.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: 3-word shingles, 3 bits."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"), shingle_words=3, max_bits=3)
