"""Find word pairs, triples and quadruples that occur together far more often than apart.

Phrases are counted by dynamic itemset counting. The texts are dealt to a few shards, which are scanned in
a cycle. Words are counted from the start; a longer phrase is counted as soon as the two phrases one word
shorter have both reached the threshold, even in the middle of the cycle, and until it has been through
every shard once. So several lengths are counted in the same scan, and few scans are needed.

Which phrases have reached the threshold, and at which scan, is told by a table of fixed size that every
task holds, addressed by a hash. A slot is set once, at the first scan after any of its phrases got there.
Two phrases that share a slot can only make some phrase be counted that need not be: its count is still a full
cycle, so all counts are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import new_work_dir
from starforge.sources.catalog import read_table

SHARDS = 3
LONGEST = 4
SLOTS = 1 << 24  # a power of two
UNSET = 255
BLOCK_BYTES = 16 << 20
BATCH_ROWS = 1 << 17
COUNTS = "lang string, size int, phrase string, slot int, start int, count long"

# Capitals become small letters, the marks and line breaks that end a piece line feeds, a tab a space.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _ENDS + b"\t", bytes(range(97, 123)) + b"\n" * len(_ENDS) + b" ")


def split_words(text: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of ``text``, coded by their distinct values, and the number of the piece each lies in."""
    letters = np.frombuffer(text.translate(_PLAIN), dtype=np.uint8)
    ends = letters == 10
    inside = ~(ends | (letters == 32))
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    kept = letters[inside]
    offsets = np.append(np.cumsum(inside)[starts] - 1, len(kept)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(kept)])
    return words.dictionary_encode(), np.cumsum(ends)[starts]


def _counted(lang: str, size: int, phrases: pa.DictionaryArray, slots: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """One row per distinct phrase; equal phrases have equal slots and starts."""
    codes, n = phrases.indices.to_numpy(), len(phrases.dictionary)
    slot, start = np.empty(n, np.int32), np.empty(n, np.int32)
    slot[codes], start[codes] = slots, starts
    return pa.RecordBatch.from_pydict({
        "lang": pa.repeat(lang, n), "size": np.full(n, size, np.int32), "phrase": phrases.dictionary.view(pa.string()),
        "slot": slot, "start": start, "count": np.bincount(codes, minlength=n),
    })


def count_block(lang: str, text: bytes, active: np.ndarray, scan: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of ``text`` that are due in this ``scan``, length by length.

    A phrase of size 0 counts the words. ``active`` has, per slot, the first scan in which longer phrases may build on it.
    """
    words, piece = split_words(text)
    if not len(words):
        return
    codes, distinct, mask = words.indices.to_numpy(), words.dictionary, np.uint64(len(active) - 1)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()], dtype=np.uint64)[codes]
    slots, mixed = (hashes & mask).astype(np.int64), hashes
    if scan < shards:
        yield _counted(lang, 1, words, slots, np.zeros(len(codes)))
        yield _counted(lang, 0, pa.repeat(b"", len(codes)).dictionary_encode(), slots, np.zeros(len(codes)))
    ready = active[slots]
    for size in range(2, min(LONGEST, len(codes)) + 1):
        # Per place: when the phrase that begins there came to be counted, if it lies in one piece.
        start = np.maximum(ready[:-1], ready[1:])
        start[piece[: len(start)] != piece[size - 1 :]] = UNSET
        mixed = mixed[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[size - 1 :]
        slots = ((mixed ^ (mixed >> np.uint64(31))) & mask).astype(np.int64)
        ready = np.maximum(start, active[slots])
        due = np.flatnonzero((start != UNSET) & (scan < start.astype(np.int32) + shards))
        if len(due):
            parts = [distinct.take(pa.array(codes[due + i])) for i in range(size)]
            phrases = pc.binary_join_element_wise(*parts, b" ").dictionary_encode()
            yield _counted(lang, size, phrases, slots[due], start[due])


def _scan(texts: DataFrame, active: np.ndarray, scan: int, shards: int) -> DataFrame:
    """Counts from one shard. Texts of a language are counted together, some megabytes at a time."""
    table = texts.sparkSession.sparkContext.broadcast(zlib.compress(active, 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> Iterator[pa.RecordBatch]:
            for lang, parts in gathered.items():
                for counts in count_block(lang, b"\n".join(parts), active, scan, shards):
                    yield from (counts.slice(at, BATCH_ROWS) for at in range(0, len(counts), BATCH_ROWS))

        gathered, size = {}, 0
        active = np.frombuffer(zlib.decompress(table.value), np.uint8)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = text.as_py()
                gathered.setdefault(lang, []).append(text)
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield from flush()
                    gathered, size = {}, 0
        yield from flush()

    return texts.mapInArrow(count, COUNTS)


def _slots_of(phrases: DataFrame) -> np.ndarray:
    """The distinct slots of ``phrases``, brought to the driver as bitmaps of at most ``SLOTS`` bits."""
    slot = F.col("slot").cast("long") + 1  # buckets and positions are numbered for values from 1
    maps = phrases.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = [np.zeros(0, np.int64)]
    for bucket, bits in maps.collect():
        width = len(bits) * 8
        found.append(np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")) + (bucket - 1) * width)
    return np.concatenate(found)


def frequent_phrases(documents: DataFrame, min_count: int = 30, shards: int = SHARDS) -> DataFrame:
    """(lang, size, phrase, count) of all phrases of 1 to 4 words found ``min_count`` times in a language.

    The empty phrase, of size 0, counts all its words.

    Capitals A to Z count as small letters, and no phrase reaches over a mark of ``.,;:!?`` or a line break. A null
    text is empty, a null ``lang`` is ``und``, repeated rows count each, and other columns are ignored.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "phrases")
    texts = documents.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"),
        (F.monotonically_increasing_id() % shards).alias("shard"),
    )
    texts.where("text IS NOT NULL").write.partitionBy("shard").parquet(f"{folder}/texts")
    texts = spark.read.schema("lang string, text binary, shard int").parquet(f"{folder}/texts")

    active = np.full(SLOTS, UNSET, np.uint8)
    known = spark.createDataFrame([], COUNTS)
    scan = last_change = 0
    while scan < last_change + shards:
        counts = _scan(texts.where(F.col("shard") == scan % shards).select("lang", "text"), active, scan, shards)
        total = known.union(counts).groupBy("lang", "phrase").agg(
            F.min("size").alias("size"), F.min("slot").alias("slot"), F.min("start").alias("start"), F.sum("count").alias("count")
        )
        # A phrase that has been through all shards and stayed rare is done with.
        open_or_frequent = (F.col("start") + shards > scan + 1) | (F.col("count") >= min_count)
        total.where(open_or_frequent).select(known.columns).write.parquet(f"{folder}/{scan}")
        known = spark.read.schema(COUNTS).parquet(f"{folder}/{scan}")
        scan += 1
        slots = _slots_of(known.where((F.col("count") >= min_count) & F.col("size").between(1, LONGEST - 1)))
        slots = slots[active[slots] == UNSET]
        if len(slots):
            active[slots] = last_change = scan
    return known.select("lang", "size", "phrase", "count")


def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(documents: DataFrame, min_count: int = 30, top: int = 2000, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language that stand out most, with their rank from 1.

    A phrase found ``a`` times is cut into a first part, found ``l`` times, and a rest, found ``r`` times, where
    2,000,000 a / (l + r), rounded down, is least; that is its ``score``. A phrase that mostly occurs inside one
    longer phrase (at least 80 % of the time) is left out. ``n`` is the number of words of the language.
    For how texts are read, see ``frequent_phrases``.
    """
    found = frequent_phrases(documents, min_count, shards).withColumn("words", F.split("phrase", " "))
    counts = found.select("lang", "phrase", "count")
    longer = found.where("size >= 2")

    cuts = longer.select("lang", "phrase", "words", "size", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size")).alias("rest"))
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    scored = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (CAST(l AS DECIMAL(20, 0)) + r)")  # products may pass 64 bits
    scored = scored.withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = longer.where("size >= 3").select("lang", "words", "size", "count", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part_size"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1)).alias("at"))
    inner = inner.groupBy("lang", _part(F.col("at"), F.col("part_size")).alias("phrase")).agg(F.max("count").alias("around"))
    free = lowest.join(inner, ["lang", "phrase"], "left").where("around IS NULL OR CAST(around AS DECIMAL(20, 0)) * 100 < CAST(a AS DECIMAL(20, 0)) * 80")

    ranked = free.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")))
    words = found.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.where(F.col("rank") <= top).join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 phrases of each language of the ``documents`` table that stand out most."""
    return collocations(read_table(spark, source_dir, "documents"))
