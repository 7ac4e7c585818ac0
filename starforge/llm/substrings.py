"""Remove passages that occur earlier in the corpus, found with suffix arrays.

Every string of ``LENGTH`` bytes that also starts earlier, in the same document or in one with a
smaller id, is removed. All equal strings have the same rarest 32-byte piece (the one with the least
hash), so texts are cut into stretches whose strings share that piece, and stretches meet by its
hash. Stretches whose piece occurs once in the corpus are left out before any text is moved.

The others are sorted in shards of bounded size: a suffix array of each shard by prefix doubling,
which only goes on with suffixes that are long enough and not yet alone. Strings that are equal
over the whole length end up in one group. Where a piece is so common that its stretches fill
several shards, the sorted strings of the earlier shards are kept and the later ones looked up in them
by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.catalog import read_table

LENGTH = 100
PIECE = 32  # a power of two, under LENGTH
STEPS = (5, 10, 20, 40, 80, LENGTH)  # lengths that suffixes are sorted by, each at most twice the last
BLOCK = 1 << 18  # bytes of text that are worked on at once; a longer text is taken in parts
SHARD = 1 << 20  # bytes of a suffix array; two ranks and a position then fit into 63 bits


def _column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Joined bytes of a binary column and the offsets of its values in them; null is empty."""
    values = batch.column(name)
    if values.null_count:
        values = values.fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def rarest_pieces(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pieces, and for every string of ``LENGTH`` bytes where its rarest piece starts.

    The rarest is the one with the least hash, the first of them if it occurs again in the string.
    """
    factor, size = np.uint64(0xD6E8FEB86659FD93), 1
    mixed = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    while size < PIECE:
        left = mixed[:-size] * factor
        left ^= left >> np.uint64(32)
        left += mixed[size:]
        mixed, size = left, 2 * size
    mixed *= factor
    mixed ^= mixed >> np.uint64(29)
    places = np.uint64(4 * BLOCK - 1)  # the same at every length, so that equal strings choose the same piece
    least = mixed & ~places | np.arange(len(mixed), dtype=np.uint64)
    wide, span = 1, LENGTH - PIECE + 1
    while 2 * wide <= span:
        least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
    count = len(text) - LENGTH + 1
    least = np.minimum(least[:count], least[span - wide : span - wide + count])
    return mixed, (least & places).view(np.int64)


def stretches(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same rarest piece: document, start, count, piece, and whether it occurs again.

    A piece can occur again within a run where the text repeats itself at once, as in "na na na".
    """
    lengths = np.diff(offsets)
    long = np.flatnonzero(lengths >= LENGTH)
    if not len(long):
        return tuple(np.zeros((5, 0), dtype=np.int64))
    hashes, chosen = rarest_pieces(text)
    inside = np.zeros(len(chosen) + 1, dtype=np.int8)
    inside[offsets[long]] += 1
    inside[offsets[long] + lengths[long] - LENGTH + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    fresh = np.r_[True, (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])]
    at = np.flatnonzero(fresh)
    counts = np.diff(np.r_[at, len(chosen)])
    at, counts = at[inside[at]], counts[inside[at]]
    pieces = hashes[chosen[at]].view(np.int64)
    first = np.flatnonzero(np.r_[True, (pieces[1:] != pieces[:-1]) | (at[1:] != at[:-1] + counts[:-1])])
    again = np.diff(np.r_[first, len(at)]) > 1
    at, counts, pieces = at[first], np.add.reduceat(counts, first), pieces[first]
    docs = np.searchsorted(offsets, at, side="right") - 1
    return docs, at - offsets[docs], counts, pieces, again


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, offsets = _column(batch, "text")
        ids = np.asarray(batch.column("doc_id"))
        first = 0
        while first < len(ids):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, side="right")) - 1)
            low, high = offsets[first], offsets[last]
            for begin in range(low, high, BLOCK):  # more than once for a single long text only
                end = min(begin + BLOCK + LENGTH - 1, high)
                docs, starts, counts, pieces, again = stretches(text[begin:end], offsets[first : last + 1].clip(begin, end) - begin)
                place = starts + begin - low << 32 | again.astype(np.int64) << 31 | counts
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pieces, ids[first:last][docs], place)], names=["piece", "doc_id", "place"])
            first = last


def keep_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of ``piece``, those whose piece occurs again, there or in a neighbouring row."""
    held = None
    for batch in _ended(batches):
        parts = ([held] if held is not None else []) + ([pa.Table.from_batches([batch])] if batch is not None else [])
        if not parts or not len(table := pa.concat_tables(parts)):
            continue
        pieces = table["piece"].to_numpy()
        same = np.r_[False, pieces[1:] == pieces[:-1], False]
        wanted = same[1:] | same[:-1] | (table["place"].to_numpy() >> 31 & 1).astype(bool)
        # the last row waits for the next batch; the one before it stays as its witness
        done = len(pieces) if batch is None else len(pieces) - 1
        first = 1 if held is not None and len(held) == 2 else 0
        chosen = np.flatnonzero(wanted[first:done]) + first
        if len(chosen):
            yield from table.select(["doc_id", "place", "piece"]).take(pa.array(chosen)).combine_chunks().to_batches()
        held = table.slice(max(0, len(pieces) - 2))


def _ended(batches):
    yield from batches
    yield None


def equal_strings(text: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``LENGTH`` bytes occur again, sorted by those bytes, and where each group begins.

    ``room`` is the number of bytes from each position to the end of its stretch. Within a group
    positions ascend.
    """
    size = len(text)
    small = size <= SHARD
    rank, known = None, 0
    alone = np.zeros(size, dtype=bool)
    order = fresh = np.zeros(0, dtype=np.int64)
    for length in STEPS:
        at = np.flatnonzero(room >= length)
        if rank is None:
            key = np.zeros(len(at), dtype=np.int64)
            for i in range(length):
                key = key << 8 | text[at + i]
        else:
            shift = length - known
            at = at[~(alone[at] | alone[at + shift])]
            key = rank[at] * (SHARD if small else size) + rank[at + shift]
        if small:
            packed = np.sort(key * SHARD + at)
            order, key = packed % SHARD, packed // SHARD
        else:
            by = np.argsort(key, kind="stable")
            order, key = at[by], key[by]
        fresh = np.r_[True, key[1:] != key[:-1]][: len(key)]
        single = fresh & np.r_[fresh[1:], True][: len(key)]
        rank = np.zeros(size, dtype=np.int64)
        rank[order] = np.cumsum(fresh) - 1
        alone[:] = True
        alone[order[~single]] = False
        known = length
    return order[~single], fresh[~single]


def _strings(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(text, LENGTH)[at].copy().view(f"S{LENGTH}").ravel()


def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges to remove, from stretches in order of piece, document and start."""

    def search(rows: pa.RecordBatch, earlier: list[np.ndarray] | None) -> pa.RecordBatch:
        """Ranges of one shard; ``earlier`` has the strings of earlier shards of the same piece."""
        text, offsets = _column(rows, "text")
        docs, starts = np.asarray(rows.column("doc_id")), np.asarray(rows.column("start"))
        lengths = np.diff(offsets)
        room = np.repeat(offsets[1:], lengths) - np.arange(len(text))
        order, fresh = equal_strings(text, room)
        repeated = np.zeros(len(text) + 1, dtype=bool)
        repeated[order[~fresh]] = True
        if earlier is not None:
            new = np.flatnonzero((room >= LENGTH) & ~repeated[:-1])
            strings = _strings(text, new)
            for known in earlier:
                found = np.minimum(np.searchsorted(known, strings), len(known) - 1)
                repeated[new[known[found] == strings]] = True
            earlier.append(np.sort(strings[~repeated[new]]))
            if not len(earlier[-1]):
                earlier.pop()
        edges = np.diff(np.r_[False, repeated].astype(np.int8))  # a stretch ends in strings that are too short
        low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        row = np.searchsorted(offsets, low, side="right") - 1
        begin = starts[row] + low - offsets[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[row]), pa.array(begin), pa.array(begin + high - low + LENGTH - 1)], names=["doc_id", "low", "high"]
        )

    held, earlier = None, None
    for batch in _ended(batches):
        if batch is not None and not len(batch):
            continue
        parts = [x for x in (held, batch) if x is not None]
        if not parts:
            continue
        rows = pa.concat_batches(parts)
        keys = np.stack([rows.column(c).to_numpy() for c in ("piece", "doc_id", "start")])
        same = np.r_[False, (keys[:, 1:] == keys[:, :-1]).all(axis=0)]
        if same.any():  # the same place of a document that has several equal rows
            rows, keys = rows.filter(pa.array(~same)), keys[:, ~same]
        begins = np.flatnonzero(np.r_[True, keys[0, 1:] != keys[0, :-1]])
        ends = np.r_[begins[1:], len(rows)]
        sizes = np.cumsum(np.r_[0, np.diff(_column(rows, "text")[1])])
        at = 0
        while at < len(rows):
            if earlier is not None and keys[0, at] != earlier[0]:
                earlier = None
            fits = int(np.searchsorted(sizes, sizes[at] + SHARD, side="right")) - 1
            whole = ends[ends <= fits]
            closed = len(rows) if batch is None else begins[-1]  # rows whose piece has no further row to come
            if earlier is None and len(whole) and whole[-1] > at and min(whole[-1], closed) > at:
                last = min(int(whole[-1]), int(closed))
                yield search(rows.slice(at, last - at), None)
            elif fits >= len(rows) and batch is not None and earlier is None:
                break
            else:  # one piece fills the shard
                last = min(max(fits, at + 1), int(ends[np.searchsorted(begins, at, side="right") - 1]))
                earlier = earlier or (keys[0, at], [])
                yield search(rows.slice(at, last - at), earlier[1])
            at = last
        held = rows.slice(at) if at < len(rows) else None


def keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the byte ranges in ``ranges``, which may overlap."""
    for batch in batches:
        text, offsets = _column(batch, "text")
        lists = batch.column("ranges")
        parts = np.asarray(lists.offsets)
        found = lists.values
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK, side="right")) - 1)
            bounds = offsets[first : last + 1] - offsets[first]
            here = slice(parts[first], parts[last])
            base, limit = (np.repeat(x, np.diff(parts[first : last + 1])) for x in (bounds[:-1], bounds[1:]))
            size = bounds[-1]
            low, high = (np.minimum(base + found.field(c).to_numpy()[here], limit) for c in ("low", "high"))
            edges = np.bincount(low, minlength=size + 1) - np.bincount(high, minlength=size + 1)
            gone = np.cumsum(edges[:size]) > 0
            begins = gone & np.r_[True, ~gone[:-1]][:size]
            starts = bounds[:-1][np.diff(bounds) > 0]
            begins[starts] = gone[starts]  # a run ends with its text
            n_gone, n_spans = (np.diff(np.r_[0, np.cumsum(x)][bounds]) for x in (gone, begins))
            n_bytes = np.diff(bounds)
            ends = np.r_[0, np.cumsum(n_bytes - n_gone)].astype(np.int32)
            kept = text[offsets[first] : offsets[last]][~gone]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(first, last - first),
                pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends), pa.py_buffer(kept)]),
                *[pa.array(x.astype(np.int64)) for x in (n_bytes, n_gone, n_spans)],
            ], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])
            first = last


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    Texts are taken as UTF-8, null as empty. Strings are judged on the input, so overlapping ones all
    go, and none reaches over the end of a document. Rows with the same doc_id count as one
    document if their texts are equal; different texts must not share an id. An empty table gives an
    empty result; further columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    by_id = texts.repartition(parts, "doc_id")  # read by both joins below

    places = texts.mapInArrow(find_stretches, "piece long, doc_id long, place long")
    repeated = places.repartition("piece").sortWithinPartitions("piece").mapInArrow(keep_repeated, "doc_id long, place long, piece long")
    of_doc = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("piece", "place")).alias("places"))

    def cut(text: Column, place: Column) -> Column:
        start, count = F.shiftright(place["place"], 32), place["place"].bitwiseAND(0x7FFFFFFF)
        part = F.substr(text, (start + 1).cast("int"), (count + LENGTH - 1).cast("int"))
        return F.struct(place["piece"].alias("piece"), start.alias("start"), part.alias("text"))

    # The text is handed on as an element of an array, since reading it from the row would copy it for every
    # stretch. The join is a left one like that at the end, and the explode an outer one, which filters no
    # texts before it: so both joins read one shuffle of the texts.
    parts_of_doc = F.get(F.transform(F.array("text"), lambda text: F.transform("places", lambda place: cut(text, place))), F.lit(0))
    moved = by_id.join(of_doc, "doc_id", "left").select("doc_id", F.explode_outer(parts_of_doc).alias("p")).where("p IS NOT NULL")
    moved = moved.select("p.piece", "doc_id", "p.start", "p.text")
    order = ["piece", "doc_id", "start"]
    ranges = moved.repartition("piece").sortWithinPartitions(*order).mapInArrow(find_repeats, "doc_id long, low long, high long")
    removed = ranges.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("low", "high"))).alias("ranges"))

    return by_id.join(removed, "doc_id", "left").mapInArrow(
        keep_rest, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document of the ``documents`` table without repeated passages."""
    return remove_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
