"""CSV and JSON sources: round trips and the typing rules of log loads."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F
from starforge.sources import files


def test_quoted_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up values with commas, quotes, newlines, padding, Unicode, blanks and nulls.
    rows = [("a,b", ' "q" ', None, "", "line1\nline2", "É  "), (None, None, "x", " ", "", "ok")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    path = os.path.join(scratch, "csv")
    files.write_quoted_csv(df.repartition(2), path)
    back = files.read_csv_text(spark, path, df.columns)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.startswith("part"))
    assert text.count('"a","b","c","d","e","f"') == 2 or text.count('"a","b","c","d","e","f"') == 1
    assert '""q""' in text


def test_csv_typed_scan_by_position(spark, scratch):
    df = spark.createDataFrame([("x", "12", "1.5"), ("y", "oops", "")], "a string, b string, c string")
    path = os.path.join(scratch, "typed")
    files.write_quoted_csv(df, path)
    got = files.read_csv_typed(spark, path, {"n": (1, "int"), "name": (0, "string"), "f": (2, "float")}, 3)
    assert sorted(map(tuple, got.collect()), key=str) == [(12, "x", 1.5), (None, "y", None)]


def _write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_file_inventory_skips_empty_and_other_patterns(spark, scratch):
    root = os.path.join(scratch, "inv")
    _write_lines(os.path.join(root, "x", "a.json"), ["{}"])
    _write_lines(os.path.join(root, "b.txt"), ["no"])
    os.makedirs(os.path.join(root, "y"), exist_ok=True)
    open(os.path.join(root, "y", "empty.json"), "w").close()
    got = [(r.path, r.bytes) for r in files.file_inventory(spark, root).collect()]
    assert got == [("x/a.json", 3)]


def test_line_numbers_across_file_splits(spark, scratch):
    root = os.path.join(scratch, "split")
    expect = []
    for f in range(3):
        # Made-up lines, some blank, long enough that each file spans several splits.
        lines = [f'{{"f": {f}, "i": {i}, "pad": "{"x" * (i % 40)}"}}' if i % 17 else "" for i in range(1, 400)]
        _write_lines(os.path.join(root, f"sub{f}", f"file{f}.json"), lines)
        expect += [(f"file{f}.json", i + 1, line) for i, line in enumerate(lines) if line.strip()]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = files.read_placed_lines(spark, root).checkpoint()
        numbered = files.number_lines(lines.where("trim(line) != ''"), lines.drop("line"))
        got = [(r.file_path.rsplit("/", 1)[1], r.line_number, r.line) for r in numbered.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == sorted(expect)


def test_long_csv_is_cut_into_files_that_each_have_a_header(spark, scratch):
    rows = spark.range(0, 25, 1, 2).select(F.col("id").cast("string").alias("id"), F.lit("a\nb").alias("text"))
    files.write_quoted_csv(rows, f"{scratch}/csv", rows_per_file=5)
    read = files.read_csv_text(spark, f"{scratch}/csv", ["id", "text"])
    assert sorted(int(r.id) for r in read.collect()) == list(range(25))
    assert {r.text for r in read.collect()} == {"a\nb"}
    assert max(r["count"] for r in read.groupBy(F.input_file_name()).count().collect()) == 5


def test_whole_files_are_read_as_the_text_reader_does(spark, scratch):
    root = os.path.join(scratch, "whole", "a b+c")
    os.makedirs(root)
    # Made-up contents: a byte order mark, bytes that are no text, a compressed file.
    contents = {"plain.json": "é\n".encode(), "mark.json": "\ufeff{}".encode(), "odd.json": b"\xff{", "packed.json.gz": gzip.compress(b"{}\n")}
    for name, data in contents.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)
    rows = files.read_whole_files(spark, os.path.dirname(root)).selectExpr("file_path", "hex(value)").collect()
    got = {os.path.basename(path): bytes.fromhex(value) for path, value in rows}
    assert got == {"plain.json": "é\n".encode(), "mark.json": b"{}", "odd.json": b"\xff{", "packed.json.gz": b"{}\n"}
    assert all(os.path.dirname(path).endswith("/whole/a b+c") for path, _ in rows)


def test_many_small_song_files_take_few_tasks(spark, scratch):
    root = os.path.join(scratch, "many")
    os.makedirs(root)
    for i in range(200):  # made-up songs
        with open(os.path.join(root, f"{i}.json"), "w") as f:
            f.write('{"song_id": "S%d"}' % i)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        for songs in (files.load_song_files(spark, root), files.parse_song_files(spark, root)):
            assert songs.select(F.spark_partition_id()).distinct().count() <= 2
            assert songs.select("song_id").distinct().count() == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_song_texts_are_parsed_after_their_files_share_tasks(spark, scratch):
    with open(os.path.join(scratch, "song.json"), "w") as f:  # a made-up song
        f.write('{"song_id": "S1"}')
    steps = files.parse_song_files(spark, scratch)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    shared = next(i for i, step in enumerate(steps) if "Repartition" in step)
    assert all(i < shared for i, step in enumerate(steps) if "from_json(" in step)
