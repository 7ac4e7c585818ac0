"""File sources and sinks for event logs: CSV folders, JSON lines, song JSON, file listings.

All readers take a root folder and read every matching file below it (recursively), so a
dataset laid out as ``log_data/YYYY-MM-DD/shard-N.json`` or nested CSV folders is read in
one parallel scan. Schemas are declared, never inferred.

CSV follows the usual spreadsheet conventions: a header line, fields in double quotes with
inner quotes doubled, padding and newlines kept. An empty unquoted field is null and a
quoted empty field is the empty string, so a write followed by a read returns every value.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.text import text_to_number

# A null marker that never occurs in text, so unquoted empty fields read as null while
# quoted empty fields read as ''.
_NO_NULL_TOKEN = "\u0001"

# Rows of one written CSV file. Fields may hold newlines, so a file is read by one task from start to end.
CSV_ROWS_PER_FILE = 200_000


def source_path() -> Column:
    """The path of the file that a row was read from, as it is spelled in its folder.

    The metadata column writes a space as ``%20``; a plus sign stands for itself there.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def relative_path(path: Column, root: str) -> Column:
    """``path`` relative to ``root`` (scheme and root prefix removed)."""
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    at = F.position(F.lit(root_path), path)
    return F.when(at > 0, F.substr(path, at + len(root_path))).otherwise(path)


# ---- CSV --------------------------------------------------------------------------------


def double_text(value: Column) -> Column:
    """A double as plain decimal text (1770526848581.0 rather than 1.770526848581E12).

    Spark's own text form of large or small doubles uses an exponent. The shortest digits
    are kept; values whose plain form would not read back to the same double (very small
    magnitudes, NaN, infinities) keep Spark's text.
    """
    spark_text = value.cast("string")
    exact = spark_text.try_cast("decimal(38,18)")
    plain = F.regexp_replace(F.regexp_replace(exact.cast("string"), "0+$", ""), r"\.$", ".0")
    same = exact.isNotNull() & (exact.cast("double") == value)
    return F.when(same, plain).otherwise(spark_text)


def _csv_field(c: str, dtype: T.DataType | None = None) -> Column:
    text = double_text(F.col(c)) if isinstance(dtype, T.DoubleType) else F.col(c).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).otherwise(quoted)


def write_quoted_csv(df: DataFrame, path: str, rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Write ``df`` as CSV: header, every field quoted, inner quotes doubled, null as empty.

    Doubles are written in plain decimal form (see :func:`double_text`).

    Lines are formatted with built-in string functions and written with the text writer;
    each task starts a new file after ``rows_per_file`` rows and puts the header before every file's first
    line. The writer's own CSV quoting cannot tell null from '' when every field is quoted, hence the formatting.
    """
    header = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    line = F.concat_ws(",", *[_csv_field(f.name, f.dataType) for f in df.schema.fields])
    pid = F.spark_partition_id().cast("long")
    first = (F.monotonically_increasing_id() - F.shiftleft(pid, 33)) % rows_per_file == 0
    text = F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line)
    df.select(text.alias("value")).write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).text(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Every data row of every CSV file under ``path``, all ``columns`` as text.

    Header lines are skipped; fields may hold commas, doubled quotes, newlines and padding,
    which are kept exactly.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TOKEN)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_typed(
    spark: SparkSession, path: str, fields: Mapping[str, tuple[int, str]], width: int
) -> DataFrame:
    """Pick CSV fields by position and convert them: ``{name: (position, type)}``.

    ``width`` is the number of fields per line. A value that does not convert gives null.
    """
    raw = read_csv_text(spark, path, [f"_c{i}" for i in range(width)])
    cols = []
    for name, (pos, dtype) in fields.items():
        src = F.col(f"_c{pos}")
        cols.append((src if dtype == "string" else src.try_cast(dtype)).alias(name))
    return raw.select(*cols)


# ---- JSON lines ---------------------------------------------------------------------------

LOG_COLUMNS: dict[str, str] = {
    "artist": "string", "auth": "string", "first_name": "string", "gender": "string",
    "item_in_session": "int", "last_name": "string", "length": "double", "level": "string",
    "location": "string", "method": "string", "page": "string", "registration": "double",
    "session_id": "bigint", "song": "string", "status": "smallint", "ts": "bigint",
    "user_agent": "string", "user_id": "bigint",
}
# Declared widths, in characters, of the staged log's text columns.
LOG_WIDTHS: dict[str, int] = {
    "first_name": 25, "last_name": 25, "gender": 1, "level": 4, "auth": 10, "method": 4,
}
# Keys of the client's JSON log lines, matched to staging columns ignoring case.
LOG_KEYS: dict[str, str] = {
    "artist": "artist", "auth": "auth", "first_name": "firstName", "gender": "gender",
    "item_in_session": "itemInSession", "last_name": "lastName", "length": "length",
    "level": "level", "location": "location", "method": "method", "page": "page",
    "registration": "registration", "session_id": "sessionId", "song": "song",
    "status": "status", "ts": "ts", "user_agent": "userAgent", "user_id": "userId",
}


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path`` with the file's path: (file_path, line)."""
    return (
        spark.read.option("recursiveFileLookup", True).text(path)
        .select(source_path().alias("file_path"), F.col("value").alias("line"))
        .where(F.trim(F.col("line")) != F.lit(""))
    )


def _split_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        source_path().alias("file_path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )


def place_lines(lines: DataFrame) -> DataFrame:
    """``lines`` of files (file_path, block, line) with a ``row`` that grows line by line within a split."""
    return lines.withColumn("row", F.monotonically_increasing_id())


def read_placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line, blank ones too, of the files under ``path``: (file_path, block, line, row).

    Files are read as ordinary splittable text, so a large file is spread over many tasks.
    ``block`` is where the line's file split starts; :func:`number_lines` turns it and ``row`` into line
    numbers.
    """
    return place_lines(_split_lines(spark.read.option("recursiveFileLookup", True).text(path)))


def new_lines(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of the lines of files arriving under ``path``, for :func:`place_lines` batch by batch.

    Its checkpoint knows which files were read, whatever their age, at most ``max_files`` at a time.
    """
    reader = spark.readStream.option("recursiveFileLookup", True).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _split_lines(reader.text(path))


def number_lines(wanted: DataFrame, every_line: DataFrame) -> DataFrame:
    """``wanted`` with its lines' ``line_number`` from 1 in place of ``block`` and ``row``.

    ``every_line`` holds the places of all lines of the same read. Each split counts its lines, a
    running sum over the splits of a file gives each split's first line number, and a line adds its
    position inside its split. Only ``wanted`` rows are joined, so numbering a few lines is cheap.
    """
    splits = (
        every_line.join(wanted.select("file_path").distinct(), "file_path", "left_semi")
        .groupBy("file_path", "block")
        .agg(F.min("row").alias("_first_row"), F.count(F.lit(1)).alias("_lines"))
    )
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "block", "_first_row",
        F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset"),
    )
    number = (F.col("_offset") + F.col("row") - F.col("_first_row") + 1).cast("long")
    return wanted.join(offsets, ["file_path", "block"]).withColumn("line_number", number).drop(
        "block", "row", "_first_row", "_offset"
    )


def json_object_text(line: Column) -> Column:
    """The line's top-level JSON object as a map of key -> value text; null when not an object.

    String values are unquoted; numbers, booleans, arrays and objects keep their JSON text.
    """
    return F.from_json(line, T.MapType(T.StringType(), T.StringType()), {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})


def lower_case_keys(obj: Column) -> Column:
    """The parsed object with lower-case keys, or null when two keys differ only in case.

    Lower-casing once lets each column be a plain map lookup; objects whose keys would
    collide (rare) fall back to :func:`value_by_key`, which takes the first match.
    """
    lowered = F.transform(F.map_keys(obj), lambda k: F.lower(k))
    unique = F.size(F.array_distinct(lowered)) == F.size(lowered)
    return F.when(obj.isNotNull() & unique, F.map_from_arrays(lowered, F.map_values(obj)))


def value_by_key(obj: Column, key: str) -> Column:
    """The value of ``key`` in a parsed object, matching the key ignoring case."""
    wanted = key.lower()
    matches = F.map_values(F.map_filter(obj, lambda k, v: F.lower(k) == F.lit(wanted)))
    return F.get(matches, 0)


def value_by_path(line: Column, variant: Column, json_path: str) -> Column:
    """The value at ``json_path`` (case-sensitive, e.g. ``$.userId``) as text, null if absent.

    An object that repeats a key has no variant form; its value is the first of the repeated ones.
    """
    return F.when(variant.isNotNull(), F.try_variant_get(variant, json_path, "string")).otherwise(
        F.get_json_object(line, json_path)
    )


def typed_columns(
    texts: Mapping[str, Column], types: Mapping[str, str]
) -> tuple[list[Column], list[tuple[str, Column, Column]]]:
    """Convert text values to the staging types.

    Returns the typed columns and, per number column, (name, raw text, failed) where
    ``failed`` is true when non-blank text does not convert (blank is null, not an error). It looks at the
    typed column, so it belongs to a later ``select`` and no text is converted twice.
    """
    typed, checks = [], []
    for name, dtype in types.items():
        raw = texts[name]
        if dtype == "string":
            typed.append(raw.alias(name))
            continue
        typed.append(text_to_number(raw, dtype).alias(name))
        checks.append((name, raw, raw.isNotNull() & (raw != F.lit("")) & F.col(name).isNull()))
    return typed, checks


def parse_log_by_name(lines: DataFrame, keys: Mapping[str, str] = LOG_KEYS) -> DataFrame:
    """Parse JSON log lines by key name (ignoring key case).

    Adds ``_parsed`` (the line is a JSON object), ``_type_error`` (a declared number's
    non-blank text does not convert), ``_raw`` (each column's text as sent) and the typed
    staging columns. Each line is parsed once.
    """
    obj = json_object_text(F.col("line"))
    expected = F.array(*[F.lit(k) for k in keys.values()])
    # Lines whose keys are all spelled as expected take plain map lookups; only the others
    # pay for matching keys ignoring case.
    exact = F.size(F.array_except(F.map_keys(F.col("_obj")), expected)) == 0
    with_obj = (
        lines.withColumn("_obj", obj)
        .withColumn("_exact", F.coalesce(exact, F.lit(False)))
        .withColumn("_lobj", F.when(~F.col("_exact"), lower_case_keys(F.col("_obj"))))
    )

    def text(key: str) -> Column:
        return (
            F.when(F.col("_exact"), F.try_element_at(F.col("_obj"), F.lit(key)))
            .when(F.col("_lobj").isNotNull(), F.try_element_at(F.col("_lobj"), F.lit(key.lower())))
            .otherwise(value_by_key(F.col("_obj"), key))
        )

    texts = {name: text(key) for name, key in keys.items()}
    with_raw = with_obj.select(
        "*",
        F.col("_obj").isNotNull().alias("_parsed"),
        F.struct(*[t.alias(n) for n, t in texts.items()]).alias("_raw"),
    ).drop("_obj", "_exact", "_lobj")
    raw = {name: F.col(f"_raw.{name}") for name in keys}
    typed, checks = typed_columns(raw, LOG_COLUMNS)
    bad_type = F.lit(False)
    for _, _, failed in checks:
        bad_type = bad_type | F.coalesce(failed, F.lit(False))
    return with_raw.select("*", *typed).withColumn("_type_error", bad_type)


def parse_log_by_path(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Parse JSON log lines through an ordered path list, one path per staging column."""
    if len(paths) != len(LOG_COLUMNS):
        raise ValueError(f"need {len(LOG_COLUMNS)} JSON paths, one per staging column, got {len(paths)}")
    v = F.try_parse_json(F.col("line"))
    is_object = F.when(F.col("_v").isNotNull(), F.ltrim(F.col("line")).startswith("{")).otherwise(
        json_object_text(F.col("line")).isNotNull()
    )
    with_v = lines.withColumn("_v", v)
    texts = [value_by_path(F.col("line"), F.col("_v"), p).alias(name) for name, p in zip(LOG_COLUMNS, paths)]
    with_raw = with_v.select("*", is_object.alias("_parsed"), F.struct(*texts).alias("_raw")).drop("_v")
    typed, checks = typed_columns({name: F.col(f"_raw.{name}") for name in LOG_COLUMNS}, LOG_COLUMNS)
    bad_type = F.lit(False)
    for _, _, failed in checks:
        bad_type = bad_type | F.coalesce(failed, F.lit(False))
    return with_raw.select("*", *typed).withColumn("_type_error", bad_type).drop("_raw")


def accepted_rows(parsed: DataFrame, accepted: Column, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the ``parsed`` rows for which ``accepted`` holds, each line being parsed once.

    Spark moves a plain filter below the parsing it depends on, where it parses the line again for every
    column it looks at. Rows that come out of an array, empty for the others, leave the parsing alone.
    """
    return parsed.select(F.inline(F.when(accepted, F.array(F.struct(*columns)))))


def load_log_by_name(spark: SparkSession, path: str) -> DataFrame:
    """Accepted log lines under ``path`` as typed staging rows (keys matched ignoring case).

    Lines that are not JSON objects, or carry a non-number where a number is declared, are
    rejects and are left out (see :func:`starforge.plans.log_loads.load_error_report`).
    """
    parsed = parse_log_by_name(read_json_lines(spark, path))
    return accepted_rows(parsed, F.col("_parsed") & ~F.col("_type_error"), LOG_COLUMNS)


def load_log_by_path(spark: SparkSession, path: str, paths: Sequence[str]) -> DataFrame:
    """Accepted log lines under ``path``, one JSON path per staging column."""
    parsed = parse_log_by_path(read_json_lines(spark, path), paths)
    return accepted_rows(parsed, F.col("_parsed") & ~F.col("_type_error"), LOG_COLUMNS)


SONG_SCHEMA = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.ShortType()),
])

SONG_COLUMNS: dict[str, str] = {f.name: f.dataType.simpleString() for f in SONG_SCHEMA.fields}
# Declared widths, in characters, of the staged songs' ids.
SONG_WIDTHS: dict[str, int] = {"song_id": 20, "artist_id": 20}
# Names of files that Spark's text reader unpacks.
_PACKED_NAME = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def _in_fewer_tasks(rows: DataFrame) -> DataFrame:
    """``rows`` of many small files in no more tasks than a shuffle has.

    A scan gives each task about thirty files, however small, so starting tasks and writing what each of
    them found would take longer than reading. What is computed after this step is prepared once a task,
    what is computed before it once for every thirty files.
    """
    return rows.coalesce(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def load_song_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per song JSON file under ``path`` (one object per file), keys as column names."""
    return _in_fewer_tasks(
        spark.read.schema(SONG_SCHEMA)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .json(path)
    )


FILE_VERSION = ("file_path", "modified", "bytes")


def _file_version() -> list[Column]:
    return [
        source_path().alias("file_path"), F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_size").alias("bytes"),
    ]


def file_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` with what changes when it is written again; no content is read."""
    listed = spark.read.option("recursiveFileLookup", True).format("binaryFile").load(path)
    return _in_fewer_tasks(listed.select(*_file_version()))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as one row: (file_path, modified, bytes, value), compressed files unpacked.

    Files are read as bytes, which costs a fifth of the text reader's time for a small file. Only the text reader
    unpacks, so it reads the compressed ones; their names are looked up in the listing, not in the files.
    """
    folder = spark.read.option("recursiveFileLookup", True)
    content = folder.format("binaryFile").load(path)
    packed = F.col("_metadata.file_name").rlike(_PACKED_NAME)
    text = F.col("content").cast("string")
    unmarked = F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)  # without a byte order mark
    whole = content.where(~packed).select(*_file_version(), unmarked.alias("value"))
    if content.where(packed).select("path").isEmpty():
        return whole
    unpacked = folder.option("wholetext", True).format("text").load(path).where(packed)
    return whole.unionByName(unpacked.select(*_file_version(), "value"))


def parse_song_files(spark: SparkSession, path: str) -> DataFrame:
    """Every song file under ``path`` with what is needed to check it.

    (file_path, modified, bytes, ``_parsed``: the file is one JSON object, ``_raw``: each column's text as
    written, and the typed song columns, null where the text doesn't convert).
    """
    text = F.col("value")
    one_object = F.ltrim(text).startswith("{") & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
    objects = _in_fewer_tasks(read_whole_files(spark, path)).select(
        *FILE_VERSION,
        F.coalesce(one_object, F.lit(False)).alias("_parsed"),
        json_object_text(text).alias("_obj"),
    )
    values = [F.when(F.col("_parsed"), F.try_element_at("_obj", F.lit(name))).alias(name) for name in SONG_COLUMNS]
    rows = objects.select(*FILE_VERSION, "_parsed", F.struct(*values).alias("_raw"))
    typed, _ = typed_columns({name: F.col(f"_raw.{name}") for name in SONG_COLUMNS}, SONG_COLUMNS)
    return rows.select("*", *typed)


# ---- file listing ---------------------------------------------------------------------------


def file_inventory(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """Non-empty files under ``root`` whose name matches ``pattern``: (path, bytes).

    Uses the binary file source with only path and length selected, so file contents are
    never read; the listing itself runs as a parallel Spark job over the folder tree.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", "length")
    )
    return files.where(F.col("length") > 0).select(
        relative_path(F.col("path"), root).alias("path"), F.col("length").cast("long").alias("bytes")
    )
