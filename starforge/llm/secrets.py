"""Find secrets in texts: three fixed rules, and a character model for random strings.

Long tokens are judged by two first-order Markov chains over characters, one of random strings
and one of ordinary identifiers. A token is a secret if random strings explain it better by a
clear margin (the log-likelihood ratio). Everything is built from Spark's own functions. The
model is a table over pairs of the characters of ``ALPHABET``, so its size doesn't depend on the
data.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.catalog import read_table

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
LONG_TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
WIDTH = len(ALPHABET) + 1  # place 0 is for all other characters
TRAINING_DOCUMENTS = 2000  # about as many documents give the ordinary identifiers
TRAINING_STRINGS = 2000  # of each kind of random string
MARGIN = 12.0  # least log-likelihood ratio (natural) of a secret

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Training strings ``token``, ``is_random``: digests in three alphabets, and words of ``docs``.

    The words come from a hash sample of about ``TRAINING_DOCUMENTS`` documents, without what the
    fixed rules call a secret.
    """
    share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
    sampled = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    text = F.col("text").cast("string")
    for pattern in (ASSIGNMENT, ACCESS_KEY, HEX_STRING):
        text = F.regexp_replace(text, pattern, " ")
    words = F.explode(F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9+/_-]{4,}"), F.lit(0)))
    digest = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.translate(F.base64(F.unhex(digest)), "=", "")
    return (
        docs.sparkSession.range(TRAINING_STRINGS)
        .select(F.explode(F.array(digest, mixed, F.upper(mixed))).alias("token"), F.lit(True).alias("is_random"))
        .union(sampled.select(words.alias("token"), F.lit(False)))
    )


def train_ratio_table(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios, random to ordinary, of every pair of neighbouring characters.

    ``samples`` has ``token`` and ``is_random``. Unseen pairs count once in either class, so that
    empty samples give ratios of zero.
    """
    places = samples.where("length(token) > 1").select("is_random", _places(F.col("token")).alias("places"))
    following = F.arrays_zip(F.col("places").alias("a"), F.slice("places", 2, F.size("places")).alias("b"))
    pairs = places.select("is_random", F.explode(following).alias("pair")).select("is_random", "pair.*").where("b IS NOT NULL")
    seen = {(r.is_random, r.a, r.b): r.n for r in pairs.groupBy("is_random", "a", "b").agg(F.count("*").alias("n")).collect()}
    cells = range(WIDTH)
    totals = {(c, a): sum(seen.get((c, a, b), 0) + 1 for b in cells) for c in (True, False) for a in cells}
    return [
        log((seen.get((True, a, b), 0) + 1) / totals[True, a]) - log((seen.get((False, a, b), 0) + 1) / totals[False, a])
        for a in cells for b in cells
    ]


def _places(token: Column) -> Column:
    """The place in ``ALPHABET`` of each character, from 1; 0 for all other characters."""
    return F.transform(F.regexp_extract_all(token, F.lit("(?s)."), F.lit(0)), lambda c: F.position(c, F.lit(ALPHABET)))


def randomness(token: Column, table: list[float]) -> Column:
    """Log-likelihood ratio of a token: above zero if it looks random."""
    ratios = F.split(F.lit(",".join(f"{x:.6f}" for x in table)), ",").cast("array<double>")

    def step(state: Column, place: Column) -> Column:
        ratio = F.when(state["last"] >= 0, F.get(ratios, state["last"] * WIDTH + place)).otherwise(0.0)
        return F.struct(place.alias("last"), (state["total"] + ratio).alias("total"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(_places(token), start, step, lambda state: state["total"])


def _matches(pattern: str, kind: str, holds) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` in ``text`` for which ``holds``.

    The text between the matches is cut out as well: running sums of both lengths are positions.
    """
    text = F.col("text")
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, 2 if kind == "assign" else 0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("hit"), value.alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        good = part["hit"].isNotNull() & holds(part["value"])
        spans = F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, table: list[float]) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: arrays of (start, kind, end) in order of start.

    Positions count characters from 0, the end is exclusive, and ``kind`` is a place in
    ``KINDS``. ``spans`` adds the random-looking tokens that the fixed rules don't cover to the last
    character, so spans may overlap. A null text counts as empty; a text without secrets has empty
    arrays. ``table`` comes from ``train_ratio_table``.
    """
    always = lambda value: F.lit(True)
    rules = F.concat(
        _matches(ASSIGNMENT, "assign", lambda value: F.length(value) >= 6),
        _matches(ACCESS_KEY, "access", always),
        _matches(HEX_STRING, "hex", always),
    )
    random = _matches(LONG_TOKEN, "random", lambda value: randomness(value, table) >= MARGIN)
    reach = lambda at, b: F.when(b["start"] <= at, F.greatest(at, b["end"])).otherwise(at)
    uncovered = lambda a: F.aggregate("base_spans", a["start"], reach) < a["end"]
    return (
        docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
        .withColumn("base_spans", F.array_sort(rules))
        .withColumn("spans", F.array_sort(F.concat("base_spans", F.filter(random, uncovered))))
    )


def redact_secrets(docs: DataFrame, table: list[float], mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping secrets get one mark.

    All columns stay, and so do null texts. ``n_chars``, where present, follows the new text.
    """
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("row"), "text"), table)

    def step(state: Column, span: Column) -> Column:
        between = F.substr("text", state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.when(span["start"] >= state["at"], F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("out"))

    rest = lambda s: F.concat(s["out"], F.substr("text", s["at"] + 1, F.length("text")))
    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, rest)
    has_secret = F.size("spans") > 0
    found = found.withColumn("clean", F.when(has_secret, clean))
    changed = {"text": F.when(has_secret, F.col("clean")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        length = F.length("clean").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(has_secret, length).otherwise(F.col("row.n_chars"))
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document of the ``documents`` table, counted and listed by position."""
    docs = read_table(spark, source_dir, "documents")
    found = find_secrets(docs, train_ratio_table(labelled_strings(docs)))

    def count(kind: int) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return found.select(
        "doc_id", count(0), count(1), count(2), F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )
