"""Quality rules: simple limits per text, then robust multivariate outliers per language and source.

Every text gets a vector of transformed statistics. For each language and source the minimum
covariance determinant is approached by concentration steps: take the half of the documents nearest to the
current centre, refit centre and covariance on it, and repeat. Several first halves are tried, and the
fit with the least determinant counts. The fewer documents a source has, the more its fit leans on that of its language, and that of a
language on the whole corpus. Documents whose Mahalanobis distance from the final fit is beyond a chi-squared quantile
are rejected. Every step is a partial aggregation over all documents, so a source that holds a
third of them is never gathered in one task; only one row of fitted figures per group comes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import new_work_dir
from starforge.sources.catalog import read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?\"'()+-/:;=@[]^_`{}~\\"
CONTINUATION = bytes(range(0x80, 0xC0))  # second and later bytes of a UTF-8 character

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals", "n_marks")



def _statistics() -> dict[str, tuple[Column, float]]:
    """Each transformed statistic with the least standard deviation that a fit may give it."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    share = lambda c, of=words: F.sqrt(F.col(c) / of)
    return {
        "log_words": (F.log(words), 0.5),
        "log_word_length": (F.log(F.greatest(F.col("word_chars") / words, F.lit(0.1))), 0.05),
        "symbols": (share("n_symbols"), 0.1),
        "repeated_words": (share("n_repeat_words"), 0.1),
        "capitals": (share("n_capitals"), 0.1),
        "marks": (share("n_marks"), 0.1),
    }


def count_text(text: str | None) -> tuple[int, ...]:
    """The figures of ``COUNTS`` for one text; all zero for a null or empty text.

    Words are separated by ASCII white space. A line repeats if it has a word and equals an
    earlier line. Repeated words lie in a window of three words that occurs again in the text.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    without = lambda chars: len(data) - len(data.translate(None, chars))
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(once := set(windows)) < len(windows):
        seen: set = set()
        twice = {w for w in windows if w in seen or seen.add(w)}
        end = 0
        for at, window in enumerate(windows):
            if window in twice:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return (
        len(words), len(data) - without(CONTINUATION) - without(SPACES), without(SYMBOLS),
        len(lines) - len(set(lines)), repeated, len(set(words)), without(CAPITALS), without(MARKS),
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the ``COUNTS`` of every document."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.array([count_text(t) for t in batch["text"]], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pd.concat([batch.drop(columns="text").reset_index(drop=True), pd.DataFrame(counts, columns=COUNTS)], axis=1)

    fields = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("text").cast("string")
    ).mapInPandas(of_batches, fields)


def chi_squared_quantile(share: float, dims: int) -> float:
    """Quantile of the chi-squared distribution by the cube-root normal approximation."""
    spread = 2 / (9 * dims)
    return dims * (1 - spread + NormalDist().inv_cdf(share) * spread**0.5) ** 3


def _distance(dims: int) -> Column:
    """Squared Mahalanobis distance of ``v`` from ``centre`` under the inverse covariance ``inverse``."""
    off = [F.col("v")[i] - F.col("centre")[i] for i in range(dims)]
    return reduce(add, (off[i] * off[j] * F.col("inverse")[i * dims + j] for i in range(dims) for j in range(dims)))


def _first_distances(dims: int, floors: list[float]) -> Column:
    """Three ways to tell how far ``v`` lies from the medians, for three different first halves."""
    low, middle, high = ([F.col("quartiles")[i][k] for i in range(dims)] for k in range(3))
    off = [F.abs(F.col("v")[i] - middle[i]) / F.sqrt(F.pow((high[i] - low[i]) / 1.349, 2) + floors[i] ** 2) for i in range(dims)]
    return F.array(reduce(add, (x * x for x in off)), F.pow(F.greatest(*off), 2), F.pow(reduce(add, off), 2))


def _refit(concentrated: float, floors: list[float], best_only: bool):
    """Function for ``mapInPandas``: centre, inverse covariance and determinant of the nearest rows of every start.

    Rows come as sums per range of distances, and the last range needed counts in part.
    """
    dims = len(floors)
    # a normal half around the centre has a smaller spread than the whole
    inflate = dims / chi_squared_quantile(concentrated, dims)
    upper = np.triu_indices(dims)

    def fit(ranges: list) -> tuple[float, list[float], list[float]]:
        ranges.sort(key=lambda r: r["range"])
        n = np.array([r["n"] for r in ranges], dtype=float)
        wanted = n.sum() * concentrated
        weights = np.clip((wanted - (n.cumsum() - n)) / n, 0, 1) / wanted
        sums = weights @ np.array([r["sums"] for r in ranges])
        centre, spread = sums[:dims], np.zeros((dims, dims))
        spread[upper] = sums[dims:]
        spread = np.triu(spread) + np.triu(spread, 1).T - np.outer(centre, centre)
        spread = spread * inflate + np.diag(np.square(floors))
        return np.linalg.slogdet(spread)[1], centre.tolist(), np.linalg.inv(spread).ravel().tolist()

    def refit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, ranges in zip(batch["fit"], batch["ranges"]):
                fits = [fit([r for r in ranges if r["start"] == start]) for start in sorted({r["start"] for r in ranges})]
                best = min(fits)[0]
                found += [(key, start, *f[1:]) for start, f in enumerate(fits) if not best_only or f[0] == best][: 1 if best_only else None]
            yield pd.DataFrame(found, columns=["fit", "start", "centre", "inverse"])

    return refit


def robust_distances(
    points: DataFrame, floors: list[float], concentrated: float = 0.5, steps: int = 5, prior_rows: float = 50.0
) -> DataFrame:
    """Add ``distance``: the squared robust distance of ``v`` within ``lang`` and ``source``.

    ``points`` has ``lang``, ``source`` and an array ``v`` without nulls; null languages and sources are
    groups like any other. Every group is fitted, and so are every language and the whole table, each from
    three starts, of which the one with the least determinant counts. Centre
    and covariance of a group with n rows count n / (n + ``prior_rows``), those of its language the
    rest; a language is blended with the whole table alike. ``floors`` are the least standard
    deviations of the elements of ``v``. The distance is scaled to have the median of a chi-squared
    variable, by a factor blended in the same way.

    Fits are saved as files, whose size tells Spark whether every task can hold them all; if not, adaptive
    execution splits the rows of the large groups.
    """
    spark = points.sparkSession
    folder = new_work_dir(spark, "robust-fits")

    def saved(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    dims = len(floors)
    level = lambda number, *columns: F.to_json(F.struct(F.lit(number).alias("level"), *columns))
    levels = {"overall": level(0), "in_lang": level(1, "lang"), "own": level(2, "lang", "source")}
    keyed = points.withColumns(levels)
    names = list(levels)
    each_level = F.explode(F.array(*levels)).alias("fit")
    rows = keyed.select(each_level, "v")

    quartiles = [F.percentile_approx(F.col("v")[i], [0.25, 0.5, 0.75]) for i in range(dims)]
    shares = [f"{name}_share" for name in names]
    share = F.when(F.col("fit") == level(0), 1.0).otherwise(F.count("*") / (F.count("*") + prior_rows))
    middles = saved("middles", rows.groupBy("fit").agg(F.array(*quartiles).alias("quartiles"), share.alias("share")))

    each_start = F.posexplode(_first_distances(dims, floors)).alias("start", "distance")
    placed = rows.join(middles, "fit").select("fit", "v", each_start)
    products = [F.col("v")[i] * F.col("v")[j] for i in range(dims) for j in range(i, dims)]
    sums = F.array(*[F.sum(x) for x in [*[F.col("v")[i] for i in range(dims)], *products]])
    for step in range(1, steps + 1):
        near = F.floor(F.log2(F.col("distance") + 1e-6) * 16).cast("int").alias("range")
        moments = placed.groupBy("fit", "start", near).agg(F.count("*").alias("n"), sums.alias("sums"))
        ranges = moments.groupBy("fit").agg(F.collect_list(F.struct("start", "range", "n", "sums")).alias("ranges"))
        refit = _refit(concentrated, floors, best_only=step == steps)
        fits = saved(f"fits{step}", ranges.mapInPandas(refit, "fit string, start int, centre array<double>, inverse array<double>"))
        placed = rows.join(fits, "fit").select("fit", "start", "v", _distance(dims).alias("distance"))

    def blend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centres, inverses = [], []
            for row in batch.to_dict("records"):
                centre, spread = 0.0, 0.0
                for name in names:
                    share = row[f"{name}_share"]
                    centre = share * row[f"{name}_centre"] + (1 - share) * centre
                    spread = share * np.linalg.inv(row[f"{name}_inverse"].reshape(dims, dims)) + (1 - share) * spread
                centres.append(centre.tolist())
                inverses.append(np.linalg.inv(spread).ravel().tolist())
            yield batch[[*names, *shares]].assign(centre=centres, inverse=inverses)

    def look_up(groups: DataFrame, figures: DataFrame) -> DataFrame:
        for name in names:
            groups = groups.join(figures.select([F.col(c).alias(name if c == "fit" else f"{name}_{c}") for c in figures.columns]), name)
        return groups

    fits = fits.drop("start").join(middles.select("fit", "share"), "fit")
    fields = ", ".join([*(f"{c} string" for c in names), *(f"{c} double" for c in shares), "centre array<double>", "inverse array<double>"])
    blended = saved("blended", look_up(keyed.select(*names).distinct(), fits).mapInPandas(blend, fields))

    placed = keyed.drop("overall", "in_lang").join(blended, "own").withColumn("distance", _distance(dims))
    excess = F.log(F.greatest(F.percentile_approx("distance", 0.5) / chi_squared_quantile(0.5, dims), F.lit(1.0)))
    excesses = saved("excesses", placed.select(each_level, "distance").groupBy("fit").agg(excess.alias("excess")))
    log_scale = reduce(lambda rest, c: F.col(f"{c}_share") * F.col(f"{c}_excess") + (1 - F.col(f"{c}_share")) * rest, names, F.lit(0.0))
    scales = saved("scales", look_up(blended, excesses).select("own", log_scale.alias("log_scale")))
    return placed.join(scales, "own").withColumn(
        "distance", F.col("distance") / F.exp("log_scale")
    ).drop(*names, *shares, "centre", "inverse", "log_scale")


def judge_quality(docs: DataFrame, false_alarms: float = 1e-9) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated three-word windows. Null and
    empty texts have no words and so fail. The others are kept unless a normal document of their
    language and source would lie so far out with a probability under ``false_alarms``. An empty
    table gives an empty result; further columns are ignored.
    """
    spark = docs.sparkSession
    saved = new_work_dir(spark, "text-counts")
    text_counts(docs).write.parquet(saved)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = spark.read.parquet(saved).withColumn("base_failed", failed)
    statistics = _statistics()
    points = counted.where("not base_failed").withColumn("v", F.array(*[x for x, _ in statistics.values()]))
    judged = robust_distances(points, [floor for _, floor in statistics.values()]).drop("v")
    limit = chi_squared_quantile(1 - false_alarms, len(statistics))
    both = judged.unionByName(counted.where("base_failed").withColumn("distance", F.lit(None).cast("double")))
    return both.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    return judge_quality(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
