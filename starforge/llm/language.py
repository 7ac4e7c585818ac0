"""Identify the language of texts by the nearest of several centroids per language.

A text is a vector of counts of its hashed byte n-grams, weighted by inverse document frequency and
scaled to length 1. The labelled sample of each language is clustered, so that its different kinds of
text get centroids of their own. A text gets the language of the centroid with the largest cosine.
It is rejected if that cosine lies under what nearly all of the centroid's own texts reach.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import new_work_dir
from starforge.sources.catalog import read_table

FEATURES = 4096
LENGTHS = (2, 3, 4)  # bytes of an n-gram
SAMPLED = 1000  # labelled documents per language, at most, that the centroids are fitted on
CENTROIDS = 4  # per language
LEAST_SHARE = 0.05  # of a language's sample; smaller clusters are mostly wrongly labelled texts
OUTLIERS = 0.01  # share of a centroid's own texts that its limit would reject

_LETTERS = re.compile(r"[^\W\d_]+")


def has_letter(text: str) -> bool:
    return any(any(map(str.isalpha, m[0])) for m in _LETTERS.finditer(text))


def count_ngrams(text: str | None) -> np.ndarray:
    """Counts of the hashed n-grams of a text's lower-cased bytes; digits and ASCII marks count as spaces."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    data = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint32)
    counts = np.zeros(FEATURES, dtype=np.float32)
    for n in LENGTHS:
        if len(data) >= n:
            gram = np.zeros(len(data) - n + 1, dtype=np.uint32)
            for i in range(n):
                gram = gram << 8 | data[i : len(data) - n + 1 + i]
            counts += np.bincount((gram * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(20), minlength=FEATURES)
    return counts


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and the least cosine accepted for each.

    Clusters with under ``LEAST_SHARE`` of the vectors are left out.
    """
    centres = vectors[:1]
    while len(centres) < min(count, len(vectors)):  # start from texts far from one another
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        own = np.argmax(vectors @ centres.T, axis=1)
        centres = unit_rows(np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))]))
    sizes = np.bincount(np.argmax(vectors @ centres.T, axis=1), minlength=len(centres))
    centres = centres[sizes >= min(LEAST_SHARE * len(vectors), sizes.max())]
    cosines = vectors @ centres.T
    own = np.argmax(cosines, axis=1)
    limits = [np.quantile(cosines[own == c, c], OUTLIERS) if (own == c).any() else 1.0 for c in range(len(centres))]
    return centres, np.array(limits)


@dataclass
class LanguageModel:
    """Fitted centroids; its size depends on the number of languages only."""

    languages: list[str]
    centres: np.ndarray
    limits: np.ndarray
    idf: np.ndarray


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on ``doc_id``, ``text`` and ``lang``; rows with a null language or text are left out.

    At most ``SAMPLED`` documents of each language are used, in the order of a hash of doc_id.
    """
    spark = labelled.sparkSession
    known = labelled.where("lang is not null and text is not null")
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang", F.row_number().over(drawn).alias("r")).where(F.col("r") <= SAMPLED)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "counts": [count_ngrams(t).tobytes() for t in batch["text"]]})

    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            for counts in batch["counts"]:
                seen += np.frombuffer(counts, np.float32) > 0
                rows += 1
        yield pd.DataFrame({"feature": np.arange(-1, FEATURES), "n": np.r_[rows, seen]})

    saved = new_work_dir(spark, "language-sample")
    sampled = known.select("doc_id", F.col("text").cast("string")).join(chosen.select("doc_id", "lang").distinct(), "doc_id")
    sampled.select("lang", "text").mapInPandas(profile, "lang string, counts binary").write.parquet(saved)
    profiles = spark.read.parquet(saved)
    seen = np.zeros(FEATURES + 1)
    for feature, n in profiles.mapInPandas(present, "feature int, n long").groupBy("feature").agg(F.sum("n")).collect():
        seen[feature + 1] = n
    idf = np.log((1 + seen[0]) / (1 + seen[1:])).astype(np.float32) + 1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        vectors = unit_rows(np.stack([np.frombuffer(c, np.float32) for c in group.sort_values("counts")["counts"]]) * idf)
        centres, limits = cluster(vectors, CENTROIDS)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [c.astype(np.float32).tobytes() for c in centres], "limit": limits})

    fitted = profiles.groupBy("lang").applyInPandas(centroids, "lang string, centre binary, limit double").orderBy("lang", "limit").collect()
    centres = np.stack([np.frombuffer(r.centre, np.float32) for r in fitted]) if fitted else np.zeros((0, FEATURES), np.float32)
    return LanguageModel([r.lang for r in fitted], centres, np.array([r.limit for r in fitted]), idf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``accepted`` for every document.

    Texts that are null or have no letter are ``und`` with score 0 and not accepted, as is every text
    under a model without languages. Only the text is looked at.
    """

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.iloc[at : at + 256]
                languages, scores, accepted = ["und"] * len(some), np.zeros(len(some)), np.zeros(len(some), dtype=bool)
                spoken = [i for i, t in enumerate(some["text"]) if t and has_letter(t)] if model.languages else []
                if spoken:
                    vectors = unit_rows(np.stack([count_ngrams(some["text"].iloc[i]) for i in spoken]) * model.idf)
                    cosines = vectors @ model.centres.T
                    best = np.argmax(cosines, axis=1)
                    scores[spoken] = np.clip(cosines[np.arange(len(best)), best], 0, 1)
                    accepted[spoken] = scores[spoken] >= model.limits[best]
                    for i, b in zip(spoken, best):
                        languages[i] = model.languages[b]
                yield pd.DataFrame({"doc_id": some["doc_id"].to_numpy(), "lang_pred": languages, "score": scores, "accepted": accepted})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        of_batches, "doc_id long, lang_pred string, score double, accepted boolean"
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document of the ``documents`` table; a quarter, by id, is held out of fitting."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
