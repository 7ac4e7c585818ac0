"""Nearest neighbours by largest inner product, over shifted Hilbert curves.

Every vector is projected and ordered along several Hilbert curves, each with its own directions and
shift. Each curve is cut into ranges of about equal size. A query is compared with all vectors of
its own range and the next one on either side, on every curve; the candidates of all curves are
merged and the best kept. A range's vectors and queries are dealt to tasks in blocks, so a task's
memory doesn't grow with the table.

Equal vectors are searched once: of each distinct vector only as many ids are kept as a result can
hold, so a vector that fills a third of the table costs no more than another.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.hilbert import hilbert_keys
from starforge.session import new_work_dir
from starforge.sources.catalog import read_table

CURVES = 16
RANGES = 32  # of a curve; a query looks into three
RANGE_ROWS = 64  # a range has at least about as many vectors, so small tables have fewer ranges
BLOCK = 4096  # vectors, or queries, that a task holds at once
AXES, BITS = 8, 7


def curve_keys(vectors: np.ndarray, spread: float) -> np.ndarray:
    """Keys (vector, curve) of ``vectors`` whose elements have standard deviation ``spread``."""
    rng = np.random.default_rng(0)
    keys = np.empty((len(vectors), CURVES), dtype=np.int64)
    for c in range(CURVES):
        directions, _ = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(AXES, vectors.shape[1]))))
        shift = rng.random(directions.shape[1])
        even = 1 / (1 + np.exp(-1.7 * np.clip(vectors @ directions / spread, -20, 20)))
        keys[:, c] = hilbert_keys(((even + shift) / 2 * (1 << BITS)).astype(np.int64), BITS)
    return keys


def distinct_vectors(vectors: DataFrame, ids_kept: int) -> DataFrame:
    """Each distinct ``embedding`` with its ``ids_kept`` smallest ids and the smallest, ``head``."""
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = vectors.select("vec_id", "embedding", rank.alias("r")).where(F.col("r") <= ids_kept)
    return first.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("head", F.col("ids")[0])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest found of every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` holds the ids of some of them in ``vec_id``. The
    score is the inner product in double precision, ties go to the smaller id, and a query never
    finds its own row. Vectors that are null, zero or of another length than most, or that have a null or
    non-finite element, take no part. With fewer than ``k`` other vectors, all are returned.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    finite = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.select(F.col("vec_id").cast("long"), values.alias("embedding")).where(
        F.col("embedding").isNotNull() & finite & F.exists(values, lambda x: x != 0)
    )
    common = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    sound = sound.where(F.size("embedding") == (common.n if common else 0))
    saved = new_work_dir(spark, "distinct-vectors")
    distinct_vectors(sound, k + 1).write.parquet(f"{saved}/heads")
    heads = spark.read.parquet(f"{saved}/heads")
    asked = sound.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id")
    asked = asked.join(heads.select("embedding", "head"), "embedding").select(F.col("vec_id").alias("query_id"), "head")

    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x) / F.size("embedding")
    count, spread = heads.agg(F.count("*"), F.sqrt(F.avg(square))).first()
    ranges = max(1, min(RANGES, count // RANGE_ROWS))
    places = [f"c{c}" for c in range(CURVES)]

    def place(batches):
        for batch in batches:
            keys = curve_keys(np.stack(batch["embedding"]), spread) if len(batch) else np.empty((0, CURVES))
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(keys, columns=places)], axis=1)

    heads.select("head", "embedding").mapInPandas(
        place, "head long, embedding array<double>, " + ", ".join(f"{p} long" for p in places)
    ).write.parquet(f"{saved}/places")
    placed = spark.read.parquet(f"{saved}/places")
    cuts = placed.agg(*[F.percentile_approx(p, [i / ranges for i in range(1, ranges)] or [0.5]) for p in places]).first()

    def range_of(curve: int) -> Column:
        """The number of cuts below the key."""
        edges = F.lit(cuts[curve] if ranges > 1 else []).cast("array<long>")
        return F.size(F.filter(edges, lambda edge: edge < F.col(places[curve])))

    own = F.array(*[F.struct(F.lit(c).alias("curve"), range_of(c).alias("range")) for c in range(CURVES)])
    located = placed.select("head", "embedding", F.explode(own).alias("at")).select("head", "embedding", "at.*")
    searched = asked.select("head").distinct()
    vector_blocks = -(-count // (ranges * BLOCK)) or 1
    query_blocks = -(-3 * searched.count() // (ranges * BLOCK)) or 1
    deal = lambda n: F.pmod(F.xxhash64("head"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = located.withColumn("v", deal(vector_blocks)).withColumn("q", every(query_blocks))
    near = F.explode(F.sequence(F.greatest(F.col("range") - 1, F.lit(0)), F.least(F.col("range") + 1, F.lit(ranges - 1))))
    probes = located.join(searched, "head", "left_semi").withColumn("range", near)
    probes = probes.withColumn("q", deal(query_blocks)).withColumn("v", every(vector_blocks))
    task = ["curve", "range", "v", "q"]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        found, wanted = group[~group["asks"]], group[group["asks"]]
        if len(found) and len(wanted):
            table, ids = np.stack(found["embedding"]).T, found["head"].to_numpy()
            for at in range(0, len(wanted), 512):
                some = wanted.iloc[at : at + 512]
                scores = np.stack(some["embedding"]) @ table
                least = np.partition(scores, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids)), None]
                query, vector = np.nonzero(scores >= least)
                out.append(pd.DataFrame({"head": some["head"].to_numpy()[query], "found": ids[vector], "score": scores[query, vector]}))
        return pd.concat(out) if out else pd.DataFrame({"head": [], "found": [], "score": []})

    dealt = rows.withColumn("asks", F.lit(False)).unionByName(probes.withColumn("asks", F.lit(True)))
    pairs = dealt.groupBy(*task).applyInPandas(compare, "head long, found long, score double")
    nearest = pairs.groupBy("head", "found").agg(F.max("score").alias("score"))
    best = F.row_number().over(Window.partitionBy("head").orderBy(F.desc("score"), "found"))
    nearest = nearest.withColumn("r", best).where(F.col("r") <= k + 1)
    members = nearest.join(heads.select(F.col("head").alias("found"), "ids"), "found")
    members = members.select("head", "score", F.explode("ids").alias("vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        asked.join(members, "head").where("vec_id != query_id").withColumn("rank", rank)
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth vector, by id, among all of the ``embeddings`` table."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)
