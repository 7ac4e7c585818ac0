"""Sample documents so that their tokens reach target shares of source, language and topic.

Iterative proportional fitting rakes the token counts of the cells (source, language, topic) to one
margin after another until all hold. A document's probability is its cell's fitted share over its
measured share, scaled so that the largest is 1. Only the table of cells is iterated on; the
documents are read once to count tokens and once to be sampled. ``document_mix`` keeps the counts between the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import ensure_checkpointing
from starforge.sources.catalog import read_table

# share of each value ~ its tokens to this power: under 1, small sources gain and large ones lose
FLATTENING = {"source": 0.9, "lang": 0.9, "topic": 1.0}
TOLERANCE = 1e-3
MAX_ROUNDS = 50


# a single character in scripts that put no spaces between words, else a run of other characters
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
TOKEN = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+"


def count_tokens(text: str = "text") -> Column:
    """Words of a text, and characters where a script has no spaces; 0 for a null or empty text."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(TOKEN)), F.lit(0)).cast("long")


def text_topic(text: str = "text") -> Column:
    """What a text is about by its plainest marks: licence terms, contact details, a table, or prose."""
    value = F.col(text).cast("string")
    return (
        F.when(value.contains("icense"), "licence").when(value.contains("@"), "contact")
        .when(value.contains(" | "), "table").otherwise("prose")
    )


def flattened_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares of the values of ``column``: their measured tokens to ``power``, normalised later."""
    return cells.groupBy(column).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``weight``: shares of all tokens whose margins equal ``targets``.

    ``cells`` has ``tokens`` and a column for each key of ``targets``, which holds that column's values and
    their ``share`` (in any scale). Null is a value like any other. A value without a target gets
    weight 0; targets of values that don't occur are left out. Margins that no weights can meet
    at once stay as near as the last of ``MAX_ROUNDS`` rounds.
    """
    ensure_checkpointing(cells.sparkSession)
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for column, shares in targets.items():
        goal = shares.select(F.col(column).alias("_value"), F.col("share").alias(f"_{column}"))
        cells = cells.join(goal, F.col(column).eqNullSafe(F.col("_value")), "left").drop("_value")
        cells = cells.fillna(0.0, [f"_{column}"])
    cells = cells.checkpoint()
    for column in targets:
        present = cells.groupBy(column).agg(F.max(f"_{column}").alias("s"), F.sum("tokens").alias("t")).where("t > 0")
        total = present.agg(F.sum("s")).first()[0] or 1.0
        cells = cells.withColumn(f"_{column}", F.col(f"_{column}") / total)
    for _ in range(MAX_ROUNDS):
        off = F.lit(0.0)
        for column in targets:
            held = F.sum("weight").over(Window.partitionBy(column))
            ratio = F.when(held > 0, F.col(f"_{column}") / held).otherwise(0.0)
            cells = cells.withColumn("_ratio", ratio)
            off = F.greatest(off, F.when(F.col("weight") > 0, F.abs(F.col("_ratio") - 1)).otherwise(0.0))
            cells = cells.withColumn("_off", off).withColumn("weight", F.col("weight") * F.col("_ratio"))
            off = F.col("_off")
        cells = cells.checkpoint()
        if (cells.agg(F.max("_off")).first()[0] or 0.0) < TOLERANCE:
            break
    return cells.drop("_ratio", "_off", *[f"_{column}" for column in targets])


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``topic`` and ``n_tokens`` of their texts."""
    return docs.withColumns({"topic": text_topic(), "n_tokens": count_tokens()})


def sampling_probabilities(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens``, ``probability`` and ``sampled``; see :func:`sample_measured`."""
    return sample_measured(measure(docs), targets, seed)


def sample_measured(measured: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0) -> DataFrame:
    """Documents with ``topic`` and ``n_tokens`` (see :func:`measure`), their ``probability`` and ``sampled``.

    ``targets`` as in ``rake``; by default the measured shares of source, language and topic,
    flattened by ``FLATTENING``. ``sampled`` compares the probability with a hash of doc_id and
    ``seed``, so reruns agree. Documents without tokens weigh nothing and are never sampled. An
    empty table gives an empty result. A ``probability`` or ``sampled`` column is replaced.
    """
    keys = list(targets or FLATTENING)
    cells = measured.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens"))
    if targets is None:
        ensure_checkpointing(measured.sparkSession)
        cells = cells.checkpoint()
        targets = {column: flattened_shares(cells, column, power) for column, power in FLATTENING.items()}
    fitted = rake(cells, targets).withColumn("_ratio", F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")))
    largest = fitted.agg(F.max("_ratio")).first()[0] or 1.0
    chances = fitted.select(
        F.struct(*keys).alias("_cell"), F.coalesce(F.col("_ratio") / largest, F.lit(0.0)).alias("probability")
    )
    rows = measured.drop("probability", "sampled")  # kept whole, so that no name of theirs meets one of the cells
    same_cell = [F.col(f"row.{k}").eqNullSafe(F.col(f"_cell.{k}")) for k in keys]
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return (
        rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")).join(chances, same_cell, "left")
        .select("row.*", F.when(F.col("row.n_tokens") > 0, F.col("probability")).otherwise(0.0).alias("probability"))
        .withColumn("sampled", draw < F.col("probability"))
    )


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling probability and decision for every document of the ``documents`` table.

    Texts are read once; what they measure is saved for both counting and sampling.
    """
    ensure_checkpointing(spark)
    measured = measure(read_table(spark, source_dir, "documents")).select("doc_id", "source", "lang", "topic", "n_tokens")
    return sample_measured(measured.checkpoint()).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )
