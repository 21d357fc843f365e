"""Mix sources to target weights by Pareto order sampling.

Every source has a target number of words. A document first gets the whole
copies its expected count allows; the fraction left over is its inclusion
probability in a Pareto order sample: documents are ranked by random odds
divided by inclusion odds, and the ranking is read from the top until the
source's target is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yoydash.llm.text import word_count
from yoydash.sources.sinks import materialize

#: Slices of the ranking per source; only the slice that holds the cut is sorted.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: float = 3) -> DataFrame:
    """Target words of each source: its weight's share of all words, at most ``max_copies`` times its size.

    ``sizes`` has one row per source (``source``, ``source_size``). Weights go
    to sources in code-point order, null last, and repeat. What a source at its
    limit leaves over is shared among the others by weight. The level at which
    all shares add up is the highest one over the sources sorted by how soon
    they reach their limit. One task handles the table of source names.
    """
    everyone = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    from_soonest = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = from_soonest.rowsBetween(Window.unboundedPreceding, -1)
    after = from_soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    steps = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes
            .withColumn("weight", F.get(steps, (F.row_number().over(by_name) - 1) % len(weights)))
            .withColumn("most", max_copies * F.col("source_size"))
            .withColumn("reach", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("target", F.least("most", F.max("level").over(everyone) * F.col("weight")))
            .select("source", "source_size", "target"))


def _uniform(seed: int, *keys: str) -> Column:
    """A number strictly between 0 and 1 that depends on the keys and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(2 ** 52)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3,
                preference: str | None = None, seed: int = 11) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (its source's), ``copies`` and ``taken`` (words), one row per
    input row. ``preference`` names a column of positive numbers that raises or
    lowers a document's expected copies within its source; without it all
    documents of a source are alike.

    Null texts have size 0. Documents without words are never sampled, only
    copied whole with their source. A null source is a source of its own. Rows
    that repeat a ``doc_id`` with equal text share one decision. The choice
    depends on ids, sizes and the seed, so reruns agree. An empty table gives
    an empty result.
    """
    liking = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), liking.alias("liking")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        F.sum(F.col("size") * F.col("liking")).alias("liked"))
    targets = source_targets(sizes.select("source", "source_size"), weights, max_copies)
    plan = (targets.withColumnRenamed("source", "name")
            .join(sizes.select(F.col("source"), "liked"), F.col("name").eqNullSafe(F.col("source")))
            .select("name", "source_size", "target", "liked"))

    expected = F.least(F.lit(float(max_copies)),
                       F.coalesce(F.try_divide(F.col("target") * F.col("liking"), F.col("liked")), F.lit(0.0)))
    chance = F.col("expected") - F.col("whole")
    odds = F.col("u") / (1 - F.col("u")) * (1 - F.col("chance")) / F.col("chance")
    ranked = (sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
              .withColumn("expected", expected)
              .withColumn("whole", F.floor("expected"))
              .withColumn("chance", chance)
              .withColumn("u", _uniform(seed, "doc_id"))
              .withColumn("rank", F.when((F.col("chance") > 0) & (F.col("size") > 0), odds))
              .withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES).cast("int")))

    # Words that whole copies leave open, and the slice of the ranking in which they run out.
    words = ranked.groupBy("name", "slice").agg(
        F.sum(F.col("whole") * F.col("size")).alias("sure"), F.sum("size").alias("words"), F.first("target").alias("target"))
    of_source = Window.partitionBy("name")
    so_far = F.coalesce(F.sum(F.when(F.col("slice").isNotNull(), F.col("words"))).over(
        of_source.orderBy(F.col("slice").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = (words.withColumn("open", F.first("target").over(of_source) - F.sum("sure").over(of_source))
           .withColumn("before", so_far)
           .where(F.col("slice").isNotNull() & (F.col("before") <= F.col("open")))
           .groupBy(F.col("name").alias("cut_name"))
           .agg(F.max("slice").alias("cut_slice"), F.max("before").alias("before"), F.max("open").alias("open")))

    placed = ranked.join(cut, F.col("name").eqNullSafe(F.col("cut_name")), "left")
    # Rows outside the slice with the cut are spread over many groups; they need no order.
    in_cut = F.coalesce(F.col("slice") == F.col("cut_slice"), F.lit(False))
    spread = F.when(in_cut, F.lit(-1)).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int"))
    running = F.sum("size").over(Window.partitionBy("name", "spread").orderBy("rank", "doc_id"))
    drawn = (F.when(in_cut, F.col("before") + running - F.col("size") / 2 <= F.col("open"))
             .otherwise(F.coalesce(F.col("slice") < F.col("cut_slice"), F.lit(False))))
    copies = (F.col("whole") + drawn.cast("int")).cast("int")
    return (placed.withColumn("spread", spread).withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def take_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with each row as often as ``mix`` takes its document, and no other columns."""
    chosen = (mix.where("copies > 0").groupBy(F.col("doc_id").alias("chosen_id"))
              .agg(F.max("copies").alias("copies")))
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(chosen, F.col("row.doc_id") == F.col("chosen_id"))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("row.*"))
