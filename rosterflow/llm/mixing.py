"""Mixes sources to target weights by repeating or thinning their texts, in DataFrame operations.

The words of each source are summed, its target follows from its weight, and target over size is the
rate at which its texts repeat: each is taken as often as the rate has whole units, and once more with
the probability of the remaining fraction.  That draw depends only on the row's own values and a seed, so
reruns agree and no task needs to know what others have taken.  Each source uses the seed that comes nearest to its
target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.common import WORD, join_lookup, read_table, saved, unit_hash

MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
DRAWS = 32  # seeds that are compared for each source


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: str) -> Column:
    """Tells a null source from an empty one."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _identity(source: str) -> Column:
    """A number that stands for a row's own values."""
    return F.xxhash64("doc_id", _source_key(source), "text")


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source_key``, ``source_size``, ``target`` and ``rate`` of every source, from ``source`` and ``source_size``.

    Sources in the order of their names, null last, weigh ``weights`` in turn and share the total size of
    all.  No target exceeds ``most`` times its source's size; what a source can't take goes to the others by
    weight.  Sources without words have target and rate 0.  The ranking runs over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.select(_source_key("source").alias("source_key"), "source_size",
                          F.get(F.array(*map(F.lit, weights)), turn).alias("weight"),
                          (F.col("source_size") * most).alias("most"))
    # Sources fill up in the order of room per weight: all up to some place take their most.
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    every = Window.partitionBy()
    filled = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(filled), F.lit(0)))
             / F.sum("weight").over(rest))
    full = ranked.withColumn("full", F.col("most") / F.col("weight") <= share)
    left = F.sum("source_size").over(every) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(
        F.try_divide(left * F.col("weight"), open_weight))
    return full.withColumn("target", target).select(
        "source_key", "source_size", "target",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"))


def choose_draws(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to the plan the ``draw`` that brings each source's taken words nearest to its target.

    ``rows`` holds ``source_key``, ``size`` and ``identity`` of every row.  A single draw scatters by chance, which
    shows in sources of few or very uneven texts; so ``DRAWS`` of them are summed for each source in one aggregate.
    """
    more = F.col("rate") - F.floor("rate")
    sums = [F.sum(F.when(unit_hash("identity", seed=i) < more, F.col("size")).otherwise(0)) for i in range(DRAWS)]
    taken = join_lookup(rows, plan, "source_key").groupBy("source_key").agg(F.array(*sums).alias("extra"))
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = F.array_min(F.transform("extra", lambda words, i: F.struct(F.abs(words - missing), i.alias("draw"))))
    return plan.join(taken, "source_key").withColumn("draw", nearest["draw"]).drop("extra")


def repetitions(docs: DataFrame, source: str = "source") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each row."""
    rows = saved(docs.select(F.col(source).alias("source"), _source_key(source).alias("source_key"),
                             word_count().alias("size"), _identity(source).alias("identity")))
    plan = saved(plan_mix(rows.groupBy("source").agg(F.sum("size").alias("source_size"))))
    plan = saved(choose_draws(rows.drop("source"), plan))
    joined = join_lookup(docs.withColumn("source_key", _source_key(source)), plan, "source_key")
    whole = F.floor("rate")
    again = unit_hash(_identity(source), seed=F.col("draw")) < F.col("rate") - whole
    return (joined.withColumn("size", word_count()).withColumn("copies", (whole + again.cast("int")).cast("long"))
            .drop("source_key", "rate", "draw"))


def mix(docs: DataFrame, source: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the same columns."""
    taken = repetitions(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", source), source)
    return (taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("row.*"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return repetitions(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))
