"""Quality rules whose cutoffs provably reject few good texts, in DataFrame operations.

Each rule measures one fault of a text on a scale of levels and rejects it from some level on.  Labelled
texts decide the levels, for each stratum (such as a language) on its own.  The sets of cutoffs form one
sequence, in which each set rejects all that the one before rejects.  The order comes from the bad texts and a
tenth of the good ones.  The exact binomial test on the other good texts then shows how far one may go before all
rules together could reject more than the permitted share of good texts.  Later sets reject more, so the tests
pass or fail in order and need no correction; their error is split over the strata only.  Among the allowed
sets the one that best separates bad from good texts is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.common import WHITE, join_lookup, read_table, saved, unit_hash

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEVELS = 100
#: Measures from 0 to 1, or longer words from 0 to 100 characters; each is cut into LEVELS steps.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "long_words": "word_chars / n_words / 100",
}
FALSE_REJECTIONS = 0.02  # largest share of a stratum's good texts that the rules may reject
ERROR = 0.05  # chance that any stratum exceeds it
ORDERING = 0.1  # share of the good labelled texts that order the cutoffs and test none
MIN_WORDS = 50


def _without(column: str, characters: str) -> Column:
    return F.length(F.translate(column, characters, ""))


def measure(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts for the rules: ``doc_id``, ``stratum`` and a row for each text, null counting as empty.

    A line counts if it has a word and is repeated if it equals an earlier one.  ``n_repeat_words`` are the
    words within runs of three that occur more than once in the text.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                       F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(
        "doc_id", "stratum", _without("text", WHITE).alias("word_chars"),
        (F.length("text") - _without("text", SYMBOLS)).alias("n_symbols"),
        (F.length("text") - _without("text", CAPITALS)).alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda x: F.translate(x, WHITE, "") != "").alias("lines"),
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"))
    runs = split.select(
        "doc_id", "stratum", "word_chars", "n_symbols", "n_capitals", F.size("words").alias("n_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") > 2, F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
        .alias("runs"))
    # Most texts repeat nothing; only the others have their runs sorted.
    ordered = runs.withColumn("runs", F.when(
        F.size("runs") > F.size(F.array_distinct("runs")),
        F.array_sort(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))))
    again = ordered.withColumn("at", F.array_sort(F.transform(
        F.filter("runs", lambda x, i: (x.run == F.get("runs", i - 1).run).eqNullSafe(True)
                 | (x.run == F.get("runs", i + 1).run).eqNullSafe(True)), lambda x: x["at"])))
    covered = F.aggregate(
        "at", F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda sofar, at: F.struct(at.alias("last"), (sofar.n + F.least(F.lit(3), at - sofar.last)).alias("n")),
        lambda sofar: sofar.n)
    return again.select(
        "doc_id", "stratum", *(F.col(c).cast("long").alias(c) for c in
                               ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines")),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _levels() -> Column:
    """The level of every rule as an array of (rule, level); a measure of nothing is level 0."""
    return F.array(*(F.struct(F.lit(name).alias("rule"), F.expr(
        f"cast(least({LEVELS}, floor({LEVELS} * coalesce(try_divide({how.split(' / ')[0]}, "
        f"{' * '.join(how.split(' / ')[1:])}), 0))) as int)").alias("level")) for name, how in RULES.items()))


def log_factorial(n: Column) -> Column:
    """ln n!, exact up to 20 and by Stirling's series with an error below 1e-9 beyond."""
    x = F.greatest(n, F.lit(1)).cast("double")
    series = x * F.log(x) - x + F.log(2 * F.pi() * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The chance of at most ``k`` hits in ``n`` trials of probability ``p``, or 1 from the mean on.

    Terms are added from k downwards, until they are far too small to matter.
    """
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                  + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    terms = F.least(k, (60 + 12 * F.sqrt(n * p * (1 - p))).cast("long"))
    total = F.aggregate(
        F.when(terms > 0, F.sequence(F.lit(0).cast("long"), terms - 1)).otherwise(F.array().cast("array<bigint>")),
        F.struct(first.alias("term"), first.alias("sum")),
        lambda sofar, i: F.struct(
            (sofar.term * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term"),
            (sofar["sum"] + sofar.term * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("sum")),
        lambda sofar: sofar["sum"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(total)


def _order_cutoffs(rows: DataFrame) -> dict[str, list[float]]:
    """For each rule and level, the place in the sequence from which texts of this level are rejected.

    A cutoff comes the earlier, the fewer good texts it rejects for each bad one.
    """
    counts = (rows.where("quality = 0 or ordering").select("quality", F.inline("levels")).groupBy("rule", "level")
              .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).collect())
    places = {}
    for rule in RULES:
        own = {r.level: r for r in counts if r.rule == rule}
        good = bad = 0
        place = [float("inf")] * (LEVELS + 1)
        for level in range(LEVELS, 0, -1):
            if level in own:
                good, bad = good + own[level].good, bad + own[level].bad
            if bad:
                place[level] = (good + 1) / bad
        for level in range(1, LEVELS + 1):  # a lower cutoff rejects the higher levels too
            place[level] = min(place[level - 1:level + 1])
        places[rule] = place
    return places


def certify_cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS,
                    error: float = ERROR) -> DataFrame:
    """For each stratum, ``cutoffs``: the level from which each rule rejects, where one is allowed.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad).  All labelled texts count.  Strata without
    an allowed set of cutoffs, or with none that rejects bad texts, are left out, as are those without labels.
    """
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    rows = saved(measured.join(known, "doc_id").select(
        "stratum", "quality", _levels().alias("levels"),
        ((F.col("quality") == 1) & (unit_hash("doc_id", seed=8) < ORDERING)).alias("ordering")))
    places = {rule: F.lit(place) for rule, place in _order_cutoffs(rows).items()}
    # The levels stand in the order of the rules.
    reached = F.array_min(F.array(*(F.get(place, F.get("levels", F.lit(i)).level)
                                    for i, place in enumerate(places.values()))))
    counts = (rows.where("not ordering").groupBy("stratum", reached.alias("place"))
              .agg(F.sum("quality").cast("long").alias("good"), F.sum(1 - F.col("quality")).cast("long").alias("bad")))
    every = Window.partitionBy("stratum")
    tested = (counts.select("stratum", "place",
                            *(F.sum(c).over(every.orderBy("place")).alias(f"{c}_hit") for c in ("good", "bad")),
                            *(F.sum(c).over(every).alias(c) for c in ("good", "bad")))
              .where("place < double('infinity') and bad_hit > 0"))
    strata = max(1, rows.select("stratum").distinct().count())
    allowed = tested.where(binomial_tail(F.col("good_hit"), F.col("good"), false_rejections) <= error / strata)
    gain = F.col("bad_hit") / F.col("bad") - 10 * F.col("good_hit") / F.col("good")
    best = (allowed.withColumn("gain", gain).where("gain > 0").groupBy("stratum")
            .agg(F.max(F.struct("gain", (-F.col("place")).alias("place"))).alias("best")))
    levels = F.array(*(F.struct(F.lit(rule).alias("rule"),
                                F.size(F.filter(place, lambda x: x > -F.col("best.place"))).alias("level"))
                       for rule, place in places.items()))
    return best.select("stratum", F.map_from_entries(F.filter(levels, lambda x: x.level <= LEVELS)).alias("cutoffs"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id``, ``text`` and the stratum's column).

    ``base_failed`` marks texts of under 50 words and those where repeated runs of three words cover more than
    half of the words.  ``kept`` are the others that no certified rule of their stratum rejects; ``rejected_by``
    lists the rules that do.  A null stratum is one of its own.
    """
    measured = saved(measure(docs, stratum))
    cutoffs = saved(certify_cutoffs(measured, labels))
    judged = join_lookup(measured, cutoffs, "stratum").withColumn("rejected_by", F.transform(
        F.filter(_levels(), lambda x: F.coalesce(x.level >= F.try_element_at("cutoffs", x.rule), F.lit(False))),
        lambda x: x.rule))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.size("rejected_by") == 0)).alias("kept"),
                         "rejected_by")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by rules certified on the labelled ones."""
    return judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
