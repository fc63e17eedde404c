"""Condition coding and risk scores over time, as practices review them and settlement compares them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions import casting
from rosterflow.functions.deliveries import delivery_tags
from rosterflow.sources.calendar import calendar_keys
from rosterflow.sources.layouts import SEGMENT_SCORE_COLUMNS


def hcc_recapture_gaps(enrollment: DataFrame, attribution: DataFrame) -> DataFrame:
    """Conditions recorded for a beneficiary in one year but not in the next, with the practice to review them.

    A condition number has a meaning within one ``hcc_version`` only, so years are compared per version, and
    only where the beneficiary is enrolled under that version in both.  A year holds at most twelve months of a
    beneficiary, which are gathered and compared after one shuffle by beneficiary.
    """
    months = enrollment.where("hcc_version is not null").select(
        "current_bene_mbi_id", "hcc_version", F.year("enrollment_start_date").alias("year"),
        F.struct(F.col("enrollment_start_date").alias("month"),
                 F.filter(F.transform("hcc_flags", lambda flag, i: F.when(flag == 1, i + 1)),
                          lambda number: number.isNotNull()).alias("numbers")).alias("recorded")).repartition("current_bene_mbi_id")
    years = months.groupBy("current_bene_mbi_id", "hcc_version", "year").agg(F.collect_list("recorded").alias("recorded"))
    in_order = Window.partitionBy("current_bene_mbi_id", "hcc_version").orderBy("year")
    before = F.lag(F.struct("year", "recorded")).over(in_order)
    compared = years.withColumn("before", before).where("before.year = year - 1")
    gaps = compared.select("*", F.explode(F.array_except(
        F.flatten("before.recorded.numbers"), F.flatten("recorded.numbers"))).alias("hcc_number"))
    last = F.array_max(F.filter("before.recorded", lambda m: F.array_contains(m["numbers"], F.col("hcc_number")))["month"])
    practices = attribution.groupBy(
        F.col("person_id").alias("current_bene_mbi_id"), F.substring("year_month", 1, 4).cast("int").alias("year")).agg(
        F.max_by("payer_attributed_provider_practice", "year_month").alias("practice"))
    return (gaps.withColumn("last_recorded", last).join(practices, ["current_bene_mbi_id", "year"], "left")
            .select("current_bene_mbi_id", "year", "hcc_version", "hcc_number", "last_recorded", "practice"))


def benchmark_risk_ratio(roster: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean risk scores of each initial and quarterly period against the last benchmark year, per enrollment type.

    ``roster`` holds raw rows.  Only the newest issue of a period counts, and exact repeats of a row count once;
    they are told by a digest, so that the other columns aren't shuffled.
    """
    digest = F.md5(F.to_json(F.struct(*roster.columns)))
    rows = (roster.select("file_name", digest.alias("digest"), F.struct(*SEGMENT_SCORE_COLUMNS).alias("scores"))
            .groupBy("file_name", "digest").agg(F.first("scores").alias("scores")).select("file_name", "scores.*"))
    totals = F.array(*[F.struct(F.lit(c).alias("score_name"), F.count(c).alias("scored"),
                                F.sum(casting.to_score(c)).alias("total")) for c in SEGMENT_SCORE_COLUMNS])
    issues = rows.select("*", *delivery_tags()).groupBy("performance_year", "file_period", "iteration").agg(totals.alias("totals"))
    newest = issues.groupBy("performance_year", "file_period").agg(F.max_by("totals", "iteration").alias("totals"))
    periods = calendar_keys(calendar).select("performance_year", "file_period", "alr_file_type")
    means = (newest.join(F.broadcast(periods), ["performance_year", "file_period"]).select("*", F.inline("totals"))
             .withColumn("mean_score", F.try_divide(F.col("total").cast("double"), F.col("scored"))))
    is_base = F.col("file_period") == F.concat(F.lit("Y"), (F.col("performance_year").try_cast("int") - 1).cast("string"))
    base = F.max(F.when(is_base, F.col("mean_score"))).over(Window.partitionBy("performance_year", "score_name"))
    return (means.withColumn("base_mean", base).where("alr_file_type in ('initial', 'quarterly')")
            .select("performance_year", "file_period", "score_name", "scored", "mean_score", "base_mean",
                    F.try_divide("mean_score", "base_mean").alias("ratio")))
