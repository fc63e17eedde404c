"""Reports over the published enrollment and attribution tables.

Every report is a grouped aggregate or a window keyed by beneficiary, so Spark aggregates
map-side before shuffling: a large practice or county is pre-counted in every task and never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.months import completed_years
from rosterflow.operators import enrich, selection
from rosterflow.plans.core import Staged
from rosterflow.sources.layouts import TURNOVER_REASONS

# Relative standard deviation asked of the distinct-count sketch; keeps estimates well inside
# a 5% error at any size.
APPROX_DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1/accuracy of the count, well inside 1%.
QUANTILE_ACCURACY = 10_000


def monthly_enrollment_counts(enrollment: DataFrame) -> DataFrame:
    return enrollment.groupBy("enrollment_start_date").agg(F.count(F.lit(1)).alias("members"))


def enrollment_spans(enrollment: DataFrame) -> DataFrame:
    """Maximal runs of consecutive enrolled months per beneficiary (gaps-and-islands).

    Months are numbered on one scale (year * 12 + month); within a beneficiary, a run is the set
    of months whose number minus their position in date order is constant.
    """
    m = enrollment.select(
        "current_bene_mbi_id", "enrollment_start_date", "enrollment_end_date",
        (F.year("enrollment_start_date") * 12 + F.month("enrollment_start_date")).alias("_m"),
    )
    w = Window.partitionBy("current_bene_mbi_id").orderBy("enrollment_start_date")
    runs = m.withColumn("_run", F.col("_m") - F.row_number().over(w))
    return runs.groupBy("current_bene_mbi_id", "_run").agg(
        F.min("enrollment_start_date").alias("span_start"),
        F.max("enrollment_end_date").alias("span_end"),
        F.count(F.lit(1)).cast("int").alias("months"),
    ).drop("_run")


def attribution_changes(attribution: DataFrame) -> DataFrame:
    """Months where a beneficiary's practice differs from the previous attributed month."""
    w = Window.partitionBy("person_id").orderBy("year_month")
    prev = attribution.select(
        "person_id", "year_month",
        F.lag("payer_attributed_provider_practice").over(w).alias("previous_practice"),
        F.col("payer_attributed_provider_practice").alias("practice"),
        F.row_number().over(w).alias("_n"),
    )
    return prev.where((F.col("_n") > 1) & ~F.col("previous_practice").eqNullSafe(F.col("practice"))) \
        .drop("_n")


def practice_panel_months(attribution: DataFrame) -> DataFrame:
    return attribution.groupBy("payer_attributed_provider_practice", "year_month").agg(
        F.count("person_id").alias("members"))  # one row per person and month


def clinician_panel_months(attribution: DataFrame) -> DataFrame:
    return attribution.groupBy("payer_attributed_provider_practice", "payer_attributed_provider",
                               "year_month").agg(F.count("person_id").alias("members"))


def winning_delivery_counts(enrollment: DataFrame) -> DataFrame:
    return enrollment.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("months"),
        F.countDistinct("current_bene_mbi_id").alias("beneficiaries"))


def turnover_reason_counts(latest_turnover: DataFrame) -> DataFrame:
    """Per year, how many latest turnover records carry each reason (all six reasons listed)."""
    per_reason = latest_turnover.select(
        "performance_year",
        F.inline(F.array(*[
            F.struct(F.lit(r).alias("reason"), (F.col(r) == 1).alias("_hit"))
            for r in TURNOVER_REASONS
        ])),
    )
    return per_reason.groupBy("performance_year", "reason").agg(
        F.count_if(F.coalesce("_hit", F.lit(False))).cast("long").alias("beneficiaries"))


def own_month_scores(current: DataFrame) -> DataFrame:
    """Enrolled current rows with the score of their own month (``bene_rsk_r_scre_NN``)."""
    return current.where(F.col("enroll_flag") > 0).select(
        "enroll_month",
        F.element_at("monthly_risk_scores", F.col("month_number")).alias("own_score"),
    )


def monthly_risk_score(current: DataFrame) -> DataFrame:
    return own_month_scores(current).groupBy("enroll_month").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("own_score").alias("scored"),
        F.avg(F.col("own_score").cast("double")).alias("mean_score"),
    )


def hcc_prevalence(enrollment: DataFrame) -> DataFrame:
    """Per month and condition number 1-120, enrolled rows whose flag is 1 (zeros listed).

    Each task sums the 120 flags of its rows into one array per month before the shuffle, so
    the shuffle carries one row per month and task, not one row per flag.
    """
    flags = enrollment.select(
        "bene_member_month",
        F.transform("hcc_flags", lambda f: F.when(f == 1, 1).otherwise(0).cast("long"))
        .alias("_hits"),
    )
    sums = flags.groupBy("bene_member_month").agg(*[
        F.sum(F.element_at("_hits", i)).alias(f"h{i}") for i in range(1, 121)
    ])
    return sums.select(
        "bene_member_month",
        F.posexplode(F.array(*[F.coalesce(F.col(f"h{i}"), F.lit(0)) for i in range(1, 121)]))
        .alias("_pos", "members"),
    ).select("bene_member_month", (F.col("_pos") + 1).cast("int").alias("hcc_number"),
             F.col("members").cast("long").alias("members"))


def county_member_months(enrollment: DataFrame) -> DataFrame:
    return enrollment.groupBy("state_county_cd", "bene_member_month").agg(
        F.count(F.lit(1)).alias("members"))


def attribution_coverage(attribution: DataFrame) -> DataFrame:
    return attribution.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("enrolled"),
        F.count("payer_attributed_provider_practice").alias("with_practice"),
        F.count("payer_attributed_provider").alias("with_clinician"),
    )


# Age bands of the member-month report: (label, lowest age, highest age or None).
AGE_BANDS = [("0-64", 0, 64), ("65-74", 65, 74), ("75-84", 75, 84), ("85+", 85, None)]


def member_months_by_age_sex(enrollment: DataFrame) -> DataFrame:
    age = completed_years("bene_birth_date", "enrollment_start_date")
    band = F.when(age.isNull() | (F.col("bene_birth_date") > F.col("enrollment_start_date")),
                  F.lit("unknown"))
    for label, low, high in AGE_BANDS:
        cond = age >= low if high is None else age.between(low, high)
        band = band.when(cond, F.lit(label))
    return enrollment.select("bene_member_month", "bene_sex_cd", band.alias("age_band")) \
        .groupBy("bene_member_month", "bene_sex_cd", "age_band") \
        .agg(F.count(F.lit(1)).alias("members"))


def approx_members_per_month(enrollment: DataFrame) -> DataFrame:
    return enrollment.groupBy(F.col("bene_member_month").alias("year_month")).agg(
        F.approx_count_distinct("current_bene_mbi_id", APPROX_DISTINCT_RSD).cast("double")
        .alias("approx_members"))


def approx_risk_score_quantiles(current: DataFrame) -> DataFrame:
    """Median and 90th percentile of each month's own scores by the quantile sketch."""
    return own_month_scores(current).groupBy("enroll_month").agg(
        F.percentile_approx("own_score", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q")
    ).select(
        "enroll_month",
        F.col("_q")[0].cast("decimal(38,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(38,2)").alias("p90"),
    )


HEAVY_SHARE = 0.01


def heavy_practices(attribution: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Practices holding at least ``share`` of attributed member-months, with their counts.

    Counting is a map-side combined aggregate, so even a practice holding a third of all rows
    is pre-counted per task; the counts are exact, which satisfies any error bound.
    """
    rows = attribution.where(F.col("payer_attributed_provider_practice").isNotNull())
    counts = rows.groupBy(F.col("payer_attributed_provider_practice").alias("master_id")) \
        .agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * share) \
        .select("master_id", F.col("n").cast("double").alias("approx_member_months"))


TOP_PRACTICES = 20


def top_practices_by_member_months(attribution: DataFrame, k: int = TOP_PRACTICES) -> DataFrame:
    counts = attribution.where(F.col("payer_attributed_provider_practice").isNotNull()) \
        .groupBy(F.col("payer_attributed_provider_practice").alias("master_id")) \
        .agg(F.count(F.lit(1)).alias("member_months"))
    w = Window.orderBy(F.desc("member_months"), F.asc("master_id"))
    top = counts.orderBy(F.desc("member_months"), F.asc("master_id")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "master_id",
                      "member_months")


def deceased_enrolled_months(enrollment: DataFrame) -> DataFrame:
    return enrollment.where(F.col("bene_death_date") < F.col("enrollment_start_date")).select(
        "current_bene_mbi_id", "enrollment_start_date", "bene_death_date")


def history_fanout_report(staged: Staged) -> DataFrame:
    """Staged roster rows and the history rows they yield, per report period.

    A roster row yields twelve months for each combination of its side rows, so counting the matches of
    each key gives the number of history rows without building or ranking them.
    """
    keys = enrich.PERIOD_KEYS
    practices = enrich.practice_choices(selection.top_practice(staged.practice_visits),
                                        selection.top_clinician(staged.clinician_visits))
    rows = staged.roster.groupBy(*keys).agg(F.count(F.lit(1)).alias("roster_rows"))
    history_rows = F.col("roster_rows") * 12
    for i, side in enumerate([practices, staged.voluntary, staged.underserved]):
        rows = rows.join(side.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"_side{i}")), keys, "left")
        history_rows = history_rows * F.coalesce(f"_side{i}", F.lit(1))
    return rows.groupBy("performance_year", "file_period").agg(
        F.sum("roster_rows").alias("roster_rows"), F.sum(history_rows).alias("history_rows"))


def enrollment_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Beneficiary-months added, removed or re-sourced between two enrollment results."""
    keys = ["current_bene_mbi_id", "enrollment_start_date"]
    b = before.select(*keys, F.col("file_name").alias("before_file"), F.lit(True).alias("_b"))
    a = after.select(*keys, F.col("file_name").alias("after_file"), F.lit(True).alias("_a"))
    j = b.join(a, keys, "full")
    change = (F.when(F.col("_b").isNull(), F.lit("added"))
              .when(F.col("_a").isNull(), F.lit("removed"))
              .otherwise(F.lit("resourced")))
    return j.where(F.col("_b").isNull() | F.col("_a").isNull()
                   | ~F.col("before_file").eqNullSafe(F.col("after_file"))) \
        .select(*keys, change.alias("change"), "before_file", "after_file")


def attribution_stability(attribution: DataFrame) -> DataFrame:
    """Per practice and month, how many attributed beneficiaries stay with it the next month.

    Each attributed month looks ahead to the beneficiary's next one; ``retained`` counts those where
    that is the following calendar month with the same practice, and ``retention`` is their share of
    ``members``.
    """
    rows = attribution.where(F.col("payer_attributed_provider_practice").isNotNull()).select(
        "person_id",
        F.to_date(F.concat(F.col("year_month"), F.lit("01")), "yyyyMMdd").alias("_month"),
        F.col("payer_attributed_provider_practice").alias("master_id"),
    )
    w = Window.partitionBy("person_id").orderBy("_month")
    stays = ((F.lead("_month").over(w) == F.add_months("_month", 1))
             & (F.lead("master_id").over(w) == F.col("master_id")))
    return rows.withColumn("_stays", stays).groupBy(
        "master_id", F.date_format("_month", "yyyyMM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if("_stays").cast("long").alias("retained"),
    ).withColumn("retention", F.col("retained") / F.col("members"))
