"""Where beneficiaries get their care: flows between practices, and patients that clinicians share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators import selection
from rosterflow.plans.core import Staged

_DELIVERY = ["performance_year", "file_period", "issue"]


def _issue() -> Column:
    """What the iterations of one issue's tables have in common: the part before the table's own suffix."""
    return F.substring_index("iteration", "_", 1).alias("issue")


def care_flow_between_practices(staged: Staged) -> DataFrame:
    """Beneficiaries and primary-care services by delivery, home practice and serving practice.

    The home practice is the top practice of the beneficiary's visits in the same delivery.  Exact repeats of a
    service row count once; rows without a file name or either practice are left out.
    """
    home = (selection.top_practice(staged.practice_visits.where("file_name is not null"))
            .where("master_id is not null")
            .select("bene_mbi_id", "performance_year", "file_period", _issue(), F.col("master_id").alias("home_practice"))
            .distinct())
    served = (staged.clinician_visits.where("file_name is not null and master_id is not null").distinct()
              .groupBy("bene_mbi_id", "performance_year", "file_period", _issue(),
                       F.col("master_id").alias("serving_practice"))
              .agg(F.sum(F.coalesce("pcs_count", F.lit(0))).alias("services")))
    # One row for each beneficiary and pair of practices, so a plain count gives the beneficiaries.
    return (served.join(home, ["bene_mbi_id", *_DELIVERY])
            .groupBy(*_DELIVERY, "home_practice", "serving_practice")
            .agg(F.count(F.lit(1)).alias("beneficiaries"), F.sum("services").alias("services")))


def clinician_shared_patients(staged: Staged) -> DataFrame:
    """How many beneficiaries each pair of clinicians shares in a performance year.

    Pairs are formed within one beneficiary's clinicians of a year and counted before they are shuffled.
    """
    seen = (staged.clinician_visits.where("file_name is not null and npi_used is not null")
            .select("bene_mbi_id", "performance_year", "npi_used").distinct())
    first = seen.withColumnRenamed("npi_used", "npi_a")
    second = seen.withColumnRenamed("npi_used", "npi_b")
    return (first.join(second, ["bene_mbi_id", "performance_year"]).where("npi_a < npi_b")
            .groupBy("performance_year", "npi_a", "npi_b").agg(F.count(F.lit(1)).alias("shared_beneficiaries")))
