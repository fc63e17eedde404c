"""Beneficiary ids that name the same person.

A beneficiary gets a new id when a card is lost or stolen, and reports list the person under the new
one from then on.  Two ids belong to one person if a report row of each agrees in the legacy id, or
in names, sex and birth date.  Ids are nodes of a graph and so is every value they agree in, so
no pairs of ids are made, however many share a value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow import session
from rosterflow.functions.casting import parse_report_date
from rosterflow.operators.components import connected_components
from rosterflow.sources import layouts as L

# Nodes are texts; ids sort before the values they share, so the least node of a person is an id.
ID, LEGACY_ID, PERSON = "0", "1", "2"


def _filled(text: str) -> Column:
    """Text without surrounding spaces, null if nothing is left."""
    return F.nullif(F.trim(text), F.lit(""))


def _shared_values() -> list[Column]:
    """What a report row says of a person, as texts that only agreeing rows have; null if incomplete."""
    person = [F.lower(_filled("bene_1st_name")), F.lower(_filled("bene_last_name")), _filled("bene_sex_cd"),
              parse_report_date("bene_brth_dt").cast("string")]
    whole = reduce(lambda a, b: a & b, [p.isNotNull() for p in person])
    return [F.concat(F.lit(LEGACY_ID), _filled("bene_hic_num")),
            F.when(whole, F.concat(F.lit(PERSON), F.to_json(F.array(*person))))]


def link_beneficiary_ids(raw: dict[str, DataFrame]) -> DataFrame:
    """One row per beneficiary id: the least id of the same person and how many ids that person has.

    Reads the report tables that describe persons, which are all but the underserved table.  Links
    carry over, through chains of any length.  Null or blank values link nothing, and repeated rows
    change nothing.
    """
    said = reduce(DataFrame.unionByName, [
        df.select("bene_mbi_id", F.array(*_shared_values()).alias("_values"))
        for table, df in raw.items() if table != L.UNDERSERVED]).where("bene_mbi_id is not null").distinct()
    said = session.kept(said)
    ties = said.select(F.concat(F.lit(ID), "bene_mbi_id").alias("b"), F.explode("_values").alias("a"))
    linked = connected_components(ties).where(F.col("node").startswith(ID)).select(
        F.substr("node", F.lit(2)).alias("bene_mbi_id"), F.substr("root", F.lit(2)).alias("person_id"))
    people = session.kept(said.select("bene_mbi_id").distinct().join(linked, "bene_mbi_id", "left").select(
        "bene_mbi_id", F.coalesce("person_id", "bene_mbi_id").alias("person_id")))
    # Kept first, so that the join shuffles plain rows and can split a person with very many ids.
    sizes = session.kept(people.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size")))
    return people.join(sizes, "person_id").select("bene_mbi_id", "person_id", "group_size")
