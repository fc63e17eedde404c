"""Linking of beneficiary ids against a union-find in plain Python, on rows made up for the test."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from rosterflow.operators import components
from rosterflow.plans.identity import link_beneficiary_ids
from rosterflow.sources import layouts as L


def groups_of(nodes, edges):
    """The least member of every node's group."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("share", [components.BUSY_SHARE, 0.2, 1.0])
def test_components_equal_union_find(spark, monkeypatch, share):
    monkeypatch.setattr(components, "BUSY_SHARE", share)
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300)]
    edges += [(rng.randint(400, 500), rng.randint(400, 500)) for _ in range(60)] + [(1, 0), (5, 6)]
    rng.shuffle(edges)
    got = components.connected_components(spark.createDataFrame(edges + [(None, 7), (8, None)], "a int, b int"))
    assert {r.node: r.root for r in got.collect()} == groups_of({n for e in edges for n in e}, edges)
    assert got.count() == len({n for e in edges for n in e})


def test_components_without_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def person_tables(spark, rows):
    """Roster and turnover rows from (id, legacy id, first name, last name, sex, birth date)."""
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (
        "bene_mbi_id", "bene_hic_num", "bene_1st_name", "bene_last_name", "bene_sex_cd", "bene_brth_dt")))
    odd = F.crc32(F.coalesce("bene_brth_dt", F.lit("")).cast("binary")) % 2 == 0
    return {L.ROSTER: df.where(odd), L.TURNOVER: df.where(~odd)}


def test_ids_link_through_chains(spark):
    rng = random.Random(5)
    rows = [(f"{i:03}", None, "ANA", "LI", "2", f"01/{i % 28 + 1:02}/19{i % 70 + 20}") for i in range(60)]
    # A chain that alternates between legacy ids and persons: 500-501 by legacy id, 501-502 by person, ...
    for i in range(500, 520):
        legacy = f"H{i // 2}"
        day = f"02/{(i + 1) // 2 % 28 + 1:02}/1950"
        rows += [(str(i), legacy, None, "NO", "1", day), (str(i), None, " Éva ", "Ström", "1", day)]
    rows += [("900", " ", "EVA", "STROM", "1", "02/08/1950"), ("901", "", None, None, None, None),
             ("902", None, "ÉVA", "STRÖM ", "1", "1950-02-08"), ("903", None, "eva", "ny", "1", "02/30/1950"),
             ("904", None, "eva", "ny", "1", "02/30/1950")]
    rows += rows[:10]
    rng.shuffle(rows)
    by_value = collections.defaultdict(list)
    for mbi, legacy, first, last, sex, birth in rows:
        if legacy and legacy.strip():
            by_value[legacy.strip()].append(mbi)
        if first and last and sex and birth != "02/30/1950":
            month, day, year = (birth.split("/") if "/" in birth else (birth[5:7], birth[8:], birth[:4]))
            by_value[first.strip().lower(), last.strip().lower(), sex, year, month, day].append(mbi)
    want = groups_of({r[0] for r in rows}, [(ids[0], i) for ids in by_value.values() for i in ids])
    sizes = collections.Counter(want.values())
    got = link_beneficiary_ids(person_tables(spark, rows)).collect()
    assert sorted((r.bene_mbi_id, r.person_id, r.group_size) for r in got) == sorted(
        (i, p, sizes[p]) for i, p in want.items())
    assert want["519"] == "500" and want["902"] == want["512"]
