"""The timeline of deliveries equals enrollment computed anew from each prefix of the report files."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from rosterflow import jobs
from rosterflow.plans import core, steps, timeline
from rosterflow.sources import layouts as L
from rosterflow.sources.raw import read_report_tables


@pytest.fixture(scope="module")
def raw(spark, data_root):
    raw = read_report_tables(spark, f"{data_root}/sf0.001")
    columns = ["bene_mbi_id", "file_name"] + [c for c in raw[L.ROSTER].columns if c.startswith("enrollflag")]
    few = raw[L.ROSTER].select(*[F.col(c) if c in columns else F.lit(None).cast("string").alias(c)
                                 for c in raw[L.ROSTER].columns])
    return raw | {L.ROSTER: few.where(F.crc32(F.col("bene_mbi_id").cast("binary")) % 4 == 0).cache()}


def test_state_after_each_delivery_equals_a_rebuild(spark, raw):
    staged = core.Staged.from_raw(spark, raw)
    files = timeline.delivery_numbers(staged).orderBy("delivery_number").collect()
    place = {r.file_name: r.delivery_number for r in files}
    assert list(place.values()) == list(range(1, 22))
    held = timeline.versions_in_force(staged).where("enroll_flag > 0").collect()
    counts = collections.Counter((place[r.file_name], r.file_name, r.enroll_month) for r in held)
    got = timeline.enrollment_by_delivery(staged).collect()
    assert {tuple(r)[:3]: r.enrolled_months for r in got} == counts and len(got) == len(counts)
    left = 0
    for name, number in place.items():
        known = [f for f, n in place.items() if n <= number]
        rows = raw | {L.ROSTER: raw[L.ROSTER].where(F.col("file_name").isin(known))}
        want = {tuple(r) for r in steps.enrolled_filter(core.Staged.from_raw(spark, rows)).collect()}
        state = {(r.bene_mbi_id, r.enroll_month, r.file_name) for r in held if place[r.file_name] <= number
                 and (r.until is None or place[r.until.file_name] > number)}
        assert state == want, name
        left += sum(place[f] < number for _, _, f in want)
    assert left > 1000


def test_timeline_of_odd_rows(spark, data_root):
    """The last file's counts are its rows in enrollment over all input, repeated rows or not."""
    folder = f"{data_root}/sf0.01"
    got = jobs.enrollment_by_delivery_timeline(spark, folder).collect()
    assert len({(r.file_name, r.enroll_month) for r in got}) == len(got)
    final = jobs.enrolled_filter(spark, folder).groupBy("file_name", "enroll_month").count().collect()
    final = {(r.file_name, r.enroll_month): r["count"] for r in final}
    last = max(got, key=lambda r: r.delivery_number).file_name
    assert {(r.file_name, r.enroll_month): r.enrolled_months for r in got if r.file_name == last} == {
        k: v for k, v in final.items() if k[0] == last}
