"""Ownership queries against reference SQL, plus hand-built graph cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from panelforge.operators import graph as G
from panelforge.plans import ownership

QUERIES = {
    "build_ownership_tables": ownership.build_ownership_tables,
    "active_relationships": ownership.active_relationships,
    "entity_relationship_history": ownership.entity_relationship_history,
    "merger_events_per_year": ownership.merger_events_per_year,
    "attach_structure": ownership.attach_structure,
    "ownership_closure": ownership.ownership_closure,
    "lead_bank_by_quarter": ownership.lead_bank_by_quarter,
    "expand_link_to_quarters": ownership.expand_link_to_quarters,
    "build_company_link": ownership.build_company_link,
    "company_link_coverage": ownership.company_link_coverage,
}


def _links(spark, rows):
    return spark.createDataFrame(
        [(c, p, 1, "20200101", "99991231") for p, c in rows],
        "id_rssd_offspring bigint, id_rssd_parent bigint, ctrl_ind int, dt_start string, dt_end string",
    )


def test_diamond_counts_each_subsidiary_once(spark):
    dates = ownership.quarter_end_dates(spark, dt.date(2020, 3, 31), dt.date(2020, 3, 31))
    links = _links(spark, [(1, 2), (1, 3), (2, 4), (3, 4)])
    got = ownership.ownership_closure_of(links, dates).where("root = 1").collect()
    assert sorted((r["subsidiary"], r["depth"]) for r in got) == [(2, 1), (3, 1), (4, 2)]


def test_cycle_reaches_root_only_through_the_cycle(spark):
    dates = ownership.quarter_end_dates(spark, dt.date(2020, 3, 31), dt.date(2020, 3, 31))
    links = _links(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 1)])
    got = ownership.ownership_closure_of(links, dates).where("root = 1").collect()
    assert sorted(r["subsidiary"] for r in got) == [1, 2, 3, 4]


def test_quarter_expansion_steps_whole_quarters(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 1), dt.date(2020, 12, 30))], "s date, e date")
    got = G.expand_to_quarter_ends(df, df["s"], df["e"], 0, 10**6).select("date").collect()
    assert [r["date"] for r in got] == [dt.date(2020, 3, 31), dt.date(2020, 6, 30), dt.date(2020, 9, 30)]


def test_link_extends_latest_range_past_its_end(spark):
    listed = spark.createDataFrame(
        [(1, 10, "x", "Holding Comapny", dt.date(2020, 2, 1), dt.date(2020, 6, 30))],
        "permco bigint, entity bigint, name string, inst_type string, dt_start date, dt_end date",
    )
    got = ownership.expand_links(listed, dt.date(2020, 8, 1)).orderBy("date").collect()
    assert [(r["date"], r["confirmed"]) for r in got] == [
        (dt.date(2020, 3, 31), 1),
        (dt.date(2020, 6, 30), 1),
        (dt.date(2020, 9, 30), 0),
    ]
    assert got[0]["inst_type"] == "holding company"


def test_closure_matches_a_walk_of_every_quarter(spark):
    # Made-up companies with edges that start, stop and overlap, over more quarters than one integer has bits.
    draw = random.Random(4)
    first, last = dt.date(2000, 1, 1), dt.date(2020, 12, 31)
    rows = []
    for _ in range(60):
        start = first + dt.timedelta(draw.randrange((last - first).days))
        end = start + dt.timedelta(draw.randrange(4000))
        rows.append((draw.randrange(12), draw.randrange(12), start, end))
    edges = spark.createDataFrame(rows, "parent bigint, child bigint, start date, end date")
    dates = [r.date for r in ownership.quarter_end_dates(spark, dt.date(2000, 3, 31), last).collect()]
    wanted = set()
    for date in dates:
        now = {(p, c) for p, c, s, e in rows if s <= date <= e}
        for root in {p for p, _ in now}:
            found, reached, depth = {root}, set(), 0
            while found:
                depth += 1
                found = {c for p, c in now if p in found} - reached
                reached |= found
                wanted |= {(root, date, c, depth) for c in found}
    asked = spark.createDataFrame([(d,) for d in dates], "date date")
    got = G.transitive_closure(edges, asked).collect()
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted
    some = spark.createDataFrame([(1, dates[0]), (1, dates[70]), (5, dates[70]), (99, dates[3])], "root bigint, date date")
    got = G.transitive_closure(edges, asked.where("month(date) = 3 or month(date) = 9"), some).collect()
    picked = {(1, dates[0]), (1, dates[70]), (5, dates[70])}
    assert {tuple(r) for r in got} == {w for w in wanted if w[:2] in picked}
    got = G.transitive_closure(edges, asked, spark.createDataFrame([(1,)], "root int")).collect()
    assert {tuple(r) for r in got} == {w for w in wanted if w[0] == 1}
    assert G.transitive_closure(edges, asked.limit(0)).count() == 0
