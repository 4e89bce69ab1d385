"""Missing periods and revisions against plain Python. All rows and documents are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pandas as pd
import pytest

from gridcast.operators.intervals import subtract_intervals
from gridcast.operators.rollup import revision_rows
from gridcast.plans import documents, jobs
from gridcast.sources import tables

T0 = dt.datetime(2022, 1, 1)


def hour(n):
    return T0 + dt.timedelta(hours=n)


def runs(hours):
    """Unbroken runs of whole hours as (first, end) pairs."""
    ordered = sorted(hours)
    starts = [h for h in ordered if h - 1 not in hours]
    ends = [h + 1 for h in ordered if h + 1 not in hours]
    return list(zip(starts, ends))


def test_subtraction_matches_single_hours(spark):
    rng = random.Random(1)
    wanted, covered = ([(rng.randrange(4), s := rng.randrange(90), s + rng.randrange(-2, 25)) for _ in range(n)] for n in (14, 60))
    wanted += wanted[:5]
    frames = [spark.createDataFrame([(k, hour(s), hour(e)) for k, s, e in rows], "k int, start timestamp, end timestamp") for rows in (wanted, covered)]
    got = sorted((r.k, r.start, r.end) for r in subtract_intervals(*frames, ["k"]).collect())
    want = []
    for k in range(4):
        inside = [{h for key, s, e in rows if key == k for h in range(s, e)} for rows in (wanted, covered)]
        want += [(k, hour(s), hour(e)) for s, e in runs(inside[0] - inside[1])]
    assert got == want


def body(points):
    periods = "".join(
        f"<Period><timeInterval><start>{start:%Y-%m-%dT%H:%MZ}</start></timeInterval><resolution>PT{n}M</resolution>"
        + "".join(f"<Point><position>{p}</position><quantity>{q}</quantity></Point>" for p, q in places) + "</Period>"
        for start, n, places in points)
    return f"<GL_MarketDocument><TimeSeries><mRID>1</mRID>{periods}</TimeSeries></GL_MarketDocument>"


def test_missing_periods_of_overlapping_and_repeated_requests(spark):
    def fetch(doc_id, start, end, day, text, area="A"):
        return doc_id, "A75", "DE", area, f"{start:%Y%m%d%H%M}", f"{end:%Y%m%d%H%M}", hour(24 * day), 200, text

    rows = [
        fetch(1, hour(0), hour(10), 30, body([(hour(0), 60, [(p, 1) for p in range(1, 11)])])),
        fetch(2, hour(0), hour(10), 31, body([(hour(0), 30, [(1, 1), (2, "x"), (5, 1)]), (hour(7), 15, [(4, 0)])])),  # replaces the first
        fetch(3, hour(8), hour(14), 31, "<Acknowledgement_MarketDocument/>"),
        fetch(4, hour(20) + dt.timedelta(minutes=30), hour(22) + dt.timedelta(minutes=30), 31, body([])),
        fetch(5, hour(0), hour(2), 31, body([(hour(0), 60, [(1, 1), (2, 1)])]), area="B"),
    ]
    schema = "doc_id long, doc_type string, country_code string, domain_area string, period_start string, period_end string, fetched_at timestamp, http_status int, body string"
    got = documents.missing_periods(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.domain_area, r.start, r.end) for r in got) == [
        ("A", hour(1), hour(2)), ("A", hour(3), hour(7)), ("A", hour(8), hour(14)), ("A", hour(21), hour(23))]


def expected_revisions(rows):
    """Per hour of one file: counts and changes of further copies and of later rows of an interval."""
    seen, firsts, hours = set(), set(), defaultdict(lambda: [0, 0, 0.0, 0.0, 0.0])
    for r in sorted(rows, key=lambda r: (r["landed_at"], r["point_id"])):
        total, q = hours[-(-r["minute"] // 60)], r["quantity"] or 0.0
        interval = (r["area_id"], r["minute"])
        if r["point_id"] in seen:
            total[0], total[3] = total[0] + 1, total[3] + q
        elif r["area_id"] is not None and interval in firsts:
            total[1], total[4] = total[1] + 1, total[4] + q
        else:
            total[2] += q
        seen.add(r["point_id"])
        firsts.add(interval)
    return {h: t for h, t in hours.items() if t[0] or t[1]}


def test_revisions_match_a_pass_in_landing_order(spark):
    rng = random.Random(2)
    rows = []
    for i in range(160):
        rows.append({"point_id": 1000 - i, "area_id": rng.choice(["A", "B", None]), "minute": 15 * rng.randrange(24),
                     "quantity": rng.choice([None, 1.0, 2.5, -4.0]), "landed_at": hour(rng.randrange(5))})
        rows += [rows[-1]] * rng.choice([0, 0, 0, 1, 3])
    made = [(r["point_id"], "gen_DE_B16.csv", None, f"{T0 + dt.timedelta(minutes=r['minute']):%Y-%m-%dT%H:%M+00:00Z}", r["area_id"], "MAW", "B16",
             r["quantity"], r["landed_at"]) for r in rows]
    schema = "point_id long, source_file string, start_time string, end_time string, area_id string, unit_name string, psr_type string, quantity double, landed_at timestamp"
    countries = spark.createDataFrame([("DE", 2, "Z")], "country_code string, country_id int, zone_area string")
    got = {r.time: r for r in revision_rows(spark.createDataFrame(made, schema), countries).collect()}
    want = expected_revisions(rows)
    assert set(got) == {hour(h) for h in want}
    for h, t in want.items():
        r = got[hour(h)]
        assert [r.n_redelivered, r.n_revised] == t[:2]
        assert [r.first_quantity, r.redelivered_change, r.revised_change] == pytest.approx(t[2:])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revisions_add_up_to_the_master(spark, data_dir, folder):
    log = jobs.master_revision_log(spark, f"{data_dir}/{folder}").toPandas()
    master = jobs.landed_files_to_master(spark, f"{data_dir}/{folder}").toPandas()
    both = log.merge(master, on=["country_id", "psr_type", "time"])
    assert len(both) == len(log) > 0
    assert both.quantity_x.to_numpy() == pytest.approx(both.quantity_y.to_numpy(), abs=1e-6)
    rows = pd.concat([tables.read_gen_points(spark, f"{data_dir}/{folder}").toPandas(), tables.read_load_points(spark, f"{data_dir}/{folder}").toPandas()])
    assert log.n_redelivered.sum() == rows.point_id.duplicated().sum()
