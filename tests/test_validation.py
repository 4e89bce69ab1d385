"""Landed-row validation on small made-up rows, one per failing check, plus a heavily repeated point."""

import datetime as dt

from gridcast.plans.reports import landed_copies, quarantine_counts, validation_reasons

LANDED = dt.datetime(2022, 2, 1)
GEN_DDL = ("point_id long, source_file string, start_time string, end_time string, area_id string, "
           "unit_name string, psr_type string, quantity double, landed_at timestamp")
S, E = "2022-01-01T00:00+00:00Z", "2022-01-01T00:15+00:00Z"


def test_first_failing_reason_and_repeat_counts(spark):
    countries = spark.createDataFrame([("DE", 2, "Z")], "country_code string, country_id int, zone_area string")
    areas = spark.createDataFrame([("AREA-DE", "DE", "op", 15)], "area_id string, country_code string, "
                                  "operator_name string, resolution_minutes int")
    # made-up landed rows for the test
    rows = [
        (1, "gen_XX_B01.csv", S, E, "AREA-DE", "MAW", "B01", 1.0, LANDED),
        (2, "gen_DE_B01.csv", "2022-01-01 00:00", E, "AREA-DE", "MAW", "B01", 1.0, LANDED),
        (3, "gen_DE_B01.csv", S, "2022-01-01T00:20+00:00Z", "AREA-DE", "MAW", "B01", 1.0, LANDED),
        (4, "gen_DE_B01.csv", S, E, "AREA-DE", "MAW", "B16", 1.0, LANDED),
        (5, "gen_DE_B01.csv", S, E, "AREA-NL", "MAW", "B01", 1.0, LANDED),
        (6, "gen_DE_B01.csv", S, E, None, "MAW", "B01", None, LANDED),
        (7, "gen_DE_B01.csv", S, E, "AREA-DE", None, "B01", 2.0, LANDED),
    ] + [(8, "gen_DE_B01.csv", S, E, "AREA-DE", "MAW", "B01", 3.0, LANDED)] * 50 \
      + [(1, "gen_XX_B01.csv", S, E, "AREA-DE", "MAW", "B01", 1.0, LANDED)]
    df = spark.createDataFrame(rows, GEN_DDL).repartition(4)
    copies = landed_copies(validation_reasons(df, "gen", countries, areas))
    got = {(r.point_id, r.reason): r.n_rows for r in quarantine_counts(copies).collect()}
    assert got == {(1, "bad_file"): 2, (2, "bad_time"): 1, (3, "bad_interval"): 1, (4, "type_mismatch"): 1,
                   (5, "unknown_area"): 1, (8, "repeat"): 49}
    passing = {r.point_id for r in copies.where("reason is null").collect()}
    assert passing == {6, 7, 8}
