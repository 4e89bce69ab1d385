"""Market documents: unit cases on small bodies, and a brute-force ElementTree check on real ones."""

import datetime as dt
import re
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from pyspark.sql import functions as F

from gridcast.plans.documents import (document_series_validation, documents_to_master, fetch_audit, validated_series,
                                      xml_generation_scan, xml_load_scan)
from gridcast.plans.master import document_master
from gridcast.sources import tables
from tests.helpers import assert_same_rows, to_pandas

NS_URI = "urn:iec62325.351:tc57wg16:451-6:generationloaddocument:3:0"
NS = "{" + NS_URI + "}"
DOC_COLUMNS = "doc_id long, doc_type string, country_code string, domain_area string, period_start string, " \
              "period_end string, fetched_at timestamp, http_status int, body string"


def body(series_xml: str) -> str:
    # A made-up document for the test, in the market-document layout.
    return f'<?xml version="1.0" encoding="UTF-8"?><GL_MarketDocument xmlns="{NS_URI}"><mRID>x</mRID>{series_xml}</GL_MarketDocument>'


def series(mrid, periods, psr="B01", in_area="AREA-IN", out_area=None, unit="MAW"):
    parts = [f"<mRID>{mrid}</mRID><businessType>A01</businessType><objectAggregation>A08</objectAggregation>"]
    if in_area:
        parts.append(f'<inBiddingZone_Domain.mRID codingScheme="A01">{in_area}</inBiddingZone_Domain.mRID>')
    if out_area:
        parts.append(f'<outBiddingZone_Domain.mRID codingScheme="A01">{out_area}</outBiddingZone_Domain.mRID>')
    parts.append(f"<quantity_Measure_Unit.name>{unit}</quantity_Measure_Unit.name><curveType>A01</curveType>")
    if psr:
        parts.append(f"<MktPSRType><psrType>{psr}</psrType></MktPSRType>")
    for start, res, qs in periods:
        pts = "".join(f"<Point><position>{i}</position><quantity>{q}</quantity></Point>" for i, q in enumerate(qs, 1))
        parts.append(f"<Period><timeInterval><start>{start}</start><end>x</end></timeInterval>"
                     f"<resolution>{res}</resolution>{pts}</Period>")
    return "<TimeSeries>" + "".join(parts) + "</TimeSeries>"


ACK = '<?xml version="1.0"?><Acknowledgement_MarketDocument xmlns="urn:x"><Reason><code>999</code></Reason></Acknowledgement_MarketDocument>'


def docs_frame(spark, rows):
    fetched = dt.datetime(2022, 2, 1)
    full = [(i, t, "DE", "AREA", "202201010000", "202201020000", fetched + dt.timedelta(hours=i), 200, b)
            for i, t, b in rows]
    return spark.createDataFrame(full, DOC_COLUMNS)


@pytest.fixture()
def countries(spark):
    return spark.createDataFrame([("DE", 2, "Z")], "country_code string, country_id int, zone_area string")


def hourly(master_df):
    return {(r.psr_type, r.time.hour): r.quantity for r in master_df.collect()}


def test_quarter_hours_roll_up_to_ceiling_hours_and_all_periods_count(spark, countries):
    b = body(series("1", [("2022-01-01T00:00Z", "PT15M", [10, 20, 30, 40, 50, 60, 70, 80]),
                          ("2022-01-01T05:00Z", "PT60M", [7])]))
    got = hourly(document_master(docs_frame(spark, [(1, "A75", b)]), countries))
    assert got == {("B01", 0): 10.0, ("B01", 1): 140.0, ("B01", 2): 210.0, ("B01", 5): 7.0}


def test_series_without_inbound_area_is_summed_in(spark, countries):
    b = body(series("1", [("2022-01-01T01:00Z", "PT60M", [10])])
             + series("2", [("2022-01-01T01:00Z", "PT60M", [4])], in_area=None, out_area="AREA-OUT"))
    rows = document_master(docs_frame(spark, [(1, "A75", b)]), countries).collect()
    assert len(rows) == 1 and rows[0].quantity == 14.0 and rows[0].area_id == "AREA-IN"


def test_series_without_type_is_dropped_from_master_but_scanned(spark, countries):
    b = body(series("1", [("2022-01-01T01:00Z", "PT60M", [10])], psr=None))
    assert document_master(docs_frame(spark, [(1, "A75", b)]), countries).count() == 0


def test_error_bodies_give_no_rows(spark, countries):
    assert document_master(docs_frame(spark, [(1, "A75", ACK), (2, "A65", ACK)]), countries).count() == 0


def test_latest_fetch_replaces_earlier_one(spark, countries):
    old = body(series("1", [("2022-01-01T01:00Z", "PT60M", [10])]))
    new = body(series("1", [("2022-01-01T01:00Z", "PT60M", [99])]))
    got = hourly(document_master(docs_frame(spark, [(1, "A75", old), (2, "A75", new)]), countries))
    assert got == {("B01", 1): 99.0}


def test_load_documents_use_outbound_area(spark, countries):
    b = body(series("1", [("2022-01-01T00:00Z", "PT60M", [5, 6])], psr=None, in_area=None, out_area="OUT"))
    rows = document_master(docs_frame(spark, [(1, "A65", b)]), countries).orderBy("time").collect()
    assert [(r.psr_type, r.area_id, r.quantity) for r in rows] == [("All", "OUT", 5.0), ("All", "OUT", 6.0)]


def brute_points(docs: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for d in docs.itertuples():
        try:
            root = ET.fromstring(d.body.encode())
        except ET.ParseError:
            continue
        for si, ts in enumerate(root.findall(NS + "TimeSeries"), 1):
            psr = ts.findtext(f"{NS}MktPSRType/{NS}psrType")
            for pi, per in enumerate(ts.findall(NS + "Period"), 1):
                start = dt.datetime.strptime(per.findtext(f"{NS}timeInterval/{NS}start"), "%Y-%m-%dT%H:%MZ")
                minutes = int(re.fullmatch(r"PT(\d+)M", per.findtext(NS + "resolution")).group(1))
                for qi, pt in enumerate(per.findall(NS + "Point")):
                    pos = int(pt.findtext(NS + "position"))
                    end = start + dt.timedelta(minutes=minutes * (pos - 1))
                    rows.append(dict(
                        doc_id=d.doc_id, doc_type=d.doc_type, country_code=d.country_code,
                        period_start=d.period_start, series_mrid=ts.findtext(NS + "mRID"),
                        series_index=si, period_index=pi, point_pos=qi, position=pos,
                        start_time=end - dt.timedelta(minutes=minutes), end_time=end,
                        in_area=ts.findtext(NS + "inBiddingZone_Domain.mRID"),
                        out_area=ts.findtext(NS + "outBiddingZone_Domain.mRID"),
                        unit_name=ts.findtext(NS + "quantity_Measure_Unit.name"), psr=psr,
                        quantity=float(pt.findtext(NS + "quantity")),
                    ))
    return pd.DataFrame(rows)


def brute_master(docs: pd.DataFrame, countries: pd.DataFrame) -> pd.DataFrame:
    key = ["doc_type", "domain_area", "period_start", "period_end"]
    latest = docs.sort_values(["fetched_at", "doc_id"]).groupby(key).tail(1)
    pts = brute_points(latest)
    gen = pts[(pts.doc_type == "A75") & pts.psr.notna()].assign(psr_type=lambda p: p.psr, area_id=lambda p: p.in_area)
    load = pts[pts.doc_type == "A65"].assign(psr_type="All", area_id=lambda p: p.out_area)
    r = pd.concat([gen, load])
    r["time"] = r.end_time.dt.ceil("h")
    r = r.sort_values(["period_start", "doc_id", "series_index", "period_index", "point_pos"])
    out = r.groupby(["country_code", "psr_type", "time"], as_index=False).agg(
        area_id=("area_id", "first"), unit_name=("unit_name", "first"), quantity=("quantity", "sum"))
    first = r.groupby(["country_code", "psr_type", "time"], as_index=False).head(1)
    out = out.drop(columns=["area_id", "unit_name"]).merge(
        first[["country_code", "psr_type", "time", "area_id", "unit_name"]], on=["country_code", "psr_type", "time"])
    out = out.merge(countries[["country_code", "country_id"]], on="country_code")
    return out[["country_id", "psr_type", "time", "area_id", "unit_name", "quantity"]]


@pytest.mark.parametrize("tables_name", ["sf0.01", "odd"])
def test_documents_to_master_matches_brute_force(spark, data_dir, tables_name):
    folder = f"{data_dir}/{tables_name}"
    docs = to_pandas(tables.read_market_documents(spark, folder))
    docs["fetched_at"] = pd.to_datetime(docs["fetched_at"])
    expected = brute_master(docs, to_pandas(tables.read_countries(spark, folder)))
    expected["country_id"] = expected["country_id"].astype("int32")
    actual = to_pandas(documents_to_master(spark, folder))
    assert_same_rows(actual, expected, ["country_id", "psr_type", "time"])


def test_generation_and_load_scans_match_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = to_pandas(tables.read_market_documents(spark, folder))
    pts = brute_points(docs)
    gen = pts[pts.doc_type == "A75"]
    actual = to_pandas(xml_generation_scan(spark, folder))
    expected = gen.rename(columns={"in_area": "area_id", "psr": "psr_type"})[actual.columns]
    assert_same_rows(actual, expected, ["doc_id", "series_mrid", "period_index", "position"])
    load = pts[pts.doc_type == "A65"]
    actual = to_pandas(xml_load_scan(spark, folder))
    expected = load.rename(columns={"out_area": "area_id", "quantity": "load"})[actual.columns]
    assert_same_rows(actual, expected, ["doc_id", "series_mrid", "period_index", "position"])


def test_fetch_audit_counts(spark, countries):
    b1 = body(series("1", [("2022-01-01T00:00Z", "PT60M", [1, 2])]) + series("2", []))
    b2 = body(series("1", [("2022-01-01T00:00Z", "PT60M", [1, 2, 3]), ("2022-01-01T05:00Z", "PT60M", [4])]))
    docs = docs_frame(spark, [(1, "A75", b1), (2, "A75", b2), (3, "A65", ACK)])
    rows = {r.doc_type: r for r in fetch_audit(docs).collect()}
    g = rows["A75"]
    assert (g.n_docs, g.n_errors, g.n_superseded, g.n_series, g.n_periods, g.n_points) == (2, 0, 1, 1, 2, 4)
    a = rows["A65"]
    assert (a.n_docs, a.n_errors, a.n_series, a.n_points) == (1, 1, 0, 0)


def test_point_interval_sink_and_audit_match_brute_force(spark, data_dir):
    from gridcast.plans.documents import document_fetch_audit, partitioned_series_sink, point_interval

    folder = f"{data_dir}/sf0.01"
    docs = to_pandas(tables.read_market_documents(spark, folder))
    docs["fetched_at"] = pd.to_datetime(docs["fetched_at"])
    pts = brute_points(docs)

    expected = pts.assign(minutes=lambda p: ((p.end_time - p.start_time).dt.total_seconds() // 60).astype("int32"))
    actual = to_pandas(point_interval(spark, folder))
    expected = expected[["doc_id", "series_mrid", "period_index", "position", "minutes", "start_time", "end_time"]]
    assert_same_rows(actual, expected, ["doc_id", "series_mrid", "period_index", "position"])

    gen = pts[(pts.doc_type == "A75") & pts.psr.notna()].assign(psr_type=lambda p: p.psr)
    load = pts[pts.doc_type == "A65"].assign(psr_type="All")
    counts = pd.concat([gen, load]).groupby(["country_code", "psr_type"]).size().rename("n_rows").reset_index()
    assert_same_rows(to_pandas(partitioned_series_sink(spark, folder)), counts, ["country_code", "psr_type"])

    key = ["doc_type", "domain_area", "period_start", "period_end"]
    latest_ids = set(docs.sort_values(["fetched_at", "doc_id"]).groupby(key).tail(1).doc_id)
    rows = []
    for d in docs.itertuples():
        try:
            root = ET.fromstring(d.body.encode())
            ts = root.findall(NS + "TimeSeries")
        except ET.ParseError:
            ts = []
        periods = [p for s in ts for p in s.findall(NS + "Period")]
        latest = d.doc_id in latest_ids
        rows.append(dict(country_code=d.country_code, doc_type=d.doc_type, error=d.http_status != 200 or not ts,
                         superseded=not latest, ns=len(ts) if latest else 0, np=len(periods) if latest else 0,
                         npt=sum(len(p.findall(NS + "Point")) for p in periods) if latest else 0,
                         fetched_at=d.fetched_at))
    b = pd.DataFrame(rows).groupby(["country_code", "doc_type"], as_index=False).agg(
        n_docs=("error", "size"), n_errors=("error", "sum"), n_superseded=("superseded", "sum"),
        n_series=("ns", "sum"), n_periods=("np", "sum"), n_points=("npt", "sum"), last_fetched_at=("fetched_at", "max"))
    assert_same_rows(to_pandas(document_fetch_audit(spark, folder)), b, ["country_code", "doc_type"])


def test_unusable_series_are_quarantined_with_the_first_reason(spark, scratch):
    good = [("2022-01-01T00:00Z", "PT60M", ["1", " 2.5 "])]
    load = series("L", good, psr=None, in_area=None, out_area="AREA-OUT")
    cases = [  # all documents are made up for the test
        ("A65", load, None, 2, 0),
        ("A65", load.replace("<curveType>A01</curveType>", "<curveType> </curveType>"), "missing_field", 2, 0),
        ("A65", series("L", [], psr=None, in_area=None), "missing_field", 0, 0),
        ("A75", series("G", good), None, 2, 0),
        ("A75", series("G", [], psr=None), "no_type", 0, 0),
        ("A75", series("G", []), "no_period", 0, 0),
        ("A75", series("G", good + [("2022-01-01T05:00Z", "P1D", ["x"])]), "bad_resolution", 3, 1),
        ("A75", series("G", [("2022-01-01T05:00Z", "PT0M", ["1"])]), "bad_resolution", 1, 0),
        ("A75", series("G", [("2022-01-01T05:00Z", "PT15M", ["1", "n/a", "", "NaN", "1e999", "-3"])]), "unreadable", 6, 4),
    ]
    rows = [(i, kind, f"{i:012d}", body(load + text if kind == "A65" else text)) for i, (kind, text, *_) in enumerate(cases)] + [(99, "A75", "x", ACK)]
    docs = docs_frame(spark, [(i, kind, text) for i, kind, _, text in rows]).withColumn("period_start", F.col("doc_id").cast("string"))
    got = {(r.doc_id, r.series_no): (r.reason, r.n_points, r.n_unreadable) for r in validated_series(docs, scratch).collect()}
    want = {(i, 1 + (kind == "A65")): tuple(rest) for i, (kind, _, *rest) in enumerate(cases)}
    assert got == want | {(i, 1): (None, 2, 0) for i in range(3)}
    kept = spark.read.parquet(f"{scratch}/validated").groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in kept} == {0: 4, 1: 2, 2: 2, 3: 2}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == sum(c[2] is not None for c in cases)


def test_every_real_series_is_checked_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    report = document_series_validation(spark, folder).toPandas()
    audit = fetch_audit(tables.read_market_documents(spark, folder)).toPandas()
    assert len(report) == audit.n_series.sum() and report.n_points.sum() == audit.n_points.sum()
    assert not report.duplicated(["doc_id", "series_no"]).any()
