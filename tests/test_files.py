"""Round trips of the CSV, JSON and model-table layouts."""

import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from gridcast.energy import GREEN10
from gridcast.plans import jobs
from gridcast.plans.master import csv_master
from gridcast.sources import files as FS
from gridcast.sources import tables
from tests.helpers import assert_same_rows, to_pandas

T0 = dt.datetime(2022, 1, 1)
MASTER_DDL = "country_id int, psr_type string, time timestamp, area_id string, unit_name string, quantity double"


def master_rows(spark):
    rows = [(0, "B01", T0, "A1", "MAW", 1.5), (2, "B16", T0 + dt.timedelta(hours=1), None, "MAW", 0.0),
            (0, "All", T0, "A9", None, 1234.25), (3, "All", T0 + dt.timedelta(hours=2), "A7", "MAW", 1e-7)]
    return spark.createDataFrame(rows, MASTER_DDL).repartition(3)


def csv_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.endswith(".csv"):
            with open(os.path.join(path, name)) as fh:
                out.append(fh.read().splitlines())
    return out


def test_master_csv_layouts_round_trip(spark, scratch):
    m = master_rows(spark)
    gen_path, load_path = FS.write_master_csv(m, scratch)
    gen_files = [l for l in csv_lines(gen_path) if l]
    assert all(f[0] == ",Time,AreaID,UnitName,PsrType,quantity,CountryID" for f in gen_files)
    load_files = [l for l in csv_lines(load_path) if l]
    assert all(f[0] == ",AreaID,CountryID,PsrType,Time,UnitName,quantity" for f in load_files)
    index = sorted(int(line.split(",")[0]) for f in load_files for line in f[1:])
    assert index == [0, 1]
    back = FS.read_master_csv(spark, gen_path).unionByName(FS.read_master_csv(spark, load_path))
    assert_same_rows(to_pandas(back), to_pandas(m), ["country_id", "psr_type", "time"], rtol=0, atol=0)


def test_row_index_is_contiguous_in_order(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("k", (F.col("id") * 7919) % 1000)
    got = FS.with_row_index(df, ["k"]).orderBy("_c0").collect()
    assert [r._c0 for r in got] == list(range(1000))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_clean_csv_round_trip(spark, scratch):
    cols = ", ".join(f"{c} double" for c in GREEN10)
    rows = [(T0 + dt.timedelta(hours=i), i % 3, 100.0 + i / 3, *[float(i * j) / 7 for j in range(10)]) for i in range(6)]
    clean = spark.createDataFrame(rows, f"time timestamp, country_id int, load double, {cols}")
    path = FS.write_clean_csv(clean, f"{scratch}/clean.csv")
    header = csv_lines(path)[0][0]
    assert header == "Time,CountryID,load," + ",".join(GREEN10)
    assert_same_rows(to_pandas(FS.read_clean_csv(spark, path)), to_pandas(clean), ["country_id", "time"], rtol=0, atol=0)


def test_winner_json_keys_in_numeric_order(spark, scratch):
    rows = [(T0 + dt.timedelta(hours=i), i % 9) for i in range(12)]
    winners = spark.createDataFrame(rows, "time timestamp, target int").repartition(4)
    path = FS.write_json_text(FS.winners_json(winners, "index"), f"{scratch}/by_index")
    text = FS.read_json_text(spark, path).first().json
    assert " " not in text
    keys = list(json.loads(text)["target"].keys())
    assert keys == [str(i) for i in range(12)]
    assert json.loads(text)["target"]["11"] == 2


def test_winner_json_keyed_by_time(spark):
    rows = [(T0 + dt.timedelta(hours=1), 3), (T0, 5)]
    winners = spark.createDataFrame(rows, "time timestamp, target int")
    text = FS.winners_json(winners, "time").first().json
    assert text == '{"target":{"2022-01-01 00:00:00":5,"2022-01-01 01:00:00":3}}'


def test_model_table_round_trip(spark, scratch):
    rows = [(0, "load", 0.5, [0.1, -0.2], [0.0, 1.0], [1.0, 2.0], 52, 31, 100),
            (2, "B16", None, None, None, None, 52, 31, 1)]
    ddl = ("country_id int, series string, intercept double, coef array<double>, x_min array<double>, "
           "x_range array<double>, week_period int, day_period int, n_train long")
    models = spark.createDataFrame(rows, ddl)
    back = FS.read_models(spark, FS.write_models(models, f"{scratch}/models")).orderBy("country_id").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in models.orderBy("country_id").collect()]


def test_landed_csv_folder_reads_by_name_and_skips_deny_list(spark, scratch):
    # made-up landed files for the test
    files = {
        "gen_DE_B16.csv": "StartTime,EndTime,AreaID,UnitName,PsrType,quantity\n"
                          "2022-01-01T00:00+00:00Z,2022-01-01T00:15+00:00Z,A1,MAW,B16,5.5\n"
                          "2022-01-01T00:00+00:00Z,2022-01-01T00:15+00:00Z,A1,MAW,B16,5.5\n",
        "load_NL.csv": "StartTime,EndTime,AreaID,UnitName,Load\n2022-01-01T00:00+00:00Z,2022-01-01T01:00+00:00Z,A2,MAW,\n",
        "master_gen.csv": ",Time,AreaID,UnitName,PsrType,quantity,CountryID\n0,x,A,MAW,B01,1.0,0\n",
        "test.csv": ",Time\n",
        "notes.txt": "not a landed file\n",
    }
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(text)
    rows = FS.read_landed_csv_folder(spark, scratch).orderBy("source_file").collect()
    assert [(r.source_file, r.kind, r.country_code, r.psr_type, r.quantity) for r in rows] == [
        ("gen_DE_B16.csv", "gen", "DE", "B16", 5.5), ("gen_DE_B16.csv", "gen", "DE", "B16", 5.5),
        ("load_NL.csv", "load", "NL", None, None)]
    assert rows[0].end_time == dt.datetime(2022, 1, 1, 0, 15)


def test_names_of_csv_lines_need_no_pattern_search(spark, scratch):
    # made-up landed files for the test: one plain, one of two part files, one to skip
    for name in ("load_NL.csv", "source_file=load_DE.csv/part-0.csv", "source_file=load_DE.csv/part-1.csv", "master_load.csv/part-0.csv"):
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write("StartTime,EndTime,AreaID,UnitName,Load\n2022-01-01T00:00+00:00Z,2022-01-01T01:00+00:00Z,A2,MAW,1.0\n")
    lines = FS.read_landed_csv_lines(spark, scratch)
    assert sorted(r.source_file for r in lines.collect()) == ["load_DE.csv", "load_DE.csv", "load_NL.csv"]
    assert "regexp" not in lines._jdf.queryExecution().optimizedPlan().toString().lower()


def test_names_of_csv_lines_are_found_once_a_file(spark, scratch):
    # made-up landed part files for the test
    for name, area in (("load_NL.csv/part-1.csv", "A3"), ("load_DE.csv/part-1.csv", "A2"), ("load_DE.csv/part-0.csv", "A1")):
        os.makedirs(os.path.dirname(os.path.join(scratch, name)), exist_ok=True)
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(f"StartTime,EndTime,AreaID,UnitName,Load\n2022-01-01T00:00+00:00Z,2022-01-01T01:00+00:00Z,{area},MAW,1.0\n")
    lines = FS.read_landed_csv_lines(spark, scratch)
    assert [(r.source_file, r.area_id) for r in lines.orderBy("file").collect()] == [
        ("load_DE.csv", "A1"), ("load_DE.csv", "A2"), ("load_NL.csv", "A3")]
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    above = re.findall(r"(.*?)Relation \[[^\]]*\] (\w+)", plan, re.S)  # what is worked out on the rows of each relation
    assert {source for work, source in above if "substring_index" in work} == {"binaryFile"}


def test_landed_csv_folder_with_generation_files_only(spark, scratch):
    # a made-up landed file for the test
    with open(os.path.join(scratch, "gen_NL_B01.csv"), "w") as fh:
        fh.write("StartTime,EndTime,AreaID,UnitName,PsrType,quantity\n"
                 "2022-01-01T00:00+00:00Z,2022-01-01T01:00+00:00Z,,MAW,B01,2.0\n")
    rows = FS.read_landed_csv_folder(spark, scratch).collect()
    assert [(r.kind, r.country_code, r.area_id, r.quantity) for r in rows] == [("gen", "NL", None, 2.0)]


def test_master_from_csv_folder_equals_master_from_tables(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    names = {"start_time": "StartTime", "end_time": "EndTime", "area_id": "AreaID", "unit_name": "UnitName", "psr_type": "PsrType", "load": "Load"}
    for rows in (tables.read_gen_points(spark, folder), tables.read_load_points(spark, folder)):
        for name, lines in rows.toPandas().sort_values("point_id", kind="stable").groupby("source_file"):
            lines.drop(columns=["point_id", "source_file", "landed_at"]).rename(columns=names).to_csv(os.path.join(scratch, name), index=False)
    option = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(option)
    spark.conf.set(option, "20k")  # several splits a file: the first line must still be found
    try:
        got = to_pandas(jobs.csv_folder_to_master(spark, scratch, tables.read_countries(spark, folder)))
    finally:
        spark.conf.set(option, old)
    assert_same_rows(got, to_pandas(jobs.landed_files_to_master(spark, folder)), ["country_id", "psr_type", "time"])


def test_master_from_part_files_names_lines_without_patterns(spark, scratch):
    # made-up landed part files for the test
    for k, area in enumerate(["A1", "A2"]):
        os.makedirs(f"{scratch}/source_file=load_DE.csv", exist_ok=True)
        with open(f"{scratch}/source_file=load_DE.csv/part-{k}.csv", "w") as fh:
            fh.write(f"StartTime,EndTime,AreaID,UnitName,Load\n2022-01-01T00:00+00:00Z,2022-01-01T01:00+00:00Z,{area},MAW,1.5\n")
    countries = spark.createDataFrame([("DE", 2, "Z")], "country_code string, country_id int, zone_area string")
    master = csv_master(FS.read_landed_csv_lines(spark, scratch), countries)
    assert [(r.country_id, r.psr_type, r.area_id, r.quantity) for r in master.collect()] == [(2, "All", "A1", 3.0)]
    plan = master._jdf.queryExecution().optimizedPlan().toString()
    assert "part-[" not in plan  # only the short file name is searched, for its country


def test_row_index_keeps_every_row_when_partitions_are_tiny(spark):
    df = spark.range(0, 300_000, 1, 9).withColumn("k", F.xxhash64("id") % 5000)
    name, old = "spark.sql.adaptive.advisoryPartitionSizeInBytes", spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set(name, "100k")
    try:
        got = FS.with_row_index(df, ["k", "id"]).toPandas().sort_values("_c0")
    finally:
        spark.conf.set(name, old)
    assert (got["_c0"].to_numpy() == range(300_000)).all()
    assert got["k"].is_monotonic_increasing and got["id"].nunique() == 300_000
