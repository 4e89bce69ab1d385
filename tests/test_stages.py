"""The four-stage workflow: outputs, resumption and reruns."""

import json
import os

from gridcast.plans import forecast as FC
from gridcast.plans import stages
from gridcast.plans.clean import clean_from_master, wide_table
from gridcast.plans.master import landed_master
from gridcast.sources import tables
from tests.helpers import assert_same_rows, to_pandas


def test_resumed_run_equals_direct_prediction(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    root = f"{scratch}/run"
    first = stages.run_surplus_workflow(spark, folder, root, stop_after="processing")
    assert first.count() == 0
    layout = stages.RunLayout(root)
    assert stages.completed_stages(spark, layout) == {"ingestion", "processing"}
    result = to_pandas(stages.run_surplus_workflow(spark, folder, root))
    assert stages.completed_stages(spark, layout) == set(stages.STAGES)

    master = landed_master(tables.read_gen_points(spark, folder), tables.read_load_points(spark, folder),
                           tables.read_countries(spark, folder))
    _, _, preds = FC.models_and_backtest(clean_from_master(master))
    expected = to_pandas(FC.predicted_winner(preds))
    assert_same_rows(result, expected, ["time"])

    counts = {r.table_name: r.n_rows for r in stages.written_counts(spark, layout).collect()}
    assert counts["train"] + counts["test"] == wide_table(master).count()
    assert counts["clean"] == clean_from_master(master).count()
    stored = to_pandas(stages.next_hour_of_run(spark, root))
    assert_same_rows(stored, to_pandas(FC.forecast_next_hour(FC.series_long(clean_from_master(master)))), ["country_id", "series"])
    text = spark.read.text(layout.json_by_index).first().value
    assert len(json.loads(text)["target"]) == len(result)
    again = to_pandas(stages.run_surplus_workflow(spark, folder, root))
    assert_same_rows(again, result, ["time"])
    assert os.path.isdir(layout.too_short.replace("file:", ""))


def test_one_period_bound_is_enough_and_other_bounds_need_a_new_folder(spark, data_dir, scratch):
    import datetime as dt

    import pytest

    from gridcast.plans.master import read_master

    folder, middle = f"{data_dir}/sf0.001", dt.datetime(2022, 1, 3, tzinfo=dt.timezone.utc)
    times = {}
    for name, bounds in {"all": {}, "from": {"start": middle}, "to": {"end": middle}}.items():
        stages.run_surplus_workflow(spark, folder, f"{scratch}/{name}", stop_after="ingestion", **bounds)
        times[name] = read_master(spark, f"{scratch}/{name}/master").toPandas()["time"]
    assert times["from"].min() >= middle.replace(tzinfo=None) > times["all"].min()
    assert times["to"].max() <= middle.replace(tzinfo=None) < times["all"].max()
    with pytest.raises(ValueError, match="new run folder"):
        stages.run_surplus_workflow(spark, folder, f"{scratch}/from", stop_after="ingestion", end=middle)


def test_workflow_starts_from_market_documents(spark, data_dir, scratch):
    from gridcast.plans.documents import documents_to_master
    from gridcast.plans.master import read_master

    folder = f"{data_dir}/sf0.001"
    stages.run_surplus_workflow(spark, folder, scratch + "/run", source="documents", stop_after="ingestion")
    got = to_pandas(read_master(spark, scratch + "/run/master"))
    assert len(got) and set(got.psr_type) > {"All"}
    assert_same_rows(got, to_pandas(documents_to_master(spark, folder)), ["country_id", "psr_type", "time"])


def test_workflow_starts_from_landed_csv_files(spark, data_dir, scratch):
    from gridcast.plans.master import read_master

    folder, landed = f"{data_dir}/sf0.001", f"{scratch}/landed"
    tables.read_countries(spark, folder).write.parquet(f"{landed}/countries.parquet")
    names = {"start_time": "StartTime", "end_time": "EndTime", "area_id": "AreaID", "unit_name": "UnitName",
             "psr_type": "PsrType", "load": "Load", "quantity": "quantity"}
    for rows in (tables.read_gen_points(spark, folder), tables.read_load_points(spark, folder)):
        for file, lines in rows.toPandas().sort_values("point_id").groupby("source_file"):
            lines = lines[[c for c in names if c in lines]].rename(columns=names)
            lines.to_csv(f"{landed.replace('file:', '')}/{file}", index=False)
    stages.run_surplus_workflow(spark, landed, f"{scratch}/files", source="csv", stop_after="ingestion")
    stages.run_surplus_workflow(spark, folder, f"{scratch}/tables", stop_after="ingestion")
    got, expected = (to_pandas(read_master(spark, f"{scratch}/{run}/master")) for run in ("files", "tables"))
    assert len(got)
    assert_same_rows(got, expected, ["country_id", "psr_type", "time"])


def test_landed_rows_are_reduced_by_hashing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    master = landed_master(tables.read_gen_points(spark, folder), tables.read_load_points(spark, folder),
                           tables.read_countries(spark, folder))
    plan = master._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert "HashAggregate" in steps[-1] and "min(point_id" in steps[-1]
