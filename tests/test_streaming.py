"""Streaming jobs end equal to their batch counterparts, across a stop and restart."""

from pyspark.sql import functions as F

from gridcast.plans import clean as C
from gridcast.plans.master import document_master, landed_master
from gridcast.sources import tables
from gridcast.streaming import ingest as ST
from tests.helpers import assert_same_rows, to_pandas


def land_in_two_parts(df, order, folder):
    """Write the rows as two files, older half first; returns a function adding the second."""
    cut = df.select(F.percentile_approx(F.unix_micros(order), 0.5)).first()[0]
    df.where(F.unix_micros(order) <= cut).coalesce(1).write.mode("append").parquet(folder)
    return lambda: df.where(F.unix_micros(order) > cut).coalesce(1).write.mode("append").parquet(folder)


def test_master_ingest_equals_batch_after_restart(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    gen, load = tables.read_gen_points(spark, folder), tables.read_load_points(spark, folder)
    countries = tables.read_countries(spark, folder)
    more_gen = land_in_two_parts(gen, "landed_at", f"{scratch}/gen")
    more_load = land_in_two_parts(load, "landed_at", f"{scratch}/load")
    for step in range(2):
        q = ST.start_master_ingest(ST.read_landed_stream(spark, f"{scratch}/gen", "gen"),
                                   ST.read_landed_stream(spark, f"{scratch}/load", "load"),
                                   countries, f"{scratch}/master", f"{scratch}/ckpt")
        q.awaitTermination()
        if step == 0:
            more_gen()
            more_load()
    actual = to_pandas(ST.read_master_log(spark, f"{scratch}/master"))
    expected = to_pandas(landed_master(gen, load, countries))
    assert_same_rows(actual, expected, ["country_id", "psr_type", "time"])


def test_replaying_a_finished_stream_changes_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    gen, load = tables.read_gen_points(spark, folder), tables.read_load_points(spark, folder)
    countries = tables.read_countries(spark, folder)
    gen.write.parquet(f"{scratch}/gen")
    load.write.parquet(f"{scratch}/load")
    for _ in range(2):
        ST.start_master_ingest(ST.read_landed_stream(spark, f"{scratch}/gen", "gen"),
                               ST.read_landed_stream(spark, f"{scratch}/load", "load"),
                               countries, f"{scratch}/master", f"{scratch}/ckpt").awaitTermination()
    actual = to_pandas(ST.read_master_log(spark, f"{scratch}/master"))
    assert_same_rows(actual, to_pandas(landed_master(gen, load, countries)), ["country_id", "psr_type", "time"])


def test_observed_winner_stream_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    gen, load = tables.read_gen_points(spark, folder), tables.read_load_points(spark, folder)
    countries = tables.read_countries(spark, folder)
    more_gen = land_in_two_parts(gen, "landed_at", f"{scratch}/gen")
    more_load = land_in_two_parts(load, "landed_at", f"{scratch}/load")
    for step in range(2):
        ST.start_observed_winner(ST.read_landed_stream(spark, f"{scratch}/gen", "gen"),
                                 ST.read_landed_stream(spark, f"{scratch}/load", "load"),
                                 countries, f"{scratch}/master", f"{scratch}/winners",
                                 f"{scratch}/ckpt", compact_every=1).awaitTermination()
        if step == 0:
            more_gen()
            more_load()
    actual = to_pandas(ST.read_winner_log(spark, f"{scratch}/winners"))
    expected = to_pandas(C.observed_winner(C.clean_from_master(landed_master(gen, load, countries))))
    assert_same_rows(actual, expected, ["time"])


def test_document_ingest_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    docs = tables.read_market_documents(spark, folder)
    countries = tables.read_countries(spark, folder)
    more = land_in_two_parts(docs, "fetched_at", f"{scratch}/docs")
    for step in range(2):
        ST.start_document_ingest(ST.read_document_stream(spark, f"{scratch}/docs"), countries,
                                 f"{scratch}/store", f"{scratch}/ckpt").awaitTermination()
        if step == 0:
            more()
    actual = to_pandas(ST.read_master_log(spark, f"{scratch}/store/master"))
    expected = to_pandas(document_master(docs, countries))
    assert_same_rows(actual, expected, ["country_id", "psr_type", "time"])


def test_compacted_log_reads_the_same(spark, scratch):
    log = f"{scratch}/log"
    rows = [(0, 1.0, False), (1, 2.0, False), (2, 3.0, False)]
    spark.createDataFrame(rows, "k int, v double, deleted boolean").write.parquet(f"{log}/epoch=0")
    spark.createDataFrame([(1, 20.0, False), (2, None, True)], "k int, v double, deleted boolean").write.parquet(
        f"{log}/epoch=1")
    before = sorted(tuple(r) for r in ST.read_log(spark, log, ["k"], "k int, v double, deleted boolean").collect())
    assert ST.compact_log(spark, log, ["k"], "k int, v double, deleted boolean") == 1
    spark.createDataFrame([(0, 10.0, False), (3, 4.0, False)], "k int, v double, deleted boolean").write.parquet(
        f"{log}/epoch=2")
    after = sorted(tuple(r) for r in ST.read_log(spark, log, ["k"], "k int, v double, deleted boolean").collect())
    assert before == [(0, 1.0), (1, 20.0)]
    assert after == [(0, 10.0), (1, 20.0), (3, 4.0)]


def test_winner_stream_survives_a_stop_before_its_commit(spark, data_dir, scratch):
    import os

    folder = f"{data_dir}/sf0.001"
    gen, load = tables.read_gen_points(spark, folder), tables.read_load_points(spark, folder)
    countries = tables.read_countries(spark, folder)
    gen.write.parquet(f"{scratch}/gen")
    load.write.parquet(f"{scratch}/load")

    def run():
        ST.start_observed_winner(ST.read_landed_stream(spark, f"{scratch}/gen", "gen", 100),
                                 ST.read_landed_stream(spark, f"{scratch}/load", "load", 100),
                                 countries, f"{scratch}/master", f"{scratch}/winners", f"{scratch}/ckpt", compact_every=1).awaitTermination()

    run()
    commits = f"{scratch}/ckpt/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):  # as if the job had stopped after the write and before its commit
        os.remove(f"{commits}/{name}")
    run()
    expected = to_pandas(C.observed_winner(C.clean_from_master(landed_master(gen, load, countries))))
    assert_same_rows(to_pandas(ST.read_winner_log(spark, f"{scratch}/winners")), expected, ["time"])
