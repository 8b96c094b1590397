"""Jobs that write tables, stream or resume: results equal the one-shot batch build."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_frames_match
from vitalframe.operators import quality as Q
from vitalframe.operators import windows
from vitalframe.plans import export as EXP
from vitalframe.plans import jobs
from vitalframe.session import output_root
from vitalframe.sources import tables as T
from vitalframe.sources.store import path_exists, read_saved
from vitalframe.streaming import feed


def test_stream_ingest_equals_batch_and_restart_changes_nothing(spark, sf0001):
    batch = jobs.vitals_of(spark, sf0001).toPandas()
    first = feed.stream_vitals_ingest(spark, sf0001).toPandas()
    assert_frames_match(first, batch)
    again = feed.stream_vitals_ingest(spark, sf0001).toPandas()
    assert_frames_match(again, batch)


def test_stream_hourly_equals_batch_rollup(spark, sf0001):
    assert_frames_match(feed.stream_hourly_vitals(spark, sf0001).toPandas(), jobs.hourly_vitals(spark, sf0001).toPandas())


def test_feed_latency_counts(spark, sf0001):
    got = feed.stream_feed_latency(spark, sf0001)
    smp = T.samples(spark, sf0001).join(T.records(spark, sf0001).select("record_id"), "record_id")
    want = smp.groupBy("record_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("sample_idx").alias("d"))
    j = got.join(want, "record_id")
    assert j.count() == want.count() == got.count()
    assert j.where((F.col("delivered") != F.col("n")) | (F.col("replays") != F.col("n") - F.col("d"))).count() == 0


def test_resumable_build_after_interruption(spark, sf0001, tmp_path):
    out = str(tmp_path / "resume")
    smp, recs, labs = T.samples(spark, sf0001), T.records(spark, sf0001), T.support_labels(spark, sf0001)
    # An interrupted run: one bucket written but its progress mark never recorded.
    part = EXP.subject_bucket("subject_id", 4)
    first = jobs.V.build_vitals(smp, recs.where(part == 0), labs.where(part == 0)).withColumn("_bucket", F.lit(0))
    first.write.mode("overwrite").partitionBy("_bucket").parquet(f"{out}/vitals")
    done = EXP.resumable_vitals_build(spark, smp, recs, labs, out).toPandas()
    batch = jobs.vitals_of(spark, sf0001).toPandas()
    assert_frames_match(done, batch)
    assert_frames_match(EXP.resumable_vitals_build(spark, smp, recs, labs, out).toPandas(), batch)


def test_star_export_writes_tables_and_manifest(spark, sf0001):
    rows = {r.table_name: r for r in jobs.export_star_schema(spark, sf0001).collect()}
    assert set(rows) == {"dim_patient", "dim_time", "dim_quality", "fact_vitals", "agg_hourly_vitals"}
    assert rows["fact_vitals"].row_count == jobs.vitals_of(spark, sf0001).count()
    assert rows["dim_quality"].row_count == 3
    base = [p for p in [f"{output_root(spark)}/export_star_schema"]][0]
    assert path_exists(spark, base)


def test_full_run_reports_every_step(spark, sf0001):
    rep = {r.step: r.status for r in jobs.run_full_etl(spark, sf0001).collect()}
    assert set(rep) == {"source", "etl", "quality", "export", "overall"}
    assert rep["source"] == "PASS" and rep["etl"] == "PASS" and rep["export"] == "PASS"
    assert rep["overall"] == "SUCCESS"


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_gates_observed_during_the_write_equal_a_scan(spark, request, which, tmp_path):
    out = str(tmp_path / "run")
    steps = {r.step: r for r in EXP.full_run(spark, request.getfixturevalue(which), out).collect()}
    saved = read_saved(spark, f"{out}/vitals")
    etl = Q.gate_etl(saved).first()
    assert steps["etl"].details == f"{etl.rows} rows, {etl.patients} patients"
    scanned = Q.quality_step(Q.gate_completeness(saved), Q.gate_range(saved), Q.gate_duplicates(saved)).first()
    assert steps["quality"] == scanned


def test_skip_etl_run_uses_extract(spark, sf0001):
    rep = {r.step: r.status for r in jobs.run_skip_etl(spark, sf0001).collect()}
    assert rep["source"] == "SKIP" and rep["etl"] == "SKIP" and rep["export"] == "PASS"
    assert rep["overall"] == "SUCCESS"


def _public_jobs():
    import inspect

    skip = {"vitals_of", "standardized_of", "summary_of", "attributes_of", "view_of", "star_of", "star_join_of",
            "loaded_extract_of", "shared_vitals_of"}
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in skip:
            out.append((name, fn))
    return out + [(n, getattr(feed, n)) for n in ("stream_vitals_ingest", "stream_hourly_vitals", "stream_feed_latency")]


def test_every_job_runs_on_odd_tables(spark, odd):
    jobs_found = _public_jobs()
    assert len(jobs_found) >= 70
    for name, fn in jobs_found:
        pdf = fn(spark, odd).toPandas()
        assert isinstance(pdf, pd.DataFrame), name


def test_stream_over_several_batches_in_arrival_order(spark, sf001, tmp_path, monkeypatch):
    """Samples arrive as four files in received_at order: replays and late samples span micro-batches."""
    monkeypatch.setattr(feed, "BATCH_SIZE", 1)  # a file each
    src = str(tmp_path / "feed")
    smp = T.samples(spark, sf001)
    smp.repartitionByRange(4, "received_at").sortWithinPartitions("received_at").write.parquet(f"{src}/numerics_samples.parquet")
    for name in ("numerics_records", "support_labels"):
        T.read_table(spark, sf001, name).write.parquet(f"{src}/{name}.parquet")
    got = feed.stream_vitals_ingest(spark, src).toPandas()
    assert_frames_match(got, jobs.vitals_of(spark, sf001).toPandas())
    hourly = feed.stream_hourly_vitals(spark, src).toPandas()
    assert_frames_match(hourly, jobs.hourly_vitals(spark, sf001).toPandas())


def test_stream_builds_a_week_once_for_all_waiting_batches(spark, sf0001, tmp_path, monkeypatch):
    src, out, built = str(tmp_path / "feed"), str(tmp_path / "out"), []
    path, samples = f"{src}/numerics_samples.parquet", T.samples(spark, sf0001)
    stream = feed.VitalsStream(spark, T.records(spark, sf0001), T.support_labels(spark, sf0001), out)
    record_rows = feed.V.record_rows
    monkeypatch.setattr(feed.V, "record_rows", lambda *a: built.append(1) or record_rows(*a))
    # Every file has samples of every record.
    for rest in (0, 1):
        samples.where(F.col("sample_idx") % 2 == rest).repartition(3).write.mode("append").parquet(path)
        feed.start(feed.sample_stream(spark, src, 1), stream, out).awaitTermination()
        got = stream.vitals().toPandas()
        stream.hourly()
        assert len(built) == rest + 1
    assert_frames_match(got, jobs.vitals_of(spark, sf0001).toPandas())


def test_stream_tasks_hold_a_bounded_number_of_rows(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(windows, "TASK_ROWS", 500)
    src, out = str(tmp_path / "feed"), str(tmp_path / "out")
    T.samples(spark, sf0001).write.parquet(f"{src}/numerics_samples.parquet")
    stream = feed.VitalsStream(spark, T.records(spark, sf0001), T.support_labels(spark, sf0001), out)
    held, rolling = [], feed.V.with_rolling_spo2
    monkeypatch.setattr(feed.V, "with_rolling_spo2", lambda *a: held.append(rolling(*a).rdd.getNumPartitions()) or rolling(*a))
    feed.start(feed.sample_stream(spark, src), stream, out).awaitTermination()
    assert_frames_match(stream.vitals().toPandas(), jobs.vitals_of(spark, sf0001).toPandas())
    assert held[0] >= T.samples(spark, sf0001).count() // 500 > 8


def test_stream_over_centuries_keeps_few_folders(spark, sf0001, tmp_path):
    """Made-up start times, nine weeks apart; samples of a record come in both files."""
    src, out = str(tmp_path / "feed"), tmp_path / "out"
    records = T.records(spark, sf0001).crossJoin(spark.range(100).withColumnRenamed("id", "copy"))
    records = records.withColumn("base_time", F.expr("TIMESTAMP_NTZ'1950-01-01 00:00:00' + make_dt_interval(63 * (copy + 100 * (record_id % 9)))"))
    records = records.withColumn("record_id", F.col("record_id") * 100 + F.col("copy")).drop("copy").localCheckpoint()
    samples = T.samples(spark, sf0001).where("sample_idx < 4").crossJoin(spark.range(100).withColumnRenamed("id", "copy"))
    samples = samples.withColumn("record_id", F.col("record_id") * 100 + F.col("copy")).drop("copy").localCheckpoint()
    labels = T.support_labels(spark, sf0001)
    stream = feed.VitalsStream(spark, records, labels, str(out))
    for rest in (0, 1):
        samples.where(F.col("sample_idx") % 2 == rest).write.mode("append").parquet(f"{src}/numerics_samples.parquet")
        feed.start(feed.sample_stream(spark, src), stream, str(out)).awaitTermination()
        got = stream.vitals().select("record_id", "minutes", "spo2", "ventilation_type").toPandas()
    assert len(list((out / "rows").glob("_part=*"))) <= feed.WEEK_PARTS < records.select("base_time").distinct().count()
    assert_frames_match(got, jobs.V.build_vitals(samples, records, labels).select("record_id", "minutes", "spo2", "ventilation_type").toPandas())


def test_record_overlap_accounts_for_duplicate_gate(spark, sf001):
    overlap = jobs.record_overlap_report(spark, sf001).agg(F.sum("overlapping_rows")).collect()[0][0] or 0
    assert overlap == jobs.gate_duplicates(spark, sf001).collect()[0].duplicate_rows


def test_resumed_build_follows_a_growing_feed(spark, sf0001, tmp_path):
    out = str(tmp_path / "grown")
    samples, records, labels = T.samples(spark, sf0001), T.records(spark, sf0001), T.support_labels(spark, sf0001)
    early = records.where("record_id % 2 = 0")
    EXP.resumable_vitals_build(spark, samples.where("sample_idx < 60"), early, labels.where("label_id % 2 = 0"), out).count()
    grown = EXP.resumable_vitals_build(spark, samples, records, labels, out).toPandas()
    assert_frames_match(grown, jobs.vitals_of(spark, sf0001).toPandas())
    back = EXP.resumable_vitals_build(spark, samples.where("sample_idx < 60"), early, labels, out).toPandas()
    assert_frames_match(back, jobs.V.build_vitals(samples.where("sample_idx < 60"), early, labels).toPandas())


def test_full_run_keeps_saved_vitals_when_the_source_is_gone(spark, sf0001, tmp_path):
    """The second run finds empty tables, as after a failed mount."""
    src, out = str(tmp_path / "source"), str(tmp_path / "run")
    for name in ("header_files", "numerics_samples", "numerics_records", "support_labels"):
        T.read_table(spark, sf0001, name).write.parquet(f"{src}/{name}.parquet")
    EXP.full_run(spark, src, out).collect()
    before = read_saved(spark, f"{out}/vitals").count()
    for name in ("header_files", "numerics_samples", "numerics_records", "support_labels"):
        T.read_table(spark, sf0001, name).limit(0).write.mode("overwrite").parquet(f"{src}/{name}.parquet")
    status = {r.step: r.status for r in EXP.full_run(spark, src, out).collect()}
    assert (status["source"], status["export"], status["overall"]) == ("FAIL", "PASS", "FAILED")
    assert read_saved(spark, f"{out}/vitals").count() == before > 0
