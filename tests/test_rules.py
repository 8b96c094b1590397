"""Rules of the vitals pipeline on small frames built by the tests."""

import datetime as dt
import math
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitalframe.functions.columns import hour_of_stay, risk_category
from vitalframe.operators import measures as M
from vitalframe.operators import quality as Q
from vitalframe.operators import reports as R
from vitalframe.operators import star as S
from vitalframe.operators import stats as ST
from vitalframe.operators import summary as SU
from vitalframe.operators import vitals as V
from vitalframe.operators.windows import rolling_sample_std
from vitalframe.sources import registry as REG
from vitalframe.sources.store import read_saved

T0 = dt.datetime(2150, 1, 1)
REC_SCHEMA = "record_id bigint, subject_id string, record_name string, channel_names array<string>"
SAMPLE_SCHEMA = "record_id bigint, sample_idx bigint, subject_id string, sample_values array<double>, received_at timestamp_ntz"
LABEL_SCHEMA = "label_id bigint, subject_id string, support_type string, recorded_at timestamp_ntz, source string"


def _samples(spark, rows):
    return spark.createDataFrame(
        [(r, i, s, v, T0 + dt.timedelta(minutes=i, seconds=k)) for k, (r, i, s, v) in enumerate(rows)], SAMPLE_SCHEMA
    )


def _no_labels(spark):
    return spark.createDataFrame([], LABEL_SCHEMA)


def test_flags_treat_missing_as_zero_and_zero_as_data(spark):
    df = spark.createDataFrame(
        [(float("nan"), 0.0), (None, 89.9), (11.0, 90.0), (12.0, None), (24.0, 95.0), (25.0, 95.0)],
        "respiratory_rate double, spo2 double",
    )
    df = df.select(*[F.when(~F.isnan(c), F.col(c)).alias(c) for c in df.columns])
    out = V.respiratory_flags(df).collect()
    assert [r.tachypnea for r in out] == [0, 0, 0, 0, 0, 1]
    assert [r.bradypnea for r in out] == [0, 0, 1, 0, 0, 0]
    assert [r.hypoxemia for r in out] == [1, 1, 0, 0, 0, 0]


def test_risk_bands_stop_at_one_hundred(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 10.0, 10.01, 30.0, 100.0, 100.01, None)], "r double")
    got = [r[0] for r in df.select(risk_category("r")).collect()]
    assert got == ["Low", "Low", "Moderate", "Moderate", "High", None, None]


def test_hours_round_half_to_even(spark):
    df = spark.createDataFrame([(m,) for m in (30, 31, 90, 150)], "minutes long")
    got = [r[0] for r in df.select(hour_of_stay(F.col("minutes") / 60.0)).collect()]
    assert got == [0, 1, 2, 2]


def test_alias_merge_first_label_and_case(spark):
    # Channels: HR twice (first wins even when missing), PULSE fills HR gaps, 'SPO2' is not an alias.
    recs = spark.createDataFrame(
        [(1, "p1", "p1-an", ["HR", "HR", "PULSE", "SPO2", "SpO2", "SAO2"])], REC_SCHEMA
    )
    smp = _samples(
        spark,
        [
            (1, 0, "p1", [None, 80.0, 70.0, 50.0, 0.0, 97.0]),
            (1, 1, "p1", [81.0, 80.0, 70.0, 50.0, float("nan"), 97.0]),
            (1, 2, "p1", [82.0, 80.0]),
        ],
    )
    out = {r.minutes: r for r in V.standardize_vitals(smp, recs).collect()}
    assert out[0].heart_rate == 70.0 and out[0].spo2 == 0.0
    assert out[1].heart_rate == 81.0 and out[1].spo2 == 97.0
    assert out[2].heart_rate == 82.0 and out[2].spo2 is None


def test_replays_count_once_and_horizon_is_inclusive(spark):
    recs = spark.createDataFrame([(1, "p1", "p1-an", ["SpO2"])], REC_SCHEMA)
    rows = [(1, i, "p1", [95.0]) for i in (0, 1, 1, 4320, 4321)]
    out = V.standardize_vitals(_samples(spark, rows), recs).orderBy("minutes").collect()
    assert [r.minutes for r in out] == [0, 1, 4320]


def test_rolling_variability_matches_brute_force_across_records(spark):
    spo2 = [95, None, 97, 88, 0, None, None, 96, 96, 96, 91, 99]
    expected = [None, None, 1.414214, 4.725816, 46.825919, 46.825919, 46.825919, 42.186491, 38.676436, 35.909277, 35.683129, 33.672530]
    recs = spark.createDataFrame([(1, "p1", "p1-a", ["SpO2"]), (2, "p1", "p1-b", ["SpO2"])], REC_SCHEMA)
    rows = [(1 if i < 5 else 2, i if i < 5 else i - 5, None, [None if v is None else float(v)]) for i, v in enumerate(spo2)]
    out = V.build_vitals(_samples(spark, rows), recs, _no_labels(spark)).orderBy("record_name", "minutes")
    got = [r.spo2_variability for r in out.collect()]
    for g, e in zip(got, expected):
        assert (g is None and e is None) or abs(g - e) < 1e-6


@pytest.mark.parametrize("block_rows", [10, 11, 13, 64])
def test_blocked_window_equals_whole_group_window(spark, block_rows):
    rng = np.random.default_rng(7)
    rows = [("a" if i % 3 else "b", i, None if rng.random() < 0.2 else float(rng.normal(95, 3))) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, i long, v double")
    df = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("i")) - 1)
    want = df.withColumn("s", F.stddev_samp("v").over(Window.partitionBy("g").orderBy("pos").rowsBetween(-9, 0)))
    got = rolling_sample_std(df, ["g"], "pos", "v", "s", frame_rows=10, block_rows=block_rows)
    a = {(r.g, r.pos): r.s for r in got.collect()}
    b = {(r.g, r.pos): r.s for r in want.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9


def test_ventilation_zero_peep_is_invasive_and_labels_fill_the_rest(spark):
    recs = spark.createDataFrame([(1, "p1", "p1-an", ["SpO2", "PEEP"]), (2, "p2", "p2-an", ["SpO2"]), (3, "p3", "p3-an", ["SpO2"])], REC_SCHEMA)
    smp = _samples(spark, [(1, 0, "p1", [95.0, None]), (1, 1, "p1", [95.0, 0.0]), (2, 0, "p2", [90.0]), (3, 0, "p3", [90.0])])
    t = dt.datetime(2150, 2, 1)
    labels = spark.createDataFrame(
        [(1, "p2", " niv", t, "nursing"), (2, "p2", "HFNC ", t, "nursing"), (3, "p1", "NIV", t, "nursing"), (4, "p3", None, t, "x")],
        LABEL_SCHEMA,
    )
    out = {r.subject_id: r.ventilation_type for r in V.classify_ventilation(V.standardize_vitals(smp, recs), labels).collect()}
    assert out == {"p1": "INVASIVE_VENT", "p2": "HFNC", "p3": "NON_INVASIVE"}


def test_summary_of_subject_without_spo2(spark):
    vit = spark.createDataFrame(
        [("p1", "NIV", 0.0, None, 0, 0), ("p1", "NIV", 1 / 60, None, 0, 0)],
        "subject_id string, ventilation_type string, hours double, spo2 double, hypoxemia int, tachypnea int",
    )
    for c in ("respiratory_rate", "heart_rate"):
        vit = vit.withColumn(c, F.lit(None).cast("double"))
    r = SU.patient_summary(vit).collect()[0]
    assert r.spo2_mean is None and r.hypoxemia_sum == 0 and r.hypoxemia_rate == 0.0
    one = SU.patient_summary(vit.limit(1)).collect()[0]
    assert one.hypoxemia_rate is None


def test_quality_rules_differ_on_suspicious_rate(spark):
    df = spark.createDataFrame([(60.0, 46.0), (101.0, 45.0), (None, None)], "spo2 double, respiratory_rate double")
    assert [r.quality_flag for r in S.quality_flag_export(df).collect()] == ["Out_of_range", "Out_of_range", "Valid"]
    assert [r.quality_flag for r in S.quality_flag_full(df).collect()] == ["Suspicious", "Out_of_range", "Valid"]


def test_dim_time_and_orphan_hour_key(spark):
    vit = spark.createDataFrame([(m / 60.0,) for m in range(0, 1315)], "hours double")
    dim = S.dim_time(vit).orderBy("hour_key").collect()
    assert len(dim) == 22
    fact = vit.select(hour_of_stay("hours").alias("hour_key"))
    orphans = fact.join(S.dim_time(vit), "hour_key", "left_anti").count()
    assert orphans == 25
    covering = S.dim_time_covering(fact)
    assert fact.join(covering, "hour_key", "left_anti").count() == 0
    boundary = {r.hour_key: (r.shift, r.day_of_stay, r.period) for r in S.dim_time(spark.createDataFrame([(72.0,)], "hours double")).collect()}
    assert boundary[6] == ("Night", 1, "First 24h") and boundary[7] == ("Day", 1, "First 24h")
    assert boundary[19] == ("Night", 1, "First 24h") and boundary[24] == ("Night", 2, "24-48h")
    assert boundary[72] == ("Night", 4, "48-72h")


def test_t_test_and_effect_size_known_values(spark):
    view = spark.createDataFrame(
        [("Survived", float(x)) for x in range(1, 6)] + [("Died", float(x)) for x in range(3, 8)],
        "outcome string, spo2_mean double",
    )
    t = ST.t_test(view).collect()[0]
    assert abs(t.t_statistic + 2) < 1e-9 and t.df == 8 and abs(t.p_value - 0.080516) < 1e-6 and not t.significant
    d = ST.cohens_d(view).collect()[0]
    assert abs(d.d + 1.264911) < 1e-6 and d.magnitude == "Large"
    one = spark.createDataFrame([("Survived", 1.0), ("Died", 2.0)], "outcome string, spo2_mean double")
    assert ST.cohens_d(one).collect()[0].d is None


def test_box_and_histogram_edges(spark):
    view = spark.createDataFrame([(x, "Survived", 1.0) for x in (1.0, 2.0, 4.0, 8.0)], "spo2_mean double, outcome string, respiratory_rate_mean double")
    view = view.withColumn("hypoxemia_rate", F.col("spo2_mean"))
    b = {(r.variable, r.grp): r for r in R.box_stats(view).collect()}
    r = b[("spo2_mean", "all")]
    assert (r.q1, r.median, r.q3) == (1.75, 3.0, 5.0) and r.outliers == 0
    h = R.equal_width_histogram(view, "spo2_mean", 7, "x").orderBy("bin").collect()
    assert len(h) == 7 and h[-1]["count"] == 1 and sum(x["count"] for x in h) == 4
    flat = R.equal_width_histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 5, "v").collect()
    assert [x["count"] for x in sorted(flat, key=lambda x: x["bin"])] == [2, 0, 0, 0, 0]


def test_zscore_uses_population_sd_and_drops_zeros(spark):
    vals = [96.0] * 10 + [50.0, 0.0]
    vit = spark.createDataFrame([(i, i, "p", v) for i, v in enumerate(vals)], "record_id long, minutes long, subject_id string, spo2 double")
    out = Q.zscore_outliers(vit).collect()
    assert len(out) == 1 and out[0].spo2 == 50.0 and abs(out[0].z + 3.162278) < 1e-6


def test_gate_report_overall_fails_on_any_fail(spark):
    steps = spark.createDataFrame([("a", "FAIL", None), ("b", "SKIP", None), ("c", "WARN", None), ("d", "PASS", None)], "step string, status string, details string")
    assert Q.overall_step(steps).collect()[0].status == "FAILED"
    ok = steps.where("status <> 'FAIL'")
    assert Q.overall_step(ok).collect()[0].status == "SUCCESS"


def test_correlation_of_constant_column_is_null_and_sorts_last(spark):
    rows = [(float(i), 1.0, float(i * 2), float(-i), float(i % 3), float(i * i)) for i in range(6)]
    view = spark.createDataFrame(rows, ", ".join(f"{v} double" for v in ("spo2_mean", "spo2_std", "respiratory_rate_mean", "heart_rate_mean", "hypoxemia_rate", "monitoring_hours")))
    m = {(r.var_x, r.var_y): r.r for r in ST.correlation_matrix(view).collect()}
    assert len(m) == 36 and m[("spo2_std", "spo2_mean")] is None and m[("spo2_std", "spo2_std")] is None
    assert abs(m[("spo2_mean", "respiratory_rate_mean")] - 1.0) < 1e-12
    top = ST.top_correlations(ST.correlation_matrix(view)).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5] and all(r.r is not None for r in top)


def test_duplicate_gate_counts_every_row_of_a_repeated_key(spark):
    df = spark.createDataFrame([("p", 0.0, 0), ("p", 0.0, 0), ("p", 0.0, 0), ("p", 1 / 60, 1), (None, None, 2), (None, None, 2)], "subject_id string, hours double, minutes long")
    assert Q.gate_duplicates(df).collect()[0].duplicate_rows == 5


def test_attribute_upsert_is_independent_of_batching(spark, tmp_path):
    t1, t2 = dt.datetime(2150, 1, 1), dt.datetime(2150, 2, 1)
    rows = [
        ("p1", 70.0, " m", "survived", t1, t1),
        ("p1", 71.0, "F", "Died ", t1, t2),
        ("p1", 71.0, "F", "Died ", t1, t2),
        ("p2", 300.0, "u", None, t1, t1),
        ("p2", 50.0, "M", "Survived", t1, t1),
    ]
    schema = "subject_id string, age double, gender string, outcome string, admitted_at timestamp_ntz, updated_at timestamp_ntz"
    whole = {r.subject_id: r for r in REG.latest_subject_attributes(spark.createDataFrame(rows, schema)).collect()}
    assert (whole["p1"].gender, whole["p1"].outcome, whole["p1"].age) == ("F", "Died", 71.0)
    assert (whole["p2"].outcome, whole["p2"].age) == ("Survived", 50.0)
    path = str(tmp_path / "attrs")
    for part in (rows[:1], rows[1:3], rows[3:]):
        REG.merge_subject_attributes(spark, path, spark.createDataFrame(part, schema))
    merged = {r.subject_id: r for r in read_saved(spark, path).collect()}
    assert {k: tuple(v) for k, v in merged.items()} == {k: tuple(v) for k, v in whole.items()}


def test_attribute_history_is_independent_of_batching(spark, tmp_path):
    days = [dt.datetime(2150, 1, d) for d in range(1, 6)]
    schema = "subject_id string, age double, gender string, outcome string, admitted_at timestamp_ntz, updated_at timestamp_ntz"
    rows = [
        ("p1", 70.0, "M", None, days[0], days[0]),
        ("p1", 70.0, " m ", None, days[0], days[1]),
        ("p1", 71.0, "M", None, days[0], days[2]),
        ("p1", 70.0, "M", None, days[0], days[3]),
        ("p1", 70.0, "M", "died", days[0], days[3]),
        (None, 50.0, "F", None, days[0], days[0]),
        ("p2", None, None, None, None, days[4]),
    ]
    want = [
        ("p1", days[0], days[2], False, 70.0, "M", None),
        ("p1", days[2], days[3], False, 71.0, "M", None),
        ("p1", days[3], None, True, 70.0, "M", "Died"),
        ("p2", days[4], None, True, None, None, None),
    ]
    # Late corrections: the row that splits a period comes last, and one row is sent twice.
    splits = [[rows], [rows[3:4] + rows[:2], rows[4:], rows[2:4]]]
    for k, batches in enumerate(splits):
        for batch in batches:
            got = REG.merge_attribute_history(spark, str(tmp_path / f"states{k}"), spark.createDataFrame(batch, schema))
        assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[:2]) == want


def test_facts_are_not_shuffled_by_quality_key(spark):
    classes = S.dim_quality(spark)
    assert [tuple(r) for r in classes.orderBy("quality_key").collect()] == [(1, "Valid", True), (2, "Out_of_range", False), (3, "Suspicious", False)]
    fact = spark.range(10).select((F.col("id") % 4).cast("int").alias("quality_key"))
    plan = fact.join(classes, "quality_key", "left")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_manifest_lists_tables_and_relationships(spark):
    names = ("fact_vitals", "dim_patient", "dim_time", "dim_quality")
    rows = S.model_manifest(spark, {name: spark.range(k) for k, name in enumerate(names)}).collect()
    assert [(r.name, r.type, r.row_count) for r in rows if r.kind == "table"] == [
        ("fact_vitals", "fact", 0),
        ("dim_patient", "dimension", 1),
        ("dim_time", "dimension", 2),
        ("dim_quality", "dimension", 3),
    ]
    assert [(r.from_table, r.to_table, r.join_column) for r in rows if r.kind == "relationship"] == [
        ("fact_vitals", "dim_patient", "patient_key"),
        ("fact_vitals", "dim_time", "hour_key"),
        ("fact_vitals", "dim_quality", "quality_key"),
    ]


def test_gate_report_has_every_step_and_the_overall_verdict(spark):
    source = spark.createDataFrame([(3, "PASS")], "subjects long, status string")
    etl = spark.createDataFrame([(0, 0, "FAIL")], "rows long, patients long, status string")
    quality = spark.createDataFrame([("quality", "WARN", "Duplicate rows: 2")], "step string, status string, details string")
    assert [tuple(r) for r in Q.gate_report(source, etl, quality).collect()] == [
        ("source", "PASS", "3 subjects"),
        ("etl", "FAIL", "0 rows, 0 patients"),
        ("quality", "WARN", "Duplicate rows: 2"),
        ("overall", "FAILED", None),
    ]


def test_patients_are_counted_across_bitmaps(spark):
    """Keys far apart lie in different bitmaps; a fact row without a patient counts for none."""
    keys = [1, 2, 32768, 32769, 100000, 100000, None]
    star = spark.createDataFrame(
        [(k, 90.0 + i, 80.0, 0, 0, "NIV", "High", "Day" if i % 2 else "Night", 1, "Early", "Valid") for i, k in enumerate(keys)],
        "patient_key long, spo2 double, heart_rate double, hypoxemia int, tachypnea int, ventilation_type string, risk_category string, shift string, day_of_stay int, period string, quality_flag string",
    )
    patients = spark.createDataFrame([(1, 2.0, "NIV", "High")], "patient_key long, monitoring_hours double, ventilation_type string, risk_category string")
    rows = M.bi_measures_any_slicer(star, patients).where("ventilation_type = 'All' AND risk_category = 'All' AND day_of_stay = 'All' AND period = 'All' AND quality_flag = 'All'").collect()
    assert {r["shift"]: r.patient_count for r in rows} == {"All": 5, "Day": 3, "Night": 3}


def test_ordered_position_equals_row_number(spark):
    rows = [("a", h / 7.0, f"r{h % 3}") for h in range(500)] + [("b", 1.0, "r0")]
    df = spark.createDataFrame(rows, "subject_id string, hours double, record_name string")
    got = R.ordered_position(df, "subject_id", ["hours", "record_name"], F.floor("hours"))
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("subject_id").orderBy("hours", "record_name")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _header(name, fmt, labels, n, gain="10(0)", file=None):
    file = file or f"{name}.dat"
    lines = [f"{name} {len(labels)} 0.0166667 {n} 00:00:00 01/01/2150"]
    lines += [f"{file} {fmt} {gain}/u 0 0 0 0 0 {lab}" for lab in labels]
    return "\n".join(lines) + "\n"


def test_hourly_minutes_add_up_to_summary(spark, sf0001):
    from vitalframe.plans import jobs

    vit = jobs.vitals_of(spark, sf0001)
    hourly = S.hourly_vitals(vit).groupBy("subject_id").agg(F.sum("hypoxemia_minutes").alias("m"))
    summ = SU.patient_summary(vit).select("subject_id", "hypoxemia_sum")
    assert hourly.join(summ, "subject_id").where("m <> hypoxemia_sum").count() == 0
    assert summ.count() == hourly.count()


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    from vitalframe.operators import vitals as VV
    from vitalframe.sources import tables as T

    smp = T.samples(spark, sf0001)
    a = VV.build_vitals(smp, T.records(spark, sf0001), T.support_labels(spark, sf0001))
    b = VV.build_vitals(smp.repartition(13).orderBy(F.rand(3)), T.records(spark, sf0001), T.support_labels(spark, sf0001))
    cols = [c for c in a.columns if c != "spo2_variability"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    va = {(r.record_id, r.minutes): r.spo2_variability for r in a.collect()}
    vb = {(r.record_id, r.minutes): r.spo2_variability for r in b.collect()}
    assert va.keys() == vb.keys()
    assert all((va[k] is None and vb[k] is None) or math.isclose(va[k], vb[k], abs_tol=1e-9) for k in va)


def test_statistics_helpers_agree_with_python(spark):
    xs = [1.0, 2.5, 4.0, 9.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    assert abs(df.agg(F.stddev_samp("x")).collect()[0][0] - statistics.stdev(xs)) < 1e-12


def test_dense_index_equals_row_number_across_partitions(spark):
    from vitalframe.operators.keys import dense_index

    rows = [(f"s{i % 97:03d}", ["A", "B", None][i % 3], i) for i in range(600)]
    df = spark.createDataFrame(rows, "subject_id string, kind string, v long").repartition(7)
    order = [F.col("subject_id").asc(), F.col("kind").asc_nulls_first(), F.col("v").asc()]
    got = dense_index(df, order, "k")
    want = df.withColumn("k", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert {r.v: r.k for r in got.collect()} == {r.v: r.k for r in want.collect()}
    assert [r.k for r in got.orderBy("k").collect()] == list(range(1, 601))


def test_exact_percentiles_match_numpy_linear_interpolation(spark):
    from vitalframe.operators.keys import exact_percentiles

    rng = np.random.default_rng(11)
    rows = [("a", float(x)) for x in rng.normal(size=37)] + [("b", float(x)) for x in (1.0, 2.0, 4.0, 8.0)]
    rows += [("c", 5.0), ("a", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    assert set(got) == {"a", "b", "c"}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        want = np.percentile(vals, [25, 50, 75])
        assert got[g].n == len(vals)
        assert np.allclose([got[g].p0, got[g].p1, got[g].p2], want)
    assert (got["b"].p0, got["b"].p1, got["b"].p2) == (1.75, 3.0, 5.0)
    empty = spark.createDataFrame([(None,)], "v double")
    from vitalframe.operators.reports import with_cohort_median

    assert with_cohort_median(empty, "v").collect()[0].cohort_median is None
