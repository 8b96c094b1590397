"""Randomised monitor tables: the Spark vitals build equals the DuckDB statement of it."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import assert_frames_match, duck
from vitalframe.operators.vitals import BUILD_VITALS_SQL, build_vitals
from vitalframe.sources.tables import table_path

LABELS = ["HR", "PULSE", "SpO2", "SAO2", "SPO2", "RESP", "RR", "Resp", "PEEP", "TIDAL VOL", "ABPm", "CVP"]
T0 = dt.datetime(2150, 1, 1)

reading = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 85.0, 89.9, 90.0, 97.0, 11.0, 25.0, 45.5]))


@st.composite
def monitor_tables(draw):
    n_subjects = draw(st.integers(1, 3))
    records, samples, labels = [], [], []
    rid = 0
    for s in range(n_subjects):
        subject = f"p{s:08d}"
        for r in range(draw(st.integers(1, 3))):
            rid += 1
            chans = draw(st.lists(st.sampled_from(LABELS), min_size=1, max_size=5))
            records.append((rid, subject, f"{subject}-{r:02d}n", chans))
            idxs = draw(st.lists(st.one_of(st.integers(0, 25), st.just(4320), st.just(4321)), min_size=0, max_size=25))
            for k, i in enumerate(idxs):
                vals = draw(st.lists(reading, min_size=0, max_size=len(chans) + 1))
                row = (rid, i, subject, vals, T0 + dt.timedelta(minutes=i, seconds=k))
                samples.append(row)
                if draw(st.booleans()) and k % 3 == 0:
                    samples.append(row)  # replayed delivery
        if draw(st.booleans()):
            labels.append((s + 1, subject, draw(st.sampled_from(["NIV", " hfnc", "HFNC", None])), T0, "nursing"))
    samples.append((9999, 0, "p99999999", [1.0], T0))  # a sample whose record has no header
    return records, samples, labels


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(monitor_tables())
def test_random_tables_build_like_sql(spark, tmp_path_factory, tables):
    records, samples, labels = tables
    folder = str(tmp_path_factory.mktemp("tables"))
    rec = spark.createDataFrame(records, "record_id bigint, subject_id string, record_name string, channel_names array<string>")
    smp = spark.createDataFrame(samples, "record_id bigint, sample_idx bigint, subject_id string, sample_values array<double>, received_at timestamp_ntz")
    lab = spark.createDataFrame(labels, "label_id bigint, subject_id string, support_type string, recorded_at timestamp_ntz, source string")
    for name, df in (("numerics_records", rec), ("numerics_samples", smp), ("support_labels", lab)):
        df.coalesce(1).write.parquet(table_path(folder, name))
    for name, schema in (
        ("subjects", "subject_id string, age double, gender string, outcome string, admitted_at timestamp_ntz, updated_at timestamp_ntz"),
        ("vitals_extract", "subject_id string"),
        ("header_files", "path string"),
        ("signal_files", "path string"),
    ):
        spark.createDataFrame([], schema).write.parquet(table_path(folder, name))
    got = build_vitals(
        spark.read.parquet(table_path(folder, "numerics_samples")),
        spark.read.parquet(table_path(folder, "numerics_records")),
        spark.read.parquet(table_path(folder, "support_labels")),
    ).toPandas()
    assert_frames_match(got, duck(folder, BUILD_VITALS_SQL))
