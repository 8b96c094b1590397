"""Vitals from record files, the export of saved vitals and measures under any slicer."""

import struct

import pytest

from tests.helpers import assert_frames_match
from vitalframe.operators import measures
from vitalframe.plans import jobs
from vitalframe.sources.store import read_saved

LABELS = "subject_id string, label_id long, recorded_at timestamp_ntz, source string, support_type string"


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_slicer_settings_agree_with_the_plain_measures(spark, request, which):
    star, tables = jobs.star_join_of(spark, request.getfixturevalue(which))
    sliced = measures.bi_measures_any_slicer(star, tables["dim_patient"]).toPandas()
    settings = list(measures.SLICERS)
    assert not sliced.duplicated(settings).any()
    total = sliced[(sliced[settings] == "All").all(axis=1)][list(measures.MEASURE_COLUMNS)]
    assert_frames_match(total, measures.bi_measures(star.select("*"), tables["dim_patient"]).toPandas())
    by_shift = sliced[(sliced[[c for c in settings if c != "shift"]] == "All").all(axis=1)]
    assert by_shift.monitoring_hours.nunique() == 1 and by_shift.high_risk_count.nunique() == 1


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_saved_vitals_are_exported_row_by_row(spark, request, which):
    data_dir = request.getfixturevalue(which)
    fact = jobs.export_saved_vitals(spark, data_dir)
    saved = jobs.loaded_extract_of(spark, data_dir).where("subject_id IS NOT NULL")
    assert fact.count() == saved.count()
    flags = {r.quality_flag: r["count"] for r in saved.groupBy("quality_flag").count().collect()}
    assert fact.where("quality_key = 2").count() == flags.get("Out_of_range", 0)
