"""Jobs over the monitor export tables: each takes a session and the folder
holding the tables, and returns a DataFrame.

Jobs that publish data (the vitals build, the star export, extracts, upserts,
run reports) write under the session's output folder (`session.output_root`)
and return the rows as read back from what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import measures as M
from ..operators import quality as Q
from ..operators import reports as R
from ..operators import star as S
from ..operators import stats as ST
from ..operators import summary as SU
from ..operators import timelines as TL
from ..operators import vitals as V
from ..params import DEFAULT, VITALS_COLUMNS, Thresholds
from ..session import output_root
from ..sources import extract as X
from ..sources import numerics_files as NF
from ..sources import registry as REG
from ..sources import tables as T
from ..sources.store import checkpoint_table, overwrite_and_reload, write_table
from . import export as EXP


def _out(spark: SparkSession, job: str, data_dir: str) -> str:
    """Output folder of a job for one source folder, so saved state of two sources never mixes."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


# ---------------------------------------------------------------- inputs


def vitals_of(spark: SparkSession, data_dir: str, t: Thresholds = DEFAULT) -> DataFrame:
    return V.build_vitals(T.samples(spark, data_dir), T.records(spark, data_dir), T.support_labels(spark, data_dir), t)


def shared_vitals_of(spark: SparkSession, data_dir: str, t: Thresholds = DEFAULT) -> DataFrame:
    """The vitals written once as a table in the checkpoint folder.

    For jobs that run several actions over the same vitals (the star export
    writes five tables); within one action Spark already reuses the shuffles
    of repeated subplans.
    """
    return checkpoint_table(spark, vitals_of(spark, data_dir, t))


def standardized_of(spark: SparkSession, data_dir: str, t: Thresholds = DEFAULT) -> DataFrame:
    return V.standardize_vitals(T.samples(spark, data_dir), T.records(spark, data_dir), t)


def summary_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.patient_summary(vitals_of(spark, data_dir))


def shared_summary_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient summary written once, for jobs that read it several times."""
    return checkpoint_table(spark, summary_of(spark, data_dir))


def attributes_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return REG.latest_subject_attributes(T.subjects(spark, data_dir))


def view_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.patient_view(shared_summary_of(spark, data_dir), attributes_of(spark, data_dir))


def star_of(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    vitals = shared_vitals_of(spark, data_dir)
    dim_p = S.dim_patient(SU.patient_summary(vitals))
    fact = S.fact_vitals(vitals, dim_p)
    return {
        "vitals": vitals,
        "dim_patient": dim_p,
        "dim_time": S.dim_time(vitals),
        "dim_quality": S.dim_quality(spark),
        "fact_vitals": fact,
    }


def star_join_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    s = star_of(spark, data_dir)
    return S.star_join(s["fact_vitals"], s["dim_patient"], s["dim_time"], s["dim_quality"]), s


def _star_totals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The star join over totals by fact key instead of fact rows."""
    s = star_of(spark, data_dir)
    return S.star_join(M.totals_by_key(s["fact_vitals"]), s["dim_patient"], s["dim_time"], s["dim_quality"]), s


def loaded_extract_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.load_vitals_extract(T.vitals_extract(spark, data_dir))


# ---------------------------------------------------------------- vitals


def standardize_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical channels per sample within the horizon."""
    return standardized_of(spark, data_dir)


def respiratory_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypoxemia, tachypnea and bradypnea flags per standardised sample."""
    return V.respiratory_flags(standardized_of(spark, data_dir)).select(
        "record_id", "minutes", "subject_id", "hypoxemia", "tachypnea", "bradypnea"
    )


def classify_ventilation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respiratory support class per subject."""
    return V.classify_ventilation(standardized_of(spark, data_dir), T.support_labels(spark, data_dir))


def spo2_variability_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling SpO2 variability restarted at each record."""
    return V.spo2_variability_per_record(standardized_of(spark, data_dir))


def build_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vitals ETL; overwrites the saved vitals and patient summary tables."""
    out = _out(spark, "build_vitals", data_dir)
    return EXP.save_vitals_and_summary(spark, vitals_of(spark, data_dir), out)


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_of(spark, data_dir)


def hypoxemia_rate_true_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.hypoxemia_rate_true_pct(vitals_of(spark, data_dir))


def distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.distinct_subjects(vitals_of(spark, data_dir))


def sample_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first subjects by name; only their records are built."""
    records = T.records(spark, data_dir)
    chosen = records.select("subject_id").distinct().orderBy("subject_id").limit(DEFAULT.subject_cap)
    mine = records.join(F.broadcast(chosen), "subject_id", "left_semi")
    return SU.sample_subjects(records, V.build_vitals(T.samples(spark, data_dir), mine, T.support_labels(spark, data_dir)))


def resume_vitals_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vitals built in restartable per-bucket runs with recorded progress."""
    return EXP.resumable_vitals_build(
        spark,
        T.samples(spark, data_dir),
        T.records(spark, data_dir),
        T.support_labels(spark, data_dir),
        _out(spark, "resume_vitals_build", data_dir),
    )


# ---------------------------------------------------------------- ingest


def record_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return NF.record_catalog(T.header_files(spark, data_dir)).drop("header_text")


def ingest_numerics_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded numerics files; rejected records are written to a reject table."""
    decoded, rejects = NF.ingest_numerics_files(T.header_files(spark, data_dir), T.signal_files(spark, data_dir))
    out = _out(spark, "ingest_numerics_files", data_dir)
    write_table(rejects, f"{out}/ingest_rejects")
    return overwrite_and_reload(spark, decoded.drop("path"), f"{out}/numerics_long")


def build_vitals_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vitals of the listed record files."""
    out = _out(spark, "build_vitals_from_files", data_dir)
    vitals = EXP.vitals_from_files(spark, T.header_files(spark, data_dir), T.signal_files(spark, data_dir), T.support_labels(spark, data_dir), out)
    return vitals.select("path", *[c for c in VITALS_COLUMNS if c != "record_id"])


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rejects = NF.ingest_numerics_files(T.header_files(spark, data_dir), T.signal_files(spark, data_dir))
    return rejects


def load_vitals_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_extract_of(spark, data_dir)


def load_rejected_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined extract rows; written to a quarantine table."""
    out = f"{_out(spark, 'load_rejected_extract_rows', data_dir)}/quarantine"
    return overwrite_and_reload(spark, X.rejected_extract_rows(T.vitals_extract(spark, data_dir)), out)


def extract_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return SU.patient_summary(X.extract_vitals(loaded_extract_of(spark, data_dir)))


def extract_quality_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.quality_flag_export(loaded_extract_of(spark, data_dir)).select(
        "subject_id", "record_name", "minutes", "quality_flag", "quality_key"
    )


def latest_subject_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry feed merged into the saved attributes table."""
    path = f"{_out(spark, 'latest_subject_attributes', data_dir)}/attributes"
    return REG.merge_subject_attributes(spark, path, T.subjects(spark, data_dir))


def subject_support_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support labels merged into the saved label table; current type per subject."""
    out = _out(spark, "subject_support_labels", data_dir)
    current = REG.merge_support_labels(spark, f"{out}/labels", T.support_labels(spark, data_dir))
    return overwrite_and_reload(spark, current, f"{out}/current")


# ---------------------------------------------------------------- quality


def quality_flag_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.quality_flag_export(vitals_of(spark, data_dir)).select("record_id", "minutes", "quality_flag", "quality_key")


def quality_flag_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.quality_flag_full(vitals_of(spark, data_dir)).select("record_id", "minutes", "quality_flag")


def gate_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.gate_source(NF.record_catalog(T.header_files(spark, data_dir)))


def gate_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.gate_etl(vitals_of(spark, data_dir))


def gate_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.gate_completeness(vitals_of(spark, data_dir))


def gate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.gate_range(vitals_of(spark, data_dir))


def gate_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.gate_duplicates(vitals_of(spark, data_dir))


def gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of the gates of one run, written as JSON with the run time."""
    vitals = shared_vitals_of(spark, data_dir)
    report = Q.gate_report(
        Q.gate_source(NF.record_catalog(T.header_files(spark, data_dir))),
        Q.gate_etl(vitals),
        Q.quality_step(Q.gate_completeness(vitals), Q.gate_range(vitals), Q.gate_duplicates(vitals)),
    )
    return EXP.write_run_report(spark, report, _out(spark, "gate_report", data_dir))


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.completeness_report(vitals_of(spark, data_dir))


def quality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_distribution(S.quality_flag_full(vitals_of(spark, data_dir)), spark)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.zscore_outliers(vitals_of(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validation_summary(loaded_extract_of(spark, data_dir))


def record_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of each subject covered by several records: the source of duplicate-gate issues."""
    return Q.record_overlap_report(vitals_of(spark, data_dir))


def integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.integrity_checks(T.samples(spark, data_dir), T.records(spark, data_dir))


# ---------------------------------------------------------------- star schema


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dim_patient(summary_of(spark, data_dir))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dim_time(vitals_of(spark, data_dir))


def dim_time_covering(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dim_time_covering(star_of(spark, data_dir)["fact_vitals"])


def fact_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_of(spark, data_dir)["fact_vitals"]


def hourly_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.hourly_vitals(vitals_of(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_join_of(spark, data_dir)[0]


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return S.orphan_keys(s["fact_vitals"], s["dim_patient"], s["dim_time"], s["dim_quality"])


def model_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the star model, written as JSON beside the tables."""
    out = _out(spark, "model_manifest", data_dir)
    written = EXP.write_star(spark, shared_vitals_of(spark, data_dir), out)
    return EXP.write_manifest(spark, written, out)


def export_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the five star tables and the model manifest; one row per written table."""
    out = _out(spark, "export_star_schema", data_dir)
    written = EXP.write_star(spark, shared_vitals_of(spark, data_dir), out)
    EXP.write_manifest(spark, written, out)
    return EXP.written_tables(written)


def export_saved_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The star export from saved vitals alone, here a loaded extract; returns the written fact table."""
    out = _out(spark, "export_saved_vitals", data_dir)
    written = EXP.write_star(spark, checkpoint_table(spark, X.extract_vitals(loaded_extract_of(spark, data_dir))), out)
    EXP.write_manifest(spark, written, out)
    return written["fact_vitals"]


def bi_measures_any_slicer(spark: SparkSession, data_dir: str) -> DataFrame:
    star, tables = star_join_of(spark, data_dir)
    return M.bi_measures_any_slicer(star, tables["dim_patient"])


def hypoxemia_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.hypoxemia_episodes(vitals_of(spark, data_dir))


def patient_minute_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One timeline per patient; records without a start time are listed in a table of their own."""
    records = T.records(spark, data_dir)
    write_table(TL.records_without_start(records), f"{_out(spark, 'patient_minute_timeline', data_dir)}/records_without_start")
    return TL.patient_minute_timeline(vitals_of(spark, data_dir), records)


def hourly_vitals_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.hourly_vitals_by_support(vitals_of(spark, data_dir))


def vitals_by_support_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return TL.vitals_by_support_in_force(vitals_of(spark, data_dir), T.records(spark, data_dir), T.support_labels(spark, data_dir))


def subject_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry feed merged into the saved attribute states; the periods they make."""
    path = f"{_out(spark, 'subject_attribute_history', data_dir)}/states"
    return REG.merge_attribute_history(spark, path, T.subjects(spark, data_dir))


def bi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return M.bi_measures(s["fact_vitals"], s["dim_patient"])


def bi_measures_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    star, s = _star_totals(spark, data_dir)
    return M.bi_measures_by_slice(star, s["dim_patient"])


def temporal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.temporal_breakdown(_star_totals(spark, data_dir)[0])


def below_target_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    s = star_of(spark, data_dir)
    return M.below_target_recorded(s["fact_vitals"], s["dim_patient"])


# ---------------------------------------------------------------- reports


def patient_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_of(spark, data_dir)


def above_median_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.above_median_risk(shared_summary_of(spark, data_dir))


def cohort_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    vitals = shared_vitals_of(spark, data_dir)
    view = R.patient_view(SU.patient_summary(vitals), attributes_of(spark, data_dir))
    return R.cohort_overview(view, vitals)


def cohort_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cohort_characteristics(view_of(spark, data_dir))


def hypoxemia_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hypoxemia_burden(summary_of(spark, data_dir))


def vital_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.vital_kpis(vitals_of(spark, data_dir))


def cohort_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cohort_hourly_trend(vitals_of(spark, data_dir))


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    vitals = shared_vitals_of(spark, data_dir)
    return R.histogram_bins(SU.patient_summary(vitals), vitals)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.box_stats(view_of(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_box_stats(view_of(spark, data_dir))


def approx_spo2_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_spo2_quantiles(vitals_of(spark, data_dir))


def approx_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_patient_counts(vitals_of(spark, data_dir))


def rank_by_spo2(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rank_by_spo2(summary_of(spark, data_dir))


def rank_by_hypoxemia(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rank_by_hypoxemia(S.dim_patient(summary_of(spark, data_dir)))


def hypoxemia_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hypoxemia_leaderboard(summary_of(spark, data_dir))


def patient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.patient_table(view_of(spark, data_dir))


def patient_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.patient_scatter(view_of(spark, data_dir))


def hypoxemia_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hypoxemia_events(shared_vitals_of(spark, data_dir))


def patient_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.patient_trajectory(vitals_of(spark, data_dir))


def preview_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.preview_vitals(vitals_of(spark, data_dir))


def csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the first 10,000 vitals rows and the patient view as UTF-8 CSV; returns the vitals part."""
    out = _out(spark, "csv_extract", data_dir)
    vitals = shared_vitals_of(spark, data_dir)
    view = R.patient_view(checkpoint_table(spark, SU.patient_summary(vitals)), attributes_of(spark, data_dir))
    return EXP.write_csv_extract(spark, vitals, view, out)


# ---------------------------------------------------------------- statistics


def outcome_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.outcome_comparison(view_of(spark, data_dir))


def t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.t_test(view_of(spark, data_dir))


def cohens_d(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.cohens_d(view_of(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.correlation_matrix(view_of(spark, data_dir))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.top_correlations(ST.correlation_matrix(view_of(spark, data_dir)))


# ---------------------------------------------------------------- runs


def run_full_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source gate, ETL, quality gate, star export and the run report."""
    return EXP.full_run(spark, data_dir, _out(spark, "run_full_etl", data_dir))


def run_skip_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality gate and star export from a saved extract, without decoding records."""
    return EXP.skip_etl_run(spark, X.extract_vitals(loaded_extract_of(spark, data_dir)), _out(spark, "run_skip_etl", data_dir))

