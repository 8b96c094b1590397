"""Per-patient summaries of the vitals.

All aggregations are hash aggregations with a partial (map-side) step, so a
long-stay subject is reduced to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_pct
from ..params import DEFAULT, Thresholds
from .keys import dense_index
from .vitals import BUILD_VITALS_SQL

SUMMARY_COLUMNS = (
    "subject_id",
    "ventilation_type",
    "hours_max",
    "spo2_mean",
    "spo2_std",
    "spo2_min",
    "respiratory_rate_mean",
    "respiratory_rate_std",
    "respiratory_rate_max",
    "heart_rate_mean",
    "heart_rate_std",
    "hypoxemia_sum",
    "tachypnea_sum",
    "monitoring_hours",
    "hypoxemia_rate",
)


def patient_summary(vitals: DataFrame) -> DataFrame:
    """One row per (subject_id, ventilation_type).

    `hypoxemia_rate` is flagged minutes per monitored hour times 100 - not a
    percentage; it exceeds 100 for heavily hypoxemic patients. Rows with a
    missing subject or class are left out.
    """
    agg = (
        vitals.where(F.col("subject_id").isNotNull() & F.col("ventilation_type").isNotNull())
        .groupBy("subject_id", "ventilation_type")
        .agg(
            F.max("hours").alias("hours_max"),
            F.avg("spo2").alias("spo2_mean"),
            F.stddev_samp("spo2").alias("spo2_std"),
            F.min("spo2").alias("spo2_min"),
            F.avg("respiratory_rate").alias("respiratory_rate_mean"),
            F.stddev_samp("respiratory_rate").alias("respiratory_rate_std"),
            F.max("respiratory_rate").alias("respiratory_rate_max"),
            F.avg("heart_rate").alias("heart_rate_mean"),
            F.stddev_samp("heart_rate").alias("heart_rate_std"),
            F.coalesce(F.sum("hypoxemia"), F.lit(0)).cast("bigint").alias("hypoxemia_sum"),
            F.coalesce(F.sum("tachypnea"), F.lit(0)).cast("bigint").alias("tachypnea_sum"),
        )
    )
    return agg.withColumn("monitoring_hours", F.col("hours_max")).withColumn(
        "hypoxemia_rate", F.try_divide(F.col("hypoxemia_sum").cast("double"), F.col("monitoring_hours")) * 100.0
    ).select(*SUMMARY_COLUMNS)


def hypoxemia_rate_true_pct(vitals: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Hypoxemic samples as a true percentage of the subject's samples, banded."""
    agg = vitals.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.coalesce(F.sum("hypoxemia"), F.lit(0)).cast("bigint").alias("hypoxemic"),
    )
    pct = safe_pct(F.col("hypoxemic"), F.col("samples"))
    _, low_hi, mod_hi, _ = t.risk_cuts
    return agg.withColumn("hypoxemia_pct", pct).withColumn(
        "risk_category",
        F.when(F.col("hypoxemia_pct") <= low_hi, "Low")
        .when(F.col("hypoxemia_pct") <= mod_hi, "Moderate")
        .when(F.col("hypoxemia_pct").isNotNull(), "High"),
    )


def distinct_subjects(vitals: DataFrame) -> DataFrame:
    """Subjects present in the vitals with their sample and record counts."""
    return vitals.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("vitals_rows"),
        F.count_distinct("record_id").alias("records"),
    )


def sample_subjects(records: DataFrame, vitals: DataFrame, cap: int | None = DEFAULT.subject_cap) -> DataFrame:
    """The first `cap` subjects by name, chosen from the headers before any decoding.

    A subject whose records send no samples still takes a slot. Only the small
    header table is ranked; the vitals are reduced to per-subject counts first.
    """
    subj = records.groupBy("subject_id").agg(F.count(F.lit(1)).alias("records"))
    if cap:
        # Top-k by name (partial top-k per task), then a window over at most `cap` rows.
        first = subj.orderBy("subject_id").limit(cap)
        ranked = first.withColumn("rank", F.row_number().over(Window.orderBy("subject_id")).cast("int"))
    else:
        ranked = dense_index(subj, [F.col("subject_id").asc()], "rank", "int")
    counts = vitals.groupBy("subject_id").agg(F.count(F.lit(1)).alias("vitals_rows"))
    return (
        ranked.join(counts, "subject_id", "left")
        .select("rank", "subject_id", "records", F.coalesce("vitals_rows", F.lit(0)).cast("bigint").alias("vitals_rows"))
    )


# DuckDB statement of the per-patient summary over a `vitals` relation.
PATIENT_SUMMARY_BODY_SQL = """
SELECT subject_id, ventilation_type, max(hours) AS hours_max,
  avg(spo2) AS spo2_mean, stddev_samp(spo2) AS spo2_std, min(spo2) AS spo2_min,
  avg(respiratory_rate) AS respiratory_rate_mean, stddev_samp(respiratory_rate) AS respiratory_rate_std,
  max(respiratory_rate) AS respiratory_rate_max,
  avg(heart_rate) AS heart_rate_mean, stddev_samp(heart_rate) AS heart_rate_std,
  CAST(coalesce(sum(hypoxemia), 0) AS BIGINT) AS hypoxemia_sum,
  CAST(coalesce(sum(tachypnea), 0) AS BIGINT) AS tachypnea_sum,
  max(hours) AS monitoring_hours,
  CASE WHEN max(hours) <> 0 THEN coalesce(sum(hypoxemia), 0) / max(hours) * 100 END AS hypoxemia_rate
FROM vitals WHERE subject_id IS NOT NULL AND ventilation_type IS NOT NULL
GROUP BY subject_id, ventilation_type
"""

# DuckDB statement of the per-patient summary built from the monitor tables.
PATIENT_SUMMARY_SQL = f"WITH vitals AS ({BUILD_VITALS_SQL}) {PATIENT_SUMMARY_BODY_SQL}"

# DuckDB statement of the subject selector counts.
DISTINCT_SUBJECTS_SQL = f"""WITH vitals AS ({BUILD_VITALS_SQL})
SELECT subject_id, count(*) AS vitals_rows, count(DISTINCT record_id) AS records FROM vitals GROUP BY subject_id"""

# DuckDB statement of the capped subject choice.
SAMPLE_SUBJECTS_SQL = f"""WITH vitals AS ({BUILD_VITALS_SQL}),
subj AS (SELECT subject_id, count(*) AS records FROM numerics_records GROUP BY subject_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY subject_id) AS INTEGER) AS rank, subject_id, records FROM subj),
cnt AS (SELECT subject_id, count(*) AS n FROM vitals GROUP BY subject_id)
SELECT rank, subject_id, records, CAST(coalesce(n, 0) AS BIGINT) AS vitals_rows
FROM ranked LEFT JOIN cnt USING (subject_id) WHERE rank <= {DEFAULT.subject_cap}"""

# DuckDB statement of the true-percentage hypoxemia basis.
HYPOXEMIA_RATE_TRUE_PCT_SQL = f"""WITH vitals AS ({BUILD_VITALS_SQL}),
a AS (SELECT subject_id, count(*) AS samples, CAST(coalesce(sum(hypoxemia), 0) AS BIGINT) AS hypoxemic FROM vitals GROUP BY subject_id)
SELECT subject_id, samples, hypoxemic, hypoxemic * 100.0 / samples AS hypoxemia_pct,
  CASE WHEN hypoxemic * 100.0 / samples <= 10 THEN 'Low' WHEN hypoxemic * 100.0 / samples <= 30 THEN 'Moderate' ELSE 'High' END AS risk_category
FROM a"""


def _extract_summary_sql() -> str:
    from ..sources.extract import LOAD_VITALS_EXTRACT_SQL

    return f"WITH vitals AS (SELECT * FROM ({LOAD_VITALS_EXTRACT_SQL}) WHERE subject_id IS NOT NULL) {PATIENT_SUMMARY_BODY_SQL}"


# DuckDB statement of the patient summary computed from a saved extract.
EXTRACT_PATIENT_SUMMARY_SQL = _extract_summary_sql()
