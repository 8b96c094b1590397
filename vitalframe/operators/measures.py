"""The BI measures of the star model, evaluated by Spark.

Measures live at two grains: fact measures (average SpO2, flag shares, row
counts, distinct patients) aggregate fact rows; patient measures (monitoring
hours, high-risk patients) aggregate the patient dimension and respond only to
patient slicers. Each grain is aggregated on its own and the results are joined
on the patient slicer, so a patient's hours are never multiplied by its fact
rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import safe_pct
from ..params import DEFAULT, Thresholds

MEASURE_COLUMNS = (
    "avg_spo2",
    "hypoxemia_pct",
    "patient_count",
    "monitoring_hours",
    "below_target",
    "tachypnea_pct",
    "avg_heart_rate",
    "high_risk_count",
)


def fact_measures(t: Thresholds = DEFAULT, count_missing: bool = True) -> list[Column]:
    """Aggregates over fact rows. A missing SpO2 counts as below target by default (BI blank = 0)."""
    spo2 = F.coalesce(F.col("spo2"), F.lit(0.0)) if count_missing else F.col("spo2")
    rows = F.count(F.lit(1))
    return [
        F.avg("spo2").alias("avg_spo2"),
        safe_pct(F.count_if(F.col("hypoxemia") == 1), rows).alias("hypoxemia_pct"),
        F.count_distinct("patient_key").alias("patient_count"),
        F.count_if(spo2 < t.spo2_target).alias("below_target"),
        safe_pct(F.count_if(F.col("tachypnea") == 1), rows).alias("tachypnea_pct"),
        F.avg("heart_rate").alias("avg_heart_rate"),
    ]


def fact_totals(t: Thresholds = DEFAULT) -> list[Column]:
    """Sums and counts over fact rows, from which `measures_of_totals` has the fact measures of any group."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("spo2").alias("spo2_sum"),
        F.count("spo2").alias("spo2_n"),
        F.sum("heart_rate").alias("hr_sum"),
        F.count("heart_rate").alias("hr_n"),
        F.count_if(F.col("hypoxemia") == 1).alias("low"),
        F.count_if(F.col("tachypnea") == 1).alias("fast"),
        F.count_if(F.coalesce("spo2", F.lit(0.0)) < t.spo2_target).alias("below"),
    ]


TOTALS = ("n", "spo2_sum", "spo2_n", "hr_sum", "hr_n", "low", "fast", "below")


def totals_by_key(fact: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Fact rows reduced to one row per patient, hour and quality key, so that few rows meet the dimensions."""
    return fact.groupBy("patient_key", "hour_key", "quality_key").agg(*fact_totals(t))


def measures_of_totals() -> dict[str, Column]:
    """The fact measures but for the number of patients, over rows with TOTALS."""
    return {
        "avg_spo2": F.try_divide(F.sum("spo2_sum"), F.sum("spo2_n")),
        "hypoxemia_pct": safe_pct(F.sum("low"), F.sum("n")),
        "below_target": F.sum("below"),
        "tachypnea_pct": safe_pct(F.sum("fast"), F.sum("n")),
        "avg_heart_rate": F.try_divide(F.sum("hr_sum"), F.sum("hr_n")),
    }


def patient_measures() -> list[Column]:
    return [
        F.sum("monitoring_hours").alias("monitoring_hours"),
        F.count_distinct(F.when(F.col("risk_category") == "High", F.col("patient_key"))).alias("high_risk_count"),
    ]


def bi_measures(fact: DataFrame, dim_pat: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """The eight measures over the whole model, no slicer."""
    f = fact.agg(*fact_measures(t))
    p = dim_pat.agg(*patient_measures())
    return f.crossJoin(p).select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in ("patient_count", "below_target", "high_risk_count") else F.col(c) for c in MEASURE_COLUMNS]
    )


SLICERS = ("ventilation_type", "risk_category", "shift", "day_of_stay", "period", "quality_flag")
NO_FILTER, BLANK = "All", "(Blank)"


def bi_measures_any_slicer(star: DataFrame, dim_pat: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """The eight measures for every combination of slicer settings that a fact row passes.

    A slicer is set to one value or to 'All'; a missing attribute is the value
    '(Blank)'. Fact rows are first reduced to one row per combination of values,
    with its patients as a bitmap over their dense keys, so what is counted
    under all settings has no row per patient. Monitoring hours follow the two
    patient slicers; the count of high-risk patients has a risk filter of its
    own and follows the ventilation type only.
    """

    def values(names: tuple[str, ...]) -> list[Column]:
        return [F.coalesce(F.col(c).cast("string"), F.lit(BLANK)).alias(c) for c in names]

    def settings(names: tuple[str, ...]) -> list[Column]:
        return [F.coalesce(c, F.lit(NO_FILTER)).alias(c) for c in names]

    def sums() -> list[Column]:
        return [F.sum(c).alias(c) for c in TOTALS]

    # A bitmap holds 32,768 keys; the bucket says which.
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("patient_key")).alias("patients")
    by_patient = star.groupBy("patient_key", *values(SLICERS)).agg(*fact_totals(t))
    reduced = by_patient.groupBy(*SLICERS, F.bitmap_bucket_number("patient_key").alias("bucket")).agg(*sums(), bits)
    chosen = [[*names, "bucket"] for k in range(len(SLICERS) + 1) for names in combinations(SLICERS, k)]
    merged = reduced.groupingSets(chosen, *SLICERS, "bucket").agg(*sums(), F.bitmap_or_agg("patients").alias("patients"))
    fact = merged.groupBy(*SLICERS).agg(
        *[c.alias(name) for name, c in measures_of_totals().items()],
        F.sum(F.bitmap_count("patients")).alias("patient_count"),
    )
    fact = fact.withColumns(dict(zip(SLICERS, settings(SLICERS), strict=True)))
    patients = dim_pat.select("patient_key", "monitoring_hours", *values(SLICERS[:2]))
    hours = patients.cube(*SLICERS[:2]).agg(F.sum("monitoring_hours").alias("monitoring_hours")).select(*settings(SLICERS[:2]), "monitoring_hours")
    high = patients.where("risk_category = 'High'").cube(SLICERS[0]).agg(F.count_distinct("patient_key").alias("high_risk_count"))
    high = high.select(*settings(SLICERS[:1]), "high_risk_count")
    joined = fact.join(hours, [*SLICERS[:2]], "left").join(high, SLICERS[0], "left")
    return joined.withColumn("high_risk_count", F.coalesce("high_risk_count", F.lit(0))).select(*SLICERS, *MEASURE_COLUMNS)


def bi_measures_by_slice(star: DataFrame, dim_pat: DataFrame) -> DataFrame:
    """Measures per (ventilation_type, shift, is_valid_for_analysis) slice of the star join.

    `star` is `totals_by_key` with the dimensions joined. Fact rows whose patient
    or hour does not resolve are left out. Patient measures respond to the
    ventilation-type slicer only.
    """
    resolved = star.where(F.col("subject_id").isNotNull() & F.col("shift").isNotNull())
    f = resolved.groupBy("ventilation_type", "shift", "is_valid_for_analysis").agg(
        *[c.alias(name) for name, c in measures_of_totals().items()],
        F.count_distinct("patient_key").alias("patient_count"),
    )
    p = dim_pat.groupBy(F.col("ventilation_type").alias("_vt")).agg(*patient_measures())
    return f.join(p, F.col("ventilation_type").eqNullSafe(F.col("_vt")), "left").select(
        "ventilation_type",
        "shift",
        "is_valid_for_analysis",
        "avg_spo2",
        "hypoxemia_pct",
        "patient_count",
        "monitoring_hours",
        "below_target",
        "tachypnea_pct",
        "avg_heart_rate",
        F.coalesce("high_risk_count", F.lit(0)).alias("high_risk_count"),
    )


def temporal_breakdown(star: DataFrame) -> DataFrame:
    """Measures by shift, by day of stay and by period, in one grouping-sets pass over `totals_by_key` with the dimensions joined."""
    resolved = star.where(F.col("shift").isNotNull()).withColumn("day", F.col("day_of_stay").cast("string"))
    measures = measures_of_totals()
    g = resolved.groupingSets([["shift"], ["day"], ["period"]], "shift", "day", "period").agg(
        F.grouping_id().alias("_gid"),
        F.sum("n").alias("rows"),
        F.count_distinct("patient_key").alias("patients"),
        *[measures[name].alias(name) for name in ("avg_spo2", "avg_heart_rate", "hypoxemia_pct", "tachypnea_pct")],
    )
    # grouping_id bits follow (shift, day, period): the grouped column has bit 0.
    dimension = F.when(F.col("_gid") == 3, "shift").when(F.col("_gid") == 5, "day_of_stay").otherwise("period")
    slice_ = F.when(F.col("_gid") == 3, F.col("shift")).when(F.col("_gid") == 5, F.col("day")).otherwise(F.col("period"))
    return g.select(
        dimension.alias("dimension"),
        slice_.alias("slice"),
        "rows",
        "patients",
        "avg_spo2",
        "avg_heart_rate",
        "hypoxemia_pct",
        "tachypnea_pct",
    )


def below_target_recorded(fact: DataFrame, dim_pat: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Per patient: rows with recorded SpO2 below target, against the BI rule counting missing."""
    per_key = (
        fact.where(F.col("patient_key").isNotNull())
        .groupBy("patient_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("spo2") < t.spo2_target).alias("below_target"),
            F.count_if(F.coalesce(F.col("spo2"), F.lit(0.0)) < t.spo2_target).alias("below_or_missing"),
        )
    )
    names = dim_pat.groupBy("patient_key").agg(F.max("subject_id").alias("subject_id"))
    return per_key.join(names, "patient_key", "left").select(
        "patient_key", "subject_id", "rows", "below_target", "below_or_missing"
    )


def _with_star(body: str) -> str:
    from .star import DIM_PATIENT_SQL, STAR_JOIN_SQL

    return f"WITH star AS ({STAR_JOIN_SQL}), dp AS ({DIM_PATIENT_SQL}) {body}"


_FACT_MEASURES_SQL = """avg(spo2) AS avg_spo2,
  CASE WHEN count(*) > 0 THEN count_if(hypoxemia = 1) * 100.0 / count(*) END AS hypoxemia_pct,
  count(DISTINCT patient_key) AS patient_count,
  count_if(coalesce(spo2, 0) < 92) AS below_target,
  CASE WHEN count(*) > 0 THEN count_if(tachypnea = 1) * 100.0 / count(*) END AS tachypnea_pct,
  avg(heart_rate) AS avg_heart_rate"""

# DuckDB statements of the BI measures.
BI_MEASURES_SQL = _with_star(f"""
, f AS (SELECT {_FACT_MEASURES_SQL} FROM star),
p AS (SELECT sum(monitoring_hours) AS monitoring_hours, count(DISTINCT patient_key) FILTER (WHERE risk_category = 'High') AS high_risk_count FROM dp)
SELECT avg_spo2, hypoxemia_pct, patient_count, monitoring_hours, below_target, tachypnea_pct, avg_heart_rate, high_risk_count FROM f, p""")

BI_MEASURES_BY_SLICE_SQL = _with_star(f"""
, f AS (SELECT ventilation_type, shift, is_valid_for_analysis, {_FACT_MEASURES_SQL}
        FROM star WHERE subject_id IS NOT NULL AND shift IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT ventilation_type, sum(monitoring_hours) AS monitoring_hours,
        count(DISTINCT patient_key) FILTER (WHERE risk_category = 'High') AS high_risk_count FROM dp GROUP BY 1)
SELECT f.ventilation_type, shift, is_valid_for_analysis, avg_spo2, hypoxemia_pct, patient_count, p.monitoring_hours,
  below_target, tachypnea_pct, avg_heart_rate, coalesce(p.high_risk_count, 0) AS high_risk_count
FROM f LEFT JOIN p ON f.ventilation_type IS NOT DISTINCT FROM p.ventilation_type""")

_SLICE_MEASURES_SQL = """count(*) AS rows, count(DISTINCT patient_key) AS patients, avg(spo2) AS avg_spo2,
  avg(heart_rate) AS avg_heart_rate, count_if(hypoxemia = 1) * 100.0 / count(*) AS hypoxemia_pct,
  count_if(tachypnea = 1) * 100.0 / count(*) AS tachypnea_pct"""

TEMPORAL_BREAKDOWN_SQL = _with_star(f"""
, r AS (SELECT * FROM star WHERE shift IS NOT NULL)
SELECT 'shift' AS dimension, shift AS slice, {_SLICE_MEASURES_SQL} FROM r GROUP BY shift
UNION ALL SELECT 'day_of_stay', CAST(day_of_stay AS VARCHAR), {_SLICE_MEASURES_SQL} FROM r GROUP BY day_of_stay
UNION ALL SELECT 'period', period, {_SLICE_MEASURES_SQL} FROM r GROUP BY period""")

BELOW_TARGET_RECORDED_SQL = _with_star("""
SELECT patient_key, max(subject_id) AS subject_id, count(*) AS rows, count_if(spo2 < 92) AS below_target,
  count_if(coalesce(spo2, 0) < 92) AS below_or_missing
FROM star WHERE patient_key IS NOT NULL GROUP BY patient_key""")
