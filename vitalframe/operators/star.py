"""BI star schema: patient, time and quality dimensions, the minute-level fact,
the hourly rollup, the star join and its integrity checks.

Dimensions are small (one row per patient, hour of stay or quality class);
the fact has one row per vitals row. Joins from the fact to a dimension are
left equi-joins on a unique key; Spark's size-based join selection (checked at
run time by adaptive execution) broadcasts the dimension while it is small and
falls back to a shuffle join, with skew splitting, when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import hour_of_stay, period_of_hour, quality_key_of_flag, risk_category, shift_of_hour, spo2_out_of_range
from ..params import DEFAULT, QUALITY_CLASSES, Thresholds
from .keys import dense_index
from .summary import PATIENT_SUMMARY_BODY_SQL
from .vitals import BUILD_VITALS_SQL


def dim_patient(summary: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Patient dimension with a dense surrogate key in (subject_id, ventilation_type) order.

    The key comes from a distributed sort (`keys.dense_index`), so no single
    task orders every patient.
    """
    order = [F.col("subject_id").asc_nulls_first(), F.col("ventilation_type").asc_nulls_first()]
    keyed = dense_index(summary, order, "patient_key")
    return keyed.select(
        "subject_id",
        "patient_key",
        "ventilation_type",
        "monitoring_hours",
        risk_category("hypoxemia_rate", t).alias("risk_category"),
        "spo2_mean",
        "hypoxemia_rate",
    )


def _time_rows(last_hour: DataFrame, t: Thresholds) -> DataFrame:
    h = F.col("h")
    return (
        last_hour.where(F.col("m").isNotNull())
        .select(F.explode(F.sequence(F.lit(0), F.col("m"))).alias("h"))
        .select(
            h.alias("hour_key"),
            h.alias("hour_of_stay"),
            shift_of_hour(h, t).alias("shift"),
            (F.floor(h / 24) + 1).cast("int").alias("day_of_stay"),
            period_of_hour(h).alias("period"),
        )
    )


def dim_time(vitals: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """One row per hour of stay from 0 to the floored longest monitored hour."""
    last = vitals.agg(F.floor(F.max("hours")).cast("int").alias("m"))
    return _time_rows(last, t)


def dim_time_covering(fact: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Time dimension reaching the largest rounded fact hour, so no hour key is orphaned."""
    last = fact.agg(F.max("hour_key").cast("int").alias("m"))
    return _time_rows(last, t)


def dim_quality(spark: SparkSession) -> DataFrame:
    """The three quality classes; only 'Valid' rows are fit for analysis.

    As literal rows their size is known to Spark, so joins never shuffle a fact
    by its three quality keys.
    """
    rows = ", ".join(f"({key}, '{flag}', {valid})" for key, flag, valid in QUALITY_CLASSES)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS classes(quality_key, quality_flag, is_valid_for_analysis)")


def quality_flag_export(df: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """The export's rule: SpO2 outside 70..100 is out of range; missing SpO2 is valid.

    A `quality_flag` column already present (as in extracts) is kept as given.
    """
    if "quality_flag" in df.columns:
        return df.withColumn("quality_key", quality_key_of_flag("quality_flag"))
    flag = F.when(spo2_out_of_range("spo2", t), F.lit("Out_of_range")).otherwise(F.lit("Valid"))
    return df.withColumn("quality_flag", flag).withColumn("quality_key", quality_key_of_flag("quality_flag"))


def quality_flag_full(df: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """The dashboard's rule: a respiratory rate above 45 is suspicious and overrides range."""
    flag = (
        F.when(F.col("respiratory_rate") > t.suspicious_rr_above, F.lit("Suspicious"))
        .when(spo2_out_of_range("spo2", t), F.lit("Out_of_range"))
        .otherwise(F.lit("Valid"))
    )
    return df.withColumn("quality_flag", flag)


def patient_keys(dim_pat: DataFrame) -> DataFrame:
    """subject_id -> patient_key; a subject listed twice keeps its last key."""
    return dim_pat.groupBy("subject_id").agg(F.max("patient_key").alias("patient_key"))


def fact_vitals(vitals: DataFrame, dim_pat: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Minute-level fact: one row per vitals row, never deduplicated.

    The patient key is attached through a per-record key table (one row per
    record, from a pre-aggregated distinct), and the vitals are joined to it
    on the record. A record holds at most one horizon of samples, so this join
    stays balanced even when one subject holds a large share of all rows.
    """
    rec = "record_id" if "record_id" in vitals.columns else "record_name"
    keys = patient_keys(dim_pat).withColumnRenamed("subject_id", "_ks")
    per_record = (
        vitals.select(F.col(rec).alias("_rk"), F.col("subject_id").alias("_rs"))
        .distinct()
        .join(keys, F.col("_rs").eqNullSafe(F.col("_ks")), "left")
        .select("_rk", "_rs", "patient_key")
    )
    cond = F.col(rec).eqNullSafe(F.col("_rk")) & F.col("subject_id").eqNullSafe(F.col("_rs"))
    keyed = vitals.join(per_record, cond, "left")
    flagged = quality_flag_export(keyed, t)
    return flagged.select(
        "patient_key",
        hour_of_stay("hours").alias("hour_key"),
        "quality_key",
        "heart_rate",
        "respiratory_rate",
        "spo2",
        "hypoxemia",
        "tachypnea",
        "spo2_variability",
    )


def hourly_vitals(vitals: DataFrame) -> DataFrame:
    """Per subject and rounded hour of stay: SpO2, RR and HR statistics, hypoxemic minutes."""
    return (
        vitals.where(F.col("subject_id").isNotNull())
        .withColumn("hour", hour_of_stay("hours"))
        .where(F.col("hour").isNotNull())
        .groupBy("subject_id", "hour")
        .agg(
            F.avg("spo2").alias("spo2_mean"),
            F.stddev_samp("spo2").alias("spo2_std"),
            F.min("spo2").alias("spo2_min"),
            F.max("spo2").alias("spo2_max"),
            F.avg("respiratory_rate").alias("rr_mean"),
            F.max("respiratory_rate").alias("rr_max"),
            F.avg("heart_rate").alias("hr_mean"),
            F.max("heart_rate").alias("hr_max"),
            F.coalesce(F.sum("hypoxemia"), F.lit(0)).cast("bigint").alias("hypoxemia_minutes"),
        )
    )


def record_hours(flagged: DataFrame) -> DataFrame:
    """Per record and rounded hour of stay, what `merged_hours` needs for the rollup; `flagged` has the respiratory flags."""
    rows = flagged.where(F.col("subject_id").isNotNull()).withColumn("hour", hour_of_stay(F.col("minutes") / F.lit(60.0)))
    return rows.groupBy("record_id", "subject_id", "hour").agg(
        F.count("spo2").alias("n"),
        F.avg("spo2").alias("mean"),
        (F.var_pop("spo2") * F.count("spo2")).alias("squares"),
        F.min("spo2").alias("spo2_min"),
        F.max("spo2").alias("spo2_max"),
        *[f(c).alias(f"{c}_{name}") for c in ("respiratory_rate", "heart_rate") for name, f in (("n", F.count), ("sum", F.sum), ("max", F.max))],
        F.sum("hypoxemia").alias("hypoxemia_minutes"),
    )


def merged_hours(parts: DataFrame) -> DataFrame:
    """`hourly_vitals` from the parts of a subject's records."""
    present = F.filter(F.collect_list(F.struct("n", "mean", "squares")), lambda p: p["n"] > 0)
    merged = parts.groupBy("subject_id", "hour").agg(
        present.alias("parts"),
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("mean")) / F.nullif(F.sum("n"), F.lit(0))).alias("spo2_mean"),
        F.min("spo2_min").alias("spo2_min"),
        F.max("spo2_max").alias("spo2_max"),
        *[(F.sum(f"{c}_sum") / F.nullif(F.sum(f"{c}_n"), F.lit(0))).alias(f"{short}_mean") for c, short in (("respiratory_rate", "rr"), ("heart_rate", "hr"))],
        *[F.max(f"{c}_max").alias(f"{short}_max") for c, short in (("respiratory_rate", "rr"), ("heart_rate", "hr"))],
        F.sum("hypoxemia_minutes").cast("bigint").alias("hypoxemia_minutes"),
    )
    shift = lambda p: p["squares"] + p["n"] * (p["mean"] - F.col("spo2_mean")) * (p["mean"] - F.col("spo2_mean"))
    squares = F.aggregate(F.transform("parts", shift), F.lit(0.0), lambda total, v: total + v)
    std = F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1)))
    return merged.withColumn("spo2_std", std).select("subject_id", "hour", "spo2_mean", "spo2_std", "spo2_min", "spo2_max", "rr_mean", "rr_max", "hr_mean", "hr_max", "hypoxemia_minutes")


def star_join(fact: DataFrame, dim_pat: DataFrame, dim_t: DataFrame, dim_q: DataFrame) -> DataFrame:
    """Fact rows, or totals of them by key, with their dimension attributes; unresolved keys give NULL attributes."""
    p = dim_pat.select("patient_key", "subject_id", "ventilation_type", "risk_category")
    h = dim_t.select("hour_key", "shift", "day_of_stay", "period")
    q = dim_q.select("quality_key", "quality_flag", "is_valid_for_analysis")
    return fact.join(p, "patient_key", "left").join(h, "hour_key", "left").join(q, "quality_key", "left").select(
        *fact.columns,
        "subject_id",
        "ventilation_type",
        "risk_category",
        "shift",
        "day_of_stay",
        "period",
        "quality_flag",
        "is_valid_for_analysis",
    )


def orphan_keys(fact: DataFrame, dim_pat: DataFrame, dim_t: DataFrame, dim_q: DataFrame) -> DataFrame:
    """Fact rows whose key is NULL or missing from its dimension, per dimension.

    The fact is first reduced to row counts per key (partial aggregation, so a
    hot key costs nothing extra); only those per-key counts are joined to the
    dimensions' key sets.
    """

    def check(name: str, key: str, dim: DataFrame) -> DataFrame:
        counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
        known = dim.select(F.col(key).alias("_k")).distinct().withColumn("_known", F.lit(True))
        j = counts.join(known, F.col(key) == F.col("_k"), "left").where(F.col("_known").isNull())
        return j.agg(
            F.lit(name).alias("dimension"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(key).alias("orphan_keys"),
        )

    return (
        check("dim_patient", "patient_key", dim_pat)
        .unionByName(check("dim_time", "hour_key", dim_t))
        .unionByName(check("dim_quality", "quality_key", dim_q))
    )


TABLE_TYPES = {
    "fact_vitals": ("fact", "One row per vitals sample (record and minute)"),
    "dim_patient": ("dimension", "One row per patient and support type"),
    "dim_time": ("dimension", "One row per hour of stay"),
    "dim_quality": ("dimension", "One row per quality class"),
    "agg_hourly_vitals": ("aggregate", "One row per patient per rounded hour of stay"),
}

RELATIONSHIPS = (
    ("fact_vitals", "dim_patient", "patient_key"),
    ("fact_vitals", "dim_time", "hour_key"),
    ("fact_vitals", "dim_quality", "quality_key"),
)


def model_manifest(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Tables of the star model with type, row count and grain, then its relationships.

    Row counts are one global count per table, combined by union; no data is
    collected to the driver.
    """
    parts = []
    for name in ("fact_vitals", "dim_patient", "dim_time", "dim_quality"):
        kind, grain = TABLE_TYPES[name]
        parts.append(
            tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("name"),
                F.lit("table").alias("kind"),
                F.lit(kind).alias("type"),
                "row_count",
                F.lit(grain).alias("grain"),
                F.lit(None).cast("string").alias("from_table"),
                F.lit(None).cast("string").alias("to_table"),
                F.lit(None).cast("string").alias("join_column"),
            )
        )
    rel = spark.createDataFrame(
        [(f"{a}->{b}", "relationship", "many_to_one", None, None, a, b, c) for a, b, c in RELATIONSHIPS],
        "name string, kind string, type string, row_count bigint, grain string, from_table string, to_table string, join_column string",
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.unionByName(rel)


# DuckDB statements of the star tables built from the monitor tables.
DIM_PATIENT_SQL = f"""WITH vitals AS ({BUILD_VITALS_SQL}), summary AS ({PATIENT_SUMMARY_BODY_SQL})
SELECT subject_id, CAST(row_number() OVER (ORDER BY subject_id, ventilation_type) AS BIGINT) AS patient_key,
  ventilation_type, monitoring_hours,
  CASE WHEN hypoxemia_rate > -1 AND hypoxemia_rate <= 10 THEN 'Low'
       WHEN hypoxemia_rate > 10 AND hypoxemia_rate <= 30 THEN 'Moderate'
       WHEN hypoxemia_rate > 30 AND hypoxemia_rate <= 100 THEN 'High' END AS risk_category,
  spo2_mean, hypoxemia_rate
FROM summary"""

_DIM_TIME_BODY_SQL = """
SELECT CAST(h AS INTEGER) AS hour_key, CAST(h AS INTEGER) AS hour_of_stay,
  CASE WHEN h % 24 >= 7 AND h % 24 < 19 THEN 'Day' ELSE 'Night' END AS shift,
  CAST(h // 24 + 1 AS INTEGER) AS day_of_stay,
  CASE WHEN h < 24 THEN 'First 24h' WHEN h < 48 THEN '24-48h' ELSE '48-72h' END AS period
FROM (SELECT unnest(range(0, CAST(m AS BIGINT) + 1)) AS h FROM last_hour WHERE m IS NOT NULL)
"""

DIM_TIME_SQL = f"""WITH vitals AS ({BUILD_VITALS_SQL}),
last_hour AS (SELECT floor(max(hours)) AS m FROM vitals)
{_DIM_TIME_BODY_SQL}"""

FACT_VITALS_SQL = f"""WITH vitals AS ({BUILD_VITALS_SQL}), summary AS ({PATIENT_SUMMARY_BODY_SQL}),
dp AS (SELECT subject_id, row_number() OVER (ORDER BY subject_id, ventilation_type) AS patient_key FROM summary),
keys AS (SELECT subject_id, max(patient_key) AS patient_key FROM dp GROUP BY subject_id)
SELECT CAST(k.patient_key AS BIGINT) AS patient_key, CAST(round_even(v.hours, 0) AS INTEGER) AS hour_key,
  CAST(CASE WHEN v.spo2 < 70 OR v.spo2 > 100 THEN 2 ELSE 1 END AS INTEGER) AS quality_key,
  v.heart_rate, v.respiratory_rate, v.spo2, v.hypoxemia, v.tachypnea, v.spo2_variability
FROM vitals v LEFT JOIN keys k USING (subject_id)"""

DIM_TIME_COVERING_SQL = f"""WITH fact AS ({FACT_VITALS_SQL}),
last_hour AS (SELECT max(hour_key) AS m FROM fact)
{_DIM_TIME_BODY_SQL}"""

HOURLY_VITALS_SQL = f"""WITH vitals AS ({BUILD_VITALS_SQL})
SELECT subject_id, CAST(round_even(hours, 0) AS INTEGER) AS hour,
  avg(spo2) AS spo2_mean, stddev_samp(spo2) AS spo2_std, min(spo2) AS spo2_min, max(spo2) AS spo2_max,
  avg(respiratory_rate) AS rr_mean, max(respiratory_rate) AS rr_max,
  avg(heart_rate) AS hr_mean, max(heart_rate) AS hr_max,
  CAST(coalesce(sum(hypoxemia), 0) AS BIGINT) AS hypoxemia_minutes
FROM vitals WHERE subject_id IS NOT NULL GROUP BY 1, 2"""

QUALITY_FLAG_EXPORT_SQL = f"""WITH vitals AS ({BUILD_VITALS_SQL})
SELECT record_id, minutes,
  CASE WHEN spo2 < 70 OR spo2 > 100 THEN 'Out_of_range' ELSE 'Valid' END AS quality_flag,
  CAST(CASE WHEN spo2 < 70 OR spo2 > 100 THEN 2 ELSE 1 END AS INTEGER) AS quality_key
FROM vitals"""

QUALITY_FLAG_FULL_SQL = f"""WITH vitals AS ({BUILD_VITALS_SQL})
SELECT record_id, minutes,
  CASE WHEN respiratory_rate > 45 THEN 'Suspicious' WHEN spo2 < 70 OR spo2 > 100 THEN 'Out_of_range' ELSE 'Valid' END AS quality_flag
FROM vitals"""

_DIM_QUALITY_SQL = "SELECT * FROM (VALUES (1, 'Valid', true), (2, 'Out_of_range', false), (3, 'Suspicious', false)) q(quality_key, quality_flag, is_valid_for_analysis)"

STAR_JOIN_SQL = f"""WITH fact AS ({FACT_VITALS_SQL}), dp AS ({DIM_PATIENT_SQL}),
vitals AS ({BUILD_VITALS_SQL}),
last_hour AS (SELECT floor(max(hours)) AS m FROM vitals),
dt AS ({_DIM_TIME_BODY_SQL}), dq AS ({_DIM_QUALITY_SQL})
SELECT f.*, dp.subject_id, dp.ventilation_type, dp.risk_category, dt.shift, dt.day_of_stay, dt.period,
  dq.quality_flag, dq.is_valid_for_analysis
FROM fact f LEFT JOIN dp USING (patient_key) LEFT JOIN dt USING (hour_key) LEFT JOIN dq USING (quality_key)"""

ORPHAN_KEYS_SQL = f"""WITH fact AS ({FACT_VITALS_SQL}), dp AS ({DIM_PATIENT_SQL}),
vitals AS ({BUILD_VITALS_SQL}),
last_hour AS (SELECT floor(max(hours)) AS m FROM vitals),
dt AS ({_DIM_TIME_BODY_SQL}), dq AS ({_DIM_QUALITY_SQL})
SELECT 'dim_patient' AS dimension, count(*) AS orphan_rows, count(DISTINCT patient_key) AS orphan_keys
  FROM fact WHERE patient_key IS NULL OR patient_key NOT IN (SELECT patient_key FROM dp)
UNION ALL
SELECT 'dim_time', count(*), count(DISTINCT hour_key)
  FROM fact WHERE hour_key IS NULL OR hour_key NOT IN (SELECT hour_key FROM dt)
UNION ALL
SELECT 'dim_quality', count(*), count(DISTINCT quality_key)
  FROM fact WHERE quality_key IS NULL OR quality_key NOT IN (SELECT quality_key FROM dq)"""
