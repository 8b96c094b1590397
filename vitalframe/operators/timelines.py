"""The course of the vitals over time: hypoxemic episodes, one wall-clock timeline
per patient, and the hourly course under each type of respiratory support."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import hour_of_stay, normalise_label, safe_pct
from ..params import DEFAULT, INVASIVE, NON_INVASIVE, Thresholds
from .vitals import BUILD_VITALS_SQL, respiratory_flags

TIMELINE_VITALS = ("heart_rate", "respiratory_rate", "spo2", "systolic_bp", "diastolic_bp", "mean_arterial_pressure")


def hypoxemia_episodes(vitals: DataFrame) -> DataFrame:
    """Longest runs of consecutive hypoxemic minutes of one record, with their length and depth.

    Within a run the minute and the row number rise together, so their
    difference names the run.
    """
    in_record = Window.partitionBy("record_id").orderBy("minutes")
    runs = vitals.where("hypoxemia = 1").withColumn("_run", F.col("minutes") - F.row_number().over(in_record))
    episodes = runs.groupBy("record_id", "_run").agg(
        F.min("minutes").alias("start_minute"),
        F.max("minutes").alias("end_minute"),
        F.count(F.lit(1)).alias("duration_minutes"),
        F.min("subject_id").alias("subject_id"),
        F.min("record_name").alias("record_name"),
        F.min("spo2").alias("spo2_min"),
        F.avg("spo2").alias("spo2_mean"),
    )
    return episodes.drop("_run")


def patient_minute_timeline(vitals: DataFrame, records: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """One row per patient and clock minute that a record covers.

    Where records overlap, each vital takes its first recorded value in order
    of record name and id. Records without a start time have no place on the
    clock; `records_without_start` lists them.
    """
    second = F.expr("make_dt_interval(0, 0, 0, extract(SECOND FROM base_time))")
    starts = records.where("base_time IS NOT NULL").select("record_id", (F.col("base_time") - second).alias("_start"))
    placed = vitals.join(starts, "record_id").withColumn("clock_minute", F.expr("_start + make_dt_interval(0, 0, int(minutes), 0)"))
    order = F.struct("record_name", "record_id")
    merged = placed.groupBy("subject_id", "clock_minute").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in TIMELINE_VITALS],
        F.count(F.lit(1)).alias("records"),
    )
    return respiratory_flags(merged, t).select("subject_id", "clock_minute", *TIMELINE_VITALS, "hypoxemia", "tachypnea", "records")


def records_without_start(records: DataFrame) -> DataFrame:
    return records.where("base_time IS NULL").select("record_id", "subject_id", "record_name")


def hourly_vitals_by_support(vitals: DataFrame) -> DataFrame:
    """Vitals per ventilation type and rounded hour of stay; every sample weighs the same."""
    low = F.sum("hypoxemia").cast("bigint")
    return vitals.groupBy("ventilation_type", hour_of_stay("hours").alias("hour")).agg(
        F.count_distinct("subject_id").alias("patients"),
        F.count(F.lit(1)).alias("samples"),
        F.avg("spo2").alias("spo2_mean"),
        F.stddev_samp("spo2").alias("spo2_std"),
        F.min("spo2").alias("spo2_min"),
        F.max("spo2").alias("spo2_max"),
        F.avg("respiratory_rate").alias("rr_mean"),
        F.max("respiratory_rate").alias("rr_max"),
        F.avg("heart_rate").alias("hr_mean"),
        F.max("heart_rate").alias("hr_max"),
        low.alias("hypoxemia_minutes"),
        safe_pct(low, F.count(F.lit(1))).alias("hypoxemia_pct"),
    )


def support_periods(records: DataFrame, labels: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """record_id and periods: the support labels in force during each record, as (minute from which, support_type) in order.

    An as-of join of records to labels. The label in force when a record starts
    is the subject's last one until then; later ones are matched by subject and
    day, so neither all labels nor all samples of a subject meet. Of labels with
    one time the first by name counts. Records without a start have no row.
    """
    states = labels.select("subject_id", F.col("recorded_at").alias("at"), normalise_label("support_type").alias("support_type")).where("support_type IS NOT NULL AND at IS NOT NULL")
    states = states.groupBy("subject_id", "at").agg(F.min("support_type").alias("support_type"))
    starts = records.where("base_time IS NOT NULL").select("record_id", "subject_id", F.col("base_time").alias("at"))
    until_now = Window.partitionBy("subject_id").orderBy("at", F.col("record_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    in_force = F.last("support_type", ignorenulls=True).over(until_now)
    at_start = states.unionByName(starts, allowMissingColumns=True).withColumn("support_type", in_force).where("record_id IS NOT NULL")
    at_start = at_start.select("record_id", F.struct(F.lit(0).cast("long").alias("minute"), F.lit(None).cast("timestamp_ntz").alias("at"), "support_type").alias("period"))

    day = F.date_trunc("day", "at")
    last_day = F.date_trunc("day", F.expr(f"at + make_dt_interval(0, 0, {t.max_minutes}, 0)"))
    covered = starts.select("record_id", "subject_id", F.col("at").alias("start"), F.explode(F.sequence(day, last_day, F.expr("INTERVAL 1 DAY"))).alias("day"))
    # The first minute of the record at or after the label.
    minute = F.ceil(F.expr("timestampdiff(MICROSECOND, start, at)") / F.lit(60e6)).cast("long")
    during = covered.join(states.withColumn("day", day), ["subject_id", "day"]).where("at > start").select("record_id", F.struct(minute.alias("minute"), "at", "support_type").alias("period"))
    ordered = F.array_sort(F.collect_list("period"))
    return at_start.unionByName(during).groupBy("record_id").agg(F.transform(ordered, lambda p: F.struct(p["minute"].alias("minute"), p["support_type"].alias("support_type"))).alias("periods"))


def vitals_by_support_in_force(vitals: DataFrame, records: DataFrame, labels: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Vitals of each subject under each support that was in force at the time.

    A row counts for the latest label charted until then; without one, or
    without a start time of its record, the support is NON_INVASIVE. Subjects
    with ventilator readings are INVASIVE_VENT throughout.
    """
    periods = support_periods(records, labels, t)
    charted = F.element_at(F.filter("periods", lambda p: p["minute"] <= F.col("minutes")), -1)["support_type"]
    support = F.when(F.col("ventilation_type") == INVASIVE, F.lit(INVASIVE)).otherwise(F.coalesce(charted, F.lit(NON_INVASIVE)))
    return vitals.join(periods, "record_id", "left").groupBy("subject_id", support.alias("support_type")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.avg("spo2").alias("spo2_mean"),
        F.avg("respiratory_rate").alias("respiratory_rate_mean"),
        F.avg("heart_rate").alias("heart_rate_mean"),
        F.sum("hypoxemia").cast("bigint").alias("hypoxemia_minutes"),
        F.sum("tachypnea").cast("bigint").alias("tachypnea_minutes"),
    )


# DuckDB statement of the vitals under the support in force.
VITALS_BY_SUPPORT_IN_FORCE_SQL = f"""
WITH placed AS (SELECT v.*, r.base_time + to_minutes(v.minutes) AS clock FROM ({BUILD_VITALS_SQL}) v JOIN numerics_records r USING (record_id)),
charted AS (
  SELECT subject_id, recorded_at, min(label) AS label
  FROM (SELECT *, nullif(upper(regexp_replace(support_type, '^\\s+|\\s+$', '', 'g')), '') AS label FROM support_labels)
  WHERE label IS NOT NULL GROUP BY ALL)
SELECT p.subject_id, CASE WHEN ventilation_type = '{INVASIVE}' THEN '{INVASIVE}' ELSE coalesce(c.label, '{NON_INVASIVE}') END AS support_type,
  count(*) AS minutes, avg(spo2) AS spo2_mean, avg(respiratory_rate) AS respiratory_rate_mean, avg(heart_rate) AS heart_rate_mean,
  CAST(sum(hypoxemia) AS BIGINT) AS hypoxemia_minutes, CAST(sum(tachypnea) AS BIGINT) AS tachypnea_minutes
FROM placed p ASOF LEFT JOIN charted c ON p.subject_id = c.subject_id AND p.clock >= c.recorded_at
GROUP BY 1, 2
"""

# DuckDB statement of the hypoxemic episodes: a row starts one unless the minute before it is hypoxemic too.
HYPOXEMIA_EPISODES_SQL = f"""
WITH low AS (SELECT * FROM ({BUILD_VITALS_SQL}) WHERE hypoxemia = 1),
marked AS (SELECT *, CASE WHEN lag(minutes) OVER w = minutes - 1 THEN 0 ELSE 1 END AS starts FROM low WINDOW w AS (PARTITION BY record_id ORDER BY minutes)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY record_id ORDER BY minutes) AS episode FROM marked)
SELECT record_id, min(minutes) AS start_minute, max(minutes) AS end_minute, count(*) AS duration_minutes,
  any_value(subject_id) AS subject_id, any_value(record_name) AS record_name, min(spo2) AS spo2_min, avg(spo2) AS spo2_mean
FROM numbered GROUP BY record_id, episode
"""

# DuckDB statement of the merged patient timeline.
PATIENT_MINUTE_TIMELINE_SQL = f"""
SELECT * EXCLUDE (records_), CASE WHEN spo2 < {DEFAULT.hypoxemia_below} THEN 1 ELSE 0 END AS hypoxemia,
  CASE WHEN respiratory_rate > {DEFAULT.tachypnea_above} THEN 1 ELSE 0 END AS tachypnea, records_ AS records
FROM (
  SELECT v.subject_id, date_trunc('minute', r.base_time) + to_minutes(v.minutes) AS clock_minute,
    {", ".join(f"first(v.{c} ORDER BY v.record_name, v.record_id) FILTER (v.{c} IS NOT NULL) AS {c}" for c in TIMELINE_VITALS)},
    count(*) AS records_
  FROM ({BUILD_VITALS_SQL}) v JOIN numerics_records r USING (record_id)
  WHERE r.base_time IS NOT NULL GROUP BY 1, 2)
"""

# DuckDB statement of the hourly course per ventilation type.
HOURLY_VITALS_BY_SUPPORT_SQL = f"""
SELECT ventilation_type, CAST(round_even(hours, 0) AS INTEGER) AS hour, count(DISTINCT subject_id) AS patients, count(*) AS samples,
  avg(spo2) AS spo2_mean, stddev_samp(spo2) AS spo2_std, min(spo2) AS spo2_min, max(spo2) AS spo2_max,
  avg(respiratory_rate) AS rr_mean, max(respiratory_rate) AS rr_max, avg(heart_rate) AS hr_mean, max(heart_rate) AS hr_max,
  CAST(sum(hypoxemia) AS BIGINT) AS hypoxemia_minutes, sum(hypoxemia) / count(*) * 100 AS hypoxemia_pct
FROM ({BUILD_VITALS_SQL}) GROUP BY 1, 2
"""
