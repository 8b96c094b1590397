"""Dashboard panels: the patient view and the cohort, biometric, temporal and
overview reports computed from it or from the vitals.

Patient-level reports work on one row per patient. Sample-level reports
(trends, histograms, KPIs) aggregate the vitals with partial aggregation; the
few that number rows within a subject use `ordered_position`, which is split
by minute of stay so a long-stay subject does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import hour_of_stay, safe_pct
from ..params import DEFAULT, Thresholds
from .keys import dense_index, exact_percentiles
from .summary import SUMMARY_COLUMNS

APPROX_ACCURACY = 10000  # rank error at most n / 10000


def with_cohort_median(df: DataFrame, col: str, out: str = "cohort_median") -> DataFrame:
    """Adds the exact median of the non-NULL values of `col` (mean of the middle pair) to every row.

    The median is one row (NULL without values), so it is broadcast.
    """
    med = exact_percentiles(df, [], col, [0.5]).select(F.col("p0").alias(out))
    one = df.sparkSession.range(1).join(med, how="left").drop("id")
    return df.crossJoin(F.broadcast(one))


def above_median_risk(summary: DataFrame) -> DataFrame:
    m = with_cohort_median(summary, "hypoxemia_rate")
    return m.select(
        "subject_id",
        "hypoxemia_rate",
        "cohort_median",
        F.coalesce(F.col("hypoxemia_rate") > F.col("cohort_median"), F.lit(False)).alias("high_risk"),
    )


def patient_view(summary: DataFrame, attributes: DataFrame) -> DataFrame:
    """Summary + registry attributes + length of stay + above-median hypoxemia flag."""
    attrs = attributes.select("subject_id", "age", "gender", "outcome")
    joined = summary.join(attrs, "subject_id", "left")
    m = with_cohort_median(joined, "hypoxemia_rate", "_median")
    return m.select(
        *SUMMARY_COLUMNS,
        "age",
        "gender",
        "outcome",
        (F.col("monitoring_hours") / 24.0).alias("icu_los"),
        F.coalesce(F.col("hypoxemia_rate") > F.col("_median"), F.lit(False)).alias("high_risk"),
    )


def cohort_overview(view: DataFrame, vitals: DataFrame) -> DataFrame:
    p = view.agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("monitoring_hours").alias("avg_monitoring_hours"),
        F.count_if(F.col("outcome") == "Died").alias("_died"),
    )
    v = vitals.agg(F.count(F.lit(1)).alias("measurements"))
    return p.crossJoin(v).select(
        "patients",
        "measurements",
        "avg_monitoring_hours",
        safe_pct(F.col("_died"), F.col("patients")).alias("mortality_pct"),
        F.try_divide(F.col("measurements").cast("double"), F.col("patients").cast("double")).alias("measurements_per_patient"),
    )


def cohort_characteristics(view: DataFrame) -> DataFrame:
    rows = F.count(F.lit(1))
    return view.agg(
        rows.alias("patients"),
        F.sum("monitoring_hours").alias("total_hours"),
        F.avg("age").alias("age_mean"),
        F.stddev_samp("age").alias("age_std"),
        safe_pct(F.count_if(F.col("gender") == "M"), rows).alias("male_pct"),
        F.avg("icu_los").alias("los_mean"),
        F.stddev_samp("icu_los").alias("los_std"),
        safe_pct(F.count_if(F.col("outcome") == "Died"), rows).alias("mortality_pct"),
    )


def hypoxemia_burden(summary: DataFrame) -> DataFrame:
    m = F.col("mean_hypoxemia_rate")
    return summary.agg(F.avg("hypoxemia_rate").alias("mean_hypoxemia_rate")).withColumn(
        "band", F.when(m > 50, "dark red").when(m > 20, "orange").otherwise("green")
    )


def vital_kpis(vitals: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    agg = vitals.agg(
        F.avg("spo2").alias("spo2_mean"),
        F.avg("respiratory_rate").alias("rr_mean"),
        F.avg("heart_rate").alias("hr_mean"),
        safe_pct(F.count_if(F.col("hypoxemia") == 1), F.count(F.lit(1))).alias("hypoxemia_pct"),
    )
    return agg.select(
        "spo2_mean",
        (F.col("spo2_mean") - t.spo2_target).alias("spo2_gap"),
        (F.col("spo2_mean") >= t.spo2_target).alias("at_target"),
        "rr_mean",
        "hr_mean",
        "hypoxemia_pct",
    )


def cohort_hourly_trend(vitals: DataFrame) -> DataFrame:
    """Pooled per rounded hour of stay: mean and sample SD of SpO2, RR and HR."""
    return (
        vitals.withColumn("hour", hour_of_stay("hours"))
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.avg("spo2").alias("spo2_mean"),
            F.stddev_samp("spo2").alias("spo2_std"),
            F.avg("respiratory_rate").alias("rr_mean"),
            F.stddev_samp("respiratory_rate").alias("rr_std"),
            F.avg("heart_rate").alias("hr_mean"),
            F.stddev_samp("heart_rate").alias("hr_std"),
        )
    )


def equal_width_histogram(df: DataFrame, column: str, nbins: int, variable: str) -> DataFrame:
    """Counts in `nbins` equal-width bins from min to max; the last bin holds the max.

    The min/max row is a single row, joined by broadcast; empty bins are filled
    from `sequence(1, nbins)`.
    """
    vals = df.select(F.col(column).alias("x")).where(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).where(F.col("lo").isNotNull())
    w = (F.col("hi") - F.col("lo")) / F.lit(float(nbins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / w).cast("int") + 1, F.lit(nbins))
    )
    counts = vals.crossJoin(F.broadcast(bounds)).select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    bins = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(nbins))).alias("bin"))
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * w)
    upper = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * w)
    return bins.join(counts, "bin", "left").select(
        F.lit(variable).alias("variable"),
        F.col("bin").cast("int").alias("bin"),
        lower.alias("lower"),
        upper.alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def histogram_bins(summary: DataFrame, vitals: DataFrame) -> DataFrame:
    return (
        equal_width_histogram(summary, "monitoring_hours", 20, "monitoring_hours")
        .unionByName(equal_width_histogram(vitals.where(F.col("spo2") > 0), "spo2", 50, "spo2"))
        .unionByName(
            equal_width_histogram(vitals.where(F.col("respiratory_rate") > 0), "respiratory_rate", 40, "respiratory_rate")
        )
    )


def box_series(view: DataFrame) -> DataFrame:
    """Long form (variable, grp, value) of the four box-plot series, NULL values dropped."""
    outcomes = view.where(F.col("outcome").isin("Survived", "Died"))
    parts = [
        view.select(F.lit("spo2_mean").alias("variable"), F.lit("all").alias("grp"), F.col("spo2_mean").alias("value")),
        view.select(F.lit("respiratory_rate_mean").alias("variable"), F.lit("all").alias("grp"), F.col("respiratory_rate_mean").alias("value")),
        outcomes.select(F.lit("spo2_mean").alias("variable"), F.col("outcome").alias("grp"), F.col("spo2_mean").alias("value")),
        outcomes.select(F.lit("hypoxemia_rate").alias("variable"), F.col("outcome").alias("grp"), F.col("hypoxemia_rate").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull())


def _box_from_quartiles(series: DataFrame, quartiles: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    j = series.join(quartiles, ["variable", "grp"])
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    whiskers = j.groupBy("variable", "grp", "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("upper_whisker"),
    )
    out = series.join(whiskers, ["variable", "grp"]).groupBy(
        "variable", "grp", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker"
    ).agg(
        F.count_if((F.col("value") < F.col("lower_whisker")) | (F.col("value") > F.col("upper_whisker"))).alias("outliers")
    )
    return out


def box_stats(view: DataFrame) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts per series."""
    s = box_series(view)
    q = exact_percentiles(s, ["variable", "grp"], "value", [0.25, 0.5, 0.75])
    q = q.select("variable", "grp", "n", F.col("p0").alias("q1"), F.col("p1").alias("median"), F.col("p2").alias("q3"))
    return _box_from_quartiles(s, q)


def approx_box_stats(view: DataFrame) -> DataFrame:
    """As `box_stats` with sketch quartiles (rank error below 1 % of n)."""
    s = box_series(view)
    q = s.groupBy("variable", "grp").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("value"), [0.25, 0.5, 0.75], APPROX_ACCURACY).alias("_q"),
    )
    q = q.select("variable", "grp", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    return _box_from_quartiles(s, q)


def approx_spo2_quantiles(vitals: DataFrame) -> DataFrame:
    """SpO2 percentiles per rounded hour from a quantile sketch; each value is a data value."""
    v = vitals.where(F.col("spo2").isNotNull()).withColumn("hour", hour_of_stay("hours"))
    agg = v.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("spo2", [0.05, 0.25, 0.5, 0.75, 0.95], APPROX_ACCURACY).alias("_p"),
    )
    return agg.select(
        "hour", "n", *[F.col("_p")[i].alias(name) for i, name in enumerate(["p05", "p25", "p50", "p75", "p95"])]
    )


def approx_patient_counts(vitals: DataFrame) -> DataFrame:
    """Rows (exact) and distinct patients (HyperLogLog++, 1 % target error) per class and hour."""
    v = vitals.withColumn("hour", hour_of_stay("hours"))
    agg = v.groupBy("ventilation_type", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("subject_id", 0.01).alias("_p")
    )
    return agg.select("ventilation_type", "hour", "rows", F.least("_p", "rows").cast("bigint").alias("patients"))


def _ranked(df: DataFrame, order: list[Column], cols: list[str], rank_type: str = "bigint") -> DataFrame:
    """1..N rank over a one-row-per-patient table, by a distributed sort."""
    return dense_index(df, order, "rank", rank_type).select("rank", *cols)


def rank_by_spo2(summary: DataFrame) -> DataFrame:
    return _ranked(summary, [F.col("spo2_mean").asc_nulls_last(), F.col("subject_id").asc()], ["subject_id", "spo2_mean"])


def rank_by_hypoxemia(dim_pat: DataFrame) -> DataFrame:
    return _ranked(
        dim_pat,
        [F.col("hypoxemia_rate").desc_nulls_last(), F.col("subject_id").asc()],
        ["subject_id", "ventilation_type", "hypoxemia_rate", "risk_category"],
    )


def hypoxemia_leaderboard(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k patients with the most hypoxemic minutes (top-k, then ranked)."""
    top = summary.orderBy(F.col("hypoxemia_sum").desc(), F.col("subject_id").asc()).limit(k)
    order = Window.orderBy(F.col("hypoxemia_sum").desc(), F.col("subject_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "subject_id",
        "ventilation_type",
        F.col("hypoxemia_sum").alias("hypoxemic_minutes"),
        "monitoring_hours",
        "hypoxemia_rate",
    )


def patient_table(view: DataFrame) -> DataFrame:
    nums = ["monitoring_hours", "spo2_mean", "spo2_std", "respiratory_rate_mean", "heart_rate_mean", "hypoxemia_rate"]
    return view.select("subject_id", *[F.bround(c, 2).alias(c) for c in nums], "outcome")


def patient_scatter(view: DataFrame) -> DataFrame:
    return view.where(F.col("spo2_mean").isNotNull()).select(
        "subject_id", "outcome", "spo2_mean", "spo2_std", "monitoring_hours", "respiratory_rate_mean", "hypoxemia_rate"
    )


def hypoxemia_events(vitals: DataFrame) -> DataFrame:
    """Every hypoxemic sample with its subject's event count (aggregate + join, not a subject window)."""
    ev = vitals.where(F.col("hypoxemia") == 1)
    counts = ev.groupBy(F.col("subject_id").alias("_sid")).agg(F.count(F.lit(1)).alias("patient_events"))
    return ev.join(counts, F.col("subject_id").eqNullSafe(F.col("_sid")), "left").select(
        "subject_id", "record_id", "record_name", "hours", "minutes", "spo2", "patient_events"
    )


def ordered_position(df: DataFrame, group: str, order: list[str], bucket: Column, out: str = "seq") -> DataFrame:
    """1-based position within `group` by `order`, without a whole-group window.

    `bucket` must be non-decreasing in `order` (e.g. the hour of a time column).
    Rows are numbered within (group, bucket), and each bucket is offset by the
    row counts of the group's earlier buckets, taken from a small count table.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (
        b.join(offsets, [group, "_bucket"])
        .withColumn(out, (F.row_number().over(within) + F.col("_off")).cast("bigint"))
        .drop("_bucket", "_off")
    )


def patient_trajectory(vitals: DataFrame) -> DataFrame:
    v = vitals.where(F.col("subject_id").isNotNull())
    # Minutes are hours * 60, so the bucket follows the (hours, record_name) order; a
    # bucket holds one sample per record of the subject covering that minute.
    seq = ordered_position(v, "subject_id", ["hours", "record_name"], F.round(F.col("hours") * 60).cast("long"))
    return seq.select("subject_id", "seq", "record_name", "hours", "spo2", "respiratory_rate", "heart_rate")


def preview_vitals(vitals: DataFrame, n: int = 100) -> DataFrame:
    top = vitals.orderBy("subject_id", "record_name", "minutes").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("subject_id", "record_name", "minutes")).cast("int").alias("pos"),
        "subject_id", "hours", "heart_rate", "respiratory_rate", "spo2", "hypoxemia", "tachypnea",
    )


def _with_vitals(body: str) -> str:
    from .vitals import BUILD_VITALS_SQL

    return f"WITH vitals AS ({BUILD_VITALS_SQL}) {body}"


def _with_view(body: str) -> str:
    from ..sources.registry import LATEST_SUBJECT_ATTRIBUTES_SQL
    from .summary import PATIENT_SUMMARY_BODY_SQL
    from .vitals import BUILD_VITALS_SQL

    return f"""WITH vitals AS ({BUILD_VITALS_SQL}), summary AS ({PATIENT_SUMMARY_BODY_SQL}),
attrs AS ({LATEST_SUBJECT_ATTRIBUTES_SQL}),
j AS (SELECT s.*, a.age, a.gender, a.outcome FROM summary s LEFT JOIN attrs a USING (subject_id)),
med AS (SELECT quantile_cont(hypoxemia_rate, 0.5) AS m FROM j),
view AS (SELECT j.*, j.monitoring_hours / 24 AS icu_los, coalesce(j.hypoxemia_rate > med.m, false) AS high_risk FROM j, med)
{body}"""


# DuckDB statements of the dashboard reports.
PATIENT_VIEW_SQL = _with_view("SELECT * FROM view")

ABOVE_MEDIAN_RISK_SQL = _with_view(
    "SELECT subject_id, hypoxemia_rate, (SELECT m FROM med) AS cohort_median, high_risk FROM view"
)

COHORT_OVERVIEW_SQL = _with_view("""
SELECT count(*) AS patients, (SELECT count(*) FROM vitals) AS measurements,
  avg(monitoring_hours) AS avg_monitoring_hours,
  CASE WHEN count(*) > 0 THEN count_if(outcome = 'Died') * 100.0 / count(*) END AS mortality_pct,
  CASE WHEN count(*) > 0 THEN (SELECT count(*) FROM vitals) / count(*) END AS measurements_per_patient
FROM view""")

COHORT_CHARACTERISTICS_SQL = _with_view("""
SELECT count(*) AS patients, sum(monitoring_hours) AS total_hours, avg(age) AS age_mean, stddev_samp(age) AS age_std,
  CASE WHEN count(*) > 0 THEN count_if(gender = 'M') * 100.0 / count(*) END AS male_pct,
  avg(icu_los) AS los_mean, stddev_samp(icu_los) AS los_std,
  CASE WHEN count(*) > 0 THEN count_if(outcome = 'Died') * 100.0 / count(*) END AS mortality_pct
FROM view""")

PATIENT_TABLE_SQL = _with_view("""
SELECT subject_id, round_even(monitoring_hours, 2) AS monitoring_hours, round_even(spo2_mean, 2) AS spo2_mean,
  round_even(spo2_std, 2) AS spo2_std, round_even(respiratory_rate_mean, 2) AS respiratory_rate_mean,
  round_even(heart_rate_mean, 2) AS heart_rate_mean, round_even(hypoxemia_rate, 2) AS hypoxemia_rate, outcome
FROM view""")

PATIENT_SCATTER_SQL = _with_view("""
SELECT subject_id, outcome, spo2_mean, spo2_std, monitoring_hours, respiratory_rate_mean, hypoxemia_rate
FROM view WHERE spo2_mean IS NOT NULL""")

HYPOXEMIA_BURDEN_SQL = _with_view("""
SELECT avg(hypoxemia_rate) AS mean_hypoxemia_rate,
  CASE WHEN avg(hypoxemia_rate) > 50 THEN 'dark red' WHEN avg(hypoxemia_rate) > 20 THEN 'orange' ELSE 'green' END AS band
FROM summary""")

VITAL_KPIS_SQL = _with_vitals("""
SELECT avg(spo2) AS spo2_mean, avg(spo2) - 92 AS spo2_gap, avg(spo2) >= 92 AS at_target,
  avg(respiratory_rate) AS rr_mean, avg(heart_rate) AS hr_mean,
  CASE WHEN count(*) > 0 THEN count_if(hypoxemia = 1) * 100.0 / count(*) END AS hypoxemia_pct
FROM vitals""")

COHORT_HOURLY_TREND_SQL = _with_vitals("""
SELECT CAST(round_even(hours, 0) AS INTEGER) AS hour, avg(spo2) AS spo2_mean, stddev_samp(spo2) AS spo2_std,
  avg(respiratory_rate) AS rr_mean, stddev_samp(respiratory_rate) AS rr_std,
  avg(heart_rate) AS hr_mean, stddev_samp(heart_rate) AS hr_std
FROM vitals GROUP BY 1""")

RANK_BY_SPO2_SQL = _with_view("""
SELECT row_number() OVER (ORDER BY spo2_mean ASC NULLS LAST, subject_id) AS rank, subject_id, spo2_mean FROM summary""")

HYPOXEMIA_LEADERBOARD_SQL = _with_view("""
SELECT CAST(rank AS INTEGER) AS rank, subject_id, ventilation_type, hypoxemic_minutes, monitoring_hours, hypoxemia_rate FROM (
  SELECT row_number() OVER (ORDER BY hypoxemia_sum DESC, subject_id) AS rank, subject_id, ventilation_type,
    hypoxemia_sum AS hypoxemic_minutes, monitoring_hours, hypoxemia_rate FROM summary) WHERE rank <= 10""")

HYPOXEMIA_EVENTS_SQL = _with_vitals("""
SELECT subject_id, record_id, record_name, hours, minutes, spo2,
  count(*) OVER (PARTITION BY subject_id) AS patient_events
FROM vitals WHERE hypoxemia = 1""")

PATIENT_TRAJECTORY_SQL = _with_vitals("""
SELECT subject_id, row_number() OVER (PARTITION BY subject_id ORDER BY hours, record_name) AS seq,
  record_name, hours, spo2, respiratory_rate, heart_rate
FROM vitals WHERE subject_id IS NOT NULL""")

PREVIEW_VITALS_SQL = _with_vitals("""
SELECT CAST(row_number() OVER (ORDER BY subject_id, record_name, minutes) AS INTEGER) AS pos,
  subject_id, hours, heart_rate, respiratory_rate, spo2, hypoxemia, tachypnea
FROM vitals ORDER BY subject_id, record_name, minutes LIMIT 100""")

_BOX_SERIES_SQL = """
series AS (
  SELECT 'spo2_mean' AS variable, 'all' AS grp, spo2_mean AS value FROM view
  UNION ALL SELECT 'respiratory_rate_mean', 'all', respiratory_rate_mean FROM view
  UNION ALL SELECT 'spo2_mean', outcome, spo2_mean FROM view WHERE outcome IN ('Survived', 'Died')
  UNION ALL SELECT 'hypoxemia_rate', outcome, hypoxemia_rate FROM view WHERE outcome IN ('Survived', 'Died')),
s AS (SELECT * FROM series WHERE value IS NOT NULL),
q AS (SELECT variable, grp, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3 FROM s GROUP BY 1, 2),
w AS (SELECT q.*, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
        max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q JOIN s USING (variable, grp) GROUP BY ALL)
"""

BOX_STATS_SQL = _with_view(f""", {_BOX_SERIES_SQL.strip()}
SELECT w.variable, w.grp, w.n, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
  count_if(s.value < w.lower_whisker OR s.value > w.upper_whisker) AS outliers
FROM w JOIN s USING (variable, grp) GROUP BY ALL""").replace("\n, series AS", ", series AS")

RANK_BY_HYPOXEMIA_SQL = _with_view("""
SELECT row_number() OVER (ORDER BY hypoxemia_rate DESC NULLS LAST, subject_id) AS rank, subject_id, ventilation_type, hypoxemia_rate,
  CASE WHEN hypoxemia_rate > -1 AND hypoxemia_rate <= 10 THEN 'Low' WHEN hypoxemia_rate > 10 AND hypoxemia_rate <= 30 THEN 'Moderate'
       WHEN hypoxemia_rate > 30 AND hypoxemia_rate <= 100 THEN 'High' END AS risk_category
FROM summary""")

CSV_EXTRACT_SQL = _with_vitals("SELECT * FROM vitals ORDER BY subject_id, record_name, minutes LIMIT 10000")


def _histogram_sql(source: str, column: str, nbins: int) -> str:
    return f"""SELECT '{column}' AS variable, CAST(b.bin AS INTEGER) AS bin,
  CASE WHEN hi = lo THEN lo ELSE lo + (b.bin - 1) * (hi - lo) / {float(nbins)} END AS lower,
  CASE WHEN hi = lo THEN lo ELSE lo + b.bin * (hi - lo) / {float(nbins)} END AS upper,
  (SELECT count(*) FROM {source} x WHERE x.{column} IS NOT NULL AND
     (CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x.{column} - lo) / ((hi - lo) / {float(nbins)})) AS INTEGER) + 1, {nbins}) END) = b.bin) AS count
FROM (SELECT min({column}) AS lo, max({column}) AS hi FROM {source}) m, range(1, {nbins + 1}) b(bin)
WHERE lo IS NOT NULL"""


HISTOGRAM_BINS_SQL = _with_view(f""", pos_spo2 AS (SELECT spo2 FROM vitals WHERE spo2 > 0),
pos_rr AS (SELECT respiratory_rate FROM vitals WHERE respiratory_rate > 0)
{_histogram_sql("summary", "monitoring_hours", 20)}
UNION ALL {_histogram_sql("pos_spo2", "spo2", 50)}
UNION ALL {_histogram_sql("pos_rr", "respiratory_rate", 40)}""")
