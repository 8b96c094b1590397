"""Data-quality gates and reports over the vitals and the raw monitor feed.

Every gate is one global aggregation (a partial aggregate per task, then a
single small merge), so it scans its input once and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_pct, spo2_out_of_range
from ..params import DEFAULT, QUALITY_CLASSES, Thresholds

GATE_VARIABLES = ("spo2", "respiratory_rate", "heart_rate")


def _rows_of(structs: list[Column]) -> Column:
    return F.explode(F.array(*structs)).alias("r")


def gate_counts(t: Thresholds = DEFAULT) -> list[Column]:
    """Counts behind the row, completeness and range gates; a write can observe them, which saves a scan."""
    return [
        F.count(F.lit(1)).alias("total"),
        *[F.count(v).alias(v) for v in GATE_VARIABLES],
        F.count_if(spo2_out_of_range("spo2", t)).alias("out_of_range"),
    ]


def completeness_of(counts: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """The completeness gate from one row of `gate_counts`."""
    rows = [
        F.struct(F.lit(v).alias("variable"), F.col("total").alias("total"), F.col(v).alias("non_null"))
        for v in GATE_VARIABLES
    ]
    out = counts.select(_rows_of(rows)).select("r.*")
    pct = safe_pct(F.col("non_null"), F.col("total"))
    return out.withColumn("pct", pct).withColumn(
        "issue", F.coalesce(F.col("pct") < t.completeness_target_pct, F.lit(False))
    )


def range_of(counts: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """The range gate from one row of `gate_counts`."""
    known = counts.select(F.col("spo2").alias("non_null"), "out_of_range")
    return known.withColumn("pct", safe_pct(F.col("out_of_range"), F.col("non_null"))).withColumn(
        "issue", F.coalesce(F.col("pct") > t.out_of_range_tolerance_pct, F.lit(False))
    )


def gate_completeness(vitals: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Share of non-missing SpO2, RR and HR against the completeness target."""
    return completeness_of(vitals.agg(*gate_counts(t)), t)


def gate_range(vitals: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Share of recorded SpO2 outside the valid range; an issue above the tolerance."""
    return range_of(vitals.agg(*gate_counts(t)), t)


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs more than once, counting every such row; NULL keys compare equal.

    The count per key uses a partial aggregation, so a hot key is pre-reduced
    before the shuffle.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def gate_duplicates(vitals: DataFrame) -> DataFrame:
    keys = [k for k in ("subject_id", "hours", "minutes") if k in vitals.columns]
    return duplicate_rows(vitals, keys).withColumn("issue", F.col("duplicate_rows") > 0)


def etl_of(counts: DataFrame, patients: DataFrame) -> DataFrame:
    """The row gate from one row of `gate_counts` and any table that has all subjects."""
    agg = counts.select(F.col("total").alias("rows")).crossJoin(patients.agg(F.count_distinct("subject_id").alias("patients")))
    return agg.withColumn("status", F.when(F.col("rows") == 0, "FAIL").otherwise("PASS"))


def gate_etl(vitals: DataFrame) -> DataFrame:
    agg = vitals.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("subject_id").alias("patients"))
    return agg.withColumn("status", F.when(F.col("rows") == 0, "FAIL").otherwise("PASS"))


def gate_source(catalog: DataFrame) -> DataFrame:
    agg = catalog.agg(F.count_distinct("subject_id").alias("subjects"))
    return agg.withColumn("status", F.when(F.col("subjects") == 0, "FAIL").otherwise("PASS"))


def quality_step(completeness: DataFrame, rng: DataFrame, dup: DataFrame) -> DataFrame:
    """The quality step of a run: WARN with its issues joined by '; ', else PASS."""
    c = completeness.agg(
        F.array_sort(
            F.collect_list(
                F.when(
                    F.col("issue"),
                    F.struct(
                        F.array_position(F.array(*[F.lit(v) for v in GATE_VARIABLES]), F.col("variable")).alias("o"),
                        F.format_string("Low completeness for %s: %.1f%%", F.col("variable"), F.col("pct")).alias("m"),
                    ),
                )
            )
        ).alias("c_issues")
    )
    r = rng.select(
        F.when(F.col("issue"), F.format_string("SpO2 out of range: %.1f%%", F.col("pct"))).alias("r_issue")
    )
    d = dup.select(F.when(F.col("issue"), F.format_string("Duplicate rows: %d", F.col("duplicate_rows"))).alias("d_issue"))
    all_issues = F.concat(
        F.transform(F.col("c_issues"), lambda x: x["m"]),
        F.filter(F.array(F.col("r_issue"), F.col("d_issue")), lambda x: x.isNotNull()),
    )
    return c.crossJoin(r).crossJoin(d).select(
        F.lit("quality").alias("step"),
        F.when(F.size(all_issues) > 0, "WARN").otherwise("PASS").alias("status"),
        F.when(F.size(all_issues) > 0, F.array_join(all_issues, "; ")).otherwise("All checks passed").alias("details"),
    )


def overall_step(steps: DataFrame) -> DataFrame:
    """SUCCESS when every step is PASS, WARN or SKIP, else FAILED."""
    ok = F.bool_and(F.col("status").isin("PASS", "WARN", "SKIP"))
    return steps.agg(F.coalesce(ok, F.lit(True)).alias("ok")).select(
        F.lit("overall").alias("step"),
        F.when(F.col("ok"), "SUCCESS").otherwise("FAILED").alias("status"),
        F.lit(None).cast("string").alias("details"),
    )


def gate_report(source: DataFrame, etl: DataFrame, quality: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """Audit rows per step plus the overall verdict."""
    s = source.select(
        F.lit("source").alias("step"), "status", F.format_string("%d subjects", F.col("subjects")).alias("details")
    )
    e = etl.select(
        F.lit("etl").alias("step"),
        "status",
        F.format_string("%d rows, %d patients", F.col("rows"), F.col("patients")).alias("details"),
    )
    steps = s.unionByName(e).unionByName(quality)
    if extra is not None:
        steps = steps.unionByName(extra)
    return steps.unionByName(overall_step(steps))


def completeness_report(vitals: DataFrame) -> DataFrame:
    """Per variable: total, complete, missing, % and a green/orange/red band."""
    agg = vitals.agg(F.count(F.lit(1)).alias("total"), *[F.count(v).alias(v) for v in GATE_VARIABLES])
    rows = [
        F.struct(
            F.lit(v.replace("_", " ").title()).alias("variable"),
            F.col("total").alias("total"),
            F.col(v).alias("complete"),
        )
        for v in GATE_VARIABLES
    ]
    out = agg.select(_rows_of(rows)).select("r.*")
    pct = safe_pct(F.col("complete"), F.col("total"))
    return out.select(
        "variable",
        "total",
        "complete",
        (F.col("total") - F.col("complete")).alias("missing"),
        pct.alias("pct"),
        F.when(pct >= 95, "green").when(pct >= 90, "orange").otherwise("red").alias("band"),
    )


def quality_distribution(flagged: DataFrame, spark: SparkSession) -> DataFrame:
    """Rows and share per quality class under the full rule; absent classes show 0."""
    counts = flagged.groupBy("quality_flag").agg(F.count(F.lit(1)).alias("rows"))
    total = flagged.agg(F.count(F.lit(1)).alias("_all"))
    classes = spark.createDataFrame([(k, f) for k, f, _ in QUALITY_CLASSES], "_k int, quality_flag string")
    return (
        classes.join(counts, "quality_flag", "left")
        .crossJoin(total)
        .select(
            "quality_flag",
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            safe_pct(F.coalesce("rows", F.lit(0)), F.col("_all")).alias("pct"),
        )
    )


def zscore_outliers(vitals: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Positive SpO2 readings more than `z_threshold` population SDs from the cohort mean."""
    pos = vitals.where(F.col("spo2") > 0)
    stats = pos.agg(F.avg("spo2").alias("_m"), F.stddev_pop("spo2").alias("_s"))
    z = (F.col("spo2") - F.col("_m")) / F.col("_s")
    return (
        pos.crossJoin(F.broadcast(stats))
        .where((F.col("_s") > 0) & (F.abs(z) > t.z_threshold))
        .select("record_id", "minutes", "subject_id", "spo2", z.alias("z"))
    )


def validation_summary(extract: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Six named checks over loaded extract rows: ranges, time order, duplicates, format."""
    order = Window.partitionBy("subject_id", "record_name").orderBy("minutes")
    # Previous non-NULL hours of the same record, in minutes order.
    prev_hours = F.last("hours", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    with_prev = extract.withColumn("_prev_hours", prev_hours)
    checks = with_prev.agg(
        F.count_if((F.col("spo2") < t.spo2_valid_low) | (F.col("spo2") > t.spo2_valid_high)).alias("spo2"),
        F.count_if((F.col("respiratory_rate") < t.rr_valid_low) | (F.col("respiratory_rate") > t.rr_valid_high)).alias("rr"),
        F.count_if((F.col("heart_rate") < t.hr_valid_low) | (F.col("heart_rate") > t.hr_valid_high)).alias("hr"),
        F.count_if(F.col("hours") < F.col("_prev_hours")).alias("temporal"),
        F.coalesce(F.sum("format_errors"), F.lit(0)).cast("bigint").alias("fmt"),
    )
    dup = duplicate_rows(extract, ["subject_id", "hours", "minutes"])
    named = [
        ("SpO2 range", "spo2"),
        ("RR range", "rr"),
        ("HR range", "hr"),
        ("Temporal consistency", "temporal"),
        ("Duplicates", "duplicate_rows"),
        ("Format", "fmt"),
    ]
    out = checks.crossJoin(dup).select(
        _rows_of([F.struct(F.lit(n).alias("check_name"), F.col(c).cast("bigint").alias("violations")) for n, c in named])
    ).select("r.*")
    return out.withColumn("status", F.when(F.col("violations") == 0, "Passed").otherwise("Failed"))


def integrity_checks(samples: DataFrame, records: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Violations of the feed against its headers, one row per named check."""
    hdr = records.select(
        "record_id",
        F.col("subject_id").alias("_hdr_subject"),
        F.size("channel_names").alias("_n_channels"),
        F.lit(True).alias("_has_header"),
    )
    s = samples.select(
        "record_id",
        "sample_idx",
        "subject_id",
        F.size("sample_values").alias("_n_values"),
        F.size(F.filter("sample_values", lambda x: x.isNull() | F.isnan(x))).alias("_missing"),
    )
    j = s.join(hdr, "record_id", "left")
    row_checks = j.agg(
        F.count_if(F.col("_has_header").isNull()).alias("unknown_record"),
        F.count_if(
            F.col("_has_header") & (F.col("subject_id").isNull() | (F.col("subject_id") != F.col("_hdr_subject")))
        ).alias("subject_mismatch"),
        F.count_if(F.col("_has_header") & (F.col("_n_values") < F.col("_n_channels"))).alias("short_values"),
        F.coalesce(F.sum("_missing"), F.lit(0)).cast("bigint").alias("missing_readings"),
    )
    per_sample = samples.groupBy("record_id", "sample_idx").agg(F.count(F.lit(1)).alias("n"))
    sample_checks = per_sample.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("replayed_rows"),
        F.count_if(F.col("sample_idx") > t.max_minutes).alias("beyond_horizon"),
    )
    silent = records.select("record_id").join(samples.select("record_id").distinct(), "record_id", "left_anti").agg(
        F.count(F.lit(1)).alias("silent_records")
    )
    names = ["unknown_record", "subject_mismatch", "replayed_rows", "short_values", "missing_readings", "silent_records", "beyond_horizon"]
    return (
        row_checks.crossJoin(sample_checks)
        .crossJoin(silent)
        .select(_rows_of([F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("violations")) for n in names]))
        .select("r.*")
    )


def _with_vitals(body: str) -> str:
    from .vitals import BUILD_VITALS_SQL

    return f"WITH vitals AS ({BUILD_VITALS_SQL}) {body}"


# DuckDB statements of the quality gates and reports.
GATE_ETL_SQL = _with_vitals("""
SELECT count(*) AS rows, count(DISTINCT subject_id) AS patients, CASE WHEN count(*) = 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM vitals""")

GATE_COMPLETENESS_SQL = _with_vitals("""
, g AS (
  SELECT 'spo2' AS variable, count(*) AS total, count(spo2) AS non_null FROM vitals
  UNION ALL SELECT 'respiratory_rate', count(*), count(respiratory_rate) FROM vitals
  UNION ALL SELECT 'heart_rate', count(*), count(heart_rate) FROM vitals)
SELECT variable, total, non_null, CASE WHEN total > 0 THEN non_null * 100.0 / total END AS pct,
  coalesce(CASE WHEN total > 0 THEN non_null * 100.0 / total END < 95, false) AS issue
FROM g""")

GATE_RANGE_SQL = _with_vitals("""
SELECT count(spo2) AS non_null, count_if(spo2 < 70 OR spo2 > 100) AS out_of_range,
  CASE WHEN count(spo2) > 0 THEN count_if(spo2 < 70 OR spo2 > 100) * 100.0 / count(spo2) END AS pct,
  coalesce(CASE WHEN count(spo2) > 0 THEN count_if(spo2 < 70 OR spo2 > 100) * 100.0 / count(spo2) END > 5, false) AS issue
FROM vitals""")

GATE_DUPLICATES_SQL = _with_vitals("""
, k AS (SELECT subject_id, hours, minutes, count(*) AS n FROM vitals GROUP BY ALL)
SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS duplicate_rows,
  coalesce(sum(n) FILTER (WHERE n > 1), 0) > 0 AS issue FROM k""")

COMPLETENESS_REPORT_SQL = _with_vitals("""
, g AS (
  SELECT 1 AS o, 'Spo2' AS variable, count(*) AS total, count(spo2) AS complete FROM vitals
  UNION ALL SELECT 2, 'Respiratory Rate', count(*), count(respiratory_rate) FROM vitals
  UNION ALL SELECT 3, 'Heart Rate', count(*), count(heart_rate) FROM vitals)
SELECT variable, total, complete, total - complete AS missing,
  CASE WHEN total > 0 THEN complete * 100.0 / total END AS pct,
  CASE WHEN complete * 100.0 / total >= 95 THEN 'green' WHEN complete * 100.0 / total >= 90 THEN 'orange' ELSE 'red' END AS band
FROM g""")

QUALITY_DISTRIBUTION_SQL = _with_vitals("""
, f AS (SELECT CASE WHEN respiratory_rate > 45 THEN 'Suspicious' WHEN spo2 < 70 OR spo2 > 100 THEN 'Out_of_range'
                    ELSE 'Valid' END AS quality_flag FROM vitals),
c AS (SELECT * FROM (VALUES ('Valid'), ('Out_of_range'), ('Suspicious')) t(quality_flag))
SELECT c.quality_flag, CAST(count(f.quality_flag) AS BIGINT) AS rows,
  CASE WHEN (SELECT count(*) FROM f) > 0 THEN count(f.quality_flag) * 100.0 / (SELECT count(*) FROM f) END AS pct
FROM c LEFT JOIN f USING (quality_flag) GROUP BY c.quality_flag""")

ZSCORE_OUTLIERS_SQL = _with_vitals("""
, p AS (SELECT * FROM vitals WHERE spo2 > 0), m AS (SELECT avg(spo2) AS mu, stddev_pop(spo2) AS sd FROM p)
SELECT record_id, minutes, subject_id, spo2, (spo2 - mu) / sd AS z FROM p, m WHERE sd > 0 AND abs((spo2 - mu) / sd) > 3""")

INTEGRITY_CHECKS_SQL = """
WITH j AS (SELECT s.*, r.subject_id AS hdr_subject, len(r.channel_names) AS n_channels, r.record_id IS NOT NULL AS has_header
           FROM numerics_samples s LEFT JOIN numerics_records r USING (record_id)),
ps AS (SELECT record_id, sample_idx, count(*) AS n FROM numerics_samples GROUP BY ALL)
SELECT 'unknown_record' AS check_name, count_if(NOT has_header) AS violations FROM j
UNION ALL SELECT 'subject_mismatch', count_if(has_header AND (subject_id IS NULL OR subject_id <> hdr_subject)) FROM j
UNION ALL SELECT 'replayed_rows', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM ps
UNION ALL SELECT 'short_values', count_if(has_header AND len(sample_values) < n_channels) FROM j
UNION ALL SELECT 'missing_readings', CAST(coalesce(sum(len(list_filter(sample_values, lambda x: x IS NULL OR isnan(x)))), 0) AS BIGINT) FROM j
UNION ALL SELECT 'silent_records', count(*) FROM numerics_records r WHERE NOT EXISTS (SELECT 1 FROM numerics_samples s WHERE s.record_id = r.record_id)
UNION ALL SELECT 'beyond_horizon', count_if(sample_idx > 4320) FROM ps"""


def _validation_summary_sql() -> str:
    from ..sources.extract import LOAD_VITALS_EXTRACT_SQL

    return f"""WITH e AS ({LOAD_VITALS_EXTRACT_SQL}),
p AS (SELECT *, last_value(hours IGNORE NULLS) OVER (PARTITION BY subject_id, record_name ORDER BY minutes
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_hours FROM e),
k AS (SELECT subject_id, hours, minutes, count(*) AS n FROM e GROUP BY ALL),
c AS (
  SELECT 1 AS o, 'SpO2 range' AS check_name, count_if(spo2 < 70 OR spo2 > 100) AS violations FROM e
  UNION ALL SELECT 2, 'RR range', count_if(respiratory_rate < 5 OR respiratory_rate > 50) FROM e
  UNION ALL SELECT 3, 'HR range', count_if(heart_rate < 30 OR heart_rate > 200) FROM e
  UNION ALL SELECT 4, 'Temporal consistency', count_if(hours < prev_hours) FROM p
  UNION ALL SELECT 5, 'Duplicates', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM k
  UNION ALL SELECT 6, 'Format', CAST(coalesce(sum(format_errors), 0) AS BIGINT) FROM e)
SELECT check_name, CAST(violations AS BIGINT) AS violations, CASE WHEN violations = 0 THEN 'Passed' ELSE 'Failed' END AS status FROM c"""


# DuckDB statement of the six validation checks over the loaded extract.
VALIDATION_SUMMARY_SQL = _validation_summary_sql()


def record_overlap_report(vitals: DataFrame) -> DataFrame:
    """Per subject: minutes of stay covered by more than one record, and the rows in them.

    These rows are what the duplicate gate counts. Two partial aggregations
    (per subject and minute, then per subject); no row-level join.
    """
    per_minute = vitals.groupBy("subject_id", "minutes").agg(F.count(F.lit(1)).alias("_rows"))
    return per_minute.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("minutes_covered"),
        F.count_if(F.col("_rows") > 1).alias("overlapping_minutes"),
        F.coalesce(F.sum(F.when(F.col("_rows") > 1, F.col("_rows"))), F.lit(0)).cast("bigint").alias("overlapping_rows"),
        F.max("_rows").cast("bigint").alias("max_records_at_once"),
    )


# DuckDB statement of the per-subject record overlap.
RECORD_OVERLAP_REPORT_SQL = _with_vitals("""
, m AS (SELECT subject_id, minutes, count(*) AS n FROM vitals GROUP BY ALL)
SELECT subject_id, count(*) AS minutes_covered, count_if(n > 1) AS overlapping_minutes,
  CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS overlapping_rows, CAST(max(n) AS BIGINT) AS max_records_at_once
FROM m GROUP BY subject_id""")
