"""Publishing steps: saved vitals, the star export, CSV extracts, run reports
and the restartable vitals build.

Each table is written once and read back, so later steps (and the returned
DataFrame) start from the written files instead of recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..operators import star as S
from ..operators import summary as SU
from ..operators import vitals as V
from ..params import VITALS_COLUMNS
from ..sources import numerics_files as NF
from ..sources import tables as T
from ..sources.store import checkpoint_table, current_version, overwrite_and_reload, path_exists, read_saved, scratch_path, write_table

STAR_TABLES = ("dim_patient", "dim_time", "dim_quality", "fact_vitals", "agg_hourly_vitals")


def _no_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column before a table is saved."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("double", "float"):
            cols.append(F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _write_observed(spark: SparkSession, vitals: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """The vitals as written, and one row of `gate_counts` taken during the write."""
    seen = Observation()
    saved = overwrite_and_reload(spark, vitals.observe(seen, *Q.gate_counts()), path)
    counts = saved.agg(*Q.gate_counts())
    # Spark may skip the observed step of a plan that turns out to be empty.
    return saved, spark.createDataFrame([seen.get], counts.schema) if seen.get else counts


def _save_with_counts(spark: SparkSession, vitals: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    saved, counts = _write_observed(spark, _no_nan(vitals), f"{out}/vitals")
    write_table(_no_nan(SU.patient_summary(saved)), f"{out}/patient_summary")
    return saved, counts


def save_vitals_and_summary(spark: SparkSession, vitals: DataFrame, out: str) -> DataFrame:
    """Overwrite the saved vitals, then the patient summary computed from the written vitals."""
    return _save_with_counts(spark, vitals, out)[0]


def vitals_from_files(spark: SparkSession, header_files: DataFrame, signal_files: DataFrame, labels: DataFrame, out: str) -> DataFrame:
    """From the files of a monitor export to saved vitals, patient summary and rejects under `out`.

    The files come from a table or from `numerics_files.read_export_folder`.
    """
    decoded, rejects = NF.ingest_numerics_files(header_files, signal_files)
    write_table(rejects, f"{out}/ingest_rejects")
    # Decoded once; the build reads its samples twice.
    samples, records = NF.record_samples(checkpoint_table(spark, decoded), header_files)
    vitals = V.build_vitals(samples, records, labels).withColumnRenamed("record_id", "path")
    return save_vitals_and_summary(spark, vitals, out)


def write_star(spark: SparkSession, vitals: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write the three dimensions, the fact and the hourly rollup; return them as written."""
    dim_p = overwrite_and_reload(spark, _no_nan(S.dim_patient(SU.patient_summary(vitals))), f"{out}/dim_patient")
    dim_t = overwrite_and_reload(spark, S.dim_time(vitals), f"{out}/dim_time")
    dim_q = overwrite_and_reload(spark, S.dim_quality(spark), f"{out}/dim_quality")
    fact = overwrite_and_reload(spark, _no_nan(S.fact_vitals(vitals, dim_p)), f"{out}/fact_vitals")
    hourly = overwrite_and_reload(spark, _no_nan(S.hourly_vitals(vitals)), f"{out}/agg_hourly_vitals")
    return {"dim_patient": dim_p, "dim_time": dim_t, "dim_quality": dim_q, "fact_vitals": fact, "agg_hourly_vitals": hourly}


def written_tables(written: dict[str, DataFrame]) -> DataFrame:
    """One row per written table: name, type, rows written and grain."""
    parts = []
    for name in STAR_TABLES:
        kind, grain = S.TABLE_TYPES[name]
        parts.append(
            written[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(kind).alias("table_type"), "row_count", F.lit(grain).alias("grain")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_manifest(spark: SparkSession, written: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the model manifest as one JSON document beside the tables; return its rows."""
    manifest = overwrite_and_reload(spark, S.model_manifest(spark, written), f"{out}/_manifest_rows")
    doc = manifest.agg(
        F.to_json(
            F.struct(
                F.current_timestamp().alias("created_at"),
                F.collect_list(F.struct(*manifest.columns)).alias("entries"),
            )
        ).alias("value")
    )
    doc.coalesce(1).write.mode("overwrite").text(f"{out}/data_model.json")
    return manifest


def write_run_report(spark: SparkSession, report: DataFrame, out: str) -> DataFrame:
    """Write the step rows as JSON with the run time; return the rows without it."""
    stamped = report.withColumn("run_time", F.current_timestamp())
    saved = overwrite_and_reload(spark, stamped, f"{out}/report_rows")
    saved.coalesce(1).write.mode("overwrite").json(f"{out}/run_report.json")
    return saved.select("step", "status", "details")


def write_csv_extract(spark: SparkSession, vitals: DataFrame, view: DataFrame, out: str, n: int = 10000) -> DataFrame:
    """First n vitals rows as one UTF-8 CSV file; the whole patient view as a CSV table."""
    first = overwrite_and_reload(spark, vitals.orderBy("subject_id", "record_name", "minutes").limit(n), f"{out}/_vitals_rows")
    first.orderBy("subject_id", "record_name", "minutes").coalesce(1).write.mode("overwrite").option("header", True).option(
        "encoding", "UTF-8"
    ).csv(f"{out}/vitals_extract_csv")
    view.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(f"{out}/patient_view_csv")
    return first


def _step(spark: SparkSession, step: str, status: str, details: str | None) -> DataFrame:
    return spark.createDataFrame([(step, status, details)], "step string, status string, details string")


def _one(df: DataFrame) -> dict:
    row = df.first()
    return row.asDict() if row is not None else {}


def full_run(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Source gate -> ETL -> quality gate -> star export -> run report.

    A source failure does not stop the run: the export falls back to the
    vitals saved by an earlier run, which stay as they are, and the run is
    reported FAILED. A quality
    WARN never stops the export. Gate results are single aggregated rows.
    """
    catalog = NF.record_catalog(T.header_files(spark, data_dir))
    source = _one(Q.gate_source(catalog))
    steps = [_step(spark, "source", source["status"], f"{source['subjects']} subjects")]

    vitals_path = f"{out}/vitals"
    if source["status"] == "FAIL" and current_version(spark, vitals_path):
        vitals = read_saved(spark, vitals_path)
        counts, patients = vitals.agg(*Q.gate_counts()), vitals
    else:
        vitals = V.build_vitals(T.samples(spark, data_dir), T.records(spark, data_dir), T.support_labels(spark, data_dir))
        vitals, counts = _save_with_counts(spark, vitals, out)
        patients = read_saved(spark, f"{out}/patient_summary")
    etl = _one(Q.etl_of(counts, patients))
    steps.append(_step(spark, "etl", etl["status"], f"{etl['rows']} rows, {etl['patients']} patients"))
    quality = Q.quality_step(Q.completeness_of(counts), Q.range_of(counts), Q.gate_duplicates(vitals))
    steps.append(quality)

    if etl["status"] == "FAIL":
        steps.append(_step(spark, "export", "FAIL", "no vitals to export"))
    else:
        written = write_star(spark, vitals, f"{out}/star")
        write_manifest(spark, written, f"{out}/star")
        steps.append(_step(spark, "export", "PASS", "star tables written"))

    report = steps[0]
    for s in steps[1:]:
        report = report.unionByName(s)
    report = report.unionByName(Q.overall_step(report))
    return write_run_report(spark, report, out)


def skip_etl_run(spark: SparkSession, vitals: DataFrame, out: str) -> DataFrame:
    """Quality gate and star export from already saved vitals (here a loaded extract)."""
    saved, counts = _write_observed(spark, vitals, f"{out}/input_vitals")
    steps = [_step(spark, "source", "SKIP", "skip-ETL run"), _step(spark, "etl", "SKIP", "vitals read from saved rows")]
    steps.append(Q.quality_step(Q.completeness_of(counts), Q.range_of(counts), Q.gate_duplicates(saved)))
    written = write_star(spark, saved, f"{out}/star")
    write_manifest(spark, written, f"{out}/star")
    steps.append(_step(spark, "export", "PASS", "star tables written"))
    report = steps[0]
    for s in steps[1:]:
        report = report.unionByName(s)
    report = report.unionByName(Q.overall_step(report))
    return write_run_report(spark, report, out)


def subject_bucket(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _input_marks(samples: DataFrame, records: DataFrame, labels: DataFrame, buckets: int) -> dict[int, str]:
    """What each bucket of subjects is built from: row counts and order-free sums of row hashes."""

    def mark(rows: DataFrame) -> DataFrame:
        return rows.select("_bucket", F.xxhash64(*[c for c in rows.columns if c != "_bucket"]).cast("decimal(38,0)").alias("h"))

    headers = records.withColumn("_bucket", subject_bucket("subject_id", buckets))
    # One row per record before the join, so a long record is no hot key.
    feed = samples.groupBy("record_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*samples.columns).cast("decimal(38,0)")).alias("s"))
    feed = feed.join(headers.select("record_id", "_bucket"), "record_id")
    rows = mark(feed).unionByName(mark(headers)).unionByName(mark(labels.withColumn("_bucket", subject_bucket("subject_id", buckets))))
    return {r["_bucket"]: f"{r['n']}:{r['s']}" for r in rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("h").alias("s")).collect()}


def resumable_vitals_build(
    spark: SparkSession,
    samples: DataFrame,
    records: DataFrame,
    labels: DataFrame,
    out: str,
    buckets: int = 4,
) -> DataFrame:
    """Build the vitals bucket by bucket of subjects, recording progress.

    Every subject's rows depend only on that subject's records and labels, so
    a bucket of subjects is built exactly as in a single run. Each bucket is
    written with a dynamic partition overwrite (rerunning it replaces, never
    duplicates) and then recorded with a mark of its input. A restart builds
    the buckets whose input has changed or whose record is missing, from one
    reading of the feed.
    """
    table, progress = f"{out}/vitals", f"{out}/_progress"
    built: dict[int, tuple[int, str]] = {}
    if path_exists(spark, progress):
        latest = F.max(F.struct("step", "mark")).alias("latest")
        saved = spark.read.schema("bucket int, step long, mark string").json(progress).where("mark IS NOT NULL")
        built = {r["bucket"]: tuple(r["latest"]) for r in saved.groupBy("bucket").agg(latest).collect()}
    marks = _input_marks(samples, records, labels, buckets)
    changed = [b for b in range(buckets) if b in marks and built.get(b, (0, ""))[1] != marks[b] or b in built and b not in marks and built[b][1]]
    recs = records.withColumn("_bucket", subject_bucket("subject_id", buckets))
    labs = labels.withColumn("_bucket", subject_bucket("subject_id", buckets))
    feed = scratch_path(spark)
    # Named, since a table whose buckets are all empty has no file to infer it from.
    schema = _no_nan(V.build_vitals(samples, records, labels)).withColumn("_bucket", F.lit(0)).schema
    if changed:
        wanted = recs.where(F.col("_bucket").isin(changed)).select("record_id", "_bucket")
        samples.join(wanted, "record_id").write.partitionBy("_bucket").parquet(feed)
    for b in changed:
        mine = spark.read.schema(samples.schema).parquet(f"{feed}/_bucket={b}") if path_exists(spark, f"{feed}/_bucket={b}") else samples.limit(0)
        part = V.build_vitals(mine, recs.where(F.col("_bucket") == b).drop("_bucket"), labs.where(F.col("_bucket") == b).drop("_bucket"))
        part = checkpoint_table(spark, _no_nan(part).withColumn("_bucket", F.lit(b)))
        if part.isEmpty() and path_exists(spark, table):  # an empty write would leave the bucket's old rows
            rest = checkpoint_table(spark, spark.read.schema(schema).parquet(table).where(F.col("_bucket") != b))
            rest.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("_bucket").parquet(table)
        else:
            part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(table)
        step = max((s for s, _ in built.values()), default=0) + 1
        built[b] = (step, marks.get(b, ""))
        spark.createDataFrame([(b, *built[b])], "bucket int, step long, mark string").write.mode("append").json(progress)
    return spark.read.schema(schema).parquet(table).select(*VITALS_COLUMNS)
