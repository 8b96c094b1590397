"""The monitor feed read as a stream.

`numerics_samples` is consumed with Structured Streaming (file source,
checkpointed beside the tables that the stream maintains), in two steps:

1. each micro-batch goes to a sample store, partitioned by the week in which its
   records began and by batch. The write is idempotent, so a batch replayed after
   a restart changes nothing. Every part is a folder of each table, so weeks that
   lie WEEK_PARTS apart share one: a long history makes parts larger, not more;
2. before the vitals are read, the records of the weeks that have new samples are
   built anew from the store. Monitoring lasts days, so these are the last weeks
   and those of late samples, not the whole of the feed's history. A week is built
   once for all batches since the last reading, so a feed that touches every week
   with every batch costs no more than its samples.

What rows take from other records of their subject, the readings before them and
the class of support, is not stored with them. It comes from a table with one row
per record when the vitals are read, so a late sample rewrites no other record.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators import star as S
from ..operators import vitals as V
from ..operators.windows import dealt_by_size
from ..params import DEFAULT, Thresholds
from ..session import output_root
from ..sources import tables as T
from ..sources.store import path_exists

SAMPLE_COLUMNS = ("record_id", "sample_idx", "subject_id", "sample_values", "received_at")
#: Weeks are dealt into this many parts, so each of the last five years has parts of its own.
WEEK_PARTS = 260
#: Records without a start time are dealt into this many parts; samples without a header wait in a part of their own.
UNDATED_PARTS = 16
NO_HEADER = "no-header"
#: A micro-batch has a fixed cost, so it takes as many waiting files as have this number of bytes together.
BATCH_SIZE = 1 << 30


def _tag(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def _checkpoint_location(out: str) -> str:
    """The stream's progress lives beside the tables it maintains, so both move and reset together."""
    return f"{out}/_stream_checkpoint"


def sample_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The sample table as a file stream, oldest files first: a folder of part files, or the single table file."""
    path = T.table_path(data_dir, "numerics_samples")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader.option("maxBytesPerTrigger", BATCH_SIZE)
    if _is_dir(spark, path):
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", "numerics_samples.parquet").parquet(data_dir)
    return stream.select(*SAMPLE_COLUMNS)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def part_of(records: DataFrame) -> DataFrame:
    """record_id and _part, the group of records that are rebuilt together."""
    monday = F.to_date(F.date_trunc("week", "base_time"))
    week = F.concat(F.lit("week-"), F.pmod(F.floor(F.datediff(monday, F.lit("1970-01-05")) / 7), F.lit(WEEK_PARTS)).cast("string"))
    undated = F.concat(F.lit("undated-"), F.pmod(F.xxhash64("record_id"), F.lit(UNDATED_PARTS)).cast("string"))
    return records.select("record_id", F.coalesce(week, undated).alias("_part"))


class VitalsStream:
    """The vitals, and the hourly rollup, kept current from a stream of samples; call it with each micro-batch.

    Reading brings the saved tables up to date first, so there is one reader at a time.
    """

    def __init__(self, spark: SparkSession, records: DataFrame, labels: DataFrame, out: str, t: Thresholds = DEFAULT):
        self.spark, self.records, self.labels, self.out, self.t = spark, records, labels, out, t
        none = _no_samples(spark)
        empty = V.with_rolling_spo2(V.record_rows(none, records, t), t)
        numbered = StructType([StructField("batch_id", LongType())])
        self.schemas = {"samples": StructType([*none.schema, *numbered]), "built": numbered, "rows": empty.schema, "edges": V.record_edges(empty.drop("_rolled"), t).schema, "hours": S.record_hours(V.respiratory_flags(empty, t)).schema}

    def _replace(self, table: str, rows: DataFrame, *keys: str) -> None:
        writer = rows.hint("rebalance", "_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("_part", *keys).parquet(f"{self.out}/{table}")

    def _saved(self, table: str) -> DataFrame:
        path, schema = f"{self.out}/{table}", StructType([*self.schemas[table], StructField("_part", StringType())])
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keyed = batch.join(part_of(self.records), "record_id", "left").withColumn("_part", F.coalesce("_part", F.lit(NO_HEADER)))
        self._replace("samples", keyed.withColumn("batch_id", F.lit(batch_id)), "batch_id")

    def settle(self) -> None:
        """Build the records anew of every part that has samples of later batches than it was built from."""
        store, parts = self._saved("samples").where(F.col("_part") != NO_HEADER), part_of(self.records)
        latest = store.groupBy("_part").agg(F.max("batch_id").alias("batch_id"), F.count("*").alias("n"))
        # One row per part at most.
        behind = latest.join(self._saved("built"), ["_part", "batch_id"], "left_anti").collect()
        if not behind:
            return
        touched = F.col("_part").isin([r["_part"] for r in behind])
        n = sum(r["n"] for r in behind)
        samples = dealt_by_size(store.where(touched).drop("_part", "batch_id"), n, "record_id")
        rows = V.with_rolling_spo2(V.record_rows(samples, self.records, self.t), self.t)
        self._replace("rows", rows.join(parts, "record_id"))
        rebuilt = self._saved("rows").where(touched).drop("_part")
        self._replace("edges", V.record_edges(dealt_by_size(rebuilt.drop("_rolled"), n, "record_id"), self.t).join(parts, "record_id"))
        self._replace("hours", S.record_hours(V.respiratory_flags(rebuilt, self.t)).join(parts, "record_id"))
        self._replace("built", self.spark.createDataFrame([(r["_part"], r["batch_id"]) for r in behind], "_part string, batch_id long"))

    def vitals(self) -> DataFrame:
        """The vitals of all samples consumed so far, as the batch build gives them."""
        self.settle()
        rows = self._saved("rows")
        return V.complete_vitals(dealt_by_size(rows, rows.count(), "record_id"), V.record_context(self._saved("edges"), self.labels, self.t), self.t)

    def hourly(self) -> DataFrame:
        """The hourly rollup of all samples consumed so far."""
        self.settle()
        return S.merged_hours(self._saved("hours"))


def _no_samples(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "record_id bigint, sample_idx bigint, subject_id string, sample_values array<double>, received_at timestamp_ntz")


def start(stream: DataFrame, handler, out: str, **trigger) -> StreamingQuery:
    """Start `stream` into `handler`, or go on from the progress saved under `out`."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", _checkpoint_location(out))
    return writer.trigger(**trigger or {"availableNow": True}).start()


def _consumed(spark: SparkSession, data_dir: str, job: str) -> VitalsStream:
    # Tables in other parts can't be gone on with.
    out = f"{output_root(spark)}/{job}/{_tag(data_dir)}-{WEEK_PARTS}"
    handler = VitalsStream(spark, T.records(spark, data_dir), T.support_labels(spark, data_dir), out)
    start(sample_stream(spark, data_dir), handler, out).awaitTermination()
    return handler


def stream_vitals_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vitals kept current from the streamed feed; equals the batch build once the stream is consumed."""
    return _consumed(spark, data_dir, "stream_vitals_ingest").vitals()


def stream_hourly_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup kept current from the streamed feed, late samples placed in their own hour."""
    return _consumed(spark, data_dir, "stream_hourly_vitals").hourly()


class ArrivalStore:
    """foreachBatch handler recording, per sample, deliveries and first arrival of the batch."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        per_sample = batch.groupBy("record_id", "sample_idx").agg(
            F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received")
        )
        per_sample.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(self.out)


def feed_latency(arrivals: DataFrame, records: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Per record: sample rows delivered, replays, late samples and the largest first-arrival delay."""
    per_sample = arrivals.groupBy("record_id", "sample_idx").agg(
        F.sum("deliveries").alias("deliveries"), F.min("first_received").alias("first_received")
    )
    hdr = records.select("record_id", "subject_id", "base_time")
    j = per_sample.join(hdr, "record_id")
    delay = F.when(
        F.col("base_time").isNotNull(),
        F.expr("timestampdiff(MICROSECOND, base_time, first_received)") / 1e6 - F.col("sample_idx") * 60.0,
    )
    j = j.withColumn("_delay", delay)
    return j.groupBy("record_id", "subject_id").agg(
        F.sum("deliveries").cast("bigint").alias("delivered"),
        (F.sum("deliveries") - F.count(F.lit(1))).cast("bigint").alias("replays"),
        F.count_if(F.col("_delay") > t.late_after_seconds).alias("late"),
        F.max("_delay").alias("max_delay_s"),
    )


def stream_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed monitor per record over the streamed feed."""
    job = f"{output_root(spark)}/stream_feed_latency/{_tag(data_dir)}"
    out = f"{job}/arrivals"
    start(sample_stream(spark, data_dir), ArrivalStore(out), job).awaitTermination()
    records = T.records(spark, data_dir)
    if not path_exists(spark, out):
        empty = spark.createDataFrame([], "record_id bigint, sample_idx bigint, deliveries bigint, first_received timestamp_ntz")
        return feed_latency(empty, records)
    return feed_latency(spark.read.parquet(out).drop("batch_id"), records)


# DuckDB statement of the feed monitor's final rows.
STREAM_FEED_LATENCY_SQL = f"""
WITH ps AS (SELECT record_id, sample_idx, count(*) AS deliveries, min(received_at) AS first_received
            FROM numerics_samples GROUP BY ALL),
j AS (SELECT ps.*, r.subject_id, r.base_time,
        CASE WHEN r.base_time IS NOT NULL
             THEN epoch_us(first_received) / 1e6 - epoch_us(r.base_time) / 1e6 - sample_idx * 60.0 END AS delay
      FROM ps JOIN numerics_records r USING (record_id))
SELECT record_id, subject_id, CAST(sum(deliveries) AS BIGINT) AS delivered,
  CAST(sum(deliveries) - count(*) AS BIGINT) AS replays, count_if(delay > {DEFAULT.late_after_seconds}) AS late,
  max(delay) AS max_delay_s
FROM j GROUP BY record_id, subject_id
"""
