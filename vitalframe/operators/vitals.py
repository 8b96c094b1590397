"""From monitor samples to the saved vitals table.

The feed delivers one row per sample with a list of readings aligned with its
record header's channel labels. The build joins each sample to its header,
cuts at the horizon, picks the canonical channels by label, absorbs replayed
samples, derives the respiratory flags, the rolling SpO2 variability and the
respiratory support class of the subject.

Shuffle plan: the feed is scanned once and hash-partitioned once, on
`record_id` (a record holds at most one horizon of samples, so no partition is
hot). Deduplication, the position within the record and the rolling variability
run in that partitioning. What crosses records goes through a table with one
row per record: the last readings before the record, which the frames of its
first rows reach back to, and the support class of the subject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import flag, nan_to_null, normalise_label
from ..params import DEFAULT, INVASIVE, NON_INVASIVE, STANDARD_COLUMNS, VITALS_COLUMNS, Thresholds


def _slot_names(t: Thresholds) -> dict[str, str]:
    labels: list[str] = []
    for aliases in t.aliases.values():
        for a in aliases:
            if a not in labels:
                labels.append(a)
    return {label: f"_slot{i}" for i, label in enumerate(labels)}


def header_channel_slots(records: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """One row per record header with the 1-based list position of each alias label.

    `array_position` finds the first occurrence, so a repeated label reads the
    first channel of that name, and matching is case-sensitive. 0 = absent.
    """
    slots = _slot_names(t)
    return records.select(
        "record_id",
        "subject_id",
        "record_name",
        *[F.array_position("channel_names", F.lit(label)).alias(slot) for label, slot in slots.items()],
    )


def _reading(slot: str) -> Column:
    # get() is NULL for a position outside the list (absent label: 0 -> -1, or a short list).
    return nan_to_null(F.get(F.col("sample_values"), (F.col(slot) - 1).cast("int")))


def standardize_samples(samples: DataFrame, records: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Samples within the horizon that have a header, with the canonical channels.

    Replayed samples are still present; see `dedupe_samples`.
    """
    slots = _slot_names(t)
    kept = samples.where((F.col("sample_idx") >= 0) & (F.col("sample_idx") <= t.max_minutes)).select(
        "record_id", "sample_idx", "sample_values", "received_at"
    )
    joined = kept.join(header_channel_slots(records, t), "record_id", "inner")
    channels = [
        F.coalesce(*[_reading(slots[a]) for a in t.aliases[name]]).alias(name)
        if t.aliases.get(name)
        else F.lit(None).cast("double").alias(name)
        for name in STANDARD_COLUMNS
    ]
    return joined.select(
        "record_id",
        (F.col("sample_idx") * F.lit(t.sample_minutes)).alias("minutes"),
        "subject_id",
        "record_name",
        "received_at",
        *channels,
    )


def dedupe_samples(std: DataFrame) -> DataFrame:
    """Keep one row per (record_id, minutes): the earliest delivery.

    Partitioned by record_id only, so later per-record windows and aggregates
    run without another shuffle. Adds `_pos_in_record`, the 0-based position of
    the sample among the record's distinct samples.
    """
    by_arrival = Window.partitionBy("record_id").orderBy("minutes", "received_at")
    by_minute = Window.partitionBy("record_id").orderBy("minutes")
    first = std.withColumn("_prev", F.lag("minutes").over(by_arrival)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("minutes"))
    )
    return first.drop("_prev").withColumn("_pos_in_record", F.row_number().over(by_minute) - 1)


def standardize_vitals(samples: DataFrame, records: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Canonical channels, one row per (record_id, minutes), within the horizon."""
    return dedupe_samples(standardize_samples(samples, records, t)).select(
        "record_id", "minutes", "subject_id", *STANDARD_COLUMNS
    )


def respiratory_flags(df: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """hypoxemia, tachypnea, bradypnea as 0/1; a missing reading gives 0, a 0 reading is data."""
    return (
        df.withColumn("hypoxemia", flag(F.col("spo2") < t.hypoxemia_below))
        .withColumn("tachypnea", flag(F.col("respiratory_rate") > t.tachypnea_above))
        .withColumn("bradypnea", flag(F.col("respiratory_rate") < t.bradypnea_below))
    )


def current_support_labels(labels: DataFrame) -> DataFrame:
    """Latest charted non-invasive support type per subject.

    Labels are trimmed and upper-cased; at equal times 'HFNC' sorts before
    'NIV'. One partial aggregation per subject, so a busy subject does not
    concentrate rows before the shuffle.
    """
    norm = labels.select("subject_id", "label_id", "recorded_at", normalise_label("support_type").alias("_type"))
    # Latest time first (negated offset from the epoch), then the label.
    newest_first = F.expr("timestampdiff(MICROSECOND, recorded_at, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    order_key = F.struct(newest_first.alias("t"), F.col("_type").alias("l"))
    typed = F.when(F.col("_type").isNotNull(), F.struct(order_key.alias("k"), F.col("_type").alias("v"), F.col("recorded_at").alias("at")))
    agg = norm.groupBy("subject_id").agg(
        F.min(typed).alias("_latest"),
        F.count_distinct("label_id").alias("labels"),
    )
    return agg.where(F.col("_latest").isNotNull()).select(
        "subject_id",
        F.col("_latest.v").alias("support_type"),
        "labels",
        F.col("_latest.at").alias("last_recorded_at"),
    )


def classify_ventilation(std: DataFrame, labels: DataFrame) -> DataFrame:
    """Support class per subject of the standardised samples.

    INVASIVE_VENT when any kept row has a PEEP or tidal-volume reading (0
    counts), else the subject's latest charted label, else NON_INVASIVE.
    """
    signal = std.groupBy("subject_id").agg(
        F.max(F.col("peep").isNotNull() | F.col("tidal_volume").isNotNull()).alias("invasive_signal")
    )
    return _with_class(signal, current_support_labels(labels)).select(
        "subject_id", "invasive_signal", "support_label", "ventilation_type"
    )


def _with_class(per_subject: DataFrame, current_labels: DataFrame) -> DataFrame:
    lab = current_labels.select("subject_id", F.col("support_type").alias("support_label"))
    return per_subject.join(lab, "subject_id", "left").withColumn(
        "ventilation_type",
        F.when(F.col("invasive_signal"), F.lit(INVASIVE)).otherwise(
            F.coalesce(F.col("support_label"), F.lit(NON_INVASIVE))
        ),
    )


def record_edges(dedup: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """One row per record: whether it has a ventilator reading, and the SpO2 of the first and last rows that frames cross.

    The aggregates take whole rows, so that this branch needs the same columns
    as the vitals themselves and Spark shuffles the feed once for both.
    """
    reach = t.rolling_rows - 1
    row = F.struct("_pos_in_record", *[c for c in dedup.columns if c != "_pos_in_record"])
    sized = dedup.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("record_id")))

    def spo2_where(edge: Column) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.when(edge, row))), lambda r: r["spo2"])

    return sized.groupBy("record_id").agg(
        F.first("subject_id").alias("subject_id"),
        F.first("record_name").alias("record_name"),
        F.max("_vent").alias("_invasive"),
        spo2_where(F.col("_pos_in_record") < reach).alias("_head"),
        spo2_where(F.col("_pos_in_record") >= F.col("_rows") - reach).alias("_tail"),
    )


def _last(values: Column, n: Column) -> Column:
    start = F.greatest(F.size(values) - n, F.lit(0))
    return F.slice(values, start + 1, F.size(values) - start)


def _sample_std(values: Column) -> Column:
    present = F.filter(values, lambda v: v.isNotNull())
    n = F.size(present)
    mean = F.aggregate(present, F.lit(0.0), lambda total, v: total + v) / n
    squares = F.aggregate(F.transform(present, lambda v: (v - mean) * (v - mean)), F.lit(0.0), lambda total, v: total + v)
    return F.when(n > 1, F.sqrt(squares / (n - 1)))


def record_context(edges: DataFrame, labels: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """What the rows of each record need from outside it: the variability at its first rows, and the subject's class.

    The frames of the first rows reach back into the subject's records before.
    `edges` has one row per record, so a subject is as many rows as it has records.
    """
    reach = t.rolling_rows - 1
    by_subject = Window.partitionBy("subject_id")
    # Every record has a row at least, so `reach` records hold all that a frame can reach.
    before = by_subject.orderBy("record_name", "record_id").rowsBetween(-reach, -1)
    context = edges.select(
        "record_id",
        "subject_id",
        "_head",
        F.flatten(F.collect_list("_tail").over(before)).alias("_before"),
        F.max("_invasive").over(by_subject).alias("invasive_signal"),
    )
    frames = F.transform("_head", lambda _, i: F.concat(_last(F.col("_before"), reach - i), F.slice("_head", F.lit(1), i + 1)))
    opening = F.transform(frames, _sample_std).alias("_opening")
    return _with_class(context, current_support_labels(labels)).select("record_id", opening, "ventilation_type")


def record_rows(samples: DataFrame, records: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """One row per (record_id, minutes) with the saved channels; nothing in it depends on other records."""
    ventilated = (F.col("peep").isNotNull() | F.col("tidal_volume").isNotNull()).alias("_vent")
    saved = [c for c in STANDARD_COLUMNS if c in VITALS_COLUMNS]
    std = standardize_samples(samples, records, t).select("record_id", "minutes", "subject_id", "record_name", "received_at", *saved, ventilated)
    return dedupe_samples(std)


def with_rolling_spo2(rows: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """`record_rows` with _rolled, the SpO2 variability over the record's own rows."""
    frame = Window.partitionBy("record_id").orderBy("minutes").rowsBetween(1 - t.rolling_rows, 0)
    return rows.withColumn("_rolled", F.stddev_samp("spo2").over(frame))


def complete_vitals(rolled: DataFrame, context: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """The vitals from rows `with_rolling_spo2` and what `record_context` says of their records."""
    pos = F.col("_pos_in_record").cast("int")
    joined = rolled.join(context, "record_id")
    joined = joined.withColumn("spo2_variability", F.when(pos < t.rolling_rows - 1, F.get("_opening", pos)).otherwise(F.col("_rolled")))
    # A row's own reading says no more than its subject's class; naming it keeps the column in the shared shuffle.
    invasive = F.when(F.col("_vent"), F.lit(INVASIVE)).otherwise(F.col("ventilation_type"))
    flagged = respiratory_flags(joined.withColumn("ventilation_type", invasive), t).withColumn("hours", F.col("minutes") / F.lit(60.0))
    return flagged.select(*VITALS_COLUMNS)


def build_vitals(samples: DataFrame, records: DataFrame, labels: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """The saved vitals table: one row per (record_id, minutes) within the horizon."""
    rows = record_rows(samples, records, t)
    return complete_vitals(with_rolling_spo2(rows, t), record_context(record_edges(rows, t), labels, t), t)


def spo2_variability_per_record(std: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Rolling SpO2 variability restarted at each record (ordered by minutes).

    A record holds at most one horizon of samples, so partitioning by record is
    already balanced.
    """
    w = Window.partitionBy("record_id").orderBy("minutes").rowsBetween(-(t.rolling_rows - 1), 0)
    return std.select("record_id", "minutes", F.stddev_samp("spo2").over(w).alias("spo2_variability"))


def _sql_reading(label: str) -> str:
    pos = f"coalesce(list_position(channel_names, '{label}'), 0)"
    val = f"CASE WHEN {pos} > 0 THEN sample_values[{pos}] END"
    return f"CASE WHEN isnan({val}) THEN NULL ELSE {val} END"


def _sql_channels() -> str:
    out = []
    for name in STANDARD_COLUMNS:
        parts = [_sql_reading(a) for a in DEFAULT.aliases[name]]
        expr = parts[0] if len(parts) == 1 else f"coalesce({', '.join(parts)})"
        out.append(f"CAST({expr} AS DOUBLE) AS {name}")
    return ",\n    ".join(out)


# DuckDB statement of the standardised samples (one row per record and minute
# within the 72 h horizon), used to check the Spark plan.
_STANDARD_SAMPLES_SQL = f"""
SELECT record_id, minutes, subject_id, record_name, {", ".join(STANDARD_COLUMNS)}
FROM (
  SELECT s.record_id, s.sample_idx AS minutes, h.subject_id, h.record_name,
    {_sql_channels()},
    row_number() OVER (PARTITION BY s.record_id, s.sample_idx ORDER BY s.received_at) AS rn
  FROM numerics_samples s
  JOIN (SELECT record_id, subject_id, record_name, channel_names FROM numerics_records) h USING (record_id)
  WHERE s.sample_idx BETWEEN 0 AND {DEFAULT.max_minutes}
) WHERE rn = 1
"""

STANDARDIZE_VITALS_SQL = f"SELECT record_id, minutes, subject_id, {', '.join(STANDARD_COLUMNS)} FROM ({_STANDARD_SAMPLES_SQL})"

# DuckDB statement of the latest support label per subject.
CURRENT_SUPPORT_LABELS_SQL = """
SELECT subject_id, support_type, labels, last_recorded_at FROM (
  SELECT subject_id, t AS support_type, recorded_at AS last_recorded_at,
    count(DISTINCT label_id) OVER (PARTITION BY subject_id) AS labels,
    row_number() OVER (PARTITION BY subject_id ORDER BY (t IS NULL), recorded_at DESC, t) AS rn,
    count(t) OVER (PARTITION BY subject_id) AS typed
  FROM (SELECT subject_id, label_id, recorded_at,
          nullif(upper(regexp_replace(support_type, '^\\s+|\\s+$', '', 'g')), '') AS t
        FROM support_labels)
) WHERE rn = 1 AND typed > 0
"""

# DuckDB statement of the saved vitals table.
BUILD_VITALS_SQL = f"""
WITH std AS ({_STANDARD_SAMPLES_SQL}),
cls AS (
  SELECT i.subject_id,
    CASE WHEN i.inv THEN '{INVASIVE}' ELSE coalesce(l.support_type, '{NON_INVASIVE}') END AS ventilation_type
  FROM (SELECT subject_id, bool_or(peep IS NOT NULL OR tidal_volume IS NOT NULL) AS inv FROM std GROUP BY subject_id) i
  LEFT JOIN ({CURRENT_SUPPORT_LABELS_SQL}) l USING (subject_id)
)
SELECT std.subject_id, record_id, record_name, minutes / 60.0 AS hours, CAST(minutes AS BIGINT) AS minutes,
  heart_rate, respiratory_rate, spo2, systolic_bp, diastolic_bp, mean_arterial_pressure,
  CAST(CASE WHEN spo2 < {DEFAULT.hypoxemia_below} THEN 1 ELSE 0 END AS INTEGER) AS hypoxemia,
  CAST(CASE WHEN respiratory_rate > {DEFAULT.tachypnea_above} THEN 1 ELSE 0 END AS INTEGER) AS tachypnea,
  stddev_samp(spo2) OVER (PARTITION BY std.subject_id ORDER BY record_name, minutes
                          ROWS BETWEEN {DEFAULT.rolling_rows - 1} PRECEDING AND CURRENT ROW) AS spo2_variability,
  cls.ventilation_type
FROM std JOIN cls USING (subject_id)
"""

# DuckDB statement of the per-sample respiratory flags.
RESPIRATORY_FLAGS_SQL = f"""
SELECT record_id, minutes, subject_id,
  CAST(CASE WHEN spo2 < {DEFAULT.hypoxemia_below} THEN 1 ELSE 0 END AS INTEGER) AS hypoxemia,
  CAST(CASE WHEN respiratory_rate > {DEFAULT.tachypnea_above} THEN 1 ELSE 0 END AS INTEGER) AS tachypnea,
  CAST(CASE WHEN respiratory_rate < {DEFAULT.bradypnea_below} THEN 1 ELSE 0 END AS INTEGER) AS bradypnea
FROM ({STANDARDIZE_VITALS_SQL})
"""

# DuckDB statement of the per-record rolling SpO2 variability.
SPO2_VARIABILITY_PER_RECORD_SQL = f"""
SELECT record_id, minutes,
  stddev_samp(spo2) OVER (PARTITION BY record_id ORDER BY minutes
                          ROWS BETWEEN {DEFAULT.rolling_rows - 1} PRECEDING AND CURRENT ROW) AS spo2_variability
FROM ({STANDARDIZE_VITALS_SQL})
"""

# DuckDB statement of the support class per subject.
CLASSIFY_VENTILATION_SQL = f"""
SELECT i.subject_id, i.inv AS invasive_signal, l.support_type AS support_label,
  CASE WHEN i.inv THEN '{INVASIVE}' ELSE coalesce(l.support_type, '{NON_INVASIVE}') END AS ventilation_type
FROM (SELECT subject_id, bool_or(peep IS NOT NULL OR tidal_volume IS NOT NULL) AS inv
      FROM ({STANDARDIZE_VITALS_SQL}) GROUP BY subject_id) i
LEFT JOIN ({CURRENT_SUPPORT_LABELS_SQL}) l USING (subject_id)
"""
