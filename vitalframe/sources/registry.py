"""Registry feeds: patient attributes and charted respiratory-support labels.

Both are upserted per subject with an associative reduction (a partial
aggregation keyed by subject), so the saved table is the same however the feed
is split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import strip_blanks
from ..params import DEFAULT, Thresholds
from .store import upsert

ATTRIBUTE_COLUMNS = ("subject_id", "age", "gender", "outcome", "admitted_at", "updated_at")


def normalise_attributes(subjects: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Gender M/F, outcome Survived/Died, masked ages (above the maximum) to NULL."""
    g = F.upper(strip_blanks("gender"))
    o = F.lower(strip_blanks("outcome"))
    return subjects.select(
        "subject_id",
        F.when(F.col("age") <= t.max_age, F.col("age")).alias("age"),
        F.when(g.isin("M", "F"), g).alias("gender"),
        F.when(o == "survived", F.lit("Survived")).when(o == "died", F.lit("Died")).alias("outcome"),
        "admitted_at",
        "updated_at",
    )


def reduce_latest_attributes(rows: DataFrame) -> DataFrame:
    """One row per subject: latest updated_at, ties by outcome, gender, age ascending, NULLs last."""
    newest_first = F.expr("timestampdiff(MICROSECOND, updated_at, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    key = F.struct(
        newest_first.alias("t"),
        F.col("outcome").isNull().alias("o_null"),
        F.col("outcome").alias("o"),
        F.col("gender").isNull().alias("g_null"),
        F.col("gender").alias("g"),
        F.col("age").isNull().alias("a_null"),
        F.col("age").alias("a"),
    )
    payload = F.struct(*[F.col(c) for c in ATTRIBUTE_COLUMNS if c != "subject_id"])
    best = rows.where(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(
        F.min(F.struct(key.alias("k"), payload.alias("p"))).alias("_best")
    )
    return best.select("subject_id", *[F.col(f"_best.p.{c}").alias(c) for c in ATTRIBUTE_COLUMNS if c != "subject_id"])


def latest_subject_attributes(subjects: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    return reduce_latest_attributes(normalise_attributes(subjects, t))


def merge_subject_attributes(spark: SparkSession, path: str, subjects: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Upsert a batch of registry rows into the saved attributes table at `path`."""
    return upsert(spark, path, normalise_attributes(subjects, t), reduce_latest_attributes)


def reduce_attribute_states(rows: DataFrame) -> DataFrame:
    """One row per subject and time: of several states the one that `latest_subject_attributes` would take."""
    ranked = [c for name in ("outcome", "gender", "age") for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    states = rows.where(F.col("subject_id").isNotNull()).groupBy("subject_id", "updated_at").agg(F.min(F.struct(*ranked)).alias("state"))
    return states.select("subject_id", "updated_at", "state.age", "state.gender", "state.outcome")


def attribute_periods(states: DataFrame) -> DataFrame:
    """Neighbouring states of a subject that are equal, joined to periods."""
    over_time = Window.partitionBy("subject_id").orderBy("updated_at")
    state = F.struct("age", "gender", "outcome")
    starts = states.withColumn("_before", F.lag(state).over(over_time)).where(~state.eqNullSafe(F.col("_before")))
    valid_to = F.lead("updated_at").over(over_time)
    return starts.select(
        "subject_id",
        F.col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "age",
        "gender",
        "outcome",
    )


def merge_attribute_history(spark: SparkSession, path: str, subjects: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """The periods in which a subject's age, gender and outcome stayed the same.

    A batch of registry rows is merged into the states saved at `path`. Batches
    may come in any order, late corrections and resent rows included.
    """
    rows = normalise_attributes(subjects, t).select("subject_id", "updated_at", "age", "gender", "outcome")
    return attribute_periods(upsert(spark, path, rows, reduce_attribute_states))


LABEL_STATE_COLUMNS = ("subject_id", "label_id", "recorded_at", "support_type")


def label_rows(labels: DataFrame) -> DataFrame:
    """Label events reduced to the columns the per-subject label state needs."""
    t = F.upper(strip_blanks("support_type"))
    return labels.select("subject_id", "label_id", "recorded_at", F.when(t != "", t).alias("support_type"))


def reduce_support_labels(rows: DataFrame) -> DataFrame:
    """Distinct label events: a resent label (same id) is kept once."""
    return rows.dropDuplicates(["subject_id", "label_id", "recorded_at", "support_type"])


def subject_support_labels(labels: DataFrame) -> DataFrame:
    """Current support type per subject (latest, 'HFNC' before 'NIV' at equal times)."""
    from ..operators.vitals import current_support_labels

    return current_support_labels(labels)


def merge_support_labels(spark: SparkSession, path: str, labels: DataFrame) -> DataFrame:
    """Upsert label events into the saved label table at `path` and return the per-subject view."""
    from ..operators.vitals import current_support_labels

    saved = upsert(spark, path, label_rows(labels), reduce_support_labels)
    return current_support_labels(saved)


# DuckDB statement of the current attribute row per subject.
LATEST_SUBJECT_ATTRIBUTES_SQL = f"""
SELECT subject_id, age, gender, outcome, admitted_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY subject_id
    ORDER BY updated_at DESC, outcome ASC NULLS LAST, gender ASC NULLS LAST, age ASC NULLS LAST, admitted_at) AS rn
  FROM (
    SELECT subject_id,
      CASE WHEN age <= {DEFAULT.max_age} THEN age END AS age,
      CASE WHEN upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) IN ('M', 'F')
           THEN upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) END AS gender,
      CASE lower(regexp_replace(outcome, '^\\s+|\\s+$', '', 'g')) WHEN 'survived' THEN 'Survived' WHEN 'died' THEN 'Died' END AS outcome,
      admitted_at, updated_at
    FROM subjects WHERE subject_id IS NOT NULL)
) WHERE rn = 1
"""

# DuckDB statement of the attribute periods.
SUBJECT_ATTRIBUTE_HISTORY_SQL = f"""
WITH typed AS (
  SELECT subject_id, updated_at, CASE WHEN age <= {DEFAULT.max_age} THEN age END AS age,
    CASE upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) WHEN 'M' THEN 'M' WHEN 'F' THEN 'F' END AS gender,
    CASE lower(regexp_replace(outcome, '^\\s+|\\s+$', '', 'g')) WHEN 'survived' THEN 'Survived' WHEN 'died' THEN 'Died' END AS outcome
  FROM subjects WHERE subject_id IS NOT NULL),
states AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY subject_id, updated_at
    ORDER BY outcome ASC NULLS LAST, gender ASC NULLS LAST, age ASC NULLS LAST) = 1),
changes AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY subject_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1 OR age IS DISTINCT FROM lag(age) OVER w
    OR gender IS DISTINCT FROM lag(gender) OVER w OR outcome IS DISTINCT FROM lag(outcome) OVER w)
SELECT subject_id, updated_at AS valid_from, lead(updated_at) OVER v AS valid_to, lead(updated_at) OVER v IS NULL AS is_current, age, gender, outcome
FROM changes WINDOW v AS (PARTITION BY subject_id ORDER BY updated_at)
"""
