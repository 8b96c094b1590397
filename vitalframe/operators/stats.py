"""Cohort statistics on the patient view: survivor/non-survivor comparison,
Student's t-test, Cohen's d and Pearson correlations.

Everything reduces to moments computed in one aggregation; the t distribution
tail uses the regularized incomplete beta function of the Commons Math library
that ships with Spark, called through `reflect`, so no Python runs per row.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..params import CORRELATION_VARIABLES, DEFAULT, Thresholds


def _group_moments(view: DataFrame) -> DataFrame:
    s = F.col("outcome") == "Survived"
    d = F.col("outcome") == "Died"
    x = F.col("spo2_mean")
    return view.agg(
        F.count_if(s).alias("n_survived"),
        F.count_if(d).alias("n_died"),
        F.count(F.when(s, x)).alias("k_survived"),
        F.count(F.when(d, x)).alias("k_died"),
        F.avg(F.when(s, x)).alias("mean_survived"),
        F.stddev_samp(F.when(s, x)).alias("std_survived"),
        F.avg(F.when(d, x)).alias("mean_died"),
        F.stddev_samp(F.when(d, x)).alias("std_died"),
    )


def outcome_comparison(view: DataFrame) -> DataFrame:
    """Group sizes, means and SDs of patient mean SpO2; no row when nobody died."""
    m = _group_moments(view)
    return m.where(F.col("n_died") > 0).select(
        "n_survived",
        "n_died",
        "mean_survived",
        "std_survived",
        "mean_died",
        "std_died",
        (F.col("mean_survived") - F.col("mean_died")).alias("mean_difference"),
    )


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| > |t|) for Student's t with df degrees of freedom: I_x(df/2, 1/2), x = df/(df+t^2)."""
    x = df / (df + t * t)
    p = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (df / 2.0).cast("double"),
        F.lit(0.5).cast("double"),
    ).cast("double")
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0), p)


def t_test(view: DataFrame, t_cfg: Thresholds = DEFAULT) -> DataFrame:
    """Two-sided pooled-variance t-test of patient mean SpO2, survivors vs non-survivors."""
    m = _group_moments(view)
    n1, n2 = F.col("k_survived").cast("double"), F.col("k_died").cast("double")
    ss = F.coalesce(F.col("std_survived") ** 2 * (n1 - 1), F.lit(0.0)) + F.coalesce(F.col("std_died") ** 2 * (n2 - 1), F.lit(0.0))
    df = F.col("k_survived") + F.col("k_died") - 2
    valid = (df > 0) & (F.col("_ss") > 0)
    tstat = F.when(
        valid,
        (F.col("mean_survived") - F.col("mean_died"))
        / F.sqrt(F.col("_ss") / df.cast("double") * (F.lit(1.0) / n1 + F.lit(1.0) / n2)),
    )
    out = (
        m.where((F.col("k_survived") > 0) & (F.col("k_died") > 0))
        .withColumn("_ss", ss)
        .withColumn("t_statistic", tstat)
        .withColumn("df", df.cast("bigint"))
    )
    out = out.withColumn("p_value", student_t_two_sided_p(F.col("t_statistic"), F.col("df").cast("double")))
    return out.select("t_statistic", "df", "p_value", (F.col("p_value") < t_cfg.alpha).alias("significant"))


def cohens_d(view: DataFrame) -> DataFrame:
    """Effect size with group sizes that include patients lacking a mean SpO2."""
    m = _group_moments(view)
    n1, n2 = F.col("n_survived").cast("double"), F.col("n_died").cast("double")
    denom = F.sqrt(((n1 - 1) * F.col("std_survived") ** 2 + (n2 - 1) * F.col("std_died") ** 2) / (n1 + n2 - 2))
    d = F.try_divide(F.col("mean_survived") - F.col("mean_died"), F.when(denom != 0, denom))
    out = m.where((F.col("n_survived") > 0) & (F.col("n_died") > 0)).withColumn("d", d)
    mag = F.when(F.abs("d") < 0.5, "Small").when(F.abs("d") < 0.8, "Medium").when(F.col("d").isNotNull(), "Large")
    return out.select("d", mag.alias("magnitude"))


def correlation_matrix(view: DataFrame, variables: tuple[str, ...] = CORRELATION_VARIABLES) -> DataFrame:
    """Pearson r for every ordered pair after listwise deletion; NULL for a constant column."""
    complete = view.where(F.lit(True) if not variables else F.expr(" AND ".join(f"{v} IS NOT NULL" for v in variables)))
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.stddev_samp(v).alias(f"_sd_{i}") for i, v in enumerate(variables)]
    pairs = [(i, j) for i, j in combinations_with_replacement(range(len(variables)), 2) if i < j]
    aggs += [F.covar_samp(variables[i], variables[j]).alias(f"_cov_{i}_{j}") for i, j in pairs]
    m = complete.agg(*aggs)

    def r_of(i: int, j: int) -> Column:
        sd_i, sd_j = F.col(f"_sd_{i}"), F.col(f"_sd_{j}")
        ok = (F.col("_n") >= 2) & (sd_i > 0) & (sd_j > 0)
        if i == j:
            return F.when(ok, F.lit(1.0))
        a, b = min(i, j), max(i, j)
        return F.when(ok, F.col(f"_cov_{a}_{b}") / (sd_i * sd_j))

    cells = [
        F.struct(F.lit(variables[i]).alias("var_x"), F.lit(variables[j]).alias("var_y"), r_of(i, j).alias("r"))
        for i in range(len(variables))
        for j in range(len(variables))
    ]
    return m.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def top_correlations(matrix: DataFrame, variables: tuple[str, ...] = CORRELATION_VARIABLES, k: int = 5) -> DataFrame:
    """The k strongest upper-triangle pairs by |r|, sign kept, rounded to 3 places."""
    pos = F.create_map(*[x for i, v in enumerate(variables) for x in (F.lit(v), F.lit(i))])
    m = matrix.withColumn("_i", pos[F.col("var_x")]).withColumn("_j", pos[F.col("var_y")]).where(F.col("_i") < F.col("_j"))
    top = m.orderBy(F.abs("r").desc_nulls_last(), "_i", "_j").limit(k)
    w = Window.orderBy(F.abs("r").desc_nulls_last(), "_i", "_j")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "var_x", "var_y", F.bround("r", 3).alias("r"))


def _with_view(body: str) -> str:
    from .reports import _with_view as with_view

    return with_view(body)


# DuckDB statements of the cohort statistics (the t-test p-value needs the incomplete beta function and has none).
OUTCOME_COMPARISON_SQL = _with_view("""
, g AS (SELECT count_if(outcome = 'Survived') AS n_survived, count_if(outcome = 'Died') AS n_died,
        avg(spo2_mean) FILTER (WHERE outcome = 'Survived') AS mean_survived,
        stddev_samp(spo2_mean) FILTER (WHERE outcome = 'Survived') AS std_survived,
        avg(spo2_mean) FILTER (WHERE outcome = 'Died') AS mean_died,
        stddev_samp(spo2_mean) FILTER (WHERE outcome = 'Died') AS std_died FROM view)
SELECT *, mean_survived - mean_died AS mean_difference FROM g WHERE n_died > 0""")

COHENS_D_SQL = _with_view("""
, g AS (SELECT count_if(outcome = 'Survived') AS n1, count_if(outcome = 'Died') AS n2,
        avg(spo2_mean) FILTER (WHERE outcome = 'Survived') AS m1, stddev_samp(spo2_mean) FILTER (WHERE outcome = 'Survived') AS s1,
        avg(spo2_mean) FILTER (WHERE outcome = 'Died') AS m2, stddev_samp(spo2_mean) FILTER (WHERE outcome = 'Died') AS s2 FROM view),
d AS (SELECT (m1 - m2) / nullif(sqrt(((n1 - 1) * s1 * s1 + (n2 - 1) * s2 * s2) / (n1 + n2 - 2)), 0) AS d FROM g WHERE n1 > 0 AND n2 > 0)
SELECT d, CASE WHEN abs(d) < 0.5 THEN 'Small' WHEN abs(d) < 0.8 THEN 'Medium' WHEN d IS NOT NULL THEN 'Large' END AS magnitude FROM d""")

_VARS = ", ".join(f"'{v}'" for v in CORRELATION_VARIABLES)
_PAIRS = " UNION ALL ".join(
    f"SELECT '{x}' AS var_x, '{y}' AS var_y, {i} AS i, {j} AS j, "
    + (f"CASE WHEN count(*) >= 2 AND stddev_samp({x}) > 0 THEN 1.0 END" if x == y else
       f"CASE WHEN count(*) >= 2 AND stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END")
    + " AS r FROM c"
    for i, x in enumerate(CORRELATION_VARIABLES)
    for j, y in enumerate(CORRELATION_VARIABLES)
)

CORRELATION_MATRIX_SQL = _with_view(f"""
, c AS (SELECT * FROM view WHERE {" AND ".join(f"{v} IS NOT NULL" for v in CORRELATION_VARIABLES)}),
m AS ({_PAIRS})
SELECT var_x, var_y, r FROM m""")

TOP_CORRELATIONS_SQL = _with_view(f"""
, c AS (SELECT * FROM view WHERE {" AND ".join(f"{v} IS NOT NULL" for v in CORRELATION_VARIABLES)}),
m AS ({_PAIRS})
SELECT CAST(rank AS INTEGER) AS rank, var_x, var_y, round_even(r, 3) AS r FROM (
  SELECT row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, i, j) AS rank, * FROM m WHERE i < j) WHERE rank <= 5""")
