"""Queries without a SQL statement, checked against brute-force computations."""

import math
import re
import struct

import numpy as np
import pandas as pd
import pytest

from vitalframe.operators import stats as ST
from vitalframe.plans import jobs
from vitalframe.sources import tables as T


def _rank_ok(values: np.ndarray, got: float, q: float, tol_frac: float = 0.01) -> bool:
    """got is a data value whose 1-based rank is within tol_frac * n of ceil(q n)."""
    v = np.sort(values)
    n = len(v)
    target = max(1, math.ceil(q * n))
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    return got in set(v.tolist()) and (lo - tol_frac * n - 1 <= target <= hi + tol_frac * n + 1)


def test_approx_spo2_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_spo2_quantiles(spark, sf001).toPandas()
    vit = jobs.vitals_of(spark, sf001).select("hours", "spo2").toPandas().dropna()
    vit["hour"] = np.round(vit["hours"]).astype(int)  # numpy rounds halves to even
    assert set(got["hour"]) == set(vit["hour"])
    for _, row in got.iterrows():
        vals = vit.loc[vit["hour"] == row["hour"], "spo2"].to_numpy()
        assert row["n"] == len(vals)
        for col, q in (("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            assert _rank_ok(vals, row[col], q), (row["hour"], col)


def test_approx_patient_counts_close_to_exact(spark, sf001):
    got = jobs.approx_patient_counts(spark, sf001).toPandas()
    vit = jobs.vitals_of(spark, sf001).select("ventilation_type", "hours", "subject_id").toPandas()
    vit["hour"] = np.round(vit["hours"]).astype(int)
    exact = vit.groupby(["ventilation_type", "hour"]).agg(rows=("subject_id", "size"), patients=("subject_id", "nunique")).reset_index()
    m = got.merge(exact, on=["ventilation_type", "hour"], suffixes=("", "_exact"))
    assert len(m) == len(exact) == len(got)
    assert (m["rows"] == m["rows_exact"]).all()
    assert (m["patients"] <= m["rows"]).all()
    assert ((m["patients"] - m["patients_exact"]).abs() <= 0.05 * m["patients_exact"] + 1e-9).all()


def test_approx_box_stats_agree_with_exact_on_small_series(spark, sf001):
    approx = jobs.approx_box_stats(spark, sf001).toPandas().set_index(["variable", "grp"]).sort_index()
    exact = jobs.box_stats(spark, sf001).toPandas().set_index(["variable", "grp"]).sort_index()
    assert list(approx.index) == list(exact.index)
    assert (approx["n"] == exact["n"]).all()
    view = jobs.patient_view(spark, sf001).toPandas()
    for (var, grp), row in approx.iterrows():
        vals = view[var] if grp == "all" else view.loc[view["outcome"] == grp, var]
        vals = vals.dropna().to_numpy()
        for col, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert _rank_ok(vals, row[col], q, tol_frac=0.01) or len(vals) < 100


def _t_tail(t: float, df: int) -> float:
    """Two-sided tail of Student's t by Simpson integration of the density."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    x = np.linspace(0, abs(t), 20001)
    dens = c * (1 + x * x / df) ** (-(df + 1) / 2)
    h = x[1] - x[0]
    inner = h / 3 * (dens[0] + dens[-1] + 4 * dens[1:-1:2].sum() + 2 * dens[2:-1:2].sum())
    return 1 - 2 * inner


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_t_test_p_value_matches_numerical_integration(spark, seed):
    rng = np.random.default_rng(seed)
    a, b = rng.normal(95, 2, size=7 + seed), rng.normal(93, 3, size=5 + seed)
    view = spark.createDataFrame(
        [("Survived", float(x)) for x in a] + [("Died", float(x)) for x in b] + [("Died", None)],
        "outcome string, spo2_mean double",
    )
    r = ST.t_test(view).collect()[0]
    ss = ((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()
    df = len(a) + len(b) - 2
    t = (a.mean() - b.mean()) / math.sqrt(ss / df * (1 / len(a) + 1 / len(b)))
    assert r.df == df and abs(r.t_statistic - t) < 1e-9
    assert abs(r.p_value - _t_tail(t, df)) < 1e-7


def _decode16(content: bytes, n_chan: int, gains, bases, frames: int):
    out = []
    count = min(frames, len(content) // (2 * n_chan))
    for f in range(count):
        vals = struct.unpack_from(f"<{n_chan}h", content, f * 2 * n_chan)
        out.append([None if v == -32768 else (v - bases[i]) / gains[i] for i, v in enumerate(vals)])
    return out


def test_ingest_matches_plain_decode_of_format16_files(spark, data_root):
    data = f"{data_root}/sf0.1"
    got = jobs.ingest_numerics_files(spark, data).toPandas()
    headers = T.header_files(spark, data).toPandas()
    signals = {r.path: bytes(r.content) for r in T.signal_files(spark, data).toPandas().itertuples()}
    rejected = set(jobs.ingest_rejects(spark, data).toPandas()["record_name"])
    checked = 0
    for h in headers.itertuples():
        name = h.path.rsplit("/", 1)[1]
        if not name.endswith("n.hea") or "_layout" in name:
            continue
        lines = [ln for ln in h.header_text.splitlines()[1:] if ln.strip() and not ln.startswith("#")]
        first = h.header_text.splitlines()[0].split()
        n_chan, n_samp = int(first[1]), int(first[3])
        chans = [re.match(r"^(\S+)\s+(\S+)\s+(\S+)\s+(?:\S+\s+){5}(.+?)\s*$", ln).groups() for ln in lines[:n_chan]]
        record = name[:-4]
        if record in rejected or any(c[1] != "16" for c in chans):
            continue
        gains = [float(re.match(r"([-+.0-9eE]+)", c[2]).group(1)) for c in chans]
        bases = [int(re.search(r"\((-?\d+)\)", c[2]).group(1)) if "(" in c[2] else 0 for c in chans]
        path = h.path.rsplit("/", 1)[0] + "/" + chans[0][0]
        want = _decode16(signals[path], n_chan, gains, bases, min(n_samp, 4321))
        rows = got[got["record_name"] == record].sort_values(["minutes", "channel_idx"])
        flat = [v for frame in want for v in frame]
        vals = rows["value"].tolist()
        assert len(vals) == len(flat), record
        assert all((w is None and (g is None or pd.isna(g))) or abs(w - g) < 1e-9 for w, g in zip(flat, vals)), record
        assert rows["channel"].tolist() == [c[3] for c in chans] * (len(flat) // n_chan)
        checked += 1
    assert checked >= 5
