import duckdb
import numpy as np
import pandas as pd

from vitalframe.sources.tables import TABLES, table_path


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{table_path(data_dir, t)}'")
    return con.sql(sql).df()


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, places: int = 6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)

    def norm(df: pd.DataFrame) -> pd.DataFrame:
        df = df.copy()
        for c in cols:
            if df[c].dtype.kind in "fc":
                df[c] = df[c].astype(float).round(places)
            else:
                df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        return df.sort_values(cols, na_position="first").reset_index(drop=True)

    a, e = norm(actual), norm(expected)
    for c in cols:
        if a[c].dtype.kind == "f" or e[c].dtype.kind == "f":
            assert np.allclose(a[c].astype(float), e[c].astype(float), equal_nan=True, atol=10 ** -places), c
        else:
            assert (a[c].fillna("<null>") == e[c].fillna("<null>")).all(), c
