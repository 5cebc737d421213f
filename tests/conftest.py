import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tidewatch-test-")
    session = (SparkSession.builder.master("local[8]")
               .appName("tidewatch-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", work)
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def sql_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck(tables_dir).execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].astype(object).where(out[c].notna(), None)
    keys = list(out.columns)
    out = out.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if len(actual) == 0:
        return
    float_cols = [c for c in actual.columns
                  if pd.api.types.is_float_dtype(actual[c]) or pd.api.types.is_float_dtype(expected[c])]
    exact_cols = [c for c in actual.columns if c not in float_cols]
    # sort on exact columns first, floats rounded, so both sides line up
    a, e = actual.copy(), expected.copy()
    for c in float_cols:
        a[c] = pd.to_numeric(a[c], errors="coerce").astype(float)
        e[c] = pd.to_numeric(e[c], errors="coerce").astype(float)
        a["_r_" + c] = a[c].round(6)
        e["_r_" + c] = e[c].round(6)
    for c in exact_cols:
        if pd.api.types.is_integer_dtype(a[c]) or pd.api.types.is_integer_dtype(e[c]):
            a[c] = a[c].astype("Int64")
            e[c] = e[c].astype("Int64")
        elif pd.api.types.is_bool_dtype(a[c]) or pd.api.types.is_bool_dtype(e[c]):
            a[c] = a[c].astype("boolean")
            e[c] = e[c].astype("boolean")
    order = exact_cols + ["_r_" + c for c in float_cols]
    a = a.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in exact_cols:
        left, right = a[c], e[c]
        same = (left == right).fillna(False) | (left.isna() & right.isna())
        if not bool(np.all(same)):
            bad = np.where(~np.asarray(same))[0][:5]
            raise AssertionError(f"column {c} differs at rows {bad}:\n{a.iloc[bad]}\n{e.iloc[bad]}")
    for c in float_cols:
        left, right = a[c].to_numpy(), e[c].to_numpy()
        ok = np.isclose(left, right, rtol=rtol, atol=1e-9, equal_nan=True)
        if not ok.all():
            bad = np.where(~ok)[0][:5]
            raise AssertionError(f"column {c} differs at rows {bad}:\n{a.iloc[bad]}\n{e.iloc[bad]}")


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
