"""Helpers to compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

from couplet.sources.schemas import SCHEMAS


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _canonical(frame: pd.DataFrame) -> pd.DataFrame:
    """Rows in a canonical order: exact columns first, then floats rounded
    to five places, so both sides line up without changing any value."""
    out = frame.reset_index(drop=True)
    exact = [c for c in out.columns if not pd.api.types.is_float_dtype(out[c])]
    floats = [c for c in out.columns if c not in exact]
    keys = pd.DataFrame({f"k{i}": out[c] for i, c in enumerate(exact)})
    for j, c in enumerate(floats):
        keys[f"f{j}"] = out[c].round(5) + 0.0
    for c in keys.columns:
        if keys[c].dtype == object:
            keys[c] = keys[c].astype(str)
    order = keys.sort_values(list(keys.columns), na_position="first",
                             kind="mergesort").index
    return out.loc[order].reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9,
                     atol: float = 1e-9) -> None:
    """Same columns in the same order, and the same multiset of rows."""
    assert list(actual.columns) == list(expected.columns), (
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}")
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a, e = _canonical(actual), _canonical(expected)
    for c in a.columns:
        av, ev = a[c], e[c]
        if pd.api.types.is_numeric_dtype(av) and pd.api.types.is_numeric_dtype(ev):
            x = av.astype("float64").to_numpy()
            y = ev.astype("float64").to_numpy()
            ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c} differs at rows {np.where(~ok)[0][:5]}: " \
                             f"{x[~ok][:5]} vs {y[~ok][:5]}"
        else:
            same = (av.isna() & ev.isna()) | (av.astype(object) == ev.astype(object))
            assert same.all(), f"column {c} differs: {av[~same].head().tolist()} vs " \
                               f"{ev[~same].head().tolist()}"
