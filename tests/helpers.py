"""Small helpers for comparing DataFrames with expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd


def data_dir(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)) and not hasattr(v, "to_pydatetime"):
        v = v.tolist()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def records(pdf: pd.DataFrame, cols) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in pdf[list(cols)].itertuples(index=False)), key=repr)


def load(root: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{root}/{name}.parquet")
    return df.astype(object).where(df.notna(), None)
