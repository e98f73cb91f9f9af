"""Comparing result tables as multisets of rows, with float tolerance."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pandas as pd


def _cell(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        value = value.tz_localize(None) if value.tzinfo else value
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    if hasattr(value, "tolist") and getattr(value, "ndim", 0) > 0:
        return tuple(_cell(v) for v in value.tolist())
    if hasattr(value, "item"):
        return _cell(value.item())
    if hasattr(value, "asDict"):
        return _cell(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(_cell(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _cell(v)) for k, v in value.items()))
    return value


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    frame = frame[list(columns)].astype(object).where(frame[list(columns)].notna(), None)
    return sorted((tuple(_cell(v) for v in row) for row in frame.itertuples(index=False)), key=repr)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None) -> None:
    columns = list(columns or expected.columns)
    got, want = rows_of(actual, columns), rows_of(expected, columns)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5), (a, b)
            else:
                assert x == y, (a, b)
