"""Latest-row selection and top-k per group.

``latest_per_key`` and ``top_k_per_group`` are written as ``row_number`` filters,
which Spark plans as a ``WindowGroupLimit`` on both sides of the shuffle: each
map task forwards at most ``k`` rows per key, so a key that holds a large share
of the log does not pile its rows into one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs) -> list:
    return [cs] if isinstance(cs, (str, Column)) else list(cs)


def top_k_per_group(df: DataFrame, keys, order: Sequence[Column], k: int, pos_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each ``keys`` group in ``order``; ``pos_col`` numbers them from 1."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    name = pos_col or "_pos"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if pos_col else out.drop(name)


def latest_per_key(df: DataFrame, keys, order: Sequence[Column]) -> DataFrame:
    """The newest whole row per key, ``order`` giving newest first."""
    return top_k_per_group(df, keys, order, 1)


#: columns that order otherwise tied poll-log rows, so repeated runs pick the same row
MARKET_TIE_BREAK = ("current_price", "market_cap", "market_cap_rank")


def market_tie_break() -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in MARKET_TIE_BREAK]


def newest_market_order() -> list[Column]:
    """Recency order of poll-log rows: extraction time with NULL as newest, then source update time."""
    return [F.col("extracted_at").desc_nulls_first(), F.col("last_updated").desc_nulls_last(), *market_tie_break()]


def latest_overall(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single newest row of a table (a top-1; each task keeps only its own best row)."""
    return df.orderBy(*order).limit(1)
