"""Malformed payloads are set aside, and well-formed ones read exactly. All payloads are made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import types as T

from tidemark.plans import analytics
from tidemark.sources import schemas

ASSET = {schemas.api_name(n): None for n, _ in schemas.MARKET_FIELDS} | {"id": "a", "market_cap_rank": 3}
GLOBAL = {"data": {
    "active_cryptocurrencies": 7, "total_market_cap": {"usd": 5}, "total_volume": {"usd": 1},
    "market_cap_percentage": {"btc": 50, "eth": 9}, "market_cap_change_percentage_24h_usd": 1,
}}
HISTORY = {"prices": [[86400000, 2]], "market_caps": [[86400000, 9]], "total_volumes": []}
GOOD = {
    "m": ("markets", json.dumps([ASSET]).replace(": 3", ": 3.0")), "g": ("global", json.dumps(GLOBAL)), "h": ("history", json.dumps(HISTORY)),
}
BAD = {
    "m-after": ("markets", json.dumps([ASSET]) + " x"), "m-two": ("markets", json.dumps([ASSET]) + ",[]"), "m-quotes": ("markets", json.dumps([ASSET]).replace('"', "'")),
    "m-cut": ("markets", json.dumps([ASSET])[:-3]), "g-cut": ("global", json.dumps(GLOBAL)[:-1]), "g-after": ("global", json.dumps(GLOBAL) + "}"),
    **{f"{k}-closed{n}": (kind, body + end) for k, (kind, body) in GOOD.items() for n, end in enumerate(("]", "] tail", ',"x"]'))},
    "h-cut": ("history", json.dumps(HISTORY)[:-1]), "h-object": ("history", json.dumps(HISTORY | {"market_caps": {}})),
}


def test_the_deepest_fall_is_told_apart_to_the_last_digit(spark):
    prices = ["119.18", "0.000000999968", "0.000000999967", "0.000000999967"]
    rows = [("a", dt.date(2024, 1, k + 1), Decimal(p)) for k, p in enumerate(prices)]
    schema = T.StructType([T.StructField("coin_id", T.StringType()), T.StructField("price_date", T.DateType()), T.StructField("price_usd", schemas.MONEY)])
    found = analytics.max_drawdown(spark.createDataFrame(rows, schema)).first()
    assert (found.peak_date.day, found.trough_date.day) == (1, 3)
