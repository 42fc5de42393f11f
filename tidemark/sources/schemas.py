"""Fixed schemas of the raw tables, the rank dimension and the landing format.

Schemas are declared, never inferred from data, so an empty or missing table
still has the right columns and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: prices, caps, volumes and percentages: 15 integer and 12 fractional digits
MONEY = T.DecimalType(27, 12)
#: circulating and total supply
SUPPLY = T.DecimalType(38, 8)
TS = T.TimestampNTZType()


def _fields(spec: list[tuple[str, T.DataType]], not_null: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in not_null) for n, t in spec])


#: the 16 market fields as they appear in the poll log, in stored order
MARKET_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("symbol", T.StringType()),
    ("name", T.StringType()),
    ("current_price", MONEY),
    ("market_cap", MONEY),
    ("market_cap_rank", T.IntegerType()),
    ("total_volume", MONEY),
    ("high_24h", MONEY),
    ("low_24h", MONEY),
    ("price_change_24h", MONEY),
    ("price_change_pct_24h", MONEY),
    ("circulating_supply", SUPPLY),
    ("total_supply", SUPPLY),
    ("ath", MONEY),
    ("ath_date", TS),
    ("last_updated", TS),
]

COIN_MARKETS = _fields(MARKET_FIELDS + [("extracted_at", TS)])

GLOBAL_STATS = _fields(
    [
        ("active_cryptocurrencies", T.IntegerType()),
        ("total_market_cap_usd", MONEY),
        ("total_volume_usd", MONEY),
        ("btc_dominance", MONEY),
        ("eth_dominance", MONEY),
        ("market_cap_change_pct_24h", MONEY),
        ("extracted_at", TS),
    ]
)

PRICE_HISTORY = _fields(
    [
        ("coin_id", T.StringType()),
        ("price_date", T.DateType()),
        ("price_usd", MONEY),
        ("market_cap_usd", MONEY),
        ("volume_usd", MONEY),
        ("extracted_at", TS),
    ],
)

RANK_VERSIONS = _fields(
    [
        ("coin_id", T.StringType()),
        ("coin_symbol", T.StringType()),
        ("coin_name", T.StringType()),
        ("price_usd", MONEY),
        ("market_cap_usd", MONEY),
        ("market_cap_rank", T.IntegerType()),
        ("extracted_at", TS),
        ("valid_from", TS),
        ("valid_to", TS),
    ]
)

LANDED_PAYLOADS = _fields(
    [
        ("payload_id", T.StringType()),
        ("kind", T.StringType()),
        ("coin_id", T.StringType()),
        ("batch_ts", TS),
        ("body", T.StringType()),
    ]
)

RANK_VERSION_CHANGES = T.StructType([*RANK_VERSIONS.fields, T.StructField("committed_at", TS)])

REFRESH_RUNS = _fields([("run_at", TS), ("attempt", T.IntegerType())])

#: the raw tables by name
RAW_TABLES: dict[str, T.StructType] = {
    "coin_markets": COIN_MARKETS,
    "global_stats": GLOBAL_STATS,
    "price_history": PRICE_HISTORY,
}

#: every table the jobs read, by name
TABLES: dict[str, T.StructType] = {
    **RAW_TABLES,
    "rank_versions": RANK_VERSIONS,
    "landed_payloads": LANDED_PAYLOADS,
    "rank_version_changes": RANK_VERSION_CHANGES,
    "refresh_runs": REFRESH_RUNS,
}

#: market field names as the source API spells them (one differs from the log)
API_FIELD_NAMES: dict[str, str] = {"price_change_pct_24h": "price_change_percentage_24h"}


def api_name(field: str) -> str:
    return API_FIELD_NAMES.get(field, field)
