"""Feed validation on dirty tokens, the feed merge laws, and the price-merge laws."""

from __future__ import annotations

import datetime as dt

from kitbase.operators import prices
from kitbase.schemas import SCHEMAS
from kitbase.sources.tables import read_table

T0 = dt.datetime(2026, 1, 6, 9)


def _feed(spark, rows):
    return spark.createDataFrame(
        [(b, T0 + dt.timedelta(days=7 * (b - 1), minutes=n), n, *vals) for n, (b, *vals) in enumerate(rows)],
        SCHEMAS["inventory_feed"])


def test_older_observation_never_replaces_newer(spark):
    d = dt.date
    schema = SCHEMAS["set_prices"]
    newer = spark.createDataFrame([("S", d(2024, 5, 1), 10.0, 20.0), ("S", d(2024, 5, 1), None, 25.0)], schema)
    older = spark.createDataFrame([("S", d(2023, 1, 1), 99.0, 99.0)], schema)
    assert tuple(prices.price_index(newer.unionByName(older)).first()) == ("S", d(2024, 5, 1), 10.0, 25.0, 3)
