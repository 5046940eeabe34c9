"""Burden, crises, forecasts, peers and profiles of countries, with answers worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import math

from debtlens.config import HEADLINE_CODE
from debtlens.operators import  peers

NAMES = {
    HEADLINE_CODE: "External debt stocks, total (current US$)",
    "INC": "GNI (CURRENT US$)",
    "EXP": "Exports of goods, services and primary income (current US$)",
    "RES": "International reserves (current US$)",
    "INT": "Interest arrears, official (current US$)",
    "PRI": "Principal arrears, official (current US$)",
    "PCT": "Interest arrears (% of GNI)",
    "BON": "External debt stocks, bonds (current US$)",
    "SER": "Debt service on external debt (current US$)",
}


def test_peers_share_creditors_whatever_their_size(spark):
    rows = [("AAA", "901", "X", 3), ("AAA", "902", "X", 4), ("BBB", "901", "X", 300), ("BBB", "902", "X", 400), ("CCC", "901", "X", 1), ("CCC", "901", "Y", 0),
            ("DDD", "902", "Y", 5), ("EEE", "901", "X", 0)]
    owed = spark.createDataFrame(rows, "country_code string, counterpart_area_code string, series_code string, amount_usd long")
    found = {tuple(r) for r in peers.similar_borrowers(owed).collect()}
    assert found == {("AAA", "BBB", 1, 1.0), ("AAA", "CCC", 2, 0.6), ("BBB", "AAA", 1, 1.0), ("BBB", "CCC", 2, 0.6), ("CCC", "AAA", 1, 0.6), ("CCC", "BBB", 2, 0.6)}
    assert {tuple(r)[:2] for r in peers.similar_borrowers(owed, peers=1).collect()} == {("AAA", "BBB"), ("BBB", "AAA"), ("CCC", "AAA")}
    assert peers.similar_borrowers(owed.limit(0)).count() == 0
