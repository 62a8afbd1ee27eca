"""Offer history: validity periods, and days added one by one give the same table."""

import datetime as dt

from offerlake.operators.history import HISTORY_COLUMNS, extend_history, offer_history

D = [dt.date(2026, 3, day) for day in range(1, 6)]
ROWS = [
    ("a", D[0], "t1", "x"),
    ("a", D[0], None, "older"),
    ("a", D[1], "t1", "y"),
    ("a", D[3], "t2", "z"),
    ("a", D[4], "t1", "back"),
    ("b", D[1], None, None),
    ("b", D[2], None, None),
    ("b", D[2], None, None),
    ("b", D[4], "t1", "b"),
]
WANT = {
    ("a", 1, D[0], D[3], "t1"),
    ("a", 2, D[3], D[4], "t2"),
    ("a", 3, D[4], None, "t1"),
    ("b", 1, D[1], D[4], None),
    ("b", 2, D[4], None, "t1"),
}


def _rows(history):
    rows = [tuple(r) for r in history.select(*HISTORY_COLUMNS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_versions_have_gapless_periods(spark):
    offers = spark.createDataFrame(ROWS, "id string, snapshot_date date, dateActualisation string, description string")
    history = offer_history(offers)
    assert _rows(history) == WANT
    assert {r["description"] for r in history.where("id = 'a'").collect()} == {"x", "z", "back"}


def test_days_added_one_by_one_give_the_same_history(spark):
    offers = spark.createDataFrame(ROWS, "id string, snapshot_date date, dateActualisation string, description string")
    history = offer_history(offers.where(f"snapshot_date <= '{D[1]}'"))
    for day in D[2:]:
        history = extend_history(history, offers.where(f"snapshot_date = '{day}'"))
    assert _rows(history) == WANT
