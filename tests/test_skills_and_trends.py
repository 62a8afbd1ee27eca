"""Skills and words in offers' texts. All offers are made up for the tests."""

import datetime as dt
from offerlake.operators.trends import term_trends


def test_shares_follow_the_calendar(spark):
    monday = dt.date(2026, 3, 2)

    def day(week, weekday=0):
        return monday + dt.timedelta(days=7 * week + weekday)

    offers = [
        (day(0), "Spark", "spark SPARK été"),
        (day(0, 6), None, None),
        (day(1), "spark", None),
        (day(1, 3), "rust", None),
        (day(3), "rust", "spark"),
    ]
    found = term_trends(spark.createDataFrame(offers, "first_seen date, title string, description string"))
    assert {tuple(r) for r in found.collect()} == {
        (day(0), "spark", 1, 0.5, None),
        (day(0), "ete", 1, 0.5, None),
        (day(1), "spark", 1, 0.5, 0.5),
        (day(1), "rust", 1, 0.5, 0.0),
        (day(3), "rust", 1, 1.0, None),
        (day(3), "spark", 1, 1.0, None),
    }
