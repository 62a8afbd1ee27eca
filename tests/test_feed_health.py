"""Feed monitoring over built files: missing days, unreadable files and the usual number of offers."""

from offerlake.plans.feeds import daily_feed_health
from tests.rows import raw_df, raw_row


def test_days_without_files_and_unreadable_files_are_counted(spark):
    raw = raw_df(
        spark,
        [
            raw_row("adzuna", "2026-03-01", [{"id": "1"}, {"id": "2"}]),
            raw_row("adzuna", "2026-03-03", "[{", search=1),
            raw_row("adzuna", "2026-03-03", [{"id": "3"}], search=2),
            raw_row("france_travail", "2026-03-02", {"resultats": [{"id": "F"}]}, late_days=4),
        ],
    )
    got = {(r["source"], r["day"].day): tuple(r)[2:] for r in daily_feed_health(raw).collect()}
    assert got == {
        ("adzuna", 1): (1, 0, 2, None),
        ("adzuna", 2): (0, 0, 0, 2.0),
        ("adzuna", 3): (2, 1, 1, 1.0),
        ("france_travail", 1): (0, 0, 0, None),
        ("france_travail", 2): (1, 0, 1, 0.0),
        ("france_travail", 3): (0, 0, 0, 0.5),
    }
