"""A record fails each field at most once, which the summary of rejects relies on."""

from offerlake.operators.contracts import FT_FULL_OFFER, FT_LIGHT_OFFER
from offerlake.operators.validate import rejects
from offerlake.sources import raw as R
from tests.rows import FT_OK, raw_df, raw_row


def test_a_field_of_a_record_is_reported_once(spark):
    # Offers made up for the test: wrong types at the top, inside objects and inside array elements.
    broken = FT_OK | {
        "id": None,
        "nombrePostes": 1.5,
        "lieuTravail": {"latitude": "north", "commune": 3},
        "origineOffre": {"origine": "1", "urlOrigine": "https://:80/x", "partenaires": [{"url": "x"}, None, {"url": "y"}]},
        "langues": [{}, None, {"exigence": 4}],
    }
    raw = raw_df(spark, [raw_row("france_travail", "2026-03-02", {"resultats": [broken, FT_OK, broken, 7, None]})])
    for contract in (FT_LIGHT_OFFER, FT_FULL_OFFER):
        found = [(r["pos"], r["field"]) for r in rejects(R.records(raw, R.FRANCE_TRAVAIL), contract).collect()]
        assert len(found) == len(set(found)) > 0
        assert {0, 2, 3, 4} <= {pos for pos, _ in found}
