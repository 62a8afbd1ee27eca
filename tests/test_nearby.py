"""Places near centres, against comparing every pair. All places are made up for the tests."""

import math
import random

from offerlake.operators.nearby import offers_around_communes, places_within


def km_between(a, b):
    (lat, lon), (lat0, lon0) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat - lat0) / 2) ** 2 + math.cos(lat) * math.cos(lat0) * math.sin((lon - lon0) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_pairs_within_a_distance_match_comparing_all(spark):
    rng = random.Random(5)
    france = [(rng.uniform(42, 51), rng.uniform(-5, 8)) for _ in range(400)]
    edges = [(rng.choice([-90.0, -89.9, 89.95, 90.0, 0.0]), rng.choice([-180.0, -179.9, 179.95, 180.0, 0.0])) for _ in range(60)]
    places = dict(enumerate(france + edges))
    rows = [(i, *p) for i, p in places.items()]
    found = places_within(
        spark.createDataFrame([*rows, (-1, None, 2.0)], "place int, latitude double, longitude double"),
        spark.createDataFrame([*rows, (-1, 46.0, None)], "centre int, centre_latitude double, centre_longitude double"),
        30,
    )
    got = [(r["place"], r["centre"]) for r in found.select("place", "centre").collect()]
    want = [(i, j) for i, p in places.items() for j, c in places.items() if km_between(p, c) <= 30]
    assert sorted(got) == sorted(want) and len(want) > len(places)


def test_offers_count_in_their_commune_and_around_others(spark):
    rows = [
        ("A", 48.0, 2.0), ("A", 48.0, 2.0), ("B", 48.1, 2.0), (None, 48.05, 2.0), ("C", 45.0, 2.0),
        ("A", None, 2.0), ("B", 91.0, 2.0), ("D", 48.0, 200.0), ("E", 40.0, 2.0), ("E", 42.0, 2.0),
    ]
    found = offers_around_communes(spark.createDataFrame(rows, "commune string, latitude double, longitude double"), 30.0)
    assert {tuple(r) for r in found.collect()} == {("A", 2, 4), ("B", 1, 4), ("C", 1, 1), ("E", 2, 0)}
    assert offers_around_communes(spark.createDataFrame([], "commune string, latitude double, longitude double"), 30.0).isEmpty()
