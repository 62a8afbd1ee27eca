"""Jobs over both providers' current offers. All offers are made up for the tests."""

import random

from offerlake.operators import occupations

OFFER = "source string, id string, title string, company string, latitude double, longitude double"


def ft(id_, commune):
    return {"id": id_, "lieuTravail": {"commune": commune}}


def adzuna(id_, area):
    return {"id": id_, "location": {"area": area}}


def test_occupations_are_told_from_words(spark):
    known = [("Serveur en salle", "service au restaurant", "G18")] * 9 + [("Développeur Java", "code et tests", "M18")] * 6
    known += [("Caissier", "encaissement", None)]
    known = spark.createDataFrame([(str(i), *r) for i, r in enumerate(known)], "id string, title string, description string, code string")
    model = occupations.learn(known)
    rows = [("1", "developpeur", None), ("2", None, "Restaurant"), ("3", None, None), ("4", "", "inconnu"), ("5", "Caissier", "")]
    offers = spark.createDataFrame([("adzuna", *r) for r in rows], "source string, id string, title string, description string")
    assert {r["id"]: r["code"] for r in occupations.predict(offers, model).collect()} == {
        "1": "M18", "2": "G18", "3": "G18", "4": "G18", "5": "G18",
    }
    told = occupations.accuracy(known.where("code is not null"), model).first()
    assert (told["n_offers"], told["accuracy"], told["accuracy_of_usual_code"]) == (15, 1.0, 0.6)


def test_occupations_beat_the_most_frequent_code_on_held_out_offers(spark):
    rng = random.Random(1)
    words = {code: [f"{code}mot{i}" for i in range(12)] for code in ("G18", "M18", "J11", "K22")}
    common = [f"mot{i}" for i in range(30)]
    rows = []
    for i in range(400):
        code = rng.choice(list(words))
        # Every third word of the description comes from another occupation.
        text = rng.choices(words[code], k=4) + rng.choices(words[rng.choice(list(words))], k=2) + rng.choices(common, k=10)
        rows.append((str(i), rng.choice(common), " ".join(text), code))
    known = spark.createDataFrame(rows, "id string, title string, description string, code string")
    told = occupations.accuracy(known.where("id % 5 = 0"), occupations.learn(known.where("id % 5 > 0"))).first()
    assert told["n_offers"] == 80 and told["accuracy"] > 0.85 > 2 * told["accuracy_of_usual_code"]
