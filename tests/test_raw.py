"""Record scans: files of any size give all their records, and each is parsed once."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from offerlake.plans import feeds
from offerlake.sources import raw as R
from tests.rows import ADZ_OK, FT_OK, raw_df, raw_row


def test_a_file_longer_than_a_variant_keeps_its_records(spark):
    n = 140
    offer = F.concat(F.lit('{"id": "x", "description": "'), F.repeat(F.left("path", F.lit(1)), F.lit(1 << 20)), F.lit('"}'))
    listed = F.concat(F.lit("["), F.array_join(F.array_repeat(offer, n), ","), F.lit("]"))
    envelope = F.concat(F.lit('{"resultats": '), listed, F.lit("}"))
    files = raw_df(spark, [raw_row("adzuna", "2026-03-02", []), raw_row("france_travail", "2026-03-02", {})])
    files = files.coalesce(1).withColumn("content", F.when(F.col("source") == "adzuna", listed).otherwise(envelope))
    assert {r["source"]: r["n"] for r in R.records(files).groupBy("source").agg(F.count("pos").alias("n")).collect()} == {
        "adzuna": n,
        "france_travail": n,
    }
    assert R.corrupt_files(files).count() == 0
    cut = files.withColumn("content", F.expr("left(content, length(content) - 5)"))
    assert [r["problem"] for r in R.corrupt_files(cut).collect()] == ["unparsable"] * 2


def test_the_scan_does_not_parse_files_to_filter_them(spark):
    files = raw_df(spark, [raw_row("adzuna", "2026-03-02", [ADZ_OK]), raw_row("france_travail", "2026-03-02", {"resultats": [FT_OK]})])
    out = io.StringIO()
    with redirect_stdout(out):
        R.records(files, R.ADZUNA).explain("extended")
    optimized = out.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    filters = [line for line in optimized.splitlines() if "Filter" in line]
    assert filters and not any("parse_json" in line for line in filters)


def _long_envelope(spark):
    """A made-up France Travail envelope of over 128 MiB, with line breaks between its parts."""
    pad = F.repeat(F.left("path", F.lit(1)), F.lit(1 << 20))
    offer = F.concat(F.lit('{"id": "a", "typeContrat": "CDI", "description": "'), pad, F.lit('"},\n'))
    facets = '{"filtresPossibles": [{"filtre": "typeContrat", "agregation": [{"valeurPossible": "CDI", "nbResultats": 7}]}],\n'
    content = F.concat(F.lit(facets + '"resultats": ['), F.repeat(offer, F.lit(130)), F.lit('{"id": "b"}]}'))
    return raw_df(spark, [raw_row("france_travail", "2026-03-02", {})]).coalesce(1).withColumn("content", content)


def test_long_envelope_is_landed_and_counted(spark, tmp_path):
    counts = feeds.write_raw_snapshots(_long_envelope(spark), str(tmp_path / "landed")).collect()
    assert [(r["n_files"], r["n_records"], r["n_unparsable"]) for r in counts] == [(1, 1, 0)]
    landed = spark.read.text(str(tmp_path / "landed")).select(F.length("value").alias("n")).collect()
    assert len(landed) == 1 and landed[0]["n"] > 128 << 20


def test_long_envelope_keeps_facets_and_keys(spark):
    raw = _long_envelope(spark)
    assert {r["key"] for r in R.envelope_keys(raw).collect()} == {"filtresPossibles", "resultats"}
    assert [(r["filtre"], r["valeur_possible"], r["nb_resultats"]) for r in R.facets(raw).collect()] == [("typeContrat", "CDI", 7)]


@pytest.mark.parametrize("large_bytes", [R.LARGE_BYTES, 0])
def test_only_one_whole_document_counts_whatever_its_size(spark, monkeypatch, large_bytes):
    monkeypatch.setattr(R, "LARGE_BYTES", large_bytes)
    # Deliberately broken texts, made up for the test.
    adzuna = ['[{"id": 1}]', ' [{"id": 1}]\n', '[{"id": 1}] x', '[{"id": 1}]]', '[{"id": 1}],[2]', '[{"id": NaN}]', '[{"id": 1, "id": 2}]', "", "[1"]
    ft = ['{"resultats": [{"id": 1}]}', '{"resultats": [{"id": 1}]} x', '{"resultats": [], "resultats": []}', '{"resultats": [NaN]}']
    rows = [raw_row("adzuna", "2026-03-02", t, search=i) for i, t in enumerate(adzuna)]
    rows += [raw_row("france_travail", "2026-03-02", t, search=i) for i, t in enumerate(ft)]
    report = {(r["source"], r["path"].split("=")[1].split("/")[0]): (r["problem"], r["n_offers"]) for r in R.file_report(raw_df(spark, rows)).collect()}
    fine = {("adzuna", "0"), ("adzuna", "1"), ("france_travail", "0")}
    assert report == {key: (None, 1) if key in fine else ("unparsable", 0) for key in report}
