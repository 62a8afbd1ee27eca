"""Landed snapshot files as records.

A landed file is one row of a raw-files frame with columns ``path``, ``source``
(``adzuna`` or ``france_travail``), ``snapshot_date``, ``landed_at`` and
``content`` (the whole JSON document). Each document is parsed once into a
VARIANT and exploded into one row per record:

* an Adzuna snapshot is a JSON array of offers, or an array of pages (arrays of
  offers) when its first element is an array; pages are flattened one level;
* a France Travail snapshot is an envelope whose ``resultats`` array holds the
  offers, next to the provider's facet counts in ``filtresPossibles``.

Parsing and exploding are narrow (no shuffle): every file is handled by the task
that reads it, so the scan scales with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.json import (
    END_MARK,
    array_items,
    field,
    is_kind,
    is_object,
    json_kind,
    object_entries,
    whole_document,
)

ADZUNA = "adzuna"
FRANCE_TRAVAIL = "france_travail"
SOURCES = (ADZUNA, FRANCE_TRAVAIL)
LARGE_BYTES = 32 << 20


def _whole_list(content: Column, kind: str, *path: str) -> Column:
    """An array read element by element from a text that is exactly one JSON document, NULL for any other."""
    marked = F.concat(F.lit('{"doc":'), content, F.lit(f',"end":"{END_MARK}"}}'))
    parsed = F.from_json(marked, f"doc {kind}, end string", {"allowNonNumericNumbers": "false"})
    items = parsed["doc"]
    for name in path:
        items = items[name]
    single = F.json_object_keys(marked) == F.array(F.lit("doc"), F.lit("end"))
    return F.when(single & (parsed["end"] == END_MARK), items)


def large_list() -> Column:
    """The record list of a file over ``LARGE_BYTES``, NULL for any other.

    A VARIANT holds at most 128 MiB. The list of a longer file is read element by element instead, so only a
    single record is bound by that limit. What makes a shorter file unparsable does so here too.
    """
    content = F.col("content")
    array = _whole_list(content, "array<variant>")
    keys = F.json_object_keys(content)
    envelope = F.when(
        F.size(keys) == F.size(F.array_distinct(keys)),
        _whole_list(content, "struct<resultats: array<variant>>", "resultats"),
    )
    items = F.when(F.col("source") == ADZUNA, array).when(F.col("source") == FRANCE_TRAVAIL, envelope)
    return F.when(F.octet_length(content) > LARGE_BYTES, items)


def _of_large(value: Column) -> Column:
    """A value read from the text of a France Travail file over ``LARGE_BYTES``, NULL for any other file."""
    return F.when((F.col("source") == FRANCE_TRAVAIL) & (F.octet_length("content") > LARGE_BYTES), value)


def parse_files(raw: DataFrame) -> DataFrame:
    """Parse each file's content once; ``doc`` is NULL when it is not one JSON document.

    Truncated text, trailing text, duplicate keys and ``NaN`` make a file
    unparsable, whatever its size. ``problem`` names why a file cannot be read as its source's snapshot
    shape: ``unparsable``, ``not_array`` (Adzuna) or ``no_resultats`` (France
    Travail); NULL when the file is fine. ``large`` and the columns named after it
    hold what is read from a file too long for one VARIANT: its records, and a
    France Travail envelope's facets, top-level keys and text on one line.
    """
    doc = whole_document(F.col("content"))
    content = F.col("content")
    parsed = raw.select(
        "path",
        "source",
        "snapshot_date",
        "landed_at",
        doc.alias("doc"),
        large_list().alias("large"),
        _of_large(F.from_json(content, "struct<filtresPossibles: array<variant>>")["filtresPossibles"]).alias("large_facets"),
        _of_large(F.json_object_keys(content)).alias("large_keys"),
        # JSON strings hold no bare line breaks, so these only stand between tokens.
        _of_large(F.translate(content, "\r\n", "  ")).alias("large_text"),
    )
    problem = (
        F.when(F.col("large").isNotNull(), F.lit(None))
        .when(F.col("doc").isNull(), F.lit("unparsable"))
        .when((F.col("source") == ADZUNA) & ~is_kind(F.col("doc"), "array"), F.lit("not_array"))
        .when(
            (F.col("source") == FRANCE_TRAVAIL)
            & ~(is_kind(F.col("doc"), "object") & is_kind(field(F.col("doc"), "resultats"), "array")),
            F.lit("no_resultats"),
        )
    )
    return parsed.withColumn("problem", problem)


def corrupt_files(raw: DataFrame) -> DataFrame:
    """One row per file that cannot be read as its source's snapshot: path, source, problem."""
    return parse_files(raw).where(F.col("problem").isNotNull()).select("path", "source", "problem")


def adzuna_items(doc: Column, large: Column | None = None) -> Column:
    """Records of an Adzuna document: its array, flattened one level when the
    first element is itself an array (a file saved as a list of pages). ``large``
    gives the array of a document too long for one VARIANT."""
    items = array_items(doc) if large is None else F.coalesce(array_items(doc), large)
    paged = is_kind(F.get(items, 0), "array")
    flat = F.flatten(F.transform(items, lambda x: F.coalesce(array_items(x), F.array(x))))
    return F.when(paged, flat).otherwise(items)


def ft_items(doc: Column) -> Column:
    """Records of a France Travail envelope: the elements of ``resultats``."""
    return F.when(is_kind(doc, "object"), array_items(field(doc, "resultats")))


def record_list() -> Column:
    """The records of a parsed file of either source; NULL without a record list."""
    return F.when(F.col("source") == ADZUNA, adzuna_items(F.col("doc"), F.col("large"))).when(
        F.col("source") == FRANCE_TRAVAIL, F.coalesce(ft_items(F.col("doc")), F.col("large"))
    )


def records(raw: DataFrame, source: str | None = None) -> DataFrame:
    """One row per record of the landed files of one source (or both).

    Columns: source, path, snapshot_date, landed_at, pos (0-based position in the
    file's record list), rec (the record as a VARIANT, any JSON kind).
    Unparsable files and files without a record list give no rows.
    """
    if source is not None and source not in SOURCES:
        raise ValueError(f"unknown source {source!r}; expected one of {SOURCES}")
    files = raw if source is None else raw.where(F.col("source") == source)
    parsed = parse_files(files)
    # Build the record list in a projection (code-generated) before the generator. The outer generator
    # with a test of pos keeps the optimizer from testing a second copy of the list in the scan.
    listed = parsed.select("source", "path", "snapshot_date", "landed_at", record_list().alias("items"))
    return listed.select(
        "source", "path", "snapshot_date", "landed_at", F.posexplode_outer("items").alias("pos", "rec")
    ).where(F.col("pos").isNotNull())


def object_records(raw: DataFrame, source: str | None = None) -> DataFrame:
    """Only the records that are JSON objects."""
    return records(raw, source).where(is_kind(F.col("rec"), "object"))


def record_listing(raw: DataFrame, source: str) -> DataFrame:
    """Every record of one source: path, snapshot_date, pos, kind, offer_id."""
    from offerlake.functions.json import id_text

    recs = records(raw, source)
    return recs.select(
        "path",
        "snapshot_date",
        F.col("pos").cast("int").alias("pos"),
        json_kind(F.col("rec")).alias("kind"),
        F.when(is_kind(F.col("rec"), "object"), id_text(field(F.col("rec"), "id"))).alias("offer_id"),
    )


def envelope_keys(raw: DataFrame) -> DataFrame:
    """Top-level keys of every parsable France Travail document that is an object."""
    parsed = parse_files(raw.where(F.col("source") == FRANCE_TRAVAIL))
    large = F.when(F.col("large").isNotNull(), F.col("large_keys"))
    keys = F.when(F.col("doc").isNull(), large).otherwise(F.map_keys(object_entries(F.col("doc"))))
    return parsed.select("path", F.explode(keys).alias("key"))


def facets(raw: DataFrame) -> DataFrame:
    """The provider's facet counts of every France Travail envelope.

    One row per element of each facet's ``agregation``: path, snapshot_date,
    filtre, valeur_possible, nb_resultats, as sent.
    """
    parsed = parse_files(raw.where(F.col("source") == FRANCE_TRAVAIL))
    large = F.when(F.col("large").isNotNull(), F.col("large_facets"))
    facet_list = F.when(F.col("doc").isNull(), large).when(
        is_kind(F.col("doc"), "object"), array_items(field(F.col("doc"), "filtresPossibles"))
    )
    per_facet = parsed.select("path", "snapshot_date", F.explode(facet_list).alias("facet"))
    per_value = per_facet.select(
        "path",
        "snapshot_date",
        F.try_variant_get("facet", "$.filtre", "string").alias("filtre"),
        F.explode(array_items(field(F.col("facet"), "agregation"))).alias("agg"),
    )
    return per_value.select(
        "path",
        "snapshot_date",
        "filtre",
        F.try_variant_get("agg", "$.valeurPossible", "string").alias("valeur_possible"),
        F.try_variant_get("agg", "$.nbResultats", "bigint").alias("nb_resultats"),
    )


def file_report(raw: DataFrame) -> DataFrame:
    """One row per file: path, source, snapshot_date, problem, and n_offers, its records that are JSON objects."""
    offers = F.filter(record_list(), is_object)
    return parse_files(raw).select(
        "path",
        "source",
        "snapshot_date",
        "problem",
        F.coalesce(F.when(F.col("problem").isNull(), F.size(offers)), F.lit(0)).cast("bigint").alias("n_offers"),
    )
