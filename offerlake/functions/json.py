"""Helpers over VARIANT values parsed from landed JSON.

A VARIANT keeps the three states the offer contracts need apart: a key that is
absent (``variant_get`` gives SQL NULL), a key whose value is JSON ``null``
(``is_variant_null``), and a value of some JSON kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("array", "boolean", "null", "number", "object", "string")


# Stands behind a text while it is parsed, and is only found if the text is one whole JSON value.
END_MARK = "end of the document"


def whole_document(content: Column) -> Column:
    """The text as a VARIANT, NULL unless it is exactly one JSON document.

    A parser alone stops behind the first value and accepts whatever follows.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), content, F.lit(f',"{END_MARK}"]')))
    ended = F.try_variant_get(pair, "$[1]", "string").eqNullSafe(F.lit(END_MARK))
    return F.when(ended & F.try_variant_get(pair, "$[2]", "variant").isNull(), F.try_variant_get(pair, "$[0]", "variant"))


def vpath(*parts: str | int) -> str:
    """Build a variant JSON path such as ``$.location.area`` or ``$[0]``."""
    out = "$"
    for p in parts:
        if isinstance(p, int):
            out += f"[{p}]"
        else:
            out += "['" + p.replace("'", "\\'") + "']"
    return out


def field(v: Column, *parts: str | int) -> Column:
    """The raw variant under a path; SQL NULL when the path is absent."""
    return F.try_variant_get(v, vpath(*parts), "variant")


def is_object(v: Column) -> Column:
    """True for a JSON object. Casting to an empty struct reads no field, so this is O(1)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _is_nonempty_array(v: Column) -> Column:
    return F.try_variant_get(v, "$[0]", "variant").isNotNull()


# Leading word of schema_of_variant for the scalar JSON kinds; other words are numbers.
_SCALAR_KINDS = {"ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def json_kind(v: Column) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean or null.

    SQL NULL (an absent value) stays NULL. Objects are recognised without
    walking their contents; ``schema_of_variant`` only runs on the rest.
    """
    kinds = F.create_map(*[F.lit(x) for kv in _SCALAR_KINDS.items() for x in kv])
    word = F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(is_object(v), F.lit("object"))
        .otherwise(F.coalesce(F.try_element_at(kinds, word), F.lit("number")))
    )


def is_kind(v: Column, kind: str) -> Column:
    """True when the variant is of the given JSON kind; false when absent."""
    if kind == "object":
        return F.coalesce(is_object(v), F.lit(False))
    if kind == "array":
        return F.coalesce(_is_nonempty_array(v) | F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))
    return F.coalesce(json_kind(v) == F.lit(kind), F.lit(False))


def as_text(v: Column) -> Column:
    """Text of a scalar: a JSON string as is, a number or boolean as its JSON text.

    Objects, arrays, JSON null and absent values give NULL.
    """
    k = json_kind(v)
    return F.when(k.isin("string", "number", "boolean"), F.try_variant_get(v, "$", "string"))


def as_string(v: Column) -> Column:
    """A JSON string only; any other kind gives NULL."""
    return F.when(is_kind(v, "string"), F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    """A JSON number as a double; any other kind gives NULL."""
    return F.when(is_kind(v, "number"), F.try_variant_get(v, "$", "double"))


def id_text(v: Column) -> Column:
    """An offer id as text: a JSON string as is, a number as its JSON text."""
    k = json_kind(v)
    return F.when(k.isin("string", "number"), F.try_variant_get(v, "$", "string"))


def object_entries(v: Column) -> Column:
    """The top-level entries of a JSON object as ``map<string, variant>``.

    NULL for anything that is not an object; explode it for one row per key.
    """
    return F.when(is_kind(v, "object"), F.try_variant_get(v, "$", "map<string,variant>"))


def array_items(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL otherwise."""
    return F.when(is_kind(v, "array"), F.try_variant_get(v, "$", "array<variant>"))
