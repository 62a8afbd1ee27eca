"""Validate records against a contract and project them to typed columns.

Validation runs on the VARIANT of each record, so an absent key (``missing``),
a JSON null (``null``), a wrong JSON kind or uncoercible value (``type``) and
bad text for a timestamp or URL (``format``) are told apart. Every failure is
reported with its dotted path from the record; positions inside arrays are
numbers (``langues.0.exigence``). A record that is not a JSON object fails as
``$``/``type``.

Everything is one projection per record (built-in expressions and
higher-order functions over arrays): validation never shuffles, and the
valid/rejected split is a filter on ``size(errors) = 0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlake.functions.json import array_items, as_string, field, id_text, is_object, json_kind, vpath
from offerlake.functions.labels import is_integer_text, is_numeric_text, parse_iso_utc, url_ok
from offerlake.functions.text import strip_ws
from offerlake.operators.contracts import OPTIONAL, PRESENT, REQUIRED, Arr, Contract, FieldType, Obj

ERROR_TYPE = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("error", T.StringType())])
)
def _empty():
    return F.array().cast(ERROR_TYPE)

# Text accepted for a boolean, in any case.
TRUE_WORDS = ("1", "t", "y", "true", "yes", "on")
FALSE_WORDS = ("0", "f", "n", "false", "no", "off")


def _text(v: Column, strip: bool, kind: Column | None = None) -> Column:
    s = as_string(v) if kind is None else F.when(kind == "string", F.try_variant_get(v, "$", "string"))
    return strip_ws(s) if strip else s


def _number(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def _timestamp_text_ok(text: Column) -> Column:
    return parse_iso_utc(text, require_zone=False, allow_date=True).isNotNull() | is_numeric_text(text)


def _kind_problem(v: Column, t: FieldType, strip: bool, kind: Column | None = None) -> Column:
    """Error code for a present, non-null value of the wrong kind or format; NULL when fine."""
    k = json_kind(v) if kind is None else kind
    bad = F.lit("type")
    ok = F.lit(None).cast("string")
    if isinstance(t, Obj):
        return F.when(is_object(v), ok).otherwise(bad)
    if isinstance(t, Arr):
        return F.when(k == "array", ok).otherwise(bad)
    text = _text(v, strip, k)
    if t == "string":
        return F.when(k == "string", ok).otherwise(bad)
    if t in ("double", "lax_double"):
        fine = (k == "number") | ((k == "string") & is_numeric_text(text))
        return F.when(fine | (k == "boolean") if t == "lax_double" else fine, ok).otherwise(bad)
    if t == "long":
        num = _number(v)
        whole = (k == "number") & (num == F.floor(num))
        return F.when(whole | (k == "boolean") | ((k == "string") & is_integer_text(text)), ok).otherwise(bad)
    if t == "boolean":
        num = _number(v)
        return F.when(
            (k == "boolean")
            | ((k == "number") & num.isin(0.0, 1.0))
            | ((k == "string") & F.lower(text).isin(*TRUE_WORDS, *FALSE_WORDS)),
            ok,
        ).otherwise(bad)
    if t == "timestamp":
        return (
            F.when(k == "number", ok)
            .when(k == "string", F.when(_timestamp_text_ok(text), ok).otherwise(F.lit("format")))
            .otherwise(bad)
        )
    if t == "url":
        return F.when(k == "string", F.when(url_ok(text), ok).otherwise(F.lit("format"))).otherwise(bad)
    raise ValueError(f"unknown field type {t!r}")


def _one(path: Column, code: Column) -> Column:
    return F.when(code.isNotNull(), F.array(F.struct(path.alias("field"), code.alias("error")))).otherwise(_empty())


def _join(path: Column, name: str) -> Column:
    return F.concat(path, F.lit("." + name))


def check_value(
    v: Column, path: Column, t: FieldType, presence: str, strip: bool, kind: Column | None = None
) -> Column:
    """All failures of one value and, when it is a present container, of its children.

    ``kind`` may pass a precomputed ``json_kind(v)``.
    """
    if presence == REQUIRED:
        on_absent, on_null = F.lit("missing"), F.lit("null")
    elif presence == PRESENT:
        on_absent, on_null = F.lit("missing"), F.lit(None).cast("string")
    else:
        on_absent, on_null = F.lit(None).cast("string"), F.lit(None).cast("string")
    head = (
        F.when(v.isNull(), on_absent)
        .when(F.is_variant_null(v), on_null)
        .otherwise(_kind_problem(v, t, strip, kind))
    )
    out = _one(path, head)
    if isinstance(t, Obj) and t.fields:
        kids = [check_value(field(v, f.name), _join(path, f.name), f.type, f.presence, strip) for f in t.fields]
        is_obj = is_object(v) if kind is None else (kind == "object")
        out = F.concat(out, F.when(is_obj, F.concat(*kids)).otherwise(_empty()))
    elif isinstance(t, Arr):
        per_element = F.transform(
            array_items(v),
            lambda x, i: check_value(x, F.concat(path, F.lit("."), i.cast("string")), t.element, REQUIRED, strip),
        )
        out = F.concat(out, F.coalesce(F.flatten(per_element), _empty()))
    return out


def record_errors(rec: Column, contract: Contract) -> Column:
    """``array<struct<field, error>>`` of every failure of a record; empty when valid."""
    checks = [check_value(field(rec, f.name), F.lit(f.name), f.type, f.presence, contract.strip) for f in contract.fields]
    return F.when(is_object(rec), F.concat(*checks)).otherwise(F.array(F.struct(F.lit("$").alias("field"), F.lit("type").alias("error"))))


def _slots(fields: tuple, prefix: tuple = ()):
    """Every field path outside arrays, parents before children."""
    for f in fields:
        path = prefix + (f.name,)
        yield path, f
        if isinstance(f.type, Obj):
            yield from _slots(f.type.fields, path)


def extract_slots(recs: DataFrame, contract: Contract) -> tuple[DataFrame, dict]:
    """Extract each field path outside arrays once (``_v<i>``) and its JSON kind once (``_k<i>``).

    Each step's outputs are used more than once by the next, so the optimizer
    keeps the steps apart and the generated code of each stays small.
    """
    slots = list(_slots(contract.fields))
    index = {path: i for i, (path, _) in enumerate(slots)}
    rec = F.col("rec")
    step1 = recs.select("*", *[F.try_variant_get(rec, vpath(*p), "variant").alias(f"_v{i}") for p, i in index.items()])
    step2 = step1.select("*", *[json_kind(F.col(f"_v{i}")).alias(f"_k{i}") for i in index.values()])
    return step2, index


def _slot_errors(fields: tuple, prefix: tuple, index: dict, strip: bool) -> list[Column]:
    out = []
    for f in fields:
        path = prefix + (f.name,)
        i = index[path]
        v, k = F.col(f"_v{i}"), F.col(f"_k{i}")
        if isinstance(f.type, Obj):
            head = check_value(v, F.lit(".".join(path)), Obj(()), f.presence, strip, kind=k)
            kids = _slot_errors(f.type.fields, path, index, strip)
            out.append(F.concat(head, F.when(k == "object", F.concat(*kids)).otherwise(_empty())))
        else:
            out.append(check_value(v, F.lit(".".join(path)), f.type, f.presence, strip, kind=k))
    return out


def with_errors(recs: DataFrame, contract: Contract) -> DataFrame:
    """Add the ``errors`` column to a records frame (column ``rec``)."""
    cols = recs.columns
    slotted, index = extract_slots(recs, contract)
    checks = _slot_errors(contract.fields, (), index, contract.strip)
    not_object = F.array(F.struct(F.lit("$").alias("field"), F.lit("type").alias("error")))
    errors = F.when(is_object(F.col("rec")), F.concat(*checks)).otherwise(not_object)
    return slotted.select(*cols, errors.alias("errors"))


def checked_typed(recs: DataFrame, contract: Contract, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, ``errors`` and the contract's fields typed, from one extraction."""
    slotted, index = extract_slots(recs, contract)
    checks = _slot_errors(contract.fields, (), index, contract.strip)
    not_object = F.array(F.struct(F.lit("$").alias("field"), F.lit("type").alias("error")))
    errors = F.when(is_object(F.col("rec")), F.concat(*checks)).otherwise(not_object)

    def typed(fields: tuple, prefix: tuple) -> list[Column]:
        cols = []
        for f in fields:
            path = prefix + (f.name,)
            i = index[path]
            v, k = F.col(f"_v{i}"), F.col(f"_k{i}")
            if isinstance(f.type, Obj):
                cols.append(F.when(k == "object", F.struct(*typed(f.type.fields, path))).alias(f.name))
            else:
                cols.append(typed_value(v, f.type, contract.strip, kind=k).alias(f.name))
        return cols

    return slotted.select(*keep, errors.alias("errors"), *typed(contract.fields, ()))


def valid_records(recs: DataFrame, contract: Contract) -> DataFrame:
    return with_errors(recs, contract).where(F.size("errors") == 0).drop("errors")


def rejects(recs: DataFrame, contract: Contract) -> DataFrame:
    """One row per failure of each rejected record: path, pos, offer_id, field, error.

    ``offer_id`` is the record's id when it is a JSON string. A valid record
    has an empty ``errors`` array and so yields no row; no separate filter is
    needed (a filter on the errors would be copied into the scan side and plan
    the whole check twice).
    """
    checked = with_errors(recs, contract)
    return checked.select(
        "path",
        F.col("pos").cast("int").alias("pos"),
        as_string(field(F.col("rec"), "id")).alias("offer_id"),
        F.inline("errors"),
    )


# ---------------------------------------------------------------- typed values


def typed_value(v: Column, t: FieldType, strip: bool, kind: Column | None = None) -> Column:
    """The value coerced as the contract would: ``"35000.5"`` to 35000.5, ``"on"`` to true."""
    k = json_kind(v) if kind is None else kind
    if isinstance(t, Obj):
        return F.when(
            is_object(v), F.struct(*[typed_value(field(v, f.name), f.type, strip).alias(f.name) for f in t.fields])
        )
    if isinstance(t, Arr):
        return F.transform(array_items(v), lambda x: typed_value(x, t.element, strip))
    text = _text(v, strip, k)
    if t in ("string", "url"):
        return text
    if t in ("double", "lax_double"):
        value = F.when(k == "number", _number(v)).when(k == "string", F.trim(text).try_cast("double"))
        flag = F.try_variant_get(v, "$", "boolean").cast("double")
        return value.when(k == "boolean", flag) if t == "lax_double" else value
    if t == "long":
        return (
            F.when(k == "number", F.try_variant_get(v, "$", "bigint"))
            .when(k == "boolean", F.try_variant_get(v, "$", "boolean").cast("bigint"))
            .when(k == "string", F.trim(text).try_cast("bigint"))
        )
    if t == "boolean":
        return (
            F.when(k == "boolean", F.try_variant_get(v, "$", "boolean"))
            .when(k == "number", _number(v) == 1.0)
            .when(k == "string", F.lower(text).isin(*TRUE_WORDS))
        )
    if t == "timestamp":
        return (
            F.when(k == "number", F.timestamp_seconds(_number(v)))
            .when(k == "string", F.coalesce(parse_iso_utc(text, False, True), F.timestamp_seconds(text.try_cast("double"))))
        )
    raise ValueError(f"unknown field type {t!r}")


def typed_columns(rec: Column, contract: Contract) -> list[Column]:
    """Declared fields in declared order, coerced; absent ones NULL, unknown keys dropped."""
    return [typed_value(field(rec, f.name), f.type, contract.strip).alias(f.name) for f in contract.fields]


def validation_counts(recs: DataFrame, contract: Contract, keys: tuple[str, ...]) -> DataFrame:
    """Records read and records valid per group of ``keys``."""
    checked = with_errors(recs, contract)
    return checked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(F.size("errors") == 0).alias("n_valid"),
    )


__all__ = [
    "ERROR_TYPE", "OPTIONAL", "check_value", "id_text", "record_errors", "rejects", "typed_columns",
    "typed_value", "valid_records", "validation_counts", "with_errors",
]
