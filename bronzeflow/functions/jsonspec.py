"""Strict checks of JSON documents against a declared shape, on VARIANT values.

A document is parsed once with ``try_parse_json``.  The declared shape says
which keys each object must hold and which JSON type each value must have.
Because the VARIANT keeps the JSON type of every value, a missing key, an
explicit null and a value of the wrong type (``"4"`` or ``1.5`` where an
integer is due) stay distinguishable, which typed JSON parsing would erase.

Every check is a built-in expression (``variant_get``, ``schema_of_variant``,
higher-order ``transform``), evaluated per document inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Obj:
    """A JSON object that must hold every listed key."""

    fields: tuple[tuple[str, "Spec"], ...]


@dataclass(frozen=True)
class Arr:
    """A JSON array whose elements all have the given shape."""

    element: "Spec"


Spec = Union[str, Obj, Arr]

# JSON value kinds, as reported by schema_of_variant, accepted for each
# declared scalar type.  An integer literal is a valid double; a fraction or
# a string is not a valid bigint.
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_SCALAR_KINDS = {
    "bigint": _INTEGER_KINDS,
    "double": _INTEGER_KINDS + ["FLOAT", "DOUBLE", "DECIMAL"],
    "string": ["STRING"],
}

PROBLEM_TYPE = "array<struct<problem:string,field:string>>"


def _problem(problem: str, field: str | None) -> Column:
    return F.struct(F.lit(problem).alias("problem"), F.lit(field).cast("string").alias("field"))


def _none() -> Column:
    return F.array().cast(PROBLEM_TYPE)


def _one(problem: str, field: str | None) -> Column:
    return F.array(_problem(problem, field)).cast(PROBLEM_TYPE)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once for each row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def is_object(v: Column) -> Column:
    """True when the VARIANT holds a JSON object (cast to a struct succeeds)."""
    return F.try_variant_get(v, "$", "struct<`\u0001`:string>").isNotNull() & ~F.is_variant_null(v)


def elements(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``, NULL if not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def member(v: Column, key: str) -> Column:
    """The value under ``key`` as a VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def _scalar_ok(v: Column, kind: str) -> Column:
    # DECIMAL(3,1) counts as DECIMAL.
    return F.is_variant_null(v) | F.substring_index(F.schema_of_variant(v), "(", 1).isin(_SCALAR_KINDS[kind])


def value_problems(v: Column, spec: Spec, path: str) -> Column:
    """Problems of a value that is present (``v`` is not SQL NULL)."""
    if isinstance(spec, str):
        return F.when(_scalar_ok(v, spec), _none()).otherwise(_one("type", path))
    if isinstance(spec, Arr):
        return _once(elements(v), lambda items: (
            F.when(F.is_variant_null(v), _one("null", path))
            .when(items.isNull(), _one("type", path))
            .otherwise(F.flatten(F.transform(items, lambda e: value_problems(e, spec.element, path))))
        ))
    return (
        F.when(F.is_variant_null(v), _one("null", path))
        .when(~is_object(v), _one("type", path))
        .otherwise(object_problems(v, spec, path))
    )


def object_problems(o: Column, spec: Obj, path: str = "") -> Column:
    """Problems of an object known to be a JSON object."""
    parts = []
    for key, sub in spec.fields:
        field = f"{path}.{key}" if path else key
        parts.append(_once(member(o, key), lambda v: F.when(v.isNull(), _one("missing", field)).otherwise(value_problems(v, sub, field))))
    return F.concat(*parts) if parts else _none()


def parse_document(text: Column) -> Column:
    """Parse text as one JSON value; NULL when it is not strict JSON.

    Single quotes, truncation and an empty text give NULL.  The parser stops
    after the first value, so the text is parsed inside a list and inside an
    object: text after the value breaks at least one of them.
    """
    held = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1  # only counts, and builds no values
    return _once(held, lambda h: F.when(h.isNotNull() & single, F.try_variant_get(h, "$.d", "variant")))


def _parts_type(spec: Spec) -> str:
    """The declared shape as a Spark type whose scalars are still VARIANT values."""
    if isinstance(spec, str):
        return "variant"
    if isinstance(spec, Arr):
        return f"array<{_parts_type(spec.element)}>"
    return "struct<" + ",".join(f"`{k}`:{_parts_type(s)}" for k, s in spec.fields) + ">"


def _parts_ok(parts: Column, spec: Spec) -> Column:
    # A missing key, and a null or a scalar in place of an array or object, are SQL NULL here.
    if isinstance(spec, str):
        return parts.isNotNull() & _scalar_ok(parts, spec)
    if isinstance(spec, Arr):
        return parts.isNotNull() & F.forall(parts, lambda e: _parts_ok(e, spec.element))
    return reduce(and_, [_parts_ok(parts[k], s) for k, s in spec.fields], parts.isNotNull())


def document_problems(doc: Column, spec: Obj) -> Column:
    """All distinct problems of a parsed document; ``json`` alone if not an object.

    A document is first taken apart as a whole, which is cheap and shows
    whether it is valid. Only one that is not is looked at key by key.
    """
    return _once(F.try_variant_get(doc, "$", _parts_type(spec)), lambda parts: (
        F.when(parts.isNull(), _one("json", None))
        .when(_parts_ok(parts, spec), _none())
        .otherwise(F.array_distinct(object_problems(doc, spec)))
    ))


def ddl_of(spec: Spec) -> str:
    """The Spark type a valid value of the shape casts to."""
    if isinstance(spec, str):
        return spec
    if isinstance(spec, Arr):
        return f"array<{ddl_of(spec.element)}>"
    return "struct<" + ",".join(f"`{k}`:{ddl_of(s)}" for k, s in spec.fields) + ">"


def typed(v: Column, spec: Spec, path: str = "$") -> Column:
    """Cast a valid VARIANT (or the value at ``path``) to its declared type."""
    return F.try_variant_get(v, path, ddl_of(spec))
