"""JSON helpers for text columns that hold arrays or objects.

Two parsers cooperate.  ``from_json`` with string leaves yields each leaf's
text the way a JSON reader prints it (``2.0`` stays ``2.0``), but it renders
nested objects as raw JSON.  The variant parser (``try_parse_json``) knows
each leaf's type but normalizes numbers.  So the variant decides *whether* a
leaf is a scalar and ``from_json`` supplies *its text*.  Both run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALAR_TYPES = r"^(STRING|BOOLEAN|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
STRING_OR_NUMBER = r"^(STRING|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def variant_type(v: Column) -> Column:
    """Type name of a variant value (``OBJECT<..>``, ``ARRAY<..>``, ``VOID``, ...)."""
    return F.schema_of_variant(v)


def is_scalar(v: Column, pattern: str = SCALAR_TYPES) -> Column:
    """True when a variant holds a string, number or boolean (not null)."""
    return F.coalesce(variant_type(v).rlike(pattern), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(variant_type(v).startswith("OBJECT"), F.lit(False))


def variant_array(v: Column) -> Column:
    """The elements of a variant array, or NULL when it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def all_objects(arr: Column) -> Column:
    """True when every element of a variant array is a JSON object."""
    return F.forall(arr, lambda e: is_object(e))


def first_scalar(json_text: Column | str) -> Column:
    """Text of element 0 of a JSON array when it is a scalar, else NULL.

    ``[101]`` gives ``101``, ``["a"]`` gives ``a``; ``[]``, ``[null]``,
    ``[{"a":1}]`` and invalid JSON give NULL.
    """
    c = _col(json_text)
    first = F.try_variant_get(F.try_parse_json(c), "$[0]", "variant")
    texts = F.from_json(c, "array<string>")
    return F.when(is_scalar(first), F.element_at(texts, 1))


def scalar_elements(json_text: Column | str, pattern: str = STRING_OR_NUMBER) -> Column:
    """Texts of the array elements that are JSON strings or numbers.

    Nulls, booleans, objects and nested arrays are dropped; a value that is
    not a JSON array gives NULL.
    """
    c = _col(json_text)
    kinds = F.transform(variant_array(F.try_parse_json(c)), lambda e: variant_type(e))
    texts = F.from_json(c, "array<string>")
    pairs = F.arrays_zip(kinds.alias("kind"), texts.alias("text"))
    kept = F.filter(pairs, lambda p: F.coalesce(p["kind"].rlike(pattern), F.lit(False)))
    return F.transform(kept, lambda p: p["text"])


def leaf_text(text: Column, var: Column, field: str) -> Column:
    """Text of ``field`` when the variant says it is a scalar, else NULL."""
    return F.when(is_scalar(F.try_variant_get(var, f"$['{field}']", "variant")), text[field])
