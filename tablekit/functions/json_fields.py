"""Strictly typed JSON field extraction.

``from_json`` quietly turns a JSON number into text when the schema asks for a
string and accepts trailing text after an object. Records from landed files and
event feeds need a stricter reading: a field counts only when its JSON type is
the declared one. The text is parsed once into a VARIANT (a compact binary JSON
form) and every field is checked and extracted from it on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space a JSON text may carry around its value.
JSON_WHITESPACE = " \t\n\r"

# JSON kinds (as named by schema_of_variant) accepted for integer and number fields.
_INTEGER = ["BIGINT"]
_NUMBER = r"^(BIGINT|DOUBLE|DECIMAL)"


def json_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is one complete JSON object, else NULL."""
    # The parser stops after the first value, so the text is read as the first element of
    # an array whose second is a marker: anything after the object displaces it.
    ws = F.lit(JSON_WHITESPACE)
    braced = F.ltrim(text, ws).startswith("{") & F.rtrim(text, ws).endswith("}")
    marker = F.hex(F.xxhash64(text))  # which the text cannot hold by chance
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), marker, F.lit('"]')))
    alone = F.transform(F.array(framed), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == marker, F.try_variant_get(v, "$[0]", "variant")))
    return F.when(braced, F.get(alone, 0))


def _path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def _node(obj: Column, name: str) -> Column:
    """The field's own VARIANT (looked up once; its kind and value are read from it)."""
    return F.try_variant_get(obj, _path(name), "variant")


def json_type_ok(obj: Column, name: str, spark_type: str) -> Column:
    """True when field ``name`` is absent, JSON null, or of the JSON type matching ``spark_type``.

    ``string`` needs a JSON string, ``bigint``/``int`` a JSON integer in range,
    ``double`` any JSON number, ``boolean`` true/false.
    """
    node = _node(obj, name)
    kind = F.schema_of_variant(node)
    missing = kind.isNull() | (kind == "VOID")
    return missing | _matches(node, kind, spark_type)


def _matches(node: Column, kind: Column, spark_type: str) -> Column:
    if spark_type == "string":
        return kind == "STRING"
    if spark_type in ("bigint", "long"):
        return kind.isin(*_INTEGER)
    if spark_type in ("int", "integer"):
        value = F.try_variant_get(node, "$", "bigint")
        return kind.isin(*_INTEGER) & value.between(-(2 ** 31), 2 ** 31 - 1)
    if spark_type == "double":
        return kind.rlike(_NUMBER)
    if spark_type == "boolean":
        return kind == "BOOLEAN"
    raise ValueError(f"unsupported JSON field type {spark_type}")


def json_field(obj: Column, name: str, spark_type: str) -> Column:
    """Field ``name`` of a JSON object VARIANT as ``spark_type``; NULL when absent or of another JSON type."""
    node = _node(obj, name)
    kind = F.schema_of_variant(node)
    return F.when(_matches(node, kind, spark_type), F.try_variant_get(node, "$", spark_type))
