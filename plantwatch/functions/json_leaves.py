"""Strict extraction of the eight reading leaves from a JSON payload.

Parsing goes through Spark's variant type: ``try_parse_json`` refuses single
quotes, trailing commas, duplicate keys in one object, bare NaN and raw control
characters, and gives null instead of failing the task. It tolerates text after
the first complete value, so the payload is parsed as the first element of an
array that the payload's own hash closes. No text can hold its own hash, so
anything after the object is found out.
"""

from pyspark.sql import Column, functions as F

from plantwatch.schemas import READING_FIELDS

# Variant path of each reading leaf, in the order the leaves are checked.
LEAF_PATHS = {
    "status": "$.status",
    "end_date": "$['end']['$date']",
    "gpk": "$.globals[0]",
    "rms": "$.globals[1]",
    "point_id": "$.pom['$oid']",
    "temperature": "$['values'].exttemp",
    "task_id": "$.taskid['$oid']",
    "factor": "$.factor",
}

assert list(LEAF_PATHS) == READING_FIELDS

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_closed(text: Column) -> Column:
    """Variant of the payload and its hash in one array, or null when that is not strict JSON."""
    return F.when(text.rlike(r"^[ \t\r\n]*\{"), F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.sha2(text, 256), F.lit('"]'))))


def single_object(closed: Column, text: Column) -> Column:
    """The payload's object, or null when the payload held anything else beside it."""
    alone = F.try_variant_get(closed, "$[1]", "string") == F.sha2(text, 256)
    return F.when(alone, F.variant_get(closed, "$[0]", "variant"))


def leaf(doc: Column, field: str) -> Column:
    """The leaf as a variant; SQL null when it is absent or its parent is not a container."""
    return F.variant_get(doc, LEAF_PATHS[field], "variant")


def leaf_kind(node: Column) -> Column:
    """``absent``, ``string``, ``number`` or ``other`` (null, boolean, object, array)."""
    schema = F.schema_of_variant(node)
    return (F.when(node.isNull(), F.lit("absent"))
            .when(schema == F.lit("STRING"), F.lit("string"))
            .when(schema.rlike(_NUMERIC_TYPES), F.lit("number"))
            .otherwise(F.lit("other")))


def leaf_text(node: Column) -> Column:
    """String content of a leaf with escapes resolved; null unless the leaf is a string."""
    return F.try_variant_get(node, "$", "string")
