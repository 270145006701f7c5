"""JSON checks and decoding as built-in column expressions.

A text is valid JSON when the whole of it is one JSON value, with optional
surrounding white space.  Spark's variant parser on its own accepts trailing
text (``{"a":1} x``) and several values in a row (``{}{}``); wrapping the text
in an array and in an object closes both gaps, because no trailing text is
legal in both wrappers.  ``NaN`` and ``Infinity`` are refused: they are not
JSON.  Duplicate keys are legal and the last value wins; this needs
``spark.sql.variant.allowDuplicateKeys`` (see ``datacollab.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_WS = "^[ \\t\\r\\n]*"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_json(c) -> Column:
    """True when the text is exactly one JSON value; false for NULL."""
    c = _col(c)
    as_array = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}")))
    return F.coalesce(as_array.isNotNull() & as_field.isNotNull(), F.lit(False))


def is_json_object(c) -> Column:
    """True when the text is valid JSON whose value is an object."""
    c = _col(c)
    return is_valid_json(c) & c.rlike(_LEADING_WS + "\\{")


def is_json_string(c) -> Column:
    """True when the text is valid JSON whose value is a string."""
    c = _col(c)
    return is_valid_json(c) & c.rlike(_LEADING_WS + '"')


def decode_json_string(c) -> Column:
    """The text of a JSON string value (``'""'`` gives ``''``); NULL otherwise."""
    c = _col(c)
    wrapped = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "v string")
    return F.when(is_json_string(c), wrapped.getField("v"))


def encode_json_string(c) -> Column:
    """Encode text as a JSON string value, e.g. ``ok`` as ``"ok"``."""
    return F.to_json(_col(c).cast("variant"))


def object_fields(c, schema) -> Column:
    """Parse a JSON object's fields into a struct of strings.

    Fields that are absent or JSON null are NULL; nested values (objects,
    arrays, numbers) come back as their JSON text.  Texts that are not valid
    JSON objects give NULL.
    """
    c = _col(c)
    return F.when(is_json_object(c), F.from_json(c, schema))


def object_as_map(c) -> Column:
    """A JSON object as ``map<string,string>``: keys keep case and white space,
    a repeated key keeps its last value, JSON null gives NULL, and other
    non-string values give their JSON text.  NULL for texts that are not
    valid JSON objects."""
    c = _col(c)
    return F.when(
        is_json_object(c),
        F.try_variant_get(F.try_parse_json(c), "$", "map<string,string>"),
    )


def object_string_field(c, key: str) -> Column:
    """The string value of a top-level key of a JSON object, else NULL.

    Non-string values (numbers, objects, JSON null) give NULL, as do texts that
    are not valid JSON objects; a repeated key keeps its last value.
    """
    c = _col(c)
    fields = F.try_variant_get(F.try_parse_json(c), "$", "map<string,variant>")
    value = F.try_element_at(fields, F.lit(key))
    return F.when(
        is_json_object(c) & (F.schema_of_variant(value) == F.lit("STRING")),
        value.cast("string"),
    )
