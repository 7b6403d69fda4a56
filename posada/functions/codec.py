"""JSON message encoding and decoding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
#: Only what the JSON standard allows.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_json(value: Column, schema: T.StructType) -> Column:
    """Parse UTF-8 JSON bytes or text into a struct with an extra ``_corrupt_record``.

    ``_corrupt_record`` holds the input when it is not a JSON object (a
    truncated message, an array, a bare value). Fields declared as text accept
    JSON numbers as their literal text.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    text = value.cast("string")
    return F.from_json(text, with_corrupt, {**STRICT, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def is_json_object(value: Column, decoded: Column) -> Column:
    """True when the bytes are valid UTF-8 and hold one JSON object and nothing else."""
    text = value.cast("string")
    return (value.isNotNull() & F.is_valid_utf8(text) & decoded.isNotNull()
            & decoded[CORRUPT].isNull() & nothing_behind(text))


def nothing_behind(text: Column) -> Column:
    """Whether a text that starts with a JSON object ends with it too; the parser itself stops at the object's end.

    The text becomes the first of two elements of an array. Anything behind the object
    breaks the array, adds an element or closes the array early. The second element is a
    hash of the text, which the text cannot hold itself.
    """
    seal = F.xxhash64(text).cast("string")
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_":"'), seal, F.lit('"}]')), "array<struct<_:string>>", STRICT)
    return F.coalesce((F.size(elements) == 2) & (F.get(elements, F.lit(1))["_"] == seal), F.lit(False))


def encode_json(*cols: Column | str) -> Column:
    """A JSON object of the given columns; nulls are written as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
