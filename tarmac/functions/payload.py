"""Message payloads: bytes to text, text to typed fields, fields to JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def decode_payload(value: Column) -> Column:
    """The payload as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_json_object(text: Column, schema: T.StructType) -> Column:
    """Parse one JSON object against ``schema``; NULL when the text is anything else.

    Unknown fields are ignored, a field whose value does not convert to its
    type is NULL and the others are kept. Text stays byte for byte.

    Spark's parser stops after the first value, so the text is put inside an
    outer object whose last field is read only if the text is one whole value.
    """
    outer = T.StructType([T.StructField("object", schema), T.StructField("whole", T.BooleanType())])
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit('{"object":'), text, F.lit(',"whole":true}')), outer, strict)
    # the lambda's variable stands for the parsed value, so that the text is parsed once
    return F.transform(F.array(parsed), lambda p: F.when(p["whole"], p["object"]))[0]


def object_keys(text: Column) -> Column:
    """Keys of the outermost JSON object; NULL when the text is no object."""
    return F.json_object_keys(text)


def to_payload(columns: list[str]) -> Column:
    """One JSON object per row, NULLs written as null, times to the microsecond."""
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
