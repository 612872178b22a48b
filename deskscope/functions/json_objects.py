"""Type-preserving parsing of JSON objects.

Spark's JSON functions return the same string for ``1`` and ``"1"``, accept invalid JSON, and reformat numbers.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_object(text: Column | str) -> Column:
    """Parse a JSON object into a map of its members, or return null unless the text is exactly one valid object.

    Each member is a struct: ``json`` is the compact key-value pair, with nested keys sorted by code point and non-ASCII
    characters unescaped, and ``string`` is the value if it is a string. Duplicate keys keep the last value.
    """

    def parse_members(text: str | None) -> list | None:
        try:
            parsed = json.loads(text or "")
            if not isinstance(parsed, dict):
                return None
            encoder = json.JSONEncoder(
                ensure_ascii=False,
                allow_nan=False,
                sort_keys=True,
                separators=(",", ":"),
            )
            return [
                (
                    key,
                    (
                        encoder.encode({key: value})[1:-1].encode(),
                        value if isinstance(value, str) else None,
                    ),
                )
                for key, value in parsed.items()
            ]
        except (ValueError, RecursionError):
            return None

    @F.arrow_udf("map<string, struct<json string, string string>>")
    def parse(texts: pa.Array) -> pa.Array:
        member_type = pa.struct([("json", pa.string()), ("string", pa.string())])
        return pa.array(
            list(map(parse_members, texts.to_pylist())),
            pa.map_(pa.string(), member_type),
        )

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF twice.
    return parse.asNondeterministic()(text)
