"""Parsing and validation of JSON whose field names vary between records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelworks.functions.expressions import Expr, as_column, case_when

# Unlike a struct, a map distinguishes a missing key from a null value.
RECORD_SCHEMA = "map<string, string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json_object(body: Expr) -> Column:
    """Check whether the entire body is a single valid JSON object.

    Spark's parser stops after the first value and returns partial results for truncated input. The body
    is therefore wrapped in an array, followed by a sentinel that is only reached if parsing succeeds. The
    sentinel is the body's own hash, which the body cannot contain, so it cannot forge the end of the array.
    """
    body = as_column(body)
    digest = F.sha2(body, 256)
    wrapped = F.concat(F.lit("["), body, F.lit(', {"_seal": "'), digest, F.lit('"}]'))
    parsed = F.array(
        F.from_json(wrapped, "array<struct<_seal: string>>", _STRICT_JSON_OPTIONS)
    )
    is_valid = F.exists(
        parsed,
        lambda values: (F.size(values) == 2)
        & values[0].isNotNull()
        & (values[1]["_seal"] == digest),
    )
    return F.ifnull(is_valid, F.lit(False))


def _parse_strict(body: Column, schema: str) -> Column:
    """Validate and parse the body as a struct in one pass; null if it is malformed or does not match ``schema``.

    Spark only reports corrupt records for a top-level object, so the array is wrapped in one. A body could
    repeat the wrapper's key to inject its own array, so a sentinel is placed before the body as well.
    """
    wrapper_schema = (
        f"struct<listed: array<struct<_seal: string, {schema}>>, flaw: string>"
    )

    def parse_with_sentinels(digest: Column) -> Column:
        sentinel = F.concat(F.lit('{"_seal": "'), digest, F.lit('"}'))
        wrapped = F.concat(
            F.lit('{"listed": ['),
            sentinel,
            F.lit(","),
            body,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )

        def extract_payload(parsed: Column) -> Column:
            before, value, after = (
                F.get(parsed["listed"], index) for index in range(3)
            )
            is_intact = (
                (F.size(parsed["listed"]) == 3)
                & (before["_seal"] == digest)
                & (after["_seal"] == digest)
            )
            return F.when(
                parsed["flaw"].isNull() & is_intact, value.dropFields("_seal")
            )

        options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "flaw"}
        return F.transform(
            F.array(F.from_json(wrapped, wrapper_schema, options)), extract_payload
        )[0]

    return F.transform(F.array(F.sha2(body, 256)), parse_with_sentinels)[0]


def parse_json_object(body: Expr, schema: str) -> Column:
    """Parse the body as a struct of ``schema``, returning null unless it is a single valid JSON object.

    Only bodies that fail strict parsing are parsed again, to distinguish malformed JSON from type mismatches.
    """
    body = as_column(body)
    fallback = F.when(
        is_valid_json_object(body),
        F.from_json(body, f"struct<{schema}>", _STRICT_JSON_OPTIONS),
    )
    return F.coalesce(_parse_strict(body, schema), fallback)


def get_json_field(text: Expr, name: str, data_type: str = "string") -> Column:
    """Extract a field from a JSON object; null for other input. Nested values read as ``string`` stay JSON text."""
    return F.from_json(as_column(text), f"struct<{name}: {data_type}>")[name]


def get_json_array_elements(text: Expr, name: str) -> Column:
    """Extract the elements of a JSON array field as strings, so an invalid element does not affect the others."""
    return get_json_field(text, name, "array<string>")


def parse_record(text: Expr) -> Column:
    """Parse a JSON object using ``RECORD_SCHEMA``, keeping nested values as JSON text; null for other input."""
    return F.from_json(as_column(text), RECORD_SCHEMA)


def resolve_json_field(
    record: Expr, nested: Expr, parent_key: str, name: str
) -> Column:
    """Look up a field under any of its supported keys; ``nested`` is the record under ``parent_key``.

    For ``campaign`` and ``spend``, the lookup order is: the key ``campaign.spend``, ``spend``
    nested in ``campaign``, ``spend``, and ``campaign_spend``. The first key that exists is used,
    even if its value is null.
    """
    record = as_column(record)
    nested = as_column(nested)
    candidates = [
        (record, f"{parent_key}.{name}"),
        (nested, name),
        (record, name),
        (record, f"{parent_key}_{name}"),
    ]
    return case_when(
        (F.map_contains_key(map_col, key), map_col[key]) for map_col, key in candidates
    )
