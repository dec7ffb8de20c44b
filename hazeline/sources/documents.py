"""Parse the JSON bodies of fetched files, distinguishing malformed files from files with some invalid values.

``from_json`` alone is too permissive for that: it ignores text after the first document, and it
normalizes numbers that are read as strings (1.50 becomes 1.5).
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.functions.values import column, let, reused

# A feature schema for callers that only count features; the parser skips fields that are not in the schema.
MINIMAL_FEATURE_SCHEMA = "struct<id: string>"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_unreadable",
}
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,\]}])"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_DOUBLE_LINE_PATTERN = r"\n-?+\d++\.\d++(?:E-?\d++)?+(?![^\n])"


def _parse_first_object(text: Column, fields: str) -> Column:
    """Parse the JSON object at the start of ``text``; return null unless it is complete and matches ``fields``."""
    parsed = F.from_json(text, f"struct<{fields}, _unreadable: string>", _JSON_OPTIONS)
    return let(
        parsed, lambda document: F.when(document["_unreadable"].isNull(), document)
    )


def _parse_object_strict(text: Column, fields: str) -> Column:
    """Like :func:`_parse_first_object`, but also return null if anything other than whitespace follows.

    The text is wrapped in an array, followed by a sentinel derived from its hash. The parser finds the
    sentinel as the second element only if the text is exactly one JSON value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )
    items = _parse_first_object(
        wrapped, f"items: array<struct<{fields}, _seal: string>>"
    )["items"]
    return let(
        items,
        lambda parsed: F.when(F.get(parsed, 1)["_seal"] == sentinel, F.get(parsed, 0)),
    )


@reused
def is_one_object(body: Column | str) -> Column:
    """Return true if ``body`` is exactly one JSON object."""
    return _parse_object_strict(column(body), "type: string").isNotNull()


def _quote_numbers(body: Column, keys: Sequence[str]) -> Column:
    """Quote the numeric values of ``keys``, keeping a numeric copy of each under ``#key``."""
    return F.regexp_replace(
        body,
        rf'"(?<!\\")({"|".join(keys)})"\s*+:\s*+({_NUMBER_PATTERN})',
        '"$1":"$2","#$1":$2',
    )


def get_double_property(properties: Column, key: str) -> Column:
    """Return a ``text_keys`` property as a double if it was a JSON number like 5.0, or null if it was a string."""
    return properties[f"#{key}"].try_cast("double")


@reused
def features(
    body: Column | str,
    feature_schema: str,
    text_keys: Sequence[str] = (),
    *,
    ignore_trailing_text: bool = False,
    optional: bool = False,
) -> Column:
    """Parse the features of a GeoJSON FeatureCollection; return null if the body is malformed.

    Most files are parsed once. A file is reparsed feature by feature if a feature doesn't match the
    schema, so that only the invalid values become null, or if a string may be a normalized number.

    Args:
        body: The JSON document.
        feature_schema: The struct type of one feature.
        text_keys: Properties whose numeric values must keep their original formatting.
        ignore_trailing_text: Allow trailing text left after the document by an earlier write.
        optional: Treat a document with no ``features`` member as an empty collection.
    """
    body = column(body)
    parse = _parse_first_object if ignore_trailing_text else _parse_object_strict

    def parse_each_feature(text: Column) -> Column:
        raw_features = parse(text, "features: array<string>")["features"]
        return F.transform(
            raw_features,
            lambda feature: F.from_json(feature, feature_schema, _JSON_OPTIONS),
        )

    def may_have_normalized_number(feature: Column) -> Column:
        properties = feature["properties"]
        return F.concat_ws(
            "\n", F.lit(""), *[properties[key] for key in text_keys]
        ).rlike(_DOUBLE_LINE_PATTERN)

    single_pass_result = parse(body, f"features: array<{feature_schema}>")["features"]
    if text_keys:
        attempts = [
            let(
                single_pass_result,
                lambda parsed: F.when(
                    ~F.exists(parsed, may_have_normalized_number), parsed
                ),
            ),
            let(_quote_numbers(body, text_keys), parse_each_feature),
        ]
    else:
        attempts = [single_pass_result, parse_each_feature(body)]
    if optional:
        features_missing = is_one_object(body) & ~F.array_contains(
            F.json_object_keys(body), "features"
        )
        attempts.append(F.when(features_missing, F.array()))
    return F.coalesce(*attempts)


@reused
def has_property(all_features: Column | str, key: str) -> Column:
    """Return true if any feature in a file has the property ``key``, even with a null value."""
    return F.exists(
        all_features, lambda feature: F.map_contains_key(feature["properties"], key)
    ).eqNullSafe(True)


@reused
def array_elements(body: Column | str) -> Column:
    """Parse a JSON array into strings, preserving number formatting; return null unless the body is exactly one array."""
    quoted = F.regexp_replace(
        body, rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})', '$1"$2"'
    )
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit('{"items":['), quoted, F.lit(",["), sentinel, F.lit("]]}"))
    items = _parse_first_object(wrapped, "items: array<array<string>>")["items"]
    return let(
        items,
        lambda parsed: F.when(F.get(parsed, 1) == F.array(sentinel), F.get(parsed, 0)),
    )


@reused
def verdict(body: Column | str, elements: Column | str) -> Column:
    """Classify a file as 'missing', 'broken', 'empty' or 'ok', given its body and the array parsed from it."""
    return (
        F.when(F.isnull(body), "missing")
        .when(F.isnull(elements), "broken")
        .when(F.size(elements) == 0, "empty")
        .otherwise("ok")
    )
