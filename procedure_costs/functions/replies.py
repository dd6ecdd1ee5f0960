"""Repair and strict parsing of JSON replies from a language service."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from procedure_costs.functions.evaluation import let
from procedure_costs.functions.text import strip_white_space

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_STRING_OR_NUMERAL = rf"{_JSON_STRING}|[-0-9][-+.0-9eE]*+"
_INDEX_PATTERN = r'"?([0-9]++)"?'
_HAS_NUMERAL = rf'\A(?:[^"0-9]++|{_JSON_STRING})*+[0-9]'

# Spark's JSON parser rejects keys longer than this many bytes, and the limit is not configurable.
_MAX_KEY_LENGTH = 50_000


def repair_reply(reply: Column | str) -> Column:
    """Fix the service's two known formatting errors: Markdown code fences, and outer square brackets instead of braces."""
    unfenced = strip_white_space(
        F.regexp_replace(strip_white_space(reply), r"\A```json|```\z", "")
    )
    return F.regexp_replace(F.regexp_replace(unfenced, r"\A\[", "{"), r"\]\z", "}")


def object_entries(text: Column) -> Column:
    """Parse `text` into (key, value) entries, or return null unless it is exactly one strict JSON object.

    Entry order and duplicate keys are preserved, and non-string values are returned as compact JSON.
    Keys, strings and numbers may have any length, and numbers keep their original digits.
    """
    needs_placeholders = (F.octet_length(text) > _MAX_KEY_LENGTH) | text.rlike(
        _HAS_NUMERAL
    )
    return F.when(needs_placeholders, _parse_entries_with_placeholders(text)).otherwise(
        _parse_entries_with_spark(text)
    )


def values_are_strings(text: Column) -> Column:
    """Return whether each value in `object_entries(text)` is a JSON string, as a boolean array."""
    masked_json = F.regexp_replace(
        F.regexp_replace(text, _JSON_STRING, '""'), "[0-9]++", "0"
    )
    return F.transform(
        _parse_entries_with_spark(masked_json),
        lambda entry: entry["value"].eqNullSafe(""),
    )


def _parse_entries_with_spark(text: Column) -> Column:
    """Parse object entries with Spark's parser, which rounds numbers and limits number and key lengths.

    `from_json` ignores trailing content after the first value. To detect it, the text is
    wrapped in an array ending in a sentinel object, which parses as the second and last
    element only if there is no trailing content. The sentinel's key is the text's digest,
    which the text itself cannot contain.
    """
    sentinel_key = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"'), sentinel_key, F.lit('":null}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def extract_entries(objects: Column) -> Column:
        is_single_object = (F.size(objects) == 2) & F.map_contains_key(
            F.get(objects, 1), sentinel_key
        )
        return F.when(is_single_object, F.map_entries(F.get(objects, 0)))

    return let(parsed, extract_entries)


def _parse_entries_with_placeholders(text: Column) -> Column:
    """Parse object entries with strings and numbers replaced by index placeholders, then restore the originals."""

    def replace_matches(source: Column, pattern: str, replacements: Column) -> Column:
        return F.concat_ws(
            "",
            F.zip_with(
                F.split(source, pattern, -1),
                replacements,
                lambda a, b: F.concat_ws("", a, b),
            ),
        )

    def decode_string(literal: Column) -> Column:
        return F.from_json(
            F.concat(F.lit("["), literal, F.lit("]")),
            "array<string>",
            _STRICT_JSON_OPTIONS,
        )[0]

    def to_placeholder(scalar: Column, index: Column) -> Column:
        return (
            F.when(
                scalar.startswith('"') & decode_string(scalar).isNotNull(),
                F.format_string('"%d"', index),
            )
            .when(scalar.rlike(_JSON_NUMBER), index.cast("string"))
            .otherwise("invalid")
        )

    def parse_entries(scalars: Column) -> Column:
        def restore_scalars(template: Column) -> Column:
            indexes = F.regexp_extract_all(template, F.lit(_INDEX_PATTERN), 1)
            restored = replace_matches(
                template,
                _INDEX_PATTERN,
                F.transform(indexes, lambda index: scalars[index.cast("int")]),
            )
            value = let(
                restored,
                lambda json: F.when(
                    json.startswith('"'), decode_string(json)
                ).otherwise(json),
            )
            return F.when(template.isNotNull(), value)

        entries = _parse_entries_with_spark(
            replace_matches(
                text, _STRING_OR_NUMERAL, F.transform(scalars, to_placeholder)
            )
        )
        pairs = F.transform(
            entries,
            lambda entry: F.transform(
                F.array(entry["key"], entry["value"]), restore_scalars
            ),
        )
        return F.transform(
            pairs, lambda pair: F.struct(pair[0].alias("key"), pair[1].alias("value"))
        )

    return let(F.regexp_extract_all(text, F.lit(_STRING_OR_NUMERAL), 0), parse_entries)
