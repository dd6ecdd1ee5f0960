"""Strict parsing and validation of CSV lines and field values.

Spark's CSV reader applies one schema to all files and silently repairs malformed quoting.
Claim files differ in schema and their invalid lines must be quarantined with a reason, so
they are read as text and split here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from procedure_costs.functions.evaluation import let

# Field values that represent null in CSV files and spreadsheets.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|(?!")[^,]*+)'

_NUMBER_PATTERNS = {
    "bigint": r"\A *+[+-]?+[0-9]++ *+\z",
    "double": r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    matched_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    validated_fields = let(
        matched_fields, lambda fields: F.when(F.array_join(fields, ",") == line, fields)
    )
    return F.when(line.contains('"'), validated_fields).otherwise(
        F.split(line, ",", -1)
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_fields` field and unescape its doubled quotes."""
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(value: Column) -> Column:
    """Replace any value in `NULL_MARKERS` with null."""
    return F.when(~value.isin(*NULL_MARKERS), value)


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a plain decimal number as `bigint` or `double`, returning null if it is invalid.

    A bare cast would also accept forms such as `Infinity`, `1d` and hexadecimal floats.
    """
    return F.when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
