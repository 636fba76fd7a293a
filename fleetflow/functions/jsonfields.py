"""Reading typed position fields from one JSON object fragment.

One ``from_json`` call per fragment parses the object into variant-typed fields,
so each value keeps its JSON type (string, number, boolean, array, null). A
corrupt-record column flags fragments that are not exactly one RFC 8259 object.
Everything stays a JVM-side expression; there is no Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MALFORMED = "_malformed"

FRAGMENT_SCHEMA = (
    "timestamp variant, deviceid variant, latitude variant, longitude variant, "
    f"{MALFORMED} string"
)

#: Strict JSON: no single quotes, no NaN/Infinity literals; Jackson already
#: rejects comments, trailing commas, leading zeros and raw control characters.
#: A repeated key keeps its last value.
FRAGMENT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def parse_fragment(fragment: Column) -> Column:
    """Struct of four variant fields plus the malformed-record text (null when valid)."""
    return F.from_json(fragment, FRAGMENT_SCHEMA, FRAGMENT_OPTIONS)


#: A flat object that starts with the four fields in the order in which most devices send them, without escapes,
#: exponents or a field named twice. Its texts have no control characters, so one can part the values found.
_NUMBER = r"-?+(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,18}+)?+"
_OTHER = rf',"(?!(?:timestamp|deviceid|latitude|longitude)")[^"\\\x00-\x1F]{{0,99}}+":(?:"[^"\\\x00-\x1F]*+"|{_NUMBER})'
PLAIN_OBJECT = (r'^[ \t\r\n]*+\{"timestamp":"([ !#-\[\]-~]*+)","deviceid":(-?+(?:0|[1-9][0-9]{0,8}+)),'
                rf'"latitude":({_NUMBER}),"longitude":({_NUMBER})(?:{_OTHER}){{0,8}}+\}}\z')


def plain_values(fragment: Column) -> Column:
    """The texts of the four fields of an object in the plain form, found in one pass; null for any other fragment."""
    found = F.regexp_replace(fragment, PLAIN_OBJECT, "$1\x01$2\x01$3\x01$4")
    return F.when(~fragment.contains("\x01"), F.split(found, "\x01"))


def scalar_text(value: Column) -> Column:
    """Text of a JSON string (unescaped) or number; null for null, boolean or array."""
    kind = F.schema_of_variant(value)
    is_scalar = kind.isin("STRING", "BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    return F.when(is_scalar, F.variant_get(value, "$", "string"))


def literal_text(value: Column, fragment: Column, name: str) -> Column:
    """Like :func:`scalar_text`, but a number keeps the digits it has in the fragment (``1.50``, ``1e3``).

    A fragment ends at its first closing brace, so the last place where the key
    stands before a number holds the value that counts.
    """
    written = F.regexp_extract(fragment, rf'(?s)^.*(?<!\\)"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    is_number = F.schema_of_variant(value) != "STRING"
    text = scalar_text(value)
    return F.when(text.isNotNull() & is_number & (written != ""), written).otherwise(text)


def int32_value(text: Column) -> Column:
    """A decimal number truncated toward zero; null when non-numeric or beyond 32 bits."""
    whole = F.regexp_replace(text, r"(?<=[0-9])\.[0-9]*\s*$", "")
    return F.when(text.contains("e") | text.contains("E"), with_exponent(text)).otherwise(
        whole.try_cast("decimal(38,18)").try_cast("int"))


def int32_field(value: Column) -> Column:
    """:func:`int32_value` of a JSON value. Most ids are plain integers, which need no detour through their text."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int")).otherwise(
        int32_value(scalar_text(value)))


def with_exponent(text: Column) -> Column:
    """Like :func:`int32_value`, for a number with an exponent: the fraction is cut after the point has moved."""
    sign, whole, fraction, exponent = (
        F.regexp_extract(text, r"^\s*([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)\s*$", k) for k in range(1, 5))
    given = F.concat(whole, fraction)
    digits = F.ltrim(given, F.lit("0"))
    places = F.length(whole) + exponent.try_cast("decimal(38,0)") - F.length(given) + F.length(digits)
    return F.when(given != "", F.when((digits == "") | (places <= 0), F.lit(0)).when(
        places <= 10, F.concat(sign, F.rpad(digits, places.cast("int"), F.lit("0"))).try_cast("int")))


def double_value(text: Column) -> Column:
    """A number or a string holding a decimal number as a double; null otherwise."""
    decimal = text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
    return F.when(decimal, text.try_cast("double"))
