"""Column expressions for attribute sets stored as VARIANT or JSON strings.

Anything that is not a JSON object is treated as an empty set. Keys are case-sensitive, and dots
are literal characters rather than path separators.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import as_column, map_from_dict

# By default, Spark's JSON reader is more lenient than the JSON standard.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Match a compact JSON object of strings and small integers, the format exporters use for labels.
_JSON_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+(?:\\["\\/bfnrt][^"\\\x00-\x1f]*+)*+"'
_JSON_MEMBER_PATTERN = rf'"[\w.]++":(?:{_JSON_STRING_PATTERN}|0|[1-9]\d{{0,8}}+)'
_SIMPLE_OBJECT_PATTERN = (
    rf"\A\{{{_JSON_MEMBER_PATTERN}(?:,{_JSON_MEMBER_PATTERN})*+\}}\z"
)
_MAX_SIMPLE_OBJECT_BYTES = 2**15


def null_if_trailing_content(json_str: Column | str) -> Column:
    """Return the JSON string, or null if there is trailing content after its first value.

    Spark's readers ignore trailing content. To detect it, the string is wrapped in an array with
    its own hash as a sentinel, which must parse as the second element. Flat objects, whose only
    closing brace is the last character, skip this check.
    """
    json_str = as_column(json_str)
    bytes_before_brace = F.octet_length(F.substring_index(json_str, "}", 1))
    is_flat = json_str.startswith("{") & (
        bytes_before_brace == F.octet_length(json_str) - 1
    )
    sentinel = F.xxhash64(json_str)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_str, F.lit(","), sentinel, F.lit("]"))
    )
    return F.when(
        is_flat | (F.try_variant_get(wrapped, "$[1]", "bigint") == sentinel), json_str
    )


def as_variant(attributes: Column | str) -> Column:
    """Convert an attribute set to VARIANT, returning null for invalid JSON."""
    attributes = as_column(attributes)
    parsed = F.try_parse_json(null_if_trailing_content(attributes.cast("string")))
    return F.when(_is_string_type(attributes), parsed).otherwise(
        attributes.cast("variant")
    )


def get_attribute(attributes: Column | str, key: str) -> Column:
    """Extract an attribute as a string, so 3 and "3" are equal; null if missing or JSON null."""
    return F.try_variant_get(as_variant(attributes), f'$["{key}"]', "string")


def has_keys_fast_path(json_str: Column, keys: Collection[str]) -> Column:
    """Check, without parsing, whether a JSON string has a value for each of `keys`.

    False is inconclusive: the keys may be present but formatted differently.
    """
    condition = F.octet_length(json_str) <= _MAX_SIMPLE_OBJECT_BYTES
    for key in keys:
        condition &= json_str.contains(f',"{key}":') | json_str.startswith(
            f'{{"{key}":'
        )
    return F.coalesce(condition & json_str.rlike(_SIMPLE_OBJECT_PATTERN), F.lit(False))


def attribute_map(attributes: Column | str) -> Column:
    """Convert an attribute set to a map of string keys to VARIANT values. Never returns null."""
    entries = as_variant(attributes).try_cast("map<string,variant>")
    return F.coalesce(entries, F.expr("cast(map() AS map<string,variant>)"))


def canonical_json(attributes: Column | str) -> Column:
    """Serialize an attribute set in canonical form: compact JSON with sorted keys."""
    json_str = F.coalesce(F.to_json(as_variant(attributes)), F.lit("null"))
    return F.regexp_replace(json_str, r"(?s)^[^{].*", "{}")


def attributes_digest(*attribute_sets: Column | str) -> Column:
    """Compute a SHA-256 digest of the attribute sets, independent of formatting or storage type."""
    return F.sha2(F.concat(*map(canonical_json, attribute_sets)), 256)


def upsert_attributes(
    attributes: Column | str, updates: Mapping[str, Column | str]
) -> Column:
    """Upsert `updates` into an attribute set and return it as VARIANT. Null updates are ignored."""
    update_map = map_from_dict(updates).cast("map<string,variant>")
    changes = F.map_filter(update_map, lambda _, value: value.isNotNull())
    unchanged = F.map_filter(
        attribute_map(attributes), lambda key, _: ~F.map_contains_key(changes, key)
    )
    return F.to_variant_object(F.map_concat(unchanged, changes))


def serialize_edited_attributes(edited: Column, original_json: Column | str) -> Column:
    """Serialize an attribute set to JSON, given that only strings differ from `original_json`.

    VARIANT would serialize 1.0 as 1, so if the original contains a floating-point literal, all
    non-string values are copied from the original instead.
    """
    original_values = F.from_json(original_json, "map<string,string>")

    def serialize_entry(entry: Column) -> Column:
        # A number that overflows a double is parsed as Infinity and must not be output as a string.
        original_value = F.regexp_replace(
            original_values[entry["key"]], '^"(?<s>-?)Infinity"$', "${s}1e400"
        )
        non_string_value = F.when(
            F.schema_of_variant(entry["value"]) != "STRING", original_value
        )
        value = F.coalesce(non_string_value, F.to_json(entry["value"]), F.lit("null"))
        return F.concat_ws(":", F.to_json(entry["key"].cast("variant")), value)

    serialized_entries = F.array_join(
        F.transform(F.map_entries(attribute_map(edited)), serialize_entry), ","
    )
    has_float = as_column(original_json).rlike(r"\d[.eE][-+\d]+\s*[,}\]]")
    return F.when(has_float, F.format_string("{%s}", serialized_entries)).otherwise(
        F.to_json(edited)
    )


def _is_string_type(attributes: Column) -> Column:
    """Check for string type. Resolved at planning time, so only one dependent branch is run."""
    return F.typeof(attributes) == "string"
