"""Convert OTLP/JSON attribute lists to typed VARIANT objects.

OTLP encodes an attribute set as a list such as `[{"key": "gpu", "value": {"intValue": "3"}}]`.
It is stored as `{"gpu": 3}`. Like those in `exposition`, these functions take and return SQL text.
"""

from pyspark.sql.types import ArrayType, DecimalType

from fleetgauge.schema import BOOLEAN, DOUBLE, STRING, struct_schema

# 64-bit integers may be quoted or unquoted. Spark's JSON reader accepts both only as a decimal.
WIRE_INTEGER = DecimalType(20, 0)

# Spark schemas cannot be recursive, so nested values are read as raw JSON strings.
WIRE_ATTRIBUTES = ArrayType(
    struct_schema(
        key=STRING,
        value=struct_schema(
            stringValue=STRING,
            intValue=WIRE_INTEGER,
            doubleValue=DOUBLE,
            boolValue=BOOLEAN,
            bytesValue=STRING,
            arrayValue=STRING,
            kvlistValue=STRING,
        ),
    )
)

# For each field of a nested value, the JSON type it must have or the SQL type it must cast to.
_NESTED_JSON_TYPES = {
    "stringValue": "STRING",
    "bytesValue": "STRING",
    "boolValue": "BOOLEAN",
    "arrayValue": "OBJECT",
    "kvlistValue": "OBJECT",
    "arrayValue.values": "ARRAY",
}
_NESTED_SQL_TYPES = {
    "intValue": "decimal(20,0)",
    "doubleValue": "double",
    "kvlistValue.values": "array<struct<key:string,value:variant>>",
}


def parse_attribute_list_sql(json_text: str) -> str:
    """Parse `json_text` as `WIRE_ATTRIBUTES`, returning null on a schema mismatch at any depth."""
    schema = f"pairs {WIRE_ATTRIBUTES.simpleString()}, _unparsed string"
    options = "map('columnNameOfCorruptRecord', '_unparsed')"
    parsed = (
        f"""from_json('{{"pairs":' || {json_text} || '}}', '{schema}', {options})"""
    )
    is_valid = f"""own._unparsed IS NULL AND forall(own.pairs, pair ->
        coalesce(pair.value.arrayValue, pair.value.kvlistValue) IS NULL
        OR {_nested_value_sql("pair.value")} IS NOT NULL
    )"""
    return f"get(filter(array({parsed}), own -> {is_valid}), 0).pairs"


def attributes_sql(attrs: str) -> str:
    """Convert a `WIRE_ATTRIBUTES` list to a VARIANT object, keeping the last value for each key."""
    value = f"""
        coalesce(
            cast(pair.value.stringValue AS variant),
            cast(try_cast(pair.value.intValue AS bigint) AS variant),
            cast(pair.value.doubleValue AS variant),
            cast(pair.value.boolValue AS variant),
            cast(pair.value.bytesValue AS variant),
            {_nested_value_sql("pair.value")}
        )
    """
    deduplicated = f"""
        if(size(array_distinct(array_compact({attrs}.key))) = size({attrs}), {attrs}, filter(
            {attrs},
            (pair, i) -> array_position(reverse({attrs}.key), pair.key) = size({attrs}) - i
        ))
    """
    entries = f"transform({deduplicated}, pair -> struct(pair.key, {value}))"
    return (
        f"coalesce(to_variant_object(map_from_entries({entries})), parse_json('{{}}'))"
    )


def _nested_value_sql(value: str) -> str:
    """Convert an array or key-value list of any depth to VARIANT, or null if `value` is invalid.

    The value is rewritten to plain JSON as a list of fragments, each holding rendered text followed
    by a pending OTLP value. Each pass expands the pending values by one nesting level. Every level
    has an opening bracket in the input, so the bracket count bounds the number of passes needed.
    """
    otlp_json = f"""coalesce(
        '{{"arrayValue":' || {value}.arrayValue || '}}',
        '{{"kvlistValue":' || {value}.kvlistValue || '}}'
    )"""
    plain_json = f"""
        aggregate(
            sequence(0, length({otlp_json}) - length(replace({otlp_json}, '['))),
            array({_fragment_sql("''", f"try_parse_json({otlp_json})")}),
            (pieces, pass) -> flatten(transform(pieces, piece -> {_expand_fragment_sql()})),
            pieces -> array_join(pieces.text, '')
        )
    """
    # Unlike parse_json, from_json accepts NaN and Infinity.
    return f"""from_json('{{"plain":' || {plain_json} || '}}', 'plain variant').plain"""


def _expand_fragment_sql() -> str:
    def get_field(path: str, sql_type: str) -> str:
        return f"try_variant_get(piece.pending, '$.{path}', '{sql_type}')"

    def wrap_members(opening: str, members: str, closing: str) -> str:
        first = _fragment_sql(f"piece.text || '{opening}'")
        last = _fragment_sql(f"'{closing}'")
        return f"concat(array({first}), coalesce({members}, array()), array({last}))"

    def build_member(prefix: str, pending: str) -> str:
        return _fragment_sql(
            f"if(i = 0, '', ',') || {prefix}",
            f"coalesce({pending}, parse_json('{{}}'))",
        )

    def quote_json(text: str) -> str:
        return f"to_json(cast({text} AS variant))"

    items = get_field("arrayValue.values", "array<variant>")
    pairs = get_field("kvlistValue.values", _NESTED_SQL_TYPES["kvlistValue.values"])
    item = build_member("''", "item")
    entry = build_member(f"{quote_json('entry.key')} || ':'", "entry.value")
    # Use scientific notation so that a double is parsed back as a double rather than a decimal.
    scalar = f"""coalesce(
        {quote_json(get_field("stringValue", "string"))},
        string({get_field("intValue", "bigint")}),
        nullif(format_string('%.17e', {get_field("doubleValue", "double")}), 'null'),
        string({get_field("boolValue", "boolean")}),
        {quote_json(get_field("bytesValue", "string"))},
        'null'
    )"""
    keyed_pairs = f"filter({pairs}, entry -> entry.key IS NOT NULL)"
    type_mismatches = [
        f"""schema_of_variant({get_field(path, "variant")}) NOT RLIKE '^(VOID|{json_type})'"""
        for path, json_type in _NESTED_JSON_TYPES.items()
    ] + [
        f"({get_field(path, 'string')} IS NOT NULL AND {get_field(path, sql_type)} IS NULL)"
        for path, sql_type in _NESTED_SQL_TYPES.items()
    ]
    # Emit invalid JSON on a type mismatch so that the whole value fails to parse.
    return f"""
        CASE
            WHEN piece.pending IS NULL THEN array(piece)
            WHEN schema_of_variant(piece.pending) NOT RLIKE '^(VOID|OBJECT)'
                OR {" OR ".join(type_mismatches)} THEN array({_fragment_sql("'?'")})
            WHEN {get_field("arrayValue", "map<string,variant>")} IS NOT NULL
                THEN {wrap_members("[", f"transform({items}, (item, i) -> {item})", "]")}
            WHEN {get_field("kvlistValue", "map<string,variant>")} IS NOT NULL
                THEN {wrap_members("{", f"transform({keyed_pairs}, (entry, i) -> {entry})", "}")}
            ELSE array({_fragment_sql(f"piece.text || {scalar}")})
        END
    """


def _fragment_sql(text: str, pending: str = "cast(NULL AS variant)") -> str:
    return f"named_struct('text', {text}, 'pending', {pending})"
