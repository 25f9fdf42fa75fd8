"""SQL expressions for parsing scrapes in the Prometheus text exposition format.

These functions take and return SQL strings, which Spark parses in one call. Building nested
expressions of this size from Column objects takes longer than running them on a micro-batch.
"""

# Exposition format grammar. Possessive quantifiers prevent stack overflows on long label values.
_METRIC_NAME_PATTERN = r"[a-zA-Z_:][a-zA-Z0-9_:]*+"
_LABEL_PATTERN = r'([a-zA-Z_][a-zA-Z0-9_]*+)="([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]Inf"
_BARE_SAMPLE_PATTERN = rf"\A{_METRIC_NAME_PATTERN}(?:\{{\}})?[ \t]++(?:{_NUMBER_PATTERN})(?:[ \t]++\d{{1,13}})?\z"
_LABEL_SET_PATTERN = (
    rf"(?s)\A(?:\{{[ \t]*+(?:{_LABEL_PATTERN}[ \t]*+(?:,[ \t]*+|(?=\}})))*+\}})?\z"
)
_NEXT_LABEL_PATTERN = rf"(?s)[{{,][ \t]*+{_LABEL_PATTERN}"
_DECLARATION_PATTERNS = {
    "HELP": rf"(?md)^#[ \t]++HELP[ \t]++({_METRIC_NAME_PATTERN})[ \t]++(.+)",
    "TYPE": rf"(?md)^#[ \t]++TYPE[ \t]++({_METRIC_NAME_PATTERN})[ \t]++([^ \t\n]+)",
}


def split_lines_sql(body: str) -> str:
    """Split a scrape body into lines and trim leading and trailing spaces and tabs."""
    return rf"transform(split({body}, '\n'), line -> btrim(line, ' \t'))"


def comments_sql(lines: str) -> str:
    """Join the comment lines into a single newline-separated string."""
    return rf"array_join(filter({lines}, line -> startswith(line, '#')), '\n')"


def declarations_sql(comments: str, keyword: str) -> str:
    """Extract the HELP or TYPE lines, in order, as a struct of `names` and `texts` arrays."""
    pattern = _DECLARATION_PATTERNS[keyword]
    return f"""struct(
        regexp_extract_all({comments}, r'{pattern}', 1) AS names,
        regexp_extract_all({comments}, r'{pattern}', 2) AS texts
    )"""


def lookup_declaration_sql(declarations: str, metric_name: str) -> str:
    """Look up the text of a metric's first declaration, or null if it has none."""
    return f"get({declarations}.texts, int(array_position({declarations}.names, {metric_name})) - 1)"


def sample_type_sql(type_declarations: str, metric_name: str) -> str:
    """Resolve a metric's declared type. Histogram and summary series inherit their family's type."""
    family_type = lookup_declaration_sql(
        type_declarations, f"regexp_replace({metric_name}, '_(bucket|sum|count)$', '')"
    )
    return f"""CASE WHEN {metric_name} IS NOT NULL THEN coalesce(
        {lookup_declaration_sql(type_declarations, metric_name)}, regexp_substr({family_type}, '^(histogram|summary)$'), 'untyped'
    ) END"""


def label_text_sql(line: str) -> str:
    """Extract a line's label set, from first opening to last closing brace, or an empty string."""
    prefix, suffix = _split_around_labels_sql(line)
    start = f"octet_length({prefix})"
    end = f"octet_length({line}) - octet_length({suffix})"
    return f"string(substr(binary({line}), {start} + 1, greatest({end} - {start}, 0)))"


def sample_fields_sql(line: str) -> str:
    """Extract a line's metric name, value and optional timestamp, or null if they are malformed."""
    prefix, suffix = _split_around_labels_sql(line)
    without_labels = (
        f"if(contains({line}, '{{'), {prefix} || '{{}}' || {suffix}, {line})"
    )
    return rf"split(regexp_substr({without_labels}, r'{_BARE_SAMPLE_PATTERN}'), '[{{}} \t]+')"


def parse_labels_sql(label_text: str) -> str:
    """Parse a label set into a map of unescaped values; null if malformed or a key is duplicated."""
    keys, values = (
        f"regexp_extract_all({label_text}, r'{_NEXT_LABEL_PATTERN}', {group})"
        for group in (1, 2)
    )
    # Split on escaped backslashes first so they cannot start another escape sequence.
    unescaped = r"""if(contains(raw, '\\'), array_join(transform(
        split(raw, r'\\\\'), piece -> replace(replace(piece, r'\"', '"'), r'\n', '\n')
    ), '\\'), raw)"""
    return f"""CASE WHEN {label_text} RLIKE r'{_LABEL_SET_PATTERN}' THEN transform(array({keys}), keys ->
        CASE WHEN size(array_distinct(keys)) = size(keys)
            THEN map_from_arrays(keys, transform({values}, raw -> {unescaped}))
        END
    )[0] END"""


def merge_labels_sql(scraped_labels: str, added_labels: str) -> str:
    """Merge two label maps, renaming conflicting scraped labels to `exported_<key>`.

    The prefix is repeated until the key is unique. Conflicts are resolved shortest key first.
    """
    conflicting_keys = f"""sort_array(transform(
        array_intersect(map_keys({scraped_labels}), map_keys({added_labels})),
        key -> struct(length(key) AS length, key AS key)
    )).key"""
    non_conflicting = f"map_filter({scraped_labels}, (key, text) -> NOT map_contains_key({added_labels}, key))"
    unique_key = """filter(
        transform(sequence(1, size(merged)), n -> repeat('exported_', n) || clash),
        candidate -> NOT map_contains_key(merged, candidate)
    )[0]"""
    return f"""if({added_labels} IS NULL, {scraped_labels}, aggregate(
        {conflicting_keys},
        map_concat({non_conflicting}, {added_labels}),
        (merged, clash) -> map_concat(merged, map({unique_key}, {scraped_labels}[clash]))
    ))"""


def _split_around_labels_sql(line: str) -> tuple[str, str]:
    return f"substring_index({line}, '{{', 1)", f"substring_index({line}, '}}', -1)"
