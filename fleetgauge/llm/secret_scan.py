"""Shuffle-free credential scanning, using a single automaton for all rules."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.llm.automaton import SEPARATOR, compile_finder, compile_matcher
from fleetgauge.llm.batches import list_array, utf8_bytes, with_computed_columns
from fleetgauge.llm.documents import sanitize_text


class SecretRule(NamedTuple):
    """A detection rule. If `keep` is set, matches of `pattern` must also fully match it."""

    kind: str
    pattern: str
    keep: str | None = None


def _make_prefix_rule(
    kind: str, prefix: str, char_class: str, min_length: int
) -> SecretRule:
    """Build a rule matching `prefix` followed by at least `min_length` of `char_class`.

    Checking the length in `keep` rather than `pattern` saves many automaton states.
    """
    return SecretRule(
        kind, f"{prefix}{char_class}+", f"{prefix}{char_class}{{{min_length},}}"
    )


_ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)

# Assignments to credential-like names, AWS access key ids, and long hexadecimal strings.
BASE_RULES = (
    _make_prefix_rule("assign", _ASSIGNMENT_PATTERN, "[A-Za-z0-9+/_.=-]", 6),
    _make_prefix_rule("access", "AKIA", "[A-Z0-9]", 16),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"),
    SecretRule("url_login", r"://[A-Za-z0-9._%-]+:[^\x00-\x20/@]+@"),
    _make_prefix_rule(
        "web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.", "[A-Za-z0-9_-]", 16
    ),
    _make_prefix_rule("bearer", "Bearer ", "[A-Za-z0-9+/_.=-]", 20),
    _make_prefix_rule("github", "gh[opsur]_", "[A-Za-z0-9]", 36),
    _make_prefix_rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
)


class SecretScanner:
    """Scans texts with a compiled set of secret rules.

    A single reverse pass over the bytes finds the match start positions for all rules. A second
    automaton then runs forward from only those positions to find where each match ends.
    """

    def __init__(self, rules: Sequence[SecretRule] = RULES) -> None:
        patterns = [rule.pattern for rule in rules]
        self._kinds = pa.array([rule.kind for rule in rules])
        self._finder = compile_finder(patterns)
        self._matcher = compile_matcher(
            patterns + [rule.keep or rule.pattern for rule in rules]
        )

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        """Return the matched spans for each text."""
        data, offsets = utf8_bytes(texts)
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        starts, rule_ids, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        span_offsets = np.searchsorted(starts, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        starts, ends, text_starts = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (starts, ends, text_starts)
        )
        columns = [self._kinds.take(rule_ids), starts - text_starts, ends - text_starts]
        spans = pa.StructArray.from_arrays(columns, ["kind", "start", "end"])
        return [list_array(span_offsets, spans)]

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        states = self._finder.run(data[::-1])[::-1]
        positions = np.flatnonzero((self._finder.accepts != 0).take(states))
        rule_masks = self._finder.accepts[states[positions]]
        text = data.tobytes()
        for rule_id in range(len(self._kinds)):
            starts = positions[rule_masks >> rule_id & 1 == 1]
            while len(starts):
                end, accept_mask = self._matcher.longest_match(
                    text, starts.item(0), rule_id
                )
                if accept_mask >> (len(self._kinds) + rule_id) & 1:
                    yield starts.item(0), rule_id, end
                starts = starts[np.searchsorted(starts, end) :]


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add `secrets`: the kind, start and exclusive end of each match, in code points.

    Each rule yields non-overlapping leftmost-longest matches, but matches from different rules may
    overlap. Spans are sorted by start, then by rule. Null and empty texts have no matches, and each
    row is scanned independently.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_computed_columns(
        docs, sanitize_text(), SecretScanner(rules).scan, schema
    )
