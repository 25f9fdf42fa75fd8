"""Convert chat event logs to training text with a loss mask.

A log has one row per event, with columns `conv_id`, `seq` (position in the conversation),
`message_id`, `event`, `role` and `text`. The event types are:

    message     starts a message with the given text
    delta       appends streamed text to the message
    edit        replaces the message text
    regenerate  discards the current response and restarts with the given text
    delete      removes the message, unless it is later restarted, edited or regenerated
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.batches import map_batches
from fleetgauge.llm.documents import sanitize_text
from fleetgauge.operators.joins import lookup_join
from fleetgauge.session import materialize

# Opening and closing turn markers. Any other role is rendered as [ROLE]name[TEXT]text[/ROLE].
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_END_ROLE = "[/ROLE]"
CONTROL_STRINGS = (*chain.from_iterable(ROLE_MARKERS.values()), _ROLE, _TEXT, _END_ROLE)

EVENTS_PER_PART = 4096

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ROLE_BY_OPENING_MARKER = {opener: role for role, (opener, _) in ROLE_MARKERS.items()}


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log and return the final state of each message.

    The result has `conv_id`, `message_id`, `seq` (of the first event), `role` and `text`. The log
    is partitioned by conversation and message, so a very large conversation is distributed across
    tasks, and only events that contribute to the final text are collected.

    Duplicate events are dropped and unknown event types are ignored. A null event defaults to
    `message`, null text is treated as empty, and a null `seq` sorts first. Ties on `seq` are broken
    by event type (message, edit, regenerate, delete, delta), then by text. The role is the first
    non-null one, or empty. A null conv_id or message_id is treated as a regular key.
    """
    return _replay_events(events, spread_by=["conv_id", "message_id"])


def render_messages(
    messages: DataFrame,
    events_per_part: int = EVENTS_PER_PART,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Apply the chat template, returning `conv_id`, `part`, `text`, `loss_spans` and `split`.

    Each part holds the turns that start within a range of `events_per_part` sequence numbers, so
    most conversations produce one row and long ones can span several. Concatenating the parts in
    ascending order gives the full text. Turns are ordered by `seq` (nulls first), role and text.
    Loss spans cover exactly the assistant text, as end-exclusive code point offsets within the
    part. With `learn_to_stop`, they also cover the turn's closing marker. `split` indicates that
    the conversation may have other parts, and is always true here.
    """
    parts_df = _render_parts(
        messages, F.expr(f"seq div {events_per_part}"), learn_to_stop
    )
    return parts_df.withColumn("split", F.lit(True))


def format_chats(
    events: DataFrame,
    events_per_part: int = EVENTS_PER_PART,
    learn_to_stop: bool = False,
) -> DataFrame:
    """Replay a log as in `replay_events` and render it as in `render_messages`.

    Events are counted first. A conversation with at most `events_per_part` events is shuffled only
    once and returned whole as part 0 with `split` false. Longer ones are distributed across tasks.
    Conversations with no remaining messages produce no rows, and extra columns are ignored.
    """
    # Wrap the ID in a struct to make the join null-safe.
    join_key = F.struct("conv_id").alias("conversation")
    log_df = events.select(
        "conv_id", "seq", "message_id", "event", "role", "text", join_key
    )
    long_convs_df = materialize(
        log_df.groupBy("conversation").count().filter(F.col("count") > events_per_part)
    )
    joined_df = lookup_join(log_df, long_convs_df, ["conversation"])
    messages_df = _replay_events(
        joined_df.filter("count IS NULL"), spread_by=["conv_id"]
    )
    unsplit_df = _render_parts(messages_df, F.lit(0).cast("long"), learn_to_stop)
    split_df = render_messages(
        replay_events(joined_df.filter("count IS NOT NULL")),
        events_per_part,
        learn_to_stop,
    )
    return unsplit_df.withColumn("split", F.lit(False)).unionByName(split_df)


def escape(text: Column) -> Column:
    """Double each backslash and insert one after the first character of each control string."""
    return F.regexp_replace(text, rf"\\|(?={_CONTROL_PATTERN}).", r"$0\\")


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"\\(.)", r"\1", text)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a rendered conversation."""
    segments = re.split(f"({_CONTROL_PATTERN})", text)
    for index in range(1, len(segments), 2):
        before, marker, after = segments[index - 1 : index + 2]
        if marker == _TEXT:
            yield unescape(before), unescape(after)
        elif marker in _ROLE_BY_OPENING_MARKER:
            yield _ROLE_BY_OPENING_MARKER[marker], unescape(after)


def digest_chats(rendered_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from rendered parts, for auditing.

    `turns_sha256` hashes each turn as role, newline, text, newline. `loss_sha256` hashes the
    unescaped text under the loss mask. Digests must be computed sequentially, so a conversation's
    parts stream through a single task, one batch at a time. Only `split` rows are shuffled.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        rows = (
            (conv_id, *_digest_parts(group))
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        return (list(zip(*chunk)) for chunk in batched(rows, 10_000))

    parts_df = rendered_df.select("conv_id", "part", "text", "loss_spans", "split")
    schema = (
        f"conv_id {dict(parts_df.dtypes)['conv_id']}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )
    sorted_split_df = (
        parts_df.filter("split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    unsplit_digests_df = map_batches(
        parts_df.filter("NOT split"), digest_partition, schema
    )
    return unsplit_digests_df.unionByName(
        map_batches(sorted_split_df, digest_partition, schema)
    )


def _replay_events(events: DataFrame, spread_by: list[str]) -> DataFrame:
    message_keys = ["conv_id", "message_id"]
    event_type = F.coalesce("event", F.lit("message"))
    event_rank = F.array_position(
        F.lit([*_RESET_EVENT_TYPES, "delta"]), event_type
    ).alias("step")
    log_df = events.select(
        *message_keys, "seq", event_rank, sanitize_text().alias("text"), "role"
    ).filter("step > 0")
    sort_key = F.struct("seq", "step", "text", "role")
    is_reset = F.col("step") <= len(_RESET_EVENT_TYPES)
    message_window = Window.partitionBy(*message_keys)
    first_role = F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))
    # All subsequent operations reuse this partitioning, so only one shuffle is needed.
    deduplicated_df = log_df.repartition(*spread_by).distinct()
    annotated_df = deduplicated_df.select(
        *message_keys,
        sort_key.alias("entry"),
        F.max(F.when(is_reset, sort_key)).over(message_window).alias("reset"),
        F.min(F.struct("seq")).over(message_window)["seq"].alias("seq"),
        first_role.over(message_window)["role"].alias("role"),
    )
    not_deleted = F.col("reset.step") != _RESET_EVENT_TYPES.index("delete") + 1
    active_df = annotated_df.filter(
        F.col("reset").isNull() | (not_deleted & (F.col("entry") >= F.col("reset")))
    )
    return active_df.groupBy(*message_keys).agg(
        F.min("seq").alias("seq"),
        F.coalesce(F.min("role"), F.lit("")).alias("role"),
        F.array_join(F.sort_array(F.collect_list("entry"))["text"], "").alias("text"),
    )


def _render_parts(messages: DataFrame, part: Column, learn_to_stop: bool) -> DataFrame:
    role = sanitize_text("role")
    opener = F.concat(F.lit(_ROLE), escape(role), F.lit(_TEXT))
    closer = F.lit(_END_ROLE)
    for role_name, markers in ROLE_MARKERS.items():
        opener = F.when(role == role_name, markers[0]).otherwise(opener)
        closer = F.when(role == role_name, markers[1]).otherwise(closer)
    turns_df = messages.select(
        "conv_id",
        part.alias("part"),
        "seq",
        role.alias("role"),
        opener.alias("opener"),
        escape(sanitize_text()).alias("body"),
        closer.alias("closer"),
    )
    turn_text = F.concat("opener", "body", "closer")
    part_window = Window.partitionBy("conv_id", "part").orderBy("seq", "role", "body")
    cumulative_length = F.sum(F.length(turn_text)).over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = turns_df.withColumn("end", cumulative_length - F.length("closer"))
    span_end = F.col("end") + (F.length("closer") if learn_to_stop else 0)
    span = F.struct(
        (F.col("end") - F.length("body")).alias("start"), span_end.alias("end")
    )
    loss_span = F.when(F.col("role") == "assistant", span)
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", turn_text.alias("text")))
    )
    return offsets_df.groupBy("conv_id", "part").agg(
        F.array_join(sorted_turns["text"], "").alias("text"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
    )


def _digest_parts(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
