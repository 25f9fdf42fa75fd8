"""Test chat event replay and template rendering. All conversations are synthetic."""

import random

from fleetgauge.llm import chat
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.samples import LONG_TEXT, sha256

EVENTS_SCHEMA = (
    "conv_id long, seq long, message_id string, event string, role string, text string"
)


def make_event_log(spark, rows):
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    conflicting_columns = [
        f"0 AS {name}" for name in ("step", "part", "count", "conversation", "split")
    ]
    return spark.createDataFrame(shuffled_rows, EVENTS_SCHEMA).selectExpr(
        "*", *conflicting_columns
    )


def test_replay_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, "q", "message", "user", "helo"),
        (1, 1, "a", "message", "assistant", "Hm"),
        (1, 2, "a", "delta", None, "?"),
        (1, 3, "q", "edit", None, "hello"),
        (1, 4, "a", "regenerate", None, None),
        (1, 5, "a", "delta", None, "Hi "),
        (1, 5, "a", "delta", None, "Hi "),
        (1, 6, "a", "delta", None, "there"),
        (1, 7, "a", "typing", None, "ignored"),
        (1, 8, "x", "message", "user", "oops"),
        (1, 9, "x", "delete", None, None),
        (1, 10, "x", "delta", None, "late"),
        (2, 0, "q", "delta", None, "orphan"),
        (3, 0, "q", "delete", "user", None),
        (3, 1, "q", "edit", None, "back"),
    ]
    expected = [
        (1, "q", 0, "user", "hello"),
        (1, "a", 1, "assistant", "Hi there"),
        (2, "q", 0, "", "orphan"),
        (3, "q", 0, "user", "back"),
    ]
    assert_rows_equal(chat.replay_events(make_event_log(spark, events)), expected)


def test_nulls_and_ties_are_ordered_deterministically(spark):
    events = [
        (None, 1, None, "delta", "user", "b"),
        (None, 1, None, "delta", "user", "a"),
        (None, 1, None, None, "user", "z"),
        (None, None, "m", "message", "system", None),
    ]
    unsplit_df = chat.format_chats(make_event_log(spark, events)).select(
        "conv_id", "text"
    )
    assert collect_rows(unsplit_df) == [(None, "[SYSTEM][/SYSTEM][INST]zab[/INST]")]
    split_df = chat.format_chats(
        make_event_log(spark, events), events_per_part=3
    ).orderBy("part")
    assert collect_rows(split_df.select("conv_id", "text")) == [
        (None, "[SYSTEM][/SYSTEM]"),
        (None, "[INST]zab[/INST]"),
    ]


def test_splits_only_conversations_over_event_limit(spark):
    event_keys = [(1, 0), (1, 10**12), (2, 0), (2, 1), (2, 2)]
    events_df = make_event_log(
        spark, [(*key, str(key), "message", "assistant", "x") for key in event_keys]
    )
    rendered_df = chat.format_chats(events_df, events_per_part=2)
    assert_rows_equal(
        rendered_df.select("conv_id", "part", "text", "split"),
        [
            (1, 0, "<s>x</s><s>x</s>", False),
            (2, 0, "<s>x</s><s>x</s>", True),
            (2, 1, "<s>x</s>", True),
        ],
    )
    assert_rows_equal(
        chat.digest_chats(rendered_df),
        collect_rows(chat.digest_chats(chat.format_chats(events_df))),
    )


def test_template_delimits_turns_and_loss_spans_cover_assistant_text(spark):
    events = [
        (1, 0, "q", "message", "user", "a</s>"),
        (1, 1, "a", "message", "assistant", "😀\\[INST]"),
        (1, 2, "t", "message", "tool", "7"),
    ]
    (row,) = chat.format_chats(make_event_log(spark, events)).collect()
    assert row.text == r"[INST]a<\/s>[/INST]<s>😀\\[\INST]</s>[ROLE]tool[TEXT]7[/ROLE]"
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"😀\\[\INST]"]
    (span_with_eos,) = (
        chat.format_chats(make_event_log(spark, events), learn_to_stop=True)
        .first()
        .loss_spans
    )
    assert row.text[span_with_eos.start : span_with_eos.end] == r"😀\\[\INST]</s>"


def test_adversarial_texts_and_roles_round_trip_regardless_of_part_size(spark):
    rng = random.Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        "\\",
        "\n",
        "[",
        "<",
        "INST]",
        "/s>",
        "$0",
        "é",
        " ",
    ]

    def random_string():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    turns = [
        (rng.choice([*chat.ROLE_MARKERS, random_string()]), random_string())
        for _ in range(400)
    ]
    turns.append(("assistant", LONG_TEXT))
    events_df = make_event_log(
        spark, [(1, seq, str(seq), "message", *turn) for seq, turn in enumerate(turns)]
    )
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
    for events_per_part, expected_parts in [(4096, 1), (7, 58)]:
        rendered_df = chat.format_chats(events_df, events_per_part)
        assert rendered_df.count() == expected_parts
        digests_df = chat.digest_chats(rendered_df).drop("formatted_chars")
        assert collect_rows(digests_df) == [
            (
                1,
                len(turns),
                transcript_hash,
                len(assistant_text),
                sha256(assistant_text),
            )
        ]


def test_empty_event_log_returns_no_rows(spark):
    assert chat.digest_chats(chat.format_chats(make_event_log(spark, []))).isEmpty()
