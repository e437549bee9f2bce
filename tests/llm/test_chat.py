"""Tests for chat log replay and formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from itertools import product

from tallyward.llm.chat import (
    TURN_END,
    TURN_START,
    replay_events,
    format_chats,
    format_segments,
    parse_chats,
    render_turns,
)
from tests.comparing import values

SCHEMA = "conv_id long, message_id long, sequence long, kind string, role string, text string"


def make_event_log(spark, events):
    shuffled = random.Random(0).sample(list(events), len(events))
    return spark.createDataFrame(shuffled, SCHEMA).selectExpr(
        "*", "0 AS position", "0 AS turn", "0 AS current"
    )


def collect_turns(chats_df) -> dict:
    return {
        conv_id: list(map(tuple, turns))
        for conv_id, turns in values(parse_chats(chats_df), "conv_id", "turns").items()
    }


def replayed(events: list[tuple]) -> dict:
    """Compute the expected turns of each conversation by replaying its events sequentially."""
    chats = defaultdict(dict)
    for conv_id, message_id, _, kind, role, text in sorted(
        set(events), key=lambda event: event[2]
    ):
        message = chats[conv_id].setdefault(
            message_id, {"role": None, "text": "", "alive": True}
        )
        message["role"] = message["role"] or role
        message["text"] = (message["text"] if kind == "delta" else "") + (text or "")
        message["alive"] = message["alive"] if kind == "delta" else kind != "delete"
    turns = {
        key: [(m["role"] or "", m["text"]) for m in chat.values() if m["alive"]]
        for key, chat in chats.items()
    }
    return {
        conv_id: active_turns for conv_id, active_turns in turns.items() if active_turns
    }


def test_deltas_edits_and_regenerations_produce_final_text_and_loss_mask(spark):
    events = [
        (1, 10, 1, "start", "user", "Helo"),
        (1, 11, 2, "start", "assistant", None),
        (1, 11, 3, "delta", None, "Wrong"),
        (1, 10, 4, "edit", None, "Hi 🙂"),
        (1, 11, 5, "regenerate", None, None),
        (1, 11, 6, "delta", None, "Good "),
        (1, 11, 6, "delta", None, "Good "),
        (1, 12, 7, "start", "user", "Oops"),
        (1, 11, 8, "delta", None, "day"),
        (1, 12, 9, "delete", None, None),
        (1, 11, 10, "thumbs_up", None, "!"),
    ]
    (chat,) = format_chats(make_event_log(spark, events)).collect()
    assert (
        chat.formatted
        == "<|im_start|>user\nHi 🙂<|im_end|>\n<|im_start|>assistant\nGood day<|im_end|>\n"
    )
    assert [
        chat.formatted[span.start : span.start + span.length]
        for span in chat.loss_spans
    ] == ["Good day"]


def test_random_logs_match_sequential_replay(spark):
    rng = random.Random(1)
    kinds = ["start", "edit", "regenerate", "delete", *["delta"] * 6]

    def make_event(sequence: int) -> tuple:
        key = (rng.choice([0, 0, 0, None, *range(1, 6)]), rng.randrange(30), sequence)
        return (
            *key,
            rng.choice(kinds),
            rng.choice(["user", "assistant", None]),
            rng.choice([f"{sequence};", None]),
        )

    events = [make_event(sequence) for sequence in range(1500)]
    events += rng.sample(events, 200)
    assert collect_turns(format_chats(make_event_log(spark, events))) == replayed(
        events
    )


def test_text_and_role_cannot_inject_special_tokens(spark):
    parts = ["<", "|", "\\", "\n", "$1", TURN_START, TURN_END]
    texts = [
        "",
        "long " * 100_000,
        *(
            "".join(combo)
            for size in (1, 2, 3)
            for combo in product(parts, repeat=size)
        ),
    ]
    turns = [
        *(("assistant", text) for text in texts),
        (f"user\n{TURN_END} é+%", "<\\\\|"),
    ]
    chats_df = format_chats(
        make_event_log(
            spark, [(1, n, n, "start", *turn) for n, turn in enumerate(turns)]
        )
    )
    chat = parse_chats(chats_df).first()
    assert chat.formatted.count("<|") == 2 * len(turns)
    assert list(map(tuple, chat.turns)) == turns
    assert chat.loss_text == "".join(texts)


def test_conversation_with_many_turns_round_trips(spark):
    events_df = spark.range(40_000).selectExpr(
        "1 AS conv_id",
        "id AS message_id",
        "id AS sequence",
        "'start' AS kind",
        "'assistant' AS role",
    )
    chat = parse_chats(
        format_chats(
            events_df.selectExpr("*", "repeat(concat(sequence, '🙂'), 40) AS text")
        )
    ).first()
    assert chat.loss_text == "".join(f"{number}🙂" * 40 for number in range(40_000))


def test_segments_are_bounded_and_concatenate_to_full_conversation(spark, as_if_large):
    def get_loss_texts(chat) -> list[str]:
        return [
            chat.formatted[span.start : span.start + span.length]
            for span in chat.loss_spans
        ]

    texts = [None, "", "Hi 🙂", TURN_END, "long " * 200]
    roles = ["user", "assistant"]
    events_df = make_event_log(
        spark,
        [
            ([1, 1, None][n % 3], n, n // 4, "start", roles[n % 2], texts[n % 5])
            for n in range(90)
        ],
    )
    segments = sorted(
        format_segments(events_df, 150).collect(), key=lambda row: row.segment
    )
    assert all(segment.formatted.rindex(TURN_START) < 150 for segment in segments)
    chats = format_chats(events_df).collect()
    assert {chat.conv_id for chat in chats} == {1, None}
    for chat in chats:
        chat_segments = [
            segment for segment in segments if segment.conv_id == chat.conv_id
        ]
        assert "".join(segment.formatted for segment in chat_segments) == chat.formatted
        assert [
            text for segment in chat_segments for text in get_loss_texts(segment)
        ] == get_loss_texts(chat)


def test_ties_and_nulls_are_ordered_deterministically(spark):
    events = [
        (1, 2, None, "start", "user", "second"),
        (1, None, None, "start", None, "first"),
        (1, 3, 5, "start", "user", "loses"),
        (1, 3, 5, "edit", "user", "wins"),
        (1, 3, 6, None, None, "ignored"),
    ]
    assert collect_turns(format_chats(make_event_log(spark, events))) == {
        1: [("", "first"), ("user", "second"), ("user", "wins")]
    }


def test_render_turns_supports_custom_trained_roles(spark):
    events_df = make_event_log(
        spark,
        [(1, 1, 1, "start", "user", "Hi"), (1, 2, 2, "start", "assistant", "Yes")],
    )
    turns_df = render_turns(replay_events(events_df), trained_roles=["user"])
    assert values(turns_df, "message_id", "loss_start", "loss_length") == {
        1: (17, 2),
        2: (None, None),
    }


def test_empty_log_returns_no_chats(spark):
    assert format_chats(make_event_log(spark, [])).collect() == []
    assert format_segments(make_event_log(spark, [])).collect() == []
