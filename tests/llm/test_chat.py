"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from fitloom.llm.chat import format_conversations, summarise_conversations
from fitloom.llm.chat_template import ChatTemplate
from fitloom.plans.partitioning import create_local_frame

EVENT_SCHEMA = (
    "conv_id bigint, sequence bigint, turn bigint, message_id bigint, kind string, role string, text string, "
    "edit_start int, edit_end int, part string, key string"
)
FRAGMENTS = ["<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[SAYS]", "[/", "<", "s>"]
FRAGMENTS += ["&", "#", "60;", "&#38;", "😀", "\n"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=5,
    )
)
def test_template_round_trips_and_loss_mask_covers_only_replies(turns):
    template = ChatTemplate()
    text, mask = template.render(turns)
    assert template.parse(text) == turns
    replies = [content for role, content in turns if role == "assistant"]
    assert [template.unescape(text[start:end]) for start, end in mask] == replies
    assert (text.count("<s>"), text.count("</s>")) == (1, len(replies))


def test_out_of_order_events_resolve_to_final_messages(spark):
    events = [
        (1, 1, 0, 0, "message", "user", "Helo there"),
        (1, 2, 1, 0, "delta", "assistant", "Wrong "),
        (1, 3, 1, 0, "delta", None, "answer"),
        (1, 4, 0, 0, "edit", None, "llo", 2, 4),
        (1, 5, 1, 0, "regenerate", None, None),
        (1, 6, 1, 0, "delta", None, "Hi <"),
        (1, 6, 1, 0, "delta", None, "Hi <"),
        (1, 7, 1, 0, "delta", None, "/s>"),
        (1, 8, 1, 0, "thumbs_up", "user", "ignored"),
        (1, 9, 2, 0, "message", "user", "never mind"),
        (1, 10, 2, 0, "delete", None, None),
        (1, 11, 2, 0, "delta", None, "late"),
        (2, 1, None, 0, "message", None, None),
        (2, 2, 5, 2, "message", "tool", "b"),
        (2, 3, 5, 1, "message", "system", "old"),
        (2, None, 5, 1, "edit", None, "a"),
        (None, None, None, None, "message", "user", "lost"),
    ]
    random.Random(0).shuffle(events)
    parts = (
        format_conversations(create_local_frame(spark, events, EVENT_SCHEMA))
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [(row.conv_id, row.text, row.loss_mask) for row in parts] == [
        (None, "<s>[INST]lost[/INST]", []),
        (1, "<s>[INST]Hello there[/INST][REPLY]Hi &#60;/s></s>", [(34, 45)]),
        (2, "<s>[SYS]a[/SYS][ROLE]tool[SAYS]b[/ROLE]", []),
        (2, "[ROLE][SAYS][/ROLE]", []),
    ]


def test_long_conversation_is_split_into_parts_losslessly(spark):
    turns = [
        (("user", "assistant")[turn % 2], f"é{turn}" * (30_000 if turn == 7 else 1))
        for turn in range(3000)
    ]
    events = [
        (1, turn, turn - 20, 0, "message", role, text)
        for turn, (role, text) in enumerate(turns)
    ]
    formatted_df = format_conversations(create_local_frame(spark, events, EVENT_SCHEMA))
    parts, (full_text, _) = formatted_df.orderBy(
        "part"
    ).collect(), ChatTemplate().render(turns)
    assert len(parts) > 20 and "".join(row.text for row in parts) == full_text

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    replies = "".join(text for _, text in turns[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
    ]
    assert summarise_conversations(formatted_df).collect() == [
        (1, 3000, digests[0], len(replies), digests[1], len(full_text))
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        summarise_conversations(
            format_conversations(create_local_frame(spark, [], EVENT_SCHEMA))
        ).collect()
        == []
    )
