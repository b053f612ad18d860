"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from underwright.llm.chat import ChatTemplate, format_chats
from underwright.sources.tables import create_local_table


def make_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_table(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def parse_chats(df, template=ChatTemplate()):
    transcript = F.col("transcript")
    parsed_df = df.select(
        "conv_id",
        template.parse(transcript),
        template.masked_text(transcript, F.col("loss_spans")),
    )
    return {
        conv_id: ([tuple(turn) for turn in turns], masked)
        for conv_id, turns, masked in parsed_df.collect()
    }


def test_sorts_merges_and_masks_turns_without_python_udfs(spark):
    rows = [
        (1, 3, "assistant", "C😀"),
        (1, 0, "user", "A"),
        (1, 1, "user", "</s>"),
        (1, 7, "assistant", "D"),
    ]
    chats_df = format_chats(make_turns_df(spark, rows))
    _, transcript, spans = chats_df.first()
    assert transcript == "<s>user\nA<sep>&#60;/s></s><s>assistant\nC😀<sep>D</s>"
    assert [transcript[start:stop] for start, stop in spans] == ["C😀", "D"]
    assert "Python" not in chats_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|end|>", "<|next|>", ())]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *"<>&#;\n[/s😀 ",
        "<s>",
        "</s>",
        "<sep>",
        "[INST]",
        "&amp;",
        "&#60;",
        "&#10;",
        "<|end|>",
        "<|next",
        "amp;",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    chats = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "assistant", random_text()]),
                random_text(),
            )
            for _ in range(1 + conv_id % 9)
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    assert parse_chats(
        format_chats(make_turns_df(spark, rows), template), template
    ) == {
        conv_id: (chat, "".join(text for role, text in chat if role == "assistant"))
        for conv_id, chat in chats.items()
    }


def test_handles_null_empty_duplicate_and_long_turns(spark):
    long_text = "é</s>" * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", "b"),
        (1, 2, "assistant", "a"),
        (1, 2, "assistant", "a"),
    ]
    rows += [(1, 0, None, None), (None, 0, "user", ""), (2, 0, "assistant", long_text)]
    assert parse_chats(format_chats(make_turns_df(spark, rows))) == {
        1: (
            [
                ("", ""),
                ("assistant", "a"),
                ("assistant", "a"),
                ("assistant", "b"),
                ("user", "last"),
            ],
            "aab",
        ),
        None: ([("user", "")], ""),
        2: ([("assistant", long_text)], long_text),
    }
    assert format_chats(make_turns_df(spark, [])).collect() == []


def test_formats_long_conversation_with_and_without_segmentation(spark):
    chat = [("user" if i % 3 == 0 else "assistant", f"é{i}") for i in range(30_000)]
    turns_df = make_turns_df(spark, [(1, i, *turn) for i, turn in enumerate(chat)])
    full_df = format_chats(turns_df)
    assert parse_chats(full_df) == {
        1: (chat, "".join(text for role, text in chat if role == "assistant"))
    }
    segments = format_chats(turns_df, segment_turns=3000).orderBy("segment").collect()
    assert (
        len(segments) == 10
        and "".join(row.transcript for row in segments) == full_df.first().transcript
    )


@pytest.mark.parametrize("marker", ["", "end", "<<", "&x", "<s>x", "<a\nb>"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=marker)
