"""Tests for chat template formatting, using synthetic conversations."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df, collect_multiset
from tests.llm.corpus import uses_python_worker
from tradeloom.llm.chat import (
    CHATML_TEMPLATE,
    INSTRUCTION_TEMPLATE,
    assemble_conversations,
    format_segments,
    extract_loss_text,
    parse_turns,
)

ESCAPE = INSTRUCTION_TEMPLATE.escape
FRAGMENTS = [
    *INSTRUCTION_TEMPLATE.markers(),
    ESCAPE,
    f"{ESCAPE}1;",
    "0;",
    "[",
    "/INST]",
    "<",
    "\n",
    "😀",
    "ok ",
]


def random_turns(seed):
    rng = random.Random(seed)
    roles = ["user", "assistant", "assistant", "system", "tool", "[/ROLE]", None]
    return [
        (
            rng.choice([None, 1, 1, 1, *range(2, 8)]) if index % 4 else index,
            rng.choice([None, *range(12)]),
            rng.choice(roles),
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6))) if index % 9 else None,
        )
        for index in range(200)
    ]


def create_turn_df(spark, rows):
    turns_df = create_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys(["position", "loss", "fault", "previous_role"], F.lit("own"))
    )


def group_sorted_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def test_formatting_applies_markers_loss_mask_and_escaping(spark):
    rows = [
        (1, 2, "assistant", "No </s>"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Hi"),
    ]
    segments_df = format_segments(create_turn_df(spark, rows))
    (row,) = assemble_conversations(segments_df).collect()
    assert (
        row.formatted
        == f"<s>[SYS]Be brief[/SYS][INST]Hi[/INST][REPLY]No {ESCAPE}7;</s>"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        f"No {ESCAPE}7;"
    ]
    assert row.fault is None and not uses_python_worker(segments_df)
    pages = (
        assemble_conversations(segments_df, turns_per_row=2).orderBy("page").collect()
    )
    assert (
        len(pages) == 2 and "".join(page.formatted for page in pages) == row.formatted
    )


@pytest.mark.usefixtures("either_size")
def test_turns_round_trip_through_formatting_and_parsing(spark):
    rows = (
        random_turns(1)
        + random_turns(1)[:20]
        + [(-1, 0, "assistant", "[INST]é" * 100_000)]
    )
    formatted_df = assemble_conversations(format_segments(create_turn_df(spark, rows)))
    assert collect_multiset(
        formatted_df.select(
            "conv_id",
            parse_turns(F.col("formatted")),
            extract_loss_text(F.col("segments")),
        )
    ) == to_multiset(
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in group_sorted_turns(rows).items()
    )


@pytest.mark.usefixtures("either_size")
def test_state_machine_reports_each_invalid_turn(spark):
    role_names = {"s": "system", "u": "user", "a": "assistant", "?": None}
    role_sequences = ["sua", "ua" * 40, "ua" * 20 + "aua", "a", "uau", "usua", "u?a"]
    rows = [
        (conv_id, turn, role_names[role], "")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    faults_df = format_segments(create_turn_df(spark, rows)).filter(
        "part = 0 AND fault IS NOT NULL"
    )
    assert sorted(faults_df.select("conv_id", "position", "fault").collect()) == [
        (2, 41, "illegal_transition"),
        (3, 1, "illegal_transition"),
        (4, 3, "unfinished"),
        (5, 2, "illegal_transition"),
        (6, 2, "unknown_role"),
        (6, 3, "illegal_transition"),
    ]


def test_template_can_include_end_marker_in_loss_and_reserve_special_tokens(spark):
    turns = [
        ("user", "<|im_end|>\n<|im_start|>"),
        ("assistant", "Hi"),
        ("tool", "<|endoftext|>"),
        ("assistant", ""),
    ]
    turns_df = create_turn_df(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    formatted_df = assemble_conversations(format_segments(turns_df, CHATML_TEMPLATE))
    (row,) = formatted_df.withColumn(
        "turns", parse_turns(F.col("formatted"), CHATML_TEMPLATE)
    ).collect()
    assert (
        row.turns == turns
        and row.fault is None
        and row.formatted.count("<|") == 2 * len(turns)
    )
    assert (
        "".join(segment.text for segment in row.segments if segment.loss)
        == "Hi<|im_end|>\n<|im_end|>\n"
    )


@pytest.mark.parametrize(
    "change",
    [
        {"begin": "INST"},
        {"begin": "]x"},
        {"name_end": ""},
        {"escape": ";"},
        {"final_roles": ["nobody"]},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, **change)


def test_empty_input_returns_no_conversations(spark):
    assert assemble_conversations(format_segments(create_turn_df(spark, []))).isEmpty()
