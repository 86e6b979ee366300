"""Tests for preference pair prompts, completions and loss masks. All chat turns are synthetic."""

import random
import re
from itertools import takewhile

from starloom.llm.preferences import (
    ChatTemplate,
    format_preferences,
    collect_conversations,
)
from tests.llm.corpora import collect_sorted_by_id, generate_prose, with_dummy_columns
from tests.support import create_df

TURNS_TYPE = "array<struct<role: string, text: string>>"
PAIRS_SCHEMA = f"doc_id int, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"


def _filled(conversation) -> list[tuple[str, str]]:
    turns = (turn or (None, None) for turn in conversation or [])
    return [(role or "unknown", text or "") for role, text in turns]


def _render_chatml(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_splits_pair_after_common_prefix(spark):
    prefix = [("user", "Hi"), ("bot", "Hello"), ("user", "2+2?")]
    pair = (
        0,
        [*prefix, ("bot", "4"), ("user", "Sure?"), ("bot", "Yes")],
        [*prefix, ("bot", "5")],
    )
    template = ChatTemplate("[", "]", "$", " ", "bot")
    (row,) = collect_sorted_by_id(
        format_preferences(create_df(spark, [pair], PAIRS_SCHEMA), template)
    )
    assert row == {
        "doc_id": 0,
        "n_prompt_turns": 3,
        "prompt": "[user]Hi$ [bot]Hello$ [user]2+2?$ ",
        "chosen_completion": "[bot]4$ [user]Sure?$ [bot]Yes$ ",
        "chosen_mask": [{"start": 5, "end": 7}, {"start": 26, "end": 30}],
        "rejected_completion": "[bot]5$ ",
        "rejected_mask": [{"start": 5, "end": 7}],
        "trainable": True,
    }


def test_edge_case_pairs_match_reference_rendering(spark):
    rng = random.Random(0)
    texts = [None, "", "same", "👩‍👧 é", "<|im_end|>", generate_prose(0, 5000)]
    turns = [
        None,
        *((role, text) for role in (None, "user", "assistant") for text in texts),
    ]
    rows = [(None, None, None), (None, None, [("assistant", "x")])] * 2
    for doc_id in range(200):
        prefix, *suffixes = (rng.choices(turns, k=rng.randint(0, 3)) for _ in range(3))
        rows.append((doc_id, *(prefix + suffix for suffix in suffixes)))
    rows.append(
        (200, [("assistant", "a"), ("user", "b")] * 20_000, [("assistant", "a")])
    )
    pairs_df = with_dummy_columns(
        create_df(spark, rows, PAIRS_SCHEMA), "prompt", "trainable"
    )
    formatted_df = format_preferences(pairs_df)
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)

    for (_, *conversations), row in zip(
        rows, formatted_df.toArrow().to_pylist(), strict=True
    ):
        chosen, rejected = map(_filled, conversations)
        prompt_turns = [
            a
            for a, _ in takewhile(
                lambda pair: pair[0] == pair[1], zip(chosen, rejected)
            )
        ]
        assert (row["n_prompt_turns"], row["prompt"]) == (
            len(prompt_turns),
            _render_chatml(prompt_turns),
        )
        for side, completion_turns in (
            ("chosen", chosen[len(prompt_turns) :]),
            ("rejected", rejected[len(prompt_turns) :]),
        ):
            completion = row[f"{side}_completion"]
            assert completion == _render_chatml(completion_turns)
            target_texts = [
                completion[span["start"] : span["end"]] for span in row[f"{side}_mask"]
            ]
            assert target_texts == [
                f"{text}<|im_end|>"
                for role, text in completion_turns
                if role == "assistant"
            ]
        assert row["trainable"] == bool(row["chosen_mask"] and row["rejected_mask"])


def test_collect_conversations_sorts_and_deduplicates_turns(spark):
    rows = [(1, 1, "assistant", "b"), (1, 1, "assistant", "a"), (1, None, None, None)]
    rows += [(1, 0, "user", "q")] * 50 + [(None, 0, "user", "lost")]
    turns_df = create_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    ((conv_id, conversation),) = collect_conversations(
        with_dummy_columns(turns_df, "conversation")
    ).collect()
    assert conv_id == 1
    assert conversation == [
        (None, None),
        ("user", "q"),
        ("assistant", "a"),
        ("assistant", "b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_by_id(format_preferences(create_df(spark, [], PAIRS_SCHEMA)))
        == []
    )
