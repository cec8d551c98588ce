"""All conversations in this module are synthetic test data."""

from itertools import compress

import pytest
from tokenizers import Tokenizer

from millrace.llm.preferences import ChatTemplate, format_preferences
from millrace.llm.tokens import get_vocabulary_path
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import table


@pytest.fixture(scope="module")
def decode():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    tokenizer.add_tokens([ChatTemplate.opening, ChatTemplate.closing])
    return lambda ids: tokenizer.decode(list(ids), skip_special_tokens=False)


def create_turns_df(spark, rows):
    turns = table(spark, "conv_id long, turn long, role string, text string", rows)
    return with_conflicting_columns(turns.repartition(3))


def build_conversation(conv_id, *texts):
    roles = ("user", "assistant")
    return [(conv_id, turn, roles[turn % 2], text) for turn, text in enumerate(texts)]


def render_chatml(rows):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in rows
    )


def test_prompt_is_common_prefix_and_loss_mask_selects_only_responses(spark, decode):
    chosen = build_conversation(
        1, "Hi", "Hello", "2+2?", "4<|im_end|>", "Thanks", "Welcome"
    )
    rejected = build_conversation(1, "Hi", "Hello", "2+2?", "5", "Thanks", "Welcome")
    (row,) = format_preferences(
        create_turns_df(spark, chosen), create_turns_df(spark, rejected)
    ).collect()
    assert (row.status, row.shared_turns) == ("usable", 3)
    assert row.prompt == decode(row.prompt_ids) == render_chatml(chosen[:3])
    assert row.chosen == decode(row.chosen_ids) == render_chatml(chosen[3:])
    assert row.rejected == decode(row.rejected_ids) == render_chatml(rejected[3:])
    assert (
        decode(compress(row.rejected_ids, row.rejected_mask))
        == "5<|im_end|>Welcome<|im_end|>"
    )
    assert len(row.chosen_mask) == len(row.chosen_ids)
    assert row.chosen_ids.count(max(row.chosen_ids)) == 3


def test_assigns_status_to_edge_case_pairs(spark):
    chosen = [
        *build_conversation(1, "same", "same") * 2,
        *build_conversation(2, "alone"),
        *build_conversation(3, "question", "answer"),
        *build_conversation(None, "one", "yes"),
        *[(5, None, None, None), (5, 7, "assistant", "b"), (5, 7, "assistant", "a")],
    ]
    rejected = [
        *build_conversation(1, "same", "same"),
        *build_conversation(3, "question"),
        *build_conversation(None, "other", generate_text(1, 20_000)),
        *[(5, 1, "unknown", ""), (5, 2, "assistant", "a"), (5, 3, "assistant", "c")],
    ]
    rows = format_preferences(
        create_turns_df(spark, chosen), create_turns_df(spark, rejected)
    ).collect()
    assert {row.conv_id: (row.status, row.shared_turns) for row in rows} == {
        1: ("identical", 2),
        2: ("unpaired", 0),
        3: ("unanswered", 1),
        None: ("usable", 0),
        5: ("usable", 2),
    }


def test_long_conversation_parts_concatenate_to_original(spark, tiny_slices):
    texts = [f"turn {number}" for number in range(300)]
    chosen = build_conversation(1, *texts)
    rejected = build_conversation(1, *texts[:131], "no", *texts[132:200])
    input_dfs = create_turns_df(spark, chosen), create_turns_df(spark, rejected)
    examples = format_preferences(*input_dfs, turns_per_part=16)
    parts = examples.sort("part").collect()
    assert len(parts) == 19 and {part.shared_turns for part in parts} == {131}
    assert "".join(part.prompt for part in parts) == render_chatml(chosen[:131])
    assert "".join(part.chosen for part in parts) == render_chatml(chosen[131:])
    assert "".join(part.rejected for part in parts) == render_chatml(rejected[131:])


def test_empty_input(spark):
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )
