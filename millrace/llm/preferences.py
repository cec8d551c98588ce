"""Convert chosen and rejected conversations into a shared prompt and two loss-masked completions."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tasks import map_rows
from millrace.llm.tokens import Encoder, get_vocabulary_path
from millrace.operators.execution import materialize
from millrace.operators.grouping import count_by
from millrace.operators.joins import join_lookup
from millrace.operators.stacking import union_with_labels
from millrace.operators.windows import with_row_number

_SIDES = ("chosen", "rejected")
_TURN_ORDER = ("turn", "role", "text")
_EXAMPLE_SCHEMA = (
    "conv_id long, part long, status string, shared_turns long, "
    "prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Format each turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    The two special tokens use the first two ids after the vocabulary, so input text cannot inject them.
    The loss mask covers the text and closing token of turns whose role is ``trained_role``.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def render(
        self, encoder: Encoder, turns: list[tuple[str, str]]
    ) -> tuple[str, list[int], list[bool]]:
        """Return the rendered text, token ids and loss mask for a list of (role, text) turns.

        The header and text are tokenized separately so that no token spans a mask boundary.
        """
        texts = []
        ids = []
        mask = []
        footer = encoder.encode("\n").tolist()
        for role, text in turns:
            header = [encoder.size, *encoder.encode(f"{role}\n").tolist()]
            body = [*encoder.encode(text).tolist(), encoder.size + 1]
            texts.append(f"{self.opening}{role}\n{text}{self.closing}\n")
            ids += header + body + footer
            mask += [False] * len(header) + [role == self.trained_role] * len(body)
            mask += [False] * len(footer)
        return "".join(texts), ids, mask


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary_path: str | None = None,
    turns_per_part: int = 256,
) -> DataFrame:
    """Build preference pairs from two tables of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each conversation's common prefix of ``shared_turns`` turns is rendered and tokenized once, as
    ``prompt`` and ``prompt_ids``. The remaining turns become ``chosen`` and ``rejected``, each with
    ``_ids`` and a loss ``_mask``. Each row covers at most ``turns_per_part`` turns to bound task memory;
    concatenate the texts, ids and masks in ``part`` order to reconstruct the full conversation.

    ``status`` is ``usable`` if both completions have a ``trained_role`` turn, ``identical`` if there are
    no completions, ``unpaired`` if a side is missing, and ``unanswered`` otherwise.

    Turns are ordered by ``turn`` (nulls first), then role and text; turn numbers need not match between
    sides. Duplicate rows are dropped, null text is treated as empty, a null role defaults to the
    template's ``missing_role``, and null ids form one conversation. Other columns are ignored.
    """
    turns = union_with_labels(
        "side",
        {
            "chosen": _clean_turns(chosen, template),
            "rejected": _clean_turns(rejected, template),
        },
    )
    parts = _chunk_conversations(turns, turns_per_part)
    with_status = parts.join(_compare_sides(parts, template, turns_per_part), "key")
    shared_encoder = Encoder.load(vocabulary_path or get_vocabulary_path()).shared(
        chosen.sparkSession
    )

    def render_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = shared_encoder()
        for conv_id, part, status, shared_turns, *sides in rows:
            sides = [[(turn["role"], turn["text"]) for turn in side] for side in sides]
            prompt_turns = max(shared_turns - part * turns_per_part, 0)
            prompt, prompt_ids, _ = template.render(encoder, sides[0][:prompt_turns])
            chosen_fields, rejected_fields = (
                template.render(encoder, side[prompt_turns:]) for side in sides
            )
            yield conv_id, part, status, shared_turns, prompt, prompt_ids, *chosen_fields, *rejected_fields

    return map_rows(
        with_status.select("key.*", "status", "shared_turns", *_SIDES),
        render_examples,
        _EXAMPLE_SCHEMA,
    )


def _clean_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    return turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce(F.make_valid_utf8("role"), F.lit(template.missing_role)).alias(
            "role"
        ),
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text"),
    )


def _chunk_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Collect each side's sorted turns, grouped by a ``key`` of conversation id and part.

    Only conversations that may span multiple parts get row numbers, so most text is shuffled once.
    """
    long_conversations = count_by(turns, "conv_id", name="rows").where(
        F.col("rows") > turns_per_part
    )
    turns = join_lookup(
        turns, materialize(long_conversations), "conv_id", keep_unmatched=True
    )
    long_conversation_turns = materialize(turns.where(F.isnotnull("rows")).distinct())
    numbered = with_row_number(
        long_conversation_turns, ["conv_id", "side"], _TURN_ORDER, "place"
    )
    part = F.coalesce(F.floor((F.col("place") - 1) / turns_per_part), F.lit(0))

    def collect_turns(side: str) -> Column:
        side_turn = F.when(F.col("side") == side, F.struct(*_TURN_ORDER))
        return F.sort_array(F.collect_set(side_turn)).alias(side)

    return (
        numbered.unionByName(turns.where(F.isnull("rows")), allowMissingColumns=True)
        .groupBy(F.struct("conv_id", part.alias("part")).alias("key"))
        .agg(*map(collect_turns, _SIDES))
    )


def _compare_sides(
    parts: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Return the conversation-level status and common prefix length for each part's ``key``."""

    def aggregate_position(
        agg_func: Callable[[Column], Column], position_in_part: Column
    ) -> Column:
        position = (
            F.nullif(position_in_part, F.lit(0)) + F.col("key.part") * turns_per_part
        )
        return agg_func(position).over(Window.partitionBy("key.conv_id"))

    def turns_differ(left: Column, right: Column) -> Column:
        return ~F.equal_null(left.dropFields("turn"), right.dropFields("turn"))

    def find_last_response(side: str) -> Column:
        roles = F.col(side)["role"]
        positions = F.transform(
            roles, lambda role, index: F.when(role == template.trained_role, index + 1)
        )
        return aggregate_position(F.max, F.array_max(positions))

    first_mismatch = aggregate_position(
        F.min, F.array_position(F.zip_with(*_SIDES, turns_differ), True)
    )
    chosen_turns, rejected_turns = (
        aggregate_position(F.max, F.size(side)) for side in _SIDES
    )
    has_chosen_response, has_rejected_response = (
        find_last_response(side) >= first_mismatch for side in _SIDES
    )
    status = (
        F.when(chosen_turns.isNull() | rejected_turns.isNull(), "unpaired")
        .when(first_mismatch.isNull(), "identical")
        .when(has_chosen_response & has_rejected_response, "usable")
        .otherwise("unanswered")
    )
    shared_turns = F.coalesce(first_mismatch - 1, chosen_turns)
    return parts.select(
        "key", status.alias("status"), shared_turns.alias("shared_turns")
    )
