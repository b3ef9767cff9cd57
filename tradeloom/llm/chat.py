"""Render conversations as training text with a loss mask, using a declarative template. Runs entirely in the JVM.

The template also defines a finite-state machine. Its states are `START` and the roles, each turn transitions to
that turn's role, and only the listed transitions are legal.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm.documents import evaluate_once, text_or_empty
from tradeloom.operators.lineage import checkpoint
from tradeloom.operators.skew import find_hot_keys, is_hot_key
from tradeloom.operators.windows import (
    ROW_NUMBER,
    group_aggregate,
    with_window_aggregates,
)

START = None


class Role(NamedTuple):
    """The markers around a role's text, and whether the text and its closing marker contribute to the loss."""

    opening: str
    closing: str
    loss: bool = False
    closing_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The turn markers and allowed role transitions of a chat format.

    A turn with an unknown role is rendered with the markers of `other`, and its text is prefixed with the role
    name and `name_end`. Within texts, the `escape` character, each marker and each `reserved` string (such as a
    tokenizer's special tokens) are encoded as `escape`, a number and `;`. Only `begin` may be empty.
    """

    begin: str
    roles: Mapping[str, Role]
    transitions: Mapping[str | None, Sequence[str]]
    final_roles: Sequence[str]
    other: Role = Role("[ROLE]", "[/TURN]")
    name_end: str = "[/ROLE]"
    reserved: Sequence[str] = ()
    escape: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self):
        if len(self.escape) != 1 or self.escape in "0123456789;":
            raise ValueError(
                "The escape must be one character other than a digit or a semicolon."
            )
        if len({role.opening for role in self.all_roles()}) <= len(self.roles):
            raise ValueError("Each role needs its own opening marker.")
        referenced_roles = {
            role
            for state, roles in self.transitions.items()
            for role in [state, *roles, *self.final_roles]
        }
        if referenced_roles - {START, *self.roles}:
            raise ValueError(
                "Transitions and final roles must name roles of the template."
            )
        for control in self._controls()[1:]:
            if (
                self.escape in control
                or ";" in control
                or not control.strip("0123456789")
            ):
                raise ValueError(
                    f"The control string {control!r} could not be told from an escape."
                )
        for marker, other in product(self.markers(), repeat=2):
            overlapping = any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if overlapping or (marker in other and marker != other):
                raise ValueError(
                    f"The marker {marker!r} could not be told from the text around it."
                )

    def all_roles(self) -> list[Role]:
        """Return the configured roles followed by the fallback role `other`."""
        return [*self.roles.values(), self.other]

    def markers(self) -> list[str]:
        """Return all distinct markers."""
        role_markers = (
            marker
            for role in self.all_roles()
            for marker in (role.opening, role.closing)
        )
        return list(
            dict.fromkeys([*filter(None, [self.begin]), *role_markers, self.name_end])
        )

    def escaped(self, text: Column) -> Column:
        """Escape all markers, reserved strings and escape characters in `text`."""
        for index, control in enumerate(self._controls()):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{index};"))
        return text

    def unescaped(self, text: Column) -> Column:
        """Unescape `text`. This is the exact inverse of `escaped`."""
        for index, control in reversed(list(enumerate(self._controls()))):
            text = F.replace(text, F.lit(f"{self.escape}{index};"), F.lit(control))
        return text

    def _controls(self) -> list[str]:
        return [self.escape, *self.markers(), *self.reserved]


INSTRUCTION_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[REPLY]", "</s>", loss=True),
    },
    transitions={
        START: ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user"],
    },
    final_roles=["assistant"],
)

CHATML_TEMPLATE = ChatTemplate(
    begin="",
    roles={
        name: Role(
            f"<|im_start|>{name}\n",
            "<|im_end|>\n",
            loss=name == "assistant",
            closing_loss=name == "assistant",
        )
        for name in ("system", "user", "assistant", "tool")
    },
    transitions={
        **INSTRUCTION_TEMPLATE.transitions,
        "assistant": ["user", "tool"],
        "tool": ["tool", "assistant"],
    },
    final_roles=["assistant"],
    reserved=["<|im_start|>", "<|im_end|>", "<|endoftext|>"],
)


def format_segments(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Render rows with `conv_id`, `turn`, `role` and `text` as text segments. Conversations may be of any size.

    Each segment has `conv_id`, its turn's 1-based `position`, its `part` within the turn, `text`, `loss` and the
    turn's `fault`: null, `unknown_role`, `illegal_transition` or `unfinished` (the last turn's role is not final).
    Invalid turns are still emitted so that the caller can decide what to drop.

    Turns are ordered by `turn`, nulls last, then by role and text; duplicate rows are separate turns. A null text
    is treated as empty, a null role as an unknown role with an empty name, and null ids form one conversation.
    Texts are never truncated, other columns are ignored, and empty input produces no segments.
    """
    role = F.col("role")
    previous_role = F.col("previous_role")
    normalized = turns.select(
        "conv_id",
        "turn",
        F.coalesce(role, F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )

    is_legal_transition = F.lit(False)
    for state, next_roles in template.transitions.items():
        is_legal_transition |= previous_role.eqNullSafe(state) & role.isin(
            list(next_roles)
        )
    is_known_role = role.isin(list(template.roles))
    fault = (
        F.when(~is_known_role, "unknown_role")
        .when(~is_legal_transition, "illegal_transition")
        .when(F.col("is_last") & ~role.isin(list(template.final_roles)), "unfinished")
    )

    def get_role_field(field: str) -> Column:
        value = F.lit(getattr(template.other, field))
        for name, role_config in template.roles.items():
            value = F.when(role == name, getattr(role_config, field)).otherwise(value)
        return value

    header = F.concat_ws(
        "",
        F.when(F.col("position") == 1, template.begin),
        get_role_field("opening"),
        F.when(
            ~is_known_role, F.concat(template.escaped(role), F.lit(template.name_end))
        ),
    )
    parts = [
        (header, F.lit(False)),
        (template.escaped(F.col("text")), get_role_field("loss")),
        (get_role_field("closing"), get_role_field("closing_loss")),
    ]
    segments = F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts)
    )
    return (
        _add_turn_positions(normalized)
        .select(
            "conv_id",
            "position",
            fault.alias("fault"),
            F.posexplode(segments).alias("part", "segment"),
        )
        .select("conv_id", "position", "part", "segment.text", "segment.loss", "fault")
    )


def assemble_conversations(
    segments: DataFrame, turns_per_row: int | None = None
) -> DataFrame:
    """Return each conversation's `formatted` text, ordered `segments` (text, loss) and first `fault`.

    By default a whole conversation must fit in one row. With `turns_per_row`, it is split into rows of at most
    that many turns, identified by a 0-based `page` column.
    """
    page_columns = (
        [F.expr(f"(position - 1) div {turns_per_row} AS page")] if turns_per_row else []
    )
    grouped = segments.groupBy("conv_id", *page_columns).agg(
        F.sort_array(
            F.collect_list(F.struct("position", "part", "text", "loss", "fault"))
        ).alias("segments")
    )
    return grouped.selectExpr(
        "* EXCEPT (segments)",
        "array_join(segments.text, '') AS formatted",
        "transform(segments, segment -> struct(segment.text AS text, segment.loss AS loss)) AS segments",
        "get(array_compact(segments.fault), 0) AS fault",
    )


def parse_turns(
    formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Parse `formatted` text back into an array of (role, text), using only its markers."""
    opening_pattern = "|".join(re.escape(role.opening) for role in template.all_roles())

    def strip_markers(turn: Column, role: Role) -> Column:
        return F.substr(
            turn,
            F.lit(len(role.opening) + 1),
            F.length(turn) - len(role.opening) - len(role.closing),
        )

    def parse_turn(turn: Column) -> Column:
        fields = F.split(
            strip_markers(turn, template.other), re.escape(template.name_end)
        )
        for name, role in template.roles.items():
            known_role_fields = F.array(
                template.escaped(F.lit(name)), strip_markers(turn, role)
            )
            fields = F.when(turn.startswith(role.opening), known_role_fields).otherwise(
                fields
            )
        unescaped = F.transform(fields, lambda field: template.unescaped(field))
        return evaluate_once(
            unescaped,
            lambda pair: F.struct(pair[0].alias("role"), pair[1].alias("text")),
        )

    chunks = F.split(formatted, f"(?={opening_pattern})")
    return F.transform(
        F.filter(chunks, lambda chunk: ~chunk.isin("", template.begin)), parse_turn
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Concatenate the unescaped text of the segments that contribute to the loss, in order and without separators."""
    loss_segments = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(
        F.transform(loss_segments, lambda segment: template.unescaped(segment["text"])),
        "",
    )


def _add_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's `position`, `previous_role` and `is_last`. Very large conversations are split across tasks."""
    order = [F.asc_nulls_last("turn"), "role", "text"]
    hot_keys = find_hot_keys(turns, ["conv_id"])
    is_hot = is_hot_key(["conv_id"], hot_keys)
    window = Window.partitionBy("conv_id").orderBy(*order)
    regular_turns = turns.filter(~is_hot).withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "previous_role": F.lag("role").over(window),
            "is_last": F.lead("role").over(window).isNull(),
        }
    )
    if not hot_keys:
        return regular_turns
    hot_turns = with_window_aggregates(
        turns.filter(is_hot),
        ["conv_id"],
        order,
        hot_keys,
        position=ROW_NUMBER,
        turns=group_aggregate("sum", "1"),
    )
    hot_turns = checkpoint(hot_turns.withColumn("conversation", F.struct("conv_id")))
    previous_roles = hot_turns.selectExpr(
        "conversation", "position + 1 AS position", "role AS previous_role"
    )
    with_previous_role = hot_turns.join(
        previous_roles, ["conversation", "position"], "left"
    )
    return regular_turns.unionByName(
        with_previous_role.selectExpr(
            "* EXCEPT (conversation, turns)", "position = turns AS is_last"
        )
    )
