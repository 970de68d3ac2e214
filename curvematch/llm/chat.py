"""Format conversations and build loss masks for fine-tuning, using only native Spark expressions.

The turns of a conversation are collected and sorted, consecutive turns with the same role are merged into one block,
and the blocks are concatenated. Control strings inside texts are escaped, which prevents turn injection and allows
every turn to be parsed back.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from curvematch.llm.columns import let, null_to_empty

# Arrays are first aggregated in chunks of this size to avoid copying a long conversation once per turn.
ITEMS_PER_PAGE = 128

# Opening and closing block markers for each role in the common instruction format.
INSTRUCTION_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: `begin`, then each block wrapped in its role's `markers`, with `separator` between merged turns.

    A block whose role has no markers is rendered as `other[0]`, the role name, `other[1]`, the texts, and `other[2]`.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=INSTRUCTION_MARKERS.copy
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    separator: str = "[SEP]"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        for (i, left), (j, right) in product(enumerate(self.controls), repeat=2):
            overlaps = any(
                right.startswith(left[start:]) for start in range(1, len(left))
            )
            if overlaps or len(left) < 2 or "\\" in left or i != j and left in right:
                raise ValueError(
                    f"the control strings {left!r} and {right!r} cannot be escaped and told apart"
                )

    @property
    def controls(self) -> list[str]:
        return [
            self.begin,
            self.separator,
            *self.other,
            *(marker for pair in self.markers.values() for marker in pair),
        ]

    def escape(self, text: Column) -> Column:
        """Double every backslash, and insert a backslash after the first character of every control string."""
        return regexp_replace(
            text, f"(?s)(?={_regex_alternation('\\', *self.controls)}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into the `role` and `text` of each turn."""
        end_pattern = _regex_alternation(
            self.other[2], *(suffix for _, suffix in self.markers.values())
        )
        blocks = array_remove(
            split(substr(formatted, lit(len(self.begin) + 1)), end_pattern), ""
        )
        delimiters = _regex_alternation(
            self.separator,
            self.other[1],
            *(prefix for prefix, _ in self.markers.values()),
        )

        def parse_block(block: Column) -> Column:
            role = self.unescape(
                substr(
                    substring_index(block, self.other[1], 1),
                    lit(len(self.other[0]) + 1),
                )
            )
            for name, (prefix, _) in self.markers.items():
                role = when(block.startswith(prefix), name).otherwise(role)
            texts = F.filter(split(block, delimiters), lambda _, i: i > 0)
            return transform(
                texts,
                lambda text: struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        return flatten(transform(blocks, parse_block))

    def read_trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by each span of the loss mask."""

        def extract_texts(utf8_bytes: Column) -> Column:
            excerpts = transform(
                loss_spans,
                lambda span: utf8_bytes.substr(span.start + 1, span.end - span.start),
            )
            return transform(
                excerpts, lambda excerpt: self.unescape(excerpt.cast("string"))
            )

        return let(formatted.cast("binary"), extract_texts)

    def pieces(self, turns: Column) -> Column:
        """Render a block of same-role turns as text pieces, each with a `trained` flag for the loss mask."""
        role = turns[0].role
        prefix, suffix = concat(
            lit(self.other[0]), self.escape(role), lit(self.other[1])
        ), lit(self.other[2])
        for name, markers in self.markers.items():
            prefix = when(role == name, markers[0]).otherwise(prefix)
            suffix = when(role == name, markers[1]).otherwise(suffix)

        def render_turn(turn: Column, i: Column) -> Column:
            marker = when(i == 0, prefix).otherwise(self.separator)
            return F.array(
                _make_text_piece(marker),
                _make_text_piece(self.escape(turn.text), role == self.trained_role),
            )

        return array_append(
            flatten(transform(turns, render_turn)), _make_text_piece(suffix)
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Return the `formatted` text and `loss_spans` (half-open UTF-8 byte ranges to train on) for each `conv_id`.

    Input rows have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Rows are ordered by turn, nulls
    last, with ties broken by role and text. Duplicate rows are kept. A null role or text is treated as empty, and rows
    with a null `conv_id` form one conversation. Empty input gives no rows.

    Each output row holds a whole conversation. If that could be too large, set `turns_per_segment` to split at
    multiples of that turn number before aggregation, producing one row per `conv_id` and `segment`.
    """
    template = template or ChatTemplate()
    group_keys = {"conv_id": col("conv_id")}
    if turns_per_segment:
        group_keys["segment"] = expr(f"turn div {turns_per_segment:d}")
    turn = struct(
        isnull("turn"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    grouped_turns = turns_df.groupBy(
        *(key.alias(name) for name, key in group_keys.items())
    )
    conversations_df = grouped_turns.agg(sort_array(collect_list(turn)).alias("turns"))
    blocks = _reduce_array(transform("turns", lambda x: F.array(x)), _append_blocks)
    pieces = array_prepend(
        flatten(transform(blocks, template.pieces)),
        _make_text_piece(lit(template.begin)),
    )
    return conversations_df.withColumn("pieces", pieces).select(
        *group_keys,
        array_join("pieces.text", "").alias("formatted"),
        let(col("pieces"), _compute_loss_spans).alias("loss_spans"),
    )


def _regex_alternation(*strings: str) -> str:
    return "|".join(map(re.escape, strings))


def _make_text_piece(text: Column, trained: Column | bool = False) -> Column:
    return struct(text.alias("text"), lit(trained).alias("trained"))


def _reduce_array(items: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Reduce an array with `merge`, an associative function that appends one array to another."""

    def reduce_in_chunks(array: Column) -> Column:
        empty = F.slice(array, 1, 0)
        chunk_starts = sequence(lit(1), size(array), lit(ITEMS_PER_PAGE))
        chunks = transform(
            chunk_starts, lambda start: F.slice(array, start, ITEMS_PER_PAGE)
        )
        partials = transform(
            chunks,
            lambda chunk: aggregate(
                chunk, empty, lambda acc, x: merge(acc, F.array(x))
            ),
        )
        return aggregate(partials, empty, merge)

    return let(items, reduce_in_chunks)


def _append_blocks(earlier: Column, later: Column) -> Column:
    """Concatenate two arrays of blocks (arrays of same-role turns), merging the boundary blocks if roles match."""
    last = try_element_at(earlier, lit(-1))
    first = later[0]
    before = F.slice(earlier, 1, size(earlier) - 1)
    after = F.slice(later, 2, size(later))
    merged = concat(before, F.array(concat(last, first)), after)
    return when(last[0].role == first[0].role, merged).otherwise(concat(earlier, later))


def _append_running_totals(earlier: Column, later: Column) -> Column:
    offset = zeroifnull(try_element_at(earlier, lit(-1)))
    return concat(earlier, transform(later, lambda total: total + offset))


def _compute_loss_spans(pieces: Column) -> Column:
    def build_spans(ends: Column) -> Column:
        trained_indices = F.filter(
            sequence(lit(1), size(pieces) - 1), lambda i: pieces[i].trained
        )
        return transform(
            trained_indices,
            lambda i: struct(ends[i - 1].alias("start"), ends[i].alias("end")),
        )

    return let(
        _reduce_array(
            transform(pieces, lambda piece: octet_length(piece.text)),
            _append_running_totals,
        ),
        build_spans,
    )
