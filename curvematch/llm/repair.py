"""Detect structural faults in conversations and repair them with minimum-cost edits, keeping an audit trail.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. Spark detects the
faults and encodes each row as one symbol. The dynamic program in `kernels.audits` then runs within bounded-length
segments (the `stretch` column) and again across each conversation's segments, so long conversations are repaired in
parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    expr,
    isnull,
    left,
    lit,
    right,
    rtrim,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from curvematch.llm.columns import map_texts
from curvematch.llm.kernels.audits import (
    CLOSING,
    OPENING,
    OTHER,
    UNUSABLE,
    choose_moves,
    list_moves,
)
from curvematch.llm.shuffles import store
from curvematch.llm.turns import (
    conversation_key,
    conversation_rows,
    with_turn_positions,
    turn_content_hash,
)
from curvematch.operators.ordering import Lag
from curvematch.runtime import union_all

ROWS_PER_STRETCH = 4096

WHITE_SPACE = " \t\n\v\f\r"

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_ROW_KEY = ["conv", "position"]

# Extract a segment's edits that consume an input row and those that emit an output row, respectively.
_INPUT_EDITS_SQL = "transform(regexp_extract_all(audit, '[DKR]', 0), (e, i) -> struct(e AS edit, n_taken + i + 1 AS position))"
_OUTPUT_EDITS_SQL = "transform(regexp_extract_all(audit, '[IKR]', 0), (e, i) -> struct(e AS edit, n_given + i AS new_turn))"


class ConversationRepair:
    """Repair `turns`, which must have `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Each row is assigned the first matching fault: *blank* if its text is only whitespace, *duplicate* if the same role
    and text occur earlier in the conversation, or *truncated* if it does not end in ".", "!" or "?".
    Roles are compared by their initial. The edit operations are Keep (cost 0), Reassign the role to user or assistant
    (2), Delete (3) and Insert an empty turn (2). Blank and duplicate rows are always deleted, and retaining a truncated
    row costs an extra 1. Cost ties are broken by the lexicographic order of the edit codes (D, I, K, R).

    Rows are ordered by turn (nulls first), with ties broken by role and text. Null roles and texts are treated as
    empty, and texts are only hashed, regardless of length. Rows with a null `conv_id` form a single conversation.
    `conversations` can supply additional ids; those without rows are reported as valid. Empty input produces no rows.
    """

    def __init__(self, turns: DataFrame, conversations: DataFrame | None = None):
        self._rows = conversation_rows(turns)
        self._conversations = conversations
        self._examined = store(_detect_faults(self._rows))
        self._stretches = store(
            _with_min_cost_transitions(store(_stretches(self._examined)))
        )

    def report(self) -> DataFrame:
        """Return one row per `conv_id` with a count for each of the `FAULT_TYPES` and the columns below.

        - `gaps`: the number of missing turn numbers between the minimum and the maximum.
        - `illegal`: the number of adjacent row pairs whose role initials are not su, ua or au.
        - `cost` and `audit`: the total edit cost and the ordered edit codes.
        """
        segments = self._stretches
        if self._conversations is not None:
            segments = union_all(
                [segments, self._conversations.select(conversation_key())]
            )
        counts = [
            expr(f"try_cast(ifnull(sum({name}), 0) AS bigint) AS {name}")
            for name in COUNT_COLUMNS
        ]
        summary = segments.groupBy("conv").agg(
            *counts, _concat_in_order("stretch", col("audit")).alias("audit")
        )
        return summary.select("conv.conv_id", *COUNT_COLUMNS, "audit")

    def turns(self) -> DataFrame:
        """Return the repaired rows: `conv_id`, `turn` (consecutive from 0), `role`, `text` and the `edit` code."""
        texts = (
            self._rows.withColumn("content", turn_content_hash())
            .drop("turn")
            .dropDuplicates(["conv", "content"])
        )
        retained = (
            _row_edits(self._stretches)
            .where("edit != 'D'")
            .join(self._examined.drop("turn"), _ROW_KEY, "left")
        )
        return union_all(
            [
                retained.join(texts, ["conv", "content"], "left"),
                _insertions(self._stretches),
            ]
        ).selectExpr(
            "conv.conv_id",
            "new_turn AS turn",
            "if(edit = 'K', role, if((n_repaired - new_turn) % 2 = 1, 'assistant', 'user')) AS role",
            "ifnull(text, '') AS text",
            "edit",
        )

    def edits(self) -> DataFrame:
        """Return the audit trail with one row per `edit`, for tracing how and why each row changed.

        Edits to input rows include the one-based `position`, `turn` and `fault`; these are null for insertions.
        `new_turn` is the turn number after repair, or null for deleted rows. No text is read.
        """
        input_edits = _row_edits(self._stretches).join(self._examined, _ROW_KEY, "left")
        edits = union_all([input_edits, _insertions(self._stretches)])
        return edits.select(
            "conv.conv_id", "position", "turn", "fault", "edit", "new_turn"
        )


def _detect_faults(rows: DataFrame) -> DataFrame:
    """Add each row's `fault` and the previous row's turn and role initial (`before`), and drop the text."""
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    scans = {"before": Lag(struct("turn", "initial"))}
    ordered = store(
        with_turn_positions(
            rows,
            scans,
            content=turn_content_hash(),
            initial=left("role", lit(1)),
            ending=last_char,
        )
    )
    first_seen = ordered.groupBy("conv", "content").agg(
        F.min("position").alias("position"), lit(True).alias("is_first")
    )
    fault_sql = """
        CASE WHEN ending = '' THEN 'blank'
             WHEN is_first IS NULL THEN 'duplicate'
             WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
    return ordered.join(first_seen.drop("content"), _ROW_KEY, "left").withColumn(
        "fault", expr(fault_sql)
    )


def _stretches(flagged_turns: DataFrame) -> DataFrame:
    """Aggregate turns into segments, each with its fault counts and candidate state transitions (`moves`)."""
    role_code = when(col("initial").isin(*"sua"), col("initial")).otherwise(OTHER)
    symbol = (
        when(isnull("fault"), role_code)
        .when(col("fault") == "truncated", upper(role_code))
        .otherwise(UNUSABLE)
    )
    start_marker = when(expr("position = 1"), OPENING)
    end_marker = when(expr("position = n_turns"), CLOSING)
    segments = flagged_turns.groupBy(
        "conv", expr(f"(position - 1) div {ROWS_PER_STRETCH} AS stretch")
    ).agg(
        expr("sum(greatest(CAST(turn AS decimal(20)) - before.turn - 1, 0)) AS gaps"),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULT_TYPES),
        expr(
            "count_if(before.initial || initial NOT IN ('su', 'ua', 'au')) AS illegal"
        ),
        _concat_in_order(
            "position", concat_ws("", start_marker, symbol, end_marker)
        ).alias("signature"),
    )
    transitions = map_texts(
        list_moves,
        "array<struct<audit string, source string, target string, cost long>>",
        "signature",
    )
    return segments.withColumn("moves", transitions).drop("signature")


def _with_min_cost_transitions(segments: DataFrame) -> DataFrame:
    """Add each segment's `audit` and `cost` in the optimal repair. Choosing it shuffles only a few values per segment.

    `n_taken` and `n_given` are the input and output row offsets, which let each segment number its rows independently.
    """
    costs = transform("moves", lambda transition: transition.dropFields("audit")).alias(
        "prices"
    )
    sizes = expr("transform(moves, move -> length(replace(move.audit, 'D'))) AS sizes")
    steps = sort_array(collect_list(struct("stretch", costs, sizes))).alias("steps")
    choices = map_texts(choose_moves, "array<int>", "steps.prices")
    best_paths = segments.groupBy("conv").agg(steps).withColumn("choices", choices)
    choices_sql = "zip_with(steps, choices, (step, choice) -> struct(step.stretch, choice, step.sizes[choice]))"
    conv_window = Window.partitionBy("conv")
    offsets = best_paths.selectExpr(
        "conv", f"inline({choices_sql}) AS (stretch, choice, size)"
    ).withColumns(
        {
            "n_taken": col("stretch") * ROWS_PER_STRETCH,
            "n_given": F.sum("size").over(conv_window.orderBy("stretch")) - col("size"),
            "n_repaired": F.sum("size").over(conv_window),
        }
    )
    return segments.join(offsets.hint("merge"), ["conv", "stretch"]).selectExpr(
        "* EXCEPT (moves, choice, size)",
        "moves[choice].audit AS audit",
        "moves[choice].cost AS cost",
    )


def _row_edits(segments: DataFrame) -> DataFrame:
    """Return the `edit` for each input `position`. The n-th retained row maps to the n-th non-inserted output row.

    Spark underestimates the result at one row per segment. Keep it on the left of an outer join to prevent a broadcast.
    """
    retained_first_sql = (
        "concat(filter(taking, t -> t.edit != 'D'), filter(taking, t -> t.edit = 'D'))"
    )
    pair_sql = "(t, g) -> struct(t.edit AS edit, t.position AS position, g.new_turn AS new_turn)"
    return segments.selectExpr(
        "conv",
        "n_repaired",
        f"{_INPUT_EDITS_SQL} AS taking",
        f"{_OUTPUT_EDITS_SQL} AS giving",
    ).selectExpr(
        "conv",
        "n_repaired",
        f"inline(zip_with({retained_first_sql}, filter(giving, g -> g.edit != 'I'), {pair_sql}))",
    )


def _insertions(segments: DataFrame) -> DataFrame:
    return segments.selectExpr(
        "conv", "n_repaired", f"inline({_OUTPUT_EDITS_SQL})"
    ).where("edit = 'I'")


def _concat_in_order(order_col: str, values: Column) -> Column:
    """Return an aggregate expression that concatenates `values` in ascending order of `order_col`."""
    return array_join(
        sort_array(collect_list(struct(order_col, values.alias("letters"))))["letters"],
        "",
    )
