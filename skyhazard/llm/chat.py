"""Chat formatting: repair the role sequence at minimum cost, then render the conversation for training.

The repair is optimal for conversations of any length. Long conversations are split into parts, and each part is
reduced to a state-to-state cost matrix. Only these small matrices are combined to find the states at part boundaries.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from skyhazard.llm.role_repair import (
    END,
    ROLES,
    START,
    RepairCosts,
    find_min_cost_path,
    compose_steps,
)
from skyhazard.llm.staging import broadcast_if_small
from skyhazard.session import spread
from skyhazard.sources.workspace import materialize

# Alternative role names used by public chat datasets.
ROLE_ALIASES = {
    "human": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "function": "tool",
}

_STEP_TYPE = (
    "array<struct<state: string, ways: array<struct<target: string, cost: double>>>>"
)
_RENDERED_TYPE = (
    "struct<text: string, roles: array<string>, assistant_spans: array<struct<start: long, end: long>>, "
    "n_turns: long, n_merged: long, n_relabelled: long, n_inserted: long, repair_cost: long>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message header, message footer and separator for merged turns. Defaults to ChatML."""

    header: str = "<|im_start|>{role}\n"
    footer: str = "<|im_end|>\n"
    joiner: str = "\n\n"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = 1024,
) -> DataFrame:
    """Render a table of ``(conv_id, turn, role, text)`` as one row per conversation and ``part``.

    ``text`` is the rendered output, ``roles`` lists the roles of the messages that start in it, and
    ``assistant_spans`` holds the character ranges of assistant text, for loss masking. The other columns report turn
    counts, edit counts and repair cost. Only conversations longer than ``part_turns`` turns have parts after 0;
    concatenating their texts in order gives the full conversation.

    All turns and their texts are preserved. Roles are trimmed and lowercased, and null or unknown roles are
    relabelled. Null text is treated as empty. Null turn numbers sort last, with ties broken by role, then text.
    Duplicate rows are separate turns. Rows with a null ``conv_id`` form one conversation. Empty input gives an empty
    result.
    """
    # Wrap conv_id in a struct to make the join key null-safe.
    keyed = turns.select(
        F.struct("conv_id").alias("chat"), _turn_struct(turns).alias("turn")
    )
    long_chats = materialize(
        keyed.groupBy("chat").count().where(F.col("count") > part_turns).select("chat")
    )
    lookup = broadcast_if_small(long_chats)
    unsplit = _group_turns_by_part(
        keyed.join(lookup, "chat", "left_anti").withColumn(
            "part", F.lit(0).cast("long")
        )
    )
    parts = unsplit.withColumns({"entry": F.lit(START), "goal": F.lit(END)})
    if not long_chats.isEmpty():
        split = materialize(
            _group_turns_by_part(
                _assign_parts(keyed.join(lookup, "chat", "left_semi"), part_turns)
            )
        )
        parts = parts.unionByName(
            split.join(_compute_boundary_states(split, costs), ["chat", "part"])
        )

    def render_part(roles: list, texts: list, start_state: str, end_state: str) -> dict:
        return render_turns(roles, texts, template, costs, start_state, end_state)

    rendered = _map_rows(
        render_part, _RENDERED_TYPE, "turns.role", "turns.text", "entry", "goal"
    )
    return parts.select("chat.conv_id", "part", rendered.alias("rendered")).select(
        "conv_id", "part", "rendered.*"
    )


def render_turns(
    roles: Sequence[str | None],
    texts: Sequence[str],
    template: ChatTemplate,
    costs: RepairCosts,
    start_state: str = START,
    end_state: str = END,
) -> dict:
    """Repair and render the turns between two states. The last footer is omitted unless ``end_state`` is ``END``."""
    end_marker = [END] if end_state == END else []
    cost, _, labels = find_min_cost_path(
        [costs.steps[role] for role in [*roles, *end_marker]], start_state, end_state
    )
    edits = [costs.edits[pair] for pair in zip([start_state, *labels], labels)]
    fragments = []
    message_roles = []
    spans = []
    length = 0
    state = start_state
    for edit, label, text in zip(edits, labels, [*texts, ""]):
        prefix = template.joiner if edit.merged else ""
        for speaker in () if edit.merged else (*edit.inserted, label):
            prefix += "" if state == START else template.footer
            if speaker != END:
                prefix += template.header.format(role=speaker)
                message_roles.append(speaker)
            state = speaker
        fragments += prefix, text
        length += len(prefix) + len(text)
        if label == "assistant" and text:
            spans.append((length - len(text), length))
    return {
        "text": "".join(fragments),
        "roles": message_roles,
        "assistant_spans": spans,
        "n_turns": len(roles),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(role != label for role, label in zip(roles, labels)),
        "n_inserted": sum(len(edit.inserted) for edit in edits),
        "repair_cost": int(cost),
    }


def _turn_struct(turns: DataFrame) -> Column:
    """Build a turn struct that sorts in conversation order."""
    role_names = {**{role: role for role in ROLES}, **ROLE_ALIASES}
    role_map = F.create_map(
        *(F.lit(name) for pair in role_names.items() for name in pair)
    )
    role = F.try_element_at(
        role_map, F.lower(F.btrim(turns["role"].cast("string"), F.lit(" \t\r\n")))
    )
    return F.struct(
        turns["turn"].isNull().alias("unnumbered"),
        turns["turn"].alias("number"),
        F.array_position(F.lit(["system", "user", "assistant", "tool"]), role).alias(
            "precedence"
        ),
        role.alias("role"),
        F.coalesce(turns["text"].cast("string"), F.lit("")).alias("text"),
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    return turns.groupBy("chat", "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Assign each turn a ``part`` using prefix sums within, then across, range partitions.

    Duplicate turns are shuffled as a single row with a count and expanded afterwards.
    """
    turn_counts = materialize(
        turns.groupBy("chat", "turn").agg(F.count("*").alias("copies"))
    )
    partitioned = turn_counts.repartitionByRange("chat", "turn")
    ranges = materialize(partitioned.withColumn("range", F.spark_partition_id()))

    def count_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum("copies").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("copies")

    range_counts = ranges.groupBy("chat", "range").agg(F.sum("copies").alias("copies"))
    offsets = materialize(
        range_counts.select(
            "chat", "range", count_preceding("range", "chat").alias("offset")
        )
    )
    indexed = ranges.join(broadcast_if_small(offsets), ["chat", "range"])
    indexed = indexed.withColumn(
        "first", F.col("offset") + count_preceding("turn", "chat", "range")
    )
    start = F.col("first")
    stop = F.col("first") + F.col("copies")
    part = F.col("part")
    part_ids = F.sequence(F.floor(start / part_turns), F.floor((stop - 1) / part_turns))
    n_copies = F.least(stop, (part + 1) * part_turns) - F.greatest(
        start, part * part_turns
    )
    repartitioned = spread(
        indexed.withColumn("part", F.explode(part_ids)), "chat", "part"
    )
    return repartitioned.select(
        "chat",
        "part",
        F.explode(F.array_repeat("turn", n_copies.cast("int"))).alias("turn"),
    )


def _compute_boundary_states(parts: DataFrame, costs: RepairCosts) -> DataFrame:
    """Compute each part's ``entry`` and ``goal`` states on the minimum-cost path through its conversation."""

    def compose_part_steps(roles: list) -> list:
        return list(compose_steps([costs.steps[role] for role in roles]).items())

    def find_boundaries(composed: list) -> list[tuple[str, str]]:
        steps = [
            {
                row["state"]: [tuple(edge.values()) for edge in row["ways"]]
                for row in step
            }
            for step in composed
        ]
        _, _, states = find_min_cost_path([*steps, costs.steps[END]], START, END)
        boundary_states = states[:-2]
        return list(zip([START, *boundary_states], [*boundary_states, END]))

    steps = parts.select(
        "chat",
        "part",
        _map_rows(compose_part_steps, _STEP_TYPE, "turns.role").alias("step"),
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("part", "step")))
    boundaries = _map_rows(
        find_boundaries, "array<struct<entry: string, goal: string>>", "steps"
    )
    chats = steps.groupBy("chat").agg(sorted_steps["step"].alias("steps"))
    return chats.select(
        "chat", F.posexplode(boundaries).alias("part", "states")
    ).select("chat", "part", "states.*")


def _map_rows(function: Callable, result_type: str, *columns: str) -> Column:
    """Apply a function to each row's values in an Arrow UDF, converting batches to Python in small slices."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield pa.array(
                    [
                        function(*row.values())
                        for row in batch[start : start + 256].to_pylist()
                    ],
                    arrow_type,
                )

    return F.arrow_udf(apply, spark_type)(F.struct(*columns))
