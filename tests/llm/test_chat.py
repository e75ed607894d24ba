"""All chat turns in these tests are synthetic."""

import heapq
import random
from itertools import product

from skyhazard.llm import jobs
from skyhazard.llm.chat import ChatTemplate, format_conversations, render_turns
from skyhazard.llm.role_repair import (
    END,
    ALLOWED_TRANSITIONS,
    ROLES,
    START,
    RepairCosts,
    is_valid_sequence,
)
from tests.llm.corpora import assert_rows, read_sample_rows, with_clashing_columns
from tests.support import sample_dir

COMPACT_TEMPLATE = ChatTemplate(header="<{role:.1}:", footer=">", joiner="+")


def turns(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def dijkstra_edit_cost(roles, costs):
    """Return the minimum cost of repairing the role sequence, using Dijkstra's algorithm over single edits."""
    queue, visited = [(0, 0, START)], set()
    while True:
        cost, position, state = heapq.heappop(queue)
        if position == len(roles) and END in ALLOWED_TRANSITIONS[state]:
            return cost
        if (position, state) in visited:
            continue
        visited.add((position, state))
        for role in ROLES:
            if role in ALLOWED_TRANSITIONS[state]:
                heapq.heappush(queue, (cost + costs.insert, position, role))
            if position < len(roles) and (
                role in ALLOWED_TRANSITIONS[state] or role == state
            ):
                edit_cost = costs.relabel * (role != roles[position]) + costs.merge * (
                    role not in ALLOWED_TRANSITIONS[state]
                )
                heapq.heappush(queue, (cost + edit_cost, position + 1, role))


def test_all_short_sequences_get_valid_minimum_cost_repair():
    for costs, length in product(
        [RepairCosts(), RepairCosts(9, 1, 4), RepairCosts(2, 7, 1)], range(1, 5)
    ):
        for roles in product([*ROLES, None], repeat=length):
            result = render_turns(roles, "WXYZ"[:length], COMPACT_TEMPLATE, costs)
            edits = result["n_merged"], result["n_inserted"], result["n_relabelled"]
            assert result["repair_cost"] == dijkstra_edit_cost(roles, costs)
            assert (
                result["repair_cost"]
                == costs.merge * edits[0]
                + costs.insert * edits[1]
                + costs.relabel * edits[2]
            )
            assert is_valid_sequence([START, *result["roles"], END])
            assert "".join(filter(str.isupper, result["text"])) == "WXYZ"[:length]


def test_known_repairs_and_edge_case_rows(spark):
    rows = [
        *[(1, 0, "system", "A"), (1, 5, " Human", "B"), (1, 9, "GPT", "C")],
        *[(2, 0, "user", "A"), (2, 0, "user", "A"), (2, 1, "assistant", None)],
        *[(3, 0, "assistant", "A")],
        *[(4, 0, "user", "A"), (4, 1, None, "B"), (4, None, "user", "C")],
        *[(5, 0, "assistant", "B"), (5, 0, "user", "A" * 300_000)],
        *[(None, 1, "narrator", "B"), (None, 0, "user", "")],
    ]
    expected = [
        (1, 0, "<s:A><u:B><a:C>", 0),
        (2, 0, "<u:A+A><a:>", 3),
        (3, 0, "<u:><a:A>", 4),
        (4, 0, "<u:A><a:B><u:C><a:>", 9),
        (5, 0, f"<u:{'A' * 300_000}><a:B>", 0),
        (None, 0, "<u:><a:B>", 5),
    ]
    assert_rows(
        format_conversations(turns(spark, rows), COMPACT_TEMPLATE),
        "conv_id part text repair_cost",
        expected,
    )
    assert format_conversations(turns(spark, [])).isEmpty()


def test_splitting_long_conversations_preserves_repair(spark):
    rng = random.Random(0)
    turn_counts = {1: 200, 2: 8, 3: 7, None: 29}
    rows = [
        (conv_id, n // 2, rng.choice([*ROLES, None]), f"é{n}")
        for conv_id, n_turns in turn_counts.items()
        for n in range(n_turns)
    ]
    turns_df = turns(spark, rows + [(1, 40, "user", "again")] * 30)
    parts = (
        format_conversations(turns_df, COMPACT_TEMPLATE, part_turns=7)
        .orderBy("part")
        .collect()
    )

    assert max(part.n_turns for part in parts) == 7
    for unsplit in format_conversations(turns_df, COMPACT_TEMPLATE).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        assert [part.part for part in conv_parts] == list(
            range(-(-unsplit.n_turns // 7))
        )
        assert "".join(part.text for part in conv_parts) == unsplit.text
        assert sum(part.repair_cost for part in conv_parts) == unsplit.repair_cost


def test_job_assistant_spans_match_assistant_text(spark):
    rows = sorted(
        read_sample_rows("conversations"), key=lambda row: (row["conv_id"], row["turn"])
    )
    result = (
        jobs.formatted_chats(spark, sample_dir("sf0.01")).orderBy("conv_id").collect()
    )
    span_texts = [
        chat.text[start:end] for chat in result for start, end in chat.assistant_spans
    ]
    assert span_texts == [
        row["text"] for row in rows if row["role"] == "assistant" and row["text"]
    ]
    assert sum(chat.n_turns for chat in result) == len(rows)
    assert all(
        chat.text.startswith("<|im_start|>") and chat.text.endswith("<|im_end|>\n")
        for chat in result
    )
