"""Chat formatting round trips. All turns are made up for the tests."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm.chat_format import conversation_digests, format_conversations, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"
MARKS = ["[INST]", "[/INST]", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[ROLE]", "[NAME]", "[/ROLE]", "\\", " ", "\n", "[", "<", "INST]", "é", "$1"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool [NAME]", ""]), st.lists(st.sampled_from(MARKS), max_size=6)), min_size=60, max_size=90))
def test_any_text_comes_back(spark, turns):
    rows = [(i // 4, i % 4, role, "".join(parts)) for i, (role, parts) in enumerate(turns)]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    found = formatted.select("conv_id", read_turns(formatted["formatted"]).alias("turns"), "formatted", "loss_spans").collect()
    for row in found:
        own = [(role, text) for conv, _, role, text in rows if conv == row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == own
        assert len(row["loss_spans"]) == sum(role == "assistant" for role, _ in own)


def test_nulls_repeats_and_no_rows(spark):
    rows = [(1, 0, None, None), (1, None, "user", "first"), (1, 1, "assistant", "a"), (1, 1, "assistant", "a"), (None, 0, "user", "x")]
    found = {r["conv_id"]: r for r in conversation_digests(format_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[None]["n_turns"]) == (4, 2, 1)
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
