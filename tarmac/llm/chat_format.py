"""Chat formatting by a grammar round trip.

Conversations are rendered with a template that a deterministic parser can
read back. The recovered turns are compared with the source; where they
differ, because a text holds the template's own marks, the texts are escaped
and rendered again until both are identical. Everything is a Spark SQL
expression.

Grammar: a conversation is a sequence of turns, and a turn is one of

    [INST] text [/INST]              user
    <s> text </s>                    assistant
    <<SYS>> text <</SYS>>            system
    [ROLE] name [NAME] text [/ROLE]  any other role

A mark inside a text gets a backslash after its first character; a mark that
already has some gets one more. The parser takes one away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPLATE = {
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("<s> ", " </s>"),
    "system": ("<<SYS>> ", " <</SYS>>"),
}
OTHER_OPEN, OTHER_NAME, OTHER_CLOSE = "[ROLE] ", " [NAME] ", " [/ROLE]"

MARKS = r"/?INST\]|/?s>|</?SYS>>|/?ROLE\]|NAME\]"
ESCAPABLE = rf"([\[<])(\\*)({MARKS})"
ESCAPED = rf"([\[<])\\(\\*)({MARKS})"
TURN = (r"(?s)\[INST\] .*? \[/INST\]|<s> .*? </s>|<<SYS>> .*? <</SYS>>"
        r"|\[ROLE\] .*? \[NAME\] .*? \[/ROLE\]")

LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPABLE, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def render_turn(role: Column, text: Column) -> Column:
    """One turn between the marks of its role."""
    rendered = F.concat(F.lit(OTHER_OPEN), role, F.lit(OTHER_NAME), text, F.lit(OTHER_CLOSE))
    for name, (opening, closing) in TEMPLATE.items():
        rendered = F.when(role == name, F.concat(F.lit(opening), text, F.lit(closing))).otherwise(rendered)
    return rendered


def between(turn: Column, opening: str, closing: str) -> Column:
    return F.substring(turn, F.lit(len(opening) + 1), F.length(turn) - len(opening) - len(closing))


def parse_turn(turn: Column) -> Column:
    """Role and text of a rendered turn."""
    inner = between(turn, OTHER_OPEN, OTHER_CLOSE)
    name = F.substring_index(inner, OTHER_NAME, 1)
    text = F.substring(inner, F.length(name) + len(OTHER_NAME) + 1, F.length(inner))
    parsed = F.struct(unescape(name).alias("role"), unescape(text).alias("text"))
    for role, (opening, closing) in TEMPLATE.items():
        parsed = F.when(turn.startswith(opening), F.struct(
            F.lit(role).alias("role"), unescape(between(turn, opening, closing)).alias("text"))).otherwise(parsed)
    return parsed


def split_turns(formatted: Column) -> Column:
    """The rendered turns of a formatted conversation."""
    return F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    return F.transform(split_turns(formatted), parse_turn)


def is_faithful(formatted: Column, turns: Column) -> Column:
    """Whether the parser reads all of ``formatted`` and finds exactly ``turns``."""
    return (F.concat_ws("", split_turns(formatted)) == formatted) & (read_turns(formatted) == turns)


def loss_spans(formatted: Column) -> Column:
    """Start and end of every assistant text, in code points, end exclusive."""
    opening, closing = TEMPLATE[LOSS_ROLE]
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(turn)
        span = F.struct((state["at"] + len(opening)).alias("start"), (end - len(closing)).alias("end"))
        return F.struct(end.alias("at"), F.when(turn.startswith(opening), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(split_turns(formatted), empty, step)["spans"]


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One formatted string for each conversation, with the spans that the loss covers.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns are ordered by ``turn``, then role and text, so
    repeated rows stay as repeated turns; a null ``turn`` comes first. Null
    roles and texts count as empty. Rows with a null ``conv_id`` form one
    conversation. An empty table gives an empty result.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = conversations.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", empty("role"), empty("text")))).alias("rows"))
    turns = rows.select("conv_id", F.transform("rows", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))
    plain = turns.withColumn("formatted", F.concat_ws("", F.transform("turns", lambda x: render_turn(x["role"], x["text"]))))
    escaped = F.concat_ws("", F.transform("turns", lambda x: render_turn(
        F.when(x["role"].isin(*TEMPLATE), x["role"]).otherwise(escape(x["role"])), escape(x["text"]))))
    faithful = is_faithful(F.col("formatted"), F.col("turns"))
    settled = plain.withColumn("formatted", F.when(faithful, F.col("formatted")).otherwise(escaped))
    checked = settled.withColumn("formatted", F.when(faithful, F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("no faithful rendering of conversation "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null"))))))
    return checked.select("conv_id", "formatted", loss_spans(F.col("formatted")).alias("loss_spans"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what the formatted conversations say, read back from them."""
    turns = read_turns(F.col("formatted"))
    spoken = F.concat_ws("", F.transform(turns, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))))
    loss = F.concat_ws("", F.transform("loss_spans", lambda x: unescape(
        F.substring(F.col("formatted"), x["start"] + 1, x["end"] - x["start"]))))
    return formatted.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                            F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
