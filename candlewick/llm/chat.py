"""Format conversations as training examples, one per assistant turn with all preceding turns.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. In roles and texts, characters that
can start a control token (``<|im_end|>``, ``</s>``, ``[INST]`` and so on) are escaped as character
references. This prevents a text from injecting a turn, and is always reversible.
Only native DataFrame operations are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import alias_columns, collect_sorted_structs
from candlewick.llm.corpus import null_to_empty

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"

# Characters and their escape sequences, in the order they are applied.
_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {ROLE_END: "&#10;"}


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for char, escaped in escapes.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    for char, escaped in reversed(escapes.items()):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text


def expand_examples(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one training example for each ``target_role`` turn.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored.

    Returns ``conv_id``, ``n_turns`` (in the example), ``text``, ``is_last`` (whether it ends with
    the conversation's last turn) and the loss mask: the zero-based code point range
    ``[loss_start, loss_end)``, which covers exactly the reply. Earlier replies are context only.
    With ``keep_unanswered``, a conversation that does not end in a reply gets an extra row with an
    empty mask, so that no turn is dropped.

    Turns are ordered by ``turn``, nulls last, then by role and text. Null roles and texts are
    treated as empty, duplicate rows are kept as separate turns, and rows with a null ``conv_id``
    form one conversation. Nothing is truncated, so a whole conversation must fit in a single row.
    Each turn is shuffled once, and the prefixes are built after the shuffle.
    """
    role = null_to_empty("role")
    text = null_to_empty("text")
    normalized = turns.select("conv_id", "turn", *alias_columns(role=role, text=text))
    header = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), _ROLE_ESCAPES), F.lit(ROLE_END)
    )
    conversation_window = Window.partitionBy("conv_id")
    numbering_window = conversation_window.orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    formatted = normalized.withColumn(
        "n_turns", F.row_number().over(numbering_window)
    ).select(
        "conv_id",
        "n_turns",
        *alias_columns(
            is_reply=F.col("role") == target_role,
            head=header,
            body=_escape(F.col("text"), _TEXT_ESCAPES),
        ),
    )
    turn_window = conversation_window.orderBy("n_turns")
    turn_length = F.length("head") + F.length("body") + len(TURN_END)
    with_offsets = formatted.withColumns(
        {
            "loss_end": F.sum(turn_length).over(turn_window) - len(TURN_END),
            "is_last": F.lead("n_turns").over(turn_window).isNull(),
        }
    )
    loss_start = F.col("loss_end") - F.when(
        F.col("is_reply"), F.length("body")
    ).otherwise(0)
    ends_example = F.col("is_reply") | (F.col("is_last") & F.lit(keep_unanswered))
    example = F.struct("n_turns", loss_start.alias("loss_start"), "loss_end", "is_last")
    sorted_turns = collect_sorted_structs(
        "n_turns", F.concat("head", "body", F.lit(TURN_END)).alias("piece")
    )
    conversations = with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["piece"], "").alias("whole"),
        F.collect_list(F.when(ends_example, example)).alias("examples"),
    )
    prefix = F.left("whole", F.col("loss_end") + len(TURN_END)).alias("text")
    return conversations.select("conv_id", "whole", F.inline("examples")).select(
        "conv_id", "n_turns", prefix, "loss_start", "loss_end", "is_last"
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example back into an array of unescaped ``role`` and ``text`` structs."""

    def parse_turn(formatted_turn: Column) -> Column:
        parts = F.split(
            F.substr(formatted_turn, F.lit(len(TURN_START) + 1)), ROLE_END, 2
        )
        role = _unescape(parts[0], _ROLE_ESCAPES)
        body = _unescape(parts[1], _TEXT_ESCAPES)
        return F.struct(*alias_columns(role=role, text=body))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return _unescape(F.substr("text", start + 1, end - start), _TEXT_ESCAPES)
