"""Convert multi-party conversations into chat training text, using only DataFrame functions."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from hazegrid.llm.columns import interleave, part_spans, sanitized_text
from hazegrid.operators.ordering import with_group_position
from hazegrid.storage import snapshot

# Characters escaped in speaker names: the escape character, line terminators, and the zero-width space used to escape
# special tokens.
_NAME_ESCAPE_CHARS = "%\n\r\x0b\x0c\x85\u2028\u2029\u200b"


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a turn: `opening`, the role, a newline, the text and `closing`. Turns are separated by newlines."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant: str = "assistant"
    user: str = "user"
    named_user: str = "user name="  # followed by the speaker's name
    system: str = "system"

    def defused(self, text: Column) -> Column:
        """Escape special tokens by inserting a zero-width space, so that the text cannot inject a turn."""
        for token in (self.opening, self.closing):
            text = replace(text, lit(token), lit(f"{token[0]}\u200b{token[1:]}"))
        return text

    def role_of_user(self, name: Column) -> Column:
        """Build a user role, percent-encoding the name so distinct names stay distinct. A null name maps to `user`."""
        for character in _NAME_ESCAPE_CHARS:
            name = replace(name, lit(character), lit(quote(character)))
        return coalesce(
            concat(lit(self.named_user), self.defused(name)), lit(self.user)
        )


def _split_conversations(
    turns: DataFrame, is_system: Column, turns_per_part: int, context_turns: int
) -> DataFrame:
    """Split long conversations into parts by turn position, replicating some turns as `context` for later parts."""
    turn_counts = turns.groupBy("dialogue").count()
    long_conversations = snapshot(
        turn_counts.filter(col("count") > turns_per_part), "long-dialogues"
    )
    if long_conversations.isEmpty():
        return turns
    distinct_turns = turns.join(long_conversations, "dialogue", "left_semi").distinct()
    ranked = with_group_position(
        distinct_turns, ["dialogue"], ["unnumbered", "turn", "speaker", "text"]
    )
    position = col("position")
    first_part = expr(f"position div {turns_per_part}")
    context_end = when(
        ~(is_system & (position < context_turns)), position + context_turns
    )
    last_part = floor(least(context_end, col("group_size") - 1) / turns_per_part)
    exploded = ranked.withColumn(
        "part", explode(sequence(first_part, last_part))
    ).withColumn("context", col("part") > first_part)
    return turns.join(long_conversations, "dialogue", "left_anti").unionByName(
        exploded.select(turns.columns)
    )


def rotate_perspectives(
    conversations: DataFrame,
    speaker: str = "role",
    system_speaker: str = "system",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
    context_turns: int = 32,
) -> DataFrame:
    """Render each conversation (`conv_id`, `turn`, `speaker`, `text`) once per participant.

    The participant named in `perspective` gets the assistant role, all others become named users, and system turns
    keep the system role. `mask` lists the spans of `text` to train on, as end-exclusive code point offsets: the
    participant's messages, including the closing token.

    A conversation produces one row per participant, regardless of how its turns are numbered. Set `turns_per_part` if
    conversations may be too long for a single row. Longer ones are then split into numbered `part`s, with one row for
    each participant who speaks in that part. Each part is prefixed with context that is excluded from the mask: the
    system turns among the conversation's first `context_turns` turns, and the `context_turns` turns before the part.

    Unnumbered turns sort last, ties are broken by speaker and text, and exact duplicates are dropped. Null text is
    treated as empty. A null speaker is an anonymous user with no perspective, so a conversation with only anonymous and
    system turns produces no rows. Turns with a null `conv_id` are grouped into one conversation.
    """
    if context_turns < 0 or (turns_per_part is not None and turns_per_part < 1):
        raise ValueError(
            "turns_per_part must be positive, and context_turns not negative."
        )
    turns = conversations.select(
        struct("conv_id").alias(
            "dialogue"
        ),  # null-safe join key: structs match even if their fields are null
        lit(0).cast("long").alias("part"),
        isnull("turn").alias("unnumbered"),
        "turn",
        col(speaker).cast("string").alias("speaker"),
        sanitized_text().alias("text"),
        lit(False).alias("context"),
    )
    if turns_per_part:
        turns = _split_conversations(
            turns,
            col("speaker").eqNullSafe(system_speaker),
            turns_per_part,
            context_turns,
        )
    sorted_turns = sort_array(
        collect_set(struct("unnumbered", "turn", "speaker", "text", "context"))
    )
    trainable_turns = F.filter(
        "turns", lambda turn: ~turn["context"] & (turn["speaker"] != system_speaker)
    )
    perspectives = (
        turns.groupBy("dialogue", "part")
        .agg(sorted_turns.alias("turns"))
        .withColumn("perspective", explode(array_distinct(trainable_turns["speaker"])))
    )

    def is_assistant(turn: Column) -> Column:
        return turn["speaker"].eqNullSafe(col("perspective"))

    def render_header(turn: Column, index: Column) -> Column:
        role = (
            when(is_assistant(turn), template.assistant)
            .when(turn["speaker"] == system_speaker, template.system)
            .otherwise(template.role_of_user(turn["speaker"]))
        )
        return concat_ws(
            "", when(index > 0, "\n"), lit(template.opening), role, lit("\n")
        )

    rendered = perspectives.withColumns(
        {
            "headers": transform("turns", render_header),
            "bodies": transform(
                "turns",
                lambda turn: concat(
                    template.defused(turn["text"]), lit(template.closing)
                ),
            ),
        }
    )
    headers = col("headers")
    bodies = col("bodies")
    spans = part_spans(headers, bodies)
    loss_spans = zip_with(
        "turns",
        spans,
        lambda turn, span: when(is_assistant(turn) & ~turn["context"], span),
    )
    return rendered.select(
        "dialogue.conv_id",
        "perspective",
        "part",
        size("turns").alias("n_turns"),
        interleave(headers, bodies).alias("text"),
        array_compact(loss_spans).alias("mask"),
    )
