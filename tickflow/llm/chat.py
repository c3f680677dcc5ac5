"""Conversations as training text, with a flag for the parts that count towards the loss."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
BROKEN = "broken"


@dataclass(frozen=True)
class ChatTemplate:
    """How a conversation is written, and which turns may follow each other.

    Every marker begins with ``<|``. Texts never hold that pair once they are
    escaped, so a text that looks like a marker stays a text.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    # State and role: next state.
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        (START, "system"): "system", (START, "user"): "user", ("system", "user"): "user",
        ("user", "assistant"): "assistant", ("assistant", "user"): "user"})
    finals: tuple[str, ...] = ("user", "assistant")


def escape(text: Column) -> Column:
    r"""Double every backslash and write ``<|`` as ``<\|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``valid`` and ``first_bad_turn``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``segments``
    are (text, loss) parts whose texts, joined, are the training text; only
    texts of learned roles carry the loss flag. A finite-state machine walks
    over the roles: ``first_bad_turn`` is the position, from 0, of the first
    role that may not stand there, or the number of turns if the conversation
    ends too early, and ``valid`` tells that there is none. Conversations
    that break the order are formatted all the same.

    Null roles and texts count as empty. Repeated turns stay and are ordered
    by turn (null first), role and text. Rows with a null ``conv_id`` are one
    conversation. An empty table gives no rows; extra columns are ignored. A
    conversation is one training text, so all its turns meet in one row.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    grouped = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns"))

    moves = F.create_map(*(F.lit(x) for (state, r), to in template.moves.items() for x in (f"{state} {r}", to)))
    step = F.struct(F.lit(START).alias("state"), F.lit(0).alias("good"))

    def advance(at: Column, turn: Column) -> Column:
        state = F.coalesce(moves[F.concat(at["state"], F.lit(" "), turn["role"])], F.lit(BROKEN))
        return F.struct(state.alias("state"), (at["good"] + F.when(state != BROKEN, 1).otherwise(0)).alias("good"))

    walk = F.aggregate("turns", step, advance)

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.turn), escape(turn["role"]), F.lit(template.text))
        parts = ((head, F.lit(False)), (escape(turn["text"]), turn["role"].isin(*template.learned)), (F.lit(template.end), F.lit(False)))
        return F.array(*(F.struct(t.alias("text"), loss.alias("loss")) for t, loss in parts))

    bad = F.when(~F.col("walk.state").isin(*template.finals), F.col("walk.good"))
    return grouped.withColumn("walk", walk).select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
        bad.isNull().alias("valid"), bad.alias("first_bad_turn"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a training text."""
    quoted = [m.replace("|", r"\|") for m in (template.turn, template.text, template.end)]
    turns = F.slice(F.split(formatted, quoted[0]), 2, F.greatest(F.size(F.split(formatted, quoted[0])) - 1, F.lit(0)))
    return F.transform(turns, lambda t: F.struct(
        unescape(F.split(t, quoted[1])[0]).alias("role"),
        unescape(F.split(F.split(t, quoted[1])[1], quoted[2])[0]).alias("text")))


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back and digest them, to compare them with their source.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_chars`` and ``loss_sha256`` cover the texts under the loss flag.
    """
    whole = formatted.withColumn("formatted", F.array_join("segments.text", ""))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = whole.select("conv_id", read_turns(F.col("formatted"), template).alias("turns"), learned.alias("learned"),
                        F.length("formatted").cast("long").alias("formatted_chars"), "valid", "first_bad_turn")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars", "valid", "first_bad_turn")
