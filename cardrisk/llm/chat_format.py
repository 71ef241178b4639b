"""Chat training examples: every assistant turn with all turns before it as context.

A formatted turn is ``### <role>\\n<text>\\n</turn>\\n``. Inside roles and texts, ``\\``, ``#``
and ``<`` (in roles also line breaks) carry a backslash, so no text can close a turn or open another one, and taking
the backslashes away gives the original back. All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "### "
TURN_END = "\n</turn>\n"
# The role up to the first line break without a backslash, then the text.
TURN_PARTS = r"(?s)\A### ((?:[^\\\n]++|\\.)*+)\n(.*)\z"


def escaped(text: Column) -> Column:
    """Put a backslash before each character that a control string needs."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\\#<])", r"\\$1")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def training_examples(turns: DataFrame) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` rows into one example per assistant turn.

    Returns ``conv_id``, ``example`` (0, 1, ...), ``context`` (all preceding turns and the
    opening of the reply) and ``reply`` (its text and closing mark), of which only the
    reply is trained on. Turns after the last assistant turn, or all turns of a
    conversation without one, form a last example with an empty reply, so that no turn
    is lost. Rows are ordered by turn, then role and text; repeated rows each count as a
    turn. A null text or role counts as empty and a null conv_id is a conversation of its
    own. Extra columns are ignored. The contexts of a conversation grow with the square
    of its number of turns, as each reply needs everything said before it.
    """
    said = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    told = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    lines = F.transform("said", lambda s: F.struct(
        F.concat(F.lit(TURN_START), F.replace(escaped(s["role"]), F.lit("\n"), F.lit("\\\n")), F.lit("\n")).alias("open"),
        F.concat(escaped(s["text"]), F.lit(TURN_END)).alias("body"),
        (s["role"] == "assistant").alias("trained")))
    last = F.struct(F.lit("").alias("open"), F.lit("").alias("body"), F.lit(True).alias("trained"))
    open_end = ~F.element_at("lines", -1)["trained"]
    spots = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.element_at("lines", i)["trained"])
    before = F.transform(F.slice("lines", F.lit(1), F.col("spot") - 1), lambda t: F.concat(t["open"], t["body"]))
    return (told.select("conv_id", lines.alias("lines"))
            .withColumn("lines", F.when(open_end, F.concat("lines", F.array(last))).otherwise(F.col("lines")))
            .select("conv_id", "lines", F.posexplode(spots).alias("example", "spot"))
            .select("conv_id", "example",
                    F.concat(F.array_join(before, ""), F.element_at("lines", F.col("spot"))["open"]).alias("context"),
                    F.element_at("lines", F.col("spot"))["body"].alias("reply")))


def read_back(examples: DataFrame) -> DataFrame:
    """Recover each conversation from its examples: ``conv_id``, ``turns``, ``replies``, ``formatted_chars``.

    ``turns`` holds every role and text, parsed from the longest example; ``replies`` holds
    the text under the loss mask of each example, in order.
    """
    whole = F.concat("context", "reply")
    gathered = examples.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("whole"),
        F.array_sort(F.collect_list(F.struct("example", "reply"))).alias("replies"),
        F.sum(F.length("context") + F.length("reply")).alias("formatted_chars"))
    parts = F.filter(F.split("whole", TURN_END), lambda p: p != "")
    turns = F.transform(parts, lambda p: F.struct(
        unescaped(F.regexp_extract(p, TURN_PARTS, 1)).alias("role"),
        unescaped(F.regexp_extract(p, TURN_PARTS, 2)).alias("text")))
    replies = F.transform(F.filter("replies", lambda r: r["reply"] != ""), lambda r: unescaped(
        F.left(r["reply"], F.length(r["reply"]) - len(TURN_END))))
    return gathered.select("conv_id", turns.alias("turns"), replies.alias("replies"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and digest what the examples hold, one row per conversation.

    ``turns_sha256`` covers role and text of every turn, each followed by a line break;
    ``loss_sha256`` and ``loss_chars`` cover the text that is trained on.
    """
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (read_back(training_examples(turns))
            .withColumn("loss", F.array_join("replies", ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.col("formatted_chars").cast("long")))
