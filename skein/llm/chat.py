r"""Formatting conversations into training windows with a loss mask.

A turn is written as ``<s>role``, a line break, the text and ``</s>`` with a line
break.  Control strings inside roles and texts get a backslash after their first
character (one more if they have some already), which reading back removes, so a
text can never end its own turn and is restored exactly.

Long conversations are cut into windows at turn borders.  Prefix sums of the
turns' words give each turn its place; a window holds the turns that begin in its
span, led by the conversation's system turn and by those last turns of the window
before that fit into the history budget.  A window stays within ``budget`` words
unless a single turn is longer than a span.  The loss mask covers each assistant
text once: where a turn is repeated as history it is masked out.

Turns are ordered by turn number, then role and text; repeated rows are turns of
their own.  A null role or text is empty.  Rows without a conversation id form
one conversation with a null id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strings with a meaning in chat templates: first character and rest.
_CONTROL = r"(/?s>|/?INST\]|</?SYS>>|\|im_start\|>|\|im_end\|>|\|endoftext\|>)"
TURN_END = "</s>\n"


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Inverse of :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _in_one_line(role: Column) -> Column:
    """A role's name without line breaks, which end it: ``%0A`` stands for one, ``%25`` for a percent sign."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _as_given(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def format_windows(turns: DataFrame, budget: int = 4096, history: int = 512, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per window: conversation, window number, formatted text, number of leading repeated turns, and loss spans.

    A loss span is the start (from 0) and length of characters to learn.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    ordered = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumns({"place": F.row_number().over(ordered), "words": _word_count(F.col("text")) + 1}).withColumn("end", F.sum("words").over(upto))
    leads = (F.col("place") == 1) & (F.col("role") == "system")
    whole = Window.partitionBy("conversation")
    span = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.coalesce(F.max(F.when(leads, F.col("words"))).over(whole), F.lit(0))) / 2))
    by_place = whole.orderBy("place")
    cut = placed.withColumns({"leads": leads, "start": F.col("end") - F.col("words"), "span": span}).withColumn("slot", F.floor(F.col("start") / F.col("span")))
    numbered = cut.withColumn("window", F.dense_rank().over(whole.orderBy("slot")) - 1)
    begins = F.when(F.coalesce(F.lag("window").over(by_place), F.lit(-1)) < F.col("window"), F.col("start"))
    next_start = F.min("begins").over(by_place.rowsBetween(1, Window.unboundedFollowing))
    reached = numbered.withColumn("begins", begins).withColumns({"next_start": next_start, "last": F.max("window").over(whole)})
    repeats = (
        F.when(F.col("leads"), F.sequence(F.lit(0), F.col("last")))
        .when(F.col("next_start") - F.col("start") <= history, F.array(F.col("window"), F.col("window") + 1))
        .otherwise(F.array("window"))
    )
    shown = reached.withColumn("shown", F.explode(repeats)).withColumn("repeated", F.col("shown") > F.col("window"))

    head = F.concat(F.lit("<s>"), escape(_in_one_line(F.col("role"))), F.lit("\n"))
    piece = shown.select("conversation", F.col("shown").alias("window"), "place", "repeated", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    piece = piece.withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
    before = F.sum(F.length("piece")).over(Window.partitionBy("conversation", "window").orderBy("place")) - F.length("piece")
    learned = (F.col("role") == "assistant") & ~F.col("repeated")
    spans = piece.withColumn("loss", F.when(learned, F.struct((before + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))))
    pieces = F.array_sort(F.collect_list(F.struct("place", "piece", "loss")))
    return (
        spans.groupBy("conversation", "window")
        .agg(pieces.alias("pieces"), F.sum(F.col("repeated").cast("int")).alias("n_repeated"))
        .select(
            F.col("conversation").alias(conversation), "window",
            F.array_join("pieces.piece", "").alias("formatted"),
            "n_repeated",
            F.filter("pieces.loss", lambda loss: loss.isNotNull()).alias("loss_spans"),
        )
    )


def read_windows(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Conversations restored from their windows: new turns (role, text) in order, learned text, formatted length."""
    parts = F.split("formatted", TURN_END, -1)
    new = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))
    opened = F.transform(new, lambda part: F.struct(
        _as_given(unescape(F.substring_index(F.substr(part, F.lit(4)), "\n", 1))).alias("role"),
        unescape(F.substr(part, F.locate("\n", part) + 1)).alias("text"),
    ))
    learned = F.transform("loss_spans", lambda span: unescape(F.substr(F.col("formatted"), (span["start"] + 1).cast("int"), span["length"].cast("int"))))
    each = windows.select(conversation, F.struct("window", opened.alias("turns"), F.array_join(learned, "").alias("learned")).alias("part"), F.length("formatted").alias("n"))
    merged = each.groupBy(conversation).agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("n").cast("long").alias("formatted_chars"))
    return merged.select(conversation, F.flatten("parts.turns").alias("turns"), F.array_join("parts.learned", "").alias("learned"), "formatted_chars")


def digest_conversations(restored: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Counts and digests of restored conversations, to compare them with their source."""
    told = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return restored.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
