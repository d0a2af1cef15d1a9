"""Conversations as training texts: windows of whole turns, with a mask of what to learn.

A turn is written ``<turn ROLE>TEXT</turn>`` and a line break. In roles and texts, a backslash
becomes ``\\b``, ``<`` becomes ``\\l`` and ``>`` becomes ``\\g``, so no text can end or begin a
turn, and every text can be read back exactly.

A window takes turns until its budget is full. Every window begins with the conversation's system
turn and repeats the last turns of the window before, so that an answer is learned with its
question; repeated turns are never learned again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>\n"
LEARNED_ROLE = "assistant"
MARK_TOKENS = 8  # <, turn, ROLE, >, </, turn, > and the line break
STRETCH_TURNS = 1024  # of a conversation, held in one row


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    return F.replace(F.replace(text, F.lit("<"), F.lit("\\l")), F.lit(">"), F.lit("\\g"))


def unescaped(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\g"), F.lit(">"))
    return F.replace(text, F.lit("\\b"), F.lit("\\"))


def _starts(tokens: Column, known: Column, opening: Column, system: Column, budget: int, history: int) -> Column:
    """array<struct(start, context)>: the first new turn of each window and how many turns before it are repeated.

    ``tokens`` are those of a stretch of turns, the first ``known`` of which were new before. ``opening``
    is 1 if it begins with the system turn, else 0; ``system`` are the tokens that this takes in later windows.
    """
    def add(state: Column, i: Column) -> Column:
        size = F.element_at(tokens, i)
        context, used, tail = F.lit(0), system + size, F.lit(0)
        for back in range(1, history + 1):
            tail = tail + F.element_at(tokens, F.greatest(i - back, F.lit(1)))
            fits = (i - back > opening) & (system + tail + size <= budget)
            fits = fits & (tail <= budget // 4) if back > 1 else fits
            context, used = F.when(fits, back).otherwise(context), F.when(fits, system + tail + size).otherwise(used)
        begun = F.array(F.struct(i.cast("int").alias("start"), context.cast("int").alias("context")))
        # A system turn is not left alone in the first window.
        more = (F.size(state["starts"]) > 0) & ((state["used"] + size <= budget) | (i == opening * 2))
        used = F.when(more, state["used"] + size).when((i == 1) & (opening == 1), size).otherwise(used)
        return F.struct(used.cast("long").alias("used"),
                        F.when(more, state["starts"]).otherwise(F.concat(state["starts"], begun)).alias("starts"))

    none = F.struct(F.lit(0).cast("long").alias("used"), F.array().cast("array<struct<start:int,context:int>>").alias("starts"))
    return F.aggregate(F.sequence(known + 1, F.size(tokens)), none, add, lambda s: s["starts"])


def chat_windows(conversations: DataFrame, budget: int = 2048, history: int = 2) -> DataFrame:
    """Windows of ``conversations`` (conv_id, turn, role, text), formatted.

    Columns: conv_id; window, from 0; context, how many of its turns repeat earlier ones; text;
    loss, the spans struct(start, end) to learn, in code points: texts of new assistant turns.

    A turn's tokens are estimated as a quarter of its text's characters, rounded up, plus eight for its
    marks. A window is closed when the next turn would exceed ``budget``, and after every
    ``STRETCH_TURNS`` turns; only a turn too long for any window exceeds it. The turn before a window's
    first new one is repeated if both fit, up to ``history`` turns while they take at most a quarter.
    Turns go by number; those with equal numbers by role and text, so repeated rows stay. Missing
    roles and texts count as empty. Rows without conv_id form one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    talk = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("at", F.row_number().over(talk))
    turn = F.struct("at", (F.col("role") == "system").alias("system"), (F.col("role") == LEARNED_ROLE).alias("learned"),
                    F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">")).alias("head"), escaped(F.col("text")).alias("body"))
    stretches = rows.groupBy("conv_id", F.floor((F.col("at") - 1) / STRETCH_TURNS).alias("stretch")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))

    along = Window.partitionBy("conv_id").orderBy("stretch")
    last = F.slice("turns", F.greatest(F.size("turns") - history + 1, F.lit(1)), F.lit(history))
    stretches = stretches.withColumns({"before": F.lag(last).over(along), "top": F.first(F.col("turns")[0]).over(along)})
    size = lambda t: (F.ceil(F.length(t["body"]) / 4) + MARK_TOKENS).cast("long")
    stretches = stretches.select(
        "conv_id", "stretch", "top", F.coalesce(F.size("before"), F.lit(0)).alias("known"),
        F.when(F.col("before").isNull(), F.col("turns")).otherwise(F.concat("before", "turns")).alias("turns"))
    stretches = stretches.withColumn("known", F.greatest("known", F.lit(0))).withColumn("tokens", F.transform("turns", size))
    opening = (F.col("top.system") & (F.col("stretch") == 0)).cast("int")
    system = F.when(F.col("top.system"), size(F.col("top"))).otherwise(0)
    stretches = stretches.withColumn("starts", _starts(F.col("tokens"), F.col("known"), opening, system, budget, history))
    so_far = F.sum(F.size("starts")).over(along) - F.size("starts")
    each = stretches.withColumn("so_far", so_far).select("*", F.posexplode("starts").alias("k", "own"))
    end = F.coalesce(F.get("starts", F.col("k") + 1)["start"], F.size("turns") + 1)
    first = F.col("own.start") - F.col("own.context")
    each = each.select("conv_id", (F.col("so_far") + F.col("k")).alias("window"), "top", F.col("own.context").alias("context"),
                       F.slice("turns", first, end - first).alias("turns"))
    again = F.col("top.system") & (F.col("window") > 0)
    each = each.select("conv_id", "window", (F.col("context") + again.cast("int")).alias("context"),
                       F.when(again, F.concat(F.array("top"), "turns")).otherwise(F.col("turns")).alias("turns"))
    grouped = each.withColumn("turns", F.transform("turns", lambda t, i: F.struct(
        (i >= F.col("context")).alias("new"), t["learned"].alias("learned"), t["head"].alias("head"), t["body"].alias("body"))))

    # The turns of a window are bounded by the budget, so lengths can be added up in a row.
    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        span = F.array(F.struct(start.cast("int").alias("start"), end.cast("int").alias("end")))
        return F.struct((end + len(END)).cast("int").alias("at"),
                        F.when(t["new"] & t["learned"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))
    return grouped.select(
        "conv_id", F.col("window").cast("int").alias("window"), "context",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.aggregate("turns", none, add, lambda s: s["loss"]).alias("loss"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its formatted windows say when read back.

    Columns: conv_id, n_turns, turns_sha256 (role, line break, text, line break of every turn),
    loss_chars and loss_sha256 (all text under the masks), formatted_chars (of all windows).
    """
    read = F.slice(F.split("text", END), F.col("context") + 1, F.greatest(F.size(F.split("text", END)) - 1 - F.col("context"), F.lit(0)))
    turns = F.transform(read, lambda t: F.concat(
        unescaped(F.regexp_extract(t, "^<turn ([^>]*)>", 1)), F.lit("\n"),
        unescaped(F.substring(t, F.instr(t, ">") + 1, F.length(t))), F.lit("\n")))
    learned = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    windows = chat_windows(conversations).select(
        "conv_id", "window", F.size(read).alias("n"), F.array_join(turns, "").alias("turns"),
        F.array_join(learned, "").alias("learned"), F.length("text").alias("chars"))
    whole = windows.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("all"),
        F.sum("chars").cast("long").alias("formatted_chars"))
    said, loss = (F.array_join(F.col("all")[part], "") for part in ("turns", "learned"))
    return whole.select("conv_id", F.col("n_turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
