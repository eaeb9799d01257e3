"""Chat formatting: conversations as training windows with a loss mask.

A conversation that fits the budget becomes one text, a longer one several. Each
window takes turns until the next one would exceed the budget. The next window
opens with the system turn and with turns before its first own one: the last few,
and before an answer all from its question on, as far as they fit. The mask covers
each assistant text once, in the window that owns it.

    <|turn|>role<|text|>words of the turn<|end|>

Control strings inside roles and texts get a backslash after their first
character, which ``unescape`` takes away again, so markers stay unambiguous and
no text can pass for control.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What may follow "<" or "[" in a control string, of this template or of common tokenizers.
CONTROL = r"\||/?s>|unk>|pad>|/?SYS>|/?INST\]"
TURNS_PER_CHUNK = 4096
# Budgets in a segment, the part of a conversation that one task cuts into windows.
BUDGETS_PER_SEGMENT = 16


def escape(text: Column) -> Column:
    """Text whose control strings carry one more backslash after their first character."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL})", r"$1$2")


def count_tokens(text: Column) -> Column:
    """Words and marks of a text, with five for the turn's own markers."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]")) + 5


def _placed(turns: DataFrame) -> DataFrame:
    """Adds ``start``: the tokens of all earlier turns of the conversation.

    Long conversations are summed in chunks of turns, so no task holds all of one.
    """
    chunked = turns.withColumn("chunk", F.coalesce(F.floor(F.col("turn") / TURNS_PER_CHUNK), F.lit(-1)))
    sums = chunked.groupBy("conv", "chunk").agg(F.sum("tokens").alias("sum"))
    before = Window.partitionBy("conv").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("conv", "chunk", F.sum("sum").over(before).alias("offset")).where("offset is not null")
    within = Window.partitionBy("conv", "chunk").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    inner = chunked.withColumn("inner", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
    same = inner["conv"].eqNullSafe(offsets["conv"]) & (inner["chunk"] == offsets["chunk"])
    start = F.col("inner") + F.coalesce(F.col("offset"), F.lit(0))
    return inner.join(offsets, same, "left").select(inner["conv"], "role", "text", "tokens", start.alias("start"))


def _cuts(turns: Column, floor: Column, max_tokens: int, history_tokens: int) -> Column:
    """Where the windows of a segment begin: (``own``, ``shown``), the starts of their own and of all their turns.

    A window spans the tokens from ``shown`` to the end of its last turn. Nothing
    before ``floor`` is repeated.
    """
    number = lambda value: F.lit(value).cast("long")
    no_cuts = F.expr("cast(array() as array<struct<own:bigint,shown:bigint>>)")
    state = F.struct(number(0).alias("shown"), number(-1).alias("asked"), number(-1).alias("last"), no_cuts.alias("cuts"))

    def step(state: Column, t: Column) -> Column:
        end = t["start"] + t["tokens"]
        room = end - max_tokens
        near = F.greatest(t["start"] - history_tokens, room)
        question = F.when(state["asked"] >= room, state["asked"]).when(state["last"] >= room, state["last"])
        back = F.when((t["role"] == "assistant") & (state["last"] >= 0), F.least(near, question)).otherwise(near)
        shown = F.least(F.greatest(back, floor), t["start"])
        full = (F.size(state["cuts"]) == 0) | ((end - state["shown"] > max_tokens) & (t["start"] > state["shown"]))
        opening = t["start"] < floor
        cut = F.struct(t["start"].alias("own"), F.when(opening, t["start"]).otherwise(shown).alias("shown"))
        begins = t["own"] & full
        return F.struct(
            F.when(begins, F.when(opening, floor).otherwise(shown)).otherwise(state["shown"]).alias("shown"),
            F.when(t["role"] == "user", t["start"]).otherwise(state["asked"]).alias("asked"),
            t["start"].alias("last"),
            F.when(begins, F.array_append(state["cuts"], cut)).otherwise(state["cuts"]).alias("cuts"),
        )

    return F.aggregate(turns, state, step, lambda state: state["cuts"])


def format_conversations(
    df: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 256,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per window: ``key``, ``window`` (its order), ``formatted``, ``loss``, ``repeated``.

    ``loss`` lists (start, length) of the characters to train on; ``repeated`` is
    the number of leading turns that earlier windows own. Own and repeated turns
    hold at most ``max_tokens`` together, except that a turn too long for that has
    a window of its own; the system turn comes on top. A window repeats turns of up
    to ``history_tokens``, and more where an answer's question needs it. Null roles
    and texts count as empty. Rows with the same turn number follow in order of role
    and text, a null turn number goes first, and a null key is one conversation.

    Very long conversations are cut into segments first, so no task holds all of one.
    """
    if not 0 <= history_tokens < max_tokens / 2:
        raise ValueError("max_tokens must exceed twice history_tokens")
    segment_tokens = BUDGETS_PER_SEGMENT * max_tokens
    turns = df.select(
        F.col(key).alias("conv"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("tokens", count_tokens(F.col("text")).cast("long"))
    opening = (F.col("start") == 0) & (F.col("role") == "system")
    segment = F.floor(F.col("start") / segment_tokens)
    # The next segment can repeat turns that start within a budget before it.
    again = ~opening & (F.col("start") >= (segment + 1) * segment_tokens - max_tokens)
    own_place = F.struct(segment.alias("segment"), F.lit(True).alias("own"))
    next_place = F.struct((segment + 1).alias("segment"), F.lit(False).alias("own"))
    placed = _placed(turns).select(
        "conv", "start", "tokens", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"), opening.alias("opening"),
        F.explode(F.when(again, F.array(own_place, next_place)).otherwise(F.array(own_place))).alias("place"),
    )
    entry = F.struct("start", F.col("place.own").alias("own"), "role", "text", "tokens")
    segments = placed.groupBy("conv", F.col("place.segment").alias("segment")).agg(
        F.sort_array(F.collect_list(entry)).alias("turns"), F.max(F.when(F.col("opening"), F.col("tokens"))).alias("opening_tokens")
    )
    floor = F.coalesce(F.col("opening_tokens"), F.col("turns")[0]["start"])
    cut = segments.withColumn("floor", floor).withColumn("cuts", _cuts(F.col("turns"), F.col("floor"), max_tokens, history_tokens))

    def window(this: Column, k: Column) -> Column:
        until = F.get(F.col("cuts"), k + 1)["own"]
        shown = F.filter("turns", lambda t: (t["start"] >= this["shown"]) & (until.isNull() | (t["start"] < until)))
        entry = lambda t: F.struct((t["start"] >= this["own"]).alias("own"), t["role"].alias("role"), t["text"].alias("text"))
        return F.struct(this["own"].alias("window"), F.transform(shown, entry).alias("turns"))

    windows = cut.select(
        "conv", F.col("opening_tokens").isNotNull().alias("in_first"), F.explode(F.transform("cuts", window)).alias("place")
    ).select("conv", "in_first", "place.window", "place.turns")
    system = placed.where("opening").select(
        F.col("conv").alias("system_conv"), F.struct(F.lit(False).alias("own"), "role", "text").alias("system")
    )
    has_system = (F.col("in_first") & (F.col("window") == 0)) | F.col("system").isNull()
    whole = windows.join(system, F.col("conv").eqNullSafe(F.col("system_conv")), "left").withColumn(
        "turns", F.when(has_system, F.col("turns")).otherwise(F.concat(F.array("system"), "turns"))
    )
    head = lambda t: F.lit(len(TURN) + len(TEXT)) + F.length(t["role"])
    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("loss"))
    target = lambda state, t: F.struct((state["at"] + head(t)).alias("start"), F.length(t["text"]).alias("length"))
    step = lambda state, t: F.struct(
        (state["at"] + head(t) + F.length(t["text"]) + len(END)).alias("at"),
        F.when(t["own"] & (t["role"] == "assistant"), F.array_append(state["loss"], target(state, t)))
        .otherwise(state["loss"])
        .alias("loss"),
    )
    written = lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END))
    return whole.select(
        F.col("conv").alias(key),
        "window",
        F.array_join(F.transform("turns", written), "").alias("formatted"),
        F.aggregate("turns", nothing, step, lambda state: state["loss"]).alias("loss"),
        F.size(F.filter("turns", lambda t: ~t["own"])).alias("repeated"),
    )


def read_turns(formatted: Column, repeated: Column) -> Column:
    """The turns that a window owns, as (role, text), parsed from its formatted text."""
    parts = F.split(formatted, F.lit(r"<\|turn\|>"))
    own = F.slice(parts, repeated + 2, F.greatest(F.size(parts) - repeated - 1, F.lit(0)))
    return F.transform(
        own,
        lambda p: F.struct(
            unescape(F.substring_index(p, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def conversation_digests(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation, digests of its turns and of its trained text, read back from the windows."""
    said = F.array_join(F.transform("own", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.transform("loss", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"])))
    parts = windows.withColumn("own", read_turns(F.col("formatted"), F.col("repeated"))).select(
        key,
        F.size("own").alias("turns"),
        F.length("formatted").alias("chars"),
        F.struct("window", said.alias("said"), F.array_join(trained, "").alias("trained")).alias("part"),
    )
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return (
        parts.groupBy(key)
        .agg(F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("part")).alias("parts"))
        .select(
            key,
            "n_turns",
            F.sha2(joined("said"), 256).alias("turns_sha256"),
            F.length(joined("trained")).cast("long").alias("loss_chars"),
            F.sha2(joined("trained"), 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
