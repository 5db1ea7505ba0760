"""Formatting conversations into training windows of bounded length.

A conversation is cut into spans of whole turns. Each window opens with the system turn and a few turns
of history repeated from the span before, and its span ends before the turn that would take all of them
over the budget. If the first turn of a span leaves too little room for the context, the context gives
way: the oldest history first, of which the last words stay that fit, then the system turn. Only a turn
that is above the budget by itself makes a longer window; it stands there alone with its context. The loss
mask covers the assistant texts of the window's own span only, so every assistant text is learned exactly once.

A turn reads ``<|turn|>role``, a new line, the text, and ``<|end|>`` with a new line. Control strings
inside texts get a tilde after their first bracket, which reading back removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loadlens.llm.mixing import _WORDS, word_count

WINDOW_WORDS = 1024
HISTORY_TURNS = 2
#: Turns whose spans are found together; a span also ends where these do.
_STEP_TURNS = 256
_TURN, _END = "<|turn|>", "<|end|>\n"
#: What may follow the bracket of a control string: <s>, </s>, [INST], [/INST], <|...
_CONTROL = "(?=/?s>|/?INST\\]|\\|)"


def escape(text: Column) -> Column:
    """Mark control strings so that they cannot be taken for the template's own."""
    return F.regexp_replace(text, f"([<\\[]~*){_CONTROL}", "$1~")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, f"([<\\[]~*)~{_CONTROL}", "$1")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _starts(window_words: int) -> Column:
    """Places at which a span starts, among the turns of the same step."""
    step = W.partitionBy("conv_id", F.floor((F.col("place") - 1) / _STEP_TURNS)).orderBy("place")
    turns = F.collect_list(F.struct("place", "words", "context")).over(
        step.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    budget = F.lit(window_words).cast("long")

    def add(state: Column, turn: Column) -> Column:
        longer = state["used"] + turn["words"]
        opened = F.greatest(turn["words"], F.least(budget, turn["context"] + turn["words"]))
        return F.struct(F.when(longer <= budget, longer).otherwise(opened).alias("used"),
                        F.when(longer <= budget, state["starts"])
                        .otherwise(F.concat(state["starts"], F.array(turn["place"]))).alias("starts"))

    none = F.struct((budget + 1).alias("used"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(turns, none, add, lambda state: state["starts"])


def _fit_context(turns: DataFrame, window_words: int) -> DataFrame:
    """Shorten or drop repeated turns for which a window has no room beside its own turns."""
    window = W.partitionBy("conv_id", "window")
    again = F.col("window") > F.col("span")
    turns = (turns.withColumn("own", F.sum(F.when(again, 0).otherwise(F.col("words"))).over(window))
             .withColumn("later", F.sum("said").over(window) - F.sum("said").over(
                 window.orderBy("place").rowsBetween(W.unboundedPreceding, 0))))
    system_fits = F.col("own") + F.col("system_words") <= window_words
    left = window_words - F.col("later") - F.when(system_fits, F.col("system_words")).otherwise(0)
    kept = (F.when(~again | (F.col("own") > window_words), F.col("words"))
            .when(F.col("opening"), F.when(system_fits, F.col("words")).otherwise(-1))
            .otherwise(F.least("words", left)))
    words = F.regexp_extract_all("text", F.lit(f"{_WORDS}[\\x20\\x09-\\x0D]*"), F.lit(0))
    return (turns.withColumn("kept", kept).filter("kept > 0 or kept = words")
            .withColumn("text", F.when(F.col("kept") < F.col("words"), F.array_join(
                F.slice(words, -F.col("kept").cast("int"), F.col("kept").cast("int")), "")).otherwise(F.col("text"))))


def format_conversations(turns: DataFrame, window_words: int = WINDOW_WORDS,
                         history_turns: int = HISTORY_TURNS) -> DataFrame:
    """Windows of all conversations; ``turns`` has conv_id, turn, role and text.

    Returns conv_id, window (from 1), text, repeated (leading turns that only give context) and loss,
    an array of (start, length) in characters of the text, from 0. Turns are ordered by turn, then role
    and text. Null roles and texts count as empty; a repeated row is a turn of its own. The turns of a
    window have at most ``window_words`` words together, unless one of its own has more by itself.
    """
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    spans = (filled.withColumn("place", F.row_number().over(order)).withColumn("words", word_count("text"))
             .withColumn("opening", (F.col("place") == 1) & (F.col("role") == "system"))
             .withColumn("said", F.when(F.col("opening"), 0).otherwise(F.col("words"))))
    history = F.sum("said").over(order.rowsBetween(-history_turns, -1)) if history_turns else F.lit(0)
    spans = (spans.withColumn("system_words", F.sum(F.col("words") - F.col("said")).over(W.partitionBy("conv_id")))
             .withColumn("context", F.when(F.col("place") == 1, 0).otherwise(F.col("system_words") + history))
             .withColumn("starts", _starts(window_words))
             .withColumn("span", F.sum(F.array_contains("starts", F.col("place")).cast("int")).over(
                 W.partitionBy("conv_id").orderBy("place").rowsBetween(W.unboundedPreceding, 0))).drop("starts"))
    spans = (spans.withColumn("last_span", F.max("span").over(W.partitionBy("conv_id")))
             .withColumn("to_come", F.max("place").over(W.partitionBy("conv_id", "span")) - F.col("place")))
    used_until = (F.when(F.col("opening"), F.col("last_span"))
                  .when(F.col("to_come") < history_turns, F.least("last_span", F.col("span") + 1))
                  .otherwise(F.col("span")))
    header = F.concat(F.lit(_TURN), _escape_role(F.col("role")), F.lit("\n"))
    repeated = spans.withColumn("window", F.explode(F.sequence("span", used_until)))
    pieces = (_fit_context(repeated, window_words)
              .select("conv_id", "span", "place", "role", header.alias("header"), escape(F.col("text")).alias("body"),
                      "window")
              .withColumn("piece", F.concat("header", "body", F.lit(_END))))
    so_far = W.partitionBy("conv_id", "window").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    start = F.sum(F.length("piece")).over(so_far) - F.length("piece") + F.length("header")
    learned = (F.col("window") == F.col("span")) & (F.col("role") == "assistant")
    parts = pieces.select("conv_id", "window", "place", "piece", (F.col("window") > F.col("span")).alias("again"),
                          F.when(learned, F.struct(start.alias("start"), F.length("body").alias("length"))).alias("loss"))
    return (parts.groupBy("conv_id", "window")
            .agg(F.array_sort(F.collect_list(F.struct("place", "piece", "loss"))).alias("parts"),
                 F.count_if("again").alias("repeated"))
            .select("conv_id", "window", F.array_join("parts.piece", "").alias("text"), "repeated",
                    F.filter("parts.loss", lambda span: span.isNotNull()).alias("loss")))


def read_turns(windows: DataFrame) -> DataFrame:
    """Read windows back: conv_id, window, turns (role, text) without repeats, learned texts, n_chars."""
    def turn(piece: Column) -> Column:
        line = F.instr(piece, F.lit("\n"))
        return F.struct(_unescape_role(F.substr(piece, F.lit(len(_TURN) + 1), line - len(_TURN) - 1)).alias("role"),
                        unescape(F.substr(piece, line + 1)).alias("text"))

    pieces = F.split("text", _END.replace("|", "\\|"), -1)
    own = F.slice(pieces, F.col("repeated").cast("int") + 1, F.size(pieces) - 1 - F.col("repeated").cast("int"))
    learned = F.transform("loss", lambda span: unescape(
        F.substr(F.col("text"), (span["start"] + 1).cast("int"), span["length"].cast("int"))))
    return windows.select("conv_id", "window", F.transform(own, turn).alias("turns"), learned.alias("learned"),
                          F.length("text").cast("long").alias("n_chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """One row per conversation with digests of its turns and of all text under the loss mask.

    A digest covers a whole conversation, so this brings one conversation's text together.
    """
    read = read_turns(windows).select(
        "conv_id", "window", F.size("turns").alias("n"), "n_chars", F.array_join("learned", "").alias("learned"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))),
                     "").alias("said"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "said", "learned"))).alias("parts"))
    learned = F.array_join("parts.learned", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                        "formatted_chars")
