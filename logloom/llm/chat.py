"""Chat training texts from multi-party dialogues, one for each participant's point of view.

For every participant the dialogue is rendered with that speaker as the assistant and everyone else as
a user with a name; what the speaker says is marked to be learned, the rest is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.sources.tables import read_table

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
CONTEXT_TURNS = 16


def _harmless(text: Column) -> Column:
    """Text whose marks are broken up, so that it can't end a turn or begin one."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _header(speaker: Column, view: Column) -> Column:
    name = F.translate(_harmless(speaker), "\r\n", "  ")
    return (F.when(speaker == "system", F.lit(BEGIN + "system\n")).when(speaker == view, F.lit(BEGIN + "assistant\n"))
            .otherwise(F.concat(F.lit(BEGIN + "user name="), name, F.lit("\n"))))


def speaker_perspectives(conversations: DataFrame, part_turns: int | None = None, context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """Render each conversation once for every participant.

    Takes ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``. Returns ``conv_id``, ``speaker``,
    ``part``, ``n_turns``, ``rendered`` and ``learned``, the spans of ``rendered`` to learn from
    (``begin`` and ``end`` in characters, end excluded): the speaker's words and their end mark.

    A conversation is rendered whole. With ``part_turns`` it is cut into parts of so many turns instead; each
    later part begins with the system turns so far (equal texts once) and with other turns among the last
    ``context_turns`` before it. These are not learned again and not counted in ``n_turns``.

    Turns go by the order of their numbers, then speaker and text; gaps between numbers mean nothing, and exact
    repeats count once. ``system`` turns stay as they are and are no participant's. A NULL turn number comes
    first, a NULL speaker is ``unknown`` and a NULL text is empty. Marks inside texts and names are broken up,
    and a name stays on one line. Other columns are ignored; an empty table gives an empty result.
    """
    turns = conversations.select("conv_id", F.struct(F.col("turn"), F.coalesce("role", F.lit("unknown")).alias("speaker"),
                                                     F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    whole, order = Window.partitionBy("conv_id"), Window.partitionBy("conv_id").orderBy("said")
    repeated = F.lag("said").over(order).eqNullSafe(F.col("said"))
    speaker = F.col("said.speaker")
    placed = (turns.withColumn("repeated", repeated).where("NOT repeated")
              .select("conv_id", "said", (F.row_number().over(order) - 1).alias("place"),
                      F.collect_set(F.when(speaker != "system", speaker)).over(whole).alias("participants")))
    shown = lambda part, new: F.struct(part.cast("bigint").alias("part"), F.lit(new).alias("new"))
    if part_turns is None:
        placed = placed.withColumn("shown", shown(F.lit(0), True))
    else:
        part, last = F.floor(F.col("place") / part_turns), F.floor((F.count("*").over(whole) - 1) / part_turns)
        first_time = F.row_number().over(Window.partitionBy("conv_id", "said.speaker", "said.text").orderBy("place")) == 1
        placed = placed.withColumns({"own_part": part, "last_part": last, "first_time": first_time})
        later = F.when(F.col("own_part") < F.col("last_part"), F.sequence(F.col("own_part") + 1, F.col("last_part")))
        again = (F.when((speaker == "system") & F.col("first_time"), later)
                 .when((speaker != "system") & (F.col("place") % part_turns >= part_turns - context_turns), F.slice(later, 1, 1)))
        placed = placed.withColumn("shown", F.explode(F.concat(F.array(shown(F.col("own_part"), True)), F.coalesce(
            F.transform(again, lambda p: shown(p, False)), F.array().cast("array<struct<part:bigint,new:boolean>>")))))

    view = F.col("speaker")
    head = _header(F.col("said.speaker"), view)
    pieces = (placed.select("conv_id", "said", "place", "shown.*", F.explode("participants").alias("speaker"))
              .select("conv_id", "speaker", "part", "new", "place", (F.col("new") & (F.col("said.speaker") == view)).alias("own"),
                      F.char_length(head).alias("head"), F.concat(head, _harmless(F.col("said.text")), F.lit(END)).alias("piece")))
    size = F.char_length("piece")
    end = F.sum(size).over(Window.partitionBy("conv_id", "speaker", "part").orderBy("place")).cast("int")
    spans = pieces.withColumn("end", end).withColumn("begin", F.col("end") - size + F.col("head"))
    ordered = F.sort_array(F.collect_list(F.struct("place", "piece", "own", "begin", "end")))
    return (spans.groupBy("conv_id", "speaker", "part").agg(F.count_if("new").cast("int").alias("n_turns"), ordered.alias("pieces"))
            .select("conv_id", "speaker", "part", "n_turns", F.array_join("pieces.piece", "").alias("rendered"),
                    F.transform(F.filter("pieces", lambda p: p["own"]), lambda p: F.struct(p["begin"].alias("begin"), p["end"].alias("end"))).alias("learned")))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the table ``conversations`` from the view of each participant."""
    return speaker_perspectives(read_table(spark, folder, "conversations"))
