"""Training dialogues from multi-party conversations, one for each speaker.

A conversation is told once from the side of every participant: that speaker's
turns become the assistant's, everybody else appears as a user under their
name, and only the assistant's turns are marked for learning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import run_folder

PART_TURNS = 256
SYSTEM = "system"
#: Stands for a missing turn number; it comes before all others.
UNNUMBERED = -2**63
#: The order of turns within a conversation.
ORDER = ["turn", "role", "text_hash"]

#: Head of each turn, its content with the end mark, and whether it is learnt.
_TURNS = r"""transform(turns, t -> named_struct(
    'head', concat('<|im_start|>', CASE WHEN t.role = '{system}' THEN 'system'
                                        WHEN t.role = speaker THEN 'assistant'
                                        ELSE concat('user name=', t.role) END, '\n'),
    'body', concat(t.text, '<|im_end|>\n'),
    'learn', t.role = speaker))"""
_SPANS = """aggregate(rendered, named_struct('at', 0L, 'spans', cast(array() AS array<struct<start:bigint,end:bigint>>)),
    (done, t) -> named_struct(
        'at', done.at + char_length(t.head) + char_length(t.body),
        'spans', IF(t.learn, array_append(done.spans, named_struct(
            'start', done.at + char_length(t.head),
            'end', done.at + char_length(t.head) + char_length(t.body))), done.spans)),
    done -> done.spans)"""


def _placed(turns: DataFrame) -> DataFrame:
    """Distinct turns, without text, with how many ``copies`` count and the ``place`` of the first.

    Places come from two counts: turns before one's own stretch of the sorted table, and
    before oneself within it. So even a huge conversation is spread over many tasks.
    """
    spark = turns.sparkSession
    copies = F.when(F.col("turn") == UNNUMBERED, F.count("*")).otherwise(1).cast("long")
    # A stretch is the task that sorted it, so it is written down before it is used.
    folder = run_folder(spark, "chat_perspectives")
    (turns.groupBy("conv_id", *ORDER).agg(copies.alias("copies"))
     .repartitionByRange("conv_id", *ORDER).withColumn("stretch", F.spark_partition_id())
     .write.parquet(folder))
    placed = spark.read.parquet(folder)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("conv_id", "stretch").agg(F.sum("copies").alias("n"))
              .select("conv_id", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = (Window.partitionBy("conv_id", "stretch").orderBy(*ORDER)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (placed.withColumn("so_far", F.sum("copies").over(within)).join(before, ["conv_id", "stretch"])
            .select("conv_id", *ORDER, "copies",
                    (F.col("before") + F.col("so_far") - F.col("copies")).alias("place")))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Every conversation in ``turns`` as each of its participants would have it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.
    Everybody but ``system`` is a participant. Returns ``conv_id``, ``speaker``,
    ``part``, ``n_turns``, ``text`` and ``learn``: the stretches of ``text``, in
    characters and with the end excluded, that a model should learn to write.

    Turns follow each other by number, those without one first, and turns with the same
    number by role. Every ``part_turns`` of them make a part, so that no task holds a
    whole long conversation; a speaker's parts, joined in order, are the whole dialogue.
    Numbered rows repeated exactly count once, rows without a number each time. A NULL role
    counts as ``unknown``, a NULL text as empty. Rows without a ``conv_id`` belong to no
    conversation and are left out, and a conversation of system turns alone has no
    participant and gives no row. ``<|`` in a text or name is split, so that nobody can
    forge a mark.
    """
    def plain(column: str, absent: str):
        return F.replace(F.coalesce(column, F.lit(absent)), F.lit("<|"), F.lit("< |"))

    clean = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(UNNUMBERED)).alias("turn"),
        F.regexp_replace(plain("role", "unknown"), r"\s+", " ").alias("role"),
        plain("text", "").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    parts = (clean.groupBy("conv_id", *ORDER).agg(F.min("text").alias("text"))
             .join(_placed(clean), ["conv_id", *ORDER])
             .withColumn("part", F.explode(F.expr(
                 f"sequence(place div {part_turns}, (place + copies - 1) div {part_turns})")))
             .withColumn("here", F.expr(f"least(place + copies, (part + 1) * {part_turns})"
                                        f" - greatest(place, part * {part_turns})"))
             .groupBy("conv_id", "part")
             .agg(F.sort_array(F.collect_list(F.struct("place", "role", "text", "here"))).alias("turns"))
             .withColumn("turns", F.expr(
                 "flatten(transform(turns, t -> array_repeat(t, cast(t.here AS int))))")))
    speakers = (clean.where(F.col("role") != SYSTEM)
                .select("conv_id", F.col("role").alias("speaker")).distinct())
    rendered = (parts.join(speakers, "conv_id")
                .withColumn("rendered", F.expr(_TURNS.format(system=SYSTEM))))
    return rendered.select(
        "conv_id", "speaker", "part", F.size("turns").alias("n_turns"),
        F.expr("array_join(transform(rendered, t -> concat(t.head, t.body)), '')").alias("text"),
        F.expr(_SPANS).alias("learn"))
