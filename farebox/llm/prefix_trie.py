"""The tree of beginnings that conversations share.

Conversations that start alike need their common turns stored, tokenized or
trained on only once. Each distinct beginning is a node. Turns lie side by side
in columns, so one ROLLUP over them aggregates all beginnings together; longer
conversations go on in further rows of columns, keyed by the node before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import run_folder

#: Turns in one row of columns.
WIDTH = 8
#: Turns or rows of one conversation that a task puts in order at once.
CHUNK = 1024
#: Conversation ids from one range of this size are joined into one text before hashing.
ID_RANGE = 1024

_SLOTS = [f"t{i}" for i in range(1, WIDTH + 1)]


def _stored(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def _with_totals_before(rows: DataFrame, order: list[str], totals: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Add ``<name>_before``: each total over all earlier rows of the same conversation.

    ``rows`` are dealt by ``conv_id`` and ``chunk``, which must rise with
    ``order``. Each chunk gets one more row that carries the totals of the
    chunks before it, so no task needs a whole conversation.
    """
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("conv_id", "chunk").agg(*[total(c).alias(c) for c, total in totals.items()])
               .select("conv_id", "chunk", *[total(c).over(earlier).alias(c) for c, total in totals.items()],
                       F.lit(True).alias("carried")))
    both = rows.withColumn("carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    within = (Window.partitionBy("conv_id", "chunk").orderBy(F.desc("carried"), *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (both.select("*", *[F.coalesce(total(c).over(within), F.lit(0)).alias(f"{c}_before")
                               for c, total in totals.items()])
            .where("NOT carried").drop("carried", "chunk"))


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``turn_id`` and ``n_words`` of every turn.

    Turns are ordered by ``turn``, those without a number first; equal numbers
    are ordered by a digest of role and text, and repeated rows each keep a
    place. A NULL role or text counts as empty. Rows without a ``conv_id`` are
    left out. Equal turns have equal ``turn_id``. Other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.unhex(F.md5(F.concat_ws(":", F.char_length(role), role, text))).alias("turn_id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"))
    turns = _stored(turns, run_folder(conversations.sparkSession, "turns"))
    digest_start = F.conv(F.hex(F.substring("turn_id", 1, 1)), 16, 10).cast("long")
    chunk = F.struct(F.col("turn").isNotNull(), F.coalesce(F.expr(f"turn DIV {CHUNK}"), digest_start))
    ordered = _with_totals_before(turns.withColumn("chunk", chunk).withColumn("place", F.lit(1)),
                                  ["turn", "turn_id"], {"place": F.sum})
    return ordered.select("conv_id", (F.col("place_before") + 1).alias("position"), "turn_id", "n_words")


def _turn_rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Rows of ``WIDTH`` turns, with a key and the words of all turns before them.

    Every conversation has a first row, even without turns.
    """
    row = F.expr(f"greatest(position - 1, 0) DIV {WIDTH}")
    first = conversations.select("conv_id", F.lit(0).cast("long").alias("position"))
    filled = (turns.unionByName(first, allowMissingColumns=True).groupBy("conv_id", row.alias("row"))
              .agg(F.array_sort(F.collect_list(F.when(F.col("position") > 0, F.struct("position", "turn_id", "n_words"))))
                   .alias("turns")))
    slots = [F.get("turns", F.lit(i)) for i in range(WIDTH)]
    filled = filled.select("conv_id", "row", *[
        F.when(s.isNotNull(), F.struct(s["turn_id"].alias("id"), s["n_words"].alias("n_words"))).alias(name)
        for name, s in zip(_SLOTS, slots)],
        F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["n_words"]).alias("words"))
    keyed = filled.select("*", *_path_hashes(_SLOTS), F.expr(f"row DIV {CHUNK}").alias("chunk"))
    return _with_totals_before(keyed, ["row"], {"key_a": F.bit_xor, "key_b": F.bit_xor, "words": F.sum})


def _path_hashes(slots: list[str | Column]) -> tuple[Column, Column]:
    """Two independent hashes of the turns in one row; together 128 bits."""
    return (F.xxhash64(F.lit("a"), "row", *slots).alias("key_a"),
            F.xxhash64(F.lit("b"), "row", *slots).alias("key_b"))


def _rolled_up(rows: DataFrame, totals: str) -> DataFrame:
    """One row per node, with ``totals`` over the conversations that begin with it.

    A group whose last column is NULL holds conversations that ended earlier
    and is no node. The empty beginning of a later row is the node before it.
    """
    grouped = rows.sparkSession.sql(f"""
        SELECT row, key_a_before, key_b_before, words_before, {', '.join(_SLOTS)},
               {WIDTH} - bit_count(grouping_id()) AS level, {totals}
        FROM {{rows}}
        GROUP BY row, key_a_before, key_b_before, words_before, ROLLUP ({', '.join(_SLOTS)})""", rows=rows)
    slots = F.array(*_SLOTS)
    before = F.aggregate(F.slice(slots, 1, F.greatest(F.col("level") - 1, F.lit(0))), F.col("words_before"),
                         lambda total, t: total + t["n_words"])
    return (grouped.where((F.col("level") > 0) & F.get(slots, F.col("level") - 1).isNotNull()
                          | (F.col("level") == 0) & (F.col("row") == 0))
            .withColumn("depth", F.col("row") * WIDTH + F.col("level")).withColumn("before", before))


def _key(level: Column) -> list[Column]:
    """The key of the node ``level`` turns into its row; level 0 is the node before the row."""
    slots = [F.when(level >= i, F.col(s)) for i, s in enumerate(_SLOTS, 1)]
    return [F.when(level > 0, F.col(f"{h}_before").bitwiseXOR(x)).otherwise(F.col(f"{h}_before"))
            for h, x in zip(("key_a", "key_b"), _path_hashes(slots))]


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's id texts, which arrive together and in order."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"key_a": node[0], "key_b": node[1], "depth": node[2],
                                            "ends_sha256": digest.hexdigest()}])

    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("key_a", "key_b", "depth", "ids"))):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    done.append(finished())
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield from done
    if node:
        yield finished()


def _ends(rows: DataFrame) -> DataFrame:
    """Per node at which conversations end, the hash of their ids in ascending order.

    Ids are joined range by range, so that a node at which any share of all
    conversations ends reaches its task as few, short texts.
    """
    level = F.size(F.array_compact(F.array(*_SLOTS)))
    last = rows.where(F.col("n_turns") == F.col("row") * WIDTH + level)
    key_a, key_b = _key(level)
    parts = (last.groupBy(key_a.alias("key_a"), key_b.alias("key_b"), F.col("n_turns").alias("depth"),
                          F.floor(F.col("conv_id") / ID_RANGE).alias("id_range"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))
    return (parts.repartition("key_a", "key_b", "depth")
            .sortWithinPartitions("key_a", "key_b", "depth", "id_range")
            .mapInArrow(_hash_lists, "key_a long, key_b long, depth long, ends_sha256 string"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations.

    ``turns`` are as from :func:`number_turns`, their positions without gaps.
    ``conversations`` holds every ``conv_id`` once, also those without turns,
    which belong to the root alone. Without conversations there are no rows.

    A node is named by ``conv_id``, the smallest of the conversations that
    begin with it, and ``depth``, its number of turns; ``parent_conv_id`` names
    its parent. ``n_convs`` counts those conversations, ``n_children`` the
    nodes one turn longer and ``n_leaves`` the nodes without children at or
    below it. ``saved_tokens`` is how many words storing each turn at or below
    it only once would save. ``ends_sha256`` is the SHA-256 of the ids, in
    ascending order and joined by commas, of conversations that end there.

    A conversation is the smallest at all its nodes below some depth. The words
    above that depth are what it shares with smaller ones, so sums over whole
    subtrees become sums over conversations.
    """
    folder = run_folder(turns.sparkSession, "shared_beginnings")
    lengths = (turns.groupBy("conv_id").agg(F.max("position").alias("n_turns"), F.sum("n_words").alias("all_words")))
    rows = _turn_rows(turns, conversations).join(lengths, "conv_id", "left").fillna(0, ["n_turns", "all_words"])
    rows = _stored(rows, f"{folder}/rows")

    first = _rolled_up(rows, "min(conv_id) AS conv_id, max(n_turns) AS longest")
    owners = (first.groupBy("conv_id").agg(F.min_by("before", "depth").alias("shared"),
                                           F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf")))
    shares = (rows.join(owners, "conv_id", "left")
              .withColumn("shared", F.coalesce("shared", "all_words")).fillna(0, ["leaf"]))
    nodes = _rolled_up(shares, """
        min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaf) AS n_leaves,
        sum(shared) - min_by(shared, conv_id) AS shared""")
    level = F.col("level")
    key, parent = _key(level), _key(level - 1)
    nodes = _stored(nodes.select(
        *[k.alias(n) for k, n in zip(key, ("key_a", "key_b"))], "depth",
        *[F.when(level > 0, k).alias(n) for k, n in zip(parent, ("parent_a", "parent_b"))],
        "conv_id", "n_convs", "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens")), f"{folder}/nodes")

    above = [F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"), (F.col("depth") - 1).alias("depth")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
                           (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, ["key_a", "key_b", "depth"], "left").join(_ends(rows), ["key_a", "key_b", "depth"], "left")
            .join(parents, ["parent_a", "parent_b", "depth"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
