"""The trie of all conversation beginnings, with what each shared beginning saves.

A node is a distinct sequence of first turns. It is known by its depth and two hashes that run along the
conversation, so nodes come from one aggregation over turns, however many conversations share one. Sums
over subtrees are rolled up in bands of fixed height: a node adds its figures only to the ancestors in
its own band, and the totals of whole bands then pass to the band above. Band roots form a smaller trie,
which is summed in the same way, so both the rounds and the copies of a node stay few at any depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.arrow_groups import group_edges
from ledgerloom.session import stage_table

#: Levels of a band: the most ancestors that a node adds its figures to at once.
BAND = 16
FIGURES = ["n_leaves", "saved_tokens"]
KEY = "struct<depth:int,a:bigint,b:bigint>"


def _root() -> Column:
    return F.struct(F.lit(0).alias("depth"), F.lit(0).alias("a"), F.lit(0).alias("b")).cast(KEY)


def beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, node, size, is_end) for every turn: the beginning that ends with it and its text's bytes."""
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = filled.withColumn("depth", F.row_number().over(by_turn)).withColumn("is_end", F.lead(F.lit(1)).over(by_turn).isNull())
    node = F.struct(
        "depth",
        F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("text", "role", "depth")).over(so_far).alias("b"),
    )
    return placed.select("conv_id", node.cast(KEY).alias("node"), F.octet_length("text").cast("long").alias("size"), "is_end")


def with_ancestors(paths: DataFrame, stride: int, band: int) -> DataFrame:
    """Add ``above``, the ancestors from the top of the band down, on the trie of every ``stride``-th level.

    A node at the top of a band has the ones in the band above it.
    """
    before = Window.partitionBy("conv_id").orderBy("node.depth").rowsBetween(-band, -1)
    level = F.col("node.depth") / stride
    top = (F.floor((level - 1) / band) * band * stride).cast("int")
    levels = paths.where(F.col("node.depth") % stride == 0).withColumn("before", F.collect_list("node").over(before)).withColumn("top", top)
    near = F.filter("before", lambda node: node["depth"] >= F.col("top"))
    return levels.withColumn("above", F.when(F.col("top") == 0, F.concat(F.array(_root()), near)).otherwise(near)).drop("before", "top")


def subtree_sums(nodes: DataFrame, paths: DataFrame, deepest: int, band: int, stride: int = 1) -> DataFrame:
    """(node, figures) with each of ``FIGURES`` summed over the node and everything below it.

    ``nodes`` has node, above and the figures, on the trie of every ``stride``-th level.
    """

    def summed(*parts: DataFrame) -> DataFrame:
        together = parts[0]
        for part in parts[1:]:
            together = together.unionByName(part)
        return together.groupBy("node").agg(*[F.sum(figure).alias(figure) for figure in FIGURES])

    def lifted(table: DataFrame) -> DataFrame:
        return table.select(F.explode("above").alias("node"), *FIGURES)

    tops = F.col("node.depth") % (stride * band) == 0
    inside = summed(nodes.select("node", *FIGURES), lifted(nodes.where(~tops)))
    if deepest < stride * band:
        return inside
    inside = stage_table(inside, "band-sums")
    chains = with_ancestors(paths, stride * band, band).groupBy("node").agg(F.any_value("above").alias("above"))
    roots = inside.where(tops).join(chains, "node", "left")
    whole = subtree_sums(roots, paths, deepest, band, stride * band)
    return summed(inside, lifted(whole.join(nodes.where(tops).select("node", "above"), "node")))


def hashed_lists(members: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's conv_ids in rising order, joined by commas.

    Lists are first written in parts where their sorted ids lie, so a list of any length is then hashed
    as a stream of few rows.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                edges = group_edges(batch, ["depth", "a", "b"])
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), batch["conv_id"].cast(pa.string())), ",")
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(edges[:-1])).columns, texts], [*batch.schema.names, "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for *part, text in zip(*(batch[name].to_pylist() for name in ("depth", "a", "b", "ids"))):
                if part == key:
                    running.update(b"," + text.encode())
                    continue
                if key is not None:
                    done.append((*key, running.hexdigest()))
                key, running = part, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], schema=digests)
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*key, running.hexdigest())], schema=digests)

    digests = pa.schema([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    flat = members.select("node.*", "conv_id")
    parts = flat.repartitionByRange("depth", "a", "b", "conv_id").sortWithinPartitions("depth", "a", "b", "conv_id")
    parts = parts.mapInArrow(join, "depth int, a long, b long, conv_id long, ids string")
    lists = parts.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "conv_id")
    hashed = lists.mapInArrow(digest, "depth int, a long, b long, ends_sha256 string")
    return hashed.select(F.struct("depth", "a", "b").cast(KEY).alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame, band: int = BAND) -> DataFrame:
    """One row per distinct beginning: who shares it, what lies below it and what sharing it saves.

    ``turns`` has conv_id, turn, role and text, and ``conversations`` the conv_id of each conversation, also
    of those without turns. Turns are ordered by turn (null first), then role and text; a null role or
    text counts as empty, and a repeated row is a turn of its own. The root is the empty beginning that
    all share. Without conversations there are no rows.

    Returns conv_id (the smallest that begins so), depth (its turns), parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (childless nodes in the subtree, itself included), saved_tokens (over
    the subtree, bytes of each node's last text times the conversations that share it beyond the first)
    and ends_sha256 (of the conversations that end here).
    """
    known = stage_table(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct(), "conversations")
    paths = stage_table(beginnings(turns.withColumn("conv_id", F.col("conv_id").cast("long")).where("conv_id IS NOT NULL")), "beginnings")
    figures = [
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.max("size").alias("size"),
        (F.count_if("is_end") == F.count("*")).cast("long").alias("n_leaves"),
        F.any_value("above").alias("above"),
    ]
    chained = with_ancestors(paths, 1, band)
    top = known.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    deepest = paths.agg(F.max("node.depth")).first()[0] or 0
    top = top.select(
        _root().alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("size"), F.lit(int(not deepest)).cast("long").alias("n_leaves"), F.array().cast(f"array<{KEY}>").alias("above")
    )
    nodes = chained.groupBy("node").agg(*figures).unionByName(top)
    nodes = stage_table(nodes.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("size")).withColumn("parent", F.get("above", F.size("above") - 1)), "trie-nodes")

    sums = subtree_sums(nodes.select("node", "above", *FIGURES), paths, deepest, band)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    turnless = known.join(paths.select("conv_id"), "conv_id", "left_anti").select(_root().alias("node"), "conv_id")
    ends = hashed_lists(paths.where("is_end").select("node", "conv_id").unionByName(turnless))
    whole = nodes.drop(*FIGURES).join(sums, "node").join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
    return whole.select(
        "conv_id",
        F.col("node.depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        *FIGURES,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
