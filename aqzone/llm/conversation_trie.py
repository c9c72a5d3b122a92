"""Prefix trie of conversations: which openings they share, and what sharing them saves.

The trie is built as a burst trie. Conversations are sequences of turn ids and start in one
container under the root. A container with too many sequences bursts: a trie head takes its
place, and its sequences move to smaller containers by their next turn ids. When all are
small, tasks sort their containers and sweep over them, which gives the nodes inside;
the heads above are summed up from the tops of the containers.

Copies are joined before: each task walks through a range of sorted sequences, so neither
many copies nor a common opening end up in one task. What one task must do alone is to hash
the ids of conversations that are equal, which it gets as finished text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqzone.llm.rows import column
from aqzone.session import broadcast_if_small, materialize, new_work_dir, ship_package

# Sequences that a container holds before it bursts.
CONTAINER = 1024
# Characters of a turn id in a sequence, and of joined conversation ids in one piece.
ID = 32
PIECE = 1 << 20

_SEQUENCE = "path string, words array<int>, n long, least long, ids string"
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, ended boolean, heads array<string>, before array<long>, total long")


def count_words(text: Column) -> Column:
    """Number of words between white space, without holding the words of a long text."""
    space = r"[\x20\x09-\x0D]"
    marks = F.regexp_replace(text, rf"{space}*+[^\x20\x09-\x0D]++", "x")
    return F.length(F.regexp_replace(marks, space, ""))


def _sequences(turns: DataFrame, conversations: DataFrame | None, conv: str, turn: str, role: str, text: str) -> DataFrame:
    role_, text_ = (F.coalesce(column(c).cast("string"), F.lit("")) for c in (role, text))
    step = F.struct(column(turn).alias("turn"), F.md5(F.concat_ws(":", F.length(role_), role_, text_)).alias("id"),
                    count_words(text_).alias("words"))
    found = turns.where(column(conv).isNotNull()).groupBy(column(conv).cast("long").alias("conv")).agg(
        F.sort_array(F.collect_list(step)).alias("steps"))
    if conversations is not None:
        ids = conversations.select(column(conv).cast("long").alias("conv")).where("conv IS NOT NULL").distinct()
        found = ids.join(found, "conv", "full")
    return found.select("conv", F.coalesce(F.array_join("steps.id", ""), F.lit("")).alias("path"),
                        F.coalesce("steps.words", F.array().cast("array<int>")).alias("words"))


def _join_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal sequences, with the ids of its conversations joined by commas."""
    path, words, ids, size = None, None, [], 0

    def row() -> tuple:
        return path, words, len(ids), int(ids[0]), ",".join(ids)

    for batch in batches:
        out = []
        for conv, new, its_words in zip(*(batch[c].to_pylist() for c in ("conv", "path", "words"))):
            if new != path or size > PIECE:
                if ids:
                    out.append(row())
                path, words, ids, size = new, its_words, [], 0
            ids.append(str(conv))
            size += len(ids[-1]) + 1
        yield from _batches(out, _SEQUENCE)
    if ids:
        yield from _batches([row()], _SEQUENCE)


def _batches(rows: list[tuple], schema: str, size: int = 8192) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(),
             "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    fields = [f.split() for f in schema.split(", ")]
    for at in range(0, len(rows), size):
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows[at:at + size]), fields)],
                                         [name for name, _ in fields])


class _Node:
    __slots__ = ("depth", "parent", "words", "n", "least", "children", "leaves", "saved", "ends")

    def __init__(self, depth: int, parent: _Node | None, words: int):
        self.depth, self.parent, self.words = depth, parent, words
        self.n = self.children = self.leaves = self.saved = 0
        self.least = self.ends = None

    def add(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)

    def close(self) -> None:
        """Complete the node and add it to its parent."""
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.words
        if self.parent:
            self.parent.add(self.n, self.least)
            self.parent.children += 1
            self.parent.leaves += self.leaves
            self.parent.saved += self.saved


def _heads_above(path: str, words: list[int], deepest: int) -> tuple[list[str], list[int], int]:
    """Keys of the trie heads at depths 0 to ``deepest``, the words before each one's turn, and the words of all."""
    keys, before, total = [], [], 0
    for depth in range(deepest + 1):
        keys.append(hashlib.md5((keys[-1] + path[(depth - 1) * ID:depth * ID]).encode()).hexdigest() if depth else "")
        before.append(total)
        total += words[depth - 1] if depth else 0
    return keys, before, total


def _sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes of sorted containers. The top of each also names the heads above it."""
    container, last, stack, nodes, first = None, "", [], [], None

    def finish() -> list[tuple]:
        while stack:
            stack.pop().close()
        path, words, head, ended = first
        rows = [(x.least, x.depth, x.parent and x.parent.least, x.n, x.children, x.leaves, x.saved,
                 (x.ends or hashlib.sha256()).hexdigest(), ended, None, None, None) for x in nodes]
        rows[0] = rows[0][:9] + _heads_above(path, words, head if ended else head - 1)
        return rows

    for batch in batches:
        out = []
        for path, words, n, least, ids, head, ended in zip(*(
                batch[c].to_pylist() for c in ("path", "words", "n", "least", "ids", "head", "ended"))):
            if (path[:head * ID], ended) != container:
                if container:
                    out += finish()
                container, first, last = (path[:head * ID], ended), (path, words, head, ended), path[:head * ID]
                stack = [_Node(head, None, words[head - 1] if head else 0)]
                nodes = stack[:]
            shared = len(path) // ID if path == last else len(commonprefix([path, last])) // ID
            while stack[-1].depth > shared:
                stack.pop().close()
            for depth in range(stack[-1].depth + 1, len(path) // ID + 1):
                stack.append(_Node(depth, stack[-1], words[depth - 1]))
                nodes.append(stack[-1])
            end, last = stack[-1], path
            end.add(n, least)
            if end.ends:
                end.ends.update(b",")
            else:
                end.ends = hashlib.sha256()
            end.ends.update(ids.encode())
        yield from _batches(out, _NODE)
    if container:
        yield from _batches(finish(), _NODE)


def _burst(sequences: DataFrame, container: int) -> DataFrame:
    """``sequences`` with ``head``, the depth where their container begins, none holding more than ``container`` rows.

    ``ended`` marks sequences that end at a head or between two of them; each is a container of its own.
    """
    top = F.expr(f"substring(path, 1, head * {ID})")
    length = F.length("path") / ID
    rows, steps = materialize(sequences.withColumns({"head": F.lit(0), "ended": F.lit(False)})), 1
    turn = lambda path, i: F.substring(path, i * ID + 1, F.lit(ID))
    # All sequences between the first and the last share what these two share.
    end = (F.length("a") / ID).cast("int")
    differ = F.filter(F.sequence(F.lit(0), end), lambda i: turn(F.col("a"), i) != turn(F.col("b"), i))
    common = F.coalesce(F.get(differ, F.lit(0)), end)
    while True:
        full = materialize(rows.where("NOT ended").groupBy(top.alias("top"), "head")
                           .agg(F.count("*").alias("n"), F.min("path").alias("a"), F.max("path").alias("b"))
                           .where(F.col("n") > container).select("top", F.col("head").alias("old"), (common + steps).alias("new")))
        if full.isEmpty():
            return rows
        met = (top == F.col("top")) & (F.col("head") == F.col("old")) & ~F.col("ended")
        ends = length < F.col("new")
        rows = materialize(rows.join(broadcast_if_small(full), met, "left").select(
            "path", "words", "n", "least", "ids",
            F.when(F.col("new").isNull(), F.col("head")).when(ends, length.cast("int")).otherwise(F.col("new")).alias("head"),
            (F.col("ended") | F.coalesce(ends, F.lit(False))).alias("ended")))
        # Longer steps each time, for conversations that branch off one after the other.
        steps *= 2


def _trie_heads(tops: DataFrame) -> DataFrame:
    """The nodes above the containers, summed up from the containers' tops; ``key`` names each, ``above`` its parent."""
    deepest = F.size("heads") - 1
    level = F.explode(F.transform("heads", lambda key, i: F.struct(
        i.alias("depth"), key.alias("key"), F.when(i > 0, F.get("heads", i - 1)).alias("above"),
        F.get("before", i).alias("before"))))
    paths = tops.select("*", deepest.alias("deepest"), level.alias("level")).select(
        F.col("conv_id").alias("top"), "n_convs", "n_leaves", "saved_tokens", "ends_sha256", "ended", "total", "deepest", "level.*")
    last = F.col("depth") == F.col("deepest")
    inside = F.when(F.col("ended"), 0)
    sums = materialize(paths.groupBy("key", "above", "depth").agg(
        F.min("top").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum(inside.otherwise(F.col("n_leaves"))).alias("n_leaves"),
        # Words of every conversation below; those of each head's turn are taken off once later.
        F.sum(inside.otherwise(F.col("saved_tokens")) + F.col("n_convs") * (F.col("total") - F.col("before"))).alias("saved"),
        F.max(F.when(last & F.col("ended"), F.col("ends_sha256"))).alias("ends"),
        F.count_if(last & ~F.col("ended")).alias("containers")))
    below = sums.where("above IS NOT NULL").groupBy(F.col("above").alias("key")).agg(F.count("*").alias("heads"))
    heads = materialize(sums.join(below, "key", "left").withColumn(
        "n_children", F.col("containers") + F.coalesce("heads", F.lit(0))).drop("heads", "containers"))

    # The top with a head's smallest conversation stands for that head: it takes off the words of the head's turn.
    by_top = Window.partitionBy("top")
    known = paths.join(broadcast_if_small(heads.select("key", "conv_id", "n_children")), "key")
    from_here = F.coalesce(F.min(F.when(F.col("conv_id") == F.col("top"), F.col("before"))).over(by_top), F.col("total"))
    bare = F.max((last & F.col("ended") & (F.col("n_children") == 0)).cast("int")).over(by_top)
    once = (known.select("key", (F.col("total") - F.greatest(from_here, "before")).alias("once"), bare.alias("bare"))
            .groupBy("key").agg(F.sum("once").alias("once"), F.sum("bare").alias("bare")))
    return heads.join(once, "key").select(
        "key", "above", "conv_id", F.col("depth").cast("long").alias("depth"), "n_convs", "n_children",
        (F.col("n_leaves") + F.col("bare")).alias("n_leaves"), (F.col("saved") - F.col("once")).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                      role: str = "role", text: str = "text", container: int = CONTAINER) -> DataFrame:
    """One row per node of the trie: each distinct opening of the conversations, down from the empty one.

    A node is named by ``conv_id``, its smallest conversation, and ``depth``, its number of
    turns. Further columns: ``parent_conv_id`` (null for the root), ``n_convs`` that begin so,
    ``n_children``, ``n_leaves`` at or below the node, ``saved_tokens`` (words not repeated if
    every shared turn at or below the node is kept once) and ``ends_sha256``, a digest of the
    sorted, comma-joined ids of the conversations that end here.

    Turns are equal if role and text are; null counts as empty. They follow each other by
    number, null first, and in a fixed order of their content where numbers repeat; repeated
    rows are repeated turns. Rows without a conversation id are left out. ``conversations``
    may name further ones, which have no turns. Without any conversation there is no row.
    A conversation has to fit in one row, at about 50 bytes a turn. Ids are whole numbers.
    """
    spark = turns.sparkSession
    ship_package(spark)
    # Sorted ranges split the copies of one sequence between tasks.
    single = _sequences(turns, conversations, conv, turn, role, text).repartitionByRange("path", "conv")
    joined = single.sortWithinPartitions("path", "conv").mapInArrow(_join_copies, _SEQUENCE)
    containers = _burst(joined, container)
    folder = new_work_dir(spark, "trie")
    (containers.repartition(F.expr(f"substring(path, 1, head * {ID})"), "ended").sortWithinPartitions("path", "least")
     .mapInArrow(_sweep, _NODE).write.parquet(folder, compression="zstd"))
    nodes = spark.read.parquet(folder)

    tops = nodes.where("heads IS NOT NULL")
    heads = materialize(_trie_heads(tops.where(F.size("heads") > 0)))
    parents = broadcast_if_small(heads.select(F.col("key").alias("above"), F.col("conv_id").alias("parent")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    under = tops.where("NOT ended").withColumn("above", F.try_element_at("heads", F.lit(-1)))
    upper = [df.join(parents, "above", "left").withColumn("parent_conv_id", F.col("parent")).select(*columns) for df in (under, heads)]
    return nodes.where("heads IS NULL").select(*columns).unionByName(upper[0]).unionByName(upper[1])
