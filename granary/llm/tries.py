"""The prefix trie of conversations: what they have in common from their first turn on.

A node is a distinct sequence of first turns. It goes by the smallest id of a conversation
that begins so, and its depth; the nodes of one conversation's id lie on one downward path.

Sums over subtrees come from a centroid decomposition of the parent edges. The centroid of a
component is a node none of whose sides holds more than half of it. The total below it is
added along the path from the centroid to the component's top; then the centroid is taken
out, and the components that are left are split in the same way. A pair of nodes is so counted
once, at the first centroid between them, and a chain of any length is split in a number of
passes that grows with its logarithm. Spark splits large components; those that fit a task are
finished there.
"""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.tables import kept

#: Turns of a component that one task finishes, and of all components dealt out to one group.
SMALL, GROUP = 5_000, 50_000
WORD = r"[^\x20\x09-\x0D]+"


def prefixes(turns: DataFrame) -> DataFrame:
    """Each conversation's first turns as keys: conv_id, depth, length, words and key (two hashes)."""
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversation = Window.partitionBy("conv_id")
    in_order = conversation.orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = conversation.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    # Every turn's hash holds its place, so that the hashes of all turns so far stand for their sequence.
    running = lambda half: F.bit_xor(F.xxhash64(F.lit(half), "depth", "role", "text")).over(so_far)
    return (said.withColumn("depth", F.row_number().over(in_order))
            .select("conv_id", "depth", F.count("*").over(conversation).alias("length"),
                    F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), F.struct(running(1).alias("a"), running(2).alias("b")).alias("key")))


def node_at(line: Column, depth: Column) -> Column:
    """The id of the node at a depth of a path; ``line`` has the depths from which each id holds."""
    return F.try_element_at(F.filter(line, lambda step: step["depth"] <= depth), F.lit(-1))["conv_id"]


def subtree_sums(parents: list[int], parts: list[list[int]], values: list[tuple[int, int]]) -> list[list[int]]:
    """Sums over each node's subtree, within the trees that ``parts`` lists, parents first."""
    totals = [[0, 0] for _ in parents]
    parts = list(parts)
    while parts:
        nodes = parts.pop()
        size = dict.fromkeys(nodes, 1)
        for node in reversed(nodes):
            if parents[node] in size:
                size[parents[node]] += size[node]
        centre = next(node for node in reversed(nodes) if 2 * size[node] > len(nodes))
        side: dict[int, int] = {centre: centre}
        above: list[int] = []
        below: dict[int, list[int]] = {}
        for node in nodes:
            parent = parents[node]
            if node != centre and parent in side:
                side[node] = node if parent == centre else side[parent]
                below.setdefault(side[node], []).append(node)
            elif node != centre:
                above.append(node)
        sums = [sum(values[node][k] for node in side) for k in (0, 1)]
        node = centre
        while node in size:
            totals[node][0] += sums[0]
            totals[node][1] += sums[1]
            node = parents[node]
        parts.extend([above] if above else [])
        parts.extend(below.values())
    return totals


def finished(table: pa.Table) -> pa.Table:
    """Subtree sums of whole components: conv_id, depth, n_leaves, saved_tokens."""
    table = table.sort_by("depth")
    ids, depths, parents, tops = (table[c].to_pylist() for c in ("conv_id", "depth", "parent", "top"))
    number = {node: k for k, node in enumerate(zip(ids, depths, strict=True))}
    parts: dict = {}
    above = []
    for k, top in enumerate(tops):
        top = top["conv_id"], top["depth"]
        parts.setdefault(top, []).append(k)
        above.append(-1 if top == (ids[k], depths[k]) else number[parents[k], depths[k] - 1])
    sums = subtree_sums(above, list(parts.values()), list(zip(table["n_leaves"].to_pylist(), table["saved_tokens"].to_pylist(), strict=True)))
    return pa.table({"conv_id": table["conv_id"], "depth": table["depth"],
                     "n_leaves": pa.array([s[0] for s in sums], pa.int64()), "saved_tokens": pa.array([s[1] for s in sums], pa.int64())})


def rolled_up(nodes: DataFrame, small: int = SMALL) -> DataFrame:
    """n_leaves and saved_tokens of each node summed over its subtree.

    ``nodes`` has conv_id, depth, parent, both values, ``line`` (the path that leads to the
    node) and ``weight``, which counts the turns of all different conversations below.
    """
    top = lambda depth: F.struct(node_at(F.col("line"), depth).alias("conv_id"), depth.alias("depth"))
    rows, results = nodes.withColumn("top", top(F.lit(1))), []
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    while True:
        sized = rows.join(rows.groupBy("top").agg(F.max("weight").alias("whole")), "top")
        centre = F.max_by(F.struct("conv_id", "depth", "weight", "line"), "depth").alias("centre")
        centres = sized.where((F.col("whole") > small) & (2 * F.col("weight") > F.col("whole"))).groupBy("top").agg(centre)
        level = kept(sized.join(centres, "top", "left"), "trie")
        results.append(_in_tasks(level.where("centre is null")))
        split = level.where("centre is not null").withColumns({
            "below": (F.col("depth") >= F.col("centre.depth")) & (node_at(F.col("line"), F.col("centre.depth")) == F.col("centre.conv_id")),
            "on_path": (F.col("depth") <= F.col("centre.depth")) & (node_at(F.col("centre.line"), F.col("depth")) == F.col("conv_id"))})
        if split.isEmpty():
            break
        results.append(split.where("on_path").select("top", "conv_id", "depth").join(split.where("below").groupBy("top").agg(*sums), "top").drop("top"))
        rows = split.where("not (below and on_path)").select(
            *nodes.drop("weight").columns,
            F.when(F.col("on_path"), F.col("weight") - F.col("centre.weight")).otherwise(F.col("weight")).alias("weight"),
            F.when(F.col("below"), top(F.col("centre.depth") + 1)).otherwise(F.col("top")).alias("top"))
    return functools.reduce(DataFrame.unionByName, results).groupBy("conv_id", "depth").agg(*sums)


def _in_tasks(rows: DataFrame) -> DataFrame:
    groups = rows.count() // GROUP + 1
    id_type = rows.schema["conv_id"].dataType.simpleString()
    return (rows.select("conv_id", "depth", "parent", "top", "n_leaves", "saved_tokens", F.pmod(F.xxhash64("top"), F.lit(groups)).alias("group"))
            .groupBy("group").applyInArrow(finished, f"conv_id {id_type}, depth int, n_leaves long, saved_tokens long"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, small: int = SMALL) -> DataFrame:
    """The trie of all conversations by their turns, from the root (depth 0), which has no turn.

    ``turns`` has conv_id, turn, role and text. Turns follow each other by turn (null first),
    role and text; null roles and texts are empty, and rows without a conv_id are passed over.
    ``conversations`` may name more conversations, by conv_id, that have no turns.

    Returns a row for each node:

    - conv_id, the smallest id of a conversation that begins so, and depth;
    - parent_conv_id, the parent's conv_id (null for the root);
    - n_convs, the conversations that begin so, and n_children;
    - n_leaves, the nodes without children in the subtree, itself included;
    - saved_tokens, the words of last turns in the subtree that need not be stored again;
    - ends, the ids of the conversations that end here, in ascending order.

    Without any conversation there are no nodes.
    """
    steps = kept(prefixes(turns), "prefixes")
    ends = kept(steps.where("depth = length").groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.sort_array(F.collect_list("conv_id")).alias("ends")), "ends")
    silent = steps.select("conv_id").limit(0) if conversations is None else (
        conversations.where("conv_id is not null").select("conv_id").distinct().join(steps.where("depth = 1").select("conv_id"), "conv_id", "left_anti"))
    silent = kept(silent.agg(F.sort_array(F.collect_list("conv_id")).alias("ends")), "silent")
    counted = ends.select("conv_id", "copies").unionByName(silent.select(F.get("ends", F.lit(0)).alias("conv_id"), F.size("ends").cast("long").alias("copies")))
    first, everyone = counted.agg(F.min("conv_id"), F.sum("copies")).first()
    root_id = F.lit(first).cast(steps.schema["conv_id"].dataType)

    # From here on, equal conversations go as one.
    steps = steps.join(ends.select("conv_id", "copies"), "conv_id")
    nodes = kept(steps.groupBy("depth", "key").agg(
        F.min("conv_id").alias("node"), F.sum("copies").alias("n_convs"), F.max("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")), "nodes")
    step = lambda depth, node: F.struct(depth.cast("int").alias("depth"), node.alias("conv_id"))
    lines = (steps.select("conv_id", "depth", "key").join(nodes.select("depth", "key", "node"), ["depth", "key"])
             .groupBy("conv_id", "node").agg(F.min("depth").alias("depth")).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(step(F.col("depth"), F.col("node")))).alias("line"))
             .select(F.col("conv_id").alias("node"), F.concat(F.array(step(F.lit(0), root_id)), "line").alias("line")))
    nodes = kept(nodes.join(lines, "node").withColumnRenamed("node", "conv_id").withColumn("parent", node_at(F.col("line"), F.col("depth") - 1)), "nodes")
    children = nodes.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = kept(nodes.join(children, ["conv_id", "depth"], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}), "nodes")

    sums = rolled_up(nodes.select("conv_id", "depth", "parent", "n_leaves", "saved_tokens", "line", "weight"), small)
    below = (nodes.drop("n_leaves", "saved_tokens").join(sums, ["conv_id", "depth"])
             .join(ends.select("depth", "key", "ends"), ["depth", "key"], "left")
             .select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                     F.coalesce("ends", F.array().cast(ends.schema["ends"].dataType)).alias("ends")))
    leaves, saved, branches = nodes.agg(F.sum("n_leaves"), F.sum("saved_tokens"), F.count_if(F.col("depth") == 1)).first()
    number = lambda n: F.lit(n or 0).cast("long")
    root = silent.where(F.lit(bool(everyone))).select(
        root_id.alias("conv_id"), F.lit(0).alias("depth"), F.lit(None).cast(steps.schema["conv_id"].dataType).alias("parent_conv_id"),
        number(everyone).alias("n_convs"), number(branches).alias("n_children"), number(leaves or 1).alias("n_leaves"), number(saved).alias("saved_tokens"), "ends")
    return root.unionByName(below)


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, with a digest of the conversations that end at each."""
    ids = F.array_join(F.transform("ends", lambda c: c.cast("string")), ",")
    return prefix_trie(turns, conversations).withColumns({"depth": F.col("depth").cast("long"), "ends_sha256": F.sha2(ids, 256)}).drop("ends")
