"""Path-keyed change logs ``(seq, ts, op, path, data)`` and the trees they describe.

``seq`` is a unique transaction id that orders all changes; rows with equal
``seq`` are redelivered copies of one change. Per path, in ``seq`` order, a
put on an absent path creates it (data version 0), a put on a live path
changes it (version + 1, even with equal data), a delete on a live path
removes it and a delete on an absent path does nothing. Parents need not
exist, and ``ts`` plays no part in the order.

Because any delete leaves a path absent, the state at the end depends only on
the puts after each path's last delete; snapshots are therefore plain
aggregations, made per path and range of ``seq`` before they meet per path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowforge.functions.text import last_component, parent_path, path_prefixes
from rowforge.operators.ordering import global_position
from rowforge.operators.sequence import max_before, number_within, previous_values, sum_before, with_order_chunks

SNAPSHOT_COLUMNS = ("path", "data", "data_version", "created_seq", "modified_seq", "ctime", "mtime")


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per ``seq`` (redelivered copies are identical, so any copy will do)."""
    return log.dropDuplicates(["seq"])


def deduped_in_chunks(log: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The log without copies, with ``_chunk``, hash-partitioned by ``keys + _chunk``.

    Copies share ``seq`` (hence chunk) and path, so they meet in one partition
    and are dropped there; the per-(key, chunk) windows that follow reuse this
    partitioning, so the log is shuffled once.
    """
    chunked = with_order_chunks(log, "seq", bounds=log)
    return chunked.repartition(*keys, "_chunk").dropDuplicates([*keys, "_chunk", "seq"])


def labelled_changes(log: DataFrame) -> DataFrame:
    """Every effective change with ``change`` ('created', 'changed', 'deleted') and ``parent``.

    A change's label depends only on the path's previous change: the path was
    live before it exactly when that change was a put.
    """
    changes = deduped_in_chunks(log, ("path",))
    with_prev = previous_values(changes, ["path"], "seq", ["op"])
    was_live = F.coalesce(F.col("prev_op") == "put", F.lit(False))
    op = F.col("op")
    change = (
        F.when((op == "put") & was_live, F.lit("changed"))
        .when(op == "put", F.lit("created"))
        .when((op == "delete") & was_live, F.lit("deleted"))
    )
    return (
        with_prev.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select("seq", "ts", "op", "path", "data", parent_path("path").alias("parent"), "change")
    )


def tree_snapshot(log: DataFrame) -> DataFrame:
    """The live paths after replaying the whole log, with data, versions and times.

    Every chunk of a path is reduced to its last delete and the puts after it;
    a path's chunks are then merged from its last delete on, so the changes of
    one busy path are spread over many tasks.
    """
    changes = deduped_in_chunks(log, ("path",))
    last_delete = F.max(F.when(F.col("op") == "delete", F.col("seq"))).over(Window.partitionBy("path", "_chunk"))
    changes = changes.withColumn("_deleted", last_delete)
    holds = (F.col("op") == "put") & (F.col("_deleted").isNull() | (F.col("seq") > F.col("_deleted")))
    parts = changes.groupBy("path", "_chunk").agg(
        F.max("_deleted").alias("_deleted"),
        F.count_if(holds).alias("_n"),
        F.min(F.when(holds, F.struct("seq", "ts"))).alias("_c"),
        F.max(F.when(holds, F.struct("seq", "ts", "data"))).alias("_m"),
    )
    since = F.max(F.when(F.col("_deleted").isNotNull(), F.col("_chunk"))).over(Window.partitionBy("path"))
    valid = parts.withColumn("_since", since).where(F.col("_since").isNull() | (F.col("_chunk") >= F.col("_since")))
    snap = valid.groupBy("path").agg(F.sum("_n").alias("_n"), F.min("_c").alias("_c"), F.max("_m").alias("_m"))
    return snap.where(F.col("_n") > 0).select(
        "path",
        F.col("_m.data").alias("data"),
        (F.col("_n") - 1).cast("bigint").alias("data_version"),
        F.col("_c.seq").alias("created_seq"),
        F.col("_m.seq").alias("modified_seq"),
        F.col("_c.ts").alias("ctime"),
        F.col("_m.ts").alias("mtime"),
    )


def version_history(log: DataFrame) -> DataFrame:
    """``[path, from_seq, to_seq, data, data_version]``: every put and the change that ended it.

    ``to_seq`` is NULL for what still holds, so the tree as of transaction s
    is the rows with ``from_seq <= s`` and ``to_seq`` NULL or above s. Puts are
    numbered from the path's last delete on: inside a chunk by a window, and
    from earlier chunks through a table with one row per (path, chunk).
    """
    changes = deduped_in_chunks(log, ("path",))
    chunk = Window.partitionBy("path", "_chunk").orderBy("seq")
    life = Window.partitionBy("path", "_chunk", "_deletes").orderBy("seq")
    local = (
        changes.withColumn("_next", F.lead("seq").over(chunk))
        .withColumn("_deletes", F.count_if(F.col("op") == "delete").over(chunk))
        .withColumn("_puts", F.count_if(F.col("op") == "put").over(life))
    )
    parts = local.groupBy("path", "_chunk").agg(
        F.min("seq").alias("_first"),
        F.max_by("_puts", "seq").alias("_open"),
        (F.max("_deletes") > 0).cast("int").alias("_ended"),
    )
    in_order = Window.partitionBy("path").orderBy("_chunk")
    open_puts = F.sum("_open").over(Window.partitionBy("path", "_lives").orderBy("_chunk"))
    carried = (
        parts.withColumn("_lives", F.sum("_ended").over(in_order))
        .withColumn("_open_puts", open_puts)
        .select(
            "path", "_chunk", F.lag("_open_puts").over(in_order).alias("_before"), F.lead("_first").over(in_order).alias("_later")
        )
    )
    earlier = F.when(F.col("_deletes") == 0, F.coalesce("_before", F.lit(0))).otherwise(0)
    return local.join(carried, ["path", "_chunk"]).where(F.col("op") == "put").select(
        "path",
        F.col("seq").alias("from_seq"),
        F.coalesce("_next", "_later").alias("to_seq"),
        "data",
        (F.col("_puts") + earlier - 1).cast("bigint").alias("data_version"),
    )


def children(nodes: DataFrame) -> DataFrame:
    """``[parent, child]`` for every node: its parent path and its own last name."""
    return nodes.select(parent_path("path").alias("parent"), last_component("path").alias("child"))


def subtree_sizes(nodes: DataFrame) -> DataFrame:
    """``[path, children, descendants]``: live paths below each node, direct and at any depth."""
    live = nodes.select("path")
    prefixes = path_prefixes("path")
    below = live.select(F.posexplode(prefixes).alias("_k", "ancestor"), F.size(prefixes).alias("_n"))
    counts = below.groupBy("ancestor").agg(
        F.count_if(F.col("_k") == F.col("_n") - 1).cast("bigint").alias("children"),
        F.count(F.lit(1)).cast("bigint").alias("descendants"),
    )
    joined = live.join(counts, live["path"] == counts["ancestor"], "left")
    return joined.select(
        "path",
        F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
        F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
    )


def subtree_data_bytes(nodes: DataFrame) -> DataFrame:
    """``[path, nodes, data_bytes]``: live nodes and UTF-8 data bytes in each live node's subtree, itself included.

    Every node adds its size to itself and to each of its live ancestors; a
    NULL data counts 0 bytes. Ancestors are aggregated with map-side
    combining, so a root above most of the tree is no hot spot.
    """
    sized = nodes.select("path", F.coalesce(F.octet_length("data"), F.lit(0)).cast("bigint").alias("_b"))
    lineage = sized.select(F.explode(F.array_union(F.array("path"), path_prefixes("path"))).alias("_at"), "_b")
    per_node = lineage.groupBy("_at").agg(F.count(F.lit(1)).alias("nodes"), F.sum("_b").alias("data_bytes"))
    return nodes.select("path").join(per_node.withColumnRenamed("_at", "path"), "path").select(
        "path", F.col("nodes").cast("bigint").alias("nodes"), F.col("data_bytes").cast("bigint").alias("data_bytes")
    )


def subtree_delete(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Remove every node that is a root or lies below one (byte-exact '/'-prefix test).

    All nodes share the topmost prefix. The roots are joined as they are, not
    made distinct first, because only then can adaptive execution split that key.
    """
    r = roots.select(F.col("path").alias("_hit"))
    lineage = nodes.select("path", F.explode(F.array_union(F.array("path"), path_prefixes("path"))).alias("_hit"))
    removed = lineage.join(r, "_hit", "left_semi").select("path")
    return nodes.join(removed, "path", "left_anti")


def plain_delete(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Remove roots that have no live descendant, as a non-recursive delete does, in one pass."""
    with_children = nodes.select(F.explode(path_prefixes("path")).alias("path")).distinct()
    removable = roots.select("path").distinct().join(with_children, "path", "left_anti")
    return nodes.join(removable, "path", "left_anti")


def sequence_names(changes: DataFrame, width: int = 10, bounds: DataFrame | None = None) -> DataFrame:
    """Number each creation per parent 0, 1, 2, ... in seq order: ``path`` + zero-padded counter.

    ``bounds`` (for example the raw log) gives the seq range cheaply; by
    default it is taken from ``changes``.
    """
    created = with_order_chunks(changes.where(F.col("change") == "created"), "seq", bounds=bounds)
    numbered = number_within(created, ["parent"], "seq", "_n")
    return numbered.select(
        "seq", "path", F.concat("path", F.lpad(F.col("_n").cast("string"), width, "0")).alias("seq_name")
    )


def child_versions(changes: DataFrame) -> DataFrame:
    """Child membership changes (creations and deletions) per parent."""
    membership = changes.where(F.col("change").isin("created", "deleted"))
    return membership.groupBy("parent").agg(F.count(F.lit(1)).cast("bigint").alias("child_version"))


def late_changes(log: DataFrame) -> DataFrame:
    """Changes whose ``ts`` is older than some change with a smaller ``seq``, and by how much."""
    with_prior = max_before(deduped_in_chunks(log), "seq", "ts", "prior")
    late = with_prior.where(F.col("ts") < F.col("prior"))
    return late.select(
        "seq", "path", "ts", (F.unix_micros("prior") - F.unix_micros("ts")).cast("bigint").alias("behind_us")
    )


def tree_intervals(nodes: DataFrame) -> DataFrame:
    """``[path, pos, last_pos]``: places in tree order, such that each subtree is one range of them.

    Names are compared level by level in byte order, a path before all paths
    below it. Every node is sorted twice: as itself, and as a mark that follows
    whatever lies below it. The nodes before the mark end its range, so no
    node lists its ancestors, however deep the tree is.
    """
    names = F.transform(F.split("path", "/", -1), lambda name: F.struct(F.lit(0).alias("after"), name.alias("name")))
    mark = F.array(F.struct(F.lit(1).alias("after"), F.lit("").alias("name")))
    own = F.struct(names.alias("key"), F.lit(1).alias("node"))
    end = F.struct(F.concat(names, mark).alias("key"), F.lit(0).alias("node"))
    marked = nodes.select("path", F.explode(F.array(own, end)).alias("_e"))
    placed = global_position(marked.select("path", "_e.key", "_e.node"), ["key"], "_place").drop("key")
    counted = sum_before(with_order_chunks(placed, "_place"), "_place", "node", "_before")
    return counted.groupBy("path").agg(
        F.max(F.when(F.col("node") == 1, F.col("_before") + 1)).alias("pos"),
        F.max(F.when(F.col("node") == 0, F.col("_before"))).alias("last_pos"),
    )


def below(numbered: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of :func:`tree_intervals` at or below one of ``roots`` (paths of live nodes; they may repeat).

    Ranges of a tree are nested or apart, so the outermost roots alone count. A
    running maximum of their ends, in order of place, tells what they cover.
    """
    opened = numbered.join(roots.select("path").distinct().withColumn("_root", F.lit(True)), "path", "left")
    reach = F.when(F.col("_root"), F.col("last_pos"))
    covered = max_before(with_order_chunks(opened.withColumn("_reach", reach), "pos"), "pos", "_reach", "_covered")
    inside = F.coalesce(F.col("_root") | (F.col("_covered") >= F.col("pos")), F.lit(False))
    return covered.where(inside).select("path", "pos", "last_pos")
