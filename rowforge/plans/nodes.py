"""Node-tree jobs over the change log: snapshot, feed, children, deletes, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators import changelog as cl
from rowforge.operators.joins import keys_exist
from rowforge.session import run_folder, table
from rowforge.sources.sinks import save_and_reload


def node_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "node_log").select("seq", "ts", "op", "path", "data")


def manifest_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest paths of kind 'node', byte for byte; paths may repeat."""
    return table(spark, tables_dir, "path_manifest").where(F.col("kind") == "node").select("path")


def snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.tree_snapshot(node_log(spark, tables_dir))


def node_tree_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live tree after replaying the log in seq order, written as a table."""
    return save_and_reload(snapshot(spark, tables_dir), f"{run_folder(spark, 'node_tree_snapshot')}/snapshot")


def node_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with redelivered copies removed, written as a table."""
    return save_and_reload(cl.dedupe_log(node_log(spark, tables_dir)), f"{run_folder(spark, 'node_log_dedup')}/log")


def node_change_feed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled changes of the whole log computed in one batch: ``[seq, path, parent, change]``."""
    return cl.labelled_changes(node_log(spark, tables_dir)).select("seq", "path", "parent", "change")


def node_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct children of every node of the current tree."""
    return cl.children(snapshot(spark, tables_dir))


def node_child_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child membership changes per parent."""
    return cl.child_versions(cl.labelled_changes(node_log(spark, tables_dir)))


def node_sequence_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequential names for node creations: path plus a ten-digit per-parent counter."""
    log = node_log(spark, tables_dir)
    return cl.sequence_names(cl.labelled_changes(log), bounds=log)


def node_subtree_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live children and descendants of every live node."""
    return cl.subtree_sizes(snapshot(spark, tables_dir))


def node_subtree_delete_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree after deleting the subtrees rooted at the manifest's node paths."""
    return cl.subtree_delete(snapshot(spark, tables_dir), manifest_nodes(spark, tables_dir)).select("path", "data")


def node_delete_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree after deleting manifest nodes that have no children."""
    return cl.plain_delete(snapshot(spark, tables_dir), manifest_nodes(spark, tables_dir)).select("path", "data")


def node_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each manifest node path is live in the current tree."""
    return keys_exist(manifest_nodes(spark, tables_dir).distinct(), snapshot(spark, tables_dir), "path")


def node_late_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes stamped earlier than a change with a smaller transaction id."""
    return cl.late_changes(node_log(spark, tables_dir))


def node_subtree_data_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live nodes and data bytes of every live node's subtree, for node quota reports."""
    return cl.subtree_data_bytes(snapshot(spark, tables_dir))


def node_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every node with the transactions between which it held, written as a table."""
    history = cl.version_history(node_log(spark, tables_dir))
    return save_and_reload(history, f"{run_folder(spark, 'node_version_history')}/history")


def node_tree_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all live nodes in tree order, where each subtree is one range, written as a table."""
    return save_and_reload(cl.tree_intervals(snapshot(spark, tables_dir)), f"{run_folder(spark, 'node_tree_intervals')}/places")
