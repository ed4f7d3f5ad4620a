"""Hierarchies: blocking chains, blocking trees and plan trees.

Blocking chains are resolved by pointer doubling: every blocked session keeps
the sessions after it and a pointer to the last of them, and each round
appends the pointed-to session's list, so the rounds grow with the logarithm
of the longest chain.  Plan trees are walked top-down as a loop of frontier
joins.  All joins are on the full key, which always includes the tick or the
plan, so a busy blocker never concentrates work beyond one tick; state is
checkpointed to the session's shared folder every round so lineage stays
short and a lost executor costs at most one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetscope.session import shared_dir


class TraversalTooDeep(RuntimeError):
    """A walk did not finish within its depth limit."""


def _materialize(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_KEY = ["dbid", "sample_id", "inst_id", "session_id"]


def _node_key(i: str = "inst_id", s: str = "session_id"):
    return F.struct(F.col(i).alias("i"), F.col(s).alias("s"))


def blocker_chains(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Every node's chain of blockers within its tick, by pointer doubling.

    ``nodes``: one row per sampled session and tick with ``dbid, sample_id,
    inst_id, session_id, label, blocking_inst_id, blocking_session``.

    Each blocked node keeps the nodes after it (labels and keys) and a jump
    pointer to the last of them; every round appends the jump target's own
    list, so the covered length doubles and the number of rounds grows with
    the logarithm of the longest chain, not with its length.  Only blocked
    sessions and the sessions blocking them are stored and walked, and the
    state is checkpointed each round.  A chain ends at a node without blocker (``root``), at a blocker
    that was not sampled (``unsampled``), or just before a node already on it
    (``cycle``).

    Returns one row per node that blocks or is blocked: the key columns, ``path`` (labels from the node
    on), ``keys`` (the nodes' ``(i, s)``), ``final_inst_id``,
    ``final_session_id`` and ``end_kind``.
    """
    n = nodes.select(*_KEY, "label", "blocking_inst_id", "blocking_session")
    blocked = _materialize(n.where(F.col("blocking_session").isNotNull()))
    targets = blocked.select("dbid", "sample_id", F.col("blocking_inst_id").alias("inst_id"),
                             F.col("blocking_session").alias("session_id")).distinct()
    free = n.where(F.col("blocking_session").isNull()).join(targets, _KEY, "left_semi")
    relevant = _materialize(blocked.unionByName(free).dropDuplicates(_KEY))
    succ = relevant.select("dbid", "sample_id", F.col("inst_id").alias("blocking_inst_id"),
                           F.col("session_id").alias("blocking_session"), F.col("label").alias("_succ_label"),
                           F.lit(True).alias("_found"))
    first = relevant.join(succ, ["dbid", "sample_id", "blocking_inst_id", "blocking_session"], "left")
    succ_key = _node_key("blocking_inst_id", "blocking_session")
    no_blocker = F.col("blocking_session").isNull()
    state = first.select(
        *_KEY,
        (no_blocker | F.col("_found").isNull()).alias("done"),
        F.when(no_blocker | F.col("_found").isNull(), F.array().cast("array<string>"))
        .otherwise(F.array("_succ_label")).alias("seq_labels"),
        F.when(no_blocker | F.col("_found").isNull(), F.array().cast("array<struct<i:int,s:int>>"))
        .otherwise(F.array(succ_key)).alias("seq_keys"),
        F.when(no_blocker | F.col("_found").isNull(), F.lit(None)).otherwise(succ_key).alias("jump"),
        F.when(no_blocker, _node_key()).when(F.col("_found").isNull(), succ_key).alias("final"),
        F.when(no_blocker, F.lit("root")).when(F.col("_found").isNull(), F.lit("unsampled")).alias("kind"))
    self_key = _node_key()

    def has_repeat():
        full = F.concat(F.array(self_key), F.col("seq_keys"))
        return F.size(F.array_distinct(full)) < F.size(full)

    def staged_with_pending(df: DataFrame) -> tuple[DataFrame, int]:
        # The count of rows still to extend is observed while the state is
        # written, so no extra pass is needed to decide whether to go on.
        watch = Observation()
        staged = _materialize(df.observe(watch, F.count_if(~F.col("done") & ~has_repeat()).alias("pending")))
        return staged, watch.get["pending"]

    state, pending = staged_with_pending(state)
    for _ in range(max_rounds):
        if pending == 0:
            break
        # Every jump points at a blocking session, which is in the state table.
        lookup = state.select(
            "dbid", "sample_id", self_key.alias("jump"), F.col("done").alias("_j_done"),
            F.col("seq_labels").alias("_j_labels"), F.col("seq_keys").alias("_j_keys"),
            F.col("jump").alias("_j_jump"), F.col("final").alias("_j_final"), F.col("kind").alias("_j_kind"))
        grow = ~F.col("done") & ~has_repeat()
        stepped = state.join(lookup, ["dbid", "sample_id", "jump"], "left")
        state, pending = staged_with_pending(stepped.select(
            *_KEY,
            F.when(grow, F.col("_j_done")).otherwise(F.col("done")).alias("done"),
            F.when(grow, F.concat("seq_labels", "_j_labels")).otherwise(F.col("seq_labels")).alias("seq_labels"),
            F.when(grow, F.concat("seq_keys", "_j_keys")).otherwise(F.col("seq_keys")).alias("seq_keys"),
            F.when(grow, F.col("_j_jump")).otherwise(F.col("jump")).alias("jump"),
            F.when(grow, F.col("_j_final")).otherwise(F.col("final")).alias("final"),
            F.when(grow, F.col("_j_kind")).otherwise(F.col("kind")).alias("kind")))
    else:
        raise TraversalTooDeep(f"blocking chains not resolved in {max_rounds} doubling rounds")
    full_keys = F.concat(F.array(self_key), F.col("seq_keys"))
    full_labels = F.concat(F.array(F.col("label")), F.col("seq_labels"))
    # For a chain that runs into a cycle: keep the nodes before the first one seen twice.
    repeat_at = F.array_min(F.filter(F.sequence(F.lit(2), F.greatest(F.size(full_keys), F.lit(2))),
                                     lambda i: F.array_position(full_keys, F.element_at(full_keys, i)) < i))
    cyclic = ~F.col("done")
    keep = F.when(cyclic, repeat_at - 1).otherwise(F.size(full_keys))
    labelled = state.join(relevant.select(*_KEY, "label"), _KEY)
    chains = labelled.select(
        *_KEY, F.slice(full_labels, 1, keep).alias("path"), F.slice(full_keys, 1, keep).alias("keys"),
        F.when(cyclic, F.element_at(full_keys, keep)).otherwise(F.col("final")).alias("_final"),
        F.when(cyclic, F.lit("cycle")).otherwise(F.col("kind")).alias("end_kind"))
    return chains.select(
        *_KEY, "path", "keys", F.col("_final.i").alias("final_inst_id"), F.col("_final.s").alias("final_session_id"),
        "end_kind")


def follow_blockers(nodes: DataFrame, starts: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Walk from each starting row through its blockers within the same tick.

    ``nodes`` as for ``blocker_chains``; ``starts`` are rows of the nodes
    (same key columns) with extra ``carry`` columns.  Returns one row per
    start: the ``carry`` columns, ``dbid``, ``sample_id``, ``path``, ``keys``,
    ``final_inst_id``, ``final_session_id`` and ``end_kind``.
    """
    chains = blocker_chains(nodes)
    carry = [c for c in carry if c not in _KEY]
    # A start that neither blocks nor is blocked is a chain of its own.
    own = F.struct(F.array("label").alias("path"), F.array(_node_key()).alias("keys"), F.col("inst_id").alias("final_inst_id"),
                   F.col("session_id").alias("final_session_id"), F.lit("root").alias("end_kind"))
    found = chains.select(*_KEY, F.struct("path", "keys", "final_inst_id", "final_session_id", "end_kind").alias("_chain"))
    out = starts.select(*_KEY, "label", *carry).join(found, _KEY, "left")
    return out.select(*carry, *_KEY, F.coalesce("_chain", own).alias("_chain")).select(*carry, *_KEY, "_chain.*")


def tree_walk(nodes: DataFrame, scope: Sequence[str], node: str, parent: str, roots: DataFrame,
              path_expr, sep: str, max_depth: int = 10_000) -> DataFrame:
    """Top-down walk from ``roots`` over ``parent`` pointers, within ``scope``.

    ``node`` and ``parent`` name struct columns holding the node key and the
    parent key.  Returns ``scope``, ``node`` and ``level`` (1 at the root),
    ``path`` (texts from ``path_expr`` joined by ``sep``), ``root`` (the root
    key), ``cycle`` (a child is already on the path and is not entered).
    """
    scope = list(scope)
    frontier = roots.select(*scope, F.col(node).alias("_node"), F.col(node).alias("_root"),
                            F.lit(1).alias("level"), F.array(path_expr).alias("_path"),
                            F.array(F.col(node)).alias("_visited"))
    children = _materialize(nodes.where(F.col(parent).isNotNull()).select(
        *scope, F.col(parent).alias("_node"), F.col(node).alias("_child"), path_expr.alias("_child_text")))
    done: list[DataFrame] = []
    for _ in range(max_depth):
        j = frontier.join(children, [*scope, "_node"], "left")
        revisit = F.array_contains(F.col("_visited"), F.col("_child"))
        cyc = (j.where(F.col("_child").isNotNull() & revisit)
               .groupBy(*scope, "_node").agg(F.lit(True).alias("_cyc")))
        done.append(frontier.join(cyc, [*scope, "_node"], "left")
                    .select(*scope, F.col("_node").alias(node), F.col("_root").alias("root"), "level",
                            F.array_join("_path", sep).alias("path"),
                            F.coalesce(F.col("_cyc"), F.lit(False)).alias("cycle")))
        step = j.where(F.col("_child").isNotNull() & ~revisit).select(
            *scope, F.col("_child").alias("_node"), "_root", (F.col("level") + 1).alias("level"),
            F.concat("_path", F.array("_child_text")).alias("_path"),
            F.concat("_visited", F.array("_child")).alias("_visited"))
        watch = Observation()
        frontier = _materialize(step.observe(watch, F.count(F.lit(1)).alias("rows")))
        if watch.get["rows"] == 0:
            break
    else:
        raise TraversalTooDeep(f"trees deeper than {max_depth}")
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def sample_nodes(samples: DataFrame, label) -> DataFrame:
    """Session samples as graph nodes keyed by (dbid, sample_id, inst_id, session_id)."""
    return samples.select("dbid", "sample_id", "inst_id", "session_id", label.alias("label"),
                          "blocking_inst_id", "blocking_session")


def wait_chains(samples: DataFrame, start_filter=None, period_s: int = 10, span_s: int = 1_209_600,
                k: int = 30) -> DataFrame:
    """Rank wait chains: from every starting sample, the labels of the sessions blocking it in the same tick.

    ``samples`` is the window's de-duplicated rows.  One path per starting row;
    a path ends at an unblocked row, at an unsampled blocker, or just before a
    repeated row (``cycle``).
    """
    from fleetscope.functions.expr import cpu_label, pct_half_up, ratio_half_up
    from fleetscope.operators.activity import with_total

    nodes = sample_nodes(samples, cpu_label())
    starts = samples if start_filter is None else samples.where(start_filter)
    starts = sample_nodes(starts, cpu_label())
    blocked = F.col("blocking_session").isNotNull()
    paths = follow_blockers(nodes, starts.where(blocked))
    walked = (paths.groupBy(F.array_join("path", " -> ").alias("wait_chain"),
                            (F.col("end_kind") == "cycle").alias("cycle"))
              .agg(F.count(F.lit(1)).alias("samples")))
    # Most samples wait for nobody: they are counted by label, without a walk.
    alone = starts.where(~blocked).groupBy(F.col("label").alias("wait_chain"), F.lit(False).alias("cycle")).agg(
        F.count(F.lit(1)).alias("samples"))
    g = walked.unionByName(alone).groupBy("wait_chain", "cycle").agg(F.sum("samples").alias("samples"))
    g = with_total(g, "samples")
    out = g.select("wait_chain", "cycle", "samples", (F.col("samples") * period_s).alias("seconds"),
                   ratio_half_up(F.col("samples") * period_s, F.lit(span_s), 1).alias("aas"),
                   pct_half_up("samples", "_total").cast("int").alias("pct"))
    return out.orderBy(F.col("samples").desc(), "wait_chain", "cycle").limit(k)


def final_blockers(samples: DataFrame) -> DataFrame:
    """Per final blocker: sessions held up, samples and longest wait, by the waiters' event, statement and object."""
    nodes = sample_nodes(samples, F.col("event"))
    starts = samples.where(F.col("blocking_session").isNotNull()).select(
        "dbid", "sample_id", "inst_id", "session_id", F.col("event").alias("label"), "blocking_inst_id",
        "blocking_session", F.col("inst_id").alias("w_inst"), F.col("session_id").alias("w_sess"),
        F.col("event").alias("w_event"), F.col("sql_id").alias("w_sql"), F.col("current_obj").alias("w_obj"),
        F.col("time_waited_us").alias("w_wait"))
    paths = follow_blockers(nodes, starts, carry=["w_inst", "w_sess", "w_event", "w_sql", "w_obj", "w_wait"])
    ok = paths.where(F.col("end_kind") != "cycle")
    return (ok.groupBy("dbid", "final_inst_id", "final_session_id", F.col("w_event").alias("event"),
                       F.col("w_sql").alias("sql_id"), F.col("w_obj").alias("current_obj"))
            .agg(F.count_distinct("w_inst", "w_sess").alias("held_sessions"),
                 F.count(F.lit(1)).alias("samples"), F.max("w_wait").alias("max_wait_us")))


def blocking_tree(samples: DataFrame) -> DataFrame:
    """Top-down blocking trees per tick: unblocked sessions that block others, and everyone beneath them.

    A session belongs to a tree when its chain of blockers ends at an
    unblocked session; the tree path is that chain read from the root down.
    Sessions in a cycle or under an unsampled blocker belong to none.
    """
    nodes = sample_nodes(samples, F.lit(""))
    chains = blocker_chains(nodes).where(F.col("end_kind") == "root")
    parents = (nodes.where(F.col("blocking_session").isNotNull())
               .select("dbid", "sample_id", F.col("blocking_inst_id").alias("inst_id"),
                       F.col("blocking_session").alias("session_id")).distinct()
               .withColumn("_has_child", F.lit(True)))
    t = chains.join(parents, _KEY, "left")
    in_tree = (F.size("keys") > 1) | F.col("_has_child").isNotNull()
    down = F.reverse("keys")
    text = F.transform(down, lambda k: F.concat(k["i"].cast("string"), F.lit(":"), k["s"].cast("string")))
    return t.where(in_tree).select(
        *_KEY, F.col("final_inst_id").alias("root_inst_id"), F.col("final_session_id").alias("root_session_id"),
        F.size("keys").cast("int").alias("level"), F.array_join(text, " > ").alias("path"),
        F.col("_has_child").isNull().alias("is_leaf"))


def plan_tree_paths(plan_lines: DataFrame) -> DataFrame:
    """Walk every recorded plan from its roots: level, path of line ids, leaf and cycle flags."""
    scope = ["dbid", "sql_id", "plan_hash_value"]
    nodes = plan_lines.select(*scope, F.col("line_id").alias("_key"), F.col("parent_id").alias("_parent"))
    roots = nodes.where(F.col("_parent").isNull())
    walked = tree_walk(nodes, scope, "_key", "_parent", roots, F.col("_key").cast("string"), "/")
    has_child = nodes.where(F.col("_parent").isNotNull()).select(
        *scope, F.col("_parent").alias("_key")).distinct().withColumn("_has_child", F.lit(True))
    return walked.join(has_child, [*scope, "_key"], "left").select(
        *scope, F.col("_key").alias("line_id"), F.col("level").cast("int").alias("level"), "path",
        F.col("_has_child").isNull().alias("is_leaf"), "cycle")


def lock_conflicts(samples: DataFrame) -> DataFrame:
    """Pair each session waiting on a lock with the session holding it, in the same tick.

    A waiter is a sample waiting on a lock event with a named blocker; the
    resource is the lock event and the object waited on.  The holder's own
    sample (state, statement, event) is attached when it was sampled.
    """
    waiters = samples.where(F.col("event").contains("lock") & F.col("blocking_session").isNotNull())
    holders = samples.select(
        "dbid", "sample_id", F.col("inst_id").alias("holder_inst_id"),
        F.col("session_id").alias("holder_session_id"), F.col("sql_id").alias("holder_sql_id"),
        F.coalesce(F.col("event"), F.lit("ON CPU")).alias("holder_state"))
    pairs = waiters.select(
        "dbid", "sample_id", "sample_time", F.col("event").alias("lock_event"),
        F.col("current_obj").alias("object_id"), F.col("inst_id").alias("waiter_inst_id"),
        F.col("session_id").alias("waiter_session_id"), F.col("sql_id").alias("waiter_sql_id"),
        F.col("time_waited_us").alias("waited_us"),
        F.col("blocking_inst_id").alias("holder_inst_id"), F.col("blocking_session").alias("holder_session_id"))
    return pairs.join(holders, ["dbid", "sample_id", "holder_inst_id", "holder_session_id"], "left").select(
        "dbid", "sample_id", "sample_time", "lock_event", "object_id", "holder_inst_id", "holder_session_id",
        F.col("holder_state").isNotNull().alias("holder_sampled"), "holder_state", "holder_sql_id",
        "waiter_inst_id", "waiter_session_id", "waiter_sql_id", "waited_us")
