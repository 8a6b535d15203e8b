"""Resolve policy renewal chains of any depth, with cycle detection."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lagbook.operators.skew import skew_aware_join
from lagbook.sources.workspace import materialize

CYCLE_SENTINEL = -1


def renewal_lineage(policies: DataFrame) -> DataFrame:
    """Compute each policy's ``anchor`` and ``renewal_number``.

    The anchor is the root policy reached by following ``prior_policy_id``, and the renewal number
    is the distance to it. If the path enters a cycle, the anchor is the cycle's lowest id and the
    number is ``CYCLE_SENTINEL``. Policies share an anchor if and only if they are connected.

    Uses pointer jumping: each iteration doubles every unfinished path, so the number of
    iterations is logarithmic in the length of the longest chain. Each iteration is one join of
    materialized tables, so adaptive execution can handle skew when many paths reach one policy.
    """
    paths = init_renewal_paths(policies)
    finished_paths = []
    while True:
        observation = Observation()
        unfinished_count = F.count_if(~F.col("is_finished")).alias("unfinished")
        paths = materialize(
            paths.observe(observation, unfinished_count), "renewal-walks"
        )
        all_paths = reduce(DataFrame.union, finished_paths, paths)
        if observation.get["unfinished"] == 0:
            return all_paths.select(
                "policy_id",
                F.col("ahead").alias("anchor"),
                F.col("steps").cast("int").alias("renewal_number"),
            )
        finished_paths.append(paths.filter("is_finished"))
        paths = _extend_paths(paths.filter("NOT is_finished"), all_paths)


def init_renewal_paths(policies: DataFrame) -> DataFrame:
    """Create a one-step path per policy, or a finished path if it has no known prior policy."""
    known_ids = policies.select(F.col("policy_id").alias("known_prior"))
    is_root = F.col("known_prior").isNull()
    return policies.join(
        known_ids, F.col("prior_policy_id") == F.col("known_prior"), "left"
    ).select(
        "policy_id",
        F.coalesce("known_prior", "policy_id").alias("ahead"),
        F.col("policy_id").alias("lowest"),
        F.when(is_root, 0).otherwise(1).cast("long").alias("steps"),
        is_root.alias("is_finished"),
    )


def _extend_paths(unfinished_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each unfinished path with the path of the policy that ``ahead`` points to.

    ``lowest`` is the minimum id visited on a path. Two consecutive paths can share it only by
    visiting that policy twice, which identifies both a cycle and the cycle's lowest id.
    """
    next_paths = all_paths.select(
        F.col("policy_id").alias("ahead"),
        F.struct("ahead", "lowest", "steps", "is_finished").alias("onward"),
    )
    reaches_anchor = F.col("onward.is_finished")
    cycle_detected = ~reaches_anchor & (F.col("lowest") == F.col("onward.lowest"))
    reaches_cycle = cycle_detected | (F.col("onward.steps") == CYCLE_SENTINEL)
    steps = F.when(reaches_cycle, CYCLE_SENTINEL).otherwise(
        F.col("steps") + F.col("onward.steps")
    )
    return unfinished_paths.join(next_paths, "ahead").select(
        "policy_id",
        F.when(cycle_detected, F.col("lowest"))
        .otherwise(F.col("onward.ahead"))
        .alias("ahead"),
        F.least("lowest", "onward.lowest").alias("lowest"),
        steps.alias("steps"),
        (reaches_anchor | cycle_detected).alias("is_finished"),
    )


def assign_accounts(policies: DataFrame) -> DataFrame:
    """Group linked policies into accounts and return each policy's account id, size and start."""
    lineage = renewal_lineage(policies).select("policy_id", "anchor")
    accounts = (
        lineage.join(policies, "policy_id")
        .groupBy("anchor")
        .agg(
            F.min("policy_id").alias("account_id"),
            F.count("*").alias("account_policies"),
            F.min("effective_date").alias("account_start"),
        )
    )
    return skew_aware_join(lineage, accounts, "anchor").drop("anchor")
