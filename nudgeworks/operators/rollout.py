"""Assignment of nudge-eligible sessions to experiment arms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nudgeworks.operators.experiments import CURRENT_NUDGES
from nudgeworks.operators.joins import broadcast_or_skew_join
from nudgeworks.operators.nudges import NO_NUDGE
from nudgeworks.schemas import CLUSTER

SEED = 42


def assign_arms(
    decisions: DataFrame, experiments: DataFrame, seed: int = SEED
) -> DataFrame:
    """Assign `experiment_id`, `arm` and `shown_nudge` to each session predicted to be abandoned.

    Each session is assigned uniformly to one of the experiments testing its cluster's nudge, then
    to treatment with probability `treatment_share`. Both steps hash the seed and session ID, so
    they are independent of other sessions and stable across retries. The control arm sees no
    nudge. A session with no matching experiment gets its prescribed nudge.
    """
    target_cluster = F.coalesce(
        *(
            F.when(F.col("nudge") == nudge, cluster)
            for cluster, nudge in CURRENT_NUDGES.items()
        )
    )
    cluster_window = Window.partitionBy(CLUSTER).orderBy("experiment_id")
    candidates = (
        experiments.select(
            target_cluster.alias(CLUSTER), "experiment_id", "treatment_share"
        )
        .dropna(subset=CLUSTER)
        .withColumns(
            {"pick": F.row_number().over(cluster_window) - 1, "weight": F.lit(1)}
        )
    )
    # Safe to broadcast: at most one row per cluster.
    experiment_counts = F.broadcast(candidates.groupBy(CLUSTER).count())
    experiment_index = F.pmod(
        F.xxhash64(F.lit(f"experiment {seed}"), "user_session"), "count"
    ).cast("int")
    eligible_df = decisions.filter("predicted_abandonment").join(
        experiment_counts, CLUSTER, "left"
    )
    eligible_df = eligible_df.select(
        "user_session", CLUSTER, "prescriptive_nudge", experiment_index.alias("pick")
    )

    arm_hash = F.xxhash64(F.lit(f"arm {seed}"), "experiment_id", "user_session")
    is_treated = F.shiftrightunsigned(arm_hash, 11) / 2**53 < F.col("treatment_share")
    return broadcast_or_skew_join(
        eligible_df, candidates, [CLUSTER, "pick"], "weight", ["user_session"]
    ).select(
        "user_session",
        CLUSTER,
        "experiment_id",
        F.when(is_treated, "treatment").when(~is_treated, "control").alias("arm"),
        F.when(~is_treated, NO_NUDGE)
        .otherwise(F.col("prescriptive_nudge"))
        .alias("shown_nudge"),
    )
