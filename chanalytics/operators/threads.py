"""Reply threads: each post's thread root and depth, by pointer jumping.

Posts point to the post they reply to (same channel). Every round replaces a
post's ancestor pointer with its ancestor's pointer and adds the distances,
so after ``r`` rounds each post sees ``2^r`` hops up its chain: depth ``D``
needs ``ceil(log2 D)`` rounds, each one equi-join of the replies with
themselves on ``(channel, id)``. State is checkpointed every round, so lineage stays
short and a lost executor recomputes one round only. Chains that never reach
a root (a reply cycle in dirty data) are left with a null root and depth.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanalytics.session import checkpoint_dir


def reply_links(posts: DataFrame, channel: str = "channel_name", key: str = "message_id",
                parent: str = "reply_to_msg_id") -> DataFrame:
    """Distinct posts with the parent they reply to, when that parent is a known post."""
    nodes = posts.groupBy(channel, key).agg(F.max(parent).alias("_parent"))
    known = nodes.select(F.col(channel).alias("_c"), F.col(key).alias("_p"))
    linked = nodes.join(known, (nodes[channel] == known["_c"]) & (nodes["_parent"] == known["_p"]), "left")
    return linked.select(
        F.col(channel).alias("channel"), F.col(key).alias("id"),
        F.col("_p").alias("anc"),
        F.when(F.col("_p").isNotNull(), 1).otherwise(0).cast("bigint").alias("dist"),
    )


def thread_roots(posts: DataFrame, channel: str = "channel_name", key: str = "message_id",
                 parent: str = "reply_to_msg_id") -> DataFrame:
    """``(channel, id, root, depth)`` for every distinct post; a root has depth 0.

    Only replies take part in the rounds: a root never moves, and a pointer
    that reaches a root matches no reply, which is how it stops. Roots are
    added back at the end, so each round handles replies only (usually a small
    share of all posts).
    """
    checkpoint_dir(posts.sparkSession)
    links = reply_links(posts, channel, key, parent)
    roots = links.filter(F.col("anc").isNull()).select(
        "channel", "id", F.col("id").alias("root"), F.lit(0).alias("depth"))
    state = links.filter(F.col("anc").isNotNull()).checkpoint(eager=True)
    replies = state.count()
    for _ in range(max(1, math.ceil(math.log2(max(replies, 2)))) + 1):
        up = state.select(F.col("channel").alias("_c"), F.col("id").alias("_i"),
                          F.col("anc").alias("_anc"), F.col("dist").alias("_dist"))
        joined = state.join(up, (state["channel"] == up["_c"]) & (state["anc"] == up["_i"]), "left")
        moving = F.col("_anc").isNotNull()
        state = joined.select(
            "channel", "id",
            F.when(moving, F.col("_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(moving, F.col("dist") + F.col("_dist")).otherwise(F.col("dist")).alias("dist"),
            moving.alias("_moved"),
        ).checkpoint(eager=True)
        if state.filter("_moved").limit(1).count() == 0:
            break
        state = state.drop("_moved")
    # A pointer that still lands on a reply never reached a root: a cycle.
    up = state.select(F.col("channel").alias("_c"), F.col("id").alias("_i"))
    final = state.join(up, (state["channel"] == up["_c"]) & (state["anc"] == up["_i"]), "left")
    cyclic = F.col("_i").isNotNull()
    replies_out = final.select(
        "channel", "id",
        F.when(cyclic, None).otherwise(F.col("anc")).alias("root"),
        F.when(cyclic, None).otherwise(F.col("dist")).cast("int").alias("depth"),
    )
    return roots.select("channel", "id", "root", F.col("depth").cast("int")).unionByName(replies_out)
