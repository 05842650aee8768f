"""Splitting users into experiment groups along who writes to whom, so that a feature
that changes how people write to each other affects few users outside its group.

Users who exchange many messages are merged into communities, round by round: half of
the communities (by a hash) stand still, and each of the others joins the one it has the
closest ties with, as long as that stays small enough.  Whole communities are then dealt
out to the groups in order of size, so that all groups end up equally large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A community holds at most one in so many users; this also bounds by how much groups
#: can differ in size.
SHARE = 50
#: Accounts with more partners write to everybody rather than to a community.
MOST_PARTNERS = 10_000
ROUNDS = 10
#: Communities dealt out within one task.
DEALT = 1_000_000


def _ties(messages: DataFrame, users: DataFrame, most: int) -> DataFrame:
    """(a, b, n): messages between two different users, both ways, without accounts that
    have more than ``most`` partners."""
    pairs = messages.where("user_id != receiver_id").groupBy(F.least("user_id", "receiver_id").alias("a"), F.greatest("user_id", "receiver_id").alias("b"))
    pairs = pairs.agg(F.count("*").alias("n"))
    pairs = pairs.union(pairs.select("b", "a", "n"))
    private = pairs.groupBy("a").count().where(F.col("count") <= most).select("a")
    private = private.join(users.select(F.col("user_id").alias("a")), "a", "left_semi")
    return pairs.join(private, "a", "left_semi").join(private.toDF("b"), "b", "left_semi").select("a", "b", "n")


def _merges(ties: DataFrame, sizes: DataFrame, most: int, turn: int) -> DataFrame:
    """(community, target): which communities join which in this round."""
    moves = lambda c: F.xxhash64(c, F.lit(turn)) % 2 == 0
    ties = ties.where(moves("a") & ~moves("b"))
    ties = ties.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b").where(F.col("size_a") + F.col("size_b") <= most)
    # The closest tie: most messages for each of the target's members.
    best = F.max(F.struct((F.col("n") / F.col("size_b")).alias("closeness"), "b", "size_a", "size_b")).alias("t")
    wishes = ties.groupBy("a").agg(best).select("a", "t.*")
    joined = F.sum("size_a").over(Window.partitionBy("b").orderBy(F.desc("closeness"), "a"))
    return wishes.withColumn("joined", joined).where(F.col("size_b") + F.col("joined") <= most).select(F.col("a").alias("community"), F.col("b").alias("target"))


def communities(messages: DataFrame, users: DataFrame, most: int, rounds: int = ROUNDS) -> DataFrame:
    """(user_id, community_id) for every user; no community holds more than ``most``."""
    ties = _ties(messages, users, min(most, MOST_PARTNERS)).checkpoint()
    members = users.select("user_id", F.col("user_id").alias("community_id")).checkpoint()
    for turn in range(rounds):
        sizes = members.groupBy("community_id").count()
        merges = _merges(ties, sizes, most, turn).checkpoint()
        now = lambda c: F.coalesce("target", c)
        members = members.join(merges.toDF("community_id", "target"), "community_id", "left").select("user_id", now("community_id").alias("community_id")).checkpoint()
        for end in ("a", "b"):
            others = [c for c in ("a", "b") if c != end]
            ties = ties.join(merges.toDF(end, "target"), end, "left").select(now(end).alias(end), *others, "n")
        ties = ties.where("a != b").groupBy("a", "b").agg(F.sum("n").alias("n")).checkpoint()
    return members


def community_groups(messages: DataFrame, profiles: DataFrame, salt: str = "exp_2024", n: int = 5) -> DataFrame:
    """(user_id, community_id, exp_group) for every profile: a split into ``n`` groups
    that keeps users who write to each other together.

    Groups depend on the salt and on the sizes of communities only, and their sizes
    differ by less than the largest community.  Users without messages are communities
    of their own.  The same tables, ``n`` and salt give the same split."""
    users = profiles.select("user_id").distinct()
    members = communities(messages, users, most=max(users.count() // SHARE, 1))
    sizes = members.groupBy("community_id").agg(F.count("*").alias("size"))
    # Largest first, in the order of a salted hash, every n-th to the same group.  Equal
    # sizes are numbered in parts, each from where the one before it ends.
    order = F.xxhash64(F.lit(salt), "community_id")
    parts = -(-sizes.count() // DEALT)
    sizes = sizes.withColumn("part", F.pmod(order, F.lit(max(parts, 1)))).withColumn("order", order).checkpoint()
    before = sizes.groupBy("size", "part").agg(F.count("*").alias("many"))
    before = before.withColumn("before", F.sum("many").over(Window.orderBy(F.desc("size"), "part")) - F.col("many")).drop("many")
    number = F.row_number().over(Window.partitionBy("size", "part").orderBy("order", "community_id"))
    dealt = sizes.withColumn("number", number).join(before, ["size", "part"])
    dealt = dealt.select("community_id", ((F.col("before") + F.col("number")) % n).cast("int").alias("exp_group"))
    return members.join(dealt, "community_id").select("user_id", "community_id", "exp_group")
