"""The community split keeps friends together and groups equally large."""

import random
from collections import Counter

from builders import message_frame
from feedpulse.operators.communities import community_groups
from feedpulse.operators.experiments import assign_groups


def test_friends_share_a_group(spark):
    """Invented messages among 100 circles of four friends, some to anyone, and an
    official account that everybody writes to; 60 users write to nobody."""
    rng = random.Random(2)
    rows = []
    for _ in range(4000):
        user = rng.randrange(400)
        friend = user // 4 * 4 + rng.randrange(4)
        other = rng.choice([friend] * 8 + [rng.randrange(400), 499])
        rows.append(("2024-04-20 10:00:00", user, other, 0, 30, "iOS", None))
    messages = message_frame(spark, rows + [("2024-04-20 10:00:00", 3, None, 0, 30, "iOS", None)])
    profiles = spark.createDataFrame([(u,) for u in [*range(400), *range(440, 500)]], "user_id long")

    found = community_groups(messages, profiles).collect()
    groups = {r.user_id: r.exp_group for r in found}
    assert len(found) == len(groups) == 460
    assert len({(r.community_id, r.exp_group) for r in found}) == len({r.community_id for r in found})
    assert max(Counter(r.community_id for r in found).values()) <= 460 // 50
    sizes = Counter(groups.values())
    assert sorted(sizes) == [0, 1, 2, 3, 4] and all(abs(n - 92) <= 9.2 for n in sizes.values())

    crossing = lambda split: sum(split[r[1]] != split[r[2]] for r in rows)
    alone = {r.user_id: r.exp_group for r in assign_groups(profiles).collect()}
    assert crossing(groups) <= 0.5 * crossing(alone)

    again = community_groups(messages.repartition(5), profiles.orderBy("user_id", ascending=False)).collect()
    assert sorted(again) == sorted(found)


def test_split_without_messages_or_users(spark):
    nothing = message_frame(spark, [])
    profiles = spark.createDataFrame([(u,) for u in range(7)], "user_id long")
    assert sorted(Counter(r.exp_group for r in community_groups(nothing, profiles, n=3).collect()).values()) == [2, 2, 3]
    assert community_groups(nothing, profiles.where("false")).count() == 0
