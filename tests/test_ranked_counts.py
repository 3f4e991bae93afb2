"""Rankings kept in keyed state equal a ranking of all changes so far."""

import random
from collections import Counter

from rivulet.streaming.ranked_counts import current_counts, current_ranking, ranked_counts, write_ranked_counts

SCHEMA = "team STRING, name STRING, change LONG"


def test_rankings_follow_rising_and_falling_counts(spark, tmp_path):
    rng = random.Random(5)
    totals = Counter()
    for i in range(4):
        rows = []
        for _ in range(40):
            pair = (rng.choice(["a", "b", "", None]), rng.choice(["x", "xy", "y", "z", "", None]))
            change = rng.choice([1, 2, -totals[pair]])
            totals[pair] += change
            rows.append((*pair, change))
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/part{i}")
        changes = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in/*")
        # Each batch is a restart that goes on from the checkpoint.
        query = write_ranked_counts(
            ranked_counts(changes, "team", "name", "points", 2), f"{tmp_path}/out", f"{tmp_path}/checkpoint"
        )
        query.processAllAvailable()
        query.stop()
        left = {pair: count for pair, count in totals.items() if count}
        counts = current_counts(spark, f"{tmp_path}/out", "team", "name", "points").collect()
        assert {(r.team, r.name): r.points for r in counts} == left
        expected = set()
        for team in {team for team, _ in left}:
            ranked = sorted((-count, name is None, name or "", name) for (t, name), count in left.items() if t == team)
            expected |= {(team, name, -count, rn) for rn, (count, _, _, name) in enumerate(ranked[:2], 1)}
        top = [tuple(r) for r in current_ranking(spark, f"{tmp_path}/out").collect()]
        assert len(top) == len(expected) and set(top) == expected
