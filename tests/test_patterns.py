"""Pattern matchers against the worked fixture series and a brute-force matcher."""

import datetime as dt
import random

import pytest

from rivulet.operators.patterns import (
    SKIP_NEXT_ROW,
    SKIP_PAST_LAST,
    SKIP_TO_FIRST,
    SKIP_TO_LAST,
    match_head_middle_tail,
    match_run_pattern,
)
from tests import brute_patterns as brute

from pyspark.sql import functions as F

BASE = dt.datetime(2021, 12, 10, 10, 0, 0)
SCHEMA = "id BIGINT, symbol STRING, price BIGINT, tax BIGINT, rowtime TIMESTAMP"

SERIES_A_IDS = list(range(2, 19))
SERIES_A_SECONDS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14, 15, 16, 17, 18]
SERIES_A_PRICES = [11, 16, 13, 15, 14, 19, 23, 22, 25, 11, 15, 19, 25, 19, 15, 19, 15]


def _ticks(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def series_a(spark):
    rows = [
        (i, "Apple", p, 1, BASE + dt.timedelta(seconds=s))
        for i, s, p in zip(SERIES_A_IDS, SERIES_A_SECONDS, SERIES_A_PRICES)
    ]
    return _ticks(spark, rows)


def _secs(t):
    return int((t - BASE).total_seconds())


def run(df, strategy, bucket_seconds=3600, buckets=None):
    m = match_run_pattern(
        df, "symbol", "rowtime", "id", F.col("price") < 19, "price", "id", strategy, 120, bucket_seconds, buckets
    )
    return m


def test_skip_past_last_series_a(spark):
    got = sorted(
        (r.last_id, round(r.avg_value, 6), _secs(r.start_time), _secs(r.last_e1_time), _secs(r.end_time))
        for r in run(series_a(spark), SKIP_PAST_LAST).collect()
    )
    assert got == [(6, 13.8, 1, 5, 6), (12, 13.0, 11, 12, 13), (16, 15.0, 16, 16, 17)]


def test_skip_to_last_series_a(spark):
    got = sorted(
        (r.last_id, round(r.avg_value, 6), _secs(r.start_time), _secs(r.last_e1_time), _secs(r.end_time))
        for r in run(series_a(spark), SKIP_TO_LAST).collect()
    )
    assert got == [(6, 14.5, 2, 5, 6), (12, 13.0, 11, 12, 13), (16, 15.0, 16, 16, 17)]


def test_skip_next_row_series_a(spark):
    got = sorted(
        (r.first_id, round(r.avg_value, 6), _secs(r.start_time), _secs(r.end_time))
        for r in run(series_a(spark), SKIP_NEXT_ROW).collect()
    )
    assert got == [
        (2, 13.8, 1, 6), (3, 14.5, 2, 6), (4, 14.0, 3, 6), (5, 14.5, 4, 6),
        (6, 14.0, 5, 6), (11, 13.0, 11, 13), (12, 15.0, 12, 13), (16, 15.0, 16, 17),
    ]


def test_skip_to_first_drops_the_first_row_match(spark):
    nxt = {r.first_id for r in run(series_a(spark), SKIP_NEXT_ROW).collect()}
    first = {r.first_id for r in run(series_a(spark), SKIP_TO_FIRST).collect()}
    assert first == nxt - {2}


def test_optional_middle_series_b(spark):
    ids = [1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18]
    secs = [0, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14, 15, 16, 17, 18]
    prices = [22, 19, 23, 25, 18, 16, 14, 19, 25, 11, 15, 19, 25, 19, 15, 19, 15]
    rows = [
        (i, "ACME" if i in (1, 3, 4) else "Apple", p, 1, BASE + dt.timedelta(seconds=s))
        for i, s, p in zip(ids, secs, prices)
    ]
    price = F.col("price")
    m = match_head_middle_tail(
        _ticks(spark, rows), "symbol", "rowtime", "id",
        price == 25, (price > 10) & (price < 19), price == 19,
    )
    got = sorted((r.id, r.price, _secs(r.rowtime), _secs(r.end_time)) for r in m.collect())
    assert got == [(5, 25, 4, 8), (10, 25, 9, 13), (14, 25, 14, 15)]


def _random_rows(seed, n=600):
    rng = random.Random(seed)
    rows, t, i = [], 0, 0
    for _ in range(n):
        sym = rng.choice(["A", "B", "C"])
        # Gaps from 0 s (ties broken by id) to several minutes, crossing buckets and the limit.
        t += rng.choice([0, 1, 5, 20, 45, 90, 130, 400])
        i += 1
        rows.append((i, sym, rng.choice([8, 11, 15, 18, 19, 22, 25]), None, BASE + dt.timedelta(seconds=t)))
    return rows


@pytest.mark.parametrize("seed,seconds,count", [(1, 300, None), (2, 300, None), (3, None, 40), (6, None, 9), (7, None, 400)])
def test_run_strategies_equal_brute_force(spark, seed, seconds, count):
    rows = _random_rows(seed)
    df = _ticks(spark, rows)
    raw = [(s, i, p, (t - BASE).total_seconds()) for i, s, p, _, t in rows]
    # A small bucket forces many matches to cross bucket boundaries.
    for strategy, expected in [
        (SKIP_NEXT_ROW, brute.skip_next_row(raw)),
        (SKIP_TO_FIRST, brute.skip_next_row(raw, to_first=True)),
        (SKIP_PAST_LAST, brute.skip_runs(raw)),
        (SKIP_TO_LAST, brute.skip_runs(raw, to_last=True)),
    ]:
        got = run(df, strategy, bucket_seconds=seconds, buckets=count).collect()
        if strategy in (SKIP_NEXT_ROW,):
            norm = sorted((r.symbol, r.first_id, round(r.avg_value, 6), _secs(r.start_time), _secs(r.end_time)) for r in got)
        elif strategy == SKIP_TO_FIRST:
            norm = sorted((r.symbol, r.first_id, round(r.avg_value, 6), _secs(r.start_time), _secs(r.last_e1_time), _secs(r.end_time)) for r in got)
        else:
            norm = sorted((r.symbol, r.last_id, round(r.avg_value, 6), _secs(r.start_time), _secs(r.last_e1_time), _secs(r.end_time)) for r in got)
        exp = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in e) for e in expected)
        assert norm == exp, strategy


@pytest.mark.parametrize("seed,seconds,count", [(4, 300, None), (5, None, 40)])
def test_optional_middle_equals_brute_force(spark, seed, seconds, count):
    rows = _random_rows(seed)
    price = F.col("price")
    m = match_head_middle_tail(
        _ticks(spark, rows), "symbol", "rowtime", "id",
        price == 25, (price > 10) & (price < 19), price == 19, bucket_seconds=seconds, buckets=count,
    )
    got = sorted((r.symbol, r.id, r.price, _secs(r.rowtime), _secs(r.end_time)) for r in m.collect())
    raw = [(s, i, p, (t - BASE).total_seconds()) for i, s, p, _, t in rows]
    assert got == sorted(brute.optional_middle(raw))


def test_tick_jobs_equal_brute_force_on_table(spark, data_dir):
    import os

    from rivulet.plans import ticks

    root = os.path.join(data_dir, "sf0.001")
    raw = [(r.symbol, r.id, r.price, r.rowtime.timestamp()) for r in ticks.ticks(spark, root).collect()]
    got = sorted((r.symbol, r.id, round(r.avg_price, 6), r.start_tstamp.timestamp(), r.last_e1_tstamp.timestamp(), r.end_tstamp.timestamp())
                 for r in ticks.price_match_skip_past_last(spark, root).collect())
    exp = sorted((s, i, round(a, 6), st, l, e) for s, i, a, st, l, e in brute.skip_runs(raw))
    assert got == exp


def test_many_buckets_copy_few_rows(spark):
    from rivulet.operators.patterns import _with_buckets

    rows = [(i, "A", 11, None, BASE + dt.timedelta(seconds=30 * i)) for i in range(4000)]
    assert _with_buckets(_ticks(spark, rows), "rowtime", 120, None, 2000).count() < 1.3 * len(rows)
