"""Fire events against a brute-force union-find on hand-made cell-days."""

from __future__ import annotations

import datetime as dt
import random

from firegrid.operators.events import fire_event_clusters, fire_event_summary

SCHEMA = "region string, grid_lat double, grid_lon double, date date, detection_count bigint, total_frp double"


def _brute_force(nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a[0] == b[0] and abs(a[1] - b[1]) <= 0.25 and abs(a[2] - b[2]) <= 0.25 and abs((a[3] - b[3]).days) <= 1:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[ra] = rb
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    head = {}
    for members in groups.values():
        first = min(members, key=lambda m: (m[3], m[1], m[2]))
        for m in members:
            head[m] = first
    return head


def _activity(spark, seed=11, n=300):
    rng = random.Random(seed)
    start = dt.date(2020, 8, 1)
    nodes = set()
    while len(nodes) < n:
        region = rng.choice(["a", "b"])
        nodes.add((region, rng.randint(0, 12) * 0.25, rng.randint(-6, 6) * 0.25, start + dt.timedelta(days=rng.randint(0, 30))))
    rows = [(r, lat, lon, d, 1, 1.5) for r, lat, lon, d in nodes]
    rows.append((None, 0.0, 0.0, start, 1, 1.0))
    rows.append(("a", None, 0.0, start, 1, 1.0))
    return spark.createDataFrame(rows, SCHEMA), sorted(nodes)


def test_clusters_equal_brute_force_components(spark):
    activity, nodes = _activity(spark)
    expected = _brute_force(nodes)
    got = {(r[0], r[1], r[2], r[3]): (r[4], r[5], r[6]) for r in fire_event_clusters(activity).collect()}
    assert set(got) == set(nodes)
    for node, head in expected.items():
        assert got[node] == (head[3], head[1], head[2])


def test_summary_counts_cell_days_of_each_event(spark):
    activity, nodes = _activity(spark, seed=5, n=120)
    summary = fire_event_summary(activity).collect()
    assert sum(r["cell_days"] for r in summary) == len(nodes)
    assert sum(r["detections"] for r in summary) == len(nodes)
    assert all(r["start_date"] <= r["end_date"] for r in summary)


def test_clusters_with_tiny_blocks_merge_across_many_borders(spark, monkeypatch):
    import firegrid.operators.events as events

    monkeypatch.setattr(events, "BLOCK_DAYS", 2)
    monkeypatch.setattr(events, "BLOCK_CELLS", 2)
    activity, nodes = _activity(spark, seed=21, n=250)
    expected = _brute_force(nodes)
    got = {(r[0], r[1], r[2], r[3]): (r[4], r[5], r[6]) for r in events.fire_event_clusters(activity).collect()}
    for node, head in expected.items():
        assert got[node] == (head[3], head[1], head[2])


def test_event_weather_summary_averages_the_weather_rows_of_each_event(spark):
    from firegrid.operators.events import event_weather_summary

    d = dt.date(2021, 7, 1)
    activity = spark.createDataFrame(
        [("a", 1.0, 1.0, d, 3, 9.0), ("a", 1.25, 1.0, d + dt.timedelta(days=1), 1, 2.0), ("a", 5.0, 5.0, d, 2, 1.0)], SCHEMA
    )
    facts_schema = ("grid_lat double, grid_lon double, date date, detection_count bigint, total_frp double, "
                    "temp_max double, temp_min double, precipitation double, wind_max double, humidity double, region string")
    facts = spark.createDataFrame(
        [
            (1.0, 1.0, d, 3, 9.0, 30.0, 10.0, 0.0, 20.0, None, "a"),
            (1.0, 1.0, d, 3, 9.0, 34.0, 12.0, 2.0, 10.0, 15.0, "a"),
        ],
        facts_schema,
    )
    from firegrid.operators.events import fire_event_clusters

    rows = {(r["event_lat"], r["event_lon"]): r for r in event_weather_summary(fire_event_clusters(activity), facts).collect()}
    first = rows[(1.0, 1.0)]
    assert (first["cell_days"], first["weather_rows"]) == (2, 2)
    assert (first["mean_temp_max"], first["mean_humidity"]) == (32.0, 15.0)
    lone = rows[(5.0, 5.0)]
    assert (lone["cell_days"], lone["weather_rows"], lone["mean_temp_max"]) == (1, 0, None)


def test_daily_growth_adds_up_to_the_event(spark):
    from firegrid.operators.events import fire_event_daily_growth

    d = dt.date(2021, 7, 1)
    rows = [
        ("a", 1.0, 1.0, d, 3, None),
        ("a", 1.25, 1.0, d + dt.timedelta(days=1), 1, 2.0),
        ("a", 1.0, 1.0, d + dt.timedelta(days=1), 1, 4.0),
        ("a", 1.25, 1.25, d + dt.timedelta(days=2), 1, None),
        ("a", 1.0, 1.0, d + dt.timedelta(days=2), 1, 1.0),
    ]
    growth = fire_event_daily_growth(spark.createDataFrame(rows, SCHEMA)).orderBy("date")
    assert [(r["new_cells"], r["cumulative_frp"]) for r in growth.collect()] == [(1, None), (1, 6.0), (1, 7.0)]


def test_links_across_borders_are_computed_once(spark, monkeypatch):
    import firegrid.operators.events as events

    find_links, total, seen = events._border_links, [], spark.sparkContext.accumulator(0)

    def counted_links(nodes, local):
        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        links = find_links(nodes, local)
        total.append(links.count())
        return links.mapInArrow(count, links.schema)

    monkeypatch.setattr(events, "BLOCK_DAYS", 2)
    monkeypatch.setattr(events, "_border_links", counted_links)
    activity, nodes = _activity(spark, seed=3, n=200)
    assert events.fire_event_clusters(activity).count() == len(nodes)
    assert seen.value == total[0] > 0
