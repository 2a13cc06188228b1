"""Results not expressible in SQL, validated by brute force, by invariants or on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightmiles.functions.clock import (
    DAY,
    MINUTE,
    midnight,
    night_date,
    period_number,
    add_seconds,
)
from nightmiles.functions.distance import MILES_PER_ROTATION
from nightmiles.models import forecast, level_shifts, lost_rotations, routines, species
from nightmiles.operators import fleet
from nightmiles.plans.fleet import (
    approx_active_devices,
    classify_species,
    cluster_daily_routines,
)
from nightmiles.plans.inputs import read_nights, read_readings
from nightmiles.plans.reports import simplified_lifetime_curve
from nightmiles.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    data_folder,
    frame,
    query_rows,
    collect_rows,
)

NIGHTLY_ROTATIONS_SCHEMA = "device_id BIGINT, night DATE, rotations BIGINT"
READINGS_SCHEMA = "device_id BIGINT, ts TIMESTAMP, rotations BIGINT"


@pytest.fixture(params=["awkward rows", "a fleet"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward rows" else data_folder("sf0.01")


def group_by_device(rows):
    groups = defaultdict(list)
    for device_id, *rest in rows:
        groups[device_id].append(tuple(rest))
    return groups


def split_by_brute_force(series):
    def cost(segment):
        return len(segment) * np.var([math.log(rotations) for _, rotations in segment])

    splits = range(7, len(series) - 6)
    gains = [
        cost(series) - cost(series[:split]) - cost(series[split:]) for split in splits
    ]
    if not gains or max(gains) <= 4:
        return [series]
    split = next(
        split for split, gain in zip(splits, gains) if gain >= max(gains) - 1e-9
    )
    return split_by_brute_force(series[:split]) + split_by_brute_force(series[split:])


def test_detected_phases_match_brute_force(spark):
    rng = random.Random(0)
    nightly_totals = [
        [5],
        [9] * 40,
        [10] * 6 + [900] * 7,
        [10] * 7 + [100] + [1000] * 7,
    ]
    for _ in range(30):
        levels = [rng.choice([200, 600, 3000]) for _ in range(rng.randint(1, 5))]
        steps = [level for level in levels for _ in range(rng.randint(3, 25))]
        nightly_totals.append(
            [math.ceil(level * rng.lognormvariate(0, 0.5)) for level in steps]
        )
    rows = [
        (device_id, date(2024, 1, 1) + timedelta(days=2 * index), rotations)
        for device_id, series in enumerate(nightly_totals)
        for index, rotations in enumerate(series)
    ]
    expected = [
        (
            device_id,
            phase[0][0],
            phase[-1][0],
            len(phase),
            sum(n for _, n in phase) / len(phase),
        )
        for device_id, series in group_by_device(rows).items()
        for phase in split_by_brute_force(series)
    ]
    rng.shuffle(rows)
    assert_same_rows(
        collect_rows(
            level_shifts.detect_phases(frame(spark, NIGHTLY_ROTATIONS_SCHEMA, rows))
        ),
        expected,
    )


def test_simplified_curve_error_is_within_one_percent(spark, data_dir):
    full_curve = query_rows(
        data_dir,
        """SELECT device_id, epoch(hour_utc)::BIGINT,
                  (sum(rotations) OVER (PARTITION BY device_id ORDER BY hour_utc))::BIGINT
           FROM hour_sums ORDER BY ALL""",
    )
    simplified_df = simplified_lifetime_curve(spark, data_dir)
    simplified_points = group_by_device(
        collect_rows(simplified_df.withColumn("hour_utc", F.unix_seconds("hour_utc")))
    )
    for device_id, points in group_by_device(full_curve).items():
        assert (
            {points[0], points[-1]} <= set(simplified_points[device_id]) <= set(points)
        )
        assert len(simplified_points[device_id]) <= 202
        times, totals = np.transpose(points)
        interpolated = np.interp(times, *np.transpose(simplified_points[device_id]))
        assert np.abs(interpolated - totals).max() <= totals[-1] / 100


def test_approx_device_counts_are_within_five_percent_and_ignore_duplicates(spark):
    night = F.col("id") % 3
    readings = spark.range(300_000).select(
        F.col("id").alias("device_id"),
        add_seconds(midnight(date(2024, 1, 1)), night * DAY).alias("ts"),
        F.lit(1).alias("rotations"),
    )
    estimates, estimates_with_duplicates = (
        collect_rows(
            fleet.estimate_active_devices(fleet.build_night_sketches(df)),
            "night",
            "devices_1",
            "devices_7",
        )
        for df in (
            readings,
            readings.filter("device_id > 99").union(readings).repartition(7),
        )
    )
    assert estimates == estimates_with_duplicates
    expected = [[100_000, 100_000], [100_000, 200_000], [100_000, 300_000]]
    assert np.allclose([row[1:] for row in estimates], expected, rtol=0.05)
    range_estimate = fleet.estimate_devices_between(
        fleet.build_night_sketches(readings), date(2024, 1, 2), date.max
    )
    assert range_estimate.first().devices == pytest.approx(200_000, rel=0.05)


def test_routine_clusters_are_converged_compact_and_deterministic(spark, data_dir):
    result = collect_rows(cluster_daily_routines(spark, data_dir))
    totals = defaultdict(lambda: np.zeros(24))
    hourly_query = "SELECT device_id, hour(wall_clock), rotations FROM local_readings"
    for device_id, hour, rotations in query_rows(data_dir, hourly_query):
        totals[device_id][hour] += rotations
    device_ids, peak_hours, clusters, distances = map(np.array, zip(*result))
    profiles = np.array(
        [totals[device_id] / totals[device_id].sum() for device_id in device_ids]
    )
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)

    assert list(device_ids) == sorted(totals) and set(clusters) == {0, 1, 2, 3}
    assert list(peak_hours) == list(profiles.argmax(axis=1))
    assert np.allclose(
        distances, centroid_distances[np.arange(len(clusters)), clusters]
    )
    assert (distances <= centroid_distances.min(axis=1) + 0.001).all()
    assert (distances**2).sum() <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    rerun = cluster_daily_routines(spark, data_dir)
    assert collect_rows(rerun, "device_id", "routine") == list(
        zip(device_ids, clusters)
    )


@pytest.mark.parametrize("hours", [[3] * 5, [3, 3, 9], [3] * 60 + [4, 5, 6]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, hours):
    rows = [
        (n, utc_timestamp(f"2024-01-01 {hour:02d}:00"), n + 1)
        for n, hour in enumerate(hours)
    ]
    result = routines.daily_routines(
        frame(spark, READINGS_SCHEMA, rows), frame(spark, "devices", [])
    )
    assert set(collect_rows(result, "routine", "distance")) == {
        (n, 0) for n in range(len(set(hours)))
    }


def test_empty_cluster_is_reseeded_from_furthest_profile(spark):
    rows = [(1, [0.0] * 24), (2, [0.25] * 24), (3, [1.0] * 24), (4, [0.25] * 24)]
    profiles = frame(spark, "device_id BIGINT, shares ARRAY<DOUBLE>", rows)
    assert routines._update_centroids(profiles, [[0.5] * 24, [9.0] * 24]) == [
        [0.375] * 24,
        [1.0] * 24,
    ]


def test_species_classifier_beats_majority_class_baseline(spark):
    data_dir = data_folder("sf0.1")
    result = collect_rows(classify_species(spark, data_dir))
    query = "SELECT device_id, species, count(*) FROM devices JOIN valid_readings USING (device_id)"
    assert [row[:3] for row in result] == query_rows(
        data_dir, f"{query} GROUP BY ALL ORDER BY 1"
    )
    assert all(0.25 <= confidence <= 1 for *_, confidence in result)
    labelled = [(label, pred) for _, label, _, pred, _ in result if label is not None]
    majority_count = max(Counter(label for label, _ in labelled).values())
    assert sum(label == pred for label, pred in labelled) >= majority_count + 0.4 * len(
        labelled
    )


def test_own_label_does_not_leak_into_species_prediction(spark, awkward_dir):
    readings = read_readings(spark, awkward_dir)
    devices = read_table(spark, awkward_dir, "devices")

    def get_prediction(own_label, others="species"):
        labels = devices.withColumn(
            "species", F.expr(f"IF(device_id = 2, {own_label}, {others})")
        )
        result = species.classify(readings, labels).filter("device_id = 2")
        return collect_rows(result, "predicted_species", "confidence")

    unlabelled = get_prediction("NULL")
    for label in ("'hamster'", "'dragon'"):
        assert_same_rows(get_prediction(label), unlabelled)
    assert get_prediction("'dragon'", others="NULL") == [(None, 0)]


def test_rare_label_is_predicted_despite_high_label_cardinality(spark):
    rows = [(n, utc_timestamp("2024-01-01 03:00"), 10 + n) for n in range(150)]
    rows += [(n, utc_timestamp("2024-01-01 15:00"), 9000) for n in (150, 151)]

    def get_prediction(own_label):
        labels = [*(f"s{n:03d}" for n in range(150)), "zz", own_label]
        devices = [(n, None, label, None, None, None) for n, label in enumerate(labels)]
        result = species.classify(
            frame(spark, READINGS_SCHEMA, rows), frame(spark, "devices", devices)
        )
        return collect_rows(
            result.filter("device_id = 151"), "predicted_species", "confidence"
        )

    unlabelled = get_prediction(None)
    assert unlabelled[0][0] == "zz"
    assert_same_rows(get_prediction("zz"), unlabelled)


def test_forecast_beats_naive_baseline_without_lookahead(spark):
    nights = read_nights(spark, data_folder("sf0.01"))
    cutoff = date(2024, 10, 29)
    result = collect_rows(forecast.forecast_next_week(nights, cutoff))
    history_only = collect_rows(
        forecast.forecast_next_week(nights.filter(F.col("night") <= cutoff), cutoff)
    )
    predicted, baseline, actual = np.transpose([row[2:] for row in result])
    assert [row[:4] for row in result] == [row[:4] for row in history_only]
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).mean() < 0.8 * np.abs(baseline - actual).mean()


def test_forecast_adapts_to_recent_level_shift(spark):
    cutoff = date(2024, 10, 29)
    nightly_totals = [
        (10_000 if lag < 9 else 1000) + 100 * (lag % 3) for lag in range(60)
    ]
    rows = [
        (1, cutoff - timedelta(days=lag), n) for lag, n in enumerate(nightly_totals)
    ]
    result = forecast.forecast_next_week(
        frame(spark, NIGHTLY_ROTATIONS_SCHEMA, rows), cutoff
    )
    assert np.allclose(collect_rows(result, "predicted"), 10_100, rtol=0.1)


def test_power_cut_loss_is_expected_minus_observed_rotations(spark):
    def make_pulse(device_id, time, weight=0):
        return (
            device_id,
            utc_timestamp(f"2024-01-03 {time}"),
            weight,
            utc_timestamp("2024-01-04 00:00"),
        )

    baseline = [
        (utc_timestamp(f"2024-01-0{day} 0{hour}:10"), 600 * hour)
        for day in (1, 2)
        for hour in (1, 2)
    ]
    readings = [(device_id, *reading) for device_id in (1, 2) for reading in baseline]
    readings.append((2, utc_timestamp("2024-01-03 01:45"), 5000))
    pulses = [
        make_pulse(device_id, time)
        for device_id in (1, 2, 3)
        for time in ("01:30", "02:15")
    ]
    pulses += [make_pulse(1, "02:14:59", 1)] * 10 + [
        make_pulse(1, "23:00"),
        make_pulse(4, "01:30"),
    ]
    sessions = [
        (n, n, utc_timestamp("2024-01-03 01:30"), utc_timestamp("2024-01-03 02:15"))
        for n in (1, 2, 3)
    ]
    result = lost_rotations.estimate(
        frame(spark, "pulses", pulses),
        frame(spark, READINGS_SCHEMA, readings),
        frame(spark, "feed_sessions", sessions),
    )
    assert collect_rows(result, "n_unwatched_gaps", "seconds_unwatched") == [
        (0, 0),
        (0, 0),
        (1, 74_700),
    ]
    assert_same_rows(
        collect_rows(
            result, "device_id", "n_power_cuts", "lost_rotations", "corrected_miles"
        ),
        [
            (1, 1, 600 / 2 + 1200 / 4 - 10, (3600 + 590) * MILES_PER_ROTATION),
            (2, 1, 0.0, 8600 * MILES_PER_ROTATION),
            (3, 1, 0.0, 0.0),
        ],
    )


def test_open_session_ends_at_next_session_start(spark):
    timestamps = [
        utc_timestamp(f"2024-01-03 {hour:02d}:00") for hour in (0, 1, 11, 13, 16)
    ]
    sessions = [
        (1, 1, timestamps[1], None),
        (2, 1, timestamps[3], None),
        (3, 1, None, timestamps[4]),
    ]
    result = lost_rotations.estimate(
        frame(spark, "pulses", [(1, ts, 0, ts) for ts in timestamps]),
        frame(spark, READINGS_SCHEMA, [(1, utc_timestamp("2024-01-01 05:30"), 700)]),
        frame(
            spark, "feed_sessions", [*sessions, (4, 1, timestamps[4], timestamps[0])]
        ),
    )
    columns = "n_power_cuts", "seconds_off", "lost_rotations", "seconds_unwatched"
    assert collect_rows(result, *columns) == [(1, 10 * 3600, 700, 6 * 3600)]


@pytest.mark.parametrize("minutes", [20, 480])
def test_total_estimated_loss_approximates_held_out_rotations(spark, minutes):
    readings = read_readings(spark, data_folder("sf0.01"))
    # Simulate one power cut at a random time on every other night.
    night = night_date("ts")
    duration = minutes * MINUTE
    has_power_cut = F.unix_date(night) % 2 == 0
    n_slots = DAY // duration
    slot = F.unix_date(night) * n_slots - n_slots // 3
    slot += F.pmod(F.xxhash64("device_id", night), F.lit(n_slots))
    sessions = readings.filter(has_power_cut).select(
        "device_id",
        F.timestamp_seconds(slot * duration).alias("switched_on"),
        F.timestamp_seconds((slot + 1) * duration).alias("switched_off"),
    )
    boundaries_expr = "explode(array(switched_on, switched_off)) AS ts"
    heartbeats = sessions.selectExpr("device_id", boundaries_expr, "0 AS weight")
    is_held_out = has_power_cut & (period_number("ts", duration) == slot)
    result = lost_rotations.estimate(
        heartbeats, readings.filter(~is_held_out), sessions
    )
    (held_out,) = readings.filter(is_held_out).agg(F.sum("rotations")).first()
    assert result.agg(F.sum("lost_rotations")).first()[0] == pytest.approx(
        held_out, rel=0.25
    )
