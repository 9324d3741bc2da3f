"""Brute-force Python reference implementations for results that SQL cannot express."""

from __future__ import annotations

import statistics
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from fractions import Fraction
from itertools import combinations
from operator import itemgetter

import numpy as np

from gridsentry.functions.times import HOUR, MINUTE, floor_timestamp
from gridsentry.schemas import METRICS

SENSOR_KEY = itemgetter("sensor_id")


def group_by(rows: Iterable[dict], key: Callable[[dict], Hashable]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(sorted(groups.items()))


def compute_clipped_baselines(readings: list[dict]) -> Iterator[tuple]:
    for sensor_id, rows in group_by(readings, SENSOR_KEY).items():
        for metric in METRICS:
            values, passes = [Fraction(row[metric]) for row in rows], 0
            while len(values) > 1:
                mean, variance = statistics.mean(values), statistics.variance(values)
                inliers = [
                    value for value in values if (value - mean) ** 2 <= 9 * variance
                ]
                if len(inliers) == len(values):
                    break
                values, passes = inliers, passes + 1
            mean = float(statistics.mean(values))
            stddev = statistics.stdev(values) if len(values) > 1 else None
            yield sensor_id, metric, passes, len(values), len(rows) - len(
                values
            ), mean, stddev


def smoothed_voltage(
    readings: list[dict], half_life_seconds: float = 600
) -> Iterator[tuple]:
    for sensor_id, rows in group_by(readings, SENSOR_KEY).items():
        prev_time, smoothed = None, 0.0
        for time, rows_at_time in group_by(rows, itemgetter("time")).items():
            mean = float(statistics.mean(row["voltage"] for row in rows_at_time))
            weight = (
                0.5 ** ((time - prev_time).total_seconds() / half_life_seconds)
                if prev_time
                else 0
            )
            prev_time = time
            smoothed = weight * smoothed + (1 - weight) * mean
            yield sensor_id, time, mean, smoothed


def find_change_points(readings: list[dict]) -> Iterator[tuple]:
    def split_segment(
        hours: list, levels: list[Fraction], depth: int
    ) -> Iterator[tuple]:
        def gain(index: int) -> Fraction:
            difference = statistics.mean(levels[:index]) - statistics.mean(
                levels[index:]
            )
            return Fraction(index * (len(levels) - index), len(levels)) * difference**2

        best_split = max(range(6, len(levels) - 5), key=gain, default=None)
        if best_split is not None and gain(best_split) > 100:
            means = statistics.mean(levels[:best_split]), statistics.mean(
                levels[best_split:]
            )
            yield hours[best_split], depth, float(gain(best_split)), *map(float, means)
            yield from split_segment(hours[:best_split], levels[:best_split], depth + 1)
            yield from split_segment(hours[best_split:], levels[best_split:], depth + 1)

    for sensor_id, rows in group_by(readings, SENSOR_KEY).items():
        by_hour = group_by(rows, lambda row: floor_timestamp(row["time"], HOUR))
        medians = [
            statistics.median(Fraction(r["voltage"]) for r in h)
            for h in by_hour.values()
        ]
        yield from (
            (sensor_id, *change_point)
            for change_point in split_segment(list(by_hour), medians, 1)
        )


def find_multivariate_outliers(readings: list[dict]) -> Iterator[tuple]:
    for rows in group_by(readings, SENSOR_KEY).values():
        points = np.array([[float(row[metric]) for metric in METRICS] for row in rows])
        if len(rows) < 30 or not np.ptp(points, axis=0).all():
            continue
        if np.linalg.det(np.corrcoef(points.T)) < 1e-6:
            continue
        inv_covariance = np.linalg.inv(np.cov(points.T))
        for row, deviation in zip(rows, points - points.mean(axis=0)):
            if (mahalanobis_sq := deviation @ inv_covariance @ deviation) > 16.27:
                yield *itemgetter("sensor_id", "time", *METRICS)(row), mahalanobis_sq


def group_alerts_into_incidents(
    alerts: list[dict], sensors: list[dict]
) -> Iterator[tuple]:
    zones = {row["sensor_id"]: row["grid_zone"] for row in sensors}
    critical_alerts = [row for row in alerts if row["severity"] == "critical"]
    components = {row["alert_id"]: [row] for row in critical_alerts}
    for a, b in combinations(critical_alerts, 2):
        time_gap = abs(a["detected_at"] - b["detected_at"])
        zone = zones.get(SENSOR_KEY(a))
        linked_by_sensor = SENSOR_KEY(a) == SENSOR_KEY(b) and time_gap <= 15 * MINUTE
        linked_by_zone = (
            zone is not None and zone == zones.get(SENSOR_KEY(b)) and time_gap <= MINUTE
        )
        left, right = components[a["alert_id"]], components[b["alert_id"]]
        if left is not right and (
            linked_by_sensor or linked_by_zone and a["metric"] == b["metric"]
        ):
            left += right
            components.update((row["alert_id"], left) for row in right)
    for alert_id, rows in components.items():
        incident_id = min(row["alert_id"] for row in rows)
        times = [row["detected_at"] for row in rows]
        yield alert_id, incident_id, len(rows), len(set(map(SENSOR_KEY, rows))), min(
            times
        ), max(times)


def compute_load_profiles(readings: list[dict]) -> dict[str, np.ndarray]:
    profiles = {}
    for sensor_id, rows in group_by(readings, SENSOR_KEY).items():
        by_hour = group_by(rows, lambda row: row["time"].hour).values()
        loads = np.array(
            [float(statistics.mean(r["current"] for r in hour)) for hour in by_hour]
        )
        if len(loads) == 24 and loads.mean() > 0:
            profiles[sensor_id] = loads / loads.mean()
    return profiles
