"""Reference implementation of the P-square quantile estimator (Jain and Chlamtac, 1985) for a single list of values."""

import math

from tests.support.rows import group_rows, filter_quartile_readings, window_start
from vaultpulse.schema import HOURS


def reference_p_square(values: list[float], p: float) -> float:
    if len(values) <= 5:
        return sorted(values)[math.ceil(p * len(values)) - 1]
    q, n = sorted(values[:5]), [1, 2, 3, 4, 5]
    desired = [1, 1 + 2 * p, 1 + 4 * p, 3 + 2 * p, 5]
    for value in values[5:]:
        q[0], q[4] = min(q[0], value), max(q[4], value)
        cell = max(k for k in range(4) if q[k] <= value)
        n = [position + (i > cell) for i, position in enumerate(n)]
        desired = [
            position + step
            for position, step in zip(desired, (0, p / 2, p, (1 + p) / 2, 1))
        ]
        for i in (1, 2, 3):
            delta = desired[i] - n[i]
            if (delta >= 1 and n[i + 1] - n[i] > 1) or (
                delta <= -1 and n[i - 1] - n[i] < -1
            ):
                d = 1 if delta > 0 else -1
                upper = (n[i] - n[i - 1] + d) * (q[i + 1] - q[i]) / (n[i + 1] - n[i])
                lower = (n[i + 1] - n[i] - d) * (q[i] - q[i - 1]) / (n[i] - n[i - 1])
                parabolic = q[i] + d / (n[i + 1] - n[i - 1]) * (upper + lower)
                linear = q[i] + d * (q[i + d] - q[i]) / (n[i + d] - n[i])
                q[i] = parabolic if q[i - 1] < parabolic < q[i + 1] else linear
                n[i] += d
    return q[2]


def expected_quartiles(readings: list[dict]) -> list[tuple]:
    sorted_readings = sorted(
        filter_quartile_readings(readings),
        key=lambda row: (row["ingest_ts"], row["reading_id"]),
    )
    groups = group_rows(
        sorted_readings, lambda row: (window_start(row["date"], "1d"), row["vault_id"])
    )
    series = {key: [row[HOURS] for row in rows] for key, rows in groups.items()}
    return [
        (
            *key,
            len(hours),
            min(hours),
            *(reference_p_square(hours, p) for p in (0.25, 0.5, 0.75)),
            max(hours),
        )
        for key, hours in series.items()
    ]
