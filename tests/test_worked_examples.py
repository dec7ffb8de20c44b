"""Check each query's tie-breaking and boundary conditions on synthetic rows with hand-computed results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from tests.support import (
    QUERIES,
    InputFolder,
    feed_time,
    box,
    make_feature_collection,
    fetched,
    monitor,
    plume,
    ring,
    make_sensor_row,
    make_detection,
    make_stored_row,
)

KM_PER_DEGREE = 6371 * math.pi / 180
PERMANENT_SOURCE = "permanent_monitors"


class Example(NamedTuple):
    query: str
    columns: str
    expected: list
    tables: dict
    where: str = "true"


def north(km):
    return 40 + km / KM_PER_DEGREE


def make_agency_file():
    unit_types = {
        "monitor": ("Permanent", "Monitor"),
        "sensor": ("Permanent", "Sensor"),
        "brief": ("Temporary", "Sensor"),
    }
    unit_types |= {"no device": ("Permanent", None), "no deployment": (None, "Monitor")}
    units = [
        monitor(
            unit, place=(-120.000005, 40), deploymentType=deployment, deviceType=device
        )
        for unit, (deployment, device) in unit_types.items()
    ]
    return fetched(make_feature_collection(*units), 2, feed="airnow")


def codes(**listed):
    return [
        {"unit_id": unit, "unit_status": code}
        for unit, status_codes in listed.items()
        for code in status_codes
    ]


def detections(*features):
    """Build one file per detection, since each file is deduplicated to the latest detection per location."""
    return [fetched(make_feature_collection(feature), 24) for feature in features]


def outlook(
    objectid,
    collection_id,
    forecast_date="20251104",
    published=0,
    bounds=(41, 39, -119, -121),
):
    row = {
        "objectid": objectid,
        "collection_id": collection_id,
        "forecast_date": forecast_date,
    }
    publication_time = None if published is None else feed_time(published)
    return (
        row
        | {"publication_time": publication_time}
        | dict(zip(("north", "south", "east", "west"), bounds))
    )


def outline(fire_id, acres=None, hour=None, **extra_fields):
    return {
        "fire_id": fire_id,
        "cumulative_acres": acres,
        "last_modified": None if hour is None else feed_time(hour),
    } | extra_fields


EMPTY_COLLECTION = make_feature_collection()
MULTIPOLYGON_WITH_HOLE = [[box(-121, 39, -119, 41), box(-120.5, 39.5, -119.5, 40.5)]]
REVISED_READINGS = [
    make_sensor_row(1, 0, 36, 20),
    make_sensor_row(1, 0, 37, 5),
    make_sensor_row(1, 0, 38, 5),
    make_sensor_row(2, 0, 36.001),
]
UNDER_SMOKE_INPUTS = {
    "smoke_files": [
        fetched(
            make_feature_collection(
                plume(density="Dense", end="2025307 0100"),
                plume(*MULTIPOLYGON_WITH_HOLE[0]),
            )
        )
    ],
    "reading_history": [
        make_stored_row("edge", 1, 35.4, latitude=41.0),
        make_stored_row("edge", 2, 1, latitude=41.0),
        make_stored_row("hole", 0, 35.5),
        make_stored_row("hole", 2, -3),
    ],
}

HISTORY_EXAMPLES = [
    Example(
        "history_sync_permanent",
        "unit_id longitude status",
        [("monitor", -120.00001, 0)],
        {"monitor_files": [make_agency_file()], "unit_outliers": codes(monitor=[7])},
    ),
    Example(
        "history_sync_airnow_sensors",
        "unit_id provider status latency_mins",
        [("sensor", "AirNow", 7, 60)],
        {"monitor_files": [make_agency_file()], "unit_outliers": codes(sensor=[7, 7])},
    ),
    Example(
        "history_sync_clarity",
        "unit_id raw_pm25 status",
        [("fine", 2.0, 0)],
        {
            "monitor_files": [
                fetched(
                    make_feature_collection(
                        monitor("fine", pm25=pm25), monitor("disputed")
                    ),
                    2,
                    feed="clarity",
                )
                for pm25 in (3, 2)
            ],
            "unit_outliers": codes(fine=[0, None], disputed=[0, 5]),
        },
    ),
    Example(
        "history_sync_mobile",
        "provider status created_at",
        [("WRCC", 1, feed_time(1, minutes=161))],
        {
            "monitor_files": [
                fetched(
                    make_feature_collection(monitor("m")),
                    feed=feed,
                    fetched_at=feed_time(1, minutes=minutes),
                )
                for feed, minutes in (("airsis", 160), ("wrcc", 161), ("airsis", 250))
            ]
        },
    ),
    Example(
        "history_as_of",
        "unit_id raw_pm25 created_at later_changes",
        [("1", 20.0, feed_time(36), 1)],
        {
            "reading_history": [make_stored_row("1", 0)],
            "sensor_readings": REVISED_READINGS,
        },
    ),
    Example(
        "history_revision_summary",
        "changes readings_changed raw_changes status_changes status_only max_raw_shift max_delay_mins",
        [(3, 1, 2, 2, 1, 15.0, 37 * 60)],
        {
            "reading_history": [make_stored_row("1", 0)],
            "sensor_readings": [make_sensor_row(1, 0, 3), *REVISED_READINGS],
        },
    ),
    Example(
        "history_local_time",
        "unit_id local_ts offset_mins",
        [
            ("a", feed_time(-22.5), -420),
            ("b", feed_time(-22.5), -480),
            ("c", None, None),
        ],
        {
            "reading_history": [
                make_stored_row("a", -15.5, timezone="America/Los_Angeles"),
                make_stored_row("b", -14.5, timezone="America/Los_Angeles"),
                make_stored_row("c", 0, timezone="america/los_angeles"),
            ]
        },
    ),
]

UNIT_EXAMPLES = [
    Example(
        "pm25_to_aqi",
        "nowcast aqi category readings",
        [
            (-1.0, 0, "good", 1),
            (9.05, 51, "moderate", 2),
            (35.5, 101, "sensitive", 1),
            (500.0, 848, "hazardous", 1),
        ],
        {
            "reading_history": [
                make_stored_row("a", h, pm25)
                for h, pm25 in enumerate((-1, 9.05, 9.05, 35.5, 500, None))
            ]
        },
    ),
    Example(
        "nowcast_recompute",
        "hour_start hours computed_nowcast",
        [
            (feed_time(0), 1, None),
            (feed_time(2), 2, (10 + 8 * 0.64) / 1.64),
            (feed_time(3), 3, (5 + 1) / 1.625),
            (feed_time(12), 3, None),
        ],
        {
            "reading_history": [
                make_stored_row("a", *row)
                for row in ((0, 8), (2, 99), (2.5, 10), (3, -4), (12, 1))
            ]
        },
    ),
    Example(
        "unit_daily_summary",
        "local_date hours mean_pm25 max_aqi unhealthy_hours complete",
        [
            (date(2025, 11, 2), 25, 35.4, 100, 0, True),
            (date(2025, 11, 3), 17, 35.5, 101, 17, False),
        ],
        {
            "reading_history": [
                make_stored_row(
                    "a",
                    hour,
                    35.4 if hour < 8 else 35.5,
                    timezone="America/Los_Angeles",
                )
                for hour in range(-17, 25)
            ]
        },
    ),
    Example(
        "unit_rolling_day_mean",
        "hour_start hours mean_24h max_24h",
        [
            (feed_time(16), 17, None, None),
            (feed_time(17), 18, 9.5, 18.0),
            (feed_time(24), 18, 170 / 18, 18.0),
            (feed_time(25), 17, None, None),
        ],
        {
            "reading_history": [
                make_stored_row("a", *row)
                for row in (*enumerate(range(1, 19)), (24, -5), (25, None))
            ]
        },
        where="hours >= 17",
    ),
    Example(
        "unit_outages",
        "unit_id next_seen gap_mins",
        [("a", feed_time(minutes=500, seconds=1), 250), ("b", None, 500)],
        {
            "reading_history": [
                *[
                    make_stored_row("a", 0, utc_ts=feed_time(seconds=seconds))
                    for seconds in (0, 15_000, 30_001)
                ],
                make_stored_row("b", 0),
            ]
        },
    ),
    Example(
        "unhealthy_air_episodes",
        "first_hour hours peak_aqi peak_hour",
        [(feed_time(1), 3, 150, feed_time(2))],
        {
            "reading_history": [
                make_stored_row("a", hour, pm25)
                for hour, pm25 in (
                    (0, 35.4),
                    (1, 35.5),
                    (2, 55.4),
                    (3, 55.4),
                    (5, 99),
                    (6, 99),
                    (7, None),
                )
            ]
        },
    ),
    Example(
        "aqi_category_rollup",
        "level category readings units max_aqi",
        [
            (0, "good", 2, 2, 50),
            (0, "unknown", 1, 1, None),
            *[(level, None, 3, 2, 50) for level in (1, 2, 3)],
        ],
        {
            "reading_history": [
                make_stored_row("a", 0, 9),
                make_stored_row("a", 1, None),
                make_stored_row("b", 0, 0),
            ]
        },
    ),
    Example(
        "worst_units_daily",
        "place unit_id peak_ts",
        [
            (rank, unit, feed_time(1))
            for rank, unit in enumerate(("1", "10", "11", *"2345678"), 1)
        ],
        {
            "reading_history": [
                *[
                    make_stored_row(str(unit), hour)
                    for unit in range(1, 12)
                    for hour in (1, 2)
                ],
                make_stored_row("faulty", 0, 900, status=3),
            ]
        },
    ),
    Example(
        "nearest_permanent_monitor",
        "unit_id monitor_id distance_km monitors_in_range",
        [("near", "10", 49.99, 2), ("remote", None, None, 0)],
        {
            "reading_history": [
                *[
                    make_stored_row(unit, 0, source=PERMANENT_SOURCE)
                    for unit in ("9", "10")
                ],
                make_stored_row("near", 0, latitude=north(49.99)),
                make_stored_row("remote", 0),
                make_stored_row("remote", 1, latitude=north(50.01)),
            ]
        },
    ),
    Example(
        "collocated_agreement",
        "unit_id hours sensor_mean rmse correlation",
        [("flat", 24, 1.0, 1.0, None), ("shifted", 24, 4.0, 3.0, 1.0)],
        {
            "reading_history": [
                row
                for hour, pm25 in enumerate([0, 2] * 12)
                for row in (
                    make_stored_row("m", hour, pm25, PERMANENT_SOURCE),
                    make_stored_row("flat", hour, 1),
                    make_stored_row("shifted", hour, pm25 + 3, latitude=north(0.99)),
                    make_stored_row("far", hour, pm25, latitude=north(1.01)),
                    make_stored_row("short", hour, pm25 if hour else None),
                )
            ]
        },
    ),
    Example(
        "neighbour_outlier_check",
        "checked_hours high_hours low_hours outlier_share",
        [(4, 1, 1, 0.5)],
        {
            "reading_history": [
                *[
                    make_stored_row("own", hour, pm25)
                    for hour, pm25 in enumerate((50, 50.1, 5, 4.9, 999))
                ],
                *[
                    make_stored_row(f"n{pm25}", h, pm25, latitude=north(4.99))
                    for pm25 in (1, 20, 80, 90)
                    for h in range(4)
                ],
                *[
                    make_stored_row(f"n{pm25}", 4, pm25, latitude=north(4.99))
                    for pm25 in (1, 20)
                ],
                make_stored_row("far", 4, latitude=north(5.01)),
            ]
        },
        where="unit_id = 'own'",
    ),
    Example(
        "pm25_surface",
        "units pm25",
        [(2, (100 * 0 + 0.25 * 401) / 100.25)],
        {
            "reading_history": [
                make_stored_row(
                    unit,
                    0,
                    pm25,
                    latitude=0.05 + north(km),
                    longitude=-119.95,
                    status=status,
                )
                for unit, pm25, km, status in (
                    ("a", -7, 0, 0),
                    ("b", 401, 2, 2),
                    ("c", 9, 1, 3),
                    ("d", 9, 10.01, 0),
                )
            ]
        },
        where="cell_x = -1200 AND cell_y = 400",
    ),
    Example(
        "current_air_quality_layer",
        "feed unit_id nowcast status site_name",
        [("purple_air", "1", 30.0, 8, "A"), ("wrcc", "1", 10.0, 0, None)],
        {
            "sensor_readings": [
                make_sensor_row(*row)
                for row in ((1, 1, 2, 30), (1, 1, 2, 20), (1, 0, 2, 99), (2, 1, 1))
            ],
            "monitor_files": [
                fetched(
                    make_feature_collection(
                        monitor("1"), monitor("nowhere", place=(0, 0))
                    ),
                    2,
                    feed="wrcc",
                )
            ],
            "unit_outliers": codes(**{"1": [0, 5, 8]}),
            "sensor_names": [
                {"unit_id": "1", "location_name": name} for name in (None, "B", "A")
            ],
        },
    ),
]

SENSOR_EXAMPLES = [
    Example(
        "sensor_final_readings",
        "raw_pm25 epa_nowcast first_fetched_at snapshots",
        [(-2.0, 7.0, feed_time(1), 2)],
        {
            "sensor_readings": [
                make_sensor_row(1, 0, 1, 99),
                make_sensor_row(1, 0, 2, math.nan),
                make_sensor_row(1, 0, 2, -2),
                make_sensor_row(
                    1, 0, 2, -2, epa_nowcast=7, utc_ts="2025-11-02T16:00:00-08:00"
                ),
            ]
        },
    ),
    Example(
        "sensor_flatlines",
        "sensor_index first_ts readings ongoing",
        [(1, feed_time(3), 4, False), (4, feed_time(0), 4, True)],
        {
            "sensor_readings": [
                *[
                    make_sensor_row(1, hour, 50, pm25)
                    for hour, pm25 in (
                        (3, 0),
                        (4, 0),
                        (5, None),
                        (6, 0),
                        (9, 0),
                        (10, 1),
                    )
                ],
                *[make_sensor_row(2, hour, 50) for hour in (0, 1, 2, 5.75)],
                *[make_sensor_row(3, hour, 50) for hour in (0, 10, 20)],
                *[make_sensor_row(4, hour, 50) for hour in (0, 10, 20, 40)],
            ]
        },
    ),
    Example(
        "sensor_relocations",
        "fetched_at previous_fetched_at distance_km",
        [(feed_time(4), feed_time(2), 0.51)],
        {
            "sensor_readings": [
                *[
                    make_sensor_row(1, 0, hour, latitude=north(km))
                    for hour, km in ((1, 0), (2, 0.49), (4, 1), (4, -9))
                ],
                make_sensor_row(1, 0, 3, latitude=999.0),
            ]
        },
    ),
    Example(
        "stream_sensor_latest",
        "sensor_index nowcast latency_mins status",
        [(1, 6.0, 240, 1)],
        {
            "sensor_readings": [
                make_sensor_row(1, *row)
                for row in ((1, 1, 9), (1, 2, 5), (1, 2, 6), (0, 3, 7), (9, 5, 8))
            ]
        },
    ),
    Example(
        "stream_aqi_alerts",
        "opened_ts closed_ts readings peak_aqi",
        [(feed_time(1), feed_time(4), 3, 200), (feed_time(5), None, 1, 151)],
        {
            "sensor_readings": [
                make_sensor_row(1, h, h, pm)
                for h, pm in enumerate((55.4, 55.5, 35.5, 125.4, 35.4, 55.5))
            ]
        },
    ),
]

SMOKE_EXAMPLES = [
    Example(
        "readings_under_smoke",
        "unit_id utc_ts smoke_class plumes",
        [
            ("edge", feed_time(1), "Dense", 2),
            ("edge", feed_time(2), "Light", 1),
            ("hole", feed_time(0), "Dense", 1),
        ],
        UNDER_SMOKE_INPUTS,
    ),
    Example(
        "pm25_by_smoke_density",
        "smoke_class readings median_pm25 share_above",
        [("Clear", 1, -3.0, 0.0), ("Dense", 2, 35.4, 0.5), ("Light", 1, 1.0, 0.0)],
        UNDER_SMOKE_INPUTS,
    ),
    Example(
        "smoke_plume_tracks",
        "file_id pos track_file_id track_plumes",
        [(1, 0, 1, 2), (3, 0, 1, 2), (3, 1, 3, 1), (4, 0, 4, 1)],
        {
            "smoke_files": [
                fetched(make_feature_collection(plume(box(0, 0, 1, 1)))),
                fetched(make_feature_collection(), 9),
                fetched(
                    make_feature_collection(
                        plume(box(1, 1, 2, 2)), plume(box(0, 0, 1, 1), density="Dense")
                    ),
                    18,
                ),
                fetched(make_feature_collection(plume(box(1, 1, 2, 2))), 36.001),
            ]
        },
    ),
    Example(
        "smoke_plume_counts",
        "label plumes",
        [("Dense", 1), ("GEO-WEST", 1), ("Light", 1), ("Medium", 0)],
        {
            "smoke_files": [
                fetched(
                    make_feature_collection(
                        plume(),
                        plume(density=16),
                        plume(*MULTIPOLYGON_WITH_HOLE[0], density=27, satellite=None),
                    )
                )
            ]
        },
    ),
    Example(
        "smoke_lull_report",
        "in_lull files failed_files empty_share",
        [(False, 2, 2, None), (True, 2, 0, 0.5)],
        {
            "smoke_files": [
                fetched("", 1.99),
                fetched("{}", 2),
                fetched(make_feature_collection(plume()), 15.99),
                fetched("", 16),
            ]
        },
    ),
    Example(
        "stream_smoke_retention",
        "last_action table_rows replaced_runs retained_runs cleared_runs empty_runs failed_runs",
        [("failed", 0, 1, 1, 1, 1, 1)],
        {
            "smoke_files": [
                fetched(make_feature_collection(plume())),
                *[fetched("{}", h) for h in (26, 27, 28)],
                fetched("", 29),
            ]
        },
    ),
    Example(
        "outlooks_load",
        "area_rank objectid forecast_date_str area",
        [
            (1, 1, "11/03/2025", 4.0),
            (2, 6, "11/04/2025", 4.0),
            (3, 5, "11/04/2025", None),
        ],
        {
            "outlook_forecasts": [
                outlook(1, "kept", "20251103"),
                outlook(2, "kept", published=None),
                outlook(3, "expired"),
                outlook(4, "expired", "20251102"),
                outlook(5, None, bounds=()),
                outlook(6, "swapped", bounds=(41, 39, -121, -119)),
            ]
        },
    ),
    Example(
        "outlook_daily_backfill",
        "map_date objectid versions",
        [
            (date(2025, 11, 2), 1, 1),
            (date(2025, 11, 3), 1, 1),
            (date(2025, 11, 4), 2, 2),
        ],
        {
            "outlook_forecasts": [
                outlook(1, "a", "20251109", 3),
                outlook(2, "a", "20251103", 27.001),
            ]
        },
    ),
    Example(
        "outlook_air_quality",
        "objectid readings units mean_nowcast",
        [(2, 2, 1, 15.0), (3, 0, 0, None)],
        {
            "outlook_forecasts": [
                outlook(1, "a"),
                outlook(2, "a", bounds=(39, 40, -120, -119)),
                outlook(3, "a", "20250101"),
            ],
            "reading_history": [
                make_stored_row("u", *row)
                for row in ((30.99, 99), (31, 10), (54.99, 20), (55, 99))
            ],
        },
    ),
]

FIRE_EXAMPLES = [
    Example(
        "detect_clusters",
        "first_ts detections total_frp",
        [
            (feed_time(0), 3, 15.0),
            (feed_time(1), 1, 5.0),
            (feed_time(36, minutes=1), 1, 5.0),
        ],
        {
            "detect_files": detections(
                make_detection(north(0), time=0),
                make_detection(north(1.98), time=1200),
                make_detection(north(3.96), time=2400),
                make_detection(north(3.96), time=3601),
                make_detection(north(-2.02), time=100),
            )
        },
    ),
    Example(
        "detects_in_perimeters",
        "fire_id detections total_frp after_mapping",
        [(1, 2, 10.0, 1), (2, 0, None, 0)],
        {
            "fire_perimeters": [
                outline(1, geom=MULTIPOLYGON_WITH_HOLE),
                outline(1, hour=12, geom=MULTIPOLYGON_WITH_HOLE),
                outline(2, geom=[[box(0, 0, 1, 1)]]),
            ],
            "detect_files": detections(
                make_detection(40.0),
                make_detection(40.5),
                make_detection(41.0, time=1201),
            ),
        },
    ),
    Example(
        "detect_nearest_fire",
        "fire_id distance_km candidates",
        [(3, 4.99, 2)],
        {
            "detect_files": detections(make_detection()),
            "fire_points": [
                {
                    "fire_id": fire_id,
                    "latitude": north(km),
                    "longitude": -120.0,
                    "start_time": start,
                    "last_updated": updated,
                }
                for fire_id, km, start, updated in (
                    (1, 0, feed_time(12.001), None),
                    (2, 0, None, feed_time(-60.001)),
                    (4, 4.99, None, None),
                    (3, 4.99, feed_time(12), feed_time(-60)),
                    (5, 5.01, None, None),
                )
            ],
        },
    ),
    Example(
        "fire_smoke_impact",
        "fire_id plumes first_smoke last_smoke readings units unhealthy_readings shared_readings max_aqi",
        [
            (1, 2, feed_time(24), feed_time(26), 3, 2, 1, 3, 101),
            (2, 3, feed_time(24), feed_time(27), 4, 2, 2, 3, 151),
            (5, 1, feed_time(0), feed_time(2), 0, 0, 0, 0, None),
        ],
        {
            "fire_points": [
                {"fire_id": fire_id, "latitude": latitude, "longitude": -120.0}
                for fire_id, latitude in (
                    (1, 39.2),
                    (2, 39.4),
                    (3, 39.6),
                    (4, 39.8),
                    (5, 50.0),
                )
            ],
            "detect_files": detections(
                make_detection(39.2, time=0),
                make_detection(39.4, time=2500),
                make_detection(39.4, time=2600),
                make_detection(39.6, time=2359, day=2025306),
                make_detection(39.8, time=2701),
                make_detection(40.5, time=2500),
                make_detection(50.0, time=200),
            ),
            "smoke_files": [
                fetched(
                    make_feature_collection(
                        plume(start=f"2025308 {start}", end=f"2025308 {end}")
                    )
                )
                for start, end in (
                    ("0000", "0200"),
                    ("0000", "0200"),
                    ("0100", "0300"),
                    ("0900", "0800"),
                )
            ]
            + [fetched(make_feature_collection(plume(box(-121, 50, -119, 51))))],
            "reading_history": [
                *[
                    make_stored_row("a", hour, pm25)
                    for hour, pm25 in ((23, 99), (24, 35.4), (26, 35.5), (27, 55.5))
                ],
                make_stored_row("a", 25, None, source=PERMANENT_SOURCE, status=7),
            ],
        },
    ),
    Example(
        "detect_grid_rebuild",
        "cell_x cell_y lsd last_72hr detections",
        [(-2400, 800, "2025-11-06", 2, 3)],
        {
            "detect_files": detections(
                *[make_detection(time=time) for time in (0, 1, 7200, 7201)]
            )
        },
    ),
    Example(
        "detect_tile_pyramid",
        "zoom tile_x tile_y detections",
        [(0, 0, 0, 2), (1, 0, 0, 1), (1, 1, 1, 1)],
        {
            "detect_files": detections(
                make_detection(85.0),
                make_detection(-10.0, 180.0),
                make_detection(85.01),
            )
        },
        where="zoom <= 1",
    ),
    Example(
        "stream_detect_activity",
        "window_start detections max_frp",
        [
            (feed_time(6), 1, 5.0),
            (feed_time(8), 2, 9.0),
            (feed_time(10), 2, 9.0),
            (feed_time(12), 1, 9.0),
        ],
        {
            "detect_files": detections(
                make_detection(), make_detection(FRP=9), make_detection(time=1159)
            )
        },
    ),
    Example(
        "stream_detects_near_sensors",
        "sensor_index detections nearest_km last_detect_ts",
        [(1, 2, 0.0, feed_time(12))],
        {
            "sensor_readings": [
                make_sensor_row(1, 12, 13, 35.5),
                make_sensor_row(1, 12, 14, 36),
                make_sensor_row(2, 12, 13, 35.4),
            ],
            "detect_files": detections(
                *[make_detection(time=time) for time in (559, 600, 1200, 1201)],
                make_detection(north(5.02)),
            ),
        },
    ),
    Example(
        "fire_growth",
        "step_no acres acres_per_day peak_acres",
        [(1, 10.0, None, 10.0), (2, 30.0, 40.0, 30.0), (3, 25.0, -5.0, 30.0)],
        {
            "fire_perimeters": [
                outline(1, *row)
                for row in ((10, 0), (20, 12), (30, 12), (None, 20), (25, 36))
            ]
        },
    ),
    Example(
        "fire_point_reconciliation",
        "fire_id presence flag_wrong point_inside",
        [
            (1, "both", True, False),
            (2, "point_only", True, None),
            (3, "perimeter_only", False, None),
        ],
        {
            "fire_points": [
                {"fire_id": 1, "latitude": 40, "longitude": -120},
                {"fire_id": 2, "has_perimeter": True},
            ],
            "fire_perimeters": [
                outline(1, geom=MULTIPOLYGON_WITH_HOLE),
                outline(3, geom=MULTIPOLYGON_WITH_HOLE),
            ],
        },
    ),
    Example(
        "fire_identity_groups",
        "fire_id group_id group_size",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
        {
            "fire_perimeters": [
                outline(fire_id, irwin_id=irwin_id)
                for fire_id, irwin_id in (
                    (1, "a"),
                    (3, " A"),
                    (3, "b"),
                    (2, "B"),
                    (4, " "),
                    (5, ""),
                    (4, "é"),
                    (5, "É"),
                )
            ]
        },
    ),
    Example(
        "perimeter_measures",
        "verdict holes points area",
        [
            ("malformed", None, None, None),
            ("missing", None, None, None),
            ("ok", 1, 10, 3.0),
            ("self_crossing", 0, 5, None),
        ],
        {
            "fire_perimeters": [
                outline(1, geom=geom)
                for geom in (
                    MULTIPOLYGON_WITH_HOLE,
                    [],
                    [[box(0, 0, 1, 1)[:4]]],
                    [[ring((0, 0), (1, 1), (1, 0), (0, 1))]],
                )
            ]
        },
    ),
    Example(
        "perimeter_name_duplicates",
        "fire_id kept_fire_id",
        [(1, 2), (3, 2), (5, 6)],
        {
            "fire_perimeters": [
                outline(fire_id, acres, incident_name=name)
                for name, acres_by_fire in {
                    "Oak": {1: None, 2: 5, 3: 5},
                    "oak": {4: 1},
                    None: {5: 1, 6: 2},
                }.items()
                for fire_id, acres in acres_by_fire.items()
            ]
        },
    ),
]

FEED_EXAMPLES = [
    Example(
        "feed_delivery_gaps",
        "sector_id last_seen next_seen gap_mins",
        [
            (1, None, None, 540),
            (2, None, feed_time(8), 480),
            (3, feed_time(3), feed_time(5), 120),
            (4, feed_time(7), None, 120),
        ],
        {
            "monitor_files": [
                fetched(
                    (
                        "Bad gateway"
                        if hour in failed_hours
                        else make_feature_collection()
                    ),
                    hour,
                    sector,
                    feed="wrcc",
                )
                for sector, failed_hours in enumerate(
                    (range(10), range(8), [4], [8, 9], [9]), 1
                )
                for hour in range(10)
            ]
        },
    ),
    Example(
        "override_list_audit",
        "finding unit_id entries likely_unit_id",
        [
            ("conflicting", "b", 2, None),
            ("near_miss", "007", 1, "7"),
            ("no_id", None, 1, None),
            ("unknown_unit", "c", 1, None),
        ],
        {
            "reading_history": [make_stored_row(unit, 0) for unit in "ab7"],
            "unit_outliers": codes(a=[0, None], b=[0, 4], c=[1]),
            "sensor_names": [{"unit_id": "007"}, {"location_name": "Nameless"}],
        },
    ),
    Example(
        "feed_property_drift",
        "property features_with null_values string_values features_without files_without",
        [("FRP", 3, 1, 1, 2, 1), ("frp", 1, 0, 0, 4, 1)],
        {
            "detect_files": [
                fetched(
                    make_feature_collection(
                        *[{"properties": {"FRP": value}} for value in (1, "1", None)],
                        {},
                    )
                ),
                fetched(make_feature_collection({"properties": {"frp": 1}})),
                fetched(make_feature_collection()),
            ]
        },
    ),
    Example(
        "feed_latency_report",
        "readings units fresh late stale future median_latency p95_latency",
        [(6, 1, 3, 2, 1, 1, 160, 251)],
        {
            "sensor_readings": [
                make_sensor_row(1, 0, 0, utc_ts=str(feed_time(minutes=-age)))
                for age in (-1, 0, 160, 161, 250, 251)
            ]
        },
    ),
    Example(
        "monitor_roster_changes",
        "file_id previous_file_id unit_id change_type",
        [(1, 3, "a", "removed"), (1, 3, "b", "added"), (4, 1, "b", "removed")],
        {
            "monitor_files": [
                fetched(body, hour, feed="airnow")
                for hour, body in zip(
                    (2, 1, 0, 3),
                    (
                        make_feature_collection(monitor("b")),
                        "",
                        make_feature_collection(monitor("a")),
                        EMPTY_COLLECTION,
                    ),
                )
            ]
        },
    ),
    Example(
        "exclusion_list_periods",
        "unit_id listed_from listed_until versions",
        [
            ("07", feed_time(3), feed_time(4), 1),
            ("7", feed_time(0), feed_time(3), 2),
            ("7", feed_time(4), None, 1),
        ],
        {
            "exclusion_files": [
                fetched(body, hour, list_name="purple_air")
                for hour, body in enumerate(("[7]", "[", '["7", 7]', '["07"]', "[7]"))
            ]
        },
    ),
]

EXAMPLES = {
    example.query: example
    for example in (
        *HISTORY_EXAMPLES,
        *UNIT_EXAMPLES,
        *SENSOR_EXAMPLES,
        *SMOKE_EXAMPLES,
        *FIRE_EXAMPLES,
        *FEED_EXAMPLES,
    )
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Return result futures for the selected examples, run concurrently because they mostly wait on Spark."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(example):
        inputs = InputFolder(base_dir / example.query)
        columns = example.columns.split()
        for table, rows in example.tables.items():
            inputs.deliver(table, *rows)
        result_df = QUERIES[example.query](spark, inputs.path)
        return (
            result_df.filter(example.where).select(columns).orderBy(columns).collect()
        )

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.function is test_example
    ]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_example, EXAMPLES[query]) for query in selected}


@pytest.mark.parametrize("query", EXAMPLES)
def test_example(results, query):
    rows = EXAMPLES[query].expected
    expected = [
        tuple(pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row)
        for row in rows
    ]
    assert list(map(tuple, results[query].result())) == expected
