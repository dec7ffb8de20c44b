"""Generate small synthetic tables that cover the edge cases the feeds allow.

Every value is drawn from a short list of boundary cases, so key collisions and ties are frequent. Coordinates cluster
around the antimeridian and a pole as well as ordinary locations, and many payloads are deliberately corrupted.
"""

import json
import math
import random
from datetime import timedelta

from tests.support import feed_time, box, make_feature_collection, fetched, ring

PM25_VALUES = [
    None,
    math.nan,
    math.inf,
    -3.0,
    -0.0,
    0.0,
    4.05,
    9.0,
    9.05,
    9.1,
    35.4,
    35.45,
    55.5,
    60.0,
    125.4,
    325.4,
    500.0,
]
TIME_ZONES = [
    "America/Los_Angeles",
    "America/Denver",
    "Asia/Kathmandu",
    "UTC",
    "EST",
    "PST",
    "utc",
    "+05:00",
    "",
    None,
]
NAMES = [
    "O'NEIL 2nd smith-jones",
    "o'neil 2ND Smith-Jones",
    "élan_vital 山火abc",
    " padded ",
    'say "hi"',
    "",
    None,
]
CENTRES = [(40.0, -120.0), (40.0, -120.0), (52.0, 179.99), (89.99, 10.0)]
INVALID_COORDINATES = [(0.0, 0.0), (999.0, 999.0), (None, -120.0), (40.0, None)]
SOURCES = [
    "purple_air",
    "permanent_monitors",
    "airnow_sensors",
    "clarity_sensors",
    "mobile_monitors",
]
UNIT_IDS = ["1", "2", "3", "4", "5", "6", "007", "a", "A"]
EDGE_CASE_YEAR_DAYS = [2025366, 2025000, 2025367, 20251, None]
DENSITIES = [
    "Light",
    " light ",
    5,
    5.0,
    "very light",
    "MED",
    "16",
    "27.0",
    27,
    "dense",
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "<html>Bad gateway</html>",
    "null",
    "7",
    "[]",
    "{}",
    '{"features": {}}',
    '{"features": null}',
]


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def deliver_to(self, inputs):
        for name in (
            "sensor_readings",
            "monitor_files",
            "reading_history",
            "unit_outliers",
            "sensor_names",
        ):
            inputs.deliver(name, *getattr(self, name)())
        for name in (
            "exclusion_files",
            "detect_files",
            "smoke_files",
            "fire_points",
            "fire_perimeters",
        ):
            inputs.deliver(name, *getattr(self, name)())
        inputs.deliver(
            "detect_grid",
            *self.some(8, lambda: {"lsd": self.pick(NAMES), "geom": self.geometry()}),
        )
        inputs.deliver(
            "outlook_forecasts", *[self.outlook(object_id) for object_id in range(80)]
        )

    def rarely(self, default, *edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.12 else default

    def some(self, count, factory):
        """Generate ``count`` items with ``factory``, then append duplicates of a random fifth of them."""
        items = [factory() for _ in range(count)]
        return items + self.random.sample(items, count // 5)

    def place(self):
        latitude, longitude = (
            degrees + self.random.randint(-4, 4) * 0.002505
            for degrees in self.pick(CENTRES)
        )
        valid_coordinates = round(min(latitude, 90), 6), round(
            (longitude + self.pick([0, 0, 0.02, 0.05]) + 180) % 360 - 180, 6
        )
        return dict(
            zip(
                ("latitude", "longitude"),
                self.rarely(valid_coordinates, *INVALID_COORDINATES),
            )
        )

    def time_text(self, ts):
        valid_variants = [
            str(ts),
            f"{ts:%FT%T}Z",
            f"{ts}+00:00",
            f"{ts - timedelta(hours=3.5):%FT%T}-03:30",
        ]
        malformed_variants = [
            "2025-02-30 00:00:00",
            f"{ts:%F} 24:00:00",
            f"{ts}.5",
            f" {ts}",
            f"{ts:%F}",
        ]
        return self.rarely(
            self.pick(valid_variants), None, "", "n/a", *malformed_variants
        )

    def json_number(self, value):
        finite_value = value if value is None or math.isfinite(value) else None
        return self.rarely(finite_value, str(value), "NA", None, True, "1d", [1])

    def without_some(self, features, *keys):
        """Randomly drop property keys, either from all of a file's features or from individual ones."""
        dropped_keys = [key for key in keys if self.rarely(False, True)]
        for feature in features:
            for key in [*dropped_keys, self.rarely(None, *keys)]:
                feature["properties"].pop(key, None)
        return features

    def files(self, count, hours, make_body, **metadata_choices):
        def make_file():
            body = make_body()
            corrupted_bodies = [
                body[:-1],
                body[: len(body) // 2],
                f"{body}\n ",
                body + body[:9],
                f"{body},{body}",
                f"[{body}]",
            ]
            metadata = {
                name: self.pick(options) for name, options in metadata_choices.items()
            }
            payload = self.rarely(
                self.rarely(body, *corrupted_bodies), *MALFORMED_PAYLOADS
            )
            return fetched(payload, self.pick(hours), self.pick([1, 2]), **metadata)

        return self.some(count, make_file)

    def polygon(self):
        y, x = (
            degrees + self.random.randint(-3, 1) / 128
            for degrees in self.pick([(40, -120), (52, 179.984375)])
        )
        size = self.pick([1, 2, 4]) / 128
        square = box(x, y, x + size, y + size)
        hole = box(x + size / 4, y + size / 4, x + size / 2, y + size / 2)
        triangle = ring((x, y), (x + size, y), (x, y + size))
        bow_tie = ring((x, y), (x + size, y + size), (x + size, y), (x, y + size))
        return self.pick(
            [[square], [square[::-1]], [square, hole], [triangle], [bow_tie]]
        )

    def geometry(self):
        square = box(0, 0, 1, 1)
        ring_with_null = [*square[:2], {"x": None, "y": 1.0}, *square[3:]]
        polygons = [self.polygon() for _ in range(self.pick([1, 1, 2]))]
        return self.rarely(polygons, None, [], [[]], [[square[:4]]], [[ring_with_null]])

    def sensor_readings(self):
        locations = {sensor: self.place() for sensor in [*range(1, 16), None]}

        def make_row():
            sensor = self.pick(list(locations))
            snapshot = self.random.randrange(40)
            age_minutes = self.pick(
                [0, 0, 60, 60, 120, 160, 161, 180, 250, 251, 300, -60, 1440]
            )
            pm25 = 60.0 if sensor in (1, 7) else self.pick(PM25_VALUES)
            return {
                "sensor_index": sensor,
                "fetched_at": feed_time(snapshot, seconds=snapshot % 2 * 59.5),
                "utc_ts": self.time_text(feed_time(snapshot, minutes=-age_minutes)),
                "timezone": self.rarely(TIME_ZONES[0], *TIME_ZONES),
                **{
                    name: self.rarely(pm25, *PM25_VALUES)
                    for name in ("epa_pm25", "epa_nowcast", "raw_pm25")
                },
                **self.rarely(locations[sensor], self.place()),
            }

        return self.some(1200, make_row)

    def monitor_files(self):
        def make_feature():
            location = self.place()
            pm25 = self.pick(PM25_VALUES[:9])
            point = [
                self.json_number(location["longitude"]),
                self.json_number(location["latitude"]),
            ]
            properties = {
                "monitorID": self.rarely(self.pick(UNIT_IDS), None, 3, 2.5),
                "lastValidUTCTime": self.time_text(
                    feed_time(self.random.randrange(-3, 3))
                ),
                "PM2.5_1hr": self.json_number(pm25),
                "PM2.5_nowcast": self.json_number(pm25),
                "siteName": self.pick(NAMES),
                "deploymentType": self.rarely("Permanent", "Temporary", None),
                "deviceType": self.pick(["Monitor", "Sensor", None]),
                self.rarely("timezone", "new/key", "MONITORID"): self.pick(TIME_ZONES),
            }
            geometry = self.rarely(
                {"coordinates": point}, None, {"coordinates": point[:1]}
            )
            return {"geometry": geometry, "properties": properties}

        def make_body():
            features = self.without_some(
                self.some(self.pick([0, 1, 5, 9]), make_feature),
                "deploymentType",
                "siteName",
            )
            return make_feature_collection(
                *features, *self.rarely([], [None], [7], [{"properties": "text"}], [{}])
            )

        return self.files(
            120,
            [0, 1, 3, 4, 5, 40],
            make_body,
            feed=["airnow", "airnow", "clarity", "airsis", "wrcc"],
        )

    def reading_history(self):
        for source in SOURCES:
            for unit_id in UNIT_IDS:
                location = self.place()
                baseline_pm25 = self.pick([5.0, 40.0, 80.0])
                for minutes in range(-30 * 60, self.pick([0, 0, -250, -600]), 20):
                    if self.random.random() < (0.95 if minutes % 60 == 0 else 0.1):
                        pm25 = self.rarely(
                            baseline_pm25 + self.random.randrange(3), *PM25_VALUES
                        )
                        yield {
                            "source": source,
                            "unit_id": unit_id,
                            **dict.fromkeys(
                                ("utc_ts", "created_at"), feed_time(minutes=minutes)
                            ),
                            **dict.fromkeys(("raw_pm25", "nowcast"), pm25),
                            "corrected_pm25": (
                                self.rarely(pm25, None, 1.0)
                                if source == "purple_air"
                                else None
                            ),
                            "status": self.rarely(0, 1, 2, 9, None),
                            "timezone": self.rarely(TIME_ZONES[0], *TIME_ZONES),
                            **self.rarely(location, self.place()),
                        }

    def unit_outliers(self):
        statuses_by_unit = {
            "1": [9, 9],
            "2": [0, None],
            "3": [4, 5],
            "4": [1, 0],
            "7 ": [3],
            None: [3],
        }
        return [
            {"unit_id": unit_id, "unit_status": status}
            for unit_id in statuses_by_unit
            for status in statuses_by_unit[unit_id]
        ]

    def sensor_names(self):
        names_by_unit = {
            "1": ["Ridge", "Ridge"],
            "3": ["A", "B"],
            "5": ["C", None],
            "06": ["D"],
            None: ["E"],
        }
        return [
            {"unit_id": unit_id, "location_name": name}
            for unit_id in names_by_unit
            for name in names_by_unit[unit_id]
        ]

    def exclusion_files(self):
        def make_ids():
            return self.some(
                self.pick([0, 2, 6]),
                lambda: self.pick([*UNIT_IDS, 1, 2, -5, 2.5, None]),
            )

        def make_qc_body():
            records = [
                {
                    "unit_id": unit_id,
                    "unit_type": self.pick(["sensor", None]),
                    "note": '1, "2"]',
                }
                for unit_id in make_ids()
            ]
            return json.dumps([self.rarely(record, {}, None) for record in records])

        id_list_files = self.files(
            25,
            range(8),
            lambda: json.dumps(make_ids()),
            list_name=["purple_air"] * 9 + ["other"],
        )
        flat_list_files = [
            row for row in id_list_files if not (row["body"] or "").startswith("[[")
        ]
        return flat_list_files + self.files(
            25, range(8), make_qc_body, list_name=["qc"]
        )

    def detect_files(self):
        def make_feature():
            location = self.place()
            properties = {
                "Lat": self.json_number(location["latitude"]),
                "Lon": self.json_number(location["longitude"]),
                "YearDay": self.rarely(
                    self.pick([2025306, 2025307, "2025308"]), *EDGE_CASE_YEAR_DAYS
                ),
                "Time": self.rarely(
                    self.pick([0, "0930", 1200, 1230.0, 1275, 2400]),
                    -1,
                    12.5,
                    10000,
                    "noon",
                    None,
                ),
                "FRP": self.json_number(
                    self.pick([-999, -1, -0.5, 0.125, 2.675, 310.0, None])
                ),
                "Source": self.pick(["Imager", None]),
                "Satellite": self.pick(["GEO-WEST", 16]),
            }
            return {"properties": properties}

        def make_body():
            features = self.some(self.pick([0, 3, 20]), make_feature)
            features = self.without_some(features, "FRP", "Source", "Satellite", "Time")
            return make_feature_collection(
                *features,
                *self.rarely([], [{}], [{"properties": None}], [{"properties": {}}]),
            )

        return self.files(50, range(0, 60, 6), make_body)

    def smoke_files(self):
        def make_feature():
            polygons = [
                [
                    [[p["x"], p["y"]] for p in ring_points]
                    for ring_points in self.polygon()
                ]
                for _ in range(2)
            ]
            geometries = [
                ("Polygon", polygons[0]),
                ("MultiPolygon", polygons[:1]),
                ("MultiPolygon", polygons),
            ]
            properties = {
                "Satellite": self.pick(["GEO-WEST", "geo-west", None]),
                "Density": self.pick(DENSITIES),
                "Start": self.pick(["2025305 2200", "2025306 0000", "2025306 1200"]),
                "End": self.rarely(
                    self.pick(["2025306 0000", "2025306 1800", "2025307 0000"]),
                    "2025306 930",
                ),
            }
            return {
                "geometry": dict(zip(("type", "coordinates"), self.pick(geometries))),
                "properties": properties,
            }

        def make_body():
            invalid_time_feature = make_feature()
            point_feature = make_feature()
            invalid_time_feature["properties"]["End"], point_feature["geometry"] = (
                "2025306",
                {"type": "Point", "coordinates": [1, 2]},
            )
            return make_feature_collection(
                *self.some(self.pick([0, 0, 1, 5]), make_feature),
                *self.rarely([], [invalid_time_feature], [point_feature]),
            )

        hours = [-20, -3, 0, 6, 18, 18.005, 24, 24.004, 24.006, 30, 50, 60]
        return self.files(
            70,
            hours,
            make_body,
            last_modified=[feed_time(-1, microseconds=999_999), None],
        )

    def fire_points(self):
        def make_row():
            return {
                "fire_id": self.pick([*range(12), None]),
                **{
                    name: self.pick(NAMES)
                    for name in ("incident_name", "fire_cause", "inciweb_url")
                },
                "start_time": self.pick([None, feed_time(-100), feed_time(12)]),
                "last_updated": self.pick(
                    [None, feed_time(-72), feed_time(-60), feed_time(5)]
                ),
                "cumulative_acres": self.pick(PM25_VALUES),
                "has_perimeter": self.pick([True, False, None]),
                **self.place(),
            }

        return self.some(30, make_row)

    def fire_perimeters(self):
        def make_row():
            return {
                "fire_id": self.pick([*range(4, 24), None]),
                "irwin_id": self.pick(
                    [None, None, "", " ", "ab", " AB ", "é", "É", *map(str, range(25))]
                ),
                "incident_name": self.pick([*NAMES, None, None, None]),
                "cumulative_acres": self.pick(PM25_VALUES[:8]),
                "last_modified": self.pick(
                    [
                        None,
                        feed_time(-30),
                        feed_time(-1),
                        feed_time(0),
                        feed_time(0, microseconds=1),
                    ]
                ),
                "geom": self.geometry(),
            }

        return self.some(50, make_row)

    def outlook(self, object_id):
        south, north = self.pick([(39.5, 40.0), (40.0000005, 39.9999985), (51.0, 90.0)])
        west, east = self.pick([(-120.0, -119.0), (-119.0, -121.0), (-180.0, 180.0)])
        return {
            "objectid": object_id,
            "collection_id": self.pick([*"abcdefghijklmnop", None]),
            **{name: self.pick(NAMES) for name in ("display_name", "author_name")},
            "forecast_date": self.rarely(
                f"202511{self.random.randint(1, 5):02d}",
                "20251131",
                "2025113",
                "",
                None,
            ),
            **{
                "south": south,
                "north": self.rarely(north, None, math.nan),
                "west": west,
                "east": east,
            },
            "creation_time": self.pick([None, feed_time(0, microseconds=999_999)]),
            "publication_time": self.pick(
                [
                    None,
                    feed_time(-200),
                    feed_time(3),
                    feed_time(3, microseconds=1),
                    feed_time(500),
                ]
            ),
        }
