"""Small synthetic input tables that exercise edge cases.

Most coordinates lie on a coarse lattice, so points fall on edges, vertices and cell lines, shapes
share borders, and distances tie or equal a job's limit exactly.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.model.book import quote_field

START_TIME = datetime(2024, 6, 1, tzinfo=UTC)
LEGEND = ["Very Low", "Low", "Moderate", "High", "Very High", "Extreme"]
LABELS = [*LEGEND * 3, None, "", "high", " Low", "Élevé", "\U0001f525", "\uff5e", "a|b"]
FREE_TEXT = [
    "Mill",
    "",
    None,
    "null",
    'the "Old" Inn',
    "a\tb",
    "c:\\new",
    "x\r\ny",
    " 007 ",
    "žluť",
]

# Deliberately malformed WKT.
INVALID_WKT = [
    None,
    "",
    "  ",
    "not geocoded",
    "1 2",
    "POINT",
    "POINT ()",
    "POINT (1)",
    "POINT (1,2)",
    "POINT (1 2",
    "POINT (1 2))",
    "POINT (1 2) x",
    "POINT (1 2 3 4)",
    "POINT (NaN NaN)",
    "POINT (1e999 0)",
    "POINT (1d 2)",
    "POINT (0x1 2)",
    "POINT (1\u00a02)",
    "POINT (\u0661 2)",
    "POINT (1 2, 3 4)",
    "POINT M (1 2 3)",
    "POINT (1-2)",
    "POINTEMPTY",
    "LINESTRING (1 2)",
    "LINE\u017fTRING (1 2, 3 4)",
    "LINESTRING (1 2, 3 4,)",
    "LINESTRING (1 2, 3 -1e999)",
    "POLYGON ((0 0, 9 0, 0 0))",
    "POLYGON ((0 0, 9 0, 9 9, 0 9))",
    "POLYGON (0 0, 9 0, 9 9, 0 0)",
    "POLYGON ((0 0, 9 0, 9 9, 0 0), (1 1, 2 1, 2 2, 1 2))",
    "MULTIPOLYGON ((0 0, 9 0, 9 9, 0 0))",
    "MULTIPOINT (EMPTY)",
    "MULTIPOINT ((1 2, 3 4))",
    "GEOMETRYCOLLECTION (POINT EMPTY)",
    "GEOMETRYCOLLECTION (GEOMETRYCOLLECTION (POINT (1 2)))",
    "GEOMETRYCOLLECTION ()",
    "GEOMETRYCOLLECTION (POINT (1 2), POLYGON ((0 0, 9 0, 9 9, 0 9)))",
    "CIRCLE (1 2)",
]
EMPTY = [
    "POINT EMPTY",
    " polygon  empty ",
    "MULTIPOLYGON Z EMPTY",
    "GEOMETRYCOLLECTION EMPTY",
]
OTHER_GEOMETRY_WKT = [
    "MULTIPOINT (250 250, 300 260)",
    "multipoint z((250 250 1),(1000 1000 2))",
    "MULTILINESTRING ((0 0, 100 0), (100 100, 150 100, 150 150))",
    "LINESTRING (0 0, 1000 0)",
    "LINESTRING (100 100, 100 100)",
    "GEOMETRYCOLLECTION (POLYGON ((50 50, 150 50, 150 150, 50 50)), POINT (200 100))",
    "GEOMETRYCOLLECTION(LINESTRING(10 10,90 20),MULTIPOLYGON(((20 20,60 20,60 60,20 20))),"
    "MULTIPOINT(5 5))",
]
EDGE_CASE_POINTS = [
    "point(+1.5e2\t.5E3)",
    "\n POINT\x0bZ ( 100. 0100 -7 )\r",
    "POINT (-0 -0.0)",
    "POINT(1e-400 5)",
]
EDGE_CASE_AREAS = [
    "POLYGON ((0 0, 1000 0, 1000 1000, 0 1000, 0 0), (400 400, 600 400, 600 600, 400 600, 400 400))",
    "POLYGON ((400 400, 600 400, 600 600, 400 600, 400 400))",
    "POLYGON ((450 450, 550 450, 550 550, 450 450))",
    "polygon z((4.5e2 450 1,550.0 450 2,550 550 3,450 450 4))",
    "MULTIPOLYGON (((450 450, 550 450, 550 550, 450 450)))",
    "POLYGON ((300 300, 700 300, 700 700, 300 700, 300 300))",
    "POLYGON ((-0 -500, 300 -500, 300 -200, 0 -500))",
    "POLYGON ((0 -500, 300 -500, 300 -200, 0 -500))",
    "POLYGON ((-1000 0, -400 600, -400 0, -1000 600, -1000 0))",
    "POLYGON ((-900 900, -600 900, -300 900, -900 900))",
    "POLYGON ((-900 1000, -900 1000, -900 1000, -900 1000))",
    "POLYGON ((1200 0, 1500 0, 1500 0, 1800 0, 1800 500, 1500 200, 1200 500, 1200 0))",
    "POLYGON ((1200 600, 1600 600, 1800 600, 1600 600, 1600 900, 1200 600))",
    "POLYGON ((0 1200, 400 1200, 400 1600, 0 1200), (500 1200, 700 1200, 700 1400, 500 1200))",
    "POLYGON ((0 1700, 400 1700, 400 2100, 0 2100, 0 1700), (0 1700, 200 1800, 100 1900, 0 1700))",
    "POLYGON ((800 1200, 1600 1200, 1600 2000, 800 2000, 800 1200),"
    " (900 1300, 1500 1300, 1500 1900, 900 1900, 900 1300),"
    " (1000 1400, 1200 1400, 1200 1600, 1000 1400))",
    "MULTIPOLYGON (((-1000 -1000, -200 -1000, -200 -200, -1000 -200, -1000 -1000)),"
    " ((-800 -800, -400 -800, -400 -400, -800 -800)))",
    "MULTIPOLYGON (((600 -1200, 1600 -1200, 1600 -200, 600 -200, 600 -1200),"
    " (700 -1100, 1500 -1100, 1500 -300, 700 -300, 700 -1100)),"
    " ((900 -900, 1300 -900, 1300 -500, 900 -900)))",
    "MULTIPOLYGON (((2000 0, 2300 0, 2300 300, 2000 300, 2000 0)),"
    " ((2300 0, 2600 0, 2600 300, 2300 300, 2300 0)))",
    "POLYGON ((2900 -9000, 60000 -9000, 60000 3100, 2900 3100, 2900 -9000),"
    " (3950 -50, 5050 -50, 5050 1050, 3950 1050, 3950 -50))",
    "POLYGON ((90000 90000, 90001 90000, 90001 90001, 90000 90000))",
]

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {"severity": pa.int32(), "year_built": pa.int32()} | dict.fromkeys(
    ["changed_at", "received_at", "observed_at"], _TIMESTAMP_TYPE
)


def point(x: float, y: float) -> str:
    return f"POINT ({x} {y})"


def polygon(*corners: tuple[float, float]) -> str:
    return (
        "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in [*corners, corners[0]]) + "))"
    )


def square(x: float, y: float, side: float) -> str:
    return polygon((x, y), (x + side, y), (x + side, y + side), (x, y + side))


def random_degenerate_area(rng: random.Random, origin: float, step: float) -> str:
    """Return random multipolygon WKT on a grid so small that rings often cross, touch and coincide."""

    def random_ring():
        corners = [
            [round(origin + step * rng.randrange(6), 2) for _ in "xy"]
            for _ in range(rng.randint(3, 7))
        ]
        return f"({', '.join(f'{x} {y}' for x, y in corners + corners[:1])})"

    def random_wkt_list(make_part):
        return f"({', '.join(make_part() for _ in range(rng.randint(1, 3)))})"

    return f"MULTIPOLYGON {random_wkt_list(lambda: random_wkt_list(random_ring))}"


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write the given tables as Parquet. Omitted columns are null and omitted tables are empty."""
    for name, sample_rows in awkward_tables().items():
        inferred_schema = pa.Table.from_pylist(sample_rows).schema
        schema = pa.schema(
            {
                column.name: _COLUMN_TYPES.get(column.name, column.type)
                for column in inferred_schema
            }
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def awkward_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    pois, boundaries = rng.pois(), rng.boundaries()
    poi_ids = (
        [row["poi_id"] for row in pois[::8]] + [pois[0]["poi_id"]] * 60 + [-77, 77]
    )
    boundary_ids = [row["boundary_id"] for row in boundaries[::4]] + [-77, 77]
    districts = [square(x, y, 1400) for x in (-1400, 0, 1300) for y in (-1400, 0, 1400)]
    return {
        "pois": rng.with_repeats(pois),
        "boundaries": rng.with_repeats(boundaries),
        "districts": [
            {
                "district_id": 50 - i,
                "district_name": rng.choice(["North", None]),
                "wkt": wkt,
            }
            for i, wkt in enumerate(
                [*districts, rng.star(), EDGE_CASE_AREAS[0], "unknown"]
            )
        ],
        "risk_classes": [
            {"risk_label": label, "severity": severity, "annual_rate": severity / 1000}
            for severity, label in enumerate(LEGEND, 1)
        ],
        "poi_losses": [
            {
                "poi_id": row["poi_id"],
                "had_loss": rng.choice([True, False, False, None]),
            }
            for row in pois[::2]
        ],
        "poi_lines": rng.lines([list(row.values()) for row in rng.pois()]),
        "boundary_lines": rng.lines(
            [[row["risk_label"], "sheet 1", row["wkt"]] for row in rng.boundaries()]
        ),
        "poi_changes": rng.with_repeats(
            [
                rng.change(i, poi_id=rng.choice(poi_ids))
                | {
                    "account_id": rng.account(),
                    "insured_value": rng.value(),
                    "wkt": rng.location(),
                }
                for i in range(400)
            ]
        ),
        "boundary_changes": rng.with_repeats(
            [
                rng.change(i, boundary_id=rng.choice(boundary_ids))
                | {"risk_label": rng.choice(LABELS), "wkt": rng.outline()}
                for i in range(40)
            ]
        ),
        "fire_perimeters": rng.with_repeats(
            [rng.perimeter(i) for i in range(40)]
            + [
                rng.perimeter(i) | {"wkt": square(-900, -900, 3000)}
                for i in range(40, 49)
            ]
        ),
    }


def bare_tables() -> dict[str, list[dict]]:
    """Return minimal tables: one POI and the risk classes, with no boundaries or change records."""
    line = {"file_name": "only.txt", "line_no": 1, "line_text": "\t" * 11 + point(3, 4)}
    return {
        "pois": [{"poi_id": 1, "wkt": point(3, 4)}],
        "poi_lines": [line],
        "risk_classes": awkward_tables()["risk_classes"],
    }


class _RandomDataGenerator(random.Random):
    def lattice(self, step: int = 100) -> tuple[int, int]:
        return self.randrange(-1400, 2800, step), self.randrange(-1400, 2800, step)

    def star(self, corners: int = 9, size: int = 600, step: int = 100) -> str:
        x, y = self.lattice()
        angles = [i * math.tau / corners for i in range(corners)][
            :: self.choice([1, -1])
        ]
        polar_coords = [(self.uniform(0.4, 1) * size / step, angle) for angle in angles]
        return polygon(
            *(
                (
                    x + step * round(radius * math.cos(angle)),
                    y + step * round(radius * math.sin(angle)),
                )
                for radius, angle in polar_coords
            )
        )

    def outline(self) -> str | None:
        edge_case_wkt = self.choice(
            INVALID_WKT + EMPTY + OTHER_GEOMETRY_WKT + EDGE_CASE_AREAS[:-2]
        )
        typical_wkts = [
            self.star(),
            square(*self.lattice(), self.choice([100, 300, 700])),
        ]
        return self.choice([*typical_wkts * 4, edge_case_wkt])

    def location(self) -> str | None:
        x, y = self.lattice()
        shapes = [
            square(x, y, 100),
            f"LINESTRING ({x} {y}, {x + 100} {y}, {x + 200} {y + 100})",
        ]
        jittered_point = point(round(self.gauss(x, 99), 2), round(self.gauss(y, 99), 2))
        points = [point(x, y), point(*self.lattice(25)), jittered_point]
        return self.choice([*points * 4, *shapes, self.choice(INVALID_WKT + EMPTY)])

    def account(self) -> int | None:
        return self.choice([1, 1, None, self.randrange(2**40, 2**40 + 50)])

    def value(self) -> int | None:
        return self.choice([None, 0, -1, 500, 500, 2**33, self.randrange(10**6)])

    def keys(self, count: int) -> list[int]:
        return self.sample([-(2**62), 2**62, *range(2**33, 2**33 + count - 2)], count)

    def pois(self) -> list[dict]:
        clustered_points = [
            point(*(round(self.gauss(200, 60), 1) for _ in "xy")) for _ in range(250)
        ]
        wkts = [
            point(-1400, -1400),
            point(3500, 8400),
            *[point(200, 200)] * 60,
            *clustered_points,
            *(self.location() for _ in range(600)),
            *INVALID_WKT,
            *EMPTY,
            *OTHER_GEOMETRY_WKT,
            *EDGE_CASE_POINTS,
            *EDGE_CASE_AREAS[:-2],
        ]
        return [
            {
                "poi_id": poi_id,
                "account_id": self.account(),
                **{
                    name: self.choice(FREE_TEXT)
                    for name in ("site_name", "street", "town")
                },
                "postcode": self.choice(["00123", None]),
                "occupancy": self.choice(["home", "Home ", "shop", "", None]),
                "construction": self.choice(["wood", "brick", None]),
                "year_built": self.choice([None, 0, 9999, 1950, 2010]),
                "insured_value": self.value(),
                "geocode_level": "rooftop",
                "wkt": wkt,
            }
            for poi_id, wkt in zip(self.keys(len(wkts)), wkts)
        ]

    def boundaries(self) -> list[dict]:
        wkts = [
            *EDGE_CASE_AREAS,
            self.star(corners=400, size=1200, step=1),
            *[self.star()] * 6,
            *(self.outline() for _ in range(40)),
            *INVALID_WKT[::6],
            *EMPTY,
            *OTHER_GEOMETRY_WKT,
        ]
        return [
            {"boundary_id": boundary_id, "risk_label": self.choice(LABELS), "wkt": wkt}
            for boundary_id, wkt in zip(self.keys(len(wkts)), wkts)
        ]

    def lines(self, records: list[list]) -> list[dict]:
        def format_field(value: object) -> str:
            text = (
                ""
                if value is None
                else str(value).replace("\r", " ").replace("\n", " ")
            )
            return (
                quote_field(text)
                if '"' in text or "\t" in text or self.random() < 0.1
                else text
            )

        extra_fields = [[]] * 9 + [[""], ["more", "a\tb"]]
        texts = [
            "\t".join(map(format_field, record + self.choice(extra_fields)))
            for record in records
        ]
        # Deliberately malformed lines.
        texts += [
            "",
            "id\tname",
            f'"{texts[0]}',
            f'a"b{texts[0]}',
            f'"a" \t{texts[0]}',
            '"',
        ]
        file_names = ["a.txt", "a.txt", "b c+d%20=é.txt", "_e.txt", "f"]
        return [
            {
                "file_name": self.choice(file_names),
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(self.with_repeats(texts), 1)
        ] + [{"file_name": "clean.txt", "line_no": 1, "line_text": texts[0]}]

    def times(self) -> tuple[datetime, datetime]:
        event_time = START_TIME + timedelta(hours=12 * self.randrange(40))
        delay = timedelta(hours=self.choice([0, 0, 0, 1, 24, 100, 168, 280]))
        return event_time, event_time + delay + timedelta(
            microseconds=self.randrange(2)
        )

    def change(self, index: int, **entity_key: int) -> dict:
        changed_at, received_at = self.times()
        return {
            "change_id": 2**34 + index,
            **entity_key,
            "is_delete": self.random() < 0.15,
        } | {
            "changed_at": changed_at,
            "received_at": received_at,
        }

    def perimeter(self, perimeter_id: int) -> dict:
        observed_at, received_at = self.times()
        return {
            "perimeter_id": perimeter_id,
            "fire_id": self.randrange(4),
            "observed_at": observed_at if perimeter_id % 15 else None,
            "received_at": received_at,
            "wkt": self.star(size=1200) if perimeter_id % 2 else self.outline(),
        }

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))
