"""Generate small tables with many edge cases. All rows and malformed lines are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tests.rows import INF, NAN, make_file_lines
from tillcast.functions.orders import COUNT_COLUMNS
from tillcast.schemas import RECEIPTS, REPORT, REPORT_FEED, WEATHER

IDS = ["1", "1", "1", "2", "2", "10", "007", "7", " 7", "#7", "é", "🍋", "", None]
FRANCHISE_IDS = ["1", "1", "2", "10", "", None]
NAMES = [
    "Diner",
    " DINER ",
    'The "Q", Ltd',
    "two\nlines",
    "back\\",
    "Straße 食堂",
    " ",
    "",
    None,
]
NAMES += ["one\r\ntwo", "one\rtwo", '"', "\ttab\t"]
CITIES = [
    ("XD", "Velmorra Quay"),
    ("XD", "Velmorra Quay"),
    ("XD", " Velmorra Quay"),
    ("xd", "VELMORRA QUAY"),
    ("XE", "Velmorra Quay"),
    ("XE", "a/b=c 50%25 {x,y}*"),
    ("01", "007"),
    ("XE", ""),
    ("XE", None),
    (None, "港"),
]
COORDINATES = [
    *[(10.004, 20.004)] * 6,
    (10.005, 20.0),
    (10.0, 20.0),
    (10.0004, 20.0),
    (10.1, 20.1),
    (10.3, 20.4),
    (-0.125, 1.005),
    (0.001, -0.001),
    (0.0, 0.0),
    (-0.0, 0.0),
    (-0.0, 5.0),
    (0.0, 5.0),
    (45.0, 179.9995),
    (45.0, -179.9995),
    (45.0, 180.0),
    (89.9999, 10.0),
    (89.9999, -170.0),
    (90.0, 0.0),
    (90.004, 0.0),
    (10.0, 200.0),
    (NAN, NAN),
    (NAN, 5.0),
    (None, 20.0),
    (10.0, None),
]
COSTS = [5.0, 10.0, 10.01, 25.5, 30.0, 64.25, 100.0, 100.01, 512.0] * 2
COSTS += [0.0, -0.0, -25.0, 21474836470.0, 21474836471.0, NAN, INF, -INF, None]
DISCOUNTS = [0.0, 0.0, 0.0, -0.0, 0.25, 0.5, 1.0, 10.0, -0.1, NAN, None]
TEMPERATURES = [
    3.5,
    12.0,
    20.0,
    24.9,
    25.0,
    25.1,
    27.0,
    31.0,
    31.0,
    33.0,
    60.0,
    0.0,
    -0.0,
    -5.0,
]
TEMPERATURES += [-90.0, -99.9, 999.9, NAN, INF, None]
DAYS = [date(2021, 12, 27) + timedelta(days=n) for n in range(14)] * 3
DAYS += [date(2022, 3, 13), date(2022, 8, 31), date(2022, 9, 1), date(2022, 12, 31)]
DAYS += [date(2023, 1, 1), date(2023, 6, 1), date(2000, 1, 1), date(1969, 12, 31), None]
TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 2.5, 3, 6, 12.25)]
TIME_OFFSETS += [timedelta(hours=9, microseconds=1), timedelta(days=1, microseconds=-1)]
MALFORMED_VALUES = [
    "12,50",
    "n/a",
    "~3.1",
    "-",
    "77F",
    "03/08/2022",
    "2022-02-30",
    "",
    "1e1",
    "+.5",
    "7500",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def generate_location() -> dict:
        return dict(
            zip(("country", "city", "lat", "lng"), pick(CITIES) + pick(COORDINATES))
        )

    def generate_restaurant() -> dict:
        franchise = {"franchise_id": pick(FRANCHISE_IDS), "franchise_name": pick(NAMES)}
        return {
            "id": pick(IDS),
            **franchise,
            "restaurant_franchise_id": pick(["01", None]),
            **generate_location(),
        }

    def generate_receipt() -> dict:
        day = pick(DAYS)
        return {
            **generate_restaurant(),
            "receipt_id": pick([f"{rng.randrange(900):04x}"] * 10 + ["", None]),
            "date_time": day
            and datetime.combine(day, datetime.min.time()) + pick(TIME_OFFSETS),
            "total_cost": pick(COSTS),
            "discount": pick(DISCOUNTS),
        }

    def generate_reading() -> dict:
        return {
            **generate_location(),
            "avg_tmpr_c": pick(TEMPERATURES),
            "wthr_date": pick(DAYS),
        }

    def generate_revision(revision_id: int) -> dict:
        metadata = {
            "revision_id": revision_id,
            "issued_at": datetime(2022, 2, pick([1, 2])),
        }
        return {**generate_reading(), **metadata, "withdrawn": rng.random() < 0.3}

    def generate_report_row() -> dict:
        counts = {name: pick([0, 1, 2] * 6 + [-1, None]) for name in COUNT_COLUMNS}
        order_type = {
            "most_popular_order_type": pick(["Tiny", "Small", "tiny", "", None])
        }
        return (
            generate_receipt()
            | {"date": pick(DAYS), "avg_tmpr_c": pick(TEMPERATURES)}
            | counts
            | order_type
        )

    def generate_with_duplicates(row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def format_csv_field(value) -> str:
        # Source CSV fields never contain line breaks, NaN literals or fractional seconds.
        if isinstance(value, datetime):
            return value.strftime(
                pick(["%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ"])
            )
        if value is None or str(value) in ("nan", "inf", "-inf") or rng.random() < 0.03:
            return pick(MALFORMED_VALUES)
        return " ".join(str(value).splitlines())

    def format_csv_line(row: dict, header: list[str]) -> str:
        fields = [format_csv_field(row.get(name.strip().lower())) for name in header]
        fields = pick(
            [fields] * 12 + [fields[:3], fields[:-1], [*fields, 'x,"' * 2000]]
        )
        buffer = io.StringIO()
        quoting = pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        return pick([buffer.getvalue()] * 30 + ["", "   "])

    def generate_csv_lines(row_factory, *headers: list[str]) -> list[dict]:
        lines = make_file_lines("header only.csv", ",".join(headers[0]))
        for file_index, header in enumerate(headers):
            data_lines = [format_csv_line(row_factory(), header) for _ in range(120)]
            lines += make_file_lines(f"{file_index}.csv", ",".join(header), *data_lines)
        return rng.sample(lines, len(lines))

    def make_header_variants(columns: list[str]) -> list[list[str]]:
        return [
            columns,
            columns[:-1],
            [f" {name.upper()} " for name in reversed([*columns, "extra"])],
        ]

    restaurants = generate_with_duplicates(generate_restaurant, 12) + [
        {**generate_restaurant(), "id": f"r{n}"} for n in range(60)
    ]
    return {
        "receipts": generate_with_duplicates(generate_receipt, 1500),
        "weather": generate_with_duplicates(generate_reading, 500),
        "restaurants": restaurants,
        "report_feed": generate_with_duplicates(generate_report_row, 300),
        "restaurant_resends": generate_with_duplicates(generate_restaurant, 5)
        + rng.sample(restaurants, 3),
        "late_receipts": [
            {"arrival_no": 3 * n, **generate_receipt()} for n in range(150)
        ],
        "weather_revisions": [
            generate_revision(revision_id) for revision_id in range(150)
        ],
        "receipt_csv_lines": generate_csv_lines(
            generate_receipt, *make_header_variants(RECEIPTS.names)
        ),
        "weather_csv_lines": generate_csv_lines(
            generate_reading, *make_header_variants(WEATHER.names)
        ),
        "report_csv_lines": generate_csv_lines(
            generate_report_row, REPORT.names, REPORT_FEED.names
        ),
    }
