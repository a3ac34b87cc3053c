"""Small input tables full of awkward rows. All values, and all damage, are made up for the tests.

Values come from tiny pools, so ties, copies and boundary cases occur by themselves, and one
visitor and one item each hold about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from shoptrail.functions.times import DAY_MS, MAX_EPOCH_MS, MINUTE_MS, epoch_ms
from shoptrail.sources.tables import INPUT_TABLES
from tests.support import arrow_table

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
VISITORS = [LONG_MIN, -1, 0, LONG_MAX, *range(1, 40)]
ITEMS = [LONG_MIN, -5, 0, LONG_MAX, *range(1, 70)]
EVENTS = (
    ["view"] * 12
    + ["addtocart"] * 4
    + ["transaction"] * 3
    + [None, "", "View", "vïew "]
)
ORDERS = [None, -1, 9]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -3 * DAY_MS,
    MAX_EPOCH_MS,
    MAX_EPOCH_MS + 1,
    LONG_MIN,
    LONG_MAX,
]
# The first date is the start of daylight saving time in New York.
DAYS = [
    datetime(2025, *day)
    for day in [(3, 9), (5, 1), (5, 2), (6, 1), (6, 23), (6, 24), (7, 1)]
]
RANK = 4


def _hot(rng, pool, nulls=0.04):
    draw = rng.random()
    return None if draw < nulls else 7 if draw < 0.37 else rng.choice(pool)


def _random_epoch_ms(rng):
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    boundary_ms = epoch_ms(rng.choice(DAYS)) + rng.randrange(8) * 30 * MINUTE_MS
    return boundary_ms + rng.choice([0, 0, 1, -1])


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def generate_clicks(rng, count=700):
    def random_click(visitor_id):
        return (
            _random_epoch_ms(rng),
            visitor_id,
            rng.choice(EVENTS),
            _hot(rng, ITEMS),
            rng.choice(ORDERS),
        )

    event_ms = epoch_ms(DAYS[1])
    near_duplicates = [
        (event_ms, 901, "view", 1, None),
        (event_ms, 901, "view", 1, -1),
        (event_ms, 902, None, 1, None),
        (event_ms, 902, "", 1, None),
        (event_ms, 903, "view", None, 5),
        (event_ms, 903, "view", 5, None),
        (event_ms, 904, "view", 2, None),
        (event_ms, 904, "view", 2, None),
        (None, 905, None, None, None),
        (event_ms, 906, "view", 3, None),
        (epoch_ms(DAYS[5]), 906, "view", 4, None),
    ]
    rows = [random_click(_hot(rng, VISITORS)) for _ in range(count)]
    return _with_duplicates(
        rng,
        rows
        + near_duplicates
        + [random_click(visitor_id) for visitor_id in range(100, 130)],
    )


def generate_arrivals(rng):
    def random_arrival_ms(event_ms):
        if event_ms is None or event_ms in EDGE_CASE_TIMESTAMPS:
            return epoch_ms(rng.choice(DAYS))
        return event_ms + rng.choice([0, 0, 0, 6, 7, 400, -6, -7]) * 60 * MINUTE_MS

    return [(random_arrival_ms(click[0]), *click) for click in generate_clicks(rng)]


def properties(rng, count=500):
    names = (
        ["categoryid"] * 3 + ["available"] * 3 + ["790", "0790", "CategoryId", "", None]
    )
    values = [None, "", "0", "1", "1", "1", " 1", "02", "2", "5", "21", "31"]
    values += ["\uffff", "😀" * 101]
    rows = [
        (_random_epoch_ms(rng), _hot(rng, ITEMS), rng.choice(names), rng.choice(values))
        for _ in range(count)
    ]
    return _with_duplicates(rng, rows)


def _build_category_tree():
    chain = [(1, None), *((child, child - 1) for child in range(2, 20))]
    invalid_edges = [
        (20, 21),
        (21, 22),
        (22, 20),
        (23, 22),
        (30, 99),
        (31, 30),
        (40, 40),
        (41, 40),
    ]
    return (
        chain
        + invalid_edges
        + [(5, 4), (5, 17), (50, None), (50, 1), (None, 1), (0, None), (-3, 0)]
    )


def _random_csv_field(rng, value):
    if rng.random() < 0.12:
        edge_case_fields = [
            "",
            "NA",
            '"NaN"',
            '""',
            " 7",
            "7.00",
            "1e3",
            "٣",
            "+7",
            "9" * 20,
            "-",
            'a"b',
        ]
        return rng.choice(
            [*edge_case_fields, '"x"y', '"a,""b"""', "007", "-0.0", '"open']
        )
    text = "null" if value is None else str(value)
    return rng.choice(
        [text, text, f'"{text}"', f"{text}.0" if isinstance(value, int) else text]
    )


def source_lines(rng):
    events_header = "timestamp,visitorid,event,itemid,transactionid"
    files = [
        ("1", "clickstream", "events.csv", events_header, 30),
        ("2", "clickstream", "events.csv", events_header, 60),
        ("2", "clickstream", "empty.csv", events_header, 0),
        ("3", "clickstream", "events.csv", events_header, 200),
        (
            "3",
            "clickstream",
            "é 2+%.csv",
            "itemid,channel,event,visitorid, timestamp",
            100,
        ),
        ("3", "clickstream", "empty.csv", events_header, 0),
        ("3", "clickstream", "_late [1].csv", events_header, 5),
        ("3", "clickstream", ".marked.csv", f"\N{BYTE ORDER MARK}{events_header}", 20),
        ("1", "catalog", "a.csv", "timestamp,itemid,property,value", 0),
        ("2", "catalog", "a.csv", "timestamp,itemid,property,value", 80),
        ("2", "catalog", "b.csv", "value,property,itemid", 60),
        ("3", "taxonomy", "tree.csv", "parentid,categoryid", 30),
        ("3", "returns", "returns.csv", "order,why", 10),
    ]
    sources = {
        "clickstream": ("click_log", generate_clicks(rng)),
        "catalog": ("property_log", properties(rng)),
    }
    rows = []
    for day, source_type, file_name, header, count in files:
        table_name, records = sources.get(
            source_type, ("category_tree", _build_category_tree())
        )
        lines = [header]
        for record in records[:count]:
            values_by_column = dict(zip(INPUT_TABLES[table_name].names, record))
            line = ",".join(
                _random_csv_field(rng, values_by_column.get(column))
                for column in header.split(",")
            )
            malformed_lines = [
                "",
                " ",
                header,
                header[1:],
                line + ",",
                line[: len(line) // 2],
            ]
            lines.append(rng.choice(malformed_lines) if rng.random() < 0.15 else line)
        file_key = f"2025060{day}_020000", source_type, file_name
        rows += [
            (*file_key, line_no, line) for line_no, line in enumerate(lines, start=1)
        ]
    rng.shuffle(rows)
    return rows


def _generate_feed_responses(rng):
    fields = [
        "itemid",
        "view_count",
        "popularity_score",
        "avg_sentiment",
        "ItemId",
        "extra",
    ]
    values = [
        1,
        2,
        3,
        7,
        7,
        -5,
        0.25,
        3.0,
        1e-7,
        LONG_MAX,
        2**63,
        None,
        "4",
        True,
        [1],
        {"a": 1},
    ]

    def random_body():
        records = [
            {
                name: rng.choice(values)
                for name in rng.sample(fields, rng.choice([0, 5, 6, 6]))
            }
            for _ in range(rng.randrange(6))
        ]
        text = json.dumps(records, indent=rng.choice([None, 2]))
        malformed_bodies = [None, "", "null", "{}", "[1]", "[{}, null]", "[[]]"]
        malformed_bodies += [text[:-1], text + "]", "<p>"]
        return rng.choice(malformed_bodies) if rng.random() < 0.35 else text

    return [
        (
            run_id,
            page,
            attempt,
            status,
            rng.choice([5, 5, 20_000, 20_001]),
            random_body(),
        )
        for run_id in ("20250601_020000", "20250602_020000", "20250603_020000")
        for page in range(25)
        for attempt in range(1, 5)
        for status in [
            503 if run_id[7] == "3" else rng.choice([200, 200, 399, 400, None])
        ]
        if rng.random() < 0.85
    ]


def _random_timestamp(rng):
    day = rng.choice(
        [*DAYS, datetime(2025, 2, 8), datetime(2025, 6, 2), datetime(2025, 7, 2)]
    )
    return day + timedelta(hours=3, microseconds=rng.choice([0, 0, 1, -1]))


def generate_feature_log(rng, table_name, entity_ids):
    keys = sorted(
        {(_hot(rng, entity_ids, nulls=0), _random_timestamp(rng)) for _ in range(250)}
    )

    def random_feature(column):
        scale = 1 if column.dataType.simpleString() == "bigint" else 0.1
        return rng.choice([None, rng.randrange(30) * scale])

    columns = INPUT_TABLES[table_name][1:-1]
    return _with_duplicates(
        rng,
        [
            (entity_id, *map(random_feature, columns), timestamp)
            for entity_id, timestamp in keys
        ],
    )


def generate_requests(rng):
    def random_request_time():
        return rng.choice(
            [None, *[_random_timestamp(rng) + timedelta(days=rng.choice([0, 30]))] * 12]
        )

    return [
        (n, _hot(rng, [*VISITORS, 906]), _hot(rng, ITEMS), random_request_time())
        for n in range(300)
    ]


def _generate_factors(rng, entity_ids):
    def random_vector():
        return [
            rng.randrange(-4, 5) / 4 * rng.choice([1, 1, 1 / 16]) for _ in range(RANK)
        ]

    shared_vectors = [[0.0] * RANK, random_vector()]
    return [
        (entity_id, rng.choice([*shared_vectors, random_vector(), random_vector()]))
        for entity_id in entity_ids
    ]


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write each input table as a directory of two Parquet files. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        rows = tables.get(name, [])
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in (0, 1):
            path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(arrow_table(rows[part::2], schema), path)
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "click_log": generate_clicks(rng),
        "property_log": properties(rng),
        "category_tree": _build_category_tree(),
        "source_lines": source_lines(rng),
        "feed_responses": _generate_feed_responses(rng),
        "visitor_feature_log": generate_feature_log(
            rng, "visitor_feature_log", VISITORS
        ),
        "item_feature_log": generate_feature_log(rng, "item_feature_log", ITEMS),
        "lookup_requests": generate_requests(rng),
        "visitor_factors": _generate_factors(rng, [*VISITORS[:30], 5_000]),
        "item_factors": _generate_factors(rng, [*ITEMS[:60], 5_000]),
        "click_arrivals": generate_arrivals(rng),
        "factor_sigmas": [(3, 1.5), (1, 4.0), (4, 0.5), (2, 4.0)],
    }
