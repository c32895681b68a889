"""Small synthetic test tables that cover edge cases and malformed data.

Values are sampled from small pools, so ties and duplicate keys are common. Repeating a value
in a pool makes it a hot key.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from habitlens.churn.customers import INTERNET_SERVICES
from habitlens.sources import schemas

Row = dict[str, Any]

EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "crème",
    "x" * 3000,
]
PRODUCT_IDS = [-3, *range(1, 38), 2**53 + 1, 2**53 + 2]

PRODUCT_POOLS = {
    "product_name": EDGE_CASE_NAMES,
    "aisle_id": [None, 2, 2, 2, 10, 10, -1, 2**40],
    "department_id": [None, *[1] * 8, 7],
    "aisle": EDGE_CASE_NAMES,
    "department": [None, "dairy", "Dairy"],
}

LINE_POOLS = {
    "order_id": [1, 12, 3_000_000_001],
    "user_id": [*[1] * 12, *range(2, 25), 2**60],
    "order_number": [1, 1, 2, 3],
    "order_dow": [None, 0, 3, 6],
    "order_hour_of_day": [None, 2, 10, 11],
    "days_since_prior_order": [None, nan, 0.0, 7.0, 30.0],
    "product_id": [*[24] * 18, *PRODUCT_IDS[:30], *PRODUCT_IDS[-2:], 777],
    "add_to_cart_order": [None, 1, 2, 5],
    "reordered": [None, 0, 1],
}

# The first timestamp falls in the daylight saving time gap in America/Los_Angeles.
START_TIMESTAMPS = [
    datetime(2017, 3, 12, 2, 30),
    datetime(2016, 1, 31, 23, 59, 59, 999999),
    datetime(2016, 3, 1),
    datetime(2017, 3, 11, 3, 0),
    datetime(2018, 6, 15, 12),
    datetime(2019, 7, 31, 23),
    datetime(2019, 8, 2),
]
DURATIONS = [
    timedelta(seconds=-1),
    timedelta(hours=23.75),
    *map(timedelta, (-40, 1, 9, 70, 400)),
]


def write_tables(folder: Path) -> None:
    """Generate all twelve tables and write them to ``folder``."""
    draw = random.Random(5)
    for generate in (
        _store,
        _school,
        _generate_workforce_tables,
        _generate_engagement_tables,
        _generate_telecom_tables,
    ):
        for name, (schema, rows) in generate(draw).items():
            write_rows(folder, name, schema, rows)


def write_rows(folder: Path, name: str, schema: StructType, rows: list[Row]) -> None:
    """Write rows as a Parquet table, filling missing columns with null."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), folder / f"{name}.parquet"
    )


def _rows(draw: random.Random, count: int, pools: dict[str, list]) -> list[Row]:
    return [
        {name: draw.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]


def _generate_keyed_rows(
    draw: random.Random, key: str, key_values: list, pools: dict[str, list]
) -> list[Row]:
    return [
        {key: value, **row}
        for value, row in zip(key_values, _rows(draw, len(key_values), pools))
    ]


def _store(draw: random.Random) -> dict:
    products = _generate_keyed_rows(draw, "product_id", PRODUCT_IDS, PRODUCT_POOLS)
    for row in products[30:38]:
        row.update(aisle_id=2, department_id=1)
    order_lines = _rows(draw, 500, LINE_POOLS)
    base_line = {name: pool[-1] for name, pool in LINE_POOLS.items()}
    tied_lines = [
        base_line | {"product_id": product_id, "user_id": 40}
        for product_id in range(30, 35)
    ]
    cold_start_lines = [
        base_line | {"product_id": 35, "user_id": 41, "days_since_prior_order": None}
    ]
    cold_start_lines += [cold_start_lines[0] | {"order_number": 1}]

    product_update_pools = PRODUCT_POOLS | {
        "product_id": [None, 777, 778, *PRODUCT_IDS[:20]]
    }
    line_update_pools = LINE_POOLS | {"user_id": [None, 1, 1, 2, 90]}
    update_files = [
        (4, "purchases", line_update_pools),
        (1, "purchases", line_update_pools),
        (4, "products", product_update_pools),
        (2, "products", product_update_pools),
        (6, "products_full", product_update_pools),
        (5, "products_full", product_update_pools),
        (7, "suppliers", line_update_pools),
    ]
    updates = [
        {
            "file_no": file_no,
            "target_table": target,
            "received_at": datetime(2021, 7, day),
            **row,
        }
        for day, (file_no, target, pools) in enumerate(update_files, start=1)
        for row in _rows(draw, 25, pools)
    ]
    return {
        "products": (schemas.PRODUCTS, products),
        "purchases": (
            schemas.PURCHASES,
            order_lines + order_lines[:40] + tied_lines + cold_start_lines,
        ),
        "store_updates": (schemas.STORE_UPDATES, updates + updates[::4]),
    }


def _school(draw: random.Random) -> dict:
    titles = ["Twin", "Twin", 'Ателье, "А"', None, "", "No homework", "Unused"]
    courses = [
        {"id": f"c{i}", "title": title, "field": ["Design", "Business", None][i % 3]}
        for i, title in enumerate(titles)
    ]
    lesson_pools = {
        "module_title": [None, "Basics", "Basics", "More", "Most"],
        "lesson_title": [None, "a", "B", "c", "d", "é"],
        "lesson_token": ["token"],
        "is_video": [True, False],
        "is_homework": [None, False, True, True, True],
    }
    contents = [
        {"course_id": f"c{course}", "module_number": module, "lesson_number": lesson}
        | _rows(draw, 1, lesson_pools)[0]
        | ({"is_homework": False} if course == 5 else {})
        for course, module, lesson in product(range(6), (1, 2, 4, 5), (1, 2, 3))
    ]
    birthdays = [
        None,
        "",
        "soon",
        "1990-02-30",
        "0199-01-01",
        "2021-01-01",
        "1990-1-1",
        "1990",
    ]
    birthdays += [
        "1990-01-01 ",
        "1990-01-01\n",
        *(f"{year}-05-06" for year in range(1975, 2000)),
    ]
    student_ids = [f"s{i}" for i in range(60)]
    students = _generate_keyed_rows(
        draw, "id", student_ids, {"city": [None, "", "Oslo"], "birthday": birthdays}
    )
    students[1].update(city="Oslo", birthday="1800-01-01")
    enrolment_pools = {
        "student_id": [None, "unlisted", *student_ids[:14]],
        "course_id": [None, "unlisted", "c0", "c0", "c0", *(f"c{i}" for i in range(6))],
    }
    enrolment_ids = [f"e{i}" for i in range(70)]
    attempt_pools = {
        "progress_id": [*["e0"] * 30, *enrolment_ids, "unlisted"],
        "module_number": [1, 2, 4, 5, 9],
        "lesson_number": [1, 2, 3],
        "status": [None, "Done", "done", "done", "fail", "start", "wait"],
        "start_date": START_TIMESTAMPS,
    }
    attempts = _rows(draw, 1200, attempt_pools)
    for i, attempt in enumerate(attempts):
        attempt["finish_date"] = (
            attempt["start_date"] + draw.choice(DURATIONS) if i % 9 else None
        )
        attempt["start_date"] = attempt["start_date"] if i % 14 else None
    return {
        "courses": (schemas.COURSES, courses),
        "course_contents": (schemas.COURSE_CONTENTS, contents),
        "students": (schemas.STUDENTS, students),
        "progresses": (
            schemas.PROGRESSES,
            _generate_keyed_rows(draw, "id", enrolment_ids, enrolment_pools),
        ),
        "progress_phases": (schemas.PROGRESS_PHASES, attempts + attempts[:60]),
    }


def _generate_workforce_tables(draw: random.Random) -> dict:
    pools = {
        "age": [None, -1, 24, 25, 29, 30, 59, 60, 64, 65, 99],
        "days_employed": [None, 0, 900, 2**31 - 1],
        "pay_rate": [None, nan, 0.0, 18.0, 21.6, 24.0],
        "sex": [None, "Male", "male", "Female"],
        "racedesc": [None],
        "maritaldesc": ["", "Single", "Single "],
        "job_position": [
            None,
            "Line Operator I",
            "Stock Keeper",
            "stock keeper",
            "Owner",
        ],
        "manager_name": [None, "Ada", "ada", "Émile", "O'Neil", "😀", "ｚ"],
        "performance_score": [None, "", "Good", "good", "a.b `c`", "manager_name"],
        "employee_source": [None, *"abcdefg"],
        "reason_for_term": [
            None,
            "unhappy",
            "Unhappy",
            "more money",
            "more money ",
            "more money!",
        ],
    }
    return {
        "employees": (
            schemas.EMPLOYEES,
            _generate_keyed_rows(draw, "employee_id", [*range(-5, 200)], pools),
        )
    }


def _generate_engagement_tables(draw: random.Random) -> dict:
    texts = ["", "no tags #", "#Дизайн #дизайн#UX", "##a_1-b 🌱 #2020", "#é " * 60]
    texts.append(" ".join(f"#tag{i}" for i in range(12)))
    pools = {
        "id": [None, 1, 1, 2, 3, 2**62],
        "date": [None, -1, 1583020799, 1583020800, 1583045999, 1583046000, 1583089200],
        "text": [None, *texts],
        "views": [None, {}, {"count": 0}, {"count": 7}, {"count": 5_000_000_000}],
        "likes": [None, {"count": 100}, {"count": 101}],
        "comments": [None, {"count": 3}, {"count": 4}],
    }

    def build_page_body(size: int) -> str:
        rows = _rows(draw, size, pools)
        items = [
            {name: value for name, value in row.items() if value is not None}
            for row in rows
        ]
        return json.dumps({"response": {"items": items}}, ensure_ascii=size % 2 == 0)

    valid_body = build_page_body(3)
    malformed_bodies = [
        None,
        "",
        "<html>",
        '{"error": {"code": 6}}',
        '{"response": {"items": 5}}',
    ]
    malformed_bodies += [
        valid_body[:-1],
        valid_body[:-9],
        valid_body + " tail",
        valid_body + "}",
        valid_body.replace('"', "'"),
    ]
    bodies = [
        *map(build_page_body, range(12)),
        valid_body,
        valid_body,
        f"[{valid_body}]",
        *malformed_bodies,
    ]
    pages = [
        {
            "page_id": page_id,
            "fetched_at": datetime(2021, 1, 1 + page_id % 3),
            "body": body,
        }
        for page_id, body in enumerate(bodies)
    ]
    return {"post_pages": (schemas.POST_PAGES, pages)}


def _generate_telecom_tables(draw: random.Random) -> dict:
    def with_rare_nulls(*values: Any) -> list:
        return [None, *values * 20]

    edge_case_totals = [
        None,
        "",
        " ",
        "0",
        "-0.0",
        "n/a",
        "12,5",
        "NaN",
        "1f",
        "1e999",
        "0x10",
        "1_0",
    ]
    pools = {
        "gender": with_rare_nulls("Male", "Female", "male"),
        "senior_citizen": with_rare_nulls(0, 1),
        **dict.fromkeys(
            ["partner", "dependents", "phone_service"], with_rare_nulls("Yes", "No")
        ),
        "paperless_billing": ["Yes"],
        "tenure": with_rare_nulls(0, 1, 15, 16, 72),
        "multiple_lines": with_rare_nulls("Yes", "No", "No phone service"),
        "internet_service": with_rare_nulls("DSL", "No", ""),
        **dict.fromkeys(
            INTERNET_SERVICES, with_rare_nulls("Yes", "No", "No internet service")
        ),
        "contract": with_rare_nulls("One year", "one year"),
        "payment_method": with_rare_nulls("Cash", 'It\'s "free"'),
        "monthly_charges": [nan, inf, *with_rare_nulls(20.1, 70.0, 69.99)],
        "total_charges": [*edge_case_totals, *[" 39.5 ", "\t7.\n", "+.5e2", "100"] * 4],
        "churn": [None, "yes", *["Yes", "No", "No"] * 4],
        "saved_index": [0, 1, 2, 3],
    }
    customers = _generate_keyed_rows(
        draw, "customer_id", [f"K-{i}" for i in range(200)], pools
    )
    base_customer = {name: pool[-1] for name, pool in pools.items()}
    customers += [
        base_customer
        | {"customer_id": f"copy-{i}", "churn": draw.choice(["Yes", "No"])}
        for i in range(60)
    ]
    answer_pools = {
        "user_id": [1, 2, 3],
        "q1": [None, 0, 1, 5, 8, 9, 10, 11],
        "q2": [
            None,
            "",
            "why",
            "3",
            "4,3",
            " 3 , 3,",
            "1, 19",
            "07,+2,8",
            "2;5",
            "\t6,7",
        ],
        "traffic_mb": [None, nan, inf, -inf, -90.0, *range(20), 1e6],
        "downlink_kbps": [0.1],
        "uplink_kbps": [None],
        "retransmit_pct": [*[0.0] * 8, -0.0, 2.5],
        "video_delay_ms": [1e5 + i / 7 for i in range(50)],
    }
    answers = _rows(draw, 300, answer_pools) + [
        {"user_id": 4, "q1": 9, "web_delay_ms": 5.0}
    ]
    return {
        "subscribers": (schemas.SUBSCRIBERS, customers),
        "survey_answers": (schemas.SURVEY_ANSWERS, answers),
    }


_PAGE_JSON = '{"response": {"items": [{"id": 1, "text": "#a"}, {"id": 2}]}}'

# Edge-case and malformed page bodies, mapped to the post IDs expected from parsing them.
POST_IDS_BY_BODY = {
    _PAGE_JSON.replace('"id": 2', '"id": 2, "post_type": "a", "post_type": "a"'): [
        1,
        2,
    ],
    '{"seal": 1, "x": 1, "x": 2, "response": {"items": [{"id": 3}]}}\n': [3],
    _PAGE_JSON + "}] junk": [],
    _PAGE_JSON + ',"x":1': [],
    _PAGE_JSON + '},{"a":1': [],
    _PAGE_JSON + ',{"seal":""}]} junk': [],
    _PAGE_JSON + "," + _PAGE_JSON: [],
    _PAGE_JSON + " " + _PAGE_JSON: [],
    _PAGE_JSON.replace("2}", "2,}"): [],
    _PAGE_JSON.replace("2}", "NaN}"): [],
    _PAGE_JSON.replace("2}", "02}"): [],
    _PAGE_JSON.replace('"#a"', "'#a'"): [],
    _PAGE_JSON.replace("]}}", ']}, "ignored": tru}'): [],
    _PAGE_JSON.replace("]}}", ']}, "ignored": "\\q"}'): [],
}
