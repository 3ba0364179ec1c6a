"""A small set of input tables covering many edge cases.

All data here is synthetic test data, including the deliberately corrupted JSON and HTML.
"""

import csv
import io
import json
from datetime import timedelta
from random import Random

from jobtide import schemas
from tests.support import BUSINESS, DATA, day, page, posting, result

TITLES = [DATA, BUSINESS, "o'analyst"]
CITIES = ["Pune", "Delhi", "delhi", "(all)", "", "Île d'Or", "a/b=c%20"]
# Run times as day offsets from a Monday. They cover two runs in one second, gaps of exactly 10, 28, 30
# and 90 days, a Sunday night, a daylight saving time transition and weeks without a run.
RUNS = [0, 1e-6, 6.9, 10, 30, 40, 62, 90, 91]
DICTIONARY = {
    "SQL": r"\b(?:sql)\b",
    "dbt": r"\b(?:dbt|data\s*build\s*tool)\b",
    "Power BI": r"\b(?:power\s*bi)\b",
    "R": r"\b(?:r(?=\s*,|\s+and\b))\b",
    'C++, "modern"': r"c\+\+",
    "Modelling": r"\bmodell?(?:ing|er)s*\b",
}

_COMPANY_NAMES = [
    None,
    "",
    "Acme",
    "ACME Pvt. Ltd.",
    "acme inc",
    "Ltd",
    "Zoë & Co",
    "Limited Editions",
    "\U0001f4c8",
    "Ａ",
]
_TITLES = [
    "Analyst",
    "ANALYST",
    " ",
    "0",
    "false",
    "[]",
    "Analyst Power",
    'A "quoted", title\\',
    "#SQL",
]
_TEXTS = [
    None,
    "",
    "BI reports and sql",
    "MySQL, éSQL and R&D",
    "R, dbt and C++ modelers…",
    "Power BI\r\nwith\rdata build tool\n",
    "नई टीम \U0001f4c8 daily metrics daily",
]
_SALARIES = [None, 0.0, -5.0, 100.0, 100.0, 250.5, 900.0, 12000000.0]
_DATES = [
    None,
    "",
    "2025-01-01",
    "2025-01-01T10:00:00Z",
    "2025-02-30T10:00:00Z",
    "2025-01-03T10:00:00+05:30",
    "2025-01-01T10:00:00.5Z",
    "2025-01-01T10:00:00Z\n",
    "2031-01-01T00:00:00-08:00",
]
_BLANKS = [None, "", 0, 0.0, False, [], {}]
_NON_OBJECTS = [
    None,
    7,
    1.5,
    True,
    "withdrawn",
    '{"id": "7", "title": "in a string"}',
    [],
    [{"id": 1, "title": "x"}],
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "<html>busy</html>",
    '{"id": "1", "title": "cut',
    '{"id": "1", "title": "A"} x',
    "{'id': 1}",
    "[]",
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    tables = {
        "search_pages": _make_pages(rng),
        "raw_results": _make_results(rng),
        "postings": _make_postings(rng),
        "posting_skills": [
            {
                "posting_id": str(rng.randrange(130)),
                "skill": rng.choice([*DICTIONARY, "Retired", "sql"]),
            }
            for _ in range(250)
        ],
        "run_log": [
            {name: rng.randrange(20) for name in schemas.column_names(schemas.RUN_LOG)}
            | {"run_timestamp": day(run)}
            for run in [*RUNS[1:], 50, 100]
        ],
        "posting_removals": [
            {
                "request_id": request_id,
                "posting_id": rng.choice([None, "7", str(rng.randrange(200))]),
                "requested_at": day(rng.choice(RUNS)),
            }
            for request_id in range(30)
        ],
    }
    with_duplicates = {
        name: rows + rng.choices(rows, k=len(rows) // 5)
        for name, rows in tables.items()
    }
    return with_duplicates | {
        "search_titles": [
            {"title_bucket": name, "title_ord": -7 * index}
            for index, name in enumerate(TITLES)
        ],
        "search_cities": [
            {"city_query": name, "city_ord": 10**index - 50}
            for index, name in enumerate(CITIES)
        ],
        "skill_dictionary": [
            {"skill": skill, "pattern": pattern, "skill_ord": -index}
            for index, (skill, pattern) in enumerate(DICTIONARY.items())
        ],
        "run_archives": _make_archives(rng),
        "export_files": _make_exports(rng),
    }


def _record(rng: Random) -> dict:
    record_id = rng.choice([7, rng.randrange(200), rng.randrange(150, 170)])
    salaries = [
        *_SALARIES,
        100,
        "100",
        " 1e2 ",
        "n/a",
        "NaN",
        "Infinity",
        "7d",
        "1e999",
        "",
    ]
    fields = {
        "id": (
            rng.choice(_BLANKS)
            if rng.random() < 0.1
            else rng.choice([record_id, str(record_id), f"0{record_id}"])
        ),
        "title": rng.choice(_BLANKS if rng.random() < 0.1 else _TITLES),
        "company": rng.choice(
            [{"display_name": rng.choice(_COMPANY_NAMES)}] * 4
            + ["Acme", "", [], {}, None]
        ),
        "location": rng.choice(
            [{"display_name": " Old Town ", "area": ["a"]}, [{"display_name": "x"}]]
        ),
        "category": rng.choice([{"label": "IT"}, {"Label": "IT"}, 3]),
        "salary_min": rng.choice(salaries),
        "salary_max": rng.choice(salaries),
        "created": rng.choice(_DATES),
        "description": rng.choice(_TEXTS),
        "ID": rng.choice(_NON_OBJECTS),
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.95}


def _make_pages(rng: Random) -> list[dict]:
    rows = []
    for run, delay in [(100, 0), (107, 9), (107 + 1e-6, 0), (114, 0)]:
        for title, city in [
            (title, city) for title in TITLES for city in [*CITIES, "Unlisted"]
        ]:
            for page_number in rng.sample([1, 2, 3], rng.choice([3, 3, 2])):
                results = [
                    rng.choice(_NON_OBJECTS) if rng.random() < 0.1 else _record(rng)
                    for _ in range(rng.randrange(6))
                ]
                row = page(
                    results,
                    run,
                    city,
                    title,
                    rng.choice([-1, 0, 50, 51, 100, 101, 2**40]),
                    page=page_number,
                )
                row["landed_at"] += timedelta(days=delay, minutes=rng.randrange(60))
                if rng.random() < 0.2:
                    row["status"] = rng.choice([None, 399, 400, 500])
                elif rng.random() < 0.2:
                    row["body"] = rng.choice(
                        [*_MALFORMED_PAYLOADS, "{}", '{"count": null, "results": null}']
                    )
                rows.append(row)
    return [*rows, page([], 121, "Unlisted")]


def _make_results(rng: Random) -> list[dict]:
    rows = []
    for result_id in range(600):
        run, draw = rng.choice(RUNS), rng.random()
        value = rng.choice([{}, *_NON_OBJECTS]) if draw < 0.1 else _record(rng)
        payload = rng.choice(_MALFORMED_PAYLOADS) if draw < 0.05 else json.dumps(value)
        landed_at = day(run + rng.choice([0, 0, 1, 60]))
        rows.append(
            result(
                result_id,
                payload,
                run,
                rng.choice(CITIES),
                rng.choice(TITLES),
                landed_at=landed_at,
            )
        )
    return [*rows, result(1000, None, 20, "Nowhere")]


def _make_postings(rng: Random) -> list[dict]:
    return [
        posting(
            posting_id,
            rng.choice(RUNS),
            title=rng.choice(_TITLES),
            company=rng.choice(_COMPANY_NAMES),
            location=rng.choice(_TEXTS),
            salary_min=rng.choice(_SALARIES),
            salary_max=rng.choice(_SALARIES[3:]),
            created_date=rng.choice(_DATES),
            description=rng.choice(_TEXTS),
            redirect_url=rng.choice(
                [
                    None,
                    "",
                    "?a",
                    *[f"https://jobs.example/{rng.randrange(40)}?s={posting_id}"] * 3,
                ]
            ),
            title_bucket=rng.choice(TITLES),
            city_query=rng.choice(["Delhi"] * 6 + CITIES),
        )
        for posting_id in range(120)
    ]


def _make_archives(rng: Random) -> list[dict]:
    rows = []
    for index in range(20):
        search_fields = {
            "_title_bucket": rng.choice(TITLES),
            "_city_query": rng.choice(CITIES),
        }
        started = day(rng.choice(RUNS))
        timestamp = rng.choice(
            [
                started.isoformat(),
                f"{started + timedelta(hours=5.5):%Y-%m-%dT%H:%M:%S.%f}+05:30",
            ]
        )
        results = [_record(rng) | search_fields for _ in range(rng.randrange(12))]
        text = json.dumps(
            {"run_timestamp": timestamp, "combinations": [], "results": results},
            indent=2,
        )
        rows.append(
            {
                "file_name": f"w{index}/run.json",
                "file_text": text[:-9] if index % 7 == 0 else text,
            }
        )
    return rows


def _make_exports(rng: Random) -> list[dict]:
    rows = []
    for index in range(12):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, schemas.column_names(schemas.POSTINGS_EXPORT), extrasaction="ignore"
        )
        writer.writeheader()
        for row in rng.sample(_make_postings(rng), 3 * index):
            overrides = {
                "pulled_at": row["pulled_at"].isoformat(),
                "salary_max": rng.choice([row["salary_max"], "n/a", "NaN"]),
                "skills": rng.choice(["", "SQL", "dbt|SQL||dbt", " R |R"]),
            }
            writer.writerow(row | overrides)
        rows.append(
            {
                "file_name": f"2025{index}/postings_flat.csv",
                "file_text": buffer.getvalue(),
            }
        )
    return rows
