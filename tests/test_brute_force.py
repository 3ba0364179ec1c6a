"""Check queries that cannot be expressed in SQL against brute-force Python reference implementations."""

import csv
import io
import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from jobtide.queries import estimates, ingest, market, results, store
from jobtide.reports import coverage
from tests.support import (
    BUSINESS,
    DATA,
    find_connected_components,
    collect_dicts,
    record,
    result,
    select,
    collect_sorted_tuples,
    write_tables,
)


def compute_greedy_set_cover(data_dir):
    ids_by_search = defaultdict(set)
    for row in select("SELECT * FROM valid_results", data_dir):
        ids_by_search[row["title_bucket"], row["city_query"]].add(row["posting_id"])
    all_ids, covered, selected = set().union(*ids_by_search.values()), set(), []
    while len(selected) < 10 and covered != all_ids:
        best_search = min(
            ids_by_search,
            key=lambda search: (-len(ids_by_search[search] - covered), search),
        )
        marginal_gain = len(ids_by_search[best_search] - covered)
        covered |= ids_by_search[best_search]
        selected.append(
            (
                len(selected) + 1,
                *best_search,
                marginal_gain,
                len(covered),
                len(covered) / len(all_ids),
            )
        )
    return selected


def compute_city_components(data_dir):
    posting_cities = select(
        "SELECT list(DISTINCT city_query) AS cities FROM valid_results GROUP BY posting_id",
        data_dir,
    )
    local_city_lists = [
        sorted(row["cities"]) for row in posting_cities if len(row["cities"]) <= 3
    ]
    pair_counts = Counter(
        pair for cities in local_city_lists for pair in combinations(cities, 2)
    )
    memberships = [
        (pair, city)
        for pair, count in pair_counts.items()
        if count >= 2
        for city in pair
    ]
    memberships += [
        (row["city_query"],) * 2
        for row in select("SELECT DISTINCT city_query FROM raw_results", data_dir)
    ]
    return sorted(
        (city, min(area), len(area))
        for area in find_connected_components(memberships)
        for city in area
    )


def write_sightings(data_dir, sightings):
    rows = [
        result(result_id, record(f"p{key}"), city=str(city), title=title)
        for result_id, (key, city, title) in enumerate(sightings)
    ]
    return write_tables(data_dir, raw_results=rows)


def test_search_plan_cover(spark, data_dir):
    assert collect_sorted_tuples(
        results.search_plan_cover(spark, data_dir)
    ) == compute_greedy_set_cover(data_dir)


def test_search_plan_cover_when_top_searches_return_same_postings(
    spark, tmp_path, many_tasks, monkeypatch
):
    monkeypatch.setattr(coverage, "SHORTLIST", 4)
    rng = Random(4)
    overlapping_sightings = [
        (key, city, DATA) for key in range(20) for city in range(6)
    ]
    random_sightings = [
        (rng.randrange(60), rng.randrange(12), BUSINESS) for _ in range(90)
    ]
    input_dir = write_sightings(tmp_path, overlapping_sightings + random_sightings)
    assert collect_sorted_tuples(
        results.search_plan_cover(spark, input_dir)
    ) == compute_greedy_set_cover(input_dir)


def test_market_areas(spark, data_dir):
    assert collect_sorted_tuples(
        results.market_areas(spark, data_dir)
    ) == compute_city_components(data_dir)


def test_market_areas_are_transitive_and_ignore_nationwide_postings(
    spark, tmp_path, many_tasks
):
    posting_cities = (
        [(city, city + 1) for city in range(30)] * 2
        + [(40, 41, 42)] * 2
        + [(30, 40), *[(0, 40, 50, 51)] * 2]
    )
    input_dir = write_sightings(
        tmp_path,
        [
            (key, city, DATA)
            for key, cities in enumerate(posting_cities)
            for city in cities
        ],
    )
    areas = collect_sorted_tuples(results.market_areas(spark, input_dir))
    assert areas == compute_city_components(input_dir)
    assert {row[1:] for row in areas} == {("0", 31), ("40", 3), ("50", 1), ("51", 1)}


def test_vacancy_clusters(spark, data_dir, many_tasks):
    memberships = []
    for row in select("SELECT * FROM unique_postings", data_dir):
        node, base_url = (row["pulled_at"], row["posting_id"]), (
            row["redirect_url"] or ""
        ).split("?")[0]
        content_key = tuple(
            row[name] for name in ("company", "title", "description", "city_query")
        )
        memberships += [
            (key, node)
            for key in (node, base_url, all(content_key) and content_key)
            if key
        ]
    expected = sorted(
        (posting_id, min(cluster)[1], len(cluster))
        for cluster in find_connected_components(memberships)
        for _, posting_id in cluster
    )
    assert collect_sorted_tuples(market.vacancy_clusters(spark, data_dir)) == expected


def test_skill_bundles(spark, data_dir):
    baskets = [row["skill_list"] for row in select("SELECT * FROM tag_lists", data_dir)]
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in combinations(basket, size)
    )
    expected = [
        ("|".join(itemset), len(itemset), count, count / len(baskets))
        for itemset, count in counts.items()
        if count >= max(2, len(baskets) / 200)
    ]
    assert collect_sorted_tuples(market.skill_bundles(spark, data_dir)) == sorted(
        expected
    )


def test_skill_match_forms(spark, data_dir):
    ids_by_match = defaultdict(list)
    entries = select("SELECT * FROM skill_dictionary", data_dir)
    for row in select("SELECT * FROM unique_postings", data_dir):
        text = (
            f"{row['title']} {row['description']}"
            if row["description"]
            else row["title"]
        )
        for entry in entries:
            for match in re.finditer(entry["pattern"], text, re.IGNORECASE):
                ids_by_match[entry["skill"], match[0]].append(row["posting_id"])
    expected = sorted(
        (*key, len(ids), len(set(ids)), min(ids)) for key, ids in ids_by_match.items()
    )
    assert collect_sorted_tuples(market.skill_match_forms(spark, data_dir)) == expected


def test_skill_salary_effects(spark, data_dir):
    postings_with_pay = select(
        "SELECT * FROM unique_postings LEFT JOIN tag_lists USING (posting_id) WHERE pay > 0",
        data_dir,
    )
    counts = Counter(
        skill for row in postings_with_pay for skill in row["skill_list"] or []
    )
    design_matrix = [
        [
            1,
            row["title_bucket"] == BUSINESS,
            *(skill in (row["skill_list"] or []) for skill in counts),
        ]
        for row in postings_with_pay
    ]
    ridge_rows = np.eye(len(counts) + 2)[1:]
    targets = [math.log(row["pay"]) for row in postings_with_pay] + [0] * len(
        ridge_rows
    )
    factors = np.exp(
        np.linalg.lstsq(np.array([*design_matrix, *ridge_rows], float), targets)[0][2:]
    )
    expected = [
        (skill, counts[skill], pytest.approx(factor, rel=1e-9))
        for skill, factor in zip(counts, factors)
    ]
    assert collect_sorted_tuples(
        estimates.skill_salary_effects(spark, data_dir)
    ) == sorted(expected)


def test_restore_from_export(spark, data_dir):
    def parse_float(text):
        return float(text) if re.fullmatch(r"-?[\d.]+(e\+?\d+)?", text) else None

    latest_by_id = {}
    for file in select("SELECT * FROM export_files ORDER BY file_name", data_dir):
        for row in csv.DictReader(io.StringIO(file["file_text"], newline="")):
            latest_by_id[row["posting_id"]] = {
                name: value or None for name, value in row.items()
            } | {
                "salary_min": parse_float(row["salary_min"]),
                "salary_max": parse_float(row["salary_max"]),
                "pulled_at": datetime.fromisoformat(row["pulled_at"]),
                "skills": "|".join(sorted(set(row["skills"].split("|")) - {""}))
                or None,
            }
    restored = collect_dicts(
        store.restore_from_export(spark, data_dir).orderBy("posting_id")
    )
    assert restored == [latest_by_id[key] for key in sorted(latest_by_id)]


def test_late_pages(spark, data_dir):
    pages = select("SELECT * FROM landed_pages", data_dir)
    logged_runs = {
        row["run_timestamp"] for row in select("SELECT * FROM run_log", data_dir)
    }
    grid = {
        (row["title_bucket"], row["city_query"])
        for row in select("SELECT * FROM grid", data_dir)
    }
    stored_ids = {
        row["posting_id"] for row in select("SELECT posting_id FROM postings", data_dir)
    }

    def get_page_key(page):
        return page["pulled_at"], page["title_bucket"], page["city_query"], page["page"]

    def extract_posting_ids(page):
        records = [
            item for item in map(json.loads, page["results"]) if isinstance(item, dict)
        ]
        return {
            str(item["id"]) for item in records if item.get("id") and item.get("title")
        }

    late_pages = []
    for is_on_time in (True, False):
        batch = [
            page
            for page in pages
            if (page["landed_at"] - page["pulled_at"] <= timedelta(hours=1))
            == is_on_time
        ]
        late_pages += [page for page in batch if page["pulled_at"] in logged_runs]
        valid_pages = {
            get_page_key(page): page
            for page in batch
            if page["content"] and page["pulled_at"] not in logged_runs
        }
        for (run, title, city, page_number), first_page in valid_pages.items():
            required_pages = [first_page, valid_pages.get((run, title, city, 2))][
                : 1 + (first_page["reported_count"] > 50)
            ]
            if page_number == 1 and (title, city) in grid and all(required_pages):
                stored_ids.update(*map(extract_posting_ids, required_pages))
        logged_runs |= {page["pulled_at"] for page in batch}

    expected = [
        (
            *get_page_key(page),
            page["landed_at"],
            bool(page["content"]),
            len(page["results"]),
            len(extract_posting_ids(page) - stored_ids),
        )
        for page in late_pages
    ]
    assert collect_sorted_tuples(ingest.late_pages(spark, data_dir)) == sorted(expected)


def test_export_changes(spark, data_dir):
    exports = defaultdict(dict)
    for file in select("SELECT * FROM export_files ORDER BY file_name", data_dir):
        rows = csv.DictReader(io.StringIO(file["file_text"], newline=""))
        rows_by_id = {
            row["posting_id"]: row | {"skills": set(row["skills"].split("|")) - {""}}
            for row in rows
        }
        exports[file["file_name"].partition("/")[0]] |= rows_by_id

    expected = []
    for (_, before), (name, after) in pairwise(sorted(exports.items())):
        for key in sorted(
            key for key in before | after if before.get(key) != after.get(key)
        ):
            old, new = before.get(key, {}), after.get(key, {})
            changed_fields = (
                ",".join(field for field in old if new and old[field] != new[field])
                or None
            )
            old_skills, new_skills = old.get("skills", set()), new.get("skills", set())
            skill_diffs = [
                "|".join(sorted(diff)) or None
                for diff in (new_skills - old_skills, old_skills - new_skills)
            ]
            expected.append(
                (
                    name,
                    key,
                    "changed" if old and new else "added" if new else "removed",
                    changed_fields,
                    *skill_diffs,
                )
            )
    assert collect_sorted_tuples(store.export_changes(spark, data_dir)) == expected
