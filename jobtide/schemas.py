"""Explicit schemas for the input and stored tables. Schema inference is never used."""

import re
from collections.abc import Sequence

from jobtide.config import TITLES

SEARCH_TITLES = "title_bucket string, title_ord bigint"
SEARCH_CITIES = "city_query string, city_ord bigint"
SKILL_DICTIONARY = "skill string, pattern string, skill_ord bigint"
SEARCH_PAGES = (
    "pulled_at timestamp, title_bucket string, city_query string, page int, status int, "
    "body string, landed_at timestamp"
)
RAW_RESULTS = (
    "result_id bigint, pulled_at timestamp, title_bucket string, city_query string, "
    "payload string, landed_at timestamp"
)
POSTINGS = (
    "posting_id string, title string, company string, location string, salary_min double, "
    "salary_max double, currency string, category string, contract_type string, "
    "created_date string, pulled_at timestamp, description string, redirect_url string, "
    "title_bucket string, city_query string"
)
POSTING_SKILLS = "posting_id string, skill string"
RUN_LOG = (
    "run_timestamp timestamp, combinations_queried bigint, postings_fetched bigint, "
    "new_inserts bigint, skipped_duplicates bigint, malformed_skipped bigint, "
    "actual_api_calls bigint, pagination_warnings bigint"
)
SEARCH_LOG = (
    "pulled_at timestamp, title_bucket string, city_query string, failed boolean, reported_total bigint, "
    "cap_hit boolean, calls int, fetched bigint, new_inserts bigint, duplicates bigint, malformed bigint"
)
SEEN_PAGES = "pulled_at timestamp, title_bucket string, city_query string, page int, response_hash bigint"
QUARANTINE = (
    "pulled_at timestamp, title_bucket string, city_query string, file_name string, "
    "position int, reason string, payload string"
)
POSTING_REMOVALS = (
    "request_id bigint, posting_id string, requested_at timestamp, reason string"
)
TEXT_FILES = "file_name string, file_text string"
POSTINGS_EXPORT = (
    "posting_id string, title string, company string, location string, salary_min double, "
    "salary_max double, currency string, category string, contract_type string, "
    "created_date string, pulled_at string, title_bucket string, city_query string, "
    "redirect_url string, skills string"
)
VALIDATION_HISTORY = (
    "validated_at timestamp, check_name string, status string, observed bigint, sample string, "
    "more bigint, passed boolean"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string, in order."""
    return [field.split()[0].strip("`") for field in schema.split(",")]


def role_column(title: str) -> str:
    """Return the name of the posting count column for a search title, e.g. `data_analyst_count`."""
    return re.sub(r"\W", "_", title) + "_count"


def skill_counts(roles: Sequence[str]) -> str:
    """Build the skill counts schema, with a count column for each search title in `roles`."""
    return "skill string, posting_count bigint" + "".join(
        f", `{role_column(role)}` bigint" for role in roles
    )


POSTING_COLUMNS = column_names(POSTINGS)
SKILL_COUNTS = skill_counts(TITLES)
