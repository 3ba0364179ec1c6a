"""Text normalisation and the pipe-delimited lists used in exports and reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    trim,
)

LEGAL_FORMS = ("pvt", "private", "ltd", "limited", "inc", "llp")


def sql_string(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def posting_text() -> Column:
    """Concatenate a posting's title and description (if present), separated by a space."""
    return concat_ws(" ", "title", nullif("description", lit("")))


def join_with_pipes(names: Column | str) -> Column:
    """Join an array of names as `a|b|c`, returning null if it is empty."""
    return nullif(array_join(names, "|"), lit(""))


def words(text: Column | str) -> Column:
    """Tokenize `text` into lowercase words (maximal runs of Unicode letters), preserving order."""
    return array_remove(split(lower(regexp_replace(text, r"\P{L}+", " ")), " "), "")


def company_key(company: Column | str) -> Column:
    """Lowercase a company name and strip punctuation, extra whitespace and legal suffixes."""
    cleaned_name = trim(regexp_replace(lower(company), r"[^\p{L}\p{Nd}]+", " "))
    legal_form_pattern = f"(?:{'|'.join(LEGAL_FORMS)})(?: |$)"
    return regexp_extract(cleaned_name, f"^(?:.* )?(?!{legal_form_pattern})[^ ]+", 0)
