"""Compile the skill dictionary to Spark regular expressions."""

import operator
import re
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    upper,
    when,
)

from jobtide.functions.text import sql_string

SkillDictionary = Mapping[str, str]
"""Ordered mapping of skill names to regex patterns."""

# Match case-insensitively, with Unicode-aware word boundaries and whitespace.
_REGEX_FLAGS = "(?iU)"

_ESCAPE_OR_CLASS = re.compile(r"\\[bBsSdDwW\W]|\[(?:\\[sSdDwW\W]|[^\\\[\]])+\]")
_ADVANCED_SYNTAX = re.compile(r"[\\\[\]{]|\(\?[^:=!]")
_INNERMOST_GROUP = re.compile(
    r"\((?:\?:|(?P<lookahead>\?[=!]))?(?P<body>[^()]*)\)(?P<optional>[?*])?"
)


class DictionaryError(ValueError):
    """Raised when a skill dictionary is invalid."""


def validate_patterns(spark: SparkSession, dictionary: SkillDictionary) -> None:
    """Compile each pattern in the JVM without reading data. Raise `DictionaryError` naming an invalid skill."""
    compile_pattern = getattr(spark._jvm, "java.util.regex.Pattern").compile
    for skill, pattern in dictionary.items():
        try:
            compile_pattern(_REGEX_FLAGS + pattern)
        except IllegalArgumentException as error:
            raise DictionaryError(
                f"Invalid pattern for the skill {skill}: {error}"
            ) from None


def fold_case(text: Column) -> Column:
    """Uppercase `text`, mapping characters that case-insensitively match an ASCII letter to that letter."""
    folded_text = replace(upper(text), lit("\N{KELVIN SIGN}"), lit("K"))
    return replace(
        folded_text, lit("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"), lit("I")
    )


def extract_keywords(pattern: str) -> list[str]:
    """Return uppercase keywords, one of which occurs in every match of `pattern`; empty if not guaranteed."""
    simplified = _ESCAPE_OR_CLASS.sub(" ", pattern).replace("/", " ")
    if _ADVANCED_SYNTAX.search(simplified):
        return []
    while group := _INNERMOST_GROUP.search(simplified):
        keywords = (
            ""
            if group["lookahead"] or group["optional"]
            else _longest_required_keywords(group["body"])
        )
        simplified = (
            f"{simplified[: group.start()]} {keywords} {simplified[group.end() :]}"
        )
    return sorted(set(_longest_required_keywords(simplified).upper().split("/")) - {""})


def _longest_required_keywords(alternatives: str) -> str:
    """Return each alternative's longest required keyword as `a/b`; empty if any alternative has none."""
    keywords = []
    for alternative in alternatives.split("|"):
        required_literals = re.findall(
            "[A-Za-z0-9/]+", re.sub(".[?*]", " ", alternative)
        )
        keywords.append(
            max(
                required_literals,
                key=lambda literal: min(map(len, literal.split("/"))),
                default="",
            )
        )
    return "/".join(keywords) if all(keywords) else ""


def _keyword_prefilter(folded_text: Column, pattern: str) -> Column:
    """Build a substring prefilter that rejects most texts at a tenth of the cost of the regex."""
    conditions = [
        folded_text.contains(keyword) for keyword in extract_keywords(pattern)
    ]
    return reduce(operator.or_, conditions) if conditions else lit(True)


def matched_skills(
    text_col: str, folded_col: str, dictionary: SkillDictionary
) -> Column:
    """Return the skills found in `text_col`, in dictionary order. `folded_col` holds its `fold_case` result.

    Every ingest builds this expression, so it uses one SQL string to avoid several JVM calls per skill.
    """
    match_exprs = []
    for skill, pattern in dictionary.items():
        prefilter = (
            " or ".join(
                f"contains({folded_col}, '{keyword}')"
                for keyword in extract_keywords(pattern)
            )
            or "true"
        )
        match_exprs.append(
            f"if(({prefilter}) and {text_col} rlike {sql_string(_REGEX_FLAGS + pattern)}, {sql_string(skill)}, null)"
        )
    return expr(
        f"array_compact(cast(array({', '.join(match_exprs)}) as array<string>))"
    )


def matched_forms(
    text: Column, folded_text: Column, dictionary: SkillDictionary
) -> Column:
    """Return a struct for each `skill` found in `text`, with all matching substrings in `forms`."""
    match_exprs = [
        when(
            _keyword_prefilter(folded_text, pattern),
            struct(
                lit(skill), regexp_extract_all(text, lit(_REGEX_FLAGS + pattern), 0)
            ),
        )
        for skill, pattern in dictionary.items()
    ]
    return F.filter(
        _compact_array(match_exprs, "struct<skill:string,forms:array<string>>"),
        lambda x: size(x["forms"]) > 0,
    )


def mask_skills(
    text: Column, folded_text: Column, dictionary: SkillDictionary, replacement: str
) -> Column:
    """Replace every skill match in `text` with `replacement`."""
    patterns = [
        when(_keyword_prefilter(folded_text, pattern), _REGEX_FLAGS + pattern)
        for pattern in dictionary.values()
    ]
    return aggregate(
        _compact_array(patterns, "string"),
        text,
        lambda acc, x: regexp_replace(acc, x, lit(replacement)),
    )


def _compact_array(values: list[Column], element_type: str) -> Column:
    return array_compact(array(*values).cast(f"array<{element_type}>"))


def any_skill_pattern(dictionary: SkillDictionary) -> str:
    """Build a single regex that matches any skill in the dictionary."""
    return _REGEX_FLAGS + (
        "|".join(f"(?:{pattern})" for pattern in dictionary.values()) or "(?!)"
    )
