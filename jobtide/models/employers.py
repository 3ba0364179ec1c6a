"""Entity resolution for employers with misspelt, truncated or extended company names.

Blocking avoids an all-pairs comparison. Each name generates about one blocking key per letter and
is compared only with the most frequent name in each block.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    overlay,
    regexp_extract_all,
    replace,
    sequence,
    startswith,
    struct,
    transform,
    when,
    xxhash64,
)

from jobtide.functions.text import company_key
from jobtide.operators.components import connected_components
from jobtide.operators.skew import join_skewed
from jobtide.reports.companies import company_counts, largest_company
from jobtide.workspace import materialize

# Shorter names produce too many false positives in typo and prefix matching.
MIN_LETTERS = 6
# A name with more postings than this counts as a typo only if its match has at least twice as many.
RARE_POSTINGS = 2
# A prefix matches a longer name that has at least this share of all postings with that prefix.
DOMINANT_SHARE = 2 / 3

_NUMBER_OR_INITIALS = r"(?U)\d+|\b\p{L}{1,3}\b"


def find_misspellings(names: DataFrame) -> DataFrame:
    """Return (`name`, `other`) pairs that differ in spacing or by a single typo.

    Two names are one typo apart if deleting at most one letter from each makes them equal. Numbers
    and initials must match exactly, since "ABC Systems" is not a typo of "ABD Systems".
    """
    letters = col("letters")
    # Deleting past the last letter is a no-op, so the variants include the unmodified name.
    deletion_keys = transform(
        sequence(lit(1), length(letters) + 1),
        lambda pos: xxhash64(overlay(letters, lit(""), pos, 1), "exact_parts"),
    )
    keys = array_append(
        when(length(letters) >= MIN_LETTERS, deletion_keys).otherwise(array()),
        xxhash64(letters),
    )
    keyed_names = (
        names.withColumn("letters", replace("name", lit(" ")))
        .withColumn(
            "exact_parts", regexp_extract_all("name", lit(_NUMBER_OR_INITIALS), 0)
        )
        .select("name", "postings", letters, explode(array_distinct(keys)).alias("key"))
    )
    top_names = (
        keyed_names.groupBy("key")
        .agg(
            F.max(struct("postings", "name")).alias("leader"), count("*").alias("names")
        )
        .filter("names > 1")
    )
    distance = expr("levenshtein(letters, replace(leader.name, ' '), 2)")
    is_rare = expr(f"postings <= {RARE_POSTINGS} or 2 * postings <= leader.postings")
    return (
        join_skewed(keyed_names, top_names, ["key"], ["name"])
        .filter(
            expr("name != leader.name") & ((distance == 0) | ((distance > 0) & is_rare))
        )
        .selectExpr("name", "leader.name as other")
    )


def find_prefix_matches(names: DataFrame) -> DataFrame:
    """Return (`name`, `other`) pairs where `other` is a prefix of `name` and both refer to one employer.

    A pair matches if the longer name dominates the postings with that prefix, or if it only appends words
    to a multi-word name that is at least as frequent. When several established names share a prefix,
    such as "Union Bank of Tessa" and "Union Bank of Marrow", the extra words distinguish employers. The
    prefix then matches only a dominant name that is at least twice as frequent as the prefix itself.
    """
    min_prefix_len = f"greatest(length(substring_index(name, ' ', 1)), {MIN_LETTERS})"
    prefixes = (
        names.filter(f"length(name) > {min_prefix_len}")
        .selectExpr(
            "*", f"explode(sequence({min_prefix_len}, length(name) - 1)) as size"
        )
        .selectExpr("name", "postings", "xxhash64(left(name, size)) as key")
    )
    short_names = names.selectExpr(
        "xxhash64(name) as key", "name as other", "postings as other_postings"
    )
    established_count = count_if(col("postings") > RARE_POSTINGS).alias("established")
    prefix_counts = prefixes.groupBy("key").agg(
        F.sum("postings").alias("family_postings"), established_count
    )
    prefix_groups = prefix_counts.join(short_names, "key")
    is_unambiguous = col("established") <= 1
    is_eligible = is_unambiguous | expr("postings >= 2 * other_postings")
    is_dominant = is_eligible & (
        col("postings") >= DOMINANT_SHARE * col("family_postings")
    )
    is_extension = expr(
        "contains(other, ' ') and startswith(name, other || ' ') and postings <= other_postings"
    )
    is_unambiguous_extension = is_unambiguous & is_extension
    return (
        join_skewed(prefixes, prefix_groups, ["key"], ["name"])
        .filter(startswith("name", "other") & (is_dominant | is_unambiguous_extension))
        .select("name", "other")
    )


def match_employers(postings: DataFrame) -> DataFrame:
    """Return one row per raw company name, with its canonical `employer` and match type.

    The canonical name is the most frequent spelling. `match` is `same` for that spelling, `normalised`
    for one that differs only in case, punctuation or legal form, and `similar` otherwise.
    """
    spellings = materialize(
        company_counts(postings).withColumn("name", company_key("company"))
    ).filter("name != ''")
    names = materialize(
        spellings.groupBy("name").agg(F.sum("posting_count").alias("postings"))
    )
    pairs = materialize(
        find_misspellings(names).unionByName(find_prefix_matches(names))
    )
    components = connected_components(
        pairs.selectExpr("other as link", "explode(array(name, other)) as item")
    )
    clustered = materialize(
        spellings.join(
            components.withColumnRenamed("item", "name"), "name", "left"
        ).withColumn("component", coalesce("component", "name"))
    )
    employers = clustered.groupBy("component").agg(
        largest_company().alias("employer"),
        F.sum("posting_count").alias("employer_postings"),
    )
    match_type = (
        when(col("company") == col("employer"), "same")
        .when(col("name") == company_key("employer"), "normalised")
        .otherwise("similar")
    )
    return join_skewed(clustered, employers, ["component"], ["company"]).select(
        "company",
        "employer",
        match_type.alias("match"),
        "posting_count",
        "employer_postings",
    )
