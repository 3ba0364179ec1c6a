"""Extract recurring duties and themes from descriptions, beyond those in the skill dictionary.

A phrase is a bigram of content words. A frequent phrase is grouped under a more frequent parent if it
nearly always overlaps it, as "automate daily" overlaps "daily metrics", or if each nearly always occurs
near the other. A root phrase names a theme only if it discriminates between roles, which filters out
boilerplate about perks or applying that is equally common in every role. Unlike the topics of a
sampling-based topic model, themes are deterministic and directly interpretable.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from jobtide.functions.skills import SkillDictionary, fold_case, mask_skills
from jobtide.functions.times import week_start
from jobtide.operators.bounded import broadcast_if_small
from jobtide.operators.dedup import deduplicate_postings
from jobtide.operators.skew import join_skewed
from jobtide.workspace import materialize

# Minimum lift and z-score of a theme's share in at least one role, relative to all other roles.
MIN_LIFT = 1.5
MIN_Z_SCORE = 3.0
MAX_DISPLAY_PHRASES = 10
# Co-occurrence thresholds: the minimum share of a phrase's occurrences, and the maximum distance in phrases.
MIN_CONFIDENCE = 0.8
CONTEXT_WINDOW = 3

# Domain-specific stop words, used in addition to Spark's English defaults.
FILLER_WORDS = """
    across ahead along also among around behind every may might must several shall soon via well within without
    one two three four five six seven eight nine ten
    apply bring candidate company department group growing hiring job join know looking need needs opening
    position role seeking team unit want wants
""".split()

# Captures a word. Markup, punctuation and a truncated word before an ellipsis yield empty tokens.
_TOKEN_PATTERN = (
    r"(?U)(\p{L}[\p{L}\p{M}]*+(?:-\p{L}++)*+)(?!…)|<[^<>]*+>|&\w++;|[\p{L}\p{M}]++|\S"
)


def extract_posting_phrases(
    postings: DataFrame, dictionary: SkillDictionary
) -> DataFrame:
    """Return each posting's week, role and ordered `phrases`. Phrases never span a skill or punctuation."""
    stop_words = ["", *StopWordsRemover.loadDefaultStopWords("english"), *FILLER_WORDS]
    text = mask_skills(col("description"), col("folded"), dictionary, ".")
    tokens = regexp_extract_all(lower(text), lit(_TOKEN_PATTERN), 1)
    bigrams = transform(
        "words", lambda word, pos: concat(word, lit(" "), get("words", pos + 1))
    )
    return (
        deduplicate_postings(postings)
        .withColumn("folded", fold_case(col("description")))
        .withColumn(
            "words",
            transform(tokens, lambda token: when(~token.isin(stop_words), token)),
        )
        .withColumns(
            {"week_start": week_start("pulled_at"), "phrases": array_compact(bigrams)}
        )
        .select("posting_id", "week_start", "title_bucket", "phrases")
    )


def discover_themes(posting_phrases: DataFrame, min_postings: float) -> DataFrame:
    """Return each frequent `phrase` that belongs to a `theme`, with its `postings` count.

    `posting_phrases` should be the materialized output of `extract_posting_phrases`.
    """
    counts_by_role = materialize(
        posting_phrases.select(
            "title_bucket", explode(array_distinct("phrases")).alias("phrase")
        )
        .groupBy("phrase", "title_bucket")
        .count()
    )
    phrase_counts = counts_by_role.groupBy("phrase").agg(
        F.sum("count").alias("postings")
    )
    frequent = materialize(phrase_counts.filter(col("postings") >= min_postings))
    occurrences = posting_phrases.select(
        "posting_id", posexplode("phrases").alias("place", "phrase")
    )
    ordered = sort_array(collect_list(struct("place", "phrase")))["phrase"].alias(
        "phrases"
    )
    sequences = (
        join_skewed(occurrences, frequent, ["phrase"], ["posting_id"])
        .groupBy("posting_id")
        .agg(ordered)
    )

    distinctive = _find_distinctive_phrases(
        counts_by_role.join(frequent, "phrase"), posting_phrases
    ).selectExpr("phrase as theme")
    return join_skewed(
        _resolve_root_phrases(_find_parent_phrases(sequences)),
        distinctive,
        ["theme"],
        ["phrase"],
    ).join(frequent, "phrase")


def _find_distinctive_phrases(
    counts_by_role: DataFrame, posting_phrases: DataFrame
) -> DataFrame:
    """Return the phrases significantly overrepresented in some role, or all phrases if there is only one role."""
    role_sizes = broadcast_if_small(
        posting_phrases.groupBy("title_bucket").agg(count("*").alias("role_size"))
    )
    total = posting_phrases.count()
    role_size = col("role_size")
    role_share = col("count") / role_size
    overall_share = col("postings") / total
    other_share = try_divide(col("postings") - col("count"), total - role_size)
    std_error = sqrt(
        overall_share
        * (1 - overall_share)
        * try_divide(total / role_size, total - role_size)
    )
    is_distinctive = (role_share >= MIN_LIFT * other_share) & (
        role_share - other_share >= MIN_Z_SCORE * std_error
    )
    return (
        counts_by_role.join(role_sizes, "title_bucket")
        .filter(is_distinctive | (role_size == total))
        .select("phrase")
        .distinct()
    )


def _resolve_root_phrases(parents: DataFrame) -> DataFrame:
    """Resolve each `phrase` to its root `theme` by pointer jumping. Each pass halves the path lengths."""
    edges = materialize(parents.toDF("phrase", "theme"))
    while True:
        parent_edges = edges.selectExpr("phrase as theme", "theme as higher")
        with_grandparents = materialize(
            join_skewed(edges, parent_edges, ["theme"], ["phrase"])
        )
        if with_grandparents.filter("higher != theme").isEmpty():
            return edges
        edges = with_grandparents.selectExpr("phrase", "higher as theme")


def _find_parent_phrases(sequences: DataFrame) -> DataFrame:
    """Map each phrase to its most frequent qualifying parent, which may be the phrase itself."""
    co_occurrences = (
        sequences.select("phrases", posexplode_outer("phrases").alias("place", "a"))
        .select(
            "a",
            posexplode(F.slice("phrases", col("place") + 1, CONTEXT_WINDOW + 1)).alias(
                "gap", "b"
            ),
        )
        .filter("gap = 0 or a != b")
        .groupBy("a", "b")
        .count()
    )
    overlap = "substring_index(a, ' ', -1) = substring_index(b, ' ', 1) as overlaps"
    occurrence_counts = {
        f"{side}_uses": expr("max(if(phrase = other, count, 0))").over(
            Window.partitionBy(side)
        )
        for side in ("other", "phrase")
    }
    implies_other, implied_by_other = (
        col("count") >= MIN_CONFIDENCE * col(name)
        for name in ("phrase_uses", "other_uses")
    )
    return (
        co_occurrences.selectExpr(
            "stack(2, a, b, b, a) as (phrase, other)", "count", overlap
        )
        .withColumns(occurrence_counts)
        .filter(implies_other & (implied_by_other | col("overlaps")))
        .groupBy("phrase")
        .agg(min_by("other", struct(-col("other_uses"), "other")))
    )


def compute_theme_shares(
    postings: DataFrame,
    dictionary: SkillDictionary,
    min_share: float = 0.01,
    min_postings: int = 3,
) -> DataFrame:
    """Compute each theme's posting count and share of new postings, per role and week.

    A phrase is frequent if it occurs in at least `min_share` of all postings and at least `min_postings`.
    Counts cover all of a theme's phrases; `related_phrases` lists only the `MAX_DISPLAY_PHRASES` most
    frequent, excluding the root phrase.
    """
    group_cols = ["title_bucket", "week_start"]
    posting_phrases = materialize(extract_posting_phrases(postings, dictionary))
    theme_phrases = materialize(
        discover_themes(
            posting_phrases, max(min_postings, min_share * posting_phrases.count())
        )
    )
    frequency_rank = row_number().over(
        Window.partitionBy("theme").orderBy(desc("postings"), "phrase")
    )
    related_phrases = (
        theme_phrases.filter("phrase != theme")
        .withColumn("place", frequency_rank)
        .filter(col("place") <= MAX_DISPLAY_PHRASES)
        .groupBy("theme")
        .agg(
            expr(
                "listagg(phrase, '|') within group (order by place) as related_phrases"
            )
        )
    )
    occurrences = posting_phrases.select(
        "posting_id", *group_cols, explode(array_distinct("phrases")).alias("phrase")
    )
    return (
        join_skewed(
            occurrences,
            theme_phrases.select("phrase", "theme"),
            ["phrase"],
            ["posting_id"],
        )
        .groupBy("theme", *group_cols)
        .agg(count_distinct("posting_id").alias("posting_count"))
        .join(related_phrases, "theme", "left")
        .join(
            broadcast_if_small(posting_phrases.groupBy(*group_cols).count()), group_cols
        )
        .selectExpr(
            "theme",
            "related_phrases",
            *group_cols,
            "posting_count",
            "posting_count / count as share",
        )
    )
