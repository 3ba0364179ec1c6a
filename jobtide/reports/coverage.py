"""Reports on search overlap and coverage, used to prioritize API calls. A cell is a (title, city) pair."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    row_number,
    sort_array,
    struct,
    to_json,
)

from jobtide.operators.bounded import create_local_df
from jobtide.operators.components import connected_components
from jobtide.operators.dedup import RESULT_ORDER
from jobtide.operators.records import get_valid_results
from jobtide.operators.skew import join_skewed
from jobtide.workspace import materialize

CELL_KEY = ["title_bucket", "city_query"]
COVER_SCHEMA = "pick int, title_bucket string, city_query string, gained bigint, covered bigint, covered_share double"

# Maximum candidate cells per greedy pass. Each uses one bit of a signed 64-bit mask.
SHORTLIST = 63


def search_overlap(results: DataFrame) -> DataFrame:
    """Count each cell's postings: total, first seen there, exclusive to it and shared with another title."""
    posting_cells = materialize(
        get_valid_results(results)
        .groupBy("posting_id", *CELL_KEY)
        .agg(F.min(struct(*RESULT_ORDER)).alias("first_here"))
    )
    posting_stats = posting_cells.groupBy("posting_id").agg(
        F.min("first_here").alias("first_anywhere"),
        (count("*") == 1).alias("one_cell"),
        (F.min("title_bucket") != F.max("title_bucket")).alias("several_titles"),
    )
    return (
        join_skewed(posting_cells, posting_stats, ["posting_id"], CELL_KEY)
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("seen"),
            count_if(col("first_here") == col("first_anywhere")).alias("credited"),
            count_if("one_cell").alias("only_here"),
            count_if("several_titles").alias("other_title"),
        )
    )


def count_shared_postings(results: DataFrame) -> DataFrame:
    """Return each `pair` of cities with the `count` of local postings they share.

    Postings that appear in more than three cities are considered nationwide and excluded.
    """
    # Four cities are enough to identify a nationwide posting, and Spark drops the rest before the shuffle.
    local_postings = (
        get_valid_results(results)
        .select("posting_id", "city_query")
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("posting_id").orderBy("city_query")),
        )
        .filter("place <= 4")
        .groupBy("posting_id")
        .agg(sort_array(collect_list("city_query")).alias("cities"))
        .filter("size(cities) in (2, 3)")
    )
    pairs = expr(
        "if(size(cities) = 2, array(cities), transform(cities, city -> array_remove(cities, city)))"
    )
    return local_postings.select(explode(pairs).alias("pair")).groupBy("pair").count()


def market_areas(results: DataFrame, min_shared: int = 2) -> DataFrame:
    """Group cities into connected components, linking those that share at least `min_shared` local postings.

    Each component is a market area, named after its first city in sort order.
    """
    edges = materialize(
        count_shared_postings(results).filter(col("count") >= min_shared)
    )
    components = connected_components(
        edges.select(to_json("pair").alias("link"), explode("pair").alias("item"))
    )
    areas = components.groupBy("component").agg(
        F.min("item").alias("area"), count("*").alias("area_cities")
    )
    city_areas = join_skewed(
        components, areas, ["component"], ["item"]
    ).withColumnRenamed("item", "city_query")
    return (
        results.select("city_query")
        .distinct()
        .join(city_areas, "city_query", "left")
        .selectExpr(
            "city_query",
            "ifnull(area, city_query) as area",
            "ifnull(area_cities, 1) as area_cities",
        )
    )


def search_plan_cover(results: DataFrame, budget: int = 10) -> DataFrame:
    """Select up to `budget` cells by greedy maximum coverage, each adding the most uncovered postings.

    This matches the standard greedy result without scanning the data for every selection. Marginal
    gains never increase, so selection continues among the top candidates while the best one outranks
    the initial gain of the best non-candidate. Only then are all gains recomputed.
    """
    uncovered = materialize(
        get_valid_results(results).select("posting_id", *CELL_KEY).distinct()
    )
    total = uncovered.select("posting_id").distinct().count()
    rows, covered = [], 0
    while len(rows) < budget and covered < total:
        selected, newly_covered = _pick_greedy_batch(uncovered, budget - len(rows))
        for title, city, gain in selected:
            covered += gain
            rows.append((len(rows) + 1, title, city, gain, covered, covered / total))
        if len(rows) < budget and covered < total:
            joined = join_skewed(
                uncovered, newly_covered, ["posting_id"], CELL_KEY, "left"
            )
            uncovered = materialize(joined.filter(isnull("mask")).drop("mask"))
    return create_local_df(results.sparkSession, rows, COVER_SCHEMA)


def _pick_greedy_batch(
    uncovered: DataFrame, max_cells: int
) -> tuple[list[tuple[str, str, int]], DataFrame]:
    """Return the next 1 to `max_cells` cells in exact greedy order and the postings they cover."""

    def sort_key(cell: Row, gain: int) -> tuple[int, str, str]:
        return -gain, cell.title_bucket, cell.city_query

    ranked = (
        uncovered.groupBy(*CELL_KEY)
        .agg(count("*").alias("gain"))
        .orderBy(desc("gain"), *CELL_KEY)
    )
    top_cells = ranked.take(SHORTLIST + 1)
    candidates = top_cells[:SHORTLIST]
    excluded = top_cells[SHORTLIST:]
    cell_bits = create_local_df(
        uncovered.sparkSession,
        [
            (cell.title_bucket, cell.city_query, 1 << index)
            for index, cell in enumerate(candidates)
        ],
        "title_bucket string, city_query string, bit bigint",
    )
    masks = (
        uncovered.join(broadcast(cell_bits), CELL_KEY)
        .groupBy("posting_id")
        .agg(bit_or("bit").alias("mask"))
    )
    bit_positions = expr(
        f"explode(filter(sequence(0, {len(candidates) - 1}), place -> getbit(mask, place) = 1))"
    )
    overlaps = materialize(
        masks.groupBy("mask").count().withColumn("place", bit_positions)
    )

    selected, selected_mask = [], 0
    while len(selected) < max_cells:
        gains = (
            overlaps.filter(f"mask & {selected_mask}L = 0")
            .groupBy("place")
            .sum("count")
            .collect()
        )
        if not gains:
            break
        index, gain = min(gains, key=lambda row: sort_key(candidates[row[0]], row[1]))
        if excluded and sort_key(excluded[0], excluded[0].gain) < sort_key(
            candidates[index], gain
        ):
            break
        selected.append(
            (candidates[index].title_bucket, candidates[index].city_query, gain)
        )
        selected_mask |= 1 << index
    return selected, masks.filter(f"mask & {selected_mask}L != 0")
