"""Set similarity join using prefix filtering to avoid comparing all pairs (Xiao et al., 2008)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from eventgraph.operators.joins import lookup
from eventgraph.operators.numbering import add_dense_ids
from eventgraph.scratch import store


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return owner pairs ``a`` < ``b`` whose Jaccard ``similarity`` is at least ``threshold``.

    ``members`` has one row per ``owner`` and ``item``, with the item's frequency in ``holders``.
    Each set is sorted by ascending frequency. Two sets can only be similar if enough items follow
    their first common item in both, so only set prefixes are joined to generate candidates.
    The exact overlap is then counted as ``shared``. No pair is missed and no set is collected.
    """
    ratio = Fraction(threshold).limit_denominator(1000)
    numerator = ratio.numerator
    denominator = ratio.denominator

    def build_jaccard_predicate(overlap: str, total_size: str) -> str:
        return f"{overlap} * {numerator + denominator} >= ({total_size}) * {numerator}"

    ranked = add_dense_ids(members, ["owner", "holders", "item"], name="place")
    set_stats = ranked.summed("owner", size=count("*"), last=F.max("place"))
    with_sizes = lookup(
        ranked.frame, set_stats.where(col("size") >= min_size), ["owner"]
    )
    shared_items = with_sizes.where("holders > 1")
    items = store(
        shared_items.selectExpr(
            "owner", "item", "size", "last - place + 1 AS remaining"
        )
    )

    index_prefixes = items.where(build_jaccard_predicate("remaining", "2 * size"))
    probe_prefixes = items.where(f"remaining * {denominator} >= size * {numerator}")
    inverted_index = index_prefixes.select(
        "item", other="owner", other_size="size", other_remaining="remaining"
    )
    candidates = store(
        lookup(probe_prefixes.frame, inverted_index, ["item"])
        .where("other_size < size OR (other_size = size AND other < owner)")
        .where(
            build_jaccard_predicate(
                "least(remaining, other_remaining)", "size + other_size"
            )
        )
        .selectExpr("owner", "other", "size + other_size AS sizes")
        .distinct()
    )

    candidate_items = lookup(
        items.frame.selectExpr("owner AS other", "item"), candidates, ["other"]
    )
    return (
        lookup(candidate_items, items, ["owner", "item"], "semi")
        .groupBy("owner", "other", "sizes")
        .agg(count("*").alias("shared"))
        .where(build_jaccard_predicate("shared", "sizes"))
        .selectExpr(
            "least(owner, other) AS a",
            "greatest(owner, other) AS b",
            "shared",
            "shared / (sizes - shared) AS similarity",
        )
    )
