"""Resolve chains of links between numbered rows by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.storage.scratch import materialize

BLOCK_BITS = 12


def resolve_chain_ends(
    links: DataFrame, min_position: int, max_position: int
) -> DataFrame:
    """Replace each link's target with the final target of its chain.

    Links are first resolved within blocks of 4,096 positions. The remaining cross-block links are
    resolved by pointer jumping, where each pass doubles the distance a link covers.

    Args:
        links: A unique ``source`` position and a ``target`` struct, whose ``position`` is greater.
        min_position: Inclusive lower bound on all positions.
        max_position: Inclusive upper bound on all positions.
    """
    step_lambda = "(at, hop) -> IF(hop.source = at.position, hop.target, at)"
    block_target = f"aggregate(block, link.target, {step_lambda})"
    links = (
        links.groupBy(expr(f"shiftright(source, {BLOCK_BITS})"))
        .agg(expr("sort_array(collect_list(struct(source, target))) AS block"))
        .selectExpr(
            f"inline(transform(block, link -> struct(link.source, {block_target} AS target)))"
        )
    )
    block_hops = (max_position >> BLOCK_BITS) - (min_position >> BLOCK_BITS)
    for _ in range(block_hops.bit_length()):
        next_links = links.selectExpr("source AS via", "target AS onward")
        updated_links = materialize(
            links.join(next_links, expr("target.position = via"), "left").selectExpr(
                "source",
                "coalesce(onward, target) AS target",
                "via IS NOT NULL AS moved",
            )
        )
        links = updated_links.drop("moved")
        if updated_links.where("moved").isEmpty():
            break
    return links
