"""Count exactly how many other holders share an item with each holder, without enumerating all pairs.

Each holder's items are sorted by descending frequency, and an item's prefix is the list of items before it. An item
contributes only those of its holders that have no item in that prefix, which avoids double counting. Holders with
the same item and prefix are counted as one group: the most frequent item has one such group and the next at most
two, regardless of the number of holders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    size,
)

from cartorio.operators.joins import JoinSide, lookup_join, salted_join, union_all
from cartorio.storage import Save, materialize, saved_steps

_HOLDER = ["holder", "snapshot"]
_ITEM = ["item", "snapshot"]


def _count_narrow_overlaps(holder_items: DataFrame, checkpoint: Save) -> DataFrame:
    """Return partial ``related`` counts for overlaps between holders with few shared items."""
    frequency_window = Window.partitionBy(*_HOLDER).orderBy(desc("spread"), "item")
    prefix = collect_list("item").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    holder_items = checkpoint(
        holder_items.select("holder", *_ITEM, prefix.alias("earlier"))
    )
    group_cols = [*_ITEM, "earlier"]
    prefix_groups = checkpoint(holder_items.groupBy(*group_cols).count())
    other_groups = prefix_groups.withColumnRenamed("earlier", "theirs")
    sides = [
        JoinSide(prefix_groups.drop("count"), row_id=["earlier"]),
        JoinSide(other_groups, row_id=["theirs"]),
    ]
    disjoint_pairs = salted_join(sides, _ITEM).filter(
        ~arrays_overlap("earlier", "theirs")
    )
    # A holder's first item has an empty prefix, so subtract one to exclude the self-match.
    group_overlaps = disjoint_pairs.groupBy(*group_cols).agg(
        (F.sum("count") - (size("earlier") == 0).cast("int")).alias("related")
    )
    return lookup_join(
        holder_items, checkpoint(group_overlaps), group_cols, ["holder"]
    ).select(*_HOLDER, "related")


def _count_wide_overlaps(holder_items: DataFrame) -> DataFrame:
    """Return partial ``related`` counts for overlaps involving holders with many shared items.

    These holders are rare enough to enumerate their pairs.
    """
    wide_holdings = holder_items.filter("is_wide").select(
        *_ITEM, col("holder").alias("wide")
    )
    joined = salted_join(
        [JoinSide(holder_items, row_id=["holder"]), JoinSide(wide_holdings)], _ITEM
    )
    pairs = (
        joined.filter(~col("is_wide") | (col("holder") < col("wide")))
        .select(*_HOLDER, "wide")
        .distinct()
    )
    return pairs.select(
        "snapshot",
        explode(array("holder", "wide")).alias("holder"),
        lit(1).alias("related"),
    )


def count_overlaps(holdings: DataFrame, max_narrow_items: int = 64) -> DataFrame:
    """Aggregate (snapshot, holder, item) rows into (snapshot, holder, items, shared_items, related) per snapshot.

    ``max_narrow_items`` bounds the size of the prefix arrays and does not affect the result.
    """
    with saved_steps(holdings.sparkSession) as checkpoint:
        holder_items = checkpoint(holdings.distinct())
        item_frequencies = (
            holder_items.groupBy(*_ITEM)
            .agg(count("*").alias("spread"))
            .filter(col("spread") > 1)
        )
        item_ids = checkpoint(
            item_frequencies.withColumn("number", monotonically_increasing_id())
        )
        holder_items = lookup_join(holder_items, item_ids, _ITEM, ["holder"], "left")
        holder_items = checkpoint(
            holder_items.select(*_HOLDER, col("number").alias("item"), "spread")
        )
        holder_stats = checkpoint(
            holder_items.groupBy(*_HOLDER).agg(
                count("*").alias("items"), count("item").alias("shared_items")
            )
        )

        wide_flags = holder_stats.select(
            *_HOLDER, (col("shared_items") > max_narrow_items).alias("is_wide")
        )
        shared_items = checkpoint(
            lookup_join(
                holder_items.dropna(subset="item"), wide_flags, _HOLDER, ["item"]
            )
        )
        partial_counts = union_all(
            [
                holder_stats,
                _count_narrow_overlaps(
                    shared_items.filter(~col("is_wide")), checkpoint
                ),
                _count_wide_overlaps(shared_items),
            ]
        ).fillna(0)
        totals = (
            F.sum(name).alias(name) for name in ("items", "shared_items", "related")
        )
        return materialize(partial_counts.groupBy("snapshot", "holder").agg(*totals))
