"""Market basket analysis: association rules from a set of products to one additional product.

Frequent itemsets are mined level by level, adding one product at a time. Each occurrence of an itemset
carries the remaining products of its sorted basket, pruned to those that are frequent together with it.
Identical baskets are merged with a count, no products or itemsets are collected to the driver, and an
itemset's occurrences never have to be shuffled to a single task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.analytics.revenue import get_valid_sales
from reachmart.functions.identifiers import all_not_null
from reachmart.operators.skew import splittable_join
from reachmart.session import materialize_as_table
from reachmart.sources.feeds import PURCHASES, Source, read_feed, union_all

MIN_SUPPORT_COUNT = 2


def build_baskets(purchases: DataFrame) -> DataFrame:
    """Group sales by user and second, and count the ``baskets`` for each distinct sorted set of ``products``."""
    grouped_sales = (
        get_valid_sales(purchases)
        .filter(all_not_null("product_id"))
        .groupBy("user_id", "time")
    )
    baskets = grouped_sales.agg(
        F.sort_array(F.collect_set("product_id")).alias("products")
    )
    return baskets.groupBy("products").agg(F.count("*").alias("baskets"))


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int = MIN_SUPPORT_COUNT
) -> DataFrame:
    """Return every sorted set of ``products``, of any size, that appears in at least ``min_support`` baskets."""
    empty_itemset = F.array().cast("array<string>")
    basket_id = F.monotonically_increasing_id()
    frontier = baskets.select(basket_id, "baskets", empty_itemset, "products").toDF(
        "basket", "copies", "products", "rest"
    )
    frontier = materialize_as_table(frontier)
    levels = []
    while not levels or not frontier.isEmpty():
        candidates = frontier.select(
            "basket",
            "copies",
            F.col("products").alias("prefix"),
            F.explode("rest").alias("last"),
        )
        candidates = candidates.withColumn(
            "products", F.array_append("prefix", F.col("last"))
        )
        support_counts = candidates.groupBy("products").agg(
            F.sum("copies").alias("baskets")
        )
        levels.append(
            materialize_as_table(support_counts.filter(F.col("baskets") >= min_support))
        )
        frequent_extensions = (
            splittable_join(candidates, levels[-1], ["products"], "left_semi")
            .groupBy("basket", "copies", "prefix")
            .agg(F.sort_array(F.collect_list("last")).alias("lasts"))
            .select("*", F.posexplode("lasts").alias("place", "last"))
        )
        itemset = F.array_append("prefix", F.col("last")).alias("products")
        suffix = F.slice("lasts", F.col("place") + 2, F.size("lasts")).alias("rest")
        frontier = materialize_as_table(
            frequent_extensions.select("basket", "copies", itemset, suffix).filter(
                F.size("rest") > 0
            )
        )
    return union_all(levels)


def generate_association_rules(
    baskets: DataFrame, min_support: int = MIN_SUPPORT_COUNT
) -> DataFrame:
    """Generate one rule per product in each frequent multi-product itemset, with its ``confidence`` and ``lift``."""
    baskets = materialize_as_table(baskets)
    (total_baskets,) = baskets.agg(F.sum("baskets")).first()
    itemsets = find_frequent_itemsets(baskets, min_support)
    rules = itemsets.filter(F.size("products") > 1).withColumn(
        "consequent", F.explode("products")
    )
    rules = rules.withColumn(
        "antecedent", F.array_remove("products", F.col("consequent"))
    )
    product_support = itemsets.filter(F.size("products") == 1).select(
        F.get("products", 0), "baskets"
    )
    rules = splittable_join(
        rules, itemsets.toDF("antecedent", "with_antecedent"), ["antecedent"]
    )
    rules = splittable_join(
        rules, product_support.toDF("consequent", "with_consequent"), ["consequent"]
    )
    confidence = F.col("baskets") / F.col("with_antecedent")
    lift = confidence / (F.col("with_consequent") / F.lit(total_baskets))
    return rules.select(
        "antecedent",
        "consequent",
        "baskets",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def basket_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find products that are bought together, for cross-selling. Refunds and redelivered events are excluded."""
    return generate_association_rules(
        build_baskets(read_feed(spark, source, PURCHASES))
    )
