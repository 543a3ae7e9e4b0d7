"""Product recommendations based on category preference and product popularity.

A product's score is P(category | buyer) * P(product | category). The ranking within a category is the same for every
buyer, so the exact top k can be selected from the top of a few shared popularity rankings, without scoring each buyer
against the full catalogue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.combine import join_skewed_to_aggregate
from tillhouse.operators.ranking import get_top_k, with_row_number
from tillhouse.storage.workspace import materialize

# Number of purchased products at which a buyer's category distribution has the same weight as the global distribution.
_PREFERENCE_PRIOR_WEIGHT = 6
# Pseudocount added to each product's buyer count so that unsold products get a non-zero score.
_BUYERS_PRIOR = 0.5

# Ranking scope that supplies candidates from categories the buyer has not purchased from.
_GLOBAL_SCOPE = "shop"


def recommend(
    orders: DataFrame, lines: DataFrame, products: DataFrame, cutoff: date, k: int
) -> DataFrame:
    """Return the top `k` products per customer who ordered before the cutoff, excluding those purchased by then."""
    catalogue = products.select("product_id", "category")
    purchases = lines.join(catalogue, "product_id").join(
        orders.where(F.col("order_date") < cutoff), "order_id"
    )
    purchases = materialize(
        purchases.select("customer_id", "product_id", "category").distinct(), "bought"
    )

    customer_window = Window.partitionBy("customer_id")
    is_global_scope = F.col("shelf") == _GLOBAL_SCOPE
    purchase_counts = (
        _expand_ranking_scopes(purchases)
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
    )
    customer_scopes = purchase_counts.withColumns(
        {
            "all_owned": F.max("owned").over(customer_window),
            "known_shelves": F.collect_list("shelf").over(customer_window),
        }
    )
    # Fetch the top `owned + k` products per scope so that k remain after excluding previous purchases.
    customer_scopes = customer_scopes.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.col("owned") + k))
    )
    preference_score = F.when(is_global_scope, 0.0).otherwise(
        F.col("owned") * F.col("category_share")
    )
    score = (preference_score + _PREFERENCE_PRIOR_WEIGHT * F.col("shop_share")) / (
        F.col("all_owned") + _PREFERENCE_PRIOR_WEIGHT
    )
    candidates = (
        customer_scopes.join(
            _rank_products_by_popularity(catalogue, purchases), ["shelf", "position"]
        )
        .where(
            ~(is_global_scope & F.array_contains("known_shelves", _category_scope()))
        )
        .select("customer_id", "product_id", score.alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    top_products = get_top_k(
        candidates, ["customer_id"], [F.desc("score"), "product_id"], k, "list_position"
    )
    return top_products.select("customer_id", "list_position", "product_id", "score")


def _category_scope() -> Column:
    return F.concat(F.lit("category "), "category")


def _expand_ranking_scopes(df: DataFrame) -> DataFrame:
    """Duplicate each row for its category scope and the global scope, stored in the `shelf` column."""
    return df.withColumn(
        "shelf", F.explode(F.array(_category_scope(), F.lit(_GLOBAL_SCOPE)))
    )


def _rank_products_by_popularity(
    catalogue: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Rank products by buyer count within their category and globally, and compute their share of each total."""
    buyer_count = F.coalesce("count", F.lit(0)) + _BUYERS_PRIOR
    popularity = catalogue.join(
        purchases.groupBy("product_id").count(), "product_id", "left"
    )
    popularity = materialize(
        popularity.select("product_id", "category", buyer_count.alias("buyers")),
        "popularity",
    )
    category_totals = popularity.groupBy("category").agg(
        F.sum("buyers").alias("category_buyers")
    )
    shares = join_skewed_to_aggregate(popularity, category_totals, "category").select(
        "product_id",
        "category",
        (-F.col("buyers")).alias("rarity"),
        (F.col("buyers") / F.col("category_buyers")).alias("category_share"),
        (F.col("buyers") / popularity.agg(F.sum("buyers")).scalar()).alias(
            "shop_share"
        ),
    )
    return materialize(
        with_row_number(
            _expand_ranking_scopes(shares), "shelf", "rarity", "product_id"
        ),
        "shelves",
    )
