"""Market basket analysis of articles that are bought together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import safe_divide
from tillhouse.model import SALES
from tillhouse.operators.itemsets import Baskets
from tillhouse.operators.joins import lookup
from tillhouse.sources.dataset import Dataset

# Sales have no receipt number, so this composite key identifies a basket.
BASKET_KEYS = ("member_id", "store_id", "sold_on", "sold_at")


def basket_article_pairs(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 5
) -> DataFrame:
    """Find article pairs that co-occur in at least `min_baskets` baskets, with confidence and lift.

    Such articles should be stocked and placed together. Confidence is the share of one article's baskets that
    also contain the other; lift is the ratio of observed co-occurrence to that expected by chance.
    """
    baskets = build_sale_baskets(Dataset(spark, data_dir).merged(SALES), min_baskets)
    pairs = baskets.frequent_sets(max_size=2)
    pairs = pair_counts = pairs.selectExpr(
        "items[0] AS article_a", "items[1] AS article_b", "basket_count AS pair_baskets"
    )
    for side, other in ("ab", "ba"):
        item_counts = baskets.items.selectExpr(
            f"item AS article_{side}", f"basket_count AS {side}_baskets"
        )
        pair_counts = lookup(
            pair_counts,
            item_counts,
            f"article_{side}",
            spread_by=f"article_{other}",
            how="inner",
            like=pairs,
        )
    return pair_counts.selectExpr(
        "article_a",
        "article_b",
        "pair_baskets",
        "a_baskets",
        "b_baskets",
        "pair_baskets / a_baskets AS confidence_a_to_b",
        "pair_baskets / b_baskets AS confidence_b_to_a",
        f"pair_baskets / a_baskets / b_baskets * {baskets.count} AS lift",
    )


def frequent_article_sets(
    spark: SparkSession, data_dir: str, *, min_baskets: int = 10
) -> DataFrame:
    """Find all frequent itemsets of two or more articles that occur in at least `min_baskets` baskets.

    These are candidates for bundles. `support` is the share of all baskets that contain the itemset.
    """
    baskets = build_sale_baskets(Dataset(spark, data_dir).merged(SALES), min_baskets)
    return baskets.frequent_sets().select(
        F.col("items").alias("article_ids"),
        F.size("items").alias("set_size"),
        "basket_count",
        safe_divide("basket_count", F.lit(baskets.count)).alias("support"),
    )


def build_sale_baskets(sales: DataFrame, min_baskets: int) -> Baskets:
    """Group sales into baskets. Sales with a null basket key can't be matched to others and are dropped."""
    return Baskets.of(
        sales.dropna(subset=list(BASKET_KEYS)), BASKET_KEYS, "article_id", min_baskets
    )
