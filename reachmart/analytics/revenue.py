"""Revenue metrics per product and per buyer, parsed from the JSON properties of purchases.

A purchase is priced if its top-level ``price`` is a JSON number; a negative price is a refund. Its
``discount`` applies only if it is a JSON number from 0 to 1.
"""

import json
from decimal import ROUND_05UP, ROUND_HALF_UP, Context, Decimal, localcontext

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.identifiers import all_not_null_with_valid_time
from reachmart.functions.properties import json_members, json_number
from reachmart.operators.quantiles import cumulative_histogram
from reachmart.quality.redeliveries import get_first_deliveries
from reachmart.session import materialize
from reachmart.sources.feeds import PURCHASES, Source, read_feed

RFM_BUCKETS = 5
RFM_SCORE_COLUMNS = {
    "last_purchase": "recency_score",
    "purchases": "frequency_score",
    "spend_cents": "spend_score",
}

# Matches a JSON number with an exponent or more than eight digits on either side of the decimal point.
_LONG_NUMBER_PATTERN = r":\s*-?(?:[0-9]{9}|[0-9]++\.[0-9]{9}|[0-9.]++[eE])"


def with_price(purchases: DataFrame, number_type: str) -> DataFrame:
    """Add ``price`` (null if unpriced) and ``discount`` (0 if missing or invalid) columns."""
    discount = json_number(F.col("_members.discount"), number_type)
    zero = F.lit(0).cast(number_type)
    return (
        purchases.withColumn(
            "_members", json_members(F.col("properties"), "price", "discount")
        )
        .withColumns(
            {
                "price": json_number(F.col("_members.price"), number_type),
                "discount": discount,
            }
        )
        .withColumn(
            "discount",
            F.when(F.col("discount").between(0, 1), F.col("discount")).otherwise(zero),
        )
        .drop("_members")
    )


def amount_paid() -> Column:
    """Return the discounted price. Requires the columns added by ``with_price``."""
    return F.col("price") * (1 - F.col("discount"))


def get_priced_events(purchases: DataFrame) -> DataFrame:
    """Deduplicate purchases by first delivery and add ``amount`` (null if unpriced) and ``is_refund``."""
    is_refund = F.coalesce(F.col("price") < 0, F.lit(False)).alias("is_refund")
    events = with_price(
        get_first_deliveries(purchases, PURCHASES.raw_columns), "double"
    )
    return events.select(
        "user_id", "time", "product_id", amount_paid().alias("amount"), is_refund
    )


def get_valid_sales(purchases: DataFrame) -> DataFrame:
    """Materialize ``get_priced_events`` and keep non-refunds with a non-null user id and a valid time."""
    return materialize(get_priced_events(purchases)).filter(
        all_not_null_with_valid_time("user_id") & ~F.col("is_refund")
    )


def revenue_by_product(purchases: DataFrame) -> DataFrame:
    """Aggregate row counts, distinct buyers, revenue and refunds per product, net of discounts."""
    amount = amount_paid()
    return (
        with_price(purchases, "double")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("purchase_rows"),
            F.count("price").alias("priced_rows"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum(F.when(amount > 0, amount).otherwise(0.0)).alias("revenue"),
            F.sum(F.when(amount < 0, -amount).otherwise(0.0)).alias("refunds"),
        )
    )


def compute_buyer_totals(purchases: DataFrame) -> DataFrame:
    """Compute each buyer's last purchase time, purchase count and net spend in cents, rounded per purchase."""
    valid_purchases = purchases.filter(all_not_null_with_valid_time("user_id"))
    has_long_number = F.coalesce(
        F.col("properties").rlike(_LONG_NUMBER_PATTERN), F.lit(False)
    )
    # Short numbers multiply exactly within Spark's 38-digit precision. Only the rare long ones need the Python UDF.
    cents = F.round(amount_paid() * 100).cast("decimal(28, 0)")
    native_amounts = with_price(
        valid_purchases.filter(~has_long_number), "decimal(16, 8)"
    ).select("user_id", "time", cents.alias("cents"))
    return (
        native_amounts.union(
            valid_purchases.filter(has_long_number).select(
                "user_id", "time", _exact_cents()
            )
        )
        .groupBy("user_id")
        .agg(
            F.max("time").alias("last_purchase"),
            F.count("*").alias("purchases"),
            F.zeroifnull(F.sum("cents")).try_cast("long").alias("spend_cents"),
        )
    )


def _exact_cents() -> Column:
    """Compute the amount in rounded cents from arbitrary-precision numbers; null if unpriced or over 28 digits."""

    def parse_cents(text: str) -> Decimal | None:
        try:
            members = json.loads(
                text, parse_float=Decimal, parse_int=Decimal, parse_constant=int
            )
            price, discount = members.get("price"), members.get("discount")
        except (ValueError, AttributeError, RecursionError):
            return None
        if not isinstance(price, Decimal):
            return None
        if isinstance(discount, Decimal) and 0 <= discount <= 1:
            price = price.fma(discount.copy_negate(), price)
        rounded = price.scaleb(2).quantize(1, ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**28 else None

    def parse_cents_batch(properties: pa.Array) -> pa.Array:
        # ROUND_05UP never turns an inexact intermediate result into a tie, which avoids double-rounding errors.
        with localcontext(Context(prec=40, rounding=ROUND_05UP, traps=[])):
            return pa.array(
                list(map(parse_cents, properties.to_pylist())), pa.decimal128(28, 0)
            )

    return F.arrow_udf(parse_cents_batch, "decimal(28, 0)")(
        F.make_valid_utf8("properties")
    )


def compute_rfm_scores(buyers: DataFrame, num_buckets: int = RFM_BUCKETS) -> DataFrame:
    """Score each RFM measure from 1 to ``num_buckets`` by the share of buyers with a strictly lower value.

    Ties get the same score. Only each bucket's lower bound is collected and applied to the buyer rows,
    which avoids both a global sort and a skewed join on values that many buyers share.
    """
    buyers = materialize(buyers)
    measure_values = buyers.unpivot(
        [], list(RFM_SCORE_COLUMNS), "measure", "value"
    ).dropna()
    count_below = F.col("running_total") - F.col("frequency")
    thresholds = (
        cumulative_histogram(measure_values, ["measure"], "value")
        .groupBy(
            "measure",
            (1 + F.floor(count_below * num_buckets / F.col("grand_total")))
            .cast("int")
            .alias("grade"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    scores = {score_column: F.lit(1) for score_column in RFM_SCORE_COLUMNS.values()}
    for measure, bucket, lower_bound in thresholds:
        score_column = RFM_SCORE_COLUMNS[measure]
        scores[score_column] = F.greatest(
            scores[score_column], F.when(F.col(measure) >= lower_bound, bucket)
        )
    return buyers.withColumns(scores)


def product_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue, refunds and buyers per product. Rows with malformed properties count as unpriced."""
    return revenue_by_product(read_feed(spark, source, PURCHASES))


def buyer_value_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return compute_rfm_scores(compute_buyer_totals(read_feed(spark, source, PURCHASES)))
