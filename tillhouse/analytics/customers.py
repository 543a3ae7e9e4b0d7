"""Customer and cohort reports. Fact tables are aggregated to customer grain before being joined to each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import line_amount, money_or_zero, money_sum
from tillhouse.models.intermediate import compute_order_totals
from tillhouse.operators.combine import join_skewed_to_aggregate, union_all
from tillhouse.operators.components import connected_components
from tillhouse.operators.ranking import with_quantile_scores
from tillhouse.operators.timeseries import Calendar
from tillhouse.storage.workspace import materialize


def summary(
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Summarize each customer's orders, revenue, top category by revenue and web activity."""
    order_metrics = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.count_if(F.col("order_status") == "returned").alias("returned_orders"),
        F.min("ordered_at").alias("first_order_at"),
        F.max("ordered_at").alias("last_order_at"),
    )
    category_sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("amount"), "category")
    )
    revenue_metrics = (
        order_items.join(products, "product_id", "left")
        .groupBy("order_id", "category")
        .agg(F.sum(line_amount()).alias("amount"))
        .join(orders, "order_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("customer_id")
        .agg(
            F.sum("amount").alias("gross_amount_usd"),
            F.min_by("category", category_sort_key).alias("top_category"),
        )
    )
    event_metrics = events.groupBy("customer_id").agg(
        F.count("*").alias("event_count"), F.max("event_at").alias("last_event_at")
    )
    profiles = customers.select("customer_id")
    for metrics in (order_metrics, revenue_metrics, event_metrics):
        profiles = profiles.join(metrics, "customer_id", "left")
    filled_profiles = profiles.fillna(
        0, ["order_count", "returned_orders", "event_count"]
    )
    return filled_profiles.withColumn(
        "gross_amount_usd", money_or_zero("gross_amount_usd")
    )


def build_monthly_snapshot(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return one row per customer and calendar month with that month's order totals and month-end state.

    Each customer's active months are collected into one array, bounded by the number of calendar months plus one.
    Inactive months are filled in after the last shuffle.
    """
    # Group all earlier orders into the month before the calendar starts to seed the running values.
    opening_month = F.add_months(F.lit(calendar.start.replace(day=1)), -1)
    month = F.greatest(month_start(F.col("order_date")), opening_month)
    active_months = (
        compute_order_totals(orders.where(month <= calendar.end), order_items)
        .groupBy("customer_id", month.alias("month"))
        .agg(
            F.count("*").alias("orders"),
            money_sum("gross_amount_usd").alias("amount"),
            F.max(F.struct("ordered_at", "order_id", "currency_code")).alias("last"),
        )
        .withColumn(
            "lifetime",
            F.sum("amount").over(Window.partitionBy("customer_id").orderBy("month")),
        )
        .groupBy("customer_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("month", "orders", "amount", "lifetime", "last")
                )
            ).alias("active")
        )
    )
    activity_to_date = F.filter(
        "active", lambda entry: entry["month"] <= F.col("month_start")
    )
    state = F.col("state")
    current_month_state = F.when(state["month"] == F.col("month_start"), state)
    return (
        customers.join(active_months, "customer_id", "left")
        .withColumn("month_start", F.explode(calendar.months()))
        .withColumn("state", F.try_element_at(activity_to_date, F.lit(-1)))
        .select(
            "customer_id",
            "month_start",
            F.coalesce(current_month_state["orders"], F.lit(0)).alias("order_count"),
            money_or_zero(current_month_state["amount"]).alias("gross_amount_usd"),
            money_or_zero(state["lifetime"]).alias("lifetime_usd"),
            state["last"]["ordered_at"].alias("last_order_at"),
            state["last"]["currency_code"].alias("last_currency_code"),
        )
    )


def compute_rfm_values(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute each buyer's recency, order count and USD revenue from an aggregate that is materialized once.

    Recency is the number of days from the buyer's last order to the latest order in the dataset.
    """
    buyers = (
        compute_order_totals(orders, order_items)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_day"),
            F.count("*").alias("frequency"),
            money_sum("gross_amount_usd").alias("monetary_usd"),
        )
    )
    buyers = materialize(buyers, "buyers")
    recency = F.datediff(F.lit(buyers.agg(F.max("last_day")).first()[0]), "last_day")
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary_usd"
    )


def compute_rfm_scores(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Score buyers by recency, frequency and monetary quintile, with 5 as best. Ties get the same score."""
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary_usd"),
    }
    return with_quantile_scores(
        compute_rfm_values(orders, order_items), measures, levels=5
    )


def compute_cohort_retention(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by each buyer's first order month."""
    active_months = (
        compute_order_totals(orders, order_items)
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("gross_amount_usd").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    month_offset = (
        F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    cohort_metrics = active_months.groupBy("cohort_month", month_offset).agg(
        F.count("*").alias("active_customers"),
        money_sum("amount").alias("gross_amount_usd"),
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "gross_amount_usd",
    )


def resolve_identities(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by shared emails or sessions.

    Return every account with its group ID (the lowest customer ID in the group) and group size.
    """
    accounts = customers.select("customer_id")
    email_links = customers.where(F.trim("email") != "").withColumn(
        "link", F.concat(F.lit("email "), F.trim("email"))
    )
    sign_ins = (
        events.where(F.col("session_id") != "")
        .select("session_id", "customer_id")
        .distinct()
    )
    session_links = sign_ins.join(accounts, "customer_id").withColumn(
        "link", F.concat(F.lit("session "), "session_id")
    )
    links = union_all(
        df.select("link", F.col("customer_id").alias("node"))
        for df in (email_links, session_links)
    )

    non_root_members = connected_components(links).toDF("customer_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    group_id = F.coalesce("group_id", "customer_id").alias("group_id")
    memberships = accounts.join(non_root_members, "customer_id", "left").select(
        "customer_id", group_id
    )
    identities = join_skewed_to_aggregate(
        memberships, group_sizes, "group_id", "left"
    ).fillna({"group_size": 1})
    return identities.select("customer_id", "group_id", "group_size")
