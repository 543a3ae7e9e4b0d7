"""Session and visit analytics for the clickstream. Bot sessions can be huge, so no session is ever fully sorted."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import time_bucket
from tillhouse.models.intermediate import filter_valid_events
from tillhouse.operators.timeline import SLICE_SECONDS, Measure, asof_join, sessionize
from tillhouse.storage.workspace import materialize


def event_time_if_type(event_type: str) -> Column:
    """Return the event timestamp if the event has the given type, otherwise null."""
    return F.when(F.col("event_type") == event_type, F.col("event_at"))


def summary(events: DataFrame) -> DataFrame:
    """Deduplicate events and aggregate them to one row per session.

    Each row has the start and end times, event and page counts, landing page, last known customer and checkout flag.
    """
    event_at = F.col("event_at")
    customer_id = F.col("customer_id")
    # The bitwise complement reverses the ID order, so timestamp ties resolve to the lowest customer ID.
    signed_in = F.when(
        customer_id.isNotNull(),
        F.struct(event_at, F.bitwise_not(customer_id).alias("complement")),
    )
    page_stats = (
        filter_valid_events(events, "session_id")
        .distinct()
        .groupBy("session_id", "page_url")
        .agg(
            F.min(event_at).alias("started_at"),
            F.max(event_at).alias("ended_at"),
            F.count("*").alias("event_count"),
            F.max(signed_in).alias("signed_in"),
            F.count(event_time_if_type("checkout")).alias("checkouts"),
        )
    )
    first_seen = F.when(
        F.col("page_url").isNotNull(), F.struct("started_at", "page_url")
    )
    return page_stats.groupBy("session_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("event_count").alias("event_count"),
        F.count("page_url").alias("page_count"),
        F.min(first_seen)["page_url"].alias("landing_page"),
        F.bitwise_not(F.max("signed_in")["complement"]).alias("customer_id"),
        (F.sum("checkouts") > 0).alias("checked_out"),
    )


def sessionize_visits(events: DataFrame, inactivity_gap: timedelta) -> DataFrame:
    """Group each visitor's events into visits, starting a new one after a gap longer than `inactivity_gap`.

    Visitors are identified by customer ID, falling back to session ID for anonymous events.
    """
    visitor_keys = ["customer_id", "session_id"]
    visitor_events = (
        filter_valid_events(events)
        .dropna(how="all", subset=visitor_keys)
        .withColumn(
            "session_id", F.when(F.col("customer_id").isNull(), F.col("session_id"))
        )
    )
    measures = {
        "event_count": Measure(F.count("*"), F.sum),
        "checkout_count": Measure(F.count(event_time_if_type("checkout")), F.sum),
    }
    return sessionize(
        visitor_events, visitor_keys, "event_at", inactivity_gap, measures
    ).withColumnRenamed("session_no", "visit_no")


def compute_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions reaching each ordered funnel step (view, add to cart, checkout) by session start date.

    The first add-to-cart after a session's first view is either the first after a view in the same time bucket,
    or the first in a later bucket. The session window therefore needs only two cart timestamps per bucket.
    """
    funnel_aggs = [
        F.min("first_event").alias("first_event"),
        F.min("view").alias("view"),
        F.max("checkout").alias("checkout"),
    ]

    def cart_time_after_first_view(cart_column: str, *partition_by: str) -> Column:
        return F.when(
            F.col(cart_column) >= F.min("view").over(Window.partitionBy(*partition_by)),
            F.col(cart_column),
        )

    funnel_events = filter_valid_events(events, "session_id").select(
        "session_id",
        time_bucket(F.col("event_at"), SLICE_SECONDS).alias("slice"),
        F.col("event_at").alias("first_event"),
        event_time_if_type("product_view").alias("view"),
        event_time_if_type("add_to_cart").alias("cart"),
        event_time_if_type("checkout").alias("checkout"),
    )
    bucket_stats = (
        funnel_events.groupBy("session_id", "slice", "cart")
        .agg(*funnel_aggs)
        .withColumn(
            "cart_after_view", cart_time_after_first_view("cart", "session_id", "slice")
        )
        .groupBy("session_id", "slice")
        .agg(
            *funnel_aggs,
            F.min("cart").alias("first_cart"),
            F.min("cart_after_view").alias("cart_after_view")
        )
    )
    sessions = (
        bucket_stats.withColumn(
            "cart",
            F.least(
                "cart_after_view",
                cart_time_after_first_view("first_cart", "session_id"),
            ),
        )
        .groupBy("session_id")
        .agg(*funnel_aggs, F.min("cart").alias("cart"))
    )
    return sessions.groupBy(
        F.col("first_event").cast("date").alias("session_date")
    ).agg(
        F.count("*").alias("sessions"),
        F.count("view").alias("viewed"),
        F.count("cart").alias("carted"),
        F.count_if(F.col("checkout") >= F.col("cart")).alias("checked_out"),
    )


def backfill_customers(events: DataFrame) -> DataFrame:
    """Fill missing customer IDs from the session's previous identified event, falling back to the next one.

    All events are returned. The `resolution` column records the source of the ID: `own`, `earlier`, `later` or `none`.
    """
    columns = ["event_id", "session_id", "event_at", "customer_id"]
    parsed_events = materialize(
        events.select(*columns, F.spark_partition_id().alias("task")), "parsed-events"
    )
    has_customer = F.col("customer_id").isNotNull()
    needs_backfill = (
        ~has_customer & F.col("session_id").isNotNull() & F.col("event_at").isNotNull()
    )
    unchanged = parsed_events.where(~needs_backfill).select(
        *columns, F.when(has_customer, "own").otherwise("none").alias("resolution")
    )

    anonymous = parsed_events.where(needs_backfill).drop("customer_id")
    identified = parsed_events.select(
        "session_id", F.col("event_at").alias("seen_at"), "customer_id"
    ).dropna()
    backfilled = asof_join(
        anonymous,
        identified,
        ["session_id"],
        "event_at",
        "seen_at",
        direction="backward_else_forward",
        salt=["task"],
    )
    seen_at = F.col("seen_at")
    resolution = (
        F.when(seen_at.isNull(), "none")
        .when(seen_at <= F.col("event_at"), "earlier")
        .otherwise("later")
    )
    return unchanged.unionByName(
        backfilled.select(*columns, resolution.alias("resolution"))
    )
