"""Batch jobs over a data folder holding the raw tables.

Every function takes ``(spark, data_dir)`` plus keyword parameters with the
shop's defaults, reads the raw tables it needs and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenline.functions.geo import SHOP_LAT, SHOP_LON
from ovenline.operators import basket, customers, dashboard, delivery, order_page, orders as order_ops
from ovenline.operators import positions as pos_ops
from ovenline.operators import products as product_ops
from ovenline.operators import sales
from ovenline.operators import statuses as status_ops
from ovenline.operators.tables import flatten_record
from ovenline.plans import inputs
from ovenline.plans.inputs import DEFAULT_AS_OF
from ovenline.session import stored, work_dir
from ovenline.sources import feeds
from ovenline.sources.tables import read_table

# ---------------------------------------------------------------- ingest


def order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated orders table."""
    return inputs.orders(spark, data_dir)


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records that cannot be decoded, with the reason."""
    return feeds.order_quarantine(read_table(spark, data_dir, "order_feed"))


def product_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_ops.product_change_log(read_table(spark, data_dir, "product_changes"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_ops.product_price_history(read_table(spark, data_dir, "product_changes"))


def category_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product price change with old and new price and its category, for price-change analysis."""
    return product_ops.category_price_changes(inputs.versions(spark, data_dir))


def product_table_from_changes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return product_ops.product_table_at(read_table(spark, data_dir, "product_changes"), as_of)


def snapshot_to_changelog(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return product_ops.snapshot_to_changelog(product_table_from_changes(spark, data_dir, as_of))


def order_items_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.lines(spark, data_dir)


def enrich_items_current_catalog(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    products_now = product_table_from_changes(spark, data_dir, as_of)
    return order_ops.enrich_items_current(inputs.orders(spark, data_dir), products_now, as_of)


def enriched_items_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.enriched_items_json(inputs.lines(spark, data_dir))


def complete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.complete_orders(inputs.orders(spark, data_dir), inputs.versions(spark, data_dir))


def order_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.order_price_audit(inputs.orders(spark, data_dir), inputs.versions(spark, data_dir))


def legacy_orders_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.legacy_orders_enrich(read_table(spark, data_dir, "legacy_order_feed"), inputs.versions(spark, data_dir))


def orders_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders rebuilt from their lines at catalogue prices, without the prices that were sent."""
    return order_ops.orders_from_lines(inputs.lines(spark, data_dir))


def attach_user_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.attach_user_location(inputs.orders(spark, data_dir), inputs.users(spark, data_dir))


def initial_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.initial_status(inputs.order_heads(spark, data_dir))


def apply_retention(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, keep="P1D") -> DataFrame:
    return dashboard.apply_retention(inputs.orders(spark, data_dir), as_of, keep)


# ---------------------------------------------------------------- dashboard


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.order_count(inputs.order_heads(spark, data_dir))


def recent_order_count(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, period="PT2M") -> DataFrame:
    return dashboard.recent_order_count(inputs.order_heads(spark, data_dir), as_of, period)


def period_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, period="PT1M") -> DataFrame:
    return dashboard.period_overview(inputs.order_heads(spark, data_dir), as_of, period)


def kpi_deltas(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, period="PT1M") -> DataFrame:
    return dashboard.kpi_deltas(period_overview(spark, data_dir, as_of, period))


def orders_per_minute(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, period="PT1H", limit: int = 60) -> DataFrame:
    return dashboard.orders_time_series(inputs.order_heads(spark, data_dir), as_of, period, "minute", limit)


def orders_per_second(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, period="PT10M", limit: int = 10_000) -> DataFrame:
    return dashboard.orders_time_series(inputs.order_heads(spark, data_dir), as_of, period, "second", limit)


def series_to_long(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.series_to_long(orders_per_minute(spark, data_dir, as_of))


def mark_open_bucket(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboard.mark_open_bucket(series_to_long(spark, data_dir, as_of))


def popular_items(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, period="PT1M", k: int = 5) -> DataFrame:
    return dashboard.popular_items(inputs.lines(spark, data_dir), as_of, period, k)


def popular_categories(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, period="PT1M", k: int = 5) -> DataFrame:
    return dashboard.popular_categories(inputs.lines(spark, data_dir), as_of, period, k)


def latest_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return dashboard.latest_orders(inputs.orders(spark, data_dir), as_of, k)


def recent_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 50) -> DataFrame:
    return dashboard.recent_users(inputs.order_heads(spark, data_dir), as_of, k)


def recent_order_ids(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, k: int = 50) -> DataFrame:
    return dashboard.recent_order_ids(inputs.order_heads(spark, data_dir), as_of, k)


def hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.hourly_orders(inputs.orders(spark, data_dir))


def category_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.category_revenue_daily(inputs.lines(spark, data_dir))


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.user_order_summary(inputs.order_heads(spark, data_dir), inputs.users(spark, data_dir))


def duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.duplicate_users(inputs.users(spark, data_dir))


def merge_duplicate_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record per customer, credited with the orders of all ids they registered.

    Writes the mapping of ids (``user_ids``) and the orders under their merged
    customers (``orders``, partitioned by day) below ``out_dir``, by default a
    new folder under the checkpoint root.
    """
    out = out_dir or work_dir(spark, "merged-users")
    users = inputs.users(spark, data_dir)
    customers.master_ids(users).write.mode("overwrite").parquet(f"{out}/user_ids")
    masters = spark.read.parquet(f"{out}/user_ids")
    orders = customers.with_master_ids(inputs.orders(spark, data_dir), masters)
    orders.write.mode("overwrite").partitionBy("dt").parquet(f"{out}/orders")
    return customers.merge_users(users, masters, spark.read.parquet(f"{out}/orders"))


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` products for every customer that they never ordered, by what is bought together."""
    lines = order_ops.order_items_enrich(inputs.orders(spark, data_dir), inputs.versions(spark, data_dir), keep=("user_id",))
    bought = stored(lines.select("user_id", "order_id", "product_id").distinct())
    return customers.recommend_products(
        bought.select("user_id", "product_id").distinct(),
        basket.product_pair_affinity(bought),
        product_table_from_changes(spark, data_dir, as_of=None),
        k,
    )


def arrival_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.arrival_lag_stats(inputs.orders(spark, data_dir, with_arrival=True))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.product_pair_affinity(inputs.lines(spark, data_dir))


# ---------------------------------------------------------------- order tracking


def orders_enriched_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.status_history(spark, data_dir)


def enriched_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_ops.enriched_orders_json(inputs.status_history(spark, data_dir))


def status_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status records that give no status version, written to their own table and read back.

    The table goes to ``out_dir`` (a new folder under the checkpoint root
    when not given), replacing an earlier run's content there.
    """
    out = out_dir or work_dir(spark, "status-quarantine")
    rejected = status_ops.status_quarantine(inputs.orders(spark, data_dir), read_table(spark, data_dir, "status_feed"))
    rejected.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def current_order_state(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return status_ops.current_order_state(inputs.status_history(spark, data_dir), as_of)


def orders_by_current_status(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return status_ops.orders_by_current_status(current_order_state(spark, data_dir, as_of))


def status_dwell_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                       exclude=("DELIVERED", "OUT_FOR_DELIVERY")) -> DataFrame:
    return status_ops.status_dwell_stats(current_order_state(spark, data_dir, as_of), as_of, exclude)


def approx_dwell_percentiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             exclude=("DELIVERED", "OUT_FOR_DELIVERY")) -> DataFrame:
    return status_ops.approx_dwell_percentiles(current_order_state(spark, data_dir, as_of), as_of, exclude)


def stuck_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, status: str = "BEING_COOKED",
                 threshold_ms: int = 60_000, k: int | None = None) -> DataFrame:
    return status_ops.stuck_orders(current_order_state(spark, data_dir, as_of), as_of, status, threshold_ms, k)


def user_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, user_ids=None, k: int = 50) -> DataFrame:
    return status_ops.user_orders(current_order_state(spark, data_dir, as_of), user_ids, k)


def status_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, ids=None, k: int = 50) -> DataFrame:
    return status_ops.status_history(inputs.status_history(spark, data_dir), as_of, ids, k)


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_ops.status_transition_times(inputs.status_history(spark, data_dir))


def status_sequence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_ops.status_sequence_violations(inputs.status_history(spark, data_dir))


def status_occupancy_per_minute(spark: SparkSession, data_dir: str, start="2026-05-04T00:00:00Z",
                                end="2026-05-06T00:00:00Z") -> DataFrame:
    return status_ops.status_occupancy_per_minute(inputs.status_history(spark, data_dir), start, end)


def delivery_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = stored(inputs.orders(spark, data_dir))
    return status_ops.delivery_duration_stats(orders, inputs.status_history(spark, data_dir, orders))


def delivery_time_prediction(spark: SparkSession, data_dir: str, split="2026-05-05T00:00:00Z", root: str | None = None) -> DataFrame:
    """How long each order placed from ``split`` on will take to arrive, learned from earlier ones.

    The trained model is kept in ``model`` below ``root`` and loaded from there to
    score; ``error`` beside it holds its mean error on the predicted orders.
    """
    from pyspark.ml import PipelineModel

    from ovenline.functions.time import ts_lit
    from ovenline.operators import promise

    root = root or work_dir(spark, "promise")
    orders = stored(inputs.orders(spark, data_dir))
    known = stored(promise.with_duration(orders.drop("items"), inputs.status_history(spark, data_dir, orders)))
    earlier = known.where((F.col("ts") < ts_lit(split)) & F.col("actual_seconds").isNotNull())
    usual = earlier.agg(F.percentile_approx("actual_seconds", 0.5)).first()[0]
    later = known.where(F.col("ts") >= ts_lit(split))
    if usual is None:  # nothing to learn from
        return later.select("id", "ts", F.lit(0.0).alias("predicted_seconds"), "actual_seconds")
    promise.train_promise(earlier).write().overwrite().save(f"{root}/model")
    predicted = promise.promise(PipelineModel.load(f"{root}/model"), later)
    promise.promise_error(predicted, usual).write.mode("overwrite").parquet(f"{root}/error")
    return predicted.select("id", "ts", "predicted_seconds", "actual_seconds")


def demand_forecast(spark: SparkSession, data_dir: str, split="2026-05-05T00:00:00Z", root: str | None = None) -> DataFrame:
    """Items of every category expected in each of the 24 hours from ``split`` on, beside those ordered.

    The model and the forecast's error are stored below ``root``.
    """
    root = root or work_dir(spark, "demand")
    demand = stored(sales.hourly_demand(inputs.lines(spark, data_dir)))
    sales.train_demand(demand, split).write.mode("overwrite").parquet(f"{root}/model")
    forecast = sales.forecast_demand(spark.read.parquet(f"{root}/model"), demand, split)
    sales.forecast_error(forecast, demand, split).write.mode("overwrite").parquet(f"{root}/error")
    return forecast


def price_change_effect(spark: SparkSession, data_dir: str, period="PT6H") -> DataFrame:
    """Each product's share of all items sold before and after every change of its price."""
    versions = stored(inputs.versions(spark, data_dir))
    lines = order_ops.order_items_enrich(inputs.orders(spark, data_dir), versions)
    return sales.price_change_effect(stored(sales.price_changes(versions)), lines, period)


def next_kitchen_site(spark: SparkSession, data_dir: str, km_per_hour: float = 150.0) -> DataFrame:
    """For every cell of the delivery area, the courier time that a second kitchen there would have saved."""
    from ovenline.operators.sites import kitchen_sites

    return kitchen_sites(inputs.orders(spark, data_dir), km_per_hour=km_per_hour)


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and day of arrival: records that were accepted, rejected or repeats of others."""
    from ovenline.operators import reconciliation

    return reconciliation.feed_reconciliation(*(read_table(spark, data_dir, f"{name}_feed") for name in ("order", "status", "position")))


def order_funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders reaching each lifecycle status per shop-local hour of placement, with stage-to-stage shares."""
    orders = stored(inputs.orders(spark, data_dir))
    return status_ops.order_funnel_conversion(orders, inputs.status_history(spark, data_dir, orders))


def order_products(spark: SparkSession, data_dir: str, ids=None, k: int = 20) -> DataFrame:
    return order_page.order_products(inputs.lines(spark, data_dir), ids, k)


def order_lines_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete orders as one flat row per line, nested fields named by their path; for tools that know no nesting."""
    return flatten_record(complete_orders(spark, data_dir), unnest=("items",))


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = stored(inputs.orders(spark, data_dir))
    return order_page.order_details(
        orders, inputs.lines(spark, data_dir, orders), inputs.status_history(spark, data_dir, orders),
        inputs.courier_fixes(spark, data_dir),
    )


# ---------------------------------------------------------------- couriers and geography


def delivery_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos_ops.delivery_status_upsert(read_table(spark, data_dir, "position_feed"))


def position_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos_ops.position_quarantine(read_table(spark, data_dir, "position_feed"))


def delivery_position(spark: SparkSession, data_dir: str, ids=None, as_of=DEFAULT_AS_OF,
                      default=(SHOP_LAT, SHOP_LON)) -> DataFrame:
    if ids is None:
        requested = inputs.orders(spark, data_dir).select(F.col("id").alias("order_id"))
    else:
        requested = spark.createDataFrame([(i,) for i in ids], "order_id string")
    return pos_ops.delivery_position(inputs.courier_fixes(spark, data_dir), requested, as_of, default)


def active_deliveries(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders out for delivery at ``as_of`` with their latest courier position."""
    from ovenline.functions.time import seconds_between, ts_lit

    state = current_order_state(spark, data_dir, as_of).where(F.col("status") == "OUT_FOR_DELIVERY")
    out = state.select("id", "user_id", F.col("ts").alias("out_since"))
    requested = out.select(F.col("id").alias("order_id"))
    fixes = inputs.courier_fixes(spark, data_dir).join(requested.withColumnRenamed("order_id", "id"), "id", "left_semi")
    pos = pos_ops.delivery_position(fixes, requested, as_of)
    joined = out.join(pos, out["id"] == pos["order_id"], "left")
    return joined.select(
        "id", "user_id", "out_since",
        (seconds_between(ts_lit(as_of), F.col("out_since")) / 60.0).alias("minutes_out"),
        "delivery_lat", "delivery_lon", F.col("ts").alias("position_ts"), "has_position",
    )


def courier_track_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos_ops.courier_track_distance(inputs.courier_fixes(spark, data_dir))


def courier_speed_anomalies(spark: SparkSession, data_dir: str, max_kmh: float = 200.0) -> DataFrame:
    return pos_ops.courier_speed_anomalies(inputs.courier_fixes(spark, data_dir), max_kmh)


def _estimates(spark: SparkSession, data_dir: str, origin, km_per_hour: float) -> tuple[DataFrame, DataFrame]:
    """Estimated arrivals and the status times of all orders, whose lines are neither read nor moved."""
    orders = stored(inputs.order_heads(spark, data_dir).select("id", "user_id", "ts"))
    versions = feeds.status_versions(read_table(spark, data_dir, "status_feed"))
    history = status_ops.join_order_statuses(orders.select("id", "ts"), versions)
    return delivery.delivery_eta(orders, inputs.users(spark, data_dir), history, origin, km_per_hour), history


def courier_on_time_rate(spark: SparkSession, data_dir: str, km_per_hour: float = 150.0, tolerance_s: float = 60.0) -> DataFrame:
    """Deliveries per shop-local hour of departure and the share within the estimated time plus a tolerance."""
    eta, history = _estimates(spark, data_dir, (SHOP_LAT, SHOP_LON), km_per_hour)
    return delivery.courier_on_time_rate(eta, history, tolerance_s)


def delivery_eta(spark: SparkSession, data_dir: str, origin=(SHOP_LAT, SHOP_LON), km_per_hour: float = 150.0) -> DataFrame:
    eta, _ = _estimates(spark, data_dir, origin, km_per_hour)
    return eta.select("id", "user_id", "distance_m", "travel_s", "departure", "arrival")


def route_points(spark: SparkSession, data_dir: str, origin=(SHOP_LAT, SHOP_LON), km_per_hour: float = 150.0,
                 step_s: float = 1.0) -> DataFrame:
    eta, _ = _estimates(spark, data_dir, origin, km_per_hour)
    return delivery.route_points(eta, origin, step_s)


def within_delivery_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.within_delivery_area(inputs.users(spark, data_dir))


def orders_outside_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.orders_outside_area(inputs.orders(spark, data_dir))


# ---------------------------------------------------------------- hopping windows


def _orders_with_stream_time(spark: SparkSession, data_dir: str) -> DataFrame:
    from ovenline.operators.windows import stream_time

    return stream_time(inputs.orders(spark, data_dir, with_arrival=True), ["msg_time", "msg_offset"])


def hopping_window_metrics(spark: SparkSession, data_dir: str, size="PT1M", hop="PT1S", grace="PT1M") -> DataFrame:
    """Order count and revenue per 60 s window every second, late orders dropped per window."""
    from ovenline.operators.windows import hopping_window_metrics as hopping

    return hopping(_orders_with_stream_time(spark, data_dir), size, hop, grace)


def late_order_drops(spark: SparkSession, data_dir: str, size="PT1M", hop="PT1S", grace="PT1M") -> DataFrame:
    """Orders that arrived too late for some of their windows."""
    from ovenline.operators.windows import late_order_drops as drops

    return drops(_orders_with_stream_time(spark, data_dir), size, hop, grace)


def window_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current and previous minute read from the stored hopping windows."""
    from ovenline.operators.windows import window_overview as overview

    return overview(hopping_window_metrics(spark, data_dir), as_of)


# ---------------------------------------------------------------- catalogue


def sitemap_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    from ovenline.operators.catalog import sitemap_urls as urls

    return urls(read_table(spark, data_dir, "sitemap_docs"))


def pending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    from ovenline.operators.catalog import pending_pages as pending

    return pending(sitemap_urls(spark, data_dir), read_table(spark, data_dir, "product_pages"))


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from ovenline.operators.catalog import extract_products as extract

    return extract(read_table(spark, data_dir, "product_pages"))


def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from ovenline.operators.catalog import normalize_products as normalize

    return normalize(extract_products(spark, data_dir))


def menu_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose menu page disagrees with the product table after all its changes."""
    from ovenline.operators import catalog

    fetched = read_table(spark, data_dir, "product_pages").groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    products = product_ops.product_table_at(read_table(spark, data_dir, "product_changes"), None)
    return catalog.menu_discrepancies(normalize_products(spark, data_dir).join(fetched, "url"), products)


def build_product_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Menu pages to a written catalogue (CSV and JSON lines), with reports of pending and broken pages.

    Outputs go to ``out_dir`` (a new folder under the checkpoint root when
    not given): ``csv/``, ``json/``, ``pending/`` and ``errors/``.
    """
    from ovenline.session import work_dir
    from ovenline.sources.files import write_catalog

    out = out_dir or work_dir(spark, "catalogue")
    pending_pages(spark, data_dir).write.mode("overwrite").parquet(f"{out}/pending")
    extracted = extract_products(spark, data_dir)
    extracted.where(F.col("error").isNotNull()).select("url", "error").write.mode("overwrite").parquet(f"{out}/errors")
    from ovenline.operators.catalog import normalize_products as normalize

    normalized = normalize(spark.read.schema(extracted.schema).parquet(_stage(extracted, f"{out}/extracted")))
    staged = spark.read.parquet(_stage(normalized, f"{out}/products"))
    write_catalog(staged, out)
    return staged.select("name", "description", "price", "category", "image")


def _stage(df: DataFrame, path: str) -> str:
    """Write an intermediate table once so later steps read it instead of recomputing it."""
    df.write.mode("overwrite").parquet(path)
    return path


def load_menu_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load a catalogue CSV folder into the product table, ids in file order."""
    from ovenline.sources.files import load_dimension_csv

    return load_dimension_csv(spark, csv_dir)


# Record layout of published enriched order lines.
ENRICHED_LINE_SCHEMA = (
    "orderId string, createdAt string, product struct<id:string,name:string,category:string,image:string,price:double>, "
    "orderItem struct<productId:string,quantity:int,price:decimal(18,2)>"
)


def read_keyed_json_lines(spark: SparkSession, path: str, schema: str = ENRICHED_LINE_SCHEMA) -> DataFrame:
    """Typed records read from ``key: {json}`` lines or plain JSON lines."""
    from ovenline.sources.files import read_keyed_json_lines as read_lines

    return read_lines(spark, path, schema)


# Fields of the record files, by the kind of record that begins their names.
RECORD_FILES = {
    "scraped": "name string, description string, price decimal(18,2), category string, image string, "
    "crusts array<string>, crustSizes array<string>, prices map<string,decimal(18,2)>",
    "products": "id string, name string, description string, price decimal(18,2), category string, image string",
    "orders": "id string, items array<struct<productId:bigint,price:decimal(18,2),quantity:int>>",
}


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Scraped products, catalogue products and orders from the JSON line files below ``path``.

    One row per line that is not blank, with the ``kind`` of its file. Fields that
    a kind lacks are null, and so are all fields of a line that cannot be parsed.
    """
    from ovenline.sources.files import read_keyed_json_lines as read_lines

    kinds = [
        read_lines(spark, path, schema, keyed=kind != "scraped", files=f"{kind}-").select(F.lit(kind).alias("kind"), "*")
        for kind, schema in RECORD_FILES.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kinds)
