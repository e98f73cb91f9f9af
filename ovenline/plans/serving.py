"""The serving tables: loaded once, then read by the dashboard and looked after by maintenance jobs.

All of them lie in one table store, so loading, repairing and compacting show their
results in one step. Jobs take the raw topics from ``data_dir`` and keep the
tables below ``root``, by default a new folder under the checkpoint root;
tables that are there already are not built again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenline.functions.time import to_timedelta, to_utc_datetime, ts_lit
from ovenline.operators import dashboard, statuses
from ovenline.operators.orders import enrich_items_current, line_repairs, migrated_orders, order_items_enrich
from ovenline.operators.positions import delivery_status_upsert
from ovenline.operators.products import product_table_at
from ovenline.operators.recovery import recover_orders, without_orders
from ovenline.operators.sales import bookings
from ovenline.plans import inputs
from ovenline.plans.inputs import DEFAULT_AS_OF
from ovenline.session import stored, work_dir
from ovenline.sources.feeds import ITEM_TYPE, order_quarantine
from ovenline.sources.table_store import TableStore
from ovenline.sources.tables import read_table

SCHEMAS = {
    "orders": f"id string, user_id bigint, ts timestamp, price decimal(18,2), items {ITEM_TYPE}, products_ordered int, "
    "total_quantity int, delivery_lat double, delivery_lon double, dt date, msg_offset bigint",
    "order_items_enriched": "order_id string, line_no int, ts timestamp, dt date, product_id bigint, product_name string, "
    "product_category string, product_image string, product_price double, quantity int, line_price decimal(18,2)",
    "orders_enriched": f"id string, user_id bigint, status string, items {ITEM_TYPE}, price decimal(18,2), ts timestamp, "
    "seq bigint, dt date, is_current boolean",
    "deliveryStatuses": "id string, delivery_lat double, delivery_lon double, status string, "
    "location struct<lon:double,lat:double>, ts timestamp, seq bigint, dt date, is_current boolean",
    "order_quarantine": "msg_offset bigint, msg_key string, msg_time timestamp, payload string, reason string",
    "live_order_lines": "order_id string, line_no int, ts timestamp, dt date, product_id bigint, product_name string, "
    "product_category string, product_image string, product_price double, quantity int",
    "sales_ledger": "business_date date, booked_on date, orders bigint, revenue decimal(28,2), is_correction boolean",
}
PARTITIONS = dict.fromkeys(SCHEMAS, "dt") | {"order_quarantine": "reason", "sales_ledger": "booked_on"}
DASHBOARD_TABLES = ("orders", "order_items_enriched", "orders_enriched")
DAILY_TABLES = (*DASHBOARD_TABLES, "deliveryStatuses")


def serving_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, SCHEMAS, PARTITIONS)


def load_serving_tables(spark: SparkSession, data_dir: str, root: str, tables=DAILY_TABLES, steps: int = 1) -> TableStore:
    """Build the named tables from the topics, in ``steps`` commits of which each takes a share of every hour's rows.

    A load that was stopped goes on after its last commit; tables that are finished are left as they are.
    """
    store = serving_store(spark, root)
    loaded = store.version().batches
    missing = [name for name in tables if f"loaded {name}" not in loaded]
    if not missing:
        return store
    orders = stored(inputs.orders(spark, data_dir))
    sources = {
        "orders": lambda: orders,
        "order_items_enriched": lambda: order_items_enrich(orders, inputs.versions(spark, data_dir)),
        "orders_enriched": lambda: statuses.stored_orders_enriched(orders, read_table(spark, data_dir, "status_feed")),
        "deliveryStatuses": lambda: delivery_status_upsert(read_table(spark, data_dir, "position_feed")),
        "order_quarantine": lambda: order_quarantine(read_table(spark, data_dir, "order_feed")),
    }
    rows = {name: sources[name]() if steps == 1 else stored(sources[name]()) for name in missing}
    for step in range(steps):
        due = {name: frame for name, frame in rows.items() if loaded.get(f"step of {steps} for {name}", -1) < step}
        if steps > 1:
            share = lambda frame: frame.where(F.pmod(F.xxhash64(*frame.columns[:3]), F.lit(steps)) == step)
            due = {name: share(frame) for name, frame in due.items()}
        changes = [store.append(name, frame) for name, frame in due.items()]
        batches = {f"step of {steps} for {name}": step for name in due}
        if step == steps - 1:
            batches |= {f"loaded {name}": 0 for name in due}
        store.commit(*changes, batches=batches)
    return store


def compact_serving_tables(spark: SparkSession, data_dir: str, root: str | None = None, steps: int = 4) -> DataFrame:
    """Merge each day's small files; rows and files of every table and day before and after.

    Tables not there yet are loaded first, in ``steps`` commits.
    """
    store = load_serving_tables(spark, data_dir, root or work_dir(spark, "serving"), steps=steps)
    report = store.compact()
    counts = [
        store.read(name).groupBy("dt").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "dt", "rows")
        for name in DAILY_TABLES
    ]
    files = report.withColumn("dt", F.col("value").cast("date")).drop("value")
    return reduce(DataFrame.unionByName, counts).join(files, ["table_name", "dt"]).select(
        "table_name", "dt", "rows", "files_before", "files_after"
    )


def replay_quarantined_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Recover orders without a usable creation time and move them from the quarantine to the orders table.

    Both tables change in one step. Returns the recovered orders; a further
    run on the same ``root`` finds none.
    """
    root = root or work_dir(spark, "replay")
    store = load_serving_tables(spark, data_dir, root, ("orders", "order_quarantine"))
    now = store.version()
    rejected, orders = store.read("order_quarantine", version=now), store.read("orders", version=now)
    recovered = stored(recover_orders(rejected, read_table(spark, data_dir, "status_feed"), orders))
    if not recovered.isEmpty():
        reasons = {part.value for part in now.tables["order_quarantine"]}
        kept = without_orders(rejected, recovered)
        store.commit(store.append("orders", recovered), store.replace("order_quarantine", kept, reasons, now))
    return recovered


def migrate_legacy_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the single-product orders of the older producer to the orders table.

    Orders whose id the table has already stay out, so a further run on the same ``root`` adds nothing.
    Returns the orders added.
    """
    store = load_serving_tables(spark, data_dir, root or work_dir(spark, "migration"), ("orders",))
    legacy = migrated_orders(read_table(spark, data_dir, "legacy_order_feed"), inputs.users(spark, data_dir))
    added = stored(legacy.join(store.read("orders").select("id"), "id", "left_anti"))
    if not added.isEmpty():
        store.commit(store.append("orders", added))
    return added


def repair_enriched_items(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Give stored order lines the product version that was in force when they were ordered.

    The lines are those that a live join with the product table left up to ``as_of``; they are stored first
    unless ``root`` has them. Only days with a wrong line are written again, all in one step. Returns what changed.
    """
    store = serving_store(spark, root or work_dir(spark, "repair"))
    orders = stored(inputs.orders(spark, data_dir))
    if "live_order_lines" not in store.version().tables:
        products = product_table_at(read_table(spark, data_dir, "product_changes"), as_of)
        live = enrich_items_current(orders, products, as_of).withColumn("dt", F.to_date("ts"))
        store.commit(store.append("live_order_lines", live))
    now = store.version()
    right = stored(order_items_enrich(orders.where(F.col("ts") <= ts_lit(as_of)), inputs.versions(spark, data_dir)))
    repairs = stored(line_repairs(store.read("live_order_lines", version=now), right))
    days = [row["dt"] for row in repairs.select("dt").distinct().collect()]
    if days:
        store.commit(store.replace("live_order_lines", right.where(F.col("dt").isin(days)), days, now))
    return repairs


def sales_ledger(spark: SparkSession, data_dir: str, root: str | None = None, through: str | None = None) -> DataFrame:
    """Book the sales of every shop-local day not booked yet, and return the whole ledger.

    Orders that arrive after their day are booked as corrections on the day of their arrival; booked rows never
    change. Run it after the end of a day with that day as ``through`` (ISO date); without it all days count as ended.
    """
    store = serving_store(spark, root or work_dir(spark, "ledger"))
    rows = stored(bookings(inputs.order_heads(spark, data_dir, with_arrival=True)))
    days = {row["booked_on"].isoformat() for row in rows.select("booked_on").distinct().collect()}
    closed = store.version().batches
    due = sorted(day for day in days if f"sales of {day}" not in closed and (through is None or day <= through))
    if due:
        new = rows.where(F.col("booked_on").cast("string").isin(due))
        store.commit(store.append("sales_ledger", new), batches={f"sales of {day}": 0 for day in due})
    return store.read("sales_ledger")


def panel(name: str, rows: DataFrame, measures: list[str], label: Column | None = None, detail: Column | None = None) -> DataFrame:
    """A panel in long form: a row for each of its rows and measures.

    Rows without a rank are numbered by their label; such panels have a few dozen rows.
    """
    text = lambda value: F.lit(None).cast("string") if value is None else value.cast("string")
    rank = F.col("rank") if "rank" in rows.columns else F.row_number().over(Window.orderBy("label"))
    wide = rows.withColumns({"label": text(label), "detail": text(detail)}).select(
        F.lit(name).alias("panel"), rank.cast("int").alias("row_no"), "label", "detail",
        *(F.col(measure).cast("double").alias(measure) for measure in measures),
    )
    return wide.unpivot(["panel", "row_no", "label", "detail"], measures, "measure", "value")


def dashboard_panels(store: TableStore, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every dashboard panel at ``as_of``, from the stored tables only.

    Panels over a trailing period read just the days that it touches.
    """
    now, end = store.version(), to_utc_datetime(as_of)

    def recent(table: str, period: str) -> DataFrame:
        first = (end - to_timedelta(period)).date()
        return store.read(table, {first, end.date()}, now)

    orders, state = store.read("orders", version=now), stored(
        statuses.current_order_state(store.read("orders_enriched", version=now), as_of)
    )
    minutes = dashboard.orders_time_series(recent("orders", "PT1H"), as_of)
    items = dashboard.popular_items(recent("order_items_enriched", "PT1M"), as_of)
    categories = dashboard.popular_categories(recent("order_items_enriched", "PT1M"), as_of)
    kpis = dashboard.kpi_deltas(dashboard.period_overview(recent("orders", "PT2M"), as_of))
    dwell = statuses.status_dwell_stats(state, as_of)
    column = F.col
    return reduce(DataFrame.unionByName, [
        panel("kpi_deltas", kpis, kpis.columns),
        panel("orders_per_minute", minutes, ["orders", "revenue"], column("bucket_text")),
        panel("popular_items", items, ["orders", "quantity", "quantity_per_order"], column("product"), column("image")),
        panel("popular_categories", categories, ["orders", "quantity"], column("category")),
        panel("status_dwell_stats", dwell, dwell.columns[1:], column("status")),
        panel("stuck_orders", statuses.stuck_orders(state, as_of, k=5), ["price", "time_in_status"], column("id"),
              F.date_format("ts", "yyyy-MM-dd HH:mm:ss")),
        panel("latest_orders", dashboard.latest_orders(orders, as_of),
              ["price", "user_id", "products_ordered", "total_quantity"], column("id"), column("date_time")),
    ])


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Store the topics as serving tables, unless ``root`` has them, and fill all dashboard panels from these."""
    store = load_serving_tables(spark, data_dir, root or work_dir(spark, "dashboard"), DASHBOARD_TABLES)
    return dashboard_panels(store, as_of)
