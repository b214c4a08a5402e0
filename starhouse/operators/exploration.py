"""Exploration queries over the star schema: breakdowns, rankings, trends and shares.

``f`` is the sales fact, ``c`` the customer dimension, ``p`` the product
dimension.  Facts are paired with a dimension by a left join on the surrogate
key, which keeps orphan sales as one NULL group.  Because surrogate keys are
unique in their dimension, sums, counts, minima and maxima are computed on the
fact *per key first* (map-side partial aggregation, so a hot key never
funnels into one task) and the few resulting rows are joined to the
dimension afterwards.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.core import (
    full_name,
    iavg,
    idiv,
    money_text,
    percent_text,
    share_decimal,
    years_between_dates,
)
from starhouse.operators.totals import dealt_out, totals_by

#: English three-letter month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _dated(f: DataFrame) -> DataFrame:
    return f.where(F.col("order_date").isNotNull())


def per_key(f: DataFrame, key: str, dim: DataFrame, dim_cols: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate ``f`` by surrogate ``key``, then attach ``dim_cols`` of ``dim`` by a left join.

    Orphan facts (NULL key) stay one group with NULL attributes.
    """
    agg = f.groupBy(key).agg(*aggs)
    d = dim.select(key, *dim_cols)
    return agg.join(d, key, "left")


# --- distinct values ---------------------------------------------------------

def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct combinations of ``cols``; NULL is a value; exact text."""
    return df.select(*cols).distinct()


# --- dates -------------------------------------------------------------------

def order_date_range(f: DataFrame) -> DataFrame:
    """First and last order date and the calendar years between them."""
    return f.agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).select(
        "first_order_date",
        "last_order_date",
        years_between_dates("first_order_date", "last_order_date").alias("order_range_years"),
    )


def fulfilment_times(f: DataFrame) -> DataFrame:
    """Average whole days from order to shipment and to due date, truncated."""
    return f.agg(
        iavg(F.datediff("ship_date", "order_date").cast("bigint")).alias("avg_shipping_time_days"),
        iavg(F.datediff("due_date", "order_date").cast("bigint")).alias("avg_delivery_time_days"),
    )


# --- dimension breakdowns ----------------------------------------------------

def count_by(df: DataFrame, group: list[str], counted: str, name: str, distinct: bool = False,
             descending: bool = True) -> DataFrame:
    """Count non-NULL ``counted`` values per group (distinct ones if asked), largest first."""
    measure = F.count_distinct(counted) if distinct else F.count(counted)
    out = df.groupBy(*group).agg(measure.alias(name))
    return out.orderBy(F.col(name).desc()) if descending else out


def avg_cost_by_category(p: DataFrame) -> DataFrame:
    """Truncated average product cost per category, as money text, highest first."""
    return (
        p.groupBy("category").agg(iavg("cost").alias("_n"))
        .orderBy(F.col("_n").desc())
        .select("category", money_text("_n").alias("avg_cost"))
    )


def birth_year_distribution(c: DataFrame) -> DataFrame:
    """Distinct customers per birth year; unknown birth dates form one group."""
    return c.groupBy(F.year("birthdate").cast("int").alias("birth_year")).agg(
        F.count_distinct("customer_id").alias("customers")
    )


def attribute_completeness(c: DataFrame) -> DataFrame:
    """NULL and 'N/A' counts for each descriptive customer column."""
    text_cols = ["customer_number", "first_name", "last_name", "country", "gender", "marital_status"]
    date_cols = ["birthdate", "create_date"]
    aggs = [F.count(F.lit(1)).alias("_total")]
    for col in text_cols + date_cols:
        aggs.append(F.count_if(F.col(col).isNull()).alias(f"{col}__null"))
        if col in text_cols:
            aggs.append(F.count_if(F.col(col) == "N/A").alias(f"{col}__na"))
    stats = c.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(col).alias("column_name"),
            F.col("_total").alias("total_rows"),
            F.col(f"{col}__null").alias("null_count"),
            (F.col(f"{col}__na") if col in text_cols else F.lit(0).cast("bigint")).alias("na_count"),
        )
        for col in text_cols + date_cols
    ])
    return stats.select(F.inline(rows))


# --- fact breakdowns ---------------------------------------------------------

def avg_customer_sales_by_country(f: DataFrame, c: DataFrame) -> DataFrame:
    """Average total spend per customer in each country, as money text, highest first."""
    spend = per_key(f, "customer_key", c, ["country"], [F.sum("sales_amount").alias("_s")])
    return (
        spend.groupBy("country").agg(iavg("_s").alias("_n"))
        .orderBy(F.col("_n").desc())
        .select("country", money_text("_n").alias("avg_sales"))
    )


def revenue_by_category(f: DataFrame, p: DataFrame) -> DataFrame:
    """Total revenue per category as money text, highest first."""
    per_product = per_key(f, "product_key", p, ["category"], [F.sum("sales_amount").alias("_s")])
    return (
        per_product.groupBy("category").agg(F.sum("_s").alias("_n"))
        .orderBy(F.col("_n").desc())
        .select("category", money_text("_n").alias("total_revenue"))
    )


def revenue_by_customer(f: DataFrame, c: DataFrame) -> DataFrame:
    """Total sales per customer (id and names), orphans as one NULL row, highest first."""
    per_customer = per_key(f, "customer_key", c, ["customer_id", "first_name", "last_name"],
                           [F.sum("sales_amount").alias("_s")])
    return (
        per_customer.groupBy("customer_id", "first_name", "last_name")
        .agg(F.sum("_s").alias("total_sales"))
        .orderBy(F.col("total_sales").desc())
        .select("customer_id", full_name("first_name", "last_name").alias("customer_name"), "total_sales")
    )


def quantity_by_country(f: DataFrame, c: DataFrame) -> DataFrame:
    """Units sold per customer country, highest first."""
    per_customer = per_key(f, "customer_key", c, ["country"], [F.sum("quantity").alias("_q")])
    return per_customer.groupBy("country").agg(F.sum("_q").alias("total_sold")).orderBy(
        F.col("total_sold").desc()
    )


# --- time series -------------------------------------------------------------

def sales_by_year(f: DataFrame) -> DataFrame:
    """Dated sales and customer-attributed lines per order year."""
    return (
        _dated(f).groupBy(F.year("order_date").cast("int").alias("order_year"))
        .agg(F.sum("sales_amount").alias("total_sales"), F.count("customer_key").alias("total_customers"))
        .orderBy("order_year")
    )


def sales_seasonality(f: DataFrame) -> DataFrame:
    """Dated sales per calendar month over all years."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return (
        _dated(f).groupBy(F.month("order_date").cast("int").alias("month_id"))
        .agg(F.count("customer_key").alias("total_customers"), F.sum("sales_amount").alias("total_sales"))
        .select("month_id", F.element_at(names, F.col("month_id")).alias("order_month"),
                "total_customers", "total_sales")
        .orderBy("month_id")
    )


def product_price_changes(f: DataFrame, p: DataFrame) -> DataFrame:
    """Yearly average line amount per product name, for names whose average changes.

    The yearly averages are computed first; the per-name window then only sees
    one row per year.
    """
    lines = _dated(f).select(F.year("order_date").cast("int").alias("order_year"), "product_key", "sales_amount")
    per_product_year = lines.groupBy("order_year", "product_key").agg(
        F.sum("sales_amount").alias("_s"), F.count("sales_amount").alias("_c")
    ).join(p.select("product_key", "product_name"), "product_key", "left")
    yearly = per_product_year.groupBy("order_year", "product_name").agg(
        idiv(F.sum("_s"), F.sum("_c")).alias("avg_price")
    )
    w = Window.partitionBy("product_name")
    return (
        yearly.where(F.col("product_name").isNotNull())
        .withColumn("_lo", F.min("avg_price").over(w))
        .withColumn("_hi", F.max("avg_price").over(w))
        .where(F.col("_lo") != F.col("_hi"))
        .select("order_year", "product_name", "avg_price")
        .orderBy("product_name", "order_year")
    )


def _monthly(f: DataFrame) -> DataFrame:
    return _dated(f).groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("sales_amount").alias("total_sales"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
    )


def monthly_running_totals(f: DataFrame, reset: str | None = "month") -> DataFrame:
    """Monthly sales with a running total and moving average price.

    ``reset='month'`` (the published monthly report's definition) restarts
    both windows every month, so they repeat the month's own values;
    ``'year'`` restarts every year and ``None`` never restarts.
    """
    m = _monthly(f).withColumn("avg_price", idiv("_price_sum", "_price_n"))
    if reset == "month":
        w = Window.partitionBy("month").orderBy("month")
    elif reset == "year":
        w = Window.partitionBy(F.year("month")).orderBy("month")
    else:
        w = Window.orderBy("month")
    w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        F.col("month").alias("order_date"),
        "total_sales",
        F.sum("total_sales").over(w).alias("running_total"),
        idiv(F.sum("avg_price").over(w), F.count("avg_price").over(w)).alias("moving_average"),
    ).orderBy("order_date")


def cumulative_sales(f: DataFrame, window_months: int = 3) -> DataFrame:
    """Monthly sales with a true running total and a moving average price over calendar months.

    The window runs over the monthly rows (one per month), so it stays small
    whatever the number of sales lines.
    """
    m = _monthly(f).withColumn("avg_price", idiv("_price_sum", "_price_n")).withColumn(
        "_mi", (F.year("month") * 12 + F.month("month")).cast("bigint")
    )
    running = Window.orderBy("_mi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moving = Window.orderBy("_mi").rangeBetween(-(window_months - 1), Window.currentRow)
    return m.select(
        F.col("month").alias("order_month"),
        "total_sales",
        "avg_price",
        F.sum("total_sales").over(running).alias("running_total"),
        idiv(F.sum("avg_price").over(moving), F.count("avg_price").over(moving)).alias("moving_avg_price"),
    ).orderBy("order_month")


def product_yearly_performance(f: DataFrame, p: DataFrame) -> DataFrame:
    """Each product name's yearly sales against its own average and its previous year with sales."""
    lines = _dated(f).select(F.year("order_date").cast("int").alias("order_year"), "product_key", "sales_amount")
    per_product_year = lines.groupBy("order_year", "product_key").agg(F.sum("sales_amount").alias("_s")).join(
        p.select("product_key", "product_name"), "product_key", "left"
    )
    yearly = per_product_year.groupBy("order_year", "product_name").agg(F.sum("_s").alias("current_sales"))
    by_name = Window.partitionBy("product_name")
    ordered = by_name.orderBy("order_year")
    out = yearly.select(
        "order_year",
        "product_name",
        "current_sales",
        idiv(F.sum("current_sales").over(by_name), F.count("current_sales").over(by_name)).alias("avg_sales"),
        F.lag("current_sales").over(ordered).alias("py_sales"),
    )
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")
    return out.select(
        "order_year", "product_name", "current_sales", "avg_sales",
        F.when(diff_avg < 0, "Below avg").when(diff_avg > 0, "Above avg").otherwise("Avg").alias("avg_flag"),
        "py_sales",
        F.when(diff_py < 0, "Decrease").when(diff_py > 0, "Increase").otherwise("No Change").alias("py_change"),
    ).orderBy("product_name", "order_year")


# --- shares ------------------------------------------------------------------

def _share(grouped: DataFrame, value: str, total_name: str, pct_name: str) -> DataFrame:
    """Add the grand total (a window over the few grouped rows) and the percent text."""
    everything = Window.partitionBy()
    return (
        grouped.withColumn(total_name, F.sum(value).over(everything))
        .withColumn(pct_name, percent_text(value, total_name))
        .orderBy(F.col(value).desc())
    )


def category_sales_share(f: DataFrame, p: DataFrame) -> DataFrame:
    """Each category's share of total sales, as percent text."""
    per_product = per_key(f, "product_key", p, ["category"], [F.sum("sales_amount").alias("_s")])
    grouped = per_product.groupBy("category").agg(F.sum("_s").alias("total_sales"))
    return _share(grouped, "total_sales", "overall_sales", "percent_sales")


def category_order_share(f: DataFrame, p: DataFrame) -> DataFrame:
    """Each category's share of sales lines, as percent text."""
    per_product = per_key(f, "product_key", p, ["category"], [F.count("order_number").alias("_n")])
    grouped = per_product.groupBy("category").agg(F.sum("_n").alias("total_orders"))
    return _share(grouped, "total_orders", "overall_sales", "percent_sales")


def country_customer_share(f: DataFrame, c: DataFrame) -> DataFrame:
    """Each country's share of customer-attributed sales lines, as percent text."""
    per_customer = per_key(f, "customer_key", c, ["country"], [F.count("customer_key").alias("_n")])
    grouped = per_customer.groupBy("country").agg(F.sum("_n").alias("total_customers"))
    return _share(grouped, "total_customers", "overall_customers", "customer_percentage")


def category_yearly_share(f: DataFrame, p: DataFrame) -> DataFrame:
    """Each category's share of each year's dated sales."""
    lines = _dated(f).select(F.year("order_date").cast("int").alias("order_year"), "product_key", "sales_amount")
    per_product_year = lines.groupBy("order_year", "product_key").agg(F.sum("sales_amount").alias("_s")).join(
        p.select("product_key", "category"), "product_key", "left"
    )
    grouped = per_product_year.groupBy("order_year", "category").agg(F.sum("_s").alias("total_sales"))
    year = Window.partitionBy("order_year")
    return grouped.withColumn("year_sales", F.sum("total_sales").over(year)).withColumn(
        "share_pct", share_decimal("total_sales", "year_sales", 12)
    ).orderBy("order_year", F.col("total_sales").desc())


# --- top-k -------------------------------------------------------------------

def _product_name_totals(f: DataFrame, p: DataFrame) -> DataFrame:
    per_product = per_key(f, "product_key", p, ["product_name"], [F.sum("sales_amount").alias("_s")])
    return per_product.groupBy("product_name").agg(F.sum("_s").alias("total_sales"))


def top_products(f: DataFrame, p: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest sales; ties by name."""
    return _product_name_totals(f, p).orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("product_name").asc_nulls_first()
    ).limit(n)


def bottom_products(f: DataFrame, p: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the lowest sales (NULL totals first); unsold names never appear."""
    return _product_name_totals(f, p).orderBy(
        F.col("total_sales").asc_nulls_first(), F.col("product_name").asc_nulls_first()
    ).limit(n)


def top_customers(f: DataFrame, c: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest sales; ties by customer id."""
    return revenue_by_customer(f, c).orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("customer_id").asc_nulls_first()
    ).limit(n)


def least_active_customers(f: DataFrame, c: DataFrame, n: int = 3, tasks: int | None = None) -> DataFrame:
    """The ``n`` customers with the fewest distinct orders, among those who ordered.

    Distinct (customer key, order) pairs are taken first (orphans keep their
    NULL key), so repeated lines of an order collapse before the join.  ``tasks``
    is how many tasks gather the lines.
    """
    pairs = dealt_out(f.select("customer_key", "order_number"), tasks, "customer_key", "order_number").distinct()
    keyed = pairs.join(
        c.select("customer_key", "customer_id", "first_name", "last_name"), "customer_key", "left"
    )
    return (
        totals_by(keyed, ["customer_id", "first_name", "last_name"], {"order_number": "total_orders"}, {}, tasks)
        .select("customer_id", full_name("first_name", "last_name").alias("customer_name"), "total_orders")
        .orderBy(F.col("total_orders").asc(), F.col("customer_id").asc_nulls_first())
        .limit(n)
    )


def top_products_per_category(f: DataFrame, p: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-selling product names in each category."""
    per_product = per_key(f, "product_key", p, ["category", "product_name"], [F.sum("sales_amount").alias("_s")])
    totals = per_product.groupBy("category", "product_name").agg(F.sum("_s").alias("total_sales"))
    w = Window.partitionBy("category").orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("product_name").asc_nulls_first()
    )
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("category", "rank", "product_name", "total_sales")
        .orderBy(F.col("category").asc_nulls_first(), "rank")
    )


def sales_by_product_line(f: DataFrame, p: DataFrame) -> DataFrame:
    """Product lines ranked by number of sales lines."""
    per_product = per_key(f, "product_key", p, ["product_line"],
                          [F.count(F.lit(1)).alias("_n"), F.sum("sales_amount").alias("_s")])
    grouped = per_product.groupBy("product_line").agg(
        F.sum("_n").alias("sales_count"), F.sum("_s").alias("total_sales")
    )
    w = Window.orderBy(F.col("sales_count").desc(), F.col("product_line").asc_nulls_first())
    return grouped.withColumn("line_rank", F.row_number().over(w).cast("int")).orderBy("line_rank")


# --- set operations ----------------------------------------------------------

def kpi_summary(f: DataFrame, c: DataFrame, p: DataFrame) -> DataFrame:
    """Seven headline measures as (measure_name, measure_value) rows.

    One aggregate per table, unioned; the sales are scanned once.
    """
    fact = f.agg(
        F.sum("sales_amount").alias("Total_Sales"),
        F.sum("quantity").alias("Total_Quantity"),
        iavg("price").alias("Average_Price"),
        F.count("order_number").alias("Total_no_of_Orders"),
        F.count_distinct("customer_key").alias("Customers_Placed_orders"),
    )
    products = p.agg(F.count_distinct("product_key").alias("Total_no_of_Products"))
    customers = c.agg(F.count_distinct("customer_id").alias("Total_no_of_Customers"))

    def rows(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("measure_name"), F.col(n).cast("bigint").alias("measure_value"))
            for n in names
        ])))

    return (
        rows(fact, ["Total_Sales", "Total_Quantity", "Average_Price", "Total_no_of_Orders", "Customers_Placed_orders"])
        .unionByName(rows(products, ["Total_no_of_Products"]))
        .unionByName(rows(customers, ["Total_no_of_Customers"]))
    )


def oldest_and_youngest(c: DataFrame, as_of: _dt.date) -> DataFrame:
    """The oldest and the youngest customer with their age; ties go to the smallest key.

    One aggregate finds both (a struct minimum each), so the dimension is read once.
    """
    born = c.where(F.col("birthdate").isNotNull())
    picked = born.agg(
        F.min(F.struct("birthdate", "customer_key", "first_name", "last_name")).alias("o"),
        F.min(F.struct((-F.unix_date("birthdate")).alias("nb"), "customer_key", "first_name",
                       "last_name", "birthdate")).alias("y"),
    )
    rows = F.array(
        F.struct(F.lit("OLDEST_CUSTOMERS").alias("ranking"), F.col("o.first_name").alias("first_name"),
                 F.col("o.last_name").alias("last_name"), F.col("o.birthdate").alias("birthdate")),
        F.struct(F.lit("YOUNGEST_CUSTOMERS").alias("ranking"), F.col("y.first_name").alias("first_name"),
                 F.col("y.last_name").alias("last_name"), F.col("y.birthdate").alias("birthdate")),
    )
    return picked.select(F.inline(rows)).where(F.col("birthdate").isNotNull()).select(
        "ranking",
        full_name("first_name", "last_name").alias("customer_name"),
        years_between_dates("birthdate", F.lit(as_of)).alias("age"),
    )


# --- segments ----------------------------------------------------------------

def cost_range(cost: Column) -> Column:
    """Cost band, first match wins: <100, 100-500, 500-1000, anything else (NULL too) above."""
    return (
        F.when(cost < 100, "Below 100")
        .when(cost.between(100, 500), "100-500")
        .when(cost.between(500, 1000), "500-1000")
        .otherwise("Above 1000")
    )


def product_cost_segments(p: DataFrame) -> DataFrame:
    """Number of products per cost band, largest first."""
    return (
        p.groupBy(cost_range(F.col("cost")).alias("cost_range"))
        .agg(F.count(F.lit(1)).alias("product_count"))
        .orderBy(F.col("product_count").desc())
    )


def spend_segment(history: Column, spend: Column, months: int = 12, threshold: int = 5000) -> Column:
    """'VIP' / 'Regular' for customers with ``months`` of history by spend, else 'New'."""
    return (
        F.when((history >= months) & (spend > threshold), "VIP")
        .when((history >= months) & (spend <= threshold), "Regular")
        .otherwise("New")
    )


def customer_segments(f: DataFrame, months: int = 12, threshold: int = 5000) -> DataFrame:
    """Customers per spending segment over all sales lines (undated ones included).

    Names depend on the unique customer key, so grouping by key alone is the
    same grouping as by key and names; no dimension join is needed.
    """
    from starhouse.functions.core import months_between_dates

    per_customer = f.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("_spend"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    seg = per_customer.select(
        "customer_key",
        spend_segment(months_between_dates("_first", "_last"), F.col("_spend"), months, threshold)
        .alias("customer_range"),
    )
    return seg.groupBy("customer_range").agg(F.count("customer_key").alias("total_customer")).orderBy(
        F.col("total_customer").desc()
    )


# --- outliers and approximate statistics -----------------------------------

def iqr_outliers(lines: DataFrame, products: DataFrame, group: str, value: str) -> DataFrame:
    """Rows of ``lines`` whose ``value`` lies beyond 1.5 IQR of their product ``group``'s exact quartiles.

    Lines are counted per product and value before products are attached, and
    quartiles use linear interpolation over those counts, so the percentile
    state per group is bounded by its distinct values, not its rows.  The
    bounds are put beside each product, so lines get group and bounds in one
    join; lines without a product form the NULL group.  Adds ``q1``, ``q3``.
    """
    groups = products.select("product_key", group)
    per_product = lines.where(F.col(value).isNotNull()).groupBy("product_key", value).agg(F.count(F.lit(1)).alias("_c"))
    freq = per_product.join(groups, "product_key", "left").groupBy(group, value).agg(F.sum("_c").alias("_n"))
    bounds = freq.groupBy(group).agg(
        F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.75)), F.col("_n")).alias("_q")
    ).select(F.col(group).alias("_grp"), F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    no_product = products.sparkSession.range(1).select(*(F.lit(None).cast(kind).alias(name) for name, kind in groups.dtypes))
    known = groups.unionByName(no_product)
    limits = known.join(bounds, known[group].eqNullSafe(bounds["_grp"])).select(
        F.col("product_key").alias("_product"), group, "q1", "q3"
    )
    return lines.join(limits, lines["product_key"].eqNullSafe(limits["_product"])).where(
        (F.col(value) < F.col("q1") - 1.5 * iqr) | (F.col(value) > F.col("q3") + 1.5 * iqr)
    ).drop("_product")


def price_outliers(f: DataFrame, p: DataFrame) -> DataFrame:
    """Sales lines whose price lies beyond 1.5 IQR of their category's exact quartiles."""
    return iqr_outliers(f.select("order_number", "product_key", "price"), p, "category", "price").select(
        "order_number", "product_key", "category", "price", "q1", "q3")


def fulfilment_outliers(f: DataFrame, p: DataFrame) -> DataFrame:
    """Sales lines whose days from order to shipment lie beyond 1.5 IQR of their product line's quartiles.

    Only lines with both dates count; orphan products form the NULL product line group.
    """
    lines = f.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull()).select(
        "order_number", "product_key", F.datediff("ship_date", "order_date").alias("ship_days")
    )
    return iqr_outliers(lines, p, "product_line", "ship_days").select(
        "order_number", "product_key", "product_line", "ship_days", "q1", "q3")


def approx_price_quartiles(f: DataFrame, p: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of unit price per category (rank error about 1/accuracy)."""
    lines = f.select("product_key", "price").join(
        p.select("product_key", "category"), "product_key", "left"
    )
    return lines.groupBy("category").agg(
        F.count("price").alias("lines"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select("category", "lines", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"))


def approx_distinct_by_year(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders, customers and products per order year of clean sales."""
    return (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.year("sls_order_dt").cast("int").alias("order_year"))
        .agg(
            F.approx_count_distinct("sls_ord_num", rsd).alias("distinct_orders"),
            F.approx_count_distinct("sls_cust_id", rsd).alias("distinct_customers"),
            F.approx_count_distinct("sls_prd_key", rsd).alias("distinct_products"),
        )
        .orderBy("order_year")
    )


# --- catalogue checks ----------------------------------------------------------

def catalog_reconciliation(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids known to only one of the product catalogue and the category lookup."""
    from starhouse.functions.core import match_key

    left = products.select(match_key("prd_cat").alias("category_id")).where(F.col("category_id").isNotNull()) \
        .groupBy("category_id").agg(F.count(F.lit(1)).alias("_np"))
    right = categories.select(match_key("id").alias("category_id")).where(F.col("category_id").isNotNull()) \
        .groupBy("category_id").agg(F.count(F.lit(1)).alias("_nc"))
    both = left.join(right, "category_id", "full_outer")
    return both.where(F.col("_np").isNull() | F.col("_nc").isNull()).select(
        "category_id",
        F.when(F.col("_nc").isNull(), "products").otherwise("categories").alias("found_in"),
        F.coalesce("_np", "_nc").alias("row_count"),
    )


def gender_source_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers whose CRM and ERP genders are both known and disagree."""
    from starhouse.functions.core import match_key

    ci = customers.select("cst_id", "cst_gndr", match_key("cst_key").alias("_k"))
    ca = demographics.select("gen", match_key("cid").alias("_k"))
    pairs = ci.join(ca, "_k").where(
        (F.col("cst_gndr") != "N/A") & (F.col("gen") != "N/A") & (F.col("cst_gndr") != F.col("gen"))
    )
    return pairs.groupBy(F.col("cst_gndr").alias("crm_gender"), F.col("gen").alias("erp_gender")).agg(
        F.count_distinct("cst_id").alias("customers")
    )


# --- added analyses ----------------------------------------------------------

def customer_cohort_retention(f: DataFrame, tasks: int | None = None) -> DataFrame:
    """Customers grouped by the month of their first dated order, followed month by month.

    One row per (cohort_month, months_since_first): active customers, orders
    and sales in that month, and the cohort's size.  The first order month per
    customer is an aggregate (map-side combined), joined back by key.  ``tasks`` is
    how many tasks gather the lines.
    """
    from starhouse.functions.core import months_between_dates

    dated = _dated(f).where(F.col("customer_key").isNotNull())
    first = dated.groupBy("customer_key").agg(F.trunc(F.min("order_date"), "month").alias("cohort_month"))
    # One row per customer, hashed, so that the lines need not be sorted.
    lines = dated.join(first.hint("shuffle_hash"), "customer_key")
    grouped = totals_by(
        lines.withColumn("months_since_first", months_between_dates("cohort_month", "order_date")),
        ["cohort_month", "months_since_first"],
        {"customer_key": "active_customers", "order_number": "orders"},
        {"total_sales": (F.sum, F.col("sales_amount"))},
        tasks,
    )
    size = Window.partitionBy("cohort_month")
    return grouped.withColumn(
        "cohort_customers", F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(size)
    ).orderBy("cohort_month", "months_since_first")


def product_version_margin(fa: DataFrame) -> DataFrame:
    """Yearly sales, cost and margin per product version, costed with the version valid on the order date.

    Sales, cost and margin cover the lines with a known amount and quantity;
    ``incomplete_lines`` counts the others.
    """
    # A matched version always has a cost (clean costs are never NULL); unmatched sales have none.
    dated = fa.where(F.col("order_date").isNotNull() & F.col("product_cost").isNotNull())
    known = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    return dated.groupBy(
        F.year("order_date").cast("int").alias("order_year"), "product_version_id"
    ).agg(
        F.sum(F.when(known, F.col("sales_amount"))).alias("total_sales"),
        F.sum(F.when(known, F.col("quantity") * F.col("product_cost"))).alias("total_cost"),
        F.count_if(~known).alias("incomplete_lines"),
    ).withColumn("margin", F.col("total_sales") - F.col("total_cost"))
