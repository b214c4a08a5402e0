"""Looking ahead: units that categories will sell, and customers who will order again.

Both estimates are made twice: for the time to come, and for the time just past as if it were still
to come, so that a reader sees how far the figures can be trusted.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.totals import dealt_out, gathering_tasks
from starhouse.session import saved

#: Years of sales that give the shape of a year.
SEASON_YEARS = 3

#: Units of a category that its own shape of a year has to outweigh; with fewer, all categories' shape counts more.
SHAPE_UNITS = 1_000.0


def month_number(day: Column | str) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def sales_forecast(fact: DataFrame, products: DataFrame, as_of: _dt.date) -> DataFrame:
    """Units of each category and month in the year before ``as_of``, the first day of a month, and the year after.

    A month gets its usual share of a year, taken over up to ``SEASON_YEARS`` years, of what the category sold in
    the twelve months before the forecast began, changed by what all sales grew in those months against the
    year before.  Nothing later is looked at.
    """
    now = as_of.year * 12 + as_of.month - 1
    monthly = saved(
        fact.where("order_date IS NOT NULL").join(products.select("product_key", "category"), "product_key", "left")
        .groupBy("category", month_number("order_date").alias("at")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")),
        "monthly-units",
    )
    years = F.explode(F.array(F.lit(now - 12), F.lit(now))).alias("begins")
    earlier = monthly.select("*", years).where((F.col("at") < F.col("begins")) & (F.col("at") >= F.col("begins") - 12 * SEASON_YEARS))
    shape = earlier.groupBy("category", "begins", F.pmod("at", F.lit(12)).alias("month")).agg(F.sum("units").alias("usual"))
    last, previous = (F.sum(F.when((F.col("at") - F.col("begins")).between(-12 * year, -12 * year + 11), F.col("units"))) for year in (1, 2))
    level = earlier.groupBy("category", "begins").agg(F.sum("units").alias("all"), last.alias("last_year"))
    # Two rows and two dozen rows, whatever the number of sales.
    overall = earlier.groupBy("begins").agg(
        F.sum("units").alias("all_units"), F.when(previous > 0, F.greatest(last, F.lit(0)) / previous).otherwise(1.0).alias("growth"))
    usual = shape.groupBy("begins", "month").agg(F.sum("usual").alias("all_usual"))
    wanted = (
        monthly.where(F.col("at") < now).select("category").distinct().select("category", years)
        .select("*", F.explode(F.sequence("begins", F.col("begins") + 11)).alias("at")).withColumn("month", F.pmod("at", F.lit(12)))
    )

    def beside(rows: DataFrame, found: DataFrame, *keys: str) -> DataFrame:
        """A left join that treats a missing category as a value."""
        named = found.select(*(F.col(name).alias(f"_{name}") if name in ("category", *keys) else name for name in found.columns))
        same = rows.category.eqNullSafe(named["_category"])
        for key in keys:
            same &= rows[key] == named[f"_{key}"]
        return rows.join(named, same, "left").drop("_category", *(f"_{key}" for key in keys))

    joined = beside(beside(beside(wanted, shape, "begins", "month"), level, "begins"), monthly, "at")
    joined = joined.join(overall, "begins", "left").join(usual, ["begins", "month"], "left")
    of_all = F.when(F.col("all_units") > 0, F.coalesce("all_usual", F.lit(0)) / F.col("all_units")).otherwise(0.0)
    share = (F.coalesce("usual", F.lit(0)) + SHAPE_UNITS * of_all) / (F.greatest("all", F.lit(0)) + SHAPE_UNITS)
    expected = F.greatest(F.lit(0.0), share * F.col("last_year") * F.col("growth"))
    return joined.select(
        "category", F.make_date(F.expr("int(at div 12)"), F.col("month") + 1, F.lit(1)).alias("month"),
        F.coalesce(expected, F.lit(0.0)).cast("double").alias("expected_units"),
        F.when(F.col("at") < now, F.coalesce("units", F.lit(0))).cast("long").alias("actual_units"),
    )


#: Days within which a customer may order again.
PERIOD_DAYS = 90

#: Earlier years whose customers show how likely that is at the same time of the year.
LEARNED_YEARS = 2

#: Days before a period in which a customer's order days are counted, and the count from which on customers are alike.
HABIT_DAYS = 1095
MOST_ORDER_DAYS = 16

#: How many customers the overall share is worth beside those with the same habit.
PRIOR_CUSTOMERS = 20.0


def habits(days: DataFrame, begins: Column) -> DataFrame:
    """For each date of ``begins`` the customers who ordered before it, how often, and whether they did in the period after it.

    ``days`` has one row per customer and day with an order.
    """
    after = F.datediff("day", "from_date")
    return days.select("customer_id", "day", F.explode(begins).alias("from_date")).groupBy("customer_id", "from_date").agg(
        F.least(F.count_if(after.between(-HABIT_DAYS, -1)), F.lit(MOST_ORDER_DAYS)).alias("order_days"),
        (F.count_if(after < 0) > 0).alias("known"), (F.count_if(after.between(0, PERIOD_DAYS - 1)) > 0).alias("ordered"),
    ).where("known").drop("known")


def repurchase_probability(sales: DataFrame, customers: DataFrame, as_of: _dt.date, tasks: int | None = None) -> DataFrame:
    """How likely each customer orders within 90 days of ``as_of``, and the same for the 90 days before it.

    The estimate is the share of customers who did so at the same time of earlier years, among those who had
    ordered on as many days.  Later lines never change it.  ``tasks`` is how many tasks gather the lines.
    """
    known = customers.select(F.col("cst_id").alias("customer_id")).where("customer_id IS NOT NULL").distinct()
    lines = sales.where("sls_order_dt IS NOT NULL").select(F.col("sls_cust_id").alias("customer_id"), F.col("sls_order_dt").alias("day"))
    days = saved(
        dealt_out(lines, tasks, "customer_id", "day").distinct().join(known.hint("shuffle_hash"), "customer_id", "left_semi"), "order-days"
    )
    # A customer has no more rows than there are days, so customers may stay whole.
    days = days.repartition(gathering_tasks(days.count()), "customer_id")
    periods = [as_of - _dt.timedelta(days=PERIOD_DAYS), as_of]
    earlier = {period: [period - _dt.timedelta(days=365 * year) for year in range(1, LEARNED_YEARS + 1)] for period in periods}
    wanted = habits(days, F.array(*map(F.lit, periods)))
    learned = habits(days, F.array(*(F.lit(day) for dates in earlier.values() for day in dates)))
    shown = F.create_map(*(F.lit(x) for period, dates in earlier.items() for day in dates for x in (day, period)))
    learned = saved(learned.select(F.element_at(shown, F.col("from_date")).alias("from_date"), "order_days", F.col("ordered").cast("double").alias("again")), "habits")
    overall = learned.groupBy("from_date").agg(F.avg("again").alias("share"))
    alike = learned.groupBy("from_date", "order_days").agg(F.sum("again").alias("again"), F.count("*").alias("n"))
    estimate = (F.coalesce("again", F.lit(0.0)) + PRIOR_CUSTOMERS * F.coalesce("share", F.lit(0.5))) / (F.coalesce("n", F.lit(0)) + PRIOR_CUSTOMERS)
    return wanted.join(overall, "from_date", "left").join(alike, ["from_date", "order_days"], "left").select(
        "customer_id", "from_date", estimate.alias("probability"),
        F.when(F.col("from_date") < F.lit(as_of), F.col("ordered")).alias("ordered"),
    )
