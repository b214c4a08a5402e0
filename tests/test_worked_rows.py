"""Star, reports, rankings and shares on a few rows whose results were worked out by hand."""

import datetime as dt

import pytest

from starhouse.operators import exploration as ex
from starhouse.operators import reports as rp
from starhouse.operators import star

DAY = dt.date
AS_OF = DAY(2025, 1, 1)


@pytest.fixture(scope="module")
def customers(spark):
    """Customer 1 has two ERP rows, customer 2 none, and customer 3's number differs in case and padding."""
    crm = spark.createDataFrame(
        [(1, "CU1", "Ann", "Lee", "Married", "N/A", None), (2, "CU2", "Bo", None, "Single", "Male", None),
         (3, "cu3", "Cy", "Ray", "N/A", "N/A", None)],
        "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date")
    erp = spark.createDataFrame(
        [("CU1", DAY(1990, 6, 1), "Female"), ("CU1", DAY(1980, 6, 1), "Female"), ("CU3 ", DAY(2006, 1, 1), None)], "cid string, bdate date, gen string")
    places = spark.createDataFrame([("CU1", "Italy"), (None, "Spain")], "cid string, cntry string")
    return star.dim_customers(crm, erp, places).cache()


def test_customer_dimension(customers):
    rows = [(r.customer_key, r.customer_id, r.country, r.gender, r.birthdate) for r in customers.orderBy("customer_key").collect()]
    assert rows == [
        (1, 1, "Italy", "Female", DAY(1980, 6, 1)), (2, 1, "Italy", "Female", DAY(1990, 6, 1)),
        (3, 2, None, "Male", None), (4, 3, None, "N/A", DAY(2006, 1, 1)),
    ]


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(
        [(1, "P1", "Tent", "Camp", "Tents", 50), (2, "P2", "Axe", "Camp", "Tools", 5), (3, "P3", "Bike", None, None, None)],
        "product_key long, product_number string, product_name string, category string, sub_category string, cost long")


@pytest.fixture(scope="module")
def fact(spark, customers, products):
    lines = [
        ("O1", "p1", 2, DAY(2023, 1, 10), 4000, 2), ("O2", "P2 ", 2, DAY(2024, 3, 1), 2001, 3), ("O2", "P2", 2, DAY(2024, 3, 1), None, 1),
        ("O3", " P1", 3, DAY(2024, 6, 1), 100, 0), ("O4", "P3", 9, DAY(2024, 7, 1), 2001, 1), ("O5", "P1", 1, None, 7, 1),
    ]
    sales = spark.createDataFrame(
        [(o, p, c, d, None, None, s, q, None) for o, p, c, d, s, q in lines],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
        "sls_sales long, sls_quantity long, sls_price long")
    return star.fact_sales(sales, products, customers).cache()


def test_fact_keeps_orphans_and_repeats_doubled_customers(fact):
    rows = sorted((r.order_number, r.product_key or 0, r.customer_key or 0) for r in fact.collect())
    # O3's product number starts with a space and matches nothing; O5's customer is there twice.
    assert rows == [("O1", 1, 3), ("O2", 2, 3), ("O2", 2, 3), ("O3", 0, 4), ("O4", 3, 0), ("O5", 1, 1), ("O5", 1, 2)]


def test_customer_report(fact, customers):
    rows = {row.customer_key: tuple(row)[1:] for row in rp.report_customer(fact, customers, AS_OF).collect()}
    assert rows == {
        3: ("CU2", None, None, "Above 50", "VIP", 2, 6001, 6, 2, 10, 14, 3000, 0),
        4: ("cu3", "Cy Ray", 19, "Under 20", "New", 1, 100, 0, 0, 7, 0, 100, 100),
        None: (None, None, None, "Above 50", "New", 1, 2001, 1, 1, 6, 0, 2001, 2001),
    }


def test_product_report(fact, products):
    rows = {row.product_key: row for row in rp.report_products(fact, products, AS_OF).collect()}
    assert set(rows) == {1, 2, 3, None}
    axe = rows[2]
    assert (axe.recency_in_months, axe.product_segment, axe.total_orders, axe.total_customers) == (10, "Low-performer", 1, 1)
    assert (axe.total_sales, axe.total_quantity, axe.avg_selling_price, axe.avg_order_revenue) == (2001, 4, 667.0, 2001)
    assert rows[None].avg_selling_price is None  # its only line has no units


def test_rankings_break_ties_by_name(fact, products):
    assert [tuple(row) for row in ex.top_products(fact, products, 3).collect()] == [("Tent", 4014), ("Axe", 2001), ("Bike", 2001)]


def test_shares_are_rounded_texts(fact, products):
    rows = {row.category: (row.total_sales, row.overall_sales, row.percent_sales) for row in ex.category_sales_share(fact, products).collect()}
    # 100 of an orphan and 2,001 of a product without a category are one group.
    assert rows == {"Camp": (6015, 8116, "74.11%"), None: (2101, 8116, "25.89%")}


def test_segments_count_customers(fact):
    rows = {row.customer_range: row.total_customer for row in ex.customer_segments(fact).collect()}
    assert rows == {"VIP": 1, "New": 3}


def test_outliers_use_their_own_group(spark, products):
    prices = [(f"O{i}", 1, 10 + i % 3) for i in range(20)] + [("far", 1, 99), ("orphan", None, 99), ("bike", 3, 99)]
    f = spark.createDataFrame(prices, "order_number string, product_key long, price long")
    assert [row.order_number for row in ex.price_outliers(f, products).collect()] == ["far"]


def test_approximate_quartiles_are_near_the_exact_ones(spark, products):
    f = spark.createDataFrame([(1, i) for i in range(1, 1001)], "product_key long, price long")
    row = ex.approx_price_quartiles(f, products).first()
    assert all(abs(found - exact) <= 1 for found, exact in zip((row.q1, row.median, row.q3), (250, 500, 750)))


def test_approximate_distinct_counts_are_near_the_exact_ones(spark):
    rows = [(DAY(2024, 1, 1), f"O{i}", i % 500, f"P{i % 50}") for i in range(5_000)]
    sales = spark.createDataFrame(rows, "sls_order_dt date, sls_ord_num string, sls_cust_id long, sls_prd_key string")
    row = ex.approx_distinct_by_year(sales).first()
    assert row.distinct_orders == pytest.approx(5_000, rel=0.04) and row.distinct_customers == pytest.approx(500, rel=0.04)
    assert row.distinct_products == pytest.approx(50, rel=0.04)
