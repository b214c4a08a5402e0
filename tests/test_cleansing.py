"""Clean-layer rules on small hand-built rows, including odd ones."""

import datetime as dt

from starhouse.operators import silver as sv

LOAD_TS = dt.datetime(2002, 1, 1)
AS_OF = dt.date(2002, 1, 1)


def test_sales_repairs_follow_the_truth_table(spark):
    cases = [
        # sales, quantity, price -> sales, price
        ((20, 2, 10), (20, 10)),
        ((None, 2, 10), (20, 10)),
        ((-20, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)),
        ((25, 2, None), (25, 12)),
        ((20, 2, -10), (20, 10)),
        ((50, 2, -10), (20, 25)),
        ((50, 2, 0), (0, 25)),
        ((None, 2, -10), (20, None)),
        ((-7, 2, None), (None, -3)),
        ((20, 0, None), (20, None)),
        ((20, None, 10), (20, 10)),
    ]
    rows = [("SO1", "P1", 1, 20010101, 20010102, 20010103, s, q, p) for (s, q, p), _ in cases]
    raw = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
                                      "sls_order_dt bigint, sls_ship_dt bigint, sls_due_dt bigint, "
                                      "sls_sales bigint, sls_quantity bigint, sls_price bigint")
    got = [(r.sls_sales, r.sls_price) for r in sv.silver_sales(raw, LOAD_TS).collect()]
    assert got == [expected for _, expected in cases]


def test_integer_dates(spark):
    raw = spark.createDataFrame([(20010228,), (0,), (-1,), (5489,), (None,), (20010231,), (123456789,)], "d bigint")
    from starhouse.operators.cleanse import int_date

    got = [r.x for r in raw.select(int_date("d").alias("x")).collect()]
    assert got == [dt.date(2001, 2, 28), None, None, None, None, None, None]


def test_customers_keep_newest_row_per_id(spark):
    rows = [
        (1, "K1", " mary ANN ", "smith", "m", "f", dt.date(2000, 1, 1)),
        (1, "K1", "stale", "smith", "S", "M", None),
        (1, "K1", "new", "smith", "M ", "F", dt.date(2001, 1, 1)),
        (2, "K2", "only", "null date", " M", None, None),
        (None, "K3", "no", "id", "M", "M", dt.date(2001, 1, 1)),
        # exact repeated rows with equal dates: the tie goes to the smallest key
        (3, "B", "x", "y", "S", "F", dt.date(2001, 1, 1)),
        (3, "A", "x", "y", "S", "F", dt.date(2001, 1, 1)),
    ]
    raw = spark.createDataFrame(rows, "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                                      "cst_marital_status string, cst_gndr string, cst_create_date date")
    got = {r.cst_id: r for r in sv.silver_customers(raw, LOAD_TS).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].cst_firstname, got[1].cst_marital_status, got[1].cst_gndr) == ("New", "Married", "Female")
    assert (got[2].cst_marital_status, got[2].cst_gndr) == ("N/A", "N/A")
    assert got[3].cst_key == "A"


def test_products_split_keys_and_derive_validity(spark):
    rows = [
        (1, "CO-RF-FR-R92B-58", " Road Frame ", None, "r ", dt.datetime(2000, 7, 1), None),
        (2, "CO-RF-FR-R92B-58", "Road Frame", -5, None, dt.datetime(2001, 7, 1), dt.datetime(1999, 1, 1)),
        (3, "AB", "short", 7, "x", dt.datetime(2001, 1, 1), None),
    ]
    raw = spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_nm string, prd_cost bigint, "
                                      "prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    got = {r.prd_id: r for r in sv.silver_products(raw, LOAD_TS).collect()}
    assert (got[1].prd_cat, got[1].prd_key, got[1].prd_nm, got[1].prd_cost, got[1].prd_line) == (
        "CO_RF", "FR-R92B-58", "Road Frame", 0, "Road")
    assert got[1].prd_end_dt == dt.date(2001, 7, 1)
    assert got[2].prd_end_dt is None and got[2].prd_cost == 0 and got[2].prd_line == "N/A"
    assert (got[3].prd_cat, got[3].prd_key, got[3].prd_cost) == ("AB", "", 7)


def test_erp_cleaning(spark):
    demo = spark.createDataFrame([("NASCU01", dt.date(2002, 1, 1), " female "), ("nasCU02", dt.date(2002, 1, 2), "MALE"),
                                  ("CU03", dt.date(1900, 1, 1), " "), (None, None, None)],
                                 "cid string, bdate date, gen string")
    got = sv.silver_demographics(demo, AS_OF, LOAD_TS).collect()
    assert [(r.cid, r.bdate, r.gen) for r in got] == [
        ("CU01", dt.date(2002, 1, 1), "Female"), ("CU02", None, "Male"), ("CU03", dt.date(1900, 1, 1), "N/A"),
        (None, None, "N/A")]
    loc = spark.createDataFrame([(" CU-0-1", " usa"), ("CU02", "   "), ("CU03", " France"), ("CU04", None),
                                 ("CU05", "de")], "cid string, cntry string")
    got = sv.silver_locations(loc, LOAD_TS).collect()
    assert [(r.cid, r.cntry) for r in got] == [("CU01", "United States"), ("CU02", "N/A"), ("CU03", " France"),
                                              ("CU04", "N/A"), ("CU05", "Germany")]
