"""Independent DuckDB SQL that defines the expected results of this package's queries."""

_LINES = """(
    SELECT *, TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(18,2)) AS amount FROM lineitem
)"""

_SALES = f"""(
    SELECT *, month(l_shipdate)::INT AS month, day(l_shipdate)::INT AS day, p_type AS product_type
    FROM {_LINES}
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN part ON p_partkey = l_partkey
    JOIN supplier ON s_suppkey = l_suppkey
    WHERE amount IS NOT NULL AND l_shipdate IS NOT NULL
)"""

_GEOGRAPHY = """(
    SELECT n_nationkey, n_name AS nation, r_name AS region
    FROM nation LEFT JOIN region ON r_regionkey = n_regionkey
)"""

_SALES_WITH_CUSTOMER_GEOGRAPHY = (
    f"{_SALES} JOIN {_GEOGRAPHY} ON n_nationkey = c_nationkey"
)
_SALES_WITH_STORE_GEOGRAPHY = f"{_SALES} JOIN {_GEOGRAPHY} ON n_nationkey = s_nationkey"
_REVENUE = "sum(amount)::DECIMAL(28,2) AS revenue"


def _build_top_revenue_sql(columns: str, source: str, k: int) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY sum(amount) DESC, {columns})::INT AS position,
               {columns}, {_REVENUE}
        FROM ({source}) WHERE amount IS NOT NULL GROUP BY {columns} ORDER BY 1 LIMIT {k}
    """


SALES_FACT = f"""
    SELECT l_orderkey AS order_key, l_linenumber AS line_number,
           strftime(l_shipdate, '%Y%m%d')::INT AS date_key, o_custkey AS customer_key,
           l_partkey AS product_key, l_suppkey AS store_key, amount AS sales_amount
    FROM {_SALES}
"""

SALES_DIM_DATE = """
    SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS sale_date, year(d)::INT AS year,
           quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day,
           week(d)::INT AS week, isodow(d) IN (6, 7) AS is_weekend
    FROM (SELECT DISTINCT l_shipdate::DATE AS d FROM lineitem WHERE l_shipdate IS NOT NULL)
"""

SALES_DIM_CUSTOMER = f"""
    SELECT c_custkey AS customer_key, c_name AS name, c_mktsegment AS segment, nation, region,
           DATE '2020-01-01' AS start_date, DATE '2020-01-01' AS end_date
    FROM customer JOIN {_GEOGRAPHY} ON n_nationkey = c_nationkey
"""

SALES_DIM_STORE = f"""
    SELECT s_suppkey AS store_key, s_name AS name, nation, region,
           DATE '2020-01-01' AS start_date, DATE '2020-01-01' AS end_date
    FROM supplier JOIN {_GEOGRAPHY} ON n_nationkey = s_nationkey
"""

SALES_DIM_PRODUCT = """
    SELECT p_partkey AS product_key, p_name AS product_name, p_brand AS brand,
           p_type AS product_type, p_size AS size,
           TRY_CAST(p_retailprice::VARCHAR AS DECIMAL(18,2)) AS retail_price
    FROM part
"""

STAR_RECONCILIATION = f"""
    SELECT year(l_shipdate)::INT AS year, month(l_shipdate)::INT AS month,
           count(*) FILTER (NOT in_star) AS source_lines,
           coalesce(sum(amount) FILTER (NOT in_star), 0)::DECIMAL(28,2) AS source_revenue,
           count(*) FILTER (in_star) AS star_lines,
           coalesce(sum(amount) FILTER (in_star), 0)::DECIMAL(28,2) AS star_revenue,
           source_lines = star_lines AND source_revenue = star_revenue AS passed
    FROM (
        SELECT l_shipdate, amount, false AS in_star FROM {_LINES}
        UNION ALL SELECT l_shipdate, amount, true FROM {_SALES}
    )
    GROUP BY 1, 2
"""

SALES_OVERVIEW = f"""
    SELECT count(*) AS line_count, min(l_shipdate) AS first_time, max(l_shipdate) AS last_time,
           {_REVENUE}
    FROM {_LINES}
"""

REVENUE_BY_MONTH = (
    f"SELECT month(l_shipdate)::INT AS month, {_REVENUE} FROM {_LINES} GROUP BY 1"
)

SALES_DETAIL = f"""
    SELECT l_orderkey AS order_key, p_name AS product_name, amount, c_custkey AS customer_key,
           n_name AS nation, l_shipdate AS sale_time, month(l_shipdate)::INT AS month
    FROM {_LINES}
    JOIN orders ON o_orderkey = l_orderkey
    JOIN part ON p_partkey = l_partkey
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey
"""

TOP_GROSSING_PRODUCTS = _build_top_revenue_sql(
    "product_name",
    f"SELECT p_name AS product_name, amount FROM {_LINES} JOIN part ON p_partkey = l_partkey",
    10,
)

TOP_GROSSING_NATIONS = _build_top_revenue_sql(
    "nation",
    f"""
    FROM {_LINES}
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN {_GEOGRAPHY} ON n_nationkey = c_nationkey
    """,
    10,
)

TOP_CUSTOMER_NATIONS = """
    SELECT row_number() OVER (ORDER BY count(*) DESC, n_name)::INT AS position, n_name AS nation,
           count(*) AS customers
    FROM customer JOIN nation ON n_nationkey = c_nationkey GROUP BY n_name ORDER BY 1 LIMIT 10
"""

REVENUE_PRODUCT_NATION_MONTH = f"""
    SELECT p_name AS product_name, nation, month, {_REVENUE} FROM {_SALES_WITH_CUSTOMER_GEOGRAPHY} GROUP BY ALL
"""

SALES_STORED_REPORTS = f"""
    WITH sales AS (FROM {_SALES_WITH_CUSTOMER_GEOGRAPHY})
    SELECT 'roll_up' AS report, day, product_type, region, NULL::VARCHAR AS nation,
           NULL::VARCHAR AS segment, {_REVENUE}
    FROM sales GROUP BY day, product_type, region
    UNION ALL
    SELECT 'drill_down', day, product_type, NULL, nation, c_mktsegment, {_REVENUE}
    FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'slice', day, product_type, NULL, nation, NULL, {_REVENUE}
    FROM sales WHERE product_type = 'PROMO' GROUP BY ALL
    UNION ALL
    SELECT 'dice', day, product_type, NULL, nation, NULL, {_REVENUE}
    FROM sales
    WHERE day IN (1, 15, 30) AND product_type IN ('PROMO', 'STANDARD')
      AND nation IN ('NATION_15', 'NATION_16')
    GROUP BY ALL
"""

OLAP_TOP_CELLS = _build_top_revenue_sql(
    "day, product_type, nation", f"FROM {_SALES_WITH_CUSTOMER_GEOGRAPHY}", 5
)

OLAP_SLICE = _build_top_revenue_sql(
    "day, product_type, nation",
    f"FROM {_SALES_WITH_CUSTOMER_GEOGRAPHY} WHERE p_type = 'PROMO'",
    5,
)

OLAP_DICE = _build_top_revenue_sql(
    "day, product_type, nation",
    f"""
    FROM {_SALES_WITH_CUSTOMER_GEOGRAPHY}
    WHERE day IN (1, 15, 30) AND p_type IN ('PROMO', 'STANDARD')
      AND nation IN ('NATION_15', 'NATION_16')
    """,
    5,
)

OLAP_ROLL_UP = _build_top_revenue_sql(
    "day, product_type, region", f"FROM {_SALES_WITH_CUSTOMER_GEOGRAPHY}", 5
)

OLAP_DRILL_DOWN = _build_top_revenue_sql(
    "day, product_type, nation, segment",
    f"SELECT *, c_mktsegment AS segment FROM {_SALES_WITH_CUSTOMER_GEOGRAPHY}",
    5,
)

OLAP_GROUPING_SETS = f"""
    SELECT ['month_region', 'month', 'region', 'total'][grouping(month, region) + 1]
               AS grouping_set,
           month, region, {_REVENUE}
    FROM {_SALES_WITH_STORE_GEOGRAPHY} GROUP BY CUBE (month, region) HAVING count(*) > 0
"""

OLAP_CUBE = f"""
    SELECT grouping(month, region, product_type)::INT AS rolled_up, month, region, product_type,
           {_REVENUE}
    FROM {_SALES_WITH_STORE_GEOGRAPHY} GROUP BY CUBE (month, region, product_type) HAVING count(*) > 0
"""

DENORMALIZE_ORDERS = """
    SELECT o_orderkey AS order_key, c_name AS customer_name, year(o_orderdate)::INT AS year,
           l_linenumber AS line_number, p_name AS product_name, s_name AS seller_name,
           o_totalprice AS amount_spent
    FROM orders
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN lineitem ON l_orderkey = o_orderkey
    LEFT JOIN part ON p_partkey = l_partkey
    LEFT JOIN supplier ON s_suppkey = l_suppkey
"""

SELLER_ORDER_TOTALS = """
    SELECT s_suppkey AS store_key, s_name AS seller_name, count(*) AS orders,
           sum(o_totalprice) AS amount_spent
    FROM (SELECT DISTINCT l_suppkey, l_orderkey FROM lineitem)
    JOIN orders ON o_orderkey = l_orderkey
    JOIN supplier ON s_suppkey = l_suppkey
    GROUP BY ALL
"""

BIG_SPENDERS = """
    SELECT o_orderkey AS order_key, o_custkey AS customer_key, c_name AS customer_name,
           c_mktsegment AS segment, n_name AS nation, p_name AS product_name, o_totalprice AS spent,
           (SELECT sum(o_totalprice) FROM orders own WHERE own.o_custkey = large.o_custkey)
               AS customer_spent
    FROM orders large
    LEFT JOIN customer ON c_custkey = o_custkey
    LEFT JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN lineitem ON l_orderkey = o_orderkey
    LEFT JOIN part ON p_partkey = l_partkey
    WHERE o_totalprice > 300000
"""
