"""Expected results for this package's queries, implemented independently in DuckDB SQL."""

SSB_ONE_DIM = """
    SELECT sum(l_extendedprice * l_discount) AS revenue
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
    WHERE year(o_orderdate) = 1997 AND l_discount BETWEEN 0.01 AND 0.03 AND l_quantity < 24
"""

SSB_TWO_DIM = """
    SELECT year(o_orderdate)::INT AS year, p_brand AS brand,
           sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN part ON p_partkey = l_partkey
    JOIN supplier ON s_suppkey = l_suppkey
    JOIN nation ON n_nationkey = s_nationkey
    JOIN region ON r_regionkey = n_regionkey
    WHERE p_type = 'PROMO' AND r_name = 'AMERICA' AND o_orderdate IS NOT NULL
    GROUP BY ALL
"""

SSB_DRILL = """
    SELECT buyer.n_name AS customer_nation, seller.n_name AS supplier_nation,
           year(o_orderdate)::INT AS year, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN supplier ON s_suppkey = l_suppkey
    JOIN nation buyer ON buyer.n_nationkey = c_nationkey
    JOIN nation seller ON seller.n_nationkey = s_nationkey
    WHERE strftime(o_orderdate, '%Y-%m') = '1997-12'
      AND buyer.n_name IN ('NATION_15', 'NATION_16') AND seller.n_name IN ('NATION_15', 'NATION_16')
    GROUP BY ALL
    ORDER BY year, revenue DESC
"""

SSB_COLOCATED = """
    SELECT o_orderdate::DATE AS order_date, sum(l_extendedprice * l_discount) AS revenue
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
    GROUP BY ALL
"""
