"""Independent DuckDB SQL that defines the expected results of this package's queries."""

REVIEW_AVERAGE_RATING = """
    SELECT row_number() OVER (ORDER BY product_title)::INT AS position, product_title,
           avg(review_rating) AS average_rating
    FROM product_reviews WHERE review_date BETWEEN DATE '1995-01-01' AND DATE '1998-12-31'
    GROUP BY product_title ORDER BY 1 LIMIT 20
"""
