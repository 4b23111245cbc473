"""Expected results for this package's queries, implemented independently in DuckDB SQL."""

CITY_COUNTRY_CODES = """
    SELECT id, country,
           CASE country
               WHEN 'Netherlands' THEN 'NL' WHEN 'Germany' THEN 'DE'
               WHEN 'France' THEN 'FR' WHEN 'United States' THEN 'USA'
           END AS country_code
    FROM city_points
"""
