"""Independent DuckDB SQL reference queries that define this package's expected results."""

_LINE = (
    r"^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "
    r'"(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'
)

PARSED_LINES = f"""
    SELECT log_line, f IS NOT NULL AS is_valid, f.host, f.client_identd, f.user_id,
           make_timestamp(epoch_us(try_strptime(f.clock, '%d/%b/%Y:%H:%M:%S %z'))) AS date_time,
           f.method, f.endpoint, f.protocol, f.code::INT AS response_code,
           CASE WHEN f.size = '-' THEN 0
                WHEN regexp_full_match(f.size, '[0-9]{{1,18}}') THEN f.size::BIGINT
           END AS content_size
    FROM (
        SELECT log_line, CASE WHEN regexp_matches(log_line, '{_LINE}') THEN regexp_extract(
            log_line,
            '{_LINE}',
            ['host', 'client_identd', 'user_id', 'clock', 'method', 'endpoint', 'protocol', 'code',
             'size']
        ) END AS f
        FROM access_log
    )
"""

LOG_TOP_VALUES = f"""
    SELECT field,
           row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, field_value)::INT
               AS position,
           field_value, count(*) AS requests
    FROM (UNPIVOT ({PARSED_LINES}) ON host, endpoint INTO NAME field VALUE field_value)
    GROUP BY field, field_value QUALIFY "position" <= 10
"""

LOG_LARGEST_RESPONSES = f"""
    SELECT row_number() OVER (ORDER BY content_size DESC, endpoint)::INT AS position, endpoint,
           content_size
    FROM ({PARSED_LINES}) WHERE content_size IS NOT NULL ORDER BY 1 LIMIT 10
"""
