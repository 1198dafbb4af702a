"""DuckDB SQL equivalents of the web log queries, run against views named after the source tables."""

from starlathe.plans.weblogs.parsing import REQUEST_FIELDS, REQUEST_PATTERN

_FIELD_EXPRESSIONS = ", ".join(
    f"CASE WHEN is_valid THEN regexp_extract(line, '^{REQUEST_PATTERN}', {group_index}) END AS {name}"
    for group_index, name in enumerate(REQUEST_FIELDS, 1)
)
LOG_LINES = f"""
(SELECT line, regexp_matches(line, '^{REQUEST_PATTERN}') AS is_valid, {_FIELD_EXPRESSIONS}
 FROM landing_lines WHERE feed = 'access')
"""
NUMERIC_SIZE = """
CASE WHEN content_size = '-' THEN 0 WHEN regexp_full_match(content_size, '[0-9]{1,18}') THEN content_size::BIGINT END
"""


def _top_requests_sql(column: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY requests DESC, {column})::INT AS place, *
FROM (SELECT {column}, count(*) AS requests FROM {LOG_LINES} WHERE is_valid GROUP BY ALL)
QUALIFY place <= 10
"""


TOP_HOSTS = _top_requests_sql("host")

TOP_ENDPOINTS = _top_requests_sql("endpoint")

LARGEST_RESPONSES = f"""
SELECT row_number() OVER (ORDER BY size DESC, endpoint)::INT AS place, endpoint, size AS content_size
FROM (SELECT endpoint, {NUMERIC_SIZE} AS size FROM {LOG_LINES}) WHERE size IS NOT NULL
QUALIFY place <= 10
"""

CUSTOM_LOG_PARSER = f"""
SELECT len(string_split(line, ' '))::INT AS token_count, host, date_time, endpoint, response_code,
       CASE WHEN content_size = '-' THEN '0' ELSE content_size END AS content_size, NULL::VARCHAR AS referrer
FROM {LOG_LINES}
"""

# Ground truth for the approximate counts of frequent endpoints.
EXACT_ENDPOINT_COUNTS = f"SELECT endpoint, count(*) AS requests FROM {LOG_LINES} WHERE is_valid GROUP BY ALL"
