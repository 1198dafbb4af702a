"""The landing reports in DuckDB SQL, run against views named after the source tables."""

IS_JSON_OBJECT = (
    "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"
)

_CSV_FIELD = '(?:"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|)'
HAS_CLOSED_QUOTES = f"regexp_full_match(line, '{_CSV_FIELD}(?:,{_CSV_FIELD})*')"
RAW_CSV_FIELDS = f"regexp_extract_all(line || ',', '({_CSV_FIELD}),', 1)"

FILE_MANIFEST = """
SELECT feed, file_path, count(*) AS line_count, sum(strlen(line) + 1)::BIGINT AS size_bytes,
       count(*) OVER (PARTITION BY feed) AS files_in_feed
FROM landing_lines GROUP BY feed, file_path
"""

REJECTED_LINES = f"""
SELECT file_path, line_no, feed,
       CASE WHEN feed IN ('log_data', 'song_data')
                THEN CASE WHEN line <> '' AND NOT {IS_JSON_OBJECT} THEN 'bad_json' END
            WHEN feed = 'tickets' THEN CASE WHEN len(string_split(line, ';')) <> 9 THEN 'field_count' END
            WHEN feed NOT IN ('event_data', 'reviews') OR (feed = 'event_data' AND line_no = 1) THEN NULL
            WHEN NOT {HAS_CLOSED_QUOTES} THEN 'open_quote'
            WHEN len({RAW_CSV_FIELDS}) <> CASE feed WHEN 'reviews' THEN 12 ELSE 17 END THEN 'field_count'
       END AS reason, line
FROM landing_lines WHERE reason IS NOT NULL
"""

INFER_JSON_SCHEMA = f"""
WITH objects AS MATERIALIZED (SELECT line FROM landing_lines WHERE feed = 'log_data' AND {IS_JSON_OBJECT}),
members AS (
    SELECT member.key AS field_name, nullif(member.type, 'NULL') AS kind, member.value::VARCHAR AS text
    FROM objects, json_each(line) member)
SELECT field_name,
       CASE WHEN count(kind) = 0 THEN 'string'
            WHEN bool_and(kind IS NULL OR (kind LIKE '%BIGINT' AND try_cast(text AS BIGINT) IS NOT NULL)) THEN 'long'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS inferred_type,
       count(*) AS present, count(*) - count(kind) AS null_values
FROM members GROUP BY field_name
"""
