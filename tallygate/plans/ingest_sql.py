"""DuckDB reference queries for the ingestion and staging jobs."""

from tallygate.plans.shared_sql import (
    IS_REJECTED,
    SALES_OUTPUT_COLUMNS,
    STAGED,
    cast_to_doubles,
    trim_spaces,
)
from tallygate.sources.feeds import ACCESS, FEEDS, SALES, TARGETS, Feed

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_IS_WELL_FORMED = {
    "string": "true",
    "date": "strftime(try_cast({0} AS DATE), '%Y-%m-%d') = {0} AND length({0}) = 10 "
    "AND {0} >= '0001'",
    "decimal": r"regexp_full_match({0}, '-?\d{{1,16}}(\.\d\d?)?')",
    "integer": r"regexp_full_match({0}, '-?\d{{1,9}}')",
}


def parsed(feed: Feed) -> str:
    """Build the CTEs that parse a feed's CSV lines into ``<feed>_errors`` and ``<feed>_rows``."""
    name = feed.name
    header_is_valid = " AND ".join(
        f"len([entry FOR entry IN fields IF entry = '{field.header}']) = 1"
        for field in feed.fields
    )
    raw_columns = ", ".join(
        f"fields[list_position(header, '{field.header}')] AS {field.name}"
        for field in feed.fields
    )
    values_are_valid = " AND ".join(
        f"({column} IS NULL OR {_IS_WELL_FORMED[data_type.typeName()].format(column)})"
        for _, column, data_type in feed.fields
    )
    typed_columns = ", ".join(
        f"try_cast({column} AS {data_type.simpleString()}) AS {column}"
        for _, column, data_type in feed.fields
    )
    return f"""
    {name}_lines AS (
        SELECT file_id, line_no, text,
               CASE WHEN regexp_full_match(text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN [
                   nullif(if(entry ^@ '"', replace(entry[2:-2], '""', '"'), entry), '')
                   FOR entry IN regexp_extract_all(text || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
        FROM (
            SELECT *, if(line_no = 1 AND line_text ^@ chr(65279), line_text[2:], line_text) AS text
            FROM csv_lines WHERE feed = '{name}')),
    {name}_headers AS (
        SELECT file_id, fields AS header FROM {name}_lines WHERE line_no = 1 AND {header_is_valid}),
    {name}_texts AS (
        SELECT *, {raw_columns} FROM {name}_lines JOIN {name}_headers USING (file_id)
        WHERE line_no > 1 AND text <> ''),
    {name}_errors AS (
        SELECT DISTINCT '{name}' AS feed, file_id, 1::BIGINT AS line_no, 'bad header' AS problem
        FROM {name}_lines ANTI JOIN {name}_headers USING (file_id)
        UNION ALL
        SELECT '{name}', file_id, line_no,
               CASE WHEN fields IS NULL THEN 'bad quoting'
                    WHEN len(fields) <> len(header) THEN 'field count'
                    WHEN ({values_are_valid}) IS NOT TRUE THEN 'bad value' END AS problem
        FROM {name}_texts WHERE problem IS NOT NULL),
    {name}_rows AS (
        SELECT file_id, line_no, {typed_columns} FROM {name}_texts ANTI JOIN {name}_errors USING (file_id))
    """


SOURCE_SALES_CSV = f"WITH {parsed(SALES)} SELECT file_id, line_no, {SALES_OUTPUT_COLUMNS} FROM sales_rows"

SOURCE_TARGETS_CSV = f"""
WITH {parsed(TARGETS)} SELECT * REPLACE ({cast_to_doubles("revenue_target")}) FROM targets_rows"""

SOURCE_ACCESS_CSV = f"WITH {parsed(ACCESS)} SELECT * FROM access_rows"

SOURCE_CSV_ERRORS = f"""
WITH {", ".join(map(parsed, FEEDS))}
SELECT * FROM sales_errors UNION ALL FROM targets_errors UNION ALL FROM access_errors"""

STAGE_SALES = f"WITH {STAGED} SELECT {SALES_OUTPUT_COLUMNS}, month FROM staged"

STAGE_QUARANTINE = f"""
SELECT {SALES_OUTPUT_COLUMNS},
       coalesce(if(order_date IS NULL, 'missing OrderDate', NULL),
                if(revenue < 0, 'negative Revenue', NULL),
                if(order_count < 0, 'negative Orders', NULL)) AS reason
FROM sales_ops WHERE reason IS NOT NULL"""

STAGE_DROPPED_ROWS = f"""
WITH copies AS (
    SELECT * REPLACE ({trim_spaces("region")} AS region, {trim_spaces("department")} AS department),
           revenue IS NULL OR order_count IS NULL AS unclassified, count(*) AS size
    FROM sales_ops WHERE {IS_REJECTED} IS NOT TRUE GROUP BY ALL)
SELECT {SALES_OUTPUT_COLUMNS}, if(unclassified, 'unclassified', 'duplicate') AS cause,
       if(unclassified, size, size - 1) AS dropped_rows
FROM copies WHERE unclassified OR size > 1"""
