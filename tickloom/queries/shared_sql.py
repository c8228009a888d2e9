"""DuckDB subqueries shared by the reference SQL of several queries.

They are implemented independently of the operators and favour readability over performance.
"""


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite decimal number, yielding null if invalid."""
    matches_format = (
        rf"regexp_full_match({expr}, '[-+]?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')"
    )
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN {matches_format} AND isfinite({value}) THEN {value} END"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a timestamp, yielding null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    matches_format = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"CASE WHEN {matches_format} THEN TRY_CAST({expr} AS TIMESTAMP) END"


def json_string_sql(json_expr: str, path: str) -> str:
    """Build SQL that extracts the JSON string at ``path``, yielding null for any other type."""
    value_type = f"json_type({json_expr}, '{path}')"
    return f"CASE WHEN {value_type} = 'VARCHAR' THEN json_extract_string({json_expr}, '{path}') END"


def logged_series_sql(source: str, order_by: str) -> str:
    """Build a subquery that adds ``idx``, ``mean_price``, ``components`` and ``moving_average``."""
    return f"""(
    SELECT *, CASE WHEN NOT list_contains(components, -1) THEN list_avg(components) END
              AS moving_average
    FROM (
        SELECT *, avg(price) OVER (w ROWS UNBOUNDED PRECEDING) AS mean_price,
               (repeat([-1::DOUBLE], 10)
                || list(if(idx = 1, -1, price)) OVER (w ROWS 9 PRECEDING))[-10:] AS components
        FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY {order_by}) AS idx
              FROM {source})
        WINDOW w AS (PARTITION BY category ORDER BY idx)))"""


def chart_series_sql(source: str, order_by: str = "seq", key: str = "category") -> str:
    """Build a subquery that adds ``idx``, ``mean_price`` and ``moving_average``.

    A price of -1 is treated as a regular value, not a sentinel.
    """
    return f"""(
    SELECT *, row_number() OVER w AS idx,
           avg(price) OVER (w ROWS UNBOUNDED PRECEDING) AS mean_price,
           CASE WHEN row_number() OVER w > 10 THEN avg(price) OVER (w ROWS 9 PRECEDING) END
           AS moving_average
    FROM {source}
    WINDOW w AS (PARTITION BY {key} ORDER BY {order_by}))"""


VALID_TICKS = """(
    SELECT *, product_id || '-' || side AS category
    FROM ticks
    WHERE product_id IS NOT NULL AND side IS NOT NULL AND isfinite(price))"""

TIMESTAMPED_TICKS = f"(SELECT * FROM {VALID_TICKS} WHERE ts IS NOT NULL)"

MESSAGES = f"""(
    SELECT *, {json_string_sql("message", "$.type")} AS msg_type,
           {json_string_sql("message", "$.product_id")} AS product_id,
           replace(replace({json_string_sql("message", "$.time")}, 'T', ' '), 'Z', '') AS tick_time
    FROM (SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END
                    AS message
          FROM feed_messages))"""

UPDATES = rf"""(
    SELECT *, coalesce(NOT regexp_matches(product_id || tick_time, '[,\r\n]'), false)
              AS good_header,
           coalesce(json_type(message, '$.changes') = 'ARRAY' AND len(changes) = len(list_filter(
               changes, lambda c: NOT regexp_matches(c.side || c.price || c.size, '[,\r\n]')
           )), false) AS good_changes
    FROM (SELECT *, list_transform(json_extract(message, '$.changes[*]'), lambda c: struct_pack(
                        side := {json_string_sql("c", "$[0]")},
                        price := {json_string_sql("c", "$[1]")},
                        size := {json_string_sql("c", "$[2]")})) AS changes
          FROM {MESSAGES}
          WHERE msg_type = 'l2update'))"""

CHANGES = f"""(
    SELECT *, concat_ws(',', msg_type, product_id, side, price, size, tick_time) AS line
    FROM (SELECT seq, msg_type, product_id, tick_time, unnest(range(len(changes)))::INT AS pos,
                 unnest(changes, recursive := true)
          FROM {UPDATES}
          WHERE good_header AND good_changes))"""

LINE_TICKS = f"""(
    SELECT line_id, f[2] || '-' || f[3] AS category, {parse_number_sql("f[4]")} AS price, f[6] AS tick_time
    FROM (SELECT line_id, string_split(line, ',') AS f FROM tick_lines)
    WHERE len(f) >= 6 AND f[2] != '' AND f[3] != '' AND price IS NOT NULL)"""
