"""DuckDB reference SQL for the queries in this package, plus fragments shared by all reference queries."""

START = "TIMESTAMP '2014-12-01 05:36:55'"
END = "TIMESTAMP '2014-12-15 05:36:55'"
IN_WINDOW = f"event_ts BETWEEN {START} AND {END}"
ON_WINDOW_DAYS = "event_ts::DATE BETWEEN DATE '2014-12-01' AND DATE '2014-12-15'"
IS_STAGE = "event_type_id IN (5, 15, 30, 32)"
EVENT_COLUMNS = "consumer_id, campaign_name, event_ts, event_type_id"
KPI_COLUMNS = "kpi1, kpi2, kpi3, kpi4, kpi5, kpi6"
SEGMENT_ID = "CASE WHEN kpi1 BETWEEN 10 AND 50 THEN 1 ELSE 0 END AS segment_id"
SLAB = "CASE WHEN kpi1 BETWEEN 10 AND 50 THEN '10.0 - 50.0' END AS slab"
FIELDS = """string_split(replace(line_text, '"', ''), ',')"""
WIDE_FIELDS = """string_split(replace(split_part(line_text, ' ', 1), '"', ''), ',')"""


def number(expr: str) -> str:
    """Build SQL that parses a text field as a double, or null if invalid."""
    pattern = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan"
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def code(expr: str, sql_type: str = "INTEGER") -> str:
    """Build SQL that parses a text field as an event code, or null if invalid."""
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def time(expr: str) -> str:
    """Build SQL that parses a text field as a timestamp, or null if invalid."""
    pattern = (
        "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} ([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
    )
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%' "
        f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END"
    )


def summary_sql(expr: str) -> str:
    """Build SQL for the count, sum, min, max and mean of an expression."""
    return (
        f"count({expr}) AS kpi_count, coalesce(sum({expr}), 0) AS kpi_sum, "
        f"min({expr}) AS kpi_min, max({expr}) AS kpi_max, avg({expr}) AS kpi_avg"
    )


def stats(expr: str) -> str:
    """Build SQL for the :func:`summary_sql` aggregates and the population standard deviation."""
    return f"{summary_sql(expr)}, stddev_pop({expr}) AS kpi_stddev"


def finite_or_null_sql(expr: str) -> str:
    """Build SQL that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def place(expr: str) -> str:
    """Build SQL that classifies a value's position relative to the standard band."""
    return (
        f"CASE WHEN {expr} IS NULL OR NOT isfinite({expr}) THEN 'unknown' "
        f"WHEN {expr} < 10 THEN 'below' WHEN {expr} <= 50 THEN 'inside' ELSE 'above' END"
    )


def stage_counts_sql(count_expr: str = "*") -> str:
    """Build SQL for the four funnel stage counts."""
    stages = (("targeted", 5), ("converted", 15), ("cg", 30), ("cg_converted", 32))
    return ", ".join(
        f"count({count_expr}) FILTER (event_type_id = {event_code}) AS {stage}"
        for stage, event_code in stages
    )


STRIP_QUOTES = (
    """SELECT line_id, replace(line_text, '"', '') AS bare_text FROM event_lines"""
)

FIRST_TOKEN = (
    "SELECT line_id, split_part(line_text, ' ', 1) AS record_text FROM wide_kpi_lines"
)

SPLIT_FIELDS = f"""
SELECT line_id, (generate_subscripts(f, 1) - 1)::INTEGER AS field_position, unnest(f) AS field_text
FROM (SELECT line_id, {FIELDS} AS f FROM kpi_lines)
"""

FIELD_AT = f"SELECT line_id, {FIELDS}[2] AS campaign_text, {FIELDS}[4] AS code_text FROM event_lines"

CAST_VALUE = f"""
SELECT line_id, field AS as_string, {number("field")} AS as_double,
       coalesce(TRY_CAST(as_double AS FLOAT), (as_double * 'inf'::DOUBLE)::FLOAT) AS as_float, {code("field")} AS as_int
FROM (SELECT line_id, {FIELDS}[2] AS field FROM kpi_lines)
"""

PARSE_EVENT_TIME = f"""
SELECT line_id, {time("field")} AS event_ts FROM (SELECT line_id, {FIELDS}[3] AS field FROM event_lines)
"""

EVENT_DAY = f"SELECT {EVENT_COLUMNS}, event_ts::DATE AS event_day FROM campaign_events"

EPOCH_MILLIS = f"SELECT {EVENT_COLUMNS}, floor(epoch_us(event_ts) / 1000)::BIGINT AS event_date FROM campaign_events"

# DuckDB resolves an ambiguous local time (DST overlap) to the later instant, so try one hour earlier first.
EVENT_EPOCHS_IN_ZONE = f"""
WITH zoned AS (SELECT *, epoch_us(timezone('America/Los_Angeles', event_ts)) AS later FROM campaign_events)
SELECT {EVENT_COLUMNS},
       floor(CASE WHEN timezone('America/Los_Angeles', make_timestamptz(later - 3600000000)) = event_ts
                  THEN later - 3600000000 ELSE later END / 1000)::BIGINT AS event_date
FROM zoned
"""

SEGMENT_FLAG = f"SELECT consumer_id, kpi1, {SEGMENT_ID} FROM consumers"

SLAB_LABEL = f"SELECT consumer_id, kpi1, {SLAB} FROM consumers"

BAND_LABEL = "SELECT consumer_id, '10.0 - 50.0' AS slab FROM consumers WHERE kpi1 BETWEEN 10 AND 50"

POPULATION_STDDEV = f"""
SELECT {", ".join(f"stddev_pop({finite_or_null_sql(kpi)}) AS {kpi}_stddev" for kpi in KPI_COLUMNS.split(", "))} FROM consumers
"""
