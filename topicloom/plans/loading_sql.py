"""DuckDB SQL equivalents of the data loading jobs."""

from topicloom.plans.inputs_sql import CLEAN_RUNS, PARSED_LINES


def _parse_integer_sql(expr: str, data_type: str = "INT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def _parse_double_sql(expr: str) -> str:
    is_numeric = (
        rf"regexp_full_match({expr}, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')"
    )
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


_GRID = f"""
lists AS (
    SELECT file_name, optimizer, CASE WHEN json_type(params) = 'ARRAY' THEN params::JSON[] END AS entries
    FROM (SELECT *, CASE WHEN json_valid(content) THEN json_extract(content, '$.params') END AS params FROM param_files)
),
entries AS (
    SELECT file_name, (generate_subscripts(entries, 1) - 1)::INT AS position, optimizer, unnest(entries) AS entry
    FROM lists
),
grid AS (
    SELECT file_name, position, optimizer,
           {_parse_integer_sql("(entry ->> '$.runid')")} AS run_id,
           {_parse_double_sql("(entry ->> '$.alpha')")} AS alpha,
           {_parse_double_sql("(entry ->> '$.beta')")} AS beta,
           {_parse_integer_sql("(entry ->> '$.k')")} AS k,
           {_parse_integer_sql("(entry ->> '$.iterations')")} AS iterations,
           list_count([run_id, alpha, beta, k, iterations]) = 5 AS complete,
           k >= 2 AND iterations >= 1 AND least(alpha, beta) > if(optimizer = 'EM', 1, 0) AS in_range
    FROM entries
)"""

_RECORDS = rf"""
split_files AS (SELECT file_id, corpus, regexp_split_to_array(content, '\r?\n') AS lines FROM stats_files),
lines AS (
    SELECT file_id, corpus, generate_subscripts(lines, 1)::INT AS line_no, lines[1] AS header, unnest(lines) AS line
    FROM split_files
),
cells AS (
    SELECT file_id, corpus, line_no, unnest(string_split(header, ',')) AS name, unnest(string_split(line, ',')) AS cell
    FROM lines
    WHERE line_no > 1 AND len(string_split(header, ',')) = len(string_split(line, ','))
),
named AS (
    SELECT file_id, corpus, line_no, map_from_entries(list((trim(name, ' '), trim(cell, ' ')))) AS cell
    FROM cells GROUP BY file_id, corpus, line_no
),
records AS (
    SELECT file_id, line_no, corpus,
           {_parse_integer_sql("cell['runid']", "BIGINT")} AS run_id,
           nullif(cell['optimizer'], '') AS optimizer,
           {_parse_double_sql("cell['alpha']")} AS alpha,
           {_parse_double_sql("cell['beta']")} AS beta,
           {_parse_integer_sql("cell['k']")} AS k,
           {_parse_integer_sql("cell['iterations']")} AS iterations,
           {_parse_integer_sql("cell['vocablength']")} AS vocab_size,
           abs({_parse_integer_sql("coalesce(cell['executiontime'], cell['executiontimeinseconds'])", "BIGINT")}) AS fit_seconds,
           {_parse_double_sql("cell['trainloglikelihood']")} AS train_log_likelihood,
           {_parse_double_sql("cell['trainperplexity']")} AS train_log_perplexity,
           {_parse_double_sql("cell['testperplexity']")} AS test_log_perplexity
    FROM named WHERE run_id IS NOT NULL
)"""

READ_REVIEW_JSON = f"WITH {PARSED_LINES} SELECT * FROM parsed_lines"

UPSERT_REVIEWS = f"""
WITH {PARSED_LINES},
changes AS (
    SELECT * FROM parsed_lines WHERE status = 'ok' QUALIFY line_id = max(line_id) OVER (PARTITION BY review_id)
),
corpus AS (SELECT DISTINCT review_id, text, true AS was_stored FROM reviews)
SELECT review_id, if(line_id IS NULL, corpus.text, changes.text) AS text, line_id,
       CASE WHEN line_id IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action
FROM corpus FULL JOIN changes USING (review_id)"""

LOAD_PARAM_GRID = f"WITH {_GRID} SELECT * EXCLUDE (complete, in_range), complete AND in_range AS usable FROM grid"

VALIDATE_PARAM_FILES = f"""
WITH {_GRID},
faults AS (
    SELECT file_name,
           min(position) FILTER (NOT complete) AS bad_value,
           min(position) FILTER (NOT in_range) AS out_of_range,
           min(position) FILTER (position > first_use) AS repeated
    FROM (SELECT *, min(position) OVER (PARTITION BY file_name, run_id) AS first_use FROM grid)
    GROUP BY file_name
)
SELECT file_name,
       CASE WHEN entries IS NULL THEN 'unreadable'
            WHEN len(entries) = 0 THEN 'empty'
            WHEN bad_value IS NOT NULL THEN 'bad_value'
            WHEN out_of_range IS NOT NULL THEN 'out_of_range'
            WHEN repeated IS NOT NULL THEN 'repeated_runid'
            ELSE 'ok' END AS verdict,
       len(entries)::INT AS runs,
       coalesce(bad_value, out_of_range, repeated) AS first_bad
FROM lists LEFT JOIN faults USING (file_name)"""

READ_STATS_CSV = f"WITH {_RECORDS} SELECT * FROM records"

UPSERT_RUN_STATS = f"""
WITH {CLEAN_RUNS}, {_RECORDS}
SELECT run_id, corpus, optimizer, k, iterations, fit_seconds, test_log_perplexity,
       if(run_id IN (SELECT run_id FROM runs), 'updated', 'inserted') AS action, file_id
FROM records
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY file_id DESC, line_no DESC) = 1
UNION ALL
SELECT run_id, corpus, optimizer, k, iterations, fit_seconds, test_log_perplexity, 'kept', NULL
FROM runs ANTI JOIN records USING (run_id)"""

EXPORT_RUN_STATS_CSV = f"WITH {CLEAN_RUNS} SELECT * FROM runs"
