"""What the plain reports return, stated as SQL (DuckDB dialect).

Each statement reads the landed tables as views named after them and
returns the job's columns. Tests compare the Spark jobs with these.
"""

# Users per UTC registration year, either stored text form.
_REG = """
  CASE WHEN regexp_matches(registered_date,
        '^\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?Z?)?$')
       THEN try_cast(replace(replace(registered_date, 'T', ' '), 'Z', '') AS TIMESTAMP) END
"""

TOTAL_USERS = "SELECT count(*)::BIGINT AS total_users FROM users"

GENDER_DISTRIBUTION = """
SELECT gender, count(*)::BIGINT AS n_users,
       round(count(*) / sum(count(*)) OVER (), 6)::DOUBLE AS share
FROM users WHERE gender IS NOT NULL GROUP BY gender
"""

POST_CODE_FREQUENCY = """
SELECT post_code, count(*)::BIGINT AS n_users FROM users
WHERE post_code IS NOT NULL GROUP BY post_code
"""

TOP_POST_CODES = """
SELECT row_number() OVER (ORDER BY n_users DESC, post_code)::INT AS rank, post_code, n_users
FROM (SELECT post_code, count(*)::BIGINT AS n_users FROM users
      WHERE post_code IS NOT NULL GROUP BY post_code)
ORDER BY n_users DESC, post_code LIMIT 10
"""

REGISTRATIONS_BY_YEAR = f"""
SELECT year(r)::INT AS year, count(*)::BIGINT AS n_users
FROM (SELECT {_REG} AS r FROM users) WHERE r IS NOT NULL GROUP BY 1
"""

REGISTRATIONS_BY_YEAR_GENDER = f"""
SELECT year(r)::INT AS year, gender, count(*)::BIGINT AS n_users
FROM (SELECT gender, {_REG} AS r FROM users) WHERE r IS NOT NULL GROUP BY 1, 2
"""

REGISTRATIONS_PER_MONTH = f"""
SELECT strftime(r, '%Y-%m') AS month, count(*)::BIGINT AS n_users
FROM (SELECT {_REG} AS r FROM users) WHERE r IS NOT NULL GROUP BY 1
"""

CUMULATIVE_REGISTRATIONS = f"""
SELECT year, n_users, sum(n_users) OVER (ORDER BY year)::BIGINT AS total_to_date
FROM (SELECT year(r)::INT AS year, count(*)::BIGINT AS n_users
      FROM (SELECT {_REG} AS r FROM users) WHERE r IS NOT NULL GROUP BY 1)
"""

HTTP_ERRORS_PER_HOUR = """
SELECT date_trunc('hour', fetched_at) AS hour, count(*)::BIGINT AS n_responses,
       count(*) FILTER (WHERE http_status <> 200)::BIGINT AS n_errors,
       (count(*) FILTER (WHERE http_status <> 200) / count(*))::DOUBLE AS error_rate
FROM (SELECT DISTINCT response_id, fetched_at, http_status FROM api_responses) GROUP BY 1
"""

LATE_LANDING_REPORT = """
SELECT CAST(fetched_at AS DATE) AS day, count(*)::BIGINT AS n_responses,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000)::BIGINT
         AS n_late,
       floor(max(epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000)::BIGINT AS max_delay_s
FROM (SELECT DISTINCT response_id, fetched_at, landed_at FROM api_responses) GROUP BY 1
"""

TOPIC_PARTITION_LAG = """
WITH m AS (SELECT partition, max("offset") + 1 AS log_end FROM topic_messages GROUP BY 1),
     c AS (SELECT partition, max(end_offset) AS committed, max(committed_at) AS last_commit_at
           FROM consumer_commits GROUP BY 1)
SELECT m.partition, m.log_end::BIGINT AS log_end, coalesce(c.committed, 0)::BIGINT AS committed,
       (m.log_end - coalesce(c.committed, 0))::BIGINT AS lag, c.last_commit_at
FROM m LEFT JOIN c USING (partition)
"""

REPLAY_SUMMARY = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", value FROM topic_messages)
SELECT (SELECT count(*) FROM topic_messages)::BIGINT AS n_rows,
       count(*)::BIGINT AS n_messages,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null_values,
       count(DISTINCT value)::BIGINT AS n_distinct_values,
       (count(value) - count(DISTINCT value))::BIGINT AS n_replays
FROM m
"""

ORACLE_SQL = {
    "total_users": TOTAL_USERS,
    "gender_distribution": GENDER_DISTRIBUTION,
    "post_code_frequency": POST_CODE_FREQUENCY,
    "top_post_codes": TOP_POST_CODES,
    "registrations_by_year": REGISTRATIONS_BY_YEAR,
    "registrations_by_year_gender": REGISTRATIONS_BY_YEAR_GENDER,
    "registrations_per_month": REGISTRATIONS_PER_MONTH,
    "cumulative_registrations": CUMULATIVE_REGISTRATIONS,
    "http_errors_per_hour": HTTP_ERRORS_PER_HOUR,
    "late_landing_report": LATE_LANDING_REPORT,
    "topic_partition_lag": TOPIC_PARTITION_LAG,
    "replay_summary": REPLAY_SUMMARY,
}
