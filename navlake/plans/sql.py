"""Shared text for the reference SQL kept beside each job.

The SQL restates a job's result in plain SQL over the stored tables,
registered as views under their table names; tests run it with DuckDB and
compare. It is written independently of the DataFrame code (window ranking
where the jobs aggregate) so that the two check each other.
"""

# Resolved NAV: usable values, one row per (scheme_code, nav_date) by
# latest fetched_on, then history over live, then the larger NAV.
RESOLVED_NAV_CTE = """
resolved AS (
    SELECT scheme_code, nav_date, nav FROM (
        SELECT scheme_code, nav_date, nav,
               row_number() OVER (PARTITION BY scheme_code, nav_date
                                  ORDER BY fetched_on DESC, (kind = 'history') DESC, nav DESC) AS rn
        FROM nav_history
        WHERE nav IS NOT NULL AND NOT isnan(nav) AND NOT isinf(nav)
    ) WHERE rn = 1
)"""

# Five-year simple return per scheme as of 2026-12-31.
FIVE_YEAR_RETURNS_CTE = RESOLVED_NAV_CTE + """,
win AS (
    SELECT * FROM resolved
    WHERE nav_date >= DATE '2026-12-31' - INTERVAL 1825 DAY AND nav_date <= DATE '2026-12-31'
),
ends AS (
    SELECT scheme_code, min(nav_date) AS d0, max(nav_date) AS d1 FROM win GROUP BY scheme_code
),
rets AS (
    SELECT e.scheme_code,
           CASE WHEN b.nav = 0 THEN NULL ELSE (l.nav - b.nav) / b.nav * 100 END AS return_percentage
    FROM ends e
    JOIN win b ON b.scheme_code = e.scheme_code AND b.nav_date = e.d0
    JOIN win l ON l.scheme_code = e.scheme_code AND l.nav_date = e.d1
),
cats AS (
    SELECT scheme_code, trim(max(scheme_category)) AS scheme_category
    FROM scheme_metadata WHERE scheme_category IS NOT NULL GROUP BY scheme_code
)"""

# Normalised fund-house key per scheme.
HOUSES_CTE = """
houses AS (
    SELECT DISTINCT scheme_code,
        regexp_replace(upper(regexp_replace(regexp_replace(fund_house, '^[\\s\\p{Zs}]+|[\\s\\p{Zs}]+$', '', 'g'),
                                            '[\\s\\p{Zs}]+', ' ', 'g')), ' MF$', ' MUTUAL FUND') AS fund_house
    FROM scheme_metadata WHERE fund_house IS NOT NULL
)"""
