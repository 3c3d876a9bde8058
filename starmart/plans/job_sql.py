"""Reference SQL (DuckDB dialect) for the job-postings jobs, over the raw ``job_postings`` table."""

from __future__ import annotations

from starmart.plans.flight_sql import _decimal, _title, _trim, _whole

COLUMNS = (
    "job_id posting_year country city region company_name company_size industry job_title seniority salary "
    "ai_intensity automation_risk reskilling_required ai_mentioned ai_skills displacement_risk"
).split()
TITLED = "country city region company_name company_size industry job_title seniority displacement_risk".split()


def _strip_hidden(c: str) -> str:
    return f"regexp_replace({c}, '[\\p{{Cc}}\\p{{Cf}}]', '', 'g')"


def _tidy(c: str) -> str:
    return f"nullif({_trim(_strip_hidden(c))}, '')"


def _flag(c: str) -> str:
    return f"CASE WHEN lower({c}) IN ('yes', 'true', '1') THEN true WHEN lower({c}) IN ('no', 'false', '0') THEN false END"


def _clean_col(c: str) -> str:
    if c in TITLED:
        return f"{_title(c)} AS {c}"
    if c == "posting_year":
        return f"{_whole(c)} AS {c}"
    if c in ("salary", "ai_intensity", "automation_risk"):
        return f"{_decimal(c)} AS {c}"
    if c in ("reskilling_required", "ai_mentioned"):
        return f"{_flag(c)} AS {c}"
    return c


CLEAN_JOBS_CTES = (
    "tidy AS (SELECT "
    + ", ".join(f"{_tidy(c)} AS {c}" for c in COLUMNS)
    + " FROM job_postings),\nclean AS (SELECT "
    + ",\n  ".join(_clean_col(c) for c in COLUMNS)
    + " FROM tidy)"
)

CLEAN_JOBS_SQL = f"WITH {CLEAN_JOBS_CTES}\nSELECT * FROM clean"

JOBS_BY_YEAR_SQL = f"WITH {CLEAN_JOBS_CTES}\nSELECT posting_year, count(*)::BIGINT AS jobs FROM clean WHERE posting_year IS NOT NULL GROUP BY 1"

AI_INTENSITY_BY_SENIORITY_SQL = (
    f"WITH {CLEAN_JOBS_CTES}\nSELECT seniority, avg(ai_intensity) AS avg_ai_intensity FROM clean WHERE seniority IS NOT NULL GROUP BY 1"
)

AUTOMATION_RISK_BY_INDUSTRY_SQL = (
    f"WITH {CLEAN_JOBS_CTES}\nSELECT industry, avg(automation_risk) AS avg_automation_risk FROM clean "
    "WHERE industry IS NOT NULL GROUP BY 1"
)

SALARY_BY_INDUSTRY_SQL = (
    f"WITH {CLEAN_JOBS_CTES}\nSELECT industry, avg(salary) AS avg_salary FROM clean WHERE industry IS NOT NULL GROUP BY 1"
)

JOBS_BY_REGION_SQL = f"WITH {CLEAN_JOBS_CTES}\nSELECT region, count(*)::BIGINT AS jobs FROM clean WHERE region IS NOT NULL GROUP BY 1"

JOBS_BY_COMPANY_SIZE_SQL = f"WITH {CLEAN_JOBS_CTES}\nSELECT company_size, count(*)::BIGINT AS jobs FROM clean GROUP BY 1"

JOBS_KPIS_SQL = f"""WITH {CLEAN_JOBS_CTES}
SELECT count(*)::BIGINT AS jobs, count(DISTINCT job_id)::BIGINT AS distinct_jobs, avg(salary) AS avg_salary,
  avg(ai_intensity) AS avg_ai_intensity, avg(automation_risk) AS avg_automation_risk FROM clean"""

JOBS_AI_BY_REGION_YEAR_SQL = f"""WITH {CLEAN_JOBS_CTES}
SELECT region, posting_year, count(*)::BIGINT AS jobs, avg(ai_intensity) AS avg_ai_intensity,
  count(*) FILTER (WHERE ai_mentioned) / nullif(count(ai_mentioned), 0) AS ai_mention_share
FROM clean WHERE region IS NOT NULL AND posting_year IS NOT NULL GROUP BY 1, 2"""

SALARY_BY_INDUSTRY_SENIORITY_SQL = f"""WITH {CLEAN_JOBS_CTES}
SELECT industry, seniority, count(*)::BIGINT AS jobs, avg(salary) AS avg_salary,
  count(*) FILTER (WHERE reskilling_required) / nullif(count(reskilling_required), 0) AS reskilling_share
FROM clean WHERE industry IS NOT NULL AND seniority IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_JOB_IDS_SQL = f"""SELECT {_trim('job_id')} AS job_id, count(*)::BIGINT AS occurrences,
  count(DISTINCT ({", ".join(COLUMNS)}))::BIGINT AS distinct_rows
FROM job_postings GROUP BY 1 HAVING count(*) > 1"""

JOB_NULL_PROFILE_SQL = (
    "SELECT column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE v IS NULL)::BIGINT AS null_values,\n"
    f"  count(*) FILTER (WHERE v IS NOT NULL AND length({_trim(_strip_hidden('v'))}) = 0)::BIGINT AS empty_values\n"
    "FROM (SELECT unnest([" + ", ".join(f"'{c}'" for c in COLUMNS) + "]) AS column_name,\n"
    "             unnest([" + ", ".join(COLUMNS) + "]) AS v FROM job_postings)\nGROUP BY column_name"
)

_DIMS = f"""{CLEAN_JOBS_CTES},
dim_job_industry AS (SELECT CAST(row_number() OVER (ORDER BY industry) AS BIGINT) AS industry_key, industry
  FROM (SELECT DISTINCT industry FROM clean WHERE industry IS NOT NULL)),
dim_job_location AS (SELECT CAST(row_number() OVER (ORDER BY country, city NULLS FIRST, region NULLS FIRST) AS BIGINT) AS location_key,
  country, city, region FROM (SELECT DISTINCT country, city, region FROM clean WHERE country IS NOT NULL)),
dim_job_title AS (SELECT CAST(row_number() OVER (ORDER BY job_title) AS BIGINT) AS title_key, job_title
  FROM (SELECT DISTINCT job_title FROM clean WHERE job_title IS NOT NULL)),
dim_job_seniority AS (SELECT CAST(row_number() OVER (ORDER BY seniority) AS BIGINT) AS seniority_key, seniority
  FROM (SELECT DISTINCT seniority FROM clean WHERE seniority IS NOT NULL)),
dim_job_company AS (SELECT CAST(row_number() OVER (ORDER BY company_name) AS BIGINT) AS company_key, company_name, company_size
  FROM (SELECT company_name, min(company_size) AS company_size FROM clean WHERE company_name IS NOT NULL GROUP BY 1)),
dim_job_date AS (SELECT DISTINCT CAST(posting_year AS BIGINT) AS date_key, posting_year FROM clean WHERE posting_year IS NOT NULL),
fact_jobs AS (
  SELECT c.job_id, i.industry_key, l.location_key, t.title_key, s.seniority_key, co.company_key, dd.date_key,
    c.salary, c.ai_intensity, c.automation_risk, c.reskilling_required
  FROM clean c
  LEFT JOIN dim_job_industry i ON c.industry = i.industry
  LEFT JOIN dim_job_location l ON c.country = l.country AND c.city IS NOT DISTINCT FROM l.city AND c.region IS NOT DISTINCT FROM l.region
  LEFT JOIN dim_job_title t ON c.job_title = t.job_title
  LEFT JOIN dim_job_seniority s ON c.seniority = s.seniority
  LEFT JOIN dim_job_company co ON c.company_name = co.company_name
  LEFT JOIN dim_job_date dd ON c.posting_year = dd.posting_year
)"""

DIM_JOB_INDUSTRY_SQL = f"WITH {_DIMS}\nSELECT * FROM dim_job_industry"
DIM_JOB_LOCATION_SQL = f"WITH {_DIMS}\nSELECT * FROM dim_job_location"
DIM_JOB_TITLE_SQL = f"WITH {_DIMS}\nSELECT * FROM dim_job_title"
DIM_JOB_SENIORITY_SQL = f"WITH {_DIMS}\nSELECT * FROM dim_job_seniority"
DIM_JOB_COMPANY_SQL = f"WITH {_DIMS}\nSELECT * FROM dim_job_company"
DIM_JOB_DATE_SQL = f"WITH {_DIMS}\nSELECT * FROM dim_job_date"
FACT_JOBS_SQL = f"WITH {_DIMS}\nSELECT * FROM fact_jobs"
LOAD_JOBS_MART_SQL = f"""WITH {_DIMS}
SELECT 'dim_job_industry' AS table_name, count(*)::BIGINT AS row_count FROM dim_job_industry
UNION ALL SELECT 'dim_job_location', count(*) FROM dim_job_location
UNION ALL SELECT 'dim_job_title', count(*) FROM dim_job_title
UNION ALL SELECT 'dim_job_seniority', count(*) FROM dim_job_seniority
UNION ALL SELECT 'dim_job_company', count(*) FROM dim_job_company
UNION ALL SELECT 'dim_job_date', count(*) FROM dim_job_date
UNION ALL SELECT 'fact_jobs', count(*) FROM fact_jobs"""

AI_SKILL_DEMAND_BY_YEAR_SQL = f"""WITH {CLEAN_JOBS_CTES},
pieces AS (
  SELECT DISTINCT rowid_ AS r, posting_year, {_trim('s')} AS skill
  FROM (SELECT row_number() OVER () AS rowid_, posting_year, unnest(string_split(ai_skills, ';')) AS s
        FROM clean WHERE posting_year IS NOT NULL AND ai_skills IS NOT NULL)
)
SELECT posting_year, skill, count(*)::BIGINT AS postings
FROM pieces WHERE length(skill) > 0 AND skill <> 'None' GROUP BY 1, 2"""
