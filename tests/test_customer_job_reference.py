"""Customer and job-postings jobs against their DuckDB restatement, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from starmart import tasks
from starmart.plans import customer_sql as C
from starmart.plans import job_sql as J
from tests.compare import assert_same_rows

CASES = [
    ("clean_customers", tasks.clean_customers, C.CLEAN_CUSTOMERS_SQL),
    ("customer_cleaning_review", tasks.customer_cleaning_review, C.CUSTOMER_CLEANING_REVIEW_SQL),
    ("customer_spend_by_city", tasks.customer_spend_by_city, C.CUSTOMER_SPEND_BY_CITY_SQL),
    ("customer_signups_by_month", tasks.customer_signups_by_month, C.CUSTOMER_SIGNUPS_BY_MONTH_SQL),
    ("customer_duplicate_report", tasks.customer_duplicate_report, C.CUSTOMER_DUPLICATE_REPORT_SQL),
    ("clean_jobs", tasks.clean_jobs, J.CLEAN_JOBS_SQL),
    ("jobs_by_year", tasks.jobs_by_year, J.JOBS_BY_YEAR_SQL),
    ("ai_intensity_by_seniority", tasks.ai_intensity_by_seniority, J.AI_INTENSITY_BY_SENIORITY_SQL),
    ("automation_risk_by_industry", tasks.automation_risk_by_industry, J.AUTOMATION_RISK_BY_INDUSTRY_SQL),
    ("salary_by_industry", tasks.salary_by_industry, J.SALARY_BY_INDUSTRY_SQL),
    ("jobs_by_region", tasks.jobs_by_region, J.JOBS_BY_REGION_SQL),
    ("jobs_by_company_size", tasks.jobs_by_company_size, J.JOBS_BY_COMPANY_SIZE_SQL),
    ("jobs_kpis", tasks.jobs_kpis, J.JOBS_KPIS_SQL),
    ("jobs_ai_by_region_year", tasks.jobs_ai_by_region_year, J.JOBS_AI_BY_REGION_YEAR_SQL),
    ("salary_by_industry_seniority", tasks.salary_by_industry_seniority, J.SALARY_BY_INDUSTRY_SENIORITY_SQL),
    ("duplicate_job_ids", tasks.duplicate_job_ids, J.DUPLICATE_JOB_IDS_SQL),
    ("job_null_profile", tasks.job_null_profile, J.JOB_NULL_PROFILE_SQL),
    ("dim_job_industry", tasks.dim_job_industry, J.DIM_JOB_INDUSTRY_SQL),
    ("dim_job_location", tasks.dim_job_location, J.DIM_JOB_LOCATION_SQL),
    ("dim_job_title", tasks.dim_job_title, J.DIM_JOB_TITLE_SQL),
    ("dim_job_seniority", tasks.dim_job_seniority, J.DIM_JOB_SENIORITY_SQL),
    ("dim_job_company", tasks.dim_job_company, J.DIM_JOB_COMPANY_SQL),
    ("dim_job_date", tasks.dim_job_date, J.DIM_JOB_DATE_SQL),
    ("fact_jobs", tasks.fact_jobs, J.FACT_JOBS_SQL),
    ("load_jobs_mart", tasks.load_jobs_mart, J.LOAD_JOBS_MART_SQL),
    ("ai_skill_demand_by_year", tasks.ai_skill_demand_by_year, J.AI_SKILL_DEMAND_BY_YEAR_SQL),
]


@pytest.mark.parametrize("name,task,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference(spark, request, folder, name, task, sql):
    source = request.getfixturevalue(folder)
    assert_same_rows(task(spark, source), sql, source)
