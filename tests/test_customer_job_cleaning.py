"""Golden cases for customer and job-postings cleaning, on rows made up for the tests."""

from __future__ import annotations
from starmart.plans.jobs import clean_jobs, duplicate_job_ids
from starmart.sources.tables import CUSTOMER_SOURCE_COLUMNS, JOB_SOURCE_COLUMNS, text_schema


def customers(spark, rows):
    return spark.createDataFrame(rows, text_schema(CUSTOMER_SOURCE_COLUMNS))


def test_job_cleaning_standardises_without_dropping_repeats(spark):
    # Made-up postings: hidden characters, case variants, a repeated id with a changed salary.
    rows = [
        ("JP1", "2021.0", "norvania", None, "europe", "quill labs", "medium", " Fin​ance\t", "data  analyst", "SENIOR", "1.234", "0,5", "0.25", "TRUE", "no", "NLP; Vision", "high"),
        ("JP1", "2021", "norvania", None, "europe", "quill labs", "medium", "FINANCE", "data  analyst", "senior", "2000", "x", None, "0", "maybe", "None", "\u0007"),
        (" JP2 ", "20x1", "", None, None, None, None, None, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, text_schema(JOB_SOURCE_COLUMNS))
    out = clean_jobs(df).orderBy("job_id", "salary").collect()
    assert len(out) == 3
    a, b, c = out[0], out[1], out[2]
    assert (a.job_id, a.posting_year, a.industry, a.job_title, a.seniority) == ("JP1", 2021, "Finance", "Data  Analyst", "Senior")
    assert (a.salary, a.ai_intensity, a.automation_risk, a.reskilling_required, a.ai_mentioned) == (1.234, 0.5, 0.25, True, False)
    assert (b.industry, b.ai_intensity, b.reskilling_required, b.ai_mentioned, b.ai_skills, b.displacement_risk) == (
        "Finance", None, False, None, "None", None
    )
    assert (c.job_id, c.posting_year, c.country) == ("JP2", None, None)
    dup = duplicate_job_ids(df).collect()
    assert [(r.job_id, r.occurrences, r.distinct_rows) for r in dup] == [("JP1", 2, 2)]
