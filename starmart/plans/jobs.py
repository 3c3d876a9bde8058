"""Job-postings mart: cleaning, a six-dimension star, and the dashboard aggregates.

Cleaning keeps every row (repeated postings included) and reports repeats
instead of removing them. All text loses control and format characters
(tabs, zero-width spaces) and outer Unicode whitespace; an empty value
becomes null. Descriptive columns are title-cased per run of letters so
spellings that differ only in case merge. Numbers accept a decimal comma,
years accept ``2021.0``, and yes/no flags accept yes/true/1 and no/false/0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import null_if_empty, parse_decimal, parse_whole_number, strip_hidden, title_case, trim_text
from starmart.operators.concurrent import run_side_by_side
from starmart.operators.dimensions import build_dimension, members
from starmart.operators.joins import attach_key
from starmart.operators.quality import check_dimension, dense_key_violations, duplicate_keys, profile_columns
from starmart.sources.tables import JOB_SOURCE_COLUMNS, read_job_postings
from starmart.sources.workspace import (
    commit,
    committed_location,
    input_fingerprint,
    table_root,
    is_committed,
    new_attempt,
    read_commit,
    work_root,
)

TITLED = (
    "country",
    "city",
    "region",
    "company_name",
    "company_size",
    "industry",
    "job_title",
    "seniority",
    "displacement_risk",
)
MEASURE_COLUMNS = ("salary", "ai_intensity", "automation_risk")
FLAG_COLUMNS = ("reskilling_required", "ai_mentioned")
TRUE_WORDS = ("yes", "true", "1")
FALSE_WORDS = ("no", "false", "0")

CLEAN_JOB_COLUMNS = (
    "job_id",
    "posting_year",
    "country",
    "city",
    "region",
    "company_name",
    "company_size",
    "industry",
    "job_title",
    "seniority",
    "salary",
    "ai_intensity",
    "automation_risk",
    "reskilling_required",
    "ai_mentioned",
    "ai_skills",
    "displacement_risk",
)

JOB_TABLE_SCHEMAS = {
    "dim_job_industry": "industry_key bigint, industry string",
    "dim_job_location": "location_key bigint, country string, city string, region string",
    "dim_job_title": "title_key bigint, job_title string",
    "dim_job_seniority": "seniority_key bigint, seniority string",
    "dim_job_company": "company_key bigint, company_name string, company_size string",
    "dim_job_date": "date_key bigint, posting_year int",
    "fact_jobs": (
        "job_id string, industry_key bigint, location_key bigint, title_key bigint, seniority_key bigint, "
        "company_key bigint, date_key bigint, salary double, ai_intensity double, automation_risk double, "
        "reskilling_required boolean"
    ),
}
JOB_TABLES = tuple(JOB_TABLE_SCHEMAS)


def tidy_text(c) -> F.Column:
    """Hidden characters removed, outer whitespace trimmed, empty as null."""
    return null_if_empty(trim_text(strip_hidden(c)))


def parse_flag(c) -> F.Column:
    lowered = F.lower(c)
    return F.when(lowered.isin(*TRUE_WORDS), F.lit(True)).when(lowered.isin(*FALSE_WORDS), F.lit(False))


def clean_jobs(raw: DataFrame) -> DataFrame:
    tidy = raw.select(*[tidy_text(F.col(c)).alias(c) for c in JOB_SOURCE_COLUMNS])
    out = {c: F.col(c) for c in CLEAN_JOB_COLUMNS}
    for c in TITLED:
        out[c] = title_case(F.col(c))
    out["posting_year"] = parse_whole_number(F.col("posting_year"))
    for c in MEASURE_COLUMNS:
        out[c] = parse_decimal(F.col(c))
    for c in FLAG_COLUMNS:
        out[c] = parse_flag(F.col(c))
    return tidy.select(*[expr.alias(name) for name, expr in out.items()])


def duplicate_job_ids(raw: DataFrame) -> DataFrame:
    """Job ids (trimmed) on more than one row, with how many distinct full raw rows they carry."""
    keyed = raw.select(trim_text("job_id").alias("_id"), *JOB_SOURCE_COLUMNS)
    per_row = keyed.groupBy("_id", *JOB_SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("_id")
        .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("occurrences") > 1)
        .select(F.col("_id").alias("job_id"), "occurrences", "distinct_rows")
        .orderBy("job_id")
    )


def job_null_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: nulls, and non-null values empty or whitespace-only once hidden characters are removed."""
    measures = {
        "null_values": lambda c: c.isNull(),
        "empty_values": lambda c: c.isNotNull() & (F.length(trim_text(strip_hidden(c))) == 0),
    }
    return profile_columns(raw, measures, JOB_SOURCE_COLUMNS).select("column_name", "rows", "null_values", "empty_values")


# ------------------------------------------------------------------ the star


@dataclass
class JobsMart:
    spark: SparkSession
    folder: str

    @cached_property
    def location(self) -> str:
        """The attempt folder the commit marker names (read once)."""
        return committed_location(self.spark, self.folder)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{name}")

    def clean(self) -> DataFrame:
        return self.table("clean_jobs")

    def summary(self) -> DataFrame:
        return read_commit(self.spark, self.folder).select("table_name", "row_count")


def _dimension_specs(clean: DataFrame):
    """name -> (member rows, natural key, key column, null-safe lookup)."""
    return {
        "dim_job_industry": (members(clean, ["industry"]), ["industry"], "industry_key", False),
        "dim_job_location": (
            members(clean, ["country", "city", "region"], require=["country"]),
            ["country", "city", "region"],
            "location_key",
            True,
        ),
        "dim_job_title": (members(clean, ["job_title"]), ["job_title"], "title_key", False),
        "dim_job_seniority": (members(clean, ["seniority"]), ["seniority"], "seniority_key", False),
        "dim_job_company": (_company_members(clean), ["company_name"], "company_key", False),
    }


def _company_members(clean: DataFrame) -> DataFrame:
    """One row per company name with its smallest non-null size (null when none)."""
    return (
        clean.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(F.min("company_size").alias("company_size"), F.count(F.lit(1)).alias("_rows"))
    )


def load_star(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Clean ``raw`` postings and write the six dimensions, then the fact, then the commit marker."""
    if is_committed(spark, folder):
        return read_commit(spark, folder).select("table_name", "row_count")
    attempt = new_attempt(folder)
    clean_path = f"{attempt}/clean_jobs"
    clean_jobs(raw).write.parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    total = clean.count()
    # Repeats are kept in the mart and reported beside it, with the null profile.
    duplicate_job_ids(raw).write.parquet(f"{attempt}/duplicate_job_ids")
    job_null_profile(raw).write.parquet(f"{attempt}/job_null_profile")

    specs = _dimension_specs(clean)
    def build(name, rows, natural, key):
        def run():
            dim = build_dimension(name, rows, natural, key, f"{attempt}/_stage/{name}", total)
            cols = [p.strip().split(" ")[0] for p in JOB_TABLE_SCHEMAS[name].split(",")]
            dim.table.select(*cols).write.parquet(f"{attempt}/{name}")
            written = spark.read.parquet(f"{attempt}/{name}")
            check_dimension(written, name, key, natural)
            return dim, written

        return run

    built = run_side_by_side({name: build(name, rows, natural, key) for name, (rows, natural, key, _) in specs.items()})
    dims = {name: b[0] for name, b in built.items()}
    loaded = {name: b[1] for name, b in built.items()}
    counts = {name: d.rows for name, d in dims.items()}
    years = clean.where(F.col("posting_year").isNotNull()).select("posting_year").distinct()
    years.select(F.col("posting_year").cast("bigint").alias("date_key"), "posting_year").write.parquet(
        f"{attempt}/dim_job_date"
    )
    loaded["dim_job_date"] = spark.read.parquet(f"{attempt}/dim_job_date")
    if duplicate_keys(loaded["dim_job_date"], ["posting_year"]).limit(1).count():
        raise ValueError("dim_job_date: posting_year is not unique")
    counts["dim_job_date"] = loaded["dim_job_date"].count()

    facts = clean
    for name, (_, natural, key, null_safe) in specs.items():
        facts = attach_key(
            facts,
            loaded[name],
            [(n, n) for n in natural],
            key,
            key,
            dim_rows=dims[name].rows,
            hot_values=dims[name].hot,
            null_safe=null_safe,
        )
        if null_safe:
            # A null country has no location row, whatever city and region say.
            facts = facts.withColumn(key, F.when(F.col(natural[0]).isNotNull(), F.col(key)))
    facts = facts.withColumn("date_key", F.col("posting_year").cast("bigint"))
    fact_cols = [p.strip().split(" ")[0] for p in JOB_TABLE_SCHEMAS["fact_jobs"].split(",")]
    facts.select(*fact_cols).write.parquet(f"{attempt}/fact_jobs")
    written = spark.read.parquet(f"{attempt}/fact_jobs")
    _check_job_keys(written, loaded, counts)
    counts["fact_jobs"] = written.count()
    if counts["fact_jobs"] != total:
        raise ValueError(f"fact_jobs has {counts['fact_jobs']} rows for {total} cleaned postings; load not committed")
    summary = spark.createDataFrame([(n, int(counts[n])) for n in JOB_TABLES], "table_name string, row_count bigint")
    commit(spark, folder, summary, attempt)
    return read_commit(spark, folder).select("table_name", "row_count")


JOB_KEY_ROLES = {
    "industry": ("industry_key", "dim_job_industry", "industry_key"),
    "location": ("location_key", "dim_job_location", "location_key"),
    "title": ("title_key", "dim_job_title", "title_key"),
    "seniority": ("seniority_key", "dim_job_seniority", "seniority_key"),
    "company": ("company_key", "dim_job_company", "company_key"),
    "date": ("date_key", "dim_job_date", "date_key"),
}


def _check_job_keys(fact: DataFrame, dims: dict[str, DataFrame], sizes: dict[str, int]) -> None:
    """Raise when a non-null fact key names no dimension row.

    Five dimensions hold exactly the keys 1..n (checked when written), so one
    aggregate over the fact's key columns settles them; the date dimension is
    keyed by the year, so its distinct fact keys are anti-joined with it.
    """
    dense_roles = {r: v for r, v in JOB_KEY_ROLES.items() if r != "date"}
    bad = dense_key_violations(fact, sizes, dense_roles)
    years = fact.where(F.col("date_key").isNotNull()).select("date_key").distinct()
    missing = years.join(dims["dim_job_date"].select("date_key"), "date_key", "left_anti").count()
    if missing:
        bad["date"] = missing
    if bad:
        raise ValueError(f"fact_jobs has keys naming no dimension row: {bad}; load not committed")


def jobs_folder(spark: SparkSession, raw: DataFrame) -> str:
    return f"{work_root(spark)}/jobs_mart/{input_fingerprint(spark, table_root(raw.inputFiles()))}"


def jobs_mart(spark: SparkSession, source_dir: str) -> JobsMart:
    """The committed job-postings star built from ``source_dir``, loading it first if needed."""
    raw = read_job_postings(spark, source_dir)
    folder = jobs_folder(spark, raw)
    load_star(spark, raw, folder)
    return JobsMart(spark, folder)


def load_jobs_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_job_postings(spark, source_dir)
    return load_star(spark, raw, jobs_folder(spark, raw))


# ----------------------------------------------------------------- dashboard


def jobs_by_year(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("posting_year").isNotNull())
        .groupBy("posting_year")
        .agg(F.count(F.lit(1)).alias("jobs"))
        .orderBy("posting_year")
    )


def _mean_by(clean: DataFrame, key: str, measure: str, out: str) -> DataFrame:
    return clean.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(measure).alias(out)).orderBy(key)


def ai_intensity_by_seniority(clean: DataFrame) -> DataFrame:
    return _mean_by(clean, "seniority", "ai_intensity", "avg_ai_intensity")


def automation_risk_by_industry(clean: DataFrame) -> DataFrame:
    return _mean_by(clean, "industry", "automation_risk", "avg_automation_risk")


def salary_by_industry(clean: DataFrame) -> DataFrame:
    return _mean_by(clean, "industry", "salary", "avg_salary")


def jobs_by_region(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("jobs")).orderBy("region")


def jobs_by_company_size(clean: DataFrame) -> DataFrame:
    return clean.groupBy("company_size").agg(F.count(F.lit(1)).alias("jobs")).orderBy("company_size")


def jobs_kpis(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_distinct("job_id").alias("distinct_jobs"),
        F.avg("salary").alias("avg_salary"),
        F.avg("ai_intensity").alias("avg_ai_intensity"),
        F.avg("automation_risk").alias("avg_automation_risk"),
    )


def _true_share(flag: str) -> F.Column:
    return F.try_divide(
        F.count_if(F.col(flag)).cast("double"), F.when(F.count(flag) > 0, F.count(flag)).cast("double")
    )


def jobs_ai_by_region_year(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("region").isNotNull() & F.col("posting_year").isNotNull())
        .groupBy("region", "posting_year")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.avg("ai_intensity").alias("avg_ai_intensity"),
            _true_share("ai_mentioned").alias("ai_mention_share"),
        )
        .orderBy("region", "posting_year")
    )


def salary_by_industry_seniority(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("industry").isNotNull() & F.col("seniority").isNotNull())
        .groupBy("industry", "seniority")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.avg("salary").alias("avg_salary"),
            _true_share("reskilling_required").alias("reskilling_share"),
        )
        .orderBy("industry", "seniority")
    )


def approx_salary_quantiles_by_industry(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Salary quartiles per industry from Greenwald-Khanna sketches (rank error 1/accuracy); exact row counts."""
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    return (
        clean.where(F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(F.count(F.lit(1)).alias("jobs"), q.alias("q"))
        .select("industry", "jobs", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
        .orderBy("industry")
    )


def ai_skill_demand_by_year(clean: DataFrame) -> DataFrame:
    """Postings naming each AI skill, per posting year.

    ``ai_skills`` lists skills separated by ``;``; each is trimmed, empty
    pieces and the placeholder ``None`` are dropped, and a skill named twice
    in one posting counts once for it.
    """
    skills = F.array_distinct(
        F.filter(
            F.transform(F.split(F.col("ai_skills"), ";"), lambda s: trim_text(s)),
            lambda s: (F.length(s) > 0) & (s != F.lit("None")),
        )
    )
    return (
        clean.where(F.col("posting_year").isNotNull() & F.col("ai_skills").isNotNull())
        .select("posting_year", F.explode(skills).alias("skill"))
        .groupBy("posting_year", "skill")
        .agg(F.count(F.lit(1)).alias("postings"))
        .orderBy("posting_year", F.desc("postings"), "skill")
    )
