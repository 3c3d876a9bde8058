"""Reference SQL (DuckDB dialect) for the customer jobs, over the raw ``customer_records`` table."""

from __future__ import annotations

from starmart.plans.flight_sql import _decimal, _title, _trim


def _date(c: str) -> str:
    dmy = f"coalesce(try_strptime({c}, '%d/%m/%Y'), try_strptime({c}, '%m/%d/%Y'))"
    dmy_dash = f"coalesce(try_strptime({c}, '%d-%m-%Y'), try_strptime({c}, '%m-%d-%Y'))"
    full = f"substr({c}, 1, 6) || '20' || substr({c}, 7, 2)"
    dmy_dot = f"coalesce(try_strptime({full}, '%d.%m.%Y'), try_strptime({full}, '%m.%d.%Y'))"
    return f"""CASE
      WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN {dmy}
      WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d')
      WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}}') THEN {dmy_dash}
      WHEN regexp_full_match({c}, '\\d{{2}}\\.\\d{{2}}\\.\\d{{2}}') THEN {dmy_dot}
    END"""


CLEAN_CUSTOMERS_CTES = f"""
d AS (SELECT DISTINCT id_cliente, nombre, genero, gasto_q, ciudad, fecha_registro, categoria FROM customer_records),
k AS (SELECT * FROM d WHERE length(id_cliente) > 0 AND length(nombre) > 0 AND length(genero) > 0),
clean AS (
  SELECT id_cliente AS customer_id,
    {_title(_trim('nombre'))} AS name,
    lower({_trim('genero')}) AS gender,
    round_even(coalesce({_decimal('gasto_q')}, 0.0) * 100, 0) / 100 AS spend,
    {_title(_trim("coalesce(ciudad, 'Desconocido')"))} AS city,
    strftime({_date('fecha_registro')}, '%Y-%m-%d') AS signup_date,
    lower({_trim('categoria')}) AS category
  FROM k
)"""

CLEAN_CUSTOMERS_SQL = f"WITH {CLEAN_CUSTOMERS_CTES}\nSELECT * FROM clean"

CUSTOMER_CLEANING_REVIEW_SQL = f"""WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id_cliente, nombre, genero, gasto_q, ciudad, fecha_registro, categoria) AS copy
  FROM customer_records
),
judged AS (
  SELECT * EXCLUDE (copy), CASE WHEN copy > 1 THEN 'REPEATED'
    WHEN length(id_cliente) > 0 AND length(nombre) > 0 AND length(genero) > 0 THEN 'KEPT' ELSE 'INCOMPLETE' END AS outcome
  FROM numbered
),
k AS (SELECT * FROM judged WHERE outcome = 'KEPT'),
{CLEAN_CUSTOMERS_CTES[CLEAN_CUSTOMERS_CTES.index("clean AS (") :].replace("SELECT id_cliente AS", "SELECT k.*, id_cliente AS")}
SELECT * FROM clean UNION ALL BY NAME SELECT * FROM judged WHERE outcome <> 'KEPT'"""

CUSTOMER_SPEND_BY_CITY_SQL = f"""WITH {CLEAN_CUSTOMERS_CTES}
SELECT city, category, count(*)::BIGINT AS customers, sum(spend) AS total_spend, sum(spend) / count(*) AS avg_spend
FROM clean GROUP BY 1, 2"""

CUSTOMER_SIGNUPS_BY_MONTH_SQL = f"""WITH {CLEAN_CUSTOMERS_CTES}
SELECT CAST(year(CAST(signup_date AS DATE)) AS INTEGER) AS year, CAST(month(CAST(signup_date AS DATE)) AS INTEGER) AS month,
  count(*)::BIGINT AS signups, sum(spend) AS spend
FROM clean WHERE signup_date IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_DUPLICATE_REPORT_SQL = f"""WITH {CLEAN_CUSTOMERS_CTES}
SELECT (SELECT count(*) FROM customer_records)::BIGINT AS raw_rows,
  ((SELECT count(*) FROM customer_records) - (SELECT count(*) FROM d))::BIGINT AS exact_repeats,
  ((SELECT count(*) FROM d) - (SELECT count(*) FROM k))::BIGINT AS missing_required,
  (SELECT count(*) FROM k)::BIGINT AS kept_rows,
  (SELECT count(*) FROM (SELECT id_cliente FROM k GROUP BY 1 HAVING count(*) > 1))::BIGINT AS repeated_ids"""
