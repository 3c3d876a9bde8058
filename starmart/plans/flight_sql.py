"""Reference SQL (DuckDB dialect) for the flight jobs, used to test them.

Each constant is a complete query over the raw input tables, registered as
views under their table names (``flight_bookings``, ``dashboard_slices``,
``customer_records``). The cleaning rules, the star and every report are
restated here independently of the Spark code, so a test that runs both and
compares the results checks the Spark plan against a second reading of the
same rules.
"""

from __future__ import annotations

# Unicode whitespace, as Java's (?U)\s: tab to carriage return, space, next
# line, no-break space, Ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic space.
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SOURCE_COLUMNS = (
    "airline_code airline_name origin_airport destination_airport departure_datetime arrival_datetime "
    "booking_datetime passenger_id passenger_gender passenger_age passenger_nationality sales_channel "
    "payment_method cabin_class aircraft_type seat flight_number status ticket_price ticket_price_usd_est "
    "duration_min delay_min bags_total bags_checked"
).split()


def _missing(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR regexp_full_match({c}, '{WS}*') "
        f"OR {c} IN ('NA', 'N/A', 'null', 'NaN', 'None', 'nan', '-') THEN NULL ELSE {c} END"
    )


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def _rtrim(c: str) -> str:
    return f"regexp_replace({c}, '{WS}+$', '', 'g')"


def _title(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all({c}, '\\pL+|\\PL+'), "
        f"lambda s: upper(s[1]) || lower(s[2:])), '') END"
    )


def _decimal(c: str) -> str:
    t = f"replace({c}, ',', '.')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({t} AS DOUBLE) END"


def _whole(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.0*)?') THEN CAST(regexp_replace({c}, '\\.0*$', '') AS INTEGER) END"


def _instant(c: str) -> str:
    return f"""CASE
      WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match({c}, '\\d{{4}}/\\d{{2}}/\\d{{2}} \\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%Y/%m/%d %H:%M')
      WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}} (AM|PM)') THEN try_strptime({c}, '%m-%d-%Y %I:%M %p')
      WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}')
        THEN coalesce(try_strptime({c}, '%m/%d/%Y %H:%M'), try_strptime({c}, '%d/%m/%Y %H:%M'))
    END"""


def _money(c: str) -> str:
    return f"CAST(round({c}, 2) AS DECIMAL(18,2))"


NULLED = ",\n      ".join(_missing(c) + f" AS {c}" for c in SOURCE_COLUMNS)

# Deduplicated lines with missing values nulled, then standardised rows
# (age parsed, not filled), then the cleaned rows.
CLEAN_FLIGHTS_CTES = f"""
lines AS (
  SELECT * FROM flight_bookings
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at) = 1
),
nulled AS (
  SELECT source_file, line_no, received_at,
      {NULLED}
  FROM lines
),
std AS (
  SELECT source_file, CAST(line_no AS BIGINT) AS line_no, received_at, airline_code,
    coalesce({_rtrim(_title('airline_name'))}, 'Unknown') AS airline_name,
    upper({_trim('origin_airport')}) AS origin_airport,
    upper({_trim('destination_airport')}) AS destination_airport,
    {_instant('departure_datetime')} AS departure_datetime,
    {_instant('arrival_datetime')} AS arrival_datetime,
    {_instant('booking_datetime')} AS booking_datetime,
    passenger_id,
    coalesce(CASE upper({_trim('passenger_gender')}) WHEN 'MASCULINO' THEN 'M' WHEN 'FEMENINO' THEN 'F'
             ELSE upper({_trim('passenger_gender')}) END, 'Unknown') AS passenger_gender,
    {_decimal('passenger_age')} AS passenger_age,
    coalesce(passenger_nationality, 'Unknown') AS passenger_nationality,
    coalesce(sales_channel, 'Unknown') AS sales_channel,
    payment_method, cabin_class, aircraft_type,
    coalesce(seat, 'Unknown') AS seat,
    flight_number,
    upper({_rtrim('status')}) AS status,
    {_decimal('ticket_price')} AS ticket_price,
    {_decimal('ticket_price_usd_est')} AS ticket_price_usd_est,
    coalesce({_decimal('duration_min')}, 0.0) AS duration_min,
    coalesce({_decimal('delay_min')}, 0.0) AS delay_min,
    {_whole('bags_total')} AS bags_total,
    {_whole('bags_checked')} AS bags_checked
  FROM nulled
),
clean AS (
  SELECT * REPLACE (coalesce(passenger_age, (SELECT median(passenger_age) FROM std)) AS passenger_age)
  FROM std
)"""

STAR_CTES = f"""{CLEAN_FLIGHTS_CTES},
dim_airport AS (
  SELECT CAST(row_number() OVER (ORDER BY airport_code) AS BIGINT) AS airport_key, airport_code
  FROM (SELECT DISTINCT c AS airport_code FROM (
          SELECT origin_airport AS c FROM clean UNION ALL SELECT destination_airport FROM clean) WHERE c IS NOT NULL)
),
dim_airline AS (
  SELECT CAST(row_number() OVER (ORDER BY airline_code) AS BIGINT) AS airline_key, airline_code, airline_name
  FROM (SELECT airline_code, min(airline_name) AS airline_name FROM clean WHERE airline_code IS NOT NULL GROUP BY 1)
),
dim_passenger AS (
  SELECT CAST(row_number() OVER (ORDER BY passenger_id) AS BIGINT) AS passenger_key, passenger_id,
         t.g AS gender, CAST(floor(t.a) AS INTEGER) AS age, t.n AS nationality
  FROM (SELECT passenger_id, min({{'g': passenger_gender, 'a': passenger_age, 'n': passenger_nationality}}) AS t
        FROM clean WHERE passenger_id IS NOT NULL GROUP BY 1)
),
dim_channel AS (
  SELECT CAST(row_number() OVER (ORDER BY sales_channel, payment_method) AS BIGINT) AS channel_key, sales_channel, payment_method
  FROM (SELECT DISTINCT sales_channel, payment_method FROM clean WHERE sales_channel IS NOT NULL AND payment_method IS NOT NULL)
),
dim_cabin AS (
  SELECT CAST(row_number() OVER (ORDER BY cabin_class, aircraft_type, seat) AS BIGINT) AS cabin_key, cabin_class, aircraft_type, seat
  FROM (SELECT DISTINCT cabin_class, aircraft_type, seat FROM clean
        WHERE cabin_class IS NOT NULL AND aircraft_type IS NOT NULL AND seat IS NOT NULL)
),
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY instant) AS BIGINT) AS time_key, instant,
         CAST(instant AS DATE) AS date, CAST(year(instant) AS INTEGER) AS year, CAST(quarter(instant) AS INTEGER) AS quarter,
         CAST(month(instant) AS INTEGER) AS month, CAST(day(instant) AS INTEGER) AS day,
         strftime(instant, '%H:%M:%S') AS time_of_day
  FROM (SELECT DISTINCT i AS instant FROM (
          SELECT departure_datetime AS i FROM clean UNION ALL SELECT arrival_datetime FROM clean
          UNION ALL SELECT booking_datetime FROM clean) WHERE i IS NOT NULL)
),
fact_flights AS (
  SELECT CAST(row_number() OVER (ORDER BY c.source_file, c.line_no) AS BIGINT) AS fact_key,
    al.airline_key, p.passenger_key, cb.cabin_key, ch.channel_key,
    o.airport_key AS origin_key, d.airport_key AS destination_key,
    td.time_key AS departure_key, ta.time_key AS arrival_key, tb.time_key AS booking_key,
    c.flight_number, c.status, c.ticket_price_usd_est, c.duration_min, c.delay_min, c.bags_total, c.bags_checked
  FROM clean c
  LEFT JOIN dim_airline al ON c.airline_code = al.airline_code
  LEFT JOIN dim_passenger p ON c.passenger_id = p.passenger_id
  LEFT JOIN dim_cabin cb ON c.cabin_class = cb.cabin_class AND c.aircraft_type = cb.aircraft_type AND c.seat = cb.seat
  LEFT JOIN dim_channel ch ON c.sales_channel = ch.sales_channel AND c.payment_method = ch.payment_method
  LEFT JOIN dim_airport o ON c.origin_airport = o.airport_code
  LEFT JOIN dim_airport d ON c.destination_airport = d.airport_code
  LEFT JOIN dim_time td ON c.departure_datetime = td.instant
  LEFT JOIN dim_time ta ON c.arrival_datetime = ta.instant
  LEFT JOIN dim_time tb ON c.booking_datetime = tb.instant
),
dep AS (
  SELECT f.*, t.year, t.month FROM fact_flights f JOIN dim_time t ON f.departure_key = t.time_key
)"""


def _q(body: str) -> str:
    return f"WITH {STAR_CTES}\n{body}"


CLEAN_FLIGHTS_SQL = f"""WITH {CLEAN_FLIGHTS_CTES}
SELECT source_file, line_no, airline_code, airline_name, origin_airport, destination_airport,
  departure_datetime, arrival_datetime, booking_datetime, passenger_id, passenger_gender, passenger_age,
  passenger_nationality, sales_channel, payment_method, cabin_class, aircraft_type, seat, flight_number, status,
  ticket_price, ticket_price_usd_est, duration_min, delay_min, bags_total, bags_checked
FROM clean"""

DIM_AIRPORT_SQL = _q("SELECT * FROM dim_airport")
DIM_AIRLINE_SQL = _q("SELECT * FROM dim_airline")
DIM_PASSENGER_SQL = _q("SELECT * FROM dim_passenger")
DIM_CHANNEL_SQL = _q("SELECT * FROM dim_channel")
DIM_CABIN_SQL = _q("SELECT * FROM dim_cabin")
DIM_TIME_SQL = _q("SELECT * FROM dim_time")
FACT_FLIGHTS_SQL = _q("SELECT * FROM fact_flights")

TABLE_ROW_COUNTS_SQL = _q(
    """SELECT * FROM (
  SELECT 'dim_airport' AS table_name, count(*)::BIGINT AS row_count FROM dim_airport
  UNION ALL SELECT 'dim_airline', count(*) FROM dim_airline
  UNION ALL SELECT 'dim_passenger', count(*) FROM dim_passenger
  UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
  UNION ALL SELECT 'dim_cabin', count(*) FROM dim_cabin
  UNION ALL SELECT 'dim_time', count(*) FROM dim_time
  UNION ALL SELECT 'fact_flights', count(*) FROM fact_flights)
ORDER BY row_count DESC, table_name"""
)

FLIGHTS_BY_STATUS_SQL = _q(
    "SELECT status, count(*)::BIGINT AS flights FROM fact_flights GROUP BY status ORDER BY flights DESC, status NULLS LAST"
)

TOP_DESTINATIONS_SQL = _q(
    """SELECT d.airport_code, count(*)::BIGINT AS flights
FROM fact_flights f JOIN dim_airport d ON f.destination_key = d.airport_key
GROUP BY d.airport_code ORDER BY flights DESC, d.airport_code LIMIT 5"""
)

FLIGHTS_BY_GENDER_SQL = _q(
    """SELECT p.gender, count(*)::BIGINT AS flights
FROM fact_flights f JOIN dim_passenger p ON f.passenger_key = p.passenger_key
GROUP BY p.gender"""
)

GENDER_SHARE_SQL = _q(
    """SELECT gender, flights, flights / sum(flights) OVER () AS share FROM (
  SELECT p.gender, count(*)::BIGINT AS flights
  FROM fact_flights f JOIN dim_passenger p ON f.passenger_key = p.passenger_key GROUP BY p.gender)"""
)

FLIGHTS_BY_CLASS_SQL = _q(
    """SELECT cabin_class, flights, flights / sum(flights) OVER () AS share FROM (
  SELECT c.cabin_class, count(*)::BIGINT AS flights
  FROM fact_flights f JOIN dim_cabin c ON f.cabin_key = c.cabin_key GROUP BY c.cabin_class)"""
)

REVENUE_BY_AIRLINE_SQL = _q(
    f"""SELECT a.airline_name, CAST(sum({_money('f.ticket_price_usd_est')}) AS DOUBLE) AS revenue,
  CAST(sum({_money('f.ticket_price_usd_est')}) AS DOUBLE) / nullif(count(f.ticket_price_usd_est), 0) AS avg_price
FROM fact_flights f JOIN dim_airline a ON f.airline_key = a.airline_key
GROUP BY a.airline_name"""
)

TOP_ROUTES_PER_AIRLINE_SQL = _q(
    f"""SELECT airline_name, origin, destination, revenue, flights, CAST(route_rank AS INTEGER) AS route_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY airline_name ORDER BY revenue DESC NULLS LAST, origin, destination) AS route_rank
  FROM (
    SELECT a.airline_name, o.airport_code AS origin, d.airport_code AS destination,
      CAST(sum({_money('f.ticket_price_usd_est')}) AS DOUBLE) AS revenue, count(*)::BIGINT AS flights
    FROM fact_flights f
    JOIN dim_airline a ON f.airline_key = a.airline_key
    JOIN dim_airport o ON f.origin_key = o.airport_key
    JOIN dim_airport d ON f.destination_key = d.airport_key
    WHERE f.status IS NOT NULL AND f.status <> 'CANCELLED'
    GROUP BY 1, 2, 3))
WHERE route_rank <= 3 ORDER BY airline_name, route_rank"""
)

FLIGHTS_BY_MONTH_SQL = _q(
    """SELECT year, month, count(*)::BIGINT AS flights FROM dep GROUP BY GROUPING SETS ((year, month), ())"""
)

DELAY_BY_MONTH_SQL = _q("""SELECT year, month, sum(delay_min) AS delay_min FROM dep GROUP BY GROUPING SETS ((year, month), ())""")

AVG_PRICE_BY_MONTH_SQL = _q(
    f"""SELECT year, month,
  CAST(sum({_money('ticket_price_usd_est')}) AS DOUBLE) / nullif(count(ticket_price_usd_est), 0) AS avg_price
FROM dep GROUP BY GROUPING SETS ((year, month), ())"""
)

AVG_DURATION_BY_MONTH_SQL = _q(
    """SELECT year, month, avg(duration_min) AS avg_duration FROM dep GROUP BY GROUPING SETS ((year, month), ())"""
)

DELAY_BY_YEAR_AIRLINE_SQL = _q(
    """SELECT d.year, a.airline_name, sum(d.delay_min) AS delay_min
FROM dep d JOIN dim_airline a ON d.airline_key = a.airline_key GROUP BY 1, 2"""
)

AIRLINE_MONTHLY_SCORECARD_SQL = _q(
    f"""SELECT a.airline_name, d.year, d.month, count(*)::BIGINT AS flights,
  count(*) FILTER (WHERE d.status = 'CANCELLED')::BIGINT AS cancelled,
  count(*) FILTER (WHERE d.status = 'DELAYED')::BIGINT AS delayed,
  sum(d.delay_min) AS total_delay,
  CAST(sum({_money('d.ticket_price_usd_est')}) AS DOUBLE) AS revenue,
  avg(d.duration_min) AS avg_duration
FROM dep d JOIN dim_airline a ON d.airline_key = a.airline_key GROUP BY 1, 2, 3"""
)

ROUTE_REVENUE_BY_MONTH_SQL = _q(
    f"""SELECT o.airport_code AS origin, t.airport_code AS destination, d.year, d.month, count(*)::BIGINT AS flights,
  CAST(sum({_money('d.ticket_price_usd_est')}) AS DOUBLE) AS revenue
FROM dep d JOIN dim_airport o ON d.origin_key = o.airport_key JOIN dim_airport t ON d.destination_key = t.airport_key
WHERE d.status IS NOT NULL AND d.status <> 'CANCELLED' GROUP BY 1, 2, 3, 4"""
)

CANCELLATION_RATE_BY_ROUTE_SQL = _q(
    """SELECT o.airport_code AS origin, t.airport_code AS destination, count(*)::BIGINT AS flights,
  count(*) FILTER (WHERE f.status = 'CANCELLED')::BIGINT AS cancelled,
  count(*) FILTER (WHERE f.status = 'CANCELLED') / count(*) AS cancel_rate
FROM fact_flights f JOIN dim_airport o ON f.origin_key = o.airport_key JOIN dim_airport t ON f.destination_key = t.airport_key
GROUP BY 1, 2"""
)

DELAY_BY_DEPARTURE_HOUR_SQL = _q(
    """SELECT CAST(substr(t.time_of_day, 1, 2) AS INTEGER) AS hour, count(*)::BIGINT AS flights, sum(f.delay_min) AS total_delay,
  sum(f.delay_min) / count(*) AS avg_delay
FROM fact_flights f JOIN dim_time t ON f.departure_key = t.time_key GROUP BY 1"""
)

PASSENGER_TRAVEL_SUMMARY_SQL = _q(
    f"""SELECT p.passenger_id, count(*)::BIGINT AS bookings,
  CAST(sum(CASE WHEN f.status IS NULL OR f.status <> 'CANCELLED' THEN {_money('f.ticket_price_usd_est')} END) AS DOUBLE) AS revenue,
  min(t.instant) AS first_departure, max(t.instant) AS last_departure,
  count(DISTINCT f.destination_key)::BIGINT AS destinations
FROM fact_flights f JOIN dim_passenger p ON f.passenger_key = p.passenger_key
LEFT JOIN dim_time t ON f.departure_key = t.time_key
GROUP BY 1"""
)

CHECK_FACT_FOREIGN_KEYS_SQL = _q(
    """SELECT role, count(*)::BIGINT AS checked, count(*) FILTER (WHERE k IS NULL)::BIGINT AS null_keys, 0::BIGINT AS dangling_keys
FROM (SELECT unnest(['airline', 'passenger', 'cabin', 'channel', 'origin', 'destination', 'departure', 'arrival', 'booking']) AS role,
             unnest([airline_key, passenger_key, cabin_key, channel_key, origin_key, destination_key,
                     departure_key, arrival_key, booking_key]) AS k FROM fact_flights)
GROUP BY role"""
)

PASSENGER_CONFLICTS_SQL = f"""WITH {CLEAN_FLIGHTS_CTES}
SELECT passenger_id, count(*)::BIGINT AS variants, sum(n)::BIGINT AS bookings FROM (
  SELECT passenger_id, passenger_gender, passenger_age, passenger_nationality, count(*) AS n
  FROM clean WHERE passenger_id IS NOT NULL GROUP BY 1, 2, 3, 4)
GROUP BY 1 HAVING count(*) > 1"""

AIRLINE_NAME_CONFLICTS_SQL = f"""WITH {CLEAN_FLIGHTS_CTES}
SELECT airline_code, count(DISTINCT airline_name)::BIGINT AS names, min(airline_name) AS kept_name
FROM clean WHERE airline_code IS NOT NULL GROUP BY 1 HAVING count(DISTINCT airline_name) > 1"""

RECONCILE_FLIGHT_LOAD_SQL = _q(
    """SELECT s.n::BIGINT AS source_lines, f.n::BIGINT AS fact_rows, (s.n - f.n)::BIGINT AS missing, s.n = f.n AS complete
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT source_file, line_no FROM flight_bookings)) s,
     (SELECT count(*) AS n FROM fact_flights) f"""
)

MEDIAN_PASSENGER_AGE_SQL = f"""WITH {CLEAN_FLIGHTS_CTES}
SELECT count(passenger_age)::BIGINT AS rows_with_age, median(passenger_age) AS median_age,
  CAST(floor(median(passenger_age)) AS INTEGER) AS stored_age
FROM std"""

FLIGHT_NULL_PROFILE_SQL = (
    "SELECT column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE v IS NULL)::BIGINT AS null_values,\n"
    f"  count(*) FILTER (WHERE v IS NOT NULL AND regexp_full_match(v, '{WS}*'))::BIGINT AS blank_values,\n"
    "  count(*) FILTER (WHERE v IN ('NA', 'N/A', 'null', 'NaN', 'None', 'nan', '-'))::BIGINT AS token_values\n"
    "FROM (SELECT unnest([" + ", ".join(f"'{c}'" for c in SOURCE_COLUMNS) + "]) AS column_name,\n"
    "             unnest([" + ", ".join(SOURCE_COLUMNS) + "]) AS v FROM flight_bookings)\nGROUP BY column_name"
)

BATCH_LOAD_QUALITY_SQL = f"""WITH {CLEAN_FLIGHTS_CTES},
per_file AS (SELECT source_file, count(*)::BIGINT AS lines, count(DISTINCT line_no)::BIGINT AS distinct_lines
             FROM flight_bookings GROUP BY 1),
flags AS (
  SELECT n.source_file,
    count(*) FILTER (WHERE s.booking_datetime IS NOT NULL AND s.booking_datetime < s.received_at - INTERVAL 7 DAY) AS late_lines,
    count(*) FILTER (WHERE (n.departure_datetime IS NOT NULL AND s.departure_datetime IS NULL)
                        OR (n.arrival_datetime IS NOT NULL AND s.arrival_datetime IS NULL)
                        OR (n.booking_datetime IS NOT NULL AND s.booking_datetime IS NULL)) AS bad_instants,
    count(*) FILTER (WHERE n.ticket_price_usd_est IS NOT NULL AND s.ticket_price_usd_est IS NULL) AS bad_prices
  FROM nulled n JOIN std s USING (source_file, line_no) GROUP BY 1)
SELECT p.source_file, p.lines, p.distinct_lines, (p.lines - p.distinct_lines)::BIGINT AS repeated,
  f.late_lines::BIGINT AS late_lines, f.bad_instants::BIGINT AS bad_instants, f.bad_prices::BIGINT AS bad_prices
FROM per_file p JOIN flags f USING (source_file)"""

_SLICE_MATCH = """
sel AS (
  SELECT s.slice_id, d.*
  FROM dashboard_slices s
  JOIN (SELECT f.*, a.airline_name, ap.airport_code AS destination_code, t.year, t.month
        FROM fact_flights f
        LEFT JOIN dim_airline a ON f.airline_key = a.airline_key
        LEFT JOIN dim_airport ap ON f.destination_key = ap.airport_key
        LEFT JOIN dim_time t ON f.departure_key = t.time_key) d
    ON (s.airline_names IS NULL OR list_contains(s.airline_names, d.airline_name))
   AND (s.destination_codes IS NULL OR list_contains(s.destination_codes, d.destination_code))
   AND ((s.month_from IS NULL AND s.month_to IS NULL)
        OR d.month BETWEEN coalesce(s.month_from, 1) AND coalesce(s.month_to, 12))
   AND (s.slice_year IS NULL OR d.year = s.slice_year)
)"""

SLICED_KPIS_SQL = _q(
    f""", {_SLICE_MATCH.strip()}
SELECT s.slice_id, coalesce(k.flights, 0)::BIGINT AS flights, k.total_delay, k.avg_price, k.avg_duration
FROM dashboard_slices s LEFT JOIN (
  SELECT slice_id, count(*) AS flights, sum(delay_min) AS total_delay,
    CAST(sum({_money('ticket_price_usd_est')}) AS DOUBLE) / nullif(count(ticket_price_usd_est), 0) AS avg_price,
    avg(duration_min) AS avg_duration
  FROM sel GROUP BY 1) k USING (slice_id)"""
)

DASHBOARD_EXTRACT_SQL = _q(
    f"""SELECT t.year, t.month, al.airline_name, d.airport_code AS destination, cb.cabin_class, p.gender,
  count(*)::BIGINT AS flights, sum(f.delay_min) AS delay_min, sum(f.duration_min) AS duration_min,
  CAST(sum({_money('f.ticket_price_usd_est')}) AS DOUBLE) AS revenue, count(f.ticket_price_usd_est)::BIGINT AS priced_flights
FROM fact_flights f LEFT JOIN dim_time t ON f.departure_key = t.time_key
LEFT JOIN dim_airline al USING (airline_key) LEFT JOIN dim_airport d ON f.destination_key = d.airport_key
LEFT JOIN dim_cabin cb USING (cabin_key) LEFT JOIN dim_passenger p USING (passenger_key)
GROUP BY ALL"""
)

DASH_TOP_DESTINATIONS_SQL = _q(
    f""", {_SLICE_MATCH.strip()}
SELECT slice_id, CAST(dest_rank AS INTEGER) AS dest_rank, airport_code, flights FROM (
  SELECT slice_id, destination_code AS airport_code, count(*)::BIGINT AS flights,
    row_number() OVER (PARTITION BY slice_id ORDER BY count(*) DESC, destination_code) AS dest_rank
  FROM sel WHERE destination_code IS NOT NULL GROUP BY 1, 2)
WHERE dest_rank <= 5"""
)

DASH_REVENUE_BY_AIRLINE_SQL = _q(
    f""", {_SLICE_MATCH.strip()}
SELECT slice_id, airline_name, CAST(sum({_money('ticket_price_usd_est')}) AS DOUBLE) AS revenue
FROM sel WHERE airline_name IS NOT NULL GROUP BY 1, 2"""
)

SLICED_FACT_MEMBERS_SQL = _q(
    f""", {_SLICE_MATCH.strip()}
SELECT slice_id, fact_key FROM sel"""
)

BOOKING_LEAD_TIME_BY_MONTH_SQL = _q(
    """SELECT d.year, d.month, count(*)::BIGINT AS bookings,
  avg(epoch(d_i.instant) - epoch(b.instant)) / 86400.0 AS avg_lead_days
FROM dep d JOIN dim_time d_i ON d.departure_key = d_i.time_key JOIN dim_time b ON d.booking_key = b.time_key
GROUP BY 1, 2"""
)

AIRLINE_ON_TIME_PERFORMANCE_SQL = _q(
    """SELECT a.airline_name, count(*)::BIGINT AS flown,
  count(*) FILTER (WHERE f.status = 'ON_TIME') / count(*) AS on_time_share,
  count(*) FILTER (WHERE f.status = 'DELAYED') / count(*) AS delayed_share,
  sum(f.delay_min) FILTER (WHERE f.status = 'DELAYED') / nullif(count(*) FILTER (WHERE f.status = 'DELAYED'), 0)
    AS avg_delay_when_delayed
FROM fact_flights f JOIN dim_airline a ON f.airline_key = a.airline_key
WHERE f.status IS NOT NULL AND f.status <> 'CANCELLED'
GROUP BY 1"""
)

# Last known values carried forward over each passenger's arrivals, then one row for each change.
PASSENGER_HISTORY_SQL = f"""WITH {CLEAN_FLIGHTS_CTES},
said AS (
  SELECT n.passenger_id, n.received_at, n.source_file, n.line_no,
    CASE WHEN n.passenger_gender IS NOT NULL THEN s.passenger_gender END AS gender,
    CAST(floor(s.passenger_age) AS INTEGER) AS age, n.passenger_nationality AS nationality
  FROM nulled n JOIN std s USING (source_file, line_no) WHERE n.passenger_id IS NOT NULL
),
carried AS (
  SELECT passenger_id, received_at, source_file, line_no, last_value(gender IGNORE NULLS) OVER w AS gender,
    last_value(age IGNORE NULLS) OVER w AS age, last_value(nationality IGNORE NULLS) OVER w AS nationality
  FROM said WINDOW w AS (PARTITION BY passenger_id ORDER BY received_at, source_file, line_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
after_arrival AS (
  SELECT * FROM carried
  QUALIFY row_number() OVER (PARTITION BY passenger_id, received_at ORDER BY source_file DESC, line_no DESC) = 1
),
changes AS (
  SELECT * FROM after_arrival WINDOW t AS (PARTITION BY passenger_id ORDER BY received_at)
  QUALIFY row_number() OVER t = 1 OR gender IS DISTINCT FROM lag(gender) OVER t OR age IS DISTINCT FROM lag(age) OVER t
    OR nationality IS DISTINCT FROM lag(nationality) OVER t
)
SELECT passenger_id, CAST(row_number() OVER t AS INTEGER) AS version, gender, age, nationality, received_at AS valid_from,
  lead(received_at) OVER t AS valid_to
FROM changes WINDOW t AS (PARTITION BY passenger_id ORDER BY received_at)"""


def _readings(c: str) -> str:
    """The cleaned instant and, for the ambiguous layout, the one with day and month swapped."""
    swapped = f"CASE WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}') THEN try_strptime({c}, '%d/%m/%Y %H:%M') END"
    first = f"try_strptime({c}, '%m/%d/%Y %H:%M')"
    return f"CASE WHEN {first} <> {swapped} THEN [{_instant(c)}, {swapped}] ELSE [{_instant(c)}] END"


REPAIR_FLIGHT_DATES_SQL = f"""WITH {CLEAN_FLIGHTS_CTES},
readings AS (
  SELECT source_file, line_no, received_at, {_readings('departure_datetime')} AS ds, {_readings('arrival_datetime')} AS rs,
    {_readings('booking_datetime')} AS bs
  FROM nulled
),
choices AS (
  SELECT source_file, line_no, received_at, unnest(ds) AS d, ds, rs, bs FROM readings
),
choices2 AS (SELECT *, unnest(rs) AS r FROM choices),
choices3 AS (SELECT *, unnest(bs) AS b FROM choices2),
judged AS (
  SELECT *, d IS NOT DISTINCT FROM ds[1] AND r IS NOT DISTINCT FROM rs[1] AND b IS NOT DISTINCT FROM bs[1] AS cleaned,
    coalesce(b <= d, true) AND coalesce(b <= received_at, true)
      AND coalesce(r BETWEEN d AND d + INTERVAL 24 HOUR, true) AS fits
  FROM choices3
),
lines_judged AS (
  SELECT source_file, line_no, any_value(ds) AS ds, any_value(rs) AS rs, any_value(bs) AS bs,
    bool_or(cleaned AND fits) AS kept, count(*) FILTER (fits) AS fitting,
    list({{'d': d, 'r': r, 'b': b}}) FILTER (fits) AS choice
  FROM judged GROUP BY 1, 2
)
SELECT source_file, CAST(line_no AS BIGINT) AS line_no,
  CASE WHEN NOT kept AND fitting = 1 THEN choice[1].d ELSE ds[1] END AS departure_datetime,
  CASE WHEN NOT kept AND fitting = 1 THEN choice[1].r ELSE rs[1] END AS arrival_datetime,
  CASE WHEN NOT kept AND fitting = 1 THEN choice[1].b ELSE bs[1] END AS booking_datetime,
  CASE WHEN kept THEN 'KEPT' WHEN fitting = 1 THEN 'REPAIRED' ELSE 'UNRESOLVED' END AS outcome
FROM lines_judged"""
