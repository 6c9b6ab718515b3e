"""Ingestion of landed flight-status feed responses.

A response row holds the request (hub, day, direction and cargo flag), the
HTTP status and the parsed body: an array of day blocks, each with a list of
flight records. Ingestion keeps the newest good response per request,
explodes its records, parses times from the status text, picks the
operating leg and writes a flights table partitioned by day, direction and
cargo flag. All of it is row-local (generators and projections) except the
small per-request choice of the winning response.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.legs import leg_destination, leg_origin, operating_leg
from tarmac.functions.status import actual_time, clean_status
from tarmac.functions.timecols import clock_time_on, iso_day, minutes_between
from tarmac.sources.schemas import FEED_PAGES, FLIGHT_COLUMNS
from tarmac.sources.sinks import write_partitions

REQUEST_KEY = ["hub", "request_date", "arrival_param", "cargo_param"]
RECORD_FIELDS = ["time", "status", "flight", "origin", "destination"]
LATE_MINUTES = 15


def read_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Scan landed responses stored as JSON lines in the ``feed_pages`` layout."""
    return spark.read.schema(FEED_PAGES).option("mode", "FAILFAST").json(path)


def flatten_feed_records(pages: DataFrame) -> DataFrame:
    """One raw row per listed movement of every good (HTTP 200) response.

    Repeated fetches of one request all count here; a null or empty body or
    list gives no rows. The day, direction and cargo flag come from the body
    block the record sits in.
    """
    return (pages
            .where(F.col("http_status") == 200)
            .select("fetch_id", "hub", F.inline("body"))
            .select("fetch_id", "hub", "date", "arrival", "cargo", F.inline("list")))


def parse_record_times(records: DataFrame) -> DataFrame:
    """Scheduled and actual timestamps of flattened records, with the cleaned status."""
    return records.select(
        "fetch_id", "date", "time", "status",
        clean_status("status").alias("cleaned"),
        clock_time_on(iso_day("date"), F.col("time")).alias("scheduled"),
        actual_time("status", "date").alias("actual"),
    )


def pick_operating_leg(records: DataFrame) -> DataFrame:
    """Operating flight number, carrier and remote airport of flattened records."""
    leg = operating_leg("arrival", "flight")
    return records.select(
        "fetch_id", "hub", "arrival", "time",
        leg["no"].alias("flight_num"),
        leg["airline"].alias("airline"),
        leg_origin("arrival", "origin", "hub").alias("origin"),
        leg_destination("arrival", "destination", "hub").alias("destination"),
    )


def latest_good_responses(pages: DataFrame) -> DataFrame:
    """The winning fetch of every request: the latest good response, then the larger fetch id.

    The choice is made on the small request columns only; the bodies are
    then picked with a semi join on ``fetch_id``, so the large nested column
    is never shuffled by the ranking.
    """
    good = pages.where(F.col("http_status") == 200)
    winners = (good.groupBy(*REQUEST_KEY)
                   .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("w"))
                   .select(F.col("w.fetch_id").alias("fetch_id")))
    return good.join(winners, "fetch_id", "left_semi")


def hash_sorted(arr: F.Column) -> F.Column:
    """The array's elements as ``{h, e}`` structs sorted by a 64-bit hash of each element."""
    return F.array_sort(F.transform(arr, lambda e: F.struct(F.xxhash64(e).alias("h"), e.alias("e"))))


def drop_adjacent_repeats(sorted_col: str) -> F.Column:
    """Elements of a ``hash_sorted`` array column that differ from their predecessor (nulls equal).

    Equal elements have equal hashes and so sit next to each other; most
    comparisons are settled by the hash alone. The sorted array must be a
    column of an earlier projection so that it is computed once per row.
    """
    arr = F.col(sorted_col)
    kept = F.filter(arr, lambda x, i: (i == 0) | ~x.eqNullSafe(F.element_at(arr, i)))
    return F.transform(kept, lambda x: x["e"])


def typed_flights(responses: DataFrame, carry: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed flights of the given responses, identical records of one response once.

    Records of a response are flattened together with their block's day and
    flags, de-duplicated inside the row (sorted, adjacent repeats dropped)
    and only then exploded, so removing repeats needs no shuffle. ``carry`` names response
    columns (such as ``fetched_at``) to keep on every record, ``keep`` fields of
    the record itself (such as ``flight``, its list of codeshares).
    """
    items = F.flatten(F.transform(
        F.filter("body", lambda b: b["list"].isNotNull()),
        lambda b: F.transform(b["list"], lambda e: F.struct(
            b["date"].alias("date"), b["arrival"].alias("arrival"), b["cargo"].alias("cargo"),
            *[e[c].alias(c) for c in RECORD_FIELDS]))))
    rec = (responses.select("hub", *carry, hash_sorted(items).alias("_sorted"))
                    .select("hub", *carry, F.inline(drop_adjacent_repeats("_sorted"))))
    day = iso_day("date")
    leg = operating_leg("arrival", "flight")
    return rec.select(
        "hub",
        day.alias("flight_date"),
        clock_time_on(day, F.col("time")).alias("scheduled"),
        actual_time("status", "date").alias("actual"),
        "status",
        leg["no"].alias("flight_num"),
        leg["airline"].alias("airline"),
        leg_origin("arrival", "origin", "hub").alias("origin"),
        leg_destination("arrival", "destination", "hub").alias("destination"),
        "arrival", "cargo",
        *carry, *keep,
    )


def ingest_feed_responses(pages: DataFrame) -> DataFrame:
    """The flights table: newest good response per request, one row per distinct record."""
    return typed_flights(latest_good_responses(pages)).select(*FLIGHT_COLUMNS)


def ingest_with_load_time(pages: DataFrame) -> DataFrame:
    """Ingested flights plus ``loaded_at``, the fetch time of the winning response."""
    flights = typed_flights(latest_good_responses(pages), carry=("fetched_at",))
    return flights.withColumnRenamed("fetched_at", "loaded_at")


def write_flights(flights: DataFrame, path: str) -> None:
    """Store flights partitioned by day, direction and cargo flag.

    Only the partitions present in ``flights`` are replaced, so re-ingesting
    a run's requests changes nothing else and a rerun changes nothing.
    """
    write_partitions(flights, path, ["flight_date", "arrival", "cargo"])


def request_manifest(pages: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every request a run needs (hub, day, direction, cargo flag) with its fetch history.

    The grid is generated per hub with ``explode`` (no join); fetch counts
    are aggregated once and attached with one equi-join.
    """
    hubs = pages.select("hub").distinct()
    grid = hubs.select(
        "hub",
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("request_date"),
    ).select("hub", "request_date",
             F.explode(F.array(F.lit(True), F.lit(False))).alias("arrival")
    ).select("hub", "request_date", "arrival",
             F.explode(F.array(F.lit(True), F.lit(False))).alias("cargo"))
    flags = ["true", "false"]
    fetched = (pages
               .where(F.col("arrival_param").isin(flags) & F.col("cargo_param").isin(flags))
               .groupBy("hub", "request_date", "arrival_param", "cargo_param")
               .agg(F.count(F.lit(1)).alias("fetches"),
                    F.count_if(F.col("http_status") == 200).alias("good"),
                    F.max(F.when(F.col("http_status") == 200, F.col("fetched_at"))).alias("latest_good"))
               .select(F.col("hub"), F.col("request_date").alias("request_text"),
                       (F.col("arrival_param") == "true").alias("arrival"),
                       (F.col("cargo_param") == "true").alias("cargo"),
                       "fetches", "good", "latest_good"))
    keyed = grid.withColumn("request_text", F.date_format("request_date", "yyyy-MM-dd"))
    out = keyed.join(fetched, ["hub", "request_text", "arrival", "cargo"], "left")
    return out.select(
        "hub", "request_date", "arrival", "cargo",
        F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"),
        F.coalesce("good", F.lit(0)).cast("long").alias("good"),
        "latest_good",
        (F.coalesce("good", F.lit(0)) == 0).alias("missing"),
    )


def feed_freshness(pages: DataFrame) -> DataFrame:
    """Per hub and request day: requests with a good response, good fetches, responses replaced
    by later ones, and the mean and largest hours from the start of the requested day to the
    winning fetch (negative when fetched ahead of the day)."""
    good = pages.where(F.col("http_status") == 200)
    per_request = (good.groupBy(*REQUEST_KEY)
                       .agg(F.count(F.lit(1)).alias("good"), F.max("fetched_at").alias("winner_at")))
    day_start = F.try_to_timestamp(F.col("request_date"), F.lit("yyyy-MM-dd")).cast("timestamp_ntz")
    hours = F.timestamp_diff("SECOND", day_start, F.col("winner_at")) / F.lit(3600.0)
    return (per_request.groupBy("hub", "request_date")
                       .agg(F.count(F.lit(1)).alias("requests"),
                            F.sum("good").cast("long").alias("good_fetches"),
                            F.sum(F.col("good") - 1).cast("long").alias("replaced_responses"),
                            F.avg(hours).alias("mean_hours_to_winner"),
                            F.max(hours).alias("max_hours_to_winner")))


def codeshare_partners(pages: DataFrame) -> DataFrame:
    """Which carriers sell seats on whose flights at each hub, and how often those run late.

    Every flight entry of a record but the operating leg is a codeshare. A
    movement counts once for each carrier that sells it; entries without a
    carrier, and those of the operating carrier itself, don't count. Movements
    are summed per remote airport before the routes are counted.
    """
    flights = typed_flights(latest_good_responses(pages), keep=("flight",)).where(F.col("arrival").isNotNull())
    sellers = F.array_distinct(F.transform("flight", lambda leg: leg["airline"]))
    delay = minutes_between("actual", "scheduled")
    sold = flights.select(
        "hub", F.col("airline").alias("operating"), F.explode(sellers).alias("selling"),
        F.when(F.col("arrival"), F.col("origin")).otherwise(F.col("destination")).alias("remote"), delay.alias("delay"),
    ).where(F.col("selling") != F.col("operating"))
    pair = ["hub", "operating", "selling"]
    by_route = sold.groupBy(*pair, "remote").agg(
        F.count(F.lit(1)).alias("flights"), F.count("delay").alias("known"), F.count_if(F.col("delay") >= LATE_MINUTES).alias("late"))
    return (by_route.groupBy(*pair)
                    .agg(F.sum("flights").alias("flights"), F.count("remote").alias("routes"),
                         F.sum("known").alias("known"), F.sum("late").alias("late"))
                    .select(*pair, "flights", "routes", "known",
                            F.when(F.col("known") > 0, F.col("late") / F.col("known")).alias("late_share")))


def batch_coverage(flights: DataFrame) -> DataFrame:
    """Rows, earliest actual time and latest scheduled time per hub and direction."""
    return (flights.groupBy("hub", "arrival")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.min("actual").alias("earliest_actual"),
                        F.max("scheduled").alias("latest_scheduled")))


# Reference SQL (DuckDB) over tables registered under their own names.
# Shared expression text for the status grammar.
_CLOCK = r"'^([01]?[0-9]|2[0-3]):([0-5][0-9])$'"


def _clock_on_sql(day: str, token: str) -> str:
    return (f"CASE WHEN regexp_matches({token}, {_CLOCK}) AND {day} IS NOT NULL THEN "
            f"make_timestamp(year({day}), month({day}), day({day}), "
            f"CAST(regexp_extract({token}, {_CLOCK}, 1) AS INT), "
            f"CAST(regexp_extract({token}, {_CLOCK}, 2) AS INT), 0) END")


def _cleaned_sql(status: str) -> str:
    return (f"regexp_replace(regexp_replace({status}, '[a-zA-Z]', '', 'g'), "
            r"'^\s+|\s+$', '', 'g')")


def _actual_sql(status: str, date: str) -> str:
    cleaned = _cleaned_sql(status)
    toks = f"string_split_regex({cleaned}, '\\s+')"
    last = f"({toks})[-1]"
    named = f"CAST(try_strptime(substring({last}, 2, length({last}) - 2), '%d/%m/%Y') AS DATE)"
    day = (f"(CASE WHEN len({toks}) = 1 THEN CAST(try_strptime({date}, '%Y-%m-%d') AS DATE) "
           f"ELSE {named} END)")
    return (f"(CASE WHEN {cleaned} IS NULL OR {cleaned} = '' THEN NULL ELSE "
            f"{_clock_on_sql(day, f'({toks})[1]')} END)")


def _scheduled_sql(date: str, time: str) -> str:
    return _clock_on_sql(f"CAST(try_strptime({date}, '%Y-%m-%d') AS DATE)", time)


FLATTEN_FEED_RECORDS_SQL = """
SELECT p.fetch_id, p.hub, b.b.date AS date, b.b.arrival AS arrival, b.b.cargo AS cargo,
       e.e.time AS time, e.e.status AS status, e.e.flight AS flight,
       e.e.origin AS origin, e.e.destination AS destination
FROM feed_pages p, LATERAL (SELECT unnest(p.body) AS b) b, LATERAL (SELECT unnest(b.b.list) AS e) e
WHERE p.http_status = 200
"""

PARSE_ACTUAL_TIME_SQL = f"""
SELECT fetch_id, date, time, status, {_cleaned_sql('status')} AS cleaned,
       {_scheduled_sql('date', 'time')} AS scheduled,
       {_actual_sql('status', 'date')} AS actual
FROM ({FLATTEN_FEED_RECORDS_SQL}) r
"""

PICK_OPERATING_LEG_SQL = f"""
SELECT fetch_id, hub, arrival, time,
       CASE WHEN arrival THEN flight[-1].no WHEN NOT arrival THEN flight[1].no END AS flight_num,
       CASE WHEN arrival THEN flight[-1].airline WHEN NOT arrival THEN flight[1].airline END AS airline,
       CASE WHEN arrival THEN origin[-1] WHEN NOT arrival THEN hub END AS origin,
       CASE WHEN arrival THEN hub WHEN NOT arrival THEN destination[1] END AS destination
FROM ({FLATTEN_FEED_RECORDS_SQL}) r
"""

INGEST_FEED_RESPONSES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hub, request_date, arrival_param, cargo_param
                               ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM feed_pages WHERE http_status = 200
), winners AS (SELECT * FROM ranked WHERE rn = 1),
rec AS (
  SELECT DISTINCT p.fetch_id, p.hub, p.fetched_at, b.b.date AS date, b.b.arrival AS arrival,
         b.b.cargo AS cargo, e.e.time AS time, e.e.status AS status, e.e.flight AS flight,
         e.e.origin AS origin, e.e.destination AS destination
  FROM winners p, LATERAL (SELECT unnest(p.body) AS b) b, LATERAL (SELECT unnest(b.b.list) AS e) e
)
SELECT hub, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS flight_date,
       {_scheduled_sql('date', 'time')} AS scheduled,
       {_actual_sql('status', 'date')} AS actual,
       status,
       CASE WHEN arrival THEN flight[-1].no WHEN NOT arrival THEN flight[1].no END AS flight_num,
       CASE WHEN arrival THEN flight[-1].airline WHEN NOT arrival THEN flight[1].airline END AS airline,
       CASE WHEN arrival THEN origin[-1] WHEN NOT arrival THEN hub END AS origin,
       CASE WHEN arrival THEN hub WHEN NOT arrival THEN destination[1] END AS destination,
       arrival, cargo, fetched_at AS loaded_at
FROM rec
"""

CODESHARE_PARTNERS_SQL = f"""
WITH f AS (
  SELECT row_number() OVER () AS id, *, (epoch_us(actual) - epoch_us(scheduled)) / 60000000.0 AS delay
  FROM ({INGEST_FEED_RESPONSES_SQL.replace("fetched_at AS loaded_at", "flight")}) r WHERE arrival IS NOT NULL
),
sold AS (
  SELECT DISTINCT id, hub, airline AS operating, leg.leg.airline AS selling,
         CASE WHEN arrival THEN origin ELSE destination END AS remote, delay
  FROM f, LATERAL (SELECT unnest(f.flight) AS leg) leg WHERE leg.leg.airline <> f.airline
)
SELECT hub, operating, selling, count(*) AS flights, count(DISTINCT remote) AS routes, count(delay) AS known,
       count(*) FILTER (WHERE delay >= {LATE_MINUTES}) / nullif(count(delay), 0) AS late_share
FROM sold GROUP BY ALL
"""

INGESTED_FLIGHTS_SQL = f"""
SELECT hub, flight_date, scheduled, actual, status, flight_num, airline, origin, destination,
       arrival, cargo
FROM ({INGEST_FEED_RESPONSES_SQL}) f
"""

FEED_FRESHNESS_SQL = """
WITH r AS (
  SELECT hub, request_date, arrival_param, cargo_param, count(*) AS good, max(fetched_at) AS winner_at
  FROM feed_pages WHERE http_status = 200 GROUP BY ALL
)
SELECT hub, request_date, count(*) AS requests, sum(good) AS good_fetches, sum(good - 1) AS replaced_responses,
       avg((epoch_us(winner_at) - epoch_us(CAST(try_strptime(request_date, '%Y-%m-%d') AS TIMESTAMP)))
           / 3600000000.0) AS mean_hours_to_winner,
       max((epoch_us(winner_at) - epoch_us(CAST(try_strptime(request_date, '%Y-%m-%d') AS TIMESTAMP)))
           / 3600000000.0) AS max_hours_to_winner
FROM r GROUP BY ALL
"""

BATCH_COVERAGE_SQL = f"""
SELECT hub, arrival, count(*) AS rows, min(actual) AS earliest_actual,
       max(scheduled) AS latest_scheduled
FROM ({INGESTED_FLIGHTS_SQL}) f
GROUP BY hub, arrival
"""

DISTINCT_STATUSES_SQL = f"""
SELECT regexp_replace(regexp_replace(regexp_replace(status, '[0-9]', '9', 'g'), '\\s+', ' ', 'g'),
                      '^ | $', '', 'g') AS shape,
       count(*) AS n, min(status) AS example
FROM ({FLATTEN_FEED_RECORDS_SQL}) r
GROUP BY 1
"""


def request_manifest_sql(start: dt.date, end: dt.date) -> str:
    return f"""
WITH hubs AS (SELECT DISTINCT hub FROM feed_pages),
days AS (SELECT CAST(d AS DATE) AS request_date
         FROM range(DATE '{start.isoformat()}', DATE '{end.isoformat()}' + INTERVAL 1 DAY,
                    INTERVAL 1 DAY) t(d)),
flags AS (SELECT * FROM (VALUES (true), (false)) a(arrival), (VALUES (true), (false)) c(cargo)),
grid AS (SELECT * FROM hubs, days, flags),
f AS (
  SELECT hub, request_date AS request_text, arrival_param = 'true' AS arrival,
         cargo_param = 'true' AS cargo, count(*) AS fetches,
         count(*) FILTER (WHERE http_status = 200) AS good,
         max(fetched_at) FILTER (WHERE http_status = 200) AS latest_good
  FROM feed_pages
  WHERE arrival_param IN ('true', 'false') AND cargo_param IN ('true', 'false')
  GROUP BY ALL
)
SELECT g.hub, g.request_date, g.arrival, g.cargo,
       CAST(coalesce(f.fetches, 0) AS BIGINT) AS fetches,
       CAST(coalesce(f.good, 0) AS BIGINT) AS good, f.latest_good,
       coalesce(f.good, 0) = 0 AS missing
FROM grid g LEFT JOIN f
  ON f.hub = g.hub AND f.request_text = strftime(g.request_date, '%Y-%m-%d')
 AND f.arrival = g.arrival AND f.cargo = g.cargo
"""
