"""Purchase jobs: latest versions, validation, spend reports and SQL access.

Purchase records arrive more than once: whole rows repeat and a purchase can come again
later with a corrected amount. Most reports therefore start from the *effective
purchases* -- one row per purchase_id, the version with the greatest ``ingested_at``,
ties broken by amount, customer_id, date, time and tz (greater first, null lowest).

One customer can hold a large share of all rows. Reports group with partial
aggregation, so that customer's rows are pre-aggregated on every map task before the
shuffle; joins against members run after purchases are reduced, or rely on adaptive
execution to split a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions import udfs
from vecframe.functions.scalar import datetime_label
from vecframe.operators import regression as R
from vecframe.operators import relational as rel
from vecframe.storage import materialize, new_output_dir, read_table, write_table

PURCHASE_COLUMNS = ["purchase_id", "customer_id", "date", "time", "tz", "amount", "ingested_at"]
# Version order of a purchase: later arrival first, then the tie-breaking columns.
VERSION_ORDER = ["ingested_at", "amount", "customer_id", "date", "time", "tz"]
# Zone codes a purchase may carry, as written in clean records.
ZONE_CODES = ["UTC", "PST", "EST", "CET", "JST", "IST"]
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def effective_purchases(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id: its latest version, all columns as stored."""
    return rel.latest_versions(purchases.select(*PURCHASE_COLUMNS), "purchase_id", VERSION_ORDER)


def normalized_tz(tz: str = "tz"):
    return F.upper(F.trim(F.col(tz)))


def purchase_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all purchase records into a table of the latest version of each purchase.

    Records arrive in two batches, the earlier and the later half. Each is an upsert keyed by
    purchase_id into the table the one before left: a later ``ingested_at`` replaces, an
    earlier one is ignored.
    """
    purchases = read_table(spark, base_dir, "purchases").select(*PURCHASE_COLUMNS)
    middle = purchases.agg(F.percentile_approx("ingested_at", 0.5).alias("at")).first()["at"]
    early = F.coalesce(F.col("ingested_at") <= F.lit(middle).cast("timestamp_ntz"), F.lit(True))
    table = None
    for batch in (purchases.where(early), purchases.where(~early)):
        merged = rel.merge_latest(table, batch, "purchase_id", VERSION_ORDER)
        table = write_table(merged, new_output_dir(spark, "purchase_latest_versions"))
    return table


def valid_date(c: str = "date"):
    """True when the string is exactly ``yyyy-MM-dd`` and a real calendar date."""
    col = F.col(c)
    parsed = F.try_to_timestamp(col, F.lit("yyyy-MM-dd"))
    return col.rlike(ISO_DATE) & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == col)


def purchase_reason():
    """Name of the first failed check of a raw purchase row, or null when it is clean."""
    return (
        F.when(F.col("customer_id").isNull(), F.lit("customer_id"))
        .when(~F.coalesce(valid_date("date"), F.lit(False)), F.lit("date"))
        .when(~F.coalesce(F.col("time").rlike(CLOCK_TIME), F.lit(False)), F.lit("time"))
        .when(~F.coalesce(normalized_tz().isin(ZONE_CODES), F.lit(False)), F.lit("tz"))
        .when(F.col("amount").isNull(), F.lit("amount"))
    )


def purchase_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every raw purchase row; clean rows go to one table, bad rows with the reason
    to a quarantine table. Returns purchase_id, ingested_at and reason of every row."""
    purchases = read_table(spark, base_dir, "purchases")
    checked = purchases.withColumn("reason", purchase_reason())
    clean, bad = rel.split_by_reason(
        checked, "reason", new_output_dir(spark, "purchase_validation"), PURCHASE_COLUMNS
    )
    cols = ["purchase_id", "ingested_at", "reason"]
    return clean.select("purchase_id", "ingested_at", F.lit(None).cast("string").alias("reason")).unionByName(
        bad.select(*cols)
    )


def customer_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer and local purchase date: purchases and net amount after corrections."""
    eff = effective_purchases(read_table(spark, base_dir, "purchases"))
    return (
        eff.where(F.col("date").rlike(ISO_DATE))
        .groupBy("customer_id", "date")
        .agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("amount").alias("total_amount"))
    )


def orphan_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effective purchases whose customer_id is set but matches no member.

    A left anti join; adaptive execution splits the partition of a hot customer and
    broadcasts the members side when its measured size is small.
    """
    eff = effective_purchases(read_table(spark, base_dir, "purchases")).where(
        F.col("customer_id").isNotNull()
    )
    members = read_table(spark, base_dir, "members").select(F.col("uid").alias("customer_id"))
    return eff.join(members, "customer_id", "left_anti").select("purchase_id", "customer_id")


OVER_AMOUNT_SQL = """
SELECT purchase_id, customer_id, amount, ingested_at
FROM purchases_raw
WHERE amount > :threshold
"""


def purchases_over_amount(spark: SparkSession, base_dir: str, threshold: float = 1000.0) -> DataFrame:
    """Raw purchase rows with amount above ``threshold``, through a view and SQL."""
    read_table(spark, base_dir, "purchases").createOrReplaceTempView("purchases_raw")
    return spark.sql(OVER_AMOUNT_SQL, args={"threshold": float(threshold)})


def purchases_first_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` purchase rows by purchase_id, then ingested_at.

    Sort plus limit plans as a per-partition top-n with a final merge, never a full sort.
    """
    purchases = read_table(spark, base_dir, "purchases")
    return purchases.select("purchase_id", "ingested_at").orderBy("purchase_id", "ingested_at").limit(n)


def purchase_amount_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of the effective amounts per normalized zone.

    ``percentile_approx`` keeps a bounded sketch per group (accuracy 10000 gives a rank
    error within 1/10000 of n), merged map-side, so no group is ever sorted whole.
    """
    eff = effective_purchases(read_table(spark, base_dir, "purchases"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return (
        eff.select(normalized_tz().alias("tz"), "amount")
        .groupBy("tz")
        .agg(F.count("amount").alias("n"), q.alias("_q"))
        .select(
            "tz",
            "n",
            F.get("_q", 0).alias("p50"),
            F.get("_q", 1).alias("p90"),
            F.get("_q", 2).alias("p99"),
        )
    )


def daily_distinct_buyers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers per local purchase date (HyperLogLog++, 1% rsd)."""
    purchases = read_table(spark, base_dir, "purchases")
    return (
        purchases.where(F.col("date").rlike(ISO_DATE))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("customer_id", 0.01).alias("buyers"),
        )
    )


def purchase_amount_stats_by_tz(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation and max of effective amounts per zone."""
    eff = effective_purchases(read_table(spark, base_dir, "purchases"))
    return (
        eff.select(normalized_tz().alias("tz"), "amount")
        .groupBy("tz")
        .agg(
            F.count(F.lit(1)).alias("n_purchases"),
            F.count("amount").alias("n_amount"),
            F.avg("amount").alias("mean"),
            F.stddev_samp("amount").alias("stddev"),
            F.max("amount").alias("max"),
        )
    )


LABELS_SQL = """
SELECT purchase_id, customer_id, dt_label(date, time, tz) AS dt_label, amount
FROM purchases_raw
"""


def purchase_labels_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date-time labels of every purchase row through a SQL function called by name.

    The label function is registered as a SQL temporary function (a JVM expression) and
    used from SQL over a named view; the same expression is available to the DataFrame
    API as :func:`vecframe.functions.scalar.datetime_label`.
    """
    udfs.register_datetime_label(spark)
    read_table(spark, base_dir, "purchases").createOrReplaceTempView("purchases_raw")
    return spark.sql(LABELS_SQL)


def purchase_labels_dataframe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same labels as :func:`purchase_labels_sql`, built with the DataFrame API."""
    p = read_table(spark, base_dir, "purchases")
    return p.select("purchase_id", "customer_id", datetime_label("date", "time", "tz").alias("dt_label"), "amount")


def customer_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's purchases and refunds in the order booked, with a running balance.

    Lines are ordered by ``ingested_at``, then purchase_id. The label comes from a Python
    function used as a column. The statements are written as a table.
    """
    used = effective_purchases(read_table(spark, base_dir, "purchases")).where("customer_id IS NOT NULL AND amount IS NOT NULL")
    lines = rel.running_totals(used, "customer_id", ["ingested_at", "purchase_id"], "amount", "customer_statements")
    statements = lines.select(
        "customer_id",
        F.col("position").alias("line_no"),
        "purchase_id",
        udfs.datetime_label_arrow("date", "time", "tz").alias("dt_label"),
        "amount",
        F.round("total", 2).alias("balance"),
    )
    return write_table(statements, new_output_dir(spark, "customer_statements", "lines"))


def purchase_amount_outliers(spark: SparkSession, base_dir: str, most: float = 3.0) -> DataFrame:
    """Effective purchases more than ``most`` standard deviations from their customer's mean.

    One customer can hold a large share of all purchases. Their mean comes from partial sums
    and is sent to that customer's rows rather than the rows to it. Customers with a single
    purchase, or with equal amounts, have no outliers.
    """
    run = new_output_dir(spark, "purchase_outliers")
    used = effective_purchases(read_table(spark, base_dir, "purchases")).where("customer_id IS NOT NULL AND amount IS NOT NULL")
    used = write_table(used.select("purchase_id", "customer_id", "amount"), f"{run}/purchases")
    customers = used.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("amount").alias("customer_mean"), F.stddev_samp("amount").alias("sd")
    )
    customers = write_table(customers.where("sd > 0"), f"{run}/customers")
    z = F.try_divide(F.col("amount") - F.col("customer_mean"), F.col("sd"))
    scored = rel.join_group_values(used, customers, "customer_id", "n").withColumn("z", z)
    return scored.where(F.abs("z") > most).select("purchase_id", "customer_id", "amount", "customer_mean", "z")


def daily_revenue_forecast(spark: SparkSession, base_dir: str, ahead: int = 28) -> DataFrame:
    """Revenue of every day and its straight-line trend, continued for ``ahead`` days.

    Days without purchases count as 0. The trend is the exact least-squares line over all days
    from the first to the last purchase; with a single day there is none.
    """
    eff = effective_purchases(read_table(spark, base_dir, "purchases")).where(F.col("amount").isNotNull() & valid_date("date"))
    sold = eff.groupBy(F.col("date").cast("date").alias("day")).agg(F.sum("amount").alias("revenue"))
    sold = materialize(sold, "daily_revenue")  # a row per day, read for the span and for the sums
    span = sold.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = span.select("*", F.explode(F.sequence("first", F.date_add("last", ahead))).alias("day"))
    days = days.join(sold, "day", "left").select(
        "day",
        F.datediff("day", "first").cast("double").alias("x"),
        F.when(F.col("day") <= F.col("last"), F.coalesce("revenue", F.lit(0.0))).alias("revenue"),
    )
    trend = R.ols(days, "revenue", ["x"])
    return R.predict(days.withColumn("f", F.array("x")), trend, "f", [], "fitted").select("day", "revenue", "fitted")


# Offsets from UTC of the zone codes, in hours, as fixed standard-time offsets.
ZONE_OFFSET_HOURS = {"UTC": 0.0, "PST": -8.0, "EST": -5.0, "CET": 1.0, "JST": 9.0, "IST": 5.5}


def local_timestamp():
    """Local wall-clock time of a purchase from its date and time strings, or null.

    Accepts ``yyyy-MM-dd`` or ``yyyy/MM/dd`` dates and ``H:mm`` or ``HH:mm`` times.
    """
    date = F.regexp_replace(F.col("date"), "/", "-")
    time = F.when(F.col("time").rlike(r"^[0-9]:[0-5][0-9]\z"), F.concat(F.lit("0"), F.col("time"))).otherwise(
        F.col("time")
    )
    ts = F.concat_ws(" ", date, time).try_cast("timestamp_ntz")  # no session time zone is involved
    ok = date.rlike(ISO_DATE) & time.rlike(CLOCK_TIME)
    return F.when(ok, ts)


def purchase_event_time_utc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each effective purchase's local date, time and zone code as one UTC instant.

    Zone codes are trimmed and upper-cased and map to fixed offsets; an unknown code or
    an unreadable date or time gives a null instant.
    """
    eff = effective_purchases(read_table(spark, base_dir, "purchases"))
    offsets = F.create_map(*[x for k, v in ZONE_OFFSET_HOURS.items() for x in (F.lit(k), F.lit(v))])
    offset_min = offsets[normalized_tz()] * 60
    local = local_timestamp()
    utc = F.timestamp_add("MINUTE", (-offset_min).cast("int"), local)
    return eff.select(
        "purchase_id",
        "customer_id",
        "date",
        "time",
        normalized_tz().alias("tz"),
        local.alias("local_time"),
        F.when(offset_min.isNotNull(), utc).alias("event_time_utc"),
    )


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views.
EFFECTIVE_PURCHASES_CTE = """
effective AS (
    SELECT purchase_id, customer_id, date, time, tz, amount, ingested_at
    FROM purchases
    QUALIFY row_number() OVER (
        PARTITION BY purchase_id
        ORDER BY ingested_at DESC NULLS LAST, amount DESC NULLS LAST, customer_id DESC NULLS LAST,
                 date DESC NULLS LAST, time DESC NULLS LAST, tz DESC NULLS LAST) = 1
)
"""

LATEST_VERSIONS_SQL = f"WITH {EFFECTIVE_PURCHASES_CTE} SELECT * FROM effective"

VALIDATION_REASONS_SQL = """
SELECT purchase_id, ingested_at,
  CASE
    WHEN customer_id IS NULL THEN 'customer_id'
    WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         OR try_strptime(date, '%Y-%m-%d') IS NULL
         OR strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') <> date THEN 'date'
    WHEN time IS NULL OR NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN 'time'
    WHEN tz IS NULL OR upper(trim(tz)) NOT IN ('UTC', 'PST', 'EST', 'CET', 'JST', 'IST') THEN 'tz'
    WHEN amount IS NULL THEN 'amount'
  END AS reason
FROM purchases
"""

CUSTOMER_DAILY_SPEND_SQL = f"""
WITH {EFFECTIVE_PURCHASES_CTE}
SELECT customer_id, date, count(*)::BIGINT AS n_purchases, sum(amount) AS total_amount
FROM effective WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
GROUP BY customer_id, date
"""

ORPHAN_PURCHASES_SQL = f"""
WITH {EFFECTIVE_PURCHASES_CTE}
SELECT purchase_id, customer_id FROM effective e
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM members m WHERE m.uid = e.customer_id)
"""

PURCHASES_OVER_1000_SQL = """
SELECT purchase_id, customer_id, amount, ingested_at FROM purchases WHERE amount > 1000.0
"""

FIRST_20_PURCHASES_SQL = """
SELECT purchase_id, ingested_at FROM purchases ORDER BY purchase_id, ingested_at LIMIT 20
"""

AMOUNT_STATS_BY_TZ_SQL = f"""
WITH {EFFECTIVE_PURCHASES_CTE}
SELECT upper(trim(tz)) AS tz, count(*)::BIGINT AS n_purchases, count(amount)::BIGINT AS n_amount,
       avg(amount) AS mean, stddev_samp(amount) AS stddev, max(amount) AS max
FROM effective GROUP BY upper(trim(tz))
"""

DATETIME_LABELS_SQL = """
SELECT purchase_id, customer_id,
       coalesce(date, 'null') || ' ' || coalesce(time, 'null') || ' ' || coalesce(tz, 'null') AS dt_label,
       amount
FROM purchases
"""

EVENT_TIME_UTC_SQL = f"""
WITH {EFFECTIVE_PURCHASES_CTE}, parts AS (
    SELECT purchase_id, customer_id, date, time, upper(trim(tz)) AS tz,
           replace(date, '/', '-') AS d,
           CASE WHEN regexp_full_match(time, '[0-9]:[0-5][0-9]') THEN '0' || time ELSE time END AS t
    FROM effective
), local AS (
    SELECT *,
           CASE WHEN regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND regexp_full_match(t, '([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN try_strptime(d || ' ' || t, '%Y-%m-%d %H:%M') END AS local_time,
           CASE tz WHEN 'UTC' THEN 0 WHEN 'PST' THEN -480 WHEN 'EST' THEN -300 WHEN 'CET' THEN 60
                   WHEN 'JST' THEN 540 WHEN 'IST' THEN 330 END AS offset_minutes
    FROM parts
)
SELECT purchase_id, customer_id, date, time, tz, local_time,
       local_time - to_minutes(offset_minutes) AS event_time_utc
FROM local
"""

AMOUNT_OUTLIERS_SQL = f"""
WITH {EFFECTIVE_PURCHASES_CTE}, customers AS (
    SELECT customer_id, avg(amount) AS customer_mean, stddev_samp(amount) AS sd
    FROM effective WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY customer_id
)
SELECT purchase_id, customer_id, amount, customer_mean, (amount - customer_mean) / sd AS z
FROM effective JOIN customers USING (customer_id)
WHERE sd > 0 AND abs(amount - customer_mean) / sd > 3
"""

DAILY_REVENUE_SQL = f"""
WITH {EFFECTIVE_PURCHASES_CTE}, sold AS (
    SELECT try_strptime(date, '%Y-%m-%d')::DATE AS day, sum(amount) AS revenue
    FROM effective
    WHERE amount IS NOT NULL AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date
    GROUP BY day
), span AS (SELECT min(day) AS first, max(day) AS last FROM sold),
days AS (
    SELECT unnest(generate_series(first, last + INTERVAL 28 DAY, INTERVAL 1 DAY))::DATE AS day, first, last FROM span
), filled AS (
    SELECT day, day - first AS x, CASE WHEN day <= last THEN coalesce(revenue, 0) END AS revenue
    FROM days LEFT JOIN sold USING (day)
), fit AS (SELECT regr_slope(revenue, x) AS slope, regr_intercept(revenue, x) AS intercept FROM filled)
SELECT day, revenue, intercept + slope * x AS fitted FROM filled, fit
"""

CUSTOMER_STATEMENTS_SQL = f"""
WITH {EFFECTIVE_PURCHASES_CTE}
SELECT customer_id, row_number() OVER booked AS line_no, purchase_id,
       coalesce(date, 'null') || ' ' || coalesce(time, 'null') || ' ' || coalesce(tz, 'null') AS dt_label,
       amount, round(sum(amount) OVER booked, 2) AS balance
FROM effective WHERE customer_id IS NOT NULL AND amount IS NOT NULL
WINDOW booked AS (PARTITION BY customer_id ORDER BY ingested_at, purchase_id ROWS UNBOUNDED PRECEDING)
"""
