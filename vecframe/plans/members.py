"""Member jobs: tidy member records, describe them, and relate actions to spend.

Actions and purchases are reduced to one row per member (partial aggregation absorbs a
hot member on the map side) before they meet the members table, so every join below
is between tables with one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecframe.functions.scalar import code_point_length, empty_to_null, trim_unicode
from vecframe.operators import regression as R
from vecframe.plans.purchases import EFFECTIVE_PURCHASES_CTE, effective_purchases, valid_date
from vecframe.storage import new_output_dir, read_table, write_table

ACTION_KEY = ["uid", "action", "at"]


def clean_members(members: DataFrame) -> DataFrame:
    """Trimmed names, trimmed lower-case emails, plausible ages and coordinates."""
    return members.select(
        "uid",
        empty_to_null(trim_unicode("name")).alias("name"),
        empty_to_null(F.lower(trim_unicode("email"))).alias("email"),
        F.when(F.col("age").between(1, 120), F.col("age")).alias("age"),
        F.when(F.col("latitude").between(-90.0, 90.0), F.col("latitude")).alias("latitude"),
        F.when(F.col("longitude").between(-180.0, 180.0), F.col("longitude")).alias("longitude"),
        "subscribed",
    )


def members_clean_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and tidy member records and write them as a clean members table."""
    members = read_table(spark, base_dir, "members")
    return write_table(clean_members(members), new_output_dir(spark, "members_clean"))


def member_age_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Member age per newsletter flag: counts, mean, sample sd and max (ages as stored)."""
    members = read_table(spark, base_dir, "members")
    return members.groupBy("subscribed").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.count("age").alias("n_age"),
        F.avg("age").alias("mean_age"),
        F.stddev_samp("age").alias("stddev_age"),
        F.max("age").alias("max_age"),
    )


def member_name_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of each member's name in Unicode code points, padding included."""
    members = read_table(spark, base_dir, "members")
    return members.select("uid", code_point_length("name").alias("name_length"))


def action_counts_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions per code (null its own group): all rows, and distinct (uid, action, at).

    Distinct rows are counted by first deduplicating on the full row key (a shuffle on
    the row key, so a busy member's rows spread over all partitions), then counting.
    """
    actions = read_table(spark, base_dir, "member_actions")
    per_row = actions.groupBy(*ACTION_KEY).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy("action").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_unique")
    )


def member_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uid seen in actions: distinct actions and codes, first and last action time."""
    actions = read_table(spark, base_dir, "member_actions")
    distinct_rows = actions.select(*ACTION_KEY).distinct()
    return distinct_rows.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_actions"),
        F.countDistinct("action").alias("n_codes"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )


def member_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: the sum of non-null amounts of effective purchases (if any)."""
    eff = effective_purchases(read_table(spark, base_dir, "purchases"))
    return (
        eff.where(F.col("amount").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("spend"))
    )


def member_activity_spend_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per newsletter flag: Pearson r between a member's distinct actions and spend.

    Members without any effective amount are left out; members without actions count
    zero actions.
    """
    members = read_table(spark, base_dir, "members").select("uid", "subscribed")
    spend = member_spend(spark, base_dir).withColumnRenamed("customer_id", "uid")
    acts = (
        read_table(spark, base_dir, "member_actions")
        .select(*ACTION_KEY)
        .distinct()
        .groupBy("uid")
        .agg(F.count(F.lit(1)).alias("actions"))
    )
    rows = (
        members.join(spend, "uid")
        .join(acts, "uid", "left")
        .select("subscribed", F.coalesce("actions", F.lit(0)).cast("double").alias("actions"), "spend")
    )
    m = R.moments(rows, "spend", ["actions"], ["subscribed"])
    return m.select("subscribed", "n", R.correlation_from_moments(0, 1, 2).alias("r"))


def customer_spend_vs_age_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per newsletter flag: exact least squares of a member's total spend on age."""
    members = read_table(spark, base_dir, "members").where(F.col("age").isNotNull())
    spend = member_spend(spark, base_dir).withColumnRenamed("customer_id", "uid")
    rows = members.join(spend, "uid").select("subscribed", F.col("age").cast("double").alias("age"), "spend")
    m = R.moments(rows, "spend", ["age"], ["subscribed"])
    # r rides along as a carried column, so the model and r come from one moment row.
    m = m.withColumn("r", R.correlation_from_moments(0, 1, 2))
    return R.ols_from_moments(m, 1, ["subscribed", "r"]).select(
        "subscribed", "n", "intercept", "weights", "r"
    )


def member_profile_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile per member from member data, purchases and actions, written as a table.

    Purchases and actions are first reduced to a row per customer, actions by way of a row
    per action code, so that no busy member's rows meet in one task.
    """
    members = read_table(spark, base_dir, "members").select("uid", "age", "subscribed")
    purchases = effective_purchases(read_table(spark, base_dir, "purchases")).groupBy(F.col("customer_id").alias("uid")).agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("amount").alias("spend"),
        F.max(F.when(valid_date("date"), F.col("date")).cast("date")).alias("last_purchase"),
    )
    codes = read_table(spark, base_dir, "member_actions").select(*ACTION_KEY).distinct().groupBy("uid", "action").agg(
        F.count(F.lit(1)).alias("n"), F.max("at").alias("at")
    )
    often = F.when(F.col("action").isNotNull(), F.struct("n", (-F.col("action").cast("long")).alias("code")))
    actions = codes.groupBy("uid").agg(
        F.sum("n").alias("n_actions"), F.max("at").alias("last_action_at"), (-F.max(often)["code"]).cast("int").alias("top_action")
    )
    profiles = members.join(purchases, "uid", "left").join(actions, "uid", "left").select(
        "uid", "age", "subscribed",
        F.coalesce("n_purchases", F.lit(0).cast("long")).alias("n_purchases"), "spend", "last_purchase",
        F.coalesce("n_actions", F.lit(0).cast("long")).alias("n_actions"), "last_action_at", "top_action",
    )
    return write_table(profiles, new_output_dir(spark, "member_profiles"))


# Reference SQL (DuckDB) for the jobs above, over the tables registered as views.
_WS = r"[\p{Z}\t\n\x0B\f\r\x{85}]"
MEMBERS_CLEAN_SQL = f"""
SELECT uid,
       nullif(regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g'), '') AS name,
       nullif(lower(regexp_replace(email, '^{_WS}+|{_WS}+$', '', 'g')), '') AS email,
       CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
       CASE WHEN latitude BETWEEN -90 AND 90 THEN latitude END AS latitude,
       CASE WHEN longitude BETWEEN -180 AND 180 THEN longitude END AS longitude,
       subscribed
FROM members
"""

MEMBER_AGE_STATS_SQL = """
SELECT subscribed, count(*)::BIGINT AS n_members, count(age)::BIGINT AS n_age, avg(age) AS mean_age,
       stddev_samp(age) AS stddev_age, max(age) AS max_age
FROM members GROUP BY subscribed
"""

NAME_LENGTHS_SQL = "SELECT uid, length(name)::INTEGER AS name_length FROM members"

ACTION_COUNTS_SQL = """
SELECT action, count(*)::BIGINT AS n_rows,
       count(DISTINCT {'u': uid, 'a': action, 't': "at"})::BIGINT AS n_unique
FROM member_actions GROUP BY action
"""

ACTIVITY_SUMMARY_SQL = """
SELECT uid, count(*)::BIGINT AS n_actions, count(DISTINCT action)::BIGINT AS n_codes,
       min("at") AS first_at, max("at") AS last_at
FROM (SELECT DISTINCT uid, action, "at" FROM member_actions) GROUP BY uid
"""

_SPEND_CTE = """
effective AS (
    SELECT * FROM purchases
    QUALIFY row_number() OVER (
        PARTITION BY purchase_id
        ORDER BY ingested_at DESC NULLS LAST, amount DESC NULLS LAST, customer_id DESC NULLS LAST,
                 date DESC NULLS LAST, time DESC NULLS LAST, tz DESC NULLS LAST) = 1
), spend AS (
    SELECT customer_id AS uid, sum(amount) AS spend FROM effective
    WHERE amount IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
)
"""

ACTIVITY_SPEND_CORRELATION_SQL = f"""
WITH {_SPEND_CTE}, acts AS (
    SELECT uid, count(*) AS actions FROM (SELECT DISTINCT uid, action, "at" FROM member_actions) GROUP BY uid
), rows AS (
    SELECT m.subscribed, coalesce(a.actions, 0)::DOUBLE AS actions, s.spend
    FROM members m JOIN spend s ON s.uid = m.uid LEFT JOIN acts a ON a.uid = m.uid
)
SELECT subscribed, count(*)::BIGINT AS n,
       CASE WHEN var_pop(actions) > 0 AND var_pop(spend) > 0
            THEN covar_pop(actions, spend) / sqrt(var_pop(actions) * var_pop(spend)) END AS r
FROM rows GROUP BY subscribed
"""

SPEND_VS_AGE_FIT_SQL = f"""
WITH {_SPEND_CTE}, rows AS (
    SELECT m.subscribed, m.age::DOUBLE AS age, s.spend FROM members m JOIN spend s ON s.uid = m.uid
    WHERE m.age IS NOT NULL
), f AS (
    SELECT subscribed, count(*) AS n, avg(age) AS mx, avg(spend) AS my, covar_pop(age, spend) AS cxy,
           var_pop(age) AS vx, var_pop(spend) AS vy
    FROM rows GROUP BY subscribed
)
SELECT subscribed, n::BIGINT AS n,
       CASE WHEN n > 1 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n > 1 AND vx > 0 THEN [cxy / vx] END AS weights,
       CASE WHEN vx > 0 AND vy > 0 THEN cxy / sqrt(vx * vy) END AS r
FROM f
"""

MEMBER_PROFILES_SQL = f"""
WITH {EFFECTIVE_PURCHASES_CTE}, bought AS (
    SELECT customer_id AS uid, count(*) AS n_purchases, sum(amount) AS spend,
           max(CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date
                    THEN try_strptime(date, '%Y-%m-%d')::DATE END) AS last_purchase
    FROM effective GROUP BY customer_id
), done AS (SELECT DISTINCT uid, action, "at" FROM member_actions),
acted AS (SELECT uid, count(*) AS n_actions, max("at") AS last_action_at FROM done GROUP BY uid),
top AS (
    SELECT uid, action AS top_action FROM done WHERE action IS NOT NULL GROUP BY uid, action
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, action) = 1
)
SELECT uid, age, subscribed, coalesce(n_purchases, 0)::BIGINT AS n_purchases, spend, last_purchase,
       coalesce(n_actions, 0)::BIGINT AS n_actions, last_action_at, top_action
FROM members LEFT JOIN bought USING (uid) LEFT JOIN acted USING (uid) LEFT JOIN top USING (uid)
"""
