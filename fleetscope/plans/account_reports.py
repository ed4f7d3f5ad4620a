"""Reports on accounts: tenure, local-day ledger, monthly request lists and what agents' referrals deposited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.hierarchy import totals_beneath
from fleetscope.operators.ledger import APPROVED, DEPOSIT_CODES
from fleetscope.sources.tables import read_distinct, read_table

MONEY = "decimal(28,2)"
BUSINESS_ZONE = "US/Eastern"
_CODES = ", ".join(f"'{c}'" for c in DEPOSIT_CODES)


def account_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each account has been in use by the calendar, from its creation to its last login."""
    accounts = read_distinct(spark, base_dir, "accounts", ["created_date", "last_login_date"])
    begin, end = F.col("created_date"), F.col("last_login_date")
    apart = (F.year(end) - F.year(begin)) * 12 + F.month(end) - F.month(begin)
    moved = lambda months: begin + F.make_ym_interval(F.lit(0), months)
    months = F.when(begin <= end, apart - F.when(moved(apart) > end, 1).otherwise(0))
    rest = accounts.withColumn("n", months).withColumn("rest", end - moved(F.col("n")))
    part = lambda unit: F.extract(F.lit(unit), F.col("rest"))
    return rest.select(
        "customer_id", F.floor(F.col("n") / 12).cast("int").alias("years"), (F.col("n") % 12).cast("int").alias("months"),
        part("DAY").cast("int").alias("days"), part("HOUR").cast("int").alias("hours"),
        part("MINUTE").cast("int").alias("minutes"), part("SECOND").cast("decimal(8,6)").alias("seconds"))


ACCOUNT_TENURE_SQL = """
WITH a AS (SELECT DISTINCT customer_id, created_date AS c, last_login_date AS l FROM accounts),
m AS (SELECT *, date_diff('month', c, l)::INT AS apart FROM a),
k AS (SELECT *, CASE WHEN c <= l THEN apart - (c + to_months(apart) > l)::INT END AS n FROM m),
r AS (SELECT *, date_diff('microsecond', c + to_months(n), l) AS us FROM k)
SELECT customer_id, n // 12 AS years, n % 12 AS months, us // 86400000000 AS days, us // 3600000000 % 24 AS hours,
       us // 60000000 % 60 AS minutes, us % 60000000 / 1e6 AS seconds
FROM r
"""


def local_day_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposits and paid withdrawals per product and calendar day of the business's own time zone."""
    zone, utc = F.lit(BUSINESS_ZONE), F.lit("UTC")
    day = F.convert_timezone(utc, zone, F.col("created_date")).cast("date").alias("local_day")
    credits = read_distinct(spark, base_dir, "credit_log", ["trans_code", "product_id", "created_date", "amount"])
    requests = read_table(spark, base_dir, "account_requests")
    moves = credits.where(F.col("trans_code").isin(*DEPOSIT_CODES)).select("product_id", day, F.lit(True).alias("paid_in"), "amount").unionByName(
        requests.where((F.col("kind") == "WITHDRAWAL") & (F.col("flag") == APPROVED)).select(
            "product_id", day, F.lit(False).alias("paid_in"), "amount"))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("amount"))), F.lit(0)).cast(MONEY)
    paid_in, paid_out = F.col("paid_in"), ~F.col("paid_in")
    sums = moves.groupBy("product_id", "local_day").agg(
        F.count_if(paid_in).alias("deposits"), total(paid_in).alias("deposit_amount"),
        F.count_if(paid_out).alias("withdrawals"), total(paid_out).alias("withdrawal_amount"))
    midnight = lambda d: F.convert_timezone(zone, utc, d.cast("timestamp_ntz"))
    length = midnight(F.date_add("local_day", 1)) - midnight(F.col("local_day"))
    hours = F.extract(F.lit("DAY"), length) * 24 + F.extract(F.lit("HOUR"), length)
    return sums.select("product_id", "local_day", hours.cast("int").alias("day_hours"), "deposits", "deposit_amount", "withdrawals",
                       "withdrawal_amount", (F.col("deposit_amount") - F.col("withdrawal_amount")).alias("net_amount"))


LOCAL_DAY_LEDGER_SQL = f"""
WITH m AS (
  SELECT product_id, created_date, TRUE AS paid_in, amount FROM (SELECT DISTINCT * FROM credit_log) WHERE trans_code IN ({_CODES})
  UNION ALL
  SELECT product_id, created_date, FALSE, amount FROM account_requests WHERE kind = 'WITHDRAWAL' AND flag = '{APPROVED}'),
d AS (SELECT *, (created_date::TIMESTAMP AT TIME ZONE 'UTC' AT TIME ZONE '{BUSINESS_ZONE}')::DATE AS local_day FROM m),
s AS (SELECT product_id, local_day, count(*) FILTER (WHERE paid_in) AS deposits,
             coalesce(sum(amount) FILTER (WHERE paid_in), 0) AS deposit_amount, count(*) FILTER (WHERE NOT paid_in) AS withdrawals,
             coalesce(sum(amount) FILTER (WHERE NOT paid_in), 0) AS withdrawal_amount
      FROM d GROUP BY ALL)
SELECT product_id, local_day,
       date_diff('hour', local_day::TIMESTAMP AT TIME ZONE '{BUSINESS_ZONE}', (local_day + 1)::TIMESTAMP AT TIME ZONE '{BUSINESS_ZONE}') AS day_hours,
       deposits, deposit_amount, withdrawals, withdrawal_amount, deposit_amount - withdrawal_amount AS net_amount
FROM s
"""


def monthly_request_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's approved requests of a month as one list that ends with their total."""
    requests = read_table(spark, base_dir, "account_requests")
    month = F.trunc("created_date", "month").alias("month")
    lists = requests.groupBy("customer_id", month).agg(
        F.sort_array(F.collect_list(F.struct("request_id", "kind", "flag", "amount"))).alias("held"))
    approved = F.transform(F.filter("held", lambda r: r["flag"] == APPROVED), lambda r: F.struct(
        r["request_id"].alias("request_id"), r["kind"].alias("kind"), F.coalesce(r["amount"], F.lit(0)).cast(MONEY).alias("amount")))
    total = F.aggregate("approved", F.lit(0).cast(MONEY), lambda sum_, r: (sum_ + r["amount"]).cast(MONEY))
    last = F.struct(F.lit(None).cast("long").alias("request_id"), F.lit("TOTAL").alias("kind"), total.alias("amount"))
    return lists.withColumn("approved", approved).select(
        "customer_id", "month", F.size("approved").alias("n_requests"), F.concat("approved", F.array(last)).alias("requests"))


MONTHLY_REQUEST_LISTS_SQL = f"""
SELECT customer_id, date_trunc('month', created_date)::DATE AS month, count(*) FILTER (WHERE flag = '{APPROVED}') AS n_requests,
       coalesce(list({{'request_id': request_id, 'kind': kind, 'amount': coalesce(amount, 0)::DECIMAL(28,2)}} ORDER BY request_id)
                FILTER (WHERE flag = '{APPROVED}'), [])
       || [{{'request_id': NULL::BIGINT, 'kind': 'TOTAL', 'amount': coalesce(sum(amount) FILTER (WHERE flag = '{APPROVED}'), 0)::DECIMAL(28,2)}}]
         AS requests
FROM account_requests GROUP BY ALL
"""


def agent_downline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts beneath each referring agent, level by level, and what they deposited."""
    credits = read_distinct(spark, base_dir, "credit_log", ["customer_id", "trans_code", "amount"])
    paid = credits.where(F.col("trans_code").isin(*DEPOSIT_CODES)).groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    accounts = read_distinct(spark, base_dir, "accounts", ["parent_id"]).join(paid, "customer_id", "left")
    nodes = accounts.select(F.col("customer_id").alias("node"), F.col("parent_id").alias("parent"),
                            F.coalesce("paid", F.lit(0)).cast(MONEY).alias("amount"))
    return totals_beneath(nodes).select(
        F.col("node").alias("agent_id"), "level", F.col("members").alias("accounts"), F.col("amount").alias("deposits"))


AGENT_DOWNLINE_SQL = f"""
WITH RECURSIVE a AS (SELECT DISTINCT customer_id, parent_id FROM accounts),
d AS (SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM credit_log) WHERE trans_code IN ({_CODES}) GROUP BY 1),
w AS (SELECT customer_id, parent_id AS agent_id, 1 AS level, [customer_id, parent_id] AS seen FROM a
      WHERE parent_id IS NOT NULL AND parent_id <> customer_id
      UNION ALL
      SELECT w.customer_id, a.parent_id, level + 1, list_append(seen, a.parent_id) FROM w JOIN a ON a.customer_id = w.agent_id
      WHERE a.parent_id IS NOT NULL AND NOT list_contains(seen, a.parent_id))
SELECT agent_id, level, count(*) AS accounts, coalesce(sum(paid), 0) AS deposits FROM w LEFT JOIN d USING (customer_id) GROUP BY 1, 2
"""
