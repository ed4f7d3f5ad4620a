"""Ledger jobs: the monthly account mart, first deposits, cohorts, matching and table maintenance."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import ledger as B
from fleetscope.operators import maintenance as M
from fleetscope.session import scratch_path
from fleetscope.sources.tables import read_table

ACCOUNT_COLUMNS = ["customer_id", "parent_id", "login_name", "real_name", "customer_type", "customer_level",
                   "currency", "product_id", "created_date", "last_login_date"]


def load_monthly_mart(spark: SparkSession, base_dir: str, mart_path: str, first_month: str,
                      last_month: str | None, product: str) -> DataFrame:
    """Rebuild one product's months of the mart at ``mart_path`` and return those months read back.

    Only the partitions (product, month) of this run are replaced, so other
    products and months stay; running it again gives the same mart.
    """
    first_month, last_month = B.check_mart_parameters(first_month, last_month, product)
    mart = B.monthly_account_mart(read_table(spark, base_dir, "credit_log"),
                                  read_table(spark, base_dir, "account_requests"),
                                  read_table(spark, base_dir, "accounts"), first_month, last_month, product)
    stored = []
    if M.path_exists(spark, mart_path):
        months = spark.read.parquet(mart_path).where(
            (F.col("product_id") == product) & F.col("stat_month").between(first_month, last_month))
        stored = [r[0] for r in months.select("stat_month").distinct().collect()]
    M.replace_partitions(mart, mart_path, ["product_id", "stat_month"])
    if stored:  # a month that has lost all its rows is emptied
        filled = {r[0] for r in mart.select("stat_month").distinct().collect()}
        nothing = spark.createDataFrame([], mart.drop("product_id", "stat_month").schema)
        for month in sorted(set(stored) - filled):
            nothing.write.mode("overwrite").parquet(f"{mart_path}/product_id={product}/stat_month={month}")
    back = spark.read.parquet(mart_path).where(
        (F.col("product_id") == product) & (F.col("stat_month") >= first_month) & (F.col("stat_month") <= last_month))
    return back.select(*mart.columns)


def monthly_account_mart_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product K7's mart for July 2024 to June 2025, written partitioned and read back."""
    return load_monthly_mart(spark, base_dir, scratch_path(spark, "account_mart"), "2024-07", "2025-06", "K7")


_DEPOSITS = ("(SELECT DISTINCT ON (credit_log_id) * FROM credit_log WHERE trans_code IN "
             "('D-MANUAL', 'D-ONLINE', 'D-CARD', 'D-WALLETA', 'D-WALLETB', 'D-WALLETC'))")
_FIRST5 = ", ".join([f"max(amount) FILTER (WHERE rn = {i}) AS d{i}_amount" for i in range(1, 6)]
                    + [f"max(created_date) FILTER (WHERE rn = {i}) AS d{i}_date" for i in range(1, 6)])

MONTHLY_ACCOUNT_MART_LOAD_SQL = f"""
WITH d AS (SELECT *, strftime(created_date, '%Y-%m') AS stat_month FROM {_DEPOSITS} x
           WHERE product_id = 'K7' AND strftime(created_date, '%Y-%m') BETWEEN '2024-07' AND '2025-06'),
dr AS (SELECT *, row_number() OVER (PARTITION BY stat_month, customer_id ORDER BY created_date, credit_log_id) AS rn FROM d),
dg AS (SELECT stat_month, customer_id, count(*) AS d_cnt, sum(amount) AS d_amount, {_FIRST5},
              max('1') FILTER (WHERE rn <= 5 AND remarks = 'PROMO-FD') AS df_flag,
              sum(amount) FILTER (WHERE rn <= 5 AND remarks = 'PROMO-FD') AS df_amount,
              max(created_date) FILTER (WHERE rn <= 5 AND remarks = 'PROMO-FD') AS df_date
       FROM dr GROUP BY ALL),
r AS (SELECT strftime(created_date, '%Y-%m') AS stat_month, customer_id,
             sum(1) FILTER (WHERE kind = 'WITHDRAWAL') AS w_cnt, sum(amount) FILTER (WHERE kind = 'WITHDRAWAL') AS w_amount,
             sum(amount) FILTER (WHERE kind = 'PROMOTION') AS pro_amount, sum(amount) FILTER (WHERE kind = 'REBATE') AS reb_amount
      FROM account_requests WHERE flag = '2' AND product_id = 'K7' AND kind IN ('WITHDRAWAL', 'PROMOTION', 'REBATE')
        AND strftime(created_date, '%Y-%m') BETWEEN '2024-07' AND '2025-06' GROUP BY ALL),
k AS (SELECT stat_month, customer_id FROM dg UNION SELECT stat_month, customer_id FROM r)
SELECT 'K7' AS product_id, k.stat_month, k.customer_id, d_cnt, CAST(d_amount AS DECIMAL(28,2)) AS d_amount,
       {", ".join(f"d{i}_amount" for i in range(1, 6))}, {", ".join(f"d{i}_date" for i in range(1, 6))},
       df_flag, CAST(df_amount AS DECIMAL(28,2)) AS df_amount, df_date, CAST(w_cnt AS BIGINT) AS w_cnt,
       CAST(w_amount AS DECIMAL(28,2)) AS w_amount, CAST(pro_amount AS DECIMAL(28,2)) AS pro_amount,
       CAST(reb_amount AS DECIMAL(28,2)) AS reb_amount, a.login_name, a.real_name AS c_real_name,
       a.created_date AS c_created_date, a.customer_type AS c_customer_type, a.customer_level AS c_customer_level,
       a.currency AS c_currency, p.login_name AS c_parent_name, a.last_login_date AS c_last_login_date
FROM k LEFT JOIN dg USING (stat_month, customer_id) LEFT JOIN r USING (stat_month, customer_id)
LEFT JOIN accounts a ON a.customer_id = k.customer_id LEFT JOIN accounts p ON p.customer_id = a.parent_id
"""


def rebuild_first_deposits(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Replace the lifetime first-deposits table at ``out_path`` and return it read back."""
    t = B.first_deposits(read_table(spark, base_dir, "credit_log"), read_table(spark, base_dir, "accounts"))
    M.write_table(t, out_path)
    return spark.read.parquet(out_path).select(*t.columns)


def first_deposits_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's first five deposits, rebuilt as a whole table."""
    return rebuild_first_deposits(spark, base_dir, scratch_path(spark, "first_deposits"))


FIRST_DEPOSITS_REBUILD_SQL = f"""
WITH dr AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_date, credit_log_id) AS rn
            FROM {_DEPOSITS} x),
g AS (SELECT customer_id, {_FIRST5},
             sum(amount) FILTER (WHERE rn <= 5 AND remarks = 'PROMO-FD') AS df_amount,
             max(created_date) FILTER (WHERE rn <= 5 AND remarks = 'PROMO-FD') AS df_date FROM dr GROUP BY customer_id)
SELECT g.customer_id, a.login_name, {", ".join(f"d{i}_amount" for i in range(1, 6))},
       {", ".join(f"d{i}_date" for i in range(1, 6))}, CAST(df_amount AS DECIMAL(28,2)) AS df_amount, df_date
FROM g LEFT JOIN accounts a USING (customer_id)
"""


def signup_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts opened in the first quarter of 2025 with lifetime totals."""
    return B.signup_cohort(read_table(spark, base_dir, "accounts"), read_table(spark, base_dir, "credit_log"),
                           read_table(spark, base_dir, "account_requests"), "2025-01-01 00:00:00",
                           "2025-04-01 00:00:00")


SIGNUP_COHORT_SQL = f"""
WITH d AS (SELECT customer_id, sum(amount) AS deposits FROM {_DEPOSITS} x GROUP BY 1),
w AS (SELECT customer_id, sum(amount) AS withdrawals FROM account_requests WHERE kind = 'WITHDRAWAL' AND flag = '2' GROUP BY 1)
SELECT a.customer_id, a.login_name, a.created_date, a.customer_level, p.login_name AS parent_login,
       CAST(d.deposits AS DECIMAL(28,2)) AS deposits, CAST(w.withdrawals AS DECIMAL(28,2)) AS withdrawals
FROM accounts a LEFT JOIN accounts p ON p.customer_id = a.parent_id LEFT JOIN d ON d.customer_id = a.customer_id
LEFT JOIN w ON w.customer_id = a.customer_id
WHERE a.created_date >= TIMESTAMP '2025-01-01 00:00:00' AND a.created_date < TIMESTAMP '2025-04-01 00:00:00'
"""

#: Default probe names for the sound-alike surname search.
PROBES = ["Kings", "Morow", "Brant"]


def phonetic_match(spark: SparkSession, base_dir: str, probes: list[str] | None = None) -> DataFrame:
    """Accounts whose surname sounds like one of the probe names."""
    pr = spark.createDataFrame([(p,) for p in (probes or PROBES)], "probe string")
    return B.phonetic_match(read_table(spark, base_dir, "accounts"), pr)


def protect_accounts(spark: SparkSession, accounts: DataFrame, path: str, key_hex: str,
                     columns: tuple[str, ...] = ("login_name", "real_name")) -> DataFrame:
    """Write ``accounts`` with ``columns`` as AES-256-CBC ciphertext, then read it back decrypted."""
    key = F.unhex(F.lit(key_hex))
    enc = accounts.select(*[F.aes_encrypt(F.col(c), key, F.lit("CBC")).alias(c) if c in columns else F.col(c)
                            for c in accounts.columns])
    M.write_table(enc, path)
    stored = spark.read.parquet(path)
    return stored.select(*[F.aes_decrypt(F.col(c), key, F.lit("CBC")).cast("string").alias(c) if c in columns
                           else F.col(c) for c in accounts.columns])


def protect_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts written with names encrypted under a fresh 256-bit key and read back decrypted."""
    return protect_accounts(spark, read_table(spark, base_dir, "accounts"), scratch_path(spark, "protected"),
                            secrets.token_hex(32))


PROTECT_COLUMNS_SQL = "SELECT * FROM accounts"


def delete_test_accounts(spark: SparkSession, base_dir: str, out_dir: str, customer_type: str = "TEST") -> DataFrame:
    """Remove accounts of ``customer_type`` and their credits and requests; rewrite the three tables under
    ``out_dir`` and report rows before, removed and after per table."""
    accounts = read_table(spark, base_dir, "accounts")
    credits = read_table(spark, base_dir, "credit_log")
    requests = read_table(spark, base_dir, "account_requests")
    kept_acc, kept = M.delete_cascade(accounts, {"credit_log": (credits, "customer_id"),
                                                 "account_requests": (requests, "customer_id")},
                                      F.col("customer_type") == customer_type, "customer_id")
    outputs = {"accounts": (accounts, kept_acc), "credit_log": (credits, kept["credit_log"]),
               "account_requests": (requests, kept["account_requests"])}
    report = None
    for name, (before, after) in outputs.items():
        M.write_table(after, f"{out_dir}/{name}")
        n_before = before.agg(F.count(F.lit(1)).alias("rows_before"))
        n_after = spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows_after"))
        row = n_before.crossJoin(n_after).select(
            F.lit(name).alias("table_name"), "rows_before",
            (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after")
        report = row if report is None else report.unionByName(row)
    return report


def delete_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test accounts removed with their credits and requests; counts per table."""
    return delete_test_accounts(spark, base_dir, scratch_path(spark, "cascade"))


DELETE_CASCADE_SQL = """
WITH g AS (SELECT customer_id FROM accounts WHERE customer_type = 'TEST')
SELECT 'accounts' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE customer_type = 'TEST') AS rows_removed,
       count(*) FILTER (WHERE customer_type IS DISTINCT FROM 'TEST') AS rows_after FROM accounts
UNION ALL
SELECT 'credit_log', count(*), count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM g)),
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM g)) FROM credit_log
UNION ALL
SELECT 'account_requests', count(*), count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM g)),
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM g)) FROM account_requests
"""


def scale_table(spark: SparkSession, base_dir: str, factor: int = 10) -> DataFrame:
    """The accounts table repeated to ten times its rows with new ids 1..n."""
    accounts = read_table(spark, base_dir, "accounts")
    return M.scale_table(accounts, None, "customer_id", factor=factor)


SCALE_TABLE_SQL = """
WITH s AS (SELECT *, row_number() OVER (ORDER BY customer_id) - 1 AS seed_no FROM accounts),
m AS (SELECT count(*) AS m FROM accounts),
i AS (SELECT generate_series AS new_id FROM generate_series(1, (SELECT 10 * m FROM m)))
SELECT i.new_id AS customer_id, parent_id, login_name, real_name, customer_type, customer_level, currency, product_id,
       created_date, last_login_date
FROM i, m JOIN s ON s.seed_no = (i.new_id - 1) % m.m
"""


def shuffle_copy(spark: SparkSession, base_dir: str, seed: str = "42") -> DataFrame:
    """Accounts in a repeatable random order given by the seed."""
    return M.shuffle_positions(read_table(spark, base_dir, "accounts"), "customer_id", seed)


SHUFFLE_COPY_SQL = """
SELECT row_number() OVER (ORDER BY md5('42:' || CAST(customer_id AS VARCHAR)), customer_id) AS position, customer_id
FROM accounts
"""
