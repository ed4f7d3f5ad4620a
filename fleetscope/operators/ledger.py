"""Customer ledger: first deposits, the monthly account mart and account reports."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Transaction codes that are deposits.
DEPOSIT_CODES = ["D-MANUAL", "D-ONLINE", "D-CARD", "D-WALLETA", "D-WALLETB", "D-WALLETC"]
#: Remark that marks a promotional first deposit.
PROMO_REMARK = "PROMO-FD"
APPROVED = "2"


def deposits(credits: DataFrame) -> DataFrame:
    """Deposit rows of the credit log, each credit id once."""
    return credits.where(F.col("trans_code").isin(*DEPOSIT_CODES)).dropDuplicates(["credit_log_id"])


def first_n_columns(n: int = 5) -> list[Column]:
    """Aggregates for the first ``n`` rows (by ``_rn``): amounts, dates and the promotional part among them."""
    cols = [F.max(F.when(F.col("_rn") == i, F.col("amount"))).alias(f"d{i}_amount") for i in range(1, n + 1)]
    cols += [F.max(F.when(F.col("_rn") == i, F.col("created_date"))).alias(f"d{i}_date") for i in range(1, n + 1)]
    flagged = (F.col("_rn") <= n) & (F.col("remarks") == PROMO_REMARK)
    cols += [F.max(F.when(flagged, F.lit("1"))).alias("df_flag"),
             F.sum(F.when(flagged, F.col("amount"))).alias("df_amount"),
             F.max(F.when(flagged, F.col("created_date"))).alias("df_date")]
    return cols


def rank_deposits(deps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number each key's deposits by date, then credit id."""
    w = Window.partitionBy(*keys).orderBy("created_date", "credit_log_id")
    return deps.withColumn("_rn", F.row_number().over(w))


def first_deposits(credits: DataFrame, accounts: DataFrame, n: int = 5) -> DataFrame:
    """Each customer's first n deposits over all time, and the promotional part among them."""
    ranked = rank_deposits(deposits(credits), ["customer_id"]).where(F.col("_rn") <= n)
    g = ranked.groupBy("customer_id").agg(*first_n_columns(n))
    names = accounts.select("customer_id", "login_name")
    return g.join(names, "customer_id", "left").select(
        "customer_id", "login_name", *[f"d{i}_amount" for i in range(1, n + 1)],
        *[f"d{i}_date" for i in range(1, n + 1)], "df_amount", "df_date")


MONTH = re.compile(r"^\d{4}-(0[1-9]|1[0-2])$")


def check_mart_parameters(first_month: str, last_month: str | None, product: str) -> tuple[str, str]:
    """Validate a mart rebuild request; a missing last month means the first."""
    last_month = last_month or first_month
    for m in (first_month, last_month):
        if not isinstance(m, str) or not MONTH.match(m):
            raise ValueError(f"month must look like YYYY-MM, got {m!r}")
    if last_month < first_month:
        raise ValueError("last month is before first month")
    if not product or not isinstance(product, str) or product.strip() != product:
        raise ValueError(f"bad product {product!r}")
    return first_month, last_month


def monthly_account_mart(credits: DataFrame, requests: DataFrame, accounts: DataFrame, first_month: str,
                         last_month: str | None, product: str, n: int = 5) -> DataFrame:
    """Per month and customer of one product: deposits, first deposits, approved requests and account details.

    The sources are unioned into one long form and aggregated once; a row
    exists when any source has one, and absent measures stay NULL.
    """
    first_month, last_month = check_mart_parameters(first_month, last_month, product)
    month = F.date_format("created_date", "yyyy-MM")
    # Half-open bounds on the stored column, so that they reach the scan.
    begin = F.lit(f"{first_month}-01").cast("timestamp_ntz")
    end = F.add_months(F.lit(f"{last_month}-01").cast("date"), 1).cast("timestamp_ntz")
    in_scope = (F.col("product_id") == product) & (F.col("created_date") >= begin) & (F.col("created_date") < end)
    deps = rank_deposits(deposits(credits.where(in_scope)).withColumn("stat_month", month),
                         ["stat_month", "customer_id"])
    long_deps = deps.select("stat_month", "customer_id", F.lit("D").alias("_kind"), "amount", "created_date",
                            "remarks", "_rn")
    reqs = requests.where(in_scope & (F.col("flag") == APPROVED)).select(
        month.alias("stat_month"), "customer_id",
        F.when(F.col("kind") == "WITHDRAWAL", "W").when(F.col("kind") == "PROMOTION", "P")
        .when(F.col("kind") == "REBATE", "R").alias("_kind"),
        "amount", "created_date", F.lit(None).cast("string").alias("remarks"), F.lit(None).cast("int").alias("_rn"))
    u = long_deps.unionByName(reqs.where(F.col("_kind").isNotNull()))
    k = F.col("_kind")
    g = u.groupBy("stat_month", "customer_id").agg(
        F.sum(F.when(k == "D", F.lit(1))).cast("long").alias("d_cnt"),
        F.sum(F.when(k == "D", F.col("amount"))).alias("d_amount"),
        *first_n_columns(n),
        F.sum(F.when(k == "W", F.lit(1))).cast("long").alias("w_cnt"),
        F.sum(F.when(k == "W", F.col("amount"))).alias("w_amount"),
        F.sum(F.when(k == "P", F.col("amount"))).alias("pro_amount"),
        F.sum(F.when(k == "R", F.col("amount"))).alias("reb_amount"))
    acc = accounts.select("customer_id", "parent_id", "login_name", F.col("real_name").alias("c_real_name"),
                          F.col("created_date").alias("c_created_date"),
                          F.col("customer_type").alias("c_customer_type"),
                          F.col("customer_level").alias("c_customer_level"), F.col("currency").alias("c_currency"),
                          F.col("last_login_date").alias("c_last_login_date"))
    parents = accounts.select(F.col("customer_id").alias("parent_id"), F.col("login_name").alias("c_parent_name"))
    out = g.join(acc, "customer_id", "left").join(parents, "parent_id", "left")
    return out.select(
        F.lit(product).alias("product_id"), "stat_month", "customer_id", "d_cnt", "d_amount",
        *[f"d{i}_amount" for i in range(1, n + 1)], *[f"d{i}_date" for i in range(1, n + 1)],
        "df_flag", "df_amount", "df_date", "w_cnt", "w_amount", "pro_amount", "reb_amount", "login_name",
        "c_real_name", "c_created_date", "c_customer_type", "c_customer_level", "c_currency", "c_parent_name",
        "c_last_login_date")


def signup_cohort(accounts: DataFrame, credits: DataFrame, requests: DataFrame, start: str, end: str) -> DataFrame:
    """Accounts opened in ``[start, end)`` with parent, level and lifetime deposits and approved withdrawals."""
    from fleetscope.functions.expr import ts_lit

    cohort = accounts.where((F.col("created_date") >= ts_lit(start)) & (F.col("created_date") < ts_lit(end)))
    parents = accounts.select(F.col("customer_id").alias("parent_id"), F.col("login_name").alias("parent_login"))
    dep = deposits(credits).groupBy("customer_id").agg(F.sum("amount").alias("deposits"))
    wd = (requests.where((F.col("kind") == "WITHDRAWAL") & (F.col("flag") == APPROVED))
          .groupBy("customer_id").agg(F.sum("amount").alias("withdrawals")))
    return (cohort.join(parents, "parent_id", "left").join(dep, "customer_id", "left").join(wd, "customer_id", "left")
            .select("customer_id", "login_name", "created_date", "customer_level", "parent_login", "deposits",
                    "withdrawals"))


def watchlist_report(watchlist: DataFrame, marts: dict[str, DataFrame], month: str) -> DataFrame:
    """One month's deposit and withdrawal figures from several product marts for a list of logins.

    ``watchlist`` has ``position`` and ``login``; every entry appears, in
    list order, once per matching customer or once with a NULL customer.
    """
    per = []
    for name, mart in marts.items():
        per.append(mart.where(F.col("stat_month") == month).select(
            "customer_id", "login_name", F.col("d_amount").alias(f"{name}_d_amount"),
            F.col("w_amount").alias(f"{name}_w_amount")))
    who = None
    for m in per:
        ids = m.select("login_name", "customer_id")
        who = ids if who is None else who.unionByName(ids)
    who = who.distinct()
    out = watchlist.join(who, watchlist.login == who.login_name, "left").drop("login_name")
    for m in per:
        out = out.join(m.drop("login_name"), "customer_id", "left")
    cols = [c for m in per for c in m.columns if c not in ("customer_id", "login_name")]
    return out.select(F.col("position").cast("int").alias("position"), "login", "customer_id", *cols)


SOUND_LETTERS = "BFPVCGJKQSXZDTLMNR"
SOUND_DIGITS = "111122222222334556"


def sound_key(name: Column, width: int = 6) -> Column:
    """Six-character sound key: first letter, then consonant-class digits (first letter included),
    repeats collapsed, padded with zeros; NULL when the name has no letter A-Z."""
    letters = F.regexp_replace(F.upper(name), "[^A-Z]", "")
    digits = F.regexp_replace(F.translate(letters, SOUND_LETTERS, SOUND_DIGITS), "[A-Z]", "")
    collapsed = F.regexp_replace(digits, r"(\d)\1+", "$1")
    body = F.substring(F.rpad(collapsed, width - 1, "0"), 1, width - 1)
    return F.when(letters != "", F.concat(F.substring(letters, 1, 1), body))


def phonetic_match(accounts: DataFrame, probes: DataFrame) -> DataFrame:
    """Accounts whose surname (last word of ``real_name``) sounds like a probe name."""
    acc = accounts.select("customer_id", "real_name",
                          sound_key(F.regexp_extract("real_name", r"(\S+)\s*$", 1)).alias("key"))
    pr = probes.select("probe", sound_key(F.col("probe")).alias("key")).where(F.col("key").isNotNull())
    return pr.join(acc.where(F.col("key").isNotNull()), "key").select("probe", "customer_id", "key", "real_name")
