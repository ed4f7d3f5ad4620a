"""Ledger operators checked against brute-force Python versions on rows built here."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from fleetscope.operators import ledger as B


def sound_key_py(name: str) -> str | None:
    letters = re.sub("[^A-Z]", "", name.upper())
    if not letters:
        return None
    table = {c: d for c, d in zip("BFPVCGJKQSXZDTLMNR", "111122222222334556")}
    digits = "".join(table[c] for c in letters if c in table)
    collapsed = re.sub(r"(\d)\1+", r"\1", digits)
    return letters[0] + (collapsed + "00000")[:5]


def test_sound_key_matches_python(spark):
    names = ["Kings", "Morow", "Brant", "Müller", "O'Brien", "", "   ", "Pfister", "Ashcraft", "Tymczak", "llama",
             "ÆØÅ", "Lloyd-Jones", "x"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["k"] for r in df.select("name", B.sound_key(df["name"]).alias("k")).collect()}
    assert got == {n: sound_key_py(n) for n in names}
    assert got["Kings"] == "K25200"


def test_phonetic_match_uses_last_word(spark):
    # Names invented for the test.
    acc = spark.createDataFrame(
        [(1, "Anna Kings"), (2, "Bo  Kinks "), (3, "Cy Morrow"), (4, None), (5, "Dee Brandt"), (6, "Kings Smith")],
        "customer_id long, real_name string")
    probes = spark.createDataFrame([("Kings",), ("Morow",), ("Brant",)], "probe string")
    got = sorted((r.probe, r.customer_id) for r in B.phonetic_match(acc, probes).collect())
    expected = []
    for p in ["Kings", "Morow", "Brant"]:
        for cid, name in [(1, "Anna Kings"), (2, "Bo  Kinks "), (3, "Cy Morrow"), (5, "Dee Brandt"), (6, "Kings Smith")]:
            if sound_key_py(name.split()[-1]) == sound_key_py(p):
                expected.append((p, cid))
    assert got == sorted(expected)


def test_first_deposits_only_first_five_flagged(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(i, 7, "D-ONLINE", Decimal(f"{i}.00"), "PROMO-FD" if i == 6 else None, "K7", base + dt.timedelta(days=i))
            for i in range(1, 7)]
    rows.append((3, 7, "D-ONLINE", Decimal("3.00"), None, "K7", base + dt.timedelta(days=3)))  # repeated delivery
    credits = spark.createDataFrame(rows, "credit_log_id long, customer_id long, trans_code string, "
                                          "amount decimal(18,2), remarks string, product_id string, "
                                          "created_date timestamp_ntz")
    acc = spark.createDataFrame([(7, "seven")], "customer_id long, login_name string")
    r = B.first_deposits(credits, acc).collect()[0]
    assert [r[f"d{i}_amount"] for i in range(1, 6)] == [Decimal(f"{i}.00") for i in range(1, 6)]
    assert r.df_amount is None and r.login_name == "seven"
