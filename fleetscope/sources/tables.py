"""Reading the stored tables and collapsing repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Columns that identify one delivered row; rows equal on them are copies.
COPY_KEYS = {
    "activity_samples": ("dbid", "inst_id", "sample_id", "session_id"),
    "session_counters": ("dbid", "inst_id", "scope", "serial", "sid", "snap_id", "stat_class", "stat_name"),
    "event_histograms": ("dbid", "inst_id", "event_name", "bound_ms", "snap_id"),
    "statement_history": ("dbid", "inst_id", "snap_id", "sql_id", "plan_hash_value"),
    "plan_lines": ("dbid", "sql_id", "plan_hash_value", "line_id"),
    "datafiles": ("dbid", "file_id"),
    "extents": ("dbid", "file_id", "block_id"),
    "log_lines": ("file", "line_no"),
    "credit_log": ("credit_log_id",),
    "accounts": ("customer_id",),
    "account_requests": ("request_id",),
    "catalog_columns": ("dbid", "captured_at", "owner", "table_name", "column_name"),
    "session_logons": ("audit_id",),
    "parallel_counters": ("dbid", "inst_id", "session_id", "session_serial", "snap_id", "stat_name"),
    "heap_dump_lines": ("file", "line_no"),
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame (Parquet, schema from the files)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Collapse exact repeated deliveries of a table's rows.

    Copies agree on the table's identifying columns, so de-duplicating on those
    few columns is enough; the partial aggregate before the shuffle removes
    most copies map-side and only the columns used later travel.
    """
    return df.dropDuplicates(list(COPY_KEYS[table]))


def read_distinct(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """A table with repeated deliveries collapsed.

    With ``columns``, only those columns (and the identifying ones) are read
    and copies are removed by a hash aggregate over them; filters on any of
    them still reach the scan.
    """
    df = read_table(spark, base_dir, name)
    if columns is None:
        return distinct_rows(df, name)
    cols = list(dict.fromkeys([*COPY_KEYS[name], *columns]))
    return df.select(*cols).distinct()
