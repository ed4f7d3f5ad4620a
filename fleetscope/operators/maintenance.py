"""Table maintenance on Parquet folders: upserts, partition replacement, purges, rolls and chunked updates.

Plain Parquet has no MERGE and no transaction, so every job computes the
new contents as a DataFrame and writes whole partitions.  A job never
overwrites a path it is reading from in the same plan: new contents are
staged (checkpointed or written elsewhere) first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.expr import ts_lit
from fleetscope.operators.ranges import global_row_number
from fleetscope.session import shared_dir


class DuplicateSourceKeys(ValueError):
    """The source of an upsert holds a key more than once."""


def _stage(df: DataFrame) -> DataFrame:
    """Cut the lineage to the inputs so the result can replace them."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update: Sequence[str]) -> DataFrame:
    """Update matched rows' ``update`` columns from the source and insert unmatched source rows.

    Raises ``DuplicateSourceKeys`` when a key occurs twice in the source.
    """
    keys = list(keys)
    dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1)
    if not dup.isEmpty():
        raise DuplicateSourceKeys(f"source repeats keys {keys}")
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns], F.lit(True).alias("_in_s"))
    t = target.withColumn("_in_t", F.lit(True))
    cond = None
    for k in keys:
        c = t[k].eqNullSafe(s[f"_s_{k}"])
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.coalesce(F.col(c), F.col(f"_s_{c}")).alias(c))
        elif c in update:
            cols.append(F.when(F.col("_in_s").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.when(F.col("_in_t").isNotNull(), F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
    return j.select(*cols)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; other partitions of ``path`` stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def overwrite_partitions_exact(spark: SparkSession, df: DataFrame, path: str, part_col: str,
                               affected: list) -> None:
    """Make each affected partition of ``path`` hold exactly the rows of ``df`` for it.

    Partitions with rows are replaced through a dynamic overwrite; affected
    partitions left without rows are overwritten with an empty file set, so
    no stale rows survive.  ``df`` must not read from ``path`` (stage it first).
    """
    replace_partitions(df, path, [part_col])
    # NULL has a folder with a name of its own.
    folder = lambda value: "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    filled = {folder(r[0]) for r in df.select(part_col).distinct().collect()}
    empty = spark.createDataFrame([], df.drop(part_col).schema)
    for value in map(folder, affected):
        if value not in filled:
            empty.write.mode("overwrite").parquet(f"{path}/{part_col}={value}")


def purge_history(spark: SparkSession, path: str, schema, day_col: str, ts: str, cutoff: str) -> None:
    """Drop rows with ``ts < cutoff`` from a day-partitioned table.

    Day partitions wholly before the cutoff day are emptied without reading
    them; only the cutoff day's partition is rewritten.
    """
    table = spark.read.schema(schema).parquet(path)
    cut_day = cutoff[:10]
    old_days = [str(r[0]) for r in table.select(day_col).distinct().where(
        F.col(day_col) < F.to_date(F.lit(cut_day))).collect()]
    boundary = _stage(table.where((F.col(day_col) == F.to_date(F.lit(cut_day))) & (F.col(ts) >= ts_lit(cutoff))))
    overwrite_partitions_exact(spark, boundary, path, day_col, old_days + [cut_day])


def roll_partitions(spark: SparkSession, main_path: str, archive_path: str, incoming: DataFrame, schema,
                    day_col: str) -> None:
    """Move the oldest day partition of the main table to the archive and add the incoming day."""
    main = spark.read.schema(schema).parquet(main_path)
    oldest = main.agg(F.min(day_col)).first()[0]
    if oldest is not None:
        moving = _stage(main.where(F.col(day_col) == F.lit(oldest)))
        replace_partitions(moving, archive_path, [day_col])
        overwrite_partitions_exact(spark, moving.limit(0), main_path, day_col, [str(oldest)])
    replace_partitions(incoming, main_path, [day_col])


def change_where(spark: SparkSession, path: str, schema, predicate: Column, assignments: dict[str, Column],
                 part_col: str, part_expr: Column) -> None:
    """Update the rows matching ``predicate`` in a partitioned table; rows whose partition key changes move.

    Only the partitions that lose or gain rows are rewritten.  Rows where the
    predicate is false or NULL are unchanged.
    """
    table = spark.read.schema(schema).parquet(path)
    hit = F.coalesce(predicate, F.lit(False))
    data_cols = [c for c in table.columns if c != part_col]
    changed = table.where(hit).select(*[assignments.get(c, F.col(c)).alias(c) for c in data_cols])
    changed = changed.withColumn(part_col, part_expr)
    old_parts = table.where(hit).select(part_col).distinct()
    new_parts = changed.select(part_col).distinct()
    affected = old_parts.unionByName(new_parts).distinct()
    # A NULL partition is rewritten like any other, so its unchanged rows must come along.
    kept = table.where(~hit).join(affected.withColumnRenamed(part_col, "_part"), F.col(part_col).eqNullSafe(F.col("_part")), "left_semi")
    staged = _stage(kept.unionByName(changed))
    values = [r[0] for r in affected.collect()]
    overwrite_partitions_exact(spark, staged, path, part_col, values)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def range_route(ts: Column, bounds: Sequence[str]) -> Column:
    """The lower bound of the range holding ``ts`` (upper bounds exclusive); NULL outside every range."""
    expr = F.lit(None).cast("date")
    for lo, hi in reversed(list(zip(bounds[:-1], bounds[1:]))):
        expr = F.when((ts >= ts_lit(lo)) & (ts < ts_lit(hi)), F.to_date(F.lit(lo[:10]))).otherwise(expr)
    return expr


def daily_bounds(first_day: str, last_day_exclusive: str) -> list[str]:
    import datetime as dt

    d0 = dt.date.fromisoformat(first_day)
    d1 = dt.date.fromisoformat(last_day_exclusive)
    return [(d0 + dt.timedelta(days=i)).isoformat() + " 00:00:00" for i in range((d1 - d0).days + 1)]


def write_range_hash(df: DataFrame, path: str, ts: str, bounds: Sequence[str], hash_col: str, buckets: int) -> None:
    """Route rows by time range (default partition for rows outside every range), then by ``hash_col % buckets``."""
    routed = df.withColumn("part_day", range_route(F.col(ts), bounds)).withColumn(
        "bucket", F.pmod(F.col(hash_col), F.lit(buckets)).cast("int"))
    # Rebalancing gives a (day, bucket) with many rows as many writers as its size asks for.
    (routed.hint("rebalance", "part_day", "bucket").write.mode("overwrite")
     .partitionBy("part_day", "bucket").parquet(path))


def write_by_parent(child: DataFrame, parent: DataFrame, fk: str, pk: str, parent_part: str, path: str,
                    out_col: str) -> None:
    """Store every child row in its parent's partition (NULL partition when the parent is absent)."""
    keys = parent.select(F.col(pk).alias("_pk"), F.col(parent_part).alias(out_col)).dropDuplicates(["_pk"])
    routed = child.join(keys, child[fk] == keys["_pk"], "left").drop("_pk")
    routed.write.mode("overwrite").partitionBy(out_col).parquet(path)


def update_in_chunks(spark: SparkSession, source: DataFrame, out_path: str, done_path: str, chunk: Column,
                     chunk_name: str, change, stop_after: int | None = None) -> int:
    """Restartable bulk update: process only chunks not yet recorded as done, one partition write each.

    ``change`` maps a chunk's rows to their new form.  A chunk is recorded as
    done only after its partition is written, so a stopped run is resumed by
    running again.  Returns the number of chunks processed in this run.
    """
    keyed = source.withColumn(chunk_name, chunk)
    chunks = keyed.select(chunk_name).distinct()
    if path_exists(spark, done_path):
        chunks = chunks.join(spark.read.parquet(done_path), chunk_name, "left_anti")
    todo = [r[0] for r in chunks.orderBy(chunk_name).collect()]
    processed = 0
    for value in todo:
        if stop_after is not None and processed >= stop_after:
            break
        part = change(keyed.where(F.col(chunk_name) == F.lit(value)))
        replace_partitions(part, out_path, [chunk_name])
        spark.createDataFrame([(value,)], keyed.select(chunk_name).schema).write.mode("append").parquet(done_path)
        processed += 1
    return processed


def shuffle_positions(df: DataFrame, key: str, seed: str) -> DataFrame:
    """A repeatable random order: positions by the MD5 of ``seed:key``, ties by key."""
    keyed = df.withColumn("_sort_key", F.md5(F.concat(F.lit(seed + ":"), F.col(key).cast("string"))))
    numbered = global_row_number(keyed, ["_sort_key", key], out="position")
    return numbered.select("position", key)


def scale_table(df: DataFrame, n: int | None, key: str, factor: int | None = None) -> DataFrame:
    """Repeat the rows, numbered by ``key``, to exactly n rows (or ``factor`` times the input) whose ``key``
    is replaced by 1..n."""
    spark = df.sparkSession
    seed = global_row_number(df, [key], out="_seed_no").withColumn("_seed_no", F.col("_seed_no") - 1)
    m = seed.count()
    if m == 0:
        return df.limit(0)
    if n is None:
        n = factor * m
    ids = spark.range(1, n + 1).select(F.col("id").alias("_new_id"),
                                       F.pmod(F.col("id") - 1, F.lit(m)).alias("_seed_no"))
    joined = ids.join(seed, "_seed_no")
    return joined.select(*[F.col("_new_id").alias(c) if c == key else F.col(c) for c in df.columns])


def update_if_unchanged(target: DataFrame, edits: DataFrame, keys: Sequence[str], read_hash: str,
                        assignments: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Apply each edit only where the row's current content hash equals the hash the editor read.

    Returns the new table and a report (keys, ``applied``).
    """
    keys = list(keys)
    content = F.sha2(F.to_json(F.struct(*[F.col(c) for c in target.columns])), 256)
    cur = target.withColumn("_hash", content)
    e = edits.select(*keys, F.col(read_hash).alias("_read_hash"), F.lit(True).alias("_edit"))
    j = cur.join(e, keys, "left")
    ok = F.col("_edit").isNotNull() & (F.col("_hash") == F.col("_read_hash"))
    new = j.select(*[(F.when(ok, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
                     for c in target.columns])
    report = j.where(F.col("_edit").isNotNull()).select(*keys, ok.alias("applied"))
    return new, report


def delete_cascade(parent: DataFrame, children: dict[str, tuple[DataFrame, str]], removed: Column,
                   pk: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove parent rows matching ``removed`` and the child rows that refer to them."""
    gone = parent.where(removed).select(F.col(pk).alias("_gone")).distinct()
    kept_parent = parent.where(~removed | removed.isNull())
    kept = {}
    for name, (child, fk) in children.items():
        kept[name] = child.join(gone, child[fk] == gone["_gone"], "left_anti")
    return kept_parent, kept
