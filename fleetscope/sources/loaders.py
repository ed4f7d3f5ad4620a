"""Bulk loaders for delimited, fixed-width and multi-line text, and file contents.

Every loader reads text with Spark's own readers (gzip files are read in
parallel, one task per file), splits and types the fields with built-in
expressions, and never parses on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.session import stage


class RejectLimitExceeded(RuntimeError):
    """More lines were rejected than the load allows."""


def typed_field(raw: Column, dt: T.DataType, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A text field as ``dt``: NULL when the field is empty or does not convert."""
    empty = raw.isNull() | (raw == "")
    if isinstance(dt, T.TimestampNTZType):
        val = F.try_to_timestamp(raw, F.lit(timestamp_format)).cast("timestamp_ntz")
    elif isinstance(dt, T.TimestampType):
        val = F.try_to_timestamp(raw, F.lit(timestamp_format))
    elif isinstance(dt, T.StringType):
        val = raw
    else:
        val = raw.try_cast(dt)
    return F.when(~empty, val)


def load_delimited_with_rejects(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                                sep: str = "|", reject_limit: float = 0.02,
                                timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
                                rejects_path: str | None = None) -> DataFrame:
    """Load delimited lines under a declared schema, keeping bad lines apart.

    A line is rejected whole when it has the wrong number of fields or a
    non-empty field that does not convert to its type; rejected lines keep
    their raw text and file name (written to ``rejects_path`` when given).
    Empty fields load as NULL.  Fails when rejects exceed ``reject_limit`` of
    all lines.  Returns the good rows.
    """
    lines = spark.read.text(paths).select(F.col("value").alias("raw_line"), F.input_file_name().alias("file_name"))
    n = len(schema.fields)
    parts = F.split(F.col("raw_line"), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    fields = [typed_field(F.get(parts, i), f.dataType, timestamp_format).alias(f.name)
              for i, f in enumerate(schema.fields)]
    parsed = lines.select("raw_line", "file_name", F.size(parts).alias("_n"),
                          *[F.get(parts, i).alias(f"_raw{i}") for i in range(n)], *fields)
    bad_field = [(F.col(f"_raw{i}") != "") & F.col(f.name).isNull() for i, f in enumerate(schema.fields)]
    ok = F.col("_n") == n
    for b in bad_field:
        ok = ok & ~b
    # Counting the rejects, keeping them and returning the rest all read the lines parsed once.
    parsed = stage(parsed.select("raw_line", "file_name", *[f.name for f in schema.fields], ok.alias("_ok")).withColumn(
        "raw_line", F.when(~F.col("_ok"), F.col("raw_line"))))
    stats = parsed.agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("_ok")).alias("rejected")).first()
    if stats["lines"] and stats["rejected"] > reject_limit * stats["lines"]:
        raise RejectLimitExceeded(f"{stats['rejected']} of {stats['lines']} lines rejected")
    if rejects_path:
        parsed.where(~F.col("_ok")).select("file_name", "raw_line").write.mode("overwrite").parquet(rejects_path)
    return parsed.where(F.col("_ok")).select(*[f.name for f in schema.fields])


def load_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    return spark.read.parquet(rejects_path)


#: A field in double quotes, in which inner ones are doubled: such text is a row of quoted pieces.  Nothing is ever matched twice,
#: so long fields take time in proportion to their length.
QUOTED = r'(?:"[^"]*+")++'


def split_fields(line: Column, sep: str | None = ",") -> Column:
    """The fields of a line of text: those between separators, or between runs of blanks and tabs if ``sep`` is None.

    A field may stand in double quotes, which are taken off; within it separators count as text and doubled quotes as one.  A
    quote inside or not followed by a separator is text like any other.
    """
    if sep is None:
        fields = F.regexp_extract_all(line, F.lit(rf"{QUOTED}(?=[ \t]|$)|[^ \t]++"), F.lit(0))
    else:
        mark = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
        # With a separator before the first field too, no match is empty, even if a field is.
        stop = rf"\{sep}" if sep in "^]\\-" else sep
        fields = F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(rf"{mark}({QUOTED}(?={mark}|$)|[^{stop}]*+)"), F.lit(1))
    is_quoted = lambda f: f.rlike(rf"^{QUOTED}$")
    return F.transform(fields, lambda f: F.when(is_quoted(f), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def load_loose_text(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, sep: str | None = ",",
                    fillers: Sequence[str] = (), timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Load everyday text files, one record a line, under a declared schema.

    ``sep`` parts the fields (None: any run of blanks and tabs); fields may stand in double quotes.  Fields named in ``fillers``
    are read over.  Fields that a short line lacks, empty ones and those that do not convert are NULL; fields beyond the schema
    and empty lines are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).where(F.trim("value") != "")
    found = lines.select(split_fields(F.rtrim("value", F.lit("\r")), sep).alias("_f"))
    return found.select(*[typed_field(F.get("_f", F.lit(i)), f.dataType, timestamp_format).alias(f.name)
                          for i, f in enumerate(schema.fields) if f.name not in fillers])


def load_fixed_width(spark: SparkSession, path: str, layout: Sequence[tuple[str, int, int, T.DataType]],
                     timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Fields at 1-based inclusive character positions ``(name, first, last, type)``.

    Strings lose trailing blanks (leading blanks stay); a blank field is NULL;
    other types are trimmed and converted, NULL when conversion fails.
    """
    lines = spark.read.text(path)
    cols = []
    for name, first, last, dt in layout:
        raw = F.substring(F.col("value"), first, last - first + 1)
        if isinstance(dt, T.StringType):
            v = F.rtrim(raw)
            cols.append(F.when(F.trim(raw) != "", v).alias(name))
        else:
            cols.append(typed_field(F.trim(raw), dt, timestamp_format).alias(name))
    return lines.select(*cols)


def load_multiline_records(spark: SparkSession, path: str, names: Sequence[str], types: Sequence[T.DataType],
                           terminator: str = "|~|\n", sep: str = "|") -> DataFrame:
    """Records ended by a custom terminator, whose last field may hold line breaks and separators."""
    recs = spark.read.option("lineSep", terminator).text(path).where(F.col("value") != "")
    parts = F.split(F.col("value"), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, len(names))
    return recs.select(*[typed_field(F.get(parts, i), t).alias(n) if not isinstance(t, T.StringType)
                         else F.get(parts, i).alias(n) for i, (n, t) in enumerate(zip(names, types))])


def load_accounts_with_transforms(spark: SparkSession, path: str) -> DataFrame:
    """Account records cleaned while loading: trimmed login, upper-case currency, mixed date formats, month."""
    raw = (spark.read.option("quote", '"').option("escape", '"').option("multiLine", "true")
           .schema("customer_id long, login_name string, currency string, created_date string").csv(path))
    ts = F.coalesce(F.try_to_timestamp(F.col("created_date"), F.lit("yyyy-MM-dd HH:mm:ss")),
                    F.try_to_timestamp(F.col("created_date"), F.lit("dd/MM/yyyy HH:mm"))).cast("timestamp_ntz")
    return raw.select("customer_id", F.regexp_replace("login_name", r"^\s+|\s+$", "").alias("login_name"),
                      F.upper(F.regexp_replace("currency", r"^\s+|\s+$", "")).alias("currency"),
                      ts.alias("created_date"), F.date_format(ts, "yyyy-MM").alias("created_month"))


def attach_file_contents(spark: SparkSession, listing: DataFrame, path_col: str, root: str) -> DataFrame:
    """Attach the whole content (text) of the file each row names; NULL when it names none.

    Files below ``root`` are read with the binary-file source, one row per
    file, and joined on their path.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select(F.regexp_replace("path", "^file:", "").alias("_p"), F.decode("content", "UTF-8").alias("content")))
    norm = F.regexp_replace(F.col(path_col), "^file:", "")
    return listing.join(files, norm == files["_p"], "left").drop("_p")
