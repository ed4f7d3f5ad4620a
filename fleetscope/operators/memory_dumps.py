"""Memory dumps as collected text lines ``(file, line_no, text)``.

A section lists the chunks of one heap between its first line and its total line; chunks after the total (the free lists)
are repetitions.  Which section a line belongs to is an as-of look-up split by line range, so one large file is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.logs import LINE_BIN
from fleetscope.operators.ranges import asof_bracket

START, TOTAL = r'^HEAP DUMP heap name="([^"]*)"', r"^Total heap size\s*=\s*(\d+)"
CHUNK = r'^\s*Chunk\s+\S+\s+sz=\s*(\d+)\s+(\S+)\s+"([^"]*)"'


def sectioned_lines(lines: DataFrame) -> DataFrame:
    """The chunk and total lines that belong to a section: ``file``, ``section`` (its first line's number), ``heap``, ``bytes``,
    ``chunk_class``, ``purpose`` (both NULL on total lines).  Lines outside all sections are left out."""
    begins, ends = F.col("text").rlike(START), F.col("text").rlike(TOTAL)
    section = F.when(begins, F.struct(F.col("line_no").alias("at"), F.regexp_extract("text", START, 1).alias("heap")))
    marks = lines.where(begins | ends).select("file", "line_no", section.alias("section"))
    size = lambda pattern: F.regexp_extract("text", pattern, 1).cast("long")
    told = lines.where(ends | F.col("text").rlike(CHUNK)).select(
        "file", "line_no", F.when(ends, size(TOTAL)).otherwise(size(CHUNK)).alias("bytes"),
        F.when(~ends, F.regexp_extract("text", CHUNK, 2)).alias("chunk_class"), F.when(~ends, F.regexp_extract("text", CHUNK, 3)).alias("purpose"))
    placed = asof_bracket(told, marks, ["file"], "line_no", "line_no", "section", bin_width=LINE_BIN, want_next=False)
    return placed.where("prev_id IS NOT NULL").select(
        "file", F.col("prev_id.at").alias("section"), F.col("prev_id.heap").alias("heap"), "bytes", "chunk_class", "purpose")


def chunks(lines: DataFrame) -> DataFrame:
    """The chunks of all sections."""
    return sectioned_lines(lines).where("chunk_class IS NOT NULL")
