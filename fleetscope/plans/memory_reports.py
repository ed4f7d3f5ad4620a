"""Reports on memory dumps: what fills each heap, in chunks of which size, and how complete the dumps are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import memory_dumps
from fleetscope.sources.tables import read_distinct

#: Width of a size band, and the last band, which takes everything larger.
BAND_BYTES, LAST_BAND = 1024, 10

_CHUNKS_SQL = r"""
WITH l AS (SELECT DISTINCT file, line_no, text FROM heap_dump_lines),
m AS (SELECT *, CASE WHEN text LIKE 'HEAP DUMP heap name=%' THEN line_no WHEN text LIKE 'Total heap size%' THEN -line_no END AS mark FROM l),
s AS (SELECT *, last_value(mark IGNORE NULLS) OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS section FROM m),
c AS (SELECT s.file, s.section, string_split(h.text, '"')[2] AS heap, s.text LIKE 'Total heap size%' AS is_total,
             regexp_extract(s.text, '= *([0-9]+)', 1)::BIGINT AS bytes,
             regexp_extract(s.text, 'sz= *[0-9]+ +([^ ]+)', 1) AS chunk_class, string_split(s.text, '"')[2] AS purpose
      FROM s JOIN l AS h ON h.file = s.file AND h.line_no = s.section
      WHERE s.section > 0 AND (s.text LIKE '% sz= %' OR s.text LIKE 'Total heap size%'))
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_distinct(spark, base_dir, "heap_dump_lines", ["text"])


def memory_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean size and number of memory chunks per heap, class and purpose."""
    return memory_dumps.chunks(_lines(spark, base_dir)).groupBy("heap", "chunk_class", "purpose").agg(
        F.sum("bytes").alias("total_bytes"), F.avg("bytes").alias("mean_bytes"), F.count("*").alias("chunks"))


MEMORY_BREAKDOWN_SQL = _CHUNKS_SQL + """
SELECT heap, chunk_class, purpose, sum(bytes) AS total_bytes, avg(bytes) AS mean_bytes, count(*) AS chunks
FROM c WHERE NOT is_total GROUP BY ALL
"""


def chunk_size_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memory chunks per heap, class and purpose in bands of one kilobyte.  Numbered purposes count as one."""
    purpose = F.when(F.col("purpose").contains("^"), F.concat(F.substring_index("purpose", "^", 1), F.lit("^"))).otherwise(F.col("purpose"))
    band = F.least(F.floor(F.col("bytes") / BAND_BYTES), F.lit(LAST_BAND)).cast("int")
    found = memory_dumps.chunks(_lines(spark, base_dir))
    return found.groupBy("heap", "chunk_class", purpose.alias("purpose"), band.alias("band")).agg(
        F.count("*").alias("chunks"), F.sum("bytes").alias("total_bytes"), F.min("bytes").alias("min_bytes"), F.max("bytes").alias("max_bytes"),
        F.floor(F.avg("bytes")).cast("long").alias("avg_bytes"))


CHUNK_SIZE_HISTOGRAM_SQL = _CHUNKS_SQL + """
SELECT heap, chunk_class, regexp_replace(purpose, '\\^.*', '^') AS purpose, least(bytes // 1024, 10)::INT AS band, count(*) AS chunks,
       sum(bytes) AS total_bytes, min(bytes) AS min_bytes, max(bytes) AS max_bytes, sum(bytes) // count(*) AS avg_bytes
FROM c WHERE NOT is_total GROUP BY 1, 2, 3, 4
"""


def heap_dump_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dumped heap: its chunks, their size and how much is free, beside the total that the dump states (NULL if it broke
    off before its total line)."""
    is_chunk = F.col("chunk_class").isNotNull()
    size = lambda which: F.coalesce(F.sum(F.when(which, F.col("bytes"))), F.lit(0))
    return memory_dumps.sectioned_lines(_lines(spark, base_dir)).groupBy("file", "section", "heap").agg(
        F.count_if(is_chunk).alias("chunks"), size(is_chunk).alias("listed_bytes"), size(F.col("chunk_class") == "free").alias("free_bytes"),
        F.max(F.when(~is_chunk, F.col("bytes"))).alias("stated_bytes"))


HEAP_DUMP_SUMMARY_SQL = _CHUNKS_SQL + """
SELECT file, section, heap, count(*) FILTER (WHERE NOT is_total) AS chunks, coalesce(sum(bytes) FILTER (WHERE NOT is_total), 0) AS listed_bytes,
       coalesce(sum(bytes) FILTER (WHERE chunk_class = 'free'), 0) AS free_bytes, max(bytes) FILTER (WHERE is_total) AS stated_bytes
FROM c GROUP BY file, section, heap
"""
