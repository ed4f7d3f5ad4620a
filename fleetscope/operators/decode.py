"""Decoding packed values: hexadecimal flag masks and repeated XML elements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flag_counts(df: DataFrame, hex_col: str, bits: int = 64) -> DataFrame:
    """How often each bit (0 = least significant) is set across a column of hexadecimal masks.

    Each mask is expanded to its set bits only, so work follows the number of
    set bits, not the mask width; invalid or NULL masks count as no bits.
    """
    digits = F.reverse(F.conv(F.col(hex_col), 16, 2))
    positions = F.sequence(F.lit(0), F.lit(bits - 1))
    set_bits = F.filter(positions, lambda b: F.substring(digits, b + 1, F.lit(1)) == "1")
    # One pass: every mask yields its set bits, or one NULL bit when none is set;
    # the first element of each mask also counts the mask itself.
    rows = df.select(F.posexplode_outer(set_bits).alias("pos", "bit"))
    g = rows.groupBy("bit").agg(F.count("bit").alias("times_set"),
                                F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("_masks"))
    masks = F.sum("_masks").over(Window.partitionBy())
    out = g.select("bit", "times_set", masks.alias("masks")).where(F.col("bit").isNotNull())
    return out.select(F.col("bit").cast("int").alias("bit"), "times_set", "masks",
                      (F.lit(100.0) * F.col("times_set") / F.col("masks")).alias("pct_set"))


def xml_to_rows(df: DataFrame, xml_col: str, keys: list[str], row_tag_schema: str, array_field: str) -> DataFrame:
    """Repeated XML elements of ``xml_col`` as typed rows, one per element, keyed by ``keys``.

    ``row_tag_schema`` is the DDL schema of the document root, with
    ``array_field`` the repeated element.
    """
    parsed = df.select(*keys, F.from_xml(F.col(xml_col), row_tag_schema).alias("_doc"))
    return parsed.select(*keys, F.posexplode(F.col(f"_doc.{array_field}")).alias("element_no", "_e")).select(
        *keys, (F.col("element_no") + 1).cast("int").alias("element_no"), "_e.*")
