"""State codes, macro-regions and their lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.values import normalized_code
from tally.operators.joins import lookup_join


def with_region(df: DataFrame, state_regions: DataFrame, state_col: str = "SG_UF",
                keep_unknown: bool = False, region_col: str = "REGIAO") -> DataFrame:
    """Add the macro-region of an exactly matching state code.

    An unknown code (lower case, padded, empty, null, ``XX``) gives a null
    region, or the code itself with ``keep_unknown``. Callers aggregate first,
    so this joins a few hundred rows, never the raw extract.
    """
    regions = state_regions.select(F.col("SG_UF").alias("_code"), F.col("REGIAO").alias("_region"))
    joined = df.join(regions, df[state_col] == regions["_code"], "left")
    region = F.coalesce(F.col("_region"), F.col(state_col)) if keep_unknown else F.col("_region")
    return joined.withColumn(region_col, region).drop("_code", "_region")


def with_clean_state(df: DataFrame, state_regions: DataFrame, state_col: str = "SG_UF",
                     out_col: str = "SG_UF_CLEAN") -> DataFrame:
    """Add the trimmed, upper-cased state code when it is a known code, else null.

    The code table is broadcast behind a row-count check, so this may be
    applied to raw extract rows without shuffling them.
    """
    codes = state_regions.select(F.col("SG_UF").alias("_known"))
    keyed = df.withColumn("_norm", normalized_code(state_col))
    joined = lookup_join(keyed, codes, keyed["_norm"] == codes["_known"], "left")
    return joined.withColumn(out_col, F.col("_known")).drop("_norm", "_known")


def is_known_state(df: DataFrame, state_regions: DataFrame, state_col: str = "SG_UF",
                   out_col: str = "_known_state") -> DataFrame:
    """Add a boolean column: the code exactly matches a known state."""
    codes = state_regions.select(F.col("SG_UF").alias("_k"))
    joined = df.join(codes, df[state_col] == codes["_k"], "left")
    return joined.withColumn(out_col, F.col("_k").isNotNull()).drop("_k")
