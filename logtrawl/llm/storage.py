"""Intermediate tables of long jobs, kept in the folder that the cluster shares."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrawl.sources.tables import run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table once below ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that outlive any executor, instead of
    computing the table again.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


FILTER_BITS = 24


def filter_bit(key: str) -> Column:
    """The place of a row's key in a bit string of ``2**FILTER_BITS`` bits."""
    return F.pmod(F.xxhash64(key), F.lit(1 << FILTER_BITS))


def filter_bits(rows: DataFrame, key: str) -> np.ndarray:
    """A bit string of fixed size (2 MB) with the bits of all keys set.

    A row whose bit is not set is certainly not among ``rows``; others must
    still be joined. So it saves work where few rows are wanted, and never
    changes a result.
    """
    bit = rows.select(filter_bit(key).alias("bit"))
    lines = bit.groupBy(F.floor(F.col("bit") / 32).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 32 as int))")).alias("bits"))
    out, table = np.zeros(1 << (FILTER_BITS - 5), np.uint32), lines.toArrow()
    out[table["at"].to_numpy()] = table["bits"].to_numpy()
    return out


def has_bit(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bits[places >> 5] >> (places & 31).astype(np.uint32)) & 1).astype(bool)
