"""Finding fingerprints of 64 bits that differ in few of them, without comparing all pairs.

Fingerprints are cut into blocks, three more than bits may differ, so that a
pair to be found agrees on three blocks at least and meets under the key that
those three form. Such a key has 32 bits or more, which keeps chance meetings
rare even among billions of fingerprints. Every meeting is then checked by its
Hamming distance.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS_IN_KEY = 3


def _block_masks(blocks: int) -> list[int]:
    """Signed masks of each choice of BLOCKS_IN_KEY among `blocks` blocks of the 64 bits."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, BLOCKS_IN_KEY)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs a < b of the distinct fingerprints that differ in at most `max_bits` bits.

    A pair that agrees on more than three blocks is returned several times.
    """
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _block_masks(max_bits + BLOCKS_IN_KEY)])
    keyed = distinct.select("fingerprint", F.posexplode(keys).alias("choice", "block"))
    a = keyed.withColumnRenamed("fingerprint", "a")
    b = keyed.withColumnRenamed("fingerprint", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (a.join(b, ["block", "choice"]).where((F.col("a") < F.col("b")) & close).select("a", "b"))
