"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; a bit is set when it is set in over half
of the hashes of the document's word shingles. Documents whose fingerprints
differ in few bits are linked.

All work between documents runs over distinct fingerprints, so a group of
exact copies, however large, takes part once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrid.llm.common import new_name, stored
from skillgrid.llm.components import connected_components
from skillgrid.llm.fingerprint_links import fingerprint_links

HASH_SEED = 42
#: Shingles hashed at a time, which bounds the memory a very long text takes.
SHINGLES_AT_ONCE = 1 << 18

_LOWER = bytes.maketrans(bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("a"), ord("z") + 1)))


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; no words give zero.

    A-Z are lower-cased, words are split at ASCII white space, and a text with
    fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        stop = min(n, start + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                           for i in range(start, stop)], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (bigint) of each row of `docs` (doc_id, text, ...)."""
    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    component_id is the smallest doc_id that links of at most `max_bits`
    differing bits reach, itself included. Null and empty texts share the
    fingerprint zero and so one component. Rows with a null doc_id take part,
    but never name a component; repeated rows are returned as often as given.
    Other columns of `docs` are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words))
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    reached = connected_components(fingerprint_links(first.select("fingerprint"), max_bits))
    linked = first.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """`docs` with one document of each near-duplicate group, the one with the smallest doc_id.

    A doc_id that occurs in several rows counts as one document, of which the
    row with the first text stays. Rows with a null doc_id cannot be told apart and stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    key = new_name(docs.columns, "kept_id")
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(key)).distinct()
    place = new_name(docs.columns, "place")
    others = F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("doc_id", "text")], F.lit(0).alias(place)))
    same_id = Window.partitionBy("doc_id").orderBy("text", others)
    survivors = (docs.join(kept, F.col("doc_id") == F.col(key), "left_semi")
                 .withColumn(place, F.row_number().over(same_id)).where(F.col(place) == 1).drop(place))
    return survivors.unionByName(docs.where(F.col("doc_id").isNull()))
