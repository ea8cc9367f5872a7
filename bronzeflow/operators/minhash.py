"""Set similarity by MinHash signatures and banded locality-sensitive hashing.

Each set's signature is the minimum of ``k`` hash functions over its
members, computed by a partially aggregated group-by over (set, member)
rows, so no set is ever collected whole.  The fraction of equal signature
entries estimates the Jaccard similarity with standard error at most
``0.5 / sqrt(k)``.  Candidate pairs are sets agreeing on every entry of at
least one band; the band width is chosen so that a pair at the threshold
becomes a candidate with probability at least 0.999.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

NUM_HASHES = 256


def band_width(threshold: float, k: int = NUM_HASHES, recall: float = 0.999) -> int:
    """The widest band (fewest false candidates) that keeps the recall."""
    for r in range(16, 0, -1):
        b = k // r
        if 1.0 - (1.0 - max(threshold, 1e-9) ** r) ** b >= recall:
            return r
    return 1


def signatures(members: DataFrame, k: int = NUM_HASHES) -> DataFrame:
    """``set_id, h``: the k MinHashes of each set, all found in one aggregation."""
    hashes = [F.min(F.xxhash64(F.lit(i), F.col("member"))) for i in range(k)]
    return members.groupBy("set_id").agg(F.array(*hashes).alias("h"))


def similar_sets(members: DataFrame, threshold: float, k: int = NUM_HASHES) -> DataFrame:
    """Pairs ``set_a < set_b`` with estimated Jaccard at least ``threshold``.

    ``members`` holds distinct ``set_id, member`` rows.
    """
    checkpoint_root(members.sparkSession)
    sig = signatures(members, k).checkpoint()
    r = band_width(threshold, k)
    buckets = F.array(*[F.xxhash64(F.lit(b), F.slice("h", b * r + 1, r)) for b in range(k // r)])
    banded = sig.select("set_id", F.explode(buckets).alias("bucket"))
    a = banded.select(F.col("set_id").alias("set_a"), "bucket")
    b = banded.select(F.col("set_id").alias("set_b"), "bucket")
    candidates = a.join(b, "bucket").where(F.col("set_a") < F.col("set_b")).select("set_a", "set_b").distinct()
    both = candidates.join(sig.select(F.col("set_id").alias("set_a"), F.col("h").alias("ha")), "set_a").join(
        sig.select(F.col("set_id").alias("set_b"), F.col("h").alias("hb")), "set_b"
    )
    same = F.size(F.filter(F.zip_with("ha", "hb", lambda x, y: x == y), lambda x: x))
    return both.select("set_a", "set_b", (same / F.lit(k)).alias("jaccard")).where(F.col("jaccard") >= threshold)
