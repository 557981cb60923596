"""Document fingerprints by consistent weighted sampling, using only Spark SQL expressions.

A text is modelled as a set of terms weighted by term frequency. Each sample in a fingerprint selects
a term and a level below its weight, such that two texts produce the same sample with probability
equal to their generalised Jaccard similarity: the sum of minimum weights over the sum of maximums.

The sampler is Ioffe's (Improved Consistent Sampling, Weighted Minhash and L1 Sketching, 2010). For
each term it draws r and c from Gamma(2, 1) and b from Uniform(0, 1), computes the level
t = floor(ln(weight) / r + b), and selects the term that minimises a = c * exp(-r * (t - b + 1)).
"""

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.scripts import UNSPACED_SCRIPT_PATTERN

# Hex digits kept per sample. Different samples collide with probability 1 in 65,536.
_DIGITS = 4

# Term delimiters, in addition to whitespace.
_PUNCTUATION = r".,;:!?\"()\[\]"


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64, seed: int = 0
) -> DataFrame:
    """Return the `keys` and the `fingerprint` of each full `text`. Other columns are ignored.

    Terms are lowercased tokens split on whitespace and sentence punctuation, or character bigrams
    in scripts without spaces. A text with no terms, such as a null or empty one, is treated as a
    single empty term. Null keys are allowed. Rows with the same keys and text are deduplicated, and
    empty input gives empty output.

    Terms are sampled map-side, so only fingerprints are shuffled. Up to about 90 samples fit in
    whole-stage codegen; for more, increase `spark.sql.codegen.maxFields`.
    """
    if samples < 1:
        raise ValueError("a fingerprint needs at least one sample")
    text = F.coalesce("text", F.lit(""))
    segmented = F.regexp_replace(
        text, f"{UNSPACED_SCRIPT_PATTERN}(?=({UNSPACED_SCRIPT_PATTERN}?))", " $0$1 "
    )
    words = F.array_remove(F.split(F.lower(segmented), rf"[\s{_PUNCTUATION}]+"), "")
    aliased_keys = [F.col(key).alias(f"key_{n}") for n, key in enumerate(keys)]
    group_keys = [*(f"key_{n}" for n in range(len(keys))), "text_hash"]
    hashed = docs.select(
        *aliased_keys,
        F.xxhash64(text).alias("text_hash"),
        F.sort_array(F.transform(words, lambda word: F.xxhash64(word))).alias("terms"),
    )

    # Terms are sorted, so a term's weight is its run length: the gap between consecutive run ends.
    run_ends = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size("terms"), F.lit(1))),
        lambda end: F.coalesce(
            F.get("terms", end - 1) != F.get("terms", end), F.lit(True)
        ),
    )
    runs = hashed.withColumn("ends", run_ends).select(
        "*", F.posexplode_outer("ends").alias("n", "end")
    )
    previous_end = F.coalesce(F.get("ends", F.col("n") - 1), F.lit(0))
    weighted = runs.select(
        *group_keys,
        F.coalesce(F.get("terms", F.col("end") - 1), F.lit(0)).alias("term"),
        (F.col("end") - previous_end).cast("double").alias("weight"),
    )

    rng = random.Random(seed)
    sampled = weighted.groupBy(*group_keys).agg(
        *[
            F.expr(f"max({_sample_priority_sql(rng)})").alias(f"sample_{n}")
            for n in range(samples)
        ]
    )
    hex_samples = F.transform(
        F.array(*[f"sample_{n}" for n in range(samples)]),
        lambda sample: F.lpad(
            F.hex(F.pmod(F.xxhash64(sample), F.lit(16**_DIGITS))), _DIGITS, "0"
        ),
    )
    return sampled.select(
        *[F.col(alias).alias(key) for alias, key in zip(group_keys, keys)],
        F.lower(F.array_join(hex_samples, "")).alias("fingerprint"),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null.

    This estimates the generalised Jaccard similarity of the underlying texts.
    """
    left_samples, right_samples = (
        F.regexp_extract_all(col, F.lit("." * _DIGITS), 0) for col in (left, right)
    )
    matches = F.array_remove(
        F.zip_with(left_samples, right_samples, lambda a, b: a == b), False
    )
    return F.array_size(matches) * _DIGITS / F.length(left)


def _sample_priority_sql(rng: random.Random) -> str:
    """Build the SQL expression for exp(-a) of one sample. Its value identifies the (term, level) pair.

    The gamma variates are derived from four uniform hashes, so most terms need no logarithm:
    c = -ln(v * w), and the ratio s = ln(v) / ln(v * w) is uniform and independent of c. Likewise,
    r = -ln(u * s) and b = ln(u) / ln(u * s). Then a = -ln(v) * exp(-r * t), which depends only on v
    at level 0, and therefore for every term that occurs once.
    """
    u, v, w = (
        f"((shiftrightunsigned(xxhash64(term ^ {rng.getrandbits(63)}L), 12) + 0.5D) * {2**-52}D)"
        for _ in range(3)
    )
    decay = f"({u} * log({v} * {w}, {v}))"
    level = f"floor(log({decay}, {u} / weight))"
    at_level_zero = f"weight = 1 OR pow({v}, weight - 1) > {w}"
    return f"if({at_level_zero}, {v}, pow({v}, pow({decay}, {level})))"
