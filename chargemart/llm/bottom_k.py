"""Bottom-k sketches of word shingles, implemented entirely with native Spark expressions.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes: a uniform sample of the
shingles that is consistent across texts. Estimates have a standard error of at most about ``1 / sqrt(k)``
and are exact for sketches with fewer than ``k`` hashes. Only sketches built with the same ``k`` are comparable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargemart.llm.corpus import let, split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def compute_sketch(
    text: str | Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the case-insensitive sketch of a text.

    A text with fewer than ``shingle_words`` words forms a single shingle. A text with no words has an empty sketch.
    """

    def hash_shingles(word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_hashes) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, shingle_words))
        )
        return F.when(F.size(word_hashes) > 0, hashes).otherwise(
            F.array().cast("array<long>")
        )

    return _bottom_k(
        let(
            F.transform(split_words(F.lower(text)), lambda word: F.xxhash64(word)),
            hash_shingles,
        ),
        k,
    )


def union_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the exact sketch of the union of their shingle sets."""
    return _bottom_k(F.concat(left, right), k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Two empty sketches have a similarity of 1."""
    return _overlap_ratio(
        _filter_to_shared_threshold(F.array_union(left, right), left, right, k),
        F.array_intersect(left, right),
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles contained in ``reference``, or 1 if ``query`` is empty.

    Return null if the reference set is so much larger that no query hash falls within its sampling threshold.
    """
    sample = _filter_to_shared_threshold(query, query, reference, k)
    return F.when(
        (F.size(sample) > 0) | (F.size(query) == 0), _overlap_ratio(sample, reference)
    )


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th smallest hash (the KMV estimator)."""
    normalized_hash = F.array_max(sketch) / 2.0**64 + 0.5
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise(
        F.try_divide(F.lit(k - 1), normalized_hash)
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def add_sketches(
    docs_df: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    *,
    text_col: str = "text",
    sketch_col: str = "sketch",
) -> DataFrame:
    """Add or replace ``sketch_col`` with the sketch of each document's full text, without a shuffle.

    Null or empty text yields an empty sketch, and no sketch exceeds ``k`` hashes. Rows are processed
    independently, so duplicate rows and nulls in other columns are preserved. Empty input produces an empty result.
    """
    return docs_df.withColumn(sketch_col, compute_sketch(text_col, k, shingle_words))


def merge_sketches(
    sketches_df: DataFrame,
    group_col: str,
    k: int = SKETCH_SIZE,
    *,
    sketch_col: str = "sketch",
) -> DataFrame:
    """Merge sketches by ``group_col``, for example pages by book or documents by source.

    Each task emits at most ``k`` hashes per group, so heavily skewed groups are safe.
    Null keys form their own group. Null and empty sketches contribute no hashes.
    """
    hashes_df = sketches_df.select(
        F.col(group_col).alias("group"), F.explode_outer(sketch_col).alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k_df = hashes_df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return (
        bottom_k_df.groupBy("group")
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(group_col, sketch_col)
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _filter_to_shared_threshold(
    hashes: Column, left: Column, right: Column, k: int
) -> Column:
    """Keep the hashes at or below both sketches' thresholds, where membership in either sketch is exact."""
    thresholds = [
        F.when(F.size(sketch) >= k, F.array_max(sketch)) for sketch in (left, right)
    ]
    return let(
        F.least(*thresholds, F.lit(2**63 - 1)),
        lambda threshold: F.filter(hashes, lambda value: value <= threshold),
    )


def _overlap_ratio(sample: Column, reference: Column) -> Column:
    ratio = let(
        sample,
        lambda hashes: F.try_divide(
            F.size(F.array_intersect(hashes, reference)), F.size(hashes)
        ),
    )
    return F.when(reference.isNotNull(), F.coalesce(ratio, F.lit(1.0)))
