"""Near-duplicate detection using SimHash fingerprints and a Gray-order index.

Fingerprints are deduplicated first, so any number of exact duplicates becomes a single node. Two fingerprints
within Hamming distance ``d`` match on at least one of ``d + 1`` bit bands. Each band value defines a bucket,
which tasks search using the index. Oversized buckets are banded again on their remaining bits.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chargemart.llm.components import connected_components, union_components
from chargemart.llm.corpus import (
    chunked_udf,
    map_blocks,
    null_to_empty,
    hint_shuffle_hash,
    quoted,
    read_documents,
    row_key,
    unique_column_name,
    to_utf8_bytes,
)
from chargemart.llm.gray_index import GrayIndex
from chargemart.operators.joins import lookup_join
from chargemart.runtime import materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHINGLE_SEED = 42
BUCKET_ROWS = 1 << 15
VOTE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bitwise strict majority of its shingle hashes, after ASCII lowercasing."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return enough edges to connect all distinct ``fingerprint`` values within ``max_distance`` of each other.

    No task searches a bucket larger than ``bucket_rows``, and each bucket emits fewer edges than it has rows.
    """
    if not 0 <= max_distance < bucket_rows.bit_length():
        raise ValueError(
            "max_distance must be at least 0, and bucket_rows at least 2 ** max_distance"
        )
    pending = fingerprints.select(
        "fingerprint",
        F.lit(0).alias("bucket"),
        F.lit(list(range(64))).alias("free_bits"),
    )
    bucketed_dfs = []
    while True:
        banded = _split_into_bands(pending, max_distance + 1)
        oversized = materialize_to_parquet(
            banded.groupBy("bucket")
            .count()
            .filter(F.col("count") > bucket_rows)
            .select("bucket")
        )
        if oversized.isEmpty():
            break
        bucketed_dfs.append(
            lookup_join(
                banded, oversized, "bucket", "left_anti", spread_by="fingerprint"
            )
        )
        pending = materialize_to_parquet(
            lookup_join(
                banded, oversized, "bucket", "left_semi", spread_by="fingerprint"
            )
        )
    buckets = reduce(DataFrame.unionByName, bucketed_dfs, banded).select(
        "bucket", "fingerprint"
    )
    return map_blocks(
        buckets,
        "bucket",
        partial(_spanning_links, max_distance),
        "node long, root long",
        bucket_rows,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts get fingerprint 0 and are matched normally. A text shorter than ``shingle_words`` is a
    single shingle, and long texts are not truncated. Duplicate rows are preserved. ``component_id`` is null
    only if every id in the component is null. Other columns are dropped.
    """
    return _assign_components(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept. Ties, such as between duplicate rows, are broken by content.
    """
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    key_counts = materialize_to_parquet(
        members.groupBy("key", (F.col("key") == F.col("leader")).alias("leads")).count()
    )
    key_col = unique_column_name(docs, "row_key")
    rank_col = unique_column_name(docs, "rank")
    keyed = docs.withColumn(key_col, row_key(id_col, text_col))
    # Sort only if there are duplicate keys. Each task then emits one row per key, and the join reuses that shuffle.
    if not key_counts.filter(F.col("count") > 1).isEmpty():
        tiebreaker = F.to_json(F.struct(*map(quoted, docs.drop(text_col).columns)))
        ranked = keyed.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
        )
        keyed = ranked.filter(F.col(rank_col) == 1).drop(rank_col)
    canonical_keys = key_counts.filter("leads").select(F.col("key").alias(key_col))
    return keyed.join(hint_shuffle_hash(canonical_keys), key_col, "left_semi").drop(
        key_col
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group id."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, its component's smallest key (null ids last)."""

    def fingerprint_chunk(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                simhash(text, shingle_words) for text in to_utf8_bytes(texts)
            ]
        }

    fingerprint = chunked_udf(fingerprint_chunk, "fingerprint long")(
        null_to_empty(text_col)
    )["fingerprint"]
    fingerprinted = materialize_to_parquet(
        docs.select(
            row_key(id_col, text_col).alias("key"), fingerprint.alias("fingerprint")
        )
    )
    nulls_last = F.struct(F.isnull("key.id").alias("unnamed"), "key")
    nodes = materialize_to_parquet(
        fingerprinted.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )

    roots = connected_components(
        link_fingerprints(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    nodes = materialize_to_parquet(
        nodes.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    canonical_keys = lookup_join(
        nodes, nodes.groupBy("root").agg(F.min("first")["key"].alias("leader")), "root"
    )
    return lookup_join(
        fingerprinted, canonical_keys.select("fingerprint", "leader"), "fingerprint"
    )


def _split_into_bands(df: DataFrame, num_bands: int) -> DataFrame:
    """Split each bucket's free bits into bands round-robin, and assign each row to one sub-bucket per band."""
    df = df.withColumn("band", F.explode(F.lit(list(range(num_bands)))))
    band_bits = F.filter(
        "free_bits", lambda _, index: index % num_bands == F.col("band")
    )
    bit_values = F.transform(band_bits, lambda bit: F.getbit("fingerprint", bit))
    return df.select(
        "fingerprint",
        F.xxhash64("bucket", "band", bit_values).alias("bucket"),
        F.array_except("free_bits", band_bits).alias("free_bits"),
    )


def _spanning_links(max_distance: int, block: pa.RecordBatch) -> dict:
    """Return an edge from each non-root fingerprint to the root of its connected component within the block."""
    fingerprints = block["fingerprint"].to_numpy()
    roots = np.arange(len(fingerprints))
    for left, right in GrayIndex(
        fingerprints.view(np.uint64), block["bucket"].to_numpy()
    ).close_pairs(max_distance):
        roots = union_components(roots, left, right)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return {"node": fingerprints[non_roots], "root": fingerprints[roots[non_roots]]}
