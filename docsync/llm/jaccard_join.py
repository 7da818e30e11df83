"""Self-join documents on the Jaccard similarity of their word n-grams.

1. Documents with identical n-gram sets are deduplicated into one *text* with a copy count.
2. Texts are shuffled by MinHash band. Texts in the same LSH *bucket* are candidates.
3. Candidate pairs are never materialized as rows. Texts are grouped by the smallest id they share
   a bucket with, forming *families* of near-duplicates that are split into *blocks* of bounded
   size. A *tile* is a pair of blocks. Each text is replicated to the tiles that pair its own block
   with the blocks of every family in which it has a candidate.
4. Each tile verifies its pairs against their full n-gram sets. A pair occurs in only one tile,
   however many bands it shares, so tiles return just a link count and a spanning edge per text.

The *core* of a large family is the set of texts within half the maximum Jaccard distance of its
consensus n-gram set. The triangle inequality guarantees that they all match, so their links are
counted without pairwise comparison. Only large families of loosely similar texts cost quadratic time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    iter_group_chunks,
    sanitize_text,
)
from docsync.llm.components import find_component_roots, find_local_roots
from docsync.llm.corpus import disable_broadcast, deduplicate_by_id
from docsync.llm.minhash import Banding, Shingling, compute_intersection_sizes
from docsync.operators.sizing import repartition_by_keys
from docsync.operators.skew import skew_join
from docsync.workspace import stage, stage_with_metrics, stage_outcome

# A text's weight is its n-gram count plus a constant, which caps both bytes and rows per block.
BLOCK_WEIGHT = 500_000
TEXT_WEIGHT = 500

_CONSENSUS_SAMPLE_SIZE = 7


def _compute_signatures(
    shingling: Shingling, banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "text"):
        shingle_sets = shingling.sets(chunk["text"])
        band_hashes = banding.band_hashes(shingle_sets).ravel()
        yield {
            "id": chunk["id"],
            "digest": [xxhash.xxh3_128_digest(ngrams) for ngrams in shingle_sets],
            "size": [len(ngrams) for ngrams in shingle_sets],
            "bands": pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * banding.bands, band_hashes
            ),
        }


def _build_shingle_sets(
    texts: pa.RecordBatch, shingling: Shingling
) -> list[np.ndarray]:
    return [
        ngrams
        for chunk in iter_chunks([texts], "text")
        for ngrams in shingling.sets(chunk["text"])
    ]


def _find_core_texts(
    shingling: Shingling, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the core texts of each block. All blocks of a family use the same consensus sample."""
    for chunk, block_offsets in iter_group_chunks(batches, "block", "text"):
        shingle_sets, core_rows = _build_shingle_sets(chunk, shingling), []
        is_sample = chunk["is_voter"].to_numpy(zero_copy_only=False)
        for rows in np.split(np.arange(len(chunk)), block_offsets[1:-1]):
            sample_sets = [shingle_sets[row] for row in rows[is_sample[rows]]]
            ngrams, counts = np.unique(np.concatenate(sample_sets), return_counts=True)
            consensus = ngrams[2 * counts > len(sample_sets)]
            for row in rows[~is_sample[rows]]:
                overlap = len(
                    np.intersect1d(shingle_sets[row], consensus, assume_unique=True)
                )
                if 2 * overlap > (1 + threshold) * (
                    len(shingle_sets[row]) + len(consensus) - overlap
                ):
                    core_rows.append(row)
        yield {
            name: chunk[name].to_numpy()[core_rows]
            for name in ("id", "family", "copies")
        }


def _find_similar_pairs(
    shingle_sets: list[np.ndarray],
    block: np.ndarray,
    other_block: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the distinct pairs in a tile that meet the Jaccard threshold."""
    left = np.flatnonzero(block <= other_block)
    right = np.flatnonzero(block >= other_block)
    sizes = np.array([len(ngrams) for ngrams in shingle_sets])
    overlaps = compute_intersection_sizes(shingle_sets, left, right)
    rows, columns = np.nonzero(
        overlaps / (sizes[left, None] + sizes[right] - overlaps) >= threshold
    )
    src, dst = left[rows], right[columns]
    is_canonical = (block[src] != block[dst]) | (src < dst)
    return src[is_canonical], dst[is_canonical]


def _verify_candidates(
    shingling: Shingling, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk, tile_offsets in iter_group_chunks(batches, "tile", "text"):
        shingle_sets = _build_shingle_sets(chunk, shingling)
        ids, copies, block, other_block = (
            chunk[name].to_numpy() for name in ("id", "copies", "block", "other")
        )
        link_counts = np.zeros(len(ids), np.int64)
        roots = ids.copy()
        for start, end in pairwise(tile_offsets):
            tile = slice(start, end)
            src, dst = _find_similar_pairs(
                shingle_sets[tile], block[tile], other_block[tile], threshold
            )
            np.add.at(link_counts[tile], src, copies[tile][dst])
            np.add.at(link_counts[tile], dst, copies[tile][src])
            roots[tile] = ids[tile][find_local_roots(end - start, src, dst)]
        yield {
            "id": ids[link_counts > 0],
            "root": roots[link_counts > 0],
            "links": link_counts[link_counts > 0],
        }


def _candidates(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each text's non-singleton buckets with their size (`members`) and min id (`leader`)."""
    representatives = texts.select(F.col("first").alias("id"), "copies")
    banded = stage(
        representatives.join(disable_broadcast(sketches.drop("digest")), "id")
    ).select("id", "copies", "size", F.explode("bands").alias("bucket"))
    bucket_stats = banded.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("id").alias("leader")
    )
    return skew_join(
        banded, stage(bucket_stats.filter("members > 1")), "bucket", "members"
    )


def _block_key_expr(
    family_col: str, part_expr: str = "pmod(xxhash64(id), blocks)"
) -> str:
    return f"xxhash64({family_col}, {part_expr})"


def _get_candidate_members(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each `text` that has candidates, with its `copies`, `weight` and `family`."""
    return (
        candidates.groupBy(
            "id", "copies", (F.col("size") + TEXT_WEIGHT).alias("weight")
        )
        .agg(F.min("leader").alias("family"))
        .join(disable_broadcast(docs), "id")
    )


def _find_cores(
    members: DataFrame, shingling: Shingling, threshold: float, block_weight: int
) -> DataFrame:
    """Return `id`, `root` and `links` within the cores of families that exceed `block_weight`."""
    sample_exprs = (
        F.min_by("id", F.xxhash64("id", F.lit(seed)))
        for seed in range(_CONSENSUS_SAMPLE_SIZE)
    )
    large_families, metrics = stage_with_metrics(
        members.groupBy("family")
        .agg(
            F.count("*").alias("members"),
            F.ceil(F.sum("weight") / block_weight).alias("blocks"),
            F.array_distinct(F.array(*sample_exprs)).alias("voters"),
        )
        .filter(f"blocks > 1 AND members > blocks * {_CONSENSUS_SAMPLE_SIZE}")
    )
    if not metrics["rows"]:
        return members.limit(0).selectExpr("id", "id AS root", "0L AS links")
    core_candidates = skew_join(
        members, large_families.drop("voters"), "family", "members"
    ).selectExpr(
        f"{_block_key_expr('family')} AS block", "false AS is_voter", *members.columns
    )
    samples = (
        large_families.selectExpr("explode(voters) AS id", "blocks")
        .selectExpr("id", "explode(sequence(0L, blocks - 1)) AS part")
        .join(members, "id")
        .selectExpr(_block_key_expr("family", "part"), "true", *members.columns)
    )
    cores = stage(
        map_batches(
            repartition_by_keys(
                core_candidates.union(samples), ["block"]
            ).sortWithinPartitions("block"),
            partial(_find_core_texts, shingling, threshold),
            "id long, family long, copies long",
        )
    )
    core_stats = cores.groupBy("family").agg(
        F.count("*").alias("members"),
        F.min("id").alias("root"),
        F.sum("copies").alias("total"),
    )
    return stage(
        skew_join(cores, stage(core_stats), "family", "members").selectExpr(
            "id", "root", "total - copies AS links"
        )
    )


def _assign_blocks(
    members: DataFrame, cores: DataFrame, block_weight: int
) -> DataFrame:
    """Assign each member a `block` out of its family's `blocks`. Each core is a separate `family`."""
    texts, metrics = stage_with_metrics(
        members.join(cores, "id", "left").selectExpr(
            "id",
            "weight",
            "root IS NOT NULL AS in_core",
            "xxhash64(family, in_core) AS family",
        ),
        weight=F.sum("weight"),
    )
    # Split families heavier than the average task load more finely, up to a few tiles per task.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    relative_load = F.floor(
        F.sum("weight") * (num_partitions / (metrics["weight"] or 1))
    )
    min_blocks = F.least(relative_load, F.lit(2 * math.isqrt(num_partitions)))
    target_blocks = F.greatest(F.ceil(F.sum("weight") / block_weight), min_blocks)
    family_stats = texts.groupBy("family").agg(
        F.count("*").alias("members"),
        F.least(target_blocks, F.count("*")).alias("blocks"),
    )
    return skew_join(texts, stage(family_stats), "family", "members").selectExpr(
        "id", "family", "blocks", "in_core", f"{_block_key_expr('family')} AS block"
    )


def _visits(candidates: DataFrame, seats: DataFrame) -> DataFrame:
    """Pair each text and its `block` with every `other` block it must be compared against."""
    assigned = stage(candidates.select("id", "bucket").join(seats, "id"))
    bucket_families = stage(
        assigned.selectExpr("bucket", "family AS near", "blocks").distinct()
    )
    return (
        assigned.drop("blocks")
        .join(bucket_families, "bucket")
        .filter("near <> family OR NOT in_core")
        .select("id", "block", "near", "blocks")
        .distinct()
        .selectExpr("*", "explode(sequence(0L, blocks - 1)) AS part")
        .selectExpr("id", "block", f"{_block_key_expr('near', 'part')} AS other")
    )


def compute_similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingling: Shingling = Shingling(),
    recall: float = 0.99999,
    max_hashes: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least `threshold`.

    Returns one row per document: its integer id; `class_id`, the smallest id in its connected
    component; and `n_links`, the number of other documents it matches, including exact duplicates.
    LSH bands and rows are chosen within `max_hashes` so that a pair exactly at the threshold is
    found with probability `recall`, and more similar pairs with higher probability. Verification
    removes all false positives.

    Texts that are null or contain no words match nothing. Texts are never truncated. Rows are
    deduplicated by id, keeping the maximum text, and rows with a null id are dropped. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    banding = Banding.for_recall(threshold, recall, max_hashes)
    docs = docs.select(
        F.col(id_col).cast("long").alias("id"), sanitize_text(text_col).alias("text")
    )
    docs = deduplicate_by_id(docs.filter("id IS NOT NULL"), "id", "text")

    def build_classes() -> DataFrame:
        sketch_fn = partial(_compute_signatures, shingling, banding)
        sketches = stage(
            map_batches(
                docs, sketch_fn, "id long, digest binary, size long, bands array<long>"
            )
        )
        non_empty_docs = sketches.filter("size > 0").select("id", "digest")
        distinct_texts = stage(
            non_empty_docs.groupBy("digest").agg(
                F.min("id").alias("first"), F.count("*").alias("copies")
            )
        )
        candidates = stage_outcome(
            spark, partial(_candidates, sketches, distinct_texts)
        )
        members = stage(_get_candidate_members(candidates, docs))
        cores = _find_cores(members, shingling, threshold, block_weight)
        block_pairs = _visits(candidates, _assign_blocks(members, cores, block_weight))
        tiles = block_pairs.join(members, "id").withColumn(
            "tile", F.expr("xxhash64(least(block, other), greatest(block, other))")
        )
        verified = stage(
            map_batches(
                repartition_by_keys(tiles, ["tile"]).sortWithinPartitions("tile", "id"),
                partial(_verify_candidates, shingling, threshold),
                "id long, root long, links long",
            )
        ).union(cores)
        link_counts = verified.groupBy(F.col("id").alias("first")).agg(
            F.sum("links").alias("links")
        )
        roots = find_component_roots(verified.select("id", "root")).withColumnRenamed(
            "node", "first"
        )
        classes = stage(
            distinct_texts.join(link_counts, "first", "left").join(
                roots, "first", "left"
            )
        )
        return (
            skew_join(non_empty_docs, classes, "digest", "copies")
            .selectExpr(
                "id",
                "coalesce(root, first) AS class_id",
                "coalesce(links, 0) + copies - 1 AS n_links",
            )
            .union(sketches.filter("size = 0").selectExpr("id", "id AS class_id", "0L"))
        )

    return stage_outcome(spark, build_classes).withColumnRenamed("id", id_col)


def keep_representatives(
    docs: DataFrame, classes: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Drop the rows of `docs` that `classes` marks as duplicates of another document."""
    duplicates = disable_broadcast(classes.filter(F.col(id_col) != F.col("class_id")))
    return docs.join(duplicates, docs[id_col] == duplicates[id_col], "left_anti")
