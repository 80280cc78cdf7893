"""Near-duplicate clustering with min-max hash LSH, where every edge is verified against the full shingle sets.

1. Sketch every text in a single pass. Documents with identical shingle sets are linked to the one with the smallest
   doc_id, which becomes their representative.
2. Documents with the same band key share a bucket. Buckets with the same smallest doc_id form a candidate pool.
3. Partition each pool into tiles of bounded size. A task compares the sets in a tile exactly and emits one edge per
   document rather than all pairs. This resolves every pool that fits in one tile, which is nearly all of them.
4. For larger pools, only buckets that still span several components need a second pass. Each is assigned to the pool
   of its largest component, whose members need not be compared with each other. The remaining documents are compared
   with every pool member in some tile, unless they are pruned for having too many unique shingles. This keeps the work
   linear for a million near-duplicates, or a million texts that share one passage.

Bucket sizes are not capped and no candidate is dropped. Shingle sets are shuffled only for documents that share a
bucket, and only the final result remains on shared storage.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from topicloom.cluster import broadcast_if_small
from topicloom.llm.components import connected_components
from topicloom.llm.minmax_hash import Banding, compute_band_keys, compute_shingle_sets
from topicloom.llm.set_links import cluster_similar_sets
from topicloom.llm.slabs import derive_columns, lengths_to_offsets
from topicloom.llm.tables import store, new_table_path, temporary_tables, exclude_keys
from topicloom.sources.tables import write_table

TILE_SHINGLES = 1 << 19
# Fixed overhead added to each document's shingle count, which limits a tile to about a thousand documents.
_DOCUMENT_WEIGHT = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    percent: int = 80,
    shingle_size: int = 5,
    miss_rate: float = 1e-6,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text) and return doc_id, n_shingles, component_id and kept for each row.

    Two texts are linked if their sets of ``shingle_size``-word shingles have a Jaccard similarity of at least
    ``percent``. ``miss_rate`` is the LSH false negative probability for a pair exactly at the threshold; it is far
    lower for more similar pairs. component_id is the smallest doc_id in the connected component, and that document is
    the one kept.

    Texts that are null or have no words are never linked, nor are rows with a null id, whose component_id is null;
    both are kept. Rows that share an id count as one document, which can be linked through any of its texts. Long texts
    are not truncated, other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < percent <= 100 or shingle_size < 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "need a percentage from 1 to 100, a positive width, and a chance between 0 and 1"
        )
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    output_path = new_table_path(docs.sparkSession)
    with temporary_tables(docs.sparkSession):
        groups = _cluster_documents(
            texts,
            percent,
            shingle_size,
            Banding.for_similarity(percent / 100, miss_rate),
            tile_shingles,
        )
        return write_table(groups, output_path, "groups")


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, shingle_size: int = 5
) -> DataFrame:
    """Deduplicate ``docs`` to one row per group from ``find_near_duplicate_groups``, preserving all columns.

    Rows with a null id are always kept. If a kept id has several rows, the one with the smallest row hash is chosen.
    """
    groups = find_near_duplicate_groups(docs, percent, shingle_size).filter(
        col("doc_id").isNotNull()
    )
    id_counts = groups.groupBy("doc_id", "kept").count()
    dropped_or_repeated = store(
        id_counts.filter(~col("kept") | (col("count") > 1)), "dropped_or_repeated"
    )
    unique_docs = exclude_keys(
        docs, col("doc_id"), dropped_or_repeated.select("doc_id")
    )
    repeated_ids = dropped_or_repeated.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        broadcast_if_small(repeated_ids), "doc_id", "left_semi"
    )
    deduplicated = rows.groupBy("doc_id").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _cluster_documents(
    texts: DataFrame,
    percent: int,
    shingle_size: int,
    banding: Banding,
    tile_shingles: int,
) -> DataFrame:
    sketches = store(_compute_sketches(texts, shingle_size, banding), "sketches")
    exact_edges, representatives = _split_exact_duplicates(
        sketches.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    )

    buckets = store(_find_candidate_buckets(representatives), "buckets")
    members = store(
        buckets.select("pool", "doc_id", "weight").distinct(), "pool_members"
    )
    shingle_sets = store(
        _shingle_candidates(texts, members, shingle_size), "shingle_sets"
    )
    pools = store(
        members.groupBy("pool").agg(
            _count_tiles(col("weight"), tile_shingles).alias("n_tiles")
        ),
        "pools",
    )
    edges = store(
        _verify_candidates(
            _assign_initial_tiles(members, pools), shingle_sets, percent
        ),
        "links",
    )

    multi_tile_pools = pools.filter(col("n_tiles") > 1).select("pool")
    if not multi_tile_pools.isEmpty():
        edges = connected_components(edges)
        unresolved = _find_unresolved_members(
            buckets.join(broadcast_if_small(multi_tile_pools), "pool", "left_semi"),
            edges,
        )
        if not unresolved.isEmpty():
            candidates = store(
                _prune_low_overlap_members(unresolved, shingle_sets, percent),
                "pool_members",
            )
            edges = edges.union(
                _verify_candidates(
                    _assign_remaining_tiles(candidates, tile_shingles),
                    shingle_sets,
                    percent,
                )
            )

    components = connected_components(edges.union(exact_edges)).toDF("doc_id", "root")
    clustered = sketches.select("doc_id", "n_shingles").join(
        broadcast_if_small(components), "doc_id", "left"
    )
    component_id = coalesce("root", "doc_id").alias("component_id")
    return clustered.select(
        "doc_id", "n_shingles", component_id, col("root").isNull().alias("kept")
    )


def _compute_sketches(
    texts: DataFrame, shingle_size: int, banding: Banding
) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> list:
        shingle_sets = compute_shingle_sets(chunk, shingle_size)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        band_keys = compute_band_keys(
            [shingles for shingles in shingle_sets if len(shingles)], banding
        )
        bands = pa.ListArray.from_arrays(
            lengths_to_offsets(banding.bands * (sizes > 0)), band_keys.ravel()
        )
        return [
            sizes,
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            bands,
        ]

    return derive_columns(
        texts,
        "text",
        sketch_chunk,
        "n_shingles bigint, digest binary, bands array<bigint>",
    )


def _split_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges to the smallest doc_id with an identical shingle set, and the sketches of those representatives."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    representative_ids = store(
        id_ranges.filter(col("first") < col("last")).drop("last"), "first_copies"
    )
    joined = sketches.join(broadcast_if_small(representative_ids), "digest", "left")
    is_representative = col("doc_id") == coalesce("first", "doc_id")
    return joined.filter(~is_representative).select("doc_id", "first"), joined.filter(
        is_representative
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return bucket, doc_id, weight and pool for each member of a bucket with more than one document."""
    weight = (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    entries = sketches.select(explode("bands").alias("bucket"), "doc_id", weight)
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pool"), F.max("doc_id").alias("last")
    )
    shared_buckets = store(
        id_ranges.filter(col("pool") < col("last")).drop("last"), "shared_buckets"
    )
    return entries.join(broadcast_if_small(shared_buckets), "bucket")


def _shingle_candidates(
    texts: DataFrame, members: DataFrame, shingle_size: int
) -> DataFrame:
    candidates = texts.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    return derive_columns(
        candidates,
        "text",
        lambda chunk: [compute_shingle_sets(chunk, shingle_size)],
        "shingles array<bigint>",
    )


def _count_tiles(weight: Column, tile_shingles: int) -> Column:
    """Count the tiles needed for documents with a non-null weight, capped at one tile per two documents."""
    required_tiles = ceil(coalesce(F.sum(weight), lit(0)) / tile_shingles)
    return least(required_tiles, ceil(count(weight) / 2)).cast("int")


def _hash_to_tile(n_tiles: Column) -> Column:
    return pmod(F.hash("pool", "doc_id"), n_tiles)


def _assign_initial_tiles(members: DataFrame, pools: DataFrame) -> DataFrame:
    """Hash-partition each pool into tiles, replicating the member with the smallest doc_id to every tile."""
    n_tiles = col("n_tiles")
    all_tiles = sequence(lit(0), n_tiles - 1)
    tiles = when(col("doc_id") == col("pool"), all_tiles).otherwise(
        array(_hash_to_tile(n_tiles))
    )
    return members.join(broadcast_if_small(pools), "pool").select(
        "pool", "doc_id", tiles.alias("tiles")
    )


def _find_unresolved_members(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return pool, doc_id, weight and is_main for members of buckets that span several components.

    The pool id is the root of the bucket's largest (main) component.
    """
    component_sizes = store(components.groupBy("root").count(), "group_sizes")
    with_roots = buckets.drop("pool").join(
        broadcast_if_small(components.toDF("doc_id", "root")), "doc_id", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "doc_id"))
    bucket_stats = (
        with_roots.join(broadcast_if_small(component_sizes), "root", "left")
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "root"))["root"].alias("pool"),
            (F.min("root") < F.max("root")).alias("is_open"),
        )
    )
    unresolved_buckets = store(
        bucket_stats.filter("is_open").drop("is_open"), "open_buckets"
    )
    members = with_roots.join(broadcast_if_small(unresolved_buckets), "bucket")
    is_main = (col("root") == col("pool")).alias("is_main")
    return store(
        members.select("pool", "doc_id", "weight", is_main).distinct(), "pool_members"
    )


def _prune_low_overlap_members(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Drop documents that share too few shingles with all other members combined to reach the similarity threshold."""
    member_sets = shingle_sets.join(
        broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )
    shingles = member_sets.select("doc_id", explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    )
    unique_counts = (
        shingle_counts.filter(col("n") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("n_alone"))
    )
    # For an id with several texts, conservatively assume that all its shared shingles are in the shortest one.
    set_size = size("shingles")
    doc_sizes = member_sets.groupBy("doc_id").agg(
        F.sum(set_size).alias("total"), F.min(set_size).alias("least")
    )
    has_low_overlap = 100 * (col("total") - col("n_alone")) < percent * col(
        "least"
    ).cast("long")
    return members.join(
        unique_counts.join(doc_sizes, "doc_id").filter(has_low_overlap),
        "doc_id",
        "left_anti",
    )


def _assign_remaining_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each pool into blocks and assign one tile per block pair, skipping pairs within the main component.

    Members outside the main component go to blocks 0 to n_other - 1, and the main component fills the remaining blocks.
    """
    weight, is_main, n_main, n_other = map(
        col, ("weight", "is_main", "n_main", "n_other")
    )
    pools = members.groupBy("pool").agg(
        _count_tiles(when(is_main, weight), tile_shingles // 2).alias("n_main"),
        _count_tiles(when(~is_main, weight), tile_shingles // 2).alias("n_other"),
    )
    block = when(is_main, n_other + _hash_to_tile(n_main)).otherwise(
        _hash_to_tile(n_other)
    )
    paired_blocks = sequence(
        lit(0), when(is_main, n_other).otherwise(n_other + n_main) - 1
    )
    tiles = transform(
        paired_blocks,
        lambda other: least(block, other).cast("long") * 2**32 + greatest(block, other),
    )
    with_block_counts = members.join(
        broadcast_if_small(store(pools.filter(n_other > 0), "pools")), "pool"
    )
    return with_block_counts.select("pool", "doc_id", tiles.alias("tiles"))


def _verify_candidates(
    assignments: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Compare full shingle sets per tile and link each document to the smallest doc_id in its tile-local component."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
        roots = ids[
            cluster_similar_sets(
                pc.list_flatten(tile["shingles"]).to_numpy(), sizes, percent
            )
        ]
        return pa.table({"node": ids[ids != roots], "root": roots[ids != roots]})

    assigned_sets = shingle_sets.join(
        broadcast_if_small(store(assignments, "tiles")), "doc_id"
    )
    tiles = assigned_sets.select(
        "pool", explode("tiles").alias("tile"), "doc_id", "shingles"
    )
    return tiles.groupBy("pool", "tile").applyInArrow(
        find_tile_edges, "node bigint, root bigint"
    )
