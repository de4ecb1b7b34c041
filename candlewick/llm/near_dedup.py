"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents whose sketches match on a band share a *bucket*. Candidate pairs are never enumerated.
Instead, candidates are partitioned into *tiles* of bounded size. Within a tile, one matrix product
gives all exact intersection sizes, and only a spanning forest is emitted. A first pass over tiles
connects most of each duplicate group. A second pass covers every bucket that still spans several
connected components, so no candidate edge is missed.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.columns import alias_columns
from candlewick.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    mix64,
    rolling_hashes,
    hash_words,
)
from candlewick.llm.components import connected_components
from candlewick.llm.corpus import filter_by_ids, to_utf8_texts
from candlewick.llm.staging import (
    Workspace,
    broadcast_if_small,
    is_broadcastable,
    skew_safe_join,
    materialize,
)
from candlewick.llm.tasks import map_groups, map_rows
from candlewick.operators.joins import salted_join, tiled_join

# Approximate limits on documents and bytes per block. A tile consists of one or two blocks.
BLOCK_DOCUMENTS = 512
BLOCK_BYTES = 4 * 2**20

_MATRIX_COLUMNS = 4096
_EMPTY_BIN = np.uint64(2**64 - 1)


def fast_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Compute the similarity sketch of a non-empty hash set (Dahlgaard, Knudsen and Thorup, 2017).

    Each of the first ``size`` rounds hashes every element into a random bin. Each of the next
    ``size`` rounds uses one fixed bin, so that no bin stays empty. A bin keeps the minimum value
    from its earliest round, and iteration stops once all bins are filled. Two sketches match in a
    bin with probability equal to the sets' Jaccard similarity, and the number of matches satisfies
    Chernoff bounds.
    """
    sketch = np.full(size, _EMPTY_BIN)
    batch_size = math.ceil(size * (math.log(size) + 1) / len(elements))
    for start in range(0, 2 * size, batch_size):
        rounds = np.arange(start, min(start + batch_size, 2 * size), dtype=np.uint64)[
            :, None
        ]
        hashes = mix64(elements + rounds * GOLDEN_GAMMA)
        bins = np.where(rounds < size, (hashes >> 32) * size >> 32, rounds - size)
        values = rounds << 32 | hashes & (2**32 - 1)
        np.minimum.at(sketch, bins.view(np.int64).ravel(), values.ravel())
        if sketch.max() < _EMPTY_BIN:
            break
    return sketch


def _split_and_pad_words(text: bytes, shingle_words: int) -> list[bytes]:
    """Split a text into lowercase words, padding a short non-empty list to exactly one shingle."""
    words = text.lower().split()
    return words + [b""] * (shingle_words - len(words)) if words else words


def count_shared_shingles(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    """Return the matrix of pairwise shingle intersection sizes, comparing words rather than hashes."""
    word_lists = [_split_and_pad_words(text, shingle_words) for text in texts]
    doc_indices = np.repeat(np.arange(len(texts)), list(map(len, word_lists)))
    word_ids, _ = pd.factorize(
        np.fromiter(chain.from_iterable(word_lists), object, len(doc_indices))
    )
    shingle_ids = word_ids
    for shift in range(1, shingle_words):
        shingle_ids, _ = pd.factorize(
            shingle_ids[:-1] * len(word_ids) + word_ids[shift:]
        )
    start_docs = doc_indices[: len(shingle_ids)]
    end_docs = doc_indices[shingle_words - 1 :]
    flat_indices = np.sort(
        (shingle_ids * len(texts) + start_docs)[start_docs == end_docs]
    )
    shingle_ids, doc_indices = np.divmod(
        flat_indices[change_mask(flat_indices)], len(texts)
    )

    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    columns = np.cumsum(change_mask(shingle_ids[is_shared])) - 1
    rows = doc_indices[is_shared]
    chunk_starts = np.flatnonzero(change_mask(columns // _MATRIX_COLUMNS)).tolist()
    intersection_sizes = np.zeros((len(texts), len(texts)), np.int64)
    for start, end in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros(
            (len(texts), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, np.bincount(doc_indices, minlength=len(texts)))
    return intersection_sizes


def _spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier:
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & unvisited
            ).tolist()
            unvisited[frontier] = False
            yield from ((node, root) for node in frontier)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 48,
    band_rows: int = 7,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle. Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component) and ``kept`` (true for the document with that id). Every edge is
    verified on the full shingle sets. The default banding misses about one pair in 80,000 at a
    similarity of exactly 0.8, and one in 10**8 at 0.85.

    The result has one row per document of ``corpus.deduplicate_by_id``. A text that is null or has
    no words has no shingles and no edges. Texts are not truncated, and other columns are ignored.
    """
    texts = to_utf8_texts(docs)
    salts = mix64(np.arange(1, bands * band_rows + 1, dtype=np.uint64))

    def compute_sketches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            hashes = np.sort(
                rolling_hashes(
                    hash_words(_split_and_pad_words(text, shingle_words)), shingle_words
                )
            )
            shingles = hashes[change_mask(hashes)]
            buckets = None
            if len(shingles):
                salted = mix64(fast_sketch(shingles, len(salts)) ^ salts)
                buckets = salted.reshape(bands, band_rows).sum(axis=1).view(np.int64)
            yield doc_id, len(shingles), max(
                len(text), BLOCK_BYTES // block_documents
            ), buckets

    def verify_tile(_: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        doc_ids, tile_texts = zip(*sorted(dict(rows).items()), strict=True)
        intersection_sizes = count_shared_shingles(tile_texts, shingle_words)
        union_sizes = (
            np.add.outer(intersection_sizes.diagonal(), intersection_sizes.diagonal())
            - intersection_sizes
        )
        for node, root in _spanning_forest(
            100 * intersection_sizes >= percent * union_sizes
        ):
            yield doc_ids[node], doc_ids[root]

    with Workspace(docs.sparkSession, "near-dedup") as workspace:

        def find_edges(tiles: DataFrame) -> DataFrame:
            tiles = workspace.store(tiles)
            if is_broadcastable(tiles):
                joined = texts.join(F.broadcast(tiles), "doc_id")
            else:
                joined = salted_join(tiles, texts, ["doc_id"], salt=["tile"])
            tile_docs = joined.select("tile", "doc_id", "text")
            return workspace.store(
                map_groups(tile_docs, verify_tile, "doc_id bigint, root bigint")
            )

        schema = (
            "doc_id bigint, n_shingles bigint, weight bigint, buckets array<bigint>"
        )
        sketches = workspace.store(map_rows(texts, compute_sketches, schema))
        members = _get_bucket_members(sketches, workspace)
        candidates = _assign_blocks(
            _cluster_candidates(members, sketches, workspace), ["cluster"], workspace
        )
        # Add the cluster's first document to each block to connect groups that span several blocks.
        first_pass = candidates.select("block", F.explode(F.array("doc_id", "cluster")))
        edges = find_edges(first_pass.toDF("tile", "doc_id").distinct())
        components = connected_components(edges, workspace).toDF("doc_id", "component")

        edges = find_edges(
            _build_remaining_tiles(members, candidates, components, workspace)
        )
        components = connected_components(components.union(edges), workspace).toDF(
            "doc_id", "component"
        )
        component_id = F.coalesce("component", "doc_id")
        result = sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            *alias_columns(
                component_id=component_id, kept=component_id == F.col("doc_id")
            ),
        )
        return materialize(result, "near-duplicates")


def _get_bucket_members(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``first_id`` (the min id) for buckets with several documents."""
    exploded = sketches.select(F.explode("buckets").alias("bucket"), "doc_id")
    buckets = exploded.groupBy("bucket").agg(
        *alias_columns(first_id=F.min("doc_id"), size=F.count("*"))
    )
    shared_buckets = workspace.store(buckets.where("size > 1").drop("size"))
    return workspace.store(
        tiled_join(
            exploded, shared_buckets, ["bucket"], salts=(["doc_id"], ["first_id"])
        )
    )


def _cluster_candidates(
    members: DataFrame, sketches: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each candidate's ``weight`` and a ``cluster`` id that co-locates likely duplicates.

    Each document is linked only to its smallest candidate id, so that chance collisions do not
    create a giant cluster.
    """
    edges = workspace.store(
        members.groupBy("doc_id").agg(F.min("first_id").alias("first_id"))
    )
    clusters = connected_components(edges, workspace).toDF("doc_id", "cluster")
    weighted = edges.join(sketches, "doc_id").join(clusters, "doc_id", "left")
    return weighted.select(
        "doc_id", "weight", F.coalesce("cluster", "doc_id").alias("cluster")
    )


def _assign_blocks(
    docs: DataFrame, group_cols: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Set ``block`` by hash-partitioning each group into as many blocks as its total weight needs."""
    grouped = workspace.store(docs.withColumn("group", F.xxhash64(*group_cols)))
    block_counts = grouped.groupBy("group").agg(
        F.ceil(F.sum("weight") / BLOCK_BYTES).alias("parts")
    )
    with_counts = skew_safe_join(
        grouped, block_counts.where("parts > 1"), "group", "doc_id", "left"
    )
    block_index = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    return workspace.store(
        with_counts.withColumn("block", F.xxhash64("group", block_index)).drop(
            "group", "parts"
        )
    )


def _build_remaining_tiles(
    members: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Return ``tile`` and ``doc_id`` rows covering all same-bucket pairs not yet connected or compared.

    Documents already connected to their cluster's first document go into separate blocks, and two
    blocks from a single component are never paired. A very large group is therefore compared only
    with the documents outside it.
    """
    component = F.coalesce("component", "doc_id")
    docs = candidates.join(components, "doc_id", "left")
    docs = workspace.store(docs.withColumn("component", component))
    varies = (F.min(name) != F.max(name) for name in ("component", "block"))
    by_bucket = members.join(broadcast_if_small(docs), "doc_id").groupBy("bucket")
    unresolved = workspace.store(
        by_bucket.agg(and_(*varies).alias("open")).where("open").select("bucket")
    )
    members = workspace.store(skew_safe_join(members, unresolved, "bucket", "doc_id"))

    docs = filter_by_ids(docs, members.select("doc_id").distinct())
    docs = docs.withColumn("joined", F.col("component") <= F.col("cluster"))
    docs = _assign_blocks(docs, ["cluster", "joined"], workspace)
    sole_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("sole")
    bucket_blocks = (
        members.join(broadcast_if_small(docs), "doc_id")
        .groupBy("bucket", "block")
        .agg(sole_component)
    )
    bucket_blocks = workspace.store(bucket_blocks)
    dominant = bucket_blocks.groupBy("bucket").agg(
        F.mode("sole", deterministic=True).alias("largest")
    )
    non_dominant = skew_safe_join(bucket_blocks, dominant, "bucket", "block").where(
        "sole IS NULL OR sole != largest"
    )
    other_blocks = bucket_blocks.toDF("bucket", "other_block", "other_sole")
    block_pairs = (
        tiled_join(
            non_dominant, other_blocks, ["bucket"], salts=(["block"], ["other_block"])
        )
        .where("sole IS NULL OR NOT sole <=> other_sole")
        .select(F.array_sort(F.array("block", "other_block")).alias("blocks"))
        .distinct()
    )
    block = F.explode(F.array_distinct("blocks"))
    tile_blocks = block_pairs.select(
        *alias_columns(tile=F.xxhash64("blocks"), block=block)
    )
    return skew_safe_join(
        workspace.store(tile_blocks), docs.select("block", "doc_id"), "block", "tile"
    ).drop("block")
