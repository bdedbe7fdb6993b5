"""Self-join of documents on the Jaccard similarity of their word shingles.

Exact duplicates are reduced to one representative, and `chosen_path` groups the representatives
into candidate clusters. Each cluster is split into tiles of bounded size, which are compared on
their full shingle sets, so every link is verified exactly and counted once, no matter how many
buckets it was found in. Only the texts of cluster members are shuffled.

Jaccard distance is a metric, so by the triangle inequality all sets within half the distance
threshold of a common center are linked to each other. In a multi-tile cluster, the links within
this core are counted without pairwise comparison, so cost stays linear for large groups of near
duplicates. Only members outside the core are compared with every tile, in tasks of bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm import links, shingles
from adledger.llm.arrays import RaggedArray, to_numpy
from adledger.llm.chosen_path import ChosenPathSearch
from adledger.llm.frames import (
    ColumnBatch,
    ceil_div,
    map_groups,
    map_texts,
    hash_bucket,
    sanitize_text,
)
from adledger.operators.components import find_connected_components
from adledger.operators.keyed import (
    salted_lookup_join,
    collect_salt_mask,
    bloom_filter_join,
)
from adledger.sources.files import Location
from adledger.sources.scratch import (
    materialize,
    stash_measured,
    temporary_folder,
    create_scratch_dir,
)

# Approximate limit on shingles per tile, unless a single text exceeds it.
_SHINGLES_PER_TILE = 750_000

# Excludes sets on the boundary of a core, where rounding error could decide a link.
_EPSILON = 1e-9

_SIGNATURE_SCHEMA = (
    "id long, fingerprint binary, shingles long, tokens array<int>, sketch array<long>"
)
_CENTER_SCHEMA = "cluster long, outer_tiles long, centre binary"
_MEMBER_COLUMNS = ("cluster", "node", "fingerprint", "copies", "shingles")


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def _compute_signatures(batch: pa.RecordBatch, words_per_shingle: int) -> ColumnBatch:
    hashes = shingles.hash_shingles(batch["text"], words_per_shingle)
    minhashes = shingles.compute_minhashes(hashes)
    return {
        "id": batch["id"],
        "fingerprint": shingles.compute_fingerprints(hashes),
        "shingles": hashes.lengths,
        "tokens": _matrix_to_list_array(minhashes),
        "sketch": _matrix_to_list_array(shingles.compute_sketches(minhashes)),
    }


def _get_cluster_members(
    representatives: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the representatives that belong to a `cluster`, with `core` initialized to false."""
    return (
        components.select(
            F.col("child").alias("node"), F.col("parent").alias("cluster")
        )
        .union(components.select("parent", "parent").distinct())
        .join(representatives, "node")
        .select(*_MEMBER_COLUMNS, F.lit(False).alias("core"))
    )


def _assign_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each member a `tile` in its cluster, numbering `outer_tiles` before `core_tiles`."""
    is_core, node = F.col("core"), F.col("node")

    def count_tiles(condition: Column) -> Column:
        num_rows = F.count_if(condition)
        num_shingles = F.sum(F.when(condition, F.col("shingles")).otherwise(0))
        return F.greatest(
            ceil_div(num_rows, tile_rows),
            F.least(ceil_div(num_shingles, _SHINGLES_PER_TILE), num_rows),
        )

    cluster_stats = members.groupBy("cluster").agg(
        count_tiles(~is_core).alias("outer_tiles"),
        count_tiles(is_core).alias("core_tiles"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(is_core, node)).alias("core_root"),
        collect_salt_mask("node"),
    )
    outer_tile = hash_bucket(node, F.col("outer_tiles"))
    core_tile = F.col("outer_tiles") + hash_bucket(node, F.col("core_tiles"))
    members_with_stats = salted_lookup_join(members, cluster_stats, ["cluster"], "node")
    return members_with_stats.withColumn(
        "tile", F.when(is_core, core_tile).otherwise(outer_tile)
    )


def _join_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return bloom_filter_join(
        texts.withColumnRenamed("id", "node"), members, "node"
    ).join(members, "node")


def _shingle_members(
    members: pa.Table, words_per_shingle: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return all rows' shingle hashes and, per id, the index of a row matching its fingerprint."""
    hashes = shingles.hash_shingles(members["text"].combine_chunks(), words_per_shingle)
    fingerprints = np.array(shingles.compute_fingerprints(hashes), object)
    rows = np.flatnonzero(fingerprints == to_numpy(members["fingerprint"]))
    return (
        hashes,
        rows[np.unique(to_numpy(members["node"])[rows], return_index=True)[1]],
    )


def _find_core_nodes(
    members: DataFrame, words_per_shingle: int, threshold: float
) -> DataFrame:
    """Return the members within half the distance threshold of their cluster's center.

    Any set is a valid center. The majority shingles of the first tile are used because they are
    likely to be close to many members.
    """

    def compute_center(tile: pa.Table) -> ColumnBatch:
        majority_shingles = shingles.find_majority_shingles(
            _shingle_members(tile, words_per_shingle)[0]
        )
        cluster_columns = {name: tile[name][:1] for name in ("cluster", "outer_tiles")}
        return cluster_columns | {"centre": [majority_shingles.tobytes()]}

    def select_core_nodes(group: pa.Table) -> ColumnBatch:
        centers = group["centre"].drop_null()
        tile = group.filter(group["centre"].is_null())
        if not (len(centers) and len(tile)):
            return {"node": []}
        hashes, rows = _shingle_members(tile, words_per_shingle)
        similarity = shingles.jaccard_to_set(
            hashes, np.frombuffer(centers[0].as_py(), np.uint64)
        )
        return {
            "node": tile["node"].take(
                rows[similarity[rows] > (1 + threshold) / 2 + _EPSILON]
            )
        }

    first_tiles = members.filter("tile = 0")
    centers = map_groups(first_tiles, ["cluster"], compute_center, _CENTER_SCHEMA)
    tile_centers = centers.selectExpr(
        "cluster", "centre", "explode(sequence(0, outer_tiles - 1)) AS tile"
    )
    groups = members.unionByName(tile_centers, allowMissingColumns=True)
    return map_groups(groups, ["cluster", "tile"], select_core_nodes, "node long")


def _compare_tile_pair(
    tile_pair: pa.Table, words_per_shingle: int, threshold: float
) -> ColumnBatch:
    hashes, rows = _shingle_members(tile_pair, words_per_shingle)
    nodes = to_numpy(tile_pair["node"])
    tiles = to_numpy(tile_pair["tile"])
    low_tile = tile_pair["low_tile"][0].as_py()
    high_tile = tile_pair["high_tile"][0].as_py()
    left = rows[tiles[rows] == low_tile]
    right = rows[tiles[rows] == high_tile]

    is_similar = shingles.jaccard_matrix(hashes, left, right) >= threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_similar, 1) if low_tile == high_tile else is_similar
    )
    accumulator = links.LinkAccumulator(nodes, to_numpy(tile_pair["copies"]))
    accumulator.add(left[left_idx], right[right_idx])
    return accumulator.rows()


def _count_cluster_links(
    members: DataFrame,
    texts: DataFrame,
    words_per_shingle: int,
    threshold: float,
    tile_rows: int,
    folder: Location,
) -> DataFrame:
    """Count every link within a cluster once, returning `links.LINK_COUNTS_SCHEMA` rows."""
    is_split = F.col("outer_tiles") > 1
    members, metrics = stash_measured(
        _assign_tiles(members, tile_rows),
        folder / "members",
        split=F.count_if(is_split),
    )
    if metrics["split"]:
        split_members = materialize(
            _join_texts(members.filter(is_split), texts), folder / "split"
        )
        core_nodes = materialize(
            _find_core_nodes(split_members, words_per_shingle, threshold),
            folder / "core",
        )
        flagged = members.select(*_MEMBER_COLUMNS).join(
            core_nodes.withColumn("core", F.lit(True)), "node", "left"
        )
        members = materialize(
            _assign_tiles(flagged.fillna({"core": False}), tile_rows), folder / "marked"
        )

    core_counts = members.filter("core").selectExpr(
        "node", "copies", "core_copies - copies AS links", "core_root AS root"
    )
    last_tile = F.expr("outer_tiles + if(core, 0, core_tiles) - 1")
    pairwise_counts = map_groups(
        links.meetings(
            _join_texts(members.filter("outer_tiles > 0"), texts), F.lit(0), last_tile
        ),
        ["cluster", "low_tile", "high_tile"],
        lambda tile_pair: _compare_tile_pair(tile_pair, words_per_shingle, threshold),
        links.LINK_COUNTS_SCHEMA,
    )
    return pairwise_counts.unionByName(core_counts)


def jaccard_classes(
    docs: DataFrame,
    search: ChosenPathSearch | None = None,
    words_per_shingle: int = 5,
    tile_rows: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per integer document id with its link count and near-duplicate class.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least the
    threshold of `search` (0.8 by default). Text is lowercased and split on ASCII whitespace.
    Pairs below the threshold are never linked; all others are found with the search's recall.

    `n_links` counts directly linked documents, including exact duplicates. `class_id` is the
    minimum id in the connected component, and `kept` is true for the document with that id. A text
    with fewer words than a shingle links only to its exact duplicates, and a null or blank text
    has no links. Rows with a null id are dropped. The `n_rows` rows sharing an id are treated as
    one document; if their texts differ, the one with the smallest fingerprint is used.
    """
    search = search or ChosenPathSearch()
    spark = docs.sparkSession
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    texts = texts.filter(F.col("id").isNotNull())
    with temporary_folder(spark, "jaccard") as folder:
        signatures = materialize(
            map_texts(
                texts,
                lambda batch: _compute_signatures(batch, words_per_shingle),
                _SIGNATURE_SCHEMA,
            ),
            folder / "described",
        )
        duplicate_groups = materialize(
            links.group_exact_duplicates(signatures), folder / "classes"
        )
        representatives = materialize(
            links.select_representatives(signatures, duplicate_groups), folder / "sets"
        )
        components = find_connected_components(
            search.candidate_edges(representatives, folder), folder
        )
        link_counts = _count_cluster_links(
            _get_cluster_members(representatives, components),
            texts,
            words_per_shingle,
            search.threshold,
            tile_rows,
            folder,
        )
        summary = links.summarize_links(
            duplicate_groups, materialize(link_counts, folder / "tallies"), folder
        )
        summary = summary.withColumnsRenamed(
            {"component_id": "class_id", "id": "doc_id"}
        )
        return materialize(summary, create_scratch_dir(spark, "jaccard-classes"))


def drop_near_duplicates(
    docs: DataFrame, classes: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """Deduplicate `docs`, keeping one row with the minimum id per class from `jaccard_classes`.

    Rows that are certain to be kept bypass the join, so most texts are not shuffled.
    """
    keep_flags = classes.select(
        F.col("doc_id").cast(docs.schema[doc_id].dataType).alias(doc_id),
        "kept",
        "n_rows",
    )
    duplicate_ids = keep_flags.filter(~F.col("kept") | (F.col("n_rows") > 1))
    docs = docs.filter(F.col(doc_id).isNotNull())
    checked_docs = bloom_filter_join(docs, duplicate_ids, doc_id).join(
        duplicate_ids.filter("NOT kept"), doc_id, "left_anti"
    )
    passthrough_docs = bloom_filter_join(docs, duplicate_ids, doc_id, how="left_anti")
    return passthrough_docs.unionByName(checked_docs.dropDuplicates([doc_id]))
