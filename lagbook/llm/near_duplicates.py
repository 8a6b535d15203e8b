"""Cluster near-duplicate documents with HyperMinHash, verifying matches on full shingle sets.

1. Deduplicate documents with identical shingle sets.
2. Select documents that share an LSH band as candidates.
3. Group related candidates into blocks of bounded size and compare each block within one task.
   This resolves nearly every bucket, regardless of how many duplicates it contains.
4. Merge buckets that still span multiple blocks and clusters into families, and compare their
   members as planned by :mod:`lagbook.llm.families`. No bucket is capped, so no match is lost.

Tasks emit only the edges that merge two clusters, never all pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagbook.llm.components import connected_components
from lagbook.llm.families import TilePlanner, assign_blocks
from lagbook.llm.joins import drop_rows, keep_rows, row_key, materialize_join_side
from lagbook.llm.resemblance import JaccardMatcher
from lagbook.llm.texts import content
from lagbook.operators.skew import skew_aware_join
from lagbook.sources.workspace import materialize

BLOCK_DOCUMENTS = 512

# Texts longer than this count as multiple documents when sizing blocks.
_BYTES_PER_WEIGHT_UNIT = 8192


def near_duplicate_classes(
    documents: DataFrame,
    matcher: JaccardMatcher = JaccardMatcher(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Each connected component is identified by its smallest id, and that document is kept. Rows with
    a null id, null text or no words never match and are always kept. Rows that share an id count
    as one document, which can match on any of its texts. Other columns are ignored, and empty input
    gives empty output. ``block_documents`` controls task size and does not affect the result.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), content("text").alias("text")
    )
    sketched = texts.select("doc_id", matcher.sketch("text").alias("sketch"))
    sketches = materialize(
        sketched.select("doc_id", "sketch.*").drop("registers"), "sketches"
    )

    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.first("bands").alias("bands")
    )
    exact_matches = skew_aware_join(
        valid_sketches.drop("bands"), representatives.drop("bands"), "digest"
    )
    members = _find_candidate_buckets(representatives)
    edges = _find_near_duplicate_edges(texts, members, matcher, block_documents)
    roots = connected_components(
        edges.union(exact_matches.select("doc_id", "original"))
    )

    return sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, matcher: JaccardMatcher = JaccardMatcher()
) -> DataFrame:
    """Return each cluster's representative document unchanged, keeping one row per non-null id."""
    clusters = near_duplicate_classes(documents, matcher).filter("doc_id IS NOT NULL")
    duplicates = (
        clusters.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    duplicates = materialize(duplicates, "surplus")
    unique_rows = drop_rows(documents, F.col("doc_id"), duplicates.select("doc_id"))
    if duplicates.filter("kept").isEmpty():
        return unique_rows
    duplicate_id_rows = keep_rows(
        documents, F.col("doc_id"), duplicates.filter("kept").select("doc_id")
    )
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), row_key()).alias("row")
    )
    return unique_rows.union(deduplicated.select("row.*"))


def _find_candidate_buckets(representatives: DataFrame) -> DataFrame:
    """Return members of multi-document LSH buckets, with each bucket's ``size`` and smallest id."""
    entries = representatives.select("original", F.explode("bands")).toDF(
        "doc_id", "bucket"
    )
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    return materialize(
        skew_aware_join(entries, buckets.filter("size > 1"), "bucket"), "buckets"
    )


def _find_near_duplicate_edges(
    texts: DataFrame, members: DataFrame, matcher: JaccardMatcher, block_documents: int
) -> DataFrame:
    """Return enough verified edges to connect all near-duplicates that share a bucket."""
    neighbours = members.groupBy("doc_id").agg(
        F.min("leader").alias("anchor"),
        F.max(F.struct("size", "leader"))["leader"].alias("hub"),
    )
    candidates = texts.join(
        materialize_join_side(neighbours, "neighbours"), "doc_id"
    ).distinct()
    weight = F.greatest(F.octet_length("text") / _BYTES_PER_WEIGHT_UNIT, F.lit(1.0))
    candidates = materialize(candidates.withColumn("weight", weight), "candidates")

    def find_tile_edges(tile_assignments: DataFrame) -> DataFrame:
        tile_texts = tile_assignments.join(
            candidates.select("doc_id", "text"), "doc_id"
        )
        return tile_texts.groupBy("tile").applyInArrow(
            lambda tile: matcher.link(tile), "label long, root long"
        )

    blocks = materialize(
        assign_blocks(candidates.drop("text"), "anchor", block_documents), "blocks"
    )
    roots = connected_components(find_tile_edges(_assign_initial_tiles(blocks)))
    labelled = blocks.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "weight",
        "anchor",
        "block",
        F.coalesce("root", "doc_id").alias("label"),
    )
    unresolved = _find_unresolved_buckets(
        members.select("bucket", "doc_id").join(labelled, "doc_id")
    )
    if unresolved.isEmpty():
        return roots
    planner = TilePlanner(candidates.select("doc_id", "text"), matcher, block_documents)
    verified_edges, tile_assignments = planner.arrange(
        _merge_overlapping_buckets(unresolved)
    )
    return roots.union(verified_edges).union(find_tile_edges(tile_assignments))


def _assign_initial_tiles(blocks: DataFrame) -> DataFrame:
    """Create one tile per block, adding its anchor and hub documents to connect related blocks."""
    doc_ids = F.explode(F.array("doc_id", "anchor", "hub")).alias("doc_id")
    tile_assignments = blocks.select(F.col("block").alias("tile"), doc_ids).distinct()
    return tile_assignments.withColumns({"label": F.col("doc_id"), "side": F.lit(0)})


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets spanning multiple blocks and clusters, with the ``lowest`` anchor."""
    is_unresolved = (F.min("label") != F.max("label")) & (
        F.min("block") != F.max("block")
    )
    buckets = members.groupBy("bucket").agg(
        F.when(is_unresolved, F.min("anchor")).alias("lowest")
    )
    return materialize(
        skew_aware_join(members, buckets.dropna(), "bucket"), "unsettled"
    )


def _merge_overlapping_buckets(unresolved: DataFrame) -> DataFrame:
    """Merge overlapping buckets into one ``group`` so that their members are compared only once.

    Each bucket takes the minimum anchor among the buckets it directly overlaps. Unlike connected
    components, this single hop cannot chain unrelated buckets together.
    """
    min_anchors = unresolved.groupBy("doc_id").agg(F.min("lowest").alias("nearby"))
    group_ids = (
        unresolved.join(min_anchors, "doc_id")
        .groupBy("bucket")
        .agg(F.min("nearby").alias("group"))
    )
    group_members = skew_aware_join(unresolved, group_ids, "bucket")
    return group_members.select("group", "doc_id", "label", "weight").distinct()
