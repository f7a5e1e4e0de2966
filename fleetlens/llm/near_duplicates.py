"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated.
2. Each document is indexed by every (coordinate, value) pair of its signature. Two documents with
   enough collisions must share a posting list in their *prefix* (their shortest lists), so the
   longest lists are skipped.
3. Prefix lists with the same most typical member (*leader*) are merged into a *candidate cluster*.
4. Within a cluster, collisions are counted and pairs above the match threshold are verified on
   their full shingle sets. This runs in bounded-size *tiles* that emit only spanning edges.
5. A cluster too large for one tile is first compared with its leader, which resolves a group of
   near copies in linear time. An exact prefix filter on each member's differences from the leader
   then splits the remaining candidates into much smaller clusters.

Posting lists and clusters are never truncated: large ones are split across as many tiles as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fleetlens.functions.columns import fill_null
from fleetlens.llm.columns import text_or_empty
from fleetlens.llm.minhash import MinHashSimilarity
from fleetlens.operators.graphs import link_to_component_min
from fleetlens.operators.skew import broadcast_if_small, join_skewed
from fleetlens.session import checkpoint

DOCS_PER_BLOCK = 256

# When sizing blocks, a long document takes up one slot per this many shingles.
_SHINGLES_PER_PLACE = 2048


def _compute_sketches(
    docs: DataFrame, similarity: MinHashSimilarity, with_shingles: bool = False
) -> DataFrame:
    sketch = similarity.sketch(text_or_empty(), with_shingles)
    return docs.select(col("doc_id").cast("bigint"), inline(array(sketch)))


def _prefix_postings(distinct: DataFrame, min_matches: int) -> DataFrame:
    """Index each document by its shared posting lists, except the ``min_matches - 1`` longest."""
    list_id = xxhash64("coordinate", "value").alias("list_id")
    doc_cols = ("doc_id", "n_shingles")
    postings = distinct.select(
        *doc_cols, posexplode("signature").alias("coordinate", "value")
    )
    shared_lists = (
        postings.groupBy("coordinate", "value").count().where(col("count") > 1)
    )
    lists_by_length = sort_array(collect_list(struct("count", "list_id")))["list_id"]
    return (
        postings.select(*doc_cols, list_id)
        .join(shared_lists.select(list_id, "count"), "list_id")
        .groupBy(*doc_cols)
        .agg(lists_by_length.alias("lists"), F.sum("count").alias("typicality"))
        .where(F.size("lists") >= min_matches)
        .withColumn(
            "list_id", explode(F.slice("lists", 1, F.size("lists") - min_matches + 1))
        )
        .drop("lists")
    )


def _build_candidate_clusters(postings: DataFrame) -> DataFrame:
    """Merge posting lists by ``leader``, with one row per member ``doc_id``, leader included."""
    leader = max_by("doc_id", struct("typicality", "doc_id"))
    leaders = postings.groupBy("list_id").agg(
        leader.alias("leader"), count("*").alias("members")
    )
    with_leaders = join_skewed(postings, leaders.where(col("members") > 1), ["list_id"])
    return with_leaders.select("leader", "doc_id", "n_shingles").distinct()


def _compare_with_leaders(
    members: DataFrame, shingle_sets: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Compare each member with its cluster leader and mark it ``settled`` if the two match.

    ``extra`` holds the member's shingles that are missing from the leader. ``group`` is the leader
    of the largest cluster in which the member is settled, falling back to the member's own id.
    """
    sketch = struct("n_shingles", "signature", "shingles")
    compared = (
        members.join(shingle_sets.select("doc_id", sketch.alias("own")), "doc_id")
        .join(
            shingle_sets.select(col("doc_id").alias("leader"), sketch.alias("theirs")),
            "leader",
        )
        .select(
            "leader",
            "blocks",
            "doc_id",
            "own.n_shingles",
            similarity.links(col("own"), col("theirs")).alias("settled"),
            array_except("own.shingles", "theirs.shingles").alias("extra"),
        )
    )
    matched_cluster = when(col("settled"), struct("blocks", "leader"))
    best_leader = F.max(matched_cluster).over(Window.partitionBy("doc_id"))["leader"]
    return compared.withColumn("group", coalesce(best_leader, "doc_id"))


def _recluster_candidates(held: DataFrame, similarity: MinHashSimilarity) -> DataFrame:
    """Recluster only the members that could still match a document in another group.

    Members are indexed by their extra shingles, rarest first, and finally by their leader. Two
    members share nothing before their first common posting list, which bounds their intersection.
    Pages that fill a shared template with unique text are pruned here, however many there are.
    """
    size = col("n_shingles")
    settled = col("settled")
    postings = held.select(
        "*", explode(array_append("extra", None)).alias("shingle")
    ).select(
        "leader",
        "doc_id",
        "n_shingles",
        "settled",
        "group",
        xxhash64("leader", "shingle").alias("list_id"),
        col("shingle").isNull().alias("is_last"),
        when(col("shingle").isNull(), size - F.size("extra"))
        .otherwise(1)
        .alias("worth"),
    )
    head_sort_key = struct(
        col("group") == col("doc_id"), expr("group != leader"), "doc_id"
    )
    loose_overlap_bound = when(col("is_last"), col("worth")).otherwise(size)
    list_stats = postings.groupBy("list_id").agg(
        count("*").alias("length"),
        min_by(struct("doc_id", "group"), head_sort_key).alias("head"),
        (F.min("group") < F.max("group")).alias("is_mixed"),
        F.min(size).alias("smallest"),
        F.max(
            when(~settled, similarity.largest_partner(loose_overlap_bound, size))
        ).alias("wanted"),
    )
    candidate_lists = list_stats.where(col("is_mixed") & col("wanted").isNotNull())
    suffix_window = Window.partitionBy("leader", "doc_id").orderBy(
        desc("is_last"), desc("length"), "list_id"
    )
    max_overlap = col("at_most")
    return (
        join_skewed(postings, candidate_lists, ["list_id"])
        .withColumn("at_most", F.sum("worth").over(suffix_window))
        .where(
            similarity.largest_partner(max_overlap, size)
            >= greatest("smallest", max_overlap)
        )
        .where(~settled | (size <= col("wanted")))
        .withColumns(
            {"leader": col("head.doc_id"), "settled": expr("group = head.group")}
        )
        .select("leader", "doc_id", "n_shingles", "group", "settled")
        .distinct()
    )


def _block_count(condition: Column, block_docs: int) -> Column:
    """Return an aggregate for the number of blocks needed by members that meet ``condition``."""
    slots = least(ceil(col("n_shingles") / _SHINGLES_PER_PLACE), lit(block_docs))
    return ceil(fill_null(F.sum(when(condition, slots)), 0) / block_docs)


def _tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Hash-partition each cluster into blocks and pair the blocks into tiles.

    Unsettled blocks are numbered first, and each is paired with itself and every later block.
    """
    settled = col("settled")
    block = col("block")
    other_block = col("other")
    n_open = col("n_open")
    n_settled = col("n_settled")
    doc_hash = xxhash64("doc_id")
    block_counts = members.groupBy("leader").agg(
        _block_count(~settled, block_docs).alias("n_open"),
        _block_count(settled, block_docs).alias("n_settled"),
    )
    block_id = when(settled, n_open + pmod(doc_hash, n_settled)).otherwise(
        pmod(doc_hash, n_open)
    )
    n_paired_blocks = when(settled, n_open).otherwise(n_open + n_settled)
    return (
        join_skewed(members, block_counts.where(n_open > 0), ["leader"])
        .withColumns(
            {"block": block_id, "other": explode(sequence(lit(0), n_paired_blocks - 1))}
        )
        .select(
            "doc_id",
            "group",
            "leader",
            least(block, other_block).alias("probe_block"),
            greatest(block, other_block).alias("target_block"),
            (block <= other_block).alias("is_probe"),
            (block >= other_block).alias("is_target"),
        )
    )


def _tile_small_clusters(clusters: DataFrame) -> DataFrame:
    """Assign each small cluster to a single tile for all-pairs comparison."""
    return clusters.select("doc_id", "leader").withColumns(
        {
            "group": col("doc_id"),
            **dict.fromkeys(("probe_block", "target_block"), lit(0)),
            **dict.fromkeys(("is_probe", "is_target"), lit(True)),
        }
    )


def _filter_by_doc_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the materialized ``ids``, broadcast if small to avoid shuffling wide rows."""
    return df.join(broadcast_if_small(ids.select("doc_id")), "doc_id", "left_semi")


def _find_near_duplicate_pairs(
    docs: DataFrame, distinct: DataFrame, similarity: MinHashSimilarity, block_docs: int
) -> DataFrame:
    clusters = checkpoint(
        _build_candidate_clusters(
            checkpoint(_prefix_postings(distinct, similarity.min_matches))
        )
    )
    # Full shingle sets are larger than the text, so compute them only for clustered documents.
    shingle_sets = _compute_sketches(
        _filter_by_doc_ids(docs, clusters), similarity, with_shingles=True
    )
    shingle_sets = checkpoint(
        shingle_sets.dropDuplicates(["doc_id", "set_key"]).drop("set_key")
    )
    cluster_sizes = clusters.groupBy("leader").agg(
        _block_count(lit(True), block_docs).alias("blocks")
    )
    large_clusters = broadcast_if_small(
        checkpoint(cluster_sizes.where(col("blocks") > 1))
    )

    tiles = _tile_small_clusters(clusters.join(large_clusters, "leader", "left_anti"))
    leader_matches = clusters.limit(0)
    if not large_clusters.isEmpty():
        members = clusters.join(large_clusters, "leader")
        compared = checkpoint(
            _compare_with_leaders(
                members, _filter_by_doc_ids(shingle_sets, members), similarity
            )
        )
        reclustered = checkpoint(_recluster_candidates(compared, similarity))
        tiles = tiles.unionByName(_tiles(reclustered, block_docs))
        leader_matches = compared.where("settled")
    return (
        tiles.join(shingle_sets, "doc_id")
        .groupBy("leader", "probe_block", "target_block")
        .applyInArrow(lambda tile: similarity.link_tile(tile), "a bigint, b bigint")
        .union(leader_matches.select("doc_id", "leader"))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashSimilarity = MinHashSimilarity(),
    block_docs: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Expects an integer ``doc_id`` and the full ``text``. For each row, returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept`` (whether the
    row has that id). ``block_docs`` controls the tile size and never affects the result.

    Null texts and texts without words never match. Rows with a null id never match either and are
    kept with a null component. Rows that share an id are treated as one document, which can match
    through any of its texts. Other columns are ignored, and empty input produces empty output.
    """
    docs = docs.select("doc_id", "text")
    sketches = checkpoint(_compute_sketches(docs, similarity))
    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    distinct = checkpoint(
        valid_sketches.groupBy("set_key").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("n_shingles").alias("n_shingles"),
            first("signature").alias("signature"),
        )
    )
    duplicated_sets = distinct.where(col("copies") > 1).select(
        "set_key", col("doc_id").alias("first")
    )
    exact_matches = join_skewed(
        valid_sketches.select("set_key", "doc_id"), duplicated_sets, ["set_key"]
    )
    edges = _find_near_duplicate_pairs(docs, distinct, similarity, block_docs).union(
        exact_matches.drop("set_key")
    )
    component_id = coalesce("other", "doc_id")
    return sketches.join(
        link_to_component_min(edges), col("doc_id") == col("node"), "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    If several rows share the group's minimum id, the one whose text sorts last is kept. Rows with
    a null id are always kept.
    """
    id_counts = (
        find_near_duplicate_groups(docs, similarity)
        .dropna()
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = checkpoint(id_counts.where(~col("kept") | (col("count") > 1)))
    packed_docs = docs.select(
        "doc_id", text_or_empty().alias("text"), struct("*").alias("doc")
    )
    unaffected_docs = packed_docs.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = affected_ids.where("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs.select("doc.*")
    deduplicated = (
        _filter_by_doc_ids(packed_docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_by("doc", "text").alias("doc"))
    )
    return (
        unaffected_docs.select("doc").union(deduplicated.select("doc")).select("doc.*")
    )
