"""Group near-duplicate documents for deduplication using bottom-k MinHash sketches.

1. Sketch each document as its lowest shingle hashes under one hash function. Identical shingle sets count once.
2. Build an inverted index of sketch values with prefix filtering. Near duplicates overlap enough to share one of
   their rarest values, so only those are indexed. Boilerplate alone therefore creates no long posting lists.
3. Merge posting lists with common members into candidate groups (``circle``), so that a text is shuffled about
   once rather than once per list.
4. Within a task, count overlaps from the posting lists, estimate each pair's similarity from the union sketch, and
   verify with the exact Jaccard index of the full sets. Oversized groups are split into overlapping blocks, which
   connects a large cluster of near duplicates in linear time.
5. If many members of a group are still unconnected, compare each with the most representative member, the hub.
   This connects copies that resemble their original but not each other, also in linear time.
6. Resolve the remaining pairs of oversized groups exactly, in tiles of bounded size. Pairs within one component
   can be skipped, as can pairs whose unshared shingles and sizes rule out a link, such as pages generated from one
   template or near misses of a large cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reelkin.llm.corpus import select_texts
from reelkin.llm.sketches import (
    SHINGLE_DOC_RANGE_SCHEMA,
    LINK_SCHEMA,
    SKETCH_SCHEMA,
    DuplicateRules,
    count_unshared,
    bucket_shingle_doc_ranges,
    link_tile,
    compute_sketches,
)
from reelkin.llm.words import rebatch_by_text_bytes
from reelkin.operators.graph import lowest_reachable
from reelkin.workspace import (
    materialize_lookup_table,
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
    release,
    repartition_for_fanout,
)

# Longer documents count as several towards a block's capacity, up to a quarter of the block.
USUAL_SHINGLES = 2_000
SHINGLES_PER_BUCKET = 200_000


def find_duplicate_groups(
    docs: DataFrame, rules: DuplicateRules = DuplicateRules()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row. Groups are connected components of links.

    ``component_id`` is the group's lowest id, and that document is ``kept``. A text shorter than a shingle counts as
    one shingle. Null texts and texts without words have no shingles and are never linked. Rows with the same id are
    in the same group. Rows with a null id are not deduplicated: they are kept, with a null ``component_id``.
    """
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _assign_groups(select_texts(docs), rules)
    )


def drop_near_duplicates(
    docs: DataFrame, rules: DuplicateRules = DuplicateRules()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the lowest id in each group and preserving all columns."""
    groups = find_duplicate_groups(docs, rules)
    dropped_ids = materialize_lookup_table(
        groups.filter("NOT kept").select("doc_id").distinct()
    )
    release(groups)
    return docs.join(dropped_ids, docs["doc_id"] == dropped_ids["doc_id"], "left_anti")


def _assign_groups(texts: DataFrame, rules: DuplicateRules) -> DataFrame:
    sketches = materialize(
        texts.mapInArrow(
            lambda batches: (
                compute_sketches(chunk, rules)
                for chunk in rebatch_by_text_bytes(batches)
            ),
            SKETCH_SCHEMA,
        )
    )
    representatives = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_rows"),
            any_value("sketch").alias("sketch"),
        )
    )
    components = _find_components(_listed(representatives, rules), texts, rules)
    duplicate_groups = materialize(
        representatives.join(components, "doc_id", "left")
        .filter("n_rows > 1 OR component < doc_id")
        .selectExpr("fingerprint", "coalesce(component, doc_id) AS component")
    )
    component = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    return sketches.join(duplicate_groups, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _listed(representatives: DataFrame, rules: DuplicateRules) -> DataFrame:
    """Apply prefix filtering and return ``(doc_id, n_shingles, room, lowest, values)`` for each candidate document.

    ``values`` holds its index keys, ``lowest`` the lowest id sharing any of them, and ``room`` the block capacity it
    uses. Two sketches that share ``n`` values still share one after each drops its ``n - 1`` most frequent.
    """
    postings = representatives.select(
        "doc_id", "n_shingles", explode("sketch").alias("value")
    )
    frequencies = postings.groupBy("value").agg(
        count("*").alias("n_docs"), F.min("doc_id").alias("lowest")
    )
    rarest_first = sort_array(collect_list(struct("n_docs", "value", "lowest"))).alias(
        "shared"
    )
    min_overlap = ceil(
        least("n_shingles", lit(rules.sketch_size))
        * rules.min_shared
        / rules.sketch_size
    )
    block_slots = expr(
        f"greatest(least(ceil(n_shingles / {USUAL_SHINGLES}), {rules.block_documents // 4}), 1)"
    )
    return materialize(
        postings.join(materialize(frequencies.filter("n_docs > 1")), "value")
        .groupBy("doc_id", "n_shingles")
        .agg(rarest_first)
        .filter(size("shared") >= min_overlap)
        .withColumns(
            {
                "room": block_slots,
                "rare": F.slice("shared", 1, size("shared") - min_overlap + 1),
            }
        )
        .selectExpr(
            "doc_id",
            "n_shingles",
            "room",
            "array_min(rare.lowest) AS lowest",
            "rare.value AS values",
        )
    )


def _find_components(
    listed: DataFrame, texts: DataFrame, rules: DuplicateRules
) -> DataFrame:
    """Return ``(doc_id, component)`` for the indexed documents that are linked to at least one other."""
    members = materialize(
        _candidate_group_members(
            listed.selectExpr("*", "doc_id AS component", "doc_id AS side")
        )
    )
    texts = materialize(
        texts.join(
            materialize_lookup_table(members.select("doc_id").distinct()),
            "doc_id",
            "semi",
        )
    )
    group_sizes = members.groupBy("circle").agg(
        _n_blocks(F.sum("room"), rules).alias("n_blocks")
    )
    oversized_groups = materialize_lookup_table(group_sizes.filter("n_blocks > 1"))
    components = _components_from_links(
        _links(_assign_overlapping_blocks(members, oversized_groups), texts, rules)
    )
    if oversized_groups.isEmpty():
        return components

    candidates = listed.join(
        members.join(oversized_groups, "circle", "semi"), "doc_id", "semi"
    ).join(components, "doc_id", "left")
    members = materialize(
        _candidate_group_members(_assign_candidate_sides(candidates, texts, rules))
    )
    if members.isEmpty():
        return components

    def merge_tile_links(tiled: DataFrame) -> DataFrame:
        return _components_from_links(components.union(_links(tiled, texts, rules)))

    parts, layouts = _find_unresolved_partitions(members, rules)
    fragmented_groups = layouts.filter("n_fringe > 1").select("circle")
    if not fragmented_groups.isEmpty():
        components = merge_tile_links(
            _assign_hub_blocks(
                members.join(
                    materialize_lookup_table(fragmented_groups), "circle", "semi"
                ),
                rules,
            )
        )
        parts, layouts = _find_unresolved_partitions(
            _update_components(members, components), rules
        )
    return (
        components
        if layouts.isEmpty()
        else merge_tile_links(_assign_all_pair_tiles(parts, layouts))
    )


def _assign_candidate_sides(
    candidates: DataFrame, texts: DataFrame, rules: DuplicateRules
) -> DataFrame:
    """Return the candidates that can still gain a link, with their ``component``, ``reach`` and ``side``.

    A document's shared shingle count is an upper bound on its overlap with any other. This either rules out all links
    or caps the size of a match at ``reach``. An unlinked document that can only match smaller ones has a null
    ``side``: no two such documents can be linked.
    """
    candidates, metrics = materialize_with_metrics(
        candidates, n_shingles=F.sum("n_shingles")
    )
    n_buckets = metrics["n_shingles"] // SHINGLES_PER_BUCKET + 1
    doc_ranges = texts.join(candidates, "doc_id", "semi").mapInArrow(
        lambda batches: (
            bucket_shingle_doc_ranges(chunk, n_buckets, rules)
            for chunk in rebatch_by_text_bytes(batches)
        ),
        SHINGLE_DOC_RANGE_SCHEMA,
    )
    counts = (
        repartition_for_fanout(doc_ranges, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_unshared, "doc_id long, n_own long")
    )
    # Shingles are counted per id, so the counts don't apply to individual texts that share an id.
    duplicate_ids = texts.groupBy("doc_id").count().filter("count > 1")
    unshared = (
        counts.groupBy("doc_id")
        .agg(F.sum("n_own").alias("n_own"))
        .join(duplicate_ids, "doc_id", "anti")
    )
    min_percent = rules.min_percent
    return materialize(
        candidates.join(unshared, "doc_id", "left")
        .withColumn("n_shared", col("n_shingles") - zeroifnull("n_own"))
        .filter(f"100 * n_shared >= {min_percent} * n_shingles")
        .withColumn(
            "reach",
            expr(f"{100 + min_percent} * n_shared div {min_percent} - n_shingles"),
        )
        .withColumn(
            "side", coalesce("component", expr("if(reach >= n_shingles, doc_id, NULL)"))
        )
        .withColumn("component", coalesce("component", "doc_id"))
        .drop("n_own", "n_shared")
    )


def _candidate_group_members(listed: DataFrame) -> DataFrame:
    """Return each document once per candidate group (``circle``) where one of its posting lists spans several sides."""
    postings = listed.withColumn("value", explode("values")).drop("values")
    has_multiple_sides = expr(
        "min(side) < max(side) OR count(side) BETWEEN 1 AND count(*) - 1 AS open"
    )
    unresolved_lists = materialize(
        postings.groupBy("value")
        .agg(F.min("lowest").alias("circle"), has_multiple_sides)
        .filter("open")
    )
    return (
        postings.drop("lowest")
        .join(unresolved_lists, "value")
        .drop("value", "open")
        .distinct()
    )


def _update_components(members: DataFrame, components: DataFrame) -> DataFrame:
    return materialize(
        members.drop("component")
        .join(components, "doc_id", "left")
        .withColumns(
            {
                "side": coalesce("component", "side"),
                "component": coalesce("component", "doc_id"),
            }
        )
    )


def _n_blocks(room: Column, rules: DuplicateRules) -> Column:
    return ceil(room / rules.block_documents)


def _assign_overlapping_blocks(
    members: DataFrame, oversized_groups: DataFrame
) -> DataFrame:
    """Assign one tile per group. Oversized groups are hash-partitioned twice, so each block overlaps many others."""
    return (
        members.join(oversized_groups, "circle", "left")
        .selectExpr("*", "explode(if(n_blocks IS NULL, array(0), array(0, 1))) AS deal")
        .withColumn(
            "tile",
            expr("2 * pmod(xxhash64(deal, doc_id), coalesce(n_blocks, 1)) + deal"),
        )
        .selectExpr(
            "circle", "tile", "doc_id", "component", "true AS leads", "true AS trails"
        )
    )


def _assign_hub_blocks(members: DataFrame, rules: DuplicateRules) -> DataFrame:
    """Split each group into blocks and pair each with the hub, the member with the highest ``reach / n_shingles``."""
    hubs = materialize_lookup_table(
        members.groupBy("circle").agg(
            expr("max(struct(reach / n_shingles, doc_id, component)) AS hub"),
            _n_blocks(F.sum("room"), rules).alias("n_blocks"),
        ),
        width=5,
    )
    candidates = members.join(hubs, "circle").filter("component != hub.component")
    candidates = candidates.withColumn("tile", expr("pmod(xxhash64(doc_id), n_blocks)"))
    hub_rows = candidates.selectExpr(
        "circle",
        "tile",
        "hub.doc_id",
        "hub.component",
        "true AS leads",
        "false AS trails",
    )
    candidate_rows = candidates.selectExpr(
        "circle", "tile", "doc_id", "component", "false", "true"
    )
    return materialize(hub_rows.distinct().union(candidate_rows))


def _find_unresolved_partitions(
    members: DataFrame, rules: DuplicateRules
) -> tuple[DataFrame, DataFrame]:
    """Return each group's members by partition (``part``), and the block layouts of partitions with multiple sides.

    Partition 0 holds all members with a non-null side. Any other partition ``p`` holds a subset of those with size
    below ``p``, and a subset of null-side members whose reach covers all sizes below ``p``. A size is within reach
    if and only if it has a 0 at the highest bit where it differs from ``reach + 1``. That bit and the bits above it
    identify the one partition in which the pair is compared.
    """
    size_bounds = members.groupBy("circle").agg(
        expr("min(n_shingles) FILTER (WHERE side IS NOT NULL) AS smallest"),
        expr("max(reach) FILTER (WHERE side IS NULL) AS farthest"),
    )
    bits = "filter(sequence(0, 31), bit -> getbit(bound, bit) = int(side IS NULL))"
    part_ids = f"transform({bits}, bit -> shiftleft(shiftright(bound, bit) | 1, bit))"
    by_size = (
        members.join(
            materialize_lookup_table(size_bounds.filter("smallest <= farthest")),
            "circle",
        )
        .withColumn("bound", expr("if(side IS NULL, reach + 1, n_shingles)"))
        .withColumn(
            "part",
            expr(
                f"explode(filter({part_ids}, number -> number - 1 BETWEEN smallest AND farthest))"
            ),
        )
        .withColumn("side", expr("nvl2(side, 0L, NULL)"))
    )
    parts = members.filter("side IS NOT NULL").selectExpr("*", "0L AS part")
    parts = parts.union(by_size.select(parts.columns))
    layouts = (
        parts.groupBy("circle", "part", "side")
        .agg(F.sum("room").alias("room"))
        .groupBy("circle", "part")
        .agg(
            F.max(struct("room", "side"))["side"].alias("core"),
            _n_blocks(F.max("room"), rules).alias("n_core"),
            _n_blocks(F.sum("room") - F.max("room"), rules).alias("n_fringe"),
        )
    )
    return parts, materialize_lookup_table(layouts.filter("n_fringe > 0"))


def _assign_all_pair_tiles(parts: DataFrame, layouts: DataFrame) -> DataFrame:
    """Assign tiles that cover every pair in a partition once, except pairs within its largest side (``core``).

    Non-core (fringe) blocks are numbered first. Each tile pairs a fringe block with itself or a later block.
    """
    block = "if(side <=> core, n_fringe + pmod(xxhash64(doc_id), n_core), pmod(xxhash64(doc_id), n_fringe))"
    return (
        parts.join(layouts, ["circle", "part"])
        .withColumn("block", expr(block))
        .withColumn(
            "other",
            expr("explode(sequence(0, n_fringe + if(side <=> core, 0, n_core) - 1))"),
        )
        .withColumn(
            "tile", expr("array(part, greatest(block, other), least(block, other))")
        )
        .selectExpr(
            "circle",
            "tile",
            "doc_id",
            "component",
            "block <= other AS leads",
            "block >= other AS trails",
        )
    )


def _links(tiled: DataFrame, texts: DataFrame, rules: DuplicateRules) -> DataFrame:
    tiles = repartition_for_fanout(
        tiled.join(texts, "doc_id"), "circle", "tile"
    ).groupBy("circle", "tile")
    return materialize(
        tiles.applyInArrow(lambda tile: link_tile(tile, rules), LINK_SCHEMA)
    )


def _components_from_links(links: DataFrame) -> DataFrame:
    return lowest_reachable(links).toDF("doc_id", "component")
