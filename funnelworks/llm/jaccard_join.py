"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts into one *node*, and partition its shingle set into subsets (see ``segments``).
2. Prune nodes with more unshared subsets than the allowed distance, as they cannot match. This removes most nodes.
3. Build an inverted index of the remaining subsets and their one-deletion neighbourhoods. Each node
   allocates its probe units to the segments with the shortest posting lists.
4. Cluster likely matches (``family``). In a large cluster, the nodes within half the allowed distance of the
   consensus form its *core*. Jaccard distance is a metric, so they all match and their links are only counted.
5. Pack nodes into blocks of bounded size, and join probes to the index block by block, skipping pairs
   within a core. This yields candidate block pairs without materializing a row per pair of texts.
6. Verify the candidates of each block pair exactly, returning one edge and a link count per node.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.llm.arrays import Ragged, make_struct_array
from funnelworks.llm.documents import (
    DOC_KEY,
    NULL_ID,
    DOC_REPARTITION_OPTIONS,
    join_results,
    select_with_key,
)
from funnelworks.llm.segments import (
    INDEX_ENTRY_SCHEMA,
    BAND_SIGNATURES_SCHEMA,
    Partitioning,
)
from funnelworks.llm.shingles import (
    consensus_overlap,
    intersection_sizes,
    hash_shingles,
    assign_shingle_ids,
)
from funnelworks.llm.workers import make_arrow_udf, map_batches
from funnelworks.operators.graph import find_connected_components
from funnelworks.operators.joins import find_hot_buckets, lookup_join, add_group_totals
from funnelworks.operators.relational import aggregate, with_columns, project
from funnelworks.scratch import Scratch

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Target number of shingles per block. Each set adds a fixed overhead to its own size.
BLOCK_SHINGLES = 1 << 17
_SET_OVERHEAD = 128
_BLOCK_LOAD_SQL = f"sum(n_shingles + {_SET_OVERHEAD})"

# A fixed fraction of any band has no token in a given segment, so that posting list is probed as a last resort.
_BLANK_PENALTY = 1e9

# A cluster's consensus is the shingles found in a majority of this many sampled members, which cancels individual edits.
_CONSENSUS_SAMPLE_SIZE = 5
_NO_CORE = -1

_TEXT_SQL = "coalesce(text, '')"
_DIGEST_SQL = f"unhex(sha2({_TEXT_SQL}, 256))"
_NODE_REPARTITION_OPTIONS = {"salt": "hash(node)", "rows_per_slice": 64}
_BLOCK_REPARTITION_OPTIONS = {"salt": "hash(block)", "rows_per_slice": 16}


def _segment_documents(
    docs: DataFrame, width: int, partitioning: Partitioning
) -> DataFrame:
    """Give each row a ``node`` id, a text ``digest`` and band signatures (``visits``), without shuffling any text."""

    def segment_sets(text: pa.Array) -> pa.Array:
        encoded = text.dictionary_encode()
        sets = hash_shingles(encoded.dictionary, width)
        return make_struct_array(
            n_shingles=sets.lengths, visits=partitioning.visits(sets)
        ).take(encoded.indices)

    segment_udf = make_arrow_udf(
        docs.sparkSession,
        segment_sets,
        f"n_shingles bigint, visits {BAND_SIGNATURES_SCHEMA}",
    )
    segmented = with_columns(
        select_with_key(docs, text=_TEXT_SQL),
        digest=_DIGEST_SQL,
        described=segment_udf("text"),
    )
    return project(
        segmented,
        "* EXCEPT (version, described)",
        "described.*",
        node="monotonically_increasing_id()",
    )


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its smallest ``node`` and ``doc`` ids and its number of ``copies``."""
    return aggregate(
        rows,
        ["digest", "n_shingles"],
        node="min(node)",
        doc="min(doc)",
        copies="count(*)",
    )


def _find_candidate_nodes(
    rows: DataFrame, nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the nodes that may have a match, with the ``bands`` in which one is possible.

    Duplicates of a text have the same subsets, so a subset is shared only if its row count exceeds ``copies``.
    """
    band_signatures = rows.selectExpr("node", "inline(visits)")
    subsets = band_signatures.selectExpr(
        "explode(signatures) AS signature", "node", "band"
    )
    repeated = add_group_totals(subsets, "signature", n_rows="count(*)").where(
        "n_rows > 1"
    )
    subset_counts = aggregate(
        repeated, ["node", "band", "n_rows"], n_subsets="count(*)"
    )
    thresholds = project(
        band_signatures, "node", "band", needed="size(signatures) - max_distance"
    )
    joined = thresholds.join(nodes.select("node", "copies"), "node").join(
        subset_counts, ["node", "band"], "left"
    )
    overlaps = with_columns(
        joined,
        n_shared="sum(IF(n_rows > copies, n_subsets, 0)) OVER (PARTITION BY node, band)",
    )
    # Materialize separately so that the signature shuffle is freed before the texts are shuffled.
    bands = scratch.store(
        aggregate(
            overlaps.where("n_shared >= needed"),
            ["node", "copies"],
            bands="collect_set(band)",
        )
    )
    return scratch.store(rows.select("node", "text", "n_shingles").join(bands, "node"))


def _build_inverted_index(
    candidate_nodes: DataFrame, width: int, partitioning: Partitioning, scratch: Scratch
) -> DataFrame:
    """Return the index entries another node can match, with each posting list's size and smallest node (``lead``)."""

    def build_index_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = Ragged.from_list(batch["bands"])
            sets = hash_shingles(batch["text"], width).take(bands.rows)
            yield partitioning.entries(
                batch["node"].to_numpy()[bands.rows], sets, bands.values
            )

    entries = scratch.store(
        map_batches(
            candidate_nodes.select("node", "text", "bands"),
            build_index_entries,
            INDEX_ENTRY_SCHEMA,
        )
    )
    entries_with_totals = add_group_totals(
        entries,
        "signature",
        n_whole="count_if(NOT deletion)",
        n_deleted="count_if(deletion)",
        lead="min(node)",
    )
    index = scratch.store(
        entries_with_totals.where("n_whole > 0 AND n_whole + n_deleted > 1")
    )
    scratch.release(entries)
    return index


def _select_probes(index: DataFrame) -> DataFrame:
    """Select the posting lists that each node probes, skipping its ``spare_units`` most expensive probe units.

    A segment's first unit looks up identical subsets. Its second looks up subsets with one extra token
    (through their deletion variants) and subsets with one token fewer (through its own).
    """
    lookups_sql = """
        IF(
            deletion,
            array(struct(2 AS unit, false AS deletion, n_whole AS length)),
            array(
                struct(1 AS unit, false AS deletion, n_whole - 1 AS length),
                struct(2 AS unit, true AS deletion, n_deleted AS length)
            )
        )
    """
    probe_entries = index.where("spare_units IS NOT NULL").repartition("node")
    probes = probe_entries.selectExpr(
        "node", "segment", "signature", "blank", "spare_units", f"inline({lookups_sql})"
    )
    cost_sql = f"length * IF(blank, {_BLANK_PENALTY}D, 1D)"
    probe_costs = with_columns(
        probes, cost=f"sum({cost_sql}) OVER (PARTITION BY node, segment ORDER BY unit)"
    )
    ranked = with_columns(
        probe_costs,
        rank="dense_rank() OVER (PARTITION BY node ORDER BY cost DESC, unit DESC, segment)",
    )
    return ranked.where("rank > spare_units AND length > 0").select(
        "node", "signature", "deletion"
    )


def _assign_clusters(index: DataFrame, candidate_nodes: DataFrame) -> DataFrame:
    """Assign each indexed node a cluster id (``family``): the most frequent ``lead`` of its posting lists."""
    most_common_lead = F.mode(F.expr("IF(blank, NULL, lead)"), deterministic=True)
    clusters = aggregate(index, ["node"], family=F.coalesce(most_common_lead, "node"))
    return clusters.join(candidate_nodes.select("node", "n_shingles", "copies"), "node")


def _assign_blocks(
    members: DataFrame, group_keys: list[str], block_shingles: int, scratch: Scratch
) -> DataFrame:
    """Hash-partition each group into blocks, adding a ``block`` id and a ``large`` flag for multi-block groups."""
    block_counts = aggregate(
        members, group_keys, n_blocks=f"ceil({_BLOCK_LOAD_SQL} / {block_shingles})"
    )
    joined = lookup_join(
        members,
        scratch.store(block_counts.where("n_blocks > 1")),
        group_keys,
        **_NODE_REPARTITION_OPTIONS,
    )
    block_id = F.xxhash64(
        *group_keys, F.expr("pmod(xxhash64(node), coalesce(n_blocks, 1))")
    )
    return scratch.store(
        with_columns(joined, block=block_id, large="n_blocks IS NOT NULL").drop(
            "n_blocks"
        )
    )


def _filter_near_consensus(
    members: DataFrame, texts: DataFrame, width: int, percent: int, scratch: Scratch
) -> DataFrame:
    """Return the block members within half the allowed distance of their cluster's consensus."""

    def filter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sample_texts, block in zip(batch["voters"], batch["members"]):
                rows = pa.RecordBatch.from_struct_array(block.values)
                intersection, union = consensus_overlap(
                    rows["text"], sample_texts.values, width
                )
                yield rows.drop_columns("text").filter(
                    200 * intersection >= (100 + percent) * union
                )

    sample_expr = F.array(
        *(
            F.min_by("node", F.xxhash64("node", F.lit(seed)))
            for seed in range(_CONSENSUS_SAMPLE_SIZE)
        )
    )
    sampled_nodes = aggregate(members, ["family"], nodes=sample_expr).selectExpr(
        "family", "explode(nodes) AS node"
    )
    cluster_samples = scratch.store(
        aggregate(
            sampled_nodes.join(texts, "node"), ["family"], voters="collect_list(text)"
        )
    )
    blocks = members.select("family", "block").distinct()
    block_samples = lookup_join(
        blocks, cluster_samples, ["family"], "inner", **_BLOCK_REPARTITION_OPTIONS
    )
    block_members = aggregate(
        members.join(texts, "node"),
        ["block"],
        members="collect_list(struct(node, family, n_shingles, copies, text))",
    )
    joined = block_members.join(block_samples, "block").select("voters", "members")
    schema = "node bigint, family bigint, n_shingles bigint, copies bigint"
    return scratch.store(map_batches(joined, filter_blocks, schema))


def _build_cores(near_consensus: DataFrame, block_shingles: int) -> DataFrame:
    """Return each ``core`` node with the core's smallest node (``root``) and its ``n_links`` within the core.

    Members that would not fill a block form no core, as separating them would only add block pairs.
    """
    totals = aggregate(
        near_consensus,
        ["family"],
        root="min(node)",
        n_rows="sum(copies)",
        load=_BLOCK_LOAD_SQL,
    )
    core_nodes = lookup_join(
        near_consensus,
        totals.where(f"load > {block_shingles}"),
        ["family"],
        "inner",
        **_NODE_REPARTITION_OPTIONS,
    )
    return project(core_nodes, "node", "root", n_links="n_rows - copies", core="family")


def _generate_block_candidates(
    index: DataFrame, blocks: DataFrame, scratch: Scratch
) -> DataFrame:
    """For each block pair (``low``, ``high``), return the nodes in either block with a probe match in the other.

    Posting lists are partitioned by core. Probes select partitions, skipping their own core, before joining to blocks.
    """
    posting_key = ["signature", "deletion"]
    block_probes, block_entries = (
        aggregate(
            side.join(blocks, "node"),
            [*posting_key, "core", "block"],
            nodes="array_sort(collect_list(node))",
        )
        for side in (_select_probes(index), index)
    )
    postings = scratch.store(
        project(
            block_entries,
            *posting_key,
            part="core",
            other_block="block",
            others="nodes",
        )
    )
    partitions = postings.select(*posting_key, "part").distinct()
    probe_partitions = lookup_join(
        scratch.store(block_probes),
        partitions,
        posting_key,
        "inner",
        **_BLOCK_REPARTITION_OPTIONS,
    )
    filtered_probes = scratch.store(
        probe_partitions.where(f"part <> core OR core = {_NO_CORE}")
    )
    matches = lookup_join(
        filtered_probes,
        postings,
        [*posting_key, "part"],
        "inner",
        **_BLOCK_REPARTITION_OPTIONS,
    )
    pairs = aggregate(
        matches.where("nodes <> others OR size(nodes) > 1"),
        ["least(block, other_block) AS low", "greatest(block, other_block) AS high"],
        nodes="array_union(flatten(collect_set(nodes)), flatten(collect_set(others)))",
    )
    return pairs.selectExpr("low", "high", "explode(nodes) AS node")


def _connected_components(
    count: int, source: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Label ``count`` vertices with the smallest vertex in their component, given edges ``(source[i], other[i])``."""
    labels = np.arange(count)
    while (unmerged := labels[source] != labels[other]).any():
        source, other = source[unmerged], other[unmerged]
        np.minimum.at(
            labels,
            np.maximum(labels[source], labels[other]),
            np.minimum(labels[source], labels[other]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _verified_links(candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Verify each block pair, returning every linked node's smallest reachable node and ``n_links`` within that pair."""

    def verify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            node, block, copies = (
                members.field(name).to_numpy() for name in ("node", "block", "copies")
            )
            sets = assign_shingle_ids(members.field("text"), width)
            rows_by_pair = Ragged.from_lengths(
                np.arange(len(members)), batch["members"].value_lengths().to_numpy()
            )
            root = node.copy()
            n_links = np.zeros(len(members), np.int64)
            for pair_index, block_ids in enumerate(
                zip(batch["low"].to_numpy(), batch["high"].to_numpy())
            ):
                rows = rows_by_pair[pair_index]
                left, right = (rows[block[rows] == block_id] for block_id in block_ids)
                intersection = intersection_sizes(sets.take(left), sets.take(right))
                is_similar = 100 * intersection >= percent * (
                    sets.lengths[left, None] + sets.lengths[right] - intersection
                )
                left_idx, right_idx = np.nonzero(
                    np.triu(is_similar, 1)
                    if block_ids[0] == block_ids[1]
                    else is_similar
                )
                source, target = left[left_idx], right[right_idx]
                np.add.at(n_links, source, copies[target])
                np.add.at(n_links, target, copies[source])
                root[rows] = node[
                    rows[
                        _connected_components(
                            len(rows), source - rows[0], target - rows[0]
                        )
                    ]
                ]
            yield pa.record_batch(
                {"node": node, "root": root, "n_links": n_links}
            ).filter(n_links > 0)

    sorted_members_sql = "sort_array(collect_list(struct(node, block, copies, text)))"
    block_pairs = aggregate(candidates, ["low", "high"], members=sorted_members_sql)
    return map_batches(
        block_pairs, verify_blocks, "node bigint, root bigint, n_links bigint"
    )


def _build_edges(
    candidate_nodes: DataFrame,
    width: int,
    percent: int,
    block_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the within-core and verified links, each counted once. The index is deleted once they are stored."""
    with Scratch(candidate_nodes.sparkSession, "jaccard-index") as index_scratch:
        index = _build_inverted_index(
            candidate_nodes, width, Partitioning(percent), index_scratch
        )
        members = index_scratch.store(_assign_clusters(index, candidate_nodes))
        texts = candidate_nodes.select("node", "text")
        large_clusters = _assign_blocks(
            members, ["family"], block_shingles, index_scratch
        ).where("large")
        cores = _build_cores(
            _filter_near_consensus(
                large_clusters, texts, width, percent, index_scratch
            ),
            block_shingles,
        )
        members_with_core = members.join(
            cores.select("node", "core"), "node", "left"
        ).fillna({"core": _NO_CORE})
        blocks = _assign_blocks(
            members_with_core, ["family", "core"], block_shingles, index_scratch
        ).select("node", "core", "block", "copies")
        candidates = _generate_block_candidates(index, blocks, index_scratch).join(
            texts.join(blocks, "node"), "node"
        )
        return scratch.store(
            _verified_links(candidates, width, percent).unionByName(cores.drop("core"))
        )


def _assign_components(
    nodes: DataFrame, links: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each ``digest``'s shingle count, link count and component ``leader`` (the smallest doc and digest)."""
    roots = find_connected_components(
        links.where("node > root").select("node", "root").distinct()
    )
    degrees = aggregate(links, ["node"], n_links="sum(n_links)")
    linked = degrees.join(roots, "node", "left").join(nodes, "node")
    linked = scratch.store(
        project(linked, "node", "doc", "digest", "n_links", root="coalesce(root, node)")
    )
    leaders = scratch.store(
        aggregate(linked, ["root"], leader="min(struct(doc, digest))")
    )
    node_leaders = lookup_join(
        linked.select("node", "root", "n_links"),
        leaders,
        ["root"],
        **_NODE_REPARTITION_OPTIONS,
    )
    return project(
        nodes.join(node_leaders, "node", "left"),
        "digest",
        "n_shingles",
        n_links="IF(n_shingles = 0, 0, coalesce(n_links, 0) + copies - 1)",
        leader="coalesce(leader, struct(doc, digest))",
    )


def _similarity_join(
    docs: DataFrame, width: int, percent: int, block_shingles: int
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``n_links`` and a component leader flag (``leads``) per ``DOC_KEY``."""
    if width < 1 or percent not in range(1, 101):
        raise ValueError(
            "a shingle needs at least one word, and the similarity is a whole percentage from 1 to 100"
        )
    percent = int(percent)
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        segmented = scratch.store(
            _segment_documents(docs, width, Partitioning(percent))
        )
        nodes = scratch.store(_build_nodes(segmented))
        candidate_nodes = _find_candidate_nodes(segmented, nodes, scratch)
        scratch.release(segmented)
        components = _assign_components(
            nodes,
            _build_edges(candidate_nodes, width, percent, block_shingles, scratch),
            scratch,
        )
        hot_buckets = find_hot_buckets(
            nodes, ["digest"], "copies", DOC_REPARTITION_OPTIONS["rows_per_slice"]
        )
        rows = lookup_join(
            select_with_key(docs, digest=_DIGEST_SQL).distinct(),
            components,
            ["digest"],
            hot=hot_buckets,
            **DOC_REPARTITION_OPTIONS,
        )
        results = project(
            rows,
            *DOC_KEY,
            "n_shingles",
            component_id=f"nullif(IF(n_shingles = 0, doc, leader.doc), {NULL_ID})",
            n_links="n_links",
            leads="n_shingles = 0 OR leader = struct(doc, digest)",
        )
        return scratch.keep(results)


def assign_similarity_components(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add each row's shingle count (``n_shingles``), ``component_id`` and number of links (``n_links``).

    A document's shingle set is its distinct sequences of ``shingle_words`` ASCII-lowercased words; a
    shorter text forms a single shingle. Two rows are linked if their Jaccard similarity is at least
    ``min_percent`` percent. ``component_id`` is the smallest ``doc_id`` in the connected component,
    and is null only if all of its ids are null. A null or wordless text has an empty set and no links.
    Duplicate rows link to each other. Texts are never truncated. The new columns replace existing
    columns of the same name. Empty input returns no rows.

    The cost is linear for exact duplicates and for near duplicates within half the allowed distance
    of their common original. More distant near duplicates are compared with their whole group, in
    pairs of blocks of ``block_shingles`` shingles.
    """
    return join_results(
        docs,
        _similarity_join(docs, shingle_words, min_percent, block_shingles).drop(
            "leads"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the smallest id in each component (see ``assign_similarity_components``).

    Ties on id are broken by text digest, and duplicate rows are reduced to one. Columns are unchanged.
    """
    leaders = (
        _similarity_join(docs, shingle_words, min_percent, block_shingles)
        .where("leads")
        .select(DOC_KEY)
    )
    rows = select_with_key(docs, row="struct(*)").join(leaders, DOC_KEY, "left_semi")
    return rows.dropDuplicates(DOC_KEY).select("row.*")
