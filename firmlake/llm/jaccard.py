"""Group near-duplicate documents with an exact n-gram Jaccard join over signature trees.

In a single tree over the whole corpus, signatures would saturate well below the root, so the corpus
is first split into multiple trees by prefix filtering: two similar sets share one of their rarest
tokens (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007). A document is
assigned to the tree of each prefix token. Tokens with the same first document (``first_holder``)
share a tree, which keeps the number of trees per document small. Every edge is then found by
traversing a tree; see :mod:`firmlake.llm.signature_tree`.

Within a tree, a pair's overlap is bounded by the suffix of each set starting at that tree's token.
A member whose suffix is long enough to match a set of its own size is a core member, and every edge
has at least one. Pairs just below the threshold, such as pages generated from the same template,
fall outside the core and are never compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.expressions import index_range
from firmlake.functions.shipping import register_pickle_by_value
from firmlake.llm.arrays import lengths_to_bounds, rebatch_by_group
from firmlake.llm.shingles import find_shared_tokens
from firmlake.llm.signature_tree import Node, find_spanning_edges
from firmlake.llm.staging import (
    StagedTable,
    Workspace,
    salted_join,
    select_texts,
    with_group_aggregates,
    workspace,
)
from firmlake.operators.frames import union_all
from firmlake.operators.graphs import connected_components
from firmlake.store.scratch import materialize, scratch_scope

register_pickle_by_value(__name__)

_LOAD_EXPR = "shared + 64"


def group_near_duplicates(
    docs_df: DataFrame,
    threshold_pct: int = 75,
    shingle_words: int = 5,
    block_shingles: int = 1 << 18,
    bucket_shingles: int = 1 << 19,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id).

    Each text becomes a set of distinct word shingles, after splitting on ASCII whitespace and
    lowercasing A to Z. A text with too few words is a single shingle. Two texts share an edge if
    their Jaccard similarity is at least ``threshold_pct`` percent. The components are exact, but
    already connected documents are not compared, so a large group of duplicates takes linear time.

    ``block_shingles`` and ``bucket_shingles`` only bound task memory. A tree larger than
    ``block_shingles`` is first traversed in overlapping blocks. Documents left outside its largest
    component are then compared with those of its blocks whose overlap and sizes allow a match.
    A document is skipped if it is in a large component itself and the signatures of the other large
    components rule out a match.

    Null texts and texts without words have no shingles and no edges. Long texts are not truncated.
    See ``deduplicate_by_id`` for null and duplicate ids. Other columns are ignored, and empty input
    returns no rows.
    """
    with workspace(docs_df.sparkSession) as ws:
        sizes_df, tokens_df = find_shared_tokens(
            ws, select_texts(docs_df), shingle_words, bucket_shingles
        )
        sets = ws.stage(
            tokens_df.join(sizes_df, "doc_id").filter(
                f"100 * shared >= {threshold_pct} * size"
            )
        )
        members = ws.stage(
            _tree_members(sets.rows, threshold_pct, block_shingles),
            split=F.expr("count_if(blocks > 1)"),
        )

        edges = _links(ws, _overlapping_blocks(members.rows), sets.rows, threshold_pct)
        labels = _connected_components(ws, edges)
        if members.measures["split"]:
            labelled_df = ws.stage(
                _members_of_split_trees(members.rows, labels.rows)
            ).rows
            labelled_df = _flag_settled_members(
                ws, labelled_df, sets.rows, threshold_pct, block_shingles
            )
            blocks = _build_residual_blocks(labelled_df, block_shingles)
            if (edges := _links(ws, blocks, sets.rows, threshold_pct)).size:
                labels = _connected_components(ws, edges, labels)

        min_ids_df = with_group_aggregates(labels.rows, "label", least_id="min(doc_id)")
        return materialize(
            sizes_df.join(min_ids_df, "doc_id", "left").selectExpr(
                "doc_id",
                "size as n_shingles",
                "coalesce(least_id, doc_id) as component_id",
            )
        )


def _tree_members(
    sets_df: DataFrame, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Assign documents to each ``tree`` whose root bounds allow a match with a ``core`` member.

    ``blocks`` is the tree's block count. Documents with equal sets have the same ``identity``.
    """

    def build_prefix_expr(condition: str) -> str:
        return f"""aggregate(
            tokens,
            named_struct('tokens', 0, 'left', shared),
            (prefix, token) -> if(
                {condition},
                named_struct('tokens', prefix.tokens + 1, 'left', prefix.left - token.weight),
                prefix
            )
        )"""

    def build_trees_expr(prefix: str) -> str:
        return f"array_distinct(slice(tokens.first_holder, 1, {prefix}.tokens))"

    probe_prefix = build_prefix_expr(f"100 * prefix.left >= {threshold_pct} * size")
    core_prefix = build_prefix_expr(
        f"{100 + threshold_pct} * prefix.left >= {2 * threshold_pct} * size"
    )
    prefixes_df = sets_df.withColumn("inner", F.expr(core_prefix)).selectExpr(
        "doc_id",
        "size",
        "shared",
        "if(shared = size, md5(string(tokens.token)), string(doc_id)) as identity",
        "`inner`.left as beyond_core",
        f"size({build_trees_expr('`inner`')}) as core_trees",
        f"{build_trees_expr(probe_prefix)} as trees",
    )
    exploded_df = prefixes_df.selectExpr(
        "* except (trees)", "posexplode_outer(trees) as (nth, tree)"
    )
    with_stats_df = with_group_aggregates(
        exploded_df.withColumn("core", F.expr("nth < core_trees")).drop(
            "nth", "core_trees"
        ),
        "tree",
        having="members > 1 and smallest is not null",
        members="count(*)",
        smallest="min(if(core, size, null))",
        blocks=f"ceil(sum({_LOAD_EXPR}) / {block_shingles})",
    )
    is_candidate = f"core or {100 + threshold_pct} * beyond_core >= {threshold_pct} * (size + smallest)"
    return with_stats_df.filter(is_candidate).select(
        "tree", "blocks", "doc_id", "shared", "identity", "core"
    )


def _overlapping_blocks(members: DataFrame) -> DataFrame:
    """Hash each member into up to two of its tree's blocks, so components connect across blocks."""
    block_ids = "transform(array(0, 1), n -> xxhash64(tree, pmod(xxhash64(n, tree, doc_id), blocks)))"
    return members.selectExpr(
        "doc_id", "doc_id label", f"explode(array_distinct({block_ids})) block"
    )


def _members_of_split_trees(members: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add the component ``label`` to members of split trees, deduplicating equal sets per label."""
    return (
        members.filter("blocks > 1")
        .join(labels_df, "doc_id", "left")
        .withColumn("label", F.coalesce("label", "doc_id"))
        .groupBy("tree", "blocks", "identity", "shared", "core", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("identity")
    )


def _flag_settled_members(
    ws: Workspace,
    labelled_df: DataFrame,
    sets_df: DataFrame,
    threshold_pct: int,
    block_shingles: int,
) -> DataFrame:
    """Flag members of large components as ``settled`` if they cannot match another large component.

    A tree's other large components are treated as one node that no task has to hold in memory.
    Their combined tokens bound a member's overlap, and the smallest set containing one of the
    shared tokens bounds the union.
    """
    large_df = labelled_df.groupBy("tree", "label").agg(
        F.expr(f"sum({_LOAD_EXPR}) as load")
    )
    large_df = large_df.filter(f"load > {block_shingles}").drop("load")
    multi_component_trees_df = large_df.groupBy("tree").count().filter("count > 1")
    candidate_components = ws.stage(
        large_df.join(multi_component_trees_df, "tree", "left_semi")
    )
    if not candidate_components.size:
        return labelled_df.withColumn("settled", F.lit(False))

    member_tokens_df = (
        salted_join(labelled_df, candidate_components.rows, ["tree", "label"])
        .join(sets_df, "doc_id")
        .selectExpr("tree", "label", "doc_id", "size", "inline(tokens)")
        .withColumn("bit", F.xxhash64("tree", "token"))
    )
    min_size_if_shared = "if(min(label) <> max(label), min(size), null)"
    bounds_df = (
        with_group_aggregates(member_tokens_df, "bit", smallest=min_size_if_shared)
        .groupBy("tree", "doc_id", "size")
        .agg(
            F.expr("sum(nvl2(smallest, weight, 0)) overlap"),
            F.expr("min(smallest) smallest"),
        )
    )
    below_threshold = f"100 * overlap < {threshold_pct} * (size + greatest(smallest, overlap) - overlap)"
    flags_df = bounds_df.selectExpr("tree", "doc_id", f"{below_threshold} as settled")
    flagged_df = labelled_df.join(flags_df, ["tree", "doc_id"], "left").fillna(
        {"settled": False}
    )
    return ws.stage(flagged_df).rows


def _build_residual_blocks(labelled_df: DataFrame, block_shingles: int) -> DataFrame:
    """Build blocks that pair each residual member of a split tree with all its candidate matches.

    A residual member is neither settled nor in the tree's largest component, so every missing edge
    involves one. Core residuals are compared with all blocks, and the rest only with core blocks.
    """
    load_filters = {
        "all": "true",
        "core": "core",
        "inner": "core and not settled",
        "outer": "not core and not settled",
    }
    component_loads_df = labelled_df.groupBy("tree", "label").agg(
        *(
            F.expr(f"sum(if({condition}, {_LOAD_EXPR}, 0)) as {name}_load")
            for name, condition in load_filters.items()
        )
    )
    largest = "max(struct(all_load, label, inner_load, outer_load))"
    tree_stats_df = component_loads_df.groupBy("tree").agg(
        F.expr(f"{largest}.label as largest"),
        F.expr(f"ceil(sum(core_load) / {block_shingles}) as core_blocks"),
        *(
            F.expr(
                f"ceil((sum({name}_load) - {largest}.{name}_load) / {block_shingles}) as {name}_blocks"
            )
            for name in ("inner", "outer")
        ),
    )
    # Salt the join key with the block number so a huge tree does not become a hot key.
    salted_df = labelled_df.withColumn("own", F.expr("pmod(xxhash64(doc_id), blocks)"))
    residual_trees_df = tree_stats_df.filter("inner_blocks + outer_blocks > 0")
    stats_by_block_df = residual_trees_df.join(
        salted_df.select("tree", "own").distinct(), "tree"
    )

    def build_grid_expr(
        probe_filter: str, probe_blocks: str, target_filter: str, target_blocks: str
    ) -> str:
        """Build SQL that replicates targets down their grid column and residual probes across their row."""
        row, column = (
            f"pmod(xxhash64(doc_id), {count})"
            for count in (probe_blocks, target_blocks)
        )
        cell = f"xxhash64(tree, '{probe_blocks}', {{}}, {{}})"
        target_cells = (
            f"transform({index_range(probe_blocks)}, n -> {cell.format('n', column)})"
        )
        probe_cells = (
            f"transform({index_range(target_blocks)}, n -> {cell.format(row, 'n')})"
        )
        is_residual = f"{probe_filter} and label <> largest and not settled"
        return f"if({target_filter}, {target_cells}, array()) || if({is_residual}, {probe_cells}, array())"

    core_grid = build_grid_expr("core", "inner_blocks", "true", "blocks")
    block_ids = f"{core_grid} || {build_grid_expr('not core', 'outer_blocks', 'core', 'core_blocks')}"
    return salted_df.join(stats_by_block_df, ["tree", "own"]).selectExpr(
        "doc_id", "label", f"explode(array_distinct({block_ids})) as block"
    )


def _links(
    ws: Workspace, blocks: DataFrame, sets_df: DataFrame, threshold_pct: int
) -> StagedTable:
    """Find edges (``a``, ``b``) between the labels of similar documents within each ``block``."""
    return ws.stage(
        blocks.join(
            sets_df.select("doc_id", "size", "tokens.token", "tokens.weight"), "doc_id"
        )
        .repartition("block")
        .sortWithinPartitions("block", "doc_id")
        .mapInArrow(partial(_traverse_blocks, threshold_pct), "a long, b long")
    )


def _connected_components(ws: Workspace, *edge_tables: StagedTable) -> StagedTable:
    """Return each ``doc_id`` in the edge tables with its component's representative id as ``label``."""
    edges_df = union_all(table.rows.toDF("a", "b") for table in edge_tables)
    with scratch_scope():
        components_df = connected_components(
            edges_df.selectExpr("string(a) as a", "string(b) as b"),
            edge_count=sum(table.size for table in edge_tables),
        )
        return ws.stage(
            components_df.selectExpr("bigint(node) doc_id", "bigint(component) label")
        )


def _traverse_blocks(
    threshold_pct: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, bounds in rebatch_by_group(batches, ["block"]):
        edges = [
            edge
            for start, end in pairwise(bounds.tolist())
            for edge in find_spanning_edges(
                _build_leaves(batch.slice(start, end - start)), threshold_pct
            )
        ]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": a, "b": b})


def _build_leaves(block: pa.RecordBatch) -> list[Node]:
    """Build one leaf per document, with a bit for each shingle it shares within the block."""
    _, first_indices, codes, doc_freqs = np.unique(
        block["token"].flatten().to_numpy(),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    bit_widths = np.where(
        doc_freqs > 1, block["weight"].flatten().to_numpy()[first_indices], 0
    )
    bounds = lengths_to_bounds(block["token"].value_lengths().to_numpy()).tolist()
    labels = block["label"].to_numpy()
    _, components, component_sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )

    keyed_leaves = []
    for row, size in enumerate(block["size"].to_pylist()):
        token_mask = np.zeros(len(bit_widths), bool)
        token_mask[codes[bounds[row] : bounds[row + 1]]] = True
        bitmap = int.from_bytes(
            np.packbits(np.repeat(token_mask, bit_widths)).tobytes()
        )
        leaf = Node(bitmap, size, int(labels[row]))
        # Keep known components adjacent, then sort by highest bit, which similar sets tend to share.
        component_key = components[row] if component_sizes[components[row]] > 1 else -1
        keyed_leaves.append(
            ((component_key, bitmap.bit_length(), size - leaf.most_bits, row), leaf)
        )
    return [leaf for _, leaf in sorted(keyed_leaves)]
