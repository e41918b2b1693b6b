"""Near-duplicate document clustering with MinHash LSH and star-shaped candidate edges.

Documents with identical shingle sets collapse into one node. Nodes whose signatures match in a band
share a bucket, and each is compared only with the bucket's center, so a bucket of n nodes costs
n - 1 comparisons. Every edge is verified against the full shingle sets.

Two members of a bucket can be similar to each other but not to its center. Buckets that still span
multiple components therefore go through three more stages, each leaving few members for the next:

1. An exact similarity bound prunes members with too many unique shingles to match anything, such as
   the many documents that share only a template.
2. The bucket's most representative members become the centers of additional stars.
3. The remaining outliers are compared with the rest of their bucket in blocks of bounded size. Only
   this stage costs O(outliers * members), and each block emits a spanning forest instead of pairs.

The resulting components are the same as those from an all-pairs comparison within every bucket.

Aggregates by bucket or shingle are materialized before being joined back. Spark splits skewed keys
in a join of two tables, but not in a join that directly follows an aggregation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkmill.functions.arrays import to_list_array
from inkmill.functions.arrow import OutputSchema, matrix_to_list_array, map_tables
from inkmill.llm.components import connected_components, find_component_roots
from inkmill.llm.minhash import HashedSets, shingle_set
from inkmill.llm.rows import deduplicate_by_key, unwrap_rows
from inkmill.llm.text import map_texts, sanitize_text
from inkmill.sources.workspace import Workspace

Numbers = Column | np.ndarray | int

# Number of additional star centers for a bucket that its first star leaves unresolved.
TYPICAL_CENTERS = 4

# Target block size in shingles, and the fixed overhead added to each member's shingle count.
BLOCK_SHINGLES = 500_000
MEMBER_SHINGLES = 500


@dataclass(frozen=True)
class MinHashDeduplicator:
    """Clusters documents whose word shingle sets have at least ``min_percent`` Jaccard similarity.

    With the default bands, LSH misses a pair with 80% similarity about once in 20,000 times.

    A text with fewer than ``shingle_words`` words is a single shingle. Rows with a null id or a
    null or blank text never match. Rows that share an id are treated as one document, which has the
    matches of all their texts. Other columns are ignored, and empty input gives an empty result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 25
    band_bins: int = 5

    def components(self, docs: DataFrame, work_dir: str | None = None) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag per input row.

        A component's id is its smallest document id, and only that document is kept.
        """
        labelled = self._label(docs, work_dir)
        return labelled.select("key.doc_id", "n_shingles", "component_id", "kept")

    def drop(self, docs: DataFrame, work_dir: str | None = None) -> DataFrame:
        """Drop near-duplicates, preserving all columns and one row per distinct id and text."""
        kept_keys = self._label(docs, work_dir).filter("kept").select("key").distinct()
        return unwrap_rows(
            deduplicate_by_key(docs, _doc_key()).join(kept_keys, "key", "left_semi")
        )

    def _label(self, docs: DataFrame, work_dir: str | None) -> DataFrame:
        workspace = Workspace.fresh(docs.sparkSession, "near-duplicates", work_dir)
        keyed_docs = docs.select(_doc_key().alias("key"), sanitize_text().alias("text"))
        sketches = workspace.write("sketches", self._sketch(keyed_docs))
        nodes = workspace.write(
            "nodes",
            (
                sketches.filter("n_shingles > 0 AND key.doc_id IS NOT NULL")
                .groupBy("digest", "n_shingles", "buckets")
                .agg(F.min("key.doc_id").alias("node"))
            ),
        )
        texts = keyed_docs.selectExpr("key.doc_id AS node", "text")
        roots = nodes.join(self._link(nodes, texts, workspace), "node", "left").select(
            "digest", F.coalesce("root", "node").alias("root")
        )
        doc_id = F.col("key.doc_id")
        component_id = F.when(doc_id.isNotNull(), F.coalesce("root", doc_id))
        return sketches.join(roots, "digest", "left").select(
            "key",
            "n_shingles",
            component_id.alias("component_id"),
            doc_id.eqNullSafe(component_id).alias("kept"),
        )

    def _sketch(self, docs: DataFrame) -> DataFrame:
        output = OutputSchema(
            docs, ["key"], "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
        )

        def compute_sketches(batch: pa.Table) -> pa.Table:
            shingle_sets = HashedSets.of(batch["text"], self.shingle_words)
            return output.extend(
                batch,
                {
                    "n_shingles": shingle_sets.sizes,
                    "digest": shingle_sets.digests(),
                    "buckets": matrix_to_list_array(
                        shingle_sets.buckets(self.n_bands, self.band_bins)
                    ),
                },
            )

        return map_texts(docs, compute_sketches, output)

    def _link(
        self, nodes: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return ``(node, root)`` for each node connected to a node with a smaller id."""
        node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
        buckets = node_buckets.groupBy("bucket").agg(
            F.min("node").alias("center"), F.count("*").alias("n")
        )
        buckets = workspace.write("buckets", buckets.filter("n > 1"))
        members = workspace.write("members", node_buckets.join(buckets, "bucket"))
        candidates = members.select("node").distinct()
        texts = workspace.write("texts", texts.join(candidates, "node", "left_semi"))
        pairs = members.filter("node != center")
        roots = connected_components(
            self._confirm(pairs, texts), workspace.child("first-stars")
        )

        unresolved = _get_unresolved_members(
            _with_components(pairs.filter("n > 2"), roots), workspace.child("unsettled")
        )
        if unresolved is not None:
            unresolved = _get_unresolved_members(
                self._hopeful(unresolved, texts, workspace), workspace.child("hopeful")
            )
        if unresolved is None:
            return roots
        pairs = unresolved.join(
            workspace.write("centers", _select_bucket_centers(unresolved)), "bucket"
        ).filter(
            (F.col("component") != F.col("center_component"))
            & self._suffices(
                F.least("n_shared", "center_shared"), F.expr("size + center_size")
            )
        )
        edges = roots.union(self._confirm(pairs, texts))
        roots = connected_components(edges, workspace.child("more-stars"))

        unresolved = _get_unresolved_members(
            _with_components(unresolved, roots, "size"), workspace.child("strays")
        )
        if unresolved is None:
            return roots
        forests = self._meet_in_blocks(unresolved, texts, workspace)
        return connected_components(roots.union(forests), workspace.child("all-links"))

    def _suffices(self, n_common: Numbers, size_sum: Numbers) -> Numbers:
        """Check the Jaccard threshold, given two sets' intersection size and sum of sizes."""
        return 100 * n_common >= self.min_percent * (size_sum - n_common)

    def _confirm(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return distinct ``(node, center)`` pairs whose exact similarity meets the threshold."""
        text_pairs = (
            pairs.select("node", "center")
            .distinct()
            .join(texts.selectExpr("node", "binary(text) AS text"), "node")
            .join(
                texts.selectExpr("node AS center", "binary(text) AS center_text"),
                "center",
            )
        )
        output = OutputSchema(text_pairs, ["node", "center"], "similar BOOLEAN")

        def compare_pairs(batch: pa.Table) -> Iterator[pa.Table]:
            get_shingles = lru_cache(maxsize=4)(
                partial(shingle_set, n_words=self.shingle_words)
            )
            is_similar = []
            for text, center_text in zip(batch["text"], batch["center_text"]):
                left = get_shingles(text.as_py())
                right = get_shingles(center_text.as_py())
                n_common = len(left & right)
                is_similar.append(
                    n_common > 0 and self._suffices(n_common, len(left) + len(right))
                )
            yield output.extend(batch, {"similar": is_similar})

        return (
            map_tables(text_pairs, compare_pairs, output)
            .filter("similar")
            .drop("similar")
        )

    def _hopeful(
        self, members: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Prune members that cannot match another component, and add ``size`` and ``n_shared``.

        ``n_shared`` counts a node's shingles that also occur in other components, so it is an upper
        bound on the intersection size. The bucket's smallest set gives a lower bound on the size of
        the other set.
        """
        member_texts = texts.join(
            members.select("node", "component").distinct(), "node"
        )
        output = OutputSchema(
            member_texts, ["node", "component"], "shingles ARRAY<BIGINT>"
        )

        def hash_shingles(batch: pa.Table) -> pa.Table:
            shingle_sets = HashedSets.of(batch["text"], self.shingle_words)
            return output.extend(
                batch,
                {
                    "shingles": to_list_array(
                        shingle_sets.hashes.view(np.int64), shingle_sets.sizes
                    )
                },
            )

        shingles = (
            map_texts(member_texts, hash_shingles, output)
            .selectExpr(
                "node", "component", "bigint(size(shingles)) AS size", "shingles"
            )
            .select("node", "component", "size", F.explode("shingles").alias("shingle"))
        )
        shared_shingles = workspace.write(
            "crossing", _find_multi_component_keys(shingles, "shingle")
        )
        counts = (
            shingles.join(shared_shingles, "shingle")
            .groupBy("node")
            .agg(F.min("size").alias("size"), F.count("*").alias("n_shared"))
        )
        candidates = counts.filter(
            self._suffices(F.col("n_shared"), F.expr("size + n_shared"))
        )
        members = workspace.write("able", members.join(candidates, "node"))
        min_sizes = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
        return (
            members.join(workspace.write("smallest", min_sizes), "bucket")
            .filter(self._suffices(F.col("n_shared"), F.expr("size + smallest")))
            .drop("smallest")
        )

    def _meet_in_blocks(
        self, members: DataFrame, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Compare outliers with all members of their bucket, block by block.

        An outlier is a member outside its bucket's largest component. Each block's matches are
        returned as a spanning forest of ``(node, root)`` edges.
        """
        weight = F.sum(F.col("size") + MEMBER_SHINGLES) / BLOCK_SHINGLES
        weights = members.groupBy("bucket", "component").agg(weight.alias("weight"))
        block_plans = workspace.write(
            "blocks",
            weights.groupBy("bucket").agg(
                F.expr("max(struct(weight, component)).component AS largest"),
                F.expr("ceil(sum(weight) - max(weight)) AS n_stray_blocks"),
                F.expr("ceil(sum(weight)) AS n_blocks"),
            ),
        )
        members_with_plan = members.join(block_plans, "bucket")
        outliers = members_with_plan.filter("component != largest").selectExpr(
            "bucket",
            "node",
            "true AS is_stray",
            "pmod(xxhash64(node), n_stray_blocks) AS stray_block",
            "explode(sequence(0, n_blocks - 1)) AS block",
        )
        candidates = members_with_plan.selectExpr(
            "bucket",
            "node",
            "false AS is_stray",
            "explode(sequence(0, n_stray_blocks - 1)) AS stray_block",
            "pmod(xxhash64(node), n_blocks) AS block",
        )
        output = OutputSchema(members, [], "node BIGINT, root BIGINT")

        def compare_block(block: pa.Table) -> pa.Table:
            nodes, node_indices = np.unique(block["node"], return_inverse=True)
            is_outlier = block["is_stray"].to_numpy()
            left, right = (
                HashedSets.of(block["text"].filter(mask), self.shingle_words)
                for mask in (is_outlier, ~is_outlier)
            )
            n_common = left.intersections(right)
            is_similar = (n_common > 0) & self._suffices(
                n_common, left.sizes[:, None] + right.sizes
            )
            left_rows, right_rows = np.nonzero(is_similar)
            endpoints = (
                node_indices[is_outlier][left_rows],
                node_indices[~is_outlier][right_rows],
            )
            roots = nodes[find_component_roots(len(nodes), *endpoints)]
            return output.table({"node": nodes, "root": roots}).filter(nodes != roots)

        blocks = outliers.union(candidates).join(texts, "node")
        return blocks.groupBy("bucket", "stray_block", "block").applyInArrow(
            compare_block, output.schema
        )


def _doc_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


def _with_components(members: DataFrame, roots: DataFrame, *kept: str) -> DataFrame:
    return members.join(roots, "node", "left").select(
        "bucket", "node", *kept, F.coalesce("root", "node").alias("component")
    )


def _find_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one ``component``."""
    flagged_keys = df.groupBy(key).agg(
        (F.min("component") != F.max("component")).alias("several")
    )
    return flagged_keys.filter("several").select(key)


def _get_unresolved_members(
    members: DataFrame, workspace: Workspace
) -> DataFrame | None:
    """Return the members of buckets that span multiple components, or None if there are none."""
    unresolved_buckets = workspace.write(
        "buckets", _find_multi_component_keys(members, "bucket")
    )
    if unresolved_buckets.isEmpty():
        return None
    return workspace.write(
        "members", members.join(unresolved_buckets, "bucket", "left_semi")
    )


def _select_bucket_centers(members: DataFrame) -> DataFrame:
    """Select the members with the fewest unshared shingles as each bucket's centers."""
    window = Window.partitionBy("bucket").orderBy(
        F.expr("size - n_shared"), "size", "node"
    )
    return (
        members.withColumn("turn", F.row_number().over(window))
        .filter(F.col("turn") <= TYPICAL_CENTERS)
        .selectExpr(
            "bucket",
            "node AS center",
            "component AS center_component",
            "size AS center_size",
            "n_shared AS center_shared",
        )
    )
