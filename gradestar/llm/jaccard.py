"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets collapse into one node. ``routing`` assigns nodes that may have a match to
cells, and ``divide_skip`` finds the links using each cell's inverted index. Oversized cells are split into blocks,
so no task holds more than two blocks, regardless of group size.

Grouping doesn't require every link. The members of an oversized cell are first compared within random blocks, which
connects a dense group in linear time. Only nodes outside the cell's largest component are then searched across all
blocks, using one representative per twin group (see ``twins``). That step is quadratic in the number of non-twin
sets whose similarities all fall just below the threshold.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradestar.llm.arrays import binary_rows
from gradestar.llm.batches import map_text_chunks
from gradestar.llm.corpus import document_key, join_on_document
from gradestar.llm.linking import find_connected_components
from gradestar.llm.routing import route_to_cells
from gradestar.llm.shingles import build_shingle_sets
from gradestar.llm.tiles import (
    BlockSize,
    build_cross_block_tiles,
    build_intra_block_tiles,
    search_tiles,
)
from gradestar.llm.twins import group_twin_nodes, build_twin_links
from gradestar.operators.joins import (
    broadcast_if_small,
    skew_safe_join,
    salt_column,
    with_group_aggregates,
)
from gradestar.scratch import stage

_SET_COLUMNS = ["set_key", "set_check", "n_shingles"]


class JaccardJoin:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words is
    a single shingle; a null, empty or blank text has no shingles and matches nothing. Only ``doc_id`` and ``text``
    are read. Results are exact at any threshold, but below about 0.7 cells grow large and the join becomes slow.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        blocks: BlockSize = BlockSize(),
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._docs, self._width = docs, width
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._rows = stage(self._summarized_rows())
        self._nodes = stage(self._distinct_sets())
        self._members = stage(self._cell_members(blocks))
        self._shingles = stage(self._member_shingles())

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's lowest id) for each input row.

        A row with a null id still connects other rows; ``component_id`` is null only if all the component's ids are.
        """
        component_id = F.coalesce("keeper.doc_id", "document.doc_id")
        return self._rows_with_keeper().select(
            "document.doc_id", "n_shingles", component_id.alias("component_id")
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id`` and ``class_id`` (the lowest id with the same shingle set) for each input row."""
        rows = self._label_rows(self._nodes, "first")
        return rows.select(
            "document.doc_id",
            F.coalesce("first.doc_id", "document.doc_id").alias("class_id"),
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for every link between :meth:`membership` classes.

        Unlike :meth:`groups`, runtime and output size are quadratic in the size of a near-duplicate group.
        """
        links = self._every_link()
        for side in ("high", "low"):
            endpoints = self._nodes.select("node", "first.doc_id", "n_shingles").toDF(
                side, f"{side}_id", f"{side}_size"
            )
            links = links.join(endpoints, side)
        return links.select(
            F.least("high_id", "low_id").alias("left_id"),
            F.greatest("high_id", "low_id").alias("right_id"),
            F.expr("overlap / (high_size + low_size - overlap)").alias("similarity"),
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links`` (the number of other rows it matches) for each input row.

        Exact duplicates are counted without generating pairs, but near-duplicates cost as much as in :meth:`pairs`.
        A text without words has no links.
        """
        symmetric_links = stage(self._every_link()).selectExpr(
            "stack(2, high, low, low, high) AS (node, partner)"
        )
        partner_counts = self._nodes.select(F.col("node").alias("partner"), "copies")
        links = skew_safe_join(
            symmetric_links, partner_counts, ["partner"], "inner", salt_by=["node"]
        )
        degrees = links.groupBy("node").agg(F.sum("copies").alias("linked"))
        nodes = self._nodes.join(degrees, "node", "left").withColumn(
            "links", F.expr("copies - 1 + nvl(linked, 0)")
        )
        return self._label_rows(nodes, "links").select(
            "document.doc_id", F.zeroifnull("links").alias("n_links")
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the lowest id per group. Texts without words are all kept."""
        rows = self._rows_with_keeper().filter(F.col("keeper").isNotNull())
        keep_flags = stage(
            rows.groupBy(
                "document", (F.col("document") == F.col("keeper")).alias("stays")
            ).count()
        )
        unique_docs = join_on_document(
            self._docs, keep_flags.filter("NOT stays OR count > 1"), "anti"
        )
        duplicate_keys = keep_flags.filter("stays AND count > 1")
        if duplicate_keys.isEmpty():
            return unique_docs
        duplicate_groups = join_on_document(self._docs, duplicate_keys, "semi").groupBy(
            document_key().alias("document")
        )
        return unique_docs.union(
            duplicate_groups.agg(F.first(F.struct("*")).alias("row")).select("row.*")
        )

    def _summarized_rows(self) -> DataFrame:
        width = self._width

        def summarize_chunk(chunk: pa.RecordBatch) -> list:
            sets = build_shingle_sets(chunk["text"], width)
            return [chunk["document"], sets.keys(), sets.checks(), sets.sizes]

        schema = "document struct<doc_id bigint, text_hash bigint>, set_key bigint, set_check bigint, n_shingles bigint"
        rows = map_text_chunks(
            self._docs.select(document_key().alias("document"), "text"),
            summarize_chunk,
            schema,
        )
        return rows.withColumn(
            "salt", salt_column(rows.sparkSession, F.monotonically_increasing_id())
        )

    def _distinct_sets(self) -> DataFrame:
        aggregates = (
            _min_document_key("document").alias("first"),
            F.collect_set("salt").alias("salts"),
            F.count("*").alias("copies"),
        )
        sets = (
            self._rows.filter("n_shingles > 0").groupBy(*_SET_COLUMNS).agg(*aggregates)
        )
        return sets.withColumn("node", F.monotonically_increasing_id())

    def _cell_members(self, blocks: BlockSize) -> DataFrame:
        total_shingles = self._nodes.agg(F.sum("n_shingles")).first()[0] or 0
        assignments = route_to_cells(
            self._docs, self._width, self._threshold, total_shingles
        )
        members = assignments.join(self._nodes, "set_key").select(
            "cell", "node", "first", blocks.load().alias("load")
        )
        aggregates = {"members": F.count("*"), "blocks": F.ceil(F.sum("load"))}
        return with_group_aggregates(
            stage(members), ["cell"], aggregates, salt_by=["node"]
        ).filter("members > 1")

    def _member_shingles(self) -> DataFrame:
        width = self._width

        def shingle_chunk(chunk: pa.RecordBatch) -> list:
            sets = build_shingle_sets(chunk["text"], width)
            digests = np.bitwise_xor.reduceat(
                sets.hashes.view(np.int64), sets.bounds[:-1]
            )
            return [
                chunk["node"],
                chunk["crowded"],
                sets.sizes,
                digests,
                binary_rows(sets.hashes, sets.bounds),
            ]

        in_oversized_cell = F.bool_or(F.col("blocks") > 1).alias("crowded")
        member_keys = self._members.groupBy(
            "node", F.col("first").alias("document")
        ).agg(in_oversized_cell)
        texts = self._docs.select(document_key().alias("document"), "text").join(
            broadcast_if_small(member_keys), "document"
        )
        schema = (
            "node bigint, crowded boolean, size bigint, digest bigint, shingles binary"
        )
        return map_text_chunks(
            texts.drop("document"), shingle_chunk, schema
        ).dropDuplicates(["node"])

    def _every_link(self) -> DataFrame:
        members = self._members.withColumns(
            {"component": F.col("node"), "outside": F.lit(True)}
        )
        tiles = build_intra_block_tiles(members.filter("blocks = 1")).unionByName(
            build_cross_block_tiles(members.filter("blocks > 1"))
        )
        return search_tiles(
            tiles, self._shingles, self._threshold, every_link=True
        ).distinct()

    def _components(self) -> DataFrame:
        tiles = build_intra_block_tiles(
            self._members.withColumn("component", F.col("node"))
        )
        components = find_connected_components(
            stage(search_tiles(tiles, self._shingles, self._threshold))
        )
        oversized_cell_members = self._members.filter("blocks > 1").select(
            "cell", "node", "load"
        )
        if oversized_cell_members.isEmpty():
            return components
        return find_connected_components(
            stage(
                self._outsider_links(oversized_cell_members, components).union(
                    components
                )
            )
        )

    def _outsider_links(
        self, oversized_cell_members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Find the links missed by the intra-block search, for sets outside their cell's largest component."""
        twins = stage(
            _with_component(
                group_twin_nodes(self._shingles.filter("crowded")), components
            )
        )
        members = stage(oversized_cell_members.join(twins, "node"))
        sizes = members.groupBy("cell", "component").count()
        largest_components = sizes.groupBy("cell").agg(
            F.max(F.struct("count", "component"))["component"].alias("main")
        )
        twin_groups = skew_safe_join(
            members, largest_components, ["cell"], "inner", salt_by=["node"]
        ).groupBy("cell", "main", "kind", "load")
        any_outside = F.bool_or(F.col("component") != F.col("main")).alias("outside")
        # A representative's twins may be in other components, so it must be searched even if it is already linked.
        component = F.when(F.col("outside"), F.col("kind")).otherwise(F.col("main"))
        tiles = build_cross_block_tiles(
            stage(
                twin_groups.agg(F.min("node").alias("node"), any_outside).withColumn(
                    "component", component
                )
            )
        )
        links = stage(
            search_tiles(tiles, self._shingles, self._threshold).drop("overlap")
        )
        return links.union(build_twin_links(twins, links, self._threshold))

    def _rows_with_keeper(self) -> DataFrame:
        """Return every row with ``keeper``, the key of the lowest-id document in its group."""
        nodes = stage(_with_component(self._nodes, self._components()))
        labelled_nodes = with_group_aggregates(
            nodes,
            ["component"],
            {"keeper": _min_document_key("first")},
            salt_by=["node"],
        )
        return self._label_rows(labelled_nodes, "keeper")

    def _label_rows(self, nodes: DataFrame, label: str) -> DataFrame:
        """Join each node's label to its rows, salting the join key to avoid skew from large duplicate groups."""
        labels = nodes.select(*_SET_COLUMNS, F.explode("salts").alias("salt"), label)
        return self._rows.join(labels.hint("merge"), [*_SET_COLUMNS, "salt"], "left")


def _min_document_key(key_column: str) -> Column:
    """Return an aggregate expression for the document key with the lowest id, ordering null ids last."""
    return F.min(
        F.struct(
            F.isnull(f"{key_column}.doc_id").alias("no_id"),
            F.col(key_column).alias("key"),
        )
    )["key"]


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components.hint("merge"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
