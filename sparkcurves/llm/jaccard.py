"""An exact self-join of documents on the Jaccard similarity of their word n-gram sets.

Spark shuffles the blocks from ``candidates`` into cells of bounded size, and the prefix-tree join
in ``set_trie`` finds the matches within each cell.

Grouping only needs enough links to connect each component. A large block is therefore split into
small chunks, each joined together with the block's hub. Members that are still disconnected from
the rest are then probed against the whole block or, if there are many, against its ``branches``.
No connection is lost, and a group of near duplicates takes time linear in its size.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkcurves.functions.columns import quoted
from sparkcurves.llm.blocks import iter_row_blocks, text_or_empty
from sparkcurves.llm.branches import plan_probes
from sparkcurves.llm.candidates import (
    DIGEST_COLUMNS,
    build_candidate_blocks,
    build_set_profiles,
)
from sparkcurves.llm.components import LINK_SCHEMA, connected_components
from sparkcurves.llm.set_trie import SimilarityMatches, find_similar_sets
from sparkcurves.llm.shingles import ShingleOrder
from sparkcurves.operators.joins import can_broadcast, lookup, estimate_row_bytes
from sparkcurves.workspace import (
    materialize,
    materialize_with_metrics,
    shuffle_cleanup,
    spread,
)

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
SHINGLES_PER_PART = 1 << 19

_CELL_KEYS = ["hub", "chunk", "probe_part"]
_MEMBER_COLUMNS = ["doc_id", "text", "stored", "probing"]
_PAIR_SCHEMA = "set_id long, other_set_id long, similarity double"

# Converts a cell's document ids and the matches among them into output rows.
_MatchReporter = Callable[
    [np.ndarray, Iterator[SimilarityMatches]], Iterator[pa.RecordBatch]
]


class JaccardJoin:
    """Link documents whose n-gram sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lower-cased. A document's set contains its
    distinct n-grams of ``width`` words, compared by their codes; a shorter document is one n-gram.
    Text that is null or has no words yields the empty set and has no links. Rows that share an id
    are treated as one document with the links of all their texts. A row with a null id has no links
    and a null group, and other columns are ignored. Texts are compared in full regardless of
    length, and empty input produces no groups.

    Args:
        docs: A DataFrame with an integer id and a text column. It is eagerly read three times.
        doc_id: The document ID column.
        text: The column to compare.
        width: The number of words per n-gram.
        threshold: The minimum ratio of intersection to union, treated as an exact decimal.
        part_shingles: The number of n-grams a task joins at once. It does not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        doc_id: str = "doc_id",
        text: str = "text",
        width: int = SHINGLE_WORDS,
        threshold: float = SIMILARITY_THRESHOLD,
        part_shingles: int = SHINGLES_PER_PART,
    ):
        self._least = Fraction(threshold).limit_denominator(10**6)
        if not 0 < self._least <= 1 or width < 1:
            raise ValueError(
                "threshold must lie above 0 and not above 1, and width be positive"
            )
        self._part_shingles = part_shingles
        docs = docs.select(
            F.col(quoted(doc_id)).cast("long").alias("doc_id"),
            text_or_empty(text).alias("text"),
        )
        with shuffle_cleanup(docs.sparkSession):
            self._order = ShingleOrder.of_corpus(docs, width)
            self._profiles = materialize(
                build_set_profiles(docs, self._order, self._least)
            )
            valid_profiles = self._profiles.filter(
                "doc_id IS NOT NULL AND n_shingles > 0"
            )
            self._members = build_candidate_blocks(
                valid_profiles, self._least, part_shingles
            )
            # The list is bounded: a document has at most one block per code in its prefix.
            blocks = F.collect_list(
                F.struct("hub", "n_parts", "n_chunks", "chunk")
            ).alias("blocks")
            blocks_by_doc = self._members.groupBy("doc_id").agg(blocks)
            candidates = materialize(docs.join(blocks_by_doc, "doc_id"))
        self._member_texts = candidates.select("doc_id", "text", F.inline("blocks"))
        has_chunked_block = F.exists("blocks", lambda block: block["n_chunks"] > 1)
        self._chunked_texts = candidates.filter(has_chunked_block).select(
            "doc_id", "text"
        )
        self._sets = valid_profiles.groupBy(*DIGEST_COLUMNS).agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("n_copies")
        )

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's min id)."""
        components = self._components().withColumnRenamed("node", "set_id")
        grouped_sets = (
            self._sets.join(components, "set_id", "left")
            .filter("n_copies > 1 OR component IS NOT NULL")
            .select(
                *DIGEST_COLUMNS, F.coalesce("component", "set_id").alias("component_id")
            )
        )
        return self._for_each_row(grouped_sets, "component_id")

    def pairs(self) -> DataFrame:
        """Return all links between distinct sets: ``set_id``, ``other_set_id``, ``similarity``.

        A set is identified by its smallest document id, and ``set_id < other_set_id``. Unlike
        ``groups``, this is quadratic in the size of a near-duplicate group, as is its output.
        """
        probe_all_cols = {"n_probe_parts": F.col("n_parts"), "is_probe": F.lit(True)}
        cells = _assign_grid_cells(self._member_texts.withColumns(probe_all_cols))
        return self._join(cells, _pairs, _PAIR_SCHEMA).distinct()

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, ``set_id`` and ``n_links`` to other rows."""
        both_directions = (
            "stack(2, set_id, other_set_id, other_set_id, set_id) AS (own, set_id)"
        )
        duplicate_counts = materialize(
            self._sets.filter("n_copies > 1").drop(*DIGEST_COLUMNS)
        )
        neighbour_counts = (
            lookup(
                materialize(self.pairs()).selectExpr(both_directions),
                duplicate_counts,
                ["set_id"],
                salt=["own"],
            )
            .groupBy(F.col("own").alias("set_id"))
            .agg(F.expr("sum(nvl(n_copies, 1)) AS n_partners"))
        )
        set_link_counts = self._sets.join(
            neighbour_counts, "set_id", "left"
        ).selectExpr(
            *DIGEST_COLUMNS, "set_id", "n_copies - 1 + nvl(n_partners, 0) AS n_links"
        )
        return self._for_each_row(
            set_link_counts.filter("n_links > 0"), "set_id"
        ).fillna({"n_links": 0})

    def _for_each_row(self, by_set: DataFrame, name: str) -> DataFrame:
        """Join per-set columns onto each row. Unmatched rows get their ``doc_id`` as ``name``."""
        rows = lookup(
            self._profiles.drop("prefix"),
            materialize(by_set),
            DIGEST_COLUMNS,
            salt=["doc_id"],
        )
        value_cols = by_set.drop(*DIGEST_COLUMNS).columns
        rows = rows.withColumns(
            {c: F.when(F.isnotnull("doc_id"), F.col(c)) for c in value_cols}
        )
        return rows.withColumn(name, F.coalesce(name, "doc_id")).drop(*DIGEST_COLUMNS)

    def _components(self) -> DataFrame:
        chunk_ids = F.expr(
            "explode(if(doc_id = hub, sequence(0L, n_chunks - 1), array(chunk)))"
        )
        self_join_cols = {
            "probe_part": F.lit(0),
            "stored": F.lit(True),
            "probing": F.lit(True),
        }
        chunks = self._member_texts.withColumn("chunk", chunk_ids).withColumns(
            self_join_cols
        )
        components = connected_components(
            self._join(chunks, _spanning_links, LINK_SCHEMA)
        )

        chunked_members = self._members.filter("n_chunks > 1")
        if chunked_members.isEmpty():
            return components
        member_roots = chunked_members.join(
            components, F.col("doc_id") == F.col("node"), "left"
        ).selectExpr("hub", "doc_id", "size", "nvl(component, doc_id) AS root")
        member_roots = materialize(member_roots)
        texts = self._chunked_texts
        probe_plan = plan_probes(
            member_roots, texts, self._order, self._least, self._part_shingles
        )
        if probe_plan.isEmpty():
            return components
        cells = _assign_grid_cells(lookup(texts, probe_plan, ["doc_id"], "inner"))
        return connected_components(
            components.union(self._join(cells, _spanning_links, LINK_SCHEMA))
        )

    def _join(self, cells: DataFrame, report: _MatchReporter, schema: str) -> DataFrame:
        shingle_order = self._order
        threshold = self._least

        def join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for block in iter_row_blocks(batches, "text")
                for row in block.to_pylist()
            )
            for _, cell in groupby(rows, itemgetter(*_CELL_KEYS)):
                ids, texts, is_stored, is_probing = zip(
                    *set(map(itemgetter(*_MEMBER_COLUMNS), cell))
                )
                join_sides = np.flatnonzero(is_stored), np.flatnonzero(is_probing)
                matches = find_similar_sets(
                    *shingle_order.sets(pa.array(texts)), *join_sides, threshold
                )
                yield from report(np.array(ids), matches)

        partitioned = spread(cells.select(*_CELL_KEYS, *_MEMBER_COLUMNS), *_CELL_KEYS)
        return partitioned.sortWithinPartitions(_CELL_KEYS).mapInArrow(
            join_cells, schema
        )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = SHINGLE_WORDS,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the document with the smallest id in each ``JaccardJoin`` group, with all its columns.

    Among rows that share an id, the one whose text sorts last is kept. Rows with a null id and
    documents with no words belong to no group, and are all kept.
    """
    groups = JaccardJoin(docs, doc_id, text, width, threshold).groups()
    id_counts = (
        groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "component_id").count()
    )
    duplicates = id_counts.filter("doc_id != component_id OR count > 1").selectExpr(
        "doc_id", "doc_id = component_id AS is_repeated"
    )
    metrics = F.sum(estimate_row_bytes(duplicates)), F.max("is_repeated")
    duplicates, n_bytes, has_repeated_ids = materialize_with_metrics(
        duplicates, *metrics
    )
    duplicates = (
        F.broadcast(duplicates)
        if can_broadcast(duplicates, n_bytes or 0)
        else duplicates
    )
    id_col = F.col(quoted(doc_id)).cast("long").alias("doc_id")
    rows = docs.select(id_col, F.struct("*").alias("row"))
    rows_with_id = rows.filter("doc_id IS NOT NULL")
    deduplicated = rows_with_id.join(duplicates, "doc_id", "anti").union(
        rows.filter("doc_id IS NULL")
    )
    if has_repeated_ids:
        id_window = Window.partitionBy("doc_id").orderBy(F.desc(f"row.{quoted(text)}"))
        repeated_rows = rows_with_id.join(
            duplicates.filter("is_repeated"), "doc_id", "semi"
        )
        first_per_id = repeated_rows.withColumn(
            "place", F.row_number().over(id_window)
        ).filter("place = 1")
        deduplicated = deduplicated.union(first_per_id.drop("place"))
    return deduplicated.select("row.*")


def _assign_grid_cells(members: DataFrame) -> DataFrame:
    """Assign members to cells that pair each partition of a block with each partition of probes.

    The cells form a grid. A member is stored in every cell of its row and, if ``is_probe`` is set,
    also probes every cell of its column. It is sent only once to the cell where the two intersect.
    """
    chunk, probe_part = (
        F.pmod(F.xxhash64("doc_id"), n) for n in ("n_parts", "n_probe_parts")
    )

    def make_cell(row: Column, column: Column) -> Column:
        return F.struct(row.alias("chunk"), column.alias("probe_part"))

    row_cells = F.transform(
        F.expr("sequence(0L, n_probe_parts - 1)"), lambda part: make_cell(chunk, part)
    )
    column_cells = F.transform(
        F.expr("sequence(0L, n_parts - 1)"), lambda part: make_cell(part, probe_part)
    )
    target_cells = F.when(
        F.col("is_probe"), F.array_union(row_cells, column_cells)
    ).otherwise(row_cells)
    return (
        members.drop("chunk")
        .select("*", F.inline(target_cells))
        .withColumns(
            {
                "stored": F.col("chunk") == chunk,
                "probing": F.col("is_probe") & (F.col("probe_part") == probe_part),
            }
        )
    )


def _spanning_links(
    ids: np.ndarray, matches: Iterator[SimilarityMatches]
) -> Iterator[pa.RecordBatch]:
    """Yield a link from each document to the smallest id in its component within the cell."""
    ids, nodes = np.unique(ids, return_inverse=True)
    labels = np.arange(len(ids))
    for stored_idx, probe_indices, _ in matches:
        matched_labels = labels[nodes[np.append(probe_indices, stored_idx)]]
        if matched_labels.min() != matched_labels.max():
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    is_non_root = ids[labels] != ids
    if is_non_root.any():
        yield pa.record_batch(
            {"node": ids[is_non_root], "component": ids[labels[is_non_root]]}
        )


def _pairs(
    ids: np.ndarray, matches: Iterator[SimilarityMatches]
) -> Iterator[pa.RecordBatch]:
    for stored_idx, probe_indices, similarities in matches:
        has_larger_id = ids[probe_indices] > ids[stored_idx]
        if has_larger_id.any():
            columns = [
                np.full(has_larger_id.sum(), ids[stored_idx]),
                ids[probe_indices[has_larger_id]],
                similarities[has_larger_id],
            ]
            yield pa.record_batch(columns, ["set_id", "other_set_id", "similarity"])
