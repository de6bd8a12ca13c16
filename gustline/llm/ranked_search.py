"""Exact top-k retrieval for batches of queries, with pruning to avoid scoring most documents.

Spark joins the query terms to the index and groups the rows by segment and query block. Each task finds a segment's top
documents with `max_score`, and a window function merges the results. Segments are searched in waves of increasing size.
Each wave starts from the score thresholds of earlier waves, so the fraction of documents skipped grows with the corpus.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.llm.inverted_index import Bm25, InvertedIndex, extract_search_terms
from gustline.llm.lookups import broadcast_if_small, lookup
from gustline.llm.max_score import TermPair, Postings, best_documents, intersect
from gustline.llm.text import sanitize_utf8
from gustline.operators.ordering import number_rows
from gustline.session import create_local_dataframe
from gustline.storage.editions import VersionedFolder
from gustline.storage.scratch import materialize

QUERIES_PER_BLOCK = 512

_PAIRS_SCHEMA = "wave int, segment long, term string, partner string, joint_maximum long, best_docs array<int>"
_HITS_SCHEMA = "query long, doc_id long, score long"


@dataclass(frozen=True)
class Queries:
    """A query batch for one index. `items` maps each `item_id` to a `query` id, and `terms` holds the weighted terms."""

    index: InvertedIndex
    items: DataFrame
    terms: DataFrame
    blocks: int

    @classmethod
    def of(
        cls,
        index: InvertedIndex,
        items: DataFrame,
        block_queries: int = QUERIES_PER_BLOCK,
    ) -> "Queries":
        """Build queries from `item_id` and `text` rows. Rows with the same id, including null, merge into one query."""
        texts = items.select(
            struct("item_id").alias("item"), sanitize_utf8().alias("text")
        )
        query_ids, num_queries = number_rows(texts.select("item").distinct(), ["item"])
        query_ids = query_ids.withColumnRenamed("position", "query")
        terms = texts.select(
            "item", explode(extract_search_terms(col("text"))).alias("term")
        ).distinct()
        terms = materialize(
            lookup(terms, query_ids, ["item"]).drop("item"), "query-terms"
        )
        weighted_terms = lookup(terms, index.weights(terms), ["term"])
        weighted_terms = weighted_terms.withColumn(
            "block", expr(f"query div {block_queries}")
        )
        return cls(
            index,
            query_ids.select("query", "item.*"),
            weighted_terms,
            max(1, -(-num_queries // block_queries)),
        )


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """Index the documents and `search` them for the items, using pair lists built from those same items."""
    queries = Queries.of(InvertedIndex.build(docs), items)
    return search(queries, pair_lists(queries), count)


def pair_lists(query_log: Queries, max_partners: int = 2, head: int = 4) -> DataFrame:
    """Precompute posting list intersections for terms that co-occur in a query log.

    Search accumulates upper bounds starting from a query's most frequent term, so each term is paired with the next
    `max_partners` more frequent ones. For each `segment`, `term` and `partner`, the materialized result holds the
    `joint_maximum` (0 if no document contains both terms) and the top `head` documents in `best_docs`. It can be reused
    for any later queries against the same index, and never changes their results.
    """
    by_weight = Window.partitionBy("query").orderBy("weight", "term")
    partners = array_compact(
        array(
            *(lag("term", offset + 1).over(by_weight) for offset in range(max_partners))
        )
    )
    pairs = query_log.terms.withColumn("partners", partners).withColumn(
        "partner", explode("partners")
    )
    pairs = pairs.groupBy("term", "partner").agg(F.min("block").alias("block"))
    pairs = pairs.groupBy("term", "block").agg(
        collect_list("partner").alias("partners")
    )
    query_terms = (
        query_log.terms.select("term", "block", "weight")
        .distinct()
        .join(pairs, ["term", "block"], "left")
    )
    intersections = _map_segments(
        query_log,
        materialize(query_terms, "paired-terms"),
        partial(_intersect_postings, head),
        _PAIRS_SCHEMA,
    )
    return materialize(intersections, "pair-lists")


def save_pair_lists(query_log: Queries, max_partners: int = 2, head: int = 4) -> None:
    """Save a query log's `pair_lists` with its index for later searches, replacing any previous version.

    Joint maxima are only valid for the segments and weights they were computed from, so they are stored in the index's
    own folder. The update is atomic. Adding documents changes the weights, so searches then run without pair lists
    until they are saved again.
    """
    with _pair_list_versions(query_log.index).new() as version_path:
        pair_lists(query_log, max_partners, head).write.parquet(version_path)


def load_pair_lists(index: InvertedIndex) -> DataFrame:
    """Load an index's latest pair lists. If there are none, the result is empty and search uses per-term maxima."""
    spark = index.rows.sparkSession
    version_path = _pair_list_versions(index).latest()
    return (
        spark.read.schema(_PAIRS_SCHEMA).parquet(version_path)
        if version_path
        else create_local_dataframe(spark, [], StructType.fromDDL(_PAIRS_SCHEMA))
    )


def search(
    queries: Queries, pairs: DataFrame | None = None, count: int = 50
) -> DataFrame:
    """Return each query's top `count` documents scoring above 0, as `item_id`, 1-based `rank`, `doc_id` and `score`.

    A score is the sum of the impacts of the query's distinct terms. Ties are broken by ascending id, nulls last. A
    query returns no rows if none of its terms are indexed or the index is empty. `pairs` must be `pair_lists` of the
    same index, and defaults to those saved with it.
    """
    pairs = load_pair_lists(queries.index) if pairs is None else pairs
    spark = pairs.sparkSession
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    top_hits = create_local_dataframe(
        spark, [], StructType.fromDDL(f"{_HITS_SCHEMA}, rank int")
    )
    for wave in queries.index.waves():
        thresholds = top_hits.where(col("rank") == count).select(
            "query", col("score").alias("floor")
        )
        queries_agg = collect_list(
            struct("query", coalesce("floor", lit(1)).alias("floor"))
        ).alias("queries")
        query_terms = (
            queries.terms.join(thresholds, "query", "left")
            .groupBy("term", "block", "weight")
            .agg(queries_agg)
        )
        query_terms = materialize(query_terms, "asked-terms")
        matching_pairs = lookup(pairs, query_terms.select("term", "block"), ["term"])
        hits = _map_segments(
            queries,
            query_terms,
            partial(_search_segment, count),
            _HITS_SCHEMA,
            matching_pairs,
            wave=wave,
        )
        ranked = hits.union(top_hits.drop("rank")).withColumn("rank", rank)
        top_hits = materialize(ranked.where(col("rank") <= count), "best-documents")
    return top_hits.join(broadcast_if_small(queries.items), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def _pair_list_versions(index: InvertedIndex) -> VersionedFolder:
    # The leading underscore makes Parquet readers skip these files when reading the index.
    return VersionedFolder(
        index.rows.sparkSession, f"{index.path}/_pairs/{index.additions}"
    )


class _Segment:
    """A task's `rows` for one segment: its metadata (`own`), query terms (`wanted`) and their postings (`lists`)."""

    def __init__(self, rows: pa.Table, scoring: Bm25):
        self.rows = rows
        self.wanted = rows.filter(pc.field("weight").is_valid())
        (self.own,) = rows.filter(pc.field("term").is_null()).to_pylist()
        norms = scoring.norms(self.own["lengths"])
        self.lists = {}
        for term, weight, docs, counts in zip(
            *self.wanted.select(["term", "weight", "docs", "counts"]).columns
        ):
            docs = docs.values.to_numpy()
            impacts = scoring.impacts(
                weight.as_py(), counts.values.to_numpy(), norms[docs]
            )
            self.lists[term.as_py()] = Postings(docs, impacts, int(impacts.max()))


def _map_segments(
    queries: Queries,
    query_terms: DataFrame,
    process_segment: Callable[[_Segment], Iterator[tuple]],
    output_schema: str,
    *extra_dfs: DataFrame,
    wave: int | None = None,
) -> DataFrame:
    """Apply `process_segment` to each segment with each block's `query_terms`, optionally limited to one `wave`."""
    scoring = queries.index.scoring
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_group(rows: pa.Table) -> pa.Table:
        columns = list(zip(*process_segment(_Segment(rows, scoring))))
        return (
            pa.table(list(map(list, columns)), schema=arrow_schema)
            if columns
            else arrow_schema.empty_table()
        )

    blocks = explode(sequence(lit(0).cast("long"), lit(queries.blocks - 1)))
    index_dfs = queries.index.segments().withColumn("block", blocks), lookup(
        queries.index.postings(), query_terms, ["term"]
    )
    rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*index_dfs, *extra_dfs],
    )
    rows = rows if wave is None else rows.where(col("wave") == wave)
    # Replace null arrays with empty ones: converting consecutive null arrays to Arrow takes quadratic time.
    array_cols = {
        name: coalesce(name, array())
        for name, dtype in rows.dtypes
        if dtype.startswith("array")
    }
    return (
        rows.withColumns(array_cols)
        .groupBy("segment", "block")
        .applyInArrow(process_group, output_schema)
    )


def _columns(rows: pa.Table, *names: str) -> Iterator[tuple]:
    return zip(*(rows[name].to_pylist() for name in names))


def _intersect_postings(head: int, segment: _Segment) -> Iterator[tuple]:
    for term, partners in _columns(segment.wanted, "term", "partners"):
        for partner in segment.lists.keys() & set(partners):
            joint_maximum, docs = intersect(
                segment.lists[term], segment.lists[partner], head
            )
            yield segment.own["wave"], segment.own[
                "segment"
            ], term, partner, joint_maximum, docs.tolist()


def _search_segment(count: int, segment: _Segment) -> Iterator[tuple]:
    terms_by_query = defaultdict(list)
    partners_by_term = defaultdict(dict)
    for _, term, queries in sorted(
        _columns(segment.wanted, "weight", "term", "queries")
    ):
        for query in queries:
            terms_by_query[query["query"], query["floor"]].append(term)
    pairs = segment.rows.filter(pc.field("partner").is_valid())
    for term, partner, *intersection in _columns(
        pairs, "term", "partner", "joint_maximum", "best_docs"
    ):
        partners_by_term[term][partner] = intersection

    for (query, threshold), terms in terms_by_query.items():
        term_positions = {term: position for position, term in enumerate(terms)}
        pairs = [
            TermPair(
                term_positions[partner],
                term_positions[term],
                *partners_by_term[term][partner],
            )
            for term in terms
            for partner in partners_by_term[term].keys() & term_positions.keys()
        ]
        docs, scores = best_documents(
            [segment.lists[term] for term in terms], pairs, count, threshold
        )
        yield from (
            (query, segment.own["doc_ids"][doc], score)
            for doc, score in zip(docs.tolist(), scores.tolist())
        )
