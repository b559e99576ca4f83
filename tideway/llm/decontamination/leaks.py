"""Identify contaminated documents and the benchmark items they match.

Null or empty texts have no words and count as clean. Long texts are indexed in full, and matches
never span documents. Each row is evaluated on its own text, regardless of its ID. Items that share
an ID count as one; items with a null ID produce hits but are omitted from ``item_ids``. If the
benchmark is empty, all documents are clean.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    flatten,
    inline,
    sort_array,
    struct,
)

from tideway.llm.core.frames import (
    join_results_to_docs,
    merge_spans,
    materialize_lookup_table,
)
from tideway.llm.decontamination.index import build_index
from tideway.llm.decontamination.search import search

_KEY_COLUMNS = ("doc_id", "text_id")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Add ``n_words``, ``hits`` (merged word spans matched by ``search``) and ``item_ids``."""
    index = build_index(docs)
    matches = search(index, benchmark, window, slop)
    spans = sort_array(collect_list(struct("start", "stop")))
    hits = (
        merge_spans(matches, *_KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .agg(spans.alias("hits"))
    )
    matched_items = matches.groupBy(*_KEY_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    results = (
        index.select(inline("documents"))
        .unionByName(hits, allowMissingColumns=True)
        .unionByName(matched_items, allowMissingColumns=True)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.max("n_words").alias("n_words"),
            *(flatten(collect_list(name)).alias(name) for name in ("hits", "item_ids")),
        )
    )
    return join_results_to_docs(docs, results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any window of any benchmark item."""
    matches = search(build_index(docs), benchmark, window, slop)
    return join_results_to_docs(
        docs,
        materialize_lookup_table(
            matches.select(*_KEY_COLUMNS).distinct(), "contaminated"
        ),
        "anti",
    )
