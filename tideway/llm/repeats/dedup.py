"""Remove duplicate substrings from documents.

Both operators partition the corpus into shards (see ``routing``), index each shard in a task, and
add these columns:

- ``length``: the text length, in bytes or words;
- ``removed``: the maximal removed spans [``start``, ``stop``), sorted and in the same unit;
- ``kept``: the remaining bytes.

Repeats are detected on the original input, may overlap, and never cross document boundaries. Null
texts are treated as empty, texts shorter than the window are unchanged, and empty input produces
empty output. A long text is split across many shards; only reading it requires memory proportional
to its length.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from tideway.llm.core.arrays import (
    make_list_array,
    concat_ranges,
    run_start_mask,
    runs,
    make_struct_array,
)
from tideway.llm.core.frames import (
    join_results_to_docs,
    select_keyed_texts,
    merge_spans,
    apply_text_udf,
    with_struct_fields,
)
from tideway.llm.core.texts import NOT_SPACE, Texts
from tideway.llm.repeats.anchors import POSITION_SORT_KEYS
from tideway.llm.repeats.fm_index import FmIndex
from tideway.llm.repeats.routing import route_windows
from tideway.llm.repeats.suffix_array import compute_lcp_array, build_suffix_array
from tideway.llm.repeats.units import ByteUnit, TextUnit, WordUnit
from tideway.session import materialize

_SPAN_SCHEMA = "doc_id long, text_id long, start long, stop long"
_RESULT_SCHEMA = (
    "length long, removed array<struct<start long, stop long>>, kept binary"
)


def remove_later_repeats(
    docs: DataFrame, window: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs earlier, keeping the first.

    Occurrences are ordered by ``doc_id``, then by offset within the document. Null ids sort last,
    texts sharing an id are ordered by hash, and rows with the same id and text count as one
    document. A removal may split a multi-byte character, so ``kept`` may not be valid UTF-8.
    """
    unit = ByteUnit()
    routed = route_windows(select_keyed_texts(docs), unit, window, shard_bytes)
    repeat_spans = _search_shards(
        routed.shards, partial(_find_later_repeats, window=window)
    )
    later_duplicates = routed.copies.filter(~col("is_first")).drop("is_first")
    return _remove_spans(docs, repeat_spans.unionByName(later_duplicates), unit, window)


def remove_all_repeats(
    docs: DataFrame, window: int = 35, shard_bytes: int = 1 << 21
) -> DataFrame:
    """Remove every occurrence of each repeated ``window``-word sequence, including the first.

    Words are split on ASCII whitespace and compared exactly. Each row is a separate document
    regardless of its id, so duplicate rows count as repeats of each other.
    """
    unit = WordUnit()
    routed = route_windows(select_keyed_texts(docs), unit, window, shard_bytes)
    repeat_spans = _search_shards(
        routed.shards, partial(_find_all_repeats, window=window)
    )
    return _remove_spans(
        docs, repeat_spans.unionByName(routed.copies.drop("is_first")), unit, window
    )


def _search_shards(
    shards: DataFrame, search_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return shards.groupBy("shard").applyInArrow(
        lambda shard: search_fn(_sort_and_deduplicate(shard)), _SPAN_SCHEMA
    )


def _sort_and_deduplicate(shard: pa.Table) -> pa.Table:
    """Sort segments by position and deduplicate on (``text_id``, ``start``)."""
    ordered = shard.sort_by(POSITION_SORT_KEYS)
    return ordered.filter(
        run_start_mask(ordered["text_id"].to_numpy(), ordered["start"].to_numpy())
    )


def _find_later_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Return the spans of repeated windows, excluding each window's first occurrence.

    Relies on identical windows being adjacent in the suffix array.
    """
    texts = Texts.of(shard["text"])
    is_window_start = np.zeros(len(texts.data), bool)
    is_window_start[concat_ranges(texts.offsets[:-1], texts.lengths - window + 1)] = (
        True
    )
    suffix_array = build_suffix_array(texts.data)
    suffix_array = suffix_array[is_window_start[suffix_array]]
    group_starts = np.flatnonzero(
        compute_lcp_array(texts.data, suffix_array, window) < window
    )
    is_repeat = is_window_start
    is_repeat[np.minimum.reduceat(suffix_array, group_starts)] = False
    return _covered_spans(shard, texts.offsets, np.flatnonzero(is_repeat), window)


def _find_all_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Query the segments against their own FM-index to find windows that occur at least twice."""
    words = Texts.of(shard["text"]).words(NOT_SPACE)
    index = FmIndex(words.ids, words.offsets, depth=window)
    match_lengths = index.matching_statistics(words.ids, words.offsets, occurrences=2)
    return _covered_spans(
        shard, words.offsets, np.flatnonzero(match_lengths >= window), window
    )


def _covered_spans(
    shard: pa.Table, offsets: np.ndarray, window_starts: np.ndarray, window: int
) -> pa.Table:
    """Convert sorted window positions in a shard to the document spans they cover."""
    row = np.searchsorted(offsets, window_starts, side="right") - 1
    run_starts, run_lengths = runs(row, window_starts - np.arange(len(window_starts)))
    row = row[run_starts]
    start = shard["start"].to_numpy()[row] + window_starts[run_starts] - offsets[row]
    key_columns = {name: shard[name].take(row) for name in ("doc_id", "text_id")}
    return pa.table(
        {**key_columns, "start": start, "stop": start + run_lengths + window - 1}
    )


def _remove_spans(
    docs: DataFrame, spans: DataFrame, unit: TextUnit, window: int
) -> DataFrame:
    spans_by_doc = (
        merge_spans(spans, "doc_id", "text_id")
        .groupBy("doc_id", "text_id")
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("removed"))
    )
    joined = join_results_to_docs(docs, materialize(spans_by_doc, "removed"))
    remove_fn = partial(_remove_spans_from_batch, unit=unit, window=window)
    return with_struct_fields(
        joined,
        apply_text_udf(joined, remove_fn, _RESULT_SCHEMA, col("removed")),
        _RESULT_SCHEMA,
    )


def _remove_spans_from_batch(
    batch: pa.RecordBatch, unit: TextUnit, window: int
) -> pa.StructArray:
    """Remove the listed spans from each text, skipping texts shorter than a window.

    Spans of full-text duplicates are open-ended, so they are clipped to the text length.
    """
    texts = batch["text"].to_pylist()
    lengths = np.array([unit.count(text) for text in texts], np.int64)
    row = batch["removed"].value_parent_indices().to_numpy()
    is_valid = lengths[row] >= window
    start, stop = (
        bound.to_numpy()[is_valid] for bound in batch["removed"].flatten().flatten()
    )
    row = row[is_valid]
    stop = np.minimum(stop, lengths[row])
    for run_start, run_length in zip(*runs(row), strict=True):
        text_index = row[run_start]
        span_slice = slice(run_start, run_start + run_length)
        kept_spans = zip(
            [0, *stop[span_slice]],
            [*start[span_slice], lengths[text_index]],
            strict=True,
        )
        texts[text_index] = unit.keep(texts[text_index], kept_spans)
    spans = make_struct_array(start=start, stop=stop)
    removed = make_list_array(np.bincount(row, minlength=len(texts)), spans)
    return make_struct_array(
        length=lengths, removed=removed, kept=pa.array(texts, pa.binary())
    )
