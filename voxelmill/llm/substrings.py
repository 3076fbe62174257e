"""Remove passages that duplicate an earlier document, using prefix-partitioned, word-level suffix trees.

A window is the first `window_words` words of a suffix. Suffixes are partitioned by variable-length prefix into groups
that fit in memory, and each group's suffix tree is built as a suffix array with longest common prefix (LCP) lengths.
The leaves under an internal node at window depth are the occurrences of one repeated window, and chains of such
windows form the maximal repeats. The trees compare the actual words, so hash collisions cannot cause false removals.

Shuffling each suffix separately would shuffle the corpus `window_words` times. Three lossless optimisations avoid that:

- Each window has an anchor (minimizer): its n-gram with the lowest hash. Identical windows have identical anchors,
  and adjacent windows usually share one, so they are shuffled together as a run, keyed by the anchor's prefix.
- An anchor that occurs in only one document cannot produce a cross-document match, so its runs are filtered out.
- Identical runs are deduplicated before the tree is built, keeping the minimum document id.
"""

import math
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    floor,
    inline,
    lag,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from voxelmill.llm.tables import broadcast_if_small, skew_aware_join, store
from voxelmill.llm.texts import (
    WORD_PATTERN,
    map_rows,
    document_id,
    ngram_hashes,
    unpack_with_text,
    row_struct,
    document_text,
    word_hashes,
)
from voxelmill.session import cleanup_intermediate_tables, task_count

_WORD_AND_SPACE = re.compile(WORD_PATTERN.encode() + rb"\s*")
# When sizing a group, this many bytes of text count as one extra suffix, so very long words cannot make it oversized.
_BYTES_PER_SUFFIX = 1024
_ROW_KEY = ["doc_id", "version"]


def find_repeats(
    docs: DataFrame, window_words: int = 50, group_suffixes: int = 150_000
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the removed `spans` and the remaining `text` for each input row.

    A word is removed if a window that covers it also occurs in a document with a smaller id. Windows are matched
    against the original input, and repeats within a document or between rows with the same id are kept. Spans are
    maximal, end-exclusive word ranges. Null text is treated as empty. Rows with a null id are excluded from matching.
    `group_suffixes`, the target number of leaves per tree, does not affect the result. Long texts are not truncated.
    Other columns are ignored regardless of name. Empty input gives empty output.
    """
    return _remove_repeated_spans(
        docs, ["doc_id", "spans"], window_words, group_suffixes
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        "spans",
        col("remaining").cast("string").alias("text"),
    )


def remove_repeats(
    docs: DataFrame, window_words: int = 50, group_suffixes: int = 150_000
) -> DataFrame:
    """Remove the spans reported by `find_repeats` from `docs`, dropping rows whose words are all removed."""
    deduplicated = _remove_repeated_spans(docs, ["row"], window_words, group_suffixes)
    is_changed = col("n_removed") > 0
    retained_docs = deduplicated.where(
        ~is_changed | (col("n_removed") < col("n_words"))
    )
    return unpack_with_text(
        retained_docs, when(is_changed, col("remaining").cast("string"))
    )


def _remove_repeated_spans(
    docs: DataFrame, passthrough_cols: list[str], window_words: int, group_suffixes: int
) -> DataFrame:
    texts = docs.select(
        row_struct(), document_id(), document_text().cast("binary").alias("text")
    )
    texts = texts.withColumn("version", xxhash64("text"))
    with cleanup_intermediate_tables(docs.sparkSession):
        with cleanup_intermediate_tables(docs.sparkSession):
            runs = _shared_runs(
                texts.where(col("doc_id").isNotNull()), window_words, group_suffixes
            )
        repeats = store(_maximal_repeats(runs, window_words, group_suffixes), "repeats")
    repeats = broadcast_if_small(repeats, row_bytes=64 + 32 * size("spans"))
    joined = texts.join(repeats, _ROW_KEY, "left").withColumn(
        "spans", coalesce("spans", array())
    )
    output_ddl = "n_words long, n_removed long, remaining binary"
    return map_rows(
        joined,
        passthrough_cols,
        ["text", "spans.start", "spans.end"],
        _remove_spans,
        output_ddl,
    )


def _shared_runs(texts: DataFrame, window_words: int, group_suffixes: int) -> DataFrame:
    """Return the runs whose anchor occurs in multiple documents, with their row key, `start`, `words` and prefix position."""
    anchor_words = math.ceil(window_words / 3)
    anchor_arrays = map_rows(
        texts,
        _ROW_KEY,
        ["text"],
        partial(_anchor_runs, window_words=window_words, anchor_words=anchor_words),
        "anchor array<long>, start array<int>, windows array<int>, lead array<int>",
    )
    anchors = store(
        anchor_arrays.select(
            *_ROW_KEY, inline(arrays_zip("anchor", "start", "windows", "lead"))
        ),
        "anchors",
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.sum("windows").alias("occurrences"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    shared_anchors = skew_aware_join(
        anchors,
        store(anchor_stats.where("shared").drop("shared"), "shared-anchors"),
        "anchor",
    )
    run_struct = struct(
        "start",
        "windows",
        "lead",
        (col("occurrences") > group_suffixes).alias("crowded"),
    )
    candidate_runs = store(
        shared_anchors.groupBy(*_ROW_KEY).agg(
            sort_array(collect_set(run_struct)).alias("runs")
        ),
        "wanted-runs",
    )
    runs_with_words = map_rows(
        texts.join(candidate_runs, _ROW_KEY),
        _ROW_KEY,
        ["text", "runs.start", "runs.windows", "runs.lead", "runs.crowded"],
        partial(
            _extract_run_words, window_words=window_words, anchor_words=anchor_words
        ),
        "runs array<struct<start: int, words: string, windows: int, lead: int, max_prefix: int>>",
    )
    return store(
        runs_with_words.select(*_ROW_KEY, inline("runs")).withColumn(
            "run", unhex(sha2("words", 256))
        ),
        "runs",
    )


def _maximal_repeats(
    runs: DataFrame, window_words: int, group_suffixes: int
) -> DataFrame:
    """Return the merged duplicate `spans` of each row that repeats text from earlier documents."""
    distinct_runs = runs.groupBy("run", "words", "windows", "lead", "max_prefix").agg(
        F.min("doc_id").alias("first_doc"), count("*").alias("occurrences")
    )
    grouped_runs = group_by_prefix(
        store(distinct_runs, "distinct-runs"), group_suffixes
    )
    prefix_groups = grouped_runs.repartition(
        task_count(runs.sparkSession), "group"
    ).groupBy("group")
    window_ranges = prefix_groups.applyInArrow(
        lambda group: _find_first_occurrences(group, window_words),
        "run binary, occurrences long, stretches array<struct<first: long, last: long, first_doc: long>>",
    )
    runs_with_ranges = skew_aware_join(
        runs.select(*_ROW_KEY, "start", "run"), store(window_ranges, "stretches"), "run"
    )
    duplicate_ranges = runs_with_ranges.select(
        *_ROW_KEY, "start", inline("stretches")
    ).where(col("first_doc") < col("doc_id"))
    spans = duplicate_ranges.select(
        *_ROW_KEY,
        (col("start") + col("first")).alias("start"),
        (col("start") + col("last") + window_words).alias("end"),
    ).distinct()

    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("start")
    is_new_span = coalesce(col("start") > lag("end").over(window_spec), lit(True))
    numbered_spans = spans.withColumn("opens", is_new_span).withColumn(
        "repeat", count_if("opens").over(window_spec)
    )
    merged_spans = numbered_spans.groupBy(*_ROW_KEY, "repeat").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_spans.groupBy(*_ROW_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def group_by_prefix(runs: DataFrame, group_suffixes: int) -> DataFrame:
    """Assign each distinct run a `group` so that identical windows are co-located and no prefix exceeds `group_suffixes`.

    Prefixes start at one word, and oversized prefixes double in length until none remain. This terminates because
    the runs of a hot anchor are split into single windows, whose prefix can grow to cover the whole window.
    """

    def hash_prefix(length: int) -> Column:
        words = F.slice(
            split("words", " "), col("lead") + 1, least("max_prefix", lit(length))
        )
        return xxhash64(words)

    weighted_size = F.sum(
        col("windows") + floor(octet_length("words") / _BYTES_PER_SUFFIX)
    )
    total_size, max_prefix_length = runs.agg(weighted_size, F.max("max_prefix")).first()
    length, prefixed = 1, runs.withColumn("prefix", hash_prefix(1))
    while length < (max_prefix_length or 0):
        size_flags = prefixed.groupBy("prefix").agg(
            (weighted_size > group_suffixes).alias("oversized")
        )
        oversized = store(size_flags.where("oversized"), "oversized-prefixes")
        if oversized.isEmpty():
            break
        length *= 2
        flagged = prefixed.join(
            broadcast_if_small(oversized, row_bytes=lit(48)), "prefix", "left"
        )
        extended_prefix = when(col("oversized"), hash_prefix(length)).otherwise(
            col("prefix")
        )
        prefixed = flagged.withColumn("prefix", extended_prefix).drop("oversized")
    num_groups = math.ceil((total_size or 1) / group_suffixes)
    return prefixed.withColumn("group", pmod("prefix", lit(num_groups)))


def _anchor_runs(text: bytes, window_words: int, anchor_words: int) -> tuple:
    """Return the anchor hash, start, window count and anchor offset of each run of windows that share an anchor."""
    words = text.split()
    if len(words) < window_words:
        return [], [], [], []
    hashes = ngram_hashes(word_hashes(words), anchor_words).view(np.int64)
    # Find the leftmost minimum hash in each window by repeatedly doubling the width of a sliding minimum.
    anchors = np.arange(len(hashes), dtype=np.int32)
    width = 1
    ngrams_per_window = window_words - anchor_words + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        min_hashes = hashes[anchors]
        anchors = np.where(
            min_hashes[step:] < min_hashes[:-step], anchors[step:], anchors[:-step]
        )
        width += step
    starts = np.flatnonzero(np.diff(anchors, prepend=-1)).astype(np.int32)
    window_counts = np.diff(starts, append=len(anchors)).astype(np.int32)
    return hashes[anchors[starts]], starts, window_counts, anchors[starts] - starts


def _extract_run_words(
    text: bytes, *runs: np.ndarray, window_words: int, anchor_words: int
) -> tuple[list[tuple]]:
    words, records = text.split(), []
    for start, num_windows, anchor_offset, is_hot_anchor in zip(
        *(column.tolist() for column in runs)
    ):
        if is_hot_anchor:
            window_starts = range(start, start + num_windows)
            records += [
                (i, b" ".join(words[i : i + window_words]), 1, 0, window_words)
                for i in window_starts
            ]
        else:
            end = start + num_windows - 1 + window_words
            records.append(
                (
                    start,
                    b" ".join(words[start:end]),
                    num_windows,
                    anchor_offset,
                    anchor_words,
                )
            )
    return (records,)


def suffix_tree(
    symbols: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree of the suffixes at `starts`, truncated to `depth`, and return its sorted leaves and LCP array.

    For each leaf, the LCP array holds the depth of its lowest common ancestor with the previous leaf. The leaves
    under an internal node of depth d therefore form a maximal interval with LCP values of at least d between them.
    """
    suffixes = sliding_window_view(symbols.astype(">u4"), depth)[starts]
    leaves = np.argsort(
        suffixes.view(f"S{suffixes.itemsize * depth}").ravel(), kind="stable"
    )
    suffixes = suffixes[leaves]
    mismatches = suffixes[1:] != suffixes[:-1]
    return leaves, np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    )


def _find_first_occurrences(group: pa.Table, window_words: int) -> pa.Table:
    """Split each run in a group into ranges of consecutive windows that first occur in the same document."""
    words = pc.split_pattern(group["words"].combine_chunks(), " ")
    symbols = words.flatten().dictionary_encode().indices.to_numpy()
    window_counts = group["windows"].to_numpy()
    run_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    window_offsets = (
        np.arange(len(run_indices))
        - (np.cumsum(window_counts) - window_counts)[run_indices]
    )
    leaves, lcp = suffix_tree(
        symbols, words.offsets.to_numpy()[run_indices] + window_offsets, window_words
    )

    is_new_node = lcp < window_words
    node_first_doc = np.minimum.reduceat(
        group["first_doc"].to_numpy()[run_indices[leaves]], np.flatnonzero(is_new_node)
    )
    first_doc = np.empty(len(run_indices), np.int64)
    first_doc[leaves] = node_first_doc[np.cumsum(is_new_node) - 1]

    range_starts = np.flatnonzero(
        (window_offsets == 0) | (first_doc != np.roll(first_doc, 1))
    )
    range_ends = np.append(range_starts[1:], len(run_indices)) - 1
    window_ranges = pa.StructArray.from_arrays(
        [
            window_offsets[range_starts],
            window_offsets[range_ends],
            first_doc[range_starts],
        ],
        names=["first", "last", "first_doc"],
    )
    list_offsets = np.searchsorted(
        run_indices[range_starts], np.arange(len(window_counts) + 1)
    ).astype(np.int32)
    return group.select(["run", "occurrences"]).append_column(
        "stretches", pa.ListArray.from_arrays(list_offsets, window_ranges)
    )


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[int, int, bytes]:
    """Return the word count, removed word count and remaining text, preserving each kept word's trailing whitespace."""
    if len(starts) == 0:
        return len(text.split()), 0, text
    words = _WORD_AND_SPACE.findall(text)
    retained_segments = [
        b"".join(words[start:end])
        for start, end in zip([0, *ends], [*starts, len(words)])
    ]
    leading_whitespace = text[: len(text) - len(text.lstrip())]
    return (
        len(words),
        int((ends - starts).sum()),
        leading_whitespace + b"".join(retained_segments),
    )
