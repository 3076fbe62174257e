"""Rule-based quality filtering with cross-document line frequencies, using only built-in Spark expressions.

The base rules reject documents that are too short or too repetitive. In addition, lines shared by many documents from
the same host are removed as boilerplate, and documents that lose too many words as a result are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from voxelmill.llm.tables import skew_aware_join, store
from voxelmill.llm.texts import (
    WORD_PATTERN,
    bind_once,
    document_id,
    unpack_with_text,
    row_struct,
    document_text,
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Document-level and line-level quality thresholds.

    A line is boilerplate if it appears in more than `max_line_documents` of a host's documents, or if its document
    frequency exceeds both `max_line_share` and `free_line_documents`. The last threshold exempts very small hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_removed_percent: int = 50
    max_line_documents: int = 1000
    max_line_share: float = 0.01
    free_line_documents: int = 4


def assess_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics and pass/fail flags for each input row.

    `n_words`, `word_chars` and `n_symbols` count words, their code points and markup symbols. `n_dup_lines` counts
    lines that contain a word and duplicate an earlier line. `n_repeat_words` counts words covered by trigrams that
    occur more than once. `base_failed` flags rows that fail the base rules, `n_removed_lines` and `n_removed_words`
    measure the boilerplate, and `kept` flags rows that pass every check.

    Line comparison ignores case, punctuation, whitespace and numeric values. Exact duplicates count as one document,
    so duplication alone never turns a text into boilerplate. Null text is treated as empty and fails, and rows with a
    null host are grouped as one host. Long texts are not truncated, and a metric equal to its threshold passes.
    Other columns are ignored regardless of name. Empty input returns no rows.
    """
    return _apply_quality_rules(docs, host, rules).drop("row", "removed_lines")


def filter_by_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with boilerplate lines removed."""
    passed_docs = _apply_quality_rules(docs, host, rules).where("kept")
    remaining_lines = bind_once(
        split("row.text", "\n"),
        lambda lines: transform(
            array_except(sequence(lit(0), size(lines) - 1), "removed_lines"),
            lambda i: lines[i],
        ),
    )
    return unpack_with_text(
        passed_docs, when(col("n_removed_lines") > 0, array_join(remaining_lines, "\n"))
    )


def _apply_quality_rules(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    texts = docs.select(
        row_struct(),
        document_id(),
        document_text().alias("text"),
        xxhash64(host).alias("host"),
    )
    texts = texts.withColumn("version", xxhash64("host", "text"))
    # Emit the metrics from a generator so they are computed once, however many filters reference them.
    metrics = texts.select(
        "row", "doc_id", "version", inline(array(_base_metrics(col("text"))))
    )
    boilerplate = _find_boilerplate(texts, rules).withColumnsRenamed(
        {"doc_id": "of_doc", "version": "of_version"}
    )
    join_condition = col("doc_id").eqNullSafe(col("of_doc")) & (
        col("version") == col("of_version")
    )

    n_words = col("n_words")
    n_removed_words = coalesce(_array_sum(col("lines.line_words")), lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    exceeds_removal_limit = 100 * n_removed_words > rules.max_removed_percent * n_words
    return metrics.join(boilerplate, join_condition, "left").select(
        *metrics.drop("version").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_removal_limit).alias("kept"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_removed_lines"),
        n_removed_words.alias("n_removed_words"),
        col("lines.number").alias("removed_lines"),
    )


def _find_boilerplate(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the boilerplate `lines` (`number`, `line_words`) of each row that has any, without shuffling text."""
    exploded = texts.select(
        "doc_id",
        "version",
        "host",
        posexplode(split("text", "\n")).alias("number", "line"),
    )
    hashed_lines = exploded.where(col("line").rlike(WORD_PATTERN)).select(
        *exploded.drop("line").columns,
        xxhash64("host", _normalise_line(col("line"))).alias("line_key"),
        regexp_count("line", lit(WORD_PATTERN)).alias("line_words"),
    )
    lines = store(hashed_lines, "lines")

    distinct_doc_count = count_distinct("version")
    host_counts = lines.groupBy("host").agg(distinct_doc_count.alias("occurrences"))
    shared_lines = (
        lines.groupBy("host", "line_key")
        .agg(distinct_doc_count.alias("documents"), count("*").alias("uses"))
        .where(
            col("documents") > min(rules.free_line_documents, rules.max_line_documents)
        )
    )
    threshold = least(
        rules.max_line_share * col("occurrences"), lit(rules.max_line_documents)
    )
    frequent_lines = skew_aware_join(
        store(shared_lines, "shared-lines"), store(host_counts, "hosts"), "host"
    ).where(col("documents") > threshold)
    frequent_lines = store(
        frequent_lines.select("line_key", col("uses").alias("occurrences")),
        "boilerplate",
    )

    boilerplate = skew_aware_join(lines, frequent_lines, "line_key")
    return boilerplate.groupBy("doc_id", "version").agg(
        collect_set(struct("number", "line_words")).alias("lines")
    )


def _normalise_line(line: Column) -> Column:
    """Split a line into lowercase alphanumeric tokens with numbers replaced by 0, or its raw words if it has none."""
    terms = regexp_extract_all(
        regexp_replace(lower(line), "[0-9]+", "0"), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return bind_once(
        terms,
        lambda tokens: when(size(tokens) > 0, tokens).otherwise(_extract_words(line)),
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _base_metrics(text: Column) -> Column:
    sorted_lines = sort_array(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    duplicate_lines = bind_once(
        sorted_lines,
        lambda lines: F.filter(lines, lambda line, i: line == get(lines, i - 1)),
    )
    return bind_once(
        _extract_words(text),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            length(array_join(words, "")).cast("long").alias("word_chars"),
            regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            size(duplicate_lines).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, keeping the cost near linear."""
    ngrams = transform(
        F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0))),
        lambda word, start: struct(
            concat_ws(
                " ", word, *(words[start + i] for i in range(1, _WINDOW_WORDS))
            ).alias("words"),
            start.alias("start"),
        ),
    )

    def find_repeated_ngrams(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram.words == get(sorted_ngrams, i - 1).words)
            | (ngram.words == get(sorted_ngrams, i + 1).words),
        )

    def count_newly_covered_words(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )

    repeated_ngrams = bind_once(sort_array(ngrams), find_repeated_ngrams)
    return _array_sum(
        bind_once(sort_array(repeated_ngrams.start), count_newly_covered_words)
    )
