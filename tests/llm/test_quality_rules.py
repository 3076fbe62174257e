"""Tests for quality metrics against a pure-Python reference, and for boilerplate removal on small hosts."""

import random

from tests.builders import table
from tests.compare import sort_rows, rows
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_pairs,
    make_random_text,
    read_texts,
    with_conflicting_columns,
)
from voxelmill.llm import quality_rules, queries
from voxelmill.llm.quality_rules import QualityRules

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(pairs):
    return sort_rows(
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in pairs
    )


def test_metrics_match_reference_on_sample_corpus(spark, data_dir):
    assessments = queries.quality_verdicts(spark, data_dir)
    assert rows(assessments, *METRIC_COLUMNS) == expected_metrics(
        read_texts(data_dir).items()
    )
    assert assessments.where("kept AND base_failed").isEmpty()


def test_metrics_match_reference_on_repetitive_texts(spark):
    rng = random.Random(0)
    texts = {
        i: "".join(rng.choices(["a ", "b ", "c\n", "é#\t", "\n"], k=rng.randrange(70)))
        for i in range(300)
    }
    assert rows(
        quality_rules.assess_quality(documents(spark, texts)), *METRIC_COLUMNS
    ) == expected_metrics(texts.items())


def test_line_removal_and_filtering_match_reference_with_host_skew(spark):
    rng = random.Random(1)
    rules = QualityRules(min_words=8, max_line_documents=25, max_line_share=0.2)
    shared_lines = [
        "Page 1 of 9",
        "PAGE 22, of 3!",
        "***",
        "* *",
        " ",
        *(make_random_text(i, 3 + i) for i in range(12)),
    ]

    def make_text(doc_id):
        return "\n".join(
            [
                *rng.choices(
                    shared_lines, range(len(shared_lines), 0, -1), k=doc_id % 6
                ),
                make_random_text(-doc_id, doc_id % 13),
            ]
        )

    input_rows = [
        (
            i,
            rng.choice(["hot", "hot", "hot", "other", None, f"small {i % 9}"]),
            make_text(i),
        )
        for i in range(300)
    ]
    input_rows += [(1000 + i, *input_rows[7][1:]) for i in range(40)]
    expected = []
    for (doc_id, _, text), removed_lines in zip(
        input_rows, brute_force.boilerplate([row[1:] for row in input_rows], 25, 0.2, 4)
    ):
        (n_words, *_, n_repeat_words, _), n_removed_words = (
            brute_force.compute_quality_metrics(text),
            len(brute_force.words(" ".join(removed_lines))),
        )
        expected.append(
            (
                doc_id,
                len(removed_lines),
                n_removed_words,
                n_words >= 8 and 2 * max(n_repeat_words, n_removed_words) <= n_words,
            )
        )

    assessments = quality_rules.assess_quality(
        table(spark, "doc_id bigint, source string, text string", input_rows),
        rules=rules,
    )
    assert (
        rows(assessments, "doc_id", "n_removed_lines", "n_removed_words", "kept")
        == expected
    )
    assert (
        len(
            {
                (n_removed_lines > 0, is_kept)
                for _, n_removed_lines, _, is_kept in expected
            }
        )
        == 4
    )


def test_handles_edge_case_documents(spark):
    docs = make_edge_case_documents(spark)
    assert rows(
        quality_rules.assess_quality(docs), *METRIC_COLUMNS
    ) == expected_metrics(make_edge_case_pairs())
    filtered_docs = quality_rules.filter_by_quality(docs)
    assert filtered_docs.columns == docs.columns
    assert rows(filtered_docs) == [
        row for row in rows(docs) if row[0] in (None, 6, 2**63 - 1)
    ]


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(spark):
    banner = make_random_text("banner", 70)
    bodies = {i: make_random_text(i, 60) for i in range(8)}
    footers = [
        "Page 1 of 9.",
        "PAGE 22 OF 9",
        " page 3, of  10!",
        "Page 4 of 9",
        "Page 5 of 9\r",
    ]
    texts = {
        i: f"{bodies[i]}\n{footer}\n\nBye {'abcde'[i]}"
        for i, footer in enumerate(footers)
    }
    texts |= {10 + i: f"{banner}\n{make_random_text(10 + i, 69 + i)}" for i in range(5)}
    other_host_texts = {20: f"{bodies[7]}\n{footers[0]}"}
    docs = with_conflicting_columns(
        documents(spark, texts, source=None).union(
            documents(spark, other_host_texts, "other")
        )
    )

    assert rows(
        quality_rules.assess_quality(docs), "doc_id", "n_removed_words", "kept"
    ) == [
        *((i, 4, True) for i in range(5)),
        *((i, 70, i > 10) for i in range(10, 15)),
        (20, 0, True),
    ]
    expected_texts = {
        i: f"{bodies[i]}\n\nBye {'abcde'[i]}" for i in range(5)
    } | other_host_texts
    expected_texts |= {10 + i: make_random_text(10 + i, 69 + i) for i in range(1, 5)}
    filtered_docs = quality_rules.filter_by_quality(docs)
    assert rows(filtered_docs, "doc_id", "text", "n_chars") == sorted(
        (i, text, len(text)) for i, text in expected_texts.items()
    )


def test_duplicate_documents_and_lines_repeated_within_a_document_count_once(spark):
    texts = [(i, make_random_text(1, 60)) for i in range(30)] + [
        (40, make_random_text(2, 60) + "\nchorus" * 9)
    ] * 6
    assert set(
        rows(
            quality_rules.assess_quality(documents(spark, texts)),
            "n_removed_lines",
            "kept",
        )
    ) == {(0, True)}


def test_removes_line_only_above_host_share_or_document_count_threshold(spark):
    docs = documents(
        spark,
        {i: make_random_text(i, 60) + "\nshared line" * (i < 10) for i in range(40)},
    )
    for max_share, max_documents, expected_count in [
        (0.25, 10, 0),
        (0.24, 10, 10),
        (1, 9, 10),
    ]:
        rules = QualityRules(max_line_share=max_share, max_line_documents=max_documents)
        assert (
            quality_rules.assess_quality(docs, rules=rules)
            .where("n_removed_lines > 0")
            .count()
            == expected_count
        )
