"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns, including extra columns whose names conflict with internal ones. Every stage processes
texts of any length without truncation and returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from voxelmill import paths
from voxelmill.llm import bpe, packing, quality_rules, secret_scan, simhash, substrings
from voxelmill.llm.queries import END_OF_DOCUMENT, SEQUENCE_CAPACITY
from voxelmill.llm.tables import read_table, store
from voxelmill.session import build_session, cleanup_intermediate_tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive and boilerplate documents, and strip boilerplate lines from the rest.

    Null and empty texts are dropped. Documents exactly at a threshold are kept. Duplicate rows count as one document
    and are kept or dropped together. Rows with a null source are grouped as a single host. Extra columns pass through.
    """
    return quality_rules.filter_by_quality(docs, host="source")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash near-duplicate cluster.

    Null and empty texts form a single cluster. Among rows with the same ID, including exact duplicates, the one whose
    text sorts first is kept. Rows with a null ID are always kept. Extra columns pass through.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents left empty.

    Null texts, empty texts and rows with a null ID are unchanged. Rows with the same ID, including exact duplicates,
    are not deduplicated against each other. Extra columns pass through.
    """
    return substrings.remove_repeats(docs, window_words=50)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials detected in `docs` or in the original documents, if available, with a placeholder.

    The originals in `sf_dir` are also scanned because earlier stages may have removed a secret's label as boilerplate
    or duplicate text. All rows are kept, including duplicates. Null and empty texts are unchanged, and overlapping
    secrets are merged into one placeholder. Extra columns pass through.
    """
    has_originals = paths.exists(spark, f"{sf_dir}/documents.parquet")
    return secret_scan.redact_secrets(
        docs,
        originals=read_table(spark, sf_dir, "documents") if has_originals else None,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position in a packed sequence.

    A null or empty text yields only the end-of-document token, and long texts are split into multiple chunks.
    Duplicate rows and rows with a null ID are packed normally. Ties are broken in favour of the earlier chunk and
    sequence. Extra columns are dropped.
    """
    chunks = packing.chunk_documents(
        docs, bpe.Tokenizer(), END_OF_DOCUMENT, SEQUENCE_CAPACITY
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_CAPACITY)


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    After each write, the stage's intermediate tables and the previous stage's output are deleted from shared storage.
    """
    return _run_stages(spark, sf_dir, PIPELINE_STAGES)


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    *upstream_stages, (name, stage) = stages
    with cleanup_intermediate_tables(spark):
        docs = (
            _run_stages(spark, sf_dir, upstream_stages)
            if upstream_stages
            else read_table(spark, sf_dir, "documents")
        )
        return store(stage(spark, docs, sf_dir), name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus for training."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the table of sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    paths.require_not_exists(spark, args.output)
    packing.assemble_sequences(run(spark, args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
