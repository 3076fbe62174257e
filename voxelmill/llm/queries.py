"""Predefined reports over a corpus directory containing the `documents`, `labels` and `embeddings` tables.

Large values, such as token ids and texts, are reported as hashes to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from voxelmill.llm import (
    bpe,
    language,
    licenses,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    simhash,
    substrings,
    token_files,
    vector_search,
)
from voxelmill.llm.tables import read_table
from voxelmill.llm.texts import WORD_PATTERN
from voxelmill.llm.vectors import quantize_vector
from voxelmill.session import fresh_folder

END_OF_DOCUMENT = 2
# Sequences of many tiny documents have little training value, and capping the count barely affects packing efficiency.
SEQUENCE_CAPACITY = packing.SequenceCapacity(tokens=1024, documents=32)


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its group, linking pairs within Hamming distance 2."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer()
    encoded = bpe.encode(read_table(spark, corpus_dir, "documents"), tokenizer)
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    hashed = encoded.withColumns(
        {"n_tokens": size("ids").cast("long"), "ids_sha256": sha2(ids_csv, 256)}
    )
    return (
        bpe.decode(hashed, tokenizer)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is excluded from training and marked `held_out`."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(0, folds=5)
    predictions = language.identify_languages(
        docs, language.train(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token training sequences."""
    chunks = packing.chunk_documents(
        read_table(spark, corpus_dir, "documents"),
        bpe.Tokenizer(),
        END_OF_DOCUMENT,
        SEQUENCE_CAPACITY,
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for every 20th embedding, quantized in steps of 1/64."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector(col("embedding"), scale=64).alias("vector")
    )
    return vector_search.search(
        vector_search.build_index(vectors), vectors.where(col("vec_id") % 20 == 0), k=20
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and the boilerplate check."""
    return quality_rules.assess_quality(
        read_table(spark, corpus_dir, "documents"), host="source"
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words removed from each document as 50-word repeats of earlier documents, and hash the remainder."""
    deduplicated = substrings.find_repeats(
        read_table(spark, corpus_dir, "documents"), window_words=50
    )
    remaining_text = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality. Labels from one of four folds, marked `held_out`, are excluded from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(2, folds=4)
    labels = (
        read_table(spark, corpus_dir, "labels")
        .where(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    scored = quality_model.score(
        docs, quality_model.train(docs, labels, metadata=["n_chars"])
    )
    predicted = (col("score") >= 0.7).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the license families mentioned in each document, with supporting evidence."""
    return licenses.find_licenses(
        read_table(spark, corpus_dir, "documents"), licenses.train(spark)
    )


def document_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, with counts and a hash of the full regex match spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return secret_scan.find_secrets(
        read_table(spark, corpus_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus to token files, then read back each document's location, length and checksum."""
    output_dir = fresh_folder(spark, "token-files")
    token_files.write_tokens(
        read_table(spark, corpus_dir, "documents"),
        bpe.Tokenizer(),
        END_OF_DOCUMENT,
        output_dir,
    )
    return (
        token_files.read_documents(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def _in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold
