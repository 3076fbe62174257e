"""Detect licence notices with a trained paragraph classifier, using only built-in Spark expressions.

A multinomial logistic regression on word unigrams and bigrams classifies each paragraph as a licence family or
`unknown`. The softmax temperature and the `unknown` bias are calibrated on held-out examples.
A prediction is confirmed if the paragraph also contains most of one of that family's templates, with n-grams
weighted by inverse class frequency. A document's licence is the family whose confirmed findings score highest.
"""

import itertools
import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exp,
    explode,
    explode_outer,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from voxelmill.llm.license_texts import (
    STOP_WORDS,
    GRANTS,
    HELD_OUT_GRANTS,
    HELD_OUT_NEGATIVES,
    HARD_NEGATIVES,
    MENTIONS,
    PROPRIETARY,
    TEMPLATES,
    UNKNOWN,
)
from voxelmill.llm.tables import store
from voxelmill.llm.texts import bind_once, document_id, document_text

_NUM_VARIANTS = 15
_NUM_UNNAMED_VARIANTS = 3
_NOISE_WORD_COUNTS = [0, 0, 1, 1, 2, 4, 30, 10]
_EXCERPT_TERMS = 10
# An n-gram shared by at least this many classes, such as "licensed under", is too generic to identify a family.
_GENERIC_CLASSES = 5
_TEMPERATURES = [round(0.25 * 1.2**step, 3) for step in range(16)]
_UNKNOWN_BIASES = [step / 4 for step in range(-12, 13)]


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier. `weights` has a row per `vocabulary` n-gram and a column per class; class 0 is `unknown`.

    `templates` holds the n-gram indices of each template, grouped by class, and `spread` holds the number of
    classes that use each n-gram. Model size depends only on the templates, not on the corpus.
    """

    classes: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[int]]]
    spread: list[int]
    temperature: float = 1.0
    unknown_bias: float = 0.0


def split_paragraphs(text: Column) -> Column:
    """Split text into paragraphs at blank lines and at line breaks that follow the end of a sentence."""
    return split(text, r"\n(?:(?<=[.!?]\n|[.!?]\r\n)\s*|[ \t\r]*\n\s*)")


def train(
    spark: SparkSession,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
) -> LicenseModel:
    """Train a classifier for the families in `templates`, augmented with excerpts and masked copies.

    A family's first template is its name. The `unknown` class is trained on `hard_negatives`, sentences that only
    mention a licence, generic template n-grams, and random combinations of template words.
    """
    classes = [UNKNOWN, *templates]
    texts_by_class = [hard_negatives, *templates.values()]
    names = [(label, texts[0]) for label, texts in enumerate(templates.values(), 1)]
    seed_df = _build_verbatim_examples(
        spark,
        [(label, text) for label, texts in enumerate(texts_by_class) for text in texts],
    )
    mention_parts_df = _build_verbatim_examples(
        spark, [(0, part) for sentence in MENTIONS for part in sentence.split("{}")]
    )
    seed_ngrams = seed_df.union(mention_parts_df).select("label", "grams").collect()
    class_freq = Counter(
        ngram
        for _, ngram in {
            (label, ngram) for label, ngrams in seed_ngrams for ngram in ngrams
        }
    )
    vocabulary = sorted(class_freq)
    ngram_to_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    encoded_templates = [[] for _ in classes]
    for label, ngrams in seed_ngrams:
        encoded_templates[label].append(
            sorted({ngram_to_index[ngram] for ngram in ngrams})
        )

    augmented_df = _augment_examples(seed_df)
    generic_ngrams = [
        ngram for ngram in vocabulary if class_freq[ngram] >= _GENERIC_CLASSES
    ]
    generic_df = augmented_df.where(
        (col("label") > 0) & (col("variant") < _NUM_UNNAMED_VARIANTS)
    ).withColumns(
        {
            "label": lit(0),
            "grams": array_intersect(
                "grams", _nested_array_literal(generic_ngrams, "array<string>")
            ),
        }
    )
    named_df = _build_verbatim_examples(
        spark,
        _build_name_examples(names, GRANTS, MENTIONS)
        + _build_grants_with_hard_negatives(names, hard_negatives),
    )
    train_df = (
        augmented_df.union(generic_df)
        .union(named_df)
        .union(_build_random_negatives(spark, vocabulary))
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        elasticNetParam=0.1,
        standardization=False,
        maxIter=30,
    )
    lr_model = estimator.fit(
        vectorizer.transform(store(train_df.coalesce(1), "licence-examples"))
    )
    weights = lr_model.coefficientMatrix.toArray().T.tolist()
    intercepts = lr_model.interceptVector.toArray().tolist()
    model = LicenseModel(
        classes,
        vocabulary,
        weights,
        intercepts,
        encoded_templates,
        [class_freq[ngram] for ngram in vocabulary],
    )
    return _calibrate_model(
        model,
        _build_verbatim_examples(
            spark, _build_name_examples(names, HELD_OUT_GRANTS, HELD_OUT_NEGATIVES)
        ),
    )


def find_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.6
) -> DataFrame:
    """Detect licences and return `doc_id`, `license`, `licenses` and `findings` for each input row.

    A finding is a paragraph classified as a licence family. It holds the `paragraph` index, the `family`, its
    `probability`, the `similarity` to the family's closest template, and a `confirmed` flag set if that reaches
    `min_similarity`. `licenses` lists the confirmed families, excluding proprietary notices that precede another
    licence, as these are only its copyright line. `license` is the highest-scoring family, with ties broken
    alphabetically, or `unknown` if there is none, as for null or empty text.

    Long texts are not truncated. Duplicate rows are preserved, and empty input yields empty output. Other columns
    are ignored regardless of name.
    """
    texts_df = docs.select(document_id(), document_text().alias("text")).withColumn(
        "version", xxhash64("text")
    )
    paragraphs_df = texts_df.select(
        "doc_id",
        "version",
        posexplode(split_paragraphs(col("text"))).alias("paragraph", "text"),
    )
    ngrams_df = paragraphs_df.withColumn(
        "grams", _extract_ngrams(_tokenize(col("text")))
    )
    logits_df = _with_logits(ngrams_df, ["doc_id", "version", "paragraph"], model)
    probabilities = _logits_to_probabilities(
        col("logits"), lit(model.temperature), lit(model.unknown_bias)
    )
    prediction = bind_once(
        probabilities,
        lambda p: struct(
            array_max(p).alias("probability"),
            (array_position(p, array_max(p)) - 1).alias("label"),
        ),
    )
    predictions_df = logits_df.select("*", inline(array(prediction))).where(
        col("label") > 0
    )

    similarity = _max_template_similarity(col("features"), col("label"), model)
    finding = struct(
        "paragraph",
        lit(model.classes)[col("label")].alias("family"),
        "probability",
        similarity.alias("similarity"),
        (similarity >= min_similarity).alias("confirmed"),
    )
    findings_df = predictions_df.groupBy(
        col("doc_id").alias("of_doc"), col("version").alias("of_version")
    ).agg(sort_array(collect_list(finding)).alias("findings"))

    join_condition = col("doc_id").eqNullSafe(col("of_doc")) & (
        col("version") == col("of_version")
    )
    findings = coalesce("findings", array())
    ranked_families = bind_once(
        bind_once(F.filter(findings, lambda x: x.confirmed), _drop_copyright_lines),
        _rank_families,
    )
    return texts_df.join(findings_df, join_condition, "left").select(
        "doc_id",
        coalesce(get(ranked_families, 0), lit(UNKNOWN)).alias("license"),
        sort_array(ranked_families).alias("licenses"),
        findings.alias("findings"),
    )


def _drop_copyright_lines(confirmed: Column) -> Column:
    last_grant_index = array_max(
        F.filter(confirmed, lambda x: x.family != PROPRIETARY).paragraph
    )
    return bind_once(
        coalesce(last_grant_index, lit(-1)),
        lambda last_index: F.filter(
            confirmed, lambda x: (x.family != PROPRIETARY) | (x.paragraph > last_index)
        ),
    )


def _rank_families(confirmed: Column) -> Column:
    """Return the distinct families of the confirmed findings, sorted by descending score.

    A document states its own licence before referring to others, so the n-th finding's probability is weighted by 1/n.
    """

    def build_sort_key(family: Column) -> Column:
        scores = transform(
            confirmed,
            lambda x, i: (x.family == family).cast("int") * x.probability / (i + 1),
        )
        return struct(
            aggregate(scores, lit(0.0), lambda acc, score: acc - score),
            family.alias("family"),
        )

    return sort_array(
        transform(array_distinct(confirmed.family), build_sort_key)
    ).family


def _max_template_similarity(
    features: Column, label: Column, model: LicenseModel
) -> Column:
    """Return the highest weighted containment in `features` of any template of class `label`."""
    class_freq = _nested_array_literal(model.spread, "array<int>")

    def sum_weights(ngrams: Column) -> Column:
        return aggregate(
            ngrams, lit(0.0), lambda acc, ngram: acc + 1 / class_freq[ngram]
        )

    class_templates = _nested_array_literal(
        model.templates, "array<array<array<int>>>"
    )[label]
    similarities = transform(
        class_templates,
        lambda ngrams: try_divide(
            sum_weights(array_intersect(ngrams, features)), sum_weights(ngrams)
        ),
    )
    return array_max(similarities)


def _single_row_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)


def _build_name_examples(
    names: Sequence[tuple[int, str]], grants: Sequence[str], negatives: Sequence[str]
) -> list[tuple]:
    """Format each sentence with each licence name, labelling `grants` by family and `negatives` as `unknown`."""
    positives = {
        (label, sentence.format(name)) for sentence in grants for label, name in names
    }
    return sorted(
        positives
        | {(0, sentence.format(name)) for sentence in negatives for _, name in names}
    )


def _build_grants_with_hard_negatives(
    names: Sequence[tuple[int, str]], hard_negatives: Sequence[str]
) -> list[tuple]:
    """Build positives that pair a grant with a hard negative, so hard negatives do not count against a real licence."""
    pairs = zip(itertools.cycle(GRANTS), hard_negatives)
    return [
        (label, f"{grant.format(name)} {negative}")
        for grant, negative in pairs
        for label, name in names
    ]


def _build_verbatim_examples(
    spark: SparkSession, labelled_texts: Sequence[tuple[int, str]]
) -> DataFrame:
    """Build a DataFrame of examples from (label, text) pairs, without augmentation."""
    records = [{"label": label, "text": text} for label, text in labelled_texts]
    df = _single_row_df(spark).select(
        inline(
            _nested_array_literal(records, "array<struct<label: int, text: string>>")
        )
    )
    return df.withColumns(
        {"variant": lit(0), "grams": _extract_ngrams(_tokenize(col("text")))}
    )


def _nested_array_literal(value: list, schema: str) -> Column:
    """Encode a nested list as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), schema)


def _tokenize(text: Column) -> Column:
    normalized = F.replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _extract_ngrams(terms: Column) -> Column:
    """Return the unigrams and bigrams of `terms`, excluding those made up only of stop words."""

    def is_content_word(term: Column) -> Column:
        return ~term.isin(STOP_WORDS)

    def build_ngrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = zip_with(
            words,
            next_words,
            lambda a, b: when(
                is_content_word(a) | is_content_word(b), concat(a, lit(" "), b)
            ),
        )
        return concat(F.filter(words, is_content_word), array_compact(bigrams))

    return bind_once(terms, build_ngrams)


def _augment_examples(seed_df: DataFrame) -> DataFrame:
    """Generate copies and excerpts of each seed with some words masked, keeping those that retain most n-grams."""
    copies_df = seed_df.withColumn(
        "variant", explode(sequence(lit(0), lit(_NUM_VARIANTS - 1)))
    )
    all_terms = _tokenize(col("text"))
    variant = col("variant")
    start = 1 + pmod(
        F.hash("text", variant), greatest(size(all_terms) - _EXCERPT_TERMS + 1, lit(1))
    )
    terms = when(variant % 3 == 1, F.slice(all_terms, start, _EXCERPT_TERMS)).otherwise(
        all_terms
    )

    def mask_term(term: Column, position: Column) -> Column:
        return when(
            pmod(xxhash64("text", variant, position), lit(20)) < variant % 5, "_"
        ).otherwise(term)

    retained_ratio = size(array_intersect(_extract_ngrams(terms), "grams")) / size(
        array_distinct(_extract_ngrams(terms))
    )
    augmented_df = copies_df.withColumn(
        "grams", _extract_ngrams(transform(terms, mask_term))
    )
    return augmented_df.where(when(size("grams") > 0, retained_ratio) > 0.5)


def _build_random_negatives(spark: SparkSession, vocabulary: list[str]) -> DataFrame:
    """Build unigram-only `unknown` examples from each vocabulary word, both alone and mixed with random words."""
    unigrams = _nested_array_literal(
        [ngram for ngram in vocabulary if " " not in ngram], "array<string>"
    )
    df = _single_row_df(spark).select(
        lit(0).alias("label"), explode(unigrams).alias("text")
    )
    df = df.select(
        "*", posexplode(lit(_NOISE_WORD_COUNTS)).alias("variant", "companions")
    )
    noise_words = transform(
        array_repeat("text", col("companions")),
        lambda word, i: unigrams[pmod(xxhash64(word, "variant", i), size(unigrams))],
    )
    return df.select(
        "label",
        "text",
        "variant",
        array_append(noise_words, col("text")).alias("grams"),
    )


def _with_logits(df: DataFrame, key_cols: list[str], model: LicenseModel) -> DataFrame:
    """Return `key_cols`, `features` and `logits`. Rows with no in-vocabulary `grams` are dropped as `unknown`."""
    vocabulary_df = _single_row_df(df.sparkSession).select(
        posexplode(_nested_array_literal(model.vocabulary, "array<string>")).alias(
            "feature", "gram"
        )
    )
    matched_df = df.select(*key_cols, explode_outer("grams").alias("gram")).join(
        broadcast(vocabulary_df), "gram"
    )
    weights = _nested_array_literal(model.weights, "array<array<double>>")
    logits = aggregate(
        "features",
        _nested_array_literal(model.intercepts, "array<double>"),
        lambda acc, feature: zip_with(
            acc, weights[feature], lambda logit, weight: logit + weight
        ),
    )
    features_df = matched_df.groupBy(*key_cols).agg(
        sort_array(collect_set("feature")).alias("features")
    )
    return features_df.withColumn("logits", logits)


def _logits_to_probabilities(
    logits: Column, temperature: Column, unknown_bias: Column
) -> Column:
    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return bind_once(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    def exponentiate(values: Column) -> Column:
        return transform(values, lambda value: exp(value - array_max(values)))

    scaled = transform(
        logits,
        lambda logit, i: logit / temperature
        + when(i == 0, unknown_bias).otherwise(0.0),
    )
    return bind_once(bind_once(scaled, exponentiate), normalize)


def _calibrate_model(model: LicenseModel, held_out_df: DataFrame) -> LicenseModel:
    """Return a copy of `model` with the temperature and `unknown` bias that minimise log loss on `held_out_df`."""
    logits_df = store(
        _with_logits(held_out_df, ["label", "text", "variant"], model),
        "licence-calibration",
    )
    grid_df = logits_df.withColumn("temperature", explode(lit(_TEMPERATURES)))
    grid_df = grid_df.withColumn("bias", explode(lit(_UNKNOWN_BIASES)))
    label_probability = _logits_to_probabilities(
        col("logits"), col("temperature"), col("bias")
    )[col("label")]
    losses_df = grid_df.groupBy("temperature", "bias").agg(
        F.sum(-log(label_probability + 1e-300)).alias("loss")
    )
    best_params = losses_df.orderBy("loss", "temperature", "bias").first()
    return replace(
        model, temperature=best_params.temperature, unknown_bias=best_params.bias
    )
