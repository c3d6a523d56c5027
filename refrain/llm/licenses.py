"""Detect license notices in documents and classify them by license family.

Each paragraph is classified by multinomial logistic regression on its unigrams and bigrams. The "unknown" class
covers ordinary prose and licenses outside the known families. The model's temperature and the offset for that class
are calibrated on held-out examples. Each prediction is then confirmed by matching the paragraph against the
family's templates. A paragraph is a single line; both steps handle boilerplate that wraps onto adjacent lines.

The trained model is small and is embedded in the query plan, so inference uses built-in expressions with no shuffle.
"""

import json
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm.documents import select_texts, sanitize_text
from refrain.llm.license_texts import (
    NOTICE_FORMATS,
    LICENSE_NAMES,
    OTHER_LICENSE_NAMES,
    LICENSE_EXCERPTS,
    NEGATIVE_EXAMPLES,
    RIGHTS_RESERVED_NOTICES,
    STOP_WORDS,
    UNKNOWN,
)
from refrain.plans.materialize import stage

TEMPLATES = {
    family: LICENSE_NAMES.get(family, []) + LICENSE_EXCERPTS.get(family, [])
    for family in LICENSE_NAMES | LICENSE_EXCERPTS
}

# Training limits. Labeled paragraphs are sampled by hash, and their most frequent n-grams become the features.
MAX_EXAMPLES = 50_000
MAX_FEATURES = 5_000
HOLDOUT_MODULUS = 5

# Search grid for calibration.
TEMPERATURES = [2 ** (step / 4) for step in range(-6, 7)]
UNKNOWN_OFFSETS = [step / 2 for step in range(-6, 7)]

# Minimum fraction of a template's bigrams that a paragraph must contain.
MIN_TEMPLATE_MATCH = 0.8

_WORD_PATTERN = r"[\p{L}\p{N}]+"


class LicenseModel(NamedTuple):
    """A linear classifier with a bias and n-gram weights for each of ``families``. The first family is "unknown"."""

    families: list[str]
    bias: list[float]
    weights: dict[str, list[float]]


def build_default_examples(spark: SparkSession) -> DataFrame:
    """Build labeled paragraphs (``family``, ``text``) from the built-in license names, excerpts and hard negatives."""
    names = LICENSE_NAMES | {UNKNOWN: OTHER_LICENSE_NAMES}
    examples = [
        (family, fmt.format(name))
        for family in names
        for name in names[family]
        for fmt in NOTICE_FORMATS
    ]
    examples += [
        (family, f"{context} {excerpt}")
        for family, excerpts in (
            LICENSE_EXCERPTS | {UNKNOWN: NEGATIVE_EXAMPLES}
        ).items()
        for excerpt in excerpts
        for context in ["", *NEGATIVE_EXAMPLES]
    ]
    # A single word is never a notice, regardless of which family uses it.
    examples += [
        (UNKNOWN, word)
        for word in sorted(
            {w for _, text in examples for w in text.split() if w.isalnum()}
        )
    ]
    df = spark.range(1, numPartitions=1).select(
        F.explode(_typed_literal(examples, "array<array<string>>")).alias("pair")
    )
    return df.select(F.col("pair")[0].alias("family"), F.col("pair")[1].alias("text"))


def train(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> LicenseModel:
    """Fit on 80% of the labeled paragraphs and calibrate on the rest. Unlabeled paragraphs are ignored."""
    labeled = (
        examples.select("family", sanitize_text().alias("text"))
        .dropna()
        .withColumn("draw", F.xxhash64("text"))
    )
    sampled = labeled.orderBy("draw", "family").limit(max_examples)
    dataset = stage(
        sampled.select("family", "draw", _ngrams(_words(F.col("text"))).alias("ngrams"))
    )
    families = [
        UNKNOWN,
        *sorted(
            {row.family for row in dataset.select("family").distinct().collect()}
            - {UNKNOWN}
        ),
    ]
    if len(families) < 2:
        raise ValueError("Training needs examples of at least one licence family")
    dataset = dataset.withColumn(
        "label", F.array_position(F.lit(families), F.col("family")).cast("int") - 1
    )
    is_holdout = F.pmod("draw", F.lit(HOLDOUT_MODULUS)) == 0
    return _calibrate_model(
        _fit_model(dataset.where(~is_holdout), families), dataset.where(is_holdout)
    )


def find_notices(
    docs: DataFrame, model: LicenseModel, templates: dict[str, list[str]] = TEMPLATES
) -> DataFrame:
    """Return one row per paragraph whose most probable class is a license family rather than "unknown".

    The columns are ``doc_id``, ``paragraph`` (zero-based line number), ``text``, ``family``, ``probability``,
    ``template_match`` (score of the best-matching template) and ``confirmed`` (whether it meets the threshold).
    ``reserves_only`` flags notices that are confirmed only by "All rights reserved".

    A template match may span any number of line breaks, but must overlap the paragraph it confirms.
    A wrapped notice produces one row for each line classified as the family.
    """
    template_rows = _prepare_templates(docs.sparkSession, templates)
    template_array = _typed_literal(
        template_rows,
        "array<struct<family:string,reserves:boolean,pairs:array<string>>>",
    )
    lines = _find_candidate_lines(
        docs,
        model,
        reach=max([1, *[len(template["pairs"]) for template in template_rows]]),
    )
    boundaries = [
        (F.try_element_at("before", F.lit(-1)), F.get("words", 0)),
        (F.element_at("words", -1), F.get("after", 0)),
    ]
    lines = _with_non_inlined_column(
        lines,
        "crossing",
        F.array_compact(F.array(*[_bigram(*pair) for pair in boundaries])),
    )
    context_bigrams = _bigrams(F.concat("before", "words", "after"))

    def match_ratio(template: Column) -> Column:
        return F.size(F.array_intersect(template["pairs"], context_bigrams)) / F.size(
            F.array_distinct(template["pairs"])
        )

    # When a template match spans a line break, classify the line with the n-grams of the whole match.
    wrapped_templates = F.filter(
        template_array,
        lambda t: F.arrays_overlap(t["pairs"], "crossing")
        & (match_ratio(t) >= MIN_TEMPLATE_MATCH),
    )
    wrapped_bigrams = F.array_intersect(
        F.flatten(wrapped_templates["pairs"]), context_bigrams
    )
    line_ngrams = _ngrams(F.col("words"))
    wrapped_ngrams = F.flatten(
        F.transform(wrapped_bigrams, lambda bigram: _ngrams(F.split(bigram, " ")))
    )
    template_bigrams = sorted(
        {bigram for template in template_rows for bigram in template["pairs"]}
    )
    ngrams = F.when(
        F.exists("crossing", lambda bigram: bigram.isin(template_bigrams)),
        F.array_union(line_ngrams, wrapped_ngrams),
    ).otherwise(line_ngrams)
    scored = _with_non_inlined_column(
        _with_non_inlined_column(lines, "ngrams", ngrams),
        "logits",
        _logits(F.col("ngrams"), model),
    )
    predicted_label = F.array_position("logits", F.array_max("logits")).cast("int") - 1
    notices = scored.where(predicted_label > 0).withColumn(
        "family", F.lit(model.families)[predicted_label]
    )

    overlapping = F.filter(
        template_array,
        lambda t: (t["family"] == F.col("family"))
        & F.arrays_overlap(t["pairs"], "ngrams"),
    )
    has_terms = F.exists(
        overlapping,
        lambda template: ~template["reserves"]
        & (match_ratio(template) >= MIN_TEMPLATE_MATCH),
    )
    is_confirmed = F.col("template_match") >= MIN_TEMPLATE_MATCH
    return notices.withColumn(
        "template_match",
        F.coalesce(F.array_max(F.transform(overlapping, match_ratio)), F.lit(0)),
    ).select(
        "doc_id",
        "paragraph",
        "text",
        "family",
        F.exp(F.array_max("logits") - _log_sum_exp(F.col("logits"))).alias(
            "probability"
        ),
        "template_match",
        is_confirmed.alias("confirmed"),
        (is_confirmed & ~has_terms).alias("reserves_only"),
    )


def detect_licenses(
    docs: DataFrame, model: LicenseModel, templates: dict[str, list[str]] = TEMPLATES
) -> DataFrame:
    """Return the ``license`` (most probable confirmed family) and its ``probability`` for each ``doc_id``.

    The result also has the sorted confirmed ``families`` and the notice counts ``n_confirmed`` and ``n_unconfirmed``.
    Ties are broken by family name. With no confirmed notice, as for null or empty text, the license is "unknown"
    and the probability is null. Texts are never truncated. Rows with the same id, including null, are
    aggregated together. Extra columns are ignored, and empty input returns no rows.

    Many open licenses start with "All rights reserved", so it determines the license only if no other notice does.
    """
    is_confirmed = F.col("confirmed")
    notices = find_notices(docs, model, templates).unionByName(
        select_texts(docs).drop("text"), allowMissingColumns=True
    )
    best_notice = F.min(
        F.when(
            is_confirmed,
            F.struct("reserves_only", -F.col("probability"), "family", "probability"),
        )
    )
    return notices.groupBy("doc_id").agg(
        F.coalesce(best_notice["family"], F.lit(UNKNOWN)).alias("license"),
        best_notice["probability"].alias("probability"),
        F.sort_array(F.collect_set(F.when(is_confirmed, F.col("family")))).alias(
            "families"
        ),
        F.count_if(is_confirmed).alias("n_confirmed"),
        F.count_if(~is_confirmed).alias("n_unconfirmed"),
    )


def _prepare_templates(
    spark: SparkSession, templates: dict[str, list[str]]
) -> list[dict]:
    """Return each template's ``family``, bigrams (``pairs``) and rights-reserved flag (``reserves``)."""
    entries = [(family, text) for family, texts in templates.items() for text in texts]
    df = spark.range(1, numPartitions=1).select(
        F.explode(_typed_literal(entries, "array<array<string>>")).alias("entry")
    )
    family = F.col("entry")[0]
    text = F.col("entry")[1]
    columns = (
        family.alias("family"),
        text.isin(RIGHTS_RESERVED_NOTICES).alias("reserves"),
        _bigrams(_words(text)).alias("pairs"),
    )
    return [row.asDict() for row in df.select(*columns).collect() if row.pairs]


def _find_candidate_lines(
    docs: DataFrame, model: LicenseModel, reach: int
) -> DataFrame:
    """Return lines containing a model keyword, with their ``words`` and up to ``reach`` words ``before`` and ``after``."""
    keywords = sorted(
        {word for ngram in model.weights for word in ngram.split()} - set(STOP_WORDS)
    )

    def tokenize_line(text: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("paragraph"),
            text.alias("text"),
            _words(text).alias("words"),
        )

    def words_in_lines(first: Column, last: Column) -> Column:
        return F.flatten(
            F.array_compact(
                F.transform(
                    F.sequence(first, last), lambda i: F.get("lines", i)["words"]
                )
            )
        )

    def build_candidate(line: Column, index: Column) -> Column:
        before = F.reverse(
            F.slice(F.reverse(words_in_lines(index - reach, index - 1)), 1, reach)
        ).alias("before")
        after = F.slice(words_in_lines(index + 1, index + reach), 1, reach).alias(
            "after"
        )
        has_keyword = F.exists(line["words"], lambda word: word.isin(keywords))
        return F.when(has_keyword, F.struct(line.alias("line"), before, after))

    # Lines without words are dropped, so the nearest ``reach`` words are always within ``reach`` lines.
    lines = F.filter(
        F.transform(F.split("text", "\n"), tokenize_line),
        lambda line: F.size(line["words"]) > 0,
    )
    candidate_fields = F.inline(F.array_compact(F.transform("lines", build_candidate)))
    candidates = _with_non_inlined_column(select_texts(docs), "lines", lines).select(
        "doc_id", candidate_fields
    )
    return candidates.select("doc_id", "line.*", "before", "after")


def _fit_model(train_df: DataFrame, families: list[str]) -> LicenseModel:
    ngrams = train_df.select(F.explode("ngrams").alias("ngram"))
    informative_ngrams = ngrams.where(
        F.exists(F.split("ngram", " "), lambda word: ~word.isin(STOP_WORDS))
    )
    top_ngrams = (
        informative_ngrams.groupBy("ngram")
        .count()
        .orderBy(F.desc("count"), "ngram")
        .limit(MAX_FEATURES)
    )
    vocabulary = [row.ngram for row in top_ngrams.collect()]
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features"
    ).transform(train_df)
    lr_model = LogisticRegression(
        family="multinomial", regParam=3e-4, standardization=False, tol=1e-4
    ).fit(vectors)
    weights = dict(zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist()))
    return LicenseModel(families, lr_model.interceptVector.toArray().tolist(), weights)


def _calibrate_model(model: LicenseModel, holdout_df: DataFrame) -> LicenseModel:
    """Apply the temperature and "unknown" offset that minimize log loss on the holdout set."""
    grid = (
        holdout_df.select("label", _logits(F.col("ngrams"), model).alias("raw"))
        .withColumn("temperature", F.explode(F.lit(TEMPERATURES)))
        .withColumn("offset", F.explode(F.lit(UNKNOWN_OFFSETS)))
        .withColumn(
            "logits",
            F.expr(
                "transform(raw, (logit, i) -> logit / temperature + if(i = 0, offset, 0))"
            ),
        )
    )
    loss = F.round(
        F.avg(_log_sum_exp(F.col("logits")) - F.col("logits")[F.col("label")]), 9
    ).alias("loss")
    best = (
        grid.groupBy("temperature", "offset")
        .agg(loss)
        .orderBy("loss", "temperature", "offset")
        .first()
    )
    temperature, offset = (best.temperature, best.offset) if best else (1.0, 0.0)

    def apply_temperature(values: list[float]) -> list[float]:
        return [round(value / temperature, 4) for value in values]

    unknown_bias, *family_biases = apply_temperature(model.bias)
    return LicenseModel(
        model.families,
        [unknown_bias + offset, *family_biases],
        {n: apply_temperature(w) for n, w in model.weights.items()},
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(F.lower(text), F.lit("licence"), F.lit("license")),
        F.lit(_WORD_PATTERN),
        0,
    )


def _bigram(first: Column, second: Column) -> Column:
    return F.concat(first, F.lit(" "), second)


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.array_compact(F.zip_with(words, next_words, _bigram))


def _ngrams(words: Column) -> Column:
    return F.array_union(words, _bigrams(words))


def _logits(ngrams: Column, model: LicenseModel) -> Column:
    weights = _typed_literal(model.weights, "map<string,array<double>>")
    return F.aggregate(
        F.filter(ngrams, lambda ngram: ngram.isin(*model.weights)),
        _typed_literal(model.bias, "array<double>"),
        lambda logits, ngram: F.zip_with(
            logits, weights[ngram], lambda logit, weight: logit + weight
        ),
    )


def _log_sum_exp(logits: Column) -> Column:
    max_logit = F.array_max(logits)
    return max_logit + F.log(
        F.aggregate(
            logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
        )
    )


def _typed_literal(value: list | dict, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so the optimizer can't inline it into downstream filters."""
    return df.withColumn(name, F.explode(F.array(value)))
