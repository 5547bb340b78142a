"""Impute missing categories and salaries with models trained on the sources that provide them.

The train/test split is based on the content hash, so it is deterministic across runs and duplicate
records always fall in the same split.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.execution import checkpoint, with_known_size
from feedloom.functions.json_values import (
    as_list,
    as_number,
    as_string,
    as_strings,
    field,
)
from feedloom.functions.records import get_field_by_kind
from feedloom.functions.text import cleaned, match_form
from feedloom.model import POSTING_KEY
from feedloom.operators.postings import LOCATION_FIELDS, names
from feedloom.operators.skew import join_lookup

CATEGORY_FIELDS = {
    "cursor": "parentCategories",
    "array": "category",
    "counted": "category",
    "rss": "category",
}
# Leading hex digits of the hashes assigned to the test set (3/16 of labelled postings).
TEST_SPLIT_DIGITS = ("0", "1", "2")

# Additive smoothing for per-category word counts. Most counts are 0, so a larger value would penalize rare categories.
WORD_SMOOTHING = 0.05
SALARY_NUM_FEATURES = 2**16
SALARY_REG_PARAM = 0.02


def _prefixed_terms(prefix: str, terms: Column) -> Column:
    """Return the distinct non-null terms prefixed with `prefix`, or an empty array for null input."""
    prefixed = F.transform(
        F.array_distinct(F.array_compact(terms)),
        lambda term: F.concat(F.lit(f"{prefix}:"), term),
    )
    return F.coalesce(prefixed, F.array().cast("array<string>"))


def _tokenize(text: Column) -> Column:
    return F.split(match_form(text), " ")


def _category() -> Column:
    value = get_field_by_kind(F.col("fields"), F.col("kind"), **CATEGORY_FIELDS)
    return cleaned(as_string(F.coalesce(F.get(as_list(value), 0), value)))


def _build_examples(postings: DataFrame, target: Column, terms: Column) -> DataFrame:
    split = (
        F.when(F.isnull("target"), "unlabelled")
        .when(F.substring("record_sha256", 1, 1).isin(*TEST_SPLIT_DIGITS), "test")
        .otherwise("train")
    )
    examples = postings.withColumns({"target": target, "terms": terms})
    return examples.select(*POSTING_KEY, "target", split.alias("data_split"), "terms")


def predict_categories(postings: DataFrame) -> DataFrame:
    """Predict a category for each row of `postings.current` using naive Bayes on its title and description.

    The model is a table of category weights per term, so it scales to any number of terms and categories. Only
    categories seen with a posting's terms are scored; postings with no known terms fall back to the majority class.
    """
    description = F.regexp_replace(
        as_string(field(F.col("fields"), "description")), r"<[^<>]*>", " "
    )
    tokens = F.concat(
        _prefixed_terms("title", _tokenize(names()[0])),
        _prefixed_terms("text", _tokenize(description)),
    )
    examples = _build_examples(
        postings, _category(), F.transform(tokens, lambda token: F.xxhash64(token))
    )
    examples = checkpoint(
        examples.withColumns(
            {"row": F.monotonically_increasing_id(), "label": F.xxhash64("target")}
        )
    )
    train = examples.filter(F.col("data_split") == "train")

    term_counts = (
        train.select("label", F.explode("terms").alias("term"))
        .groupBy("term", "label")
        .count()
    )
    label_weight = F.struct(
        "label", F.log1p(F.col("count") / WORD_SMOOTHING).alias("weight")
    )
    model = with_known_size(
        term_counts.groupBy("term").agg(F.collect_list(label_weight).alias("evidence"))
    )
    label_aggs = F.count("*").alias("postings"), F.sum(F.size("terms")).alias("words")
    label_stats = with_known_size(
        train.groupBy("label", F.col("target").alias("predicted")).agg(*label_aggs)
    )

    terms = examples.select("row", F.size("terms").alias("length"), "terms").withColumn(
        "term", F.explode("terms")
    )
    smoothed_total = F.col("words") + WORD_SMOOTHING * model.agg(F.count("*")).scalar()
    score = (
        F.log("postings") + F.col("weight") - F.col("length") * F.log(smoothed_total)
    )
    predictions = (
        join_lookup(terms.drop("terms"), model, ["term"], ["row"])
        .select("row", "length", F.inline("evidence"))
        .groupBy("row", "length", "label")
        .agg(F.sum("weight").alias("weight"))
        .transform(join_lookup, label_stats, ["label"], ["row"])
        .withColumn("score", F.round(score, 6))
        .groupBy("row")
        .agg(F.max(F.struct("score", "predicted"))["predicted"].alias("predicted"))
    )
    majority_class = label_stats.agg(
        F.max(F.struct("postings", "predicted"))["predicted"]
    ).scalar()
    return examples.join(predictions, "row", "left").select(
        *POSTING_KEY,
        F.col("target").alias("label"),
        "data_split",
        F.coalesce("predicted", majority_class).alias("predicted"),
    )


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute test set accuracy for the model and for a baseline that predicts the majority training class."""
    label_counts = (
        predictions.filter(F.col("data_split") == "train").groupBy("label").count()
    )
    majority_class = label_counts.agg(
        F.max(F.struct("count", "label"))["label"]
    ).scalar()
    test = predictions.filter(F.col("data_split") == "test").withColumn(
        "guess", majority_class
    )
    return test.agg(
        F.count("*").alias("test_rows"),
        F.avg((F.col("predicted") == F.col("label")).cast("int")).alias("accuracy"),
        F.avg((F.col("guess") == F.col("label")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def _stated_salary() -> Column:
    fields, kind = F.col("fields"), F.col("kind")
    period = as_string(field(fields, "salaryPeriod"))
    currency = as_string(field(fields, "currency"))
    is_annual_usd = (period == "annual") & (currency == "USD")
    amount = as_number(
        get_field_by_kind(fields, kind, cursor="minSalary", array="salary_min")
    )
    return F.when(
        (amount > 0) & (amount < float("inf")) & ((kind == "array") | is_annual_usd),
        amount,
    )


def estimate_salaries(postings: DataFrame) -> DataFrame:
    """Estimate the minimum annual salary for each row of `postings.current` using ridge regression on log salary.

    Role, seniority and location have multiplicative effects on salary. Estimates are clipped to the range of
    the training salaries. Terms are hashed into a fixed number of features to bound the model size.
    """

    def normalize_values(value: Column) -> Column:
        return F.transform(
            F.coalesce(as_strings(value), F.array(as_string(value))), match_form
        )

    fields = F.col("fields")
    title, company = names()
    terms = F.concat(
        _prefixed_terms("title", _tokenize(title)),
        _prefixed_terms("company", F.array(match_form(company))),
        _prefixed_terms("category", F.array(match_form(_category()))),
        _prefixed_terms("level", normalize_values(field(fields, "seniority"))),
        _prefixed_terms(
            "place",
            normalize_values(
                get_field_by_kind(fields, F.col("kind"), **LOCATION_FIELDS)
            ),
        ),
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=SALARY_NUM_FEATURES
    )
    examples = checkpoint(
        hashing_tf.transform(_build_examples(postings, _stated_salary(), terms)).drop(
            "terms"
        )
    )
    train = examples.filter(F.col("data_split") == "train").withColumn(
        "label", F.log("target")
    )
    min_salary, max_salary = train.agg(F.min("target"), F.max("target")).first()

    scored = examples
    estimate = F.lit(min_salary).cast("double")
    if min_salary != max_salary:
        model = LinearRegression(regParam=SALARY_REG_PARAM, maxIter=30, tol=1e-4).fit(
            train
        )
        scored = model.transform(examples)
        estimate = F.least(
            F.greatest(F.exp("prediction"), F.lit(min_salary)), F.lit(max_salary)
        )
    stated_salary = F.col("target").alias("stated_salary")
    return scored.select(
        *POSTING_KEY, stated_salary, "data_split", estimate.alias("estimated_salary")
    )


def salary_error(estimates: DataFrame) -> DataFrame:
    """Compute test set mean absolute error for the model and for a baseline that predicts the training median."""
    stated_salary = F.col("stated_salary")
    median = (
        estimates.filter(F.col("data_split") == "train")
        .agg(F.percentile_approx(stated_salary, 0.5))
        .scalar()
    )
    test = estimates.filter(F.col("data_split") == "test").withColumn("median", median)
    return test.agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(F.col("estimated_salary") - stated_salary)).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col("median") - stated_salary)).alias("baseline_error"),
    )
