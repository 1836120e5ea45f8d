"""Models that predict post engagement."""

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    exp,
    expm1,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log1p,
    min_by,
    struct,
    transform,
    when,
    xxhash64,
)

from crowdlens.functions.arrays import distinct_elements
from crowdlens.functions.columns import ColumnOrName, or_blank, null_to_zero
from crowdlens.functions.scores import clamp_unit, engagement
from crowdlens.functions.times import HOUR, elapsed, micros_between
from crowdlens.operators.skew import join_lookup
from crowdlens.session import materialize

# Target encoding smoothing per categorical feature, as a pseudo-count of posts at the global mean.
_PRIOR_POSTS = {"author": 3, "community": 10, "tag": 30}
# Knots of the piecewise linear growth curve, as post ages in hours.
_AGE_KNOTS = (0, 0.25, 0.5, 1, 2, 4, 8, 16, 48)
_L2_REG_PARAM = 1e-3
_MAX_LOG_ENGAGEMENT = math.log(2**63)


def _log_scale(count: ColumnOrName) -> Column:
    return log1p(greatest(count, lit(0)))


def _to_training_examples(df: DataFrame, label: Column) -> DataFrame:
    return df.select(
        array_to_vector(col("features")).alias("features"), label.alias("label")
    )


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Express a fitted model as a column over `features`, to avoid serializing it to executors."""
    weights = enumerate(model.coefficients.toArray().tolist())
    return (
        sum(col("features")[index] * weight for index, weight in weights)
        + model.intercept
    )


def _target_encode(posts: DataFrame, global_mean: float) -> DataFrame:
    """Target-encode each post's author, community and tags as smoothed deviations from the mean.

    Training posts use leave-one-out encoding, so that their features look like a new post's.
    """

    def hash_category(kind: str, *cols: ColumnOrName) -> Column:
        return struct(
            lit(kind).alias("kind"), xxhash64(lit(kind), *cols).alias("trait")
        )

    categories = concat(
        array(
            hash_category("author", "source", or_blank("author")),
            hash_category("community", "source", or_blank("subreddit")),
        ),
        transform(distinct_elements("tags"), lambda tag: hash_category("tag", tag)),
    )
    group_cols = ["id", "training", "is_breakout"]
    residual = when(col("training"), col("outcome") - global_mean)
    exploded = posts.select(*group_cols, residual.alias("own"), inline(categories))
    category_stats = (
        exploded.filter("training")
        .groupBy("trait")
        .agg(F.sum("own").alias("surplus"), F.count("*").alias("posts"))
    )
    loo_count = col("posts") - col("training").cast("int")
    loo_residual_sum = col("surplus") - null_to_zero("own")
    features = (
        null_to_zero(
            F.sum(when(col("kind") == kind, loo_residual_sum / (loo_count + prior)))
        )
        for kind, prior in _PRIOR_POSTS.items()
    )
    return (
        join_lookup(exploded, category_stats, ["trait"])
        .groupBy(*group_cols)
        .agg(array(*features).alias("features"))
    )


def predict_breakouts(
    posts: DataFrame, cutoff: datetime, threshold: int = 500
) -> DataFrame:
    """Predict the probability that posts created at or after `cutoff` reach `threshold` engagement.

    Target encodings are kept in a table and joined in, so they scale to any number of authors and
    tags. A logistic regression trained on the earlier posts only has to weight three features.
    """
    labelled = posts.withColumns(
        {
            "training": col("created_at") < cutoff,
            "is_breakout": engagement() >= threshold,
            "outcome": _log_scale(engagement()),
        }
    )
    label = col("is_breakout").cast("double")
    global_mean, base_rate = (
        labelled.filter("training").agg(avg("outcome"), avg(label)).first()
    )
    if base_rate in (None, 0, 1):
        scored = labelled.withColumn("probability", lit(base_rate or 0.0))
    else:
        examples = materialize(_target_encode(labelled, global_mean))
        training = _to_training_examples(examples.filter("training"), label)
        model = LogisticRegression(regParam=_L2_REG_PARAM, tol=1e-4).fit(training)
        scored = examples.withColumn(
            "probability", 1 / (1 + exp(-_linear_score(model)))
        )
    return scored.filter(~col("training")).select("id", "is_breakout", "probability")


def _pair_fetches_at_horizon(
    fetched_posts: DataFrame, horizon_micros: int
) -> DataFrame:
    """Pair each post's first fetch with its earliest engagement at least `horizon_micros` later."""
    order_cols = ["fetched_at", "cycle_id", "seq"]
    fetch = struct(*order_cols, "created_at", "score", "num_comments")
    first_fetches = (
        fetched_posts.groupBy("id")
        .agg(F.min(fetch).alias("first"))
        .select("id", "first.*")
    )
    first_fetch_times = fetched_posts.groupBy("id").agg(
        F.min("fetched_at").alias("start")
    )
    later_fetches = (
        join_lookup(fetched_posts, first_fetch_times, ["id"])
        .filter(micros_between("start", "fetched_at") >= horizon_micros)
        .groupBy("id")
        .agg(min_by(engagement(), struct(*order_cols)).alias("later_engagement"))
    )
    return first_fetches.withColumn("first_engagement", engagement()).join(
        later_fetches, "id", "left"
    )


def _growth_features() -> Column:
    age = elapsed("created_at", "fetched_at", HOUR)
    first_engagement = col("first_engagement")
    # Posts with negative engagement do not follow the usual growth curve, so their age is ignored.
    age_features = (
        when(first_engagement >= 0, clamp_unit((end - age) / (end - start))).otherwise(
            0.0
        )
        for start, end in zip(_AGE_KNOTS, _AGE_KNOTS[1:])
    )
    edge_cases = (
        age < 0,
        first_engagement < 0,
        first_engagement == 0,
        isnull("score"),
        isnull("num_comments"),
    )
    flags = (condition.cast("double") for condition in edge_cases)
    return array(_log_scale(first_engagement), *age_features, *flags)


def forecast_engagement(
    fetched_posts: DataFrame, cutoff: datetime, hours: int = 10
) -> DataFrame:
    """Forecast engagement `hours` after the first fetch, for posts first fetched from `cutoff` on.

    Posts follow similar growth curves, so the model regresses the log growth factor on the post's
    age at its first fetch. Fitting takes one pass over the earlier posts.
    """
    posts = materialize(
        _pair_fetches_at_horizon(fetched_posts, hours * HOUR).select(
            "id",
            "first_engagement",
            "later_engagement",
            (col("fetched_at") < cutoff).alias("training"),
            _growth_features().alias("features"),
        )
    )
    log_initial = _log_scale("first_engagement")
    training = posts.filter(col("training") & col("later_engagement").isNotNull())
    log_growth = lit(0.0)
    if not training.isEmpty():
        examples = _to_training_examples(
            training, _log_scale("later_engagement") - log_initial
        )
        log_growth = _linear_score(
            LinearRegression(solver="normal", regParam=_L2_REG_PARAM).fit(examples)
        )
    log_forecast = least(
        greatest(log_initial + log_growth, lit(0.0)), lit(_MAX_LOG_ENGAGEMENT)
    )
    return posts.filter(~col("training")).select(
        "id",
        "first_engagement",
        "later_engagement",
        expm1(log_forecast).alias("forecast"),
    )
