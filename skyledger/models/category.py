"""Classify airliners, jets, turboprops, piston aircraft and helicopters from flight features."""

import logging

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit, percentile_approx, when

from skyledger.functions import fields
from skyledger.models import training
from skyledger.operators.enrichment import with_tail_number
from skyledger.operators.sessions import filter_identified_messages
from skyledger.scratch import cached, materialize

log = logging.getLogger(__name__)

# Use quantiles rather than min/max, because speed and altitude reports contain outliers.
QUANTILES = (0.25, 0.5, 0.75, 0.95)


def build_flight_features(messages: DataFrame) -> DataFrame:
    """Build motion-only `features` for each aircraft that reported an altitude and a speed."""
    is_airborne = ~fields.flag_is_on("is_on_ground")
    metrics = (
        training.finite_or_null("ground_speed"),
        col("altitude"),
        col("vertical_rate"),
    )
    metric_quantiles = [
        percentile_approx(
            when(is_airborne, F.abs(metric.cast("double"))), list(QUANTILES), 1000
        )
        for metric in metrics
    ]
    feature_cols = [
        quantiles[i] for quantiles in metric_quantiles for i in range(len(QUANTILES))
    ]
    return (
        filter_identified_messages(messages)
        .groupBy("aircraft")
        .agg(
            training.feature_vector(feature_cols).alias("features"),
            least(count("altitude"), count("ground_speed")).alias("reports"),
        )
        .filter(col("reports") > 0)
        .drop("reports")
    )


def classify_aircraft(
    messages: DataFrame, fleet: DataFrame
) -> training.EvaluationResult:
    """Train a random forest on the fleet list's categories and classify every aircraft.

    An aircraft is labelled only if its fleet entries agree on the category. Reports `accuracy` on
    the held-out set.
    """
    consensus_category = when(F.min("category") == F.max("category"), F.min("category"))
    labels = fleet.groupBy("tail_number").agg(consensus_category.alias("label"))
    aircraft = materialize(
        with_tail_number(
            build_flight_features(messages), "aircraft", strict=True, name="tail_number"
        )
        .join(labels, "tail_number", "left")
        .withColumn("held_out", training.is_held_out())
    )
    train_df = aircraft.filter(col("label").isNotNull() & ~col("held_out"))
    predictions = _fit_and_predict(aircraft, train_df).select(
        "aircraft", "label", "held_out", "predicted"
    )

    accuracy = avg((col("predicted") == col("label")).cast("double")).alias("accuracy")
    scores = predictions.filter("held_out").agg(accuracy).first().asDict()
    log.info("Aircraft categories, held out: %s", scores)
    return training.EvaluationResult(predictions, scores)


def _fit_and_predict(aircraft: DataFrame, train_df: DataFrame) -> DataFrame:
    row_count = train_df.count()
    if not row_count:
        return aircraft.withColumn("predicted", lit(None).cast("string"))
    with cached(
        training.repartition_deterministically(train_df, row_count, ["aircraft"])
    ) as partitioned_df:
        indexer = StringIndexer(inputCol="label", outputCol="target").fit(
            partitioned_df
        )
        # With exactly two classes the model references the session and cannot be serialized to tasks.
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(3, len(indexer.labels))}
        }
        classifier = RandomForestClassifier(
            labelCol="target", numTrees=40, maxDepth=6, seed=training.SEED
        )
        model = classifier.fit(
            indexer.transform(partitioned_df).withMetadata("target", label_metadata)
        )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(aircraft))
