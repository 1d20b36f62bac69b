"""Checking detectors against hand labels, and learning a column classifier from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .profile import COLUMN_KEY


def hand_labelled(labels: DataFrame, columns: DataFrame) -> DataFrame:
    """Hand labels of columns that exist in the lake, keyed like the detectors."""
    return (labels.select("file_name", "column_name", "semantic_type").distinct()
            .join(columns.select("dataset", "file_name", "column_name"), ["file_name", "column_name"])
            .select(*COLUMN_KEY, "file_name", "semantic_type"))


def detector_accuracy(pattern_shares: DataFrame, labelled: DataFrame) -> DataFrame:
    """Precision and recall of each pattern detector over hand-labelled columns."""
    j = labelled.join(pattern_shares.select(*COLUMN_KEY, "label", "labelled"), COLUMN_KEY)
    is_label = F.col("semantic_type") == F.col("label")
    agg = j.groupBy("label").agg(
        F.count_if(is_label).alias("n_labelled"), F.count_if(F.col("labelled")).alias("n_detected"),
        F.count_if(is_label & F.col("labelled")).alias("n_both"))
    return agg.select("label", *[F.col(c).cast("bigint") for c in ("n_labelled", "n_detected", "n_both")],
                      F.try_divide(F.col("n_both").cast("double"), F.col("n_detected")).alias("precision"),
                      F.try_divide(F.col("n_both").cast("double"), F.col("n_labelled")).alias("recall"))


def threshold_tuning(pattern_shares: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per detector, the share threshold in 0.50, 0.55, ..., 1.00 with the best F1 (ties: highest)."""
    j = labelled.join(pattern_shares.select(*COLUMN_KEY, "label", "matched", "distinct", "share"), COLUMN_KEY)
    grid = j.withColumn("k", F.explode(F.sequence(F.lit(10), F.lit(20))))
    detected = F.col("share").isNotNull() & (F.col("matched") * 20 >= F.col("k") * F.col("distinct"))
    is_label = F.col("semantic_type") == F.col("label")
    per_t = grid.groupBy("label", "k").agg(
        F.count_if(is_label).alias("n_labelled"), F.count_if(detected).alias("n_detected"),
        F.count_if(is_label & detected).alias("n_both"))
    f1 = F.coalesce(F.try_divide(2.0 * F.col("n_both"), F.col("n_labelled") + F.col("n_detected")), F.lit(0.0))
    best = per_t.withColumn("f1", f1).groupBy("label").agg(
        F.max(F.struct("f1", "k", "n_labelled")).alias("b"))
    return best.select("label", (F.col("b.k") / 20.0).alias("threshold"), F.col("b.f1").alias("f1"),
                       F.col("b.n_labelled").cast("bigint").alias("n_labelled"))


def label_confusion(votes: DataFrame, labelled: DataFrame) -> DataFrame:
    """How many columns of each hand label got each voted label, and which part of them that is."""
    totals = labelled.groupBy(F.col("semantic_type").alias("hand_label")).agg(F.count("*").alias("hand_columns"))
    pairs = (labelled.select(*COLUMN_KEY, F.col("semantic_type").alias("hand_label")).join(votes, COLUMN_KEY)
             .groupBy("hand_label", F.col("semantic_type").alias("voted_label")).agg(F.count("*").alias("n_columns")))
    return pairs.join(totals, "hand_label").select(
        "hand_label", "voted_label", "n_columns", "hand_columns", (F.col("n_columns") / F.col("hand_columns")).alias("share"))


def column_features(shares: DataFrame, counts: DataFrame, mix: DataFrame, labels: list[str]) -> DataFrame:
    """One numeric feature row per column: every detector share plus the type mix."""
    wide = shares.groupBy(*COLUMN_KEY).agg(*[
        F.max(F.when(F.col("label") == label, F.coalesce("share", F.lit(0.0)))).alias(f"share_{i}")
        for i, label in enumerate(labels)])
    zero = F.lit(0.0)
    base = counts.select(*COLUMN_KEY, "file_name", "distinct", "non_empty", "empty").join(mix, COLUMN_KEY, "left")
    total = F.greatest(F.col("n_numeric") + F.col("n_date") + F.col("n_text"), F.lit(1))
    feats = base.select(
        *COLUMN_KEY, "file_name",
        F.coalesce(F.col("n_numeric") / total, zero).alias("f_numeric"),
        F.coalesce(F.col("n_date") / total, zero).alias("f_date"),
        F.coalesce(F.col("n_text") / total, zero).alias("f_text"),
        F.coalesce(F.col("distinct") / F.greatest(F.col("non_empty") + F.col("empty"), F.lit(1)), zero)
        .alias("f_distinct_ratio"),
        F.coalesce(F.col("empty") / F.greatest(F.col("non_empty") + F.col("empty"), F.lit(1)), zero)
        .alias("f_empty_ratio"))
    out = feats.join(wide, COLUMN_KEY, "left")
    return out.na.fill(0.0, subset=[c for c in out.columns if c not in COLUMN_KEY + ["file_name"]])


def train_classifier(features: DataFrame, labelled: DataFrame, seed: int = 7):
    """Fit a random forest from hand-labelled columns; returns the fitted pipeline and feature names."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    names = [c for c in features.columns if c not in COLUMN_KEY + ["file_name"]]
    train = features.join(labelled.select(*COLUMN_KEY, "semantic_type"), COLUMN_KEY)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="semantic_type", outputCol="y", handleInvalid="keep"),
        VectorAssembler(inputCols=names, outputCol="x"),
        RandomForestClassifier(featuresCol="x", labelCol="y", numTrees=60, maxDepth=8, seed=seed),
    ])
    return pipeline.fit(train), names


def predict_types(model, features: DataFrame) -> DataFrame:
    """Predicted semantic type and its probability for each feature row."""
    from pyspark.ml.functions import vector_to_array

    labels = model.stages[0].labels
    scored = model.transform(features.withColumn("semantic_type", F.lit(None).cast("string")))
    probs = vector_to_array(F.col("probability"))
    lookup = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        *COLUMN_KEY, "file_name",
        F.get(lookup, F.col("prediction").cast("int")).alias("predicted_type"),
        F.array_max(probs).alias("probability"))
