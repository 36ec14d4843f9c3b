"""Product category prediction from name and price."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import first_matching_label
from ordermill.operators.frames import repartition_if_small

_NUM_HASHED_FEATURES = 2**14
_PRICE_BUCKETS_PER_DOUBLING = 2


def impute_categories(inventory: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Predict each product's category with naive Bayes, which is robust to label noise.

    ``role`` is ``missing`` for unlabelled products, ``test`` for the holdout set and ``train`` for the training set.
    """
    role = first_matching_label(
        {
            "missing": F.isnull("category"),
            "test": F.col("product_id") % hold_out_every == 0,
        },
        "train",
    )
    products = _with_features(repartition_if_small(inventory).withColumn("role", role))
    train_df = products.filter(F.col("role") == "train").select(
        "features", F.col("category").alias("known")
    )
    if train_df.isEmpty():
        predictions = products.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    else:
        stages = [
            StringIndexer(inputCol="known", outputCol="label"),
            NaiveBayes(smoothing=0.01),
        ]
        indexer, classifier = Pipeline(stages=stages).fit(train_df).stages
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=indexer.labelsArray[0],
        )
        predictions = label_decoder.transform(classifier.transform(products))
    return predictions.select("product_id", "category", "role", "predicted_category")


def _with_features(products: DataFrame) -> DataFrame:
    """Add hashed ``features`` from all product name tokens, plus one token for the log-scale price bucket."""
    price_bucket = F.floor(
        F.log2(F.greatest(F.col("unit_price"), F.lit(0)) + 1)
        * _PRICE_BUCKETS_PER_DOUBLING
    )
    text_df = products.withColumn(
        "text", F.concat("product_name", F.lit(" price_"), price_bucket)
    )
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=r"(?U)\w+", gaps=False
    )
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(tokenizer.transform(text_df))
