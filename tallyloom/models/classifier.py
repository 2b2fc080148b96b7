"""A naive Bayes classifier over token sets. It trains in one pass, and model size does not grow with the data."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 2**13
SMOOTHING = 0.05

# Tokens are hashed into this many buckets before they are collected, which bounds the size of each set.
_TOKEN_VALUES = 2**17


def assign_split(label_col: str, id_col: str) -> Column:
    """Build the `split` column: 'suggest' if unlabelled, else 'test' if the ID is divisible by five, else 'train'."""
    return F.expr(
        f"CASE WHEN {label_col} IS NULL THEN 'suggest' WHEN {id_col} % 5 = 0 THEN 'test' ELSE 'train' END split"
    )


def collect_token_sets(tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `token` rows into one row per key with its set of hashed `tokens`."""
    hashed = F.pmod(F.hash("token"), _TOKEN_VALUES)
    return (
        tokens.filter("token != ''")
        .groupBy(*keys)
        .agg(F.collect_set(hashed).alias("tokens"))
    )


def train(examples: DataFrame, path: str) -> bool:
    """Fit a model on `tokens` and `label` and save it to a new path. Return False if there are no examples."""
    if examples.isEmpty():
        return False
    stages = [
        StringIndexer(inputCol="label", outputCol="label_no", handleInvalid="keep"),
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="label_no", smoothing=SMOOTHING),
    ]
    Pipeline(stages=stages).fit(examples.select("tokens", "label")).save(path)
    return True


def classify(df: DataFrame, path: str | None) -> DataFrame:
    """Add `chances`, a map of label to probability, using the saved model. The map is empty if `path` is None."""
    if path is None:
        return df.withColumn("chances", F.create_map().cast("map<string,double>"))
    indexer, hashing_tf, model = PipelineModel.load(path).stages
    probabilities = F.map_from_arrays(
        F.lit(list(indexer.labelsArray[0])), vector_to_array("probability")
    )
    return model.transform(hashing_tf.transform(df)).select(
        *df.columns, probabilities.alias("chances")
    )
