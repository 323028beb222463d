"""Predict categories from product names, for products whose URL has no category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import normalize_category
from pricelens.models import words
from pricelens.models.naive_bayes import NaiveBayes


def predict_category(products: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Return each product's ``label``, dataset split (``role``) and naive Bayes prediction.

    Out-of-vocabulary words are ignored. Ties are broken alphabetically by label.
    """
    label = F.nullif(normalize_category(), F.lit(""))
    split = F.when(label.isNull(), "unlabelled").otherwise(words.holdout_role())
    features_df = products.select(
        "product_id",
        label.alias("label"),
        split.alias("role"),
        words.name_words().alias("words"),
    )
    model = NaiveBayes.fit(features_df.filter(F.col("role") == words.TRAIN), smoothing)
    return model.predict(features_df, "product_id").select(
        "product_id", "label", "role", "predicted"
    )


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the row count and classification accuracy of the held-out test set."""
    is_correct = F.col("predicted") == F.col("label")
    return predictions.filter(F.col("role") == words.TEST).agg(
        F.count("*").alias("test_rows"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
