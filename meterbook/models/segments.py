"""Cluster accounts by their share of spend in each category."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, expr, lit

from meterbook.session import run_concurrently
from meterbook.storage.scratch import materialize

SPEND_CATEGORIES = ("gpu", "storage", "other")
SHARE_COLUMNS = tuple(f"{category}_share" for category in SPEND_CATEGORIES)
SEEDS = (1, 2)


def spending_shares(usage: DataFrame) -> DataFrame:
    """Return the GPU, storage and other shares of each account's positive cost."""
    category_expr = """CASE
        WHEN contains(su_type, 'GPU') THEN 'gpu'
        WHEN contains(su_type, 'Storage') THEN 'storage'
        ELSE 'other' END AS kind"""
    shares = [
        expr(
            f"double(sum(IF(kind = '{category}', cents, 0))) / double(sum(cents)) AS {category}_share"
        )
        for category in SPEND_CATEGORIES
    ]
    charges = usage.where("account IS NOT NULL AND cost > 0")
    # Whole cents convert to double exactly, so equal fractions produce equal doubles.
    charges = charges.selectExpr("account", category_expr, "cost * 100 AS cents")
    return charges.groupBy("account").agg(*shares)


def segment_accounts(usage: DataFrame, num_segments: int) -> DataFrame:
    """Return each account's shares and ``segment``, using the best of several k-means runs.

    Segments are numbered by ascending GPU share to keep the labels stable across runs.
    """
    shares = materialize(spending_shares(usage))
    share_array = array(*SHARE_COLUMNS)
    distinct_shares = sorted(
        shares.select(*SHARE_COLUMNS).distinct().take(num_segments + 1)
    )
    if len(distinct_shares) <= num_segments:
        segment_shares = array(*(lit(list(row)) for row in distinct_shares)).cast(
            "array<array<double>>"
        )
        return shares.withColumn(
            "segment", array_position(segment_shares, share_array).cast("int") - 1
        )
    features = shares.withColumn("features", array_to_vector(share_array))
    fit_jobs = [
        partial(KMeans(k=num_segments, seed=seed, tol=1e-2).fit, features)
        for seed in SEEDS
    ]
    models = run_concurrently(usage.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return best_model.transform(features).select(*shares.columns, segment)


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's number of ``accounts`` and their mean shares."""
    means = [avg(share).alias(share) for share in SHARE_COLUMNS]
    return segmented.groupBy("segment").agg(expr("count(*) AS accounts"), *means)
