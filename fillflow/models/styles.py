"""Trading styles: accounts clustered by trading frequency, holding time and night activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lit,
    log,
    log1p,
)

from fillflow.functions.money import safe_divide
from fillflow.models.convergence import require_convergence
from fillflow.operators.trips import build_closed_trips
from fillflow.sources.scratch import materialize

STYLE_FEATURES = ("log_pace", "log_hold", "night_share")
MOST_STEPS = 300

_DAY_HOURS = (6, 17)


def build_trading_profiles(fills: DataFrame, min_trips: int = 5) -> DataFrame:
    """Compute style features for each account with at least ``min_trips`` closed round trips."""
    trip_count = count("*")
    is_night = ~hour("entered_at").between(*_DAY_HOURS)
    return (
        build_closed_trips(fills)
        .groupBy("account_id")
        .agg(
            trip_count.alias("trip_count"),
            log(trip_count / count_distinct("trade_date")).alias("log_pace"),
            log1p(safe_divide(F.sum("seconds"), trip_count)).alias("log_hold"),
            safe_divide(count_if(is_night), trip_count).alias("night_share"),
        )
        .filter(col("trip_count") >= min_trips)
        .drop("trip_count")
    )


def cluster_styles(
    fills: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each profile a ``style_no`` by k-means on unit-variance features.

    Style 0 has the lowest trading frequency. K-means can converge to a poor local optimum, so the
    lowest-cost model from ``num_runs`` initializations is used.
    """
    profiles = materialize(build_trading_profiles(fills))
    if len(profiles.select(*STYLE_FEATURES).distinct().head(2)) < 2:
        return profiles.withColumn("style_no", lit(0))
    features = VectorAssembler(inputCols=STYLE_FEATURES, outputCol="raw").transform(
        profiles
    )
    features = (
        StandardScaler(inputCol="raw", outputCol="features")
        .fit(features)
        .transform(features)
    )
    kmeans = KMeans(k=num_clusters, maxIter=MOST_STEPS, tol=1e-3)
    models = (kmeans.setSeed(seed).fit(features) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    require_convergence("clustering", best_model.summary.numIter, MOST_STEPS)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    style_numbers = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features).select(
        *profiles.columns, style_numbers[col("prediction")].alias("style_no")
    )
