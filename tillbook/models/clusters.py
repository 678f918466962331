"""K-means customer segmentation on recency, frequency and monetary value (RFM).

Each feature is clipped at 0, transformed with ln(1 + x) and standardised, so that outliers don't get their own
clusters. The model is stored as two small tables, `scaling` and `centres`, which are all that scoring requires.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook.distributed.frames import create_small_df
from tillbook.functions import array_of
from tillbook.models.convergence import report_fit
from tillbook.sources.releases import Release

MEASURES = {
    name: f"ln(1 + greatest(double({name}), 0))"
    for name in ("recency_days", "frequency", "monetary")
}
MAX_ITERATIONS = 50

# The fit has converged once no centre moves by more than this many standard deviations.
TOLERANCE = 0.01


def train(customers: DataFrame, release: Release, n_clusters: int, seed: int) -> None:
    """Fit on `rfm.with_recency` rows and save the scaling and centres in `release`. Cluster 1 has the highest spend."""
    moments = ", ".join(
        f"'{name}', avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), 0)"
        for name, expr in MEASURES.items()
    )
    release.write(
        "scaling",
        customers.selectExpr(
            f"stack({len(MEASURES)}, {moments}) AS (measure, mean, spread)"
        ),
    )

    centres, iterations = [], 0
    if not customers.isEmpty():
        feature_array = F.expr(array_of(_scaled_feature_exprs(release).values()))
        features = customers.select(array_to_vector(feature_array).alias("features"))
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        ).fit(features)
        centres = sorted(
            (centre.tolist() for centre in model.clusterCenters()),
            key=lambda centre: -centre[-1],
        )
        iterations = model.summary.numIter
    report_fit(release, iterations, MAX_ITERATIONS)
    schema = ", ".join(["cluster_id INT", *(f"{name} DOUBLE" for name in MEASURES)])
    centre_rows = [
        (cluster_id, *centre) for cluster_id, centre in enumerate(centres, start=1)
    ]
    release.write(
        "centres", create_small_df(customers.sparkSession, centre_rows, schema)
    )


def assign_clusters(customers: DataFrame, release: Release) -> DataFrame:
    """Add the `cluster_id` of the nearest centre saved in `release`."""
    feature_exprs = _scaled_feature_exprs(release)

    def build_candidate_expr(centre: Row) -> str:
        distance = " + ".join(
            f"pow({expr} - {centre[name]!r}D, 2)"
            for name, expr in feature_exprs.items()
        )
        return f"struct({distance} AS distance, {centre.cluster_id} AS cluster_id)"

    candidates = [
        build_candidate_expr(centre) for centre in release.read("centres").collect()
    ]
    nearest = (
        f"array_min({array_of(candidates)}).cluster_id" if candidates else "int(NULL)"
    )
    return customers.selectExpr("*", f"{nearest} AS cluster_id")


def _scaled_feature_exprs(release: Release) -> dict[str, str]:
    scaling = {row.measure: row for row in release.read("scaling").collect()}
    return {
        name: (
            f"({expr} - {scaling[name].mean!r}D) / {scaling[name].spread!r}D"
            if scaling[name].spread
            else "0D"
        )
        for name, expr in MEASURES.items()
    }
