"""Customer clustering and cluster quality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, zeroifnull

from ledgerlens.models import kmeans, stored_centres, sweep
from ledgerlens.operators import cluster_quality as quality
from ledgerlens.operators.scaling import filter_valid_vectors
from ledgerlens.plans import segmentation
from ledgerlens.queries.cleaning import clean_transactions
from ledgerlens.queries.customers import (
    CUSTOMER_POINTS_SQL,
    customer_features,
    customer_points,
)
from ledgerlens.queries.segments import customer_groups
from ledgerlens.scratch import Materialized, materialize
from ledgerlens.settings import ClusteringSettings
from ledgerlens.sources.outputs import OutputFolder
from ledgerlens.sources.tables import read_table

STANDARD_K = 6
EMBEDDING_WIDTH = 64

_LABELLED_CUSTOMERS = f"""
SELECT * FROM ({CUSTOMER_POINTS_SQL}) JOIN customer_groups USING (customerid)
WHERE label IS NOT NULL
"""

_LABELLED_EMBEDDINGS = """
SELECT vec_id AS customerid, embedding::DOUBLE[] AS point, 'stored' AS scheme, label
FROM embeddings
WHERE label IS NOT NULL AND len(embedding) = 64
    AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
"""


def _quality_sql(members_sql: str) -> str:
    """Build SQL that computes the three quality metrics per scheme from their definitions."""
    return f"""
    WITH members AS ({members_sql}),
    coordinates AS (
        SELECT *, unnest(point) AS x, generate_subscripts(point, 1) AS axis FROM members),
    centroids AS (
        SELECT scheme, label, list(x ORDER BY axis) AS centroid
        FROM (SELECT scheme, label, axis, avg(x) AS x FROM coordinates GROUP BY ALL) GROUP BY ALL),
    middles AS (
        SELECT scheme, list(x ORDER BY axis) AS middle
        FROM (SELECT scheme, axis, avg(x) AS x FROM coordinates GROUP BY ALL) GROUP BY ALL),
    shapes AS (
        SELECT scheme, label, centroid, count(*) AS n,
            avg(list_distance(point, centroid)) AS scatter,
            sum(list_distance(point, centroid) ** 2) AS within_ss
        FROM members JOIN centroids USING (scheme, label) GROUP BY ALL),
    totals AS (
        SELECT scheme, sum(n)::BIGINT AS n_customers, count(*)::INT AS n_labels,
            sum(within_ss) AS within_ss, sum(n * list_distance(centroid, middle) ** 2) AS between_ss
        FROM shapes JOIN middles USING (scheme) GROUP BY scheme),
    ratios AS (
        SELECT scheme, a.label,
            max(coalesce(
                (a.scatter + b.scatter) / nullif(list_distance(a.centroid, b.centroid), 0), 0))
                AS worst
        FROM shapes a JOIN shapes b USING (scheme) GROUP BY ALL),
    distances AS (
        SELECT scheme, a.customerid, b.label, a.label = b.label AS own,
            avg(list_distance(a.point, b.point)) FILTER (a.customerid <> b.customerid) AS mean
        FROM members a JOIN members b USING (scheme) GROUP BY ALL),
    scores AS (
        SELECT scheme, customerid, min(mean) FILTER (own) AS a, min(mean) FILTER (NOT own) AS b,
            coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score
        FROM distances GROUP BY scheme, customerid),
    measures AS (
        SELECT scheme, silhouette, davies_bouldin,
            CASE WHEN within_ss = 0 THEN 1
                ELSE between_ss / (n_labels - 1) / (within_ss / (n_customers - n_labels))
            END AS calinski_harabasz
        FROM totals
        JOIN (SELECT scheme, avg(score) AS silhouette FROM scores GROUP BY ALL) USING (scheme)
        JOIN (SELECT scheme, avg(worst) AS davies_bouldin FROM ratios GROUP BY ALL) USING (scheme)
        WHERE n_labels BETWEEN 2 AND n_customers - 1)
    SELECT * FROM totals LEFT JOIN measures USING (scheme)"""


_SCHEME_QUALITY = _quality_sql(_LABELLED_CUSTOMERS)


def _labelled_customers(spark: SparkSession, data_dir: str) -> Materialized:
    return quality.label_points(
        customer_points(spark, data_dir), customer_groups(spark, data_dir)
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean silhouette score for each segmentation scheme."""
    return quality.silhouette(_labelled_customers(spark, data_dir))


SEGMENT_SILHOUETTE_SQL = f"""
SELECT scheme, n_customers, n_labels, silhouette FROM ({_SCHEME_QUALITY})
"""


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scheme's mean silhouette score to within 0.01 in linear time.

    The sample size and standard error are written to a separate output table.
    """
    tolerance = ClusteringSettings().silhouette_tolerance
    scores_df = quality.silhouette_with_precision(
        _labelled_customers(spark, data_dir), tolerance
    )
    outputs = OutputFolder.of_job(spark, "approx_silhouette")
    return outputs.write_table(segmentation.SILHOUETTE_PRECISION, scores_df).drop(
        *quality.PRECISION
    )


def segment_davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin index for each segmentation scheme."""
    return quality.davies_bouldin(
        quality.segment_shapes(_labelled_customers(spark, data_dir))
    )


SEGMENT_DAVIES_BOULDIN_SQL = f"""
SELECT scheme, n_customers, n_labels, davies_bouldin FROM ({_SCHEME_QUALITY})
"""


def segment_calinski_harabasz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Calinski-Harabasz index for each segmentation scheme."""
    return quality.calinski_harabasz(
        quality.segment_shapes(_labelled_customers(spark, data_dir))
    )


SEGMENT_CALINSKI_HARABASZ_SQL = f"""
SELECT scheme, n_customers, n_labels, within_ss, between_ss, calinski_harabasz
FROM ({_SCHEME_QUALITY})
"""


def best_scheme_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each customer's label from the scheme with the highest silhouette score."""
    return segmentation.export_best_scheme(
        customer_features(spark, data_dir),
        customer_groups(spark, data_dir),
        OutputFolder.of_job(spark, "best_scheme_labels"),
    )


BEST_SCHEME_LABELS_SQL = f"""
SELECT customerid, scheme, label
FROM (
    SELECT customerid, (
        SELECT scheme FROM ({SEGMENT_SILHOUETTE_SQL}) WHERE silhouette IS NOT NULL
        ORDER BY silhouette DESC, n_labels, scheme LIMIT 1) AS scheme
    FROM ({CUSTOMER_POINTS_SQL}))
LEFT JOIN customer_groups USING (customerid, scheme)
"""


def load_default_centres(
    spark: SparkSession, data_dir: str
) -> stored_centres.InitialCentroids:
    centroids_df = read_table(spark, data_dir, "start_centres")
    (init,) = stored_centres.load_initial_centroids(
        centroids_df.filter(f"k = {STANDARD_K} AND start_no = 0")
    )
    return init


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the nearest stored centroid without fitting a model."""
    init = load_default_centres(spark, data_dir)
    assignments_df = kmeans.assign_clusters(
        customer_points(spark, data_dir), init.centres, init.labels
    )
    return assignments_df.select("customerid", "label", "distance")


ASSIGN_CLUSTERS_SQL = f"""
SELECT customerid, label, distance
FROM ({CUSTOMER_POINTS_SQL}), LATERAL (
    SELECT label, list_distance(point, [z1, z2, z3, z4, z5, z6]) AS distance
    FROM start_centres WHERE k = {STANDARD_K} AND start_no = 0
    ORDER BY distance, label LIMIT 1)
"""


def kmeans_from_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run K-means from the stored centroids so that cluster labels stay stable."""
    init = load_default_centres(spark, data_dir)
    return stored_centres.cluster_from_centroids(customer_points(spark, data_dir), init)


def kmeans_restart_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate K-means from each stored initialization and flag the best one per k."""
    inits = stored_centres.load_initial_centroids(
        read_table(spark, data_dir, "start_centres")
    )
    return stored_centres.evaluate_restarts(customer_points(spark, data_dir), inits)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments using the best of ten random initializations."""
    points_df = customer_points(spark, data_dir)
    return kmeans.assign_clusters(
        points_df, kmeans.fit_kmeans(points_df, STANDARD_K)
    ).drop("point")


def _run_sweep(points_df: DataFrame, job_name: str) -> sweep.Sweep:
    """Run a K-means sweep and write the silhouette precision to a separate output table."""
    result = sweep.kmeans_sweep(points_df)
    outputs = OutputFolder.of_job(points_df.sparkSession, job_name)
    outputs.write_table(segmentation.SILHOUETTE_PRECISION, result.precision.coalesce(1))
    return result


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the K-means cost and three quality metrics for k = 2 to 10, flagging the best k."""
    return _run_sweep(customer_points(spark, data_dir), "kmeans_sweep").metrics


def _load_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings_df = read_table(spark, data_dir, "embeddings").withColumnRenamed(
        "vec_id", "customerid"
    )
    return filter_valid_vectors(embeddings_df, "embedding", EMBEDDING_WIDTH)


def embedding_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored embeddings, selecting k by silhouette score."""
    result = _run_sweep(_load_embeddings(spark, data_dir), "embedding_segments")
    return result.segments.select(
        col("customerid").alias("vec_id"),
        col("label").alias("cluster_no"),
        lit(result.best_k).alias("k"),
        lit(result.best_silhouette).alias("silhouette"),
    )


def embedding_cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of cluster quality metrics for the stored embeddings and their labels."""
    groups = array(struct(lit("stored").alias("scheme"), "label"))
    labelled_df = (
        _load_embeddings(spark, data_dir)
        .filter("label IS NOT NULL")
        .withColumn("groups", groups)
    )
    return quality.cluster_quality(quality.store_labelled(labelled_df)).agg(
        zeroifnull(F.max("n_customers")).alias("n_points"),
        zeroifnull(F.max("n_labels")).alias("n_labels"),
        *[F.max(metric).alias(metric) for metric in sweep.QUALITY_MEASURES],
    )


EMBEDDING_CLUSTER_QUALITY_SQL = f"""
SELECT coalesce(max(n_customers), 0) AS n_points, coalesce(max(n_labels), 0) AS n_labels,
    max(silhouette) AS silhouette, max(davies_bouldin) AS davies_bouldin,
    max(calinski_harabasz) AS calinski_harabasz
FROM ({_quality_sql(_LABELLED_EMBEDDINGS)})
"""


def segment_by_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers on their features, and export labels, metrics and profiles."""
    outputs = OutputFolder.of_job(spark, "segment_by_features")
    return segmentation.segment_by_features(
        customer_features(spark, data_dir), outputs
    ).customers()


def segment_by_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the autoencoder, segment customers on its embeddings, and export the results."""
    outputs = OutputFolder.of_job(spark, "segment_by_autoencoder")
    result = segmentation.segment_by_autoencoder(
        customer_features(spark, data_dir), outputs
    )
    return result.customers(with_embedding=True)


def segment_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the next-SKU model, segment customers on its final state, and export the results."""
    result = segmentation.segment_by_sequence(
        clean_transactions(spark, data_dir),
        customer_features(spark, data_dir),
        OutputFolder.of_job(spark, "segment_by_sequence"),
    )
    return result.customers(with_embedding=True)


def present_best_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend lift and re-engagement risk for the best of the three segmentations."""
    outputs = OutputFolder.of_job(spark, "present_best_variant")
    features_df = materialize(customer_features(spark, data_dir)).frame
    results = segmentation.segment_all(
        clean_transactions(spark, data_dir), features_df, outputs
    )
    return segmentation.present_best_variant(results, features_df, outputs)


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each segmentation's silhouette score varies across random seeds."""
    outputs = OutputFolder.of_job(spark, "seed_stability")
    features_df = materialize(customer_features(spark, data_dir)).frame
    results = segmentation.segment_all(
        clean_transactions(spark, data_dir), features_df, outputs
    )
    return segmentation.seed_stability(results, outputs)
