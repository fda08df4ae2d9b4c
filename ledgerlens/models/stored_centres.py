"""K-means initialized from stored centroids, which keeps segment labels stable across runs."""

from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlens.errors import AnalysisError, MissingInputError
from ledgerlens.models.kmeans import assign_clusters, point_set, refine
from ledgerlens.session import create_local_df

_MAX_CENTROIDS = 100_000
_COST_TOLERANCE = 1e-9


class InitialCentroids(NamedTuple):
    """One stored set of initial centroids, ordered by label."""

    k: int
    start_no: int
    labels: list[int]
    centres: np.ndarray


def load_initial_centroids(df: DataFrame) -> list[InitialCentroids]:
    """Load centroid sets from ``k``, ``start_no``, ``label`` and coordinates ``z1``, ``z2``..."""
    rows = df.select("k", "start_no", "label", df.colRegex(r"`z\d+`")).take(
        _MAX_CENTROIDS + 1
    )
    if not rows:
        raise MissingInputError("There are no stored centres")
    if len(rows) > _MAX_CENTROIDS:
        raise AnalysisError(
            f"More than {_MAX_CENTROIDS} stored centres; run the starts in batches"
        )

    inits = []
    for (k, start_no), group_rows in groupby(sorted(rows), key=lambda row: row[:2]):
        group_rows = list(group_rows)
        centroids = np.array([row[3:] for row in group_rows], dtype=float)
        inits.append(
            InitialCentroids(k, start_no, [row.label for row in group_rows], centroids)
        )
    return inits


def cluster_from_centroids(points: DataFrame, init: InitialCentroids) -> DataFrame:
    """Run K-means from ``init``; return ``label``, ``distance`` and ``n_rounds`` per customer."""
    centroids, n_iterations = init.centres, 0
    with point_set(points) as cached:
        if cached.n_points:
            (run,) = refine(cached, [centroids])
            centroids, n_iterations = run.centres, run.n_iterations
    return assign_clusters(points, centroids, init.labels).select(
        "customerid", "label", "distance", lit(n_iterations).alias("n_rounds")
    )


def evaluate_restarts(points: DataFrame, inits: list[InitialCentroids]) -> DataFrame:
    """Run all K-means restarts together and flag the first with the lowest cost for each k."""
    with point_set(points) as cached:
        runs = (
            refine(cached, [init.centres for init in inits]) if cached.n_points else []
        )

    rows = []
    for k, results in groupby(zip(inits, runs), key=lambda result: result[0].k):
        results = {init.start_no: run for init, run in results}
        min_cost = min(run.cost for run in results.values())
        best_start_no = min(
            start_no
            for start_no, run in results.items()
            if run.cost <= min_cost * (1 + _COST_TOLERANCE)
        )
        rows += [
            (
                k,
                start_no,
                run.n_iterations,
                run.cost,
                run.n_used,
                start_no == best_start_no,
            )
            for start_no, run in results.items()
        ]
    schema = (
        "k int, start_no int, n_rounds int, cost double, n_used int, is_best boolean"
    )
    return create_local_df(points.sparkSession, rows, schema)
