"""DuckDB SQL for the analyses of stored training runs."""

from pixlex.plans.collection_sql import (
    HISTORY,
    IS_LATEST_EXTRACTION,
    POINTS,
    base_name,
    dist2,
    labels,
    pieces,
)

REPORTS = f"""{HISTORY}, {labels("super_category")},
purities AS (
    SELECT run_id, iteration, cluster_id, count(*) / (any_value(cluster_size) * count(DISTINCT label)) AS cluster_purity
    FROM members JOIN labels ON {base_name("file_name")} = image_path GROUP BY ALL
),
reports AS (
    SELECT run_id, iteration, cluster_id, cluster_size, loss,
           list_dot_product(centroid, (SELECT loadings FROM pca_model WHERE component = 1)) AS component1,
           list_dot_product(centroid, (SELECT loadings FROM pca_model WHERE component = 2)) AS component2,
           cluster_purity
    FROM history LEFT JOIN purities USING (run_id, iteration, cluster_id)
),
ranges AS (
    SELECT run_id, min(component1) - 30 AS x_min, max(component1) + 30 AS x_max,
           min(component2) - 30 AS y_min, max(component2) + 30 AS y_max
    FROM reports GROUP BY ALL
)"""


def label_shares_sql(label_col: str) -> str:
    """Build a query for the count and share of each ``label_col`` label in each stored cluster."""
    return f"""
    WITH {HISTORY}, {labels(label_col)}
    SELECT run_id, iteration, cluster_id, label, count(*) AS n, count(*) / any_value(cluster_size) AS share
    FROM members JOIN labels ON {base_name("file_name")} = image_path GROUP BY ALL"""


ANALYZE_TRAINING_RUNS = f"WITH {REPORTS} SELECT * FROM reports"

CLUSTER_LABEL_SHARES = label_shares_sql("super_category")

EXPORT_TRAJECTORY_FRAMES = f"""
WITH {REPORTS}
SELECT run_id, iteration, cluster_id, component1 AS x, component2 AS y, cluster_size, x_min, x_max, y_min, y_max
FROM (SELECT DISTINCT run_id, iteration FROM reports)
JOIN (SELECT DISTINCT run_id, cluster_id FROM reports) USING (run_id)
JOIN ranges USING (run_id)
LEFT JOIN reports USING (run_id, iteration, cluster_id)
"""

EXPORT_LOSS_PURITY_SERIES = f"""
WITH {REPORTS}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY iteration, cluster_id) AS position, iteration,
       'cluster_' || cluster_id AS cluster_label, loss, cluster_purity
FROM reports
"""

SQL_RUN_COVERAGE = f"""
WITH {HISTORY}
SELECT run_id, count(DISTINCT iteration) AS n_snapshots, count(DISTINCT file_name) AS n_images,
    count(DISTINCT file_name) FILTER (
        file_name IN (SELECT file_name FROM image_descriptors WHERE len(features) > 0)
    ) AS n_described
FROM members GROUP BY run_id
"""

FIND_UNLABELLED_MEMBERS = f"""
WITH {HISTORY}
SELECT run_id, file_name, if(image_path IS NULL, 'no_row', 'no_labels') AS reason,
       count(*) AS n_descriptors, count(DISTINCT cluster_id) AS n_clusters
FROM members SEMI JOIN final USING (run_id, iteration)
LEFT JOIN label_lists ON {base_name("file_name")} = image_path
WHERE len({pieces("super_category")}) = 0 GROUP BY ALL
"""

COMPARE_TRAINING_RUNS = f"""
WITH {REPORTS},
runs AS (
    SELECT run_id, iteration AS last_iteration, iteration + 1 - stored AS n_missing, count(*) AS n_clusters, loss,
           loss = 0 AS converged,
           sum(cluster_purity * cluster_size) / sum(cluster_size) FILTER (cluster_purity IS NOT NULL) AS purity
    FROM reports SEMI JOIN final USING (run_id, iteration)
    JOIN (SELECT run_id, count(DISTINCT iteration) AS stored FROM history GROUP BY ALL) USING (run_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(purity, 9) DESC NULLS LAST, run_id) AS rank FROM runs
"""

_CONSECUTIVE_SNAPSHOTS = f"""{HISTORY},
successions AS (
    SELECT run_id, iteration, lag(iteration) OVER (PARTITION BY run_id ORDER BY iteration) AS previous_iteration
    FROM (SELECT DISTINCT run_id, iteration FROM history) QUALIFY previous_iteration IS NOT NULL
)"""

CENTROID_MOVEMENT = f"""
WITH {_CONSECUTIVE_SNAPSHOTS},
compared AS (
    SELECT now.run_id, now.iteration, now.cluster_id, previous_iteration, old.cluster_id AS old_id,
           {dist2("now.centroid", "old.centroid")} AS dist2
    FROM history AS now JOIN successions USING (run_id, iteration)
    JOIN history AS old ON old.run_id = now.run_id AND old.iteration = previous_iteration
)
SELECT run_id, iteration, cluster_id, previous_iteration, min(dist2) FILTER (old_id = cluster_id) AS shift,
       first(old_id ORDER BY dist2, old_id) AS nearest_previous_id, min(dist2) AS nearest_shift
FROM compared GROUP BY ALL
"""

MEMBERSHIP_CHURN = f"""
WITH {_CONSECUTIVE_SNAPSHOTS},
counts AS (SELECT run_id, iteration, cluster_id, file_name, count(*) AS n FROM members GROUP BY ALL),
earlier AS (
    SELECT counts.run_id, successions.iteration, cluster_id, file_name, n AS n_before
    FROM counts JOIN successions ON counts.run_id = successions.run_id AND counts.iteration = previous_iteration
)
SELECT run_id, iteration, sum(n)::BIGINT AS n_members,
       sum(greatest(coalesce(n, 0) - coalesce(n_before, 0), 0))::BIGINT AS n_moved,
       count(DISTINCT file_name) FILTER (n IS DISTINCT FROM n_before) AS n_images_changed,
       n_moved / n_members AS churn
FROM (SELECT * FROM counts SEMI JOIN successions USING (run_id, iteration))
FULL JOIN earlier USING (run_id, iteration, cluster_id, file_name)
GROUP BY run_id, iteration
"""

MEASURE_SNAPSHOT_ERROR = f"""
WITH {HISTORY}, {POINTS},
own AS (
    SELECT run_id, points.* FROM (SELECT DISTINCT run_id, file_name FROM members) JOIN points USING (file_name)
    WHERE record_id IN (SELECT record_id FROM image_descriptors QUALIFY {IS_LATEST_EXTRACTION})
),
errors AS (
    SELECT run_id, iteration, file_name, pos, min({dist2("vec", "centroid")}) AS error
    FROM own JOIN history USING (run_id) GROUP BY ALL
)
SELECT run_id, iteration, count(DISTINCT file_name) AS n_images, count(error) AS n_descriptors,
       sum(error) AS sse, avg(error) AS mean_error
FROM (SELECT DISTINCT run_id, iteration FROM history) LEFT JOIN errors USING (run_id, iteration) GROUP BY ALL
"""
