"""DuckDB SQL for the deterministic steps of k-means."""

from pixlex.plans.collection_sql import ASSIGNED, UPDATED_CENTROIDS

ASSIGN_DESCRIPTORS = (
    f"WITH {ASSIGNED} SELECT record_id, pos, file_name, cluster_id, dist2 FROM assigned"
)

UPDATE_CENTROIDS_ONCE = f"""
WITH {UPDATED_CENTROIDS}
SELECT cluster_id, centroid, cluster_size, n_images, shift, sum(shift) OVER () AS loss
FROM moved JOIN (SELECT cluster_id, count(DISTINCT file_name) AS n_images FROM assigned GROUP BY ALL) USING (cluster_id)
"""
