"""DuckDB SQL for the clustering and search stages that do not use random sampling."""

from pixlex.plans.collection_sql import ASSIGNED, HISTOGRAM, UPDATED_CENTROIDS, POINTS
from pixlex.plans.streams_sql import STREAM_RANKED_CLUSTERS

SQUARED_DISTANCE = f"WITH {POINTS} SELECT record_id, pos, list_dot_product(vec, vec) AS dist2 FROM points"

MIN_SQUARED_DISTANCE = f"WITH {ASSIGNED} SELECT record_id, pos, dist2 FROM assigned"

ASSIGN_CLUSTERS = f"WITH {ASSIGNED} SELECT record_id, pos, file_name, vec, cluster_id, dist2 FROM assigned"

UPDATE_CENTROIDS = (
    f"WITH {UPDATED_CENTROIDS} SELECT cluster_id, centroid, cluster_size FROM moved"
)

CENTROID_SHIFT = (
    f"WITH {UPDATED_CENTROIDS} SELECT coalesce(sum(shift), 0) AS loss FROM moved"
)

CLUSTER_MEMBERS = f"""
WITH {ASSIGNED}
SELECT cluster_id, count(*) AS n_members, min(file_name) AS first_image, max(file_name) AS last_image
FROM assigned GROUP BY ALL
"""

ITERATION_SUMMARY = f"WITH {UPDATED_CENTROIDS} SELECT cluster_id, centroid, cluster_size, sum(shift) OVER () AS loss FROM moved"

QUANTIZE = f"WITH {ASSIGNED} SELECT record_id, pos, cluster_id FROM assigned"

CLUSTER_HISTOGRAM = f"WITH {HISTOGRAM} SELECT * FROM histogram"

RANK_CLUSTERS = f"SELECT * EXCLUDE (file_name) FROM ({STREAM_RANKED_CLUSTERS})"
