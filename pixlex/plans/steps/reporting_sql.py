"""DuckDB SQL for the stages that build reports and chart tables from stored runs."""

from pixlex.plans.collection_sql import HISTORY, base_name, pieces
from pixlex.plans.runs_sql import (
    EXPORT_LOSS_PURITY_SERIES,
    EXPORT_TRAJECTORY_FRAMES,
    REPORTS,
    label_shares_sql,
)

_CLUSTER_KEY = "run_id, iteration, cluster_id"

VECTOR_COLUMNS = f"WITH {HISTORY} SELECT {_CLUSTER_KEY}, centroid[1] AS element1, centroid[2] AS element2 FROM history"

PROJECT_CENTROIDS = (
    f"WITH {REPORTS} SELECT {_CLUSTER_KEY}, component1, component2 FROM reports"
)

CLUSTER_SIZES = f"WITH {HISTORY} SELECT {_CLUSTER_KEY}, cluster_size FROM history"

MEMBER_LABELS = f"""
WITH {HISTORY}
SELECT counted.*, {pieces("super_category")} AS labels
FROM (SELECT {_CLUSTER_KEY}, file_name, count(*) AS n FROM members GROUP BY ALL) AS counted
LEFT JOIN label_lists ON {base_name("file_name")} = image_path
"""

CLUSTER_LABEL_COUNTS = label_shares_sql("category_name")

CLUSTER_PURITY = (
    f"WITH {REPORTS} SELECT {_CLUSTER_KEY}, cluster_size, cluster_purity FROM reports"
)

UNION_ITERATIONS = (
    f"SELECT *, if(iteration = 0, 'opening', 'later') AS phase FROM ({CLUSTER_SIZES})"
)

VISUAL_REPORT = f"WITH {REPORTS} SELECT {_CLUSTER_KEY}, component1, component2, cluster_size FROM reports"

ANALYSIS_REPORT = (
    f"WITH {REPORTS} SELECT {_CLUSTER_KEY}, loss, cluster_purity FROM reports"
)

AXIS_RANGES = f"WITH {REPORTS} SELECT * FROM ranges"

TRAJECTORY_FRAMES = EXPORT_TRAJECTORY_FRAMES

LOSS_SERIES = f"SELECT * EXCLUDE (cluster_purity) FROM ({EXPORT_LOSS_PURITY_SERIES})"

PURITY_SERIES = f"SELECT * EXCLUDE (loss) FROM ({EXPORT_LOSS_PURITY_SERIES})"
