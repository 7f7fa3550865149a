"""DuckDB SQL for the analyses that load, validate and maintain descriptors."""

from pixlex.plans.collection_sql import (
    IS_LATEST_EXTRACTION,
    POINTS,
    IS_VALID_VECTOR,
    VALID_FEATURES,
    VECTOR_LINES,
)

FLATTEN_DESCRIPTORS = f"WITH {POINTS} SELECT record_id, pos, file_name, vec FROM points"

VALIDATE_DESCRIPTORS = f"""
WITH entries AS (
    SELECT record_id, generate_subscripts(features, 1) - 1 AS pos, file_name, unnest(features) AS vec
    FROM image_descriptors WHERE file_name IS NOT NULL
)
SELECT record_id, pos, file_name,
    CASE WHEN vec IS NULL THEN 'null_vector' WHEN len(vec) <> 128 THEN 'wrong_length'
         WHEN list_count(vec) < 128 THEN 'null_value' ELSE 'not_finite' END AS reason
FROM entries WHERE ({IS_VALID_VECTOR}) IS NOT TRUE
UNION ALL
SELECT record_id, -1, file_name, if(file_name IS NULL, 'no_name', 'no_features')
FROM image_descriptors WHERE file_name IS NULL OR coalesce(len(features), 0) = 0
"""

PARSE_TEXT_VECTORS = (
    f"WITH {VECTOR_LINES} SELECT id, vec, dimension FROM parsed WHERE id IS NOT NULL"
)

UPSERT_DESCRIPTOR_TABLE = f"""
SELECT *, len(features) AS n_descriptors FROM (
    SELECT file_name, record_id, {VALID_FEATURES} AS features
    FROM image_descriptors WHERE file_name IS NOT NULL QUALIFY {IS_LATEST_EXTRACTION}
) WHERE len(features) > 0
"""
