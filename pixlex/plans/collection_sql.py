"""DuckDB SQL for the views of a data folder, as common table expressions shared by the other SQL modules.

These queries favour readability over performance, often using brute force, and are only suitable for small tables.
"""

IS_VALID_VECTOR = (
    "len(vec) = 128 AND len(list_filter(vec, lambda value: isfinite(value))) = 128"
)
VALID_FEATURES = f"coalesce(list_filter(features, lambda vec: {IS_VALID_VECTOR}), [])"
IS_LATEST_EXTRACTION = "rank() OVER (PARTITION BY file_name ORDER BY extracted_at DESC NULLS LAST, record_id DESC) = 1"


def dist2(a: str, b: str) -> str:
    """Return SQL for the squared Euclidean distance between two lists."""
    return f"(list_dot_product({a}, {a}) - 2 * list_dot_product({a}, {b}) + list_dot_product({b}, {b}))"


def base_name(path: str) -> str:
    """Return SQL for the text after a path's last slash."""
    return f"string_split({path}, '/')[-1]"


def pieces(column: str) -> str:
    """Return SQL that splits a comma-separated string and drops empty elements."""
    return f"list_filter(string_split(coalesce({column}, ''), ','), lambda piece: piece <> '')"


def labels(kind: str, distinct: bool = False) -> str:
    """Return the ``labels(image_path, label)`` CTE for one kind of label list."""
    quantifier = "DISTINCT" if distinct else "ALL"
    return f"labels AS (SELECT {quantifier} image_path, unnest({pieces(kind)}) AS label FROM label_lists)"


def nearest_centre_sql(points: str, centres: str, key: str) -> str:
    """Return a query that adds the nearest ``cluster_id`` and its ``dist2`` to each point, identified by ``key``."""
    return f"""
    SELECT * FROM {points} JOIN (
        SELECT {key}, unnest(min({{'dist2': {dist2("vec", "centroid")}, 'cluster_id': cluster_id}}))
        FROM {points}, {centres} GROUP BY {key}
    ) USING ({key})"""


def means(assigned_points: str) -> str:
    """Return a query that computes each cluster's ``centroid`` and ``cluster_size`` from assigned points."""
    return f"""
    SELECT cluster_id, list(mean ORDER BY place) AS centroid, any_value(members) AS cluster_size
    FROM (
        SELECT cluster_id, place, sum(value) / count(*) AS mean, count(*) AS members
        FROM (SELECT cluster_id, unnest(vec) AS value, generate_subscripts(vec, 1) AS place FROM {assigned_points})
        GROUP BY ALL
    ) GROUP BY cluster_id"""


# DuckDB's list arithmetic rejects nulls even in rows that were filtered out, unless the lists are copied.
_VEC_COPY = "list_transform(vec, lambda value: value)"

POINTS = f"""points AS (
    SELECT * REPLACE ({_VEC_COPY} AS vec) FROM (
        SELECT record_id, file_name, extracted_at,
               generate_subscripts(features, 1) - 1 AS pos, unnest(features) AS vec
        FROM image_descriptors WHERE file_name IS NOT NULL
    ) WHERE {IS_VALID_VECTOR}
)"""

QUERY_POINTS = f"""query_points AS (
    SELECT * REPLACE ({_VEC_COPY} AS vec) FROM (
        SELECT query_id, generate_subscripts(features, 1) - 1 AS query_pos, unnest(features) AS vec
        FROM query_descriptors
    ) WHERE {IS_VALID_VECTOR}
)"""

ASSIGNED = f"{POINTS}, assigned AS ({nearest_centre_sql('points', 'codebook', 'record_id, pos')})"

HISTOGRAM = f"""{ASSIGNED},
histogram AS (SELECT file_name, cluster_id, count(*) AS n FROM assigned GROUP BY ALL),
archive AS (SELECT count(DISTINCT file_name) AS all_images FROM histogram)"""

QUERY_HISTOGRAM = f"""{QUERY_POINTS},
query_histogram AS (
    SELECT query_id, cluster_id, count(*) AS n
    FROM ({nearest_centre_sql("query_points", "codebook", "query_id, query_pos")}) GROUP BY ALL
)"""

UPDATED_CENTROIDS = f"""{ASSIGNED},
moved AS (
    SELECT new.*, list_distance(new.centroid, codebook.centroid) ** 2 AS shift
    FROM ({means("assigned")}) AS new JOIN codebook USING (cluster_id)
)"""

HISTORY = """history AS (
    SELECT run_id, right(snapshot_dir, 5)::INT AS iteration, cluster_id, centroid, images,
           len(images) AS cluster_size, loss::DOUBLE AS loss
    FROM cluster_snapshots
),
final AS (SELECT * FROM history QUALIFY iteration = max(iteration) OVER (PARTITION BY run_id)),
members AS (SELECT run_id, iteration, cluster_id, cluster_size, unnest(images) AS file_name FROM history)"""

DOCUMENTS = """deliveries AS (
    SELECT doc_id, delivered_at, coalesce(json_type(body) = 'OBJECT', false) AS loaded, json_transform(body, '{
        "images": [{"id": "BIGINT", "file_name": "VARCHAR"}],
        "categories": [{"id": "BIGINT", "supercategory": "VARCHAR", "name": "VARCHAR"}],
        "annotations": [{"image_id": "BIGINT", "category_id": "BIGINT"}]
    }') AS listed
    FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM annotation_docs)
),
complete AS (
    SELECT *,
        coalesce(list_filter(listed.images, lambda e: e.id IS NOT NULL AND e.file_name IS NOT NULL), []) AS images,
        coalesce(list_filter(
            listed.categories, lambda e: e.id IS NOT NULL AND e.supercategory IS NOT NULL AND e.name IS NOT NULL
        ), []) AS categories,
        coalesce(list_filter(
            listed.annotations, lambda e: e.image_id IS NOT NULL AND e.category_id IS NOT NULL
        ), []) AS annotations
    FROM deliveries
),
documents AS (SELECT DISTINCT ON (doc_id) * FROM complete),
listings AS (
    SELECT doc_id, delivered_at, e.id AS image_id, e.file_name AS image_path
    FROM (SELECT *, unnest(images) AS e FROM documents)
),
objects AS (SELECT doc_id, unnest(annotations, recursive := true) FROM documents),
image_catalog AS (SELECT DISTINCT image_id, image_path FROM listings),
category_catalog AS (
    SELECT DISTINCT e.id AS category_id, e.supercategory AS super_category, e.name AS category_name
    FROM (SELECT unnest(categories) AS e FROM documents)
),
pairs AS (SELECT DISTINCT image_id, category_id FROM objects),
facts AS (SELECT * FROM pairs JOIN category_catalog USING (category_id) JOIN image_catalog USING (image_id))"""

VECTOR_LINES = r"""numbers AS (
    SELECT line, list_transform(string_split(line, ' '), lambda token: CASE
        WHEN regexp_full_match(token, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(token AS DOUBLE)
    END) AS found
    FROM vector_lines
),
parsed AS (
    SELECT line, CASE WHEN abs(kept[1]) < 2 ** 53 THEN trunc(kept[1])::BIGINT END AS id,
           kept[2:] AS vec, len(kept) - 1 AS dimension
    FROM (
        SELECT line, if(len(list_filter(found, lambda x: isfinite(x))) = greatest(len(found), 2), found, NULL) AS kept
        FROM numbers
    )
)"""
