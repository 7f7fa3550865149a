"""DuckDB SQL for the exact search and indexing queries."""

from pixlex.plans.collection_sql import (
    ASSIGNED,
    HISTOGRAM,
    HISTORY,
    IS_LATEST_EXTRACTION,
    POINTS,
    QUERY_HISTOGRAM,
    QUERY_POINTS,
    base_name,
    dist2,
    labels,
)


def _l2_normalize_sql(raw_weights_sql: str, partition_key: str) -> str:
    return f"""SELECT *, coalesce(raw / nullif(sqrt(sum(raw * raw) OVER (PARTITION BY {partition_key})), 0), 0) AS weight
    FROM ({raw_weights_sql})"""


def _top_images_sql(query_weights_table: str, top_k: int) -> str:
    return f"""
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, file_name) AS rank,
           file_name, score
    FROM (
        SELECT query_id, file_name, sum(wanted.weight * weights.weight) AS score
        FROM {query_weights_table} AS wanted JOIN weights USING (cluster_id) GROUP BY ALL
    ) WHERE score > 0 QUALIFY rank <= {top_k}"""


_WEIGHTS = f"""{HISTOGRAM},
idf AS (SELECT cluster_id, ln(any_value(all_images) / count(*)) AS idf FROM histogram, archive GROUP BY ALL),
weights AS ({_l2_normalize_sql("SELECT *, n * idf AS raw FROM histogram JOIN idf USING (cluster_id)", "file_name")})"""

_QUERY_WEIGHTS = f"""{_WEIGHTS}, {QUERY_HISTOGRAM},
query_weights AS ({_l2_normalize_sql("SELECT *, n * idf AS raw FROM query_histogram JOIN idf USING (cluster_id)", "query_id")})"""

SEARCH_RANKED_CLUSTERS = f"""
WITH {QUERY_HISTOGRAM}
SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY n DESC, cluster_id) AS rank,
       '(' || cluster_id || ', ' || n || ')' AS line
FROM query_histogram
"""

RANK_CLUSTERS_PER_IMAGE = f"""
WITH {HISTOGRAM}
SELECT *, n / sum(n) OVER (PARTITION BY file_name) AS share,
       row_number() OVER (PARTITION BY file_name ORDER BY n DESC, cluster_id) AS rank
FROM histogram
"""

IMAGE_TFIDF_WEIGHTS = (
    f"WITH {_WEIGHTS} SELECT file_name, cluster_id, n, idf, weight FROM weights"
)

BUILD_INVERTED_INDEX = f"""
WITH {HISTOGRAM}
SELECT cluster_id, file_name, n, row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, file_name) AS rank,
       sum(n) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_size
FROM histogram
"""

UPDATE_INVERTED_INDEX = f"""
WITH {ASSIGNED},
old AS (
    SELECT record_id FROM image_descriptors
    WHERE extracted_at IS NULL OR extracted_at < TIMESTAMP '2024-03-22' QUALIFY {IS_LATEST_EXTRACTION}
),
new AS (SELECT record_id FROM image_descriptors QUALIFY {IS_LATEST_EXTRACTION}),
counts AS (
    SELECT cluster_id, file_name, count(old.record_id) AS n_before, count(new.record_id) AS n_after
    FROM assigned LEFT JOIN old ON assigned.record_id = old.record_id
                  LEFT JOIN new ON assigned.record_id = new.record_id
    GROUP BY ALL
)
SELECT *, CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed'
               WHEN n_before = n_after THEN 'same' ELSE 'changed' END AS change
FROM counts WHERE n_before + n_after > 0
"""

SEARCH_SIMILAR_IMAGES = f"WITH {_QUERY_WEIGHTS} {_top_images_sql('query_weights', 10)}"

SEARCH_WITH_QUERY_EXPANSION = f"""
WITH {_QUERY_WEIGHTS},
pooled AS (
    SELECT query_id, cluster_id, weight FROM query_weights
    UNION ALL
    SELECT query_id, cluster_id, weight FROM ({_top_images_sql("query_weights", 5)}) JOIN weights USING (file_name)
),
widened AS ({_l2_normalize_sql("SELECT query_id, cluster_id, sum(weight) AS raw FROM pooled GROUP BY ALL", "query_id")})
{_top_images_sql("widened", 10)}
"""

SEARCH_STORED_RUNS = f"""
WITH {HISTORY}, {QUERY_POINTS},
asked AS (
    SELECT run_id, query_id, cluster_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY run_id, query_id) AS size
    FROM (
        SELECT run_id, query_id, query_pos,
               first(cluster_id ORDER BY {dist2("vec", "centroid")}, cluster_id) AS cluster_id
        FROM query_points, final GROUP BY ALL
    ) GROUP BY run_id, query_id, cluster_id
),
held AS (
    SELECT run_id, file_name, cluster_id, count(*) AS n, sum(count(*)) OVER (PARTITION BY run_id, file_name) AS size
    FROM members SEMI JOIN final USING (run_id, iteration) GROUP BY run_id, file_name, cluster_id
),
scores AS (
    SELECT run_id, query_id, file_name,
           sum(least(asked.n, held.n)) / (max(asked.size + held.size) - sum(least(asked.n, held.n))) AS overlap
    FROM asked JOIN held USING (run_id, cluster_id) GROUP BY ALL
)
SELECT run_id, query_id, row_number() OVER (PARTITION BY run_id, query_id ORDER BY overlap DESC, file_name) AS rank,
       file_name, overlap
FROM scores QUALIFY rank <= 3
"""

RETRIEVAL_QUALITY = f"""
WITH {HISTOGRAM}, {QUERY_HISTOGRAM}, {labels("category_name", distinct=True)},
shared AS (
    SELECT query_id, file_name, sum(least(query_histogram.n, histogram.n)) AS shared
    FROM query_histogram JOIN histogram USING (cluster_id) GROUP BY ALL
),
ranked AS (
    SELECT query_id, wanted_category, {base_name("file_name")} AS image_path, row_number() OVER (
        PARTITION BY query_id ORDER BY coalesce(shared / (query_size + size - shared), 0) DESC, file_name
    ) AS rank
    FROM (SELECT query_id, sum(n) AS query_size FROM query_histogram GROUP BY ALL)
    CROSS JOIN (SELECT file_name, sum(n) AS size FROM histogram GROUP BY ALL)
    JOIN query_descriptors USING (query_id) LEFT JOIN shared USING (query_id, file_name)
    WHERE wanted_category IS NOT NULL
),
judged AS (
    SELECT query_id, rank, label, count(label) OVER (PARTITION BY query_id ORDER BY rank) AS hits
    FROM ranked LEFT JOIN labels ON ranked.image_path = labels.image_path AND wanted_category = label
)
SELECT query_id, count(label) AS n_relevant, count(label) FILTER (rank <= 10) / 10 AS precision_at_10,
       avg(hits / rank) FILTER (label IS NOT NULL) AS average_precision
FROM judged GROUP BY ALL
"""

NEAREST_DESCRIPTORS = f"""
WITH {POINTS}, {QUERY_POINTS}
SELECT query_id, query_pos,
       row_number() OVER (PARTITION BY query_id, query_pos ORDER BY dist2, record_id, pos) AS rank,
       record_id, pos, file_name, dist2
FROM (
    SELECT query_id, query_pos, record_id, pos, file_name, {dist2("q.vec", "p.vec")} AS dist2
    FROM query_points AS q, points AS p
) QUALIFY rank <= 5
"""

MATCH_IMAGES_BY_RATIO_TEST = f"""
WITH {POINTS}, {QUERY_POINTS},
closest AS (
    SELECT query_id, query_pos, file_name, min({dist2("q.vec", "p.vec")}, 2) AS two
    FROM query_points AS q, (SELECT DISTINCT file_name, vec FROM points) AS p GROUP BY ALL
),
matches AS (SELECT query_id, file_name, count(*) AS n_matches FROM closest WHERE 25 * two[1] < 16 * two[2] GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY n_matches DESC, file_name) AS rank,
       file_name, n_matches
FROM matches QUALIFY rank <= 10
"""
