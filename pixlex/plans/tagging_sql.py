"""DuckDB SQL for the exact analyses that relate visual words to labels."""

from pixlex.plans.collection_sql import HISTOGRAM, QUERY_HISTOGRAM, base_name, labels


def _labelled_histogram_ctes(label_col: str) -> str:
    return f"""{HISTOGRAM}, {labels(label_col, distinct=True)},
    tagged AS (SELECT * FROM histogram JOIN labels ON {base_name("file_name")} = image_path)"""


SUGGEST_QUERY_LABELS = f"""
WITH {_labelled_histogram_ctes("category_name")}, {QUERY_HISTOGRAM},
scores AS (
    SELECT query_id, label, sum(asked.n / query_size * tagged.n / cluster_size) AS score
    FROM (SELECT *, sum(n) OVER (PARTITION BY query_id) AS query_size FROM query_histogram) AS asked
    JOIN (SELECT cluster_id, sum(n) AS cluster_size FROM histogram GROUP BY ALL) USING (cluster_id)
    JOIN tagged USING (cluster_id) GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, label) AS rank, label, score
FROM scores QUALIFY rank <= 3
"""

CATEGORY_SIGNATURE_CLUSTERS = f"""
WITH {_labelled_histogram_ctes("category_name")},
scores AS (
    SELECT label, cluster_id, n_both,
           total * (total * n_both - a * b) ** 2 / (a * b * (total - a) * (total - b)) AS chi2
    FROM (SELECT count(DISTINCT file_name)::DOUBLE AS total FROM tagged),
    (SELECT label, cluster_id, count(*) AS n_both FROM tagged GROUP BY ALL)
    JOIN (SELECT label, count(DISTINCT file_name) AS a FROM tagged GROUP BY ALL) USING (label)
    JOIN (SELECT cluster_id, count(DISTINCT file_name) AS b FROM tagged GROUP BY ALL) USING (cluster_id)
    WHERE total * n_both > a * b
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY round(chi2, 6) DESC, cluster_id) AS rank,
       cluster_id, n_both, chi2
FROM scores QUALIFY rank <= 5
"""

LABEL_IMAGES_NAIVE_BAYES = f"""
WITH {_labelled_histogram_ctes("super_category")},
classes AS (
    SELECT label, count(DISTINCT file_name) / sum(count(DISTINCT file_name)) OVER () AS prior,
           sum(n) + (SELECT count(*) FROM codebook) AS smoothed_total
    FROM tagged GROUP BY label
),
scores AS (
    SELECT file_name, label, ln(any_value(prior)) + sum(n * ln((coalesce(seen, 0) + 1) / smoothed_total)) AS score
    FROM histogram CROSS JOIN classes
    LEFT JOIN (SELECT label, cluster_id, sum(n) AS seen FROM tagged GROUP BY ALL) USING (label, cluster_id)
    GROUP BY ALL
)
SELECT file_name, file_name IN (SELECT file_name FROM tagged) AS labelled, label AS predicted, score
FROM (SELECT DISTINCT file_name FROM histogram) LEFT JOIN scores USING (file_name)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY round(score, 6) DESC, label) = 1
"""
