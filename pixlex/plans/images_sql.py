"""DuckDB SQL for the exact analyses of image files."""

PACK_IMAGE_FILES = """
SELECT path, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM image_files WHERE octet_length(content) > 0
"""

COUNT_IMAGES_BY_STATUS = r"""
WITH files AS (
    SELECT regexp_replace(path, '/?[^/]*$', '') AS folder, lower(path) AS name,
        coalesce(octet_length(content), 0) AS size,
        CASE WHEN size = 0 THEN 'empty'
             WHEN starts_with(hex(content), 'FFD8FF') THEN if(ends_with(hex(content), 'FFD9'), 'jpeg', 'cut_off')
             WHEN starts_with(hex(content), '89504E470D0A1A0A')
                 THEN if(ends_with(hex(content), '49454E44AE426082'), 'png', 'cut_off')
             ELSE 'not_image' END AS status
    FROM image_files
)
SELECT folder, status, count(*) AS n_files, sum(size)::BIGINT AS n_bytes,
    count(*) FILTER (
        status = 'jpeg' AND NOT regexp_matches(name, '\.jpe?g$') OR status = 'png' AND NOT ends_with(name, '.png')
    ) AS n_misnamed
FROM files GROUP BY ALL
"""
