"""Brute-force reference implementations that share no code with the library."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per point and one column per centroid."""
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def total_sum_of_squares(points: np.ndarray) -> float:
    """Return the sum of squared distances to the mean."""
    return ((points - points.mean(axis=0)) ** 2).sum()


def principal_axes(
    points: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top principal axes, each with its largest loading positive, and their explained variance ratios."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    oriented_axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:num_components]]
    )
    return (
        oriented_axes,
        singular_values[:num_components] ** 2 / (singular_values**2).sum(),
    )


def run_lloyd_iteration(
    points: np.ndarray, centroids: dict[int, np.ndarray]
) -> list[tuple]:
    """Run one iteration of Lloyd's algorithm and return rows of (cluster_id, centroid, cluster_size, loss, sse)."""
    ids = np.array(sorted(centroids))
    assignments = ids[
        pairwise_squared_distances(
            points, np.array([centroids[cluster_id] for cluster_id in ids])
        ).argmin(axis=1)
    ]
    clusters = {
        int(cluster_id): points[assignments == cluster_id]
        for cluster_id in np.unique(assignments)
    }
    loss = float(
        sum(
            ((members.mean(axis=0) - centroids[cluster_id]) ** 2).sum()
            for cluster_id, members in clusters.items()
        )
    )
    return [
        (
            cluster_id,
            members.mean(axis=0).tolist(),
            len(members),
            loss,
            float(total_sum_of_squares(members)),
        )
        for cluster_id, members in clusters.items()
    ]


def group_by_column(rows: list, column: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return dict(groups)


def _read_valid_descriptors(
    path: str, key_column: str
) -> list[tuple[dict, int, list[float]]]:
    return [
        (row, pos, vector)
        for row in pq.read_table(path).to_pylist()
        if row[key_column] is not None
        for pos, vector in enumerate(row["features"] or [])
        if vector
        and len(vector) == 128
        and None not in vector
        and np.isfinite(vector).all()
    ]


class ReferenceDataset:
    """A data folder's descriptors, ordered by record and position, with their visual words, images and labels."""

    def __init__(self, folder: str):
        entries = _read_valid_descriptors(
            f"{folder}/image_descriptors.parquet", "file_name"
        )
        entries.sort(key=lambda entry: (entry[0]["record_id"], entry[1]))
        self.points = np.array([vector for _, _, vector in entries])
        self.place = {
            (row["record_id"], pos): index
            for index, (row, pos, _) in enumerate(entries)
        }
        self.names = np.array([row["file_name"] for row, _, _ in entries])
        self.days = np.array(
            [str(row["extracted_at"] or "undated")[:10] for row, _, _ in entries]
        )

        queries = _read_valid_descriptors(
            f"{folder}/query_descriptors.parquet", "query_id"
        )
        self.queries = {
            (row["query_id"], pos): np.array(vector) for row, pos, vector in queries
        }

        codebook = pq.read_table(f"{folder}/codebook.parquet").sort_by("cluster_id")
        self.word_ids = codebook["cluster_id"].to_numpy()
        self.centres = np.array(codebook["centroid"].to_pylist())
        squared_distances = pairwise_squared_distances(self.points, self.centres)
        self.words = squared_distances.argmin(axis=1)
        self.errors = squared_distances.min(axis=1)

        self.counts = {
            str(name): np.bincount(
                self.words[self.names == name], minlength=len(self.centres)
            )
            for name in np.unique(self.names)
        }
        label_rows = pq.read_table(f"{folder}/label_lists.parquet").to_pylist()
        labels_by_name = {
            row["image_path"]: set((row["super_category"] or "").split(",")) - {""}
            for row in label_rows
        }
        self.labels = {
            name: labels_by_name.get(name.rpartition("/")[2], set())
            for name in self.counts
        }
