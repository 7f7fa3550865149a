"""Random sampling of points and centroid initialization for k-means.

Sampling is deterministic given the seed and the ``key`` columns, which must uniquely identify each row.
Results are reproducible across partitionings and task retries.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from pixlex.functions.arrays import (
    from_matrix,
    group_indices_by_value,
    sort_rows,
    to_matrix,
    to_raw_matrix,
    with_columns,
)
from pixlex.functions.distances import nearest, squared_norms
from pixlex.functions.draws import (
    generate_arrivals,
    exponential_variate,
    exponential_variates,
    seeded_hash,
)
from pixlex.operators.blocks import Blocks, aggregate_sums
from pixlex.operators.codebook import MAX_CENTRES, Codebook
from pixlex.operators.descriptors import POINT_KEY
from pixlex.operators.ranking import top_rows

SAMPLING_KEY_COL = "_lot"
MIN_PROPOSALS = 16
PROPOSALS_PER_CENTRE = 8
MAX_PROPOSALS = 1 << 17

# Routes a batch's rows to the models that train on them: yields (model ID, row indices, vectors).
ModelSplitter = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray, np.ndarray]]]


def one_model(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray, np.ndarray]]:
    """Route every ``vec`` in the batch to a single model."""
    return [(0, np.arange(len(batch)), to_raw_matrix(batch["vec"]))]


def cache_training_blocks(
    df: DataFrame, columns: Sequence[str], key: Sequence[str], seed: int
) -> Blocks:
    """Cache ``columns`` for training, with a per-row hash used as the sampling key during seeding."""
    return Blocks(df.select(*columns, seeded_hash(key, seed).alias(SAMPLING_KEY_COL)))


def init_uniform(
    points: DataFrame, k: int, seed: int = 0, key: Sequence[str] = POINT_KEY
) -> DataFrame:
    """Sample ``k`` points (or all, if fewer) without replacement, returning ``cluster_id``, the key and ``centroid``."""
    _validate_draw_count(k)
    order = [seeded_hash(key, seed), *key]
    sampled = top_rows(points, order, k)
    cluster_id = row_number().over(Window.orderBy(*order)).cast("long") - 1
    return sampled.select(
        cluster_id.alias("cluster_id"), *key, col("vec").alias("centroid")
    )


def sample_weighted(
    df: DataFrame,
    weight_col: str,
    draws: int = 1,
    seed: int = 0,
    key: Sequence[str] = POINT_KEY,
) -> DataFrame:
    """Sample rows independently with replacement, in proportion to ``weight_col``, in a single pass.

    Returns the sampled rows with a 1-based ``draw`` column. Rows without a positive weight are never sampled.
    """
    _validate_draw_count(draws)
    # The first N arrivals overall can only come from the N rows with the earliest first arrivals.
    with_arrivals = df.filter(col(weight_col) > 0).withColumn(
        "_arrival", exponential_variate(key, seed) / col(weight_col)
    )
    candidates = top_rows(with_arrivals, ["_arrival", *key], draws).toArrow()
    arrivals = generate_arrivals(
        candidates["_arrival"].to_numpy(),
        candidates[weight_col].to_numpy(),
        np.random.default_rng(seed),
    )
    sampled = candidates.select(df.columns).take(
        pa.array([idx for _, idx in islice(arrivals, draws)], pa.int64())
    )
    draw_numbers = pa.array(range(1, sampled.num_rows + 1), pa.int32())
    return df.sparkSession.createDataFrame(sampled.add_column(0, "draw", draw_numbers))


def init_kmeans_pp(
    points: DataFrame, k: int, seed: int = 0, key: Sequence[str] = POINT_KEY
) -> DataFrame:
    """Select ``k`` centres with k-means++, returning ``cluster_id`` (selection order), the key, ``centroid`` and ``weight``.

    ``weight`` is the squared distance to the nearest previously selected centre. Raises ``ValueError`` if there
    are fewer than ``k`` distinct points.
    """
    with cache_training_blocks(points, [*key, "vec"], key, seed) as blocks:
        (state,) = seed_models(blocks, [k], seed)
    state.require_complete()
    selected = (
        pa.concat_tables(state.rows)
        .select([*key, "vec", "weight"])
        .rename_columns({"vec": "centroid"})
    )
    return points.sparkSession.createDataFrame(
        selected.add_column(0, "cluster_id", pa.array(range(k)))
    )


class SeedingState:
    """Tracks the centres selected so far for one model, along with their source rows."""

    def __init__(self, k: int, rng: np.random.Generator):
        self.wanted = k
        self.centres = np.empty((0, 0))
        self.rows: list[pa.Table] = []
        self._rng = rng

    @property
    def missing(self) -> int:
        return self.wanted - len(self.centres)

    @property
    def codebook(self) -> Codebook:
        return Codebook.numbered(self.centres)

    def require_complete(self) -> None:
        if self.missing:
            raise ValueError(
                f"cannot seed {self.wanted} clusters from {len(self.centres)} distinct points"
            )

    def consider(self, proposals: pa.Table, arrival_cutoff: float) -> None:
        """Accept each proposal up to ``arrival_cutoff`` with probability current weight / proposal weight.

        Proposal weights are computed at the start of the pass. Centres selected since can only lower a point's
        weight, so this rejection sampling step yields exactly the k-means++ distribution.
        """
        proposals = sort_rows(proposals, "arrival", SAMPLING_KEY_COL)
        vectors = to_matrix(proposals["vec"])
        proposal_weights = proposals["weight"].to_numpy()
        if not self.rows:
            accepted = [0]
            weights = [None]
            new_centres = vectors[:1]
        else:
            accepted = []
            weights = []
            new_centres = np.empty((self.missing, vectors.shape[1]))
            for arrival_time, idx in generate_arrivals(
                proposals["arrival"].to_numpy(), proposal_weights, self._rng
            ):
                if arrival_time > arrival_cutoff or len(accepted) == self.missing:
                    break
                weight = squared_norms(new_centres[: len(accepted)] - vectors[idx]).min(
                    initial=proposal_weights[idx]
                )
                if self._rng.random() * proposal_weights[idx] < weight:
                    new_centres[len(accepted)] = vectors[idx]
                    accepted.append(idx)
                    weights.append(weight)
        self.centres = np.concatenate(
            [self.centres.reshape(-1, vectors.shape[1]), new_centres[: len(accepted)]]
        )
        selected = proposals.take(accepted).drop_columns("weight")
        self.rows.append(
            selected.append_column("weight", pa.array(weights, pa.float64()))
        )


def seed_models(
    blocks: Blocks,
    k_values: Sequence[int],
    seed: int,
    splitter: ModelSplitter = one_model,
) -> list[SeedingState]:
    """Run k-means++ seeding (Arthur and Vassilvitskii, 2007) for several models at once, in a few passes for any k.

    One pass sums the point weights and the next samples a bounded pool of proposals in proportion to them,
    from which multiple centres are selected. A model with too few distinct points gets fewer centres than requested.
    """
    for count in (*k_values, sum(k_values)):
        _validate_draw_count(count)
    states = [
        SeedingState(k, np.random.default_rng([seed, model_id]))
        for model_id, k in enumerate(k_values)
    ]
    pending, n_passes = dict(enumerate(states)), 0
    while pending:
        centres = {model_id: state.centres for model_id, state in pending.items()}
        total_weights = _total_weights(blocks, splitter, centres, len(states))
        # The arrival rate equals the total weight, so the cutoff determines the expected number of proposals.
        arrival_cutoffs = {
            model_id: _proposal_pool_size(state, sum(k_values))
            / total_weights[model_id]
            for model_id, state in pending.items()
            if total_weights[model_id] > 0
        }
        if arrival_cutoffs:
            proposals = _sample_proposals(
                blocks, splitter, centres, arrival_cutoffs, salt=n_passes * len(states)
            )
            for model_id, indices in group_indices_by_value(
                proposals["model"].to_numpy()
            ):
                states[model_id].consider(
                    proposals.take(indices), arrival_cutoffs[model_id]
                )
        pending = {
            model_id: states[model_id]
            for model_id in arrival_cutoffs
            if states[model_id].missing
        }
        n_passes += 1
    return states


def _validate_draw_count(count: int) -> None:
    if not 1 <= count <= MAX_CENTRES:
        raise ValueError(
            f"the number of centres or draws must be from 1 to {MAX_CENTRES}, not {count}"
        )


def _proposal_pool_size(state: SeedingState, total_centres: int) -> float:
    per_centre = (
        min(PROPOSALS_PER_CENTRE, MAX_PROPOSALS / total_centres) if state.rows else 0
    )
    return MIN_PROPOSALS + per_centre * state.missing


def _sampling_weights(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return nearest(vectors, centres)[1] if len(centres) else np.ones(len(vectors))


def _total_weights(
    blocks: Blocks,
    splitter: ModelSplitter,
    centres: dict[int, np.ndarray],
    n_models: int,
) -> np.ndarray:
    def accumulate_weights(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for model_id, _, vectors in splitter(batch):
            if model_id in centres:
                totals[model_id] += _sampling_weights(vectors, centres[model_id]).sum()

    return aggregate_sums(blocks, (n_models,), accumulate_weights)


def _sample_proposals(
    blocks: Blocks,
    splitter: ModelSplitter,
    centres: dict[int, np.ndarray],
    arrival_cutoffs: dict[int, float],
    salt: int,
) -> pa.Table:
    schema = StructType(
        [field for field in blocks.schema if not isinstance(field.dataType, ArrayType)]
    )
    passthrough_cols = schema.fieldNames()
    schema = schema.add("model", LongType()).add("vec", ArrayType(DoubleType()))
    schema = schema.add("weight", DoubleType()).add("arrival", DoubleType())

    def sample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model_id, indices, vectors in splitter(batch):
                if model_id not in arrival_cutoffs:
                    continue
                weights = _sampling_weights(vectors, centres[model_id])
                with np.errstate(divide="ignore"):
                    arrival_times = (
                        exponential_variates(
                            batch[SAMPLING_KEY_COL].to_numpy()[indices], salt + model_id
                        )
                        / weights
                    )
                sampled_idx = np.flatnonzero(arrival_times <= arrival_cutoffs[model_id])
                if len(sampled_idx):
                    yield with_columns(
                        batch.select(passthrough_cols).take(indices[sampled_idx]),
                        passthrough_cols,
                        model=np.full(len(sampled_idx), model_id),
                        vec=from_matrix(vectors[sampled_idx].astype(np.float64)),
                        weight=weights[sampled_idx],
                        arrival=arrival_times[sampled_idx],
                    )

    return blocks.mapInArrow(sample_batches, schema).toArrow()
