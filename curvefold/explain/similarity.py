"""Order explained rows so that adjacent rows have similar attributions.

Hierarchical clustering would compare all pairs of rows. Instead, rows are sorted along a Z-order
curve over their top principal components, which places similar rows close together. The sorted
rows are then split into small chunks, and each chunk is reordered by a greedy nearest-neighbour
tour.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from curvefold.explain.attributions import ATTRIBUTIONS, Attributions
from curvefold.functions.arrays import to_matrix
from curvefold.models.moments import Moments, compute_moments_by_label
from curvefold.plans.skew import number_rows
from curvefold.plans.workspace import checkpointed

POSITION = "position_no"

_COMPONENTS, _BITS_PER_COMPONENT = 6, 10

# Projections are clipped to the mean +/- this many standard deviations of the first component.
_CLIP_STDDEVS = 4


def _z_order_key(vector: Column, moments: Moments) -> Column:
    """Compute a row's Z-order key. All components share one scale to preserve relative distances."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.products[:-1, :-1] / moments.n_rows
    )
    top_components = eigenvectors[:, ::-1][:, :_COMPONENTS]
    mean = moments.centre[:-1]
    cell_size = (
        2
        * _CLIP_STDDEVS
        * np.sqrt(eigenvalues.max(initial=0.0))
        / 2**_BITS_PER_COMPONENT
        or 1.0
    )

    @F.arrow_udf("bigint")
    def interleave(vectors: pa.Array) -> pa.Array:
        cells = (to_matrix(vectors) - mean) @ top_components / cell_size + 2 ** (
            _BITS_PER_COMPONENT - 1
        )
        cells = cells.clip(0, 2**_BITS_PER_COMPONENT - 1).astype(np.int64)
        z_keys = np.zeros(len(cells), dtype=np.int64)
        for bit in reversed(range(_BITS_PER_COMPONENT)):
            for component in cells.T:
                z_keys = (z_keys << 1) | ((component >> bit) & 1)
        return pa.array(z_keys)

    return interleave(vector)


def _order_by_nearest_neighbour(stretch: pa.Table) -> pa.Table:
    """Reassign the positions within one chunk of rows using a greedy nearest-neighbour tour."""
    stretch = stretch.sort_by(POSITION)
    vectors = np.nan_to_num(to_matrix(stretch[ATTRIBUTIONS]))
    half_sq_norms = (vectors**2).sum(axis=1) / 2
    tour = [0]
    for _ in range(len(vectors) - 1):
        half_sq_norms[tour[-1]] = np.inf
        tour.append(int((half_sq_norms - vectors @ vectors[tour[-1]]).argmin()))
    return stretch.take(tour).set_column(
        stretch.column_names.index(POSITION), POSITION, stretch[POSITION]
    )


def order_by_similarity(
    attributions: Attributions, chunk_size: int = 2000
) -> Attributions:
    """Add a consecutive, 1-based position_no column. Missing attributions are treated as 0."""
    df = checkpointed(attributions.rows)
    vector = F.transform(ATTRIBUTIONS, lambda value: F.coalesce(value, F.lit(0.0)))
    moments = compute_moments_by_label(df, None, vector, F.lit(0.0)).get(0)
    if moments is None:
        return attributions.with_rows(
            df.withColumn(POSITION, F.lit(None).cast("bigint"))
        )
    keyed_df = df.withColumn("_place", _z_order_key(vector, moments))
    ordered_df = number_rows(
        keyed_df,
        [],
        ["_place", *attributions.roles.keys],
        POSITION,
        at_most=moments.n_rows,
    ).drop("_place")
    chunks = ordered_df.groupBy(F.expr(f"({POSITION} - 1) DIV {chunk_size}"))
    return attributions.with_rows(
        chunks.applyInArrow(_order_by_nearest_neighbour, ordered_df.schema.toNullable())
    )
