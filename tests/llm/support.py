"""Test data helpers and reference implementations for the operators."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from curvefold.plans.bounded import create_local_table


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, n_partitions: int = 3
) -> DataFrame:
    return create_local_table(spark, rows, schema).repartition(n_partitions)


def by_id(result: DataFrame) -> dict:
    """Collect a dict mapping the first column, which must be unique, to the remaining values."""
    rows = result.collect()
    values_by_id = {row[0]: tuple(row[1:]) if len(row) > 2 else row[1] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def random_words(
    rng: random.Random, n_words: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to ``vector``."""
    unit = l2_normalize(vector)
    noise = rng.standard_normal(len(vector))
    return cosine * unit + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - (noise @ unit) * unit
    )
