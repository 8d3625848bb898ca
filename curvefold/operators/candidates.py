"""Candidate model generation for seeded random search (Bergstra and Bengio, 2012)."""

import itertools
import math
import random
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, NamedTuple

from curvefold.models.model import BOOSTED, FOREST, LINEAR, Model
from curvefold.models.trees import VALIDATION_SHARE

FAMILIES = (LINEAR, FOREST, BOOSTED)

# Above this many rounds, boosting holds out a fraction of the groups for early stopping.
# Shorter runs rarely overfit and perform better when trained on all rows.
_SURE_ROUNDS, _STOPPING_SHARE = 24, 0.2


class Candidate(NamedTuple):
    """A model configuration to evaluate. Tree families use the params of ``TreeInput.fit``."""

    model_id: str
    family: str
    params: Mapping[str, Any]

    @classmethod
    def of(cls, model: Model) -> "Candidate":
        """Return the candidate that produced a fitted model."""
        return cls(model.model_id, model.family, model.params)


def _sample_log_uniform(rng: random.Random, low: float, high: float) -> float:
    return float(f"{low * (high / low) ** rng.random():.3g}")


def _sample_params(rng: random.Random, family: str, generation: int) -> dict[str, Any]:
    if family == LINEAR:
        # The L1 penalty is relative to the target's standard deviation.
        return {
            "relative_l1": _sample_log_uniform(rng, 5e-4, 0.03),
            "l2": _sample_log_uniform(rng, 1e-3, 0.3),
        }
    n_trees = round(_sample_log_uniform(rng, 10, 12 * generation))
    extra_depth = int(2 * math.log(generation))
    common_params = {
        "subsamplingRate": round(rng.uniform(0.6, 1.0), 2),
        "minInstancesPerNode": round(_sample_log_uniform(rng, 3, 30)),
        "maxBins": rng.randint(24, 32 + 16 * extra_depth),
        "seed": rng.getrandbits(31),
    }
    if family == FOREST:
        return {
            "numTrees": n_trees,
            "maxDepth": rng.randint(5, 6 + extra_depth),
            "featureSubsetStrategy": f"{rng.uniform(0.35, 0.7):.2f}",
            **common_params,
        }
    if n_trees > _SURE_ROUNDS:
        common_params[VALIDATION_SHARE] = _STOPPING_SHARE
    return {
        "maxIter": n_trees,
        "maxDepth": rng.randint(3, 3 + extra_depth),
        "stepSize": round(rng.uniform(0.6, 1.1) / math.sqrt(n_trees), 3),
        **common_params,
    }


def random_candidates(seed: int) -> Iterator[Candidate]:
    """Yield one linear, one forest and one boosted candidate per generation, indefinitely.

    All hyperparameters are sampled. The ranges of those that drive training time widen with each
    generation, so a short search covers every family cheaply and a longer one tries stronger models.
    """
    rng = random.Random(seed)
    for generation in itertools.count(1):
        for family in FAMILIES:
            params = _sample_params(rng, family, generation)
            yield Candidate(f"{family}_{generation}", family, params)


def ridge_candidates(penalties: Iterable[float]) -> list[Candidate]:
    """Return one ridge candidate for each L2 penalty."""
    return [
        Candidate(f"ridge_{index}", LINEAR, {"l2": l2})
        for index, l2 in enumerate(penalties, start=1)
    ]
