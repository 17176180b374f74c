"""Calibrate filter cutoffs with a statistical guarantee on the false rejection rate.

Follows Angelopoulos et al., "Learn then Test" (2021). For each combination of candidate cutoffs,
the null hypothesis "this rejects too many of a stratum's good rows" is tested on labelled rows
with an exact binomial test. A multiple-testing correction makes the guarantee hold for all
certified combinations simultaneously, so selecting the best one does not weaken it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.runtime import materialize

_CUTOFFS_SCHEMA = """
    stratum string, cutoffs map<string, double>, good long, bad long,
    allowed_rejections long, good_rejected long, bad_rejected long
"""
# By the Chernoff bound, a binomial tail probability this far from the mean underflows a float.
_TAIL_DEVIATIONS = 40


@dataclass(frozen=True)
class Threshold:
    """A rule that rejects rows whose ``measure``, a SQL expression, exceeds a cutoff.

    Calibration picks one of the ``candidates`` or disables the rule. Candidates must be fixed
    before looking at the labels. A null measure never triggers a rejection.
    """

    name: str
    measure: str
    candidates: Sequence[float]

    def cutoffs(self) -> list[float]:
        """Return the cutoffs from most lenient (infinity, i.e. disabled) to strictest."""
        return [math.inf, *sorted(map(float, self.candidates), reverse=True)]


@dataclass(frozen=True)
class RiskGuarantee:
    """An upper bound on all strata's false rejection rates that holds with ``confidence``."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95


def calibrate(
    holdout: DataFrame,
    thresholds: Sequence[Threshold],
    guarantee: RiskGuarantee = RiskGuarantee(),
) -> DataFrame:
    """Select the certified cutoffs that minimise holdout misclassifications in each stratum.

    Ties go to the most lenient cutoffs. If a stratum has too few good rows to certify any cutoffs,
    all its rules are disabled. Rows are aggregated to counts per grid cell before the shuffle.

    Args:
        holdout: Independent labelled rows, with a non-null string ``stratum``, a boolean ``good``,
            and the columns that the measures reference.

    Returns:
        One row per ``stratum``: ``cutoffs`` by rule name; ``good`` and ``bad`` row counts; the
        ``allowed_rejections`` of good rows (-1 if even zero rejections is not significant); and
        the ``good_rejected`` and ``bad_rejected`` counts under the selected cutoffs.
    """
    grids = {rule.name: rule.cutoffs() for rule in thresholds}
    shape = tuple(map(len, grids.values()))
    cell = F.array(*map(_strictest_passed_index, thresholds)).alias("cell")
    counts = materialize(
        holdout.groupBy("stratum", "good", cell).count(), "calibration"
    )

    # Rejection sets are nested along an axis, so each line of the grid along the longest axis
    # counts as a single fixed-sequence test in the Bonferroni correction.
    n_tests = (
        max(counts.select("stratum").distinct().count(), 1)
        * math.prod(shape)
        // max(shape)
    )
    alpha = (1 - guarantee.confidence) / n_tests

    def select_cutoffs(cells: pa.Table) -> pa.Table:
        is_good = cells["good"].to_numpy()
        n_good, good_rejected = _count_rejections(cells.filter(is_good), shape)
        n_bad, bad_rejected = _count_rejections(cells.filter(~is_good), shape)
        n_allowed = allowed_rejections(n_good, guarantee.max_false_rejection, alpha)
        errors = np.where(
            good_rejected <= n_allowed, good_rejected + n_bad - bad_rejected, np.inf
        )
        strictness = np.indices(shape).sum(axis=0)
        best_cell = np.unravel_index(
            np.lexsort([strictness.ravel(), errors.ravel()])[0], shape
        )
        cutoffs = {
            name: grid[index] for (name, grid), index in zip(grids.items(), best_cell)
        }
        return pa.table(
            {
                "stratum": cells["stratum"][:1],
                "cutoffs": pa.array([cutoffs], pa.map_(pa.string(), pa.float64())),
                "good": [n_good],
                "bad": [n_bad],
                "allowed_rejections": [n_allowed],
                "good_rejected": [good_rejected[best_cell]],
                "bad_rejected": [bad_rejected[best_cell]],
            }
        )

    return materialize(
        counts.groupBy("stratum").applyInArrow(select_cutoffs, _CUTOFFS_SCHEMA),
        "cutoffs",
    )


def broken_rules(thresholds: Sequence[Threshold], cutoffs: Column) -> Column:
    """Return the names of the rules a row violates, or an empty array if ``cutoffs`` is null."""
    violated = (
        F.when(F.expr(rule.measure) > cutoffs[rule.name], rule.name)
        for rule in thresholds
    )
    return F.array_compact(F.array(*violated))


def allowed_rejections(trials: int, risk: float, alpha: float) -> int:
    """Return the largest ``k`` with ``P(Binomial(trials, risk) <= k) <= alpha``, or -1 if none.

    Memory grows with the square root of ``trials``, since only counts near the mean have any mass.
    """
    mean = trials * risk
    half_width = _TAIL_DEVIATIONS * (math.sqrt(mean) + _TAIL_DEVIATIONS)
    k_min = max(0, math.floor(mean - half_width))
    log_comb = (
        math.lgamma(trials + 1)
        - math.lgamma(k_min + 1)
        - math.lgamma(trials - k_min + 1)
    )
    log_pmf_start = (
        log_comb + k_min * math.log(risk) + (trials - k_min) * math.log1p(-risk)
    )
    k = np.arange(k_min, min(trials, math.ceil(mean + half_width)))
    log_ratios = np.log((trials - k) / (k + 1)) + math.log(risk / (1 - risk))
    log_cdf = np.logaddexp.accumulate(
        log_pmf_start + np.append(0.0, np.cumsum(log_ratios))
    )
    return k_min + int(np.searchsorted(log_cdf, math.log(alpha), "right")) - 1


def _strictest_passed_index(rule: Threshold) -> Column:
    """Return the index of the strictest cutoff that a row passes."""
    exceeded = F.filter(
        F.lit(rule.cutoffs()), lambda cutoff: F.expr(rule.measure) > cutoff
    )
    return len(rule.candidates) - F.size(exceeded)


def _count_rejections(
    cells: pa.Table, shape: tuple[int, ...]
) -> tuple[int, np.ndarray]:
    """Return the total count across ``cells`` and the rejections per combination of cutoffs."""
    indices = np.array(cells["cell"].to_pylist(), dtype=np.int64).reshape(
        -1, len(shape)
    )
    pass_counts = np.zeros(shape, dtype=np.int64)
    pass_counts[tuple(indices.T)] = cells["count"].to_numpy()
    total = int(pass_counts.sum())
    for axis in range(len(shape)):
        pass_counts = np.flip(np.flip(pass_counts, axis).cumsum(axis), axis)
    return total, total - pass_counts
