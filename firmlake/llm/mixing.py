"""Resample a corpus to target domain weights, given soft domain memberships.

A document with n tokens, posterior p[d] and sampling rate r adds r n p[d] expected tokens to domain
d. The rates minimise the sum over domains of (expected - target)^2 / available, subject to bounds,
using projected gradient descent with momentum. Measured per token, the gradient of this loss has
Lipschitz constant 1, so the update rule is

    r <- clip(r + sum over d of p[d] (target[d] - expected[d]) / available[d]).

Each step runs one aggregation over a narrow table and collects only per-domain totals to the
driver. Only built-in Spark functions are used.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.columns import (
    constant_array,
    document_id,
    deterministic_uniform,
    text_or_empty,
)
from firmlake.llm.domain_classifier import DomainMemberships
from firmlake.llm.frames import Workspace
from firmlake.operators.joins import lookup_join

_CHECKPOINT_INTERVAL = 6


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates.

    Attributes:
        rates: The membership rows with their most likely `domain` (ties go to the first), sampling
            `rate`, and `copies` (the rate after reproducible stochastic rounding).
        targets: Target token count per domain.
        expected: Expected token count per domain. Differs from `targets` if they are infeasible.
        converged: Whether the fit met the convergence tolerance.
    """

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]
    converged: bool


def estimate_domain_tokens(memberships: DomainMemberships) -> dict[str, float]:
    """Return the expected token count per domain before resampling."""
    totals = _aggregate_token_totals(
        memberships.rows.withColumn("rate", F.lit(1.0)), memberships.domains
    )
    return dict(zip(memberships.domains, totals, strict=True))


def apply_temperature_scaling(
    token_counts: Mapping[str, float], exponent: float = 0.5
) -> dict[str, float]:
    """Return token targets that upweight small domains while preserving the total.

    An exponent of 1 leaves the counts unchanged; 0 gives all non-empty domains the same target.
    """
    weights = {
        domain: count**exponent if count else 0.0
        for domain, count in token_counts.items()
    }
    scale = sum(token_counts.values()) / (sum(weights.values()) or 1)
    return {domain: weight * scale for domain, weight in weights.items()}


def fit_mixture(
    memberships: DomainMemberships,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 2e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit a sampling rate for each document, starting from a uniform rate.

    Documents without tokens contribute to no target and keep the initial rate. Rows with the same
    ID and text share a rate and are all counted. An empty corpus yields a mixture with no rates.

    Args:
        memberships: Domain memberships of the corpus.
        weights: Relative weight of each domain; omitted domains get weight 0.
        budget: Total token budget. Defaults to the token count of the corpus.
        max_rate: Maximum sampling rate, which limits repeats of a document. Unbounded by default.
        tolerance: Convergence threshold on the token-weighted mean rate change per step, as a
            fraction of the initial rate.
        max_steps: Maximum number of steps. Emits a warning if the fit has not converged by then.
    """
    domains = memberships.domains
    spark = memberships.rows.sparkSession
    if set(weights) - set(domains) or min(weights.values(), default=0) < 0:
        raise ValueError(
            f"weights must not be negative, and must name domains of {domains}"
        )
    available = estimate_domain_tokens(memberships)
    corpus_tokens = sum(available.values())
    budget = corpus_tokens if budget is None else budget
    tokens_per_weight = budget / (sum(weights.values()) or 1)
    targets = {name: weights.get(name, 0) * tokens_per_weight for name in domains}
    initial_rate = min(budget / corpus_tokens if corpus_tokens else 1.0, max_rate)

    df = memberships.rows.withColumns(
        {"rate": F.lit(initial_rate), "before": F.lit(initial_rate)}
    )
    totals = prev_totals = [initial_rate * available[name] for name in domains]
    converged, step = not corpus_tokens, 0
    with Workspace(spark) as workspace:
        while not converged and step < max_steps:
            step += 1
            momentum = (step - 1) / (step + 2)
            # Totals are linear in the rates, so the lookahead totals need no extra aggregation.
            residuals = [
                (targets[name] - total - momentum * (total - prev_total))
                / max(available[name], 1.0)
                for name, total, prev_total in zip(
                    domains, totals, prev_totals, strict=True
                )
            ]
            df = _apply_gradient_step(df, momentum, residuals, max_rate)
            if step % _CHECKPOINT_INTERVAL == 0:
                df = workspace.store(df)
            prev_totals, (*totals, total_change) = totals, _aggregate_token_totals(
                df, domains, F.col("moved")
            )
            converged = total_change <= tolerance * initial_rate * corpus_tokens
        rates = workspace.finish(
            _sample_copy_counts(df.drop("before", "moved"), domains)
        )
    if not converged:
        warnings.warn(
            f"the mixture has not converged after {max_steps} steps", stacklevel=2
        )
    return Mixture(rates, targets, dict(zip(domains, totals, strict=True)), converged)


def _aggregate_token_totals(
    df: DataFrame, domains: Sequence[str], *extra_cols: Column
) -> list[float]:
    """Return the expected tokens per domain, followed by token-weighted sums of `extra_cols`."""
    shares = [F.expr(f"rate * posteriors[{i}]") for i in range(len(domains))]
    sums = [
        F.sum(F.expr("n_rows * n_tokens") * value) for value in (*shares, *extra_cols)
    ]
    return [total or 0.0 for total in df.select(F.array(*sums)).first()[0]]


def _apply_gradient_step(
    df: DataFrame, momentum: float, residuals: list[float], max_rate: float
) -> DataFrame:
    """Apply one projected gradient step from the Nesterov lookahead point."""
    # An array keeps the coefficients out of the generated code, so later steps can reuse that code.
    coefficients = F.explode(F.array(constant_array([*residuals, momentum], "double")))
    delta = " + ".join(f"posteriors[{i}] * numbers[{i}]" for i in range(len(residuals)))
    lookahead = f"(rate + numbers[{len(residuals)}] * (rate - before))"
    clipped = f"greatest({lookahead} + IF(n_tokens > 0, {delta}, 0), 0)"
    if math.isfinite(max_rate):
        clipped = f"least({clipped}, {float(max_rate)!r}D)"
    updates = {
        "rate": clipped,
        "before": "rate",
        "moved": f"abs({clipped} - {lookahead})",
    }
    updated_df = df.withColumn("numbers", coefficients).withColumns(
        {name: F.expr(expr) for name, expr in updates.items()}
    )
    return updated_df.drop("numbers")


def _sample_copy_counts(df: DataFrame, domains: Sequence[str]) -> DataFrame:
    top_domain_index = F.expr("int(array_position(posteriors, array_max(posteriors)))")
    # Round the rates so they do not depend on floating-point summation order.
    rounded_df = df.withColumn("rate", F.round("rate", 6))
    return rounded_df.withColumns(
        {
            "domain": F.element_at(F.lit(list(domains)), top_domain_index),
            "copies": F.floor(
                F.col("rate")
                + deterministic_uniform(F.lit("copies"), "doc_id", "text_key")
            ),
        }
    )


def apply_mixture(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample the fitted corpus by emitting each row `copies` times, which may be zero.

    Adds `domain`, `rate` and a zero-based `copy` index, replacing any columns with those names.
    """
    added_cols = ("domain", "rate", "copy")
    keyed_df = documents.drop(*added_cols).select(
        document_id(),
        F.xxhash64(text_or_empty()).alias("text_key"),
        F.struct("*").alias("document"),
    )
    sampled_df = lookup_join(
        keyed_df, mixture.rates.filter("copies > 0"), ["doc_id", "text_key"]
    )
    exploded_df = sampled_df.withColumn(
        "copy", F.explode(F.expr("sequence(0, copies - 1)"))
    )
    return exploded_df.select("document.*", *added_cols)
