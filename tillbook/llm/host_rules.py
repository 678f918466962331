"""Host-level quality filtering: a host's rule failure rate determines which of its documents are kept.

A raw rate is unreliable for a host with few documents. The hosts' true failure rates for each rule are therefore
modeled with a beta distribution, fitted to all hosts by the method of moments (Kleinman, "Proportions with
Extraneous Variance", 1973), and each host is scored by its posterior mean. A large host stays close to its observed
rate, while a small one is shrunk toward the prior mean.

Texts are read once and never shuffled. Host counts are aggregated map-side and the verdicts are joined back with a
skew join, so one host may hold any share of the corpus.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_join
from tillbook.functions import array_of, exprs
from tillbook.llm.documents import DOC_KEY_COLUMNS, TEXT_EXPR
from tillbook.llm.tasks import make_batch_udf, stored
from tillbook.llm.text_measures import MEASURES, measure
from tillbook.sources.workspace import discard

# Rules are SQL predicates over the text metrics. A document fails a rule when its predicate is true.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
EXTENDED_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}
# Reserved rule name for counting documents that fail at least one rule.
ANY_RULE = "any"

# The prior is at least as strong as a uniform one however much hosts differ, so one document never determines a rate.
MIN_PRIOR_DOCUMENTS = 2


@dataclass(frozen=True)
class Policy:
    """Filtering thresholds on a host's smoothed rate of documents that fail any rule.

    Above `blocked_rate` the host is "blocked" and all its documents are dropped. Up to `trusted_rate` it is "trusted"
    and only the base rules apply: on such a host, a page full of symbols is more likely a table than junk. Any other
    host is "screened", and its documents must also pass `further_rules`.
    """

    trusted_rate: float = 0.05
    blocked_rate: float = 0.5
    further_rules: Mapping[str, str] = field(default_factory=EXTENDED_RULES.copy)

    def __post_init__(self) -> None:
        if not 0 <= self.trusted_rate <= self.blocked_rate <= 1:
            raise ValueError(
                "the rates must be between 0 and 1, and the trusted one the lower"
            )
        if any(
            not name.isidentifier() or name in (ANY_RULE, *BASE_RULES)
            for name in self.further_rules
        ):
            raise ValueError("each further rule needs a plain name of its own")


class BetaPrior(NamedTuple):
    """A beta distribution parameterized by its `mean` and within-host `correlation`, 1 / (alpha + beta + 1)."""

    mean: float
    correlation: float

    def shrunk(self, failures_col: str, total_col: str) -> str:
        """Return SQL for the posterior mean, (failures + alpha) / (total + alpha + beta).

        The expression is rearranged to stay valid at zero correlation, when all hosts have the same rate.
        """
        host_weight = self.correlation
        prior_weight = 1 - self.correlation
        return f"({host_weight!r}D * {failures_col} + {prior_weight * self.mean!r}D) / ({host_weight!r}D * {total_col} + {prior_weight!r}D)"


class HostEvaluation(NamedTuple):
    """Evaluation results: `documents` has one row per document, `hosts` one per host, `priors` one entry per rule."""

    documents: DataFrame
    hosts: DataFrame
    priors: dict[str, BetaPrior]


def evaluate_by_host(
    docs: DataFrame, source_col: str = "source", policy: Policy = Policy()
) -> HostEvaluation:
    """Compute metrics on each full `text`, classify the hosts, and apply each host's verdict to its documents.

    `source_col` holds a URL or a bare hostname. Hosts are lowercased and stripped of user, port and leading "www.".

    A host row has `n_docs`, `verdict`, and, for each rule and for "any", `n_<rule>` and the smoothed `<rule>_rate`.
    A document row has `doc_id`, `text_hash`, `host`, the text metrics, `failed_rules`, `base_failed`, `host_rate`,
    `host_verdict` and `kept`.

    Null or empty text has no words and therefore fails. A document without a host is excluded from the host counts and
    screened with a null rate. Ids do not affect the result and may be null. Duplicate rows are all counted and get the
    same verdict. A rate equal to a threshold gets the more lenient verdict. Other columns are ignored. Empty input
    gives an empty result.
    """
    rules = {
        name: f"({condition}) IS TRUE"
        for name, condition in {**BASE_RULES, **policy.further_rules}.items()
    }
    rules_with_any = rules | {ANY_RULE: " OR ".join(rules.values())}
    metrics = stored(_compute_text_metrics(docs, source_col))

    failure_count_exprs = (
        f"count_if({condition}) AS n_{name}"
        for name, condition in rules_with_any.items()
    )
    host_counts = stored(
        metrics.where("host IS NOT NULL")
        .groupBy("host")
        .agg(*exprs("count(*) AS n_docs", *failure_count_exprs))
    )
    priors = fit_priors(host_counts, list(rules_with_any))
    rate_exprs = (
        f"{prior.shrunk(f'n_{name}', 'n_docs')} AS {name}_rate"
        for name, prior in priors.items()
    )
    verdict_expr = f"""CASE WHEN {ANY_RULE}_rate > {policy.blocked_rate!r}D THEN 'blocked'
                       WHEN {ANY_RULE}_rate > {policy.trusted_rate!r}D THEN 'screened'
                       ELSE 'trusted' END"""
    hosts = stored(
        host_counts.selectExpr("*", *rate_exprs, f"{verdict_expr} AS verdict")
    )
    discard(host_counts)

    failed_rules_expr = array_of(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    joined = skew_join(
        metrics,
        hosts.selectExpr("host", f"{ANY_RULE}_rate AS host_rate", "verdict"),
        "host",
        "left",
    )
    documents = joined.selectExpr(
        *DOC_KEY_COLUMNS,
        "host",
        *MEASURES,
        f"array_compact({failed_rules_expr}) AS failed_rules",
        f"{' OR '.join(rules[name] for name in BASE_RULES)} AS base_failed",
        "host_rate",
        "coalesce(verdict, 'screened') AS host_verdict",
        "if(host_verdict = 'trusted', NOT base_failed, host_verdict = 'screened' AND size(failed_rules) = 0) AS kept",
    )
    return HostEvaluation(documents, hosts, priors)


def fit_priors(host_counts: DataFrame, rule_names: list[str]) -> dict[str, BetaPrior]:
    """Fit a beta prior for each rule from per-host rows with `n_docs` and the failure counts `n_<rule>`.

    Hosts are weighted equally, so the largest does not dominate the prior. A rate over n documents has variance
    mean * (1 - mean) * (1/n + correlation * (1 - 1/n)), which is solved for the correlation. If it cannot be estimated,
    as with a single host or only single-document hosts, the weakest allowed prior is used.
    """
    moment_exprs = (
        f"struct(avg(n_{name} / n_docs), var_samp(n_{name} / n_docs))"
        for name in rule_names
    )
    mean_inverse_size, *rule_moments = host_counts.selectExpr(
        "avg(1 / n_docs)", *moment_exprs
    ).first()

    def fit_prior(mean: float | None, variance: float | None) -> BetaPrior:
        correlation = max_correlation = 1 / (MIN_PRIOR_DOCUMENTS + 1)
        if variance is not None and mean_inverse_size < 1 and 0 < mean < 1:
            correlation = min(
                max(
                    (variance / (mean * (1 - mean)) - mean_inverse_size)
                    / (1 - mean_inverse_size),
                    0.0,
                ),
                max_correlation,
            )
        # Floating-point sums over partitions vary slightly between runs; round to keep the verdicts reproducible.
        return BetaPrior(round(mean or 0.0, 10), round(correlation, 10))

    return {
        name: fit_prior(*moments)
        for name, moments in zip(rule_names, rule_moments, strict=True)
    }


def _compute_text_metrics(docs: DataFrame, source_col: str) -> DataFrame:
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        metrics = measure(texts)
        return pa.StructArray.from_arrays(
            [pa.array(metrics[name], pa.int64()) for name in MEASURES], MEASURES
        )

    fields = ", ".join(f"{name}: long" for name in MEASURES)
    metrics = make_batch_udf(
        docs.sparkSession, compute_batch_metrics, f"struct<{fields}>"
    )(F.expr(TEXT_EXPR))
    host_pattern = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#]*?)\.?(?::[0-9]*)?(?:[/?#]|$)"
    host_expr = f"nullif(regexp_extract(lower(trim(string(`{source_col}`))), r'{host_pattern}', 1), '') AS host"
    metadata_columns = exprs(
        "bigint(doc_id) AS doc_id", f"xxhash64({TEXT_EXPR}) AS text_hash", host_expr
    )
    return docs.select(*metadata_columns, metrics.alias("measures")).select(
        *DOC_KEY_COLUMNS, "host", "measures.*"
    )
