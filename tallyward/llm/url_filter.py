"""URL filtering with explicit allow and block rules, falling back to logistic regression when no rule matches.

The model uses hashed character n-grams of the host and path, so it generalizes to unseen URLs that resemble
the blocked examples.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from tallyward.functions.expressions import (
    double_literal,
    named_columns,
    quoted,
    named_struct,
)
from tallyward.llm.frames import with_columns_evaluated_once
from tallyward.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)
_NUM_FEATURES = 2**16


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lowercase ``host``, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}.")

    @property
    def name(self) -> str:
        """The rule name shown in the output, such as ``example.org/news/``."""
        return self.host + self.path

    @property
    def fits(self) -> str:
        """The SQL predicate that matches this rule against the ``host`` and ``path`` columns."""
        return f"endswith(concat('.', host), {quoted('.' + self.host)}) AND startswith(path, {quoted(self.path)})"


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each input row.

    The host follows the first ``://`` and is ASCII-lowercased; the path extends from there to the query or
    fragment. Both are empty if the URL is null or has no ``://``. The longest matching rule applies, and block
    rules win ties. If no rule matches, a URL is blocked when its probability exceeds the threshold.

    ``labels`` has ``url`` and the boolean ``blocked``; rows with a null in either are ignored. If all examples
    belong to one class, the model always predicts that class. With no examples, it allows everything.
    """
    classified = _with_url_verdict(
        pages.select("page_id", "url"), labels, rules, threshold
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def drop_blocked(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return the full rows whose ``url`` is allowed by :func:`classify_urls`, without shuffling the pages."""
    classified = _with_url_verdict(
        pages.select("url", *named_columns(page="struct(*)")), labels, rules, threshold
    )
    return classified.filter(col("verdict") == ALLOW).select("page.*")


def _with_url_verdict(
    pages: DataFrame, labels: DataFrame, rules: Sequence[UrlRule], threshold: float
) -> DataFrame:
    examples = labels.select("url", *named_columns(label="double(blocked)")).dropna()
    examples = materialize(_with_features(examples).select("features", "label"))
    featurized = _with_features(pages)
    classes = examples.agg(collect_set("label")).first()[0]
    if len(classes) < 2:
        scored = featurized.withColumn(
            "block_probability", lit(max(classes, default=0.0))
        )
    else:
        scored = (
            _fit_url_classifier(examples)
            .transform(featurized)
            .withColumn("block_probability", vector_to_array("probability")[1])
        )
    model_verdict = f"if(block_probability > {double_literal(threshold)}, {quoted(BLOCK)}, {quoted(ALLOW)})"
    return scored.select(
        "*", *named_columns(fitting=_first_matching_rule(rules))
    ).select(
        "*",
        *named_columns(
            rule="fitting.rule", verdict=f"coalesce(fitting.verdict, {model_verdict})"
        ),
    )


def _first_matching_rule(rules: Sequence[UrlRule]) -> str:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    cases = [
        f"WHEN {rule.fits} THEN {named_struct(rule=quoted(rule.name), verdict=quoted(rule.verdict))}"
        for rule in sorted_rules
    ]
    no_match = named_struct(rule="string(NULL)", verdict="string(NULL)")
    return f"CASE {' '.join(cases)} ELSE {no_match} END" if cases else no_match


def _with_features(urls: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and hashed n-gram ``features``. Host and path n-grams use separate namespaces."""
    host, path = (
        f"coalesce(regexp_extract(url, '{_HOST_PATH_PATTERN}', {group}), '')"
        for group in (1, 2)
    )
    lower_host = (
        f"translate({host}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    parsed = with_columns_evaluated_once(urls, host=lower_host, path=path)
    ngram_exprs = (
        f"transform(regexp_extract_all(concat('^', lower({part}), '$'), '(?s)(?=(.{{{length}}}))', 1),"
        f" gram -> concat('{part}:', gram))"
        for part in ("host", "path")
        for length in _NGRAM_SIZES
    )
    hasher = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hasher.transform(
        parsed.select("*", *named_columns(grams=f"concat({', '.join(ngram_exprs)})"))
    )


def _fit_url_classifier(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression without standardization, since scaling binary features would overweight rare n-grams."""
    return LogisticRegression(
        regParam=0.01, standardization=False, maxIter=40, tol=1e-4
    ).fit(examples)
