"""Quality filtering by weak supervision, using only SQL functions.

Each rule is a labelling function that votes good or bad, or abstains. No labels are needed:
expectation-maximisation estimates each rule's class-conditional vote probabilities from the agreement between
rules (Dawid and Skene, 1979). Texts are filtered on their posterior probability of being good, so a single
unreliable rule cannot veto a text.

The model is fitted only on the document count per vote pattern. Spark aggregates these counts over the full
corpus, producing at most ``3 ** len(rules)`` rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyward.functions.expressions import double_literal, named_columns, named_struct
from tallyward.llm.frames import (
    NOT_SPACE,
    SPACE,
    with_columns_evaluated_once,
    wrap_rows_with_key,
    select_keyed_texts,
    select_texts,
)
from tallyward.operators.relational import broadcast_if_small
from tallyward.sources.scratch import materialize

BAD, ABSTAIN, GOOD = -1, 0, 1
MAX_RULES = 10

_REPEAT_NGRAM_SIZE = 5
_PLAIN_WORD_PATTERN = r"\p{P}?\p{L}[\p{L}\p{M}\x27’-]*+\p{P}?"
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-7
_BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates over :func:`compute_text_statistics` columns. The rule abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    @property
    def vote(self) -> str:
        """The SQL expression for the rule's vote."""
        return f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"


DEFAULT_RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.9 * word_chars",
    ),
    Rule("lower_case", bad="n_lower < 0.6 * n_letters"),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.7 * n_words",
        good="n_plain_words > 0.85 * n_words",
    ),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(
        "sentences",
        bad="n_words NOT BETWEEN 2 * n_sentences AND 100 * (n_sentences + 1)",
    ),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.15 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each rule's vote probabilities given a good or bad text."""

    prior: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return the log-likelihood ratio of a vote, good versus bad."""
        return math.log(self.on_good[rule_index][vote] / self.on_bad[rule_index][vote])

    def accuracy(self, rule_index: int) -> float:
        """Return a rule's estimated accuracy, excluding abstentions."""
        given_good = self.on_good[rule_index]
        given_bad = self.on_bad[rule_index]
        p_correct = self.prior * given_good[GOOD] + (1 - self.prior) * given_bad[BAD]
        return p_correct / (
            p_correct
            + self.prior * given_good[BAD]
            + (1 - self.prior) * given_bad[GOOD]
        )

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a text is good given its votes."""
        odds = (
            self.prior
            / (1 - self.prior)
            * math.exp(sum(self.evidence(*vote) for vote in enumerate(votes)))
        )
        return odds / (1 + odds)

    def posterior_sql(self, vote_columns: Sequence[str]) -> str:
        """Build a SQL expression that computes :meth:`posterior` from the given vote columns."""
        terms = [double_literal(math.log(self.prior / (1 - self.prior)))]
        for rule_index, column in enumerate(vote_columns):
            log_ratios = ", ".join(
                double_literal(self.evidence(rule_index, vote))
                for vote in (BAD, ABSTAIN, GOOD)
            )
            terms.append(f"array({log_ratios})[{column} + 1]")
        return f"1 / (1 + exp(-({' + '.join(terms)})))"


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and text statistics for each input row. All counts are 0 for null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored;
    ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts words covered by a 5-gram
    that occurs more than once, compared by 64-bit hash. ``n_plain_words`` counts alphabetic words with at most
    one punctuation mark on each side.
    """
    return _compute_text_counts(select_texts(documents), "doc_id")


def _compute_text_counts(texts: DataFrame, key_column: str) -> DataFrame:
    tokenized = with_columns_evaluated_once(
        texts,
        words=r"array_remove(split(regexp_replace(text, r'[\x09-\x0D]', ' '), ' '), '')",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE r'{NOT_SPACE}')",
    )
    ngram_count = f"size(words) - {_REPEAT_NGRAM_SIZE - 1}"
    ngram_hashes = f"transform(sequence(1, {ngram_count}), place -> xxhash64(slice(words, place, {_REPEAT_NGRAM_SIZE})))"
    tokenized = with_columns_evaluated_once(
        tokenized, runs=f"if({ngram_count} < 1, array(), {ngram_hashes})"
    )
    sorted_ngrams = "sort_array(transform(runs, (run, place) -> struct(run, place)))"
    tokenized = with_columns_evaluated_once(
        tokenized,
        sorted=f"if(size(array_distinct(runs)) = size(runs), array(), {sorted_ngrams})",
    )
    is_duplicate = (
        "entry.run = get(sorted, at - 1).run OR entry.run = get(sorted, at + 1).run"
    )
    tokenized = with_columns_evaluated_once(
        tokenized,
        repeats=f"sort_array(filter(sorted, (entry, at) -> {is_duplicate}).place)",
    )
    newly_covered = f"transform(repeats, (place, at) -> least(place - get(repeats, at - 1), {_REPEAT_NGRAM_SIZE}))"

    def count_chars_sql(char_class: str) -> str:
        return f"length(text) - length(regexp_replace(text, r'[{char_class}]+', ''))"

    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": count_chars_sql("#*$%&|<>"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
        "n_lines": "size(lines)",
        "n_letters": count_chars_sql(r"\p{L}\p{M}"),
        "n_lower": count_chars_sql(r"\p{Ll}\p{Lo}\p{M}"),
        "n_plain_words": f"regexp_count(text, r'(?<!{NOT_SPACE}){_PLAIN_WORD_PATTERN}(?!{NOT_SPACE})')",
        "n_sentences": rf"regexp_count(text, r'[.!?](?:{SPACE}|\z)')",
    }
    return tokenized.select(
        key_column,
        *named_columns(
            **{name: f"bigint({expr})" for name, expr in count_exprs.items()}
        ),
    )


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, threshold: float = 0.5
) -> DataFrame:
    """Return :func:`compute_text_statistics` plus ``votes``, ``base_failed``, ``probability`` and ``kept``.

    Texts with fewer than ten words (including null and empty texts) or more than 20% repeated words fail
    regardless of the votes and are excluded from model fitting. Other texts are kept if their probability is at
    or above the threshold. Duplicate rows are counted and returned individually.
    """
    return _apply_quality_rules(compute_text_statistics(documents), rules, threshold)


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the full rows that pass :func:`evaluate_quality`. Rows sharing an id are evaluated on their own text."""
    evaluated = _apply_quality_rules(
        _compute_text_counts(select_keyed_texts(documents), "row_key"), rules, threshold
    )
    rejected_keys = broadcast_if_small(
        evaluated.filter("NOT kept").select("row_key").distinct()
    )
    return (
        wrap_rows_with_key(documents)
        .join(rejected_keys, "row_key", "left_anti")
        .select("document.*")
    )


def _apply_quality_rules(
    statistics: DataFrame, rules: Sequence[Rule], threshold: float
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be between 1 and {MAX_RULES} rules.")
    vote_columns = named_columns(
        votes=named_struct(**{rule.name: rule.vote for rule in rules}),
        base_failed=_BASE_FAILURE_CONDITION,
    )
    with_votes = materialize(statistics).select("*", *vote_columns)
    pattern_counts = (
        with_votes.filter("NOT base_failed").groupBy("votes").count().collect()
    )
    model = fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )
    scored = with_votes.select(
        "*",
        *named_columns(
            probability=model.posterior_sql([f"votes.`{rule.name}`" for rule in rules])
        ),
    )
    return scored.select(
        "*",
        *named_columns(
            kept=f"NOT base_failed AND probability >= {double_literal(threshold)}"
        ),
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the document count per vote pattern.

    Posteriors are initialized by majority vote, which also determines which latent class is the good one.
    """
    pattern_counts = dict(sorted(pattern_counts.items()))
    posteriors = {votes: float(sum(votes) >= 0) for votes in pattern_counts}
    for _ in range(_MAX_ITERATIONS):
        good_counts = {
            votes: count * posteriors[votes] for votes, count in pattern_counts.items()
        }
        bad_counts = {
            votes: count - good_counts[votes] for votes, count in pattern_counts.items()
        }
        prior = (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2)
        model = LabelModel(
            prior,
            _estimate_vote_probabilities(good_counts, num_rules, GOOD),
            _estimate_vote_probabilities(bad_counts, num_rules, BAD),
        )
        previous, posteriors = posteriors, {
            votes: model.posterior(votes) for votes in pattern_counts
        }
        if all(
            abs(posteriors[votes] - previous[votes]) < _CONVERGENCE_TOLERANCE
            for votes in pattern_counts
        ):
            break
    return model


def _estimate_vote_probabilities(
    pattern_weights: Mapping[tuple[int, ...], float], num_rules: int, label: int
) -> list[dict[int, float]]:
    """Estimate each rule's vote probabilities for one class. Pseudocounts favouring the correct vote prevent zeros."""
    vote_counts = [{label: 1.0, ABSTAIN: 1.0, -label: 0.25} for _ in range(num_rules)]
    for votes, weight in pattern_weights.items():
        for counts, vote in zip(vote_counts, votes):
            counts[vote] += weight
    return [
        {vote: weight / sum(counts.values()) for vote, weight in counts.items()}
        for counts in vote_counts
    ]
