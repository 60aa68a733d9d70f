"""Judging documents by how often their domain fails quality rules. Only built-in functions run.

A domain's failure rate is shrunk towards a beta prior fitted to all domains, so that a few bad
documents do not condemn a small domain, while a large one answers for its own record.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.corpus import WHITESPACE_CHARS, deduplicate_by_id, split_words
from waypost.operators.keyed import lookup
from waypost.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
# The prior weighs as much as between so few and so many documents.
_PRIOR_STRENGTH_BOUNDS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """The first two rules reject a document outright; all of them count against its domain."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3, 10)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        words = F.col("n_words")
        repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * words
        return (words < self.min_words) | repetitive

    def any_failed(self) -> Column:
        words = F.col("n_words")
        shortest, longest = self.mean_word_length
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * words)
            | (F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(shortest * words, longest * words)
        )


class BetaPrior(NamedTuple):
    alpha: float
    beta: float


def evaluate_document_quality(
    docs: DataFrame,
    domain: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """One row per document: ``doc_id, domain``, the counts of `text_counts`, and the verdicts.

    ``base_failed`` and ``rule_failed`` concern the document itself. ``host_failure_rate`` is the
    shrunk rate of its domain, which is ``host_blocked`` if that is strictly above the limit.
    ``kept`` means neither ``base_failed`` nor ``host_blocked``.

    A null or empty text has no words and fails; long texts count whole. A document without a
    domain has no rate and is judged alone. Ids follow `one_per_id`, other columns are ignored, and
    an empty table gives an empty result.
    """
    return _apply_quality_rules(deduplicate_by_id(_with_domain(docs, domain)), rules)


def drop_low_quality(
    docs: DataFrame,
    domain: Column | str = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """The documents that `judge_documents` keeps, with all their columns."""
    docs = deduplicate_by_id(docs)
    rejected = (
        _apply_quality_rules(_with_domain(docs, domain), rules)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return docs.join(materialize(rejected), "doc_id", "left_anti")


def _with_domain(docs: DataFrame, domain: Column | str) -> DataFrame:
    return docs.select("doc_id", "text", domain).toDF("doc_id", "text", "domain")


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    measured = materialize(
        docs.select("doc_id", "domain", F.inline(F.array(text_counts(F.col("text")))))
    ).withColumns(
        {"base_failed": rules.base_failed(), "rule_failed": rules.any_failed()}
    )
    hosts = materialize(
        measured.dropna(subset="domain")
        .groupBy("domain")
        .agg(
            F.count("*").alias("documents"), F.count_if("rule_failed").alias("failures")
        )
    )
    prior = fit_prior(hosts)
    rate = (F.col("failures") + prior.alpha) / (
        F.col("documents") + prior.alpha + prior.beta
    )
    blocked = F.zeroifnull("host_failure_rate") > rules.max_host_failure_rate
    judged = lookup(
        measured, hosts.select("domain", rate.alias("host_failure_rate")), ["domain"]
    )
    return judged.select(
        *measured.columns,
        "host_failure_rate",
        blocked.alias("host_blocked"),
        (~F.col("base_failed") & ~blocked).alias("kept"),
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta distribution to rows of ``documents, failures`` by the method of moments.

    The spread of the observed rates, less what chance alone would cause, gives the correlation of
    failures within a domain. The weaker that is, the stronger the prior.
    """
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    count, total, failed, squared_sizes, squared_rates = hosts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size**2),
        F.sum(failures**2 / size),
    ).first()
    weakest, strongest = _PRIOR_STRENGTH_BOUNDS
    mean = failed / total if count else 0.0
    strength = strongest
    if 1 < count < total and 0 < mean < 1:
        excess = (squared_rates - failed * mean) / (mean * (1 - mean)) - (count - 1)
        correlation = excess / (total - squared_sizes / total - (count - 1))
        if correlation > 0:
            strength = min(max(1 / correlation - 1, weakest), strongest)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def text_counts(text: Column) -> Column:
    """A struct of what the rules look at.

    ``n_words`` and the code points in them, ``word_chars``; ``n_symbols``; ``n_lines`` with a word
    and the ``n_dup_lines`` among them that equal an earlier one; and ``n_repeat_words``, the words
    under any three-word window that the text has more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _let(_repeated_windows(words), _count_covered_words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    return F.zip_with(F.array(split_words(text)), F.array(lines), counts)[0]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. Named inside a lambda, it would be evaluated for every element."""
    return F.transform(F.array(value), use)[0]


def _repeated_windows(words: Column) -> Column:
    """The sorted starts of the windows that occur twice or more.

    Sorting numbers, each a hash above a start, finds the suspects. Only those are spelt out.
    """

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(_WINDOW_WORDS)]

    def spell(number: Column) -> Column:
        start = number.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    numbers = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - _WINDOW_WORDS, F.lit(0))),
        lambda start: F.shiftleft(F.xxhash64(*window(start)), 31).bitwiseOR(start),
    )
    suspects = _filter_duplicates_by_key(
        numbers, lambda number: F.shiftright(number, 31)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(suspects, spell), lambda spelt: spelt["words"]
    )
    return F.sort_array(repeated["start"])


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The ``items`` whose ``key`` another has too, given that they sort by it first."""

    def keep_runs(ordered: Column) -> Column:
        def has_twin(item: Column, index: Column) -> Column:
            before, after = (key(F.get(ordered, index + step)) for step in (-1, 1))
            return (key(item) == before) | (key(item) == after)

        return F.filter(ordered, has_twin)

    return _let(F.sort_array(items), keep_runs)


def _count_covered_words(starts: Column) -> Column:
    added = F.transform(
        starts,
        lambda start, index: F.least(
            F.lit(_WINDOW_WORDS), start - F.get(starts, index - 1)
        ),
    )
    return F.aggregate(added, F.lit(0), lambda total, words: total + words)
