"""Filter URLs with explicit allow/block rules, falling back to a weighted term blocklist."""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from waypost.llm.tasks import add_columns, rows_to_batch
from waypost.llm.words import as_strings

ALLOW, BLOCK = "allow", "block"
# Rules and terms are broadcast, so their combined count is capped.
MAX_ENTRIES = 1_000_000

# Terms that are enough on their own to flag adult, gambling, pharma spam or piracy sites.
STRICT_TERMS = (
    "camgirl",
    "casino",
    "cheap pills",
    "cialis",
    "free bets",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "spam farm",
    "viagra",
    "warez",
    "xxx",
)
# Weighted terms that are common on such sites but harmless in isolation.
SOFT_TERMS = (
    ("ads", 1.0),
    ("adult", 1.5),
    ("bet", 1.0),
    ("bets", 1.0),
    ("betting", 1.5),
    ("bonus", 1.0),
    ("cams", 1.0),
    ("cheap", 0.5),
    ("crack", 1.0),
    ("dating", 1.0),
    ("escort", 1.5),
    ("free", 0.5),
    ("hot", 0.5),
    ("jackpot", 1.5),
    ("loans", 1.0),
    ("nude", 1.5),
    ("payday", 1.5),
    ("pills", 1.5),
    ("poker", 1.5),
    ("sex", 1.5),
    ("slots", 1.0),
    ("spam", 1.5),
    ("torrent", 1.5),
    ("track", 1.0),
    ("win", 0.5),
    ("x", 0.5),
)

_HOST_AND_PATH = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SEPARATORS = re.compile(r"[\W_]+")
_VERDICT_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "path": pa.string(),
        "rule": pa.string(),
        "verdict": pa.string(),
        "strict_hits": pa.int64(),
        "soft_hits": pa.int64(),
        "soft_weight": pa.float64(),
    }
)


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks a URL on any strict term, or on distinct soft terms that meet both thresholds."""

    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[tuple[str, float], ...] = SOFT_TERMS
    min_soft_hits: int = 2
    min_soft_weight: float = 2.0


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule] = (),
    vocabulary: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Add ``host, path, rule, verdict, strict_hits, soft_hits, soft_weight`` for each ``url``.

    The host is parsed after the first ``://`` and ASCII-lowercased; the path runs from the host to
    the query or fragment. The longest matching rule wins, with ties going to the longer host and
    then to ``block``. If no rule matches, ``vocabulary`` determines the verdict. Its terms are
    matched against the full percent-decoded, lowercased URL. Each term counts once, and only where
    it is not adjacent to a letter.

    A URL that is null or lacks ``://`` gets an empty host and path and no rule; null and empty URLs
    are allowed. All rows are preserved, including long and duplicate URLs. Other columns pass
    through unless they share a name with an output column.
    """
    classifier_bc = pages.sparkSession.sparkContext.broadcast(
        _UrlClassifier(list(rules), vocabulary)
    )

    def classify_batch(urls: pa.Array) -> pa.RecordBatch:
        return rows_to_batch(
            map(classifier_bc.value.judge, as_strings(urls)), _VERDICT_SCHEMA
        )

    return add_columns(pages, ["url"], classify_batch, _VERDICT_SCHEMA)


def _normalize_for_matching(text: str) -> str:
    return _SEPARATORS.sub(" ", unquote(text).lower()).strip()


class _UrlClassifier:
    def __init__(self, rules: list[UrlRule], vocabulary: TermBlocklist):
        if len(rules) + len(vocabulary.strict) + len(vocabulary.soft) > MAX_ENTRIES:
            raise ValueError(f"at most {MAX_ENTRIES} rules and terms can be broadcast")
        if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
            raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
        self._vocabulary = vocabulary
        self._paths: dict[str, dict[str, str]] = {}
        for verdict, host, path in sorted(
            rules, key=lambda rule: rule.verdict == BLOCK
        ):
            self._paths.setdefault(host.translate(_LOWER_ASCII), {})[path] = verdict
        self._most_labels = max(
            (host.count(".") + 1 for host in self._paths), default=0
        )
        self._strict = {_normalize_for_matching(term) for term in vocabulary.strict}
        self._weights = {
            _normalize_for_matching(term): weight for term, weight in vocabulary.soft
        }
        self._automaton = ahocorasick.Automaton()
        for term in sorted({*self._strict, *self._weights}):
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def judge(self, url: str) -> tuple:
        url_match = _HOST_AND_PATH.search(url)
        host, path = (
            (url_match[1].translate(_LOWER_ASCII), url_match[2])
            if url_match
            else ("", "")
        )
        terms = self._terms(url)
        strict_hits = terms & self._strict
        soft_hits = sorted(terms - self._strict)
        soft_weight = sum(self._weights[term] for term in soft_hits)
        blocklist = self._vocabulary
        is_blocked = (
            strict_hits
            or len(soft_hits) >= blocklist.min_soft_hits
            and soft_weight >= blocklist.min_soft_weight
        )
        fallback = None, BLOCK if is_blocked else ALLOW
        matching_rules = self._fitting_rules(host, path)
        rule, verdict = max(
            matching_rules, key=lambda candidate: len(candidate[0]), default=fallback
        )
        return host, path, rule, verdict, len(strict_hits), len(soft_hits), soft_weight

    def _fitting_rules(self, host: str, path: str) -> Iterator[tuple[str, str]]:
        labels = host.split(".")
        for num_labels in range(min(len(labels), self._most_labels), 0, -1):
            domain = ".".join(labels[-num_labels:])
            for prefix, verdict in self._paths.get(domain, {}).items():
                if path.startswith(prefix):
                    yield domain + prefix, verdict

    def _terms(self, url: str) -> set[str]:
        text = f" {_normalize_for_matching(url)} "
        hits = self._automaton.iter(text) if len(self._automaton) else ()
        return {
            term
            for end_index, term in hits
            if not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        }
