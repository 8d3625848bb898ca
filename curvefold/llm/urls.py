"""Column expressions for parsing URLs and matching them against allow and block rules."""

import re
import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. Callers may pass a more complete list.
COMPOUND_SUFFIXES = frozenset(
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au com.br com.cn co.in co.jp ne.jp or.jp "
    "co.kr com.mx co.nz com.tr com.tw co.za".split()
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_END_PATTERN = r"\A[0-9]*+\z|\]\z"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first '://' to '/', '?' or '#'; '' if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, up to '?' or '#'. Return '' if the URL is null or has no '://'."""
    return _extract_url_part(url, 2)


def normalise_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot from a host, as they do not identify the site."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def extract_domain_and_suffix(
    host: Column, suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Return the registered domain and public suffix of a normalised host.

    The suffix is the longest match in ``suffixes``, falling back to the last label. A host that
    looks like an IP address is returned as its own domain, with an empty suffix. That check uses
    only the last label, so a domain never maps to two suffixes.
    """
    domain = F.substring_index(host, ".", -2)
    suffix = F.substring_index(host, ".", -1)
    for n_labels in sorted({known_suffix.count(".") + 1 for known_suffix in suffixes}):
        candidate = F.substring_index(host, ".", -n_labels)
        is_known = candidate.isin(*sorted(suffixes))
        domain = F.when(
            is_known, F.substring_index(host, ".", -n_labels - 1)
        ).otherwise(domain)
        suffix = F.when(is_known, candidate).otherwise(suffix)
    is_ip = F.substring_index(host, ".", -1).rlike(_IP_ADDRESS_END_PATTERN)
    return F.when(is_ip, host).otherwise(domain), F.when(is_ip, "").otherwise(suffix)


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, on paths with a prefix: 'example.net/en/'."""

    verdict: str
    pattern: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def host(self) -> str:
        return re.match("[^/]*", self.pattern)[0].lower()

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.pattern[len(self.host) :])


def match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the ``pattern`` and ``verdict`` of the longest matching rule, or null if none match.

    Ties are broken by the longer host, then in favour of block rules. All rules are compiled into
    a single expression, which is suitable for up to a few hundred rules.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.pattern), len(rule.host), rule.verdict)
    )
    best_match = F.when(
        F.lit(False), F.lit(None).cast("STRUCT<pattern: STRING, verdict: STRING>")
    )
    for rule in reversed(sorted_rules):
        rule_struct = F.struct(
            F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(rule.fits(host, path), rule_struct)
    return best_match
