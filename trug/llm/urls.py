"""Spark expressions for parsing URLs and matching hand-written allow and block rules."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

# Second-level labels that form a public suffix under a country-code TLD, as in co.uk.
COUNTRY_SECOND_LEVELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_OR_ROOT = r"(?s)\A.*@|\.?(:[0-9]*)?\z"
_IP_ADDRESS = r"\A([0-9]+(\.[0-9]+){3}|\[.*\])\z"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains with the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict must be {ALLOW} or {BLOCK}")

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if ``://`` is missing."""
    return _extract_url_part(url, 2)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(host, _USER_PORT_OR_ROOT, "")


def extract_public_suffix(host: Column, public_suffixes: Sequence[str] = ()) -> Column:
    """Extract the public suffix of a normalized host. All IP addresses map to ``[ip]``."""
    n_labels = _suffix_labels(host, public_suffixes)
    return when(host.rlike(_IP_ADDRESS), "[ip]").otherwise(_last_labels(host, n_labels))


def extract_registered_domain(
    host: Column, public_suffixes: Sequence[str] = ()
) -> Column:
    """Extract a normalized host's public suffix plus one label. IP addresses are returned as is."""
    n_labels = _suffix_labels(host, public_suffixes) + 1
    return when(host.rlike(_IP_ADDRESS), host).otherwise(_last_labels(host, n_labels))


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block rules win ties."""
    case_expr = when(lit(False), lit(None).cast("STRUCT<name STRING, verdict STRING>"))
    for rule in sorted(rules, key=lambda r: (-len(str(r)), r.verdict != BLOCK, str(r))):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = struct(
            lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(host_matches & path.startswith(rule.path), result)
    return case_expr


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))


def _suffix_labels(host: Column, public_suffixes: Sequence[str]) -> Column:
    has_country_sld = host.rlike(
        rf"(\A|\.)({'|'.join(COUNTRY_SECOND_LEVELS)})\.[a-z]{{2}}\z"
    )
    n_labels = when(has_country_sld, 2).otherwise(1)
    for n in sorted({suffix.count(".") + 1 for suffix in public_suffixes} - {1}):
        suffixes = [suffix for suffix in public_suffixes if suffix.count(".") + 1 == n]
        n_labels = when(substring_index(host, ".", -n).isin(suffixes), n).otherwise(
            n_labels
        )
    return n_labels


def _last_labels(host: Column, n_labels: Column) -> Column:
    return call_function("substring_index", host, lit("."), -n_labels)
