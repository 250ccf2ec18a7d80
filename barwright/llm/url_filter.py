"""URL filtering with explicit host and path rules, falling back to mined association rules."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from barwright.llm.association import MinedRules, MiningConfig, match_rules, mine_rules
from barwright.llm.rows import materialize_with_row_ids
from barwright.plans.joins import salted_join
from barwright.plans.scratch import materialize


class UrlRule(NamedTuple):
    """An allow or block rule for the path prefix ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``."""
    return _ascii_lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return _part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Split a URL's host, path and query into distinct prefixed tokens, such as ``path:casino``.

    The last label of the host, its top-level domain, is one token such as ``tld:com``.
    """
    host = regexp_replace(extract_host(url), r"\.?(:[0-9]*+)?\z", "")
    tld = substring_index(host, ".", -1)
    components = {
        "host": left(host, length(host) - length(tld)),
        "path": _ascii_lower(_part(url, 2)),
        "query": _ascii_lower(_part(url, 3)),
    }

    def extract_tokens(
        prefix: str, text: Column, pattern: str = r"[\p{L}\p{N}]+"
    ) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 0)
        return transform(matches, lambda token: concat(lit(f"{prefix}:"), token))

    tokens = (extract_tokens(prefix, text) for prefix, text in components.items())
    return array_distinct(concat(*tokens, extract_tokens("tld", tld, "(?s).+")))


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, and the matching ``rule`` and ``verdict``.

    The longest match wins, with ties broken by list order. With no match, the last two are null.
    """
    host = col("host")
    path = col("path")
    match_schema = "struct<rule: string, verdict: string>"
    match_exprs = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(match_schema),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    url = col("url").cast("string")
    return (
        pages.select(
            "page_id",
            url,
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
        )
        .withColumn("listed", coalesce(*match_exprs, lit(None).cast(match_schema)))
        .select("page_id", "url", "host", "path", "listed.*")
    )


def mine_url_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> MinedRules:
    """Mine association rules from all tokens of each ``url`` and its ``verdict``.

    Rows with a null in either column are dropped, and pairs are deduplicated. A top-level domain
    may refine a rule, but is too weak a signal to form a rule by itself.
    """
    pairs = labelled_urls.select("url", "verdict").dropna().distinct()
    examples = pairs.select(tokenize_url(col("url")).alias("tokens"), "verdict")
    return mine_rules(
        materialize_with_row_ids(examples), config, col("token").startswith("tld:")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labelled_urls: DataFrame | None = None,
    config: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Allow or block each page by its ``url``.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, plus
    ``mined_tokens`` and ``confidence`` if a mined rule applied. Explicit rules take precedence,
    then the best rule mined from ``labelled_urls`` (``url``, ``verdict``). Unmatched URLs are
    allowed. Without ``labelled_urls``, the URLs matched by explicit rules are the training data,
    which generalises those rules to similar URLs.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Long URLs are
    not truncated; see :class:`MiningConfig` if many labelled URLs are long. Ties between mined
    rules resolve to block. Duplicate rows get the same verdict. Other columns are ignored, and
    empty input gives empty output.
    """
    join_key = unhex(sha2(coalesce("url", lit("")), 256))
    rule_results = materialize(
        apply_url_rules(pages, rules).withColumn("key", join_key)
    )
    mined_rules = mine_url_rules(
        rule_results if labelled_urls is None else labelled_urls, config
    )
    unmatched = rule_results.where("rule is null").select(
        "key", tokenize_url(col("url")).alias("tokens")
    )
    matches = materialize(
        match_rules(unmatched, mined_rules).withColumnRenamed("verdict", "mined")
    )
    return salted_join(rule_results, matches, "key").selectExpr(
        *("page_id", "host", "path", "rule"),
        "coalesce(verdict, mined, 'allow') as verdict",
        "tokens as mined_tokens",
        "confidence",
    )


def _part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
