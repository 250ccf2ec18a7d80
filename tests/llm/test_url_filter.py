"""Test URL filtering and association rule mining. All URLs in this module are synthetic."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest

from barwright.llm import queries
from barwright.llm.association import MiningConfig
from barwright.llm.url_filter import apply_url_rules, classify_urls, mine_url_rules
from tests.building import make_df, override_skew_threshold, values
from tests.llm.corpus import PAGES_SCHEMA, with_conflicting_columns

# Unless a test expects the warning, its rules must come from FP-growth.
pytestmark = pytest.mark.filterwarnings("error:too many frequent sets")

LABELLED_URLS_SCHEMA = "url string, verdict string"


def tokenize_url(url: str) -> set[str]:
    host, path, query = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url.lower()).groups()
    host, _, tld = host.rpartition(".")
    components = {"host": host, "path": path, "query": query}.items()
    tokens = {
        f"{component}:{word}"
        for component, text in components
        for word in re.findall(r"[^\W_]+", text)
    }
    return tokens | {f"tld:{tld}"}


def brute_force_minimal_rules(
    examples: dict[str, str], config: MiningConfig, longest: int = 99
) -> set[tuple]:
    """Enumerate frequent itemsets and return minimal rules as (confidence, support, -length, verdict, tokens)."""
    min_count = max(config.min_support * len(examples) - 1e-6, config.min_examples)
    urls_by_token = defaultdict(set)
    for url in examples:
        for token in tokenize_url(url):
            urls_by_token[token].add(url)
    frequent_tokens = [
        token for token, urls in urls_by_token.items() if len(urls) >= min_count
    ]
    urls_by_itemset, verdict_counts = {(): set(examples)}, {}
    for _ in range(longest):
        urls_by_itemset = {
            (*itemset, token): matching_urls
            for itemset, urls in urls_by_itemset.items()
            for token in frequent_tokens
            if (token,) > itemset[-1:]
            and len(matching_urls := urls & urls_by_token[token]) >= min_count
        }
        verdict_counts |= {
            itemset: Counter(map(examples.get, urls))
            for itemset, urls in urls_by_itemset.items()
        }
    return {
        (
            support_count / counts.total(),
            support_count / len(examples),
            -len(itemset),
            verdict,
            itemset,
        )
        for itemset, counts in verdict_counts.items()
        for verdict, support_count in counts.items()
        if support_count >= min_count
        and support_count / counts.total() >= config.min_confidence
        and not all(token.startswith("tld:") for token in itemset)
        and all(
            verdict_counts[subset].total()
            > max(counts.total(), verdict_counts[subset][verdict])
            for subset in combinations(itemset, len(itemset) - 1)
            if subset
        )
    }


def collect_mined_rules(
    spark, examples: dict[str, str], config: MiningConfig
) -> set[tuple]:
    """Mine rules and expand each into every combination of the tokens its items represent."""
    rows = [*examples.items()] * 2 + [(None, "block"), ("a://b", None)]
    rules, vocabulary = mine_url_rules(
        make_df(spark, LABELLED_URLS_SCHEMA, rows), config
    )
    tokens_by_item = defaultdict(list)
    for token, item in vocabulary.collect():
        tokens_by_item[item].append(token)
    return {
        (confidence, support, -len(items), verdict, tuple(sorted(tokens)))
        for items, verdict, confidence, support in rules.collect()
        for tokens in product(*map(tokens_by_item.get, items))
    }


def assert_judged_by_best_rule(row, url: str, rules: set[tuple]) -> None:
    url_tokens = tokenize_url(url)
    matching_rules = [rule for rule in rules if url_tokens.issuperset(rule[4])]
    if not matching_rules:
        assert (row.verdict, row.mined_tokens, row.confidence) == ("allow", None, None)
        return
    best_rule = max(matching_rules)
    assert (
        row.confidence,
        *best_rule[1:3],
        row.verdict,
        tuple(sorted(row.mined_tokens)),
    ) in matching_rules
    assert (row.confidence, row.verdict) == (best_rule[0], best_rule[3])


def test_longest_matching_explicit_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "http://planet/": ("planet", "/", None, None),
        "/go?to=http://É.org/fr/a\nb://c": (
            "É.org",
            "/fr/a\nb://c",
            "org/fr/",
            "allow",
        ),
        "example.com/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_url_rules(
        make_df(spark, PAGES_SCHEMA, enumerate(cases)), queries.URL_RULES
    )
    assert values(result_df, "host", "path", "rule", "verdict", by=["page_id"]) == list(
        cases.values()
    )


def test_rare_token_determines_verdict_in_long_url_template(spark):
    template = "http://www.{}.example.com/en/news/index.html?utm_source=feed&utm_medium=rss&page={}"
    labelled_urls = [(template.format("casino", n), "block") for n in range(6)]
    labelled_urls += [(template.format(f"site{n}", n), "allow") for n in range(200)]
    pages = make_df(spark, PAGES_SCHEMA, [(1, template.format("casino", 999))])
    result_df = classify_urls(
        pages, [], make_df(spark, LABELLED_URLS_SCHEMA, labelled_urls)
    )
    assert values(result_df, "verdict", "mined_tokens") == [("block", ["host:casino"])]


@pytest.mark.parametrize("max_rows", [10**6, 40])
def test_mined_rules_and_verdicts_match_brute_force_for_any_rule_length(
    spark, max_rows
):
    rng = random.Random(0)
    examples = {}
    config = MiningConfig(min_confidence=0.8)
    for host_id in range(300):
        words = rng.sample("abcdefghi", 5)
        is_blocked = set("abcd") <= set(words) or "i" in words or rng.random() < 0.02
        words += ["menu", "index"] if host_id % 4 else ["menu"]
        url = f"http://h{host_id}.{'net' if is_blocked and host_id % 3 else 'org'}/{'/'.join(words)}"
        examples[url] = "block" if is_blocked else "allow"
    expected = brute_force_minimal_rules(examples, config)
    assert {-1, -3, -6} <= {rule[2] for rule in expected}
    urls = [*examples, "http://x.net/", "http://x.com/d/c/b/a"]
    with override_skew_threshold(spark, max_rows):
        assert collect_mined_rules(spark, examples, config) == expected
        labelled_df = make_df(spark, LABELLED_URLS_SCHEMA, examples.items())
        for row in classify_urls(
            make_df(spark, PAGES_SCHEMA, enumerate(urls)), [], labelled_df, config
        ).collect():
            assert_judged_by_best_rule(row, urls[row.page_id], expected)


def test_long_templates_with_mixed_labels_collapse_to_one_item_each(spark):
    def make_url(host_id: int, template_names: str, num_words: int) -> str:
        path = "/".join(
            f"{name}{word_id}"
            for name in template_names
            for word_id in range(num_words)
        )
        return f"http://h{host_id}.org/{path}"

    rng = random.Random(1)
    templates_per_url = ["".join(sorted(rng.sample("abcde", 3))) for _ in range(80)]
    short_examples, long_examples = (
        {
            make_url(n, names, num_words): "block" if "ab" in names else "allow"
            for n, names in enumerate(templates_per_url)
        }
        for num_words in (1, 400)
    )
    rules, vocabulary = mine_url_rules(
        make_df(spark, LABELLED_URLS_SCHEMA, long_examples.items())
    )
    expected = [
        (list(rule[4]), rule[3], *rule[:2])
        for rule in brute_force_minimal_rules(short_examples, MiningConfig())
    ]
    assert (
        values(rules, "items", "verdict", "confidence", "support")
        == sorted(expected)
        != []
    )
    assert vocabulary.where("item = 'path:a0'").count() == 400


def test_itemset_explosion_warns_and_returns_all_short_rules(spark):
    rng, examples = random.Random(2), {}
    for host_id in range(300):
        words = rng.sample(range(160), 80)
        verdict = "block" if {0, 1} <= set(words) or rng.random() < 0.2 else "allow"
        examples[f"http://h{host_id}.org/{'/'.join(map(str, words))}"] = verdict
    with pytest.raises(UserWarning, match="rules of any length"):
        collect_mined_rules(spark, examples, MiningConfig())
    with pytest.warns(UserWarning, match="at most 2 items"):
        actual = collect_mined_rules(spark, examples, MiningConfig(max_items=2))
    assert (
        actual
        == brute_force_minimal_rules(examples, MiningConfig(), longest=2)
        != set()
    )


def test_mines_long_rules_when_input_contains_very_long_url(spark):
    rng, examples = random.Random(3), {}
    for host_id in range(100):
        words = rng.sample("abcdef", 4)
        verdict = "block" if set("abc") <= set(words) else "allow"
        examples[f"http://h{host_id}.org/{'/'.join(words)}"] = verdict
    for word_id, copy_index in product(range(320), range(6)):
        examples[f"http://s{word_id}x{copy_index}.org/w{word_id}"] = (
            "allow" if copy_index else "block"
        )
    examples["http://all.org/" + "/".join(f"w{word_id}" for word_id in range(320))] = (
        "allow"
    )
    config = MiningConfig(min_support=0.001)
    expected = brute_force_minimal_rules(examples, config)
    assert ("path:a", "path:b", "path:c") in {rule[4] for rule in expected}
    with pytest.warns(UserWarning, match="too many frequent sets"):
        assert collect_mined_rules(spark, examples, config) == expected


def test_explicit_rules_override_mined_rules_and_edge_case_rows_are_allowed(spark):
    long_path = "/".join(f"step{i}" for i in range(3000))
    labelled_urls = [
        (f"http://casino.s{n}.test/{long_path}", "block") for n in range(6)
    ]
    labelled_urls += [(f"http://casino.t{n}.test/", "block") for n in range(6)]
    labelled_urls += [(f"http://news.s{n}.test/", "allow") for n in range(6)]
    rows = [
        (1, "http://casino.org/fr/"),
        *[(2, "http://casino.org/en/")] * 2,
        (3, "http://a.com/"),
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [*rows, (None, None), (4, "")])
    )
    result_df = classify_urls(
        pages, queries.URL_RULES, make_df(spark, LABELLED_URLS_SCHEMA, labelled_urls)
    )
    assert values(result_df, "page_id", "verdict", "mined_tokens", by=["page_id"]) == [
        *[(None, "allow", None), (1, "allow", None)],
        *[(2, "block", ["host:casino"])] * 2,
        *[(3, "allow", None), (4, "allow", None)],
    ]


def test_url_verdicts_query_matches_brute_force(spark, large_dataset):
    pages = pq.read_table(f"{large_dataset}/pages.parquet").to_pydict()
    urls = dict(zip(pages["page_id"], pages["url"]))
    explicit_rule_by_url = {}
    url_parts = {
        url: re.search(r"://([^/?#]*)([^?#]*)", url).groups() for url in urls.values()
    }
    for rule in sorted(queries.URL_RULES, key=lambda rule: len(rule.host + rule.path)):
        for url, (host, path) in url_parts.items():
            if f".{host.lower()}".endswith(f".{rule.host}") and path.startswith(
                rule.path
            ):
                explicit_rule_by_url[url] = rule
    mined_rules = brute_force_minimal_rules(
        {url: rule.verdict for url, rule in explicit_rule_by_url.items()},
        MiningConfig(),
    )
    actual = queries.url_verdicts(spark, large_dataset).collect()
    assert sorted(row.page_id for row in actual) == sorted(urls)
    assert any(row.mined_tokens for row in actual)
    for row in actual:
        url = urls[row.page_id]
        assert (row.host, row.path) == (url_parts[url][0].lower(), url_parts[url][1])
        if rule := explicit_rule_by_url.get(url):
            assert (row.rule, row.verdict) == (rule.host + rule.path, rule.verdict)
        else:
            assert row.rule is None
            assert_judged_by_best_rule(row, url, mined_rules)


def test_rejects_invalid_mining_config():
    with pytest.raises(ValueError, match="min_support"):
        MiningConfig(min_support=0)
