import numpy as np
import pytest
from pyspark.sql import functions as F

from curvefold.llm import jobs, jobs_sql
from curvefold.llm.reputation import HostReputation, classify_urls
from curvefold.llm.urls import (
    COMPOUND_SUFFIXES,
    UrlRule,
    match_longest_rule,
    extract_host,
    extract_path,
    extract_domain_and_suffix,
    normalise_host,
)
from tests.llm.support import by_id, table
from tests.support import assert_same_table, run_sql

# All URLs and hosts in this module are synthetic.
OUTCOMES_SCHEMA = "url STRING, good BOOLEAN"


def pages_of(host: str, n_good: int, n_bad: int) -> list[tuple[str, bool]]:
    return [(f"https://{host}/{i}", i < n_good) for i in range(n_good + n_bad)]


def test_parses_urls_and_matches_longest_rule(spark):
    expected = {
        None: ("", "", None),
        "example.net/en/": ("", "", None),
        "http://Example.NET/en/A?x=/y#z": ("example.net", "/en/A", "example.net/en/"),
        "http://www.example.net/EN/": ("www.example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://example.net?/en/": ("example.net", "", None),
        "x://É.org/fr/a\nb://c.net/": ("É.org", "/fr/a\nb://c.net/", "org/fr/"),
        "://magnet/": ("magnet", "/", None),
    }
    urls = table(spark, zip(expected), "url STRING")
    host = extract_host(F.col("url"))
    path = extract_path(F.col("url"))
    rule = match_longest_rule(jobs.URL_RULES, host, path)
    assert by_id(urls.select("url", host, path, rule["pattern"])) == expected


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule("block", "a.test/"), UrlRule("allow", "a.test/")]
    matched_rule = match_longest_rule(rules, F.lit("a.test"), F.lit("/"))
    assert spark.range(1).select(matched_rule["verdict"]).first()[0] == "block"


def test_extracts_registered_domain_and_suffix(spark):
    expected = {
        "me@a.b.example.com.:8080": ("example.com", "com"),
        "shop.example.co.uk": ("example.co.uk", "co.uk"),
        "localhost": ("localhost", "localhost"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "[2001:db8::1]": ("[2001:db8::1]", ""),
    }
    parts = extract_domain_and_suffix(normalise_host(F.col("host")), COMPOUND_SUFFIXES)
    assert (
        by_id(table(spark, zip(expected), "host STRING").select("host", *parts))
        == expected
    )


def test_fit_recovers_known_prior_strength(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 1200)
    n_good = rng.binomial(sizes, rng.beta(6, 2, len(sizes)))
    hosts = (f"h{i}.d{i % 20}.test" for i in range(len(sizes)))
    rows = [
        row
        for pages in map(pages_of, hosts, n_good.tolist(), sizes - n_good)
        for row in pages
    ]
    strengths = HostReputation.fit(table(spark, rows, OUTCOMES_SCHEMA)).strengths
    assert strengths["site"] == pytest.approx(8, rel=0.2)
    assert strengths["domain"] > 100


def test_host_reputation_shrinks_towards_domain_and_suffix(spark, large_table_plans):
    rows = pages_of("lucky.spam.test", 1, 0) + pages_of("unlucky.fine.test", 0, 1)
    rows += pages_of("reformed.spam.test", 40, 4)
    for i in range(30):
        rows += pages_of(f"h{i}.spam.test", 2, 18) + pages_of(f"h{i}.fine.test", 18, 2)
        rows += pages_of(f"d{i}.invalid", 1, 9) + pages_of(f"d{i}.example", 9, 1)
    expected = {
        **dict.fromkeys(["lucky.spam.test", "new.spam.test", "new.invalid"], "block"),
        **dict.fromkeys(["unlucky.fine.test", "new.fine.test", "new.example"], "allow"),
        "reformed.spam.test": "allow",
    }
    pages = table(spark, [(f"http://{host}/",) for host in expected], "url STRING")
    classified_df = classify_urls(
        pages, HostReputation.fit(table(spark, rows, OUTCOMES_SCHEMA))
    )
    assert by_id(classified_df.select("host", "verdict")) == expected


def test_posterior_matches_manual_calculation(spark):
    model = HostReputation.fit(table(spark, pages_of("a.test", 3, 1), OUTCOMES_SCHEMA))
    prior_strength = 2.0
    for _ in range(3):
        prior_strength = prior_strength * 10 / (prior_strength + 11)
    mean = (prior_strength / 2 + 3) / (prior_strength + 4)
    _, *actual = model.posteriors(table(spark, [("a.test",)], "site STRING")).first()
    assert actual == pytest.approx(
        [mean, np.sqrt(mean * (1 - mean) / (prior_strength + 5))]
    )


def test_verdicts_match_reference_hierarchical_model(spark):
    rng, rows = np.random.default_rng(2), []
    hosts = [
        f"h{i}.d{i % 7}.{suffix}" for suffix in ("test", "invalid") for i in range(28)
    ]
    for i, host in enumerate(hosts[:-6]):
        good_rate = rng.beta(1 + i % 7, 2 if host.endswith("test") else 5)
        rows += [
            (f"http://{host}/", bool(x < good_rate))
            for x in rng.random(rng.integers(1, 30))
        ]
    model = HostReputation.fit(table(spark, rows, OUTCOMES_SCHEMA))
    pages = table(spark, [(f"http://{host}/",) for host in hosts], "url STRING")
    actual = by_id(
        classify_urls(pages, model).select("host", "reputation", "bound", "verdict")
    )

    for host in hosts:
        _, domain, suffix = host.split(".")
        url_suffixes = [
            "",
            f".{suffix}/",
            f".{domain}.{suffix}/",
            f"/{host}/",
            "nothing",
        ]
        a = b = 1.0
        for parent, child, level in zip(
            url_suffixes, url_suffixes[1:], ["suffix", "domain", "site", None]
        ):
            outcomes = [
                good
                for url, good in rows
                if url.endswith(parent) and not url.endswith(child)
            ]
            a = a + outcomes.count(True)
            b = b + outcomes.count(False)
            if level:
                # Combine the parent's posterior variance with the child's variance around it.
                mean = a / (a + b)
                parent_var = a * b / (a + b) ** 2 / (a + b + 1)
                child_var = (mean * (1 - mean) - parent_var) / (
                    model.strengths[level] + 1
                )
                concentration = mean * (1 - mean) / (parent_var + child_var) - 1
                a = mean * concentration
                b = (1 - mean) * concentration
        mean = a / (a + b)
        bound = max(mean - 1.645 * np.sqrt(mean * (1 - mean) / (a + b + 1)), 0.0)
        assert actual[host][:2] == pytest.approx((mean, bound))
        assert actual[host][2] == ("allow" if bound >= 0.5 else "block")
    assert {verdict for _, _, verdict in actual.values()} == {"allow", "block"}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_url = "http://a.test/" + "x" * 1_000_000
    urls = [
        None,
        "",
        long_url,
        "http://a.test/no/",
        "http://a.test/no/",
        "http://b.test/yes/",
    ]
    ddl = "id INT, url STRING, verdict INT, _standing INT, site INT"
    pages = table(spark, [(*row, 1, 2, 3) for row in enumerate(urls)], ddl)
    outcomes = pages_of("a.test", 50, 0) + pages_of("b.test", 0, 50)
    outcomes = table(
        spark, outcomes + [(None, False)] * 9 + [(long_url, None)] * 99, OUTCOMES_SCHEMA
    )
    rules = [UrlRule("block", "a.test/no/"), UrlRule("allow", "test/yes/")]
    classified_df = classify_urls(pages, HostReputation.fit(outcomes), rules)
    verdicts = ["block", "block", "allow", "block", "block", "allow"]
    expected = {i: (verdict, 2, 3) for i, verdict in enumerate(verdicts)}
    assert by_id(classified_df.select("id", "verdict", "_standing", "site")) == expected

    prior_only_model = HostReputation.fit(outcomes.limit(0))
    assert {
        row.reputation for row in classify_urls(pages, prior_only_model).collect()
    } == {0.5}
    assert classify_urls(pages.limit(0), prior_only_model).count() == 0


def test_hosts_with_ip_like_suffixes_do_not_duplicate_rows(spark):
    hosts = ["1.2", "a.1.2", "[b.c]", "a.[b.c]", "1..", "a.1.."]
    outcomes = table(
        spark, [row for host in hosts for row in pages_of(host, 1, 1)], OUTCOMES_SCHEMA
    )
    classified_df = classify_urls(outcomes, HostReputation.fit(outcomes))
    assert by_id(classified_df.groupBy("host").count()) == dict.fromkeys(hosts, 2)


def test_url_verdicts_match_sql_reference(spark, study_dir):
    classified_df = jobs.url_verdicts(spark, study_dir)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    expected = run_sql(jobs_sql.RULE_VERDICTS, study_dir)
    assert_same_table(
        classified_df.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    assert (
        classified_df.filter(
            "rule IS NULL AND (verdict = 'allow') != (bound >= 0.5)"
        ).count()
        == 0
    )


def test_credible_bound_matches_beta_quantile_even_for_small_samples(spark):
    outcome_counts = [
        (n_good, n - n_good)
        for n in (1, 2, 5, 20, 200)
        for n_good in {0, n // 2, n - 1, n}
    ]
    hosts = [f"h{i}.a.test" for i in range(len(outcome_counts))]
    rows = [
        row
        for host, counts in zip(hosts, outcome_counts)
        for row in pages_of(host, *counts)
    ]
    outcomes = table(spark, [*rows, (None, None)], OUTCOMES_SCHEMA)
    model = HostReputation.fit(outcomes)
    classified_df = classify_urls(outcomes, model, credibility=0.95)
    bounds = by_id(classified_df.select("host", "bound").distinct())
    posteriors = by_id(model.posteriors(table(spark, zip([*hosts, ""]), "site STRING")))
    for host, (mean, stddev) in posteriors.items():
        concentration = mean * (1 - mean) / stddev**2 - 1
        samples = np.random.default_rng(1).beta(
            mean * concentration, (1 - mean) * concentration, 200_000
        )
        assert bounds[host] == pytest.approx(np.quantile(samples, 0.05), abs=0.005)
    approximations = {
        host: mean - 1.645 * stddev for host, (mean, stddev) in posteriors.items()
    }
    assert max(approximations[host] - bounds[host] for host in hosts) > 0.1

    assert classify_urls(outcomes.limit(0), model, credibility=0.95).collect() == []
    with pytest.raises(ValueError, match="credibility"):
        classify_urls(outcomes, model, credibility=1)
