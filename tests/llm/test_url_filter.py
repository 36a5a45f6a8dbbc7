"""Tests that URL verdicts are exact despite Bloom filter false positives. URLs are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

from dealwright.llm import expected, jobs
from dealwright.llm.bloom import BloomFilter
from dealwright.llm.url_filter import apply_url_rules
from tests.llm.corpus import assert_matches_sql, table
from tests.support.compare import rows

TEXT = pa.string()


def pages(spark, values):
    padded = [(*row, "clash", "clash") for row in values]
    return table(spark, padded, page_id=pa.int64(), url=TEXT, host=TEXT, entry=TEXT)


def make_rules_df(spark, values=jobs.URL_RULES):
    return table(spark, values, verdict=TEXT, host=TEXT, path=TEXT)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(20_000), "id")
    assert bloom.impossible(spark.range(20_000)).count() == 0
    assert bloom.possible(spark.range(20_000, 120_000)).count() < 300


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/es/1?x=/y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/": ("example.org", "/en/", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://tie.net/a": ("tie.net", "/a", "tie.net/", "block"),
        f"http://{'a.' * 50_000}org/": ("a." * 50_000 + "org", "/", "org/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra_rules = [
        ("allow", "tie.net", "/"),
        ("block", "TIE.net", "/"),
        ("block", None, "/"),
    ]
    page_rows = [
        *enumerate(cases),
        *enumerate(cases),
        (None, "https://example.org/en/"),
    ]
    verdicts_df = apply_url_rules(
        pages(spark, page_rows), make_rules_df(spark, [*jobs.URL_RULES, *extra_rules])
    )
    assert Counter(rows(verdicts_df)) == Counter(
        (page_id, *cases[url], False) for page_id, url in page_rows
    )


@pytest.mark.parametrize("bits", [16, 0.1])
def test_blocked_pages_match_blocklist_exactly(spark, bits):
    blocklist = [(f"http://site{n}.test/p?a=1&b=2",) for n in range(0, 2000, 4)] + [
        (None,),
        ("",),
    ]
    page_rows = [
        (n, f"https://WWW.site{n}.test:443/p/?b=2&utm_source=x&a=1#f")
        for n in range(2000)
    ]
    verdicts_df = apply_url_rules(
        pages(spark, [*page_rows, (1, None)]),
        make_rules_df(spark, []),
        table(spark, blocklist, url=TEXT),
        bits,
    )
    blocked = rows(verdicts_df.filter("verdict = 'block' AND listed"), "page_id")
    assert sorted(blocked) == [(n,) for n in range(0, 2000, 4)]


def test_empty_input_returns_no_verdicts(spark):
    assert apply_url_rules(pages(spark, []), make_rules_df(spark)).count() == 0


def test_rejects_malformed_rule(spark):
    with pytest.raises(Exception, match="Not a URL rule"):
        apply_url_rules(pages(spark, []), make_rules_df(spark, [("deny", "org", "/")]))


def test_url_verdicts_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.url_verdicts(spark, sample_dir), expected.URL_VERDICTS, sample_dir
    )
