"""Tests for URL rules and the URL template tree. All URLs and pages are synthetic."""

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from troyline.llm.queries import URL_RULES
from troyline.llm.url_filter import TreeSettings, classify_urls, is_prose

LABELLED_URL_SCHEMA = "url string, good boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 5000
    expected = {
        "https://WWW.Example.COM/en/1?x=/y#z": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/en/1#a?b": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "x://net/fr/\nhttp://b/": ("net", "/fr/\nhttp://b/", "net/fr/", "block"),
        "http://ÄB.example.net/es": ("Äb.example.net", "/es", None, "allow"),
        f"http://example.org{deep_path}": ("example.org", deep_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        create_df(spark, LABELLED_URL_SCHEMA, [(url, None) for url in expected] * 2)
    )
    classified_df = classify_urls(
        pages_df.withColumn("host", F.lit(1)),
        F.col("good"),
        URL_RULES,
        TreeSettings(depth=1),
    )
    actual = collect_sorted_rows(
        classified_df, "url", "host", "path", "rule", "verdict"
    )
    assert Counter(actual) == Counter(
        [(url, *parts) for url, parts in expected.items()] * 2
    )
    assert set(
        collect_sorted_rows(
            classified_df.filter("host = 'example.org'"), "template", "purity"
        )
    ) == {("/a/**", 1.0)}
    assert_conflicting_columns_preserved(classified_df.toArrow())


def test_templates_merge_by_purity_and_classify_unlabelled_urls(spark):
    rng, rows, expected = Random(15), [], {}

    def add_site_section(url_pattern, labels, template, verdict):
        def generate_url():
            slug = "".join(rng.choices("ghijklmnop", k=9))
            return "https://" + url_pattern.format(
                n=rng.randrange(10**6), id=f"a1{rng.getrandbits(64):x}", slug=slug
            )

        rows.extend((generate_url(), label) for label in labels)
        expected[generate_url()] = (template, verdict)

    add_site_section(
        "mixed.example/blog/{n}", [True] * 40, "/{blog..news}/{n}", "allow"
    )
    add_site_section(
        "mixed.example/news/{n}/", [True] * 39 + [False], "/{blog..news}/{n}", "allow"
    )
    add_site_section(
        "mixed.example/tag/{slug}", [False] * 38 + [True] * 2, "/tag/*", "block"
    )
    # No single user has enough labels, but their merged subtrees do.
    add_site_section(
        "users.example/{slug}/posts-{n}.html", [True] * 30, "/*/posts-{n}.html", "allow"
    )
    add_site_section("users.example/{slug}/{id}", [False] * 30, "/*/{id}", "block")
    add_site_section("junk.example/{slug}", [False] * 20, "/*", "block")
    add_site_section("unlucky.example/p/{n}", [False], "/p/{n}", "allow")
    add_site_section("new.example/{n}", [], "/{n}", "allow")
    add_site_section("sound.example/{n}", [True] * 400, "/{n}", "allow")
    add_site_section("overruled.com/{n}", [False] * 20, "/{n}", "allow")

    classified_df = classify_urls(
        create_df(spark, LABELLED_URL_SCHEMA, rows + [(url, None) for url in expected]),
        F.col("good"),
        URL_RULES,
    )
    unlabelled_rows = classified_df.filter("good IS NULL").collect()
    assert {row.url: (row.template, row.verdict) for row in unlabelled_rows} == expected
    corpus_purity = sum(label for _, label in rows) / len(rows)
    [purity] = [row.purity for row in unlabelled_rows if row.host == "unlucky.example"]
    assert abs(purity - corpus_purity * (5 / 6) ** 2) < 1e-12


def test_classify_urls_handles_empty_input(spark):
    assert classify_urls(
        create_df(spark, LABELLED_URL_SCHEMA, []), F.col("good")
    ).isEmpty()


def test_is_prose_uses_only_visible_text(spark):
    expected_labels = {
        "<script>if (a && b || c > $d) x = '</p>'</script><!-- ### --><p>Plain&nbsp;words here.</p>": True,
        "<p>win$$$ big### prizes***</p>": False,
        "": True,
        None: None,
    }
    pages_df = create_df(spark, "html string", zip(expected_labels))
    assert (
        dict(pages_df.select("html", is_prose(F.col("html"))).collect())
        == expected_labels
    )
