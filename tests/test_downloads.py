from html.parser import HTMLParser
from urllib.parse import urljoin

from pyspark.sql import functions as F

from gradestar.functions.links import resolve_url
from gradestar.plans.downloads import (
    LINK_CLASS,
    download_link_changes,
    first_download_link,
)
from gradestar.sources.tables import PUBLISHER_PAGES
from tests.support import assert_same_rows, at, read_table, to_tuples, write_table

EXPECTED_LINK_TAG = '<a class="get" href="right">'

# Synthetic HTML pages mapped to the href that should be extracted from each.
EXPECTED_HREF_BY_PAGE = {
    None: None,
    "": None,
    "<A HREF=right CLASS=get>": "right",
    "<a\nhref = 'right'\nclass\n=\n'btn\n\tget'/>": "right",
    '<a title="a > b"class="get"href="right">': "right",
    "<a class=get href=right href=wrong class=other>": "right",
    "<a class=other class=get href=wrong>" + EXPECTED_LINK_TAG: "right",
    '<a class="get-text GET forget" href=wrong>' + EXPECTED_LINK_TAG: "right",
    "<a data-class=get href=wrong><a data-href=wrong class=get href=right>": "right",
    "<a title=' class=get ' href=wrong><abbr class=get href=wrong>"
    + EXPECTED_LINK_TAG: "right",
    "<div title='<a class=get href=wrong>'>" + EXPECTED_LINK_TAG: "right",
    "<!-- > <a class=get href=wrong> --><!-->" + EXPECTED_LINK_TAG: "right",
    "<SCRIPT type=x>'</scripts><!--<a class=get href=wrong>'</script >"
    + EXPECTED_LINK_TAG: "right",
    "<style><a class=get href=wrong></style> 1 < 2, it's so "
    + EXPECTED_LINK_TAG: "right",
    "<p class=x>text</p>" * 20_000
    + "<a "
    + "x=1 " * 20_000
    + ">"
    + EXPECTED_LINK_TAG: "right",
    "<!-- never closed " + EXPECTED_LINK_TAG: None,
    "<script>" + EXPECTED_LINK_TAG: None,
    "<a class=get>" + EXPECTED_LINK_TAG: None,
    '<a class=get href="">': "",
    '<a class=get href=" \n?a=1&amp;b=&#x41;&eacute;&nbsp;">': "?a=1&b=Aé",
    '<a class=get href="?a=1&region=2&copy=3&amp;amp;">': "?a=1&region=2&copy=3&amp;",
    '<a class=get href="&#0;&#150;&#x1F600&#0065x&#xD800;&#xFEFF;&#99999999999999999999;&#;&nope;&">': (
        "\ufffd–\U0001f600Ax\ufffd\ufeff\ufffd&#;&nope;&"
    ),
}


def test_extracts_href_from_first_matching_anchor(spark, data_dir):
    url = "https://a.example/x/y"
    write_table(
        data_dir,
        PUBLISHER_PAGES,
        [
            (n, url, at("2024-01-01"), page)
            for n, page in enumerate(EXPECTED_HREF_BY_PAGE)
        ],
    )
    expected = [
        (n, href, None if href is None else urljoin(url, href))
        for n, href in enumerate(EXPECTED_HREF_BY_PAGE.values())
    ]
    assert_same_rows(first_download_link(spark, data_dir, "get"), expected)


def test_url_resolution_follows_rfc_3986(spark):
    expected = {
        "g:h": "g:h",
        "./g": "http://a/b/c/g",
        "g/": "http://a/b/c/g/",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g//h%20i?": "http://a/b/c/g//h%20i?",
        "http://[x/a/../b": "http://[x/b",
    }
    cases = [("http://a/b/c/d;p?q#f", *case) for case in expected.items()]
    cases += [
        ("http://a", "g", "http://a/g"),
        (None, "g/./h", "g/h"),
        ("http://a", None, None),
    ]
    links_df = spark.createDataFrame(
        [case[:2] for case in cases], "base string, href string"
    )
    assert_same_rows(
        links_df.select("*", resolve_url(F.col("base"), F.col("href"))), cases
    )


class LinkFinder(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.hrefs = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "a" and LINK_CLASS in (dict(attrs).get("class") or "").split():
            self.hrefs.append(dict(attrs).get("href"))


def test_sample_page_links_match_html_parser(spark, medium_dir):
    expected_links = []
    expected_changes = []
    latest_targets = {}
    for page in sorted(
        read_table(medium_dir, PUBLISHER_PAGES),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    ):
        href = next(iter(LinkFinder(page["html"] or "").hrefs), None)
        target = None if href is None else urljoin(page["url"], href.strip())
        expected_links.append((page["page_id"], href and href.strip(), target))
        if target not in (None, latest_targets.get(page["url"])):
            expected_changes.append(
                (
                    page["page_id"],
                    page["url"],
                    page["fetched_at"],
                    target,
                    latest_targets.get(page["url"]),
                )
            )
            latest_targets[page["url"]] = target
    assert_same_rows(first_download_link(spark, medium_dir), expected_links)
    assert_same_rows(
        to_tuples(download_link_changes(spark, medium_dir)), expected_changes
    )
