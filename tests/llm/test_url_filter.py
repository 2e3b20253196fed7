import random
import re

from repopulse.llm import url_filter

PAGES = "page_id long, url string, html string"


def plain_parts(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return ("".join(c.lower() if "A" <= c <= "Z" else c for c in match[1]), match[2]) if match else ("", "")


def plain_rule(url):
    host, path = plain_parts(url)
    fitting = [
        r for r in url_filter.RULES
        if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)
    ]
    best = max(fitting, key=lambda r: len(r.name), default=None)
    return (best.name, best.verdict) if best else (None, None)


def test_rules_match_plain_search(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("page_id", "url", "html")
    odd = ["HTTP://Example.NET/en/x", "https://example.net/en", "net", None, "", "x://net/?a=/en/", "a://b.org/fr/#x",
           "https://notexample.com/de/", "ftp://ÄB.Example.com/de/ü?x", "a\nb://c.net/\n", "://net/", "https://net"]
    pages = pages.union(spark.createDataFrame([(10**9 + i, u, None) for i, u in enumerate(odd)], PAGES))
    urls = {r.page_id: r.url for r in pages.collect()}
    rows = url_filter.judge(pages, url_filter.page_links(pages)).collect()
    assert len(rows) == len(urls)
    for r in rows:
        rule, verdict = plain_rule(urls[r.page_id])
        assert (r.host, r.path) == plain_parts(urls[r.page_id])
        assert r.rule == rule and r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_decisions_reach_all_addresses_of_a_page(spark):
    canonical = '<head><link href="https://a.net/x" rel="canonical"></head><body>'
    refresh = '<meta http-equiv="refresh" content="0; url=https://b.org/fr/1">'
    pages = spark.createDataFrame([
        (1, "https://a.com/x", canonical), (2, "https://b.com/y", None), (3, "https://c.com/z", canonical + refresh),
        (4, "https://d.com/1", refresh + canonical), (5, "https://alone.com/", "<body>" + canonical),
        (6, "https://m.b.com/y/?utm_source=q#top", None),
    ], PAGES)
    redirects = spark.createDataFrame([("https://b.com/y", "https://a.com/x"), (None, "https://a.com/x")], "source string, target string")
    verdicts = lambda links: {r.page_id: r.verdict for r in url_filter.judge(pages, links).collect()}
    links = url_filter.page_links(pages)
    blocked = links.where("source not in ('https://c.com/z', 'https://d.com/1')").union(redirects)
    assert verdicts(blocked) == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block"}
    # An allow rule on one address of the group comes before all blocks.
    assert set(verdicts(links.union(redirects)).values()) == {"allow"}


def test_relative_links_are_resolved(spark):
    cases = {
        "/en/a": "https://a.com/en/a", "page2": "https://a.com/de/page2", "../b/./c?q=1": "https://a.com/b/c?q=1",
        "../../../d": "https://a.com/d", "//host.org/a": "https://host.org/a", "?q=2": "https://a.com/de/x?q=2",
        "http://b.org/y": "https://b.org/y", "/go?u=http://c.org": "https://a.com/go?u=http://c.org", "mailto:a": None, "#top": None,
    }
    link = '<head><link rel="canonical" href="{}"></head><body>'
    rows = [(i, "https://a.com/de/x", link.format(href)) for i, href in enumerate(cases)]
    for row, target in zip(rows, cases.values()):
        found = url_filter.page_links(spark.createDataFrame([row], PAGES)).collect()
        assert [r.target for r in found] == ([target] if target else [])
    based = [(1, "https://a.com", '<base href="/fr/">' + link.format("z")), (2, "https://a.com", '<meta http-equiv="refresh" content="0; url=n">')]
    found = url_filter.page_links(spark.createDataFrame(based, PAGES)).collect()
    assert {r.target for r in found} == {"https://a.com/fr/z", "https://a.com/n"}
    # A block on the page reaches the address that its relative link names.
    pages = spark.createDataFrame([(1, "https://example.com/de/x", link.format("/about")), (2, "https://example.com/about", None)], PAGES)
    assert {r.verdict for r in url_filter.judge(pages, url_filter.page_links(pages)).collect()} == {"block"}


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (None, "https://x.net/", "")], PAGES)
    rows = url_filter.judge(pages, url_filter.page_links(pages)).collect()
    assert sorted(r.verdict for r in rows) == ["allow", "allow", "block"]
    assert url_filter.judge(pages.limit(0), url_filter.page_links(pages).limit(0)).count() == 0


def test_mixed_case_hosts_are_one_address(spark):
    """Random canonical links; verdicts as in a search through groups of addresses."""
    rng = random.Random(6)
    hosts = [f"{name}.{end}" for name in "abcdefgh" for end in ("com", "net", "org")]
    mixed = lambda host: "".join(rng.choice([c, c.upper()]) for c in host)
    rows = []
    for i in range(60):
        target = mixed(rng.choice(hosts))
        rows.append((i, f"https://{rng.choice(hosts)}/fr/x", f'<link rel="canonical" href="HTTPS://{target}/fr/x"><body>' if i % 3 else None))
    pages = spark.createDataFrame(rows, PAGES)
    group = {host: {host} for host in hosts}
    for _, url, html in rows:
        if html:
            both = group[url.split("/")[2]] | group[html.split("/")[2].lower()]
            group |= {host: both for host in both}
    for r in url_filter.judge(pages, url_filter.page_links(pages)).collect():
        fetched = {url.split("/")[2] for _, url, _ in rows} | {html.split("/")[2].lower() for _, _, html in rows if html}
        ends = {host.split(".")[1] for host in group[r.host] & fetched}
        own = {"net": "block", "org": "allow"}.get(r.host.split(".")[1])
        assert r.verdict == (own or ("block" if "net" in ends and "org" not in ends else "allow"))
