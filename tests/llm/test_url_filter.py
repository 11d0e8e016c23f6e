import random

from ebbwatch.llm.url_filter import apply_url_rules
from tests.llm.support import make_df
from tests.support import collect_sorted_rows


def run_url_filter(spark, pages, rules, **options):
    pages = make_df(spark, "page_id long, url string", pages)
    rules = make_df(spark, "host string, path string, verdict string", rules)
    return collect_sorted_rows(apply_url_rules(pages, rules, **options))


def test_verdicts_match_brute_force(spark):
    rng = random.Random(0)

    def make_host_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        labels = rng.choices(
            ["a", "b", "ab", "a-b", "é", "😀"], k=rng.randint(1, max_labels)
        )
        path_chars = rng.choices(
            ["x", "y", "/", "\uffff", "😀"], k=rng.randint(0, max_path_chars)
        )
        return ".".join(labels), "/" + "".join(path_chars)

    rules = [
        (*make_host_path(3, 2), rng.choice(["allow", "block"])) for _ in range(250)
    ]
    host_paths = [make_host_path(4, 4) for _ in range(1500)] + [("a.b", "/x")] * 500

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[2:] if matches else (None, "allow")

    pages = [
        (page_id, f"https://{host}{path}?q=/x")
        for page_id, (host, path) in enumerate(host_paths)
    ]
    assert run_url_filter(spark, pages, rules) == [
        (page_id, *host_path, *find_longest_match(*host_path))
        for page_id, host_path in enumerate(host_paths)
    ]


def test_handles_edge_case_urls_and_rules(spark):
    rules = [("COM", "/", "allow"), ("org", None, "allow")]
    rules += [(None, "/", "allow"), ("net", "/", None)]
    long_host = "a." * 50_000 + "com"
    expected_by_url = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "example.com/en": ("", "", None, "block"),
        "HTTP://ÉX.Com/Path#a/b": ("Éx.com", "/Path", "com/", "allow"),
        "http://x.com?next=http://y.com/": ("x.com", "", None, "block"),
        "http://x.org": ("x.org", "", "org", "allow"),
        "http://x.com:80/\n": ("x.com:80", "/\n", None, "block"),
        "http://telecom/": ("telecom", "/", None, "block"),
        "http://x.net/": ("x.net", "/", None, "block"),
        f"://{long_host}/": (long_host, "/", "com/", "allow"),
    }
    pages = [(None, None), (None, None), *enumerate(expected_by_url)]

    assert run_url_filter(spark, pages, rules, default="block") == [
        (page_id, *expected_by_url[url]) for page_id, url in pages
    ]


def test_empty_tables(spark):
    assert run_url_filter(spark, [], [("com", "/", "block")]) == []
    assert run_url_filter(spark, [(1, "http://a.com/")], []) == [
        (1, "a.com", "/", None, "allow")
    ]
