import random

from citylake.llm.queries import URL_RULES
from citylake.llm.urls import RULE_SCHEMA, apply_url_rules
from tests.helpers import create_df, values
from tests.llm import brute_force


def classify_urls(spark, urls, rules, **options):
    pages = create_df(spark, "page_id long, url string", list(enumerate(urls)))
    result = apply_url_rules(pages, create_df(spark, RULE_SCHEMA, rules), **options)
    return [
        row[1:] for row in values(result, "page_id", "host", "path", "rule", "verdict")
    ]


def test_rules_match_subdomains_and_path_prefixes(spark):
    cases = {
        "https://A.Example.ORG/en/12?x": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21#/es/": ("example.org", "/en/21", "org/", "allow"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://example.org?to=a://b/": ("example.org", "", None, "allow"),
        "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "x://com/de/\n1": ("com", "/de/\n1", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert classify_urls(spark, cases, URL_RULES) == list(cases.values())


def test_random_urls_and_conflicting_rules_match_brute_force(spark):
    rng = random.Random(1)

    def random_host_and_path():
        labels = rng.choices(["a", "b", "ab"], k=rng.randint(1, 4))
        path = "/" + "".join(rng.choices("ab/", k=4))
        return ".".join(labels), path[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(150)
    ]
    urls = ["http://" + "".join(random_host_and_path()) for _ in range(600)] + [
        "http://" + "a." * 9_000
    ]
    assert classify_urls(spark, urls, rules) == [
        brute_force.classify_url(url, rules) for url in urls
    ]


def test_falls_back_to_default_without_valid_rules(spark):
    rules = [("allow", None, "/"), ("allow", "", "/"), (None, "a", "/")]
    assert classify_urls(spark, ["http://a/"], rules, default="block") == [
        ("a", "/", None, "block")
    ]
