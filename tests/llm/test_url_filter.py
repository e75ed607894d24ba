import random

from skyhazard.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tests.llm.corpora import assert_rows, generate_text, with_clashing_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(ALLOW, "a.example.org", "/es/ok"),
    Rule(ALLOW, "b.net", "/"),
    Rule(BLOCK, "net", "/xy"),
]


def make_synthetic_urls(seed, n):
    """Yield synthetic (url, blocked) pairs. Every fifth URL has a gambling host or a pharmacy path."""
    rng = random.Random(seed)
    for i in range(n):
        site, page = generate_text(rng.randrange(10**9), 2).split()
        if i % 10 == 0:
            site = rng.choice([f"{site}casino", f"casino-{site}"])
        if i % 10 == 5:
            page = f"cheap-pills/{page}"
        yield f"https://{site}.example.{rng.choice(['com', 'net'])}/{page}", i % 5 == 0


def test_url_parsing_and_rule_matching(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?q=/x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        ("https://example.org/ES/1", "example.org", "/ES/1", "org/", ALLOW),
        ("https://badexample.org/es/1", "badexample.org", "/es/1", "org/", ALLOW),
        (
            "ftp://x.a.example.org/es/okay",
            "x.a.example.org",
            "/es/okay",
            "a.example.org/es/ok",
            ALLOW,
        ),
        ("http://b.net/xyz", "b.net", "/xyz", "net/xy", BLOCK),
        ("http://example.org", "example.org", "", None, ALLOW),
        ("http://example.org?next=http://a.org/", "example.org", "", None, ALLOW),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        ("://ÉA.org#/es/", "Éa.org", "", None, ALLOW),
        (
            "http://a.org/" + "x\n" * 50_000,
            "a.org",
            "/" + "x\n" * 50_000,
            "org/",
            ALLOW,
        ),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = spark.createDataFrame(
        [(case[0], 1, 2, 3) for case in cases],
        "url string, host int, rule int, verdict int",
    )
    untrained_model = fit_url_model(spark.createDataFrame([], LABELLED_URL_SCHEMA))
    assert_rows(
        classify_urls(with_clashing_columns(pages_df), untrained_model, RULES),
        "url host path rule verdict",
        cases,
    )
    assert classify_urls(pages_df.limit(0), untrained_model).isEmpty()


def test_model_classifies_unseen_urls_without_python_udfs(spark):
    model = fit_url_model(
        spark.createDataFrame(
            [*make_synthetic_urls(1, 400), (None, True), ("x", None)],
            LABELLED_URL_SCHEMA,
        )
    )
    classified_df = classify_urls(
        spark.createDataFrame(
            list(make_synthetic_urls(2, 300)), LABELLED_URL_SCHEMA
        ).repartition(2),
        model,
    )
    assert all((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())
    assert (
        "EvalPython"
        not in classified_df._jdf.queryExecution().executedPlan().toString()
    )
