import random

from citylake.llm.boilerplate import html_to_text, remove_boilerplate
from tests.helpers import create_df, collect_ordered, values
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def test_removes_line_only_from_sites_where_it_exceeds_max_ratio(spark):
    small_site = ["menu\none\n\n menu \r", "menu\ntwo", "menu", "four"]
    large_site = ["menu\nfive", "menu\nsix", "menu\nseven", "eight", "nine", "ten"]
    docs_df = make_documents_df(
        spark, small_site + large_site, ["small"] * 4 + ["large"] * 6
    )
    cleaned_df = remove_boilerplate(docs_df, "source", max_ratio=0.5, min_pages=2)
    assert [
        row[1:]
        for row in values(cleaned_df, "doc_id", "text", "n_lines", "n_removed_lines")
    ] == [
        ("one\n", 4, 2),
        ("two", 2, 1),
        ("", 1, 1),
        ("four", 1, 0),
        *[(text, text.count("\n") + 1, 0) for text in large_site],
    ]


def test_random_sites_match_brute_force(spark):
    rng = random.Random(2)
    lines = ["", " ", "line 1 ", *[f"line {i}" for i in range(40)]]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, *texts[:20]]
    sites = rng.choices(["hot", "hot", "hot", "a", "b", "", None], k=len(texts))
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, texts, sites), "source", 0.15, 5
    )
    expected = brute_force.without_boilerplate(texts, sites, 0.15, 5)
    assert (
        values(cleaned_df, "doc_id", "text") == list(enumerate(expected))
        and expected != texts
    )


def test_html_to_text_returns_one_line_per_visible_block(spark):
    cases = {
        '<title>T</title><script>a="</p>"</script><!-- x --><li><a href="/">Home</a><p>A\n<b>b</b>'
        "<br>1 < 2 &amp; 3</p><style>cut off": "Home\nA b\n1 < 2 &amp; 3",
        "": "",
        None: None,
    }
    html_df = create_df(spark, "html string", [(html,) for html in cases])
    assert collect_ordered(
        html_df.select(html_to_text("html").alias("text")), "text"
    ) == list(cases.values())
