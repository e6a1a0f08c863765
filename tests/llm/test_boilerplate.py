import random

import pytest

from sparkcurves.llm.boilerplate import find_boilerplate, remove_boilerplate
from sparkcurves.llm.extraction import url_host
from tests.support.sessions import get_physical_plan


@pytest.fixture
def pages(spark):
    return lambda rows: spark.createDataFrame(rows, "host string, text string")


@pytest.mark.parametrize("routes", ["spark", "at_scale"])
def test_boilerplate_is_detected_per_host(request, pages, routes):
    request.getfixturevalue(routes)
    small = [("small", f"menu\nstory {i}\n\n menu\r") for i in range(5)]
    large = [
        ("large", f"menu\nstory {n}" if n < 10 else f"story {n}") for n in range(100)
    ]
    cleaned = remove_boilerplate(pages(small + large), "host", max_ratio=0.1)
    expected = [("small", f"story {i}\n", 2) for i in range(5)]
    assert sorted(cleaned.collect()) == sorted(expected + [(*row, 0) for row in large])


def test_line_counts_once_per_page_and_every_row_counts_as_a_page(pages):
    rows = [("a", "twice\ntwice\ntwice"), ("a", "twice"), ("a", None), ("a", "")]
    rows += [("a", "same")] * 3
    boilerplate = find_boilerplate(pages(rows), "host", max_ratio=0.4)
    assert boilerplate.select("host", "n_pages", "host_pages").collect() == [
        ("a", 3, 7)
    ]


def test_handles_null_hosts_null_texts_and_emptied_pages(pages):
    rows = [(None, "menu")] * 3 + [
        (None, "menu\nown"),
        (None, None),
        (None, ""),
        ("a", "menu"),
    ]
    docs = pages(rows)
    retained = [(None, "own", 1), (None, None, 0), (None, "", 0), ("a", "menu", 0)]
    assert remove_boilerplate(docs, "host").collect() == [(None, "", 1)] * 3 + retained
    assert remove_boilerplate(docs, "host", drop_emptied=True).collect() == retained


@pytest.mark.parametrize("count_copies", [True, False])
def test_removal_matches_brute_force_reference(pages, count_copies):
    rng = random.Random(2)
    pool = ["", " ", "menu", " menu\r", *map(str, range(60))]
    weights = [1 / (rank + 2) for rank in range(len(pool))]
    texts = [
        "\n".join(rng.choices(pool, weights, k=rng.randrange(5))) for _ in range(300)
    ]
    rows = [(rng.choice(["a", "a", "b", None]), text) for text in texts]
    rows += [("a", "an article\n\nstored often")] * 30

    def distinct_lines(text: str) -> tuple[str, ...]:
        return tuple(dict.fromkeys([*(line.strip() for line in text.split("\n")), ""]))

    expected = []
    for host, text in rows:
        host_pages = [
            distinct_lines(page_text)
            for page_host, page_text in rows
            if page_host == host
        ]
        host_pages = host_pages if count_copies else set(host_pages)
        counts = {
            line: sum(line in page for page in host_pages)
            for line in distinct_lines(text)
            if line
        }
        boilerplate = {
            line
            for line, count in counts.items()
            if count >= 3 and count / len(host_pages) > 0.05
        }
        content_lines = [
            line for line in text.split("\n") if line.strip() not in boilerplate
        ]
        if not boilerplate or boilerplate != set(counts):
            expected.append(
                (
                    host,
                    "\n".join(content_lines),
                    text.count("\n") + 1 - len(content_lines),
                )
            )
    options = {"max_ratio": 0.05, "count_copies": count_copies, "drop_emptied": True}
    assert remove_boilerplate(pages(rows), "host", **options).collect() == expected
    assert ((*rows[-1], 0) in expected) != count_copies


def test_preserves_line_order_in_very_long_page(pages):
    content_lines = [f"line {i}" for i in range(100_000)]
    docs = pages([("a", "\nmenu\n".join(content_lines)), ("a", "menu"), ("a", "menu")])
    assert remove_boilerplate(docs, "host").first() == (
        "a",
        "\n".join(content_lines),
        len(content_lines) - 1,
    )


def test_handles_any_number_of_boilerplate_lines_per_host(pages):
    rows, expected = [], []
    for n_shared in [*range(1, 18), 1023, 1024, 1025, 100_000]:
        shared = "\n".join(f"line {i}" for i in range(n_shared))
        rows += [
            (str(n_shared), f"top {page}\n{shared}\nend {page}") for page in range(3)
        ]
        expected += [
            (str(n_shared), f"top {page}\nend {page}", n_shared) for page in range(3)
        ]
    assert sorted(remove_boilerplate(pages(rows), "host").collect()) == sorted(expected)


def test_groups_by_url_host_and_preserves_other_columns(spark, at_scale):
    urls = [
        "http://Site.test/a",
        "https://user@site.test:8080/b?c",
        "site.test",
        "//else.test",
    ]
    rows = [(url, "menu\n" + url) for url in urls]
    docs = spark.createDataFrame(rows, "url string, `a.b` string")
    docs = docs.selectExpr(
        "*", "map(1, 2) AS host", "1 AS lines", "2 AS lane", "3 AS page"
    )
    cleaned = remove_boilerplate(docs, url_host("url"), "a.b", count_as=None)
    texts = [*urls[:3], "menu\n" + urls[3]]
    assert cleaned.columns == docs.columns
    expected = [(*pair, {1: 2}, 1, 2, 3) for pair in zip(urls, texts)]
    assert sorted(cleaned.collect()) == sorted(expected)


def test_plan_has_no_python_udf_or_shuffle(pages):
    plan = get_physical_plan(remove_boilerplate(pages([("a", "menu")] * 3), "host"))
    assert "Python" not in plan and "hashpartitioning" not in plan


def test_empty_input_returns_no_rows(pages):
    assert remove_boilerplate(pages([]), "host").collect() == []
