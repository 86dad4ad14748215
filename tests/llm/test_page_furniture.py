"""Which parts of a page are no article: site templates, comments, notices and adverts.

All pages are made up for the tests.
"""

from __future__ import annotations

import random

from quarry.llm import main_text


def story(seed: int, n: int = 30) -> str:
    return " ".join(random.Random(seed).choices("stone river window garden letter winter music paper".split(), k=n))


def texts(spark, pages: list[str | None]) -> list[str]:
    rows = [(i, f"https://site.example.com/{i}", html, "x") for i, html in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    return [r.text for r in main_text.main_text(frame).orderBy("page_id").collect()]


def test_templates_without_names_go(spark):
    menu = "<div><ul><li>Start<li>About this site and all of its many authors<li>Write to us, or visit the office</ul></div>"
    foot = "<div><div>All rights are reserved by the owners of this site since its start</div></div>"
    pages = [f"<html><body>{menu}<div><h1>Title {i}</h1><p>{story(i)}</p></div>{foot}</body></html>" for i in range(12)]
    assert texts(spark, pages) == [f"Title {i}\n{story(i)}" for i in range(12)]


def test_long_comments_and_notices_go(spark):
    comments = "<div class='comments'>" + "".join(f"<p>{story(100 + i)}</p>" for i in range(12)) + "</div>"
    notice = f"<div id='cookie-notice'><p>{story(50, 200)}</p></div>"
    sidebar = f"<div class='sidebar'><p>{story(51, 200)}</p></div>"
    pages = [
        f"<body><div><p>{story(1)}</p></div>{comments}</body>", f"<article><p>{story(2)}</p>{comments}</article>",
        f"{notice}<p>{story(3)}</p>", f"{sidebar}<p>{story(4)}</p>", f"<form><p>{story(5)}</p>{comments}</form>",
        f"<div class='widget-wrap'><p>{story(6)}</p></div>",
    ]
    assert texts(spark, pages) == [story(i) for i in range(1, 7)]


def test_deep_nesting_and_empty_pages(spark):
    deep = "".join(f"<div>word{i}" for i in range(5000))
    found = texts(spark, [deep, None, "", "</div></p><", "</ul>" * 5000 + deep])
    assert found == ["\n".join(f"word{i}" for i in range(5000)), "", "", "<", "\n".join(f"word{i}" for i in range(5000))]
    assert main_text.main_text(spark.createDataFrame([], "page_id int, url string, html string")).count() == 0
