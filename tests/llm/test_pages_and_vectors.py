"""Main text of pages, exact search and components against plain rules."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import main_text, vector_search
from quarry.llm.components import components


def test_main_text_leaves_the_surroundings_out():
    page = """<!DOCTYPE html><body><!-- a <p> --><nav><a href=1>Home</a></nav><div class="cookie-notice"><p>We use cookies</div>
    <div class=content><h1>Title &amp; more</h1><p>One
    two<br>three <b>four</b><div class="ad">Buy</div><p>five<script>var x = "</p>";</script></p><form>Mail?</form></div>
    <section class="comments"><p>me too</p></section><footer>&copy; us</footer>"""
    assert main_text.extract(page) == "Title & more\nOne two three four\nfive"


def _page(article):
    return f'<body><nav><ul><li><a href="/a">Home</a></li></ul></nav>{article}<footer><p>&copy; 2026 Us.</p></footer></body>'


PROSE = [f"Paragraph {w} has some ordinary words, as articles do, and ends here." for w in "one two three four five six seven eight".split()]


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("name", ["message", "alert", "notice", "promo", "page-body", "banner", "made-up"])
def test_articles_stay_whole_whatever_their_class(tag, name):
    prose = "".join(f"<p>{p}</p>" for p in PROSE)
    assert main_text.extract(_page(f'<{tag} class="{name}">{prose}</{tag}>')) == "\n".join(PROSE)
    inner = main_text.extract(_page(f'<article>{prose}<div class="{name}"><p>Inner words.</p></div></article>'))
    assert inner.startswith("\n".join(PROSE))


def test_quotes_in_attributes():
    prose = "".join(f"<p>{p}</p>" for p in PROSE)
    page = _page(f"""<article><p title=it's>One.</p>{prose}<p><a href="x"">Two.</a> it's</p></article>""")
    assert main_text.extract(page) == "\n".join(["One.", *PROSE, "Two. it's"])


def test_main_text_of_odd_pages():
    assert main_text.extract(None) == main_text.extract("") == main_text.extract("<nav>Home</nav>") == ""
    assert main_text.extract("<body><p>only a paragraph</p></body>") == "only a paragraph"
    assert main_text.extract("<article>" + "<div>" * 5 + "<p>deep</p>") == "deep"
    main_text.extract("<article>" + "<font>x " * 8000)  # must not take long
    main_text.extract("<article>" + "<div>" * 3000 + "<p>too deep to tell</p>")  # must not fail
    assert main_text.extract("<article><p>a < b > c</p></article></p></b>") == "a < b > c"


def test_messages_give_the_exact_marginals():
    model, page = main_text.trained(), main_text.parse("<div><p>a</p><nav><a>b</a></nav></div>")
    got = model.content(main_text.parse("<div><p>a</p><nav><a>b</a></nav></div>"))
    import itertools

    import numpy as np

    own = [sum((model.own[s] for s in said if s in model.own), np.zeros(2)) for said in main_text.signs(page)]
    weight, total = np.zeros(len(own)), 0.0
    for labels in itertools.product((0, 1), repeat=len(own)):
        p = np.exp(model.root[labels[0]] + sum(o[v] for o, v in zip(own, labels)) + sum(model.pair[labels[e.parent], v] for e, v in zip(page.elements[1:], labels[1:])))
        total += p
        weight += p * np.array(labels)
    assert np.allclose(got, weight / total)


def test_nearest_against_every_pair(spark):
    rnd = random.Random(4)
    rows = [(i, [rnd.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    rows += [(i, [0.5] * 8) for i in range(300, 400)]  # equal scores
    rows += [(400, None), (402, [None] * 8), (404, [float("nan")] * 8), (406, [float("inf")] * 8), (408, [0.1] * 3), (410, []), (None, [0.5] * 8), (0, rows[0][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", vector_search.whole_steps(F.col("embedding")).alias("v"))
    whole = {r.vec_id: r.v for r in df.collect() if r.v and r.vec_id is not None}
    wanted = []
    for q in [i for i in whole if i % 20 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:20], 1)]
    assert sorted(wanted) == sorted(map(tuple, vector_search.nearest(df, F.col("vec_id") % 20 == 0, 20).collect()))
    assert vector_search.nearest(df.limit(0), F.col("vec_id") % 20 == 0, 20).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 130)]
    found = dict(map(tuple, components(spark.createDataFrame([*chain, *star, (7, 7), (200, 200), (3, 2)], "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 130)} | {200: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
