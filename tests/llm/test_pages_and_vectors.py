"""Page text and vector search on small made-up tables."""

from __future__ import annotations

from itertools import product
from math import exp

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.llm.page_text import PageModel, learn_pages, main_text, read_page
from crashlake.llm.top_vectors import top_vectors

LONG = "A paragraph of the story that is long enough to look like one, with several commas, and a full stop."

# Made-up pages: with and without a marked article, cut off, and without markup.
PAGES = {
    '<nav><a href="/">Home</a></nav><article><h1>Fish &amp; chips</h1><p><b>Hot<br>food<p>x &lt; y</article><footer>&copy; me</footer>': "Fish & chips\n\nHot food\n\nx < y",
    "<head><title>T</title><script>var a = '<p>no</p>'</script></head><body><article><p>Kept<aside>Other</aside><!-- <p>gone</p> --><form><p>Join</p></form></article>": "Kept",
    f"<div class='menu'><a href='/'>Home</a></div><div class='story'><p>{LONG}</p><p>{LONG}</p><div class='comments'><p>{LONG}</p></div></div>": f"{LONG}\n\n{LONG}",
    '<nav><a href="/"><svg class="icon" /></a></nav><article><p>After<svg/> icons</p></article><svg><text>Drawn</text></svg>': "After icons",
    "<article><p>See:</p><ul><li>one<li><a href='/2'>two</a></ul><table><tr><td>5<td>6</table><blockquote>Said</blockquote></article>": "See:\n\none\n\ntwo\n\n5\n\n6\n\nSaid",
    f"<body class='has-sidebar'><main id='content-with-sidebar'><p>{LONG}</p></main><div class='sidebar-right'><p>{LONG}</p></div></body>": LONG,
    "<article class='post-widget-area'><p>Kept</p></article><p>Loose</p>": "Kept",
    f"<article><h1>Title</h1><p>Short</p>{'<div class=ad>Buy</div>' * 12}<div id='comments'>{f'<p>{LONG}</p>' * 12}</div></article>": "Title\n\nShort",
    f"<ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul><div><p>{LONG}</p><ul><li>An item</ul></div><p><a href='/i'>Imprint</a></p>": f"{LONG}\n\nAn item",
    "<article><p>Cut of": "Cut of",
    "": "",
}


def test_main_text_of_odd_pages(spark, sf_mid):
    pages = spark.read.parquet(f"{sf_mid}/pages.parquet")
    rows = spark.createDataFrame([(i, x, "?") for i, x in enumerate([*PAGES, None])], "page_id int, html string, text string")
    found = rows.select("page_id", main_text(spark, learn_pages(pages), F.col("html")).alias("found")).orderBy("page_id").collect()
    assert [r.found for r in found] == [*PAGES.values(), ""]


def test_block_chances_match_summing_over_all_states():
    pages = ["<ul><li><a href='/'>Home</a></ul><div class='tale'><p>Some words here</p><p>More</p></div>", "<main><p>In</p><ul><li>a<li>b</ul></main><div>Out</div>"]
    model = PageModel({"name tale": 0.7, "text 1 4": -1.2, "text 2 0": 0.4, "text 0 0": -0.3}, -1.0, 0.1, 0.05)
    for page in map(read_page, pages):
        own, potentials = model.factors(page)
        weights = {}
        for states in product((0, 1), repeat=len(own)):
            weight = exp(sum(x for x, state in zip(own, states) if state))
            for i in range(1, len(own)):
                weight *= potentials[i][2 * states[page.blocks[i].parent] + states[i]]
            weights[states] = weight
        want = [sum(w for states, w in weights.items() if states[i]) / sum(weights.values()) for i in range(len(own))]
        assert model.content(page) == pytest.approx(want)


def test_model_learns_from_the_few_labelled_pages(spark):
    pages = [f"<div><p>Page {i}</p></div>" for i in range(400)] + [f"<Article><p class='tale'>Story {i}</p></article>" for i in range(8)]
    model = learn_pages(spark.createDataFrame([(x,) for x in pages], "html string"), most_pages=8)
    assert "name tale" in model.evidence


def test_top_vectors_match_scoring_all(spark):
    draw = np.random.default_rng(5)
    vectors = [draw.normal(size=8).tolist() for _ in range(300)]
    vectors[20:40] = [vectors[20]] * 20  # ties
    odd = [(900, None), (901, [None, 1.0]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, vectors[0]), (50, vectors[50])]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit("?"))
    found = top_vectors(rows, F.col("vec_id") % 50 == 0, query_block=2, candidate_block=64)
    numbers = np.floor(256 * np.array(vectors, np.float32).astype(float))
    want = set()
    for query in range(0, 300, 50):
        scores = numbers @ numbers[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        want |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want
    assert top_vectors(rows.limit(0), F.lit(True)).count() == 0
