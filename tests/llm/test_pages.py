import random
import time

import numpy as np
import pytest

from tidemark.llm import extraction, page_trees

TEXT = "One two three four"


def main_texts(spark, pages):
    rows = [(i, f"http://made.up/{i}", page, "x", "x") for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string, template string")
    return {row.page_id: row.text for row in extraction.extract_main_text(table).collect()}


@pytest.mark.parametrize("page, text", [
    ("<body class='post right-sidebar'><article><p>A</article><div id=sidebar>x</div>", "A"),
    ("<body class='single comments-open'><article><p>A</article><ol class='comments-list'><li>x</ol>", "A"),
    ("<header class=site-header>x</header><article><header class='entry-header'><h1>T</h1></header><p>A</article>", "T\n\nA"),
    ("<main><section id='related-work'><p>A</section><div class='related-posts'>x</div></main>", "A"),
    ("<header><h1>T</h1></header><main><p>A</main><footer>x</footer>", "T\n\nA"),
    ("<form id=aspnet><nav>x</nav><article>A</article></form><form>x</form>", "A"),
    ("<div id=comments><article class=comment>x</article></div>", "x"),
    ("<article><h1>T</h1></article><div id=comments><article class=comment>x</article></div>", "T"),
    ("<p>A &amp; <b>b</b>\n c<script>x</script><!-- x --><ul><li>d<li>e</ul>", "A & b c\n\nd\n\ne"),
    ("<p>A</p><a href='x>never ends", "A"),
])
def test_names_drop_asides_and_no_articles(page, text):
    assert extraction.main_text(page, ()) == text


def test_wrapper_of_a_host(spark):
    # Made-up pages of one host: the same lines around articles of different lengths, one of them in a moving place.
    draw = random.Random(1)
    pages, wanted = [], []
    for i in range(30):
        own = [f"Text {i} {j}" for j in range(draw.randrange(1, 9))]
        advert = f"<section>{draw.random()}</section>" if i % 2 else ""
        parts = "".join(f"<p>{text}</p>" for text in own)
        pages.append(f"<div>Top</div>{advert}<article><h1>T {i}</h1><p>Share this story</p>{parts}</article><div>Bottom</div>")
        wanted.append("\n\n".join([f"T {i}", *own]))
    texts = main_texts(spark, [*pages, *pages[:3] * 9, None, ""])
    for i, text in enumerate(wanted):
        assert texts[i].endswith(text) and "Share" not in texts[i] and "Top" not in texts[i] and "Bottom" not in texts[i]
    assert texts[len(texts) - 1] == texts[len(texts) - 2] == ""
    assert main_texts(spark, pages)[0] == wanted[0]


def test_matching_is_the_best_in_order():
    draw = np.random.default_rng(4)

    def brute(a, b):
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, (x, n) in enumerate(a, 1):
            for j, (y, m) in enumerate(b, 1):
                best[i, j] = max(best[i - 1, j], best[i, j - 1], best[i - 1, j - 1] + (x == y) * min(n, m))
        return best[-1, -1]

    for _ in range(200):
        a, b = (np.stack([draw.integers(0, 3, n), np.ones(n, int)], 1) for n in draw.integers(1, 12, 2))
        found = page_trees.matched(a[:, 0], b[:, 0], a[:, 1], b[:, 1])
        assert len(found) == brute(a, b)
        assert all(a[i, 0] == b[j, 0] for i, j in found)
        assert sorted(found) == sorted(found, key=lambda x: x[1]) and len({i for i, _ in found}) == len(found)


def test_broken_pages_take_linear_time():
    start = time.perf_counter()
    for part in ("<a ", "<a '", '<a "', "<!x ", "<div>", "</p>", "<p>x", "<div>x", "<!-- "):
        page_trees.PageTree(part * 50_000)
    assert time.perf_counter() - start < 60
