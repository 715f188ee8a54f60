"""Language identification by held-out accuracy, page texts by hand, token counts by brute force."""

from __future__ import annotations

import html
import os
import random
import re

import numpy as np
import pytest

from riskfold.llm import attribution, language, pages, queries
from tests.conftest import data_root


def test_held_out_languages(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    found = queries.predicted_languages(spark, data_dir).join(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id").where("held_out").collect()
    right = np.mean([r.lang == r.lang_pred for r in found])
    assert len(found) > 100 and right > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_languages(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 !!", "en"), (4, "the cat and the dog", "en"), (5, "der Hund und die Katze", "de"), (None, "x", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(documents, language.train(documents)).collect()}
    assert found[1] == found[2] == found[3] == "und" and found[4] == "en" and found[5] == "de"
    assert {r.lang_pred for r in language.identify(documents, language.train(documents.limit(0))).collect()} == {"und"}


def test_articles_of_the_page_table(spark):
    """The pages' only article element holds the main text; its blocks are cut out here by patterns."""
    data_dir = os.path.join(data_root(), "sf0.01")
    source = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    for row in queries.page_texts(spark, data_dir).collect():
        article = re.search(r"<article>(.*)</article>", source[row.page_id], re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", article)
        expected = [" ".join(html.unescape(re.sub(r"</?\w+>", " ", b) if "<br" in b else re.sub(r"</?\w+>", "", b)).split()) for b in blocks]
        assert row.text == "\n".join(b for b in expected if b)
        assert row.n_chars == len(row.text)


def test_odd_pages(spark):
    menu = "<nav>Menu <a href=x>one</a></nav>"
    body = "<div id='post-12'><h2>Head</h2><p>One &amp; two<p>three <b>four</b>\n five</div>"
    rows = [(i, f"http://a.org/{i}", f"<body>{menu}{body.replace('12', str(i))}<div class='ad'>Buy</div><script>if (a<b) '</p>'</script><footer>F</footer>") for i in range(3)]
    rows += [(3, "http://a.org/3", None), (4, None, ""), (5, "http://b.org", "plain 1 < 2 text"), (6, "http://b.org", "<p>open <!-- never closed"),
             (7, "http://A.org/7", "<body><div class=comments>Many long words of readers, more than the post has.</div><div id=post-7>Tiny</div>"), (None, "http://a.org", "<div")]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Head\nOne & two\nthree four five"
    assert found == {0: text, 1: text, 2: text, 3: "", 4: "", 5: "plain 1 < 2 text", 6: "open", 7: "Tiny", None: ""}


def test_wrappers_named_like_menus_keep_their_text():
    article = "<h1>Head</h1><p>A long story about the town and its river.</p><p>It goes on for a while.</p>"
    text = "Head\nA long story about the town and its river.\nIt goes on for a while."
    side = "<div class='sidebar'>Short note <a href=x>More</a></div>"
    for wrapper in ("class='content-sidebar-wrap'", "class=has-sidebar", "id='search-page'", "class='header share'"):
        for tag in ("article", "main", "div"):
            page = f"<body><div {wrapper}><{tag}>{article}</{tag}>{side}</div><div>© Town News</div></body>"
            assert pages.main_text(page, pages.vote(page)) == pages.main_text(page, None) == text
    # The host's path leads through a wrapper, also where readers wrote more than the author.
    winner = pages.vote(f"<body><div class=has-sidebar><div id=post>{article}</div>{side}</div></body>")
    page = f"<body><div class=has-sidebar><div id=post>Tiny</div>{side}</div><div class=comments>{article}</div></body>"
    assert pages.main_text(page, winner) == "Tiny"


def test_comments_longer_than_the_article_stay_out(spark):
    comments = "<p>" + "Readers write a great many words below a short story. " * 20 + "</p>"  # invented
    for article in ("<article><h1>Head</h1><p>Short story.</p></article>", "<div class='post has-comments'><h1>Head</h1><p>Short story.</p></div>"):
        for below in (f"<div class=comments>{comments}</div>", f"<section id=comment-list><article class=comment-body>{comments}</article></section>", f"<div id=disqus_thread>{comments}</div>"):
            page = f"<html><body><nav>Menu</nav>{article}{below}</body></html>"
            assert pages.main_text(page, pages.vote(page)) == pages.main_text(page, None) == "Head\nShort story."
    assert pages.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_headings_and_leads_beside_the_body_stay():
    body = "<p>" + "The story goes on and on. " * 8 + "</p>"
    inner = f"<div id=post-7><h1>Head</h1><p>A lead of some words.</p><div class=body>{body}</div></div>"
    page = f"<html><body><nav>Menu</nav>{inner}<div><a href=x>Imprint</a> <a href=y>Contact</a></div><div>© Town News</div></body></html>"
    assert pages.vote(page).endswith("div.post-0")
    assert pages.main_text(page, pages.vote(page)) == "Head\nA lead of some words.\n" + ("The story goes on and on. " * 8).strip()


@pytest.mark.parametrize("rule", attribution.RULES)
def test_tokens_of_sections(spark, rule):
    rng = random.Random(1)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], attribution.RANKS), "rb") as file:
        encoding = attribution.Tokenizer(file.read()).encoding
    rows = []
    for i in range(30):
        text = "".join(rng.choice(["hello ", "wörld", "\n", "日本", " the", "\n\n", "x1 "]) for _ in range(rng.randint(0, 30)))
        cuts = sorted(rng.sample(range(len(text) + 1), min(6, len(text) + 1) // 2 * 2))
        rows.append((i, text, list(zip(cuts[::2], cuts[1::2]))))
    rows.append((99, None, None))
    documents = spark.createDataFrame(rows, "doc_id long, text string, parts array<struct<start: long, end: long>>")
    for column in (None, "parts"):
        found = {r.doc_id: r for r in attribution.count_tokens(documents, sections_column=column, rule=rule).collect()}
        for i, text, spans in rows:
            text = text or ""
            if column is None:
                spans = [m.span() for m in re.finditer(r"[^\n]+", text)]
            owner = [[k for k, (a, b) in enumerate(spans or []) if a <= at < b] for at, c in enumerate(text) for _ in c.encode()]
            counts, outside, at = [0] * len(spans or []), 0, 0
            tokens = encoding.encode_ordinary(text)
            for token in tokens:
                size = len(encoding.decode_single_token_bytes(token))
                held = [k for own in owner[at : at + size] for k in own]
                at += size
                if held:
                    counts[{"first": held[0], "last": held[-1], "most": max(dict.fromkeys(held), key=held.count)}[rule]] += 1
                else:
                    outside += 1
            row = found[i]
            assert (row.n_tokens, row.n_outside, [s.n_tokens for s in row.sections]) == (len(tokens), outside, counts)
            assert [(s.start, s.end) for s in row.sections] == (spans or [])


def test_tokens_around_long_white_space(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], attribution.RANKS), "rb") as file:
        tokenizer = attribution.Tokenizer(file.read())
    for gap in (" " * 5000, "\n" * 5000, " \n\t\u3000" * 1250):
        for text in (f"one{gap}two", f"one{gap}", f"{gap}two", gap, f"a{gap}b{gap}!"):
            assert tokenizer.encode(text) == tokenizer.encoding.encode_ordinary(text)
    rows = [(1, "a" + " " * 2_000_000 + "b", "x", 1)] * 2 + [(2, "a b", "x", 1)]
    found = attribution.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, id string, spans int")).orderBy("doc_id").collect()
    assert found[0] == found[1] and found[0].n_tokens > found[2].n_tokens == 2
    assert attribution.count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
