import time

import pytest

from mirrorlake.llm import extraction
from mirrorlake.llm.extraction import main_text

STORY = "<h1>The title</h1><p>A first long paragraph, with <b>some</b> marks; and more text than the rest of it.</p><p>Another one, also of some length, ends here.</p>"
TEXT = ("The title\nA first long paragraph, with some marks; and more text than the rest of it.\n"
        "Another one, also of some length, ends here.")


@pytest.mark.parametrize("element", ["article", "div", "section"])
def test_ratios_choose_the_content(element):
    """No name tells that the links and the short note are not content."""
    links = "<div><a href=1>One</a> <a href=2>Two</a></div><div><i>Buy now</i></div>"
    page = f"<html><body>{links}<{element}>{STORY}</{element}><div class=sidebar>Aside, with a sentence.</div></body></html>"
    assert main_text(page) == TEXT
    assert main_text(page, share=0).startswith("One Two\nBuy now\nThe title") and main_text(page, share=0).endswith("Aside, with a sentence.")


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain, text", "plain, text"), ("<p title=Bob's>One, two.</p>", "One, two."), ('<p title="a>b">One.</p>', "One."),
    ("<p>One.<script>if (a>b) x", "One."), ("<p>One.<!-- a <b> c", "One."), ("<p>One.<!-- x --> Two.<a href", "One. Two."), ("<p>a &lt; b &amp; c.</p>", "a < b & c."),
    ("<ul><li>One.<li>Two.</ul><table><tr><td>A.<td>B.<tr><td>C.</table>", "One.\nTwo.\nA.\nB.\nC."), ("<p>One\n  line.<br>Next</p>", "One line. Next")])
def test_markup(html, text):
    assert main_text(html) == text


def test_time_grows_with_length():
    """Made-up broken pages: open tags, open elements, quotes and ends without a start."""
    for part in ("<a ", "<b>x", "<b><h2>", '<i a="', "</q><b>", "<li>", "<div class=nav>x", "<!-", "<article>x"):
        began = time.process_time()
        main_text("<p><div>" + part * 40_000)
        assert time.process_time() - began < 8, part


def test_table_of_odd_pages(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet")
    odd = pages.withColumn("text", pages["url"]).withColumn("n_chars", pages["page_id"])
    found = extraction.extract(odd.union(odd)).collect()
    assert len(found) == 2 * pages.count() and all(r.n_chars == len(r.text) for r in found)
    assert extraction.extract(odd.limit(0)).count() == 0
