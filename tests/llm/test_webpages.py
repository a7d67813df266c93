"""Main text of made-up pages."""

import pytest

from cityflow.llm.webpages import page_blocks

ARTICLE = "<article><p>Text</p><div class='ad'>Buy</div></article>"


@pytest.mark.parametrize("page", [
    ARTICLE,
    f"<div class='content has-sidebar'>{ARTICLE}</div>",
    f"<form><nav>Menu</nav>{ARTICLE}<aside><article>Teaser</article></aside></form>",
    f"<main><div class='social'>{ARTICLE}</div></main>",
    "<article class='post social-news'><p>Text</p></article>",
    "<article class='social'><p>Text</p></article><p>Other</p>",
    f"{ARTICLE}<section class='comments'><article class='comment'>Nice</article></section>",
])
def test_article_is_kept_whatever_holds_it(page):
    assert page_blocks(page) == (True, ["Text"])
