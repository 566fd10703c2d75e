"""Labelled web pages that the main-text model learns from.

Pages are put together from the parts below: the containers that sites put
their article in and the containers of everything around it.  Each labelled
element carries ``data-main`` (1: main text, 0: not), which its descendants
inherit.  Words are meaningless; the model sees tags, attribute words, text
lengths and link shares only.
"""

from __future__ import annotations

import random

# Elements that hold a page's article.
MAIN = (
    "article", "main", 'main id="main"', 'div class="article"', 'div class="article-body"', 'div class="post"',
    'div class="post-content"', 'div class="entry-content"', 'div id="content"', 'div class="content"',
    'div class="story"', 'div class="story-body"', 'section class="text"', 'div class="blog-post"',
    'div itemprop="articleBody"', 'article class="post"', 'article class="entry"', 'div role="main"',
)
# Elements around or between the paragraphs of an article, by how they are filled.
LINKS = (
    "nav", 'nav class="navbar"', 'div class="menu"', 'ul class="nav"', 'div id="navigation"', 'div class="breadcrumb"',
    'div class="breadcrumbs"', 'div class="related"', 'div class="related-posts"', 'div class="share"',
    'div class="social"', 'div class="tags"', 'ul class="pagination"', 'div class="toc"', 'div role="navigation"',
    'aside class="links"', 'div class="recommended"', 'div class="popular"', 'div id="menu"', 'div class="topbar"',
)
PROSE = (
    "header", 'header class="site-header"', 'div id="header"', "footer", 'footer class="site-footer"', 'div id="footer"',
    'div class="footer"', "aside", 'aside class="sidebar"', 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"',
    'div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="banner"',
    'div class="sponsored"', 'div class="promo"', 'aside class="ad"', 'div class="cookie"', 'div class="cookie-notice"',
    'div class="notice"', 'div class="consent"', 'div class="popup"', 'div class="modal"', 'div class="alert"',
    'div class="newsletter"', 'div class="subscribe"', 'div class="signup"', 'form class="search"', "form",
    'div class="login"', 'div class="copyright"', 'div class="disclaimer"', 'div role="dialog"', 'div role="banner"',
    'div role="complementary"', 'div role="contentinfo"', 'div class="gdpr"', 'div class="paywall"',
)
COMMENTS = (
    'section class="comments"', 'div id="comments"', 'div class="comments"', 'ol class="comment-list"',
    'div class="comment-thread"', 'div class="replies"', 'div class="discussion"', 'div class="responses"',
    'div id="disqus"', 'section id="comments"',
)
WRAPPERS = ("", "", 'div class="wrapper"', 'div class="container"', 'div class="page"', 'div class="row"')
PARAGRAPHS = ("p", "p", "p", "p", "h2", "blockquote", "ul", "pre", "div")


def _prose(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choice("aeinorstl") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "!", ""])


def _element(opening: str, inside: str, label: int | None = None) -> str:
    if not opening:
        return inside
    mark = "" if label is None else f' data-main="{label}"'
    return f"<{opening}{mark}>{inside}</{opening.split()[0]}>"


def _around(rng: random.Random) -> str:
    """One piece that is not main text."""
    kind = rng.random()
    if kind < 0.4:
        links = "".join(f'<li><a href="#">{_prose(rng, 1, 4)}</a></li>' for _ in range(rng.randint(2, 8)))
        return _element(rng.choice(LINKS), f"<ul>{links}</ul>" if rng.random() < 0.7 else links.replace("li>", "span>"), 0)
    if kind < 0.85:
        text = _prose(rng, 1, 30)
        return _element(rng.choice(PROSE), text if rng.random() < 0.5 else f"<p>{text}</p>", 0)
    replies = "".join(_element(rng.choice(["p", "li", 'div class="comment"']), _prose(rng, 2, 60))
                      for _ in range(rng.randint(1, 5)))
    return _element(rng.choice(COMMENTS), replies, 0)


def _article(rng: random.Random) -> str:
    opening = rng.choice(MAIN) if rng.random() < 0.9 else ""   # some pages have no container for it
    own = None if opening else 1
    parts = [_element("h1", _prose(rng, 2, 12), own)] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 9)):
        tag, text = rng.choice(PARAGRAPHS), _prose(rng, 1, rng.choice([3, 20, 120]))
        if rng.random() < 0.15:
            text += f' <a href="#">{_prose(rng, 1, 3)}</a>'
        parts.append(_element(tag, f"<li>{text}</li><li>{_prose(rng, 1, 12)}</li>" if tag == "ul" else text, own))
        if rng.random() < 0.12:
            parts.append(_around(rng))
    return _element(opening, "".join(parts), 1)


def labelled_pages(n_pages: int = 500, seed: int = 3) -> list[str]:
    """``n_pages`` pages whose elements are labelled with ``data-main``; the same ones for a seed."""
    rng, pages = random.Random(seed), []
    for _ in range(n_pages):
        if rng.random() < 0.03:   # text with hardly any markup
            pages.append(f'<html data-main="1">{_prose(rng, 1, 200)}<br>{_prose(rng, 1, 50)}</html>')
            continue
        before = [_around(rng) for _ in range(rng.randint(0, 4))]
        after = [_around(rng) for _ in range(rng.randint(0, 4))]
        body = _element(rng.choice(WRAPPERS), "".join([*before, _article(rng), *after]))
        pages.append(f'<html><head><title>{_prose(rng, 2, 8)}</title></head><body data-main="0">{body}</body></html>')
    return pages
