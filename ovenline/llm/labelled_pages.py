"""Labelled web pages to train the main text extractor on.

The pages are made up: layouts, tags, class names and texts are drawn at random
from what web sites commonly use. The blocks of the article are inside elements marked
``data-main="1"``, all other blocks are not.
"""

from __future__ import annotations

import random

#: Class or id names that sites give to the parts around an article.
AROUND = {
    "nav": "nav menu navbar navigation breadcrumb topnav site-menu main-menu",
    "header": "header site-header masthead top-bar branding",
    "footer": "footer site-footer copyright legal colophon bottom",
    "aside": "sidebar side widget related recommended most-read rail",
    "ad": "ad ads advert advertisement sponsored promo banner ad-slot",
    "notice": "notice cookie cookie-banner consent alert subscribe newsletter popup modal paywall",
    "comments": "comments comment comment-list replies responses disqus discussion",
    "share": "share social sharing follow tags",
    "form": "search login signup contact form",
}
INSIDE = "content article post entry story main-content post-body article-body entry-content text body page"


def words(rng: random.Random, count: int) -> str:
    made = ["".join(rng.choice("aeioutnrsldmcpbgh") for _ in range(rng.randint(1, 10))) for _ in range(count)]
    return " ".join(made).capitalize()


def sentences(rng: random.Random, most: int) -> str:
    text = " ".join(f"{words(rng, rng.randint(1, 18))}." for _ in range(rng.randint(1, most)))
    return text if rng.random() < 0.7 else text[:-1]


def links(rng: random.Random) -> str:
    items = "".join(f'<li><a href="/{i}">{words(rng, rng.randint(1, 3))}</a></li>' for i in range(rng.randint(2, 8)))
    return f"<ul>{items}</ul>"


def around(rng: random.Random, kind: str) -> str:
    """A part of the page that is not the article."""
    name = rng.choice(AROUND[kind].split())
    tag = kind if kind in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.7 else rng.choice(["div", "section"])
    mark = "" if tag == kind and rng.random() < 0.6 else f' {rng.choice(["class", "id"])}="{name}"'
    if kind == "nav":
        inner = links(rng)
    elif kind == "comments":
        inner = "".join(f'<div class="comment"><p>{sentences(rng, 3)}</p></div>' for _ in range(rng.randint(1, 4)))
    elif kind == "form":
        inner = f"<label>{words(rng, 2)}</label><input><button>{words(rng, 1)}</button>"
    elif kind == "footer":
        inner = rng.choice(["", links(rng)]) + f"&copy; {words(rng, 2)} &middot; {sentences(rng, 2)}"
    elif kind == "aside":
        inner = f"<h3>{words(rng, 2)}</h3>" + rng.choice([links(rng), f"<p>{sentences(rng, 2)}</p>"])
    elif kind == "header":
        inner = f'<a href="/">{words(rng, 2)}</a>' + rng.choice(["", f"<p>{words(rng, 4)}</p>"])
    else:
        inner = rng.choice([sentences(rng, 3), f"<p>{sentences(rng, 2)}</p>", f'<a href="/x">{words(rng, 5)}</a>'])
    return f"<{tag}{mark}>{inner}</{tag}>"


def article(rng: random.Random) -> str:
    tag = rng.choice(["article", "article", "main", "div", "section"])
    mark = f' class="{rng.choice(INSIDE.split())}"' if tag in ("div", "section") or rng.random() < 0.3 else ""
    parts = [f"<h1>{words(rng, rng.randint(1, 10))}</h1>"] if rng.random() < 0.9 else []
    for _ in range(rng.randint(1, 12)):
        text = sentences(rng, rng.choice([1, 2, 8]))
        parts.append(rng.choices(
            [f"<p>{text}</p>", f"<p><b>{text}<br>", f"<h2>{words(rng, 4)}</h2>", f"<blockquote><p>{text}</p></blockquote>",
             f"<ul><li>{text}</li><li>{text}</li></ul>", f'<p>{text} <a href="/y">{words(rng, 2)}</a> {text}</p>',
             f"<pre>{text}</pre>", f"<table><tr><td>{words(rng, 1)}</td><td>{words(rng, 1)}</td></tr></table>", text],
            [12, 4, 2, 1, 1, 2, 0.5, 0.5, 1],
        )[0])
    body = f'<div data-main="1">{"".join(parts)}</div>'
    if rng.random() < 0.3:  # something foreign between the paragraphs
        half = len(parts) // 2
        body = (
            f'<div data-main="1">{"".join(parts[:half])}</div>{around(rng, rng.choice(["ad", "share", "notice", "aside"]))}'
            f'<div data-main="1">{"".join(parts[half:])}</div>'
        )
    inside = around(rng, "comments") if rng.random() < 0.3 else ""
    return f"<{tag}{mark}>{body}{inside}</{tag}>"


def page(rng: random.Random) -> str:
    before = [around(rng, kind) for kind in ("header", "nav", "notice", "ad", "form") if rng.random() < 0.5]
    after = [around(rng, kind) for kind in ("share", "aside", "comments", "ad", "footer") if rng.random() < 0.5]
    rng.shuffle(before)
    return f"<html><head><title>{words(rng, 5)}</title></head><body>{''.join(before)}{article(rng)}{''.join(after)}</body></html>"


def labelled_pages(count: int = 600, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    return [page(rng) for _ in range(count)]
