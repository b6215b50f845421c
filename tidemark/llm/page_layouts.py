"""Made-up web pages whose main text is known, to train the text extractor on.

Each element that belongs to the main text has the attribute ``data-main``.
Every second page has class names and ids that say nothing, so that trees
trained here also learn from structure.
"""

from __future__ import annotations

import random
import re

MARK = "data-main"
SYLLABLES = "an be co der en fi gra ho in ka lo mer no or pa que ri so ta un ver wi za".split()


def pages(n: int, seed: int = 4) -> list[str]:
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        made = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(low, high))]
        return " ".join(w + draw.choice(["", "", "", "", ",", "."]) for w in made).capitalize() + draw.choice([".", ".", ""])

    def named(tag: str, names: str, inner: str) -> str:
        name = draw.choice(names.split())
        how = draw.choice([f' class="{name}"', f' id="{name}"', f' class="{name} box-{draw.randrange(9)}"'])
        return f"<{tag}{how}>{inner}</{tag}>"

    def links(low: int, high: int) -> str:
        rows = [f'<a href="/{i}">{words(1, 4)}</a>' for i in range(draw.randint(low, high))]
        return draw.choice(["<ul>" + "".join(f"<li>{r}</li>" for r in rows) + "</ul>", " | ".join(rows)])

    def prose(low: int, high: int, mark: str = "") -> str:
        return "".join(f"<p{mark}>{words(*draw.choice([(1, 6), (10, 40), (40, 120)]))}</p>" for _ in range(draw.randint(low, high)))

    def article() -> str:
        m = f" {MARK}"
        parts = [f"<h1{m}>{words(3, 12)}</h1>" if draw.random() < 0.8 else ""]
        for _ in range(draw.randint(1, 4)):
            parts.append(prose(1, 6, m))
            parts.append(
                draw.choice([
                    "", "", f"<h2{m}>{words(2, 6)}</h2>", f"<blockquote{m}>{words(10, 30)}</blockquote>",
                    f"<ul{m}>" + "".join(f"<li{m}>{words(2, 20)}</li>" for _ in range(draw.randint(2, 6))) + "</ul>",
                    f"<table{m}><tr{m}><td{m}>{words(1, 3)}</td><td{m}>{words(1, 3)}</td></tr></table>", f"<pre{m}>{words(5, 30)}</pre>",
                    named("div", "ad ads advert promo sponsored", words(3, 20)),
                ])
            )
        inner = "".join(parts)
        tag, name = draw.choice([
            ("article", ""), ("article", ""), ("main", ""), ("div", "content"), ("div", "article-body"), ("div", "post"),
            ("section", "entry-content"), ("div", "story"), ("div", ""), ("div", "main-text"),
        ])
        inner = f"<{tag}{m}" + (f' class="{name}"' if name else "") + f">{inner}</{tag}>"
        return f"<div{m}>{inner}</div>" if draw.random() < 0.2 else inner

    menu = [
        lambda: f"<nav>{links(3, 9)}</nav>",
        lambda: named("div", "menu navbar navigation nav topnav breadcrumb breadcrumbs", links(3, 9)),
        lambda: f"<header>{words(1, 6)}{links(0, 4)}</header>",
        lambda: named("div", "header masthead site-header logo", words(1, 10)),
        lambda: named("div", "cookie-notice consent notice banner alert gdpr", prose(1, 2)),
        lambda: named("div", "ad ads advert advertisement promo sponsored", words(3, 25)),
        lambda: named("form", "search login newsletter subscribe", f"{words(1, 8)}<input>"),
    ]
    rest = [
        lambda: f"<aside>{prose(1, 3)}{links(2, 6)}</aside>",
        lambda: named("div", "sidebar widget related recommended popular more-stories", f"<h3>{words(1, 4)}</h3>{links(3, 8)}"),
        lambda: named("div", "sidebar side widget", prose(1, 3)),
        lambda: named(
            draw.choice(["div", "section"]), "comments comment-list responses discussion replies",
            "".join(named("div", "comment reply comment-body", prose(1, 2)) for _ in range(draw.randint(1, 6))),
        ),
        lambda: named("div", "share social tags newsletter subscribe popup modal", words(2, 12)),
        lambda: named("div", "ad ads advert promo sponsored", words(3, 25)),
        lambda: named("form", "contact signup comment-form", f"<p>{words(3, 12)}</p><textarea></textarea>"),
        lambda: f"<footer>{draw.choice([words(3, 20), prose(1, 2), links(2, 6)])}</footer>",
        lambda: named("div", "footer copyright legal site-footer", words(3, 20)),
    ]

    def page() -> str:
        top = "".join(part() for part in draw.sample(menu, draw.randint(0, 4)))
        bottom = "".join(part() for part in draw.sample(rest, draw.randint(0, 5)))
        middle = (draw.choice(rest)() if draw.random() < 0.2 else "") + article()
        body = f"{top}{middle}{bottom}"
        return f"<html {MARK}><head><title>{words(2, 8)}</title></head><body {MARK}>{body}</body></html>"

    return [re.sub(r'(class|id)="[^"]*"', r'\1="x1"', page()) if i % 2 else page() for i in range(n)]
