"""Labelled web pages in many layouts, to train the main-text extractor on.

The pages and their words are made up: only structure, lengths and attribute names matter to the
model.  An element with the attribute ``data-main`` holds the main text; one with ``data-not`` inside
it does not.
"""

from __future__ import annotations

from random import Random

CONTENT_NAMES = ("content article post entry story main body text post-content entry-content article-body "
                 "main-content page-content").split()
PLAIN_NAMES = "row col wrapper container inner box block grid section-1 left right wide".split()
AD_NAMES = "ad ads advert advertisement banner promo sponsored ad-slot".split()
SIDE_NAMES = "sidebar side widget related recommended trending popular more-stories".split()
COMMENT_NAMES = "comments comment-list replies discussion responses".split()
NOTICE_NAMES = "cookie-notice consent notice alert popup modal gdpr".split()
FOOT_NAMES = "footer site-footer copyright legal colophon".split()
HEAD_NAMES = "header site-header masthead topbar branding".split()
MENU_NAMES = "nav menu navbar breadcrumbs navigation tabs pagination".split()
SHARE_NAMES = "share social share-buttons follow subscribe newsletter signup".split()


class Layouts:
    def __init__(self, seed: int):
        self.rng = Random(seed)

    def words(self, low: int, high: int) -> str:
        rng = self.rng
        picked = ["".join(rng.choices("aeiounrstlm", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        for k in range(rng.randint(5, 12), len(picked), rng.randint(5, 14)):
            picked[k] += rng.choice(",.,.;")
        return " ".join(picked).capitalize() + rng.choice([".", ".", "", "!"])

    def element(self, tags: str, names, inner: str, mark: str = "") -> str:
        """An element of one of the tags; its class or id is one of the names, if any."""
        rng = self.rng
        tag, name = rng.choice(tags.split()), rng.choice(names) if names else ""
        named = f' {rng.choice(["class", "class", "id"])}="{name}"' if name and rng.random() < 0.95 else ""
        return f"<{tag}{named} {mark}>{inner}</{tag}>"

    def links(self, low: int, high: int) -> str:
        rng = self.rng
        wrap = rng.choice(["<li>{}</li>", "<li>{}</li>", "{} ", "<div>{}</div>"])
        inner = "".join(wrap.format(f'<a href="/x">{self.words(1, rng.choice([1, 3, 9]))}</a>') for _ in range(rng.randint(low, high)))
        return f"<ul>{inner}</ul>" if "li" in wrap else inner

    def paragraph(self) -> str:
        rng = self.rng
        text = self.words(1, rng.choice([3, 15, 60, 150]))
        if rng.random() < 0.2:
            text = f'{text} <a href="/y">{self.words(1, 4)}</a> {self.words(1, 20)}'
        return rng.choice(["<p>{}</p>"] * 6 + ["<p>{}", "<p><b>{}<br>", "<div>{}</div>"]).format(text)

    def prose(self, low: int, high: int) -> str:
        rng, parts = self.rng, []
        for _ in range(rng.randint(low, high)):
            kind = rng.random()
            if kind < 0.82:
                parts.append(self.paragraph())
            elif kind < 0.9:
                parts.append(f"<h2>{self.words(1, 8)}</h2>")
            elif kind < 0.94:
                parts.append("<ul>" + "".join(f"<li>{self.words(2, 15)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.97:
                parts.append(f"<blockquote>{self.paragraph()}</blockquote>")
            else:
                parts.append("<table>" + f"<tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr>" * 3 + "</table>")
        return "".join(parts)

    def extra(self, mark: str = "") -> str:
        """Something that is not main text."""
        rng, kind = self.rng, self.rng.random()
        if kind < 0.3:
            body = rng.choice([self.words(2, 30), self.prose(1, 2)])
            return self.element("div div div aside section", AD_NAMES, body, mark)
        if kind < 0.5:
            title = f"<h3>{self.words(1, 4)}</h3>" if rng.random() < 0.6 else ""
            return self.element("div aside aside section", SIDE_NAMES, title + rng.choice([self.links(3, 9), self.prose(1, 3)]), mark)
        if kind < 0.65:
            replies = "".join(self.element("div li article", ["comment", "reply", "comment-body"],
                                           f"<span>{self.words(1, 2)}</span>{self.paragraph()}") for _ in range(rng.randint(1, 8)))
            return self.element("div section ol", COMMENT_NAMES, f"<h3>{self.words(1, 3)}</h3>{replies}", mark)
        if kind < 0.8:
            return self.element("div section", NOTICE_NAMES, f"<p>{self.words(5, 40)}</p><button>OK</button>", mark)
        if kind < 0.9:
            return self.element("form", SHARE_NAMES, f"<label>{self.words(1, 6)}</label><input><p>{self.words(2, 12)}</p>", mark)
        return self.element("div ul", SHARE_NAMES, self.links(2, 5), mark)

    def article(self) -> str:
        rng = self.rng
        title = f"<h1>{self.words(1, 12)}</h1>" if rng.random() < 0.85 else ""
        if title and rng.random() < 0.2:
            title = f"<header>{title}</header>"
        body = title + self.prose(0 if title else 1, rng.choice([2, 8, 30]))
        if rng.random() < 0.3:
            body = self.element("div section", CONTENT_NAMES + PLAIN_NAMES, body)
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            body = body + self.extra("data-not") if rng.random() < 0.7 else self.extra("data-not") + body
        if rng.random() < 0.5:
            return self.element("article article main", rng.choice([None, CONTENT_NAMES]), body, "data-main")
        return self.element("div div section td", CONTENT_NAMES, body, "data-main")

    def page(self) -> str:
        rng = self.rng
        top = [self.element(*rng.choice([("nav", None), ("nav", MENU_NAMES), ("div ul", MENU_NAMES)]), self.links(2, 10))]
        if rng.random() < 0.5:
            top.insert(0, self.element(*rng.choice([("header", None), ("div header", HEAD_NAMES)]),
                                       f"<a href='/'>{self.words(1, 3)}</a>" + rng.choice(["", f"<p>{self.words(2, 9)}</p>"])))
        before = [self.extra() for _ in range(rng.choice([0, 1, 1, 2]))]
        after = [self.extra() for _ in range(rng.choice([0, 0, 1, 2, 3]))]
        middle = "".join(before) + self.article() + "".join(after)
        if rng.random() < 0.4:
            middle = self.element("div", PLAIN_NAMES, middle)
        foot = self.element(*rng.choice([("footer", None), ("footer div", FOOT_NAMES)]),
                            "&copy; " + self.words(2, 40) + rng.choice(["", self.links(1, 6)]))
        return f"<html><body>{''.join(top)}{middle}{foot}</body></html>"
