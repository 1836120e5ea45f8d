"""Synthetic labelled pages used to train the default block classifier.

Pages combine common sections in three markup styles: semantic elements, divs with an id or class,
and bare divs. The classifier only uses page structure, so the text is placeholder content.
"""

import random
from itertools import count

# Opening tag for each section, as (semantic style, named div style).
_SECTION_TAGS = {
    "header": ("header", 'div id="masthead"'),
    "menu": ("nav", 'div class="menu"'),
    "notice": ('div role="dialog"', 'div class="cookie-notice"'),
    "advert": ('div class="ad"', 'div class="sponsored"'),
    "article": ("article", 'div class="post"'),
    "main": ("main", 'div id="content"'),
    "title": ("header", 'div class="title"'),
    "body": ("section", 'div class="entry-content"'),
    "box": ("section", "div"),
    "teaser": ("article", 'div class="related"'),
    "sidebar": ("aside", 'div id="sidebar"'),
    "comments": ('section id="comments"', 'div class="comments"'),
    "footer": ("footer", 'div class="footer"'),
}
_ARTICLE_SECTIONS = {"article", "main", "title", "body"}
_BARE = 2
# Element ids that could belong to either an article section or a boilerplate block.
_AMBIGUOUS_NAMES = (
    "social-media related-topics side-note share-price comment-policy".split()
)


class _PageGenerator:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.style = seed % 3
        self.serial = count()
        self.main_blocks: list[str] = []

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self.serial)}"
            for _ in range(self.draw.randint(min_words, max_words))
        )

    def chatter(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text, which is occasionally longer than the article itself."""
        is_long = self.draw.random() < (0.1 if self.style == _BARE else 0.3)
        return self.words(min_words, 6 * max_words if is_long else max_words)

    def some(self, min_count: int, max_count: int, factory) -> str:
        return "".join(
            factory() for _ in range(self.draw.randint(min_count, max_count))
        )

    def one_of(self, factory_weights: dict) -> str:
        """Pick a factory by weighted random choice and return its result."""
        return self.draw.choices(list(factory_weights), list(factory_weights.values()))[
            0
        ]()

    def part(self, name: str, inner_html: str, probability: float = 1) -> str:
        """Render a section with the given probability, or return an empty string.

        Some boilerplate sections use a bare div even in the semantic and named styles.
        """
        is_bare = self.style == _BARE or (
            name not in _ARTICLE_SECTIONS and self.draw.random() < 0.2
        )
        opening_tag = "div" if is_bare else _SECTION_TAGS[name][self.style]
        return (
            f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"
            if self.draw.random() < probability
            else ""
        )

    def perhaps_in(self, name: str, inner_html: str, probability: float) -> str:
        return self.part(name, inner_html, probability) or inner_html

    def links(self, max_words: int) -> str:
        items = self.some(
            3, 7, lambda: f'<li><a href="/">{self.words(1, max_words)}</a></li>'
        )
        return f"<ul>{items}</ul>"

    def main(self, tag: str, min_words: int, max_words: int, linked: int = 0) -> str:
        plain_text = self.words(min_words, max_words)
        link_text = self.words(not plain_text, linked)
        self.main_blocks.append(f"{plain_text} {link_text}".strip())
        return f'<{tag}>{plain_text} <a href="/">{link_text}</a></{tag}>'

    def link_box(self) -> str:
        """Generate a short heading, such as "Read more", followed by a list of links.

        Only the links identify the heading as boilerplate.
        """
        tag = self.draw.choice(["h3", "h4", "div"])
        return f"<{tag}>{self.words(1, 3)}</{tag}>{self.links(6)}"

    def ambiguous(self, inner_html: str) -> str:
        return f'<div id="{self.draw.choice(_AMBIGUOUS_NAMES)}">{inner_html}</div>'

    def passage(self) -> str:
        factory_weights = {
            lambda: self.main("p", 20, 150): 8,
            lambda: self.main("p", 150, 500): 1,
            lambda: self.main("p", 5, 60, linked=6): 3,
            lambda: self.main("p", 1, 15): 4,
            lambda: self.main("p", 0, 3, linked=8): 1,
            lambda: self.main("h2", 1, 8) + self.main("p", 10, 90): 2,
            lambda: self.main("blockquote", 5, 40): 1,
            lambda: f"<ul>{self.some(2, 4, lambda: self.main('li', 1, 12))}</ul>": 1,
            lambda: f"<table><tr>{self.some(2, 4, lambda: self.main('td', 1, 4))}</table>": 0.3,
            lambda: f"<div>{self.some(1, 3, lambda: self.main('p', 5, 90))}</div>": 0.5,
            lambda: f'<div class="ad">{self.chatter(3, 30)}</div>': 1,
            lambda: self.links(8): 0.7,
            self.link_box: 1.5,
            lambda: self.ambiguous(self.link_box()): 0.7,
            lambda: self.ambiguous(self.main("h2", 1, 5) + self.main("p", 8, 120)): 1,
        }
        return self.one_of(factory_weights)

    def comment(self) -> str:
        text = f"<p>{self.chatter(3, 50)}</p>"
        with_author_link = f'<div><a href="/">{self.words(1, 2)}</a>{text}</div>'
        return self.draw.choice(
            [text, with_author_link, f"<div><b>{self.words(1, 2)}</b>{text}</div>"]
        )

    def teaser(self) -> str:
        heading = f'<h3><a href="/">{self.words(3, 8)}</a></h3>'
        return self.part("teaser", f"{heading}<p>{self.words(8, 30)}</p>", 0.3)

    def site_name(self) -> str:
        tag = self.draw.choice(["h1", "h2"])
        name = self.words(1, 3)
        linked = f'<a href="/">{name}</a>'
        return f"<{tag}>{self.draw.choice([name, linked])}</{tag}>"

    def article(self) -> str:
        """Generate an article: usually a headline, then passages as siblings or in containers."""
        headline_weights = {
            lambda: self.main("h1", 1, 14): 15,
            lambda: self.main("h2", 1, 14): 3,
            lambda: self.main("h1", 0, 0, linked=12): 2,
            lambda: "": 1,
        }
        headline = self.perhaps_in("title", self.one_of(headline_weights), 0.3)
        share_bar = self.part("menu", self.links(1), 0.15)
        max_passages = self.draw.choice([0, 2, 6])
        wrap_body = self.draw.random() < 0.4
        lead = self.main(self.draw.choice(["p", "p", "div"]), 1, 12 + 20 * max_passages)
        lead += self.some(0, max_passages, self.passage)
        rest = self.some(0, max_passages, self.passage)
        body = self.perhaps_in("body", lead, wrap_body) + self.perhaps_in(
            "body", rest, wrap_body
        )
        section_name = self.draw.choice(["article", "article", "main", "box"])
        return self.part(section_name, headline + share_bar + body)

    def html(self) -> str:
        if self.draw.random() < 0.05:
            return self.some(1, 2, lambda: self.main("div", 1, 20))
        article = self.article()
        comment_thread = self.some(1, 4, self.comment)
        comments = self.part(self.draw.choice(["comments", "box"]), comment_thread, 0.5)
        sidebar = (
            f"<h3>{self.words(1, 3)}</h3><p>{self.chatter(0, 35)}</p>{self.links(7)}"
        )
        footer = f'{self.chatter(3, 30)} <a href="/">{self.words(0, 3)}</a>'
        if self.draw.random() < 0.1:
            return article
        return "".join(
            [
                self.part(
                    "notice",
                    f'{self.words(8, 35)} <a href="/">{self.words(0, 2)}</a>',
                    0.4,
                ),
                self.part(
                    "header", f"{self.site_name()}<p>{self.words(0, 9)}</p>", 0.6
                ),
                self.part("menu", self.links(2), 0.7),
                self.part("advert", self.chatter(3, 25), 0.6),
                self.perhaps_in("main", article + comments, 0.3),
                self.some(0, 3, self.teaser),
                self.some(
                    0, 1, lambda: f"<form><p>{self.chatter(2, 25)}</p><input></form>"
                ),
                self.part("sidebar", sidebar, 0.6),
                self.part("footer", footer, 0.7),
            ]
        )


def generate_example_pages(n_pages: int = 600) -> list[tuple[str, str]]:
    """Generate a deterministic list of (html, main text) pairs."""
    return [
        (page.html(), "\n".join(page.main_blocks))
        for page in map(_PageGenerator, range(n_pages))
    ]
