"""Synthetic labelled training pages: common web layouts filled with random words.

Each page marks its regions with semantic tags, descriptive class names or neither. This trains the
model to use markup cues when available and fall back on position, length and links otherwise.
"""

from random import Random

_SEMANTIC, _NAMED, _OPAQUE = range(3)

# Maps each page region to its semantic tag (or None), followed by typical class names.
_REGIONS = {
    "article": ("article", "article", "post", "story", "entry"),
    "article head": ("header", "entry-header", "post-head"),
    "article body": (None, "entry-content", "article-body", "text", "inner"),
    "main": ("main", "main", "content", "container"),
    "header": ("header", "header", "site-header", "masthead"),
    "menu": ("nav", "menu", "navbar", "breadcrumbs"),
    "sidebar": ("aside", "sidebar", "rail", "related"),
    "footer": ("footer", "footer", "site-footer", "legal"),
    "form": ("form", "newsletter", "search", "login"),
    "notice": (None, "cookie-notice", "consent", "alert"),
    "advert": (None, "ad", "advert", "sponsored", "promo"),
    "byline": (None, "byline", "meta"),
    "sharing": (None, "share", "tags"),
    "comments": (None, "comments", "discussion", "responses"),
}


class _SyntheticPage:
    def __init__(self, seed: int):
        self._draw = Random(seed)
        self._style = self._draw.choice([_SEMANTIC, _SEMANTIC, _NAMED, _NAMED, _OPAQUE])
        self.main_blocks: list[str] = []

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._draw.random())
        return " ".join(f"{self._draw.getrandbits(20):x}" for _ in range(count))

    def _maybe(self, probability: float, render) -> str:
        return render() if self._draw.random() < probability else ""

    def _several(self, max_count: int, render) -> str:
        return "".join(render() for _ in range(self._draw.randint(1, max_count)))

    def _region(self, kind: str, inner_html: str) -> str:
        tag, *class_names = _REGIONS[kind]
        if self._style == _SEMANTIC and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        opaque_name = f"x{self._draw.getrandbits(16)}"
        class_name = (
            opaque_name if self._style == _OPAQUE else self._draw.choice(class_names)
        )
        return f'<div class="{class_name}">{inner_html}</div>'

    def _other(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{self._words(min_words, max_words)}</{tag}>"

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        self.main_blocks.append(text := self._words(min_words, max_words))
        link_length = int(
            len(text) * self._draw.choices([0, 0.2, 0.5, 1], [85, 10, 4, 1])[0]
        )
        return (
            f'<{tag}><a href="/">{text[:link_length]}</a>{text[link_length:]}</{tag}>'
        )

    def _links(self, max_words: int = 2) -> str:
        item, wrapper = self._draw.choice(
            [("<li>{}</li>", "<ul>{}</ul>"), ("{} | ", "{}")]
        )
        link = '<a href="/">{}</a>'.format
        return wrapper.format(
            self._several(8, lambda: item.format(link(self._words(1, max_words))))
        )

    def _remark(self, kind: str) -> str:
        inner_html = self._other(self._draw.choice(["p", "span"]), 3, 60)
        return self._region(kind, inner_html + self._maybe(0.4, self._links))

    def _form(self) -> str:
        return self._region(
            "form", self._other("p", 2, 25) + "<input><button>ok</button>"
        )

    def _header(self) -> str:
        site_name = self._other(self._draw.choice(["h1", "div", "p"]), 1, 3)
        return self._region("header", site_name + self._region("menu", self._links()))

    def _sidebar(self) -> str:
        def render_widget() -> str:
            inner_html = self._maybe(0.6, lambda: self._links(9)) or self._other(
                "p", 10, 90
            )
            tag = self._draw.choice(["div", "section", "article"][: 3 - self._style])
            return f"<{tag}>{self._other('h3', 1, 3)}{inner_html}</{tag}>"

        return self._region("sidebar", self._several(3, render_widget))

    def _comments(self, show_authors: bool = True) -> str:
        tag = self._draw.choice(["div", "li", "article"][: 3 - self._style])

        def render_comment() -> str:
            text = self._several(2, lambda: self._other("p", 4, 100))
            return f"<{tag}>{self._other('div', 1, 4) if show_authors else ''}{text}</{tag}>"

        inner_html = (
            self._maybe(0.7, lambda: self._other("h3", 1, 2)) + render_comment()
        )
        inner_html += self._several(6, render_comment) + self._maybe(0.4, self._form)
        return self._region("comments", inner_html)

    def _passage(self) -> str:
        def render_row() -> str:
            return f"<tr>{self._main('td', 1, 4)}{self._main('td', 1, 9)}</tr>"

        renderer_weights = {
            lambda: self._main("p", 2, 160): 28,
            lambda: self._main("div", 8, 120): 2,
            lambda: self._main(self._draw.choice(["h2", "h3", "h4"]), 1, 9): 4,
            lambda: self._main("pre", 3, 60): 1,
            lambda: f"<ul>{self._several(5, lambda: self._main('li', 1, 25))}</ul>": 2,
            lambda: f"<ol>{self._several(5, lambda: self._main('li', 1, 25))}</ol>": 1,
            lambda: f"<blockquote>{self._main('p', 4, 60)}</blockquote>": 2,
            lambda: f"<figure><img>{self._main('figcaption', 2, 20)}</figure>": 1,
            lambda: f"<table>{self._several(4, render_row)}</table>": 1,
            lambda: f"<section>{self._several(4, self._passage)}</section>": 1,
            lambda: f"<div>{self._several(4, self._passage)}</div>": 1,
            self._interruption: 3,
        }
        return self._draw.choices(list(renderer_weights), renderer_weights.values())[
            0
        ]()

    def _interruption(self) -> str:
        """Render in-article boilerplate. In opaque markup, only links or controls identify it."""
        if self._style == _OPAQUE or self._draw.random() < 0.3:
            return self._maybe(0.3, self._form) or self._region(
                "sharing", self._links(6)
            )
        return self._remark(
            self._draw.choice(["advert", "advert", "sidebar", "notice", "footer"])
        )

    def _article(self) -> str:
        header = self._maybe(0.9, lambda: self._main("h1", 2, 14))
        header += self._maybe(0.3, lambda: self._region("byline", self._links()))
        header = (
            self._maybe(0.3, lambda: self._region("article head", header)) or header
        )
        lead = self._maybe(0.3, lambda: self._main("p", 10, 50))
        min_words = 40 if self._style == _OPAQUE else 1
        body = self._main(self._draw.choice(["p", "p", "p", "span"]), min_words, 160)
        body += self._maybe(0.8, lambda: self._several(12, self._passage))
        body = self._maybe(0.4, lambda: self._region("article body", body)) or body
        comments = self._maybe(0.2, self._comments)
        return self._region("article", header + lead + body + comments)

    def html(self) -> str:
        """Render the full page and record its main content in ``main_blocks``."""
        if self._draw.random() < 0.06:
            return self._several(
                3, lambda: self._main(self._draw.choice(["p", "div"]), 1, 60)
            )
        top = [
            self._maybe(0.7, self._header),
            self._maybe(0.5, lambda: self._region("menu", self._links())),
            self._maybe(0.3, lambda: self._remark("notice")),
            self._maybe(0.3, lambda: self._remark("advert")),
            self._maybe(0.2, self._sidebar),
        ]
        show_authors = self._draw.random() < 0.6
        middle = self._article() + self._maybe(
            0.4, lambda: self._comments(show_authors)
        )
        middle += self._maybe(0.2, self._sidebar)
        middle = self._maybe(0.5, lambda: self._region("main", middle)) or middle
        bottom = [
            self._maybe(0.4, self._sidebar),
            self._maybe(0.2, self._form),
            self._maybe(0.9, lambda: self._remark("footer")),
        ]
        wrapper = self._draw.choices(
            ["{}", "<div>{}</div>", "<form>{}</form>"], [6, 3, 1]
        )[0]
        return wrapper.format("".join([*top, middle, *bottom]))


def layout_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main content text."""
    page = _SyntheticPage(seed)
    return page.html(), "\n\n".join(page.main_blocks)
