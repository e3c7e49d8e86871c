"""Synthetic websites, each with its own page template, and the articles on their pages."""

import random

from tests.llm import samples

MARKUP_STYLES = ("semantic", "telling", "opaque", "bare")
_TAGS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "story": "article",
}


class Site:
    """A synthetic website.

    ``naming`` sets how page sections are marked up: semantic tags, descriptive class names, opaque
    class names or bare divs.
    """

    def __init__(self, seed, naming):
        self.seed = seed
        self.naming = naming
        rng = random.Random(seed)
        layout_features = "notice sidebar_first wrapped_body replies_within inline_advert rich_text logo_heading teasers"
        self.habits = {
            feature for feature in layout_features.split() if rng.random() < 0.5
        }

    def page(self, page_number):
        """Return the HTML of a page and its expected article text."""
        rng = random.Random(f"{self.seed}/{page_number}")

        def random_text(min_words, max_words):
            return _generate_line(rng.random(), rng.randint(min_words, max_words))

        story_html, article_text = self._story(rng, random_text)
        teasers = "".join(
            self._part(
                "teaser",
                f'<a href="/{i}">{random_text(3, 6)}</a><p>{random_text(10, 30)}</p>',
            )
            for i in range(rng.randint(2, 5) * ("teasers" in self.habits))
        )
        sidebar = self._part(
            "sidebar", f"<h3>{self._fixed(2)}</h3><p>{self._fixed(40)}</p>{teasers}"
        )
        logo_tag = "h1" if "logo_heading" in self.habits else "p"
        links = "".join(
            f'<li><a href="/{i}">{random_text(1, 2)}</a></li>'
            for i in range(rng.randint(3, 7))
        )
        sections = [
            self._part("cookie-notice", f"<p>{self._fixed(30)}</p><button>OK</button>")
            * ("notice" in self.habits),
            self._part(
                "header",
                f"<{logo_tag}>{self._fixed(3)}</{logo_tag}>"
                + self._part("menu", f"<ul>{links}</ul>"),
            ),
            self._part("advert", random_text(5, 20)),
            self._part(
                "page",
                (
                    sidebar + story_html
                    if "sidebar_first" in self.habits
                    else story_html + sidebar
                ),
            ),
            self._part("footer", f"<p>{self._fixed(60)}</p><p>{random_text(3, 9)}</p>"),
        ]
        return (
            f"<html><head><title>{random_text(3, 5)}</title></head><body>{''.join(sections)}</body></html>",
            article_text,
        )

    def _story(self, rng, random_text):
        title = random_text(3, 9)
        blocks = [
            ("<p>{}</p>", [random_text(10, 90)]) for _ in range(rng.randint(1, 7))
        ]
        if "rich_text" in self.habits:
            for markup in (
                "<h2>{}</h2>",
                "<ul><li>{}</li><li>{}</li></ul>",
                "<blockquote><p>{}</p></blockquote>",
            ):
                if rng.random() < 0.4:
                    position, texts = rng.randint(1, len(blocks)), [
                        random_text(3, 12) for _ in range(markup.count("{"))
                    ]
                    blocks.insert(position, (markup, texts))
        body = [markup.format(*texts) for markup, texts in blocks]
        if "inline_advert" in self.habits and rng.random() < 0.7:
            advert = self._part(
                "advert",
                f'<p>{self._fixed(1)}</p><a href="/buy">{random_text(4, 12)}</a>',
            )
            body.insert(rng.randint(1, len(body)), advert)
        body = (
            self._part("text", "".join(body))
            if "wrapped_body" in self.habits
            else "".join(body)
        )
        comments = "".join(
            self._part(
                "comment",
                self._part("author", random_text(1, 2))
                + f"<p>{random_text(5, 120)}</p>",
            )
            for _ in range(rng.randint(0, 8))
        )
        markup = f"<form><label>{self._fixed(5)}</label><textarea></textarea></form>"
        comments = self._part(
            "comments", f"<h3>{self._fixed(4)}</h3>{comments}{markup}"
        )
        nested_comments, trailing_comments = (
            (comments, "") if "replies_within" in self.habits else ("", comments)
        )
        story_html = (
            self._part("story", f"<h1>{title}</h1>{body}{nested_comments}")
            + trailing_comments
        )
        return story_html, "\n".join(
            [title, *(text for _, texts in blocks for text in texts)]
        )

    def _part(self, name, inner_html):
        tag = _TAGS.get(name, "div") if self.naming == "semantic" else "div"
        css_class = (
            f"c{random.Random(f'{self.seed}{name}').getrandbits(20)}"
            if self.naming == "opaque"
            else name
        )
        return (
            f"<div>{inner_html}</div>"
            if self.naming == "bare"
            else f'<{tag} class="{css_class}">{inner_html}</{tag}>'
        )

    def _fixed(self, num_words):
        return _generate_line(f"{self.seed}:{num_words}", num_words)


def _generate_line(seed, num_words):
    return " ".join(samples.prose(seed, num_words).split())
