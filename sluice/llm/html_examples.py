"""Generate training data for the block labeller without manual annotation.

Real pages with semantic article markup are labelled from that markup. Other pages are simulated by
randomly combining an article with typical boilerplate, using semantic tags, descriptive class names
or neither.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, islice
from random import Random
from typing import NamedTuple

from sluice.llm.html_blocks import Block

LabelledBlocks = list[tuple[Block, bool]]


class BoilerplateSection(NamedTuple):
    """A non-article page section with its typical tag, class names and phrases."""

    tag: str
    classes: str
    phrases: str
    is_links: bool = False


BOILERPLATE_SECTIONS = {
    "menu": BoilerplateSection(
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc skip tabs",
        "Home|News|About us|Contact|Log in|Products|Blog|Next page|Skip to content",
        is_links=True,
    ),
    "header": BoilerplateSection(
        "header",
        "header masthead banner topbar logo branding",
        "Welcome to …|Your daily source of news|Sign in or register",
    ),
    "footer": BoilerplateSection(
        "footer",
        "footer foot copyright legal contentinfo colophon",
        "© …|© … · …|© … All rights reserved.|Copyright …|Privacy policy · Terms|Powered by …",
    ),
    "sidebar": BoilerplateSection(
        "aside",
        "sidebar side aside widget related recommended popular trending complementary rail",
        "Related articles|Most popular|Recent posts|You may also like|Read more|Archives",
        is_links=True,
    ),
    "notice": BoilerplateSection(
        "dialog",
        "notice cookie cookies consent gdpr alert popup modal dialog notification paywall hidden",
        "We use cookies to improve your experience.|Accept all cookies|Please enable JavaScript",
    ),
    "advert": BoilerplateSection(
        "aside",
        "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
        "Advertisement|Sponsored: …|Buy now and save 50%!|Click here for a special offer",
    ),
    "form": BoilerplateSection(
        "form",
        "form search newsletter subscribe signup login",
        "Subscribe to our newsletter|Your email address|Search this site|Password|Sign up",
    ),
    "sharing": BoilerplateSection(
        "footer",
        "share sharing social tags byline",
        "Share this article|Follow us|Print|Send by email",
        is_links=True,
    ),
    "comments": BoilerplateSection(
        "aside",
        "comment comments commentlist reply replies respond responses discussion",
        "Comments|3 comments|Leave a reply|Reader comments|Anonymous says:|Reply",
    ),
}
# Class names for articles and for generic wrapper elements.
ARTICLE_CLASSES = "article post entry story content main body text".split()
WRAPPER_CLASSES = (
    "container wrapper page site row col inner box item content main body".split()
)
# Tag paths for article content other than plain paragraphs.
ARTICLE_PARTS = (
    "div h2 h3 h4 pre blockquote blockquote/p ul/li ol/li dl/dd table/tr/td table/tr/th"
    " figure/figcaption"
).split()
# Common English words, so the model learns ordinary prose even if the sample contains little.
COMMON_WORDS = (
    "the of and to a in is that it was for on are as with they at be this from have or by one had"
    " not but what all were when we there can an your which their said if will each about how up"
    " out them then many some so these would other into has more two like time our us you may use"
).split()
PROSE_WORDS = 500_000

_LANDMARK_TAGS = frozenset(["article", "main"])
_ARTICLE_NAMES = _LANDMARK_TAGS | {".article", ".post", ".entry", ".story"}
_BOILERPLATE_NAMES = frozenset(
    name
    for section in BOILERPLATE_SECTIONS.values()
    for name in (section.tag, *(f".{word}" for word in section.classes.split()))
)


def label_by_markup(blocks: Sequence[Block]) -> LabelledBlocks:
    """Label a page's blocks from its markup, or return an empty list if no article is marked."""

    def is_article(block: Block) -> bool:
        boilerplate_names = block.path & _BOILERPLATE_NAMES
        if block.tag == "h1":
            boilerplate_names -= {"header", ".header"}
        return bool(block.path & _LANDMARK_TAGS) and not boilerplate_names

    labelled = [(block, is_article(block)) for block in blocks]
    return labelled if any(label for _, label in labelled) else []


class SyntheticPageGenerator:
    """Generates synthetic labelled pages with text sampled from ``texts``."""

    def __init__(self, texts: Sequence[str], seed: int):
        self._random = Random(seed)
        self._sample_words = list(
            islice(chain.from_iterable(map(str.split, texts)), PROSE_WORDS)
        )
        # Dummy tokens cover all hash buckets, so the model does not treat unseen words as signal.
        self._made_up_words = [
            self._random.choice(COMMON_WORDS) if self._maybe() else f"w{n}"
            for n in range(20_000)
        ]
        self._words = self._made_up_words
        self._style = "bare"
        self._box = "div"

    def page(self) -> LabelledBlocks:
        """Generate a random labelled page."""
        rng = self._random
        self._style = rng.choice(["tags", "classes", "mixed", "mixed", "bare", "bare"])
        use_sample = self._sample_words and self._maybe(0.6)
        self._words = self._sample_words if use_sample else self._made_up_words
        self._box = "td" if self._maybe(0.15) else "div"
        root = self._wrapped(frozenset(["table", "tr"] if self._box == "td" else []))
        # Some frameworks wrap the whole page in a single form.
        root |= {"form", rng.choice(["form", ".form"])} if self._maybe(0.1) else set()
        content_path = self._wrapped(
            root | ({"main"} if self._uses("tags") and self._maybe() else set())
        )
        if self._maybe(0.08):
            return self._article(content_path - {"form", ".form"})
        top_blocks = self._some(
            ["notice", "header", "menu", "form", "advert", "sidebar"], root, 0.4
        )
        adjacent_blocks = self._some(
            ["sharing", "sidebar", "advert", "form"], content_path, 0.2
        )
        adjacent_blocks += self._some(["comments"], content_path, 0.45)
        bottom_blocks = self._some(["sidebar", "advert", "menu", "notice"], root, 0.3)
        return (
            top_blocks
            + self._article(content_path)
            + adjacent_blocks
            + bottom_blocks
            + self._some(["footer"], root, 0.7)
        )

    def _maybe(self, probability: float = 0.5) -> bool:
        return self._random.random() < probability

    def _uses(self, style: str) -> bool:
        return self._style == style or self._style == "mixed" and self._maybe()

    def _wrapped(self, path: frozenset[str]) -> frozenset[str]:
        if self._maybe(0.3):
            path |= {self._random.choice(["div", "div", "section"])}
            if self._style != "bare":
                path |= {f".{self._random.choice(WRAPPER_CLASSES)}"}
        return path

    def _prose(self, min_words: int, max_words: int) -> str:
        length = round(min_words * (max_words / min_words) ** self._random.random())
        start = self._random.randrange(len(self._words))
        words = self._words[start : start + length]
        words += self._random.choices(self._words, k=length - len(words))
        return (
            " ".join(words).rstrip(".,")
            + "." * self._maybe(0.85 if max_words > 12 else 0.2)
            or "."
        )

    def _phrase(self, section: BoilerplateSection) -> str:
        phrase = self._random.choice(section.phrases.split("|"))
        return phrase.replace("…", self._prose(1, 16))

    def _some(
        self, kinds: Sequence[str], parent_path: frozenset[str], probability: float
    ) -> LabelledBlocks:
        sampled_kinds = (
            kind
            for kind in kinds
            if kind not in parent_path and self._maybe(probability)
        )
        return [
            (block, False)
            for kind in sampled_kinds
            for block in self._furniture(kind, parent_path)
        ]

    def _furniture(self, kind: str, parent_path: frozenset[str]) -> list[Block]:
        rng = self._random
        section = BOILERPLATE_SECTIONS[kind]
        has_markup_hints = self._style != "bare"
        container = self._box
        class_names = set()
        if self._uses("tags"):
            container = section.tag
        elif has_markup_hints:
            container = rng.choice([container, container, "section", "p"])
            class_names = {f".{rng.choice(section.classes.split())}"}
        path = self._wrapped(parent_path | {container} | class_names)

        def make_block(text: str, tags: str, link_density: float = 0.0) -> Block:
            tag = rng.choice(tags.split())
            return Block(
                text,
                tag,
                path | {tag} | ({"ul"} if tag == "li" else set()),
                link_density,
            )

        blocks = []
        # Without markup hints, boilerplate must be identifiable by its wording or links.
        if self._maybe(0.3) or not (has_markup_hints or section.is_links):
            blocks.append(
                make_block(
                    self._phrase(section),
                    f"{container} {container} p h2 h3",
                    float(kind == "menu"),
                )
            )
        if has_markup_hints and kind in ("comments", "sidebar") and self._maybe(0.2):
            path |= {"article"}
        if (
            section.is_links
            and not has_markup_hints
            or self._maybe(0.7 if section.is_links else 0.15)
        ):
            tag = rng.choice(["li", "li", container, container, "p"])
            density = rng.choice([1, 1, 0.8, 0.6])
            links = [self._prose(1, 8) for _ in range(rng.randint(1, 7))]
            links[0] = self._phrase(section) if self._maybe(0.3) else links[0]
            lines = links if tag == "li" or self._maybe(0.3) else [" | ".join(links)]
            blocks += [make_block(line, tag, density) for line in lines]
        if has_markup_hints and kind == "header" and self._maybe():
            blocks.append(make_block(self._prose(1, 12), "h1"))
        if kind == "comments" or has_markup_hints and (not blocks or self._maybe(0.4)):
            tags = f"{container} {container} p p p p div li blockquote h3"
            blocks += [
                make_block(self._prose(3, 200), tags) for _ in range(rng.randint(1, 3))
            ]
        return blocks

    def _article(self, parent_path: frozenset[str]) -> LabelledBlocks:
        rng = self._random
        if self._uses("tags"):
            path = parent_path | {rng.choice(["article"] * 5 + ["main", "section"])}
        elif self._style == "bare":
            path = parent_path | ({self._box} if self._maybe(0.8) else set())
        else:
            path = parent_path | {
                self._box,
                *(f".{w}" for w in rng.choices(ARTICLE_CLASSES, k=2)),
            }
        page = []
        if self._maybe(0.85):
            header_names = (
                {rng.choice(["header", ".header"])} if self._maybe(0.35) else set()
            )
            heading_path = (
                path | {"h1"} | (header_names if path & _ARTICLE_NAMES else set())
            )
            page.append((Block(self._prose(1, 12), "h1", heading_path, 0.0), True))
        path, default_tag = self._wrapped(path), "p" if self._maybe(0.75) else self._box
        boilerplate_rate = (
            0 if self._style == "bare" else rng.choice([0, 0, 0.03, 0.15])
        )
        for _ in range(rng.choice([1, 2, 3, 5, 8, 12])):
            page += self._some(
                ["advert", "sidebar", "form", "notice"], path, boilerplate_rate
            )
            tags = (
                default_tag if self._maybe(0.7) else rng.choice(ARTICLE_PARTS)
            ).split("/")
            repeats = rng.randint(1, 4) if tags[-1] in ("li", "td", "dd") else 1
            page += [
                (self._paragraph(path.union(tags), tags[-1]), True)
                for _ in range(repeats)
            ]
        return page + self._some(
            ["sharing", "footer", "comments"], path, 3 * boilerplate_rate
        )

    def _paragraph(self, path: frozenset[str], tag: str) -> Block:
        is_long = tag in ("p", "pre", self._box) and self._maybe(0.75)
        text = (
            self._prose(10, 300)
            if is_long
            else self._prose(1, 12 if tag[0] == "h" else 20)
        )
        link_density = self._random.uniform(0, 0.35) if self._maybe(0.2) else 0.0
        # When the markup identifies the article, its text is allowed to resemble boilerplate.
        if path & _ARTICLE_NAMES and self._maybe(0.3):
            section = self._random.choice([*BOILERPLATE_SECTIONS.values()])
            text = self._phrase(section) if self._maybe() else self._prose(1, 2)
            link_density = float(self._maybe(0.05))
        return Block(text, tag, path, link_density)
