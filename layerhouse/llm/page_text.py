"""Main text of web pages from a graphical model over the page's tree.

Every block element is a node that is content or not.  A node has evidence of
its own: its tag, the words in its class, id and role, how much text it holds
and how much of that is links.  Learned parent-child potentials say how
likely a block keeps its parent's kind.  Messages passed up the tree and down
again (sum-product) give each block its exact probability of being content,
so a short line inside an article is kept and a long one inside a notice goes.
"""

from __future__ import annotations

import html as markup
import re
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.batches import map_texts

# Elements that are part of a line of text, formulas included.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span "
                   "strike strong sub sup time tt u var wbr img math mi mn mo ms mtext mspace mrow mfrac msqrt mroot "
                   "mstyle merror mpadded mphantom msub msup msubsup munder mover munderover mmultiscripts mtable mtr "
                   "mtd semantics".split())

# Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements whose inside is no text of the page and has no tags, up to their end tag; in a drawing, up to its end at most.
_RAW = {tag: (re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)|\Z", re.I),
              re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)|(?=</svg[\s/>])|\Z", re.I))
        for tag in ("script", "style", "title", "textarea")}

# Blocks that may be open at once; as in browsers, one opened beyond that takes the place of the innermost.
DEEPEST = 512

# Elements that a start tag of the same group ends.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>"""
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*\Z", re.S | re.I)

_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_NAMING = frozenset(["class", "id", "role", "itemprop"])
_NAME_PART = re.compile(r"[a-z]+")


@dataclass
class Page:
    """Blocks of a page in order: parent, evidence and depth; pieces of text by block."""

    parents: list[int]
    depths: list[int]
    signs: list[tuple[str, ...]]
    pieces: list[tuple[int, str]]
    known: list[bool]


def _names(attributes: str) -> tuple[str, str | None]:
    """What a start tag's class, id, role and itemprop say, and the kind that a training page gives it."""
    names, kind = [], None
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in _NAMING:
            names.append(value.lower())
        elif name == "data-kind":
            kind = value
    return " ".join(names), kind


@lru_cache(1 << 16)
def _signs(tag: str, names: str) -> tuple[str, ...]:
    """Evidence from a start tag."""
    found = _NAME_PART.findall(names)
    return tuple(sorted({"tag " + tag, *(("name " + w for w in found) if found else ["unnamed " + tag])}))


def parse(text: str) -> Page:
    """The blocks of a page; unclosed and misplaced tags are closed the way browsers do."""
    page = Page([-1], [0], [("tag page",)], [], [False])
    stack, tags, at, linked, drawings = [0], ["page"], 0, False, 0
    letters, links = [0], [0]

    def add(raw: str) -> None:
        if raw:
            piece = markup.unescape(raw) if "&" in raw else raw
            page.pieces.append((stack[-1], piece))
            n = len(piece.split())
            letters[stack[-1]] += n
            links[stack[-1]] += n * linked

    while m := _TOKEN.search(text, at):
        add(text[at:m.start()])
        at = m.end()
        close, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not tag:
            continue
        tag = tag.lower()
        drawing = tag == "svg" or drawings > 0
        ended_here = drawing and m[0].endswith("/>")
        if tag in _RAW:
            if not close and not ended_here:
                at = _RAW[tag][drawing].search(text, at).end()
            page.pieces.append((stack[-1], " "))
            continue
        if tag in INLINE:
            if tag == "a":
                linked = not close
            continue
        page.pieces.append((stack[-1], " "))
        if tag == "br":
            continue
        linked = False
        if close:
            if tag in tags:
                while (last := tags.pop()) != tag:
                    drawings -= last == "svg"
                    stack.pop()
                drawings -= last == "svg"
                stack.pop()
            if not stack:
                stack, tags = [0], ["page"]
            continue
        ended = _ENDED_BY.get(tag)
        if ended and tags[-1] in ended | {"p"}:
            while tags[-1] in ended | {"p"} and len(tags) > 1:
                tags.pop()
                stack.pop()
        elif tags[-1] in ("p", "button") or tags[-1] == "select" and tag not in ("option", "optgroup"):
            tags.pop()
            stack.pop()
        if len(stack) > DEEPEST:
            drawings -= tags.pop() == "svg"
            stack.pop()
        names, kind = _names(attributes) if attributes else ("", None)
        if tag in ("header", "footer") and ("article" in tags or "main" in tags):
            tag_sign = tag + " inside"
        else:
            tag_sign = tag
        page.parents.append(stack[-1])
        page.depths.append(page.depths[stack[-1]] + 1)
        page.signs.append(_signs(tag_sign, names))
        page.known.append(page.known[stack[-1]] if kind is None else "content" in kind)
        letters.append(0)
        links.append(0)
        if tag not in VOID and not ended_here:
            stack.append(len(page.parents) - 1)
            tags.append(tag)
            drawings += tag == "svg"
    add(text[at:])
    page.signs = [(*s, f"words {min(4, n.bit_length() // 2)}", f"links {0 if not k else 1 + (2 * k > n)}")
                  for s, n, k in zip(page.signs, letters, links)]
    return page


@dataclass
class PageModel:
    """Evidence weights for content, and log-potentials ``[parent is content, block is content]``."""

    signs: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray

    def contents(self, pages: list[Page]) -> list[np.ndarray]:
        """The probability of each block of each page being content."""
        tree = Trees(pages, self.signs)
        chance = tree.marginals(tree.evidence(self.weights), self.pairs)[0]
        return np.split(chance, np.cumsum([len(p.parents) for p in pages])[:-1])

    def extract(self, texts: list[str | None]) -> list[str]:
        """The main text of each page: blocks more likely content than not, joined by single spaces."""
        pages = [parse(t or "") for t in texts]
        out = []
        for page, chance in zip(pages, self.contents(pages) if pages else []):
            kept = (chance > 0.5).tolist()
            out.append(" ".join("".join([t if kept[n] else " " for n, t in page.pieces]).split()))
        return out


class Trees:
    """The blocks of many pages side by side, passed over level by level."""

    def __init__(self, pages: list[Page], signs: dict[str, int]):
        first = np.cumsum([0, *(len(p.parents) for p in pages)])
        self.parent = np.concatenate([np.array(p.parents) + at for p, at in zip(pages, first)])
        depth = np.concatenate([p.depths for p in pages])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.searchsorted(depth[order], np.arange(1, depth.max() + 1)))
        rows = [[signs[s] for s in found if s in signs] for p in pages for found in p.signs]
        self.block = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.sign = np.array([s for r in rows for s in r], dtype=np.int64)

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.block, weights[self.sign], len(self.parent)) if len(self.sign) else \
            np.zeros(len(self.parent))

    def marginals(self, evidence: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of content by block, and expected counts of each parent-child pair."""
        own = np.stack([np.zeros(len(evidence)), evidence], axis=1)
        up = np.zeros((len(evidence), 2))
        for level in self.levels[:0:-1]:
            up[level] = np.logaddexp(pairs[:, 0] + own[level, :1], pairs[:, 1] + own[level, 1:])
            np.add.at(own, self.parent[level], up[level])
        down, expected = np.zeros((len(evidence), 2)), np.zeros((2, 2))
        for level in self.levels[1:]:
            above = self.parent[level]
            rest = own[above] + down[above] - up[level]
            joint = rest[:, :, None] + pairs + own[level][:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            down[level] = np.logaddexp(rest[:, :1] + pairs[0], rest[:, 1:] + pairs[1])
            down[level] -= down[level].max(axis=1, keepdims=True)
        total = own + down
        return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -500, 500))), expected


def fit(pages: list[Page], steps: int = 300) -> PageModel:
    """Learn from pages whose blocks are known, by the gradient of the log-likelihood."""
    names = sorted({s for p in pages for found in p.signs for s in found})
    model = PageModel({s: i for i, s in enumerate(names)}, np.zeros(len(names)), np.zeros((2, 2)))
    tree = Trees(pages, model.signs)
    truth = np.concatenate([p.known for p in pages]).astype(np.int64)
    child = tree.parent >= np.repeat(np.cumsum([0, *(len(p.parents) for p in pages)])[:-1],
                                     [len(p.parents) for p in pages])
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[tree.parent[child]], truth[child]), 1)
    squares = [np.full_like(model.weights, 1e-6), np.full_like(model.pairs, 1e-6)]
    for _ in range(steps):
        chance, expected = tree.marginals(tree.evidence(model.weights), model.pairs)
        error = np.bincount(tree.sign, (truth - chance)[tree.block], len(names))
        for w, g, s in ((model.weights, error, squares[0]), (model.pairs, seen - expected, squares[1])):
            g = g / len(pages) - 0.0002 * w
            s += g * g
            w += 0.5 * g / np.sqrt(s)
    return model


# Names that sites give to parts of a page which are not its main text.
_ASIDE_NAMES = """ad ads advert advertisement banner sponsor sponsored promo menu nav navbar navigation breadcrumb
breadcrumbs header masthead topbar footer foot bottom copyright sidebar side rail widget related recommended more share
social follow newsletter subscribe signup login search form cookie cookies consent notice alert popup modal comment
comments discussion replies reply respond disqus tags pagination pager legal""".split()

# Names that sites give to the main text and its blocks.
_MAIN_NAMES = "article content main post entry story text body page single blog news".split()


def labelled_pages(count: int = 1000, seed: int = 0) -> list[Page]:
    """Training pages in many common layouts, made up here, with every block known.

    Evidence never looks at words themselves, so filler text will do.
    """
    rng = np.random.default_rng(seed)
    pick = lambda names: names[rng.integers(len(names))]
    fill = lambda low, high: " ".join(["word"] * int(rng.integers(low, high))) + pick([".", ".", ""])
    link = lambda: f'<a href="#">{fill(1, 4)}</a>'

    def block(tag: str, inside: str, name: str = "") -> str:
        names = f' {pick(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{names}>{inside}</{tag}>"

    def paragraphs(low: int, high: int) -> str:
        shapes = [lambda: f"<p>{fill(1, 90)}</p>", lambda: f"<p>{fill(1, 90)}</p>", lambda: f"<p>{fill(5, 60)}",
                  lambda: f"<p>{fill(5, 40)} {link()} {fill(5, 40)}</p>", lambda: f"<h{rng.integers(2, 5)}>{fill(1, 9)}</h2>",
                  lambda: f"<ul><li>{fill(2, 20)}</li><li>{fill(2, 20)}</li></ul>",
                  lambda: f"<blockquote><p>{fill(5, 60)}</p></blockquote>",
                  lambda: f"<table><tr><td>{fill(1, 5)}</td><td>{fill(1, 5)}</td></tr></table>"]
        return "".join(pick(shapes)() for _ in range(rng.integers(low, high)))

    def other() -> str:
        name = pick(_ASIDE_NAMES) + pick(["", "", "-box", "-wrap", "-list"])
        links = "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.integers(2, 9))) + "</ul>"
        return pick([
            lambda: block("nav", links, pick(["", name])), lambda: block("header", block("h1", fill(1, 6)) + fill(0, 9)),
            lambda: block("footer", fill(3, 30), pick(["", name])), lambda: block("aside", paragraphs(1, 4), pick(["", name])),
            lambda: block("form", f"<label>{fill(1, 5)}</label><input><p>{fill(2, 20)}</p>", pick(["", name])),
            lambda: block("div", pick([links, fill(2, 60), paragraphs(1, 5)]), name),
            lambda: block("section", block("h3", fill(1, 4)) + paragraphs(1, 6), name)])()

    def apart(inside: str) -> str:
        return inside.replace(">", ' data-kind="other">', 1)

    pages = []
    for _ in range(count):
        wrapper = pick(["article", "article", "article", "main", "div", "section", "plain", "plain", "plain", "none", "none"])
        title = block("h1", fill(1, 12))
        if wrapper in ("article", "main") and rng.random() < 0.3:
            title = block("header", title + pick(["", f"<p>{fill(2, 12)}</p>"]))
        inner = title + paragraphs(*pick([(1, 3), (2, 14)]))
        if wrapper == "none" and rng.random() < 0.5:
            inner = title * int(rng.integers(0, 2)) + pick(["<br>", "\n"]).join(fill(20, 200) for _ in range(rng.integers(1, 5)))
        for _ in range(rng.integers(0, 3)):
            inner += apart(other()) + paragraphs(0, 4)
        if rng.random() < 0.2:
            inner += apart(block(pick(["button", "noscript", "select", "footer"]), fill(1, 12)))
        before, after = ([other() for _ in range(rng.integers(0, 4))] for _ in range(2))
        kind = ""
        if wrapper == "none":
            # The text stands in the body itself, beside the page's other parts.
            main, kind, before, after = inner, ' data-kind="content"', map(apart, before), map(apart, after)
        else:
            tag = "div" if wrapper == "plain" else wrapper
            name = pick(_MAIN_NAMES) if wrapper in ("div", "section") or wrapper != "plain" and rng.random() < 0.4 else ""
            main = block(tag, inner, name).replace(">", ' data-kind="content">', 1)
            if rng.random() < 0.4:
                main = block(pick(["div", "main", "section"]), main + other(), pick(["", "wrapper", "container", "layout"]))
        pages.append(parse(f"<html><head><meta></head><body{kind}>{''.join(before)}{main}{''.join(after)}</body></html>"))
    return pages


@cache
def page_model() -> PageModel:
    """The model learned from ``labelled_pages``."""
    return fit(labelled_pages())


def extract_pages(pages: DataFrame, key: str = "page_id", html: str = "html", model: PageModel | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """``key``, the columns in ``keep``, and ``text``: the main text of every whole page.

    Character references are decoded, white space inside a block is one
    space, and blocks are joined by one space in page order.  A null or empty
    page, or one without content, has an empty text.  Each row gives one row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or page_model())
    kept = {f"column{i}": c for i, c in enumerate((key, *keep))}
    rows = pages.select(*(F.col(c).alias(n) for n, c in kept.items()), F.col(html).alias("html"))

    def run(part: pa.RecordBatch, model_: PageModel) -> dict:
        return {n: part.column(n) for n in kept} | {"text": model_.extract(part.column("html").to_pylist())}

    schema = ", ".join([*(f"{n} {pages.schema[c].dataType.simpleString()}" for n, c in kept.items()), "text string"])
    return map_texts(rows, "html", run, schema, lambda: shared.value).withColumnsRenamed(kept)
