"""Main text of web pages, by containers that the pages of a host agree on.

Each page is read once to score its containers: the one around the page's main text gets the
page's vote, under its path of tags and classes with numbers taken out. Spark counts
the votes per host. Then every page is read again and gives the text of the containers that lie on
its host's winning path; a page without such a container uses its own choice.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Set

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.words import map_texts, pieces

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements whose content is never running text; the first group is read as raw text up to its end tag.
RAW = frozenset("script style noscript template textarea title iframe svg math object select".split())
SKIPPED = RAW | frozenset("head nav header footer aside form button menu dialog".split())
#: Words in a class, id or role that mark menus, notices, adverts and comments, unless the container wraps the main text.
SKIPPED_WORDS = frozenset("ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal "
                          "newsletter subscribe sidebar nav navbar navigation menu breadcrumb breadcrumbs header footer comment comments "
                          "disqus share social related complementary contentinfo search".split())
#: Words in a name that mark readers' comments, unless the name only says whether there are any, as in "has-comments".
COMMENT_WORDS = frozenset("comment comments disqus".split())
_COMMENT_STATES = frozenset("has no with without enabled disabled open closed on off".split())
CONTAINERS = frozenset("html body main article section div td".split()) | SKIPPED
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd table thead tbody tfoot tr caption blockquote pre hr figure figcaption address details summary center fieldset".split())
_OWN_TEXT = frozenset({"article", "main"})
_NEVER_NAMED = _OWN_TEXT | {"html", "body"}
#: Legal notices, which are no running text.
_NOTICE = re.compile(r"©|&copy;|\bcopyright\b|\ball rights reserved\b", re.I)


class Page:
    """The containers of a page outside skipped elements, and the texts in them.

    Containers are numbered in the order of their start tags; 0 is the page itself. ``parts`` has
    (container, text, whether it is running text), with no text where a block begins or ends. End
    tags that match no open container are ignored, missing ones are closed by their parent's.
    """

    def __init__(self, page: str):
        self.parents, self.steps, self.tags, self.named = [0], ["*"], [""], [False]
        self.comments = [False]  # whether a container lies in readers' comments
        self.parts: list[tuple[int, str | None, bool]] = []
        path, tags = [0], [""]
        hidden = 0  # depth of the outermost skipped element, from 1
        linked = False
        at = 0
        while at < len(page):
            found = _MARKUP.search(page, at)
            if not hidden and (text := page[at : found.start() if found else len(page)]):
                self.parts.append((path[-1], text, not linked and not _NOTICE.search(text)))
            if not found:
                break
            at = found.end()
            tag = (found[2] or found[5] or "").lower()
            if not tag:
                continue
            ends = bool(found[1] or found[4])
            if not hidden and tag == "a":
                linked = not ends and "href" in (found[3] or found[6] or "").lower()
            elif not hidden and tag == "br":
                self.parts.append((path[-1], " ", False))
            elif not hidden and tag in BLOCKS:
                self.parts.append((path[-1], None, False))
            if ends:
                if tag in tags:
                    while tags.pop() != tag:
                        path.pop()
                    path.pop()
                    hidden = hidden if hidden < len(tags) else 0
            elif tag in CONTAINERS and not (tag in RAW and (found[3] or found[6] or "").endswith("/")):
                tags.append(tag)
                if not hidden and tag in SKIPPED:
                    hidden = len(tags) - 1
                if not hidden:
                    self._open(path[-1], tag, found[3] or found[6] or "")
                path.append(len(self.steps) - 1)
                if tag in RAW:
                    end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                    at = end.start() if end else len(page)

    def _open(self, parent: int, tag: str, attributes: str) -> None:
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
        self.parents.append(parent)
        self.steps.append(".".join([tag, *sorted({re.sub(r"\d+", "0", x) for x in names.split()})]))
        self.tags.append(tag)
        self.named.append(tag not in _NEVER_NAMED and not SKIPPED_WORDS.isdisjoint(re.findall(r"[a-z]+", names)))
        self.comments.append(self.comments[parent] or (tag not in ("html", "body") and any(
            not COMMENT_WORDS.isdisjoint(words) and _COMMENT_STATES.isdisjoint(words) for words in (re.findall(r"[a-z]+", x) for x in names.split()))))

    def sums(self, values: list[int]) -> list[int]:
        """For each container, the values of it and of all containers in it."""
        values = values[:]
        for i in range(len(values) - 1, 0, -1):
            values[self.parents[i]] += values[i]
        return values

    def wrappers(self) -> set[int]:
        """Containers that are named like a menu or notice, but are laid around the page's main text.

        They hold most of the running text, the longest article or main element, or the longest text
        that no other name or such element sets apart. Readers' comments are never main text, however
        long they are.
        """
        if not any(self.named):
            return set()
        running, apart = [0] * len(self.steps), [0] * len(self.steps)
        group = [0] * len(self.steps)
        own = [i for i, tag in enumerate(self.tags) if tag in _OWN_TEXT and not self.comments[i]]
        for i in range(1, len(group)):
            group[i] = i if self.named[i] or self.tags[i] in _OWN_TEXT else group[self.parents[i]]
        for i, text, runs in self.parts:
            if runs and text and not self.comments[i]:
                running[i] += len(text.strip())
                apart[group[i]] += len(text.strip())
        running = self.sums(running)
        kept = {i for i, size in enumerate(running) if 2 * size > running[0]}
        for i in [max(range(len(apart)), key=apart.__getitem__), *([max(own, key=apart.__getitem__)] if own else [])]:
            while i:
                kept.add(i)
                i = self.parents[i]
        return kept

    def shown(self, on_path: Set[int] = frozenset()) -> list[bool]:
        """Whether each container is outside all menus and notices; those in ``on_path`` are none."""
        wrappers = self.wrappers()
        shown = [True]
        for i in range(1, len(self.steps)):
            shown.append(shown[self.parents[i]] and not self.comments[i] and (not self.named[i] or i in wrappers or i in on_path))
        return shown

    def vote(self) -> str:
        """Path of the container with the page's main text; empty if the page has no text.

        That is the outermost article or main element on the way to the smallest container that holds
        four fifths of the text. Without one it is the outermost container around it that adds more
        running text than links and legal notices.
        """
        shown = self.shown()
        every, running = [0] * len(shown), [0] * len(shown)
        for i, text, runs in self.parts:
            if text and shown[i]:
                every[i] += len(text.strip())
                running[i] += runs and len(text.strip())
        every, running = self.sums(every), self.sums(running)
        if not every[0]:
            return ""
        paths: list[tuple[str, ...]] = [("*",)]
        for parent, step in zip(self.parents[1:], self.steps[1:]):
            paths.append((*paths[parent], step))
        sizes: dict[tuple[str, ...], tuple[int, int]] = {}
        for path, a, b in zip(paths, every, running):
            size = sizes.get(path, (0, 0))
            sizes[path] = size[0] + a, size[1] + b
        best = max((p for p, (size, _) in sizes.items() if 5 * size >= 4 * every[0]), key=len)
        for depth, step in enumerate(best, 1):
            if step.split(".")[0] in _OWN_TEXT:
                return ">".join(best[:depth])
        chosen = best
        for depth in range(len(best) - 1, 0, -1):
            more, runs = (x - y for x, y in zip(sizes[best[:depth]], sizes[chosen]))
            if 2 * runs > more:
                chosen = best[:depth]
        return ">".join(chosen)

    def text(self, path: str) -> str | None:
        """Blocks of text on a path, one to a line; None if the page has no such container."""
        wanted = path.split(">")
        matched = [int(wanted[0] == "*")]  # steps of the path that lead to each container; 0: it lies elsewhere
        on_path = set()
        for i in range(1, len(self.steps)):
            steps = matched[self.parents[i]]
            if 0 < steps < len(wanted):
                steps = steps + 1 if self.steps[i] == wanted[steps] else 0
                if steps:
                    on_path.add(i)
            matched.append(steps)
        if len(wanted) not in matched:
            return None
        shown = self.shown(on_path)
        blocks, current = [], []
        for i, text, _ in self.parts:
            if text is None or not shown[i]:
                blocks.append("".join(current))
                current = []
            elif matched[i] == len(wanted):
                current.append(text)
        blocks.append("".join(current))
        return "\n".join(x for x in (" ".join(html.unescape(b).split()) for b in blocks) if x)


def vote(page: str) -> str:
    """The page's vote for the path of its main text."""
    return Page(page).vote()


def main_text(page: str, winner: str | None) -> str:
    """The text on the path ``winner``, or on the page's own vote if nothing lies there."""
    parsed = Page(page)
    text = parsed.text(winner) if winner else None
    return text if text is not None else parsed.text(parsed.vote()) or ""


def extract(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The id, url and main ``text`` of every row.

    A NULL or empty page has an empty text. Pages without a host vote together. Repeated rows are
    extracted each on its own (and each has a vote).
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^\w+://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))
    votes = (map_texts(pages.select(host.alias("host"), html_column), lambda page: (vote(page.decode("utf-8", "replace")),), "path string",
                       id_column="host", text_column=html_column).where("path != ''").groupBy("host", "path").count())
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))
    chosen = (pages.select(pages[id_column].alias("id"), F.coalesce(pages[html_column].cast("binary"), F.lit(b"")).alias("html"), pages[url_column].alias("url"), host.alias("host"))
              .join(winners, "host", "left").select("id", "html", "url", "path"))
    id_type = chosen.schema["id"].dataType.simpleString()

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                found = [main_text(page.decode("utf-8", "replace"), path) for page, path in zip(part.column(1).to_pylist(), part.column(3).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(found, pa.string())], [id_column, url_column, "text"])

    return chosen.mapInArrow(texts, f"`{id_column}` {id_type}, `{url_column}` string, text string")
