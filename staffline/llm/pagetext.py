"""Main text of web pages, with repeated boilerplate found by suffix arrays over each host's pages.

Scripts, menus, footers, adverts, forms and the like are left out by their markup.  The blocks
that remain on a host's pages are joined into token streams, one for each lot of pages.  A stream's
suffix array brings equal runs of tokens together, and the lots of a large host tell each other
on how many pages they hold a run.  Runs of ``LEAST_TOKENS`` or more that stand on
``LEAST_PAGES`` distinct pages are boilerplate, and a block that they cover is removed.  Runs may
span several blocks, such as the items of a menu.  Pages with the same blocks throughout count as one, so copies of an article do not erase it.  If most of
a page's unique text is in an article or main element, that element is the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.neardup import mixed

LEAST_TOKENS, LEAST_PAGES = 5, 3
# A host's pages are dealt out to suffix arrays of about this many.
PAGES_AT_ONCE = 1000
# Lots compare runs by hashes of so many bits.
RUN_BITS = 48
# Elements whose text is never part of an article.
LEFT_OUT = frozenset("nav footer aside form button select dialog menu iframe object svg canvas head title".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NAMES = re.compile(r"""(?i)(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""")
# Names in a class, id or role that mark such elements: whole ones, and words between the hyphens of longer ones.
MARKS = frozenset("""ad ads banner notice related related-articles related-links related-posts replies search share sharing signup
site-header social subscribe contentinfo complementary""".split())
MARK_WORDS = frozenset("""advert adverts advertisement advertising breadcrumb breadcrumbs comment comments consent cookie cookies disqus
footer gdpr masthead menu modal nav navbar navigation newsletter pagination popup promo promotion sidebar sponsor sponsored""".split())
# Names that begin so tell of a page's layout, not of what the element holds.
LAYOUT = frozenset("has is no not with without".split())
# Elements that hold the text itself, whatever their names say.
HOLDERS = frozenset("html body main article".split())
# Names of article elements that hold a teaser.
ASIDE = re.compile(r"""(?i)(?:class|id)\s*=\s*(?:"[^"]*|'[^']*|)\b(?:teaser|card|preview)(?:[-_][\w-]*)?(?=[\s"'/]|\Z)""")
TOKEN = re.compile(r"""(?isx)<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[/!?a-z][^>]*(?:>|\Z)""")


@lru_cache(100_000)
def is_marked(names: str, whole: frozenset[str] = MARKS, words: frozenset[str] = MARK_WORDS) -> bool:
    """Whether one of the ``names`` is in ``whole``, or has a word in ``words`` and does not just describe the layout."""
    for name in names.lower().split():
        parts = re.split("[-_]+", name)
        if name in whole or parts[0] not in LAYOUT and not words.isdisjoint(parts):
            return True
    return False


def is_left_out(element: str, attributes: str) -> bool:
    """Whether an element's names mark it as no part of the text; an article only if it is a reader's comment."""
    if not attributes or element in VOID or element in HOLDERS and element != "article":
        return False
    marks = (frozenset(), frozenset(("comment", "reply"))) if element == "article" else (MARKS, MARK_WORDS)
    return any(is_marked(a or b or c, *marks) for a, b, c in NAMES.findall(attributes))


def page_blocks(html: str) -> list[tuple[str, bool]]:
    """The text blocks in page order, each with whether it is inside an article or main element.

    White space inside a block is one space, and character references are decoded.
    """
    blocks: list[tuple[str, bool]] = []
    stack: list[tuple[str, bool, bool]] = []  # element, is left out, is in an article
    out = within = False
    parts: list[str] = []

    def end_block() -> None:
        if parts:
            text = "".join(parts)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                blocks.append((text, within))
            parts.clear()

    at = 0
    for token in TOKEN.finditer(html):
        if not out and token.start() > at:
            parts.append(html[at:token.start()])
        at = token.end()
        name = token[3]
        if name is None:
            continue
        name = name.lower()
        if name == "br" and not out:
            parts.append(" ")
        marked = not token[2] and is_left_out(name, token[4])
        if name not in BLOCKS and name not in LEFT_OUT and not marked and (token[2] == "" or all(s[0] != name for s in stack)):
            continue
        if name in BLOCKS:
            end_block()
        if name in VOID:
            continue
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                end_block()
                del stack[depth:]
        else:
            if stack and stack[-1][0] == "p" and name in BLOCKS:
                stack.pop()
            last_out, last_in = stack[-1][1:] if stack else (False, False)
            stack.append((name, last_out or name in LEFT_OUT or marked or name == "header" and not last_in,
                          last_in or name in ("article", "main") and not ASIDE.search(token[4] or "")))
        out, within = stack[-1][1:] if stack else (False, False)
    if not out and at < len(html):
        parts.append(html[at:])
    end_block()
    return blocks


def suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes in sorted order, compared over ``LEAST_TOKENS`` tokens, and a rank for each start.

    Ranks double the compared length each round, as far as a run must reach to count.
    """
    rank, length = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while length < LEAST_TOKENS:
        step = min(length, LEAST_TOKENS - length)
        then = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)])
        rank = np.unique(rank * (len(rank) + 2) + then, return_inverse=True)[1].astype(np.int64)
        length += step
    return np.argsort(rank, kind="stable"), rank


class Lot:
    """The runs of a lot of pages, each given by its blocks; ``repeats`` is on how many distinct pages each token's run stands."""

    def __init__(self, pages: list[list[str]]):
        self.distinct: dict[tuple[str, ...], int] = {}
        self.kind = [self.distinct.setdefault(tuple(p), len(self.distinct)) for p in pages]
        tokens, owner, ends, self.spans = [], [], 0, []
        for number, blocks in enumerate(self.distinct):
            own = []
            for block in blocks:
                words = [xxhash.xxh3_64_intdigest(w) >> 1 for w in block.split()]
                own.append((ends, ends + len(words)))
                ends += len(words) + 1
                tokens += [*words, 2**63]  # the same token ends every block, so the short items of a menu form a run
                owner += [number] * (len(words) + 1)
            tokens.append(2**63 + 1 + number)  # no run goes on into the next page
            owner.append(number)
            ends += 1
            self.spans.append(own)
        self.tokens = np.array(tokens, np.uint64)
        order, rank = suffix_array(self.tokens)
        page, run = np.array(owner, np.int64)[order], rank[order]
        first = np.ones(len(run), bool)
        first[1:] = (run[1:] != run[:-1]) | (page[1:] != page[:-1])  # the stable sort keeps a run's pages in order
        self.repeats = np.bincount(run, first)[rank].astype(np.int64)

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Where whole runs start that stay on their page, and a hash of each that is the same in every lot."""
        n = max(len(self.tokens) - LEAST_TOKENS + 1, 0)
        last = np.concatenate([[0], np.cumsum(self.tokens > 2**63)])
        found = np.zeros(n, np.uint64)
        for i in range(LEAST_TOKENS):
            found = mixed(found + self.tokens[i:n + i])
        at = np.flatnonzero(last[LEAST_TOKENS:LEAST_TOKENS + n] == last[:n])
        return at, found[at] >> np.uint64(64 - RUN_BITS)

    def unique(self, elsewhere: np.ndarray | None = None) -> list[list[str]]:
        """The blocks of each page that are not covered by repeated runs; those in ``elsewhere`` (hashes) repeat in other lots."""
        repeated = self.repeats >= LEAST_PAGES
        if elsewhere is not None and len(elsewhere):
            at, run = self.hashes()
            repeated[at[np.isin(run, elsewhere)]] = True
        covered = np.zeros(len(self.tokens) + LEAST_TOKENS, np.int64)
        np.add.at(covered, np.flatnonzero(repeated), 1)
        np.add.at(covered, np.flatnonzero(repeated) + LEAST_TOKENS, -1)
        bare = np.concatenate([[0], np.cumsum(np.cumsum(covered) == 0)])
        kept = [[b for b, (s, e) in zip(blocks, own) if bare[e] > bare[s]] for blocks, own in zip(self.distinct, self.spans)]
        return [kept[k] for k in self.kind]


def unique_runs(pages: list[list[str]]) -> list[list[str]]:
    """The blocks of each page that are not covered by runs which repeat across distinct pages."""
    return Lot(pages).unique()


def chosen(blocks: list[tuple[str, bool]], unique: list[str]) -> list[str]:
    """A page's article in full if at least half of the page's ``unique`` text is in it, else all unique blocks.

    So an article keeps a sentence that other pages quote, and one that is a teaser does not replace the page's text.
    """
    left = set(unique)
    inside = [text for text, within in blocks if within]
    own = sum(len(text) for text in inside if text in left)
    return inside if inside and 2 * own >= sum(map(len, unique)) else unique


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each page's blocks in a compressed line each, and a digest that pages with the same blocks share."""
    for batch in batches:
        found = [page_blocks(h) for h in batch.pop("html")]
        lines = ["\n".join("01"[within] + text for text, within in blocks) for blocks in found]
        yield batch.assign(digest=[xxhash.xxh3_64_intdigest("\n".join(text for text, _ in blocks)) >> 1 for blocks in found],
                           blocks=[zstandard.compress(x.encode(), 6) for x in lines])


def _blocks(packed: bytes) -> list[tuple[str, bool]]:
    lines = zstandard.decompress(packed).decode()
    return [(line[1:], line[0] == "1") for line in lines.split("\n")] if lines else []


def _packed(runs: np.ndarray) -> bytes:
    """Sorted hashes as steps, their bytes ordered by place, since the high ones are mostly 0."""
    return zstandard.compress(np.diff(runs, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view(np.uint64).ravel(), dtype=np.uint64)


def _counted(rows: pd.DataFrame) -> pd.DataFrame:
    """The runs of a lot with their number of pages, dealt to as many ranges of hashes as its host has lots."""
    parts, out = int(rows["parts"].iloc[0]), []
    if parts > 1:
        lot = Lot([[text for text, _ in _blocks(b)] for b in rows["blocks"]])
        at, run = lot.hashes()
        run, first = np.unique(run, return_index=True)
        pages = np.minimum(lot.repeats[at[first]], LEAST_PAGES).astype(np.uint8)
        place = (run >> np.uint64(RUN_BITS - 32)) * np.uint64(parts) >> np.uint64(32)
        cuts = np.searchsorted(place, np.arange(parts + 1, dtype=np.uint64))
        out = [(rows["host"].iloc[0], rows["part"].iloc[0], i, _packed(run[a:b]), zstandard.compress(pages[a:b].tobytes()))
               for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a]
    return pd.DataFrame(out, columns=["host", "part", "range", "runs", "pages"])


def _elsewhere(rows: pd.DataFrame) -> pd.DataFrame:
    """For each lot, its runs that repeat on enough pages only together with the host's other lots."""
    runs = [_unpacked(r) for r in rows["runs"]]
    pages = np.frombuffer(b"".join(map(zstandard.decompress, rows["pages"])), np.uint8)
    code = np.unique(np.concatenate(runs), return_inverse=True)[1]
    told = (np.bincount(code, pages)[code] >= LEAST_PAGES) & (pages < LEAST_PAGES)
    lots = np.split(told, np.cumsum([len(r) for r in runs])[:-1])
    out = [(h, p, _packed(r[t])) for h, p, r, t in zip(rows["host"], rows["part"], runs, lots) if t.any()]
    return pd.DataFrame(out, columns=["host", "part", "runs"])


def _texts(rows: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
    found = [_blocks(b) for b in rows["blocks"]]
    elsewhere = np.concatenate([_unpacked(r) for r in told["runs"]]) if len(told) else None
    kept = Lot([[text for text, _ in blocks] for blocks in found]).unique(elsewhere)
    return pd.DataFrame({"id": rows["id"], "url": rows["url"], "text": ["\n".join(chosen(b, k)) for b, k in zip(found, kept)]})


def main_text(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: its blocks in page order, joined by line breaks.

    Returns the id, the URL and ``text``, which is empty if nothing is left or the page is null.
    Pages without a host (or with a null URL) are compared with each other.  A passage is judged by
    all pages of its host, however many there are.
    """
    pages = df.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    kind = f"id {df.schema[id_col].dataType.simpleString()}, url string"
    hosted = pages.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit("")))
    # Large hosts only, so they are few; joined without a shuffle by host, their lots go to different tasks.
    parts = hosted.groupBy("host").agg(F.ceil(F.count("*") / PAGES_AT_ONCE).alias("parts")).filter("parts > 1")
    parsed = (hosted.join(F.broadcast(parts), "host", "left")
              .select("id", "url", "host", F.coalesce("parts", F.lit(1)).cast("long").alias("parts"), "html")
              .mapInPandas(_parsed, f"{kind}, host string, parts long, digest long, blocks binary"))
    # Pages with the same blocks share a lot, so the lots' numbers of distinct pages add up.
    lots = parsed.withColumn("part", F.pmod("digest", "parts")).drop("digest").groupBy("host", "part")
    told = (lots.applyInPandas(_counted, "host string, part long, range long, runs binary, pages binary")
            .groupBy("host", "range").applyInPandas(_elsewhere, "host string, part long, runs binary"))
    done = lots.cogroup(told.groupBy("host", "part")).applyInPandas(_texts, f"{kind}, text string")
    return done.withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)


def page_texts(df: DataFrame) -> DataFrame:
    """``main_text`` of the pages with the number of its characters."""
    return main_text(df).withColumn("n_chars", F.length("text").cast("long"))
