"""Main text of web pages by maximum-scoring subsequence.

A page is read as a row of tags and runs of words. Words score positive where labelled
pages have content and negative elsewhere; tags score negative, most of all those that
never stand in content. One linear scan finds the stretch with the greatest sum, and its
text blocks are the page's main text. Pages that mark their text with <article> or <main>
serve as labelled ones; these two tags themselves score nothing, so that the weights also
hold for pages without them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages that weights are learned from, chosen by a hash of their source.
SAMPLE = 300

MARKERS = {"article", "main"}
BLOCKS = set("""address blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li menu nav ol
    option p pre section select summary table tbody td tfoot th thead title tr ul aside
    article main""".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and names in a class or id, whose text never belongs to an article.
ASIDE = set("aside button dialog footer form iframe menu nav noscript select template".split())
#: Those that stand between the parts of a page.
DIVIDERS = {"footer", "header", "menu", "nav"}
_ASIDE_NAME = (r"(?:ads?|advert[a-z]*|banner|comments?|cookies?|menu|newsletter|notice|promo"
               r"|sidebar)")
#: A whole name, alone or with words for a box: "ad-slot", but not "no-sidebar" or "sidebar-left".
ASIDE_NAMES = re.compile(
    rf"{_ASIDE_NAME}(?:[-_](?:{_ASIDE_NAME}|area|bar|block|body|box|consent|form|item|list|popup"
    r"|section|signup|slot|text|unit|widget|\d+))*", re.I)
_NAMES = re.compile(
    r"""(?<![^\s"'/])(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_PARTS = re.compile(r"""
    <!--.*?(?:-->|\Z) | <[!?][^>]*>? | </?\Z
  | <(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>[^>"']|"[^"]*"|'[^']*'|["'])*?)(?:>|\Z)
  | (?P<text>[^<]+|<)""", re.I | re.S | re.X)


class Part(NamedTuple):
    """A tag or a run of text."""

    kind: str
    text: str     # empty for a tag
    ends: bool    # whether a block ends here
    aside: str    # the outermost element that makes it an aside, if any
    marked: bool  # whether it stands in a marked article


def _named_aside(attributes: str) -> bool:
    return any(ASIDE_NAMES.fullmatch(name) for names in _NAMES.findall(attributes)
               for name in "".join(names).split())


def read_parts(source: str) -> list[Part]:
    """The tags and runs of text of a page.

    The page's first <article> and <main> are no asides, whatever stands around them; later ones
    may be comments or teasers. A form that holds most of the page's words is no aside either, but
    a frame around the page. A tag that the end of the page cuts off is still a tag.
    """
    parts: list[Part] = []
    open_tags: list[tuple[str, str, str, bool, int]] = []  # tag, kind of text, aside, marked, form
    in_forms: dict[int, list[int]] = {}  # per form, its parts that stand in no other aside
    words, form_words, seen = 0, Counter(), set()
    for part in _PARTS.finditer(source):
        _, kind, aside, marked, form = open_tags[-1] if open_tags else ("", "", "", False, 0)
        tag = (part["tag"] or "").lower()
        if part["text"]:
            if not aside:
                words += (count := len(part["text"].split()))
                form_words[form] += count
            read = f"text in {kind}", part["text"], False
        elif tag and part["close"]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    del open_tags[k:]
                    break
            read = f"</{tag}>", "", tag in BLOCKS
        elif tag:
            if tag == "p" and open_tags and any(name == "p" for name, *_ in open_tags):
                k = max(k for k, item in enumerate(open_tags) if item[0] == "p")
                if not any(item[0] in BLOCKS for item in open_tags[k + 1:]):
                    del open_tags[k:]
                    _, kind, aside, marked, form = (open_tags[-1] if open_tags
                                                    else ("", "", "", False, 0))
            if tag not in VOID:
                if tag in MARKERS:
                    form = 0
                if tag in MARKERS - seen:
                    aside = ""
                    seen.add(tag)
                elif tag == "form" and all(name != "article" for name, *_ in open_tags):
                    form = form or part.end()
                elif not aside and (tag in ASIDE or (tag == "header" and not marked)
                                    or tag not in ("html", "body") and part["attributes"]
                                    and _named_aside(part["attributes"])):
                    aside = tag
                open_tags.append((tag, tag if tag in BLOCKS - MARKERS else kind, aside,
                                  marked or tag in MARKERS, form))
            read = "<br>" if tag == "br" else f"<{tag}>", "", tag in BLOCKS
        else:
            continue
        if form and not aside:
            in_forms.setdefault(form, []).append(len(parts))
        parts.append(Part(*read, aside or ("form" if form else ""), marked))
    for form, places in in_forms.items():
        if 2 * form_words[form] > words:
            for k in places:
                parts[k] = parts[k]._replace(aside="")
    return parts


def _kind(part: Part) -> str:
    return "text in an aside" if part.text and part.aside else part.kind


def learn_weights(sources: list[str]) -> dict[str, float]:
    """Log odds that a word or tag stands in a marked article; tags stay below zero."""
    inside, outside = Counter(), Counter()
    for source in sources:
        for part in read_parts(source):
            (inside if part.marked else outside)[_kind(part)] += (
                len(part.text.split()) if part.text else 1)
    weights = {kind: math.log((inside[kind] + 0.1) / (outside[kind] + 0.1))
               for kind in inside.keys() | outside.keys()}
    for kind, weight in weights.items():
        if not kind.startswith("text"):
            weights[kind] = min(weight, -0.01)
    return weights | {f"{slash}{tag}>": 0.0 for slash in ("<", "</") for tag in MARKERS}


def scores(parts: list[Part], weights: dict[str, float]) -> list[float]:
    """What each part adds to a stretch.

    An aside within an article is left out of the text, so it adds nothing. On pages without a
    marked article this holds for all asides but those that divide a page, such as its navigation.
    """
    unmarked = not any(part.marked for part in parts)
    return [0.0 if part.aside and (part.marked or unmarked and part.aside not in DIVIDERS)
            else weights.get(_kind(part), 1.0) * len(part.text.split()) if part.text
            else weights.get(part.kind, -1.0) for part in parts]


def best_stretch(given: list[float]) -> slice:
    """The consecutive scores with the greatest sum above 0, if any."""
    best, total, start, region = 0.0, 0.0, 0, slice(0, 0)
    for k, score in enumerate(given):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, region = total, slice(start, k + 1)
    return region


def main_text(source: str, weights: dict[str, float]) -> str:
    """The text blocks of the best stretch of a page, one to a line."""
    parts = read_parts(source)
    region = best_stretch(scores(parts, weights))
    blocks, block = [], []
    for part in [*parts[region], Part("", "", True, "", False)]:
        if not (part.text and part.aside):
            block.append(html.unescape(part.text) if part.text else
                         " " if part.kind == "<br>" else "")
        if part.ends:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n".join(filter(None, blocks))


def extract_main_text(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The main text of every page.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Weights come from
    about ``sample`` pages that mark their article; only these reach the driver. Returns a row
    per input row: ``page_id``, ``url``, ``text`` and ``n_chars``. Character references are
    decoded and white space within a block is one space. A null or empty page, or one without
    words in content, gives an empty text. Repeated rows stay. Without any labelled page,
    words count 1 and tags -1.
    """
    labelled = pages.select("html").where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, sample / max(1, labelled.select(F.xxhash64("html")).distinct().count()))
    chosen = F.pmod(F.xxhash64("html"), F.lit(1 << 20)) < math.ceil(share * (1 << 20))
    weights = learn_weights(sorted(row.html for row in
                                   labelled.where(chosen).distinct().limit(2 * sample).collect()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source.as_py() or "", weights) for source in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
