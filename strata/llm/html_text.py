"""Extract the main text of web pages by deducing each site's template.

Pages of one host are filled from the same template.  A template token (here an
element with its place in the page, or a fixed piece of text) then occurs equally
often on each of them.  Tokens with equal occurrence vectors over a host's pages form
an equivalence class.  The class that occurs exactly once on every page is the
frame; its elements nest, and the slots between them hold what differs from page to
page.  The deepest frame element that still holds the articles' text is the content
slot, which is read without its fixed text and without menus, adverts and the like.

Occurrence vectors are never gathered: a class is known by a sum of hashes over its
pages, so a host with a third of all pages is counted by partial sums.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read, saved

# Elements, and words in class, id or role, that mark what surrounds an article.
_AROUND = frozenset("nav header footer aside form menu dialog".split())
_AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu modal "
    "nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_BOXES = frozenset("html body main article section div table tbody tr td ul ol dl blockquote figure".split()) | _AROUND
_CONTENT = frozenset("html body main article".split())
_BLOCKS = _BOXES | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre th thead tfoot caption figcaption hr address details summary fieldset".split())

_PARTS = re.compile(
    # Elements without text of the article: empty ones, those up to their end, and small
    # ones, which a block ends if nothing else does.
    r"<!--.*?(?:-->|\Z)|<(?=(?:template|svg|iframe|object|select|button)\b[^>]*/>)(\w+)[^>]*>"
    r"|<(script|style|noscript|template|svg|iframe|object|title|textarea)\b[^>]*>.*?(?:</\2\s*>|\Z)"
    r"|<(select|button)\b[^>]*>.*?(?:</\3\s*>|(?=<(?:p|div|h[1-6]|ul|ol|table|section|article|main|footer)\b)|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<marks>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MIN_PAGES = 10
# Templates of up to this many characters in total go to every task.
_SHARED_CHARS = 16_000_000


def blocks_of(page: str) -> tuple[list[tuple[str, str]], Counter]:
    """The text blocks outside of surroundings, each with the path of boxes around it,
    and how often every such path opens.

    Class names often say what a page has besides its article, as in ``has-sidebar``.  So
    they do not count on html, body, main and article, nor on a box that holds the main
    element or more than half of the text; neither does a form around as much.  Where main
    or article elements hold a tenth of the text, half of theirs is meant, and a longer
    box beside them stays out."""
    boxes: list[tuple[str, str, int]] = [("", "", 0)]
    inside, marked = [False], [False]
    texts: list[tuple[int, str]] = []
    stack = [0]
    pending: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text and not inside[stack[-1]]:
            texts.append((stack[-1], text))

    last = 0
    for part in _PARTS.finditer(page):
        pending.append(page[last : part.start()])
        last = part.end()
        name = (part["name"] or "").lower()
        if name == "br" or part[1] or part[2] or part[3]:
            pending.append(" ")
        if name not in _BLOCKS:
            continue
        close_block()
        if name not in _BOXES:
            continue
        if part["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if boxes[stack[depth]][0] == name:
                    del stack[depth:]
                    break
        else:
            marks = {w for m in _MARKS.findall(part["marks"]) for w in re.split(r"[\s_-]+", "".join(m).lower())}
            above = stack[-1]
            stack.append(len(boxes))
            boxes.append((name, f"{boxes[above][1]}/{name}", above))
            inside.append(inside[above] or name in _AROUND and name != "form")
            marked.append(name == "form" or name not in _CONTENT and bool(marks & _AROUND_WORDS))
    pending.append(page[last:])
    close_block()

    held, main = [0] * len(boxes), [box[0] == "main" for box in boxes]
    for at, text in texts:
        held[at] += len(text)
    for at in range(len(boxes) - 1, 0, -1):
        held[boxes[at][2]] += held[at]
        main[boxes[at][2]] |= main[at] and not inside[at]
    # The main or article element around each box: 0 for none, -1 within a marked box.
    around = [0] * len(boxes)
    for at, (name, _, above) in enumerate(boxes[1:], 1):
        around[at] = around[above] or (-1 if marked[at] and not main[at] else at if name in ("main", "article") else 0)
    leads = sum(held[at] for at in range(1, len(boxes)) if around[at] == at)
    opened: Counter = Counter()
    for at, (_, path, above) in enumerate(boxes[1:], 1):
        whole = held[around[at]] if around[at] > 0 else held[0]
        most = 2 * held[at] > whole and (around[at] > 0 or 10 * leads < whole)
        inside[at] |= inside[above] or marked[at] and not main[at] and not most
        if not inside[at]:
            opened[path] += 1
    return [(boxes[at][1], text) for at, text in texts if not inside[at]], opened


def content_box(slot: str) -> str:
    """The box to read for a slot: the article or main element around it, or else the box
    around it, where the title may stand, unless that is the whole page."""
    boxes = slot.split("/")
    named = [at for at, name in enumerate(boxes) if name in ("article", "main")]
    if named:
        return "/".join(boxes[: named[-1] + 1])
    return slot if len(boxes) < 3 or boxes[-2] in ("html", "body") else "/".join(boxes[:-1])


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty for none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))


def text_key(text: str) -> str:
    """What stands for a piece of text in a template: itself, or a digest of a long one.

    Text of a page is trimmed, so none begins with a space as the digests do."""
    return text if len(text) <= 200 else " " + hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def page_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``slot`` (path of the content element) and ``fixed`` (keys of the text on every page).

    ``pages`` has ``host`` and ``html``.  Pages with equal html count once.  Text is only
    taken as fixed on hosts with ten or more different pages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"host": [], "page": [], "token": [], "is_text": [], "times": [], "chars": []}
            for host, page, source in zip(*[c.to_pylist() for c in batch.columns]):
                blocks, opened = blocks_of(source)
                held: Counter = Counter()
                for path, text in blocks:
                    while path:
                        held[path] += len(text)
                        path = path.rpartition("/")[0]
                texts = Counter(text_key(text) for _, text in blocks)
                for token, times, is_text in [*((p, n, False) for p, n in opened.items()), *((t, n, True) for t, n in texts.items())]:
                    for name, value in zip(out, (host, page, token, is_text, times, 0 if is_text else held[token])):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=kinds)

    kinds = pa.schema([("host", pa.string()), ("page", pa.int64()), ("token", pa.string()), ("is_text", pa.bool_()), ("times", pa.int64()), ("chars", pa.int64())])
    each = pages.where("html is not null").select("host", F.xxhash64("html").alias("page"), "html")
    tokens = each.mapInArrow(run, "host string, page long, token string, is_text boolean, times long, chars long")
    # The sum of hashes of (page, times) stands for the occurrence vector.
    vector = F.sum(F.xxhash64("page", "times").cast("decimal(38,0)"))
    classes = tokens.groupBy("host", "token", "is_text").agg(vector.alias("vector"), F.sum("chars").alias("chars"))
    totals = each.groupBy("host").agg(F.sum(F.xxhash64("page", F.lit(1).cast("long")).cast("decimal(38,0)")).alias("frame"), F.approx_count_distinct("page").alias("different"))
    frame = classes.join(totals, "host").where(F.col("vector") == F.col("frame"))
    most = frame.where("not is_text").groupBy("host").agg(F.max("chars").alias("most"))
    slots = frame.where("not is_text").join(most, "host").where("chars >= 0.9 * most")
    slots = slots.groupBy("host").agg(F.max_by("token", F.struct(F.length(F.regexp_replace("token", "[^/]", "")), "token")).alias("slot"))
    fixed = frame.where(F.col("is_text") & (F.col("different") >= _MIN_PAGES)).groupBy("host").agg(F.collect_set("token").alias("fixed"))
    return slots.join(fixed, "host", "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  Returns
    ``page_id``, ``url``, ``text`` and ``n_chars`` for every row.  White space within a
    block becomes one space, blocks are joined by a line feed.  A null or empty page has
    empty text.  A page without its host's content slot is read whole, less its
    surroundings; pages without a host share one template.
    """
    hosted = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html")
    templates = saved(page_templates(hosted), "page-templates")
    chars = F.length("host") + F.length("slot") + F.coalesce(F.length(F.array_join("fixed", "")), F.lit(0))
    if (templates.agg(F.sum(chars)).first()[0] or 0) <= _SHARED_CHARS:
        templates = F.broadcast(templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, slot, fixed in zip(*[batch.column(c).to_pylist() for c in ("html", "slot", "fixed")]):
                blocks, opened = blocks_of(source or "")
                drop = set(fixed or ())
                if slot and opened[slot]:
                    box = content_box(slot)
                    blocks = [b for b in blocks if b[0] == box or b[0].startswith(box + "/")]
                    if box.endswith(("/article", "/main")):
                        drop = set()  # a subheading may stand on every page
                texts.append("\n".join(text for _, text in blocks if not drop or text_key(text) not in drop))
            columns = [batch.column("page_id").cast(pa.int64()), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    # Without a broadcast the pages are dealt by host, and Spark splits those of large ones.
    return hosted.join(templates, "host", "left").select("page_id", "url", "html", "slot", "fixed").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the pages table."""
    return extract_text(read(spark, folder, "pages"))
