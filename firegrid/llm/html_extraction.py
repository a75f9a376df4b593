"""Main text of web pages by deducing each site's template.

Pages of a site come from a template.  Elements that occur equally often on
every page of a host have equal occurrence vectors and form a class; classes
whose elements nest in one another are the template, and the text between them
fills its slots.  Slots and paragraphs that hold the same text everywhere belong
to the template itself; slots whose text varies are the page's own, except those
of menus, notices, adverts and the like, which their elements tell.  Where a site
has too few pages to tell, the elements marked as the article decide.
"""

from __future__ import annotations

import hashlib
import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firegrid.llm.worker import with_python_columns
from firegrid.session import store
from firegrid.sources.tables import read_table

#: Elements that are part of the running text and open no block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold a paragraph or an item; they open a block but are no part of a template's frame.
LEAVES = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 td th tr tbody thead tfoot pre caption figcaption blockquote hr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that surround an article.
CHROME = frozenset("nav aside form head title menu dialog button select template noscript".split())
#: Words in class, id and role of what surrounds an article.
CHROME_WORDS = frozenset(
    "nav aside menu dialog "
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus gdpr modal navbar navigation newsletter notice overlay pagination popup promo promoted promotion recommended related "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where or what kind of box an element is, and leave its purpose to the words beside them.
BOX_WORDS = frozenset(
    "area bar block bottom box button buttons container content fixed global group holder icons inline inner item items left link links "
    "list main menu outer page panel post posts primary right row secondary section site sticky text top widgets wrap wrapper".split()
)
#: These surround a page, but within an article they belong to it.
OUTER = frozenset("header footer masthead copyright".split())
MAIN = frozenset("article main".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|iframe|svg|xmp)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.I | re.S,
)
#: Names that tell what an element has beside it or lacks, not what it is.
_STATES = re.compile(r"(?<!\S)(?:\S*[-_])?(?:has|no|with|without)[-_]\S*")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def blocks(page: str) -> list[tuple[str, str]]:
    """Text blocks of a page in order: (path of the elements that enclose it, its text).

    A path joins the frame elements from the outside in, each with the words of
    its class, id and role, and its number among siblings of that name.  A
    paragraph or item with such words ends the path.  Character references are decoded and white space
    becomes single spaces; empty blocks are left out.
    """
    found, frame, text, at, leaf = [], [], [], 0, ""
    seen: list[dict[str, int]] = [{}]  # for each open element, how often its children's names occurred

    def end_block():
        if joined := " ".join("".join(text).split()):
            found.append(("/".join([*frame, leaf] if leaf else frame), joined))
        text.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(html.unescape(page[at : token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                text.append(" ")
            continue
        end_block()
        if tag in VOID:
            continue
        names = _NAMES.findall(token[4]) if not token[2] else []
        words = re.findall(r"[a-z]+(?:[-_]+[a-z]+)*", _STATES.sub("", " ".join(n for found_names in names for n in found_names).lower()))
        name = ".".join([tag, *words])
        leaf = name if tag in LEAVES and words else ""
        if tag in LEAVES:
            continue
        if token[2]:
            opened = [i for i, node in enumerate(frame) if node.partition(".")[0] == tag]
            if opened:
                del frame[opened[-1] :], seen[opened[-1] + 1 :]
        elif not token[4].endswith("/"):
            nth = seen[-1][name] = seen[-1].get(name, 0) + 1
            frame.append(name if nth == 1 else f"{name}.{nth}")
            seen.append({})
    text.append(html.unescape(page[at:]))
    end_block()
    return found


def told_by(names: list[str], words: frozenset[str]) -> bool:
    """Whether a whole class name means one of ``words``: "site-footer" is a footer, "share-price" no share button."""
    for name in names:
        parts = set(re.split("[-_]", name))
        if parts & words and parts <= words | CHROME_WORDS | BOX_WORDS:
            return True
    return False


def is_main(node: str) -> bool:
    """Whether an element within the page is marked as an article or as the main part."""
    tag, *names = node.split(".")
    return tag in MAIN or (tag not in ("html", "body") and any(not MAIN.isdisjoint(re.split("[-_]", name)) for name in names))


def article_path(found: list[tuple[str, str]]) -> str:
    """Path of the article or main element that holds most of a page's text; empty if none holds half of it."""
    sizes: dict[str, int] = {}
    for path, text in found:
        nodes = path.split("/")
        for depth, node in enumerate(nodes, 1):
            if is_main(node):
                inner = "/".join(nodes[:depth])
                sizes[inner] = sizes.get(inner, 0) + len(text)
    # Of nested ones that hold the same text, the innermost is the article.
    best = max(sizes, key=lambda p: (sizes[p], len(p)), default="")
    return best if best and 2 * sizes[best] >= sum(len(text) for _, text in found) else ""


def surrounds(path: str, article: str = "") -> bool:
    """Whether an element of the path marks what surrounds an article.

    The page itself and what encloses ``article``, the path of the page's
    article, are no surroundings, whatever their class says.
    """
    inside, own, at = False, article.split("/"), True
    for depth, node in enumerate(path.split("/")):
        at = at and depth < len(own) and node == own[depth]
        tag, *names = node.split(".")
        if tag not in ("html", "body") and not at:
            if tag in CHROME or told_by(names, CHROME_WORDS) or (not inside and told_by([tag, *names], OUTER)):
                return True
        inside |= is_main(node)
    return False


def fixed_text(path: str, text: str) -> str:
    """What a template calls a paragraph of this text in this place."""
    return f"{path}/#{hashlib.blake2b(text.encode('utf-8', 'replace'), digest_size=12).hexdigest()}"


def page_text(page: str | None, template: dict[str, bool | None]) -> str:
    """The page's own text: blocks in slots that hold content, joined by line breaks.

    ``template`` tells for each frame path of the site whether its text varies
    between pages, or null if too few pages can tell.  A block belongs to the
    innermost path that the template knows.  Of the blocks that the template
    leaves open, those in an article or main element are taken if they hold at
    least half of the text, and otherwise all.
    """
    placed, found = [], blocks(page or "")
    article = article_path(found)
    for path, text in found:
        if surrounds(path, article):
            continue
        slot = path
        while slot and slot not in template:
            slot = slot.rpartition("/")[0]
        varies = template.get(fixed_text(path, text), template.get(slot))
        if varies is not False:
            placed.append((varies, any(map(is_main, path.split("/"))), text))
    unsure = [(main, len(text)) for varies, main, text in placed if varies is None]
    marked = 2 * sum(n for main, n in unsure if main) >= sum(n for _, n in unsure)
    return "\n".join(text for varies, main, text in placed if varies or main or not marked)


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template) for each host of ``pages`` (host, html).

    Equal pages count once.  An element's occurrence vector is kept as the sum
    of hashes of (page, count), which is equal for equal vectors.  A class is
    valid if it has two elements or more or encloses others, and is seen on at
    least a hundredth of the host's pages.
    """

    def start():
        def compute(values):
            rows = []
            for page in values:
                texts: dict[str, list[str]] = {}
                for path, text in blocks(page or ""):
                    nodes = path.split("/")
                    for depth in range(1, len(nodes) + 1):
                        texts.setdefault("/".join(nodes[:depth]), []).append(text)
                    texts.setdefault(fixed_text(path, text), [])
                rows.append([{"path": p, "n": len(t), "words": "\n".join(t)} for p, t in texts.items() if p])
            return [rows]

        return compute

    kind = pa.list_(pa.struct([("path", pa.string()), ("n", pa.int32()), ("words", pa.string())]))
    added = [("frames", "array<struct<path:string,n:int,words:string>>", kind)]
    parsed = with_python_columns(pages.withColumn("page", F.xxhash64("html")), ["html"], added, start)
    frames = parsed.select("host", "page", F.explode("frames").alias("f")).select(
        "host", "page", "f.path", "f.n", F.xxhash64("f.words").alias("text")
    )
    frames = frames.groupBy("host", "page", "path").agg(F.first("n").alias("n"), F.first("text").alias("text"))
    vector = F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).alias("vector")
    elements = frames.groupBy("host", "path").agg(vector, F.count("*").alias("pages"), F.approx_count_distinct("text").alias("texts"))
    # Most paragraphs stand on one page only; they go before anything is compared within a host.
    most = pages.groupBy("host").agg(F.count_distinct(F.xxhash64("html")).alias("most"))
    frequent = elements.join(most, "host").where(F.col("pages") * 100 >= F.col("most"))
    alike = F.count("*").over(Window.partitionBy("host", "vector", "pages"))
    valid = frequent.withColumn("alike", alike).where((F.col("alike") > 1) | (F.col("pages") * 2 >= F.col("most")))
    # The same text on most pages is the template's own; few pages cannot tell.
    valid = valid.where(~F.contains("path", F.lit("/#")) | ((F.col("pages") >= 5) & (F.col("pages") * 2 >= F.col("most"))))
    varies = F.when(F.col("pages") >= 5, F.col("texts") * 2 > F.col("pages"))
    return valid.groupBy("host").agg(F.collect_list(F.struct("path", varies.alias("varies"))).alias("template"))


def extract_text(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length in characters.

    Pages of one host share a template; pages without a host share one too.  A
    null or empty page has an empty text.  Other columns stay as they are, and
    ones named like the added two are replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    templates = store(site_templates(pages.select(host.alias("host"), F.col(source).alias("html"))), "templates")
    templates = templates.withColumnsRenamed({"host": "_host", "template": "_template"})
    joined = pages.withColumn("_site", host).join(templates, F.col("_site") == F.col("_host"), "left")

    def start():
        def compute(values, found):
            known = [{t["path"]: t["varies"] for t in template or []} for template in found]
            texts = [page_text(v, t) for v, t in zip(values, known)]
            return [texts, [len(t) for t in texts]]

        return compute

    added = [("text", "string", pa.string()), ("n_chars", "bigint", pa.int64())]
    return with_python_columns(joined, [source, "_template"], added, start).drop("_site", "_host", "_template")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_text(read_table(spark, root, "pages", ["page_id", "url", "html"])).drop("html")
