"""Main text of web pages, found with wrappers inferred per host.

Pages of one host come from few templates. A wrapper is a union-free regular expression over a
host's pages: elements in order, some optional, some repeated, with text slots where pages differ.
It is inferred by aligning pages one after another. Sibling elements of one signature fold into a
repeated group, elements that a page lacks become optional, texts that differ become slots. Since
the result of aligning two wrappers is a wrapper, every task aligns its own pages first and only
wrappers are exchanged, however many pages a host has. The elements whose slots hold the changing
text are the host's article.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import batches_of
from tessera.session import materialize, ship_package

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S)
_NAMING = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
ARTICLE = ("article", "main")
TEXT_BLOCKS = INLINE | frozenset("p li pre blockquote h1 h2 h3 h4 h5 h6".split())
#: Elements that never belong to an article, and name parts that mark such elements.
DROPPED_TAGS = frozenset("nav footer aside button select label legend head dialog".split()) | RAW
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu modal "
    "nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Parts of names that tell how a page is laid out, as in has-sidebar or comments-open.
LAYOUT_NAMES = frozenset("has with without no is open closed enabled disabled".split())
READER_COMMENTS = frozenset("comment comments disqus".split())
#: An element that is open when one of these starts, and which the new one closes.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table div article section body".split())


KEPT, DOUBTFUL, DROPPED = range(3)


@lru_cache(1 << 14)
def _named(names: str) -> int:
    """What the names of an element say about it."""
    names = names.lower().split()
    if not READER_COMMENTS.isdisjoint(names):
        return DROPPED
    parts = [set(re.split(r"[^a-z]+", name)) for name in names]
    return DOUBTFUL if any(not p.isdisjoint(DROPPED_NAMES) and p.isdisjoint(LAYOUT_NAMES) for p in parts) else KEPT


def _judge(tag: str, names: list[str], in_article: bool) -> int:
    """What is said about an element. Names only count on elements that hold others, as headings and
    code name what they are about. A header is the page's unless an article holds it."""
    if tag in DROPPED_TAGS:
        return DROPPED
    if tag in ("html", "body", "main") or tag in TEXT_BLOCKS and tag != "li":
        return KEPT
    if tag == "header" and not in_article:
        return DOUBTFUL
    found = max(map(_named, names), default=KEPT)
    if tag == "article":
        return found if found == DROPPED else KEPT
    return max(found, DOUBTFUL) if tag == "form" else found


def events(page: str) -> list[tuple[str, str, bool]]:
    """(kind, value, dropped) for each step through a page: ``open`` and ``close`` with an element's
    signature, ``text`` with decoded text.

    A doubtful element, such as a form, a page header or one named like a sidebar, is dropped unless it holds over
    half of the text of the page's marked articles, or of all text outside links if none is marked.
    """
    steps = list(_steps(page))
    holders = _holders(steps) if any(judged == DOUBTFUL for _, _, judged in steps) else ()
    out, stack = [], [False]
    for i, (kind, value, judged) in enumerate(steps):
        if kind == "open":
            stack.append(stack[-1] or judged == DROPPED or judged == DOUBTFUL and i not in holders)
        out.append((kind, value, stack[-1]))
        if kind == "close":
            stack.pop()
    return out


def _holders(steps: list[tuple[str, str, int]]) -> set[int]:
    """Steps that open a doubtful element which holds over half of the article's text."""
    stack, held = [], []
    text = marked_text = silent = marked = 0
    for i, (kind, value, judged) in enumerate(steps):
        if kind == "text":
            if not silent:
                size = len(value.strip())
                text += size
                marked_text += size if marked else 0
            continue
        tag = value.split(".")[0]
        step = 1 if kind == "open" else -1
        if kind == "open":
            stack.append((i, judged, text, marked_text))
        else:
            at, judged, text_before, marked_before = stack.pop()
            if judged == DOUBTFUL:
                held.append((at, text - text_before, marked_text - marked_before))
        silent += step * (judged == DROPPED or tag == "a")
        marked += step * (tag in ARTICLE)
    return {at for at, all_, in_marked in held if (2 * in_marked > marked_text if marked_text else 2 * all_ > text)}


def _steps(page: str) -> Iterator[tuple[str, str, int]]:
    """Each step through a page, with what an opened element's tag and names say about it. Missing
    end tags are supplied."""
    stack: list[tuple[str, str]] = []
    at, raw = 0, None

    def close_to(depth: int) -> Iterator[tuple[str, str, int]]:
        while len(stack) > depth:
            yield "close", stack.pop()[1], KEPT

    for token in _TOKEN.finditer(page):
        tag = (token[2] or "").lower()
        if raw and not (token[1] and tag == raw):
            continue
        if token.start() > at and not raw:
            yield "text", html.unescape(page[at:token.start()]), KEPT
        at, raw = token.end(), None
        if not tag:
            continue
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                yield from close_to(depth)
            continue
        if tag in VOID:
            yield "text", " ", KEPT
            continue
        closes = CLOSED_BY.get(tag) or (None if tag in INLINE else {"p"})
        for depth in range(len(stack) - 1, -1, -1) if closes else ():
            if stack[depth][0] in closes:
                yield from close_to(depth)
                break
            if stack[depth][0] in _SCOPES:
                break
        names = [m[1] or m[2] or m[3] or "" for m in _NAMING.finditer(token[3])] if token[3] else []
        # Names of articles and text blocks tell of one page's topic, not of the template.
        placed = () if tag in ARTICLE or tag in TEXT_BLOCKS else names
        signature = ".".join([tag, *sorted({w for name in placed for w in re.split(r"[^a-z]+", name.lower()) if w})])
        judged = _judge(tag, names, any(outer in ARTICLE for outer, _ in stack))
        stack.append((tag, signature))
        yield "open", signature, judged
        if token[3].endswith("/") and tag == "svg":
            yield from close_to(len(stack) - 1)
        elif tag in RAW:
            raw = tag
    if not raw and at < len(page):
        yield "text", html.unescape(page[at:]), KEPT
    yield from close_to(0)


# A wrapper is a list: signature, text (a constant, or None for a slot), characters of changing
# text, whether optional, whether repeated, and the wrappers inside it.
SIGNATURE, TEXT, CHARS, OPTIONAL, REPEATED, INSIDE = range(6)


def page_wrapper(page: str) -> list:
    """The wrapper that fits one page; dropped elements are left out."""
    root = ["", "", 0, False, False, []]
    path = [root]
    for kind, value, dropped in events(page):
        if dropped:
            continue
        if kind == "open":
            path.append([value, "", 0, False, False, []])
        elif kind == "text":
            words = " ".join(value.split())
            path[-1][TEXT] += words
            path[-1][CHARS] += len(words)
        else:
            node = path.pop()
            siblings = path[-1][INSIDE]
            if siblings and siblings[-1][SIGNATURE] == node[SIGNATURE]:
                siblings[-1] = align(siblings[-1], node)
                siblings[-1][REPEATED] = True
            else:
                siblings.append(node)
    return root


def align(a: list, b: list) -> list:
    """The smallest wrapper of this form that fits all that ``a`` or ``b`` fits."""
    text = a[TEXT] if a[TEXT] == b[TEXT] else None
    return [a[SIGNATURE], text, a[CHARS] + b[CHARS], a[OPTIONAL] or b[OPTIONAL], a[REPEATED] or b[REPEATED], _align_lists(a[INSIDE], b[INSIDE])]


def _share_names(a: list, b: list) -> str | None:
    """Signature of the names that two elements of one tag share, if they share any."""
    (tag, *names), (other, *others) = a[SIGNATURE].split("."), b[SIGNATURE].split(".")
    common = sorted(set(names) & set(others))
    return ".".join([tag, *common]) if tag == other and common else None


def _align_lists(a: list, b: list) -> list:
    if len(a) == len(b) and [x[SIGNATURE] for x in a] != [x[SIGNATURE] for x in b]:
        # Names that differ from page to page, such as a category, go from elements in the same place.
        signatures = [x[SIGNATURE] if x[SIGNATURE] == y[SIGNATURE] else _share_names(x, y) for x, y in zip(a, b)]
        if None not in signatures and len(set(signatures)) == len(signatures):
            return [[signature, *align(x, y)[TEXT:]] for signature, x, y in zip(signatures, a, b)]
    if [x[SIGNATURE] for x in a] == [x[SIGNATURE] for x in b]:
        return [align(x, y) for x, y in zip(a, b)]
    # Longest common subsequence of signatures; what is outside it is optional.
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            same = a[i][SIGNATURE] == b[j][SIGNATURE]
            best[i][j] = best[i + 1][j + 1] + 1 if same else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][SIGNATURE] == b[j][SIGNATURE]:
            out.append(align(a[i], b[j]))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
            out.append([*a[i][:OPTIONAL], True, *a[i][REPEATED:]])
            i += 1
        else:
            out.append([*b[j][:OPTIONAL], True, *b[j][REPEATED:]])
            j += 1
    return out


def _slot_chars(node: list) -> int:
    return (node[CHARS] if node[TEXT] is None else 0) + sum(map(_slot_chars, node[INSIDE]))


def _marked(node: list, path: list[str]) -> Iterator[tuple[list[str], int]]:
    """Path and characters in slots of every outermost marked element."""
    for inner in node[INSIDE]:
        here = [*path, inner[SIGNATURE]]
        if inner[SIGNATURE].split(".")[0] in ARTICLE:
            yield here, _slot_chars(inner)
        else:
            yield from _marked(inner, here)


def article_paths(wrapper: list) -> list[list[str]]:
    """Signatures from the root to each part of the article. An empty path is the whole page.

    Marked elements are the article if they hold at least half of the text in slots. Otherwise it is
    all that the deepest element with every slot holds, without containers that are the same on all pages.
    """
    total = _slot_chars(wrapper)
    marked = list(_marked(wrapper, []))
    if marked and 2 * sum(chars for _, chars in marked) >= total:
        return [path for path, chars in marked if chars or not total]
    path, node = [], wrapper
    while total:
        inner = max(node[INSIDE], key=_slot_chars, default=None)
        if inner is None or inner[SIGNATURE].split(".")[0] in TEXT_BLOCKS or inner[REPEATED] or _slot_chars(inner) < total:
            break
        path.append(inner[SIGNATURE])
        node = inner
    parts = [inner for inner in node[INSIDE] if _slot_chars(inner) or inner[OPTIONAL] or inner[SIGNATURE].split(".")[0] in TEXT_BLOCKS]
    if not total or node[TEXT] != "" or len(parts) == len(node[INSIDE]) or any(p[SIGNATURE].split(".")[0] in INLINE for p in parts):
        return [path]
    return [[*path, signature] for signature in dict.fromkeys(p[SIGNATURE] for p in parts)]


@lru_cache(1 << 16)
def _fits(signature: str, element: str) -> bool:
    """Whether an element has the tag and all names of a wrapper's signature."""
    (tag, *names), (other, *others) = signature.split("."), element.split(".")
    return tag == other and set(names) <= set(others)


@lru_cache(1 << 10)
def _read_paths(paths: str) -> list[list[str]]:
    return json.loads(paths)


def article_text(page: str, paths: list[list[str]]) -> str:
    """Text blocks inside the elements at ``paths``, one per line. A page without any of them is read
    by its own wrapper."""
    for where in (paths, None):
        where = article_paths(page_wrapper(page)) if where is None else where
        whole = [] in where
        blocks, words, now, inside, met = [], [], [], 0, whole
        for kind, value, dropped in events(page):
            if kind == "open":
                now.append(value)
                if inside or any(len(path) == len(now) and all(map(_fits, path, now)) for path in where):
                    inside += 1
                    met = True
            if not dropped and (inside or whole):
                if kind == "text":
                    words.append(value)
                elif value.split(".")[0] not in INLINE:
                    blocks.append("".join(words))
                    words = []
            if kind == "close":
                now.pop()
                inside -= inside > 0
        if met:
            break
    blocks.append("".join(words))
    return "\n".join(filter(None, (" ".join(b.split()) for b in blocks)))


_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)"


def infer_articles(pages: DataFrame) -> DataFrame:
    """Paths of the article (JSON list of lists) for every ``host`` of (host, html) rows."""
    def emit(wrappers: dict[str, list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array([json.dumps(w) for w in wrappers.values()], pa.string())], ["host", "wrapper"])

    def fold(read, text: str):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wrappers: dict[str, list] = {}
            for batch in batches:
                for piece in batches_of(batch, text):
                    for host, value in zip(piece.column("host").to_pylist(), piece.column(text).to_pylist()):
                        new = read(value or "")
                        wrappers[host] = align(wrappers[host], new) if host in wrappers else new
                    if len(wrappers) > 10_000 and text == "html":
                        yield emit(wrappers)
                        wrappers = {}
            yield emit(wrappers)
        return run

    schema = "host string, wrapper string"
    partial = pages.select("host", "html").mapInArrow(fold(page_wrapper, "html"), schema)
    whole = partial.repartition("host").mapInArrow(fold(json.loads, "wrapper"), schema)

    @F.pandas_udf("string")
    def locate(wrappers):
        return wrappers.map(lambda w: json.dumps(article_paths(json.loads(w))))

    return whole.select("host", locate("wrapper").alias("paths"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """One row per input row of (page_id, url, html): ``page_id``, ``url``, ``text`` and ``n_chars``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    left out. Pages without a host in their url share one wrapper. Null or empty pages have an empty
    text. An empty table gives an empty result.
    """
    spark = pages.sparkSession
    ship_package(spark)
    hosted = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.coalesce(F.lower(F.regexp_extract("url", _HOST, 1)), F.lit("")).alias("host"))
    paths = materialize(spark, infer_articles(hosted), "article-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batches_of(batch, "html"):
                texts = [article_text(p, _read_paths(where)) for p, where in zip(piece.column("html").to_pylist(), piece.column("paths").to_pylist())]
                yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    return hosted.join(paths, "host").select("page_id", "url", "html", "paths").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_articles(spark, tables_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    return extract_articles(spark.read.parquet(f"{tables_dir}/pages.parquet"))
