"""HTML fragments to cell text, with native regular expressions instead of a parser.

Landed pages are processed row by row inside the JVM: no page is parsed in Python and nothing is
shuffled, so extraction scales with the number of pages.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import WS_CLASS

NBSP = "\u00a0"

SCRIPTS_AND_COMMENTS = r"(?is)<script\b[^>]*>.*?</script\s*>|<!--.*?-->"
TAG = r"(?s)<[^>]*>"
TABLE_TAG = r"(?i)</?(?:table|caption|colgroup|col|thead|tbody|tfoot|tr|t[dh])\b[^>]*>"
ROW_START = r"(?i)<tr\b[^>]*>"
EDGE_SPACE = rf"(?U)^[{WS_CLASS}{NBSP}]+|[{WS_CLASS}{NBSP}]+$"


def without_scripts(html: Column) -> Column:
    """Remove script elements and HTML comments, which may hold decoy markup."""
    return F.regexp_replace(html, SCRIPTS_AND_COMMENTS, "")


def decode_entities(col: Column) -> Column:
    """Decode &nbsp; (to U+00A0), &lt; &gt; &quot; and finally &amp;, so nothing is decoded twice."""
    out = F.regexp_replace(col, "&nbsp;", NBSP)
    out = F.regexp_replace(out, "&lt;", "<")
    out = F.regexp_replace(out, "&gt;", ">")
    out = F.regexp_replace(out, "&quot;", '"')
    return F.regexp_replace(out, "&amp;", "&")


def inner_text(fragment: Column) -> Column:
    """Tags removed and entities decoded; white space kept."""
    return decode_entities(F.regexp_replace(fragment, TAG, ""))


def cell_text(fragment: Column) -> Column:
    """Inner text trimmed of white space and no-break spaces at both ends."""
    return F.regexp_replace(inner_text(fragment), EDGE_SPACE, "")


def open_tag(tag: str, css_class: str) -> str:
    """Pattern of an opening ``tag`` whose class list holds ``css_class`` as a whole name."""
    listed = rf"\"(?:[^\"]*\s)?{css_class}(?:\s[^\"]*)?\"|'(?:[^']*\s)?{css_class}(?:\s[^']*)?'|{css_class}(?=[\s>])"
    return rf"<{tag}\s(?:[^>]*\s)?class\s*=\s*(?:{listed})[^>]*>"


def first_table_with_class(html: Column, css_class: str) -> Column:
    """Inner HTML of the first table whose class list holds ``css_class``; '' if there is none or if
    it never closes. Tables inside its cells keep their text but lose their rows and cells, which
    are not the outer table's."""
    # Parts begin at a table's start or end tag, the first at the chosen table.
    parts = F.split(F.regexp_extract(html, rf"(?is){open_tag('table', css_class)}.*", 0), r"(?i)(?=<table\b|</table\s*>)")
    state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("inner"), F.lit(False).alias("closed"))

    def step(so_far: Column, part: Column) -> Column:
        depth = so_far["depth"] + F.when(part.rlike(r"^(?i)<table\b"), 1).when(part.rlike(r"^(?i)</table"), -1).otherwise(0)
        text = F.when(depth == 1, F.regexp_replace(part, r"^(?i)</?table\b[^>]*>", "")).otherwise(F.regexp_replace(part, TABLE_TAG, ""))
        done = so_far["closed"] | (depth == 0)
        return F.struct(depth.alias("depth"), F.when(done, so_far["inner"]).otherwise(F.concat(so_far["inner"], text)).alias("inner"),
                        done.alias("closed"))

    return F.aggregate(parts, state, step, lambda end: F.when(end["closed"], end["inner"]).otherwise(""))


def table_rows(table_inner: Column) -> Column:
    """Row fragments of a table, in order; a row runs to the next row start, so ``</tr>`` is optional."""
    parts = F.split(table_inner, ROW_START)
    return F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))


def row_cells(row: Column, tag: str = "td") -> Column:
    """Cells of one row as text, each repeated by its colspan."""
    cells = F.regexp_extract_all(row, F.lit(rf"(?is)<{tag}\b[^>]*>.*?(?=</{tag}\s*>|<t[dh]\b|</tr\s*>|$)"), 0)
    span = rf"(?is)^<{tag}\b[^>]*?\scolspan\s*=\s*[\"']?(\d+)"
    return F.flatten(F.transform(cells, lambda c: F.array_repeat(
        cell_text(c), F.coalesce(F.regexp_extract(c, span, 1).try_cast("int"), F.lit(1)))))
