"""Extract visible text from web pages, preserving layout. No shuffle is required."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lousa.llm.batches import rowwise_arrow_udf
from lousa.llm.documents import unnest_rows, nest_rows
from lousa.llm.html_layout import render
from lousa.llm.html_tree import parse


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with all visible text in each row's ``html``, including menus.

    Blocks start on a new line, and paragraphs, headings, lists and tables are separated by a blank
    line. List items get a bullet, number or letter and a hanging indent, and table cells are aligned
    in columns. Scripts, comments and elements hidden by attributes or by simple rules in the page's
    stylesheets (see ``html_style``) are omitted. External stylesheets are not fetched.

    Malformed markup is repaired and never raises an error. Null input returns null, and a page with
    no visible content returns an empty string. Each row is rendered independently, at any length.
    """
    text = rowwise_arrow_udf(_visible_text, "string")(
        F.col("row.html").cast("string").cast("binary")
    )
    return unnest_rows(nest_rows(pages), text=text)


def _visible_text(html: bytes | None) -> str | None:
    return None if html is None else render(parse(html.decode(errors="replace")))
