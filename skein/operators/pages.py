"""HTML pages to indexable fields: first title and visible text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# entities decoded in visible text, in decoding order; &amp; comes last so that
# an encoded entity such as "&amp;lt;" ends as the literal text "&lt;"
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "),
            ("&copy;", "©"), ("&middot;", "·"), ("&amp;", "&")]


def decode_entities(c):
    for ent, ch in ENTITIES:
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return c


def extract_pages(pages: DataFrame, html: str = "html", url: str = "url", id_col: str = "page_id") -> DataFrame:
    """``(page_id, url, title, content)``: script, style and comment blocks go before tags, then
    entities are decoded, white space collapsed and the text trimmed.  A page without a title
    gets an empty one."""
    h = F.col(html)
    title = F.regexp_replace(F.regexp_extract(h, r"(?is)<title[^>]*>(.*?)</title\s*>", 1), r"^[\s\p{Z}]+|[\s\p{Z}]+\z", "")
    body = F.regexp_replace(h, r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->", "")
    body = F.regexp_replace(body, r"(?s)<[^>]*>", "")
    body = decode_entities(body)
    content = F.trim(F.regexp_replace(body, r"[\s\p{Z}]+", " "))
    return pages.select(id_col, url, F.coalesce(title, F.lit("")).alias("title"), content.alias("content"))
