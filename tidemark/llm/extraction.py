"""Extract the main text of web pages with a wrapper learnt for each host.

Pages of a host are aligned as trees. Nodes that say the same on nearly all different pages are template; all other text
is the page's own, and belongs to the main text unless an element around it is an aside, such as a menu or an advert.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import bound_batches
from tidemark.llm.page_trees import PageTree, constant_keys
from tidemark.llm.stored import stored

LEAST_PAGES = 4
TEMPLATE_SHARE = 0.9
BROADCAST_BYTES = 32 << 20
BROADCAST_ROWS = 500_000
PIVOTS = 3


def main_text(html: str, template: Iterable[int]) -> str:
    """The blocks of a page that are neither template nor in an aside, joined by empty lines."""
    known = set(template)
    return "\n\n".join(text for _, key, text in PageTree(html).blocks if key not in known)


@lru_cache(maxsize=64)
def pivot_tree(html: str) -> PageTree:
    return PageTree(html)


def small(table: DataFrame, size: Column) -> DataFrame:
    """The table, marked for broadcasting if its rows are few bytes together."""
    return F.broadcast(table) if (table.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES else table


def host_pivots(pages: DataFrame) -> DataFrame:
    """host and pivots, up to PIVOTS different pages of each host that all its pages are aligned with."""
    hashed = pages.select("host", "html", F.xxhash64("html").alias("hash"))
    order = F.row_number().over(Window.partitionBy("host").orderBy("hash"))
    chosen = hashed.select("host", "hash").distinct().withColumn("n", order).where(F.col("n") <= PIVOTS).drop("n")
    pages = hashed.join(F.broadcast(chosen) if chosen.count() <= BROADCAST_ROWS else chosen, ["host", "hash"])
    return pages.dropDuplicates(["host", "hash"]).groupBy("host").agg(F.collect_list("html").alias("pivots"))


def host_templates(pages: DataFrame) -> DataFrame:
    """host and template, the keys of the blocks that at least TEMPLATE_SHARE of the host's different pages have.

    Each page is aligned with a few pages of its host; what matched nodes say alike may be template, and counting over
    all pages confirms it. Pages with the same blocks count once. Fewer than LEAST_PAGES different pages say too little
    about what is constant, so their host has no row.
    """

    @F.pandas_udf("page long, keys array<long>")
    def constants(html: pd.Series, pivots: pd.Series) -> pd.DataFrame:
        found = []
        for text, others in zip(html, pivots, strict=True):
            page = PageTree(text)
            same = set().union(*(constant_keys(page, pivot_tree(other)) for other in others if other != text))
            found.append((hash(tuple(key for _, key, _ in page.blocks)), sorted(same)))
        return pd.DataFrame(found, columns=["page", "keys"])

    pivots = stored(host_pivots(pages), "page-pivots")
    asked = pages.join(small(pivots, F.length(F.array_join("pivots", ""))), "host")
    different = stored(
        asked.select("host", constants("html", "pivots").alias("found")).select("host", "found.*"), "page-constants"
    ).dropDuplicates(["host", "page"])
    hosts = different.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES)
    blocks = different.select("host", F.explode("keys").alias("key")).groupBy("host", "key").agg(F.count("*").alias("n"))
    # A pivot is not aligned with itself, so its own template counts through the others.
    constant = blocks.join(hosts, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    return constant.groupBy("host").agg(F.collect_list("key").alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of each row of pages (page_id, url, html; other columns are ignored).

    A null html is empty and gives an empty text. Pages with a null url, or one without a host, share a template.
    Repeated rows give a row each; an empty table gives none. Templates travel to the pages while they are small
    together; otherwise pages and templates are joined by host.
    """
    bound_batches()
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    named = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    templates = stored(host_templates(named), "templates")
    joined = named.join(small(templates, F.length("host") + 8 * F.size("template")), "host", "left")

    @F.pandas_udf("string")
    def extract(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(x, y) for x, y in zip(html, template, strict=True)], dtype=object)

    return joined.select(
        "page_id", "url", extract("html", F.coalesce("template", F.array().cast("array<long>"))).alias("text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
