"""Dropping the lines that a site repeats on its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize

# A line on more than this share of a site's pages is boilerplate.
MOST_SHARE = 0.02
# A line on a single page is no repetition, however small the site.
LEAST_PAGES = 2
# Hashes in which two pages must agree to count as copies.
COPY_HASHES = 4
# Alike pages that differ are a site's template, not copies, if there are this many and they outnumber the rest.
TEMPLATE_PAGES = 3


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _copy_key(words: Column) -> Column:
    """A key that near copies of a text mostly share: the least hashes of its runs of three words.

    Each of them agrees with a probability equal to the share of runs that two
    texts have in common. All must, so pages that share a menu or a licence
    rarely pass for copies.
    """
    runs = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    return F.xxhash64(F.slice(F.sort_array(F.array_distinct(runs)), 1, COPY_HASHES))


def boilerplate_lines(pages: DataFrame, site_col: str, text_col: str, most_share: float = MOST_SHARE,
                      least_pages: int = LEAST_PAGES) -> DataFrame:
    """Per site, the hashes of its boilerplate lines: `site`, `lines`.

    Copies and near copies of a page count once, so they don't turn its lines
    into boilerplate. Where near copies are most of a site, what they share is its
    template (a long menu around a line or two), and only exact copies count once. Blank lines never count. A site without a name is a
    site of its own. No more than (lines of an average page and its copies) /
    `most_share` lines of a site can pass the threshold, which bounds each array.
    """
    text = F.col(text_col)
    keys = F.transform(F.filter(F.split(text, "\n"), lambda line: F.trim(line) != ""), _line_key)
    contents = pages.where(text.isNotNull()).select(
        F.col(site_col).alias("site"), F.split(F.trim(text), r"\s+").alias("words"), F.array_distinct(keys).alias("keys"),
        F.xxhash64(text).alias("whole"),
    )
    # A null line on every page counts the pages in the same pass.
    marked = F.concat("keys", F.array(F.lit(None).cast("long")))
    contents = materialize(
        contents.select("site", _copy_key(F.col("words")).alias("page"), "whole", marked.alias("keys")), "page-lines"
    )
    alike = contents.select("site", "page", "whole").distinct().groupBy("site", "page").agg(F.count("*").alias("n"))
    sites = alike.groupBy("site").agg(F.sum("n").alias("n_pages"), F.max(F.struct("n", "page")).alias("most"))
    templates = sites.where((F.col("most.n") >= TEMPLATE_PAGES) & (F.col("most.n") * 2 > F.col("n_pages")))
    templates = materialize(templates.select(F.col("site").alias("of_site"), F.col("most.page").alias("template")), "site-templates")
    from_template = F.col("site").eqNullSafe(F.col("of_site")) & (F.col("page") == F.col("template"))
    counted = contents.join(templates, from_template, "left")
    page = F.when(F.col("template").isNotNull(), F.col("whole")).otherwise(F.col("page")).alias("page")
    lines = counted.select("site", page, F.explode("keys").alias("line")).distinct()
    counts = lines.groupBy("site", "line").agg(F.count("*").alias("with_line"))
    counts = materialize(counts.where(F.col("line").isNull() | (F.col("with_line") >= least_pages)), "line-counts")
    totals = counts.where(F.col("line").isNull()).select("site", F.col("with_line").alias("pages"))
    counts = counts.where(F.col("line").isNotNull())
    common = counts.alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
    common = common.where(F.col("with_line") > F.col("pages") * most_share)
    return common.groupBy("c.site").agg(F.collect_list("line").alias("lines"))


def drop_site_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                    most_share: float = MOST_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The rows of `docs` with `text_col` freed from its site's boilerplate lines.

    Every row stays, and all other lines keep their order. A text of nothing but
    such lines becomes empty. Null texts stay null.
    """
    # Written first, so that the join with the pages is planned by its true size.
    common = materialize(boilerplate_lines(docs, site_col, text_col, most_share, least_pages), "site-lines")
    packed = docs.select(F.struct("*").alias("page"), F.col(site_col).alias("own_site"))
    packed = packed.join(common, F.col("own_site").eqNullSafe(F.col("site")), "left")
    text = F.col("page")[text_col]
    own = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains("lines", _line_key(line)))
    final = F.when(F.col("lines").isNotNull(), F.array_join(own, "\n")).otherwise(text)
    return packed.select("page", final.alias("final_text")).select(
        *(F.col("final_text" if name == text_col else f"page.`{name}`").alias(name) for name in docs.columns)
    )
