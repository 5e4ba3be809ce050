"""Lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.tables import broadcast_if_small


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _bare(line: Column) -> Column:
    """A line without the white space around it, such as the return of a Windows line break."""
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def _line_key(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def boilerplate_lines(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                      ratio: float = 0.1, least_pages: int = 5) -> DataFrame:
    """For each ``site``: its ``pages`` and the keys of its boilerplate ``lines``.

    A line is boilerplate if it stands on more than ``ratio`` of the site's
    pages and on at least ``least_pages``. A page has a limited number of
    lines, so a site can have only that number divided by ``ratio``.
    """
    pages = docs.select(F.col(site_col).cast("string").alias("site"), F.col(text_col).cast("string").alias("text"))
    keys = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda x: _bare(x) != ""), _line_key))
    on_pages = (pages.select("site", F.explode(keys).alias("line"))
                .groupBy("site", "line").agg(F.count("*").alias("found")).where(F.col("found") >= least_pages))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    return (on_pages.join(totals, on_pages.site.eqNullSafe(totals.site)).drop(on_pages.site)
            .where(F.col("found") > ratio * F.col("pages"))
            .groupBy("site", "pages").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                     ratio: float = 0.1, least_pages: int = 5, count_col: str = "dropped_lines") -> DataFrame:
    """``docs`` without the lines that a site repeats on over ``ratio`` of its pages.

    All columns stay; ``text_col`` has the other lines in order, and a new
    column ``count_col`` (replacing one of that name) counts what went.
    White space around a line doesn't count; blank lines stay. Rows with a
    null site are one site. A null text stays null, a text of boilerplate only
    becomes empty, and repeated rows count as pages of their own. On a site
    with fewer than ``least_pages`` pages nothing is boilerplate.

    Texts are never taken apart into rows that have to meet again: each page
    meets its site's list of lines once, and a site with very many pages is
    split by the adaptive join.
    """
    found = broadcast_if_small(boilerplate_lines(docs, site_col, text_col, ratio, least_pages))
    docs = docs.drop(count_col)
    text, known = docs[text_col].cast("string"), found["lines"]
    kept = F.filter(_lines(text), lambda x: (_bare(x) == "") | ~F.array_contains(known, _line_key(x)))
    changed = known.isNotNull() & text.isNotNull()
    return docs.join(found, docs[site_col].cast("string").eqNullSafe(found["site"]), "left").select(
        *(F.when(changed, F.array_join(kept, "\n")).otherwise(text).alias(c) if c == text_col else docs[f"`{c}`"]
          for c in docs.columns),
        F.when(changed, F.size(_lines(text)) - F.size(kept)).otherwise(0).cast("long").alias(count_col))
