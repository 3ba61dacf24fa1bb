"""Build a speech archive from downloaded pages and text files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    substring,
    when,
)

from orecart.functions.text import after, before, extract_year_from_path, parse_year
from orecart.operators.joins import join_lookup
from orecart.sources.output import Output

# HTML patterns and markers used by the archive sites.
INDEX_PAGE = "index.html"
LINK_PATTERN = '<li><a href="([^"]+)"'
HEADING_START = "<h3>"
HEADING_END = "</h3>"
BODY_END = '<div class="textNav"><a href="#top">'

PREVIEW_LENGTH = 10


def get_latest_fetches(pages: DataFrame, indexes: bool) -> DataFrame:
    """Return the ``url`` and ``html`` of each page's latest successful download.

    Selects index pages if ``indexes`` is true, and all other pages otherwise.
    """
    is_index = col("url").endswith(f"/{INDEX_PAGE}")
    fetched = pages.filter("html IS NOT NULL").filter(
        is_index if indexes else ~is_index
    )
    return fetched.groupBy("url").agg(max_by("html", "fetched_at").alias("html"))


def extract_index_links(pages: DataFrame) -> DataFrame:
    """Extract each index page's links, numbered in page order, and flag those whose target has been downloaded."""
    targets = regexp_extract_all("html", lit(LINK_PATTERN), 1)
    links = (
        get_latest_fetches(pages, indexes=True)
        .select("url", posexplode(targets).alias("position", "target"))
        .selectExpr(
            "url AS index_url",
            "position + 1 AS link_no",
            f"left(url, length(url) - {len(INDEX_PAGE)}) || target AS link_url",
        )
    )
    downloaded = (
        pages.filter("html IS NOT NULL")
        .selectExpr("url AS link_url", "true AS fetched")
        .distinct()
    )
    return join_lookup(links, downloaded, "link_url", "left").selectExpr(
        "index_url", "link_no", "link_url", "fetched IS NOT NULL AS fetched"
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return each page's parse ``status`` and, if it is 'ok', the heading's ``year`` and the speech ``body``."""
    rest, heading, body, year = map(col, ("rest", "heading", "body", "year"))
    status = (
        when(heading.isNull(), "no_heading")
        .when(body.isNull(), "no_end")
        .when(year.isNull(), "bad_year")
    )
    return (
        get_latest_fetches(pages, indexes=False)
        .withColumn("rest", after(col("html"), HEADING_START))
        .withColumns(
            {
                "heading": before(rest, HEADING_END),
                "body": before(after(rest, HEADING_END), BODY_END),
            }
        )
        .withColumn("year", parse_year(after(heading, ", ")))
        .withColumn("status", status.otherwise("ok"))
        .selectExpr(
            "url",
            "status",
            "if(status = 'ok', year, NULL) AS year",
            "if(status = 'ok', body, NULL) AS body",
        )
    )


def write_partitioned_pages(parsed_pages: DataFrame, output: Output) -> DataFrame:
    """Write and return all pages, partitioned by status and year. Only 'ok' pages have a year."""
    # Rebalance to avoid small files while still splitting a large year across many tasks.
    return output.table(
        "speeches",
        parsed_pages.hint("rebalance", "status", "year"),
        partition_by=["status", "year"],
    )


def build_catalogue(files: DataFrame) -> DataFrame:
    """Return each text file's path and content with its year, preview and character count."""
    return files.select(
        "path",
        extract_year_from_path("path").alias("year"),
        substring("content", 1, PREVIEW_LENGTH).alias("preview"),
        length("content").cast("long").alias("n_chars"),
        "content",
    )
