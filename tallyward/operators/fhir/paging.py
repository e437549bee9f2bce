"""Classify the pagination chains of ingested search Bundles as complete, broken or cyclic.

Chains are traversed by pointer doubling. Each page stores a *path*: the page and entry counts from that page
up to the ``ahead`` pointer. Joining each path to the one starting at ``ahead`` doubles its length, so a chain
of a million pages takes twenty joins, and the table never has more than one row per page.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyward.functions.expressions import named_columns, named_struct
from tallyward.functions.nested import count_where, first_where
from tallyward.operators.fhir.bronze import with_document
from tallyward.operators.fhir.schemas import array, struct
from tallyward.operators.relational import broadcast_if_small, first_per_key, union_all
from tallyward.sources.scratch import materialize, staging

_IS_OPEN = "end_state IS NULL"


def extract_search_pages(files: DataFrame) -> DataFrame:
    """Return the earliest ingested Bundle for each self link, initialized as a single-page path."""

    def link_url_expr(relation: str) -> str:
        return "nullif({}.url, '')".format(
            first_where("document.link", f"it.relation = '{relation}'")
        )

    fields = {
        "resourceType": "STRING",
        "link": array(struct(relation="STRING", url="STRING")),
        "entry": array(struct(resource=struct(id="STRING"))),
    }
    documents = with_document(files, fields)
    page = named_struct(
        url=link_url_expr("self"),
        is_start=f"{link_url_expr('previous')} IS NULL",
        ahead=link_url_expr("next"),
        entries=count_where("document.entry", "it.resource IS NOT NULL"),
    )
    bundles = documents.selectExpr(
        "source_file",
        "ingested_at",
        f"inline(if(document.resourceType = 'Bundle', array({page}), NULL))",
    )
    return first_per_key(
        bundles.dropna(subset="url"), ["url"], ["ingested_at", "source_file"]
    ).select(
        "url",
        "is_start",
        "ahead",
        *named_columns(
            page_count="1L",
            entry_count="bigint(entries)",
            last_url="url",
            least_url="url",
            end_state="if(ahead IS NULL, 'complete', NULL)",
        ),
    )


def _extend_open_chains(paths: DataFrame) -> DataFrame:
    """Extend each open path with the path starting at ``ahead``, or mark it broken if that page is missing."""
    successors = paths.selectExpr("url AS ahead", "struct(*) AS rest")
    extended = (
        paths.filter(_IS_OPEN)
        .join(successors, "ahead", "left")
        .select(
            "url",
            "is_start",
            *named_columns(
                ahead="rest.ahead",
                page_count="page_count + coalesce(rest.page_count, 0)",
                entry_count="entry_count + coalesce(rest.entry_count, 0)",
                last_url="coalesce(rest.last_url, last_url)",
                least_url="least(least_url, rest.least_url)",
                end_state="if(rest IS NULL, 'broken', rest.end_state)",
            ),
        )
    )
    return union_all([paths.filter(f"NOT ({_IS_OPEN})"), extended])


def _traverse_chains(
    paths: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, bool]:
    """Double each path until it terminates or covers a full cycle; return the paths and whether any is cyclic.

    Convergence is detected from three counts over the open paths. The row count decreases while any path can
    still terminate, the distinct ``ahead`` count while any has not reached its cycle, and the distinct
    ``least_url`` count while any cycle is not fully covered.
    """
    convergence_aggs = named_columns(
        open="count(*)",
        stops="count(DISTINCT ahead)",
        names="count(DISTINCT least_url)",
    )
    previous_counts = None
    while True:
        counts = paths.filter(_IS_OPEN).agg(*convergence_aggs).first()
        if counts.open == 0 or counts == previous_counts:
            return paths, counts.open > 0
        # Stage the result: a checkpoint would inherit the join's size estimate, which squares on each iteration.
        previous_counts = counts
        paths = stage(_extend_open_chains(paths))


def _resolve_cycles(pages: DataFrame, open_paths: DataFrame) -> DataFrame:
    """Close each path on a cycle after one full traversal, and reset paths leading into a cycle to a single page.

    After convergence, the ``ahead`` pointers of the open paths are exactly the pages on cycles. Each cycle is
    identified by its minimum URL. A full traversal from a page ends at that page's predecessor in the cycle.
    """
    cycle_urls = open_paths.selectExpr("ahead AS url").distinct()
    cycle_pages = pages.drop("least_url").join(
        open_paths.join(cycle_urls, "url").select("url", "least_url"), "url"
    )
    cycle_totals = cycle_pages.groupBy("least_url").agg(
        *named_columns(page_count="count(*)", entry_count="sum(entry_count)")
    )
    predecessors = cycle_pages.selectExpr(
        "ahead AS url", "last_url", "least_url", "'loop' AS end_state"
    )
    cycle_paths = predecessors.join(broadcast_if_small(cycle_totals), "least_url").join(
        pages.select("url", "is_start"), "url"
    )
    upstream_pages = pages.join(open_paths, "url", "left_semi").join(
        cycle_urls, "url", "left_anti"
    )
    return union_all([upstream_pages, cycle_paths])


def build_page_chains(files: DataFrame) -> DataFrame:
    """Return the counts, last URL and end state of the chain starting at each page without a previous link."""
    with staging(files.sparkSession) as stage:
        pages = stage(extract_search_pages(files))
        paths, has_cycles = _traverse_chains(pages, stage)
        chains = paths.filter(f"NOT ({_IS_OPEN})")
        if has_cycles:
            cyclic_chains, _ = _traverse_chains(
                stage(_resolve_cycles(pages, paths.filter(_IS_OPEN))), stage
            )
            chains = union_all([chains, cyclic_chains])
        root_chains = chains.filter("is_start").withColumnRenamed("url", "start_url")
        return materialize(
            root_chains.select(
                "start_url", "page_count", "entry_count", "last_url", "end_state"
            )
        )
