"""Main text extraction from web pages using per-host wrapper induction.

Each task aggregates its pages into one wrapper per host, and the partial wrappers are merged without losing terms.
A wrapper separates static template text from variable slots, and tracks how much prose each slot typically holds and
which containers repeat as records. The article is the region with most of the prose, excluding records, containers
of template text or links, and elements marked up as boilerplate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downbeat.llm.batches import map_slices
from downbeat.llm.corpus import clean_text, url_host
from downbeat.llm.html_blocks import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    TEXT,
    Block,
    parse_blocks,
)
from downbeat.llm.wrappers import (
    FrozenTerm,
    Term,
    dump_wrapper,
    generalize_all,
    key_of,
    load_wrapper,
    page_expression,
)
from downbeat.operators.skew import get_shuffle_partitions
from downbeat.session import new_scratch_path
from downbeat.sources.steps import write_table

# Maximum tasks per host at each level of the tree aggregation that merges wrappers. This bounds the work per task.
MERGE_WIDTHS = (1024, 32, 1)
# Wrappers up to this size are joined onto every page. Larger ones are replicated once per salt bucket.
INLINE_BYTES = 64 << 10
PAGES_PER_SHARE = 256
# Text belongs to the template if it appears on at least this many pages and is identical on all pages that have it.
TEMPLATE_PAGES = 3
# The article search descends into a block that holds more than this fraction of its parent's prose.
DOMINANT_SHARE = 0.6
# Prose length thresholds in characters: lower bound for an article, upper bound for a field such as a name or date.
ARTICLE_PROSE = 200
FIELD_PROSE = 50

_WRAPPERS = "host string, wrapper string"
_TEXTS = "page_id long, url string, text string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one `wrapper` per `host` in the `url` column of `pages`, serialized for `wrappers.load_wrapper`."""
    host_pages = pages.select(
        url_host(clean_text("url")).alias("host"), clean_text("html").alias("html")
    ).filter("host != ''")
    wrappers = map_slices(host_pages, _infer_page_wrappers, _WRAPPERS, by="html")
    for num_salts in MERGE_WIDTHS:
        partitioned = wrappers.repartition(
            "host", F.pmod(F.xxhash64("wrapper"), F.lit(num_salts))
        )
        wrappers = partitioned.sortWithinPartitions("host").mapInArrow(
            _merge_wrappers, _WRAPPERS
        )
    return write_table(wrappers, new_scratch_path(pages.sparkSession, "wrappers"))


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the article's `text`, one block per line, for every row.

    If a page's host has no wrapper (e.g. `url` is null), one is inferred from that page alone. Null or empty `html`
    yields empty text. Ties between regions go to the first. Duplicate rows each get a result, other columns are
    ignored, and empty input returns no rows.
    """
    host_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        url_host(clean_text("url")).alias("host"),
        clean_text("html").alias("html"),
    )
    is_large = F.octet_length("wrapper") > INLINE_BYTES
    large_wrappers = wrappers.filter(is_large)
    if large_wrappers.isEmpty():
        return _extract_inline(host_pages, wrappers)
    inline_texts = _extract_inline(
        host_pages.join(large_wrappers.select("host"), "host", "left_anti"),
        wrappers.filter(~is_large),
    )
    return inline_texts.union(_extract_salted(host_pages, large_wrappers))


def _extract_inline(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    # Nothing downstream requires partitioning by host, so Spark can split skewed hosts if this join shuffles.
    return map_slices(
        pages.join(wrappers, "host", "left"), _extract_batch, _TEXTS, by="html"
    )


def _extract_salted(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text by salting each host's pages and replicating its full wrapper once per salt bucket."""
    num_partitions = get_shuffle_partitions(pages)
    num_salts = F.least(
        F.ceil(F.count("*") / PAGES_PER_SHARE), F.lit(num_partitions)
    ).alias("shares")
    hosts = (
        pages.groupBy("host")
        .agg(num_salts)
        .join(wrappers.select("host"), "host", "left_semi")
    )
    salted = pages.join(hosts, "host").withColumn(
        "share", F.pmod(F.xxhash64("page_id", "url"), F.col("shares"))
    )
    replicas = wrappers.join(hosts, "host").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    partitioned = salted.unionByName(replicas, allowMissingColumns=True).repartition(
        num_partitions, "host", "share"
    )
    return partitioned.sortWithinPartitions(
        "host", "share", F.isnull("wrapper")
    ).mapInArrow(_extract_salted_batches, _TEXTS)


def _infer_page_wrappers(batch: pa.RecordBatch) -> dict:
    pages = sorted(
        zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True),
        key=itemgetter(0),
    )
    hosts, wrappers = zip(
        *_merged((host, page_expression(parse_blocks(page))) for host, page in pages),
        strict=True,
    )
    return {"host": hosts, "wrapper": wrappers}


def _merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers = (
        (row["host"], load_wrapper(row["wrapper"]))
        for batch in batches
        for row in batch.to_pylist()
    )
    for rows in batched(_merged(wrappers), 256):
        yield pa.record_batch(
            list(map(list, zip(*rows, strict=True))), names=["host", "wrapper"]
        )


def _merged(expressions: Iterable[tuple[str, Term]]) -> Iterator[tuple[str, str]]:
    """Merge expressions into one serialized wrapper per host. The input must be sorted by host."""
    for host, rows in groupby(expressions, key=itemgetter(0)):
        yield host, dump_wrapper(generalize_all(map(itemgetter(1), rows)))


def _extract_batch(batch: pa.RecordBatch) -> dict:
    load_cached = lru_cache(maxsize=256)(load_wrapper)
    texts = [
        extract_article_text(
            page.as_py(),
            load_cached(wrapper.as_py(), FrozenTerm) if wrapper.is_valid else None,
        )
        for page, wrapper in zip(batch["html"], batch["wrapper"], strict=True)
    ]
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}


def _extract_salted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract each page's text using the nearest preceding wrapper row in the partition."""
    wrapper = None
    for batch in batches:
        texts = []
        for page, serialized in zip(batch["html"], batch["wrapper"], strict=True):
            if serialized.is_valid:
                wrapper = load_wrapper(serialized.as_py(), FrozenTerm)
            else:
                texts.append(extract_article_text(page.as_py(), wrapper))
        pages = batch.select(["page_id", "url"]).filter(batch["wrapper"].is_null())
        yield pages.append_column("text", pa.array(texts, pa.string()))


def extract_article_text(page: str, wrapper: Term | None) -> str:
    """Match one page against a wrapper and return its article text."""
    root = parse_blocks(page)
    matched = _match(root, wrapper)
    if wrapper and not any(
        node.prose for node in _find_declared_articles(matched) or [matched]
    ):
        # If all of a host's pages duplicate one article, the wrapper mistakes it for template text. Retry without it.
        matched = _match(root, None)
    if (
        matched.has_records
        and (pruned := _remove_records(matched)).prose > ARTICLE_PROSE
    ):
        matched = pruned
    article = _find_article(matched)
    return "\n".join(_article_lines(article, article.prose))


@dataclass(slots=True)
class _Match:
    """A block paired with its wrapper term. `prose` and `links` are the expected slot and link character counts."""

    block: Block
    term: Term
    children: list[_Match]
    prose: float
    links: float
    has_title: bool = False
    has_article: bool = False
    has_records: bool = False
    is_inner_article: bool = False

    @classmethod
    def around(cls, block: Block, term: Term, children: list[_Match]) -> _Match:
        match = cls(block, term, children, 0, 0, block.tag == "h1", block.is_article)
        for child in children:
            match.prose += child.prose
            match.links += child.links
            match.has_title |= child.has_title
            match.has_article |= child.has_article
            match.has_records |= child.has_records or child.is_record
        return match

    @property
    def is_record(self) -> bool:
        """Whether this is a comment or teaser: a nested article, or a repeated container with a short field."""
        if self.has_title or not (
            self.is_inner_article
            or self.term.repeated
            and self.block.tag in ("div", "li")
        ):
            return False
        fields = {child.term.key: child for child in self.children}
        return (
            self.is_inner_article
            or len(fields) > 1
            and any(map(self._is_short_field, fields.values()))
        )

    def _is_short_field(self, child: _Match) -> bool:
        is_named = bool(child.block.name) and child.block.tag in ("div", "p")
        is_byline = (
            bool(self.block.name)
            and child.block.tag == TEXT
            and child is self.children[0]
        )
        return (
            is_named or is_byline and self.children[1].block.tag in ("div", "p")
        ) and child.prose < FIELD_PROSE

    def walk(self) -> Iterator[_Match]:
        yield self
        for child in self.children:
            yield from child.walk()


def _match(
    block: Block, term: Term | None, article: Block | None = None, occurrences: int = 1
) -> _Match:
    """Match blocks to wrapper terms, dropping boilerplate. Missing terms are inferred from the blocks themselves.

    `article` is the nearest ancestor marked up as an article or as the main content.
    """
    term = term or page_expression(block)
    if block.tag == TEXT:
        is_template = term.literal is not None and term.pages >= TEMPLATE_PAGES
        prose_chars = 0 if is_template else term.chars - term.link_chars
        num_runs = term.pages * occurrences
        return _Match(
            block, term, [], prose_chars / num_runs, term.link_chars / num_runs
        )
    members = term.members()
    keys = list(map(key_of, block.children))
    unmatched = [
        child
        for child, key in zip(block.children, keys, strict=True)
        if key not in members
    ]
    inferred = (
        page_expression(replace(block, children=unmatched)).members()
        if unmatched
        else {}
    )
    counts = Counter(keys)
    nearest_article = block if block.is_article else article
    children = [
        _match(
            child,
            inferred.get(key) or members[key],
            nearest_article,
            counts[key] * (1 if key in inferred else occurrences),
        )
        for child, key in zip(block.children, keys, strict=True)
    ]
    match = _Match.around(
        block, term, _remove_boilerplate(block, children, nearest_article is not None)
    )
    match.is_inner_article = (
        article is not None and block.tag == article.tag == "article"
    )
    return match


def _remove_boilerplate(
    parent: Block, children: list[_Match], in_article: bool
) -> list[_Match]:
    """Drop a block's boilerplate children, preserving the title in an article's own header."""
    drop_mask = list(map(_is_boilerplate, children))
    has_title = any(
        child.has_title and not dropped
        for child, dropped in zip(children, drop_mask, strict=True)
    )
    filtered = []
    for child, dropped in zip(children, drop_mask, strict=True):
        if not dropped:
            filtered.append(child)
        elif "header" in (child.block.tag, *child.block.name):
            filtered += _find_header_titles(child, parent, in_article, has_title)
    return filtered


def _is_boilerplate(match: _Match) -> bool:
    block = match.block
    if block.tag not in BOILERPLATE_TAGS and not block.is_named_furniture:
        return False
    # Some sites wrap the entire page in a form, or in a block with a name like "sidebar-left".
    is_layout = block.tag == "form" or block.tag not in BOILERPLATE_TAGS
    return not (
        is_layout
        and match.has_title
        and (match.has_article or match.prose > ARTICLE_PROSE)
    )


def _find_header_titles(
    header: _Match, parent: Block, in_article: bool, parent_has_title: bool
) -> list[_Match]:
    """Return the article titles in a header.

    Without article markup, only the wrapper can distinguish an article header from the site header: an article's
    title varies across pages.
    """
    if parent.tag == "article" and not parent_has_title and not header.has_title:
        return [node for node in header.walk() if node.block.tag in ("h2", "h3")][:1]
    if in_article:
        return _find_titles(header)
    is_candidate = parent.tag != "html" and not parent_has_title and not header.links
    return [
        title
        for title in _find_titles(header)
        if is_candidate and title.prose and title.term.pages >= TEMPLATE_PAGES
    ]


def _remove_records(match: _Match) -> _Match:
    """Drop records, along with any container left with little other content, such as only their heading."""
    children = []
    for child in match.children:
        pruned = _remove_records(child) if child.has_records else child
        if not child.is_record and (
            pruned is child or pruned.has_title or pruned.prose >= FIELD_PROSE
        ):
            children.append(pruned)
    return _Match.around(match.block, match.term, children)


def _find_titles(match: _Match) -> list[_Match]:
    return (
        [match]
        if match.block.tag == "h1"
        else [title for child in match.children for title in _find_titles(child)]
    )


def _find_declared_articles(match: _Match) -> list[_Match]:
    """Return the outermost descendants marked up as an article or as the main content."""
    subtrees = [child for child in match.children if child.has_article]
    return [
        node
        for child in subtrees
        for node in (
            [child] if child.block.is_article else _find_declared_articles(child)
        )
    ]


def _find_article(region: _Match) -> _Match:
    """Narrow a region to a declared article, falling back to the block with its title and most of its prose."""
    while region.block.tag != "article" and (
        candidates := _find_declared_articles(region)
    ):
        best = max(candidates, key=lambda node: (node.has_title, node.prose))
        if _loses_title(region, best) and best.prose < region.prose / 2:
            break
        region = best
    return _narrow_region(region)


def _narrow_region(region: _Match) -> _Match:
    containers = [
        child
        for child in region.children
        if child.block.tag in CONTAINER_TAGS or child.block.tag == "form"
    ]
    if region.block.tag == "article" or not containers:
        return region
    best = max(
        containers, key=lambda container: (_is_titled_text(container), container.prose)
    )
    if _is_text_section(best, region) or not (
        _is_titled_text(best) or best.prose > DOMINANT_SHARE * region.prose
    ):
        return region
    if not _loses_title(region, best):
        return _narrow_region(best)
    if region.block.tag != "html":
        return region
    # Only the page root contains both the title and the text, so its other divs are not part of the article.
    filtered = [
        child
        for child in region.children
        if child is best or child.has_title or child.block.tag != "div"
    ]
    return _Match.around(region.block, region.term, filtered)


def _is_titled_text(container: _Match) -> bool:
    """Check for a title with repeated paragraphs, which marks the article even next to a longer comment thread."""
    return (
        container.has_title
        and container.prose > ARTICLE_PROSE
        and container.term.has_repeats()
    )


def _loses_title(region: _Match, subregion: _Match) -> bool:
    """Check whether narrowing to `subregion` would drop a page-specific title, as opposed to the site name."""
    return (
        region.has_title
        and not subregion.has_title
        and any(title.prose for title in _find_titles(region))
    )


def _is_text_section(container: _Match, region: _Match) -> bool:
    """Check whether a container is one of several text sections rather than a layout row or panel."""
    if container.block.tag == "section":
        return (
            sum(
                (child.block.tag, child.block.name) == ("section", container.block.name)
                for child in region.children
            )
            > 1
        )
    return container.term.repeated and not (
        container.has_title
        and (container.block.tag == "tr" or region.block.tag == "html")
    )


def _article_lines(match: _Match, article_prose: float) -> Iterator[str]:
    for child in match.children:
        if match.block.tag == "html" and _is_menu(child):
            continue
        if child.block.tag == TEXT:
            yield child.block.text
        elif not _is_inline_boilerplate(child, article_prose):
            yield from _article_lines(child, article_prose)


def _is_menu(match: _Match) -> bool:
    """Detect a menu by its link density on this page.

    On a page without containers, menus and paragraphs share a term, so wrapper statistics cannot separate them.
    """
    blocks = [node.block for node in match.walk()]
    link_chars = sum(block.link_chars for block in blocks)
    total_chars = sum(len(block.text) for block in blocks)
    return not match.has_title and link_chars > DOMINANT_SHARE * total_chars


def _is_inline_boilerplate(match: _Match, article_prose: float) -> bool:
    """Check whether a container within the article is template content or mostly links. Plain prose is exempt."""
    is_container = bool(match.block.name) or match.block.tag in ("div", "section")
    if match.has_title or match.prose > article_prose / 2:
        return False
    if is_container and (not match.prose or _has_boilerplate_label(match)):
        return True
    return (is_container or match.block.tag == "ul") and match.links > match.prose


def _has_boilerplate_label(container: _Match) -> bool:
    """Check whether a container starts with a static one- or two-word label like "Advertisement" or "Related posts"."""
    first_run = next(node for node in container.walk() if node.block.tag == TEXT)
    words = (
        []
        if first_run.prose or first_run.links
        else first_run.block.text.lower().rstrip(":").split()
    )
    return len(words) <= 2 and not BOILERPLATE_WORDS.isdisjoint(words)
