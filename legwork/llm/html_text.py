"""Main text extraction using tag-path ratios (Wu, Li, Hu and Wu, "Web news extraction via path ratios", 2013).

An article's paragraphs share a tag path with a lot of text and punctuation, both in total and per
block; menus and notices don't. Each page is processed independently, without a shuffle:

1. sum text length and punctuation count for each root-to-leaf path,
2. combine the totals and per-block ratios into one score, weighted by the path's tags and keywords,
3. smooth scores across paths in the same container, so that headings and lists share its score,
4. keep blocks whose path reaches a given fraction of the best score, and fill the gaps between them.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legwork.llm.blocks import map_blocks
from legwork.llm.corpus import text_or_empty
from legwork.llm.html_blocks import (
    CONTENT_KEYWORDS,
    BOILERPLATE_KEYWORDS,
    TextBlock,
    TagPath,
    parse_blocks,
)

THRESHOLD = 0.5
MAX_LINK_DENSITY = 0.6
# Score multipliers for a container that is an <article>, is inside an element marked as content, or has an <h1>.
ARTICLE_WEIGHT = 25
CONTENT_WEIGHT = 4
TITLE_WEIGHT = 4
MIN_WRAPPER_CHARS = 200
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form main nav section td".split()
)
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")


@dataclass
class _TextStats:
    n_blocks: int = 0
    n_chars: int = 0
    link_chars: int = 0
    n_marks: int = 0

    def fused(self) -> float:
        """Return the geometric mean of text length and punctuation count, weighting totals 3:1 over per-block ratios."""
        length = self.n_chars - self.link_chars + 1
        n_punct = self.n_marks + 1
        return (
            (length * n_punct) ** 3
            * (length / self.n_blocks)
            * (n_punct / self.n_blocks)
        ) ** (1 / 8)


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return (page_id, url, text) for each row of ``pages`` by applying ``main_text`` to its full ``html``.

    Null pages, empty pages and pages without an article produce an empty string. Null ids, null urls
    and duplicate rows pass through. Other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["page_id"],
            batch["url"],
            [main_text(html, threshold) for html in batch["html"].to_pylist()],
        ]

    input_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    )
    return map_blocks(
        input_df.toDF("page_id", "url", "html"),
        extract_batch,
        "page_id long, url string, text string",
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the article's blocks in document order, one per line, with entities decoded and whitespace collapsed."""
    paths, blocks = parse_blocks(html)
    path_stats: dict[TagPath, _TextStats] = defaultdict(_TextStats)
    for path, text, link_chars in blocks:
        path_stats[path].n_blocks += 1
        path_stats[path].n_chars += len(text)
        path_stats[path].link_chars += link_chars
        path_stats[path].n_marks += len(_PUNCTUATION.findall(text))

    containers, weights = _assign_containers(paths, path_stats)
    path_scores = {
        path: stats.fused()
        for path, stats in path_stats.items()
        if path in containers
        and (stats.link_chars <= MAX_LINK_DENSITY * stats.n_chars or path.tag == "h1")
    }
    title_containers = {containers[path] for path in path_scores if path.tag == "h1"}
    container_scores: Counter[TagPath] = Counter()
    for path, score in path_scores.items():
        container = containers[path]
        container_scores[container] += (
            score
            * weights[container]
            * (TITLE_WEIGHT if container in title_containers else 1)
        )

    min_score = threshold * max(container_scores.values(), default=0)
    blocks = [block for block in blocks if block.path in path_scores]
    selected = [
        i
        for i, block in enumerate(blocks)
        if container_scores[containers[block.path]] >= min_score
    ]
    if not selected:
        return ""
    content_paths = _find_subtree_paths(
        paths, {containers[blocks[i].path] for i in selected}
    )
    body = [
        block
        for block in blocks[selected[0] : selected[-1] + 1]
        if block.path in content_paths or block.path.tag in HEADING_TAGS
    ]
    return "\n".join(
        block.text for block in [*_find_title(blocks[: selected[0]], body), *body]
    )


def _find_wrappers(
    paths: Sequence[TagPath], path_stats: dict[TagPath, _TextStats]
) -> set[TagPath]:
    """Return the paths that wrap the article regardless of tag or keywords, such as a <form> around the whole page."""
    n_chars = Counter(
        {path: stats.n_chars - stats.link_chars for path, stats in path_stats.items()}
    )
    paths_with_title, paths_with_main = (
        {path for path in paths if path.tag == tag} for tag in ("h1", "main")
    )
    for path in reversed(paths):
        n_chars[path.parent] += n_chars[path]
        for ancestors in (paths_with_title, paths_with_main):
            if path in ancestors:
                ancestors.add(path.parent)
    char_threshold = max(n_chars[paths[0]] / 2, MIN_WRAPPER_CHARS)
    return paths_with_main | {
        path for path in paths_with_title if n_chars[path] > char_threshold
    }


def _assign_containers(
    paths: Sequence[TagPath], path_stats: dict[TagPath, _TextStats]
) -> tuple[dict[TagPath, TagPath], dict[TagPath, int]]:
    """Return the container used to smooth each non-boilerplate path's score, and the weight of each container."""
    root = paths[0]
    wrappers = _find_wrappers(paths, path_stats)
    parents = {path.parent for path in paths}
    containers, weights = {root: root}, {root: 1}
    for path in paths[1:]:
        if (parent_container := containers.get(path.parent)) is None:
            continue
        is_content = path.tag == "main" or not CONTENT_KEYWORDS.isdisjoint(path.words)
        is_header = (
            BOILERPLATE_KEYWORDS & {path.tag, *path.words} == {"header"}
            and path not in wrappers
        )
        if (
            path.is_furniture
            and path not in wrappers
            and not (is_header and weights[parent_container] > 1)
        ):
            continue
        is_plain_section = path.tag == "section" and not path.words
        is_paragraph = (
            path.tag == "div"
            and path not in parents
            and path in path_stats
            and path_stats[path].n_blocks > 1
        )
        inherits_container = (
            parent_container.tag == "article"
            or is_header
            or (parent_container is not root and (is_plain_section or is_paragraph))
        )
        if inherits_container or path.tag not in CONTAINER_TAGS:
            containers[path] = parent_container
        else:
            containers[path] = path
            weights[path] = (
                ARTICLE_WEIGHT
                if path.tag == "article"
                else CONTENT_WEIGHT if is_content else weights[parent_container]
            )
    return containers, weights


def _find_subtree_paths(paths: Sequence[TagPath], roots: set[TagPath]) -> set[TagPath]:
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _find_title(
    preceding_blocks: Sequence[TextBlock], body: Sequence[TextBlock]
) -> list[TextBlock]:
    """Return the <h1> just before ``body`` if it has none, e.g. when the title is outside the paragraphs' container."""
    if any(block.path.tag == "h1" for block in body):
        return []
    return [block for block in preceding_blocks[-3:] if block.path.tag == "h1"][-1:]
