"""Extract the main text of web pages using tag-path ratios (Wu et al. 2013).

An article's blocks share a few tag paths with high text and punctuation density, both per region
and per block. These ratios are fused into one score per path. Scores are then smoothed with a
weighted mean over neighbouring paths, so that headings, lists and tables benefit from adjacent
paragraphs. Paths that score close to the maximum are selected as content. Markup hints weight a
path's score, but never determine the result on their own.
"""

import math
import re
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fluxweave.llm.html_blocks import (
    HEADING_TAGS,
    TEXT_TAGS,
    TextBlock,
    TagPath,
    parse_blocks,
)
from fluxweave.llm.rows import PassthroughColumns, each, utf8_bytes

# Tags, and words in a class, id or role attribute, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_NAME_PATTERN = re.compile(
    "ads?|advert.*|banner|breadcrumb.*|comment(?!ar).*|complementary|consent|contentinfo|cookie.*|"
    "copyright|dialog|disqus|footer.*|header|masthead|menu.*|modal|nav|navbar|navigation|"
    "newsletter|notice|pagination|popup|promo|related|replies|reply|share|sharing|sidebar.*|signup|"
    "social|sponsor.*|subscribe|thread|widget.*"
)
# Words that indicate neither content nor boilerplate.
GENERIC_NAMES = frozenset(
    "area article block box container entry list page post section site slot wrap wrapper".split()
)
# Tags that mark the main content, and tags that subdivide a continuous text.
LANDMARK_TAGS = frozenset(["article", "main"])
SUBDIVISION_TAGS = frozenset(
    "header hgroup section table tbody td tfoot th thead tr".split()
)

_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?。，、；：！？،؟।]")

# Weights for paths inside a boilerplate tag, and inside an element with only boilerplate names.
_BOILERPLATE_TAG_WEIGHT = 0.01
_BOILERPLATE_NAME_WEIGHT = 0.1

# Weights for text outside the page's landmarks, outside its title region, and outside a text tag.
_OUTSIDE_LANDMARK_WEIGHT = 0.2
_OUTSIDE_TITLE_REGION_WEIGHT = 0.25
_BARE_TEXT_WEIGHT = 0.5

# Fraction of a passage's smoothed score that comes from its enclosing passage.
_SMOOTHING_WEIGHT = 0.2

# A page whose highest score is below this has no main content, e.g. it is all boilerplate.
_MIN_SCORE = 0.25

PathScores = dict[TagPath, float]


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Add ``text``: the ``html`` blocks scoring at least ``threshold`` times the page's maximum.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in
    document order. Null pages and pages without main content yield an empty string. Malformed HTML
    is parsed on a best-effort basis, and invalid bytes become replacement characters. Long pages
    are not truncated. Rows are processed independently, regardless of ids or duplicates. Empty
    input produces empty output.
    """

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        texts = (
            extract_page_text(html.decode(errors="replace"), threshold)
            for html in each(htmls)
        )
        return pa.array(texts, pa.string())

    passthrough = PassthroughColumns(pages, "html")
    return passthrough.result(
        passthrough.rows, text=extract_text_udf(utf8_bytes("html"))
    )


def extract_page_text(html: str, threshold: float = 0.4) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    paths, blocks = parse_blocks(html)
    if not blocks:
        return ""
    (fused_scores, link_list_paths), markup_weights = fused_ratios(
        blocks
    ), _markup_weights(paths)
    titles = [
        path
        for path in paths
        if path.tag == "h1" and markup_weights[path] > _BOILERPLATE_NAME_WEIGHT
    ]
    weights = _apply_location_weights(markup_weights, paths, titles)
    best_path = max(fused_scores, key=lambda path: fused_scores[path] * weights[path])
    blocks = [block for block in blocks if block.path not in link_list_paths]
    smoothed = _smooth_scores(
        paths,
        blocks,
        fused_scores,
        _group_into_passages(paths, markup_weights, best_path),
    )
    scores = [smoothed[block.path] * weights[block.path] for block in blocks]
    if (max_score := max(scores, default=0)) < _MIN_SCORE:
        return ""
    selected = {i for i, score in enumerate(scores) if score >= threshold * max_score}

    # Also include a title just outside the selection, and short blocks between selected ones.
    nearby_titles = {
        title for title in titles if _is_near(_find_enclosing_region(title), best_path)
    }
    selected |= set(
        [i for i in range(min(selected) + 1) if blocks[i].path in nearby_titles][-1:]
    )
    content_range = range(min(selected), max(selected) + 1)
    content_indices = (
        i
        for i in content_range
        if i in selected or 2 * weights[blocks[i].path] > weights[best_path]
    )
    return " ".join(blocks[i].text for i in content_indices)


def fused_ratios(blocks: list[TextBlock]) -> tuple[dict[TagPath, float], set[TagPath]]:
    """Score paths by the geometric mean of text length and punctuation, per region and per block.

    A comment thread has a lot of text in total, but little per region. Link text is excluded from
    the length. Also returns the paths that are link lists.
    """
    block_counts = Counter()
    text_lengths = Counter()
    link_lengths = Counter()
    punct_counts = Counter()
    for path, text, link_chars in blocks:
        block_counts[path] += 1
        text_lengths[path] += max(0, len(text) - link_chars)
        link_lengths[path] += link_chars
        punct_counts[path] += len(_PUNCTUATION_PATTERN.findall(text))
    fused_scores = {}
    for path, n_blocks in block_counts.items():
        n_regions = (path.parent if path.tag in TEXT_TAGS else path).elements
        ratios = [
            text_lengths[path] / n * (1 + punct_counts[path] / n)
            for n in (n_regions, n_blocks)
        ]
        fused_scores[path] = math.prod(ratios) ** 0.25 * (
            1 if path.tag in TEXT_TAGS else _BARE_TEXT_WEIGHT
        )
    prose_tags = HEADING_TAGS | {"p"}
    return fused_scores, {
        p
        for p in block_counts
        if link_lengths[p] > 2 * text_lengths[p] and p.tag not in prose_tags
    }


def _group_into_passages(
    paths: list[TagPath], markup_weights: PathScores, best_path: TagPath
) -> dict[TagPath, TagPath]:
    """Map each path to the root of its *passage*, a group of paths forming one continuous text.

    Text tags join their parent's passage. So do subdivisions inside an article or next to the
    top-scoring ``best_path``, and unnamed regions of an article that has no paragraphs.
    """
    in_article = _match_self_or_ancestor(paths, lambda path: path.tag == "article")
    main_region = _find_enclosing_region(best_path)
    paragraph_parents = {path.parent for path in paths if path.tag == "p"}
    passage_roots = {paths[0]: paths[0]}
    for path in paths[1:]:
        parent = path.parent
        if path.tag in SUBDIVISION_TAGS:
            continues_passage = in_article[parent] or passage_roots[
                parent
            ] is passage_roots.get(main_region)
        else:
            is_unnamed_region = (
                in_article[parent]
                and not path.names
                and parent not in paragraph_parents
            )
            continues_passage = path.tag in TEXT_TAGS or is_unnamed_region
        passage_roots[path] = (
            passage_roots[parent]
            if continues_passage and markup_weights[path] == markup_weights[parent]
            else path
        )
    return passage_roots


def _smooth_scores(
    paths: list[TagPath],
    blocks: list[TextBlock],
    fused_scores: PathScores,
    passage_roots: dict[TagPath, TagPath],
) -> PathScores:
    """Blend the length-weighted mean score of each path's passage with its enclosing passage's."""
    char_counts = Counter()
    weighted_sums = Counter()
    smoothed = {None: 0.0}
    for path, text, _ in blocks:
        char_counts[passage_roots[path]] += len(text)
        weighted_sums[passage_roots[path]] += len(text) * fused_scores[path]
    for path in paths:
        smoothed[path] = parent_score = smoothed[path.parent]
        if char_counts[path]:
            parent_weight = _SMOOTHING_WEIGHT if parent_score else 0
            smoothed[path] = (1 - parent_weight) * weighted_sums[path] / char_counts[
                path
            ] + parent_weight * parent_score
    return smoothed


def _markup_weights(paths: list[TagPath]) -> PathScores:
    """Return the minimum weight implied by the tags and names along each path."""
    in_landmark = _match_self_or_ancestor(paths, lambda path: path.tag in LANDMARK_TAGS)
    weights = {paths[0]: 1.0}
    for path in paths[1:]:
        # Unlike a page header, an article header contains the title, so it is not boilerplate.
        exempt = (
            {"header"} if in_landmark[path] or path.names & {"entry", "post"} else set()
        )
        names = path.names - GENERIC_NAMES - exempt
        boilerplate_ratio = sum(
            bool(BOILERPLATE_NAME_PATTERN.fullmatch(name)) for name in names
        ) / max(len(names), 1)
        if path.tag in BOILERPLATE_TAGS - exempt:
            element_weight = _BOILERPLATE_TAG_WEIGHT
        elif path.tag == "form":
            element_weight = _BOILERPLATE_NAME_WEIGHT
        else:
            # Sections are often named by topic (e.g. "related-work"), so all names must match.
            element_weight = _BOILERPLATE_NAME_WEIGHT ** (
                math.floor(boilerplate_ratio)
                if path.tag == "section"
                else boilerplate_ratio
            )
        weights[path] = min(weights[path.parent], element_weight)
    return weights


def _apply_location_weights(
    weights: PathScores, paths: list[TagPath], titles: list[TagPath]
) -> PathScores:
    """Down-weight paths outside the page's landmarks and title regions, if it has any."""
    landmarks = {
        p
        for p in paths
        if p.tag in LANDMARK_TAGS and weights[p] > _BOILERPLATE_NAME_WEIGHT
    }
    for regions, outside_weight in (
        (landmarks, _OUTSIDE_LANDMARK_WEIGHT),
        (set(map(_find_enclosing_region, titles)), _OUTSIDE_TITLE_REGION_WEIGHT),
    ):
        if regions and paths[0] not in regions:
            in_region = _match_self_or_ancestor(paths, regions.__contains__)
            weights = {
                path: weights[path] * (1 if in_region[path] else outside_weight)
                for path in paths
            }
    return weights


def _find_enclosing_region(path: TagPath) -> TagPath:
    """Return the nearest ancestor-or-self that is not a text, header, hgroup or section tag."""
    while path.tag in TEXT_TAGS or path.tag in ("header", "hgroup", "section"):
        path = path.parent
    return path


def _is_near(region: TagPath, path: TagPath) -> bool:
    """Return whether ``region`` or its parent (unless that is the body) contains ``path``."""
    while path.parent and path not in (region, region.parent):
        path = path.parent
    return path is region or path.parent is not None


def _match_self_or_ancestor(
    paths: list[TagPath], predicate: Callable[[TagPath], bool]
) -> dict[TagPath, bool]:
    """Map each path to whether it or one of its ancestors satisfies ``predicate``."""
    matches = {paths[0]: False}
    for path in paths[1:]:
        matches[path] = matches[path.parent] or predicate(path)
    return matches
