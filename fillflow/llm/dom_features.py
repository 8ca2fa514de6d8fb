"""Per-node DOM feature extraction for the content model."""

import re
from bisect import bisect_left
from functools import lru_cache
from math import prod, sqrt

import numpy as np

from fillflow.llm.arrays import lengths_to_offsets
from fillflow.llm.dom import BLOCK_TAGS, HEADINGS, TEXT, Node

NO_CUE, CONTENT_CUE, FRAME_CUE, CLUTTER_CUE = range(4)

# Tags and class name tokens that indicate main content, headers and boilerplate.
_CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
_HEADER_WORDS = frozenset("head header heading hero".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner bio bottom
    breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus feedback foot footer form gdpr legal login
    masthead menu meta modal nav navbar navigation newsletter notice overlay pager pagination
    popular popup promo rail recommended related replies reply respond responses search share
    sharing side sidebar signup skip social sponsor sponsored subscribe tags teaser toolbar topbar
    trending widget anzeige comentarios commentaires kommentare publicidad publicite
    werbung""".split()
)
# Headings that mark their container as boilerplate.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"\W*(?:\d+ )?(?:(?:reader )?comments?|kommentare?|commentaires?|comentarios?|replies"
    r"|leave a (?:comment|reply)|related(?: \w+)?|advertisement|sponsored)[\W\d]*",
    re.IGNORECASE,
)
# Names such as "has-sidebar" or "tag-social" describe the layout or the topic, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(("body", *BLOCK_TAGS))}
CONTAINER_TAGS = frozenset(
    ("article", "body", "center", "div", "form", "main", "section", "td")
)
# Fraction of a container's text score that propagates to its parent.
_SCORE_PROPAGATION_WEIGHTS = dict.fromkeys(CONTAINER_TAGS - {"section"}, 0.5)
_POST_TAGS = ("article", "div", "li")
_BEFORE, _AROUND, _CORE, _INSIDE, _AFTER = range(5)
_LENGTHS = (0, 25, 80, 250, 1000)
_LINK_SHARES = (0, 0.3, 0.7)

# Model features are crosses of these base features. Every cross also includes the is-text flag.
_CARDINALITIES = {
    "tag": len(_TAG_IDS),
    "cue": 4,
    "context": 4,
    "place": 5,
    "length": len(_LENGTHS) + 1,
    "links": len(_LINK_SHARES) + 1,
    "title": 2,
    "controls": 2,
    "thread": 2,
}
_FEATURE_CROSSES = (
    ("tag",),
    ("context",),
    ("place",),
    ("cue", "place"),
    ("context", "place"),
    ("links", "place"),
    ("length", "links"),
    ("title", "context"),
    ("controls", "place"),
    ("thread", "place"),
)
_FEATURE_OFFSETS = lengths_to_offsets(
    [2 * prod(map(_CARDINALITIES.get, cross)) for cross in _FEATURE_CROSSES]
)
FEATURE_COUNT = int(_FEATURE_OFFSETS[-1])


@lru_cache(maxsize=4096)
def cue_of(tag: str, names: str) -> int:
    """Classify an element by the keywords in its tag, class, id and role."""
    tokens = {
        tag,
        *map(
            str.lower,
            _NAME_PART_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names)),
        ),
    }
    if tokens & _BOILERPLATE_WORDS:
        return CLUTTER_CUE
    if tokens & _HEADER_WORDS:
        return FRAME_CUE
    return CONTENT_CUE if tokens & _CONTENT_WORDS else NO_CUE


def _path_to_root(nodes: list[Node], index: int) -> list[int]:
    """Return the indices of the node and its ancestors, innermost first."""
    path = []
    while index >= 0:
        path.append(index)
        index = nodes[index].parent
    return path


def _classify_cues(nodes: list[Node]) -> list[int]:
    """Return each node's cue. Ancestors of the article with the only ``h1`` are never boilerplate."""
    cues = [NO_CUE, *(cue_of(node.tag, node.names) for node in nodes[1:])]
    for index, node in enumerate(nodes):
        starts_container = (
            node.parent == index - 1 and nodes[node.parent].parent == index - 2 > 0
        )
        if (
            starts_container
            and len(node.text) < 30
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(node.text)
        ):
            cues[index - 2] = cues[index - 2] or CLUTTER_CUE
    h1_indices = [index for index, node in enumerate(nodes) if node.tag == "h1"]
    is_article_ancestor = False
    for index in _path_to_root(nodes, h1_indices[0]) if len(h1_indices) == 1 else ():
        if is_article_ancestor and cues[index] > CONTENT_CUE:
            cues[index] = NO_CUE
        is_article_ancestor |= nodes[index].tag in ("article", "main")
    return cues


def _find_comment_threads(nodes: list[Node], children: list[list[int]]) -> set[int]:
    """Find elements whose children look like comments: a short author name followed by a body."""

    def is_post(index: int) -> bool:
        first_leaf = index
        while children[first_leaf]:
            first_leaf = children[first_leaf][0]
        has_author = (
            0 < len(nodes[first_leaf].text) < 40
            and nodes[first_leaf - 1].tag not in HEADINGS[:3]
        )
        return has_author and any(
            nodes[i].tag not in ("ol", "ul") for i in children[index][1:]
        )

    def is_thread(child_ids: list[int]) -> bool:
        posts = [
            i
            for i in child_ids
            if nodes[i].tag not in HEADINGS and not nodes[i].has_controls
        ]
        return len(posts) > 1 and all(
            nodes[i].tag in _POST_TAGS and is_post(i) for i in posts
        )

    return {
        index
        for index, child_ids in enumerate(children)
        if len(child_ids) > 1 and is_thread(child_ids)
    }


def _expand_to_siblings(
    nodes: list[Node], children: list[list[int]], main_index: int
) -> set[int]:
    """Return the main container and any same-class siblings that start with two paragraphs."""
    container = nodes[main_index]
    siblings = (
        i
        for i in children[container.parent]
        if container.names and nodes[i].names == container.names
    )
    return {
        main_index,
        *(i for i in siblings if [nodes[n].tag for n in children[i][:2]] == ["p", "p"]),
    }


def _find_title_and_main_container(
    nodes: list[Node], cues: list[int], threads: set[int]
) -> tuple[int, int]:
    """Heuristically locate the title text node (-1 if none) and the main content container."""
    weights = [1.0] * len(nodes)
    in_content = [False] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        weights[index] = weights[node.parent] * (
            0.02 if cues[index] == CLUTTER_CUE else 1
        )
        in_content[index] = in_content[node.parent] or cues[index] == CONTENT_CUE
    text_scores = [float(len(node.text) - node.link_chars) for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        if cues[index] < FRAME_CUE and index not in threads:
            text_scores[nodes[index].parent] += text_scores[
                index
            ] * _SCORE_PROPAGATION_WEIGHTS.get(nodes[index].tag, 0.99)

    h1_leaves = (
        i
        for i, node in enumerate(nodes)
        if node.text and nodes[node.parent].tag == "h1"
    )
    title = max(
        h1_leaves, key=lambda i: (weights[i], in_content[i], text_scores[i]), default=-1
    )
    if title < 0 or weights[title] < 1 or not text_scores[title]:
        h2_leaves = (
            i for i, node in enumerate(nodes) if node.text and nodes[i - 1].tag == "h2"
        )
        title = next(
            (i for i in h2_leaves if weights[i] == 1 and text_scores[i]), title
        )
    title_container = next(
        (
            i
            for i in _path_to_root(nodes, title)
            if text_scores[i] > 1.5 * text_scores[title]
        ),
        None,
    )

    def score_container(index: int) -> float:
        num_signals = (cues[index] == CONTENT_CUE) + (index == title_container)
        # Inside likely boilerplate, text length alone does not qualify a container as main content.
        return (
            sqrt(text_scores[index]) * weights[index] * 3**num_signals
            if num_signals or weights[index] == 1
            else 0
        )

    return title, max(
        (i for i, node in enumerate(nodes) if node.tag in CONTAINER_TAGS),
        key=score_container,
    )


def observe(nodes: list[Node]) -> list[tuple[int, ...]]:
    """Return one row per node with its parent index, depth, is-text flag and base features."""
    children: list[list[int]] = [[] for _ in nodes]
    text_chars = [len(node.text) for node in nodes]
    link_chars = [node.link_chars for node in nodes]
    for index in range(1, len(nodes)):
        children[nodes[index].parent].append(index)
        text_chars[nodes[-index].parent] += text_chars[-index]
        link_chars[nodes[-index].parent] += link_chars[-index]
    cues = _classify_cues(nodes)
    threads = _find_comment_threads(nodes, children)
    title_index, main_index = _find_title_and_main_container(nodes, cues, threads)
    title_path = set(_path_to_root(nodes, title_index))
    main_path = set(_path_to_root(nodes, main_index))
    main_containers = _expand_to_siblings(nodes, children, main_index)

    rows = []
    inherited = {-1: (-1, NO_CUE, _AROUND, False)}
    for index, node in enumerate(nodes):
        (depth, context, position, in_thread), cue = inherited[node.parent], cues[index]
        if index in main_path or index in main_containers:
            position = _CORE if index in main_containers else _AROUND
            context = cue if cue == CONTENT_CUE else context
        else:
            outside_position = _BEFORE if index < main_index else _AFTER
            position = _INSIDE if position in (_CORE, _INSIDE) else outside_position
            context = max(context, cue) if cue != CONTENT_CUE else context
            in_thread = in_thread or index in threads
        inherited[index] = depth + 1, context, position, in_thread
        element = nodes[node.parent] if node.tag == TEXT else node
        length_bucket = bisect_left(_LENGTHS, text_chars[index])
        link_density_bucket = bisect_left(
            _LINK_SHARES, link_chars[index] / (text_chars[index] or 1)
        )
        structure = node.parent, depth + 1, node.tag == TEXT
        features = (
            _TAG_IDS[element.tag],
            cue,
            context,
            position,
            length_bucket,
            link_density_bucket,
        )
        rows.append(
            (
                *structure,
                *features,
                index in title_path,
                element.has_controls,
                in_thread,
            )
        )
    return rows


def feature_indices(observations: np.ndarray) -> np.ndarray:
    """Map each row from :func:`observe` to the index of the active feature in each cross."""
    is_text = observations[:, 2]
    columns = dict(zip(_CARDINALITIES, observations[:, 3:].T))
    cross_indices = [
        np.ravel_multi_index(
            [is_text, *map(columns.get, cross)], [2, *map(_CARDINALITIES.get, cross)]
        )
        for cross in _FEATURE_CROSSES
    ]
    return np.column_stack(cross_indices) + _FEATURE_OFFSETS[:-1]
