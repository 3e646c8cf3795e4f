"""Extract the main text of web pages using the line block distribution function.

A page is split into lines, with layout markup replaced by blank lines. Line lengths are summed over
a sliding window. The sum rises in body text and drops in the surrounding markup, and the lines
between a rise and the next drop are kept (Chen, "General Web Page Content Extraction Based on the
Line Block Distribution Function", 2010). Tags and class names only adjust the line weights, so a
page without such hints is scored by line length alone.
"""

import html
import re
import string
from collections import Counter
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tag names, grouped by how they affect text extraction.
_RAW_TEXT_TAGS = "script style title textarea noscript noframes iframe".split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = frozenset("html body div section center table".split())
_CONTAINER_TAGS = frozenset("div section center table td".split())
_LANDMARK_TAGS = frozenset(
    "article main nav header footer aside form dialog menu".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS.union(
    _LANDMARK_TAGS,
    "p br hr h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd tr td th caption".split(),
    "blockquote pre figure figcaption address details summary fieldset".split(),
)
_NON_NESTING_TAGS = frozenset("p li dt dd tr td th option a".split())
_BOILERPLATE_TAGS = frozenset(
    "header footer aside dialog menu button select svg template object".split()
)
# Usually boilerplate, but some sites wrap the whole page in a form or never close their nav.
_BOILERPLATE_WRAPPER_TAGS = frozenset(["form", "nav"])

# A class, id or role marks boilerplate if it has a boilerplate keyword and otherwise only layout words.
_LAYOUT_WORD = (
    "area|bar|block|body|bottom|box|buttons?|col|container|content|form|global|icons|inner|item"
    "|left|links|list|main|media|page|panel|posts|primary|reader|right|section|site|slot|stories"
    "|articles|thread|top|unit|user|widget|wrap|wrapper|[0-9_-]"
)


def _compile_name_pattern(keywords: str) -> re.Pattern:
    prefix = f"(?:{_LAYOUT_WORD}){{0,8}}"
    suffix = f"(?:{_LAYOUT_WORD}|{keywords}){{0,16}}"
    return re.compile(rf"(?<!\S){prefix}(?:{keywords}){suffix}(?!\S)")


_BOILERPLATE_NAME = _compile_name_pattern(
    "ads?|advert(?:s|ising|isement)?|sponsor(?:s|ed)?|promo|banner|breadcrumbs?|masthead|footer"
    "|contentinfo|copyright|pagination|complementary|related|share|social|comments?|replies|disqus"
    "|cookies?|consent|notice|alert|dialog|popup|modal|newsletter|subscribe"
)
# These names can also describe the layout of a whole page, as in "sidebar-right".
_WRAPPER_NAME = _compile_name_pattern("nav|navigation|menu|side-?bar")
_HEADER_NAME = re.compile(
    r"(?<!\S)(?:(?:site|main|global)[-_]?)?(?:header|top-?bar)(?!\S)"
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Unterminated markup matches to the end of the page, which also keeps the scan linear.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(_RAW_TEXT_TAGS)})(?=[\s>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Eight digits already exceed the Unicode range, and Python refuses to parse thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_CONTENT, _LIKELY_FURNITURE, _SURE_FURNITURE = range(3)

# Weights for boilerplate lines and link-only lines.
_AGAINST, _LINKS_ONLY = -1, 0.01


class _ElementContext(NamedTuple):
    """Parsing context of an open element, including state inherited from its ancestors.

    ``label`` is its class or id without trailing digits, ``depth`` is the number of open blocks,
    and ``furniture`` is the boilerplate score. ``prominence`` is 2 inside an article, 1 inside the
    main element and 0 elsewhere. ``article`` identifies the enclosing article.
    """

    name: str = ""
    label: str = ""
    depth: int = 0
    furniture: int = _CONTENT
    link: bool = False
    prominence: int = 0
    article: int = 0


class _Line(NamedTuple):
    """A text block with its non-link character count (``plain``) and element context (``at``)."""

    text: str = ""
    plain: int = 0
    at: _ElementContext = _ElementContext()
    heading: str = ""


class _MarkupStripper:
    """Split a page into one line per text block, with blank lines in place of layout markup.

    An element that is likely boilerplate is treated as content from its first ``h1`` onward.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._open = [_ElementContext()]
        self._open_names = Counter()
        self._lines: list[_Line] = []
        self._pieces: list[tuple[str, _ElementContext]] = []
        # Depth of the last line, the outermost container closed after it, and the next block opened.
        self._depth = 0
        self._left: _ElementContext | None = None
        self._entered: _ElementContext | None = None

    def lines(self, page: str) -> list[_Line]:
        position = 0
        for markup in _MARKUP.finditer(page):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._close(tag.lower())
            elif tag:
                self._enter(tag.lower(), attributes)
        self._add_text(page[position:])
        self._end_line()
        return self._lines

    def _add_text(self, raw_text: str) -> None:
        if raw_text:
            text = html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text))
            self._pieces.append((text, self._open[-1]))

    def _enter(self, tag: str, attributes: str) -> None:
        if self._open[-1].name == "p" and tag in _BLOCK_TAGS and tag != "br":
            self._close("p")
        elif tag in _NON_NESTING_TAGS and self._open[-1].name == tag:
            self._close(tag)
        if tag == "h1":
            self._clear_wrappers()
        parent = element = self._open[-1]
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            element = _build_child_context(
                parent, tag, attributes, len(self._lines) + 1
            )
            self._open.append(element)
            self._open_names[tag] += 1
        self._cross(tag, parent, element)
        if self._left and element.depth == self._left.depth and tag in _BLOCK_TAGS:
            self._entered = element

    def _clear_wrappers(self) -> None:
        level = -1
        while self._open[level].furniture == _LIKELY_FURNITURE:
            self._open[level] = self._open[level]._replace(furniture=_CONTENT)
            level -= 1

    def _close(self, tag: str) -> None:
        element = self._open[-1]
        while self._open_names[tag]:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.name == tag:
                break
        self._cross(tag, self._open[-1], element)
        max_depth = self._left.depth - 1 if self._left else self._depth
        if (
            tag in _CONTAINER_TAGS
            and element.name == tag
            and element.depth <= max_depth
        ):
            self._left, self._entered = element, None

    def _cross(
        self, tag: str, parent: _ElementContext, element: _ElementContext
    ) -> None:
        """Handle an element boundary. Markup inside an article emits no blank lines."""
        if tag not in _BLOCK_TAGS:
            return
        self._end_line(
            tag if tag in ("h1", "h2") and element is not self._open[-1] else ""
        )
        if parent.prominence < 2 and not (parent.furniture and element.furniture):
            is_landmark = (
                tag in _LANDMARK_TAGS or element.prominence > parent.prominence
            )
            num_blanks = (
                self._window
                if is_landmark
                else tag in _LAYOUT_TAGS and not element.furniture
            )
            self._lines += [_Line()] * num_blanks

    def _end_line(self, heading: str = "") -> None:
        if not self._pieces:
            return
        # Drop inline boilerplate, such as a button within a line of text.
        min_score = min(context.furniture for _, context in self._pieces)
        pieces, self._pieces = [
            piece for piece in self._pieces if piece[1].furniture == min_score
        ], []
        if text := " ".join("".join(piece for piece, _ in pieces).split()):
            plain_length = sum(
                len("".join(piece.split()))
                for piece, context in pieces
                if not context.link
            )
            context = pieces[-1][1]
            if not context.furniture:
                if not context.prominence and self._changes_box(context.depth):
                    self._lines += [_Line()] * self._window
                self._depth, self._left, self._entered = context.depth, None, None
            self._lines.append(_Line(text, plain_length, context, heading))

    def _changes_box(self, depth: int) -> bool:
        """Check whether the kind of container changed since the last line and either has nested blocks."""
        previous, current = self._left, self._entered
        if not current or current.name not in _CONTAINER_TAGS:
            return False
        has_blocks = self._depth > previous.depth, depth > previous.depth
        same_kind = (previous.name, previous.label) == (
            current.name,
            current.label,
        ) and previous.name != "td"
        return any(has_blocks) and not (same_kind and all(has_blocks))


def _build_child_context(
    parent: _ElementContext, tag: str, attributes: str, article_id: int
) -> _ElementContext:
    """Build a child element's context, assigning ``article_id`` if it is a top-level article."""
    attr_map = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    depth = parent.depth + (tag in _BLOCK_TAGS)
    if tag == "main" or attr_map.get("role", "").lower() == "main":
        prominence = max(parent.prominence, 1)
        return _ElementContext(
            tag, depth=depth, prominence=prominence, article=parent.article
        )
    is_article = (
        tag == "article" or attr_map.get("itemprop", "").lower() == "articlebody"
    )
    return _ElementContext(
        tag,
        (attr_map.get("class") or attr_map.get("id", "")).rstrip(string.digits),
        depth,
        max(parent.furniture, _score_boilerplate(tag, attr_map, parent)),
        parent.link or tag == "a" and "href" in attr_map,
        2 if is_article else parent.prominence,
        parent.article or article_id * is_article,
    )


def _score_boilerplate(
    tag: str, attr_map: dict[str, str], parent: _ElementContext
) -> int:
    """Return an element's boilerplate score. A header inside an article or main element is content."""
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and parent.prominence):
        return _SURE_FURNITURE
    if "hidden" in attr_map or "display:none" in attr_map.get(
        "style", ""
    ).lower().replace(" ", ""):
        return _SURE_FURNITURE
    if attr_map and tag not in ("html", "body") and parent.name not in ("pre", "code"):
        names = " ".join(
            attr_map.get(key, "") for key in ("class", "id", "role")
        ).lower()
        if (
            _BOILERPLATE_NAME.search(names)
            or not parent.prominence
            and _HEADER_NAME.search(names)
        ):
            return _SURE_FURNITURE
        if _WRAPPER_NAME.search(names):
            return _LIKELY_FURNITURE
    return _LIKELY_FURNITURE if tag in _BOILERPLATE_WRAPPER_TAGS else _CONTENT


def find_dense_spans(weights: list[float], window: int, surge: int) -> list[range]:
    """Return the ranges of text-dense lines, based on the sliding sum of ``weights``.

    A span starts where the sum rises from zero and ends where it returns to zero. It is dense if
    the sum reaches ``surge``, or the page's peak if that is lower. Spans between the first and last
    dense span only need to reach 1. Lines with negative weight are skipped by the window and
    excluded from every range.
    """
    indices = [i for i, weight in enumerate(weights) if weight >= 0]
    candidates = _find_candidate_spans([weights[i] for i in indices], window)
    threshold = max(min(surge, max((peak for _, peak in candidates), default=0)), 1)
    dense_indices = [i for i, (_, peak) in enumerate(candidates) if peak >= threshold]
    body_spans = (
        candidates[dense_indices[0] : dense_indices[-1] + 1] if dense_indices else []
    )
    selected = (indices[i] for span, peak in body_spans if peak >= 1 for i in span)
    runs = (
        [i for _, i in run]
        for _, run in groupby(enumerate(selected), lambda pair: pair[1] - pair[0])
    )
    return [range(run[0], run[-1] + 1) for run in runs]


def _find_candidate_spans(
    weights: list[float], window: int
) -> list[tuple[range, float]]:
    """Return each line range where the sliding sum stays positive, along with its peak sum."""
    padded = [0] * (window - 1) + weights
    sums = [sum(padded[i : i + window]) for i in range(len(padded))]
    runs = (
        list(run)
        for is_positive, run in groupby(range(len(sums)), lambda i: sums[i] > 0)
        if is_positive
    )
    return [
        (range(run[0], run[-1] + 2 - window), max(sums[i] for i in run)) for run in runs
    ]


def main_text(page: str, window: int = 3, surge: int = 120) -> str:
    """Extract the main text from a single HTML page."""
    lines = _MarkupStripper(window).lines(page)
    weights = _compute_line_weights(lines, window, surge)
    _bridge_headline(lines, weights, window, surge)
    selected_lines = (
        lines[i] for span in find_dense_spans(weights, window, surge) for i in span
    )
    return "\n".join(line.text for line in selected_lines if line.text)


def _compute_line_weights(lines: list[_Line], window: int, surge: int) -> list[float]:
    """Weight each line by its non-link text length, adjusted for its enclosing elements.

    Boilerplate gets a negative weight. Text outside the marked-up main content and teasers for
    other articles are down-weighted, so they form a dense span only on a page with nothing better.
    Headlines get a bonus.
    """
    content_lines = [line for line in lines if line.text and not line.at.furniture]
    wrapped_lines = [line for line in lines if line.at.furniture == _LIKELY_FURNITURE]
    has_semantic_tags = any(
        line.at.prominence or line.heading for line in content_lines
    )
    is_wrapped = not has_semantic_tags and 3 * _plain_text_length(
        wrapped_lines
    ) > 2 * _plain_text_length(lines)
    candidates = content_lines + wrapped_lines * is_wrapped

    first_lines = {
        line.at.article: line for line in reversed(candidates) if line.at.article
    }
    teaser_ids = {
        article_id
        for article_id, line in first_lines.items()
        if not line.plain and line.heading != "h1"
    }
    body_lines = [line for line in candidates if line.at.article not in teaser_ids]
    if 3 * _plain_text_length(body_lines) < _plain_text_length(candidates):
        teaser_ids, body_lines = set(), candidates
    main_prominence = next(
        (level for level in (2, 1) if _is_main_content(body_lines, level)), 0
    )

    def compute_weight(line: _Line) -> float:
        if not line.text:
            return 0
        if line.at.furniture > is_wrapped:
            return _AGAINST
        if line.at.prominence != main_prominence or line.at.article in teaser_ids:
            return max(min(line.plain, surge) / (4 * window), _LINKS_ONLY)
        return line.plain + (line.heading == "h1") * surge / 3 or _LINKS_ONLY

    # Link-only lines keep an article contiguous, but between blank lines they are treated as a menu.
    weights = list(map(compute_weight, lines))
    for is_low_weight, run in groupby(
        range(len(lines)), lambda i: 0 <= weights[i] <= _LINKS_ONLY
    ):
        run = list(run)
        if is_low_weight and not lines[run[0]].text and not lines[run[-1]].text:
            weights[run[0] : run[-1]] = [0] * (len(run) - 1)
    return weights


def _is_main_content(lines: list[_Line], prominence: int) -> bool:
    """Check whether lines at this prominence hold half the text, or a tenth and every headline."""
    matching = [line for line in lines if line.at.prominence == prominence]
    h1_levels = {line.at.prominence for line in lines if line.heading == "h1"}
    return (10 if h1_levels == {prominence} else 2) * _plain_text_length(
        matching
    ) >= max(_plain_text_length(lines), 1)


def _bridge_headline(
    lines: list[_Line], weights: list[float], window: int, surge: int
) -> None:
    """Update ``weights`` to skip the gap between a headline or its lead and a body with no heading."""
    indices = [i for i, weight in enumerate(weights) if weight >= 0]
    candidates = _find_candidate_spans([weights[i] for i in indices], window)
    for (prev_span, prev_peak), (span, peak) in pairwise(candidates):
        if prev_peak >= surge:
            return
        if peak >= surge:
            if (
                lines[indices[prev_span[0]]].heading
                and not lines[indices[span[0]]].heading
            ):
                for i in indices[prev_span.stop : span.start]:
                    weights[i] = _AGAINST
            return


def _plain_text_length(lines: list[_Line]) -> int:
    return sum(line.plain for line in lines)


def extract_main_text(
    pages_df: DataFrame, window: int = 3, surge: int = 120
) -> DataFrame:
    """Replace the ``html`` column with its main ``text``: one line per block, entities decoded.

    Markup, scripts and styles are stripped, and :func:`find_dense_spans` selects from the remaining
    lines. Equally dense spans are all kept. No shuffle is required.

    Null, empty and text-free pages produce an empty string. Pages of any length or nesting depth
    are parsed in full, and truncated pages up to the cutoff. Duplicate rows and nulls in other
    columns are preserved; an existing ``text`` column is overwritten. Empty input returns no rows.
    """
    extract = partial(main_text, window=window, surge=surge)

    @F.arrow_udf("string")
    def main_text_udf(column: pa.Array) -> pa.Array:
        return pa.array((extract(page.as_py() or "") for page in column), pa.string())

    return pages_df.withColumn(
        "text", main_text_udf(F.col("html").cast("string"))
    ).drop("html")
