"""Extract review text from stored web pages. Each row is parsed independently, so parsing needs no shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.names import (
    as_name_list,
    column,
    pushdown_barrier,
    require_columns,
)
from tablescope.functions.text import WHITE_SPACE
from tablescope.runtime.sizing import repartition_small_input

# Keywords and CSS classes that commonly identify reviews, in priority order.
MARKER_WORDS = ("comment", "review", "feedback", "testimonial")
MARKER_CLASSES = ("review-content", "review-text", "comment-content", "comment-text")

# HTML elements that never have content, and those whose content is not text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = frozenset(["script", "style"])


@dataclass(frozen=True)
class Rule:
    """Selects the HTML elements that match all of the given conditions.

    `test` sets how `attribute` is matched against any of `values`: exactly (`equals`), by substring (`contains`) or
    by whole word (`word`). The element must match `tag`, be a descendant of an element selected by `inside`, and have
    at least `min_length` code points of text. The page URL must contain `site` (case-insensitive).
    """

    attribute: str | None = None
    test: str = "equals"
    values: Sequence[str] = ()
    tag: str | Sequence[str] | None = None
    site: str | None = None
    inside: "Rule | None" = None
    min_length: int = 0

    def __post_init__(self):
        if self.test not in ("equals", "contains", "word"):
            raise ValueError(
                f"Unknown test {self.test!r}; use 'equals', 'contains' or 'word'"
            )

    def selects(self, tag: str, attributes: dict[str, str | None]) -> bool:
        """Return whether an element matches this rule's tag and attribute conditions."""
        if self.tag is not None and tag not in as_name_list(self.tag):
            return False
        attribute_value = attributes.get(self.attribute)
        if attribute_value is None:
            return self.attribute is None
        match_target = {
            "equals": [attribute_value],
            "contains": attribute_value,
            "word": attribute_value.split(),
        }[self.test]
        return any(value in match_target for value in self.values)


COMMON_RULES = (
    *(
        Rule(attribute, "contains", [word], tag)
        for word in MARKER_WORDS
        for tag, attribute in (("p", "class"), ("div", "class"), (None, "id"))
    ),
    Rule("class", "word", MARKER_CLASSES, "span"),
)


def extract_reviews(
    pages: DataFrame,
    site_rules: Sequence[Rule] = (),
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace each page's HTML with its distinct `reviews`, the matching `rule_no` and any parse error (`problem`).

    `site_rules` take priority, and the first that yields any text is used: `rule_no` is then 0 and `site_rule_no` is
    its 1-based index. Otherwise the first of `COMMON_RULES` that matches any element is used, and `rule_no` is its
    1-based index. A page that cannot be parsed yields no reviews and does not fail the job.
    """
    require_columns(pages, [url_col, html_col])

    @F.arrow_udf("rule_no int, site_rule_no int, reviews array<string>, problem string")
    def parse_pages(urls: pa.Array, markup: pa.Array) -> pa.Array:
        results = [
            _extract_page_reviews(*page, site_rules)
            for page in zip(urls.to_pylist(), markup.to_pylist(), strict=True)
        ]
        rule_fields = dict.fromkeys(("rule_no", "site_rule_no"), pa.int32())
        return pa.array(
            results,
            pa.struct(
                rule_fields | {"reviews": pa.list_(pa.string()), "problem": pa.string()}
            ),
        )

    parsed_df = repartition_small_input(pages).withColumn(
        "_page", pushdown_barrier(parse_pages(column(url_col), column(html_col)))
    )
    return parsed_df.select("*", "_page.*").drop("_page", html_col)


def explode_reviews(parsed_df: DataFrame) -> DataFrame:
    """Explode the output of `extract_reviews` into one row per `review`."""
    return parsed_df.withColumn("review", F.explode("reviews")).drop(
        "reviews", "problem"
    )


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    attributes: dict[str, str | None]
    parent: "_Element | None"
    first_chunk: int
    end_chunk: int | None = None


class _ParsedPage(HTMLParser):
    """Parses a page into text chunks and records the range of chunks that each element spans."""

    def __init__(self, markup: str):
        super().__init__()
        self.elements: list[_Element] = []
        self._chunks: list[str] = []
        self._open: list[_Element] = []
        self.feed(markup)
        self.close()

    def texts(self, rule: Rule) -> list[str]:
        """Return the distinct texts of the elements matching `rule`, including any empty string."""
        return list(dict.fromkeys(map(self._text_of, self._selected(rule))))

    def _selected(self, rule: Rule) -> list[_Element]:
        elements = self.elements
        if rule.inside:
            ancestors = set(self._selected(rule.inside))
            # Parents precede their children, so a single pass finds all descendants.
            for element in elements:
                if element.parent in ancestors:
                    ancestors.add(element)
            elements = [element for element in elements if element.parent in ancestors]
        matches = (
            element
            for element in elements
            if rule.selects(element.tag, element.attributes)
        )
        return [
            element
            for element in matches
            if not rule.min_length or len(self._text_of(element)) >= rule.min_length
        ]

    def _text_of(self, element: _Element) -> str:
        return "".join(self._chunks[element.first_chunk : element.end_chunk]).strip(
            WHITE_SPACE
        )

    def handle_starttag(self, tag, attrs):
        element = _Element(
            tag, dict(attrs), self._open[-1] if self._open else None, len(self._chunks)
        )
        self.elements.append(element)
        if tag in _VOID_TAGS:
            element.end_chunk = element.first_chunk
        else:
            self._open.append(element)

    def handle_endtag(self, tag):
        for depth in reversed(range(len(self._open))):
            if self._open[depth].tag == tag:
                for element in self._open[depth:]:
                    element.end_chunk = len(self._chunks)
                del self._open[depth:]
                return

    def handle_data(self, data):
        if not (self._open and self._open[-1].tag in _CODE_TAGS):
            self._chunks.append(data)


def _extract_page_reviews(
    url: str | None, markup: str | None, site_rules: Sequence[Rule]
) -> dict:
    try:
        page = _ParsedPage(markup or "")
    except (AssertionError, ValueError) as error:
        return {"reviews": [], "problem": str(error)}
    for rule_no, rule in enumerate(site_rules, start=1):
        if (rule.site or "").lower() in (url or "").lower() and (
            reviews := list(filter(None, page.texts(rule)))
        ):
            return {"rule_no": 0, "site_rule_no": rule_no, "reviews": reviews}
    for rule_no, rule in enumerate(COMMON_RULES, start=1):
        if texts := page.texts(rule):
            return {"rule_no": rule_no, "reviews": list(filter(None, texts))}
    return {"reviews": []}
