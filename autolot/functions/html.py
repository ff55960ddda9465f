"""Regular-expression views of the marketplace's page template.

Pages come from one fixed template, so elements are found with Java
regular expressions evaluated inside Spark rather than with a per-row
parser.  Patterns pair start and end tags of the same name, so an element may hold
others of its kind.  ``text_nodes`` gives the direct text of an element: its child
elements are cut out and each run of text between them is one node.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from autolot.functions.text import decode_entities

_SEP = "\u0001"

#: How deep elements of one name may stand in each other; deeper ones aren't found.
MAX_DEPTH = 16
_END = r"(?=[\s/>])"


def _content(name: str, depth: int = MAX_DEPTH) -> str:
    """Pattern of what an element holds: no tags of its name, except whole elements."""
    other = rf"[^<]*+(?:<(?!/?{name}{_END})[^<]*+)*+"
    if not depth:
        return other
    return rf"{other}(?:<{name}{_END}[^>]*+>{_content(name, depth - 1)}</{name}\s*+>{other})*+"


def element(tag: str, attr: str, value: str) -> str:
    """Pattern of an element with an exact attribute value; group 1 is its inner HTML."""
    return rf'<{tag}\b[^>]*?\s{attr}="{value}"[^>]*+>({_content(tag)})</{tag}\s*+>'


def content_by_id(html: Column, value: str) -> Column:
    """Inner HTML of the first element with an ``id``, whatever its name; NULL without one."""
    name = r"\1"
    pattern = rf'<([A-Za-z][A-Za-z0-9]*+)\s(?:[^>]*?\s)?id="{value}"[^>]*+>({_content(name)})</\1\s*+>'
    return F.get(F.regexp_extract_all(html, F.lit(pattern), 2), 0)


_ELEMENT = rf"<([A-Za-z][A-Za-z0-9]*+){_END}[^>]*+>{_content(r'\1')}</\1\s*+>"


def bind(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` evaluated once.

    Inside array lambdas Spark does not share repeated subexpressions, so
    a value used several times by ``fn`` is first bound as a lambda
    variable.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def all_matches(c: Column, pattern: str, group: int = 1) -> Column:
    """Every match of ``pattern`` (dot matches newlines) as an array of group texts."""
    return F.regexp_extract_all(c, F.lit("(?s)" + pattern), group)


def first_match(c: Column, pattern: str, group: int = 1) -> Column:
    """The first match's group text, or NULL when nothing matches."""
    return F.get(all_matches(c, pattern, group), 0)


def children(inner: Column, tag: str, class_name: str | None = None) -> Column:
    """Direct child elements of a name (and exact class), whole, in order; NULL for NULL."""
    return of_kind(F.regexp_extract_all(inner, F.lit(_ELEMENT), 0), tag, class_name)


def of_kind(elements: Column, tag: str, class_name: str | None = None) -> Column:
    """Those of some whole elements that have a name (and exact class)."""
    own = rf"^<{tag}{_END}" if class_name is None else rf'^<{tag}\s(?:[^>]*?\s)?class="{class_name}"'
    return F.filter(elements, lambda e: F.regexp_like(e, F.lit(own)))


def inner_html(whole: Column) -> Column:
    """What stands between the tags of a whole element."""
    return F.regexp_replace(whole, r"^<[^>]*+>|</[^<>]*+>\z", "")


def text_nodes(inner: Column) -> Column:
    """Direct text nodes of an element, given its inner HTML, entities decoded.

    Child elements (with their content) and void tags such as ``<br>``
    split the text; empty runs are not nodes.
    """
    def nodes(x: Column) -> Column:
        no_tags = F.regexp_replace(F.regexp_replace(x, _ELEMENT, _SEP), r"(?s)<[^>]*>", _SEP)
        parts = F.when(F.contains(x, F.lit("<")), F.split(no_tags, _SEP)).otherwise(F.array(x))
        return F.filter(parts, lambda t: F.length(t) > 0)

    return F.transform(bind(inner, nodes), lambda text: decode_entities(text))


def direct_text(inner: Column) -> Column:
    """All direct text nodes of an element joined; '' when it has none."""
    return F.array_join(text_nodes(inner), "")


def attribute(tag_attrs: Column, name: str) -> Column:
    """Value of attribute ``name`` in a tag's attribute text, decoded; NULL if absent."""
    value = F.get(F.regexp_extract_all(tag_attrs, F.lit(rf'(?s)(?:^|\s){name}\s*=\s*"([^"]*)"'), 1), 0)
    return decode_entities(value, in_attribute=True)


def attribute_of(whole: Column, name: str) -> Column:
    """Value of attribute ``name`` of a whole element, decoded; NULL if absent."""
    return attribute(F.regexp_substr(whole, F.lit("^<[^>]*+>")), name)
