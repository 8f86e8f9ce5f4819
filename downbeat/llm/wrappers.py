"""Wrapper induction: union-free regular expressions over a host's pages (Crescenzi, Mecca and Merialdo, 2001).

Each page starts as an expression that matches only that page. Merging aligns two expressions and resolves their
mismatches: differing text becomes a slot, unmatched terms become optional, and recurring terms become a repeated
group. The result is also an expression, so wrappers from different partitions can be merged the same way as pages.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, fields
from difflib import SequenceMatcher
from functools import cached_property, reduce
from itertools import groupby

from downbeat.llm.html_blocks import CONTAINER_TAGS, TEXT, Block

GROUP = "#group"


@dataclass(slots=True)
class Term:
    """An element containing `parts`, a repeated group of `parts`, or a text node, with statistics over `pages` pages.

    A text node keeps its checksum in `literal` while it is identical on every page, and becomes a slot once it differs.
    """

    key: str
    parts: list[Term] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None

    def members(self) -> dict[str, Term]:
        """Return child terms by key, flattening groups. Keys are unique, so matching a page never backtracks."""
        return {member.key: member for member in _flatten_groups(self.parts)}

    def has_repeats(self) -> bool:
        return any(part.repeated for part in self.parts)

    def walk(self) -> Iterator[Term]:
        yield self
        for part in self.parts:
            yield from part.walk()

    def __str__(self) -> str:
        inner = " ".join(map(str, self.parts))
        formats = {
            GROUP: f"({inner})",
            TEXT: "SLOT" if self.literal is None else "LITERAL",
        }
        return (
            formats.get(self.key, f"<{self.key} {inner}>")
            + ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        )


class FrozenTerm(Term):
    """A term that is no longer generalized. Caches its child lookups, so match time is independent of child count."""

    @cached_property
    def _summary(self) -> tuple[dict[str, Term], bool]:
        return super().members(), super().has_repeats()

    def members(self) -> dict[str, Term]:
        return self._summary[0]

    def has_repeats(self) -> bool:
        return self._summary[1]


def dump_wrapper(wrapper: Term) -> str:
    field_names = [term_field.name for term_field in fields(Term)]
    return json.dumps(
        wrapper,
        default=lambda term: [getattr(term, name) for name in field_names],
        separators=",:",
    )


def load_wrapper(text: str, kind: type[Term] = Term) -> Term:
    def build_term(key: str, parts: list, *rest: object) -> Term:
        return kind(key, [build_term(*part) for part in parts], *rest)

    return build_term(*json.loads(text))


def key_of(block: Block) -> str:
    """Return the key used to match a block to a term. Unnamed containers are distinguished by their first child."""
    key = ".".join([block.tag, *block.name])[:100]
    if (
        block.tag in CONTAINER_TAGS
        and block.children
        and not block.name
        and not block.is_article
    ):
        first_child = block.children[0]
        return f"{key}/{'a' if 2 * first_child.link_chars > len(first_child.text) else first_child.tag}"
    return key


def page_expression(block: Block) -> Term:
    """Build the expression for a single page, collapsing its repeated terms."""
    if block.tag == TEXT:
        return Term(
            TEXT,
            chars=len(block.text),
            link_chars=block.link_chars,
            literal=zlib.crc32(block.text.encode()),
        )
    return Term(
        key_of(block),
        _collapse_repeats(
            [page_expression(child) for child in block.children], same_page=True
        ),
    )


def generalize(one: Term, other: Term, same_page: bool = False) -> Term:
    """Generalize `one` in place so it also matches everything `other` matches. Both must have the same key."""
    one.optional |= other.optional
    one.repeated |= other.repeated
    one.chars += other.chars
    one.link_chars += other.link_chars
    if not same_page:
        one.pages += other.pages
        one.literal = one.literal if one.literal == other.literal else None
    elif one.key == TEXT:
        one.literal += other.literal
    if one.parts or other.parts:
        one.parts = _collapse_repeats(
            _align_terms(one.parts, other.parts, same_page), same_page
        )
    return one


def generalize_all(expressions: Iterable[Term]) -> Term:
    """Merge expressions with a pairwise tree reduction to avoid repeatedly realigning a large wrapper."""
    stack = []
    for count, term in enumerate(expressions, 1):
        while count % 2 == 0:
            term = generalize(stack.pop(), term)
            count = count // 2
        stack.append(term)
    return reduce(lambda acc, previous: generalize(previous, acc), reversed(stack))


def _align_terms(left: list[Term], right: list[Term], same_page: bool) -> list[Term]:
    """Align two sequences, merging matched terms and marking unmatched terms as optional."""
    if _keys(left) == _keys(right):
        return [generalize(*pair, same_page) for pair in zip(left, right, strict=True)]
    left, right, aligned = _match_groups(left, right), _match_groups(right, left), []
    matcher = SequenceMatcher(a=_keys(left), b=_keys(right), autojunk=False)
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_span = left[left_start:left_end]
        right_span = right[right_start:right_end]
        if opcode == "equal":
            aligned += _align_terms(left_span, right_span, same_page)
            continue
        for term in left_span + right_span:
            term.optional = True
            aligned.append(term)
    return aligned


def _keys(terms: Iterable[Term]) -> list[str]:
    return [term.key for term in terms]


def _match_groups(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Wrap each run of terms belonging to a repeated group in `other_terms` as one repetition of that group."""
    group_ids = {
        key: idx
        for idx, other in enumerate(other_terms, 1)
        if other.key == GROUP
        for key in other.members()
    }
    grouped = []
    for group_id, span in groupby(terms, key=lambda term: group_ids.get(term.key)):
        span = list(span)
        grouped += [_make_group(span)] if group_id else span
    return grouped


def _make_group(members: list[Term]) -> Term:
    return Term(
        GROUP, members, repeated=True, pages=max(member.pages for member in members)
    )


def _collapse_repeats(terms: list[Term], same_page: bool) -> list[Term]:
    """Collapse each span from a key's first occurrence to its last into a single repeated term."""
    if len(terms) < 2:
        return terms
    keys = [_keys(_flatten_groups([term])) for term in terms]
    last_index = {
        key: index for index, term_keys in enumerate(keys) for key in term_keys
    }
    collapsed, start, end = [], 0, 0
    for index, term_keys in enumerate(keys):
        end = max(end, index, *map(last_index.get, term_keys))
        if index == end:
            collapsed.append(
                terms[index]
                if start == end
                else _merge_repetitions(terms[start : end + 1], same_page)
            )
            start = end + 1
    return collapsed


def _merge_repetitions(span: list[Term], same_page: bool) -> Term:
    """Merge a span's repetitions into one repeated term. Members become optional if the repetitions differ."""
    terms, members = list(_flatten_groups(span)), {}
    for term in terms:
        members[term.key] = (
            generalize(members[term.key], term, same_page)
            if term.key in members
            else term
        )
    if len(members) == 1:
        terms[0].repeated = True
        return terms[0]
    is_regular = _keys(terms) == list(members) * (len(terms) // len(members))
    for member in members.values():
        member.optional |= not is_regular or any(term.optional for term in span)
    return _make_group(list(members.values()))


def _flatten_groups(terms: list[Term]) -> Iterator[Term]:
    for term in terms:
        yield from _flatten_groups(term.parts) if term.key == GROUP else [term]
