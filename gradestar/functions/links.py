"""Finding, decoding and resolving links in HTML pages, with built-in functions only."""

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradestar.functions.expressions import bind, nested_literal, if_else
from gradestar.functions.text import WHITESPACE

_NAME_PATTERN = r"[^\s/>][^\s/>=]*+"
_VALUE_PATTERN = r""""[^"]*+"|'[^']*+'|[^\s>]*+"""
_ATTRIBUTE_PATTERN = rf"({_NAME_PATTERN})(?:\s*+=\s*+({_VALUE_PATTERN}))?+"
_ATTRIBUTES_PATTERN = (
    rf"(?:[\s/]++|{_NAME_PATTERN}(?:\s*+=\s*+(?:{_VALUE_PATTERN}))?+)*+"
)

# Matches the markup of a page piece by piece, so that text which only looks like an anchor (in a comment,
# a script, a style or an attribute value) is passed over. Group 2 holds the attributes of a real anchor.
_MARKUP_PATTERN = (
    r"(?is)<(?:!--(?:-?>|.*?(?:--!?>|\z))"
    r"|[!?][^>]*+"
    rf"|(script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}.*?(?:</\1(?=[\s/>])|\z)"
    rf"|a(?=[\s/>])({_ATTRIBUTES_PATTERN})>"
    rf"|/?[a-z][^\s/>]*+{_ATTRIBUTES_PATTERN})"
)

# A character reference at the start of a text, with its decimal number, hexadecimal number or name.
_CHAR_REF_PATTERN = (
    r"\A&(?:#0*([0-9]+);?|#[xX]0*([0-9a-fA-F]+);?|([A-Za-z0-9]++(?:;|(?!=))))"
)

# The numbers that HTML doesn't read as code points: 0, and those it takes for Windows-1252.
_SPECIAL_CHAR_REFS = {
    str(number): html.unescape(f"&#{number};") for number in (0, *range(0x80, 0xA0))
}

# The five components of a URI, from RFC 3986.
_URI_PATTERN = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_URI_COMPONENTS = ("scheme", "host", "path", "query", "fragment")


def extract_first_anchor_href(page: Column, css_class: str) -> Column:
    """The raw ``href`` of the page's first anchor with the class; null if there is none or it has none."""

    def has_class(anchor: Column) -> Column:
        classes = F.split(_get_attribute(anchor, "class"), f"[{WHITESPACE}]+")
        return anchor.contains(css_class) & F.array_contains(classes, css_class)

    anchors = F.regexp_extract_all(page, F.lit(_MARKUP_PATTERN), 2)
    first = F.slice(F.filter(anchors, has_class), 1, 1)
    return F.get(F.transform(first, lambda anchor: _get_attribute(anchor, "href")), 0)


def decode_attribute(value: Column) -> Column:
    """Decode ``&amp;`` and the like as a browser does in an attribute, where ``&copy=1`` stays as it is."""

    def decode_start(piece: Column) -> Column:
        reference, decimal, hexadecimal, name = (
            F.regexp_extract(piece, _CHAR_REF_PATTERN, group) for group in range(4)
        )
        # Eight digits are already beyond Unicode, so longer numbers needn't be read in full.
        digits = if_else(
            decimal != "",
            F.left(decimal, F.lit(8)),
            F.conv(F.left(hexadecimal, F.lit(8)), 16, 10),
        )
        character = F.when(
            name != "",
            F.try_element_at(
                nested_literal(html.entities.html5, "map<string, string>"), name
            ),
        )
        character = character.when(
            reference != "", bind(digits.try_cast("bigint"), _decode_numeric_reference)
        )
        return F.coalesce(
            F.concat(character, F.substr(piece, F.length(reference) + 1)), piece
        )

    return F.array_join(F.transform(F.split(value, "(?=&)"), decode_start), "")


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve a link by RFC 3986; empty segments, percent-escapes and malformed hosts stay as they are."""

    def resolve(both: Column) -> Column:
        page, link = both[0], both[1]
        has_own_host = (link["scheme"] != "") | (link["host"] != "")
        folder = F.regexp_extract(page["path"], r"(?s)\A.*/", 0)
        merged = F.concat(
            if_else((page["host"] != "") & (folder == ""), F.lit("/"), folder),
            link["path"],
        )
        path = if_else(
            has_own_host | link["path"].startswith("/"), link["path"], merged
        )
        path_and_query = if_else(
            has_own_host | (link["path"] != ""),
            F.concat(bind(path, _remove_dot_segments), link["query"]),
            F.concat(
                page["path"], if_else(link["query"] != "", link["query"], page["query"])
            ),
        )
        scheme = if_else(link["scheme"] != "", link["scheme"], page["scheme"])
        return F.concat(
            scheme,
            if_else(has_own_host, link["host"], page["host"]),
            path_and_query,
            link["fragment"],
        )

    def components(uri: Column) -> Column:
        return F.struct(
            *(
                F.regexp_extract(uri, _URI_PATTERN, group).alias(name)
                for group, name in enumerate(_URI_COMPONENTS, 1)
            )
        )

    return bind(
        F.transform(F.array(F.coalesce(base, F.lit("")), href), components), resolve
    )


def _decode_numeric_reference(number: Column) -> Column:
    is_character = (number < 0xD800) | number.between(0xE000, 0x10FFFF)
    # The byte-order mark in front keeps U+FEFF itself from being taken for one.
    character = F.decode(
        F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(number), 8, "0"))), "UTF-32"
    )
    special = F.try_element_at(
        nested_literal(_SPECIAL_CHAR_REFS, "map<string, string>"), number.cast("string")
    )
    return F.coalesce(special, if_else(is_character, character, F.lit("\ufffd")))


def _remove_dot_segments(path: Column) -> Column:
    def walk(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", kept)
            .otherwise(F.concat(kept, F.array(segment)))
        )

    # A final "." or ".." names a folder, so it is given the slash that the result must end with.
    relative = F.regexp_replace(
        F.regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/"), r"\A/", ""
    )
    segments = F.aggregate(
        F.split(relative, "/"), F.array().cast("array<string>"), walk
    )
    return F.concat(F.regexp_extract(path, r"\A/", 0), F.array_join(segments, "/"))


def _get_attribute(attributes: Column, name: str) -> Column:
    """The unquoted value of the first attribute with that name, or null."""
    names, values = (
        F.regexp_extract_all(attributes, F.lit(_ATTRIBUTE_PATTERN), group)
        for group in (1, 2)
    )
    position = F.array_position(
        F.transform(names, lambda written: F.lower(written)), name
    )
    return F.regexp_replace(
        F.get(values, position.cast("int") - 1), r"""(?s)\A(["'])(.*)\1\z""", "$2"
    )
