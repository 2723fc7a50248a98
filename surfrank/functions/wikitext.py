"""Wikitext column expressions: page titles, link targets and entity decoding.

The patterns use Java regular expressions, so ``.`` stops at every Java line terminator
(``\\n``, ``\\r``, U+0085, U+2028, U+2029), exactly as the ranking job reads a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First title of a page line: the shortest non-empty text between <title> and </title>.
TITLE_PATTERN = r"<title>(.+?)</title>"
# A wiki link target: text after [[ up to the first |, # or ]] (at least one character).
LINK_PATTERN = r"\[\[(.+?)(?:[|#]|\]\])"
# The same link, with the closing text captured as group 2.
LINK_MATCH_PATTERN = r"\[\[(.+?)([|#]|\]\])"
# The same link; group 2 holds what follows the target up to and with the first ]], which may lie behind further links.
LINK_LABEL_PATTERN = r"\[\[(.+?)(?=[|#]|\]\])(?=([\s\S]*?\]\])|)(?:[|#]|\]\])"

# The five XML entities that are decoded, in the order they are replaced.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"), ("&quot;", '"'), ("&apos;", "'")]


def raw_title(line: Column) -> Column:
    """Escaped first title of a line, or '' when the line has none."""
    return F.regexp_extract(line, TITLE_PATTERN, 1)


def decode_entities(text: Column) -> Column:
    """Replace the five entities, one whole-string pass each, in fixed order.

    ``&amp;lt;`` therefore becomes ``&lt;`` while ``&amp;quot;`` becomes ``"``.
    """
    out = text
    for entity, char in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def capitalize_leading_ascii(text: Column) -> Column:
    """Upper-case the first character when it is ASCII a to z; leave everything else."""
    first = F.substring(text, 1, 1)
    return F.when(
        first.between("a", "z"), F.concat(F.upper(first), text.substr(F.lit(2), F.length(text)))
    ).otherwise(text)


def raw_link_targets(line: Column) -> Column:
    """All raw link targets of a line, left to right, still escaped."""
    return F.regexp_extract_all(line, F.lit(LINK_PATTERN), F.lit(1))


def link_target_keys(raw_targets: Column) -> Column:
    """Turn an array of raw targets into page-title join keys (decode, then capitalize)."""
    decoded = F.transform(raw_targets, decode_entities)
    return F.transform(decoded, capitalize_leading_ascii)


def link_labels(line: Column) -> Column:
    """The decoded text that each link of a line shows, in the order of ``raw_link_targets``; null where no ]] follows.

    That is the text after the first pipe behind the target, or all text of a link without one.
    """
    tails = F.regexp_extract_all(line, F.lit(LINK_LABEL_PATTERN), F.lit(2))

    def label(target: Column, tail: Column) -> Column:
        shown = tail.substr(F.lit(1), F.length(tail) - 2)
        pipe = F.instr(shown, "|")
        text = F.when(pipe > 0, shown.substr(pipe + 1, F.length(shown))).otherwise(F.concat(target, shown))
        return F.when(tail != "", decode_entities(text))

    return F.zip_with(raw_link_targets(line), tails, label)


def plain_title(title: Column) -> Column:
    """A title with underscores and runs of blanks as one blank, none at the ends, first letter capitalized."""
    return capitalize_leading_ascii(F.btrim(F.regexp_replace(title, "[ _]+", " "), F.lit(" ")))


def is_blank_line(line: Column) -> Column:
    """True for an empty line or one made only of spaces and tabs."""
    return line.rlike(r"\A[ \t]*\z")
