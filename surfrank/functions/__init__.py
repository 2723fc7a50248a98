"""Column expressions used by the operators; all are built-in Spark functions."""

from surfrank.functions.wikitext import (
    LINK_PATTERN,
    LINK_MATCH_PATTERN,
    TITLE_PATTERN,
    capitalize_leading_ascii,
    decode_entities,
    is_blank_line,
    link_labels,
    link_target_keys,
    plain_title,
    raw_link_targets,
    raw_title,
)
from surfrank.functions.javatext import java_double_text, with_java_double_text
from surfrank.functions.ordering import utf16_key

__all__ = [
    "LINK_PATTERN",
    "LINK_MATCH_PATTERN",
    "TITLE_PATTERN",
    "capitalize_leading_ascii",
    "decode_entities",
    "is_blank_line",
    "java_double_text",
    "with_java_double_text",
    "link_labels",
    "link_target_keys",
    "plain_title",
    "raw_link_targets",
    "raw_title",
    "utf16_key",
]
