"""Fixed tagset for corpora with one token per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    nullifzero,
    when,
)
from pyspark.sql.types import StringType

from tagloom.functions.arrays import constant_array

# The nine punctuation tags and the single tag that replaces them.
PUNCTUATION_TAGS = (".", "``", "$", ";", "'", ":", "(", ")", ",")
COLLAPSED_TAG = "<UNK>"

# The 37 part-of-speech tags. A tag's id is its index, so saved models depend on this order.
TAGSET = tuple("""
    PRP$ WP$ JJR VBP FW IN NNS VBD VBG LRB WP RP NNP JJS PDT RBS PRP DT CD NN
    VBN TO EX POS RB CC RRB WDT UH <UNK> NNPS RBR JJ WRB VBZ VB MD
    """.split())


def _listed(tags: Sequence[str]) -> Column:
    return constant_array(list(tags), StringType())


def collapse_tag(
    tag: Column,
    source_tags: Sequence[str] = PUNCTUATION_TAGS,
    replacement: str = COLLAPSED_TAG,
) -> Column:
    """Map any tag in ``source_tags`` to ``replacement``, leaving other tags unchanged."""
    return when(array_contains(_listed(source_tags), tag), replacement).otherwise(tag)


def tag_id(tag: Column, tagset: Sequence[str] = TAGSET) -> Column:
    """Return the tag's zero-based index in the tagset, or null if it is not found."""
    return nullifzero(array_position(_listed(tagset), tag)) - 1


def find_unknown_tags(tags: Column | str, tagset: Sequence[str] = TAGSET) -> Column:
    """Return the distinct tags in an array that are not in the tagset."""
    return array_except(tags, _listed(tagset))
