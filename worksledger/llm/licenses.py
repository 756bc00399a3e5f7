"""Detect licence names and licence notices in documents, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksledger.llm.corpus import (
    DOCUMENT_KEY,
    ascii_lower,
    select_keyed_documents,
    lookup_table,
)
from worksledger.operators.frames import with_computed
from worksledger.operators.joins import join_group_aggregates
from worksledger.scratch import materialize

WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"

# Maps lowercase licence names to their labels.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# (label, text) pairs with the standard notice wording for each licence.
LICENSE_NOTICES = [
    ("agpl", "under the terms of the GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "terms of the GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    percent: int = 85,
    names: Mapping[str, str] = LICENSE_NAMES,
) -> DataFrame:
    """Return the exact licence name mentions and the matching licence notices for each row.

    ``n_words`` counts the runs of ASCII letters, digits and non-ASCII characters. ``mentions`` lists
    the zero-based ``word`` position and ``label`` of every occurrence of one of ``names``, ignoring
    ASCII case. ``notices`` lists the ``label``, ``containment`` and ``first_word`` of each label's
    best block from ``match_templates``. Both arrays are sorted.

    Null or empty text yields zero words and two empty arrays. Every input row produces an output row,
    including duplicates.
    """
    tokenized = _with_words(select_keyed_documents(docs))
    name_positions = [
        _phrase_positions(name.split(), label) for name, label in names.items()
    ]
    mentions = F.flatten(
        F.array(*name_positions).cast("array<array<struct<word:int,label:string>>>")
    )
    doc_mentions = tokenized.select(
        *DOCUMENT_KEY,
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(mentions).alias("mentions"),
    )
    best_match = F.min_by(
        F.struct("label", "containment", "first_word"),
        F.struct(-F.col("containment"), "first_word"),
    )
    notices = (
        match_templates(docs, templates, percent)
        .groupBy(*DOCUMENT_KEY, "label")
        .agg(best_match.alias("notice"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("notice")).alias("notices"))
    )
    scanned = join_group_aggregates(doc_mentions, notices, DOCUMENT_KEY, "left")
    return scanned.select(
        "doc_id",
        "n_words",
        "mentions",
        F.coalesce("notices", F.array()).alias("notices"),
    )


def match_templates(
    docs: DataFrame, templates: DataFrame, percent: int = 85
) -> DataFrame:
    """Find every text block that contains at least ``percent`` percent of a template's tokens.

    ``templates`` has ``label`` and ``text`` columns; rows with a null label or fewer than two words are
    ignored. Tokens are word bigrams. Blocks are twice as long as the longest template and overlap by
    half, so any template-length passage fits within one block, even if it spans line breaks.
    The result has the document key, the block's ``first_word``, the ``label``, the ``template``
    and the ``containment``, from 0 to 1.

    This is an exact similarity join with prefix and positional filtering (Xiao et al., 2008). Tokens
    are ordered by block frequency across the corpus. A matching block and template join on their rarest
    shared token, which must occur early enough in both for the required overlap to be reachable.
    """
    if not 0 < percent <= 100:
        raise ValueError(
            "the containment threshold must be above 0 and at most 100 percent"
        )
    tokenized_templates = _with_words(
        templates.select("label", "text").dropna().distinct()
    )
    tokenized_templates = materialize(
        tokenized_templates.select(
            "label", F.col("text").alias("template"), _word_bigrams().alias("tokens")
        )
    )
    stride = tokenized_templates.agg(F.max(F.size("tokens"))).first()[0] or 1
    template_tokens = tokenized_templates.select(
        "label", "template", F.explode(F.array_distinct("tokens")).alias("token")
    )

    # Tokens that appear in no template can't contribute to an overlap, so drop them before the shuffle.
    vocabulary = lookup_table(
        template_tokens.select("token").distinct(), F.octet_length("token")
    )
    doc_tokens = _with_words(select_keyed_documents(docs)).select(
        *DOCUMENT_KEY, F.posexplode(_word_bigrams()).alias("word", "token")
    )
    start = F.col("word") - F.col("word") % stride
    block_starts = F.explode(F.array(start - stride, start)).alias("first_word")
    block_tokens = doc_tokens.join(vocabulary, "token", "left_semi").select(
        *DOCUMENT_KEY, "token", block_starts
    )
    block_tokens = materialize(block_tokens.filter("first_word >= 0").distinct())
    frequencies = lookup_table(
        block_tokens.groupBy("token").count(), F.octet_length("token")
    )

    block_sets = _collect_tokens_by_frequency(
        block_tokens, frequencies, [*DOCUMENT_KEY, "first_word"], "held"
    )
    template_sets = _collect_tokens_by_frequency(
        template_tokens, frequencies, ["label", "template"], "wanted"
    )
    template_sets = template_sets.withColumn(
        "needed", F.ceil(F.size("wanted") * percent / 100)
    )
    prefixes = template_sets.withColumn(
        "token", F.explode(F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1))
    )
    prefix_index = lookup_table(
        prefixes, 8 * F.octet_length("template") + F.octet_length("label")
    )

    length_filter = F.size("held") >= F.col("needed")
    positional_filter = F.size("held") - F.col("position") >= F.col("needed")
    probes = block_sets.select("*", F.posexplode("held").alias("position", "token"))
    candidates = probes.join(prefix_index, "token").filter(
        length_filter & positional_filter
    )
    overlap = F.array_intersect("wanted", "held")
    matches = candidates.filter(
        (F.size(overlap) >= F.col("needed")) & (F.get(overlap, 0) == F.col("token"))
    )
    containment = (F.size(overlap) / F.size("wanted")).alias("containment")
    return matches.select(*DOCUMENT_KEY, "first_word", "label", "template", containment)


def _collect_tokens_by_frequency(
    tokens: DataFrame, frequencies: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Collect each group's tokens by ascending global frequency. Group size is bounded by the template vocabulary."""
    sort_key = F.struct(F.coalesce("count", F.lit(0)), "token")
    with_counts = tokens.join(frequencies, "token", "left")
    return with_counts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(sort_key))["token"].alias(output_col)
    )


def _with_words(df: DataFrame) -> DataFrame:
    return with_computed(
        df,
        "words",
        F.regexp_extract_all(
            ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
        ),
    )


def _word_bigrams() -> Column:
    next_words = F.slice("words", 2, F.size("words"))
    return F.transform(
        next_words, lambda word, index: F.concat_ws(" ", F.get("words", index), word)
    )


def _phrase_positions(phrase: list[str], label: str) -> Column:
    """Find the phrase's start positions in ``words``. Only the few texts containing its first word are searched."""
    starts = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda index: (F.get("words", index) == phrase[0])
        & (F.slice("words", index + 1, len(phrase)) == F.lit(phrase)),
    )
    mentions = F.transform(
        starts, lambda index: F.struct(index.alias("word"), F.lit(label).alias("label"))
    )
    return F.when(F.array_contains("words", phrase[0]), mentions).otherwise(F.array())
