"""Detect secrets in documents and distinguish widely copied examples from likely live credentials."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName, as_column
from worksledger.llm.corpus import DOCUMENT_KEY, select_keyed_documents
from worksledger.llm.words import iter_texts
from worksledger.operators.joins import join_group_aggregates
from worksledger.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of secret. ``pattern`` must be compatible with both Python ``re`` and RE2.

    The secret is the pattern's capture group, or the whole match if it has none. Secrets with fewer
    than ``shortest`` characters are skipped, and the search resumes after the match.
    """

    kind: str
    pattern: str
    shortest: int = 1


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)
# Vendor-prefixed tokens, JWTs, bearer tokens, passwords in URLs, and private keys.
EXTENDED_DETECTORS = (
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    Detector(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"
    ),
    Detector("bearer", r"\bBearer +([A-Za-z0-9+/_.~=-]{20,})"),
    Detector("url", r"://[^\s/:@]+:([^\s/:@]{8,})@"),
    Detector("key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\r\n ]{64,})"),
)
PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|change_?me|your_|x{6}", re.IGNORECASE
)
MIN_ENTROPY_BITS_PER_CHAR = 2.5

_CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "secret_hash": pa.string(),
        "random": pa.bool_(),
    }
)


def find_secrets(
    docs: DataFrame,
    repository: ColumnOrName,
    owner: ColumnOrName,
    detectors: Sequence[Detector] = BASE_DETECTORS + EXTENDED_DETECTORS,
    min_example_repositories: int = 5,
    min_example_owners: int = 3,
) -> DataFrame:
    """Return one row per candidate secret in each document, with a ``status`` based on the whole corpus.

    Each row has the document key, the ``kind``, the match's ``start`` and exclusive ``end`` in code
    points, the ``secret_hash`` (SHA-256), and the number of distinct ``repositories`` and ``owners``
    with that secret. The plaintext secret never leaves the task that found it. ``status`` is:

    - ``example`` if both counts reach their thresholds, since unrelated owners don't share real credentials;
    - otherwise ``placeholder`` if the secret has low entropy or matches ``PLACEHOLDER_PATTERN``;
    - otherwise ``live``.

    Repository names are scoped to their owner. All null owners count as one, as do an owner's null
    repositories. Null and empty texts produce no rows, and duplicate rows don't affect the result.
    """

    @F.arrow_udf(
        "array<struct<kind:string,start:long,end:long,secret_hash:string,random:boolean>>"
    )
    def scan_texts(texts: pa.Array) -> pa.Array:
        candidates_by_row = [[] for _ in range(len(texts))]
        for detector in detectors:
            # Prefilter with RE2: few texts match, and testing for a match is much cheaper than locating it.
            row_indices = pc.indices_nonzero(
                pc.match_substring_regex(texts, detector.pattern)
            )
            for row_index, text in zip(
                row_indices.to_pylist(), iter_texts(texts.take(row_indices))
            ):
                candidates_by_row[row_index].extend(_find_candidates(detector, text))
        return pa.array(candidates_by_row, pa.list_(_CANDIDATE_TYPE))

    keyed_docs = select_keyed_documents(
        docs, as_column(repository).alias("repository"), as_column(owner).alias("owner")
    )
    candidates = materialize(
        keyed_docs.select(
            *DOCUMENT_KEY, "repository", "owner", F.inline(scan_texts("text"))
        )
    )
    ownership_counts = (
        candidates.select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )
    is_example = (F.col("repositories") >= min_example_repositories) & (
        F.col("owners") >= min_example_owners
    )
    status = (
        F.when(is_example, "example")
        .when(~F.col("random"), "placeholder")
        .otherwise("live")
    )
    with_counts = join_group_aggregates(
        candidates.drop("repository", "owner").distinct(),
        ownership_counts,
        ["secret_hash"],
    )
    return with_counts.withColumn("status", status).drop("random")


def _find_candidates(detector: Detector, text: str) -> Iterator[tuple]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        secret = match[match.lastindex or 0]
        if len(secret) >= detector.shortest:
            yield detector.kind, *match.span(), hashlib.sha256(
                secret.encode()
            ).hexdigest(), _looks_random(secret)


def _looks_random(secret: str) -> bool:
    probabilities = [count / len(secret) for count in Counter(secret).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_ENTROPY_BITS_PER_CHAR and not PLACEHOLDER_PATTERN.search(
        secret
    )
