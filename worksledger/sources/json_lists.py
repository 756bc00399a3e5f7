"""Split an array in a JSON document into the raw text of its elements.

Spark's JSON functions re-serialize elements, which changes numbers such as ``24.10`` and ``1e999``,
and a VARIANT is limited to 128 MiB. The array is therefore split first, and Spark parses each element.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName, as_column

CHUNK_BYTES = 1_000_000

_RESULT_TYPE = pa.struct(
    {"envelope": pa.string(), "elements": pa.list_(pa.list_(pa.string()))}
)
_WHITE_SPACE = re.compile(r"[ \t\n\r]*")


def split_json_list(
    json_col: ColumnOrName, path: str, members: Sequence[str] = ()
) -> Column:
    """Split a document into the array ``elements`` at ``path`` (e.g. ``$.data.data``) and the remaining ``envelope``.

    Each element is a list of raw JSON strings: the whole element, or one per key in ``members``, with null
    for missing keys. ``elements`` is null if there is no array at ``path``. Both fields are null unless
    the input is exactly one valid JSON value. A byte-order mark is ignored.
    """
    keys = path.split(".")[1:]

    @F.arrow_udf("struct<envelope:string,elements:array<array<string>>>")
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _split_in_chunks(batch, keys, members)

    return split(as_column(json_col).cast("binary"))


def _split_in_chunks(
    batch: pa.Array, keys: Sequence[str], members: Sequence[str]
) -> Iterator[pa.Array]:
    """Yield results after every ``CHUNK_BYTES`` of input to avoid buffering a whole batch's output."""
    chunk, chunk_size = [], 0
    for content in (scalar.as_py() or b"" for scalar in batch):
        chunk.append(_split_document(content, keys, members))
        chunk_size += len(content)
        if chunk_size >= CHUNK_BYTES:
            yield pa.array(chunk, _RESULT_TYPE)
            chunk, chunk_size = [], 0
    if chunk:
        yield pa.array(chunk, _RESULT_TYPE)


def _split_document(
    content: bytes, keys: Sequence[str], members: Sequence[str]
) -> tuple[str | None, list | None]:
    scanner = _JsonScanner(content.decode("utf-8-sig", errors="replace"))
    try:
        start, end, elements = scanner.find_list(keys, members)
    except (ValueError, RecursionError):
        return None, None
    return (
        (scanner.text[:start] + scanner.text[end:], elements)
        if scanner.at == len(scanner.text)
        else (None, None)
    )


class _JsonScanner:
    """Scanner for the containers along one JSON path. The ``json`` decoder validates and skips all other values."""

    def __init__(self, text: str) -> None:
        # Numbers only need a syntax check. NaN and Infinity are invalid JSON, and int() rejects them.
        self._decode = json.JSONDecoder(
            parse_float=len, parse_int=len, parse_constant=int
        ).raw_decode
        self.text = text
        self._move_to(0)

    def find_list(
        self, keys: Sequence[str], members: Sequence[str]
    ) -> tuple[int, int, list | None]:
        """Consume one value and return the start offset, end offset and raw text of the array elements at ``keys``."""
        result = 0, 0, None
        if keys and self._take("{"):
            for key in self._keys():
                if key == keys[0]:
                    result = self.find_list(keys[1:], members)
                else:
                    self._value()
        elif not keys and self._take("["):
            start = self.at
            elements = [self._element(members) for _ in self._items("]")]
            result = start, self.text.rindex("]", start, self.at), elements
        else:
            self._value()
        return result

    def _element(self, members: Sequence[str]) -> list[str | None]:
        if members and self._take("{"):
            raw_values = {key: self._value() for key in self._keys()}
            return [raw_values.get(member) for member in members]
        raw_element = self._value()
        return [None] * len(members) or [raw_element]

    def _keys(self) -> Iterator[str]:
        for _ in self._items("}"):
            key, end = self._decode(self.text, self.at)
            self._move_to(end)
            if not (isinstance(key, str) and self._take(":")):
                raise ValueError("a member lacks its name")
            yield key

    def _items(self, closing_token: str) -> Iterator[None]:
        if not self._take(closing_token):
            yield
            while self._take(","):
                yield
            if not self._take(closing_token):
                raise ValueError(f"{closing_token} is missing")

    def _value(self) -> str:
        start = self.at
        end = self._decode(self.text, self.at)[1]
        self._move_to(end)
        return self.text[start:end]

    def _take(self, token: str) -> bool:
        if matched := self.text.startswith(token, self.at):
            self._move_to(self.at + 1)
        return matched

    def _move_to(self, position: int) -> None:
        self.at = _WHITE_SPACE.match(self.text, position).end()
