"""Extract text from XML documents into nested columns.

``from_xml`` requires the full path of every element and stops reading at the end of the root element. Notices
nest elements at varying depths and the entire file must be well-formed, so this step runs the standard library
parser in batches inside Spark tasks. It only extracts text; all business rules are Spark expressions.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    inline_outer,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tendermill.functions.arrays import evaluate_once

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark sends up to 10,000 rows per Arrow batch, so files are split into chunks to keep input batches small
# regardless of file size. Output rows are flushed each time _PARSE_BATCH_BYTES of XML has been parsed.
_CHUNK_BYTES = 1 << 10
_PARSE_BATCH_BYTES = 1 << 21


class ArrayField(NamedTuple):
    """An array with one struct of ``fields`` for every element at ``path``, in document order."""

    path: str
    fields: Layout


# Maps column names to XML paths. A path of local names, such as ``A/B`` or ``//A/B`` for any depth, selects the
# trimmed text of its first match, and ``A/B@name`` selects that element's attribute. Blank text becomes null.
Layout = Mapping[str, str | ArrayField]

FetchFn = Callable[[str], bytes]


def _layout_to_schema(layout: Layout) -> StructType:
    return StructType(
        [
            StructField(
                name,
                (
                    StringType()
                    if isinstance(spec, str)
                    else ArrayType(_layout_to_schema(spec.fields))
                ),
            )
            for name, spec in layout.items()
        ]
    )


def _make_finder(path: str) -> Callable[[Element], list[Element]]:
    """Build a finder for all matches. Searching tag by tag stays in C code and is twice as fast as a path search."""
    any_depth = path.startswith("//")
    first_tag, *remaining_tags = path.removeprefix("//").split("/")

    def find_all(node: Element) -> list[Element]:
        matches = (
            [element for element in node.iter(first_tag) if element is not node]
            if any_depth
            else node.findall(first_tag)
        )
        may_be_nested = any_depth and len(matches) > 1
        for tag in remaining_tags:
            matches = [child for parent in matches for child in parent.findall(tag)]
        if may_be_nested and remaining_tags:
            # Matches under nested elements can be out of order, so restore document order.
            return list(
                filter(set(matches).__contains__, node.iter(remaining_tags[-1]))
            )
        return matches

    return find_all


def _make_first_finder(path: str) -> Callable[[Element], Element | None]:
    """Build a finder for the first :func:`_make_finder` match, usually reached via the first element of each tag."""
    any_depth = path.startswith("//")
    first_tag, *remaining_tags = path.removeprefix("//").split("/")
    find_all = _make_finder(path)

    def find_first_exhaustive(node: Element) -> Element | None:
        return next(iter(find_all(node)), None)

    def find_first_fast(node: Element) -> Element | None:
        element = (
            next(node.iter(first_tag), None) if any_depth else node.find(first_tag)
        )
        if element is None:
            return None
        if element is not node:
            for tag in remaining_tags:
                element = element.find(tag)
                if element is None:
                    break
            else:
                return element
        return find_first_exhaustive(node)

    # Skip the fast path when elements can be nested, as the first match may not be a child of the first one.
    return find_first_exhaustive if any_depth and remaining_tags else find_first_fast


def _make_reader(spec: str | ArrayField) -> Callable[[Element], str | list | None]:
    if not isinstance(spec, str):
        find_items = _make_finder(spec.path)
        readers = [_make_reader(field) for field in spec.fields.values()]
        return lambda node: [
            tuple([read(item) for read in readers]) for item in find_items(node)
        ]
    path, _, attribute = spec.partition("@")
    find_first = _make_first_finder(path)

    def read_text(node: Element) -> str | None:
        element = find_first(node)
        if element is None:
            return None
        text = element.get(attribute) if attribute else element.text
        return (text or "").strip() or None

    return read_text


def _split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file into consecutive ``path``, ``piece``, ``is_last`` rows. Null content yields one null chunk."""

    def split_content(content: Column) -> Column:
        size = greatest(length(content), lit(1))

        def build_chunk(start: Column) -> Column:
            is_last = size - start < _CHUNK_BYTES
            return struct(
                substring(content, start, _CHUNK_BYTES).alias("piece"),
                is_last.alias("is_last"),
            )

        return transform(sequence(lit(1), size, lit(_CHUNK_BYTES)), build_chunk)

    return files.select(
        "path",
        inline_outer(evaluate_once(col("content").cast("binary"), split_content)),
    )


def _reassemble_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes | None]]:
    """Yield each file's path and content, reassembled from the output of :func:`_split_into_chunks`."""
    chunks = []
    for batch in batches:
        for path, chunk, is_last in zip(*batch.to_pydict().values()):
            chunks.append(chunk)
            if is_last:
                content, chunks = chunk and b"".join(chunks), []
                yield path, content


def read_xml(
    files: DataFrame, layout: Layout, fetch: FetchFn | None = None
) -> DataFrame:
    """Parse each file (``path``, and ``content`` as text or bytes) into one row with the columns in ``layout``.

    ``root`` is the root element's local name. A malformed file has only ``path`` and ``fault`` set.
    If the content is null, the task loads it with ``fetch(path)``.
    A task holds only the current file and a few megabytes of buffered data in memory, regardless of file count.
    """
    schema = _layout_to_schema({"path": "", "fault": "", "root": "", **layout})
    row_type = to_arrow_type(schema)
    readers = [_make_reader(spec) for spec in layout.values()]
    is_text = isinstance(files.schema["content"].dataType, StringType)

    def resolve_content(path: str, raw_content: bytes | None) -> str | bytes:
        if raw_content is None:
            return fetch(path) if fetch else ""
        # The XML encoding declaration only applies to the original bytes, so string content must be parsed as text.
        return raw_content.decode() if is_text else raw_content

    def parse_file(path: str, content: str | bytes) -> tuple:
        try:
            root = ElementTree.fromstring(content)
        except (ElementTree.ParseError, ValueError, LookupError) as exc:
            return path, str(exc), None, *[None] * len(readers)
        for element in root.iter():
            element.tag = element.tag.rpartition("}")[2]
        return path, None, root.tag, *[read(root) for read in readers]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, parsed_bytes = [], 0
        for path, raw_content in _reassemble_files(batches):
            content = resolve_content(path, raw_content)
            rows.append(parse_file(path, content))
            parsed_bytes += max(len(content), _CHUNK_BYTES)
            if parsed_bytes >= _PARSE_BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, parsed_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return _split_into_chunks(files).mapInArrow(parse_batches, schema)
